"""API page flatteners on hand-made pages with the shapes the sources
send: lone objects, wrappers, alternative keys, JSON nulls and bad
elements."""

import datetime as dt
import json
from decimal import Decimal


from civiclens.operators import payloads as P
from civiclens.sources.api_pages import parse_pages


def _pages(spark, bodies, contexts=None):
    contexts = contexts or [{}] * len(bodies)
    rows = [(i, c, 1, b) for i, (b, c) in enumerate(zip(bodies, contexts))]
    return parse_pages(spark.createDataFrame(rows, "page_id long, context map<string,string>, page int, body string"))


def test_deputies_quarantine_bad_elements_alone(spark):
    # made-up deputies for the test
    body = json.dumps({"dados": [{"id": 1, "nome": "A", "dataNascimento": "1970-05-01"}, {"nome": "sem id"},
                                 {"id": "x1", "nome": "id não numérico"}, "texto", {"id": "2", "nome": "B"}]})
    good, bad = P.flatten_deputies(_pages(spark, [body, '{"dados": [']))
    assert sorted((r.legislator_id, r.nome) for r in good.collect()) == [(1, "A"), (2, "B")]
    assert good.filter("legislator_id = 1").first().data_nascimento == dt.date(1970, 5, 1)
    assert bad.count() == 4


def test_deputy_expenses_take_the_deputy_from_context(spark):
    body = json.dumps({"dados": [{"ano": 2024, "mes": 2, "valorLiquido": 10.5, "valorDocumento": "12.00"}]})
    good, bad = P.flatten_deputy_expenses(_pages(spark, [body, body], [{"id": "77"}, {}]))
    rows = good.collect()
    assert [(r.legislator_id, r.valor_liquido, r.valor_documento) for r in rows] == [(77, "10.5", Decimal("12.00"))]
    assert bad.count() == 1


def test_roll_calls_concatenate_pages_in_order(spark):
    headers = _pages(spark, [json.dumps({"dados": [
        {"id": "R1", "dataHoraRegistro": "", "data": "2024-03-01", "descricao": "d",
         "uriProposicaoPrincipal": "https://x.example.org/proposicoes/123"},
        {"id": "R2", "dataHoraRegistro": "2024-03-02T10:00:00", "proposicaoObjeto": {"id": 9}}]})])
    votes = parse_pages(spark.createDataFrame(
        [(10, {"id_votacao": "R1"}, 2, json.dumps({"dados": [{"deputado_": {"id": 3}, "tipoVoto": "Não"}]})),
         (11, {"id_votacao": "R1"}, 1, json.dumps({"dados": [{"deputado_": {"id": 1}, "tipoVoto": "Sim"},
                                                             {"deputado_": {"id": 2}, "tipoVoto": "Sim"}]}))],
        "page_id long, context map<string,string>, page int, body string"))
    calls, _ = P.assemble_roll_calls(headers, votes)
    got = {r.id_votacao: r for r in calls.collect()}
    assert [v.legislator_id for v in got["R1"].votos] == [1, 2, 3]
    assert got["R1"].id_proposicao == 123 and got["R1"].data == dt.datetime(2024, 3, 1)
    assert got["R2"].votos == [] and got["R2"].id_proposicao == 9


def test_senators_lone_object_and_empty_strings(spark):
    one = {"IdentificacaoParlamentar": {"CodigoParlamentar": 5, "NomeParlamentar": "S", "EmailParlamentar": ""},
           "Mandato": {"PrimeiraLegislaturaDoMandato": {"DataInicio": "2023-02-01", "DataFim": "2031-01-31"}}}
    body = json.dumps({"ListaParlamentarEmExercicio": {"Parlamentares": {"Parlamentar": one}}})
    good, _ = P.flatten_senators(_pages(spark, [body]))
    r = good.collect()[0]
    assert (r.legislator_id, r.email, r.mandato_inicio) == (5, None, dt.date(2023, 2, 1))


def test_senate_votes_session_key_falls_back_only_when_absent(spark):
    votos = [{"SessaoPlenaria": {"CodigoSessao": "S1"}, "SiglaDescricaoVoto": "Sim"},
             {"SessaoPlenaria": {}, "CodigoSessaoVotacao": "S2", "SiglaDescricaoVoto": "P-NRV"},
             {"SessaoPlenaria": {"CodigoSessao": None}, "CodigoSessaoVotacao": "S3"}]
    body = json.dumps({"VotacaoParlamentar": {"Parlamentar": {"IdentificacaoParlamentar": {"CodigoParlamentar": 8},
                                                              "Votacoes": {"Votacao": votos}}}})
    good, bad = P.flatten_senate_votes(_pages(spark, [body]))
    assert sorted(r.id_votacao for r in good.collect()) == ["S1", "S2"]
    assert bad.count() == 1


def test_senate_expenses_alternative_keys_and_wrapper(spark):
    d1 = {"Ano": 2024, "Mes": 1, "ValorDespesa": "1.234,56", "CnpjCpf": "", "CNPJCPF": "123", "Documento": "D1"}
    d2 = {"Ano": 2024, "Mes": 2, "Valor": "10,00", "CnpjCpf": "456", "NumeroDocumento": "D2"}
    d3 = {"Ano": 2024, "Mes": 3, "ValorDespesa": None, "Valor": "99,00"}
    wrapped = json.dumps({"DespesasParlamentar": {"Parlamentar": {"IdentificacaoParlamentar": {"CodigoParlamentar": 4},
                                                                  "Despesas": {"Despesa": [d1, d2]}}}})
    bare = json.dumps({"Parlamentar": {"Despesas": {"Despesa": d3}}})
    good, _ = P.flatten_senate_expenses(_pages(spark, [wrapped, bare], [{}, {"id": "6"}]))
    got = {r.mes: r for r in good.collect()}
    assert (got[1].valor, got[1].cnpj_cpf_fornecedor, got[1].numero_documento) == (Decimal("1234.56"), "123", "D1")
    assert (got[2].valor, got[2].cnpj_cpf_fornecedor, got[2].numero_documento) == (Decimal("10.00"), "456", "D2")
    assert (got[3].legislator_id, got[3].valor) == (6, None)


def test_contracts_two_spellings_and_defaults(spark):
    # made-up contracts for the test
    body = json.dumps([
        {"numero": "C1", "unidadeGestora": {"nome": "Órgão"}, "objetoContrato": "obra", "valorInicial": 10,
         "dataAssinatura": "", "dataInicioVigencia": "2024-01-05", "fornecedor": {"cnpjCpf": "1", "nome": "F"}},
        {"id": "C2", "orgao": {"descricao": "Outro"}, "objeto": "x", "contratado": {"codigoFormatado": "2"}},
        {"numero": None, "id": "C3"}])
    good, bad = P.flatten_contracts(_pages(spark, [body]))
    got = {r.numero: r for r in good.collect()}
    assert set(got) == {"C1", "C2"} and bad.count() == 1
    assert (got["C1"].orgao, got["C1"].objeto, got["C1"].data_assinatura) == ("Órgão", "obra", dt.date(2024, 1, 5))
    assert (got["C2"].orgao, got["C2"].valor, got["C2"].cnpj_contratado) == ("Outro", Decimal("0.00"), "2")

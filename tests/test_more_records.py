"""Registry establishments, transparency-portal records, bills, caucuses
and campaign expenses on hand-built rows and pages."""

import datetime as dt
import json
from decimal import Decimal

from pyspark.sql import functions as F

from civiclens.operators import elections as EL
from civiclens.operators import payloads as P
from civiclens.operators import registry as R
from civiclens.operators import transparency as T
from civiclens.sources.api_pages import parse_pages
from civiclens.sources.tables import SEQ

EST_COLS = ["cnpj_basico", "cnpj_ordem", "cnpj_dv", "situacao_cadastral", "data_situacao_cadastral",
            "cnae_fiscal_principal", "cnae_fiscal_secundaria", "tipo_logradouro", "logradouro", "municipio", "uf",
            "cep"]


def _pages(spark, bodies, contexts=None):
    contexts = contexts or [{}] * len(bodies)
    rows = [(i, c, 1, b) for i, (b, c) in enumerate(zip(bodies, contexts))]
    return parse_pages(spark.createDataFrame(rows, "page_id long, context map<string,string>, page int, body string"))


def test_establishments_to_company_enrichment(spark):
    rows = [("12345678", "0001", "90", "02", "20200131", "4711301", "4712100, ,5611201,", "RUA", "DAS FLORES",
             "SAO PAULO", "SP", "01000000"),
            ("12345678", "0002", "71", "08", "00000000", "4711302", "", "AV", None, "CAMPINAS", "SP", "0"),
            ("87654321", None, "10", "02", "", "", None, None, None, None, None, None)]
    df = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in EST_COLS)) \
        .withColumn(SEQ, F.monotonically_increasing_id())
    est, bad = R.ingest_establishments(df)
    got = {r.cnpj_ordem: r for r in est.collect()}
    assert list(got["0001"].cnaes_secundarios) == ["4712100", "5611201"]
    assert got["0001"].logradouro == "RUA DAS FLORES" and got["0001"].data_situacao == dt.date(2020, 1, 31)
    assert got["0002"].logradouro is None and got["0002"].data_situacao is None and got["0002"].cep is None
    assert bad.count() == 1
    enr = R.conform_establishments(est)
    assert sorted(r.cnpj for r in enr.collect()) == ["12345678000190", "12345678000271"]
    companies = spark.createDataFrame([("12345678", "ACME"), ("11111111", "SEM FILIAL")],
                                      "cnpj_basico string, razao_social string")
    out = {r.cnpj_basico: r for r in R.enrich_companies(companies, enr).collect()}
    assert out["12345678"].municipio == "CAMPINAS" and out["12345678"].cnae_principal == "4711302"
    assert out["11111111"].municipio is None


def test_amendments_author_shapes_and_links(spark):
    # made-up amendments, names and ids for the test
    body = json.dumps([
        {"codigoEmenda": "E1", "autor": {"nome": "Ana Lima"}, "valorPago": "1.000,50", "valorEmpenhado": 2000,
         "nomeFuncao": "Saúde", "beneficiario": {"nome": "", "codigoFormatado": "12.345.678/0001-90"}},
        {"numero": "E2", "autor": "BRUNO REIS", "ano": 2023, "localidade": {"nome": "Natal"}},
        {"autor": "sem numero"}])
    ems, bad = T.flatten_amendments(_pages(spark, [body], [{"ano": "2024"}]))
    got = {r.numero: r for r in ems.collect()}
    assert (got["E1"].autor, got["E1"].valor_pago, got["E1"].ano, got["E1"].funcao) == \
        ("Ana Lima", Decimal("1000.50"), 2024, "Saúde")
    assert got["E1"].beneficiario_nome is None
    assert (got["E2"].autor, got["E2"].valor_pago, got["E2"].ano, got["E2"].localidade) == \
        ("BRUNO REIS", Decimal("0.00"), 2023, "Natal")
    assert bad.count() == 1
    stored, authorships = T.conform_amendments(ems, "fixture-salt")
    e1 = stored.filter("numero = 'E1'").first()
    assert e1.beneficiario_cnpj_basico == "12345678" and len(e1.beneficiario_hash) == 64
    batch = spark.createDataFrame([("camara", "1", "Ana Lima", 1)], "source string, id_externo string, nome string, o int")
    stored_off = spark.createDataFrame([("camara", "2", "Bruno Réis")], "source string, id_externo string, nome string")
    edges, unresolved = T.amendment_edges(authorships, batch, stored_off, ["source", "id_externo"], F.col("o"))
    assert sorted((r.id_externo, r.emenda_numero) for r in edges.collect()) == [("1", "E1"), ("2", "E2")]
    assert unresolved.count() == 0


def test_sanctions_flags_and_persons(spark):
    # made-up sanctioned parties for the test
    body = json.dumps([
        {"sancionado": {"cnpjCpf": "526.018.159-08", "nome": "Pessoa"}, "tipoSancao": {"descricaoResumida": "Inidônea"},
         "orgaoSancionador": {"descricao": "Ministério"}, "dataInicioSancao": "01/02/2020", "dataFimSancao": "Sem data"},
        {"pessoa": {"codigoFormatado": "12345678000190", "razaoSocial": "Empresa"}, "tipoSancao": "",
         "fundamentacaoLegal": "Lei 8.666", "dataInicio": "2021-03-04"},
        {"sancionado": {"cnpjCpf": "123"}, "tipoSancao": "X"},
        {"sancionado": {"cnpjCpf": "52601815908"}, "dataInicioSancao": "ontem"}])
    ceis, bad = T.flatten_sanctions(_pages(spark, [body]))
    got = {r.pos: r for r in ceis.collect()}
    assert (got[0].tipo_sancao, got[0].orgao_sancionador, got[0].data_inicio, got[0].data_fim) == \
        ("Inidônea", "Ministério", dt.date(2020, 2, 1), None)
    assert (got[1].tipo_sancao, got[1].nome, got[1].data_inicio) == ("Lei 8.666", "Empresa", dt.date(2021, 3, 4))
    assert bad.count() == 1
    flags, errors = T.conform_sanctions(ceis, "fixture-salt")
    assert flags.count() == 2 and errors.count() == 1
    persons = spark.createDataFrame([("2b6b10a74fd4ff0fe3a19ebbbc25d3d98eab353c1c32018322ffea567d5ff1de", "Nome Real"),
                                     ("f" * 64, "Outra")], "cpf_hash string, nome string")
    out = {r.cpf_hash: r for r in T.flag_sanctioned(persons, flags).collect()}
    assert len(out) == 3
    real = out["2b6b10a74fd4ff0fe3a19ebbbc25d3d98eab353c1c32018322ffea567d5ff1de"]
    assert (real.nome, real.sancionado, real.tipo_sancao) == ("Nome Real", True, "Inidônea")
    assert out["f" * 64].sancionado is False


def test_card_transactions(spark):
    body = json.dumps([{"portador": {"cpfFormatado": "***.123.456-**", "nome": "P"}, "valorTransacao": "12,50",
                        "data": "2024-05-06", "estabelecimento": {"nome": "Loja", "cnpj": "1"}},
                       {"portador": {"cpf": "9"}, "valor": None}])
    tx, _ = T.flatten_card_transactions(_pages(spark, [body]))
    got = {r.pos: r for r in tx.collect()}
    assert (got[0].cpf_portador, got[0].valor, got[0].data, got[0].estabelecimento) == \
        ("***.123.456-**", Decimal("12.50"), dt.date(2024, 5, 6), "Loja")
    assert got[1].valor == Decimal("0.00")


def test_bills_of_both_houses(spark):
    chamber = json.dumps({"dados": [{"id": 10, "siglaTipo": "PL", "numero": 5, "ano": 2023, "ementa": "a"},
                                    {"id": 11, "siglaTipo": "PL", "ano": 2023}]})
    wrapped = json.dumps({"ListaMateriasTramitando": {"Materias": {"Materia": [
        {"IdentificacaoMateria": {"CodigoMateria": "900", "SiglaSubtipoMateria": "PL", "NumeroMateria": "00005",
                                  "AnoMateria": "2023"}, "Ementa": "b"},
        {"IdentificacaoMateria": {"CodigoMateria": "901", "SiglaSubtipoMateria": "PEC", "AnoMateria": "2024"}}]}}})
    bare = json.dumps({"Materias": {"IdentificacaoMateria": {"CodigoMateria": "902", "NumeroMateria": "x12",
                                                             "AnoMateria": "2024"}}})
    c, c_bad = P.flatten_bills(_pages(spark, [chamber]))
    s, s_bad = P.flatten_senate_bills(_pages(spark, [wrapped, bare]))
    assert [r.id for r in c.collect()] == [10] and c_bad.count() == 1
    assert sorted((r.codigo, r.numero) for r in s.collect()) == [("900", 5), ("901", 0)] and s_bad.count() == 1
    bills = {(r.tipo, r.numero, r.ano): r for r in P.conform_bills(c, s).collect()}
    assert bills[("PL", 5, 2023)].source == "camara" and bills[("PEC", 0, 2024)].source == "senado"


def test_caucuses_drop_null_and_zero_members(spark):
    headers = _pages(spark, [json.dumps({"dados": [{"id": 1, "titulo": "Frente A"}, {"id": 2, "titulo": "B"}]})])
    members = _pages(spark, [json.dumps({"dados": [{"id": 7}, {"id": 0}, {"id": None}, {"id": 3}]})],
                     [{"id_frente": "1"}])
    got = {r.id: list(r.membros) for r in P.assemble_caucuses(headers, members).collect()}
    assert got == {1: [7, 3], 2: []}


def test_campaign_expenses_of_federal_candidates(spark):
    rows = spark.createDataFrame(
        [("1", 2022, "2022", "1.500,00", "Publicidade", "Gráfica", "12345678000190", "05/09/2022", "folhetos"),
         ("1", 2022, "#NULO#", "10,00", "#NULO#", "X", "1", "05/09/2022", "d"),
         ("2", 2022, "2022", "10,00", "Publicidade", "Y", "1", "05/09/2022", "d"),
         ("1", 2022, "2022", "5,00", "Outros", "Z", "1", "31/02/2022", "d"),
         ("1", 2022, "2022", "5,00", "Outros", "Z", "1", "ontem", "d")],
        "sq_candidato string, dump_year int, ano_eleicao string, vr_despesa_contratada string, "
        "ds_origem_despesa string, nm_fornecedor string, nr_cpf_cnpj_fornecedor string, dt_despesa string, "
        "ds_despesa string")
    sets = spark.createDataFrame([(2022, "1")], "_year int, _sq string")
    got = EL.ingest_campaign_expenses(rows, sets).collect()
    assert sorted((r.valor, r.data_despesa) for r in got) == [(Decimal("5.00"), None),
                                                              (Decimal("1500.00"), dt.date(2022, 9, 5))]

"""Landed API pages of the chamber, the senate and the transparency portal
flattened into raw records.

Pages are rows ``(page_id, context map<string,string>, page, doc)`` where
``doc`` is the body parsed as VARIANT. Two fallbacks are used, as the
sources need them: ``or_empty`` falls back when a value is absent, null or
the empty string; ``or_absent`` falls back only when the key is absent (a
JSON null stays null). An element that cannot be read (not an object, or
no usable id) goes to the quarantine on its own; the rest of its page
stays.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civiclens.functions.numbers import parse_number
from civiclens.sources.api_pages import as_array, shape


def get(v: Column | str, path: str, type_: str = "string") -> Column:
    return F.try_variant_get(v, path, type_)


def or_empty(*cols: Column) -> Column:
    """The first value that is neither null nor ''."""
    return F.coalesce(*[F.nullif(c, F.lit("")) for c in cols])


def or_absent(v: Column | str, paths: Sequence[str], type_: str = "string") -> Column:
    """The value at the first path whose key is present (a JSON null is
    present and gives null)."""
    out = get(v, paths[-1], type_)
    for p in reversed(paths[:-1]):
        out = F.when(get(v, p, "variant").isNotNull(), get(v, p, type_)).otherwise(out)
    return out


def as_text(v: Column) -> Column:
    """A value as text: a number's digits or a string as it is."""
    return F.try_variant_get(v, "$", "string")


def money(v: Column) -> Column:
    """An amount sent as a number or as text in either number dialect."""
    return parse_number(as_text(v), "auto")


def object_or_text(v: Column, fields: Sequence[str]) -> Column:
    """A value that is an object (first present field of ``fields``) or a
    plain string."""
    return F.when(shape(v) == "OBJECT", F.coalesce(*[get(v, f"$.{f}") for f in fields])) \
        .when(shape(v) == "STRING", get(v, "$"))


def first_value(*values: Column) -> Column:
    """The first value that is there and is no JSON null."""
    return F.coalesce(*[F.when(~F.is_variant_null(v), v) for v in values])


def _elements(pages: DataFrame, path: str, keep: Sequence[str] = ("page_id", "context", "page")) -> DataFrame:
    """One row per element at ``path`` (an array, or one object as a list
    of one), with its position ``pos``; pages whose body is not JSON give
    nothing here and are reported by ``bad_bodies``."""
    return pages.filter(F.col("doc").isNotNull()).select(
        *keep, F.posexplode(as_array(get("doc", path, "variant"))).alias("pos", "e"))


def bad_bodies(pages: DataFrame) -> DataFrame:
    return pages.filter(F.col("doc").isNull()).select(
        "page_id", F.lit(None).cast("int").alias("pos"), F.lit("corpo nao e JSON").alias("reason"))


def _split(rows: DataFrame, ok: Column, reason: str, cols: Sequence[Column | str]) -> tuple[DataFrame, DataFrame]:
    flagged = rows.withColumn("_ok", F.coalesce(ok, F.lit(False)))
    good = flagged.filter("_ok").select(*cols)
    bad = flagged.filter(~F.col("_ok")).select("page_id", "pos", F.lit(reason).alias("reason"))
    return good, bad


def flatten_deputies(pages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Chamber deputy listings (``dados[]``): ``(deputado, quarantine)``.
    An element without a numeric id is quarantined alone."""
    e = _elements(pages, "$.dados")
    fields = [get("e", "$.id", "bigint").alias("legislator_id"), get("e", "$.nome").alias("nome"),
              get("e", "$.nomeCivil").alias("nome_civil"), get("e", "$.cpf").alias("cpf"),
              get("e", "$.siglaPartido").alias("sigla_partido"), get("e", "$.siglaUf").alias("sigla_uf"),
              get("e", "$.idLegislatura", "int").alias("id_legislatura"), get("e", "$.urlFoto").alias("url_foto"),
              get("e", "$.email").alias("email"),
              F.try_to_date(get("e", "$.dataNascimento"), "yyyy-MM-dd").alias("data_nascimento"),
              get("e", "$.sexo").alias("sexo")]
    ok = (shape(F.col("e")) == "OBJECT") & get("e", "$.id", "bigint").isNotNull()
    good, bad = _split(e, ok, "elemento sem id numerico", ["page_id", "pos", *fields])
    return good, bad.unionByName(bad_bodies(pages))


def flatten_deputy_expenses(pages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Chamber expense pages (``dados[]``); the deputy id comes from the
    request context ``id``. Amounts stay as delivered text."""
    e = _elements(pages, "$.dados")
    dep = F.col("context")["id"].try_cast("bigint")
    fields = [dep.alias("legislator_id"), get("e", "$.ano", "int").alias("ano"), get("e", "$.mes", "int").alias("mes"),
              get("e", "$.tipoDespesa").alias("tipo_despesa"),
              get("e", "$.valorDocumento", "decimal(18,2)").alias("valor_documento"),
              get("e", "$.valorLiquido").alias("valor_liquido"),
              get("e", "$.valorGlosa", "decimal(18,2)").alias("valor_glosa"),
              get("e", "$.cnpjCpfFornecedor").alias("cnpj_cpf_fornecedor"),
              get("e", "$.nomeFornecedor").alias("nome_fornecedor"),
              get("e", "$.numDocumento").alias("numero_documento"), get("e", "$.urlDocumento").alias("url_documento")]
    ok = (shape(F.col("e")) == "OBJECT") & dep.isNotNull()
    good, bad = _split(e, ok, "elemento invalido ou deputado ausente", ["page_id", "pos", *fields])
    return good, bad.unionByName(bad_bodies(pages))


def _last_uri_segment_id(uri: Column) -> Column:
    return F.regexp_extract(uri, r"/(\d+)/?$", 1).try_cast("bigint")


def assemble_roll_calls(header_pages: DataFrame, vote_pages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Chamber roll calls: ``(votacao, quarantine)``.

    Headers (``dados[]``) give the id, the time (``dataHoraRegistro``, else
    ``data``), the description and the bill (the nested object's id, else
    the last segment of ``uriProposicaoPrincipal``). Vote pages carry the
    roll call in context ``id_votacao`` and list ``deputado_.id`` and
    ``tipoVoto``; a roll call's votes are concatenated in (page, position)
    order. A roll call without vote pages keeps an empty vote list.
    """
    h = _elements(header_pages, "$.dados")
    hdr_fields = [get("e", "$.id").alias("id_votacao"),
                  F.coalesce(F.try_to_timestamp(or_empty(get("e", "$.dataHoraRegistro"))),
                             F.try_to_timestamp(get("e", "$.data"))).alias("data"),
                  get("e", "$.descricao").alias("descricao"),
                  F.coalesce(get("e", "$.proposicaoObjeto.id", "bigint"),
                             _last_uri_segment_id(get("e", "$.uriProposicaoPrincipal"))).alias("id_proposicao")]
    headers, bad_h = _split(h, (shape(F.col("e")) == "OBJECT") & or_empty(get("e", "$.id")).isNotNull(),
                            "cabecalho sem id", ["page_id", "pos", *hdr_fields])
    v = _elements(vote_pages, "$.dados")
    vote_fields = [F.col("context")["id_votacao"].alias("id_votacao"), "page", "pos",
                   get("e", "$.deputado_.id", "bigint").alias("legislator_id"), get("e", "$.tipoVoto").alias("voto")]
    votes, bad_v = _split(v, (shape(F.col("e")) == "OBJECT") & get("e", "$.deputado_.id", "bigint").isNotNull(),
                          "voto sem deputado", vote_fields)
    per_call = (votes.groupBy("id_votacao")
                .agg(F.sort_array(F.collect_list(F.struct("page", "pos", "legislator_id", "voto"))).alias("_v")))
    first_header = headers.groupBy("id_votacao").agg(
        F.min_by(F.struct("data", "descricao", "id_proposicao"), F.struct("page_id", "pos")).alias("_h"))
    out = first_header.join(per_call, "id_votacao", "left").select(
        "id_votacao", "_h.data", "_h.descricao", "_h.id_proposicao",
        F.coalesce(F.transform("_v", lambda x: F.struct(x["legislator_id"].alias("legislator_id"),
                                                        x["voto"].alias("voto"))),
                   F.array().cast("array<struct<legislator_id:bigint,voto:string>>")).alias("votos"))
    return out, bad_h.unionByName(bad_v).unionByName(bad_bodies(header_pages)).unionByName(bad_bodies(vote_pages))


def flatten_senators(pages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Senate listings: ``ListaParlamentarEmExercicio.Parlamentares.Parlamentar``
    is a list, or one object counting as a list of one. Empty optional
    strings become null; term dates come from the first legislature of the
    mandate."""
    e = _elements(pages, "$.ListaParlamentarEmExercicio.Parlamentares.Parlamentar")
    ident = "$.IdentificacaoParlamentar"
    leg = "$.Mandato.PrimeiraLegislaturaDoMandato"
    fields = [get("e", f"{ident}.CodigoParlamentar", "bigint").alias("legislator_id"),
              get("e", f"{ident}.NomeParlamentar").alias("nome"),
              or_empty(get("e", f"{ident}.NomeCompletoParlamentar")).alias("nome_civil"),
              get("e", f"{ident}.SexoParlamentar").alias("sexo"),
              get("e", f"{ident}.SiglaPartidoParlamentar").alias("sigla_partido"),
              get("e", f"{ident}.UfParlamentar").alias("sigla_uf"),
              or_empty(get("e", f"{ident}.UrlFotoParlamentar")).alias("url_foto"),
              or_empty(get("e", f"{ident}.EmailParlamentar")).alias("email"),
              F.try_to_date(get("e", f"{leg}.DataInicio"), "yyyy-MM-dd").alias("mandato_inicio"),
              F.try_to_date(get("e", f"{leg}.DataFim"), "yyyy-MM-dd").alias("mandato_fim")]
    ok = (shape(F.col("e")) == "OBJECT") & get("e", f"{ident}.CodigoParlamentar", "bigint").isNotNull()
    good, bad = _split(e, ok, "senador sem codigo", ["page_id", "pos", *fields])
    return good, bad.unionByName(bad_bodies(pages))


def flatten_senate_votes(pages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Senate vote pages: one record per senator and vote, keyed by the
    session code (``SessaoPlenaria.CodigoSessao``, or ``CodigoSessaoVotacao``
    when that key is absent), with the bill code carried along."""
    base = pages.filter(F.col("doc").isNotNull()).select(
        "page_id", "context", "page",
        get("doc", "$.VotacaoParlamentar.Parlamentar.IdentificacaoParlamentar.CodigoParlamentar", "bigint")
        .alias("legislator_id"),
        get("doc", "$.VotacaoParlamentar.Parlamentar.Votacoes.Votacao", "variant").alias("_list"))
    e = base.select("page_id", "page", "legislator_id", F.posexplode(as_array(F.col("_list"))).alias("pos", "e"))
    fields = ["legislator_id",
              or_absent("e", ["$.SessaoPlenaria.CodigoSessao", "$.CodigoSessaoVotacao"]).alias("id_votacao"),
              F.try_to_timestamp(get("e", "$.SessaoPlenaria.DataSessao")).alias("data"),
              get("e", "$.DescricaoVotacao").alias("descricao"),
              get("e", "$.Materia.Codigo", "bigint").alias("id_proposicao"),
              get("e", "$.DescricaoResultado").alias("resultado"),
              get("e", "$.SiglaDescricaoVoto").alias("voto")]
    ok = ((shape(F.col("e")) == "OBJECT") & F.col("legislator_id").isNotNull()
          & or_absent("e", ["$.SessaoPlenaria.CodigoSessao", "$.CodigoSessaoVotacao"]).isNotNull())
    good, bad = _split(e, ok, "votacao sem sessao ou senador", ["page_id", "page", "pos", *fields])
    return good, bad.unionByName(bad_bodies(pages))


def flatten_senate_expenses(pages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Senate expense pages, with or without the ``DespesasParlamentar``
    wrapper. Amount ``ValorDespesa`` (or ``Valor`` when absent), tax id
    ``CnpjCpf`` (or ``CNPJCPF`` when empty), document ``Documento`` (or
    ``NumeroDocumento`` when empty). The amount text is kept and also read
    in the dialect that accepts both '1234,56' and '1.234,56'."""
    lst = F.coalesce(get("doc", "$.DespesasParlamentar.Parlamentar.Despesas.Despesa", "variant"),
                     get("doc", "$.Parlamentar.Despesas.Despesa", "variant"))
    dep = F.coalesce(get("doc", "$.DespesasParlamentar.Parlamentar.IdentificacaoParlamentar.CodigoParlamentar",
                         "bigint"),
                     get("doc", "$.Parlamentar.IdentificacaoParlamentar.CodigoParlamentar", "bigint"),
                     F.col("context")["id"].try_cast("bigint"))
    base = pages.filter(F.col("doc").isNotNull()).select("page_id", dep.alias("legislator_id"), lst.alias("_l"))
    e = base.select("page_id", "legislator_id", F.posexplode(as_array(F.col("_l"))).alias("pos", "e"))
    amount = or_absent("e", ["$.ValorDespesa", "$.Valor"])
    fields = ["legislator_id", get("e", "$.Ano", "int").alias("ano"), get("e", "$.Mes", "int").alias("mes"),
              get("e", "$.TipoDespesa").alias("tipo_despesa"), amount.alias("valor_liquido"),
              parse_number(amount, "auto").alias("valor"),
              or_empty(get("e", "$.CnpjCpf"), get("e", "$.CNPJCPF")).alias("cnpj_cpf_fornecedor"),
              get("e", "$.Fornecedor").alias("nome_fornecedor"),
              or_empty(get("e", "$.Documento"), get("e", "$.NumeroDocumento")).alias("numero_documento")]
    ok = (shape(F.col("e")) == "OBJECT") & F.col("legislator_id").isNotNull()
    good, bad = _split(e, ok, "despesa sem senador", ["page_id", "pos", *fields])
    return good, bad.unionByName(bad_bodies(pages))


def flatten_contracts(pages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Transparency-portal contract pages (a top-level array). Two key
    spellings per field; the amount defaults to 0; the signing date falls
    back to the start of validity."""
    e = _elements(pages, "$")
    agency = first_value(get("e", "$.unidadeGestora", "variant"), get("e", "$.orgao", "variant"))
    supplier = first_value(get("e", "$.fornecedor", "variant"), get("e", "$.contratado", "variant"))
    amount = first_value(get("e", "$.valorInicial", "variant"), get("e", "$.valor", "variant"))
    numero = or_absent("e", ["$.numero", "$.id"])
    fields = [numero.alias("numero"),
              object_or_text(agency, ["nome", "descricao"]).alias("orgao"),
              or_empty(get("e", "$.objeto"), get("e", "$.objetoContrato")).alias("objeto"),
              F.coalesce(money(amount), F.lit(0).cast("decimal(18,2)")).alias("valor"),
              F.try_to_date(or_empty(get("e", "$.dataAssinatura"), get("e", "$.dataInicioVigencia")),
                            "yyyy-MM-dd").alias("data_assinatura"),
              F.try_to_date(or_empty(get("e", "$.dataFimVigencia"), get("e", "$.dataTerminoVigencia")),
                            "yyyy-MM-dd").alias("data_fim_vigencia"),
              or_absent(supplier, ["$.cnpjCpf", "$.codigoFormatado"]).alias("cnpj_contratado"),
              object_or_text(supplier, ["nome", "razaoSocial"]).alias("nome_contratado"),
              or_empty(get("e", "$.modalidadeLicitacao"), get("e", "$.modalidadeCompra")).alias("modalidade_licitacao")]
    ok = (shape(F.col("e")) == "OBJECT") & numero.isNotNull()
    good, bad = _split(e, ok, "contrato sem numero", ["page_id", "pos", *fields])
    return good, bad.unionByName(bad_bodies(pages))


def flatten_bills(pages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Chamber bill pages (``dados[]``): id, type, number, year and summary;
    status, theme and author are not in these pages and stay null."""
    e = _elements(pages, "$.dados")
    fields = [get("e", "$.id", "bigint").alias("id"), get("e", "$.siglaTipo").alias("tipo"),
              get("e", "$.numero", "int").alias("numero"), get("e", "$.ano", "int").alias("ano"),
              get("e", "$.ementa").alias("ementa"), F.lit(None).cast("string").alias("situacao"),
              F.lit(None).cast("string").alias("tema"), F.lit(None).cast("bigint").alias("id_autor")]
    ok = ((shape(F.col("e")) == "OBJECT") & get("e", "$.id", "bigint").isNotNull()
          & get("e", "$.numero", "int").isNotNull() & get("e", "$.ano", "int").isNotNull())
    good, bad = _split(e, ok, "proposicao sem id, numero ou ano", ["page_id", "pos", *fields])
    return good, bad.unionByName(bad_bodies(pages))


def flatten_senate_bills(pages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Senate bill pages: the list sits under an optional
    ``ListaMateriasTramitando`` wrapper, at ``Materias`` or
    ``Materias.Materia``. Zero-padded numbers become integers; an absent
    number is 0; an element whose number is not numeric is quarantined."""
    root = F.coalesce(get("doc", "$.ListaMateriasTramitando.Materias", "variant"), get("doc", "$.Materias", "variant"))
    lst = F.when(shape(root) == "OBJECT", F.coalesce(get(root, "$.Materia", "variant"), root)).otherwise(root)
    base = pages.filter(F.col("doc").isNotNull()).select("page_id", lst.alias("_l"))
    e = base.select("page_id", F.posexplode(as_array(F.col("_l"))).alias("pos", "e"))
    ident = "$.IdentificacaoMateria"
    num_text = get("e", f"{ident}.NumeroMateria")
    numero = F.when(num_text.isNull(), F.lit(0)).otherwise(num_text.try_cast("int"))
    fields = [get("e", f"{ident}.CodigoMateria").alias("codigo"), get("e", f"{ident}.SiglaSubtipoMateria").alias("tipo"),
              numero.alias("numero"), get("e", f"{ident}.AnoMateria").try_cast("int").alias("ano"),
              get("e", "$.Ementa").alias("ementa"), get("e", "$.SituacaoAtual").alias("situacao"),
              get("e", "$.Autor").alias("autor")]
    ok = (shape(F.col("e")) == "OBJECT") & numero.isNotNull() & get("e", f"{ident}.CodigoMateria").isNotNull()
    good, bad = _split(e, ok, "materia invalida", ["page_id", "pos", *fields])
    return good, bad.unionByName(bad_bodies(pages))


def assemble_caucuses(header_pages: DataFrame, member_pages: DataFrame) -> DataFrame:
    """Chamber caucuses (``dados[]``: id, titulo, idLegislatura) with the
    member ids of their member pages (context ``id_frente``); null and zero
    ids are dropped. A caucus without members keeps an empty list."""
    h = _elements(header_pages, "$.dados").select(
        get("e", "$.id", "bigint").alias("id"), get("e", "$.titulo").alias("titulo"),
        get("e", "$.idLegislatura", "int").alias("id_legislatura")).filter(F.col("id").isNotNull())
    m = _elements(member_pages, "$.dados").select(
        F.col("context")["id_frente"].try_cast("bigint").alias("id"), "page", "pos",
        get("e", "$.id", "bigint").alias("membro"))
    members = (m.filter(F.col("membro").isNotNull() & (F.col("membro") != 0))
               .groupBy("id").agg(F.sort_array(F.collect_list(F.struct("page", "pos", "membro"))).alias("_m")))
    return (h.dropDuplicates(["id"]).join(members, "id", "left")
            .select("id", "titulo", "id_legislatura",
                    F.coalesce(F.transform("_m", lambda x: x["membro"]), F.array().cast("array<bigint>"))
                    .alias("membros")))


def conform_bills(chamber: DataFrame, senate: DataFrame) -> DataFrame:
    """Bills of both houses as one table keyed by (tipo, numero, ano), the
    source id carried along; the senate has no theme. Of two rows with one
    key the chamber's comes first, then the higher source id."""
    c = chamber.select(F.lit("camara").alias("source"), F.col("id").cast("string").alias("id_externo"),
                       "tipo", "numero", "ano", "ementa", "tema", "situacao")
    s = senate.select(F.lit("senado").alias("source"), F.col("codigo").alias("id_externo"), "tipo", "numero",
                      "ano", "ementa", F.lit(None).cast("string").alias("tema"), "situacao")
    both = c.unionByName(s)
    keep = F.struct(F.when(F.col("source") == "camara", 1).otherwise(0), "id_externo")
    return (both.groupBy("tipo", "numero", "ano").agg(F.max_by(F.struct(*both.columns), keep).alias("b"))
            .select("b.*"))

"""Transparency-portal records: budget amendments, the sanctions register
and government card transactions, from landed pages to conformed rows,
hashed flags and graph edges."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civiclens.functions.dates import parse_br_date
from civiclens.functions.numbers import parse_number
from civiclens.functions.privacy import digits_only, hash_id, id_is_valid
from civiclens.operators.linking import resolve_by_name
from civiclens.operators.payloads import _elements, _split, bad_bodies, first_value, get, money, object_or_text, or_absent, or_empty
from civiclens.sources.api_pages import shape


def flatten_amendments(pages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Budget amendment pages (a top-level array): ``(emenda, quarantine)``.
    The author is an object's ``nome`` or a string; the paid amount
    defaults to 0; the year defaults to the request context; blank
    beneficiary fields are null."""
    e = _elements(pages, "$")
    numero = or_absent("e", ["$.codigoEmenda", "$.numero"])
    fields = [numero.alias("numero"),
              object_or_text(get("e", "$.autor", "variant"), ["nome"]).alias("autor"),
              get("e", "$.tipoEmenda").alias("tipo"),
              F.coalesce(get("e", "$.ano", "int"), F.col("context")["ano"].try_cast("int")).alias("ano"),
              money(get("e", "$.valorEmpenhado", "variant")).alias("valor_empenhado"),
              F.coalesce(money(get("e", "$.valorPago", "variant")), F.lit(0).cast("decimal(18,2)"))
              .alias("valor_pago"),
              or_empty(get("e", "$.funcao"), get("e", "$.nomeFuncao")).alias("funcao"),
              or_empty(get("e", "$.subfuncao"), get("e", "$.nomeSubfuncao")).alias("subfuncao"),
              or_empty(get("e", "$.beneficiario.nome")).alias("beneficiario_nome"),
              or_empty(get("e", "$.beneficiario.codigoFormatado"), get("e", "$.beneficiario.cnpjCpf"))
              .alias("beneficiario_cnpj_cpf"),
              or_empty(get("e", "$.localidadeDoGasto"), get("e", "$.localidade.nome")).alias("localidade")]
    ok = (shape(F.col("e")) == "OBJECT") & numero.isNotNull()
    good, bad = _split(e, ok, "emenda sem numero", ["page_id", "pos", *fields])
    return good, bad.unionByName(bad_bodies(pages))


def conform_amendments(amendments: DataFrame, salt: str) -> tuple[DataFrame, DataFrame]:
    """``(emendas, emenda_autorias)``. The beneficiary's id is kept as a
    hash and, for a 14-digit id, as its company root; an authorship row
    exists when the author is non-empty."""
    d = digits_only("beneficiario_cnpj_cpf")
    stored = amendments.select(
        "numero", "autor", "tipo", "ano", "valor_empenhado", "valor_pago", "funcao", "subfuncao", "localidade",
        "beneficiario_nome", hash_id("beneficiario_cnpj_cpf", salt, "cpf_or_cnpj").alias("beneficiario_hash"),
        F.when(F.length(d) == 14, F.substring(d, 1, 8)).alias("beneficiario_cnpj_basico"))
    authorships = (amendments.filter(F.trim(F.coalesce("autor", F.lit(""))) != "")
                   .select("numero", "autor").distinct())
    return stored, authorships


def amendment_edges(authorships: DataFrame, batch: DataFrame, stored: DataFrame, keys: Sequence[str],
                    batch_order: Column) -> tuple[DataFrame, DataFrame]:
    """AUTORIZOU edges official -> amendment through name resolution, the
    author text kept on the edge; ``(edges, unresolved)``."""
    r = resolve_by_name(authorships, "autor", batch, stored, keys, batch_order)
    edges = r.filter(F.col("oficial").isNotNull()).select(
        *[F.col(f"oficial.{k}").alias(k) for k in keys], F.col("numero").alias("emenda_numero"),
        F.col("autor").alias("autor_texto"), "via", "ambiguo")
    unresolved = r.filter(F.col("oficial").isNull()).select("numero", "autor")
    return edges, unresolved


def flatten_sanctions(pages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Sanctions register pages (a top-level array): ``(ceis, quarantine)``.
    The sanctioned party is ``sancionado`` or ``pessoa``; the sanction type
    is an object (its short description, else its portal description,
    else its text) or a string, falling back to the legal basis; dates are
    day/month/year with 'sem ...' markers as null."""
    e = _elements(pages, "$")
    party = first_value(get("e", "$.sancionado", "variant"), get("e", "$.pessoa", "variant"))
    kind_v = get("e", "$.tipoSancao", "variant")
    kind = F.when(shape(kind_v) == "OBJECT",
                  F.coalesce(get(kind_v, "$.descricaoResumida"), get(kind_v, "$.descricaoPortal"),
                             F.to_json(kind_v)))\
        .when(shape(kind_v) == "STRING", get(kind_v, "$"))
    start, start_ok = parse_br_date(or_empty(get("e", "$.dataInicioSancao"), get("e", "$.dataInicio")))
    end, end_ok = parse_br_date(or_empty(get("e", "$.dataFimSancao"), get("e", "$.dataFim")))
    fields = [or_absent(party, ["$.cnpjCpf", "$.codigoFormatado"]).alias("cnpj_cpf"),
              object_or_text(party, ["nome", "razaoSocial"]).alias("nome"),
              or_empty(kind, get("e", "$.fundamentacaoLegal")).alias("tipo_sancao"),
              object_or_text(get("e", "$.orgaoSancionador", "variant"), ["nome", "descricao"])
              .alias("orgao_sancionador"),
              start.alias("data_inicio"), end.alias("data_fim")]
    ok = (shape(F.col("e")) == "OBJECT") & start_ok & end_ok
    good, bad = _split(e, ok, "sancao invalida", ["page_id", "pos", *fields])
    return good, bad.unionByName(bad_bodies(pages))


def conform_sanctions(ceis: DataFrame, salt: str) -> tuple[DataFrame, DataFrame]:
    """``(ceis_flags, errors)``: one flag per sanction with the hashed id;
    an id that is not 11 or 14 digits is an error (reported without it)."""
    valid = id_is_valid("cnpj_cpf", "cpf_or_cnpj")
    flags = ceis.filter(valid).select(
        hash_id("cnpj_cpf", salt, "cpf_or_cnpj").alias("cpf_cnpj_hash"),
        F.when(F.length(digits_only("cnpj_cpf")) == 11, "cpf").otherwise("cnpj").alias("id_kind"),
        F.when(F.length(digits_only("cnpj_cpf")) == 14, F.left(digits_only("cnpj_cpf"), F.lit(8))).alias("empresa_cnpj"),
        "nome", "tipo_sancao", "orgao_sancionador", "data_inicio", "data_fim")
    errors = ceis.filter(~F.coalesce(valid, F.lit(False))).select(
        "page_id", "pos", F.lit("documento invalido").alias("reason"))
    return flags, errors


def flag_sanctioned(persons: DataFrame, flags: DataFrame) -> DataFrame:
    """Person nodes with the sanctioned flag, type and agency set by hash;
    flagged hashes without a node get one (named by the register). Dates
    are not carried."""
    # One whole sanction for each person: the latest, so that type and agency belong together.
    latest = F.struct(F.col("data_inicio"), F.col("tipo_sancao"), F.col("orgao_sancionador"))
    f = flags.groupBy(F.col("cpf_cnpj_hash").alias("cpf_hash")).agg(
        F.max(latest).alias("_s"), F.min("nome").alias("_nome_ceis"), F.lit(True).alias("_flagged")).select(
        "cpf_hash", "_s.tipo_sancao", "_s.orgao_sancionador", "_nome_ceis", "_flagged")
    j = persons.join(f, "cpf_hash", "full_outer")
    flagged = F.coalesce("_flagged", F.lit(False))
    return j.select(*[c for c in persons.columns if c not in ("cpf_hash", "nome")], "cpf_hash",
                    F.coalesce("nome", "_nome_ceis").alias("nome"), flagged.alias("sancionado"),
                    "tipo_sancao", "orgao_sancionador")


def flatten_card_transactions(pages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Government card transaction pages (a top-level array): holder,
    merchant, date and amount (default 0)."""
    e = _elements(pages, "$")
    holder = get("e", "$.portador", "variant")
    shop = get("e", "$.estabelecimento", "variant")
    fields = [or_absent(holder, ["$.cpf", "$.cpfFormatado"]).alias("cpf_portador"),
              object_or_text(holder, ["nome"]).alias("nome_portador"),
              F.coalesce(parse_number(or_absent("e", ["$.valorTransacao", "$.valor"]), "auto"),
                         F.lit(0).cast("decimal(18,2)")).alias("valor"),
              F.try_to_date(or_empty(get("e", "$.dataTransacao"), get("e", "$.data")), "yyyy-MM-dd").alias("data"),
              object_or_text(shop, ["nomeFantasia", "nome"]).alias("estabelecimento"),
              or_absent(shop, ["$.cnpj", "$.cnpjFormatado"]).alias("cnpj_estabelecimento")]
    ok = shape(F.col("e")) == "OBJECT"
    good, bad = _split(e, ok, "transacao invalida", ["page_id", "pos", *fields])
    return good, bad.unionByName(bad_bodies(pages))

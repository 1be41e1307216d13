"""Election dump rows (all strings) to typed candidate, asset and donation
records, restricted to federal candidates, and their conformed forms."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from civiclens.functions.categories import donor_class
from civiclens.functions.dates import parse_br_date
from civiclens.functions.numbers import parse_number
from civiclens.functions.privacy import digits_only, hash_id
from civiclens.functions.text import clean_sentinel, strip_ws
from civiclens.operators.merge import first_per_key
from civiclens.sources.tables import SEQ

FEDERAL_OFFICES = ["DEPUTADO FEDERAL", "SENADOR"]
OFFICE_NAMES = {"DEPUTADO FEDERAL": "Deputado Federal", "SENADOR": "Senador"}


def clean_strings(df: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Election null markers read as null in every string column but ``keep``."""
    return df.select(*[clean_sentinel(F.col(f.name)).alias(f.name)
                       if isinstance(f.dataType, StringType) and f.name not in keep else F.col(f.name)
                       for f in df.schema.fields])


def election_year(year_text: str = "ano_eleicao", dump_year: str = "dump_year"):
    """The election year as an integer; null, non-numeric or 0 fall back to
    the dump's year."""
    y = F.col(year_text).try_cast("int")
    return F.when(y.isNull() | (y == 0), F.col(dump_year)).otherwise(y)


def ingest_candidates(candidates: DataFrame) -> DataFrame:
    """Federal deputy and senator candidates, elected or not, with sequence
    id, name and CPF present. Carries ``_seq`` when the input does."""
    c = clean_strings(candidates)
    office = F.upper(F.col("ds_cargo"))
    kept = c.filter(office.isin(*FEDERAL_OFFICES) & F.col("sq_candidato").isNotNull()
                    & F.col("nm_candidato").isNotNull() & F.col("nr_cpf_candidato").isNotNull())
    extra = [SEQ] if SEQ in candidates.columns else []
    return kept.select(
        "sq_candidato", election_year().alias("ano_eleicao"), F.col("nm_candidato").alias("nome"),
        F.col("nr_cpf_candidato").alias("cpf"), F.col("nr_candidato").alias("numero_candidato"),
        office.alias("cargo"), F.col("sg_partido").alias("sigla_partido"), F.col("sg_uf").alias("sigla_uf"),
        F.col("ds_situacao_candidatura").alias("situacao"), F.col("ds_sit_tot_turno").alias("resultado"),
        "dump_year", *extra)


def candidate_sets(cands: DataFrame) -> DataFrame:
    """Distinct (year, sequence id) of kept candidates."""
    return cands.select(F.col("ano_eleicao").alias("_year"), F.col("sq_candidato").alias("_sq")).distinct()


def restrict_to_candidates(facts: DataFrame, sets: DataFrame, year: str = "dump_year",
                           sq: str = "sq_candidato") -> DataFrame:
    """Facts whose sequence id is in the candidate set of their year. A
    year without any candidate keeps every fact that has an id.

    The facts are read once and joined to the set and to its years, both
    without repeats; adaptive execution broadcasts them once their size is
    known.
    """
    key = strip_ws(F.col(sq))
    f = facts.withColumn("_year", F.col(year)).withColumn("_sq", key).filter(F.col("_sq").isNotNull())
    f = f.join(sets.distinct().withColumn("_listed", F.lit(True)), ["_year", "_sq"], "left")
    f = f.join(sets.select("_year").distinct().withColumn("_known", F.lit(True)), "_year", "left")
    return f.filter("_listed or _known is null").drop("_year", "_sq", "_listed", "_known")


def ingest_assets(assets: DataFrame, sets: DataFrame) -> DataFrame:
    a = clean_strings(assets, keep=("vr_bem_candidato",))
    a = restrict_to_candidates(a, sets)
    valor = parse_number("vr_bem_candidato", "strict")
    extra = [SEQ] if SEQ in assets.columns else []
    return (a.withColumn("valor", valor)
            .filter(F.col("valor").isNotNull() & F.col("ds_tipo_bem_candidato").isNotNull())
            .select("sq_candidato", election_year().alias("ano_eleicao"),
                    F.col("ds_tipo_bem_candidato").alias("tipo_bem"), F.col("ds_bem_candidato").alias("descricao"),
                    "valor", *extra))


def ingest_donations(donations: DataFrame, sets: DataFrame) -> DataFrame:
    d = clean_strings(donations, keep=("vr_receita",))
    d = restrict_to_candidates(d, sets)
    date, ok = parse_br_date("dt_receita")
    extra = [SEQ] if SEQ in donations.columns else []
    return (d.withColumn("valor", parse_number("vr_receita", "strict"))
            .withColumn("_ok", ok)
            .filter(F.col("valor").isNotNull() & F.col("nm_doador").isNotNull() & F.col("_ok"))
            .select("sq_candidato", election_year().alias("ano_eleicao"), "valor",
                    F.col("nm_doador").alias("nome_doador"), F.col("nr_cpf_cnpj_doador").alias("cpf_cnpj_doador"),
                    donor_class("ds_origem_receita").alias("tipo_doador"), date.alias("data_receita"),
                    F.col("ds_receita").alias("descricao"), *extra))


def conform_candidates(cands: DataFrame, salt: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Officials from kept candidates: ``(officials, parties, errors)``.

    The first row per sequence id wins; then a CPF without 11 digits or a
    state code longer than two characters makes it an error. Errors carry
    the id and reason, never the CPF.
    """
    first = first_per_key(cands, ["sq_candidato"], F.col(SEQ))
    cpf_bad = F.length(digits_only("cpf")) != 11
    uf_bad = F.coalesce(F.length(strip_ws("sigla_uf")) > 2, F.lit(False))
    reason = F.when(cpf_bad, "cpf invalido").when(uf_bad, "uf length > 2")
    first = first.withColumn("_reason", reason)
    ok = first.filter(F.col("_reason").isNull())
    officials = ok.select(
        F.lit("tse").alias("source"), F.col("sq_candidato").alias("id_externo"), "nome",
        F.create_map(*[F.lit(x) for kv in OFFICE_NAMES.items() for x in kv])[F.col("cargo")].alias("cargo"),
        F.col("sigla_uf").alias("uf"), F.col("sigla_partido").alias("partido_sigla"), "ano_eleicao",
        hash_id("cpf", salt, "cpf").alias("cpf_hash"))
    parties = (officials.filter(F.col("partido_sigla").isNotNull())
               .select(F.col("partido_sigla").alias("sigla")).distinct()
               .withColumn("nome", F.col("sigla")))
    errors = first.filter(F.col("_reason").isNotNull()).select(
        F.lit("tse").alias("source"), F.col("sq_candidato").alias("id_externo"),
        F.col("_reason").alias("reason"))
    return officials, parties, errors


def conform_assets(assets: DataFrame) -> DataFrame:
    extra = [SEQ] if SEQ in assets.columns else []
    return assets.select(F.col("sq_candidato").alias("mandatario_id_externo"),
                         strip_ws("tipo_bem").alias("tipo"), strip_ws("descricao").alias("descricao"),
                         F.col("valor").alias("valor_declarado"), "ano_eleicao", *extra)


def conform_donations(donations: DataFrame, salt: str) -> tuple[DataFrame, DataFrame]:
    """Stored donations with hashed donor ids, and donor person rows.

    An invalid donor id keeps the donation with a null hash. Person rows:
    one per hash of a natural-person donor with an 11-digit id, named by
    its first donation in table order.
    """
    n_digits = F.length(digits_only("cpf_cnpj_doador"))
    extra = [SEQ] if SEQ in donations.columns else []
    out = donations.select(
        F.col("sq_candidato").alias("mandatario_id_externo"), "valor", F.col("data_receita").alias("data"),
        F.col("ano_eleicao").alias("eleicao_ano"), F.col("tipo_doador").alias("origem"),
        F.col("nome_doador").alias("doador_nome"),
        hash_id("cpf_cnpj_doador", salt, "cpf_or_cnpj").alias("doador_cpf_cnpj_hash"),
        (n_digits == 11).alias("_cpf_id"), *extra)
    pf = out.filter((F.col("origem") == "PF") & F.col("_cpf_id"))
    persons = (pf.groupBy(F.col("doador_cpf_cnpj_hash").alias("cpf_hash"))
               .agg(F.min_by("doador_nome", F.col(SEQ)).alias("nome"))
               .withColumn("tipo", F.lit("Doador")))
    return out, persons


def ingest_campaign_expenses(rows: DataFrame, sets: DataFrame) -> DataFrame:
    """Campaign expenses of each dump year's federal candidates that have a
    contracted amount and an origin; the date is day/month/year."""
    d = clean_strings(rows, keep=("vr_despesa_contratada",))
    d = restrict_to_candidates(d, sets)
    date, ok = parse_br_date("dt_despesa")
    extra = [SEQ] if SEQ in rows.columns else []
    return (d.withColumn("valor", parse_number("vr_despesa_contratada", "strict")).withColumn("_ok", ok)
            .filter(F.col("valor").isNotNull() & F.col("ds_origem_despesa").isNotNull() & F.col("_ok"))
            .select("sq_candidato", election_year().alias("ano_eleicao"), "valor",
                    F.col("ds_origem_despesa").alias("tipo_despesa"), F.col("nm_fornecedor").alias("nome_fornecedor"),
                    F.col("nr_cpf_cnpj_fornecedor").alias("cnpj_cpf_fornecedor"), date.alias("data_despesa"),
                    F.col("ds_despesa").alias("descricao"), *extra))

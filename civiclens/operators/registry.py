"""Company registry rows (all strings): validated companies and partners,
hashed partner ids, person-company links."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civiclens.functions.categories import company_size
from civiclens.functions.dates import parse_compact_date
from civiclens.functions.numbers import parse_number
from civiclens.functions.privacy import digits_only, hash_id
from civiclens.functions.text import REGISTRY_NULLS, clean_sentinel, strip_ws
from civiclens.sources.tables import SEQ

COMPANY_COLUMNS = ["cnpj_basico", "razao_social", "natureza_juridica", "qualificacao_responsavel",
                   "capital_social", "porte"]


def _optional(c):
    return clean_sentinel(F.col(c), REGISTRY_NULLS)


def _present(c):
    s = strip_ws(c)
    return s.isNotNull() & (s != "")


def ingest_companies(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(companies, rejected)``: root, name and legal nature required."""
    ok = _present("cnpj_basico") & _present("razao_social") & _present("natureza_juridica")
    extra = [c for c in (SEQ, "source_file") if c in rows.columns]
    r = rows.withColumn("_ok", ok)
    companies = r.filter("_ok").select(
        strip_ws("cnpj_basico").alias("cnpj_basico"), strip_ws("razao_social").alias("razao_social"),
        strip_ws("natureza_juridica").alias("natureza_juridica"),
        _optional("qualificacao_responsavel").alias("qualificacao_responsavel"),
        parse_number(strip_ws("capital_social"), "strict").alias("capital_social"),
        company_size("porte_empresa").alias("porte"), *extra)
    rejected = r.filter(~F.col("_ok")).select(*extra, F.lit("campo obrigatorio ausente").alias("reason"))
    return companies, rejected


def entry_date():
    s = strip_ws("data_entrada_sociedade")
    blank = s.isNull() | (s == "") | (s == "00000000")
    d = parse_compact_date(s)
    return F.when(~blank, d), blank | d.isNotNull()


def partner_is_complete() -> Column:
    """Whether a partner row has its company root, name and a known kind."""
    kind = strip_ws("identificador_socio").try_cast("int")
    return _present("cnpj_basico") & _present("nome_socio") & F.coalesce(kind.isin(1, 2, 3), F.lit(False))


def ingest_partners(rows: DataFrame) -> DataFrame:
    kind = strip_ws("identificador_socio").try_cast("int")
    ok = partner_is_complete()
    date, date_ok = entry_date()
    extra = [SEQ] if SEQ in rows.columns else []
    return rows.filter(ok).select(
        strip_ws("cnpj_basico").alias("cnpj_basico"), kind.alias("tipo_socio"),
        strip_ws("nome_socio").alias("nome_socio"), _optional("cnpj_cpf_socio").alias("cpf_cnpj_socio"),
        _optional("qualificacao_socio").alias("qualificacao"), date.alias("data_entrada"), date_ok.alias("date_ok"),
        _optional("representante_legal").alias("representante_legal"),
        F.lit(None).cast("decimal(6,2)").alias("percentual_capital"), *extra)


def conform_partners(partners: DataFrame, salt: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """``(links, persons, errors)`` from ingested partners.

    Kind 2 (person) with an 11-digit id links by CPF hash; with another
    non-empty id it is an error. Kind 1 (company) with a 14-digit id links
    by CNPJ hash; other company ids are dropped. Foreign partners and rows
    without an id give nothing. Errors hold no raw id.
    """
    n = F.length(digits_only("cpf_cnpj_socio"))
    has_id = F.col("cpf_cnpj_socio").isNotNull()
    person = (F.col("tipo_socio") == 2) & has_id & (n == 11)
    company = (F.col("tipo_socio") == 1) & has_id & (n == 14)
    error = (F.col("tipo_socio") == 2) & has_id & (n != 11)
    extra = [SEQ] if SEQ in partners.columns else []
    links = partners.filter(person | company).select(
        F.when(person, hash_id("cpf_cnpj_socio", salt, "cpf")).alias("pessoa_cpf_hash"),
        F.when(company, hash_id("cpf_cnpj_socio", salt, "cnpj")).alias("socio_cnpj_hash"),
        F.col("cnpj_basico").alias("empresa_cnpj"), "qualificacao", "data_entrada", "nome_socio", *extra)
    persons = (links.filter(F.col("pessoa_cpf_hash").isNotNull())
               .groupBy(F.col("pessoa_cpf_hash").alias("cpf_hash"))
               .agg((F.min_by("nome_socio", F.col(SEQ)) if extra else F.min("nome_socio")).alias("nome"))
               .withColumn("tipo", F.lit("Socio")))
    errors = partners.filter(error).select("cnpj_basico", F.lit("cpf do socio invalido").alias("reason"))
    return links.drop("nome_socio"), persons, errors


ESTABLISHMENT_COLUMNS = ["cnpj_basico", "cnpj_ordem", "cnpj_dv", "situacao_cadastral", "data_situacao",
                         "cnae_principal", "cnaes_secundarios", "logradouro", "municipio", "uf", "cep"]


def ingest_establishments(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(establishments, rejected)`` from establishment dump rows.

    All three id parts are required. Secondary industries are split on
    commas with blanks dropped; the street is its type and name joined,
    null without a name; the status date is compact (yyyymmdd)."""
    ok = _present("cnpj_basico") & _present("cnpj_ordem") & _present("cnpj_dv")
    extra = [c for c in (SEQ,) if c in rows.columns]
    secondary = F.filter(F.transform(F.split(F.coalesce(F.col("cnae_fiscal_secundaria"), F.lit("")), ","),
                                     lambda x: strip_ws(x)), lambda x: x != "")
    street_name = _optional("logradouro")
    street = F.when(street_name.isNotNull(), F.concat_ws(" ", _optional("tipo_logradouro"), street_name))
    r = rows.withColumn("_ok", ok)
    good = r.filter("_ok").select(
        strip_ws("cnpj_basico").alias("cnpj_basico"), strip_ws("cnpj_ordem").alias("cnpj_ordem"),
        strip_ws("cnpj_dv").alias("cnpj_dv"), _optional("situacao_cadastral").alias("situacao_cadastral"),
        parse_compact_date("data_situacao_cadastral").alias("data_situacao"),
        _optional("cnae_fiscal_principal").alias("cnae_principal"), secondary.alias("cnaes_secundarios"),
        street.alias("logradouro"), _optional("municipio").alias("municipio"), _optional("uf").alias("uf"),
        _optional("cep").alias("cep"), *extra)
    bad = r.filter(~F.col("_ok")).select(*extra, F.lit("identificador incompleto").alias("reason"))
    return good, bad


def conform_establishments(est: DataFrame) -> DataFrame:
    """Company enrichments: the full 14-digit id, its root, main industry,
    status, city and state."""
    extra = [SEQ] if SEQ in est.columns else []
    return est.select(F.concat("cnpj_basico", "cnpj_ordem", "cnpj_dv").alias("cnpj"), "cnpj_basico",
                      "cnae_principal", F.col("situacao_cadastral").alias("situacao"), "municipio", "uf", *extra)


ENRICHMENT_FIELDS = ["cnae_principal", "situacao", "municipio", "uf"]


def enrich_companies(companies: DataFrame, enrichments: DataFrame, order: str = SEQ) -> DataFrame:
    """Company nodes with establishment fields merged by root: per field the
    last non-null value of the company's establishments (in ``order``).
    Roots with establishments but no company get a node of their own."""
    per_root = enrichments.groupBy("cnpj_basico").agg(
        *[F.max_by(c, F.when(F.col(c).isNotNull(), F.col(order))).alias(c) for c in ENRICHMENT_FIELDS])
    base = companies.drop(*[c for c in ENRICHMENT_FIELDS if c in companies.columns])
    return base.join(per_root, "cnpj_basico", "full_outer")

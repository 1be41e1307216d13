"""Company registry jobs: validated companies and partners, the registry
snapshot, hashed partner links and edges, and the links between officials'
relatives or candidates, their companies and federal contracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civiclens.functions.privacy import digits_only, hash_id
from civiclens.functions.text import strip_ws
from civiclens.operators import registry as R
from civiclens.operators.elections import ingest_candidates
from civiclens.operators.merge import last_per_key, replace_rows
from civiclens.plans.elections import _donations
from civiclens.session import new_run_dir
from civiclens.settings import salt_of
from civiclens.sources.tables import SEQ, read_table

SUM_MONEY = "decimal(28,2)"
PARTNER_KEY = ["cnpj_basico", "nome_socio", "identificador_socio"]


def _partners(spark, tables_dir):
    return R.ingest_partners(read_table(spark, tables_dir, "registry_partners", with_seq=True))


def ingest_companies(spark: SparkSession, tables_dir: str) -> DataFrame:
    companies, _ = R.ingest_companies(read_table(spark, tables_dir, "registry_companies"))
    return companies.select(*R.COMPANY_COLUMNS)


def ingest_partners(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _partners(spark, tables_dir).drop(SEQ)


def partner_snapshot_rows(partners: DataFrame, salt: str) -> DataFrame:
    """Raw partner rows keyed for replacement, ids replaced by hashes. The
    legal representative is a person id too and is hashed as well."""
    return partners.select(
        strip_ws("cnpj_basico").alias("cnpj_basico"), strip_ws("nome_socio").alias("nome_socio"),
        "identificador_socio", hash_id("cnpj_cpf_socio", salt, "cpf_or_cnpj").alias("socio_id_hash"),
        "qualificacao_socio", "data_entrada_sociedade",
        hash_id("representante_legal", salt, "cpf").alias("representante_legal_hash"), SEQ)


def replace_registry_rows(spark: SparkSession, tables_dir: str, salt: str | None = None) -> DataFrame:
    """Partner rows replaced whole by key, the later row in dump order
    winning; the partner id is stored as its hash."""
    rows = partner_snapshot_rows(read_table(spark, tables_dir, "registry_partners", with_seq=True),
                                 salt_of(spark, salt))
    last = last_per_key(rows, PARTNER_KEY, F.col(SEQ), drop=[SEQ])
    return last.select(*PARTNER_KEY, "socio_id_hash", "qualificacao_socio", "data_entrada_sociedade")


def conform_partners(spark: SparkSession, tables_dir: str, salt: str | None = None,
                     out_dir: str | None = None) -> DataFrame:
    """Person-company links with hashed partner ids; partner person rows
    and quarantined errors are written beside."""
    links, persons, errors = R.conform_partners(_partners(spark, tables_dir), salt_of(spark, salt))
    root = out_dir or new_run_dir(spark, "partners")
    persons.write.mode("overwrite").parquet(f"{root}/pessoas_fisicas")
    errors.write.mode("overwrite").parquet(f"{root}/quarantine")
    return links.drop(SEQ)


def partner_edges(spark: SparkSession, tables_dir: str, salt: str | None = None) -> DataFrame:
    """SOCIO_DE edges person -> company; role and entry date are the last
    non-null values in table order. Company partners are skipped."""
    links, _, _ = R.conform_partners(_partners(spark, tables_dir), salt_of(spark, salt))
    p = links.filter(F.col("pessoa_cpf_hash").isNotNull())
    return p.groupBy("pessoa_cpf_hash", "empresa_cnpj").agg(
        *[F.max_by(c, F.when(F.col(c).isNotNull(), F.col(SEQ))).alias(c) for c in ("qualificacao", "data_entrada")])


def _person_partnerships(partners: DataFrame, people: DataFrame) -> DataFrame:
    """Kind-2 partnerships of the given people (column ``_cpf``, digits).
    The people are few next to the registry, so they are joined first and
    the registry is never broadcast."""
    p = (partners.filter(F.col("tipo_socio") == 2)
         .select(digits_only("cpf_cnpj_socio").alias("_cpf"), "cnpj_basico", "data_entrada"))
    return p.join(people, "_cpf")


def relatives_partnerships(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Companies in which an official's relative is a partner, with the entry date."""
    kin = (read_table(spark, tables_dir, "relatives")
           .select("official_source", "official_id", digits_only("relative_cpf").alias("_cpf"))
           .filter(F.length("_cpf") == 11).distinct())
    return _person_partnerships(_partners(spark, tables_dir), kin).drop("_cpf")


def _establishments(spark, tables_dir):
    rows = read_table(spark, tables_dir, "registry_establishments", with_seq=True)
    return R.ingest_establishments(rows.withColumnsRenamed({
        "cnae_principal": "cnae_fiscal_principal", "cnae_secundario": "cnae_fiscal_secundaria", "data_situacao": "data_situacao_cadastral"}))


def ingest_establishments(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Establishments with a whole id; the others are quarantined."""
    rows, bad = _establishments(spark, tables_dir)
    bad.select(F.col(f"{SEQ}.row").alias("row"), "reason").write.mode("overwrite").parquet(out_dir or new_run_dir(spark, "establishment_quarantine"))
    return rows.drop(SEQ)


def conform_establishments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each establishment tells about its company."""
    return R.conform_establishments(_establishments(spark, tables_dir)[0]).drop(SEQ)


def enriched_companies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Company nodes with the industry, status and place of their establishments."""
    companies = R.ingest_companies(read_table(spark, tables_dir, "registry_companies", with_seq=True))[0]
    latest = last_per_key(companies, ["cnpj_basico"], F.struct("source_file", SEQ), drop=[SEQ, "source_file"])
    return R.enrich_companies(latest, R.conform_establishments(_establishments(spark, tables_dir)[0]))

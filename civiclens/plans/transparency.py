"""Jobs over landed pages of the transparency portal and both houses: budget
amendments, the sanctions register, card transactions, bills, caucuses and
staff acts with the officials whose offices hired somebody.

Unreadable pages and rejected records are written to a quarantine folder of the
run, by page and position, never with a raw id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civiclens.functions.numbers import MONEY
from civiclens.functions.privacy import digits_only, hash_id
from civiclens.functions.text import name_key, null_if_blank, strip_ws
from civiclens.operators import payloads as P
from civiclens.operators import transparency as T
from civiclens.operators.intervals import covering_periods
from civiclens.operators.linking import OFFICE_HOLDER
from civiclens.operators.merge import last_per_key, upsert_rows
from civiclens.plans.contracts import current_contracts
from civiclens.session import cut_lineage, new_run_dir
from civiclens.settings import salt_of
from civiclens.sources.api_pages import parse_pages
from civiclens.sources.snapshots import SnapshotStore
from civiclens.sources.tables import read_table, table_path
from civiclens.streaming.portal import TABLES as PORTAL_TABLES
from civiclens.streaming.portal import refresh_portal_tables

HIRED_RELATIVES_CAP = 5


def portal_pages(spark: SparkSession, tables_dir: str, endpoint: str) -> DataFrame:
    return parse_pages(read_table(spark, tables_dir, "portal_pages").filter(F.col("endpoint") == endpoint))


def _quarantined(good: DataFrame, bad: DataFrame, job: str) -> DataFrame:
    bad.write.mode("errorifexists").parquet(new_run_dir(good.sparkSession, f"{job}_quarantine"))
    return good


def flatten_amendments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Budget amendments as delivered, the beneficiary's id left out."""
    rows, bad = T.flatten_amendments(portal_pages(spark, tables_dir, "emendas"))
    return _quarantined(rows.drop("beneficiario_cnpj_cpf"), bad, "amendments")


def _conformed_amendments(spark, tables_dir, salt):
    rows, bad = T.flatten_amendments(portal_pages(spark, tables_dir, "emendas"))
    n = digits_only("beneficiario_cnpj_cpf")
    return rows.select(
        "page_id", "pos", F.col("numero").cast("string").alias("numero"), "tipo", "ano", "funcao", F.col("valor_pago").cast(MONEY).alias("valor_pago"),
        null_if_blank("autor").alias("autor_nome"), hash_id("beneficiario_cnpj_cpf", salt_of(spark, salt), "cpf_or_cnpj").alias("beneficiario_hash"),
        F.when(F.length(n) == 14, F.left(n, F.lit(8))).alias("beneficiario_raiz")), bad


def conform_amendments(spark: SparkSession, tables_dir: str, salt: str | None = None) -> DataFrame:
    """Amendments with their author's name, and the beneficiary as a hash and a company root."""
    rows, bad = _conformed_amendments(spark, tables_dir, salt)
    return _quarantined(rows.drop("page_id", "pos"), bad, "amendments")


def latest_amendments(spark: SparkSession, tables_dir: str, salt: str | None = None) -> tuple[DataFrame, DataFrame]:
    """``(amendments, rejected)``: the latest record of each amendment, by fetch time, page and position."""
    rows, bad = _conformed_amendments(spark, tables_dir, salt)
    fetched = read_table(spark, tables_dir, "portal_pages").select("page_id", "fetched_at")
    order = F.struct("fetched_at", "page_id", "pos")
    return last_per_key(rows.join(fetched, "page_id"), ["numero"], order, drop=["page_id", "pos", "fetched_at"]), bad


def amendment_refresh(spark: SparkSession, tables_dir: str, store_root: str | None = None, salt: str | None = None) -> DataFrame:
    """Whole amendment job: the latest record of each number merged into a
    new snapshot version, with counts of inserted, updated and rejected rows."""
    root = store_root or new_run_dir(spark, "amendments")
    incoming, bad = latest_amendments(spark, tables_dir, salt)
    store = SnapshotStore(spark, f"{root}/emendas")
    version = (store.versions() or [0])[-1] + 1
    bad.write.mode("overwrite").parquet(f"{root}/quarantine/v={version:06d}")
    merged = upsert_rows(store.current(), incoming, ["numero"])
    merged.write.mode("overwrite").parquet(f"{root}/merged/v={version:06d}")
    merged = spark.read.parquet(f"{root}/merged/v={version:06d}")
    counts = merged.groupBy("action").agg(F.count(F.lit(1)).alias("rows")).unionByName(
        spark.read.parquet(f"{root}/quarantine/v={version:06d}").agg(F.count(F.lit(1)).alias("rows")).select(F.lit("reject").alias("action"), "rows"))
    counts.write.mode("overwrite").parquet(f"{root}/counts/v={version:06d}")
    return store.publish(merged.select(incoming.columns))


def _house_names(spark, tables_dir):
    """One official for each house and name: the smallest id among namesakes."""
    people = read_table(spark, tables_dir, "legislators").select("source", name_key("nome").alias("_name"), "legislator_id")
    return people.filter(F.col("_name") != "").groupBy("source", "_name").agg(F.min("legislator_id").alias("official_id"))


def authorships(spark: SparkSession, tables_dir: str, amendments: DataFrame) -> DataFrame:
    """Officials linked to those of the ``amendments`` that name them as author;
    an author in both houses gives an edge for each record."""
    return (amendments.select("numero", "autor_nome", name_key("autor_nome").alias("_name")).join(_house_names(spark, tables_dir), "_name")
            .select(F.col("source").alias("official_source"), "official_id", "numero", "autor_nome"))


def amendment_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The authors of the latest record of every amendment."""
    return authorships(spark, tables_dir, latest_amendments(spark, tables_dir)[0])


def flatten_sanctions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sanctions as delivered, the party's id left out."""
    rows, bad = T.flatten_sanctions(portal_pages(spark, tables_dir, "ceis"))
    return _quarantined(rows.drop("cnpj_cpf"), bad, "sanctions")


def conform_sanctions(spark: SparkSession, tables_dir: str, salt: str | None = None) -> DataFrame:
    """Sanctions with the party's id as a hash and, for companies, its root."""
    rows, bad = T.flatten_sanctions(portal_pages(spark, tables_dir, "ceis"))
    flags, errors = T.conform_sanctions(rows, salt_of(spark, salt))
    return _quarantined(flags, bad.unionByName(errors), "sanctions")


def flag_sanctioned(spark: SparkSession, tables_dir: str, salt: str | None = None) -> DataFrame:
    """Partners of registered companies and sanctioned people by id hash, with their latest sanction."""
    partners = read_table(spark, tables_dir, "registry_partners").select(
        hash_id("cnpj_cpf_socio", salt_of(spark, salt), "cpf").alias("cpf_hash"), strip_ws("nome_socio").alias("nome"))
    people = partners.filter(F.col("cpf_hash").isNotNull()).groupBy("cpf_hash").agg(F.min("nome").alias("nome"))
    return T.flag_sanctioned(people, conform_sanctions(spark, tables_dir, salt).filter(F.col("id_kind") == "cpf"))


def sanctioned_contracts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Contracts signed while their company was under a sanction, with the
    number of sanctions that cover the day and the earliest start."""
    contracts = current_contracts(spark, tables_dir).filter(F.col("empresa_cnpj").isNotNull())
    sanctions = conform_sanctions(spark, tables_dir).filter("empresa_cnpj is not null and data_inicio is not null").distinct()
    covered = covering_periods(contracts.select("empresa_cnpj", F.col("data_assinatura").alias("day")),
                               sanctions.select("empresa_cnpj", F.col("data_inicio").alias("start"), F.col("data_fim").alias("end")), "empresa_cnpj")
    covered = covered.select("empresa_cnpj", F.col("day").alias("data_assinatura"), F.col("n").alias("n_sancoes"), F.col("first_start").alias("primeira_sancao"))
    return (contracts.join(covered, ["empresa_cnpj", "data_assinatura"])
            .select("numero", "empresa_cnpj", "orgao_contratante", "data_assinatura", "valor", "n_sancoes", "primeira_sancao"))


def flatten_card_transactions(spark: SparkSession, tables_dir: str, salt: str | None = None) -> DataFrame:
    """Government card transactions, the holder's id as a hash where it isn't masked."""
    rows, bad = T.flatten_card_transactions(portal_pages(spark, tables_dir, "cartoes"))
    return _quarantined(rows.withColumn("portador_hash", hash_id("cpf_portador", salt_of(spark, salt), "cpf")).drop("cpf_portador"), bad, "card_transactions")


def flatten_bills(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chamber bills as delivered, one row per listed bill."""
    pages = portal_pages(spark, tables_dir, "proposicoes")
    rows = P._elements(pages, "$.dados").select(
        "page_id", P.get("e", "$.id", "bigint").alias("id"), P.get("e", "$.siglaTipo").alias("tipo"), P.get("e", "$.numero", "int").alias("numero"),
        P.get("e", "$.ano", "int").alias("ano"), P.get("e", "$.ementa").alias("ementa"))
    return _quarantined(rows, P.bad_bodies(pages), "bills")


def flatten_senate_bills(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Senate bills with their numbers as integers."""
    return _quarantined(*P.flatten_senate_bills(portal_pages(spark, tables_dir, "materias")), "senate_bills")


def conform_bills(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bills of both houses, one row per type, number and year."""
    chamber, _ = P.flatten_bills(portal_pages(spark, tables_dir, "proposicoes"))
    senate, _ = P.flatten_senate_bills(portal_pages(spark, tables_dir, "materias"))
    return P.conform_bills(chamber.withColumn("tipo", strip_ws("tipo")), senate.withColumn("tipo", strip_ws("tipo")))


def assemble_caucuses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chamber caucuses with the distinct ids of their members over all pages;
    title and term are those of the latest page."""
    pages = portal_pages(spark, tables_dir, "frentes/membros")
    ids = F.transform(P.as_array(P.get("doc", "$.dados", "variant")), lambda e: P.get(e, "$.id", "bigint"))
    rows = pages.filter(F.col("doc").isNotNull()).select(
        F.col("context")["frente_id"].try_cast("bigint").alias("frente_id"), F.struct("fetched_at", "page_id").alias("at"),
        F.struct(F.col("context")["titulo"].alias("titulo"), F.col("context")["id_legislatura"].try_cast("int").alias("id_legislatura")).alias("head"),
        F.filter(ids, lambda i: i.isNotNull() & (i != 0)).alias("ids"))
    found = rows.groupBy("frente_id").agg(F.max_by("head", "at").alias("head"), F.array_sort(F.array_distinct(F.flatten(F.collect_list("ids")))).alias("membros"))
    return _quarantined(found.select("frente_id", "head.*", "membros"), P.bad_bodies(pages), "caucuses")


def conform_appointments(spark: SparkSession, tables_dir: str, salt: str | None = None, out_dir: str | None = None) -> DataFrame:
    """Hired people from staff acts that carry a CPF, one row per act. One
    person row per hash is written beside; an invalid CPF is an error."""
    root = out_dir or new_run_dir(spark, "appointments")
    pages = portal_pages(spark, tables_dir, "atos-pessoal")
    acts = P._elements(pages, "$").select("page_id", "pos", *[P.get("e", f"$.{c}").alias(c) for c in ("nome", "cpf", "cargo", "tipo", "orgao", "data_publicacao")])
    # Three outputs read the acts, so these are parsed once and stored without the raw id.
    acts = cut_lineage(acts.select(
        "page_id", "pos", hash_id("cpf", salt_of(spark, salt), "cpf").alias("pessoa_cpf_hash"), strip_ws("nome").alias("pessoa_nome"),
        F.when(F.col("tipo").isin("DAS", "Nomeacao"), "Assessor").otherwise("Outro").alias("pessoa_tipo"), strip_ws("cargo").alias("cargo"),
        null_if_blank("orgao").alias("orgao"), F.try_to_date("data_publicacao", "yyyy-MM-dd").alias("data_publicacao"),
        null_if_blank("cpf").isNotNull().alias("_has_id")), "staff_acts")
    bad = acts.filter(F.col("_has_id") & F.col("pessoa_cpf_hash").isNull()).select("page_id", "pos", F.lit("cpf invalido").alias("reason"))
    P.bad_bodies(pages).unionByName(bad).write.mode("overwrite").parquet(f"{root}/quarantine")
    hired = acts.filter(F.col("pessoa_cpf_hash").isNotNull()).drop("page_id", "pos", "_has_id")
    hired.groupBy(F.col("pessoa_cpf_hash").alias("cpf_hash")).agg(F.min("pessoa_nome").alias("nome"), F.min("pessoa_tipo").alias("tipo")) \
        .write.mode("overwrite").parquet(f"{root}/pessoas_fisicas")
    return hired


def hiring_edges(spark: SparkSession, tables_dir: str, salt: str | None = None) -> DataFrame:
    """Officials linked to the people whom their own office hired: the
    agency names the office of a deputy or senator of that name."""
    hired = conform_appointments(spark, tables_dir, salt)
    house = F.when(F.lower("orgao").rlike("senador"), "senado").otherwise("camara")
    offices = hired.withColumn("_name", name_key(F.regexp_extract("orgao", OFFICE_HOLDER, 1))).withColumn("source", house).filter(F.col("_name") != "")
    return offices.join(_house_names(spark, tables_dir), ["source", "_name"]).select(
        F.col("source").alias("official_source"), "official_id", "pessoa_cpf_hash", "pessoa_nome", "cargo", "data_publicacao")


def family_hiring(spark: SparkSession, tables_dir: str, salt: str | None = None, cap: int = HIRED_RELATIVES_CAP) -> DataFrame:
    """Per official, the relatives whom the official's own office hired,
    recognised by id hash and never by name."""
    kin = read_table(spark, tables_dir, "relatives").filter(F.length(digits_only("relative_cpf")) == 11).select(
        "official_source", "official_id", hash_id("relative_cpf", salt_of(spark, salt), "cpf").alias("pessoa_cpf_hash")).distinct()
    hired = hiring_edges(spark, tables_dir, salt).select("official_source", "official_id", "pessoa_cpf_hash").distinct()
    per = hired.join(kin, ["official_source", "official_id", "pessoa_cpf_hash"]).groupBy("official_source", "official_id").agg(F.count(F.lit(1)).alias("n_parentes"))
    severity = F.least(F.lit(1.0), F.col("n_parentes") / F.lit(float(cap)))
    return per.withColumn("severity", severity).withColumn("points", F.round(250 * severity).cast("int"))


def portal_stream(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Keep amendments, bills and caucuses current from the stream of landed
    pages. Returns, for each table and key, the record that is kept and how many
    were read. Runs with the same ``work_dir`` go on where the last one ended."""
    pages, path = read_table(spark, tables_dir, "portal_pages"), table_path(tables_dir, "portal_pages")
    # A stream reads a folder or what a pattern names; the pattern fits a table of a single file too.
    tables = refresh_portal_tables(spark, f"{path[:-1]}[{path[-1]}]", pages.schema, work_dir or new_run_dir(spark, "portal_stream"))
    found = [tables.current(name).select(F.lit(name).alias("tabela"), "chave", "page_id", "fetched_at", "n_registros") for name in PORTAL_TABLES]
    return found[0].unionByName(found[1]).unionByName(found[2])

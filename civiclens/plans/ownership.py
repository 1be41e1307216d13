"""Jobs over who owns which company."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civiclens.functions.privacy import digits_only, hash_id
from civiclens.operators.components import connected_components
from civiclens.operators.groups import join_group_values
from civiclens.operators.registry import ingest_partners
from civiclens.plans.contracts import current_contracts
from civiclens.plans.officials import roster_officials
from civiclens.session import cut_lineage
from civiclens.settings import salt_of
from civiclens.sources.tables import read_table


def holdings(partners: DataFrame) -> DataFrame:
    """(owner, is_company, company) from ingested partner rows: a person by the
    11 digits of their id, a company by its 8-digit root. Partners of another
    kind or with another id are left as null owners."""
    owner, root = digits_only("cpf_cnpj_socio"), digits_only("cnpj_basico")
    is_company = (F.col("tipo_socio") == 1) & (F.length(owner) == 14)
    is_person = (F.col("tipo_socio") == 2) & (F.length(owner) == 11)
    return partners.select(F.when(is_company, F.left(owner, F.lit(8))).when(is_person, owner).alias("owner"), is_company.alias("is_company"),
                           F.when(root != "", root).otherwise(F.col("cnpj_basico")).alias("company"))


def group_companies(held: DataFrame) -> DataFrame:
    """Companies of ``held`` (owner, is_company, company) in groups that common
    persons or mutual ownership tie together.

    A person ties every company to the smallest one of theirs, so somebody with
    a million companies costs a million ties and no pairs.
    """
    held = cut_lineage(held.distinct(), "holdings")
    owned = held.filter("is_company").select(F.col("owner").alias("a"), F.col("company").alias("b"))
    persons = held.filter("owner is not null and not is_company")
    firsts = persons.groupBy("owner").agg(F.min("company").alias("a"), F.count(F.lit(1)).alias("n")).filter("n > 1")
    total = held.count()
    ties = owned.unionByName(join_group_values(persons.drop("is_company"), firsts, "owner", "n", total).select("a", F.col("company").alias("b")))
    tied = connected_components(cut_lineage(ties, "company_ties"))
    companies = held.select("company").unionByName(owned.select(F.col("a").alias("company"))).distinct()
    named = companies.join(tied.withColumnRenamed("id", "company"), "company", "left")
    named = cut_lineage(named.select(F.col("company").alias("cnpj_basico"), F.coalesce("class_id", "company").alias("grupo")), "company_groups")
    sizes = named.groupBy("grupo").agg(F.count(F.lit(1)).alias("n_empresas"))
    return join_group_values(named, sizes, "grupo", "n_empresas", total).select("cnpj_basico", "grupo", "n_empresas")


def company_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of companies with common partners or that own each other, however long the chain."""
    return group_companies(holdings(ingest_partners(read_table(spark, tables_dir, "registry_partners"))))


def reached_companies(starts: DataFrame, held: DataFrame) -> DataFrame:
    """Companies that each start owns through any number of holdings.

    ``starts`` has columns that name a start and ``owner``, a person of ``held``
    (owner, is_company, company). Returns those columns with company and steps,
    the smallest number of holdings. Every step goes on only from companies that
    the step before reached first, so circles end and nothing is walked twice.
    """
    names = [c for c in starts.columns if c != "owner"]
    held = cut_lineage(held.filter("owner is not null").distinct(), "holdings")
    direct = starts.join(held.filter("not is_company"), "owner")
    owned = held.filter("is_company").select(F.col("owner").alias("parent"), F.col("company").alias("child"))
    newest = cut_lineage(direct.select(*names, "company").distinct().withColumn("steps", F.lit(1)), "reached")
    reached = newest
    while not newest.isEmpty():
        further = newest.join(owned, newest["company"] == owned["parent"]).select(*names, F.col("child").alias("company"), F.col("steps") + 1).distinct()
        further = further.toDF(*names, "company", "steps")
        newest = cut_lineage(further.join(reached, [*names, "company"], "left_anti"), "reached")
        reached = reached.unionByName(newest)
    return reached


def ownership_reach(spark: SparkSession, tables_dir: str, salt: str | None = None) -> DataFrame:
    """Companies that an official or a relative owns, directly or through other
    companies, with the length of the shortest chain, whether the official's own
    holdings lead there, and the company's federal contracts."""
    s = salt_of(spark, salt)
    held = holdings(ingest_partners(read_table(spark, tables_dir, "registry_partners")))
    held = held.withColumn("owner", F.when(F.col("is_company"), F.col("owner")).otherwise(hash_id("owner", s, "cpf")))
    own = roster_officials(spark, tables_dir, s).filter("cpf_hash is not null").select(
        F.col("source").alias("official_source"), F.col("id_externo").cast("bigint").alias("official_id"), F.lit(True).alias("own"), F.col("cpf_hash").alias("owner"))
    kin = read_table(spark, tables_dir, "relatives").select("official_source", "official_id", F.lit(False).alias("own"), hash_id("relative_cpf", s, "cpf").alias("owner"))
    reached = reached_companies(own.unionByName(kin.filter("owner is not null")).distinct(), held)
    found = reached.groupBy("official_source", "official_id", F.col("company").alias("empresa_cnpj")).agg(
        F.min("steps").alias("passos"), F.bool_or("own").alias("proprio"))
    contracts = current_contracts(spark, tables_dir).groupBy("empresa_cnpj").agg(F.count(F.lit(1)).alias("n_contratos"), F.sum("valor").alias("valor"))
    return found.join(contracts, "empresa_cnpj", "left").select(
        "official_source", "official_id", "empresa_cnpj", "passos", "proprio", F.coalesce("n_contratos", F.lit(0).cast("bigint")).alias("n_contratos"),
        F.coalesce("valor", F.lit(0)).cast("decimal(28,2)").alias("valor"))

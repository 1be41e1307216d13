"""Officials from the chamber and senate rosters: validation, conformed
rows and cross-source linking."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civiclens.functions.privacy import digits_only, hash_id
from civiclens.functions.text import name_key, null_if_blank, strip_ws
from civiclens.operators.quality import reasons
from civiclens.sources.tables import SEQ

OFFICES = {"camara": "Deputado Federal", "senado": "Senador"}
KEY = ["source", "id_externo"]


def roster_checks(leg: DataFrame) -> Column:
    """Reasons a roster row is rejected, or null: a state code longer than
    two characters, or a non-empty CPF without exactly 11 digits."""
    uf_bad = F.coalesce(F.length(strip_ws("sigla_uf")) > 2, F.lit(False))
    cpf = null_if_blank("cpf")
    cpf_bad = cpf.isNotNull() & (F.length(digits_only(cpf)) != 11)
    return reasons((uf_bad, "uf length > 2"), (cpf_bad, "cpf invalido"))


def conform_roster(rows: DataFrame, source: str, salt: str) -> DataFrame:
    """Accepted roster rows as official rows, keeping ``run_date`` and
    ``_seq`` for the merge. Senate rows never carry a CPF hash."""
    cpf = null_if_blank("cpf")
    cpf_hash = hash_id(cpf, salt, "cpf") if source == "camara" else F.lit(None).cast("string")
    return rows.select(
        F.col("source"), F.col("legislator_id").cast("string").alias("id_externo"),
        strip_ws("nome").alias("nome"), strip_ws("nome_civil").alias("nome_civil"),
        F.lit(OFFICES[source]).alias("cargo"), strip_ws("sigla_uf").alias("uf"),
        strip_ws("sigla_partido").alias("partido_sigla"), cpf_hash.alias("cpf_hash"),
        "mandato_inicio", "mandato_fim", "run_date", SEQ)


def persons_by_hash(records: DataFrame) -> DataFrame:
    """(cpf_hash, person_id) of the people whose official records (source,
    id_externo, cpf_hash) carry a hash: the smallest 'source:id_externo' of each."""
    return (records.filter(F.col("cpf_hash").isNotNull()).groupBy("cpf_hash")
            .agg(F.min_by(F.concat_ws(":", "source", "id_externo"), F.struct("source", "id_externo")).alias("person_id")))


def link_officials(records: DataFrame) -> DataFrame:
    """One person id across sources.

    ``records`` has source, id_externo, uf, nome, nome_civil, cpf_hash.
    Records sharing a CPF hash are one person. A record without a hash
    joins the person of the single other record with the same state and
    name key of coalesce(nome_civil, nome); with no or several such
    records it stands alone. The person id is the smallest
    'source:id_externo' of the person.

    Each (state, name key) group is reduced to its size and its two
    smallest and largest records, which is all the rule needs: a record
    has a single other exactly when its group has two records. No pairs
    are formed, so a common name held by many records costs one
    aggregate, not the square of its size.
    """
    r = records.select(*KEY, "uf", "cpf_hash",
                       name_key(F.coalesce(F.col("nome_civil"), F.col("nome"))).alias("_name"),
                       F.concat_ws(":", "source", "id_externo").alias("_rid"),
                       F.struct("source", "id_externo").alias("_ord"))
    by_hash = persons_by_hash(records).withColumnRenamed("person_id", "_hash_pid")
    r = r.join(by_hash, "cpf_hash", "left")
    r = r.withColumn("_pid", F.coalesce(F.col("_hash_pid"), F.col("_rid")))
    rec = F.struct("_rid", "_pid", "cpf_hash")
    groups = (r.filter(F.col("uf").isNotNull() & F.col("_name").isNotNull())
              .select("uf", "_name", "_rid", rec.alias("_rec")).distinct()
              .groupBy("uf", "_name")
              .agg(F.count(F.lit(1)).alias("_m"), F.min("_rec").alias("_lo"), F.max("_rec").alias("_hi"))
              .filter(F.col("_m") == 2))
    out = r.join(groups, ["uf", "_name"], "left")
    other = F.when(F.col("_lo._rid") == F.col("_rid"), F.col("_hi")).otherwise(F.col("_lo"))
    out = (out.withColumn("_other", F.when(F.col("_m") == 2, other))
           .withColumn("_opid", F.col("_other._pid")).withColumn("_orid", F.col("_other._rid"))
           .withColumn("_oh", F.col("_other.cpf_hash")))
    # An unhashed match joins the other record's person; two unhashed
    # records matching each other take the smaller id of the pair.
    matched_pid = F.when(F.col("_oh").isNotNull(), F.col("_opid")) \
        .otherwise(F.least(F.col("_rid"), F.col("_orid")))
    pid = F.when(F.col("cpf_hash").isNotNull(), F.col("_hash_pid")) \
        .when(F.col("_opid").isNotNull(), matched_pid).otherwise(F.col("_rid"))
    how = F.when(F.col("cpf_hash").isNotNull(), "cpf_hash") \
        .when(F.col("_opid").isNotNull(), "name").otherwise("none")
    linked = out.select(*KEY, "cpf_hash", "_rid", "_ord", pid.alias("_pid"), how.alias("matched_by"))
    # A record matched by name can have a smaller id than those it joins.
    smallest = linked.groupBy("_pid").agg(F.min_by("_rid", "_ord").alias("person_id"))
    return linked.join(smallest, "_pid").select(*KEY, "person_id", "matched_by", "cpf_hash")

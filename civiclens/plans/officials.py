"""Official roster jobs: chamber and senate refreshes into a versioned
officials snapshot, graph nodes and party edges, cross-source person ids,
profiles and name search."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civiclens.operators import officials as O
from civiclens.operators.elections import conform_candidates as conform_tse
from civiclens.operators.elections import ingest_candidates
from civiclens.operators.merge import last_per_key, merge_nodes as merge_node_rows, upsert_rows
from civiclens.operators.quality import dedup_first, privacy_gate
from civiclens.session import cut_lineage, new_run_dir
from civiclens.settings import salt_of
from civiclens.sources.name_index import search_name_index, write_name_index
from civiclens.sources.paged_table import read_page, write_paged
from civiclens.sources.snapshots import SnapshotStore
from civiclens.sources.tables import SEQ, read_table

SNAPSHOT_COLUMNS = ["source", "id_externo", "nome", "nome_civil", "cargo", "uf", "partido_sigla", "cpf_hash",
                    "mandato_inicio", "mandato_fim", "last_run"]
CHAMBER_COLUMNS = ["source", "id_externo", "nome", "nome_civil", "cargo", "uf", "partido_sigla", "cpf_hash",
                   "last_run"]
SENATE_COLUMNS = ["source", "id_externo", "nome", "cargo", "uf", "partido_sigla", "mandato_inicio",
                  "mandato_fim", "last_run"]


@dataclass
class RosterBatch:
    """One roster batch split into its parts. ``accepted`` holds the
    conformed rows of every run; ``incoming`` the latest per official."""
    accepted: DataFrame
    incoming: DataFrame
    rejected: DataFrame
    counts: DataFrame


def roster_batch(rows: DataFrame, source: str, salt: str) -> RosterBatch:
    """Validate and conform roster rows of one house.

    Identical rows of one crawl run count once (``run_date`` is part of the
    identity, so equal rows of different runs both stay). A rejected row
    goes to quarantine with a locator and reason, never its CPF. The
    latest run wins per official, then the last row in table order.
    """
    kept, _ = dedup_first(rows)
    checked = kept.withColumn("_reason", O.roster_checks(kept))
    accepted = O.conform_roster(checked.filter(F.col("_reason").isNull()), source, salt)
    rejected = checked.filter(F.col("_reason").isNotNull()).select(
        "source", "legislator_id", "run_date", F.col(f"{SEQ}.row").alias("row"), F.col("_reason").alias("reason"))
    latest = last_per_key(accepted, O.KEY, F.struct("run_date", SEQ), drop=[SEQ])
    incoming = latest.withColumnRenamed("run_date", "last_run").select(*SNAPSHOT_COLUMNS)
    counts = checked.agg(F.sum(F.col("dup_count") + 1).alias("read"), F.sum("dup_count").alias("duplicate"),
                         F.count_if(F.col("_reason").isNotNull()).alias("invalid"))
    counts = counts.select(F.lit(source).alias("source"), F.col("read").cast("bigint"),
                           (F.col("read") - F.col("duplicate") - F.col("invalid")).cast("bigint").alias("valid"),
                           F.col("duplicate").cast("bigint"), F.col("invalid").cast("bigint"))
    return RosterBatch(accepted, incoming, rejected, counts)


def roster_rows(spark: SparkSession, tables_dir: str, source: str) -> DataFrame:
    return read_table(spark, tables_dir, "legislators", with_seq=True).filter(F.col("source") == source)


@dataclass
class RefreshResult:
    snapshot: DataFrame | None
    counts: DataFrame


def apply_roster(spark: SparkSession, batch: RosterBatch, source: str, store_root: str,
                 dry_run: bool = False) -> RefreshResult:
    """Upsert a roster batch into the officials snapshot under ``store_root``.

    The merged snapshot is privacy-gated, then written as a new version;
    the previous version stays readable until the new one is complete.
    A dry run only reports the counts.
    """
    if dry_run:
        return RefreshResult(None, batch.counts)
    store = SnapshotStore(spark, f"{store_root}/mandatarios")
    current = store.current()
    merged = upsert_rows(current.select(*SNAPSHOT_COLUMNS) if current is not None else None,
                         batch.incoming, O.KEY)
    actions = merged.groupBy().agg(F.count_if(F.col("action") == "insert").alias("inserted"),
                                   F.count_if(F.col("action") == "update").alias("updated"))
    gated, _ = privacy_gate({"mandatarios": merged.select(*SNAPSHOT_COLUMNS)})
    version = (store.versions() or [0])[-1] + 1
    batch.rejected.write.mode("overwrite").parquet(f"{store_root}/quarantine/{source}/v={version:06d}")
    snapshot = store.publish(gated["mandatarios"])
    counts = batch.counts.join(actions, how="inner")
    counts.write.mode("overwrite").parquet(f"{store_root}/counts/{source}/v={version:06d}")
    return RefreshResult(snapshot, spark.read.parquet(f"{store_root}/counts/{source}/v={version:06d}"))


def refresh_officials(spark: SparkSession, tables_dir: str, source: str, store_root: str | None = None,
                      salt: str | None = None, dry_run: bool = False) -> RefreshResult:
    """Whole roster job for one house: conform every crawl run, validate,
    and upsert into the officials snapshot."""
    batch = roster_batch(roster_rows(spark, tables_dir, source), source, salt_of(spark, salt))
    return apply_roster(spark, batch, source, store_root or new_run_dir(spark, "officials"), dry_run)


def chamber_refresh(spark: SparkSession, tables_dir: str, store_root: str | None = None,
                    salt: str | None = None) -> DataFrame:
    res = refresh_officials(spark, tables_dir, "camara", store_root, salt)
    return res.snapshot.filter(F.col("source") == "camara").select(*CHAMBER_COLUMNS)


def senate_refresh(spark: SparkSession, tables_dir: str, store_root: str | None = None,
                   salt: str | None = None) -> DataFrame:
    res = refresh_officials(spark, tables_dir, "senado", store_root, salt)
    return res.snapshot.filter(F.col("source") == "senado").select(*SENATE_COLUMNS)


def roster_officials(spark: SparkSession, tables_dir: str, salt: str | None = None) -> DataFrame:
    """The officials snapshot both houses' refreshes produce, computed
    without storing it."""
    s = salt_of(spark, salt)
    out = None
    for source in ("camara", "senado"):
        inc = roster_batch(roster_rows(spark, tables_dir, source), source, s).incoming
        out = inc if out is None else out.unionByName(inc)
    return out


def merge_nodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Official graph nodes: per property the last non-null value, rows
    applied by crawl date, then table order."""
    leg = read_table(spark, tables_dir, "legislators", with_seq=True)
    return merge_node_rows(leg, ["source", "legislator_id"],
                           ["nome", "nome_civil", "email", "sigla_partido", "sigla_uf"],
                           F.struct("run_date", SEQ))


def _tse_officials(spark, tables_dir, salt):
    cands = ingest_candidates(read_table(spark, tables_dir, "candidates", with_seq=True))
    return conform_tse(cands, salt)


def party_edges(spark: SparkSession, tables_dir: str, salt: str | None = None,
                out_dir: str | None = None) -> DataFrame:
    """FILIADO_A edges official -> party from every accepted roster row of
    every run and from the election candidates; an edge is never removed
    when the party changes. Party nodes are written beside."""
    s = salt_of(spark, salt)
    rows = None
    for source in ("camara", "senado"):
        acc = roster_batch(roster_rows(spark, tables_dir, source), source, s).accepted
        part = acc.select("source", "id_externo", "partido_sigla")
        rows = part if rows is None else rows.unionByName(part)
    tse, _, _ = _tse_officials(spark, tables_dir, s)
    rows = rows.unionByName(tse.select("source", "id_externo", F.trim(F.col("partido_sigla")).alias("partido_sigla")))
    edges = rows.filter((F.col("id_externo") != "") & (F.col("partido_sigla") != "")).distinct()
    parties = edges.select(F.col("partido_sigla").alias("sigla")).distinct().withColumn("nome", F.col("sigla"))
    parties.write.mode("overwrite").parquet(out_dir or new_run_dir(spark, "party_nodes"))
    return edges


def linked_records(spark: SparkSession, tables_dir: str, salt: str | None = None) -> DataFrame:
    """Every official record with its person id and its own CPF hash."""
    s = salt_of(spark, salt)
    roster = roster_officials(spark, tables_dir, s).select("source", "id_externo", "uf", "nome", "nome_civil",
                                                           "cpf_hash")
    tse, _, _ = _tse_officials(spark, tables_dir, s)
    tse = tse.select("source", "id_externo", "uf", "nome", F.lit(None).cast("string").alias("nome_civil"),
                     "cpf_hash")
    # the records feed three branches of the linking; store them once
    return O.link_officials(cut_lineage(roster.unionByName(tse)))


def link_officials(spark: SparkSession, tables_dir: str, salt: str | None = None) -> DataFrame:
    return linked_records(spark, tables_dir, salt).drop("cpf_hash")


PROFILE_FACETS = ["uf", "partido_sigla", "cargo"]


def store_profiles(spark: SparkSession, tables_dir: str, profiles_dir: str, scores_dir: str | None = None, salt: str | None = None) -> None:
    """Store the profile of every official below ``profiles_dir`` in key order.

    With ``scores_dir``, the folder in which the score job keeps its runs, an
    official has the score of the latest run; otherwise, or if that run doesn't
    know the person, ``sci_score`` is null."""
    profiles = roster_officials(spark, tables_dir, salt).select("source", "id_externo", "nome", "cargo", "uf", "partido_sigla")
    if scores_dir is None:
        profiles = profiles.withColumn("sci_score", F.lit(None).cast("int"))
    else:
        scores = spark.read.parquet(f"{scores_dir}/scores")
        latest = scores.filter(F.col("as_of") == scores.select(F.max("as_of")).scalar()).select("person_id", F.col("score").alias("sci_score"))
        people = link_officials(spark, tables_dir, salt).select("source", "id_externo", "person_id").join(latest, "person_id")
        profiles = profiles.join(people.drop("person_id"), O.KEY, "left")
    write_paged(profiles, O.KEY, PROFILE_FACETS, profiles_dir)


def official_profiles(spark: SparkSession, tables_dir: str, uf: str | None = None,
                      partido_sigla: str | None = None, cargo: str | None = None,
                      after: tuple[str, str] | None = None, n: int = 20, profiles_dir: str | None = None) -> DataFrame:
    """A page of official profiles matching the filters, after the cursor,
    in (source, id_externo) order, with the total count of matches. It is read
    from the profiles stored in ``profiles_dir``; without that folder they
    are stored first, without scores."""
    if profiles_dir is None:
        profiles_dir = new_run_dir(spark, "profiles")
        store_profiles(spark, tables_dir, profiles_dir)
    page = read_page(spark, profiles_dir, O.KEY, {"uf": uf, "partido_sigla": partido_sigla, "cargo": cargo}, after, n)
    return page.select("source", "id_externo", "nome", "cargo", "uf", "partido_sigla", "sci_score", "total")


DEFAULT_SEARCHES = ["maria", "jose da", "sergio", "ana", "ines brandao", ""]


def store_official_names(spark: SparkSession, tables_dir: str, index_dir: str) -> None:
    """Index the names of all officials below ``index_dir`` for ``search_officials``."""
    write_name_index(roster_officials(spark, tables_dir), O.KEY, ["nome", "nome_civil"], index_dir)


def search_officials(spark: SparkSession, tables_dir: str, queries: list[str] | None = None, index_dir: str | None = None) -> DataFrame:
    """Officials with names in which every word of a query begins a word. The
    index in ``index_dir`` answers; without that folder it is written first."""
    if index_dir is None:
        index_dir = new_run_dir(spark, "official_names")
        store_official_names(spark, tables_dir, index_dir)
    return search_name_index(spark, index_dir, queries if queries is not None else DEFAULT_SEARCHES, O.KEY)


def official_roster_stream(spark: SparkSession, tables_dir: str, work_dir: str | None = None,
                           salt: str | None = None) -> DataFrame:
    """Land each crawl run of the roster as its own folder, then keep the
    officials snapshot current with the incremental stream."""
    from civiclens.sources.landing import land_runs
    from civiclens.streaming.roster import current_roster, start_roster_stream
    root = work_dir or new_run_dir(spark, "roster_stream")
    leg = read_table(spark, tables_dir, "legislators")
    land_runs(leg, f"{root}/landing")
    q = start_roster_stream(spark, f"{root}/landing", f"{root}/store", f"{root}/checkpoint", leg.schema, salt)
    q.awaitTermination()
    return current_roster(spark, f"{root}/store")

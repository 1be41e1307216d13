"""Reference-resolution jobs: election candidates matched to rostered
officials by name, and link tables given the surrogate ids of the stored
officials, roll calls, donors, contracts and companies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civiclens.operators import linking as LK
from civiclens.operators import votes as V
from civiclens.operators.merge import last_per_key
from civiclens.plans.contracts import current_contracts
from civiclens.plans.elections import _conformed_donations
from civiclens.plans.officials import _tse_officials, roster_batch, roster_rows
from civiclens.functions.text import strip_ws
from civiclens.settings import salt_of
from civiclens.sources.tables import SEQ, read_table


def _roster_accepted(spark, tables_dir, salt):
    out = None
    for source in ("camara", "senado"):
        acc = roster_batch(roster_rows(spark, tables_dir, source), source, salt).accepted
        out = acc if out is None else out.unionByName(acc)
    return out


def resolve_by_name(spark: SparkSession, tables_dir: str, salt: str | None = None) -> DataFrame:
    """Election candidates matched to rostered officials by name. The
    latest crawl run of each house is the batch; officials seen only in
    earlier runs are the stored side. Unresolved candidates stay, with a
    null official."""
    s = salt_of(spark, salt)
    acc = _roster_accepted(spark, tables_dir, s)
    latest = acc.groupBy("source").agg(F.max("run_date").alias("_latest"))
    acc = acc.join(latest, "source")
    batch = acc.filter(F.col("run_date") == F.col("_latest"))
    stored = last_per_key(acc.filter(F.col("run_date") < F.col("_latest")), ["source", "id_externo"],
                          F.struct("run_date", SEQ), drop=[SEQ])
    cands, _, _ = _tse_officials(spark, tables_dir, s)
    out = LK.resolve_by_name(cands.select("id_externo", "nome", "uf"), "nome", batch, stored,
                             ["source", "id_externo"], F.struct("run_date", SEQ))
    return out.select(F.col("id_externo").alias("sq_candidato"), "nome", "uf",
                      F.col("oficial.source").alias("oficial_source"),
                      F.col("oficial.id_externo").alias("oficial_id_externo"), "via", "ambiguo")


def resolve_foreign_keys(spark: SparkSession, tables_dir: str, salt: str | None = None) -> DataFrame:
    """Vote, donation and contract links with surrogate ids in place of
    external ids: one row per link with its table, natural keys as text
    and the two ids (null where the stored dimension lacks the key)."""
    s = salt_of(spark, salt)
    raw_votes = read_table(spark, tables_dir, "votes")
    accepted, _ = V.conform_votes(raw_votes)
    roster = _roster_accepted(spark, tables_dir, s).select("source", "id_externo")
    roll_calls = V.roll_call_headers(raw_votes).select("source", "id_externo")
    votes = LK.resolve_foreign_keys(
        accepted.select("source", "mandatario_id_externo", "votacao_id_externo"),
        [LK.ForeignKey(["source", "mandatario_id_externo"], roster, ["source", "id_externo"], "mandatarios",
                       "id_origem"),
         LK.ForeignKey(["source", "votacao_id_externo"], roll_calls, ["source", "id_externo"], "votacoes",
                       "id_destino")])
    votes = votes.select(F.lit("mandatario_votos").alias("tabela"),
                         F.concat_ws(":", "source", "mandatario_id_externo").alias("chave_origem"),
                         F.concat_ws(":", "source", "votacao_id_externo").alias("chave_destino"),
                         "id_origem", "id_destino")
    donations, persons = _conformed_donations(spark, tables_dir, s)
    cands, _, _ = _tse_officials(spark, tables_dir, s)
    dons = LK.resolve_foreign_keys(
        donations.filter(F.col("doador_cpf_cnpj_hash").isNotNull())
        .select(F.lit("tse").alias("source"), "mandatario_id_externo", "doador_cpf_cnpj_hash"),
        [LK.ForeignKey(["source", "mandatario_id_externo"], cands, ["source", "id_externo"], "mandatarios",
                       "id_origem"),
         LK.ForeignKey(["doador_cpf_cnpj_hash"], persons, ["cpf_hash"], "pessoas_fisicas", "id_destino")])
    dons = dons.select(F.lit("doacoes").alias("tabela"),
                       F.concat_ws(":", "source", "mandatario_id_externo").alias("chave_origem"),
                       F.col("doador_cpf_cnpj_hash").alias("chave_destino"), "id_origem", "id_destino")
    contracts = current_contracts(spark, tables_dir)
    companies = read_table(spark, tables_dir, "registry_companies").select(
        strip_ws("cnpj_basico").alias("cnpj_basico"))
    links = LK.resolve_foreign_keys(
        contracts.filter(F.col("empresa_cnpj").isNotNull()).select("numero", "empresa_cnpj"),
        [LK.ForeignKey(["numero"], contracts, ["numero"], "contratos_gov", "id_origem"),
         LK.ForeignKey(["empresa_cnpj"], companies, ["cnpj_basico"], "empresas", "id_destino")])
    links = links.select(F.lit("contrato_empresas").alias("tabela"), F.col("numero").alias("chave_origem"),
                         F.col("empresa_cnpj").alias("chave_destino"), "id_origem", "id_destino")
    return votes.unionByName(dons).unionByName(links)

"""Graph export job: officials, roll calls, partner persons and companies
as vertices; typed vote edges and partner edges, each with both endpoints
present. Properties are text with nulls left out."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civiclens.operators import graph as GR
from civiclens.operators import registry as R
from civiclens.operators import votes as V
from civiclens.operators.merge import merge_nodes as merge_node_rows
from civiclens.plans.officials import merge_nodes as official_nodes
from civiclens.plans.registry import _partners
from civiclens.settings import salt_of
from civiclens.sources.tables import SEQ, read_table

OFFICIAL_PROPS = ["nome", "nome_civil", "email", "sigla_partido", "sigla_uf"]


def export_graph(spark: SparkSession, tables_dir: str, salt: str | None = None) -> DataFrame:
    """One table of vertices and edges (``GRAPH_COLUMNS``).

    Vote edges whose official has no vertex are left out, as a graph merge
    would; partner edges create the company vertex they point to, which
    carries only its root."""
    officials = official_nodes(spark, tables_dir)
    votes = read_table(spark, tables_dir, "votes")
    accepted, _ = V.conform_votes(votes)
    roll_calls = merge_node_rows(V.roll_call_headers(votes), ["source", "id_externo"],
                                 ["descricao", "id_proposicao", "data"], F.col("data"))
    vote_edges = (V.vote_edges(accepted)
                  .join(officials.select("source", F.col("legislator_id").cast("string")
                                         .alias("mandatario_id_externo")),
                        ["source", "mandatario_id_externo"], "left_semi"))
    links, persons, _ = R.conform_partners(_partners(spark, tables_dir), salt_of(spark, salt))
    person_links = links.filter(F.col("pessoa_cpf_hash").isNotNull())
    partner_edges = person_links.groupBy("pessoa_cpf_hash", "empresa_cnpj").agg(
        *[F.max_by(c, F.when(F.col(c).isNotNull(), F.col(SEQ))).alias(c) for c in ("qualificacao", "data_entrada")])
    companies = person_links.select("empresa_cnpj").distinct()
    return GR.export_graph([
        GR.vertices(officials, "Mandatario", ["source", "legislator_id"], OFFICIAL_PROPS),
        GR.vertices(roll_calls, "Votacao", ["source", "id_externo"], ["descricao", "id_proposicao", "data"]),
        GR.vertices(persons, "PessoaFisica", ["cpf_hash"], ["nome", "tipo"]),
        GR.vertices(companies, "Empresa", ["empresa_cnpj"], []),
        GR.edges(vote_edges, F.col("edge_type"), "Mandatario", ["source", "mandatario_id_externo"],
                 "Votacao", ["source", "votacao_id_externo"], ["data"]),
        GR.edges(partner_edges, "SOCIO_DE", "PessoaFisica", ["pessoa_cpf_hash"], "Empresa", ["empresa_cnpj"],
                 ["qualificacao", "data_entrada"]),
    ])

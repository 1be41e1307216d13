"""Consistency score of officials: six deductions of up to 250 points each
from 1000, with one neutral finding for each deduction.

Officials are the people of ``link_officials``, so that a deputy's votes, the
same person's candidacies and the office that hires relatives meet. Every score
job reads one stored set of deductions, so an official has the same score in all
of them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civiclens.functions.privacy import digits_only, hash_id
from civiclens.operators import scoring as S
from civiclens.operators import votes as V
from civiclens.operators.elections import conform_assets, ingest_donations
from civiclens.plans import transparency as T
from civiclens.plans.elections import _assets, _sets
from civiclens.plans.officials import linked_records
from civiclens.plans.registry import enriched_companies, family_contracts, relatives_partnerships
from civiclens.session import cut_lineage, new_run_dir
from civiclens.settings import salt_of
from civiclens.sources.tables import read_table, store_partitioned

MONEY_SUM = "decimal(28,2)"
#: Dimensions in the order of the score's columns, with the fact that a finding states.
DIMENSIONS = {
    "patrimonio": "Crescimento do patrimonio declarado acima da remuneracao do periodo",
    "voto_doador": "Parcela de votos favoraveis em projetos do setor de doadores",
    "contrato_familiar": "Contratos federais com empresas de familiares",
    "emenda_vinculo": "Emendas com familiares ou empresas deles como beneficiarios",
    "gabinete_familiar": "Familiares contratados no proprio gabinete",
    "voto_pos_doacao": "Mudanca de votos favoraveis ao setor apos doacao",
}
BANDS = [(250, "Critico"), (500, "Baixo"), (750, "Moderado")]


def person_records(spark: SparkSession, tables_dir: str, salt: str | None = None) -> DataFrame:
    """(source, id_externo, person_id, cpf_hash) of every official record, stored once."""
    return cut_lineage(linked_records(spark, tables_dir, salt).drop("matched_by"), "person_records")


def _stored_sets(spark, tables_dir):
    return cut_lineage(_sets(spark, tables_dir), "candidate_sets")


def _of_person(df: DataFrame, people: DataFrame, source: Column, record_id: Column) -> DataFrame:
    key = people.select(F.col("source").alias("_source"), F.col("id_externo").alias("_id"), "person_id")
    return df.withColumns({"_source": source, "_id": record_id.cast("string")}).join(key, ["_source", "_id"]).drop("_source", "_id")


def _scored(df: DataFrame, severity: Column) -> DataFrame:
    """Add severity, held within 0 and 1, and its points."""
    return df.withColumn("severity", S.clamp01(severity)).withColumn("points", F.round(250 * F.col("severity")).cast("int"))


def wealth_vs_income(spark: SparkSession, tables_dir: str, salt: str | None = None, people: DataFrame | None = None,
                     sets: DataFrame | None = None) -> DataFrame:
    """Growth of declared wealth between a person's first and last declaration
    against the pay of the years between."""
    s = salt_of(spark, salt)
    people = people if people is not None else person_records(spark, tables_dir, s)
    assets = _of_person(conform_assets(_assets(spark, tables_dir, sets if sets is not None else _stored_sets(spark, tables_dir))), people, F.lit("tse"), F.col("mandatario_id_externo"))
    years = assets.groupBy("person_id", "ano_eleicao").agg(F.sum("valor_declarado").cast(MONEY_SUM).alias("total"))
    span = years.groupBy("person_id").agg(
        F.min("ano_eleicao").alias("ano_inicial"), F.max("ano_eleicao").alias("ano_final"),
        F.min_by("total", "ano_eleicao").alias("primeiro"), F.max_by("total", "ano_eleicao").alias("ultimo")).filter("ano_final > ano_inicial")
    span = cut_lineage(span, "wealth_spans")
    hashes = people.filter(F.col("cpf_hash").isNotNull()).select("person_id", "cpf_hash").distinct()
    pay = read_table(spark, tables_dir, "salaries").distinct().select(hash_id("cpf", s, "cpf").alias("cpf_hash"), "ano", "valor_bruto")
    pay = (pay.join(hashes, "cpf_hash").join(span.select("person_id", "ano_inicial", "ano_final"), "person_id")
           .filter("ano > ano_inicial and ano <= ano_final").groupBy("person_id").agg(F.sum("valor_bruto").cast(MONEY_SUM).alias("remuneracao")))
    growth = (F.col("ultimo") - F.col("primeiro")).cast(MONEY_SUM)
    out = span.join(pay, "person_id", "left").withColumn("crescimento", growth)
    out = out.withColumn("inexplicado", (F.col("crescimento") - F.col("remuneracao")).cast(MONEY_SUM))
    severity = F.when((F.col("crescimento") > 0) & F.col("remuneracao").isNotNull(),
                      F.col("inexplicado").cast("double") / F.col("crescimento").cast("double")).otherwise(0.0)
    return _scored(out, severity).select(
        "person_id", "ano_inicial", "ano_final", "crescimento",
        F.when(F.col("primeiro") != 0, F.col("crescimento").cast("double") * 100 / F.col("primeiro").cast("double")).alias("crescimento_pct"),
        "remuneracao", F.when(F.col("remuneracao") != 0, F.col("ultimo").cast("double") / F.col("remuneracao").cast("double")).alias("razao"),
        "inexplicado", "severity", "points")


def sector_donations(spark: SparkSession, tables_dir: str, people: DataFrame, sets: DataFrame | None = None) -> DataFrame:
    """Donations of companies whose industry is known, per person and industry division."""
    rows = read_table(spark, tables_dir, "donations", with_seq=True).filter(F.length(digits_only("nr_cpf_cnpj_doador")) == 14)
    given = ingest_donations(rows, sets if sets is not None else _stored_sets(spark, tables_dir)).withColumn("_d", digits_only("cpf_cnpj_doador"))
    sectors = enriched_companies(spark, tables_dir).filter(F.col("cnae_principal").isNotNull()).select(
        F.col("cnpj_basico").alias("_root"), F.left("cnae_principal", F.lit(2)).alias("setor"))
    given = given.withColumn("_root", F.left("_d", F.lit(8))).join(sectors, "_root")
    return _of_person(given, people, F.lit("tse"), F.col("sq_candidato")).select("person_id", "setor", "valor", F.col("data_receita").alias("data"))


def sector_votes(spark: SparkSession, tables_dir: str, people: DataFrame) -> DataFrame:
    """Votes of each person on bills that concern an industry division, once for each division."""
    raw = read_table(spark, tables_dir, "votes")
    sectors = cut_lineage(raw.select("source", F.col("id_votacao").alias("votacao_id_externo"), "data", "id_proposicao").distinct()
               .join(read_table(spark, tables_dir, "bill_sectors"), "id_proposicao")
               .select("source", "votacao_id_externo", "data", F.col("divisao_cnae").alias("setor")).distinct(), "roll_call_sectors")
    # Votes are accepted or rejected by roll call, so those without an industry can go first.
    roll_calls = sectors.select("source", F.col("votacao_id_externo").alias("id_votacao"), "data").distinct()
    votes = V.conform_votes(raw.join(roll_calls, V.ROLL_CALL, "left_semi"))[0].join(sectors, ["source", "votacao_id_externo", "data"])
    return _of_person(votes, people, F.col("source"), F.col("mandatario_id_externo")).select("person_id", "setor", "data", "voto")


def _votes_and_donations(spark, tables_dir, people, sets=None):
    people = people if people is not None else person_records(spark, tables_dir)
    return (cut_lineage(sector_votes(spark, tables_dir, people), "sector_votes"), cut_lineage(sector_donations(spark, tables_dir, people, sets), "sector_donations"))


def vote_donor_alignment(spark: SparkSession, tables_dir: str, inputs: tuple[DataFrame, DataFrame] | None = None) -> DataFrame:
    """Per person and donor industry: donations and the favourable share of votes on its bills."""
    votes, given = inputs or _votes_and_donations(spark, tables_dir, None)
    cast = votes.groupBy("person_id", "setor").agg(F.count(F.lit(1)).alias("n_votos"), F.count_if(F.col("voto") == "Sim").alias("n_favoraveis"))
    given = given.groupBy("person_id", "setor").agg(F.sum("valor").cast(MONEY_SUM).alias("valor_doado"))
    share = F.col("n_favoraveis") / F.col("n_votos")
    return _scored(given.join(cast, ["person_id", "setor"]).withColumn("pct_favoravel", 100 * share), 2 * share - 1).select(
        "person_id", "setor", "valor_doado", "n_votos", "n_favoraveis", "pct_favoravel", "severity", "points")


def vote_shift_after_donation(spark: SparkSession, tables_dir: str, inputs: tuple[DataFrame, DataFrame] | None = None, days: int = 180) -> DataFrame:
    """Per person, donor industry and donation day: the favourable share of
    votes on its bills in the ``days`` before and after, and the change."""
    votes, given = inputs or _votes_and_donations(spark, tables_dir, None)
    shift = S.vote_shift(votes, given, days).select(
        "person_id", "setor", "data_doacao", (100 * F.col("share_antes")).alias("pct_antes"), (100 * F.col("share_depois")).alias("pct_depois"))
    shift = shift.withColumn("variacao", F.col("pct_depois") - F.col("pct_antes"))
    return _scored(shift, F.col("variacao") / 100)


def amendment_links(spark: SparkSession, tables_dir: str, salt: str | None = None, partnerships: DataFrame | None = None) -> DataFrame:
    """Per official: the amendments that the official wrote and that pay a
    relative or a company in which a relative is a partner, and their share of
    all that the official's amendments paid."""
    s = salt_of(spark, salt)
    kin = read_table(spark, tables_dir, "relatives").filter(F.length(digits_only("relative_cpf")) == 11).select(
        "official_source", "official_id", hash_id("relative_cpf", s, "cpf").alias("beneficiario_hash")).distinct()
    partnerships = partnerships if partnerships is not None else relatives_partnerships(spark, tables_dir)
    amendments = cut_lineage(T.latest_amendments(spark, tables_dir, s)[0], "latest_amendments")
    written = T.authorships(spark, tables_dir, amendments).select("official_source", "official_id", "numero").join(amendments, "numero")
    people = written.join(kin, ["official_source", "official_id", "beneficiario_hash"], "left_semi")
    companies = written.join(partnerships.select("official_source", "official_id", F.col("cnpj_basico").alias("beneficiario_raiz")).distinct(),
                             ["official_source", "official_id", "beneficiario_raiz"], "left_semi")
    key = ["official_source", "official_id"]
    linked = people.unionByName(companies).select(*key, "numero", "valor_pago").distinct().groupBy(*key).agg(
        F.count(F.lit(1)).alias("n_emendas"), F.sum("valor_pago").cast(MONEY_SUM).alias("valor_vinculado"))
    paid = written.groupBy(*key).agg(F.sum("valor_pago").cast(MONEY_SUM).alias("valor_total"))
    return _scored(linked.join(paid, key), F.when(F.col("valor_total") > 0, F.col("valor_vinculado").cast("double") / F.col("valor_total").cast("double")).otherwise(0.0))


def deductions(spark: SparkSession, tables_dir: str, people: DataFrame) -> DataFrame:
    """(person_id, dimensao, points, metrica) of every dimension that takes
    points, the highest of a person's rows each."""
    sets = _stored_sets(spark, tables_dir)
    inputs = _votes_and_donations(spark, tables_dir, people, sets)
    partnerships = cut_lineage(relatives_partnerships(spark, tables_dir), "relatives_partnerships")
    by_record = lambda df: _of_person(df, people, F.col("official_source"), F.col("official_id"))
    parts = {
        "patrimonio": (wealth_vs_income(spark, tables_dir, people=people, sets=sets), "inexplicado"),
        "voto_doador": (vote_donor_alignment(spark, tables_dir, inputs), "pct_favoravel"),
        "contrato_familiar": (by_record(family_contracts(spark, tables_dir, partnerships=partnerships)), "valor"),
        "emenda_vinculo": (by_record(amendment_links(spark, tables_dir, partnerships=partnerships)), "valor_vinculado"),
        "gabinete_familiar": (by_record(T.family_hiring(spark, tables_dir)), "n_parentes"),
        "voto_pos_doacao": (vote_shift_after_donation(spark, tables_dir, inputs), "variacao"),
    }
    out = None
    for name, (rows, metric) in parts.items():
        part = (rows.filter("points > 0").select("person_id", F.lit(name).alias("dimensao"), "points", F.concat(F.lit(f"{metric}="), F.col(metric).cast("string")).alias("metrica")))
        part = part.groupBy("person_id", "dimensao").agg(F.max(F.struct("points", "metrica")).alias("x")).select("person_id", "dimensao", "x.*")
        out = part if out is None else out.unionByName(part)
    return out


def findings_of(taken: DataFrame) -> DataFrame:
    """One neutral finding for each deduction."""
    facts = F.create_map(*[F.lit(x) for pair in DIMENSIONS.items() for x in pair])
    return taken.select("person_id", "dimensao", F.col("points").alias("score_impacto"), facts[F.col("dimensao")].alias("descricao_neutra"), "metrica",
                        F.array(F.col("dimensao")).alias("fontes"))


def _run(spark: SparkSession, tables_dir: str, as_of: dt.date | None = None, out_dir: str | None = None) -> tuple[DataFrame, DataFrame, dt.date]:
    """Compute scores and findings, store them by as-of date and return all that are stored, with the date of this run."""
    root = out_dir or new_run_dir(spark, "consistency_score")
    day = as_of or read_table(spark, tables_dir, "legislators").agg(F.max("run_date")).first()[0]
    people = person_records(spark, tables_dir)
    taken = cut_lineage(deductions(spark, tables_dir, people), "deductions")
    points = taken.groupBy("person_id").agg(*[F.coalesce(F.max(F.when(F.col("dimensao") == d, F.col("points"))), F.lit(0)).alias(d) for d in DIMENSIONS])
    scores = people.filter(F.col("source").isin("camara", "senado")).select("person_id").distinct().join(points, "person_id", "left")
    scores = scores.select("person_id", *[F.coalesce(d, F.lit(0)).alias(d) for d in DIMENSIONS])
    total = F.greatest(F.lit(0), 1000 - sum((F.col(d) for d in DIMENSIONS), F.lit(0)))
    band = F.lit("Alto")
    for most, name in reversed(BANDS):
        band = F.when(F.col("score") <= most, name).otherwise(band)
    scores = scores.withColumn("score", total.cast("int")).withColumn("banda", band)
    findings = findings_of(taken.join(scores.select("person_id"), "person_id", "left_semi"))
    return (*[store_partitioned(df.withColumn("as_of", F.lit(day).cast("date")), f"{root}/{name}", "as_of", keep_others=True)
              for name, df in (("scores", scores), ("findings", findings))], day)


def consistency_score_job(spark: SparkSession, tables_dir: str, as_of: dt.date | None = None, out_dir: str | None = None) -> DataFrame:
    """Whole score job: points taken in each dimension, the score and its band,
    stored with the findings under the as-of date, by default the latest roster
    crawl. A run for the same date replaces it."""
    scores, _, day = _run(spark, tables_dir, as_of, out_dir)
    return scores.filter(F.col("as_of") == F.lit(day).cast("date")).drop("as_of")


def consistency_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score and band of every official."""
    return consistency_score_job(spark, tables_dir).select("person_id", "score", "banda")


def score_findings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The findings behind the scores."""
    return _run(spark, tables_dir)[1].drop("as_of")


def score_extremes(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` highest and the ``k`` lowest scores, ties by person id."""
    scores = consistency_score(spark, tables_dir)
    ends = [scores.orderBy(order, "person_id").limit(k).withColumn("ponta", F.lit(end)) for end, order in (("maior", F.desc("score")), ("menor", F.asc("score")))]
    return ends[0].unionByName(ends[1])


def score_history(spark: SparkSession, tables_dir: str, history_dir: str | None = None, as_of: dt.date | None = None) -> DataFrame:
    """Every stored score of each official with its change since the one
    before. Runs with the same ``history_dir`` build up the history."""
    return S.with_changes(_run(spark, tables_dir, as_of, history_dir)[0].select("person_id", "as_of", "score"))

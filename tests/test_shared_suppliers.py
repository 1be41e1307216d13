"""Suppliers that an official's office and campaigns both paid. All people, companies and ids are made up for the test."""

import hashlib
import re
from datetime import date
from decimal import Decimal

import pytest

from civiclens.plans.expenses import shared_suppliers

from .conftest import sf_dir

ANA, RUI, TAXI, PRINT = "52601815908", "11144477735", "11222333000181", "44555666000172"


@pytest.fixture
def tables(spark, tmp_path):
    """Two deputies who were candidates, Ana twice and in the senate too, and what they paid."""
    def store(name, rows):
        schema = spark.read.parquet(f"{sf_dir('sf0.001')}/{name}.parquet").schema
        spark.createDataFrame([tuple(r.get(f.name) for f in schema) for r in rows], schema).write.parquet(f"{tmp_path}/{name}.parquet")

    day = date(2024, 1, 1)
    official = lambda source, key, cpf, name: {"source": source, "legislator_id": key, "run_date": day, "nome": name, "cpf": cpf, "sigla_uf": "BA"}
    store("legislators", [official("camara", 1, ANA, "Ana Um"), official("senado", 2, None, "Ana Um"), official("camara", 3, RUI, "Rui Dois")])
    candidate = lambda sq, cpf, name, year: {"sq_candidato": sq, "nr_cpf_candidato": cpf, "nm_candidato": name, "ds_cargo": "SENADOR", "sg_uf": "SP",
                                             "ano_eleicao": str(year), "dump_year": year}
    store("candidates", [candidate("10", ANA, "Ana Um", 2018), candidate("11", ANA, "Ana Um", 2022), candidate("30", RUI, "Rui Dois", 2022)])
    spent = lambda sq, year, supplier, amount: {"sq_candidato": sq, "ano_eleicao": str(year), "dump_year": year, "nr_cpf_cnpj_fornecedor": supplier,
                                                "vr_despesa_contratada": amount, "ds_origem_despesa": "Fundo", "dt_despesa": "01/09/2022"}
    store("campaign_expenses", [spent("10", 2018, TAXI, "100,00"), spent("11", 2022, "11.222.333/0001-81", "50,00"), spent("11", 2022, None, "7,00"),
                                spent("30", 2022, PRINT, "9,00"), spent("30", 2022, "123", "9,00")])
    paid = lambda source, key, supplier, amount, document="1": {"source": source, "legislator_id": key, "run_date": day, "ano": 2024, "mes": 1, "tipo_despesa": "Taxi",
                                                                "cnpj_cpf_fornecedor": supplier, "valor_liquido": amount, "numero_documento": document}
    store("expenses", [paid("camara", 1, TAXI, "10,00")] * 2 + [paid("camara", 1, "11222333/0001-81", "-4,00"), paid("camara", 1, TAXI, "10,00", "2"),
          paid("senado", 2, TAXI, "1,00"), paid("camara", 1, TAXI, None), paid("camara", 1, None, "5,00"), paid("camara", 1, PRINT, "5,00"), paid("camara", 3, TAXI, "5,00"),
          paid("camara", 3, "123", "5,00"), paid(None, 1, TAXI, "5,00"), paid("camara", None, TAXI, "5,00")])
    return str(tmp_path)


def test_counts_and_totals_of_both_sides(spark, tables):
    assert [tuple(r) for r in shared_suppliers(spark, tables, "salt").collect()] == [
        ("camara:1", hashlib.sha256(f"salt:{TAXI}".encode()).hexdigest(), 4, Decimal("17.00"), 2, Decimal("150.00"))]


def test_office_payments_meet_the_campaigns_where_they_were_summed(spark, tables):
    """Only removing repeats and summing shuffle office payments, even if no side is small enough to be broadcast."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = shared_suppliers(spark, tables)._jdf.queryExecution().executedPlan().toString().splitlines()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    nodes = [(len(m[1]), m[2]) for m in (re.match(r"([ :]*[:+]- )(.*)", line) for line in plan) if m]  # other lines belong to values with line ends
    at = next(i for i, (_, node) in enumerate(nodes) if "FileScan" in node and "valor_liquido" in node)
    level, shuffles = nodes[at][0], 0
    for depth, node in reversed(nodes[:at]):  # from the scan up to the first join
        if depth < level:
            level = depth
            if "Join" in node.split(" ")[0]:
                break
            shuffles += "Exchange" in node
    assert shuffles == 2

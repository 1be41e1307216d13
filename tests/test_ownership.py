"""Company groups over chains, circles and a partner with many companies."""

from civiclens.functions.privacy import digits_only
from civiclens.plans.ownership import company_groups, group_companies, holdings, reached_companies
from civiclens.plans.registry import ingest_partners

from .conftest import sf_dir


def united(pairs, nodes):
    """Groups by union-find."""
    parent = {n: n for n in nodes}

    def root(n):
        while parent[n] != n:
            parent[n] = parent[parent[n]]
            n = parent[n]
        return n

    for a, b in pairs:
        a, b = sorted((root(a), root(b)))
        parent[b] = a
    return {n: root(n) for n in nodes}


def test_groups_of_any_shape(spark):
    company = lambda i: f"{i:08d}"
    chain = [(2, "p", "1", f"{i:011d}", company(i + k)) for i in range(1, 60) for k in (0, 1)]
    hot = [(2, "p", "1", "999.999.999-99", company(1000 + i)) for i in range(500)]
    circle = [(1, "c", "1", company(2000) + "000199", company(2001)), (1, "c", "1", company(2001) + "000199", company(2000))]
    apart = [(2, "p", "1", "123", company(3000)), (2, "p", "1", "123", company(3001)), (3, "p", "1", None, company(3002)), (1, "c", "1", company(3003) + "000100", company(3003))]
    rows = [(kind, doc, root) for kind, _, _, doc, root in chain + hot + circle + apart]
    df = spark.createDataFrame(rows * 2, "tipo_socio int, cpf_cnpj_socio string, cnpj_basico string")
    got = {r.cnpj_basico: (r.grupo, r.n_empresas) for r in group_companies(holdings(df)).collect()}
    expected = {company(i): (company(1), 60) for i in range(1, 61)} | {company(1000 + i): (company(1000), 500) for i in range(500)}
    expected |= {company(i): (company(2000), 2) for i in (2000, 2001)} | {company(i): (company(i), 1) for i in range(3000, 3004)}
    assert got == expected
    assert group_companies(holdings(df.limit(0))).count() == 0


def test_groups_of_the_registry(spark):
    rows = ingest_partners(spark, sf_dir()).select("tipo_socio", "cnpj_basico", digits_only("cpf_cnpj_socio").alias("id")).collect()
    owned = [(r.id[:8], r.cnpj_basico) for r in rows if r.tipo_socio == 1 and r.id and len(r.id) == 14]
    persons, pairs = {}, list(owned)
    for r in rows:
        if r.tipo_socio == 2 and r.id and len(r.id) == 11:
            pairs.append((persons.setdefault(r.id, r.cnpj_basico), r.cnpj_basico))
    expected = united(pairs, {r.cnpj_basico for r in rows} | {a for a, _ in owned})
    assert {r.cnpj_basico: r.grupo for r in company_groups(spark, sf_dir()).collect()} == expected


def test_chains_and_circles_of_holdings(spark):
    held = [("p", False, "c0")] + [(f"c{i}", True, f"c{i + 1}") for i in range(12)] + [("c12", True, "c3"), ("c0", True, "c5"), ("q", False, "c12"), (None, None, "c7")]
    starts = spark.createDataFrame([("a", "p"), ("b", "q"), ("c", "nobody")], "who string, owner string")
    held = spark.createDataFrame(held * 2, "owner string, is_company boolean, company string")
    got = {(r.who, r.company): r.steps for r in reached_companies(starts, held).collect()}
    from_a = {0: 1, 1: 2, 2: 3, 3: 4, 4: 5} | {i: i - 3 for i in range(5, 13)}
    from_b = {12: 1} | {i: i - 1 for i in range(3, 12)}
    assert got == {("a", f"c{i}"): n for i, n in from_a.items()} | {("b", f"c{i}"): n for i, n in from_b.items()}

from datetime import date, timedelta
from fractions import Fraction
from math import comb

from hypothesis import given, settings
from hypothesis import strategies as st

from chainlake.operators.stats import fisher_exact
from chainlake.plans import risk


def _exact_fisher(a, b, c, d):
    r1, r2, c1, n = a + b, c + d, a + c, a + b + c + d
    if min(r1, r2, c1, b + d) == 0:
        return 1.0
    def p(x):
        return Fraction(comb(r1, x) * comb(r2, c1 - x), comb(n, c1))
    pa = p(a)
    lo, hi = max(0, c1 - r2), min(r1, c1)
    return float(sum(p(x) for x in range(lo, hi + 1) if p(x) <= pa * Fraction(10**7 + 1, 10**7)))


def test_fisher_known_values(spark):
    t = spark.createDataFrame([("x", 3, 1, 1, 3), ("y", 8, 2, 1, 5), ("z", 120, 14, 3930, 0)],
                              "k string, a long, b long, c long, d long")
    got = {r.k: r.p_value for r in fisher_exact(t, "k").collect()}
    for k, want in {"x": 0.4857142857142857, "y": 0.03496503496503497, "z": 9.088340229057653e-22}.items():
        assert abs(got[k] - want) <= 1e-12 * want


@settings(max_examples=20, deadline=None)
@given(st.lists(st.tuples(*(st.integers(0, 30) for _ in range(4))), min_size=1, max_size=8))
def test_fisher_matches_exact_rationals(spark, tables):
    rows = [(str(i), *t) for i, t in enumerate(tables)]
    df = spark.createDataFrame(rows, "k string, a long, b long, c long, d long")
    got = {r.k: r.p_value for r in fisher_exact(df, "k").collect()}
    for k, a, b, c, d in rows:
        want = _exact_fisher(a, b, c, d)
        assert abs(got[k] - want) <= 1e-9 * max(want, 1e-300), (a, b, c, d)


def _inputs(spark, counts, chain="c1"):
    projects = spark.createDataFrame([(i, f"p{i}", chain, "dex") for i in range(len(counts))],
                                     "project_id long, name string, chain string, category string")
    incidents = [(100 * i + j, i) for i, n in enumerate(counts) for j in range(n)]
    incidents += incidents[:1]          # an exact repeat counts once
    incidents.append((999_999, 10_000))  # an incident of an unknown project
    inc = spark.createDataFrame(incidents, "incident_id long, project_id long")
    return projects, inc


def test_state_counts_and_markov(spark):
    p, i = _inputs(spark, [0, 0, 1, 1, 1, 3, 2, 0, 0, 0])
    s = {r.cohort: r for r in risk.hack_state_counts(p, i).collect()}
    assert (s["all"].n0, s["all"].n1, s["all"].n2, s["all"].population) == (5, 3, 2, 10)
    m = risk.transition_matrix(p, i).collect()
    by_from = {}
    for r in m:
        by_from.setdefault((r.cohort, r.from_state), 0.0)
        by_from[(r.cohort, r.from_state)] += r.p
    assert all(abs(v - 1) < 1e-12 for v in by_from.values()) and len(m) == 18
    d0 = risk.state_distribution(p, i, 0).where("cohort = 'all'").first()
    d1 = risk.state_distribution(p, i, 1).where("cohort = 'all'").first()
    assert (d0.p_never, d0.p_once, d0.p_multiple) == (1.0, 0.0, 0.0)
    assert abs(d1.p_once - 0.3) < 1e-12 and abs(d1.p_never - 0.7) < 1e-12
    d2 = risk.state_distribution(p, i, 2).where("cohort = 'all'").first()
    # by hand: v2 = v1 P with p01 = 0.3, p12 = 0.4
    assert abs(d2.p_never - 0.49) < 1e-12 and abs(d2.p_once - (0.7 * 0.3 + 0.3 * 0.6)) < 1e-12
    assert abs(d2.p_multiple - 0.3 * 0.4) < 1e-12
    assert risk.unknown_project_incidents(p, i).count() == 1


def test_summary_table_odds_and_risks_by_hand(spark):
    # 10 projects: 5 never hit, 3 once, one twice and one three times
    p, i = _inputs(spark, [0, 0, 1, 1, 1, 3, 2, 0, 0, 0])
    one = lambda frame: tuple(frame.where("cohort = 'all'").drop("cohort").first())
    assert one(risk.incident_summary(p, i)) == (10, 8, 5, 3, 2, 40.0)
    assert one(risk.contingency_table(p, i)) == (3, 2, 5, 0, 3.5, 2.5, 5.5, 0.5)
    raw, adjusted = one(risk.odds_ratio(p, i))
    assert raw == 0.0 and abs(adjusted - 3.5 * 0.5 / (2.5 * 5.5)) < 1e-12
    again, first, relative = one(risk.relative_risk(p, i))
    assert (again, first) == (0.4, 0.5) and abs(relative - 0.8) < 1e-12
    p01, p12, likelier, factor = one(risk.transition_risk_ratio(p, i))
    assert (p01, p12, likelier) == (0.3, 0.4, True) and abs(factor - 4 / 3) < 1e-12


def test_no_incidents_gives_nulls_not_errors(spark):
    p, i = _inputs(spark, [0, 0, 0])
    r = risk.repeat_hack_risk_report(p, i.where("project_id = 10000")).where("cohort = 'all'").first()
    assert r.n0 == 3 and r.p_again is None and r.relative_risk is None and r.factor is None and r.p_value == 1.0
    assert r.p_never == 1.0


def test_repeat_survival_by_hand(spark):
    projects = spark.createDataFrame([(1, "A"), (2, "A"), (3, "B"), (4, "B")], "project_id long, chain string")
    day = lambda n: date(2024, 1, 1) + timedelta(days=n)
    incidents = spark.createDataFrame(
        [(10, 1, day(0)), (10, 1, day(0)), (11, 1, day(5)), (12, 1, day(6)), (13, 2, day(2)), (14, 3, day(1)), (15, 3, day(1)), (16, 99, day(20))],
        "incident_id long, project_id long, incident_date date")
    found = sorted(map(tuple, risk.repeat_survival(projects, incidents).collect()))
    # Project 1 is hit again after 5 days, 3 on the same day; 2 is watched for 18 days.
    assert [r[:4] for r in found] == [("A", 5, 2, 1), ("B", 0, 1, 1), ("all", 0, 3, 1), ("all", 5, 2, 1)]
    assert [round(r[4], 9) for r in found] == [0.5, 0.0, round(2 / 3, 9), round(1 / 3, 9)]

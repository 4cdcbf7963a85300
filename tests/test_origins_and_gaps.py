"""Read gaps, account origins and risk drivers of small made-up rows, against plain versions."""

import datetime as dt
import json
import random

import numpy as np
import pytest

from chainlake.plans import accounts, pages, risk_model

LEDGER = 1 << 32


def page(kind, cursor, *tokens, status=200):
    body = json.dumps({"_embedded": {"records": [{"paging_token": t} for t in tokens]}})
    return kind, f"https://h.example/{kind}?cursor={cursor}&limit=200", status, body


def gaps(spark, rows):
    found = pages.cursor_read_gaps(spark.createDataFrame(rows, "kind string, url string, http_status int, body string"))
    return sorted((r["kind"], r["resume_after"], r["stop_at"]) for r in found.collect())


def test_gaps_between_trade_reads(spark):
    rows = [page("trades", 10, "12-0", "20-3"), page("trades", "20-1", "20-9"), page("trades", 20, "25-0"), page("trades", 40, "50-1"),
            page("trades", 30), page("trades", 5, status=500), page("trades", "50-1", status=429), page("trades", 41, "45-0")]
    assert gaps(spark, rows + rows[:2]) == [("trades", "20-9", "20"), ("trades", "25-0", "40"), ("trades", "5", "10"), ("trades", "50-1", None)]
    assert gaps(spark, [page("trades", 10, "12-0"), page("trades", 11, status=500)]) == []
    assert gaps(spark, []) == []


def test_gaps_between_ledger_reads_hold_a_ledger(spark):
    far = 5000 * LEDGER  # several runs of ledgers later
    rows = [page("ledgers", LEDGER - 1, str(3 * LEDGER)), page("ledgers", 4 * LEDGER - 1, str(far)), page("ledgers", 4000 * LEDGER, str(4001 * LEDGER)),
            page("ledgers", far + LEDGER, str(far + 2 * LEDGER)), ("ledgers", "https://h.example/ledgers?cursor=7", 200, "{")]
    assert gaps(spark, rows) == [("ledgers", str(far), str(far + LEDGER))]


def test_account_origins(spark, monkeypatch):
    draw = random.Random(5)
    line = [(f"a{i}", f"a{i - 1}", i) for i in range(1, 40)]
    other = [(f"b{draw.randrange(30)}", f"b{draw.randrange(30)}", 100 + i) for i in range(60)]
    made = line + other + [("self", "self", 300)]
    first = {}
    for account, funder, token in sorted(made, key=lambda r: r[2]):
        first.setdefault(account, (funder, token))
    want = {}
    for account in first:
        at, generation = account, 1
        while first[at][0] in first and first[first[at][0]][1] < first[at][1]:
            at, generation = first[at][0], generation + 1
        want[account] = first[account][0], first[at][0], generation
    shared = [w[1] for w in want.values()]
    rows = [("create_account", True, t, f"day {t}", {"account": a, "funder": f}) for a, f, t in made]
    rows += [("create_account", False, 0, "x", {"account": "a9", "funder": "z"}), ("payment", True, 0, "x", {"account": "a9", "funder": "z"}),
             ("create_account", True, 0, "x", {"account": "a9"})]
    ops = spark.createDataFrame(rows, "type string, transaction_successful boolean, token long, created_at string, details map<string,string>")
    monkeypatch.setattr(accounts.stellar, "operation_ingest", lambda ledgers, pages: ops)
    got = {r["account"]: r for r in accounts.account_origins(spark, None, None).collect()}
    assert {a: (r["creator"], r["origin"], r["generation"]) for a, r in got.items()} == want
    assert all(r["origin_accounts"] == shared.count(r["origin"]) and r["created_at"] == f"day {first[a][1]}" for a, r in got.items())


def test_risk_drivers_minimise_the_penalised_loss(spark):
    draw, day = random.Random(2), dt.date(2024, 1, 1)
    projects = [(i, draw.choice("ab"), draw.choice("xyz"), day - dt.timedelta(days=draw.randrange(-200, 1500)), draw.choice([True, False, None])) for i in range(120)]
    incidents = [(i, draw.randrange(120), day + dt.timedelta(days=draw.randrange(-600, 366))) for i in range(90)] + [(99, 0, day + dt.timedelta(days=365))]
    p = spark.createDataFrame(projects, "project_id long, chain string, category string, launched_on date, audited boolean")
    h = spark.createDataFrame(incidents, "incident_id long, project_id long, incident_date date")
    got = {r["term"]: r["odds_ratio"] for r in risk_model.risk_drivers(spark, p, h).collect()}

    terms = ["intercept", "hacked_before", "audited", "age_years", "chain=a", "chain=b", "category=x", "category=y", "category=z"]
    hacked = lambda i, later: any(q == i and (d > day) == later for _, q, d in incidents)
    known = [r for r in projects if r[3] <= day]
    x = np.array([[1, hacked(i, False), bool(a), (day - d).days / 365, *(c == v for v in "ab"), *(k == v for v in "xyz")] for i, c, k, d, a in known], float)
    y, w, penalty = np.array([hacked(r[0], True) for r in known], float), np.zeros(9), np.diag([0.0] + [1.0] * 8)
    for _ in range(50):
        chance = 1 / (1 + np.exp(-x @ w))
        w -= np.linalg.solve((x.T * (chance * (1 - chance))) @ x + penalty, x.T @ (chance - y) + penalty @ w)
    assert got == pytest.approx(dict(zip(terms, np.exp(w))), rel=1e-6)
    assert risk_model.risk_drivers(spark, p, h.limit(0)).count() == 0

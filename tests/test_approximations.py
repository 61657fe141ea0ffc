"""Approximate queries stay within their stated error of the exact ones."""

from __future__ import annotations

import os
from decimal import Decimal

import pytest

from ledgerwatch import jobs


@pytest.fixture(scope="module")
def tables(data_root):
    return os.path.join(data_root, "sf0.01")


def test_spend_percentile_approx_within_one_point(spark, tables):
    exact = {r.customer_id: r for r in jobs.customer_spend_percentile(spark, tables).collect()}
    approx = {r.customer_id: r for r in jobs.customer_spend_percentile_approx(spark, tables).collect()}
    assert exact.keys() == approx.keys()
    by_amount = {}
    for cid, r in approx.items():
        assert r.average_amount == exact[cid].average_amount
        assert abs(r.spend_percentile - exact[cid].spend_percentile) <= Decimal("1.00")
        by_amount.setdefault(r.average_amount, set()).add(r.spend_percentile)
    assert all(len(v) == 1 for v in by_amount.values())


def test_risk_percentiles_approx_near_exact_positions(spark, tables):
    scores = sorted(r.risk_score for r in jobs.Tables(spark, tables).fact.select("risk_score").collect())
    n, buckets = len(scores), 100
    q, r = divmod(n, buckets)
    tol = int(0.01 * n)
    got = {row.risk_percentile: row for row in jobs.risk_percentiles_approx(spark, tables).collect()}
    assert sorted(got) == list(range(1, min(buckets, n) + 1))
    for b, row in got.items():
        first = (b - 1) * q + min(b - 1, r) + 1
        last = b * q + min(b, r)
        near_first = scores[max(first - 1 - tol, 0): first + tol]
        near_last = scores[max(last - 1 - tol, 0): last + tol]
        assert row.min_score_in_percentile in near_first
        assert row.max_score_in_percentile in near_last


def test_numeric_summary_approx_quartiles_near_exact(spark, tables):
    feed = jobs.Tables(spark, tables).feed
    exact = {r.column_name: r for r in jobs.numeric_summary(spark, tables).collect()}
    for row in jobs.numeric_summary_approx(spark, tables).collect():
        e = exact[row.column_name]
        for f in ("count", "mean", "std", "min", "max"):
            assert row[f] == pytest.approx(e[f], rel=1e-9)
        values = sorted(float(v[0]) for v in feed.select(row.column_name).dropna().collect())
        tol = 0.01 * len(values)
        for p, name in ((0.25, "q25"), (0.5, "q50"), (0.75, "q75")):
            pos = p * (len(values) - 1)
            ranks = [i for i, v in enumerate(values) if v == row[name]]
            assert ranks and min(abs(i - pos) for i in ranks) <= tol + 1

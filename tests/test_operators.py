"""Distributed operators against brute-force versions on small made-up inputs."""

from __future__ import annotations

import os
import random

import numpy as np
from pyspark.sql import functions as F

from ledgerwatch import jobs
from ledgerwatch.operators import describe as describing
from ledgerwatch.operators.components import connected_components
from ledgerwatch.operators.describe import describe
from ledgerwatch.operators.ranking import ntile_ranges, percent_rank, values_below


def test_values_below_with_ties_and_a_hot_value(spark):
    rnd = random.Random(3)
    values = [rnd.randint(0, 500) for _ in range(3000)] + [250] * 1500 + [None] * 5
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id long, v int")
    got = {r.id: (r.rows_below, r.rows_total) for r in values_below(df, "v", ranges=16).collect()}
    present = [v for v in values if v is not None]
    for i, v in enumerate(values):
        if v is None:
            assert got[i] == (None, None)
        else:
            assert got[i] == (sum(1 for x in present if x < v), len(present))


def test_percent_rank_single_row(spark):
    df = spark.createDataFrame([(1, 5)], "id long, v int")
    assert float(percent_rank(df, "v").first().percent_rank) == 0.0


def _ntile(sorted_values, n):
    size = len(sorted_values)
    q, r = divmod(size, n)
    out, pos = {}, 0
    for b in range(1, n + 1):
        cnt = q + (1 if b <= r else 0)
        if cnt:
            chunk = sorted_values[pos:pos + cnt]
            out[b] = (min(chunk), max(chunk))
        pos += cnt
    return out


def test_ntile_ranges_against_brute_force(spark):
    rnd = random.Random(5)
    for size in (1, 7, 99, 100, 101, 1234):
        values = [rnd.choice([0, 10, 15, 20, 40, 60, 100]) for _ in range(size)]
        df = spark.createDataFrame([(v,) for v in values], "v int")
        got = {r.bucket: (r.min_value, r.max_value) for r in ntile_ranges(df, "v", 100).collect()}
        assert got == _ntile(sorted(values), 100)


def _union_find(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    nodes = {x for e in edges for x in e}
    return {x: min(y for y in nodes if find(y) == find(x)) for x in nodes}


def test_connected_components_against_union_find(spark):
    rnd = random.Random(11)
    names = [f"A{i:03d}" for i in range(120)]
    edges = [(rnd.choice(names), rnd.choice(names)) for _ in range(110)]
    edges += [("Z1", "Z1"), ("B1", "B2"), ("B2", "B3"), ("B3", "B1"), ("B1", "B2")]   # loop, cycle, repeat
    edges += [(f"L{i:02d}", f"L{i + 1:02d}") for i in range(12)]                       # a chain
    df = spark.createDataFrame(edges, "src string, dst string")
    got = {r.node: r.component for r in connected_components(df).collect()}
    assert got == _union_find(edges)
    assert got["Z1"] == "Z1"


def test_exact_quartiles_against_numpy(spark):
    rnd = random.Random(17)
    groups = {n: [rnd.choice([0.0, rnd.uniform(-5, 5), rnd.gauss(0, 1e6)]) for _ in range(n)]
              for n in (1, 2, 3, 4, 5, 6, 7, 8, 11, 50, 40_000)}
    groups[None] = [7.0] * 9 + [8.0]
    rows = [(g, v, None) for g, values in groups.items() for v in values]
    df = spark.createDataFrame(rows, "g int, v double, empty double").repartition(7)
    got = {(r.g, r.column_name): r for r in describe(df, ["v", "empty"], group_by=["g"]).collect()}
    assert len(got) == 2 * len(groups)
    for g, values in groups.items():
        r = got[g, "v"]
        assert (r["count"], r["min"], r["max"]) == (len(values), min(values), max(values))
        assert np.allclose([r.q25, r.q50, r.q75], np.percentile(values, [25, 50, 75]), rtol=1e-12), g
        assert tuple(got[g, "empty"])[2:] == (0,) + (None,) * 7


def test_quartiles_narrow_down_to_the_value(spark, monkeypatch):
    """With few cells, finding a quartile takes many passes; brackets that miss it are mended."""
    import numpy as np

    rng = np.random.default_rng(8)
    columns = {"even": rng.uniform(-5, 5, 999), "steep": 10.0 ** rng.uniform(-9, 15, 999), "equal": np.full(999, 3.0),
               "two": rng.integers(0, 2, 999).astype(float)}
    df = spark.createDataFrame([tuple(map(float, row)) for row in zip(*columns.values())], list(columns))
    monkeypatch.setattr(describing, "CELLS", 5)
    monkeypatch.setattr(describing, "BRACKETS", [0.1, 0.2, 0.5, 0.9, 0.9, 0.95])
    got = {r.column_name: (r.q25, r.q50, r.q75) for r in describe(df, list(columns)).collect()}
    for name, values in columns.items():
        assert np.allclose(got[name], np.quantile(values, [0.25, 0.5, 0.75]), rtol=1e-12), name


def test_patterns_do_not_depend_on_partitions(spark, data_root):
    from ledgerwatch.plans.patterns import fraud_pattern_clusters

    cust = jobs.Tables(spark, os.path.join(data_root, "sf0.001")).cust
    found = [{r.customer_id: r.pattern_id for r in fraud_pattern_clusters(cust.repartition(n)).collect()} for n in (3, 7)]
    assert found[0] == found[1]

"""Joins and sums over overlapping bands against comparing every pair."""

import random

from ledgerline.operators.ranges import join_range, sum_in_bands


def tables(spark):
    rng = random.Random(5)
    # Most values crowd in one place, a third of them are equal, and some are missing.
    values = [7.0] * 300 + [round(rng.lognormvariate(1, 2), 2) for _ in range(600)] + [None, -5.0]
    bands = [(i, low, low + rng.choice([0, 0.5, 20, 2000])) for i, low in enumerate(round(rng.lognormvariate(1, 2), 2) for _ in range(60))]
    bands += [(100, 7.0, 7.0), (101, 9.0, 3.0), (102, None, 4.0), (103, -1e9, 1e9)]
    return values, bands, spark.createDataFrame([(v, 1) for v in values], "v double, n int"), spark.createDataFrame(bands, "band int, low double, high double")


def test_range_join_equals_all_pairs_without_a_nested_loop(spark):
    values, bands, facts, ranges = tables(spark)
    joined = join_range(facts, ranges, "v", "low", "high", bins=16)
    plan = joined._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoop" not in plan and "Cartesian" not in plan
    want = []
    for v in values:
        own = [b for b, low, high in bands if None not in (v, low) and low <= v <= high]
        want += [(v, b) for b in own or [None]]
    assert sorted(map(repr, ((r.v, r.band) for r in joined.collect()))) == sorted(map(repr, want))


def test_sums_in_bands(spark):
    values, bands, facts, ranges = tables(spark)
    want = {b: sum(v is not None and low <= v <= high for v in values) for b, low, high in bands if low is not None}
    for bins in (2, 16, 500):
        got = {r.band: r.n for r in sum_in_bands(facts, ranges, "band", "v", "low", "high", ["n"], bins).collect()}
        assert got == {b: n for b, n in want.items() if n}


def test_no_values(spark):
    _, bands, facts, ranges = tables(spark)
    assert join_range(facts.limit(0), ranges, "v", "low", "high").count() == 0
    assert sum_in_bands(facts.filter("v is null"), ranges, "band", "v", "low", "high", ["n"]).count() == 0

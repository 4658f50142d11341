"""Properties of the calendar derivations on generated series."""

from __future__ import annotations

import numpy as np

from quarterline.operators import derive


def _changes(spark, data):
    df = spark.createDataFrame(data, "area string, period int, u double")
    out = df.select("area", "period", derive.period_diff("u", 1, ["area"]).alias("qoq"),
                    derive.period_diff("u", 4, ["area"]).alias("yoy"),
                    derive.pct_change("u", 4, ["area"]).alias("pct"))
    return {(r["area"], r["period"]): (r["qoq"], r["yoy"], r["pct"]) for r in out.collect()}


def _series(rng, area, n=24, start=8000):
    return [(area, start + i, float(np.round(rng.uniform(5, 30), 2))) for i in range(n)]


def test_adding_a_series_changes_no_other_series(spark):
    rng = np.random.default_rng(11)
    a, b = _series(rng, "a"), _series(rng, "b")
    alone = _changes(spark, a)
    together = _changes(spark, a + b)
    assert {k: v for k, v in together.items() if k[0] == "a"} == alone


def test_deleting_a_quarter_nulls_only_its_dependents(spark):
    rng = np.random.default_rng(5)
    a = _series(rng, "a")
    full = _changes(spark, a)
    gone = 8010
    holed = _changes(spark, [r for r in a if r[1] != gone])
    for (area, p), (qoq, yoy, pct) in holed.items():
        expected = full[(area, p)]
        assert qoq == (None if p == gone + 1 else expected[0])
        assert yoy == (None if p == gone + 4 else expected[1])
        assert pct == (None if p == gone + 4 else expected[2])
    assert ("a", gone) not in holed


def test_row_order_and_partitioning_change_nothing(spark):
    rng = np.random.default_rng(9)
    data = _series(rng, "a") + _series(rng, "b")
    shuffled = [data[i] for i in rng.permutation(len(data))]
    df = spark.createDataFrame(shuffled, "area string, period int, u double").repartition(7)
    out = df.select("area", "period", derive.period_diff("u", 1, ["area"]).alias("qoq"),
                    derive.period_diff("u", 4, ["area"]).alias("yoy"),
                    derive.pct_change("u", 4, ["area"]).alias("pct"))
    got = {(r["area"], r["period"]): (r["qoq"], r["yoy"], r["pct"]) for r in out.collect()}
    assert got == _changes(spark, data)

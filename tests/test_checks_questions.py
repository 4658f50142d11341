"""Checks find their violations; questions keep their edge rules."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from quarterline.operators import checks, questions, reconcile
from tests.conftest import rows


def test_checks_report_each_violation(spark):
    # Made-up survey rows with bad labels and cells.
    survey = spark.createDataFrame([
        ("f", 1, "..A", "Both sexes", "2021", "January", "61.2", "x", "..", "12,4"),
        ("f", 2, "..A", "both sexes", "21", " April", " 60 ", "n/a", "-", "10"),
        ("f", 3, "..A", "Male", "2031", "Annual", "", None, "5.5", "9.0")],
        "source_file string, row_no int, geolocation string, sex string, year string, "
        "month string, lfpr string, employment_rate string, unemployment_rate string, "
        "underemployment_rate string")
    bad_labels = rows(checks.accepted_values(survey), "column_name", "value")
    assert bad_labels == [("month", " April"), ("sex", "both sexes"), ("year", "2031"), ("year", "21")]
    assert rows(checks.numeric_cells(survey), "row_no", "column_name", "cell") == [
        (1, "employment_rate", "x"), (1, "underemployment_rate", "12,4"), (2, "employment_rate", "n/a")]
    assert rows(checks.annual_present(survey), "area", "sex") == [("a", "Both sexes"), ("a", "both sexes")]


def test_schema_checks(spark):
    missing = checks.required_columns(spark, {"survey_extract": ["source_file", "geolocation"],
                                              "gdp_growth_wide": ["source_file", "geolocation",
                                                                  "industry", "p2005_q1"]})
    got = rows(missing)
    assert ("gdp_growth_wide", "<period>") in got
    assert ("survey_extract", "underemployment_rate") in got
    assert ("cpi_current_wide", "commodity_description") in got
    pairs = checks.year_pairs(spark, ["p2004_2005_q1", "p2004_2006_q2", "p2005_q1"])
    assert rows(pairs) == [("p2004_2006_q2", 2004, 2006)]


def test_contiguous_and_null_pattern(spark):
    s = spark.createDataFrame([("a", 10), ("a", 12), ("b", 10), ("b", 11), ("b", 12)],
                              "area string, period int")
    assert rows(checks.contiguous(s, ["area"], 10, 12), "area", "period") == [("a", 11)]
    dense = spark.createDataFrame([("a", 10, None, None), ("a", 11, 1.0, None), ("a", 12, None, 2.0)],
                                  "area string, period int, u double, c double")
    got = rows(checks.null_pattern(dense, {"u": 0, "c": 1}, 10), "indicator_code", "quarter_id",
               "is_null")
    # u may have no NULL; c may be NULL only in the window's first quarter.
    assert got == [("c", "2Q4", True), ("u", "2Q3", True), ("u", "3Q1", True)]


def test_ranges_and_canary(spark):
    values = spark.createDataFrame([("lfpr", 49.9), ("lfpr", 80.0), ("lfpr", None),
                                    ("inflation_yoy", 3.0)], "indicator_code string, value double")
    got = {r["indicator_code"]: (r["observed_min"], r["observed_max"], r["outside"], r["passed"])
           for r in checks.ranges(spark, values).collect()}
    assert got["lfpr"] == (49.9, 80.0, 1, False)
    assert got["inflation_yoy"] == (3.0, 3.0, 0, True)
    assert got["employment_rate"] == (None, None, 0, True)
    series = spark.createDataFrame([("x", "2026Q1", 2.84)], "area string, quarter_id string, value double")
    c = checks.canary(spark, series, [("x", "2026Q1", 2.8, 0.05), ("y", "2026Q1", 1.0, 0.05)])
    assert rows(c, "area", "observed", "passed") == [("x", 2.84, True), ("y", None, False)]


def test_band_edges_go_up_and_null_has_no_band(spark):
    df = spark.createDataFrame([(1.99,), (2.0,), (4.0,), (5.99,), (6.0,), (None,)], "i double")
    got = [r["b"] for r in df.select(questions.assign_band("i").alias("b")).collect()]
    assert got == ["1. under 2%", "2. 2 to 4%", "3. 4 to 6%", "3. 4 to 6%", "4. over 6%", None]


def test_verdict_uses_unrounded_sum(spark):
    g = spark.createDataFrame([("a", 8000, 1.0), ("a", 8004, 0.004), ("a", 8008, 2.0)],
                              "area string, period int, g double")
    c = spark.createDataFrame([("a", 8000, 10.0, 0.001), ("a", 8001, 10.0, -0.001),
                               ("a", 8004, 9.0, None), ("a", 8008, 9.0, 0.0)],
                              "area string, period int, u double, change_qoq double")
    out = questions.annual_growth_verdict(g, c, 8000, 8011)
    got = {r["year"]: (r["avg_gdp_growth_pct"], r["net_change_pp"], r["verdict"]) for r in out.collect()}
    assert got[2000] == (1.0, 0.0, questions.JOB_QUALITY_IMPROVED)
    assert 2001 not in got                  # rounded growth 0.00 is not above 0
    assert got[2002] == (2.0, 0.0, questions.JOB_QUALITY_IMPROVED)


def test_worst_period_earliest_on_tie(spark):
    computed = spark.createDataFrame([("a", 1, 2.0), ("a", 2, 3.0), ("a", 3, 1.0), ("b", 1, 1.0)],
                                     "area string, period int, computed double")
    published = spark.createDataFrame([("a", 1, 2.5), ("a", 2, 2.5), ("a", 3, 1.0), ("c", 1, 1.0)],
                                      "area string, period int, published double")
    rec = {r["area"]: (r["n"], r["max_abs_gap"], r["passed"])
           for r in reconcile.reconcile(computed, published, tolerance=0.5).collect()}
    assert rec == {"a": (3, 0.5, True), "b": (0, None, False), "c": (0, None, False)}
    worst = rows(reconcile.worst_gap_period(computed, published), "area", "gap")
    assert worst == [("a", -0.5)]
    wq = reconcile.worst_gap_period(computed, published).first()["quarter_id"]
    assert wq == "0Q2"


def test_top_k_per_quarter_breaks_ties_by_area(spark):
    df = spark.createDataFrame([(f"a{i:02d}", 8000, float(i % 3)) for i in range(15)],
                               "area string, period int, inflation double")
    top = questions.top_areas(df, "inflation", 4)
    assert rows(top, "rank", "area") == [(1, "a02"), (2, "a05"), (3, "a08"), (4, "a11")]

"""Values worked out by hand for small invented areas: frame, fact, analysis and questions."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql import functions as F

from quarterline import session
from quarterline.operators import  questions, reconcile, star
from quarterline.plans.publish import pivot_fact_checked
from tests.conftest import rows

LO, HI = 8000, 8005          # 2000Q1 .. 2001Q2


@pytest.fixture(scope="module")
def frame(spark):
    """North has every series with holes; south has one survey row, outside the span."""
    rates = "area string, period int, underemployment_rate double, unemployment_rate double, employment_rate double, lfpr double"
    survey = spark.createDataFrame([("north", 8000, 10.0, 5.0, 95.0, 60.0), ("north", 8001, 12.0, 5.0, 95.0, 61.0),
                                    ("north", 8004, 9.0, 4.0, 96.0, 62.0), ("south", 9000, 7.0, 3.0, 97.0, 63.0)], rates)
    growth = spark.createDataFrame([("north", 8004, 6.0), ("north", 8005, 4.0)], "area string, period int, g double")
    level = spark.createDataFrame([("north", 8000, 100.0), ("north", 8001, 110.0)], "area string, period int, y double")
    prices = spark.createDataFrame([("north", 8000, 100.0), ("north", 8001, 100.0), ("north", 8004, 105.0), ("north", 8005, 110.0)],
                                   "area string, period int, c double")
    return star.indicator_frame(survey, growth, level, prices, LO, HI)


def present(row, codes):
    return {c: round(row[c], 9) for c in codes if row[c] is not None}


def test_indicator_frame(frame):
    got = {(r["area"], r["period"]): present(r, star.CODES) for r in frame.collect()}
    assert len(got) == frame.count() == 12
    assert got["north", 8000] == {"underemployment_rate": 10, "unemployment_rate": 5, "employment_rate": 95, "lfpr": 60,
                                  "gdp_level": 100, "cpi_index": 100}
    assert got["north", 8001] == {"underemployment_rate": 12, "unemployment_rate": 5, "employment_rate": 95, "lfpr": 61,
                                  "gdp_level": 110, "cpi_index": 100, "underemployment_change_qoq": 2, "gdp_growth_qoq": 10}
    assert got["north", 8002] == got["north", 8003] == {}
    assert got["north", 8004] == {"underemployment_rate": 9, "unemployment_rate": 4, "employment_rate": 96, "lfpr": 62,
                                  "gdp_growth_yoy": 6, "cpi_index": 105, "underemployment_change_yoy": -1,
                                  "growth_employment_gap": 5, "inflation_yoy": 5}
    assert got["north", 8005] == {"gdp_growth_yoy": 4, "gdp_growth_yoy_accel": -2, "cpi_index": 110, "inflation_yoy": 10,
                                  "inflation_yoy_accel": 5}
    assert all(got["south", p] == {} for p in range(LO, HI + 1))


def test_indicator_frame_shuffles_once(frame):
    plan = frame._jdf.queryExecution().executedPlan().toString()
    assert plan.split("== Initial Plan ==")[-1].count("Exchange") == 1


def test_fact_values_and_statuses(spark, frame):
    lineage = spark.createDataFrame([("north", "underemployment_rate", "rates.csv")], "area string, indicator_code string, source_file string")
    fact = star.build_fact(frame, lineage, 8004, 8005)
    got = {(r["area"], r["quarter_id"], r["indicator_code"]): (r["value"], r["value_status"], r["source_file"]) for r in fact.collect()}
    assert len(got) == 2 * 2 * len(star.CODES)
    assert got["north", "2001Q1", "underemployment_rate"] == (9.0, "observed", "rates.csv")
    assert got["north", "2001Q2", "underemployment_rate"] == (None, "missing", "rates.csv")
    assert got["north", "2001Q1", "underemployment_change_yoy"] == (-1.0, "derived", None)
    assert got["south", "2001Q1", "gdp_level"] == (None, "missing", None)


def test_pivoted_fact_stays_in_the_tasks_of_its_frame(spark, frame, monkeypatch):
    monkeypatch.setattr(session, "ROWS_PER_TASK", 10)
    lineage = spark.createDataFrame([("north", "lfpr", "rates.csv")], "area string, indicator_code string, source_file string")
    usual = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        fact = star.build_fact(session.deal(frame, 300, "area"), lineage, 8004, 8005, 300)
        wide = pivot_fact_checked(fact.drop("period"))
        assert wide.rdd.getNumPartitions() == 30
        assert rows(wide, "area", "quarter_id", "lfpr", "gdp_growth_yoy") == [
            ("north", "2001Q1", 62.0, 6.0), ("north", "2001Q2", None, 4.0), ("south", "2001Q1", None, None), ("south", "2001Q2", None, None)]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", usual)


def test_analysis_lags_reach_before_the_window(frame):
    table = star.build_analysis(star.with_lags(frame), 8005, 8005)
    north = next(r for r in table.collect() if r["area"] == "north")
    assert (north["quarter_id"], north["year"], north["quarter_num"], north["quarter_start_date"]) == ("2001Q2", 2001, 2, date(2001, 4, 1))
    assert present(north, star.LAG_COLUMNS) == {"gdp_growth_yoy_lag1": 6, "inflation_yoy_lag1": 5}
    assert north["naive_forecast_change_pp"] == 0.0


def test_dimensions(spark):
    assert [tuple(r) for r in star.dim_quarter(spark, 8003, 8004).orderBy("quarter_id").collect()] == [
        ("2000Q4", 2000, 4, date(2000, 10, 1), date(2000, 12, 31), "October"),
        ("2001Q1", 2001, 1, date(2001, 1, 1), date(2001, 3, 31), "January")]
    log = spark.createDataFrame([("qna_gdp_levels_a1", "cube 7"), ("qna_gdp_levels_a2", "cube 7")], "name string, table_id string")
    dim = star.dim_indicator(spark, log).collect()
    assert [r["indicator_code"] for r in dim] == sorted(star.CODES)
    assert {r["indicator_code"]: r["source_table_id"] for r in dim if r["source_table_id"]} == {"gdp_level": "cube 7", "gdp_growth_qoq": "cube 7"}


def test_estimator_bias(spark):
    # Invented monthly rates: gaps 10 - 12 = -2 and 9 - 8 = 1, then a quarter without its last month.
    months = [(2000, 1, 10.0), (2000, 2, 12.0), (2000, 3, 14.0), (2000, 4, 9.0), (2000, 5, 8.0), (2000, 6, 7.0), (2000, 7, 1.0), (2000, 8, 1.0)]
    typed = spark.createDataFrame([("north", *m) for m in months] + [("south", 2000, 1, 3.0)],
                                  "area string, year int, month int, underemployment_rate double")
    assert rows(reconcile.estimator_bias(typed)) == [("north", 2, -0.5, 1, 2.0, "2000Q1"), ("south", 0, None, 0, None, None)]


def test_widest_gap_quarters_break_ties_by_time(spark):
    gap = spark.createDataFrame([("north", p, g) for p, g in ((8000, 1.004), (8001, 3.0), (8002, 3.0), (8003, None), (8004, 1.001))],
                                "area string, period int, gap double")
    gap = gap.select("*", F.lit("q").alias("quarter_id"), F.lit(2.0).alias("gdp_growth_yoy"), F.lit(1.0).alias("underemployment_change_yoy"))
    got = questions.widest_gap_quarters(gap, k=3)
    assert rows(got, "rank", "survey_round", "growth_employment_gap") == [(1, "April", 3.0), (2, "July", 3.0), (3, "January", 1.0)]


def test_inflation_band_profile(spark):
    inflation = spark.createDataFrame([("north", p, i) for p, i in ((8000, 1.0), (8001, 2.0), (8002, 3.0), (8003, None), (8004, 7.0))],
                                      "area string, period int, i double")
    change = spark.createDataFrame([("north", p, u, c) for p, u, c in ((8000, 10.0, None), (8001, 11.0, 1.0), (8002, 12.5, 1.5), (8003, 9.0, 1.0), (8004, 8.0, -1.0))],
                                   "area string, period int, u double, change_qoq double")
    assert rows(questions.inflation_band_profile(inflation, change, LO, HI)) == [
        ("north", "2. 2 to 4%", 2, 2.5, 11.75, 1.25), ("north", "4. over 6%", 1, 7.0, 8.0, -1.0)]


def test_incomplete_indicators(spark):
    fact = spark.createDataFrame([("north", "a", 8000, None), ("north", "a", 8001, 2.0), ("north", "b", 8000, 1.0)],
                                 "area string, indicator_code string, period int, value double")
    dim = spark.createDataFrame([("a", "pp", True), ("b", "pp", False), ("c", "percent", False)], "indicator_code string, unit string, is_model_input boolean")
    assert rows(questions.incomplete_indicators(dim, fact, fact, ["a", "b", "c"])) == [
        ("north", "a", "pp", True, 1, 1, "2000Q2"), ("north", "c", "percent", False, 0, 1, None)]

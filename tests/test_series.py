"""Calendar lags, densifying, resampling, stitching and wide-table melting."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from quarterline import session
from quarterline.operators import checks, derive, reshape, series
from tests.conftest import rows


def test_lags_count_calendar_quarters_not_rows(spark):
    # area a has a hole at period 3: the lag of period 4 must be NULL, not period 2's value.
    df = spark.createDataFrame([("a", 1, 10.0), ("a", 2, 12.0), ("a", 4, 15.0), ("a", 5, None),
                                ("a", 6, 20.0), ("b", 1, 5.0), ("b", 2, 0.0), ("b", 3, 1.0)],
                               "area string, period int, x double")
    out = df.select("area", "period",
                    derive.period_diff("x", 1, ["area"]).alias("d1"),
                    derive.period_diff("x", 4, ["area"]).alias("d4"),
                    derive.pct_change("x", 1, ["area"]).alias("g1"))
    got = {(r["area"], r["period"]): (r["d1"], r["d4"], r["g1"]) for r in out.collect()}
    assert got[("a", 2)][0] == 2.0
    assert got[("a", 4)][0] is None          # previous quarter absent
    assert got[("a", 5)] == (None, None, None)  # own value NULL
    assert got[("a", 6)][1] == 8.0           # exactly four quarters back: period 2
    assert got[("a", 6)][0] is None          # previous value NULL
    assert got[("a", 4)][1] is None and got[("a", 5)][1] is None
    assert got[("b", 3)][2] is None          # previous value zero: no infinity
    assert abs(got[("b", 2)][2] - (-100.0)) < 1e-9


def test_densify_and_clip(spark):
    df = spark.createDataFrame([("a", 2, 1.0), ("a", 9, 2.0), ("b", 4, None)],
                               "area string, period int, value double")
    dense = derive.densify(df, ["area"], 3, 5)
    assert rows(dense, "area", "period", "value") == [
        ("a", 3, None), ("a", 4, None), ("a", 5, None),
        ("b", 3, None), ("b", 4, None), ("b", 5, None)]
    assert rows(derive.clip(df, 2, 4), "area", "period") == [("a", 2), ("b", 4)]


def test_round_month_quarters_use_first_month_only(spark):
    typed = spark.createDataFrame([
        ("x", "Both sexes", 2021, 1, 10.0), ("x", "Both sexes", 2021, 2, 99.0),
        ("x", "Both sexes", 2021, 4, None), ("x", "Both sexes", 2021, 5, 50.0),
        ("x", "Both sexes", 2021, 8, 7.0),
        # series y repeats (2021, 1): it is left out entirely
        ("y", "Both sexes", 2021, 1, 1.0), ("y", "Both sexes", 2021, 1, 1.0),
        ("y", "Both sexes", 2021, 4, 2.0)],
        "area string, sex string, year int, month int, u double")
    q = series.round_month_quarters(typed, measures=("u",))
    assert rows(q, "area", "period", "u") == [("x", 2021 * 4, 10.0), ("x", 2021 * 4 + 1, None)]


def test_complete_quarter_mean_needs_three_months(spark):
    monthly = spark.createDataFrame([("a", 24, 1.0), ("a", 25, 2.0), ("a", 26, 6.0),
                                     ("a", 27, 5.0), ("a", 29, 7.0)],
                                    "area string, month_p int, value double")
    q = series.complete_quarter_mean(monthly, ["area"])
    assert rows(q, "period", "months_present", "value") == [(8, 3, 3.0), (9, 2, None)]


def test_stitch_overlap_fails_the_series(spark):
    hist = spark.createDataFrame([("a", "c", 10, 1.0, "history"), ("b", "c", 10, 1.0, "history")],
                                 "area string, label2 string, month_p int, value double, leg string")
    cur = spark.createDataFrame([("a", "c", 11, 2.0, "current"), ("b", "c", 10, 1.5, "current"),
                                 ("b", "c", 12, 3.0, "current")],
                                "area string, label2 string, month_p int, value double, leg string")
    stitched, overlaps = series.stitch_legs(hist, cur)
    assert rows(stitched, "area", "month_p", "leg") == [("a", 10, "history"), ("a", 11, "current")]
    assert rows(overlaps, "area", "month_p", "values") == [("b", 10, 2)]


def test_year_pair_columns_take_second_year(spark):
    cols = ["source_file", "geolocation", "industry", "p2004_2005_q1", "p2004_2005_q4", "p2005_q2"]
    found = reshape.period_columns(cols, "year_pair")
    assert [(c.name, c.year, c.period) for c in found] == [
        ("p2004_2005_q1", 2005, 2005 * 4), ("p2004_2005_q4", 2005, 2005 * 4 + 3)]
    months = reshape.period_columns(["p2018_jan", "p2018_ave", "p2018_dec"], "year_month",
                                    "year_average")
    assert [(c.sub, c.period) for c in months] == [("jan", 2018 * 12), ("ave", None),
                                                   ("dec", 2018 * 12 + 11)]


def test_melt_keeps_nulls_and_round_trips(spark):
    wide = spark.createDataFrame([("f", "A", "1.5", None, " .. "), ("f", "A", "1.5", None, " .. ")],
                                 "source_file string, geolocation string, p2018_jan string, "
                                 "p2018_feb string, p2018_ave string")
    cols = reshape.period_columns(wide.columns, "year_month", "year_average")
    long = reshape.melt(wide.withColumn("rid", F.monotonically_increasing_id()),
                        ["source_file", "rid"], cols)
    assert long.count() == 6
    back = long.groupBy("rid").pivot("label", [c.name for c in cols]).agg(F.first("cell"))
    assert rows(back, "p2018_jan", "p2018_feb", "p2018_ave") == [("1.5", None, " .. ")] * 2
    assert rows(long.where(F.col("value").isNotNull()), "label", "value") == [
        ("p2018_jan", 1.5), ("p2018_jan", 1.5)]


def test_wide_series_leaves_out_repeated_series(spark):
    wide = spark.createDataFrame([
        ("f", "..North", "Gross Domestic Product", "2.8", "."),
        ("f", "..South", "Gross Domestic Product", "1.0", "2.0"),
        ("f", "..South", "gross domestic product ", "1.1", "2.0")],
        "source_file string, geolocation string, industry string, "
        "p2025_2026_q1 string, p2025_2026_q2 string")
    s = series.wide_series(wide, "industry", "year_pair", "growth")
    assert rows(s, "area", "label2", "period", "growth") == [
        ("north", "gross domestic product", 2026 * 4, 2.8),
        ("north", "gross domestic product", 2026 * 4 + 1, None)]


@pytest.fixture
def dealt_index(spark, monkeypatch):
    """Stitched index of twelve series, dealt as if a task held ten rows only."""
    monkeypatch.setattr(session, "ROWS_PER_TASK", 10)
    hist, cur = (spark.createDataFrame([(f"area {a}", "all", m, 100.0 + m, leg) for a in range(12) for m in months],
                                       "area string, label2 string, month_p int, value double, leg string")
                 for leg, months in (("history", range(24000, 24012)), ("current", range(24012, 24024))))
    return series.stitch_legs(hist, cur, cells=12 * 24)[0]


def test_quarter_means_run_in_tasks_sized_by_rows(dealt_index):
    means = series.complete_quarter_mean(dealt_index, ["area", "label2"], out_col="cpi")
    assert means.rdd.getNumPartitions() == 29
    assert means.where("months_present = 3").count() == 12 * 8


def test_yearly_inflation_stays_in_the_tasks_of_its_index(dealt_index):
    means = series.complete_quarter_mean(dealt_index, ["area", "label2"], out_col="cpi")
    inflation = means.select("area", derive.pct_change("cpi", 4, ["area", "label2"]).alias("i"))
    assert inflation.rdd.getNumPartitions() == 29
    assert inflation.where("i > 0").count() == 12 * 4


def test_finite_ratios_stay_in_the_tasks_of_the_index(spark, dealt_index):
    level = spark.createDataFrame([], "area string, period int, y double")
    index = series.complete_quarter_mean(dealt_index.withColumn("value", F.when(F.col("month_p") >= 24012, F.col("value")).otherwise(0.0)),
                                         ["area", "label2"], out_col="cpi")
    found = checks.finite_ratios(level, index)
    assert found.rdd.getNumPartitions() >= 29
    assert found.count() == 12 * 4


def months_of_legs(spark, cells):
    """Months of two wide extracts in a made-up layout, one series in two rows of a leg."""
    hist = spark.createDataFrame([("f", "..North", "Rice", "1.5", " 2 "), ("f", "South", "Rice", "..", None), ("g", "South", "Rice", "7", "x")],
                                 "source_file string, geolocation string, commodity_description string, p2017_nov string, p2017_dec string")
    cur = spark.createDataFrame([("h", "North", "rice ", "3", "9", "4")],
                                "source_file string, geolocation string, commodity_description string, p2018_jan string, p2018_ave string, p2018_feb string")
    return series.month_cells_of_legs({"history": hist, "current": cur}, "commodity_description", cells)


@pytest.fixture
def wide_legs(spark):
    return months_of_legs(spark, 5)


def test_scans_of_large_extracts_send_few_partitions(spark, wide_legs):
    # With more than 200 partitions to send to, a scan would keep all its rows in memory.
    many = months_of_legs(spark, 201 * session.ROWS_PER_TASK)
    plan = many._jdf.queryExecution().executedPlan().toString()
    assert plan.count(", 201), REPARTITION_BY_NUM") == 1
    assert plan.count(", 200), REPARTITION_BY_NUM") == 2
    columns = "area", "label2", "month_p", "value", "leg"
    assert rows(many, *columns) == rows(wide_legs, *columns)


def test_months_of_legs(wide_legs):
    nov = 2017 * 12 + 10
    assert rows(wide_legs, "area", "label2", "month_p", "value", "leg") == [
        ("north", "rice", nov, 1.5, "history"), ("north", "rice", nov + 1, 2.0, "history"),
        ("north", "rice", nov + 2, 3.0, "current"), ("north", "rice", nov + 3, 4.0, "current"), ("south", "rice", nov, 7.0, "history")]


def test_finite_ratios_shuffle_series_before_they_become_months(spark, wide_legs):
    index = series.complete_quarter_mean(series.stitch_legs(wide_legs, cells=None)[0], ["area", "label2"], out_col="cpi")
    found = checks.finite_ratios(spark.createDataFrame([], "area string, period int, y double"), index)
    plan = found._jdf.queryExecution().executedPlan().toString()
    # A plan lists the last step first.
    assert plan.count("Generate") == 1
    assert "Exchange" not in plan[plan.index("cpi"):plan.index("Generate")]
    assert "Exchange" in plan[plan.index("Generate"):]

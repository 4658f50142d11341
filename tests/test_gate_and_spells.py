"""The publication gate's counts and the runs of jobless growth, on made-up rows."""

from __future__ import annotations

from quarterline.operators import checks, questions
from quarterline.plans.publish import gate
from tests.conftest import rows


def test_gate_counts_rows_or_nulls_and_hides_no_check(spark):
    found = {"two": spark.range(2), "none": spark.range(0),
             "nulls": spark.createDataFrame([("a", 3), ("b", 1)], "column_name string, nulls long")}
    assert rows(gate(found)) == [("none", 0, True), ("nulls", 4, False), ("two", 2, False)]


def test_leading_nulls_of_series_with_any_value(spark):
    dense = spark.createDataFrame([("a", 10, None, None), ("a", 11, 1.0, None), ("a", 12, None, None)],
                                  "area string, period int, u double, v double")
    got = rows(checks.leading_nulls(dense, {"u": 1, "v": 0}, 10), "indicator_code", "quarter_id", "is_null")
    assert got == [("u", "3Q1", True)]


def test_leading_nulls_sort_quarters_before_they_become_single_values(spark):
    dense = spark.createDataFrame([("a", 10, None, 1.0)], "area string, period int, u double, v double")
    plan = checks.leading_nulls(dense, {"u": 1, "v": 0}, 10)._jdf.queryExecution().executedPlan().toString()
    # A plan lists the last step first.
    assert 0 < plan.index("Generate") < plan.index("Window")


def test_spells_end_at_any_other_quarter(spark):
    gap = [("a", 40, 1.0, 1.0), ("a", 41, 2.0, 1.0), ("a", 42, None, 1.0), ("a", 43, 1.0, 2.0), ("a", 45, 1.0, 1.0), ("a", 46, 0.0, 1.0),
           ("b", 40, 1.0, 2.0), ("b", 41, 2.0, 1.0), ("b", 42, 1.0, None)]
    table = spark.createDataFrame([(*r, None if None in r else r[2] + r[3]) for r in gap],
                                  "area string, period int, gdp_growth_yoy double, underemployment_change_yoy double, gap double")
    assert rows(questions.jobless_growth_spells(table)) == [
        ("a", "10Q1", "10Q2", 2, 2.5, "10Q2", False), ("a", "10Q4", "10Q4", 1, 3.0, "10Q4", False),
        ("a", "11Q2", "11Q2", 1, 2.0, "11Q2", False), ("b", "10Q1", "10Q2", 2, 3.0, "10Q1", True)]

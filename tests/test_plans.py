"""Plan shape: no Python evaluation, no single-partition windows, pruned scans."""

from __future__ import annotations

import os

import pytest

from quarterline.plans import jobs

JOBS = ("underemployment_change", "inflation_yoy_from_index", "growth_employment_gap",
        "top_inflation_areas", "build_analysis_quarterly", "reconcile_inflation")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", JOBS)
def test_plan_stays_in_the_jvm_and_partitions_windows(spark, data_root, name):
    plan = _plan(getattr(jobs, name)(spark, os.path.join(data_root, "sf0.001")))
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    assert "SinglePartition" not in plan


def test_survey_scan_reads_only_needed_columns(spark, data_root):
    df = jobs.underemployment_change(spark, os.path.join(data_root, "sf0.001"))
    scans = [line for line in _plan(df).split("\n") if "FileScan parquet" in line
             and "survey_extract" in line]
    assert scans
    for line in scans:
        schema = line[line.index("ReadSchema"):]
        assert "region" not in schema and "lfpr" not in schema


def test_headline_filter_runs_before_the_unpivot(spark, data_root):
    df = jobs.top_inflation_areas(spark, os.path.join(data_root, "sf0.001"))
    lines = _plan(df).split("\n")
    generate = [i for i, line in enumerate(lines) if "Generate" in line]
    headline = [i for i, line in enumerate(lines) if "Filter" in line and "0 - all items" in line]
    assert generate and headline
    # in the printed tree a child comes after its parent: the filter sits below each unpivot
    assert all(any(h > g for h in headline) for g in generate)

"""Inputs that once failed or lost rows, each on small invented tables."""

from __future__ import annotations

import datetime as dt
import glob
import os

import pytest
from pyspark.sql import functions as F

from quarterline.operators import  pulls
from quarterline.operators.reshape import period_columns
from quarterline.plans import jobs
from quarterline.plans.landed import Landed
from quarterline.plans.publish import export_csv
from quarterline.streaming import pulls_stream

RECORD = "name string, chunk int, retrieved_at_utc timestamp, http_status int, output_file string, sha256 string, bytes bigint"


def record(name, day):
    return (name, 1, dt.datetime(2026, 5, day, 12), 200, f"{name}.csv", "0" * 64, 10)


def test_stream_reads_a_pull_log_of_part_files(spark, sf001, tmp_path):
    log = spark.read.parquet(f"{sf001}/pull_log.parquet")
    log.repartition(3).write.parquet(f"{tmp_path}/pull_log.parquet")
    expected = pulls.latest_pull_files(log)
    got = pulls_stream.stream_latest_pulls(spark, str(tmp_path)).select(*expected.columns)
    assert got.count() == expected.count() > 0
    assert got.exceptAll(expected).count() == 0


def test_interrupted_manifest_write_loses_nothing(spark, tmp_path):
    root = str(tmp_path / "manifest")
    first = spark.createDataFrame([record("a", 1)], RECORD)
    assert pulls.write_manifest_version(spark, root, first) == 1
    os.makedirs(f"{root}/v=2")  # a write that stopped before its end
    assert pulls.write_manifest_version(spark, root, spark.createDataFrame([record("b", 2)], RECORD)) == 3
    names = [r["name"] for r in spark.read.parquet(f"{root}/v=3").orderBy("name").collect()]
    assert names == ["a", "b"]


def test_export_writes_plain_decimals(spark, tmp_path):
    table = spark.createDataFrame([("x", 0.0004), ("y", 12345678.0), ("z", None)], "area string, value double")
    export_csv({"measures": table}, str(tmp_path))
    lines = [line.strip() for path in sorted(glob.glob(f"{tmp_path}/measures/part-*")) for line in open(path, encoding="utf-8")]
    assert [x for x in lines if x != "area,value"] == ["x,0.0004", "y,12345678.0000", "z,"]


def test_frame_reaches_the_last_observed_quarter(spark, sf001, tmp_path):
    for path in glob.glob(f"{sf001}/*.parquet"):
        if os.path.basename(path) != "gdp_level_wide.parquet":
            os.symlink(path, tmp_path / os.path.basename(path))
    level = spark.read.parquet(f"{sf001}/gdp_level_wide.parquet")
    level.withColumn("p2027_q1", F.lit("4321")).write.parquet(f"{tmp_path}/gdp_level_wide.parquet")
    assert Landed(spark, str(tmp_path)).span == (1994 * 4, 2027 * 4)
    last = jobs.indicator_frame(spark, str(tmp_path)).where("gdp_level = 4321")
    assert last.count() > 0

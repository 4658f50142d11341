"""The pull-record stream and versioned publishing."""

from __future__ import annotations

import os
import shutil
import tempfile
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from quarterline import session
from quarterline.operators import pulls
from quarterline.plans import publish as P
from quarterline.plans.landed import Landed
from quarterline.streaming import pulls_stream
from tests.conftest import rows
from tests.test_pulls import RECORDS, SCHEMA


def test_stream_any_order_and_resume(spark):
    folder = tempfile.mkdtemp(prefix="pull-records-")
    work = tempfile.mkdtemp(prefix="pull-stream-")
    log = spark.createDataFrame(RECORDS, SCHEMA)
    # newest records first: an older day arriving late must not bring its files back
    order = list(reversed(range(len(RECORDS))))
    first, second = order[:6], order[6:]
    for i in first:
        spark.createDataFrame([RECORDS[i]], SCHEMA).coalesce(1).write.parquet(f"{folder}/r{i:02d}")
    src = f"{folder}/*"
    store = pulls_stream.run_stream(spark, src, log.schema, f"{work}/state", f"{work}/cp",
                                    max_files_per_trigger=2)
    partial = spark.createDataFrame([RECORDS[i] for i in first], SCHEMA)
    assert rows(pulls_stream.current_files(store.read())) == rows(pulls.latest_pull_files(partial))
    for i in second:
        spark.createDataFrame([RECORDS[i]], SCHEMA).coalesce(1).write.parquet(f"{folder}/r{i:02d}")
    store = pulls_stream.run_stream(spark, src, log.schema, f"{work}/state", f"{work}/cp",
                                    max_files_per_trigger=3)
    assert rows(pulls_stream.current_files(store.read())) == rows(pulls.latest_pull_files(log))
    # a rerun with nothing new changes nothing
    again = pulls_stream.run_stream(spark, src, log.schema, f"{work}/state", f"{work}/cp")
    assert rows(pulls_stream.current_files(again.read())) == rows(pulls.latest_pull_files(log))


def test_small_batches_leave_a_large_state_in_place(spark):
    # Made-up pull records: one large delivery, then single ones, a late and a repeated one among them.
    def record(name, day, chunk=1):
        values = {"name": name, "output_file": f"{name}_{day}_{chunk}.csv", "http_status": 200, "chunk": chunk, "chunks_total": 1}
        return values | {"retrieved_at_utc": datetime(2024, 5, day, 12)}

    schema = """name string, output_file string, http_status int, chunk int, chunks_total int,
    retrieved_at_utc timestamp"""
    batches = [[record(f"pull{i}", 5) for i in range(40)]] + [[record(f"pull{i}", day)] for i, day in enumerate((6, 4, 5, 7, 9, 3))]
    store = pulls_stream.PullStateStore(spark, tempfile.mkdtemp(prefix="pull-state-"))
    seen = []
    for number, batch in enumerate(batches):
        store.apply(spark.createDataFrame(batch, schema), number)
        store.apply(spark.createDataFrame(batch, schema), number)
        seen += batch
        assert store.committed()[1][0] == ("parts/0", 40)
        assert len(store.committed()[1]) <= 4
    reopened = pulls_stream.PullStateStore(spark, store.root)
    assert reopened.committed() == store.committed()
    assert rows(pulls_stream.current_files(reopened.read())) == rows(pulls.latest_pull_files(spark.createDataFrame(seen, schema)))


def test_second_delivery_continues_the_stream(spark, data_root, tmp_path):
    base, source = os.path.join(data_root, "sf0.01"), tmp_path / "records"
    source.mkdir()
    for name in ("pull_log", "pull_log_next"):
        shutil.copy(os.path.join(base, f"{name}.parquet"), source / f"{name}.parquet")
        landed = spark.read.parquet(str(source))
        store = pulls_stream.run_stream(spark, str(source), landed.schema, str(tmp_path / "state"), str(tmp_path / "checkpoint"))
        assert rows(pulls_stream.current_files(store.read())) == rows(pulls.latest_pull_files(landed))


def test_pivot_fails_on_repeated_key(spark):
    fact = spark.createDataFrame([("a", "2005Q2", "lfpr", 1.0), ("a", "2005Q2", "lfpr", 2.0)],
                                 "area string, quarter_id string, indicator_code string, value double")
    with pytest.raises(Exception, match="repeated"):
        P.pivot_fact_checked(fact).collect()
    ok = P.pivot_fact_checked(fact.limit(1))
    r = ok.first()
    assert r["lfpr"] in (1.0, 2.0) and r["gdp_level"] is None


def test_publish_restart_and_reproduce(spark, data_root):
    base = os.path.join(data_root, "sf0.001")
    root = tempfile.mkdtemp(prefix="star-")
    star = P.Star(Landed(spark, base))
    stopped = P.write_run(star, root, only=("dim_quarter", "dim_indicator"))
    assert P.latest_run(spark, root) is None          # a stopped run is never visible
    report = P.publish(star, root, waived=P.INPUT_CHECKS)
    status = {r["name"]: r["value"] for r in report.where(F.col("section") == "run").collect()}
    assert status["status"] == "committed"
    visible = P.latest_run(spark, root)
    assert visible not in (None, stopped)
    assert P.check_reproducible(P.Star(Landed(spark, base)), root, visible).count() == 0
    fact = P.read_published(spark, root, "fact_indicator_quarter")
    analysis = P.read_published(spark, root, "analysis_quarterly")
    quarters = P.read_published(spark, root, "dim_quarter").count()
    areas = analysis.select("area").distinct().count()
    assert fact.count() == areas * quarters * 14
    assert analysis.count() == areas * quarters


def test_blocked_publish_commits_nothing(spark, data_root):
    base = os.path.join(data_root, "sf0.001")
    root = tempfile.mkdtemp(prefix="star-")
    star = P.Star(Landed(spark, base), tolerance=-1.0)   # no area can pass
    with pytest.raises(P.PublishBlocked, match="reconcile_inflation"):
        P.publish(star, root, waived=[c for c in P.INPUT_CHECKS if c != "reconcile_inflation"])
    with pytest.raises(ValueError, match="fact_unique_key"):
        P.publish(star, root, waived=["fact_unique_key"])
    assert P.latest_run(spark, root) is None


def test_incremental_republish_equals_full_rebuild(spark, data_root):
    from quarterline.plans import jobs, publishing

    base = os.path.join(data_root, "sf0.001")
    incremental = publishing.incremental_republish(spark, base)
    full = jobs.build_analysis_quarterly(spark, base).select(*incremental.columns)
    assert rows(incremental) == rows(full)


def test_loaded_star_tables_meet_their_constraints(spark, data_root):
    from quarterline.plans import publishing

    result = publishing.load_star_schema(spark, os.path.join(data_root, "sf0.001"))
    got = result.collect()
    assert {r["table_name"] for r in got} == set(publishing.LOAD_ORDER)
    assert all(r["violations"] == 0 for r in got), [r for r in got if r["violations"]]
    assert spark.table("dim_quarter").count() == 83


def test_a_task_writes_one_bucket_of_areas_or_a_part_of_it(spark, monkeypatch):
    monkeypatch.setattr(session, "ROWS_PER_TASK", 10)
    table = spark.range(4000).select(F.concat(F.lit("area "), F.col("id") % 400).alias("area"), "id")
    dealt = P.in_buckets(table, 4000)
    tasks = dealt.groupBy(F.spark_partition_id().alias("task")).agg(F.count_distinct("bucket").alias("buckets"), F.count(F.lit(1)).alias("rows")).collect()
    assert {t["buckets"] for t in tasks} == {1}
    assert len(tasks) > P.BUCKETS
    assert rows(dealt.drop("bucket")) == rows(table)


def test_repeated_fact_keys(spark):
    fact = spark.createDataFrame([("a", "2005Q2", "lfpr", 1.0), ("a", "2005Q2", "lfpr", 2.0), ("a", "2005Q3", "lfpr", 2.0), (None, "2005Q2", "lfpr", 1.0)],
                                 "area string, quarter_id string, indicator_code string, value double")
    assert rows(P.repeated_fact_keys(fact)) == [("a", "2005Q2", "lfpr", 2)]

"""Pull records: latest pull per spec, manifest merge, landing inventory names."""

from __future__ import annotations

import datetime as dt

from quarterline.operators import pulls
from tests.conftest import rows

SCHEMA = ("name string, chunk int, chunks_total int, retrieved_at_utc timestamp, "
          "http_status int, output_file string, sha256 string, bytes bigint")


def t(day, hour, minute=0, second=0):
    return dt.datetime(2026, 6, day, hour, minute, second, tzinfo=dt.timezone.utc)


# Invented pull records covering the dirty cases: an older day, a failed
# attempt, a same-day re-pull of a chunk, a record written twice, chunks one
# second apart and a pull missing its last chunk.
RECORDS = [
    ("lfs_a1", 1, 2, t(1, 9), 200, "lfs_old_part1.csv", "s1", 10),
    ("lfs_a1", 2, 2, t(1, 9), 200, "lfs_old_part2.csv", "s2", 10),
    ("lfs_a1", 1, 2, t(5, 9), 200, "lfs_new_part1.csv", "s3", 10),
    ("lfs_a1", 1, 2, t(5, 11), 200, "lfs_new_part1.csv", "s4", 11),
    ("lfs_a1", 2, 2, t(5, 11, 0, 1), 200, "lfs_new_part2.csv", "s5", 10),
    ("lfs_a1", 2, 2, t(5, 11, 0, 1), 200, "lfs_new_part2.csv", "s5", 10),
    ("lfs_a1", 1, 2, t(6, 9), 429, None, None, None),
    ("cpi_a1", 1, 3, t(2, 8), 200, "cpi_p1.csv", "c1", 5),
    ("cpi_a1", 2, 3, t(2, 8), 200, "cpi_p2.csv", "c2", 5),
    ("gdp_a1", 1, 1, t(3, 8), 503, None, None, None),
]


def test_latest_pull_files(spark):
    log = spark.createDataFrame(RECORDS, SCHEMA)
    got = rows(pulls.latest_pull_files(log), "name", "output_file", "chunk", "chunks_total",
               "pull_day", "complete")
    assert got == [
        ("cpi_a1", "cpi_p1.csv", 1, 3, dt.date(2026, 6, 2), False),
        ("cpi_a1", "cpi_p2.csv", 2, 3, dt.date(2026, 6, 2), False),
        ("lfs_a1", "lfs_new_part1.csv", 1, 2, dt.date(2026, 6, 5), True),
        ("lfs_a1", "lfs_new_part2.csv", 2, 2, dt.date(2026, 6, 5), True),
    ]
    assert rows(pulls.incomplete_pulls(pulls.latest_pull_files(log)), "name") == [("cpi_a1",)]


def test_upsert_by_day_is_idempotent(spark):
    log = spark.createDataFrame(RECORDS, SCHEMA)
    merged = pulls.upsert_by_day(log)
    got = {(r["name"], r["chunk"], r["day"]): (r["http_status"], r["sha256"]) for r in merged.collect()}
    assert got[("lfs_a1", 1, dt.date(2026, 6, 5))] == (200, "s4")
    assert got[("lfs_a1", 1, dt.date(2026, 6, 6))] == (429, None)
    assert got[("lfs_a1", 1, dt.date(2026, 6, 1))] == (200, "s1")
    assert merged.count() == 8
    again = pulls.upsert_by_day(merged, log)
    assert rows(again) == rows(merged)


def test_upsert_tie_prefers_greatest_digest(spark):
    tie = spark.createDataFrame([("n", 1, 1, t(1, 9), 200, "f.csv", None, 1),
                                 ("n", 1, 1, t(1, 9), 200, "f.csv", "b", 1),
                                 ("n", 1, 1, t(1, 9), 200, "f.csv", "a", 1)], SCHEMA)
    assert rows(pulls.upsert_by_day(tie), "sha256") == [("b",)]


def test_manifest_versions_never_change_in_place(spark):
    import os
    import tempfile

    import pytest

    root = os.path.join(tempfile.mkdtemp(prefix="manifest-"), "manifest")
    log = spark.createDataFrame(RECORDS, SCHEMA)
    assert pulls.write_manifest_version(spark, root, log.limit(4)) == 1
    assert pulls.write_manifest_version(spark, root, log) == 2
    v1 = spark.read.parquet(f"{root}/v=1")
    v2 = spark.read.parquet(f"{root}/v=2")
    assert v1.count() == pulls.upsert_by_day(log.limit(4)).count()
    assert rows(v2) == rows(pulls.upsert_by_day(log))
    # made-up corruption for the test: a version folder holding a file that is not parquet
    os.makedirs(f"{root}/v=3")
    with open(f"{root}/v=3/part-0.parquet", "w") as fh:
        fh.write("not a parquet file")
    open(f"{root}/v=3/_SUCCESS", "w").close()  # its write completed, so it counts
    with pytest.raises(Exception):
        pulls.write_manifest_version(spark, root, log)
    assert not os.path.exists(f"{root}/v=4")

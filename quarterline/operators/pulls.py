"""Pull records: the latest pull of each spec, current files, manifest merges.

A pull spec (``name``) is fetched again on later days; the latest day with
a landed record supersedes all earlier days. Within that day a file may be
written twice (a same-day re-pull overwrote it), and a pull may miss a chunk.

All operators are aggregations keyed on ``name`` (or ``name, chunk, day``),
planned with partial aggregation, so no pull spec is gathered into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarterline.functions.periods import utc_day

LANDED_STATUS = 200


def landed_records(pull_log: DataFrame) -> DataFrame:
    """Records of a successful fetch that produced a file, with their UTC day."""
    return (pull_log
            .where((F.col("http_status") == LANDED_STATUS) & F.col("output_file").isNotNull())
            .withColumn("day", utc_day("retrieved_at_utc")))


def latest_pull_files(pull_log: DataFrame) -> DataFrame:
    """Current files of each pull spec, one row per (name, output_file).

    The pull day of a name is the latest UTC day among its landed records.
    ``chunk`` and ``chunks_total`` come from the file's latest record of that
    day (the greater chunk on an exact tie); ``complete`` tells whether the day's distinct landed chunks number
    exactly ``chunks_total``.
    """
    landed = landed_records(pull_log)
    pull_day = landed.groupBy("name").agg(F.max("day").alias("pull_day"))
    today = landed.join(pull_day, (landed["name"] == pull_day["name"])
                        & (landed["day"] == pull_day["pull_day"]), "inner").drop(pull_day["name"])
    per_file = (today.groupBy("name", "output_file", "pull_day")
                .agg(F.max(F.struct("retrieved_at_utc", "chunk", "chunks_total")).alias("rec")))
    chunks = today.groupBy("name").agg(F.count_distinct("chunk").alias("chunks_landed"))
    return (per_file.join(chunks, "name")
            .select("name", "output_file",
                    F.col("rec.chunk").alias("chunk"),
                    F.col("rec.chunks_total").alias("chunks_total"),
                    "pull_day",
                    (F.col("chunks_landed") == F.col("rec.chunks_total")).alias("complete")))


def incomplete_pulls(latest: DataFrame) -> DataFrame:
    """Names whose latest pull lacks chunks: the pull-completeness violations."""
    return (latest.where(~F.col("complete"))
            .groupBy("name", "pull_day")
            .agg(F.max("chunks_total").alias("chunks_total"),
                 F.count_distinct("chunk").alias("chunks_landed")))


def current_files(pull_log: DataFrame) -> DataFrame:
    """Distinct ``output_file`` values of every name's latest landed day."""
    return latest_pull_files(pull_log).select("output_file").distinct()


def current_rows(data: DataFrame, files: DataFrame) -> DataFrame:
    """Rows of a data table whose ``source_file`` is a current file.

    ``files`` derives from the pull records, one row per landed file; the
    optimizer broadcasts it while its size estimate stays under the broadcast
    threshold and plans a shuffle join beyond it.
    """
    return data.join(files.withColumnRenamed("output_file", "source_file"), "source_file", "left_semi")


MANIFEST_COLUMNS = ("name", "chunk", "day", "retrieved_at_utc", "http_status", "output_file",
                    "sha256", "bytes")


def upsert_by_day(*records: DataFrame) -> DataFrame:
    """Merge pull records into one manifest row per (name, chunk, UTC day).

    The record with the latest ``retrieved_at_utc`` wins, whatever its
    status; among distinct records with the same time the greatest
    ``sha256`` wins (NULL lowest). Records of other days stay. The merge is
    idempotent: merging the same records again changes nothing, and the
    output can itself be merged with newer records.
    """
    union = None
    for r in records:
        cols = r.columns
        r = r if "day" in cols else r.withColumn("day", utc_day("retrieved_at_utc"))
        r = r.select(*MANIFEST_COLUMNS)
        union = r if union is None else union.unionByName(r)
    winner = F.max(F.struct("retrieved_at_utc", "sha256", "http_status", "output_file", "bytes"))
    return (union.groupBy("name", "chunk", "day").agg(winner.alias("w"))
            .select("name", "chunk", "day", "w.retrieved_at_utc", "w.http_status",
                    "w.output_file", "w.sha256", "w.bytes"))


MANIFEST_SCHEMA = ("name string, chunk int, day date, retrieved_at_utc timestamp, "
                   "http_status int, output_file string, sha256 string, bytes bigint")


def manifest_versions(spark, root: str, complete: bool = True) -> list[int]:
    """Version numbers under a manifest root (``v=<n>`` folders).

    Only those whose write completed count, unless ``complete`` is false.
    """
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(root)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return []
    found = []
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        done = not complete or fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS"))
        if status.isDirectory() and name.startswith("v=") and name[2:].isdigit() and done:
            found.append(int(name[2:]))
    return sorted(found)


def write_manifest_version(spark, root: str, records: DataFrame) -> int:
    """Merge new pull records into the latest manifest version, as a new version.

    The existing manifest is never changed in place: the merge is written
    to a version after all others. A version whose write was interrupted is
    passed over. If the latest complete one cannot be read the merge fails
    instead of losing its records. Returns the new version number.
    """
    versions = manifest_versions(spark, root)
    if versions:
        current = spark.read.schema(MANIFEST_SCHEMA).parquet(f"{root}/v={versions[-1]}")
        merged = upsert_by_day(current, records)
    else:
        merged = upsert_by_day(records)
    new = max(manifest_versions(spark, root, complete=False), default=0) + 1
    merged.write.mode("errorifexists").parquet(f"{root}/v={new}")
    return new

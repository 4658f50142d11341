"""Spark session settings and the shared work folder.

The engine relies on three session properties:

- ``spark.sql.session.timeZone`` = UTC, so dates of pull timestamps and
  calendar columns never depend on the machine's zone (UTC days are also
  computed zone-free, see ``functions.periods.utc_day``).
- adaptive query execution, so joins against sides that turn out small
  become broadcast joins at run time and skewed partitions are split.
- ``spark.checkpoint.dir``, a folder every executor can reach, where jobs
  write versioned outputs and cut lineage.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}
# Rows that a task sorts or groups at once; some hundred MB in memory.
ROWS_PER_TASK = 1_000_000


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "quarterline") -> SparkSession:
    """Create (or reuse) a session with the settings the engine expects."""
    builder = SparkSession.builder.master(master).appName(app_name)
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared work folder, creating a local one only if none is set.

    On a cluster the folder comes from ``spark.checkpoint.dir`` (a shared
    file system path) and a session without it is an error. Only a local
    session that names none (as in tests) gets a fresh temporary folder.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    current = spark.sparkContext._jsc.sc().getCheckpointDir()
    if configured:
        if not current.isDefined():
            spark.sparkContext.setCheckpointDir(configured)
        return configured.rstrip("/")
    if current.isDefined():
        return current.get().rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="quarterline-"))
    return spark.sparkContext._jsc.sc().getCheckpointDir().get().rstrip("/")


def deal(df: DataFrame, rows: int, *keys: str) -> DataFrame:
    """Partition ``df`` by ``keys``, into more tasks the more ``rows`` it has.

    Left to itself, Spark joins small partitions by their compressed size. Series compress so well
    that a task would get more rows than fit its memory.
    """
    return df.repartition(tasks_for(df.sparkSession, rows), *keys)


def tasks_for(spark: SparkSession, rows: int) -> int:
    return max(spark.sparkContext.defaultParallelism, -(-rows // ROWS_PER_TASK))


def deal_coarsely(df: DataFrame, rows: int, *keys: str) -> DataFrame:
    """Partition ``df`` by ``keys`` into a limited number of tasks if a later ``deal`` makes more than that.

    Up to that number Spark writes shuffled rows straight to files. Beyond it, a task first keeps
    all it sends in memory, and one that scans a large file would need memory in proportion to it.
    """
    direct = int(df.sparkSession.conf.get("spark.shuffle.sort.bypassMergeThreshold", "200"))
    return df.repartition(direct, *keys) if tasks_for(df.sparkSession, rows) > direct else df


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder under the shared work folder for one run."""
    base = ensure_checkpoint_dir(spark)
    return f"{base}/{purpose}/{uuid.uuid4().hex}"

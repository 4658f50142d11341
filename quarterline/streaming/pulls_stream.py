"""The current landed files, kept up to date from a stream of pull records.

Pull records arrive as files in a folder, in any order (a late record of an
older day may arrive after a newer pull). A Structured Streaming query reads
them incrementally and folds every micro-batch into a compact state:

- only landed records count (status 200 with a file);
- per ``(name, day, output_file, chunk)`` the latest record wins, which makes the
  fold idempotent and order-free;
- per name only the records of its latest day are kept, so a record of a
  superseded day can never bring an old file back, and the state grows with
  the current pulls, not with the history.

The state lies in parts. Each micro-batch writes a part of its own and takes
in the parts before it only while these are at most twice as large, so a
small batch leaves a large state where it is, and the number of parts grows
with the logarithm of the state. A commit then names the parts that count; a
replayed batch (after a stop between the write and the commit) rewrites its
own part, so records are neither lost nor counted twice. The streaming
checkpoint tracks which input files were read. ``current_files`` derives the
same columns as the batch ``latest_pull_files``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from quarterline.functions.periods import utc_day
from quarterline.operators.pulls import LANDED_STATUS
from quarterline.session import fresh_dir
from quarterline.sources import tables as T

STATE_SCHEMA = """name string, output_file string, day date, retrieved_at_utc timestamp,
chunk int, chunks_total int"""
COMMIT_SCHEMA = "batch_id long, parts array<struct<folder: string, n_rows: long>>"


def _landed(records: DataFrame) -> DataFrame:
    return (records
            .where((F.col("http_status") == LANDED_STATUS) & F.col("output_file").isNotNull())
            .select("name", "output_file", utc_day("retrieved_at_utc").alias("day"),
                    "retrieved_at_utc", F.col("chunk").cast("int").alias("chunk"),
                    F.col("chunks_total").cast("int").alias("chunks_total")))


def fold(records: DataFrame) -> DataFrame:
    """Fold landed records, or parts folded before, into one row per chunk.

    Keeps the latest record of every ``(name, day, output_file, chunk)``, and
    only the days that are the latest of their name.
    """
    per_chunk = (records.groupBy("name", "day", "output_file", "chunk")
                 .agg(F.max(F.struct("retrieved_at_utc", "chunks_total")).alias("r")))
    latest_day = per_chunk.groupBy("name").agg(F.max("day").alias("day"))
    return (per_chunk.join(latest_day, ["name", "day"], "left_semi")
            .select("name", "output_file", "day", "r.retrieved_at_utc", "chunk",
                    "r.chunks_total"))


def current_files(state: DataFrame) -> DataFrame:
    """Rows of ``latest_pull_files`` from a folded state."""
    chunks = state.groupBy("name").agg(F.count_distinct("chunk").alias("chunks_landed"))
    per_file = (state.groupBy("name", "output_file", "day")
                .agg(F.max(F.struct("retrieved_at_utc", "chunk", "chunks_total")).alias("r")))
    return (per_file.join(chunks, "name")
            .select("name", "output_file", F.col("r.chunk").cast("int").alias("chunk"),
                    F.col("r.chunks_total").cast("int").alias("chunks_total"),
                    F.col("day").alias("pull_day"),
                    (F.col("chunks_landed") == F.col("r.chunks_total")).alias("complete")))


class PullStateStore:
    """State in parts under a folder reachable by every executor; one stream writes it.

    Layout: ``parts/<batch_id>/`` and ``merged/<batch_id>/`` hold folded records,
    ``commits/<batch_id>/`` one small file with the parts that made up the state
    after that batch.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._last: tuple[int, list[tuple[str, int]]] | None = None

    def _empty(self) -> DataFrame:
        return self.spark.createDataFrame([], STATE_SCHEMA)

    def committed(self) -> tuple[int, list[tuple[str, int]]] | None:
        """The last committed batch and its parts with their rows, oldest first.

        The commits are read once; later batches of this store build on what it knows.
        """
        if self._last is None:
            try:
                commits = self.spark.read.schema(COMMIT_SCHEMA).json(f"{self.root}/commits/*")
            except AnalysisException as error:
                if error.getCondition() != "PATH_NOT_FOUND":
                    raise
                return None
            last = commits.agg(F.max(F.struct("batch_id", "parts"))).first()[0]
            if last is not None:
                self._last = last["batch_id"], [(p["folder"], p["n_rows"]) for p in last["parts"]]
        return self._last

    def read(self) -> DataFrame:
        """The state as one table."""
        last = self.committed()
        return fold(self._parts(last[1])) if last and last[1] else self._empty()

    def _parts(self, parts: list[tuple[str, int]]) -> DataFrame:
        return self.spark.read.schema(STATE_SCHEMA).parquet(*[f"{self.root}/{folder}" for folder, _ in parts])

    def _write(self, records: DataFrame, folder: str) -> tuple[str, int]:
        fold(records).write.mode("overwrite").parquet(f"{self.root}/{folder}")
        return folder, self._parts([(folder, 0)]).count()

    def apply(self, records: DataFrame, batch_id: int) -> None:
        """Add one batch of raw pull records."""
        last, parts = self.committed() or (-1, [])
        if batch_id <= last:
            return  # replay of a batch already folded in
        new = [self._write(_landed(records), f"parts/{batch_id}")]
        kept = list(parts)
        while kept and kept[-1][1] <= 2 * sum(n for _, n in new):
            new.append(kept.pop())
        if len(new) > 1:
            new = [self._write(self._parts(new), f"merged/{batch_id}")]
        kept += [part for part in new if part[1]]
        (self.spark.createDataFrame([(batch_id, kept)], COMMIT_SCHEMA).coalesce(1)
         .write.mode("overwrite").json(f"{self.root}/commits/{batch_id}"))
        self._last = batch_id, kept


def pull_log_schema(spark: SparkSession, sample_path: str):
    """Schema of pull records, taken from one landed pull-log file."""
    return spark.read.parquet(sample_path).schema


def run_stream(spark: SparkSession, source: str, schema, state_root: str,
               checkpoint: str, max_files_per_trigger: int | None = None,
               glob: str | None = None) -> PullStateStore:
    """Process every pull-record file now in folder ``source`` and stop.

    ``glob`` restricts the files read to names matching it. Re-running with
    the same ``state_root`` and ``checkpoint`` continues where the last run
    stopped; files already read are not read again.
    """
    store = PullStateStore(spark, state_root)
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    query = (reader.parquet(source).writeStream
             .foreachBatch(lambda batch, batch_id: store.apply(batch, batch_id))
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
    return store


def stream_latest_pulls(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current files of every pull spec, maintained by the pull-record stream.

    The landed pull-log table is the stream's source; the state and the
    checkpoint live in a fresh folder under the session's shared work folder.
    """
    folder = base_dir.rstrip("/")
    name = f"{T.PULL_LOG}.parquet"
    work = fresh_dir(spark, "pull-stream")
    # The table may be one file or a folder of part files; the pattern finds either.
    store = run_stream(spark, f"{folder}/{name}*", pull_log_schema(spark, f"{folder}/{name}"),
                       f"{work}/state", f"{work}/checkpoint")
    return current_files(store.read())

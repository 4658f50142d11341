"""Prepare a text corpus for training: filter, deduplicate, decontaminate and encode documents.

``run(spark, base_dir)`` takes the ``documents`` table under ``base_dir`` through all stages. Each
stage gets what its predecessor kept, written as Parquet and read again, so a lost executor never
costs more than the stage at hand. Columns other than those of ``documents`` are left out; an empty
table stays empty.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarterline.llm import decontaminate, jaccard_join, jobs, line_dedup
from quarterline.llm.storage import stored
from quarterline.sources.tables import read_table

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]
BATCH_SIZE = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 8 << 20
# Keys from here on stand for texts that their id does not tell apart.
OTHER_KEYS = 1 << 62
PASSAGE_WORDS = 5

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def _small_batches(spark: SparkSession) -> None:
    """Hand texts to Python workers a few MB at a time, whatever the texts hold.

    Spark reads the setting when a stage's result is used, so it outlasts the stage; ``run`` sets
    it back at the end.
    """
    spark.conf.set(BATCH_SIZE, str(BATCH_BYTES))


def _keyed(docs: DataFrame) -> DataFrame:
    """Add ``_key``, one number per id and text, and ``_again``, whether the id stands in several rows.

    The key is the id, except for further texts under one id and for rows without one.
    """
    text = F.xxhash64("text")
    ids = docs.where(F.col("doc_id").isNotNull()).groupBy("doc_id").agg(F.count(F.lit(1)).alias("n"), F.min(text).alias("_first"))
    repeated = stored(ids.where("n > 1").select("doc_id", "_first"), "repeated-ids")
    made = F.xxhash64("doc_id", "text").bitwiseAND(F.lit(OTHER_KEYS - 1)) + F.lit(OTHER_KEYS)
    if repeated.isEmpty():
        return docs.withColumns({"_key": F.coalesce(F.col("doc_id").cast("long"), made), "_again": F.lit(False)})
    marked = docs.join(repeated, "doc_id", "left")
    own = F.col("doc_id").isNotNull() & F.coalesce(F.col("_first") == text, F.lit(True))
    key = F.when(own, F.col("doc_id").cast("long")).otherwise(made)
    return marked.withColumns({"_key": key, "_again": F.col("_first").isNotNull()}).drop("_first")


def keep_quality(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    _small_batches(spark)
    return jobs.quality_scores(docs).where("kept").select(*COLUMNS)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Cut lines that many documents share; a document left without any word goes."""
    _small_batches(spark)
    kept = line_dedup.drop_shared_lines(docs).where(F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    return kept.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*COLUMNS)


def keep_one_copy(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one document, that with the smallest id, of each group of near copies.

    Rows that repeat both id and text count as one. Different texts under one id are documents of
    their own; of two near copies, such a further text is the one to go. Documents without an id
    all stay.
    """
    _small_batches(spark)
    keyed = _keyed(docs)
    numbered = keyed.where(F.col("doc_id").isNotNull())
    copies = jaccard_join.link_documents(numbered, doc_id="_key").where("doc_id != component_id").select(F.col("doc_id").alias("_key"))
    kept = keyed.join(copies, "_key", "left_anti")
    once = kept.where("not _again").select(*COLUMNS)
    return once.unionByName(kept.where("_again").select(*COLUMNS).dropDuplicates(["doc_id", "text"]))


def drop_leaks(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark passage; others under the same id stay.

    A benchmark item of fewer than ``PASSAGE_WORDS`` words says nothing about a document.
    """
    _small_batches(spark)
    keyed = _keyed(docs)
    leaks = decontaminate.find_leaks(keyed, read_table(spark, base_dir, "benchmark"), doc_id="_key").where(F.col("n_words") >= PASSAGE_WORDS)
    return keyed.join(leaks.select(F.col("doc_id").alias("_key")).distinct(), "_key", "left_anti").select(*COLUMNS)


def encode(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Pieces of every remaining document."""
    _small_batches(spark)
    return jobs.encode_texts(docs)


STAGES: list[tuple[str, Stage]] = [
    ("quality rules", keep_quality),
    ("line deduplication", drop_shared_lines),
    ("near-duplicate join", keep_one_copy),
    ("benchmark decontamination", drop_leaks),
    ("piece encoding", encode),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """All stages over the documents under ``base_dir``."""
    docs = read_table(spark, base_dir, "documents")
    usual = spark.conf.get(BATCH_SIZE)
    try:
        for name, stage in STAGES:
            docs = stored(stage(spark, docs, base_dir), name.replace(" ", "-"))
    finally:
        spark.conf.set(BATCH_SIZE, usual)
    return docs

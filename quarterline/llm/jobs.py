"""Text-corpus jobs over a folder of ``documents``, ``pages`` and ``benchmark`` tables.

Each job is ``job(spark, base_dir) -> DataFrame``, covers its whole table and returns one digest
row per document or page. The operators beside this module return texts, spans and pieces.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarterline.llm import (
    decontaminate,
    jaccard_join,
    language_id,
    lexical_search,
    line_dedup,
    packing,
    passages,
    pieces,
    quality,
    token_counts,
    url_rules,
)
from quarterline.sources.tables import read_table

# Which sites a crawl may keep, by host and path.
PAGE_RULES = [
    ("com/", "allow"),
    ("example.com/en/", "block"),
    ("www.example.com/en/", "allow"),
    ("net/es/", "block"),
    ("net/fr/", "block"),
]


def _vocabulary(name: str) -> str:
    """Path of a vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def quality_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts and a keep-or-reject verdict per document.

    A document fails the base rule with fewer than 10 words, or with more than a fifth of its
    words in repeated five-word runs; it fails the method's where it diverges from every language.
    """
    scores = quality_scores(read_table(spark, base_dir, "documents").select("doc_id", "text", "lang"))
    return scores.drop("text", "lang", "diverges")


def quality_scores(docs: DataFrame) -> DataFrame:
    """Add the counts, distances and verdicts to every document."""
    scored = docs.withColumn("_scores", quality.assess(F.col("text"), quality.fit_references(docs)))
    names = [column.split()[0] for column in quality.RESULT.split(",")]
    scored = scored.withColumns({name: F.col(f"_scores.{name}") for name in names}).drop("_scores")
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return scored.withColumns({"base_failed": failed, "kept": ~failed & ~F.col("diverges")})


def token_lengths(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bytes and tokens per document, and whether it exceeds a context of 512 tokens."""
    docs = read_table(spark, base_dir, "documents")
    tokens = token_counts.count_tokens(F.col("text"), _vocabulary("byte_bpe_50k.json"))
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return docs.select("doc_id", size.alias("n_bytes"), tokens.alias("n_tokens")).withColumn("over_limit", F.col("n_tokens") > 512)


def packed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Place of every document's pieces in training sequences of 2048 tokens."""
    docs = read_table(spark, base_dir, "documents")
    return packing.pack(packing.token_pieces(docs, _vocabulary("byte_bpe_50k.json")).drop("ids"))


def languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predicted language per document; every fourth document is held out from training."""
    docs = read_table(spark, base_dir, "documents").withColumn("held_out", F.crc32(F.col("doc_id").cast("string")) % 4 == 2)
    prototypes = language_id.fit_prototypes(docs.where(~F.col("held_out")))
    found = docs.select("doc_id", "held_out", language_id.identify(F.col("text"), prototypes).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))


def deduplicated_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines, dropped lines and the digest of the remaining text per document."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    kept = line_dedup.drop_shared_lines(docs)
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def benchmark_leaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents that hold a passage of the benchmark, with its place and the item."""
    return decontaminate.find_leaks(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"))


def ranked_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 50 documents that match each benchmark item best by the words they share."""
    index = lexical_search.build_index(read_table(spark, base_dir, "documents"))
    return lexical_search.search(index, read_table(spark, base_dir, "benchmark").withColumnRenamed("item_id", "query_id"), 50).withColumnRenamed("query_id", "item_id")


def near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document its shingles and the group of near copies it belongs to."""
    return jaccard_join.link_documents(read_table(spark, base_dir, "documents"))


def repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Passages of 50 words or more that several documents hold, with their place in each."""
    return passages.repeated_passages(read_table(spark, base_dir, "documents"))


def judged_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Host, path, deciding rule and verdict per crawled page."""
    rules = spark.createDataFrame(PAGE_RULES, "rule string, action string")
    pages = read_table(spark, base_dir, "pages").select("page_id", "url")
    return url_rules.judge_urls(pages, rules).select("page_id", "host", "path", "rule", "verdict")


def encoded_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pieces of every document with merge dropout, and whether they decode to the same text."""
    return encode_texts(read_table(spark, base_dir, "documents").select("doc_id", "text")).drop("text")


def encode_texts(docs: DataFrame) -> DataFrame:
    """Add ``n_pieces``, ``pieces`` and ``lossless``; the document id seeds which merges are skipped."""
    encoded = docs.withColumn("_encoded", pieces.encode_pieces(F.col("text"), F.xxhash64("doc_id"), _vocabulary("piece_bpe_32k.model")))
    columns = {"n_pieces": F.size("_encoded.pieces"), "pieces": F.col("_encoded.pieces"), "lossless": F.col("_encoded.lossless")}
    return encoded.withColumns(columns).drop("_encoded")

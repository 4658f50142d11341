"""Remove lines that many documents share, by probing a sharded minimal perfect hash.

A line's key is the line without surrounding white space, A-Z in lower case. One pass counts, per
key hash, the documents that hold it and notes the largest document id. The keys held by enough
documents go into shards; each shard is a minimal perfect hash whose slot number indexes compact
arrays of fingerprints, counts and document ids. A second pass probes the arrays with every line.

The arrays take about 40 bytes a key and travel to every worker. If they exceed a stated size, the
shards go out in several groups, one after another, and each pass drops the lines that its group
knows.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarterline.llm.segments import Block, blocks, mix
from quarterline.llm.storage import stored

MIN_CHARS = 40
MIN_DOCUMENTS = 5
SHARD_KEYS = 50_000
BROADCAST_BYTES = 128 << 20
BYTES_PER_KEY = 40


@dataclass
class PerfectHash:
    """Maps each of n known 64-bit keys to its own number below n.

    A level is a bit row; a key takes the bit that its hash of that level names if no other key
    left over names it. The number of set bits before a key's bit is its slot.
    """

    bits: list[np.ndarray]
    ranks: list[np.ndarray]

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        """``keys`` must be distinct."""
        bits, ranks, total = [], [], 0
        while len(keys):
            place = cls._place(keys, len(bits), 2 * len(keys))
            alone = np.bincount(place, minlength=2 * len(keys)) == 1
            bits.append(alone)
            ranks.append((total + np.cumsum(alone) - alone).astype(np.int32))
            total += int(alone.sum())
            keys = keys[~alone[place]]
        return cls(bits, ranks)

    @staticmethod
    def _place(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        return (mix(keys + np.uint64(0x9E3779B97F4A7C15 * (level + 1) % 2**64)) % np.uint64(size)).astype(np.int64)

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """A known key's slot; an unknown key gets any slot, or -1."""
        found = np.full(len(keys), -1, np.int64)
        left = np.arange(len(keys))
        for level, (bits, ranks) in enumerate(zip(self.bits, self.ranks, strict=True)):
            place = self._place(keys[left], level, len(bits))
            hit = bits[place]
            found[left[hit]] = ranks[place[hit]]
            left = left[~hit]
        return found


@dataclass
class LineIndex:
    """Shards of perfect hashes over the frequent keys, with their fingerprints and counts."""

    count: int
    shards: dict[int, tuple[PerfectHash, np.ndarray, np.ndarray, np.ndarray]]

    def look_up(self, keys: np.ndarray, prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Per line, the number of documents that hold it (0 if not indexed) and the largest id."""
        counts, largest = np.zeros(len(keys), np.int64), np.zeros(len(keys), np.int64)
        shard = keys.view(np.int64) % self.count
        for i, (perfect, fingerprints, n, ids) in self.shards.items():
            own = np.flatnonzero(shard == i)
            slots = perfect.slots(keys[own])
            own, slots = own[slots >= 0], slots[slots >= 0]
            same = fingerprints[slots] == prints[own]
            counts[own[same]], largest[own[same]] = n[slots[same]], ids[slots[same]]
        return counts, largest


def _line_keys(block: Block, min_chars: int) -> tuple[np.ndarray, ...]:
    """Of lines whose key is long enough: text, number in the block, key hash, fingerprint."""
    starts, ends, offsets = block.lines()
    lower = block.lower()
    word_starts, word_ends, _ = lower.words()
    first = np.searchsorted(word_starts, starts)
    last = np.searchsorted(word_starts, ends) - 1
    filled = np.flatnonzero(first <= last)
    a, b = word_starts[first[filled]], word_ends[last[filled]]
    points = block.code_points()
    long = points[b] - points[a] >= min_chars
    a, b, filled = a[long], b[long], filled[long]
    rows = np.searchsorted(offsets, filled, side="right") - 1
    return rows, filled, lower.hashes(a, b), lower.hashes(a, b, family=1)


def _texts(docs: DataFrame, text: str, doc_id: str) -> DataFrame:
    """Ids and texts of the documents that have an id."""
    return docs.where(F.col(doc_id).isNotNull()).select(F.col(doc_id).cast("long"), F.col(text))


def frequent_lines(docs: DataFrame, text: str, doc_id: str, min_chars: int, min_documents: int) -> DataFrame:
    """Keys found in at least ``min_documents`` documents: hash, fingerprint, count, largest id."""

    def keys(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for block in blocks(batch.column(1)):
                rows, _, hashes, prints = _line_keys(block, min_chars)
                order = np.lexsort((hashes, rows))
                rows, hashes, prints = rows[order], hashes[order], prints[order]
                new = np.ones(len(rows), bool)
                new[1:] = (rows[1:] != rows[:-1]) | (hashes[1:] != hashes[:-1])
                columns = [hashes[new].view(np.int64), prints[new].view(np.int64), ids[block.first_row + rows[new]]]
                yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in columns], ["line", "print", "doc"])

    return (
        _texts(docs, text, doc_id)
        .mapInArrow(keys, "line long, print long, doc long")
        .groupBy("line", "print")
        .agg(F.count("*").alias("documents"), F.max("doc").alias("largest"))
        .where(F.col("documents") >= min_documents)
    )


def _collect_index(frequent: DataFrame, count: int, part: int, parts: int) -> LineIndex:
    """Build every ``parts``-th of ``count`` shards on the executors and gather the finished arrays."""

    def build(shard: pd.DataFrame) -> pd.DataFrame:
        lines = shard["line"].to_numpy().view(np.uint64)
        perfect = PerfectHash.build(lines)
        order = np.argsort(perfect.slots(lines))
        arrays = (
            shard["print"].to_numpy().view(np.uint64)[order],
            shard["documents"].to_numpy()[order],
            shard["largest"].to_numpy()[order],
        )
        return pd.DataFrame({"shard": [shard["shard"].iloc[0]], "content": [pickle.dumps((perfect, *arrays))]})

    rows = (
        frequent.withColumn("shard", F.pmod("line", F.lit(count)).cast("int"))
        .where(F.col("shard") % parts == part)
        .groupBy("shard")
        .applyInPandas(build, "shard int, content binary")
        .collect()
    )
    return LineIndex(count, {row["shard"]: pickle.loads(row["content"]) for row in rows})


def _without(block: Block, dropped: np.ndarray) -> pa.Array:
    """The block's texts without the dropped lines; the others stay joined by line feeds."""
    starts, ends, offsets = block.lines()
    rows = np.repeat(np.arange(len(block)), np.diff(offsets))
    last_kept = np.full(len(block), -1, np.int64)
    kept = np.flatnonzero(~dropped)
    last_kept[rows[kept]] = kept
    # A dropped line takes the line feed behind it along, or the one before it at a text's end.
    at = np.flatnonzero(dropped)
    inner = at < last_kept[rows[at]]
    begin = np.where(inner, starts[at], np.maximum(starts[at] - 1, block.offsets[rows[at]]))
    change = np.zeros(len(block.data) + 1, np.int64)
    np.add.at(change, begin, 1)
    np.add.at(change, ends[at] + inner, -1)
    keep = np.cumsum(change)[:-1] == 0
    new_offsets = np.concatenate([[0], np.cumsum(keep)])[block.offsets].astype(np.int64)
    buffers = [None, pa.py_buffer(new_offsets.tobytes()), pa.py_buffer(block.data[keep].tobytes())]
    return pa.Array.from_buffers(pa.large_string(), len(block), buffers).cast(pa.string())


def _edit_by_index(index: Broadcast[LineIndex], min_chars: int) -> Callable[[Column, Column], Column]:
    """Drop lines that the index knows, unless the document has the line's largest id."""

    def edit(texts: pa.Array, ids: pa.Array) -> pa.Array:
        own = ids.fill_null(0).to_numpy(zero_copy_only=False)
        known = ids.is_valid().to_numpy(zero_copy_only=False)
        parts = []
        for block in blocks(texts):
            rows, lines, hashes, prints = _line_keys(block, min_chars)
            documents, largest = index.value.look_up(hashes, prints)
            at = block.first_row + rows
            offsets = block.lines()[2]
            dropped = np.zeros(offsets[-1], bool)
            dropped[lines] = (documents > 0) & known[at] & (largest != own[at])
            n_dropped = np.add.reduceat(dropped, offsets[:-1], dtype=np.int64)
            columns = [_without(block, dropped), pa.array(np.diff(offsets)), pa.array(n_dropped)]
            parts.append(pa.StructArray.from_arrays(columns, ["text", "n_lines", "n_dropped"]))
        return pa.concat_arrays(parts) if parts else pa.array([], pa.struct([("text", pa.string()), ("n_lines", pa.int64()), ("n_dropped", pa.int64())]))

    edit.__annotations__ = {"texts": pa.Array, "ids": pa.Array, "return": pa.Array}
    return F.arrow_udf(edit, "text string, n_lines long, n_dropped long")


def drop_shared_lines(
    docs: DataFrame,
    text: str = "text",
    doc_id: str = "doc_id",
    min_chars: int = MIN_CHARS,
    min_documents: int = MIN_DOCUMENTS,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Drop shared lines from every document but the one with the largest id.

    Adds ``n_lines`` and ``n_dropped`` (long) and rewrites ``text``; other columns stay, except
    that existing columns of those two names are replaced. Null and empty texts are one empty
    line. ``doc_id`` is a whole number; a document without one is neither counted nor changed.
    Rows with equal ids count as so many documents, and all of them keep the lines of that id.
    """
    frequent = stored(frequent_lines(docs, text, doc_id, min_chars, min_documents), "frequent-lines")
    keys = frequent.count()
    shards = max(1, -(-keys // SHARD_KEYS))
    passes = min(shards, max(1, -(-keys * BYTES_PER_KEY // broadcast_bytes)))
    for part in range(passes):
        index = docs.sparkSession.sparkContext.broadcast(_collect_index(frequent, shards, part, passes))
        edited = docs.withColumn("_edited", _edit_by_index(index, min_chars)(F.col(text), F.col(doc_id).cast("long")))
        # The first pass counts the lines, each one those that it drops.
        n_lines, before = (F.col("n_lines"), F.col("n_dropped")) if part else (F.col("_edited.n_lines"), F.lit(0))
        columns = {text: F.col("_edited.text"), "n_lines": n_lines, "n_dropped": before + F.col("_edited.n_dropped")}
        docs = edited.withColumns(columns).drop("_edited")
        # The next group of shards needs the room that this one takes.
        docs = stored(docs, "edited-texts") if part < passes - 1 else docs
    return docs

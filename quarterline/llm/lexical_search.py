"""Ranked search by shared words, with block-max MaxScore over an index in shards.

A shard holds the inverted lists of some neighbouring documents: per term the documents with it, as
narrow gaps and counts in blocks of 128, each with its last document, highest count and shortest
document. Shards are rows of a table, so indexing moves no text between tasks, and a search takes
each shard once per block of queries.

Within a shard, a query's lists are read from the one that can add most downwards, until the rest
together cannot lift a document into the best k. For these the documents found so far are looked up
only in blocks whose bound, with what may still come, reaches the best k. Other blocks stay packed.
A task keeps the best k from shard to shard, and Spark merges the tasks' results.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarterline.llm.segments import BLOCK_BYTES, blocks, lists
from quarterline.llm.storage import stored

# Terms are runs of ASCII letters and digits and of all characters beyond ASCII.
_GAPS = np.array([i < 128 and not chr(i).isalnum() for i in range(256)])
SHARD_BYTES = 16 << 20
POSTINGS = 128
QUERIES = 500
BLOCKS_HELD = 20
NO_ID = np.iinfo(np.int64).min
SHARD = (
    "n_docs long, n_terms long, doc_ids array<long>, lengths array<int>, terms array<long>, counts array<int>, "
    "gap_widths array<byte>, gaps binary, tf_widths array<byte>, tfs binary, "
    "block_last array<int>, block_tf array<int>, block_length array<int>"
)


def _narrow(values: np.ndarray, first: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, bytes]:
    """Each list's values in 1, 2 or 4 bytes, whichever its largest needs; and that width."""
    largest = np.maximum.reduceat(values, first)
    width = np.where(largest < 1 << 8, 1, np.where(largest < 1 << 16, 2, 4)).astype(np.int8)
    split = values.astype("<u4").view(np.uint8).reshape(-1, 4)
    return width, split[np.arange(4) < np.repeat(width, counts)[:, None]].tobytes()


def _shard(doc_ids: list[np.ndarray], lengths: list[np.ndarray], postings: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
    """One row of the index from the postings (term, document, count) of its documents."""
    ids, length = np.concatenate(doc_ids), np.concatenate(lengths)
    term, doc, tf = (np.concatenate(x) for x in zip(*postings, strict=True))
    order = np.argsort(term, kind="stable")
    term, doc, tf = term[order], doc[order], tf[order]
    first = np.flatnonzero(np.append(True, term[1:] != term[:-1])[: len(term)])
    counts = np.diff(np.append(first, len(term)))
    row = [int(np.count_nonzero(length)), int(length.sum())]
    if len(term):
        gap = np.diff(doc, prepend=0)
        gap[first] = doc[first]
        place = np.arange(len(term)) - np.repeat(first, counts)
        block = np.flatnonzero(place % POSTINGS == 0)
        last = np.append(block[1:], len(term)) - 1
        gap_widths, gaps = _narrow(gap, first, counts)
        tf_widths, tfs = _narrow(tf, first, counts)
        per_block = [doc[last], np.maximum.reduceat(tf, block), np.minimum.reduceat(length[doc], block)]
    else:
        gap_widths = tf_widths = np.zeros(0, np.int8)
        gaps = tfs = b""
        per_block = [np.zeros(0, np.int64)] * 3
    arrays = [ids, length.astype(np.int32), term[first], counts.astype(np.int32)]
    rest = [x.astype(np.int32) for x in per_block]
    columns = [pa.array([x], pa.int64()) for x in row] + [lists(np.array([len(x)]), x) for x in arrays]
    columns += [lists(np.array([len(gap_widths)]), gap_widths), pa.array([gaps]), lists(np.array([len(tf_widths)]), tf_widths), pa.array([tfs])]
    columns += [lists(np.array([len(x)]), x) for x in rest]
    return pa.RecordBatch.from_arrays(columns, names=[x.split()[0] for x in SHARD.split(", ")])


def build_index(docs: DataFrame, shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """Index every row of ``docs`` (``doc_id`` long, ``text``), one row per shard, written once.

    A null or wordless text has no terms. A long text comes whole, in a shard of its own if need
    be. Rows that share an id are documents of their own; other columns are ignored.
    """

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, lengths, postings, rows, size = [], [], [], 0, 0
        for batch in batches:
            own_ids = batch.column(0).fill_null(NO_ID).to_numpy()
            for block in blocks(batch.column(1), min(BLOCK_BYTES, shard_bytes)):
                if size and size + len(block.data) > shard_bytes:
                    yield _shard(ids, lengths, postings)
                    ids, lengths, postings, rows, size = [], [], [], 0, 0
                lower = block.lower()
                starts, ends, offsets = lower.words(_GAPS)
                term = lower.hashes(starts, ends).view(np.int64)
                doc = np.repeat(np.arange(len(block)), np.diff(offsets))
                order = np.argsort(term, kind="stable")
                term, doc = term[order], doc[order]
                new = np.append(True, (term[1:] != term[:-1]) | (doc[1:] != doc[:-1]))[: len(term)]
                at = np.flatnonzero(new)
                postings.append((term[at], doc[at] + rows, np.diff(np.append(at, len(term)))))
                ids.append(own_ids[block.first_row : block.first_row + len(block)])
                lengths.append(np.diff(offsets))
                rows += len(block)
                size += len(block.data) + 1
        if ids:
            yield _shard(ids, lengths, postings)

    return stored(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(build, SHARD), "search-index")


def _query_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in blocks(batch.column(1)):
            lower = block.lower()
            starts, ends, offsets = lower.words(_GAPS)
            rows = np.repeat(np.arange(len(block)), np.diff(offsets)) + block.first_row
            terms = pa.array(lower.hashes(starts, ends).view(np.int64))
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(rows)), terms], names=["query", "term"])


class Shard:
    """One row of the index, ready to score: ``part`` of a term's weight goes to each document."""

    def __init__(self, row: dict[str, np.ndarray], n_docs: int, n_terms: int) -> None:
        self.row = row
        self.norm = 50 + 50 * row["lengths"].astype(np.int64) * n_docs // max(n_terms, 1)
        counts = row["counts"].astype(np.int64)
        self.block_at = np.append(0, np.cumsum(-(-counts // POSTINGS)))
        self.gap_at = np.append(0, np.cumsum(counts * row["gap_widths"]))
        self.tf_at = np.append(0, np.cumsum(counts * row["tf_widths"]))
        shortest = 50 + 50 * row["block_length"].astype(np.int64) * n_docs // max(n_terms, 1)
        self.block_part = self.part(row["block_tf"].astype(np.int64), shortest)
        self.list_part = np.maximum.reduceat(self.block_part, self.block_at[:-1]) if len(counts) else self.block_part
        self.whole: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    @staticmethod
    def part(tf: np.ndarray, norm: np.ndarray) -> np.ndarray:
        return 1_000_000_000 * tf // (1000 * tf + 20 * norm)

    def _packed(self, name: str, at: np.ndarray, term: int) -> np.ndarray:
        width = self.row[f"{name}_widths"][term]
        return np.frombuffer(self.row[f"{name}s"], f"<u{width}", self.row["counts"][term], at[term])

    def postings(self, term: int) -> tuple[np.ndarray, np.ndarray]:
        """All documents of a term with their parts."""
        if term not in self.whole:
            docs = np.cumsum(self._packed("gap", self.gap_at, term), dtype=np.int64)
            self.whole[term] = docs, self.part(self._packed("tf", self.tf_at, term).astype(np.int64), self.norm[docs])
        return self.whole[term]

    def look_up(self, term: int, docs: np.ndarray, block: np.ndarray) -> np.ndarray:
        """Parts of ascending ``docs``, each in the given block or absent; only those blocks are unpacked."""
        wanted = np.unique(block)
        place = wanted[:, None] * POSTINGS + np.arange(POSTINGS)
        count = self.row["counts"][term]
        gaps = np.where(place < count, self._packed("gap", self.gap_at, term)[np.minimum(place, count - 1)], 0).astype(np.int64)
        last = self.row["block_last"][self.block_at[term] : self.block_at[term + 1]]
        found = (np.cumsum(gaps, axis=1) + np.where(wanted > 0, last[wanted - 1], 0)[:, None]).ravel()
        at = np.minimum(np.searchsorted(found, docs), len(found) - 1)
        tf = self._packed("tf", self.tf_at, term)[np.minimum(place.ravel()[at], count - 1)].astype(np.int64)
        return np.where(found[at] == docs, self.part(tf, self.norm[docs]), 0)


class Best:
    """The k best documents so far: highest score first, then the smallest id."""

    def __init__(self, k: int) -> None:
        self.k = k
        self.scores, self.ids = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def least(self) -> int:
        """The score that a further document must at least have."""
        return int(self.scores[-1]) if len(self.scores) == self.k else 1

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        scores, ids = np.append(self.scores, scores), np.append(self.ids, ids)
        order = np.lexsort((ids, -scores))[: self.k]
        self.scores, self.ids = scores[order], ids[order]


def score_shard(shard: Shard, terms: np.ndarray, weights: np.ndarray, best: Best) -> None:
    """Add the shard's documents that belong to the query's ``best``."""
    known = shard.row["terms"]
    place = np.minimum(np.searchsorted(known, terms), max(len(known) - 1, 0))
    held = known[place] == terms if len(known) else np.zeros(len(terms), bool)
    place, weights = place[held], weights[held]
    bounds = weights * shard.list_part[place]
    order = np.argsort(bounds, kind="stable")
    place, weights, reach = place[order], weights[order], np.append(0, np.cumsum(bounds[order]))

    # reach[i] is the most that the i weakest lists add together.
    least, rest = best.least(), len(place)
    scores = np.zeros(len(shard.norm), np.int64)
    while rest and reach[rest] >= least:
        rest -= 1
        docs, parts = shard.postings(int(place[rest]))
        scores[docs] += weights[rest] * parts
        if len(scores) >= best.k:
            least = max(least, int(np.partition(scores, -best.k)[-best.k]))
    found = np.flatnonzero((scores > 0) & (scores + reach[rest] >= least))
    while rest and len(found):
        rest -= 1
        term = int(place[rest])
        first, end = shard.block_at[term], shard.block_at[term + 1]
        block = np.searchsorted(shard.row["block_last"][first:end], found)
        bound = np.append(shard.block_part[first:end], 0)[block] * weights[rest]
        alive = scores[found] + bound + reach[rest] >= least
        found, block = found[alive], block[alive]
        inside = block < end - first
        if inside.any():
            docs = found[inside]
            scores[docs] += weights[rest] * shard.look_up(term, docs, block[inside])
    found = found[scores[found] >= least]
    best.add(scores[found], shard.row["doc_ids"][found])


def search(index: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The ``k`` documents of the index with the highest scores above 0 for each query.

    ``queries`` has ``query_id`` and ``text``; returns ``query_id, rank, doc_id, score``. With N
    documents that have terms, L terms in them, and df documents with a term, its weight is
    floor(1000 ln((2N + 2) / (2 df + 1))). A document with n terms, tf of them this one, gets the
    weight times (10^9 tf) div (1000 tf + 20 m), where m = 50 + (50 n N) div L. Equal scores rank by
    id, a null id first. Queries that share an id but not the text are ranked one by one; a query
    without terms, or without a match, gives no rows.
    """
    totals = index.agg(F.coalesce(F.sum("n_docs"), F.lit(0)), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
    n_docs, n_terms = int(totals[0]), int(totals[1])
    named = stored(queries.select("query_id", "text").distinct().withColumn("query", F.monotonically_increasing_id()), "queries")
    terms = named.select("query", "text").mapInArrow(_query_terms, "query long, term long").distinct()
    wanted = terms.select("term").distinct()
    held = index.select(F.explode(F.arrays_zip("terms", "counts")).alias("x")).select("x.terms", "x.counts")
    df = held.join(wanted, F.col("terms") == F.col("term")).groupBy("term").agg(F.sum("counts").alias("df"))
    weight = F.floor(1000 * F.log((2 * F.lit(n_docs) + 2) / (2 * F.col("df") + 1))).alias("weight")
    weighted = terms.join(df.select("term", weight), "term").groupBy("query").agg(F.collect_list(F.struct("term", "weight")).alias("terms"))
    n_blocks = named.count() // QUERIES + 1
    packed = weighted.groupBy(F.pmod(F.xxhash64("query"), F.lit(n_blocks)).alias("block")).agg(F.collect_list(F.struct("query", "terms")).alias("queries"))
    packed = stored(packed, "query-blocks")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, dict[int, tuple[np.ndarray, np.ndarray, Best]]] = {}
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1)
                block = row["block"][0].as_py()
                if block not in held:
                    if len(held) == BLOCKS_HELD:
                        yield from _results(held)
                        held.clear()
                    held[block] = {}
                    for query in row["queries"][0].as_py():
                        own, weights = np.array([(x["term"], x["weight"]) for x in query["terms"]], np.int64).T
                        held[block][query["query"]] = own, weights, Best(k)
                names = [x.split()[0] for x in SHARD.split(", ")][2:]
                values = {x: row[x][0].as_py() if x in ("gaps", "tfs") else row[x].flatten().to_numpy() for x in names}
                shard = Shard(values, n_docs, n_terms)
                for own, weights, best in held[block].values():
                    score_shard(shard, own, weights, best)
        yield from _results(held)

    # All shards meet the stated queries, some hundred in a row.
    found = index.crossJoin(packed).mapInArrow(run, "query long, doc_id long, score long")
    best_first = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    ranked = found.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= k)
    doc_id = F.when(F.col("doc_id") != NO_ID, F.col("doc_id")).alias("doc_id")
    return ranked.join(named.select("query", "query_id"), "query").select("query_id", "rank", doc_id, "score")


def _results(held: dict[int, dict[int, tuple[np.ndarray, np.ndarray, Best]]]) -> Iterator[pa.RecordBatch]:
    for queries in held.values():
        for query, (_, _, best) in queries.items():
            columns = [np.full(len(best.ids), query), best.ids, best.scores]
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], names=["query", "doc_id", "score"])

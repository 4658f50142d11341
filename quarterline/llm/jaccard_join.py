"""Size-aware join of documents whose word shingles overlap.

Two sets whose Jaccard similarity reaches the limit share elements early in any common order of
all shingles. Each set therefore posts keys for a short prefix only:

- a light set posts every pair of its prefix's shingles. Few unrelated sets share a pair, but
  pairs grow with the square of the prefix;
- a heavy set posts single shingles, and lists of sets under one shingle are scanned.

The size that divides light from heavy is where the estimated cost is least. Sets of the sizes in
between that a heavy one can match post both. The common order puts shingles found often last, so
a line that many documents share fills few prefixes.

Links are then found in two steps. Every list is first tied to one of its sets, which joins large
groups of near copies by a number of comparisons that grows with their members. Only lists that
still span several groups are compared pair by pair, and only across groups. So each document's
group is exactly its connected component, while most pairs within a group are never formed.

Before two texts are compared in full, their sketches are: a sketch holds, per bit, whether an odd
number of shingles fell on it. Each differing bit proves a differing shingle, so half-similar texts
are told apart without reading them, and no link is lost. Large sets fill such a sketch, so each has
a wider one too, which only pairs that pass the first are compared by.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarterline.llm import bit_filter
from quarterline.llm.graph import components
from quarterline.llm.segments import lists, mix, shingle_sets
from quarterline.llm.storage import stored

SHINGLE_WORDS = 5
PERCENT = 80
ORDERED_LAST = 1 << 18
SCAN_COST = 5
COUNTED_TOGETHER = 2_000_000
COMPARED_BYTES = 4 << 20
SKETCH_LONGS = 8


def _often_found(docs: DataFrame, words: int) -> np.ndarray:
    """Shingles found often, most frequent last.

    They only shape the common order of shingles, and any order gives the same links. So it is
    enough to note those found twice in some millions of neighbouring ones, and to keep the most frequent.
    """

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [np.zeros(0, np.uint64)]
        for batch in batches:
            for _, found in shingle_sets(batch.column(0), words):
                held.append(found)
                if sum(map(len, held)) >= COUNTED_TOGETHER:
                    yield repeated(held)
                    held = [np.zeros(0, np.uint64)]
        yield repeated(held)

    def repeated(held: list[np.ndarray]) -> pa.RecordBatch:
        values = np.concatenate(held)
        values.sort()
        again, more = np.unique(values[1:][values[1:] == values[:-1]], return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(again.view(np.int64)), pa.array(more + 1)], ["shingle", "n"])

    totals = docs.select("text").mapInArrow(count, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))
    found = totals.orderBy(F.desc("n"), "shingle").limit(ORDERED_LAST).select("shingle").toArrow()
    return found["shingle"].to_numpy()[::-1].view(np.uint64)


def prefix_sizes(sizes: np.ndarray, percent: int) -> np.ndarray:
    """Shingles in the prefix that any set similar enough must share one of."""
    return np.where(sizes > 0, sizes - (sizes * percent + 99) // 100 + 1, 0)


def drawn_bits(rows: np.ndarray, values: np.ndarray, longs: np.ndarray) -> np.ndarray:
    """Per set ``longs`` longs of bits: whether an odd number of its values fell on each."""
    wide = longs[rows]
    rows, values, wide = rows[wide > 0], values[wide > 0], wide[wide > 0]
    found = np.zeros(int(longs.sum()), np.uint64)
    spread = mix(values)
    place = (np.cumsum(longs) - longs)[rows] + (spread >> np.uint64(6)).astype(np.int64) % wide
    np.bitwise_xor.at(found, place, np.uint64(1) << (spread & np.uint64(63)))
    return found.view(np.int64)


def sketches(rows: np.ndarray, values: np.ndarray, n_sets: int) -> np.ndarray:
    """The short sketch of each set, ``SKETCH_LONGS`` longs."""
    return drawn_bits(rows, values, np.full(n_sets, SKETCH_LONGS))


def wide_longs(sizes: np.ndarray) -> np.ndarray:
    """Longs in the wide sketch of a set: a power of two with a bit per shingle, none for small sets."""
    powers = 2 ** np.ceil(np.log2(np.maximum(sizes, 64) / 64)).astype(np.int64)
    return np.where(sizes > 64 * SKETCH_LONGS, powers, 0)


def differing_bits(a: np.ndarray, b: np.ndarray) -> int:
    """Bits in which two wide sketches differ, the longer one folded to the length of the other."""
    longs = min(len(a), len(b))
    if not longs:
        return 0
    folded = [np.bitwise_xor.reduce(x.reshape(-1, longs), axis=0) for x in (a, b)]
    return int(np.bitwise_count((folded[0] ^ folded[1]).view(np.uint64)).sum())


def _signatures(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Per document: set size, a 128-bit digest and two sketches of the set, its prefix and one shingle more."""
    often = _often_found(docs, words)
    by_value = np.argsort(often)
    shared = docs.sparkSession.sparkContext.broadcast((often[by_value], by_value))

    def sign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        often, place = shared.value
        for batch in batches:
            row = 0
            for sizes, values in shingle_sets(batch.column(1), words):
                rows = np.repeat(np.arange(len(sizes)), sizes)
                order = values >> np.uint64(1)
                if len(often):
                    at = np.minimum(np.searchsorted(often, values), len(often) - 1)
                    known = often[at] == values
                    order[known] = np.uint64(2**63) + place[at[known]].astype(np.uint64)
                ordered = values[np.lexsort((order, rows))]
                starts = np.cumsum(sizes) - sizes
                length = np.minimum(prefix_sizes(sizes, percent) + 1, sizes)
                keep = np.arange(len(values)) - starts[rows] < length[rows]
                digests = []
                for salt in (1, 2):
                    sums = np.concatenate([[np.uint64(0)], np.cumsum(mix(values + np.uint64(salt)))])
                    digests.append(pa.array((sums[starts + sizes] - sums[starts]).view(np.int64)))
                own = batch.column(0).slice(row, len(sizes))
                row += len(sizes)
                sketch = lists(np.full(len(sizes), SKETCH_LONGS), sketches(rows, values, len(sizes)))
                wide = lists(wide_longs(sizes), drawn_bits(rows, values, wide_longs(sizes)))
                columns = [own, pa.array(sizes.astype(np.int64)), *digests, sketch, wide, lists(length, ordered[keep].view(np.int64))]
                yield pa.RecordBatch.from_arrays(columns, ["doc", "n", "digest", "digest2", "sketch", "wide", "prefix"])

    schema = "doc long, n long, digest long, digest2 long, sketch array<long>, wide array<long>, prefix array<long>"
    return stored(docs.select("doc", "text").mapInArrow(sign, schema), "signatures")


def light_limit(signatures: DataFrame, percent: int) -> int:
    """Largest size of a light set, chosen by cost from the sizes and list lengths at hand.

    A posted key costs 1. Each set that a posting meets in a list costs ``SCAN_COST``, since the
    two may have to be compared in full; list lengths are measured on every 64th shingle.
    """
    sizes = np.array(signatures.groupBy("n").count().collect(), np.int64).reshape(-1, 2)
    if not len(sizes):
        return 0
    lengths = signatures.select(F.explode("prefix").alias("key")).where("pmod(key, 64) = 0").groupBy("key").count()
    squares, total = lengths.agg(F.sum(F.col("count") * F.col("count")), F.sum("count")).first()
    sizes = sizes[np.argsort(sizes[:, 0])]
    single = prefix_sizes(sizes[:, 0], percent)
    lists_cost = sizes[:, 1] * single * (1 + SCAN_COST * ((squares or 0) / (total or 1) - 1))
    pairs_cost = sizes[:, 1] * single * (single + 1) / 2
    costs = [
        pairs_cost[sizes[:, 0] <= limit].sum() + lists_cost[sizes[:, 0] * 100 > limit * percent].sum() for limit in [0, *sizes[:, 0]]
    ]
    return int([0, *sizes[:, 0]][int(np.argmin(costs))])


def _postings(signatures: DataFrame, limit: int, percent: int, repeated: DataFrame | None = None) -> DataFrame:
    """Keys of every set: ``key``, ``doc``, ``n`` and ``most``; only ``repeated`` keys, if given.

    ``most`` bounds the overlap of two sets whose first common shingles are the key's: those and
    all that follow in the set.
    """
    found = None if repeated is None else bit_filter.build(repeated, "key", bit_filter.bits_for(repeated.count()))
    wanted = signatures.sparkSession.sparkContext.broadcast(found)

    def post(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in each_size(batches):
            if wanted.value is None:
                yield rows
            else:
                yield rows.filter(pa.array(bit_filter.may_hold(wanted.value, rows.column("key").to_numpy())))

    def each_size(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column("n").to_numpy()
            prefix = batch.column("prefix")
            offsets, values = prefix.offsets.to_numpy(), prefix.values.to_numpy().view(np.uint64)
            for size in np.unique(sizes[sizes > 1]):
                own = np.flatnonzero(sizes == size)
                length = int(prefix_sizes(np.array([size]), percent)[0])
                ids = batch.column("doc").take(pa.array(own))
                if size * 100 > limit * percent:
                    keys = values[offsets[own][:, None] + np.arange(length)]
                    yield _rows(keys, ids, int(size), size - np.arange(length))
                if size <= limit and size > length:
                    a, b = np.triu_indices(length + 1, 1)
                    first, second = values[offsets[own][:, None] + a], values[offsets[own][:, None] + b]
                    yield _rows(mix(first * np.uint64(0x9E3779B97F4A7C15) + second), ids, int(size), size + 1 - b)

    posted = signatures.select("doc", "n", "prefix").mapInArrow(post, "key long, doc long, n long, most long")
    return posted if repeated is None else posted.join(repeated, "key", "left_semi")


def _rows(keys: np.ndarray, ids: pa.Array, size: int, most: np.ndarray) -> pa.RecordBatch:
    """One row per document and key."""
    owner = np.repeat(np.arange(len(keys)), keys.shape[1])
    columns = [
        pa.array(keys.reshape(-1).view(np.int64)),
        ids.take(pa.array(owner)),
        pa.array(np.full(keys.size, size, np.int64)),
        pa.array(np.tile(most, len(keys)).astype(np.int64)),
    ]
    return pa.RecordBatch.from_arrays(columns, ["key", "doc", "n", "most"])


def _may_link(n: str, most: str, other_n: str, other_most: str, percent: int) -> Column:
    """Whether two sets under one key can be similar enough, by their sizes and places."""
    return F.least(most, other_most) * (100 + percent) >= (F.col(n) + F.col(other_n)) * percent


def _sketches_agree(percent: int) -> Column:
    """Whether the sets of rows ``a`` and ``b`` can be similar enough, by their sketches."""
    total = F.col("a.n") + F.col("b.n")
    differ = sum((F.bit_count(F.col("a.sketch")[i].bitwiseXOR(F.col("b.sketch")[i])) for i in range(SKETCH_LONGS)), F.lit(0))
    return (total - differ) * (100 + percent) >= total * 2 * percent


def _wide_sketches_agree(pairs: DataFrame, signatures: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a``, ``b`` whose sets can be similar enough, by their wide sketches."""

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            total = batch.column("total").to_numpy()
            sides = [(x.offsets.to_numpy(), x.values.to_numpy()) for x in (batch.column("left"), batch.column("right"))]
            differ = np.array([
                differing_bits(*(values[at[row] : at[row + 1]] for at, values in sides)) for row in range(len(total))
            ], np.int64)
            keep = (total - differ) * (100 + percent) >= total * 2 * percent
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    drawn = signatures.select("doc", "n", "wide")
    joined = pairs.join(drawn.toDF("a", "n", "left"), "a").join(drawn.toDF("b", "m", "right"), "b")
    return joined.select("a", "b", (F.col("n") + F.col("m")).alias("total"), "left", "right").mapInArrow(compare, "a long, b long")


def _verify(pairs: DataFrame, signatures: DataFrame, docs: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs ``a``, ``b`` whose whole shingle sets are similar enough."""
    pairs = stored(_wide_sketches_agree(pairs, signatures, percent), "pairs")
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("doc"))
    filter_row = docs.sparkSession.sparkContext.broadcast(bit_filter.build(wanted, "doc"))

    def pick(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(bit_filter.may_hold(filter_row.value, batch.column(0).to_numpy())))

    def slices(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Pairs with some MB of text at a time; a longer pair comes alone."""
        for batch in batches:
            size = pc.add(pc.binary_length(batch.column("left")), pc.binary_length(batch.column("right")))
            part = np.cumsum(size.fill_null(0).to_numpy(), dtype=np.int64) // COMPARED_BYTES
            cuts = [0, *(np.flatnonzero(np.diff(part)) + 1), len(part)]
            for start, end in zip(cuts, cuts[1:], strict=False):
                yield batch.slice(start, end - start)

    def sets(texts: pa.Array) -> list[np.ndarray]:
        found: list[np.ndarray] = []
        for sizes, values in shingle_sets(texts, words):
            found += np.split(values, np.cumsum(sizes)[:-1])
        return found

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            keep = []
            for a, b in zip(sets(batch.column("left")), sets(batch.column("right")), strict=True):
                common = len(np.intersect1d(a, b, assume_unique=True))
                keep.append(100 * common >= percent * (len(a) + len(b) - common))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    # Texts pack better than their shingles, so texts travel and both sides are cut up again.
    texts = stored(docs.select("doc", "text").mapInArrow(pick, "doc long, text string"), "compared-texts")
    joined = pairs.join(texts.toDF("a", "left"), "a").join(texts.toDF("b", "right"), "b")
    return joined.mapInArrow(compare, "a long, b long")


def link_documents(
    docs: DataFrame,
    text: str = "text",
    doc_id: str = "doc_id",
    words: int = SHINGLE_WORDS,
    percent: int = PERCENT,
) -> DataFrame:
    """Group documents linked by a Jaccard similarity of at least ``percent`` / 100.

    A document's set holds its distinct runs of ``words`` words, A-Z in lower case; with fewer
    words, the whole sequence is the one element. Returns per document ``doc_id``, ``n_shingles``
    and ``component_id``, the smallest id reachable over links. A null text or one without words
    has an empty set and no links. ``doc_id`` is a unique whole number; rows without one are left
    out, and rows that repeat one are expected to repeat its text.
    """
    docs = docs.where(F.col(doc_id).isNotNull()).select(F.col(doc_id).cast("long").alias("doc"), F.col(text).alias("text"))
    signatures = _signatures(docs, words, percent)
    # Equal sets are one set from here on, under the smallest id.
    same = [F.col("n"), F.col("digest"), F.col("digest2")]
    firsts = stored(signatures.where("n > 0").groupBy(*same).agg(F.min("doc").alias("first")), "equal-sets")
    distinct = stored(signatures.join(firsts.select(F.col("first").alias("doc")), "doc", "left_semi"), "distinct-sets")
    limit = light_limit(distinct, percent)
    repeated = stored(_postings(distinct, limit, percent).groupBy("key").count().where("count > 1").select("key"), "repeated-keys")
    postings = stored(_postings(distinct, limit, percent, repeated), "postings")
    tie = [F.max_by("doc", "most").alias("tie"), F.max_by("n", "most").alias("tie_n"), F.max("most").alias("tie_most")]
    shared = postings.join(postings.groupBy("key").agg(*tie), "key")

    near = _may_link("n", "most", "tie_n", "tie_most", percent)
    ties = shared.where(near & (F.col("doc") != F.col("tie"))).select(F.least("doc", "tie").alias("a"), F.greatest("doc", "tie").alias("b"))
    drawn = distinct.select("doc", "n", "sketch")
    near_ties = (
        ties.distinct()
        .join(drawn.alias("a"), F.col("a") == F.col("a.doc"))
        .join(drawn.alias("b"), (F.col("b") == F.col("b.doc")) & _sketches_agree(percent))
        .select(F.col("a.doc").alias("a"), F.col("b.doc").alias("b"))
    )
    links = stored(_verify(near_ties, distinct, docs, words, percent), "links")
    groups = components(links).select(F.col("node").alias("doc"), "component")
    grouped = stored(postings.join(groups, "doc", "left").withColumn("component", F.coalesce("component", "doc")), "grouped-keys")
    split = grouped.groupBy("key").agg((F.min("component") < F.max("component")).alias("split")).where("split").select("key")
    open_ = grouped.join(split, "key", "left_semi").select("key", "doc", "most", "component").join(drawn, "doc")
    apart = (F.col("a.component") < F.col("b.component")) & _may_link("a.n", "a.most", "b.n", "b.most", percent)
    across = (
        open_.alias("a")
        .join(open_.alias("b"), (F.col("a.key") == F.col("b.key")) & apart & _sketches_agree(percent))
        .select(F.least("a.doc", "b.doc").alias("a"), F.greatest("a.doc", "b.doc").alias("b"))
    )
    rest = _verify(across.distinct(), distinct, docs, words, percent)
    found = components(links.union(rest)).select(F.col("node").alias("first"), "component")
    members = firsts.join(found, "first", "left").select(*same, F.coalesce("component", "first").alias("component_id"))
    return signatures.join(members, ["n", "digest", "digest2"], "left").select(
        F.col("doc").alias("doc_id"), F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc").alias("component_id")
    )

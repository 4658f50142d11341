"""Find benchmark passages in a corpus, also with words substituted.

A spaced seed reads some positions of a short word window and ignores the others, so a changed
word at an ignored position leaves the seed's hash as it is. The seeds of the benchmark and of
the corpus are joined on their hashes. Each hit puts the two texts side by side, and the longest
stretch around it in which enough words agree decides.

The seeds below hit every stretch of 12 words or more in which at most one word in five differs.
Shorter benchmark items have masks of their own length, which together allow for as many changes.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarterline.llm import bit_filter
from quarterline.llm.segments import Block, blocks, lists, mix
from quarterline.llm.storage import stored

SEEDS = ("11111", "111011")
MIN_WORDS = 13
SIMILARITY = 0.8
# Items with fewer words than this get masks of their own length.
SHORT_WORDS = 12


def item_masks(n_words: int, similarity: float = SIMILARITY) -> list[str]:
    """Masks as long as a short item, one of which ignores all changed words.

    With ``k`` words that may differ, the positions are dealt into ``k + 2`` neighbouring groups,
    and every mask reads two of them.
    """
    changes = int(n_words * (1 - similarity) + 1e-9)
    if not changes:
        return ["1" * n_words]
    group = np.arange(n_words) * (changes + 2) // n_words
    return ["".join("1" if g in read else "0" for g in group) for read in combinations(range(changes + 2), 2)]


def _words(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the lower-cased words, and per text the number of words before it."""
    block = block.lower()
    starts, ends, offsets = block.words()
    return block.hashes(starts, ends), offsets


def seed_hashes(
    words: np.ndarray, offsets: np.ndarray, seeds: tuple[str, ...]
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, hash and number of every seed that lies within a text."""
    text_ends = np.repeat(offsets[1:], np.diff(offsets))
    found_at, found, sizes = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)], [0]
    for number, seed in enumerate(seeds):
        size = max(0, len(words) - len(seed) + 1)
        total = np.full(size, number + 1, np.uint64)
        for i in (i for i, read in enumerate(seed) if read == "1"):
            total = total * np.uint64(0x9E3779B97F4A7C15) + words[i : i + size]
        whole = np.flatnonzero(np.arange(size) + len(seed) <= text_ends[:size])
        found_at.append(whole)
        found.append(mix(total[whole]))
        sizes.append(len(whole))
    return np.concatenate(found_at), np.concatenate(found), np.repeat(np.arange(len(sizes)) - 1, sizes)


def text_keys(words: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One number per text from its words and their places, to tell texts under one id apart."""
    place = np.arange(len(words)) - np.repeat(offsets[:-1], np.diff(offsets))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(words + place.astype(np.uint64)))])
    return (sums[offsets[1:]] - sums[offsets[:-1]]).view(np.int64)


def _short_lengths(benchmark: DataFrame, item_id: str, text: str) -> list[int]:
    """Word counts below ``SHORT_WORDS`` that items have; at most that many numbers."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column(0)):
                yield pa.RecordBatch.from_arrays([pa.array(np.unique(np.diff(block.words()[2])))], ["n"])

    counts = benchmark.where(F.col(item_id).isNotNull()).select(F.col(text)).mapInArrow(count, "n long")
    return sorted(row["n"] for row in counts.where(F.col("n").between(1, SHORT_WORDS - 1)).distinct().collect())


def _seeded(
    texts: DataFrame, text_id: str, text: str, seeds: tuple[str, ...], masks: tuple[str, ...], keep: np.ndarray | None
) -> DataFrame:
    """Per text its word hashes and the hashes and starts of its seeds and masks.

    With ``keep``, only those that the bit row may hold, and only texts with one. Without it the
    texts are benchmark items, whose masks have to cover them whole.
    """
    lengths = np.array([0] * len(seeds) + [len(mask) for mask in masks])
    filter_row = texts.sparkSession.sparkContext.broadcast(keep)

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0)
            for block in blocks(batch.column(1)):
                words, offsets = _words(block)
                at, hashes, number = seed_hashes(words, offsets, seeds + masks)
                if filter_row.value is not None:
                    hit = bit_filter.may_hold(filter_row.value, hashes)
                    at, hashes = at[hit], hashes[hit]
                elif masks:
                    own = np.diff(offsets)[np.searchsorted(offsets, at, side="right") - 1]
                    hit = (lengths[number] == 0) | (lengths[number] == own)
                    at, hashes = at[hit], hashes[hit]
                rows = np.searchsorted(offsets, at, side="right") - 1
                order = np.argsort(rows, kind="stable")
                at, hashes, rows = at[order], hashes[order], rows[order]
                sizes = np.bincount(rows, minlength=len(block))
                some = np.flatnonzero(sizes)
                inside = np.repeat(sizes > 0, np.diff(offsets))
                yield pa.RecordBatch.from_arrays(
                    [
                        ids.take(pa.array(block.first_row + some)),
                        pa.array(text_keys(words, offsets)[some]),
                        lists(np.diff(offsets)[some], words[inside].view(np.int64)),
                        lists(sizes[some], hashes.view(np.int64)),
                        lists(sizes[some], (at - offsets[rows]).astype(np.int32)),
                    ],
                    ["id", "key", "words", "seeds", "starts"],
                )

    plain = texts.where(F.col(text_id).isNotNull()).select(F.col(text_id).cast("long"), F.col(text))
    return plain.mapInArrow(scan, "id long, key long, words array<long>, seeds array<long>, starts array<int>")


def longest_overlap(doc: np.ndarray, item: np.ndarray, shift: int, similarity: float) -> tuple[int, int, int]:
    """Longest stretch in which enough words agree, with the item's first word at ``shift``.

    Returns its start in the document, its length and the number of equal words in it; the length
    is 0 if the two do not meet there.
    """
    start, end = max(0, shift), min(len(doc), shift + len(item))
    if end <= start:
        return start, 0, 0
    same = doc[start:end] == item[start - shift : end - shift]
    gain = np.concatenate([[0], np.cumsum(same - similarity)])
    # The farthest end with no smaller gain than a start: the best gains from the right fall.
    best = np.maximum.accumulate(gain[::-1])[::-1]
    ends = np.searchsorted(-best, -gain + 1e-9, side="right") - 1
    first = int(np.argmax(ends - np.arange(len(ends))))
    size = int(ends[first]) - first
    return start + first, size, int(same[first : first + size].sum())


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    doc_id: str = "doc_id",
    item_id: str = "item_id",
    text: str = "text",
    seeds: tuple[str, ...] = SEEDS,
    min_words: int = MIN_WORDS,
    similarity: float = SIMILARITY,
) -> DataFrame:
    """Documents that hold a benchmark item or a long part of one.

    An overlap counts if it has ``min_words`` words, or the whole item where that is shorter,
    and at least the share ``similarity`` of its words is equal, word by word, A-Z in lower case.
    Returns one row per document and item with the longest overlap, the first of several:
    ``doc_id``, ``item_id``, ``start_word``, ``n_words``, ``n_equal``.

    An item of a word or two counts too, wherever that word stands; callers that want passages
    only choose by ``n_words``. Texts of any length are read whole. Null, empty and blank texts
    and rows without an id are never found, and an empty table on either side gives no rows.
    Repeated rows count once; texts that share an id are compared one by one and reported under
    it. Further columns are left out. Ids are whole numbers.
    """
    masks = tuple(mask for n in _short_lengths(benchmark, item_id, text) for mask in item_masks(n, similarity))
    items = stored(_seeded(benchmark, item_id, text, seeds, masks, None), "benchmark-seeds")
    item_seeds = items.select(
        F.col("id").alias("item_id"), F.col("key").alias("item_key"), F.size("words").alias("size"), F.explode(F.arrays_zip("seeds", "starts")).alias("s")
    ).select("item_id", "item_key", "size", F.col("s.seeds").alias("seed"), F.col("s.starts").alias("item_at"))
    scanned = stored(_seeded(docs, doc_id, text, seeds, masks, bit_filter.build(item_seeds, "seed")), "seed-hits")
    hits = scanned.select(F.col("id").alias("doc_id"), F.col("key").alias("doc_key"), F.explode(F.arrays_zip("seeds", "starts")).alias("s"))
    shifts = (
        hits.select("doc_id", "doc_key", F.col("s.seeds").alias("seed"), F.col("s.starts").alias("doc_at"))
        .join(item_seeds, "seed")
        .select("doc_id", "doc_key", "item_id", "item_key", "size", (F.col("doc_at") - F.col("item_at")).alias("shift"))
        .distinct()
    )

    def verify(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc_words, item_words = batch.column("doc_words"), batch.column("item_words")
            first, shift = batch.column("first").to_numpy(), batch.column("shift").to_numpy()
            found = [
                longest_overlap(doc_words[i].values.to_numpy(), item_words[i].values.to_numpy(), shift[i] - first[i], similarity)
                for i in range(len(batch))
            ]
            start, size, equal = np.array(found, np.int64).reshape(-1, 3).T
            keep = size >= np.minimum(batch.column("size").to_numpy(), min_words)
            made = [batch.column("doc_id"), batch.column("item_id"), *map(pa.array, (start + first, size, equal))]
            names = ["doc_id", "item_id", "start_word", "n_words", "n_equal"]
            yield pa.RecordBatch.from_arrays(made, names).filter(pa.array(keep))

    # Only the words beside the item go on, however long the document is.
    first = F.greatest(F.col("shift"), F.lit(0))
    beside = F.slice("words", first + 1, F.col("size") + F.col("shift") - first)
    pairs = shifts.join(scanned.select(F.col("id").alias("doc_id"), F.col("key").alias("doc_key"), "words"), ["doc_id", "doc_key"])
    pairs = pairs.select("doc_id", "item_id", "item_key", "size", "shift", first.alias("first"), beside.alias("doc_words"))
    pairs = pairs.join(items.select(F.col("id").alias("item_id"), F.col("key").alias("item_key"), F.col("words").alias("item_words")), ["item_id", "item_key"])
    longest = F.max(F.struct("n_words", "n_equal", (-F.col("start_word")).alias("back"))).alias("best")
    return (
        pairs.mapInArrow(verify, "doc_id long, item_id long, start_word long, n_words long, n_equal long")
        .groupBy("doc_id", "item_id")
        .agg(longest)
        .select("doc_id", "item_id", (-F.col("best.back")).alias("start_word"), "best.n_words", "best.n_equal")
    )

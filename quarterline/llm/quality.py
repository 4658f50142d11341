"""Quality rules: how far a text's make-up diverges from its language.

Two histograms describe a text: its characters by class, and its words by membership in a list
of common words. Each language's reference is the same pair of histograms summed over the whole
corpus, and summed again without the texts that the first sum found unlike every language. A text is compared with every reference by Jensen-Shannon distance (0 to 1) and keeps
the smallest distance; one that is unlike every language is not running prose. Histograms of a
few words say little, so texts below the minimum lengths are never judged by divergence.

Simple counts (words, symbols, repeated lines and word runs) come from the same pass.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarterline.llm.segments import Block, blocks, windows

# Frequent function words of English, French, German and Spanish.
COMMON_WORDS = """
the of and to in a is that it for was on are as with be by at this from or an which you not have
de la le et les des en un du une que est pour qui dans par plus au sur pas ne ce il avec
der die und den von zu das mit sich auf ist im dem nicht ein eine als auch es werden aus er hat
el y los se las por con no su para al lo como o pero sus le del una más si
""".split()

# Character classes: lower case, upper case, digits, white space, full stop and comma, other
# punctuation of prose, remaining ASCII characters, and everything beyond ASCII.
CLASSES = 8
_CLASS = np.full(256, 7, np.uint8)
_CLASS[:128] = 6
_CLASS[97:123], _CLASS[65:91], _CLASS[48:58], _CLASS[[9, 10, 11, 12, 13, 32]] = 0, 1, 2, 3
_CLASS[[ord(c) for c in ".,"]], _CLASS[[ord(c) for c in "!?;:'\"()-"]] = 4, 5
_SYMBOL = np.isin(np.arange(256), [ord(c) for c in "#*$%&|<>"])

MIN_CHARS = 400
MIN_WORDS = 80
MAX_CLASS_DISTANCE = 0.185
MAX_WORD_DISTANCE = 0.45

RESULT = """n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,
class_distance double, word_distance double, diverges boolean"""


def _common_hashes() -> np.ndarray:
    """Sorted hashes of the common words."""
    block = next(blocks(pa.array([" ".join(dict.fromkeys(COMMON_WORDS))])))
    starts, ends, _ = block.words()
    return np.sort(block.hashes(starts, ends))


def histograms(block: Block, common: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per text: characters by class, and words by common word with all others last."""
    rows = np.repeat(np.arange(len(block)), np.diff(block.offsets))
    lead = (block.data & 0xC0) != 0x80
    classes = np.bincount(rows[lead] * CLASSES + _CLASS[block.data[lead]], minlength=len(block) * CLASSES)
    block = block.lower()
    starts, ends, offsets = block.words()
    hashes = block.hashes(starts, ends)
    bins = np.minimum(np.searchsorted(common, hashes), len(common) - 1)
    bins[common[bins] != hashes] = len(common)
    rows = np.repeat(np.arange(len(block)), np.diff(offsets))
    width = len(common) + 1
    words = np.bincount(rows * width + bins, minlength=len(block) * width)
    return classes.reshape(-1, CLASSES), words.reshape(-1, width)


def distance(counts: np.ndarray, reference: np.ndarray) -> np.ndarray:
    """Jensen-Shannon distance of each row's distribution from the reference's; 0 for no counts."""
    p = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    q = reference / max(reference.sum(), 1)
    middle = (p + q) / 2

    def divergence(a: np.ndarray) -> np.ndarray:
        return (a * np.log2(np.where(a > 0, a / np.where(middle > 0, middle, 1), 1))).sum(axis=-1)

    found = np.sqrt(np.clip((divergence(p) + divergence(np.broadcast_to(q, p.shape))) / 2, 0, 1))
    return np.where(counts.sum(axis=1) > 0, found, 0)


def fit_references(docs: DataFrame, text: str = "text", lang: str = "lang") -> dict[str, np.ndarray]:
    """Sum both histograms over all documents of each non-null language, in two passes.

    Returns one row of counts per language: character classes first, then words. The driver
    receives only these rows, whatever the number of documents.
    """
    return _sum_histograms(docs, text, lang, _sum_histograms(docs, text, lang, {}))


def nearest(
    classes: np.ndarray, words: np.ndarray, references: dict[str, np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Each text's smallest class and word distance from a reference; 0 without references."""
    none = [np.zeros(len(classes))]
    near = [distance(classes, r[:CLASSES]) for r in references.values()]
    near_words = [distance(words, r[CLASSES:]) for r in references.values()]
    return np.min(near or none, axis=0), np.min(near_words or none, axis=0)


def _sum_histograms(
    docs: DataFrame, text: str, lang: str, references: dict[str, np.ndarray]
) -> dict[str, np.ndarray]:
    """One pass; with references, texts beyond the distance limits are left out."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common = _common_hashes()
        for batch in batches:
            names = batch.column(0).to_numpy(zero_copy_only=False)
            sums: dict[str, np.ndarray] = {}
            for block in blocks(batch.column(1)):
                classes, words = histograms(block, common)
                near, near_words = nearest(classes, words, references)
                fits = (near <= MAX_CLASS_DISTANCE) & (near_words <= MAX_WORD_DISTANCE)
                counts = np.hstack([classes, words])
                own = names[block.first_row : block.first_row + len(block)]
                for name in set(own):
                    sums[name] = sums.get(name, 0) + counts[fits & (own == name)].sum(axis=0)
            yield pa.RecordBatch.from_pydict(
                {"lang": pa.array(list(sums), pa.string()), "counts": pa.array([x.tolist() for x in sums.values()], pa.list_(pa.int64()))}
            )

    rows = (
        docs.where(F.col(lang).isNotNull())
        .select(F.col(lang).cast("string").alias("lang"), F.col(text).alias("text"))
        .mapInArrow(count, "lang string, counts array<long>")
        .select("lang", F.posexplode("counts").alias("bin", "n"))
        .groupBy("lang", "bin")
        .agg(F.sum("n").alias("n"))
        .collect()
    )
    references: dict[str, np.ndarray] = {}
    for row in sorted(rows):
        references.setdefault(row["lang"], []).append(row["n"])
    return {name: np.array(counts, np.int64) for name, counts in references.items()}


def _repeats(block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per text: words, words in five-word runs found twice or more, lines equal to an earlier one."""
    starts, ends, offsets = block.words()
    rows = np.repeat(np.arange(len(block)), np.diff(offsets))
    at, runs = windows(block.hashes(starts, ends), offsets, 5)
    again = _seen(rows[at], runs, earlier_only=False)
    cover = np.zeros(len(starts) + 1, np.int64)
    np.add.at(cover, at[again], 1)
    np.add.at(cover, np.minimum(at[again] + 5, len(starts)), -1)
    covered = np.cumsum(cover)[:-1] > 0
    line_starts, line_ends, line_offsets = block.lines()
    filled = np.searchsorted(starts, line_starts) < np.searchsorted(starts, line_ends)
    line_rows = np.repeat(np.arange(len(block)), np.diff(line_offsets))[filled]
    again = _seen(line_rows, block.hashes(line_starts[filled], line_ends[filled]), earlier_only=True)
    return np.diff(offsets), np.bincount(rows[covered], minlength=len(block)), np.bincount(line_rows[again], minlength=len(block))


def _seen(rows: np.ndarray, values: np.ndarray, earlier_only: bool) -> np.ndarray:
    """Which values occur more than once in their row; all of them, or all but the first."""
    order = np.lexsort((values, rows))
    same = (rows[order][1:] == rows[order][:-1]) & (values[order][1:] == values[order][:-1])
    found = np.zeros(len(rows), bool)
    found[order[1:][same]] = True
    if not earlier_only:
        found[order[:-1][same]] = True
    return found


def assess(
    text: Column,
    references: dict[str, np.ndarray],
    min_chars: int = MIN_CHARS,
    min_words: int = MIN_WORDS,
    max_class_distance: float = MAX_CLASS_DISTANCE,
    max_word_distance: float = MAX_WORD_DISTANCE,
) -> Column:
    """Counts and divergence of a text column, as one struct.

    ``diverges`` is true where either distance exceeds its limit and the text has at least
    ``min_chars`` characters and ``min_words`` words. A null text has zero counts and does not
    diverge; without any reference nothing does.
    """

    def score(texts: pa.Array) -> pa.Array:
        common = _common_hashes()
        columns: list[list[np.ndarray]] = []
        for block in blocks(texts):
            classes, words = histograms(block, common)
            n_words, repeated, dup_lines = _repeats(block)
            lead = (block.data & 0xC0) != 0x80
            rows = np.repeat(np.arange(len(block)), np.diff(block.offsets))
            symbols = np.bincount(rows[_SYMBOL[block.data]], minlength=len(block))
            word_chars = np.bincount(rows[lead], minlength=len(block)) - classes[:, 3]
            near, near_words = nearest(classes, words, references)
            enough = (classes.sum(axis=1) >= min_chars) & (n_words >= min_words)
            diverges = enough & ((near > max_class_distance) | (near_words > max_word_distance))
            columns.append([n_words, word_chars, symbols, dup_lines, repeated, near, near_words, diverges])
        names = [x.split()[0] for x in RESULT.split(",")]
        kinds = [pa.int64()] * 5 + [pa.float64()] * 2 + [pa.bool_()]
        joined = [np.concatenate(x) for x in zip(*columns, strict=True)] or [np.zeros(0)] * len(names)
        return pa.StructArray.from_arrays([pa.array(x, k) for x, k in zip(joined, kinds, strict=True)], names)

    score.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    return F.arrow_udf(score, RESULT)(text)

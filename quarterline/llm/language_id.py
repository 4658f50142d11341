"""Language identification with hyperdimensional profiles.

Every letter has a fixed random vector of +1 and -1. An n-gram's vector binds its letters: the
vector of the letter at place i is rotated by i and all are multiplied element by element. A
text bundles (adds up) the vectors of its n-grams, and a language's prototype bundles its
training texts. Random vectors of many dimensions are nearly orthogonal, so the cosine of two
bundles tells how far their n-grams agree.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNKNOWN = "und"
DIMENSIONS = 1024
LETTERS = 128
BLOCK_CHARS = 1 << 19
GRAMS_AT_ONCE = 4096

_VECTORS = np.random.default_rng(3).integers(0, 2, (LETTERS, DIMENSIONS), dtype=np.int8) * 2 - 1
_slots: list[np.ndarray] = []


def _slot_table() -> np.ndarray:
    """Code point to letter slot: 0 for all but letters, a-z one each, the others shared."""
    if not _slots:
        table = np.zeros(0x110000, np.uint8)
        letters = np.array([i for i in range(len(table)) if chr(i).isalpha()])
        table[letters] = 27 + (letters * 2654435761 >> 7) % (LETTERS - 27)
        table[97:123] = np.arange(1, 27)
        _slots.append(table)
    return _slots[0]


def bundles(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Bundle each text's letter trigrams; anything between words counts as one blank.

    Returns a matrix with one vector per text, and whether each text has a letter.
    """
    slots = [_slot_table()[np.frombuffer(f" {t or ''} ".lower().encode("utf-32-le"), np.uint32)] for t in texts]
    flat = np.concatenate(slots)
    rows = np.repeat(np.arange(len(slots)), [len(x) for x in slots])
    keep = np.ones(len(flat), bool)
    keep[1:] = (flat[1:] > 0) | (flat[:-1] > 0) | (rows[1:] != rows[:-1])
    flat, rows = flat[keep].astype(np.int64), rows[keep]
    has_letter = np.bincount(rows[flat > 0], minlength=len(slots)) > 0
    whole = (rows[2:] == rows[:-2]) if len(rows) > 2 else np.zeros(0, bool)
    grams = ((flat[:-2] * LETTERS + flat[1:-1]) * LETTERS + flat[2:])[whole]
    index = np.bincount(grams, minlength=LETTERS**3) > 0
    seen = np.flatnonzero(index)
    if len(seen) > 4 * GRAMS_AT_ONCE and len(texts) > 50:
        # Scripts with many letters: fewer texts at once have fewer trigrams that most of them lack.
        halves = bundles(texts[: len(texts) // 2]), bundles(texts[len(texts) // 2 :])
        return np.concatenate([halves[0][0], halves[1][0]]), np.concatenate([halves[0][1], halves[1][1]])
    place, rows = (np.cumsum(index) - 1)[grams], rows[2:][whole]
    order = np.argsort(place // GRAMS_AT_ONCE, kind="stable")
    place, rows = place[order], rows[order]
    total = np.zeros((len(slots), DIMENSIONS), np.float32)
    # A slice of the trigrams at a time, so that the counts of long texts fit in memory.
    for first in range(0, len(seen), GRAMS_AT_ONCE):
        some = seen[first : first + GRAMS_AT_ONCE]
        start, stop = np.searchsorted(place // GRAMS_AT_ONCE, [first // GRAMS_AT_ONCE, first // GRAMS_AT_ONCE + 1])
        counts = np.bincount(rows[start:stop] * len(some) + place[start:stop] - first, minlength=len(slots) * len(some))
        bound = _VECTORS[some // LETTERS**2] * np.roll(_VECTORS, 1, axis=1)[some // LETTERS % LETTERS]
        bound = bound * np.roll(_VECTORS, 2, axis=1)[some % LETTERS]
        total += counts.reshape(len(slots), -1).astype(np.float32) @ bound.astype(np.float32)
    return total, has_letter


def _pieces(texts: pa.Array) -> Iterator[list[str | None]]:
    """Neighbouring texts of about ``BLOCK_CHARS`` characters; a longer one comes alone."""
    held: list[str | None] = []
    size = 0
    for text in texts:
        held.append(text.as_py())
        size += len(held[-1] or "")
        if size >= BLOCK_CHARS or len(held) == 1000:
            yield held
            held, size = [], 0
    if held:
        yield held


def fit_prototypes(docs: DataFrame, text: str = "text", lang: str = "lang") -> dict[str, np.ndarray]:
    """Bundle all training texts of each language into its prototype.

    Rows without a language are left out. The driver receives one vector per language.
    """

    def bundle(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = batch.column(0).to_numpy(zero_copy_only=False)
            sums: dict[str, np.ndarray] = {}
            row = 0
            for piece in _pieces(batch.column(1)):
                vectors, _ = bundles(piece)
                own = names[row : row + len(piece)]
                row += len(piece)
                for name in set(own):
                    sums[name] = sums.get(name, 0) + vectors[own == name].astype(np.float64).sum(axis=0)
            yield pa.RecordBatch.from_pydict(
                {"lang": pa.array(list(sums), pa.string()), "v": pa.array([x.tolist() for x in sums.values()], pa.list_(pa.float64()))}
            )

    rows = (
        docs.where(F.col(lang).isNotNull())
        .select(F.col(lang).cast("string").alias("lang"), F.col(text).alias("text"))
        .mapInArrow(bundle, "lang string, v array<double>")
        .select("lang", F.posexplode("v").alias("at", "v"))
        .groupBy("lang", "at")
        .agg(F.sum("v").alias("v"))
        .collect()
    )
    prototypes: dict[str, list[float]] = {}
    for row in sorted(rows):
        prototypes.setdefault(row["lang"], []).append(row["v"])
    return {name: np.array(v) for name, v in prototypes.items() if np.any(v)}


def identify(text: Column, prototypes: dict[str, np.ndarray]) -> Column:
    """The language whose prototype has the largest cosine with the text, and that cosine.

    The struct's ``lang`` is ``und`` and its ``score`` 0 where the text is null or has no
    letter, or where there is no prototype. Ties go to the first language by name.
    """
    names = [*sorted(prototypes), UNKNOWN]
    matrix = np.array([prototypes[n] / np.linalg.norm(prototypes[n]) for n in names[:-1]]).reshape(-1, DIMENSIONS)

    def compare(texts: pa.Array) -> pa.Array:
        found: list[np.ndarray] = []
        scores: list[np.ndarray] = []
        for piece in _pieces(texts):
            vectors, has_letter = bundles(piece)
            known = has_letter & bool(len(matrix))
            cosines = np.zeros((len(piece), max(1, len(matrix))))
            if len(matrix):
                cosines = vectors @ matrix.T / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)
            found.append(np.where(known, cosines.argmax(axis=1), len(names) - 1))
            scores.append(np.where(known, np.clip(cosines.max(axis=1), 0, 1), 0))
        langs = pa.array(names).take(pa.array(np.concatenate([*found, np.zeros(0, int)]).astype(np.int64)))
        return pa.StructArray.from_arrays([langs, pa.array(np.concatenate([*scores, np.zeros(0)]).astype(np.float64))], ["lang", "score"])

    compare.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    return F.arrow_udf(compare, "lang string, score double")(text)

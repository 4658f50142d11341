"""Find long passages that repeat across documents, with a sparse suffix array.

Only suffixes that start at content-selected positions are kept: a position is selected if its
ten-word hash is the least in some window of such positions. Every passage of the length sought
spans a whole window, so all its copies keep the same suffixes. The suffixes are sorted over the
whole corpus by their words and compared with their neighbours from other documents, which gives
the longest match to the right. The same positions are sorted by the words in front of them as
well, for the longest match to the left. A match need not reach farther than the length sought,
since another selected position takes over there; matches that overlap by ten words or more form
one passage.

Sorting spreads even a passage that every third document holds over many tasks.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarterline.llm.segments import blocks, windows
from quarterline.llm.storage import stored

MIN_WORDS = 50
ANCHOR_WORDS = 10

SUFFIX = "anchor long, leftward boolean, context binary, doc long, at long"
ORDER = ["anchor", "leftward", "context", "doc", "at"]
MATCH = f"{SUFFIX}, start long, stop long"


def sliding_least(values: np.ndarray, size: int) -> np.ndarray:
    """Least value of every full window, in three passes whatever the window's size."""
    count = len(values) - size + 1
    if count <= 0:
        return values[:0]
    padded = np.full(-(-len(values) // size) * size, np.iinfo(values.dtype).max, values.dtype)
    padded[: len(values)] = values
    rows = padded.reshape(-1, size)
    from_left = np.minimum.accumulate(rows, axis=1).reshape(-1)
    from_right = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].reshape(-1)
    return np.minimum(from_right[:count], from_left[size - 1 : size - 1 + count])


def selected(hashes: np.ndarray, size: int) -> np.ndarray:
    """Positions whose value is the least of at least one window of ``size`` values.

    A zero stands for no value; windows with one select nothing.
    """
    least = sliding_least(hashes, size)
    if not len(least):
        return np.zeros(0, np.int64)
    edge = np.zeros(size - 1, hashes.dtype)
    most = ~sliding_least(~np.concatenate([edge, least, edge]), size)
    return np.flatnonzero((most == hashes) & (hashes > 0))


def _binaries(symbols: np.ndarray, starts: np.ndarray, ends: np.ndarray, backwards: bool = False) -> pa.Array:
    """Runs of two-byte symbols as binary values, optionally each from its end to its start."""
    sizes = ends - starts
    stops = np.cumsum(sizes)
    inside = np.arange(stops[-1] if len(stops) else 0) - np.repeat(stops - sizes, sizes)
    place = np.repeat(ends - 1, sizes) - inside if backwards else np.repeat(starts, sizes) + inside
    offsets = np.concatenate([[0], stops * 2]).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets.tobytes()), pa.py_buffer(symbols[place].tobytes())]
    return pa.Array.from_buffers(pa.binary(), len(starts), buffers)


def _suffixes(docs: DataFrame, min_words: int) -> DataFrame:
    """Two rows per selected position, with the hash of its ten words, the document and the place.

    One has the words behind those ten, the other, read backwards, the words in front of them; both
    as far as a passage of ``min_words`` words around the ten can reach.
    """

    def select(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column(1)):
                starts, ends, offsets = block.words()
                words = block.hashes(starts, ends)
                at, hashes = windows(words, offsets, ANCHOR_WORDS)
                # The last words of a text start no run, so no window reaches into the next text.
                runs = np.zeros(len(words), np.uint64)
                runs[at] = hashes
                rows = np.searchsorted(offsets, np.arange(len(words)), side="right") - 1
                here = selected(runs, min_words - ANCHOR_WORDS + 1)
                row = rows[here]
                after = np.minimum(here + min_words, offsets[row + 1])
                before = np.maximum(here + ANCHOR_WORDS - min_words, offsets[row])
                symbols = (words >> np.uint64(48)).astype(np.uint16)
                anchor, at = pa.array(runs[here].view(np.int64)), pa.array(here - offsets[row])
                doc = batch.column(0).take(pa.array(block.first_row + row))
                ahead = _binaries(symbols, here + ANCHOR_WORDS, after)
                for leftward, context in ((False, ahead), (True, _binaries(symbols, before, here, backwards=True))):
                    side = pa.array(np.full(len(here), leftward))
                    yield pa.RecordBatch.from_arrays([anchor, side, context, doc, at], ORDER)

    return docs.mapInArrow(select, SUFFIX)


def _agreement(values: pa.Array, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Number of equal leading symbols of the values at ``a`` and ``b``, pair by pair."""
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int32)[values.offset : values.offset + len(values) + 1] // 2
    symbols = np.frombuffer(data, np.uint16) if data else np.zeros(0, np.uint16)
    sizes = np.minimum(np.diff(offsets)[a], np.diff(offsets)[b])
    left, total = np.arange(len(a)), np.zeros(len(a), np.int64)
    step = 0
    while len(left := left[sizes[left] > step]):
        left = left[symbols[offsets[a[left]] + step] == symbols[offsets[b[left]] + step]]
        step += 1
        total[left] = step
    return total


def _compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare sorted suffixes with the nearest ones of other documents.

    Yields a row per match, with the first word and the end of the matching stretch. The first and
    the last run of one document's rows come too, without a stretch, each with the row beside it:
    their neighbours may be next door. A run that a batch cuts is held whole for the next batch.
    """
    held, started = None, False
    for batch in batches:
        table = pa.Table.from_batches([batch]) if held is None else pa.concat_tables([held, pa.Table.from_batches([batch])])
        rows = table.combine_chunks().to_batches()[0] if len(table) else batch
        if not len(rows):
            continue
        anchor, doc, at = (rows.column(x).to_numpy() for x in ("anchor", "doc", "at"))
        leftward = rows.column("leftward").to_numpy(zero_copy_only=False)
        changes = (doc[1:] != doc[:-1]) | (anchor[1:] != anchor[:-1]) | (leftward[1:] != leftward[:-1])
        new = np.flatnonzero(np.concatenate([[True], changes]))
        run = np.repeat(np.arange(len(new)), np.diff(np.append(new, len(doc))))
        # Of each row: the last row before its document's run, and the first row behind it.
        before, behind = new[run] - 1, np.append(new, len(doc))[run + 1]
        for other in (before, behind):
            mine = np.flatnonzero((other >= 0) & (other < len(doc)))
            theirs = other[mine]
            same = (anchor[mine] == anchor[theirs]) & (leftward[mine] == leftward[theirs])
            mine, theirs = mine[same], theirs[same]
            more = _agreement(rows.column("context"), mine, theirs)
            start = at[mine] - np.where(leftward[mine], more, 0)
            stop = at[mine] + ANCHOR_WORDS + np.where(leftward[mine], 0, more)
            yield _matches(doc[mine], start, stop)
        if not started and len(new) > 1:
            started = True
            yield _edges(rows.slice(0, new[1] + 1))
        held = pa.Table.from_batches([rows.slice(max(new[-1] - 1, 0))])
    if held is not None:
        yield _edges(held.combine_chunks().to_batches()[0])


def _matches(doc: np.ndarray, start: np.ndarray, stop: np.ndarray) -> pa.RecordBatch:
    empty = [pa.nulls(len(doc), kind) for kind in (pa.int64(), pa.bool_(), pa.binary())]
    columns = [*empty, pa.array(doc), pa.nulls(len(doc), pa.int64()), pa.array(start), pa.array(stop)]
    return pa.RecordBatch.from_arrays(columns, [x.split()[0] for x in MATCH.split(", ")])


def _edges(rows: pa.RecordBatch) -> pa.RecordBatch:
    columns = [*rows.columns, pa.nulls(len(rows), pa.int64()), pa.nulls(len(rows), pa.int64())]
    return pa.RecordBatch.from_arrays(columns, [x.split()[0] for x in MATCH.split(", ")])


def repeated_passages(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", min_words: int = MIN_WORDS) -> DataFrame:
    """Passages of at least ``min_words`` words that also stand in another document.

    Returns a row per passage with ``doc_id``, ``start_word`` and ``n_words``; words are split at
    white space, and compared by 16 bits of a hash beyond the ten that have to match exactly. A passage may be covered by copies in several documents if
    these overlap by ten words. Null and short texts have none. ``doc_id`` is a whole number;
    rows without one are left out, and rows that share one count as one document.
    """
    docs = docs.where(F.col(doc_id).isNotNull()).select(F.col(doc_id).cast("long"), F.col(text))
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = _suffixes(docs, min_words).repartitionByRange(parts, *ORDER).sortWithinPartitions(*ORDER)
    compared = stored(ranged.mapInArrow(_compare, MATCH), "passage-matches")
    # Two runs a partition, mostly of one row each: few enough to sort in one task.
    edges = compared.where("start IS NULL").select(*ORDER).distinct()
    across = edges.repartition(1).sortWithinPartitions(*ORDER).mapInArrow(_compare, MATCH)
    matches = compared.union(across).where("start IS NOT NULL").select("doc", "start", "stop").distinct()

    earlier = Window.partitionBy("doc").orderBy("start", "stop").rowsBetween(Window.unboundedPreceding, -1)
    upto = Window.partitionBy("doc").orderBy("start", "stop").rowsBetween(Window.unboundedPreceding, 0)
    apart = F.coalesce(F.col("start") > F.col("reach") - ANCHOR_WORDS, F.lit(True)).cast("int")
    merged = matches.withColumn("reach", F.max("stop").over(earlier)).withColumn("passage", F.sum(apart).over(upto))
    spans = merged.groupBy("doc", "passage").agg(F.min("start").alias("start_word"), F.max("stop").alias("stop"))
    return spans.select(F.col("doc").alias("doc_id"), "start_word", (F.col("stop") - F.col("start_word")).alias("n_words")).where(
        F.col("n_words") >= min_words
    )

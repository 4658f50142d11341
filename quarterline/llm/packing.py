"""Pack tokenized documents into sequences of a fixed size, by best-two-fit.

Only the lengths of pieces decide how they pack, and there are at most as many lengths as a
sequence has places. So the driver sees one count per length, whatever the size of the corpus,
and from it works out patterns: which lengths share a sequence, and how many sequences look so.
Spark then numbers the pieces of each length and deals them to the places that the patterns hold
for that length.

A pattern is filled greedily with the longest pieces that still fit. If a gap stays, its shortest
piece is exchanged for the two unpacked pieces that fill the widened gap best, where these leave
less of it.
"""

from __future__ import annotations

import json
import zlib
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarterline.llm.segments import lists
from quarterline.llm.storage import stored
from quarterline.llm.token_counts import SPLIT, _byte_characters

OUT_BYTES = 1 << 22


@lru_cache(maxsize=2)
def _encoding(tokenizer_json: str) -> tiktoken.Encoding:
    """An encoder for a byte-level BPE vocabulary whose ids follow the order of its merges."""
    description = json.loads(tokenizer_json)
    bytes_of = {c: i for i, c in enumerate(_byte_characters())}
    vocab = description["model"]["vocab"]
    special = {x["content"]: x["id"] for x in description.get("added_tokens", [])}
    merges = [x.split(" ") if isinstance(x, str) else x for x in description["model"]["merges"]]
    merged = [vocab[a + b] for a, b in merges]
    if merged != sorted(merged):
        raise ValueError("the vocabulary's ids do not follow its merges")
    ranks = {bytes(map(bytes_of.__getitem__, token)): i for token, i in vocab.items() if token not in special}
    return tiktoken.Encoding("vocabulary", pat_str=SPLIT.pattern, mergeable_ranks=ranks, special_tokens=special)


def token_pieces(docs: DataFrame, tokenizer_path: str, limit: int = 2048, end_id: int = 0) -> DataFrame:
    """Token ids of every whole text, each followed by ``end_id``, in pieces of at most ``limit``.

    Returns ``doc_id, piece, start, length, ids, ids_crc32``. Only a document longer than
    ``limit`` is cut; its first piece takes the odd tokens, all others are full. A null text counts
    as an empty one and gives the end id alone. Rows that share an id each give their own pieces.
    The checksum is over the ids as little-endian 32-bit numbers. Other columns are ignored.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        tokenizer_json = file.read()
    names = ["doc_id", "piece", "start", "length", "ids", "ids_crc32"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = _encoding(tokenizer_json)
        for batch in batches:
            rows: list[tuple[int, int, int, int, int]] = []
            parts: list[np.ndarray] = []
            size = 0
            for row in range(batch.num_rows):
                text = batch.column(1)[row].as_py() or ""
                ids = np.append(encoding.encode_to_numpy(text, allowed_special="all"), end_id).astype("<u4")
                cuts = [0, *range(len(ids) % limit or limit, len(ids) + 1, limit)] if len(ids) > limit else [0, len(ids)]
                for piece, (start, end) in enumerate(zip(cuts, cuts[1:], strict=False)):
                    rows.append((row, piece, start, end - start, zlib.crc32(ids[start:end])))
                parts.append(ids.astype(np.int32))
                size += ids.nbytes
                if size >= OUT_BYTES or row == batch.num_rows - 1:
                    at, piece, start, length, check = np.array(rows, np.int64).T
                    columns = [batch.column(0).take(pa.array(at)), pa.array(piece.astype(np.int32)), pa.array(start),
                               pa.array(length), lists(length, np.concatenate(parts)), pa.array(check)]
                    yield pa.RecordBatch.from_arrays(columns, names=names)
                    rows, parts, size = [], [], 0

    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, piece int, start long, length long, ids array<int>, ids_crc32 long"
    return docs.select("doc_id", "text").mapInArrow(cut, schema)


def best_two_fit(counts: dict[int, int], limit: int) -> list[tuple[list[int], int]]:
    """Patterns that pack ``counts`` pieces per length: the lengths in a sequence, and how often.

    Pieces of one length are alike, so a pattern repeats until one of its lengths runs short.
    """
    left = np.zeros(limit + 1, np.int64)
    for length, count in counts.items():
        left[length] = count
    patterns = []
    while left.any():
        free, gap = left.copy(), limit
        content: Counter[int] = Counter()
        while gap:
            fitting = np.flatnonzero(free[: gap + 1])
            if not len(fitting):
                break
            length = int(fitting[-1])
            times = min(gap // length, int(free[length]))
            content[length] += times
            free[length] -= times
            gap -= times * length
        needed = Counter(content)
        shortest = min(content)
        pair = _best_pair(free, gap + shortest) if gap else None
        if pair and sum(pair) > shortest:
            content[shortest] -= 1
            content.update(pair)
            needed.update(pair)
        content = +content
        repeat = min((int(left[x]) - needed[x]) // n + 1 for x, n in content.items())
        for length, times in content.items():
            left[length] -= repeat * times
        patterns.append((sorted(content.elements(), reverse=True), repeat))
    return patterns


def _best_pair(free: np.ndarray, gap: int) -> tuple[int, int] | None:
    """The two free pieces that together fill most of ``gap``; on a tie, those with the longest one."""
    long = np.flatnonzero(free[:gap])
    if not len(long):
        return None
    partner = np.searchsorted(long, np.minimum(long, gap - long), side="right") - 1
    partner -= (partner >= 0) & (long[partner] == long) & (free[long] < 2)
    total = np.where(partner >= 0, long + long[partner], 0)
    best = int(np.flatnonzero(total == total.max())[-1])
    return (int(long[best]), int(long[partner[best]])) if total[best] else None


def _places(patterns: list[tuple[list[int], int]]) -> tuple[np.ndarray, ...]:
    """Runs of places per length: length, number of places before, first sequence, offset."""
    runs, used, sequence = [], Counter(), 0
    for lengths, repeat in patterns:
        offset = 0
        for length in lengths:
            runs.append((length, used[length], sequence, offset))
            used[length] += repeat
            offset += length
        sequence += repeat
    return tuple(np.array(sorted(runs), np.int64).reshape(-1, 4).T)


def pack(pieces: DataFrame, limit: int = 2048) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces that have a ``length`` of 1 to ``limit``.

    Every piece keeps its row, repeated rows too; each sequence is filled without gaps from offset
    0. An empty table gives an empty one. Columns named ``sequence_id`` or ``offset`` are replaced.
    """
    pieces = stored(pieces.drop("sequence_id", "offset").withColumn("_row", F.monotonically_increasing_id()), "pieces")
    # The upper bits of the row number tell which task wrote the row.
    pieces = pieces.withColumn("_task", F.shiftright("_row", 33))
    counts = stored(pieces.groupBy("length", "_task").agg(F.count(F.lit(1)).alias("_count")), "piece-lengths")
    # One number per length, so at most ``limit`` rows.
    totals = {r["length"]: r["total"] for r in counts.groupBy("length").agg(F.sum("_count").alias("total")).collect()}
    length, before, sequence, offset = _places(best_two_fit(totals, limit))
    stride = max(totals.values(), default=0) + 1
    firsts = length * stride + before

    earlier = Window.partitionBy("length").orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.select("length", "_task", F.coalesce(F.sum("_count").over(earlier), F.lit(0)).alias("_before"))
    # A group is one task's rows of one length, so no length gathers in one place.
    within = Window.partitionBy("length", "_task").orderBy("_row")
    ranked = pieces.withColumn("_rank", F.row_number().over(within) - 1).join(counts, ["length", "_task"])

    def place(lengths: pa.Array, ranks: pa.Array) -> pa.Array:
        ranks, lengths = ranks.to_numpy(), lengths.to_numpy()
        run = np.searchsorted(firsts, lengths * stride + ranks, side="right") - 1
        columns = [pa.array(sequence[run] + ranks - before[run]), pa.array(offset[run])]
        return pa.StructArray.from_arrays(columns, names=["sequence_id", "offset"])

    place.__annotations__ = {"lengths": pa.Array, "ranks": pa.Array, "return": pa.Array}
    found = F.arrow_udf(place, "sequence_id long, offset long")(F.col("length").cast("long"), (F.col("_before") + F.col("_rank")).cast("long"))
    columns = [x for x in pieces.columns if not x.startswith("_")]
    return ranked.withColumn("_place", found).select(*columns, "_place.sequence_id", "_place.offset")

"""Token counts of a byte-level BPE vocabulary by rank-synchronous array merging.

Several texts at a time are cut into pre-tokens, and each pre-token not met before joins a batch. The
batch is one flat array of symbols with the number of the pre-token that each belongs to. A step
looks up the merge rank of all neighbouring symbols at once and applies, in every pre-token, its
lowest-ranked pair. When no pair is left, the symbols that survive are the tokens.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

# How byte-level BPE vocabularies cut texts before merging.
SPLIT = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)
# Characters of the texts that are cut together, and of the pre-tokens in one batch. Cut one by one,
# texts bring so few new pre-tokens that a merging step costs more than its work.
BATCH_CHARACTERS = 1 << 17
REMEMBERED = 1_000_000
NONE = np.int64(2**62)


def _byte_characters() -> list[str]:
    """The character that stands for each byte in a byte-level vocabulary.

    Printable Latin-1 characters stand for themselves; the other bytes take the characters from
    U+0100 on, in order.
    """
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b if b in printable else next(others)) for b in range(256)]


class MergeTable:
    """Merge ranks of a vocabulary as sorted arrays."""

    def __init__(self, tokenizer_json: str) -> None:
        description = json.loads(tokenizer_json)
        vocab = description["model"]["vocab"]
        pairs = [x.split(" ") if isinstance(x, str) else x for x in description["model"]["merges"]]
        keys = np.array([vocab[a] << 32 | vocab[b] for a, b in pairs], np.int64)
        order = np.argsort(keys)
        self.keys, self.ranks = keys[order], order.astype(np.int64)
        self.merged = np.array([vocab[a + b] for a, b in pairs], np.int64)
        self.of_byte = np.array([vocab[c] for c in _byte_characters()], np.int64)
        specials = [x["content"] for x in description.get("added_tokens", [])]
        self.specials = regex.compile("|".join(map(regex.escape, sorted(specials, key=len, reverse=True)))) if specials else None
        self.counts: dict[str, int] = {}

    def merge(self, tokens: list[bytes]) -> np.ndarray:
        """Number of symbols that survive in each non-empty byte string."""
        sizes = np.array([len(x) for x in tokens], np.int64)
        symbols = self.of_byte[np.frombuffer(b"".join(tokens), np.uint8)]
        owner = np.repeat(np.arange(len(tokens)), sizes)
        result = np.ones(len(tokens), np.int64)
        while len(symbols):
            inner = owner[1:] == owner[:-1]
            keys = np.where(inner, symbols[:-1] << 32 | symbols[1:], -1)
            place = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
            rank = np.append(np.where(self.keys[place] == keys, self.ranks[place], NONE), NONE)
            first = np.flatnonzero(np.append(True, ~inner))
            lengths = np.diff(np.append(first, len(symbols)))
            lowest = np.minimum.reduceat(rank, first)
            done = lowest == NONE
            result[owner[first[done]]] = lengths[done]
            hit = (rank == np.repeat(lowest, lengths)) & (rank < NONE)
            # Of overlapping pairs such as "aaa", every second one from the left is merged.
            at = np.flatnonzero(hit)
            run = np.flatnonzero(np.append(True, np.diff(at) > 1))
            at = at[(np.arange(len(at)) - np.repeat(run, np.diff(np.append(run, len(at))))) % 2 == 0] if len(at) else at
            symbols[at] = self.merged[rank[at]]
            keep = np.repeat(~done, lengths)
            keep[at + 1] = False
            symbols, owner = symbols[keep], owner[keep]
        return result

    def learn(self, tokens: set[str]) -> None:
        """Count the symbols of new pre-tokens, in batches of about ``BATCH_CHARACTERS``."""
        batch: list[str] = []
        size = 0
        for token in tokens:
            batch.append(token)
            size += len(token)
            if size >= BATCH_CHARACTERS:
                self.counts.update(zip(batch, self.merge([x.encode() for x in batch]).tolist(), strict=True))
                batch, size = [], 0
        if batch:
            self.counts.update(zip(batch, self.merge([x.encode() for x in batch]).tolist(), strict=True))

    def count(self, texts: Iterable[str | None]) -> list[int]:
        """Tokens of each text; each special string in it is one token."""
        return [n for some in together(texts) for n in self._count(some)]

    def _count(self, texts: list[str | None]) -> list[int]:
        parts = [self.specials.split(x or "") if self.specials else [x or ""] for x in texts]
        tokens = [[token for part in x for token in SPLIT.findall(part)] for x in parts]
        distinct = set().union(*tokens)
        new = distinct.difference(self.counts)
        if new and len(self.counts) > REMEMBERED:
            self.counts.clear()
            new = distinct
        self.learn(new)
        return [len(x) - 1 + sum(map(self.counts.__getitem__, y)) for x, y in zip(parts, tokens, strict=True)]


def together(texts: Iterable[str | None]) -> Iterator[list[str | None]]:
    """Successive texts in lists of about ``BATCH_CHARACTERS``; a longer text ends its list."""
    some: list[str | None] = []
    size = 0
    for text in texts:
        some.append(text)
        size += len(text or "")
        if size >= BATCH_CHARACTERS:
            yield some
            some, size = [], 0
    if some:
        yield some


@lru_cache(maxsize=2)
def _table(tokenizer_json: str) -> MergeTable:
    return MergeTable(tokenizer_json)


def count_tokens(text: Column, tokenizer_path: str) -> Column:
    """Token count of each whole text under the byte-level BPE vocabulary file.

    No begin, end or other special token is added; a null text counts as empty. The file is read
    once where the query is built and travels with it, so workers need no access to it.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        tokenizer_json = file.read()

    def count(texts: pa.Array) -> pa.Array:
        return pa.array(_table(tokenizer_json).count(x.as_py() for x in texts), pa.int64())

    count.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    return F.arrow_udf(count, "long")(text)

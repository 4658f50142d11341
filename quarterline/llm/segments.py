"""Words and lines of whole Arrow text columns as numpy arrays.

Texts stay UTF-8 bytes. A span (a word, a line) gets a 64-bit hash from running sums of the
block it lies in, so hashing costs a few array operations per block, not a call per word.

White space is the six characters space, tab, line feed, vertical tab, form feed and carriage
return; everything else belongs to words. A null text counts as an empty one.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 20

_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BYTE_VALUES = np.random.default_rng(20).integers(1, 2**63, (2, 256), dtype=np.uint64)
_STEP = 0x9E3779B97F4A7C15
_STEP_BACK = pow(_STEP, -1, 2**64)
_powers: dict[int, np.ndarray] = {}


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits; one-to-one."""
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return values ^ (values >> np.uint64(33))


def _power_row(step: int, size: int) -> np.ndarray:
    """step ** i for i below size, modulo 2 ** 64; rows of the usual block size are kept."""
    if size > BLOCK_BYTES + 1:
        row = np.full(size, step, dtype=np.uint64)
        row[0] = 1
        return np.multiply.accumulate(row)
    if step not in _powers:
        row = np.full(BLOCK_BYTES + 1, step, dtype=np.uint64)
        row[0] = 1
        _powers[step] = np.multiply.accumulate(row)
    return _powers[step][:size]


@dataclass
class Block:
    """Neighbouring texts of a column: their bytes and, per text, where it starts and ends."""

    first_row: int
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def lower(self) -> Block:
        """The same texts with A-Z in lower case."""
        return Block(self.first_row, _LOWER[self.data], self.offsets)

    def words(self, gaps: np.ndarray = _SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start and end of every word, and per text the number of words before it.

        ``gaps`` tells for each byte value whether it stands between words.
        """
        solid = ~gaps[self.data]
        first, last = np.ones_like(solid), np.ones_like(solid)
        first[1:] = ~solid[:-1]
        last[:-1] = ~solid[1:]
        inner = self.offsets[(self.offsets > 0) & (self.offsets < len(solid))]
        first[inner] = True
        last[inner - 1] = True
        starts = np.flatnonzero(solid & first)
        return starts, np.flatnonzero(solid & last) + 1, np.searchsorted(starts, self.offsets)

    def lines(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start and end of every line, and per text the number of lines before it."""
        breaks = np.flatnonzero(self.data == 10)
        starts = np.sort(np.concatenate([self.offsets[:-1], breaks + 1]), kind="stable")
        ends = np.sort(np.concatenate([breaks, self.offsets[1:]]), kind="stable")
        return starts, ends, np.arange(len(self.offsets)) + np.searchsorted(breaks, self.offsets)

    def code_points(self) -> np.ndarray:
        """Running count of code points: those before byte i stand at i."""
        return np.concatenate([[0], np.cumsum((self.data & 0xC0) != 0x80)])

    def hashes(self, starts: np.ndarray, ends: np.ndarray, family: int = 0) -> np.ndarray:
        """A 64-bit hash of each span's bytes; equal bytes give equal hashes in any block."""
        return _span_hashes(_BYTE_VALUES[family][self.data], starts, ends)


def _span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span of 64-bit values, from their running sums."""
    size = len(values)
    sums = np.zeros(size + 1, dtype=np.uint64)
    np.cumsum(values * _power_row(_STEP, size), out=sums[1:])
    spread = (sums[ends] - sums[starts]) * _power_row(_STEP_BACK, size + 1)[starts]
    return mix(spread + (ends - starts).astype(np.uint64))


def running_hashes(points: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span of code points."""
    return _span_hashes(mix(points + np.uint64(_STEP)), starts, ends)


def release_memory() -> None:
    """Give free memory back to the system: Spark keeps its Python workers, and they keep theirs."""
    pa.default_memory_pool().release_unused()
    if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):
        trim(0)


def blocks(texts: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[Block]:
    """Cut a text column into blocks of at most ``limit`` bytes; a longer text comes alone."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        after = int(np.searchsorted(offsets, offsets[row] + limit, side="right")) - 1
        after = min(max(after, row + 1), len(texts))
        own = offsets[row : after + 1]
        yield Block(row, data[own[0] : own[-1]], own - own[0])
        row = after
    release_memory()


def windows(hashes: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash every run of ``size`` neighbouring words within a text.

    Returns the index of each run's first word and its hash. ``offsets`` has, per text, the
    number of words before it.
    """
    if len(hashes) < size:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    total = np.zeros(len(hashes) - size + 1, np.uint64)
    for i in range(size):
        total = total * np.uint64(_STEP) + hashes[i : i + len(total)]
    ends = np.repeat(offsets[1:], np.diff(offsets))[: len(total)]
    whole = np.flatnonzero(np.arange(size, size + len(total)) <= ends)
    return whole, mix(total[whole])


def shingle_sets(texts: pa.Array, size: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Per text the sorted distinct hashes of its lower-cased word runs of length ``size``.

    A text with fewer words has its whole word sequence as its one shingle; one without words
    has none. Yields, block by block, the sets' sizes and their hashes one after another.
    """
    for block in blocks(texts):
        block = block.lower()
        starts, ends, offsets = block.words()
        hashes = block.hashes(starts, ends)
        at, values = windows(hashes, offsets, size)
        rows = np.searchsorted(offsets, at, side="right") - 1
        counts = np.diff(offsets)
        short = np.flatnonzero((counts > 0) & (counts < size))
        own = [mix(_fold(hashes[offsets[r] : offsets[r + 1]])) for r in short]
        rows = np.concatenate([rows, short])
        values = np.concatenate([values, np.array(own, np.uint64).reshape(-1)])
        order = np.lexsort((values, rows))
        rows, values = rows[order], values[order]
        new = np.ones(len(rows), bool)
        new[1:] = (rows[1:] != rows[:-1]) | (values[1:] != values[:-1])
        yield np.bincount(rows[new], minlength=len(block)), values[new]


def _fold(hashes: np.ndarray) -> np.ndarray:
    """One value for a short word sequence; it differs with the number of words."""
    total = np.full(1, len(hashes), np.uint64)
    for value in hashes:
        total = total * np.uint64(_STEP) + value
    return total


def lists(sizes: np.ndarray, values: pa.Array | np.ndarray) -> pa.ListArray:
    """An Arrow list column from the lists' sizes and their values one after another."""
    offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values))

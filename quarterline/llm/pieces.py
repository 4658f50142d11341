"""Encode texts with a merge-type piece vocabulary, with seeded merge dropout, and decode them.

The encoder keeps an agenda of neighbouring pieces that the vocabulary can merge, best first. A
keyed hash decides for each candidate whether it is skipped. The key is made of a seed, the
document's key and the word's place in the text, so every occurrence of a word is cut on its own,
and repeatably. Within a stretch of neighbouring texts, a word's cut that skips nothing serves all
its occurrences; the others are merged side by side in arrays. Pieces, however they were cut,
always join to the same text, so decoding loses nothing. Without dropout the pieces are those of
the vocabulary's own library.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import regex
import sentencepiece
from pyspark.sql import Column
from pyspark.sql import functions as F

from quarterline.llm.segments import lists, mix, release_memory, running_hashes

BLANK = "▁"
DROPOUT = 0.1
# Texts are encoded together up to so many characters.
TOGETHER = 1_000_000
# Units of up to so many characters are merged many at a time, in arrays of these widths.
WIDTHS = (2, 3, 4, 5, 6, 7, 8, 10, 12, 16, 24, 32)
SHORT = WIDTHS[-1]
NO_MERGE = 2**63 - 1
CHARACTERS = 0x110000
SLOT_BITS = 20


def _skipped(values: np.ndarray, dropout: float) -> np.ndarray:
    """Which merges ``PieceCodec.cut`` skips, given their hash inputs with the key added."""
    values = values * np.uint32(0xC2B2AE3D)
    return (values ^ values >> np.uint32(15)) * np.uint32(0x27D4EB2F) < int(dropout * 2**32)


def _hash_inputs(candidates: np.ndarray) -> np.ndarray:
    """What ``PieceCodec.cut`` hashes with the key, from a merge's order and start."""
    order, start = (candidates >> 40).astype(np.uint32), (candidates >> 32 & 0xFF).astype(np.uint32)
    return order * np.uint32(0x9E3779B1) + start * np.uint32(0x85EBCA77)


def _packed(values: np.ndarray, sizes: np.ndarray) -> list[bytes]:
    """Neighbouring runs of 32-bit values as bytes."""
    data, ends = values.tobytes(), (4 * np.cumsum(sizes)).tolist()
    return [data[i:j] for i, j in zip([0, *ends], ends, strict=False)]


def _places(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Every place of the runs with these starts and sizes, run by run."""
    return np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


@dataclass
class Runs:
    """Runs of 32-bit values, each with its start and size; they may lie in any order and be shared."""

    values: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray

    def take(self, chosen: np.ndarray) -> np.ndarray:
        """The chosen runs' values, one run after another."""
        return self.values[_places(self.starts[chosen], self.sizes[chosen])]


class PieceCodec:
    """A vocabulary's pieces, merge order and byte pieces.

    It must keep texts as they are (no normalisation but a blank in front), have a piece for every
    byte, and no piece that goes on past a blank, so that units between blanks stand alone.
    """

    def __init__(self, model: bytes) -> None:
        library = sentencepiece.SentencePieceProcessor(model_proto=model)
        size = library.get_piece_size()
        names = [library.id_to_piece(i) for i in range(size)]
        special = [library.is_control(i) or library.is_unknown(i) or library.is_byte(i) for i in range(size)]
        self.ids = {name: i for i, name in enumerate(names) if not special[i]}
        scores = {name: library.get_score(i) for name, i in self.ids.items()}
        place = {score: i for i, score in enumerate(sorted(set(scores.values()), reverse=True))}
        self.order = {name: place[score] for name, score in scores.items()}
        self.of_byte = [library.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        if any(BLANK in name.lstrip(BLANK) or "\n" in name for name in self.ids) or not all(map(library.is_byte, self.of_byte)):
            raise ValueError("needs a vocabulary with byte pieces and without pieces that span words")
        content = [b"" if special[i] else name.replace(BLANK, " ").encode() for i, name in enumerate(names)]
        for byte, i in enumerate(self.of_byte):
            content[i] = bytes([byte])
        self.sizes = np.array([len(x) for x in content], np.int64)
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.content = np.frombuffer(b"".join(content), np.uint8)
        # Where no piece joins a letter to a full stop or comma, words stand alone before those too.
        self.stops = [ord(c) for c in ".," if not any(regex.search(rf"\p{{L}}\{c}", name) for name in self.ids)]
        self.letter = np.zeros(CHARACTERS, bool)
        every = np.arange(CHARACTERS, dtype=np.uint32).tobytes().decode("utf-32-le", "surrogatepass")
        for run in regex.finditer(r"\p{L}+", every):
            self.letter[run.start() : run.end()] = True
        # Characters without a piece have numbers past those of the pieces; they end up as byte pieces.
        self.number = np.arange(size, size + CHARACTERS, dtype=np.int32)
        for name, i in self.ids.items():
            if len(name) == 1:
                self.number[ord(name)] = i
        # A blank is written as the mark; a mark that is part of the text itself is not.
        self.number[ord(" ")] = self.number[ord(BLANK)]
        self.number[ord(BLANK)] = size + ord(BLANK)
        # Which two neighbouring pieces make a third, by number, with a last entry that no pair reaches.
        numbers = self.ids | {c: size + ord(c) for c in set("".join(self.ids)).difference(self.ids)}
        joined = [
            (numbers[name[:i]] * (size + CHARACTERS + 1) + numbers[name[i:]], self.order[name] << 40 | whole)
            for name, whole in self.ids.items()
            for i in range(1, len(name))
            if name[:i] in numbers and name[i:] in numbers
        ]
        pairs, merged = np.array(joined, np.int64).reshape(-1, 2).T
        slots = self._slots(pairs)
        sequence = np.argsort(slots, kind="stable")
        slots = slots[sequence]
        self.pairs, self.merged = np.append(pairs[sequence], NO_MERGE), np.append(merged[sequence], NO_MERGE)
        # Pairs of one slot follow each other; from the last of them, the search goes to the last entry.
        self.slot = np.full(1 << SLOT_BITS, len(pairs), np.int32)
        self.slot[slots[::-1]] = np.arange(len(pairs))[::-1]
        self.following = np.full(len(pairs) + 1, len(pairs))
        self.following[np.flatnonzero(slots[1:] == slots[:-1])] = np.flatnonzero(slots[1:] == slots[:-1]) + 1

    @staticmethod
    def _slots(pairs: np.ndarray) -> np.ndarray:
        return (pairs.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - SLOT_BITS)).view(np.int64)

    def cut(self, unit: str, key: int = 0, dropout: float = 0.0, merges: array | None = None) -> list[str]:
        """Merge a unit's characters by the agenda; ``key`` seeds which merges are skipped.

        ``merges`` takes the hash input of every merge that was made.
        """
        parts = list(unit)
        size = len(parts)
        before, after = list(range(-1, size - 1)), list(range(1, size + 1))
        order = self.order
        limit = int(dropout * 2**32)
        # A candidate is its merge's place in the order and, in the low bits, where it starts.
        agenda = [order[unit[i : i + 2]] << 40 | i for i in range(size - 1) if unit[i : i + 2] in order]
        heapify(agenda)
        while agenda:
            candidate = heappop(agenda)
            i = candidate & 0xFFFFFFFFFF
            j = after[i]
            if j >= size or not parts[i]:
                continue
            pair = parts[i] + parts[j]
            if order.get(pair, -1) != candidate >> 40:
                continue
            if limit:
                value = ((candidate >> 40) * 0x9E3779B1 + i * 0x85EBCA77 + key) * 0xC2B2AE3D & 0xFFFFFFFF
                if (value ^ value >> 15) * 0x27D4EB2F & 0xFFFFFFFF < limit:
                    continue
            if merges is not None:
                merges.append((candidate >> 40) * 0x9E3779B1 + i * 0x85EBCA77 & 0xFFFFFFFF)
            parts[i], parts[j] = pair, ""
            after[i] = k = after[j]
            if k < size:
                before[k] = i
                if pair + parts[k] in order:
                    heappush(agenda, order[pair + parts[k]] << 40 | i)
            h = before[i]
            if h >= 0 and parts[h] + pair in order:
                heappush(agenda, order[parts[h] + pair] << 40 | h)
        return [part for part in parts if part]

    def _ids(self, parts: list[str]) -> bytes:
        try:
            found = [self.ids[part] for part in parts]
        except KeyError:
            found = [i for part in parts for i in ([self.ids[part]] if part in self.ids else map(self.of_byte.__getitem__, part.encode()))]
        return array("i", found).tobytes()

    def _letters(self, word: str) -> bytes:
        """The number of each character of a word whose blanks are marks."""
        return self.number[list(map(ord, word.replace(BLANK, " ")))].tobytes()

    def _candidates(self, left: np.ndarray, right: np.ndarray, start: np.ndarray, keys: np.ndarray | None, dropout: float) -> np.ndarray:
        """Agenda entries of neighbouring pieces: a merge's order, start and piece, unless there is none or it is skipped."""
        pairs = left * (len(self.sizes) + CHARACTERS + 1) + right
        place = self.slot[self._slots(pairs)]
        wrong = np.flatnonzero(self.pairs[place] != pairs)
        while len(wrong := wrong[place[wrong] < len(self.pairs) - 1]):
            place[wrong] = self.following[place[wrong]]
            wrong = wrong[self.pairs[place[wrong]] != pairs[wrong]]
        found = self.merged[place]
        real = np.flatnonzero(found != NO_MERGE)
        made = found[real] + (start[real] << 32)
        if keys is not None:
            made[_skipped(_hash_inputs(made) + keys[real], dropout)] = NO_MERGE
        found[real] = made
        return found

    def _merge(self, letters: np.ndarray, keys: np.ndarray | None, dropout: float) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """What ``cut`` gives for many units, from their characters' numbers, a row each, filled up with -1.

        Returns the pieces, how many each unit has, the hash inputs of the merges, and how many of those.
        """
        count, size = letters.shape
        wide = size + 1
        # The place past the end holds no piece, so nothing merges with it.
        made = np.full((count, wide), -1, np.int64)
        made[:, :size] = letters
        agenda = np.full((count, wide), NO_MERGE)
        starts = np.tile(np.arange(size), count)
        agenda[:, :size] = self._candidates(
            made[:, :-1].ravel(), made[:, 1:].ravel(), starts, None if keys is None else np.repeat(keys, size), dropout
        ).reshape(count, size)
        stop = np.tile(np.arange(1, wide + 1), count)
        before = np.tile(np.arange(-1, size) % wide, count)
        merges = np.full((count, size), NO_MERGE)
        made, flat = made.ravel(), agenda.ravel()
        rows = np.arange(count)
        for step in range(size):
            i = agenda[rows].argmin(1)
            best = flat[rows * wide + i]
            open_ = np.flatnonzero(best != NO_MERGE)
            if not len(open_):
                break
            rows, i, best = rows[open_], i[open_], best[open_]
            merges[rows, step] = best
            base = rows * wide
            at = base + i
            piece = best & 0xFFFFFFFF
            j = base + stop[at]
            k = stop[j]
            made[at], made[j] = piece, -1
            stop[at], before[base + k] = k, i
            flat[j] = NO_MERGE
            h = before[at]
            own = None if keys is None else np.tile(keys[rows], 2)
            left, right = np.concatenate([piece, made[base + h]]), np.concatenate([made[base + k], piece])
            found = self._candidates(left, right, np.concatenate([i, h]), own, dropout)
            flat[at], flat[base + h] = found[: len(rows)], found[len(rows) :]
        left, done = made.reshape(count, wide) >= 0, merges != NO_MERGE
        return made[left.ravel()].astype(np.int32), left.sum(1), _hash_inputs(merges[done]), done.sum(1)

    def _cut_together(
        self, letters: Sequence[bytes], size: int, keys: np.ndarray | None = None, dropout: float = 0.0
    ) -> tuple[list[bytes], list[bytes]]:
        """What ``cut`` gives for many units of ``size`` characters, from the numbers of those: ids and merges."""
        ids, counts, merges, made = self._merge(np.frombuffer(b"".join(letters), np.int32).reshape(-1, size), keys, dropout)
        return _packed(ids, counts), _packed(merges, made)

    def _cut_units(
        self, chars: np.ndarray, starts: np.ndarray, sizes: np.ndarray, keys: np.ndarray | None = None, dropout: float = 0.0
    ) -> tuple[Runs, Runs]:
        """Pieces and merges of the units that start at these places of ``chars``."""
        parts: list[tuple[np.ndarray, ...]] = []
        group = np.searchsorted(WIDTHS, sizes)
        for g, width in enumerate(WIDTHS):
            chosen = np.flatnonzero(group == g)
            if len(chosen):
                place = np.arange(width)
                at = np.minimum(starts[chosen, None] + place, len(chars) - 1)
                letters = np.where(place < sizes[chosen, None], self.number[chars[at]], -1)
                parts.append((chosen, *self._merge(letters, None if keys is None else keys[chosen], dropout)))
        for i in np.flatnonzero(group == len(WIDTHS)).tolist():
            unit = chars[starts[i] : starts[i] + sizes[i]].tobytes().decode("utf-32-le").replace(" ", BLANK)
            made = array("I")
            ids = np.frombuffer(self._ids(self.cut(unit, 0 if keys is None else int(keys[i]), dropout, made)), np.int32)
            parts.append((np.array([i]), ids, np.array([len(ids)]), np.array(made, np.uint32), np.array([len(made)])))
        runs = []
        for k, kind in ((1, np.int32), (3, np.uint32)):
            first, count = np.zeros(len(starts), np.int64), np.zeros(len(starts), np.int64)
            if parts:
                chosen, lengths = np.concatenate([x[0] for x in parts]), np.concatenate([x[k + 1] for x in parts])
                first[chosen], count[chosen] = np.cumsum(lengths) - lengths, lengths
            runs.append(Runs(np.concatenate([np.zeros(0, kind), *(x[k] for x in parts)]), first, count))
        return runs[0], runs[1]

    def _units(self, chars: np.ndarray, texts: np.ndarray) -> np.ndarray:
        """Where units start: at blanks before a word, line ends, marks, and stops right after a word's letters.

        ``texts`` are the places where texts start, each with a blank.
        """
        blank, alone = chars == ord(" "), (chars == ord("\n")) | (chars == ord(BLANK))
        first = alone.copy()
        first[1:] |= alone[:-1] | blank[1:] & ~blank[:-1]
        first[texts] = True
        if self.stops:
            others = np.flatnonzero(~self.letter[chars])
            last, here = others[:-1], others[1:]
            first[here[(here - last > 1) & (blank | alone)[last] & np.isin(chars[here], self.stops)]] = True
        return np.flatnonzero(first)

    def encode(self, texts: list[str], keys: list[int], dropout: float) -> list[bytes]:
        """Piece ids of each text as packed 32-bit numbers; its key and a word's place seed the skipped merges."""
        lengths = np.array([len(text) + 1 if text else 0 for text in texts], np.int64)
        if not lengths.any():
            return [b""] * len(texts)
        chars = np.frombuffer("".join(f" {text}" for text in texts if text).encode("utf-32-le"), np.uint32)
        ends = np.cumsum(lengths)
        starts = self._units(chars, (ends - lengths)[lengths > 0])
        sizes = np.diff(starts, append=len(chars))
        _, first, unit, uses = np.unique(running_hashes(chars, starts, starts + sizes), return_index=True, return_inverse=True, return_counts=True)
        last = np.searchsorted(starts, ends)
        if dropout:
            n_units = np.diff(last, prepend=0)
            seeds = np.repeat(mix(np.array([key % 2**64 for key in keys], np.uint64)), n_units)
            places = _places(np.zeros(len(texts), np.int64), n_units)
            unit_keys = (mix(seeds + places.astype(np.uint64)) >> np.uint64(32)).astype(np.uint32)
            # A unit that stands here once is cut with its key at once.
            own = uses[unit] == 1
            shared = np.flatnonzero(uses > 1)
            number = np.zeros(len(uses), np.int64)
            number[shared] = np.arange(len(shared))
            pieces, merges = self._cut_units(chars, starts[first[shared]], sizes[first[shared]])
            several = np.flatnonzero(~own)
            run = number[unit[several]]
            owner = np.repeat(several, merges.sizes[run])
            own[owner[_skipped(merges.take(run) + unit_keys[owner], dropout)]] = True
            again = np.flatnonzero(own)
            cuts, _ = self._cut_units(chars, starts[again], sizes[again], unit_keys[again], dropout)
            run = number[unit]
            run[again] = len(shared) + np.arange(len(again))
            pieces = Runs(
                np.concatenate([pieces.values, cuts.values]),
                np.concatenate([pieces.starts, cuts.starts + len(pieces.values)]),
                np.concatenate([pieces.sizes, cuts.sizes]),
            )
        else:
            pieces, _ = self._cut_units(chars, starts[first], sizes[first])
            run = unit
        ids = pieces.take(run)
        counts = np.diff(np.append(0, np.cumsum(pieces.sizes[run]))[last], prepend=0)
        return _packed(*self._in_bytes(ids, counts))

    def _in_bytes(self, ids: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Put byte pieces for characters without a piece, in texts of so many ids each."""
        odd = ids >= len(self.sizes)
        if not odd.any():
            return ids, counts
        points = ids[odd] - len(self.sizes)
        width = np.ones(len(ids), np.int64)
        width[odd] += np.searchsorted([0x80, 0x800, 0x10000], points, side="right")
        ends = np.append(0, np.cumsum(width))
        written = np.repeat(ids, width)
        data = points.astype(np.uint32).tobytes().decode("utf-32-le").encode()
        written[np.repeat(odd, width)] = np.array(self.of_byte, np.int32)[np.frombuffer(data, np.uint8)]
        return written, np.diff(ends[np.cumsum(counts)], prepend=0)

    def decode(self, ids: np.ndarray) -> bytes:
        """The text of a sequence of ids, without the blank that encoding puts in front."""
        sizes = self.sizes[ids]
        stops = np.cumsum(sizes)
        inside = np.arange(stops[-1] if len(stops) else 0) - np.repeat(stops - sizes, sizes)
        return self.content[np.repeat(self.starts[ids], sizes) + inside].tobytes()[1:]


@lru_cache(maxsize=2)
def _codec(model: bytes) -> PieceCodec:
    return PieceCodec(model)


def encode_pieces(text: Column, key: Column, model_path: str, seed: int = 0, dropout: float = DROPOUT) -> Column:
    """Piece ids of each whole text, and whether decoding them gives the text back.

    ``key`` is a whole number that tells texts apart, such as a hash of the document's id: with the
    seed it decides which merges are skipped at each place of the text. The struct has ``pieces``
    and ``lossless``. A null text has no pieces, like an empty one. The file is read once, where
    the query is built.
    """
    with open(model_path, "rb") as file:
        model = file.read()

    def encode(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        codec = _codec(model)
        for texts, keys in batches:
            plain = [text or "" for text in texts.to_pylist()]
            seeds = [seed * 0x9E3779B97F4A7C15 + (key or 0) for key in keys.to_pylist()]
            found: list[bytes] = []
            while len(found) < len(plain):
                first = last = len(found)
                size = 0
                while last < len(plain) and size < TOGETHER:
                    size += len(plain[last])
                    last += 1
                found += codec.encode(plain[first:last], seeds[first:last], dropout)
            same = [codec.decode(np.frombuffer(x, np.int32)) == text.encode() for x, text in zip(found, plain, strict=True)]
            sizes = np.array([len(x) // 4 for x in found], np.int64)
            pieces = lists(sizes, np.frombuffer(b"".join(found), np.int32))
            yield pa.StructArray.from_arrays([pieces, pa.array(same, pa.bool_())], ["pieces", "lossless"])
            # The worker lives on beside other tasks, which need its memory.
            release_memory()

    encode.__annotations__ = {"batches": Iterator[tuple[pa.Array, ...]], "return": Iterator[pa.Array]}
    return F.arrow_udf(encode, "pieces array<int>, lossless boolean")(text, key.cast("long"))


def decode_pieces(pieces: Column, model_path: str) -> Column:
    """The text that a sequence of piece ids stands for; null stays null."""
    with open(model_path, "rb") as file:
        model = file.read()

    def decode(batch: pa.Array) -> pa.Array:
        codec = _codec(model)
        return pa.array([codec.decode(x.values.to_numpy()).decode() if x.is_valid else None for x in batch], pa.string())

    decode.__annotations__ = {"batch": pa.Array, "return": pa.Array}
    return F.arrow_udf(decode, "string")(pieces)

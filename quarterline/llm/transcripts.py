"""Recover chat turns from plain transcripts and render them in one canonical form.

Transcripts mark speakers in many ways, and some turns carry no mark at all. A hidden Markov
model reads a transcript line by line. Its states are the roles, each with a first line and
following lines; what it sees of a line is the kind of speaker mark in front, whether a blank
line comes before, whether the line asks something, and its length. Viterbi's algorithm finds the
most likely states of the whole transcript, and every first line opens a turn.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROLES = ("system", "user", "assistant")
STATES = 2 * len(ROLES)

# Words that transcripts use in front of a speaker's lines, by role.
SPEAKERS = {
    "system": ("system", "instructions", "context", "setup"),
    "user": ("user", "human", "question", "q", "customer", "prompter", "me"),
    "assistant": ("assistant", "ai", "bot", "answer", "a", "agent", "model"),
}
_ROLE_OF = {word: i + 1 for i, role in enumerate(ROLES) for word in SPEAKERS[role]}
_MARK = re.compile(r"\s*(?:[#*\[<(|]+\s*)?(\w+)(?:\s+\d+)?\s*[\])>|*]*\s*(?::|>|-(?=\s)|(?<=[\])>|*]))[*\s]*")
OTHER_SPEAKER = len(ROLES) + 1
# Mark: none, one per role, another name. Then blank line before, question, and three lengths.
SIGHTS = (OTHER_SPEAKER + 1) * 2 * 2 * 3

TURNS = "array<struct<role: string, text: string>>"


def speaker_mark(line: str) -> tuple[int, int]:
    """Kind of the speaker mark at the start of a line, and the number of characters it takes."""
    found = _MARK.match(line)
    if not found:
        return 0, 0
    kind = _ROLE_OF.get(found[1].lower(), 0)
    if not kind and found[1].lower() in ("speaker", "person", "participant"):
        kind = OTHER_SPEAKER
    return kind, found.end() if kind else 0


def sight(line: str, blank_before: bool) -> int:
    """The model's view of a line as one number below ``SIGHTS``."""
    mark, size = speaker_mark(line)
    length = (len(line) - size > 60) + (len(line) - size > 240)
    return ((mark * 2 + blank_before) * 2 + line.rstrip().endswith("?")) * 3 + length


@dataclass
class RoleModel:
    """Log probabilities of the first state, of state after state, and of sights in a state."""

    first: np.ndarray
    next: np.ndarray
    seen: np.ndarray

    def states(self, sights: list[int]) -> list[int]:
        """Most likely states of a transcript's lines; ties go to the earlier state."""
        if not sights:
            return []
        score = self.first + self.seen[:, sights[0]]
        back = []
        for now in sights[1:]:
            ways = score[:, None] + self.next
            back.append(ways.argmax(axis=0))
            score = ways.max(axis=0) + self.seen[:, now]
        path = [int(score.argmax())]
        for ways in reversed(back):
            path.append(int(ways[path[-1]]))
        return path[::-1]


def _lines(text: str) -> list[tuple[int, str, bool]]:
    """Number and text of each line with content, and whether a blank line stands before it."""
    found, blank = [], False
    for number, line in enumerate(text.split("\n")):
        if line.strip():
            found.append((number, line, blank))
        blank = not line.strip()
    return found


def fit_roles(turns: DataFrame) -> RoleModel:
    """Learn the model from transcripts whose turns are known.

    ``turns`` has one row per transcript: ``turns``, an array of structs with ``role`` and
    ``text``, the text as it stands in the transcript with its speaker mark. Spark adds up how
    often each state follows another and shows each sight; the driver gets these few counts. A
    count of one half is added everywhere, so nothing is impossible but a first line's absence.
    """

    def observe(batch: pa.Array) -> pa.Array:
        found = []
        for transcript in batch:
            events, last = [], -1
            for turn in transcript.as_py() or []:
                if turn["role"] not in ROLES or turn["text"] is None:
                    continue
                for i, (_, line, blank) in enumerate(_lines(turn["text"])):
                    state = ROLES.index(turn["role"]) * 2 + (i > 0)
                    events += [(last + 1) * STATES + state, (STATES + 1) * STATES + state * SIGHTS + sight(line, blank)]
                    last = state
            found.append(events)
        return pa.array(found, pa.list_(pa.int32()))

    observe.__annotations__ = {"batch": pa.Array, "return": pa.Array}
    events = turns.select(F.explode(F.arrow_udf(observe, "array<int>")("turns")).alias("event"))
    counts = np.full((STATES + 1) * STATES + STATES * SIGHTS, 0.5)
    for row in events.groupBy("event").count().collect():
        counts[row["event"]] += row["count"]
    steps = counts[: (STATES + 1) * STATES].reshape(STATES + 1, STATES)
    seen = counts[(STATES + 1) * STATES :].reshape(STATES, SIGHTS)
    for state in range(1, STATES, 2):
        # A following line comes only after a line of the same role.
        others = [0, *(i + 1 for i in range(STATES) if i // 2 != state // 2)]
        steps[others, state] = 1e-300
    steps, seen = np.log(steps / steps.sum(axis=1, keepdims=True)), np.log(seen / seen.sum(axis=1, keepdims=True))
    return RoleModel(steps[0], steps[1:], seen)


def _turns(text: str, model: RoleModel) -> list[dict[str, str]]:
    """Turns of one transcript, without speaker marks and without blank lines around them."""
    lines, every = _lines(text), text.split("\n")
    states = model.states([sight(line, blank) for _, line, blank in lines])
    opened = [(number, state // 2) for (number, _, _), state in zip(lines, states, strict=True) if state % 2 == 0]
    ends = [number for number, _ in opened[1:]] + [len(every)]
    found = []
    for (number, role), end in zip(opened, ends, strict=False):
        own = [every[number][speaker_mark(every[number])[1] :], *every[number + 1 : end]]
        filled = [i for i, line in enumerate(own) if line.strip()] or [0]
        found.append({"role": ROLES[role], "text": "\n".join(own[filled[0] : filled[-1] + 1]).rstrip()})
    return found


def parse_transcripts(text: Column, model: RoleModel) -> Column:
    """Turns of each transcript as structs of ``role`` and ``text``; none for null or blank.

    A turn keeps its lines as they are, with indentation and the blank lines between them.
    """

    def parse(texts: pa.Array) -> pa.Array:
        kind = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))
        return pa.array([_turns(x.as_py() or "", model) for x in texts], kind)

    parse.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    return F.arrow_udf(parse, TURNS)(text)


def render_turns(turns: Column, roles: Iterable[str] = ROLES) -> Column:
    """One text per chat: every turn between a role tag and an end tag.

    Where a turn itself holds ``<|``, a backslash goes between the two signs, one more if some
    stand there already. So no turn can end early, and ``read_turns`` gets all of them back.
    """
    known = [F.lit(role) for role in roles]

    def tagged(turn: Column) -> Column:
        text = F.regexp_replace(turn["text"], r"<(\\*)\|", r"<$1\\|")
        return F.concat(F.lit("<|"), turn["role"], F.lit("|>\n"), text, F.lit("\n<|end|>\n"))

    return F.array_join(F.transform(F.filter(turns, lambda turn: turn["role"].isin(*known)), tagged), "")


def read_turns(chat: Column) -> Column:
    """Turns of a chat that ``render_turns`` wrote."""

    def turn(tagged: Column) -> Column:
        role = F.substring_index(F.substr(tagged, F.lit(3)), "|>", 1)
        text = F.substr(tagged, F.length(role) + 6)
        return F.struct(role.alias("role"), F.regexp_replace(text, r"<(\\*)\\\|", "<$1|").alias("text"))

    return F.transform(F.filter(F.split(chat, r"\n<\|end\|>\n"), lambda part: part != ""), turn)

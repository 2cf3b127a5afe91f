"""Chat formatting: speaker roles of raw transcripts by a hidden Markov model, then canonical turns.

Each line of a transcript is a state: a role that begins a turn, or one that goes on
with it. The states show in the line's speaker marker, if it has one, and in its
form. Viterbi's algorithm finds the most likely run of states, so a turn without a
marker gets its role from the turns around it.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Labelled transcripts to learn from, in bytes of text.
SAMPLE_BYTES = 8 << 20
_MARKER = re.compile(r"^[\s#*<\[(|]{0,5}(\w[\w ]{0,20}?)[\])>*|]{0,3}\s?[:>|-]\**\s*")
_COMMON = 5  # a marker seen less often is an unknown one


def marker_of(line: str) -> tuple[str, str]:
    """A line's speaker marker in lower case, empty if it has none, and the rest of the line."""
    match = _MARKER.match(line)
    return (match[1].lower(), line[match.end() :]) if match else ("", line)


def form_of(line: str) -> tuple[str, ...]:
    """What a line looks like, apart from its marker: length, ending and beginning."""
    return (f"length {min(len(line).bit_length(), 12)}", f"end {line[-1:] if line[-1:] in '?!.:' else ''}", f"capital {line[:1].isupper()}")


@dataclass
class RoleModel:
    """Log probabilities of a hidden Markov model over the states (role, begins a turn)."""

    states: list[tuple[str, bool]]
    first: np.ndarray
    steps: np.ndarray
    markers: dict[str, np.ndarray]
    forms: dict[str, np.ndarray]

    def decode(self, lines: list[str]) -> list[tuple[str, bool]]:
        """The most likely states of a transcript's lines."""
        if not lines:
            return []
        nothing = np.zeros(len(self.states))
        best, back = self.first, []
        for k, line in enumerate(lines):
            marker, rest = marker_of(line)
            seen = self.markers.get(marker, self.markers["?"]) + sum(self.forms.get(f, nothing) for f in form_of(rest))
            if k:
                ways = best[:, None] + self.steps
                back.append(ways.argmax(axis=0))
                best = ways.max(axis=0)
            best = best + seen
        state = int(best.argmax())
        path = [state]
        for came_from in reversed(back):
            state = int(came_from[state])
            path.append(state)
        return [self.states[s] for s in reversed(path)]


def fit_roles(transcripts: DataFrame, sample_bytes: int = SAMPLE_BYTES) -> RoleModel:
    """Learn from ``transcripts`` (text, roles), where ``roles`` names each line's speaker, null where the line before goes on.

    About ``sample_bytes`` of text are used, chosen by a hash of the text; copies count once. Where
    there is nothing to learn from, every transcript is one turn of a user.
    """
    known = transcripts.where(F.col("text").isNotNull() & (F.size("roles") == F.size(F.split("text", "\n"))))
    known = known.select("text", "roles", F.xxhash64("text").alias("text_id"))
    size = known.select("text_id", F.octet_length("text").alias("size")).distinct().agg(F.sum("size")).first()[0]
    if not size:
        never = np.array([0, -np.inf])
        return RoleModel([("user", True), ("user", False)], never, np.array([-np.inf, 0]) + np.zeros((2, 1)), {"": np.zeros(2), "?": np.zeros(2)}, {})
    chosen = known.where(F.pmod("text_id", F.lit(1 << 30)) < sample_bytes / size * (1 << 30))
    rows = chosen.dropDuplicates(["text_id"]).select("text", "roles").collect()
    labelled = []
    for text, roles in rows:
        role, run = None, []
        for line, named in zip(text.split("\n"), roles):
            role = named or role
            run.append((line, (role or "user", named is not None)))
        labelled.append(run)
    states = sorted({state for run in labelled for _, state in run})
    number = {state: k for k, state in enumerate(states)}
    first, steps = np.ones(len(states)), np.ones((len(states), len(states)))
    markers: dict[str, Counter] = {}
    forms: dict[str, Counter] = {}
    for run in labelled:
        numbers = [number[state] for _, state in run]
        first[numbers[0]] += 1
        np.add.at(steps, (numbers[:-1], numbers[1:]), 1)
        for (line, _), state in zip(run, numbers):
            marker, rest = marker_of(line)
            markers.setdefault(marker, Counter())[state] += 1
            for form in form_of(rest):
                forms.setdefault(form, Counter())[state] += 1
    totals = np.array([sum(c[k] for c in markers.values()) for k in range(len(states))], float)

    def shares(counts: Counter) -> np.ndarray:
        return np.log((np.array([counts[k] for k in range(len(states))]) + 0.1) / (totals + 1))

    common = {m: shares(c) for m, c in markers.items() if not m or c.total() >= _COMMON}
    # Rare markers are words before a colon more often than speakers: they count like no marker.
    common.setdefault("", np.zeros(len(states)))
    common["?"] = common[""]
    return RoleModel(states, np.log(first / first.sum()), np.log(steps / steps.sum(axis=1, keepdims=True)), common, {f: shares(c) for f, c in forms.items()})


def turns_of(text: str | None, model: RoleModel) -> list[dict[str, str]]:
    """Turns (role, text) of a transcript, without markers and outer white space; neighbours of one role stay apart if each begins a turn."""
    lines = text.split("\n") if text else []
    turns: list[tuple[str, list[str]]] = []
    for line, (role, begins) in zip(lines, model.decode(lines)):
        marker, rest = marker_of(line)
        if begins or not turns or turns[-1][0] != role:
            known = marker in model.markers and marker != ""
            turns.append((role, [rest if known else line]))
        else:
            turns[-1][1].append(line)
    return [{"role": role, "text": "\n".join(own).strip()} for role, own in turns]


def render(turns: list[dict[str, str]]) -> str:
    """Turns in the one form that training uses."""
    return "".join(f"<|{turn['role']}|>\n{turn['text']}\n<|end|>\n" for turn in turns)


def format_chats(transcripts: DataFrame, model: RoleModel) -> DataFrame:
    """``transcripts`` (id columns and ``text``) with ``turns`` and the rendered ``chat``; ``text`` is dropped.

    A null or empty text has no turns and an empty chat. Columns named ``turns`` or ``chat`` are replaced.
    """
    kept = [f for f in transcripts.schema.fields if f.name not in ("text", "turns", "chat")]
    turn = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))
    names = [f.name for f in kept]

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            turns = [turns_of(text.as_py(), model) for text in batch.column("text")]
            columns = [batch.column(name) for name in names]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(turns, turn), pa.array([render(t) for t in turns], pa.string())], names=[*names, "turns", "chat"])

    types = [*(f"`{f.name}` {f.dataType.simpleString()}" for f in kept), "turns array<struct<role:string,text:string>>", "chat string"]
    return transcripts.select(*names, "text").mapInArrow(parse, ", ".join(types))

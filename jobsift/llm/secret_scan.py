"""Secret scans: a trigram index narrows each rule to the documents that can match it.

A regular expression implies which trigrams a match must hold: ``AKIA[A-Z0-9]+``
needs ``aki`` and ``kia``. For every batch of documents the needed trigrams are
indexed, the postings are combined as a rule's query says, and the expression runs
on the documents left. A rule without mandatory trigrams runs on all of them.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from re import _constants as op
from re import _parser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .words import text_bytes, text_slices


@dataclass(frozen=True)
class Rule:
    """Matches of ``pattern`` whose ``group`` has at least ``least`` characters are secrets of this kind."""

    kind: str
    pattern: str
    least: int = 0
    group: int = 0
    ignore_case: bool = False

    def compiled(self) -> re.Pattern:
        return re.compile(self.pattern, re.ASCII | (re.IGNORECASE if self.ignore_case else 0))


BASE_RULES = (
    Rule(
        "assign",
        r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        least=8,
        group=2,
        ignore_case=True,
    ),
    Rule("access", r"AKIA[A-Z0-9]+", least=16),
    Rule("hex", r"[0-9a-f]{32,}"),  # the runs of [0-9a-f]+ that are long enough
)
# Published formats of credentials that carry a fixed mark.
RULES = BASE_RULES + (
    # The whole key: to its last line, or to the end of the text where that is missing.
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----(?:[\s\S]*?-----END [A-Z ]*PRIVATE KEY-----|[\s\S]*)"),
    Rule("github", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("jwt", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+"),
)

# A query is True (all documents), a trigram, or ("and" | "or", queries).
Query = bool | str | tuple
_MOST_STRINGS = 64


def _all(parts: list[Query]) -> Query:
    parts = [p for p in dict.fromkeys(parts) if p is not True]
    return True if not parts else parts[0] if len(parts) == 1 else ("and", tuple(parts))


def _any(parts: list[Query]) -> Query:
    parts = list(dict.fromkeys(parts))
    return True if True in parts else parts[0] if len(parts) == 1 else ("or", tuple(parts))


def _held(strings: set[str]) -> Query:
    """The query for texts that hold one of ``strings``."""
    return _any([_all([s[i : i + 3] for i in range(len(s) - 2)]) for s in sorted(strings)])


def _exact(node) -> set[str] | None:
    """All strings that a part of an expression can match, or None if they are too many."""
    kind, value = node
    if kind is op.LITERAL:
        return {chr(value).lower()}
    if kind is op.IN and all(k is op.LITERAL for k, _ in value):
        return {chr(v).lower() for _, v in value}
    if kind is op.SUBPATTERN:
        return _exact_run(value[-1])
    if kind is op.BRANCH:
        options = [_exact_run(branch) for branch in value[1]]
        return None if None in options else set().union(*options)
    if kind is op.MAX_REPEAT and value[:2] == (0, 1):
        once = _exact_run(value[2])
        return None if once is None else once | {""}
    return None


def _exact_run(nodes) -> set[str] | None:
    strings = {""}
    for node in nodes:
        more = _exact(node)
        if more is None or len(strings) * len(more) > _MOST_STRINGS:
            return None
        strings = {a + b for a in strings for b in more}
    return strings


def _query_of(nodes) -> Query:
    parts, strings = [], {""}
    for node in nodes:
        more = _exact(node)
        if more is not None and len(strings) * len(more) <= _MOST_STRINGS:
            strings = {a + b for a in strings for b in more}
            continue
        parts.append(_held(strings))
        strings = more if more is not None else {""}
        if more is None:
            kind, value = node
            if kind is op.SUBPATTERN:
                parts.append(_query_of(value[-1]))
            elif kind is op.BRANCH:
                parts.append(_any([_query_of(branch) for branch in value[1]]))
            elif kind in (op.MAX_REPEAT, op.MIN_REPEAT) and value[0] > 0:
                parts.append(_query_of(value[2]))
    return _all([*parts, _held(strings)])


def trigram_query(pattern: str) -> Query:
    """Which lower-cased trigrams a text must hold to match ``pattern``."""
    return _query_of(_parser.parse(pattern))


def _trigrams(query: Query) -> set[str]:
    if isinstance(query, str):
        return {query}
    return set() if query is True else set().union(*map(_trigrams, query[1]))


_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32


class Scanner:
    """Finds the spans of all rules in slices of texts."""

    def __init__(self, rules: tuple[Rule, ...]):
        self.rules = [(rule, rule.compiled(), trigram_query(rule.pattern)) for rule in rules]
        self.trigrams = sorted(set().union(*(_trigrams(query) for *_, query in self.rules)))
        self.codes = np.array([self._code(np.frombuffer(t.encode("latin-1"), np.uint8))[0] for t in self.trigrams], np.uint32)
        self.wanted = np.zeros(1 << 18, bool)
        self.wanted[self._short(self.codes)] = True

    @staticmethod
    def _code(data: np.ndarray) -> np.ndarray:
        wide = data.astype(np.uint32)
        return wide[:-2] << np.uint32(16) | wide[1:-1] << np.uint32(8) | wide[2:]

    @staticmethod
    def _short(codes: np.ndarray) -> np.ndarray:
        """Six bits of each byte, for a table that fits the cache."""
        return (codes >> np.uint32(16) & np.uint32(63)) << np.uint32(12) | (codes >> np.uint32(8) & np.uint32(63)) << np.uint32(6) | codes & np.uint32(63)

    def postings(self, texts: pa.Array) -> dict[str, np.ndarray]:
        """For each needed trigram, which texts hold it in either case."""
        data, offsets = text_bytes(texts)
        held = np.zeros((len(self.trigrams), len(texts)), bool)
        if len(data) > 2 and self.trigrams:
            codes = self._code(_FOLD[data])
            at = np.flatnonzero(self.wanted[self._short(codes)])
            order = np.argsort(self.codes)
            which = np.minimum(np.searchsorted(self.codes[order], codes[at]), len(order) - 1)
            sure = self.codes[order][which] == codes[at]
            held[order[which[sure]], np.searchsorted(offsets, at[sure], side="right") - 1] = True
        return dict(zip(self.trigrams, held))

    def _candidates(self, query: Query, postings: dict[str, np.ndarray], texts: int) -> np.ndarray:
        if query is True:
            return np.ones(texts, bool)
        if isinstance(query, str):
            return postings[query]
        combine = np.logical_and if query[0] == "and" else np.logical_or
        return combine.reduce([self._candidates(q, postings, texts) for q in query[1]])

    def spans(self, texts: pa.Array) -> list[list[tuple[int, int, int]]]:
        """For each text its spans (start, number of the rule, end) in order; positions count code points."""
        found: list[list[tuple[int, int, int]]] = [[] for _ in range(len(texts))]
        postings = self.postings(texts)
        strings: dict[int, str] = {}
        for number, (rule, pattern, query) in enumerate(self.rules):
            for row in np.flatnonzero(self._candidates(query, postings, len(texts))).tolist():
                text = strings.get(row) or strings.setdefault(row, texts[row].as_py())
                for match in pattern.finditer(text):
                    if len(match[rule.group]) >= rule.least:
                        found[row].append((match.start(), number, match.end()))
        return [sorted(spans) for spans in found]


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """One row (doc_id, spans) per document of ``docs`` (doc_id, text), with spans (kind, start, end) in order of start and rule.

    Positions count code points, and ``end`` is exclusive. Matches of one rule never
    overlap; those of different rules may. A null text has no spans; repeated
    documents give repeated rows.
    """
    schema = pa.schema([("doc_id", pa.int64()), ("spans", pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])))])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = Scanner(rules)
        for batch in batches:
            spans = [s for _, texts in text_slices(batch.column(1)) for s in scanner.spans(texts)]
            named = [[{"kind": rules[k].kind, "start": a, "end": b} for a, k, b in s] for s in spans]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(named, schema.types[1])], schema=schema)

    return docs.select("doc_id", "text").mapInArrow(scan, "doc_id long, spans array<struct<kind:string,start:long,end:long>>")


def masked(text: str, spans: list[tuple[int, int, int]], rules: tuple[Rule, ...]) -> str:
    """``text`` with each run of overlapping spans replaced by the name of its first rule."""
    parts, done = [], 0
    for start, number, end in spans:
        if start >= done:
            parts += [text[done:start], f"[{rules[number].kind}]"]
        done = max(done, end)
    return "".join([*parts, text[done:]])


def mask_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``docs`` with all its columns, and secrets in ``text`` replaced by their kind in brackets; null texts stay null."""

    def mask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = Scanner(rules)
        for batch in batches:
            column = batch.schema.get_field_index("text")
            texts = batch.column(column).to_pylist()
            for first, part in text_slices(batch.column(column)):
                for row, spans in enumerate(scanner.spans(part), first):
                    if spans:
                        texts[row] = masked(texts[row], spans, rules)
            yield batch.set_column(column, batch.schema.field(column), pa.array(texts, batch.schema.field(column).type))

    return docs.mapInArrow(mask, docs.schema)

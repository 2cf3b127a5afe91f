"""Toxic texts by the terms of abuse they hold, also misspelled ones, and how these are meant.

The terms are learned: words that labelled toxic texts use far more often than clean
ones, counted over a large sample of labelled texts. The lexicon becomes a trie, and the Levenshtein
automaton walks it: a state is the set of trie nodes a word may have reached, each with
the edits spent so far. States are numbered as they first occur, so that all words of many
texts take each step together, and most are out after a few letters.

A term within quotation marks, or that a text speaks about ("the word ..."), counts
for little, since it is reported and not meant.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from .samples import sample_of_each
from .storage import stored
from .words import text_slices

TOXIC_FROM = 0.5
# Bounds for the texts of each label that terms are learned from; they stay on the executors.
SAMPLE_BYTES, SAMPLE_TEXTS = 64 << 20, 20_000
# The lexicon holds at most so many terms, those with the strongest evidence first.
MOST_TERMS = 2000
# Terms of at least so many letters are also found with one wrong, missing, additional or swapped letter.
LEAST_MISSPELLED = 5
# A term is sure if so large a share of the texts that hold it are toxic.
SURE = 0.95
# What a use is worth beside a plain one: misspelled, as long as no text tells more, and only reported.
MISSPELLED, REPORTED = 0.8, 0.1
WINDOW = 80

_SPLIT = r"[^\p{L}\p{N}]+"
_ALNUM = np.frombuffer(bytes(chr(c).isalnum() for c in range(0x10000)), bool)
_INNER = np.zeros(0x10000, bool)
_INNER[[*map(ord, "*@$!+")]] = True
# Words that announce a term someone speaks about, in English, German, French and Spanish.
_SPOKEN_OF = re.compile(
    r"\b(word|term|called|said|says|quote|quoted|insult|wort|begriff|nannte|sagte|mot|terme|disait|palabra|término|dijo|llamó)\W+(\w+\W+){0,2}$",
    re.IGNORECASE,
)


@dataclass(frozen=True)
class Lexicon:
    """Terms, and for each how surely a text that holds it, or a misspelling of it, is toxic."""

    terms: tuple[str, ...]
    sure: tuple[float, ...]
    misspelled: tuple[float, ...]


class Automaton:
    """Finds the term that a word is, or is one edit away from."""

    def __init__(self, terms: tuple[str, ...]):
        letters = sorted(set("".join(terms)))
        self.letter = np.zeros(0x110000, np.uint8 if len(letters) < 255 else np.uint32)
        self.letter[[*map(ord, letters)]] = np.arange(1, len(letters) + 1)
        self.next: list[dict[int, int]] = [{}]  # the trie: for each node its children by letter
        self.term = [-1]
        self.fuzzy = [False]  # whether a term that allows an edit lies at or under the node
        for number, term in enumerate(terms):
            node = 0
            for code in [0, *self.letter[[*map(ord, term)]].tolist()]:
                if code:
                    if code not in self.next[node]:
                        self.next[node][code] = len(self.next)
                        self.next.append({})
                        self.term.append(-1)
                        self.fuzzy.append(False)
                    node = self.next[node][code]
                self.fuzzy[node] |= len(term) >= LEAST_MISSPELLED
            self.term[node] = number
        self.long = [len(term) >= LEAST_MISSPELLED for term in terms]
        self.numbers: dict[frozenset, int] = {}
        self.states: list[frozenset] = []
        self.steps = np.zeros((0, len(letters) + 1), np.int32)
        self.exact: list[int] = []
        self.near: list[int] = []
        self._number(frozenset())  # state 0: no term is left
        self._number(self._closed({(0, 0, 0)}))

    def _closed(self, items: set) -> frozenset:
        """With the nodes reached by leaving out a letter of the term. An item is (node, edits, letter awaited after a swap)."""
        more = {(child, 1, 0) for node, edits, swap in items if not edits and not swap for child in self.next[node].values() if self.fuzzy[child]}
        return frozenset(items | more)

    def _number(self, state: frozenset) -> int:
        if state not in self.numbers:
            self.numbers[state] = len(self.states)
            self.states.append(state)
            ends = {edits: self.term[node] for node, edits, swap in sorted(state, reverse=True) if not swap and self.term[node] >= 0 and (not edits or self.long[self.term[node]])}
            self.exact.append(ends.get(0, -1))
            self.near.append(ends.get(1, -1))
            if len(self.states) > len(self.steps):
                self.steps = np.vstack([self.steps, np.full((max(256, len(self.steps)), self.steps.shape[1]), -1, np.int32)])
        return self.numbers[state]

    def _step(self, state: int, code: int) -> int:
        items = set()
        for node, edits, swap in self.states[state]:
            if swap:
                if swap == code:
                    items.add((node, 1, 0))
                continue
            child = self.next[node].get(code)
            if child is not None and (not edits or self.fuzzy[child]):
                items.add((child, edits, 0))
            if not edits and self.fuzzy[node]:
                items.add((node, 1, 0))  # a letter too many
                for letter, other in self.next[node].items():
                    if self.fuzzy[other]:
                        items.add((other, 1, 0))  # a wrong letter
                        swapped = self.next[other].get(code)
                        if swapped is not None and letter != code and self.fuzzy[swapped]:
                            items.add((swapped, 1, letter))
        return self._number(self._closed(items))

    def find(self, codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Of the words ``codes[start:end]`` those that are or resemble a term: which word, which term, and whether it is misspelled."""
        letters = self.letter[codes]
        state = np.ones(len(starts), np.int64)
        at, alive, done = starts.copy(), np.arange(len(starts)), []
        while len(alive):
            code = letters[at[alive]].astype(np.int64)
            known = self.steps[state[alive], code]
            if (known < 0).any():
                for s, c in {*zip(state[alive][known < 0].tolist(), code[known < 0].tolist())}:
                    reached = self._step(s, c)
                    self.steps[s, c] = reached
                known = self.steps[state[alive], code]
            state[alive] = known
            at[alive] += 1
            alive = alive[known > 0]
            ended = at[alive] == ends[alive]
            done.append(alive[ended])
            alive = alive[~ended]
        which = np.sort(np.concatenate(done)) if done else alive
        exact, near = np.array(self.exact)[state[which]], np.array(self.near)[state[which]]
        hit = (exact >= 0) | (near >= 0)
        return which[hit], np.where(exact >= 0, exact, near)[hit], (exact < 0)[hit]


@lru_cache(maxsize=2)
def automaton(terms: tuple[str, ...]) -> Automaton:
    """A worker keeps the states it has found for all its tasks."""
    return Automaton(terms)


def _words(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The code points of all texts in a row, each followed by a blank, where words start and end, and where texts start."""
    joined = " ".join([*texts, ""])
    codes = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)
    low = np.minimum(codes, 0xFFFF)
    inside = _ALNUM[low]
    # A mark between two letters may stand for one.
    inside[1:-1] |= _INNER[low[1:-1]] & inside[:-2] & inside[2:]
    edges = np.diff(inside.astype(np.int8), prepend=0)
    offsets = np.concatenate(([0], np.cumsum([len(t) + 1 for t in texts])))
    return codes, np.flatnonzero(edges == 1), np.flatnonzero(edges == -1), offsets


def reported(text: str, start: int, end: int) -> bool:
    """Whether the words around ``text[start:end]`` show that it is quoted or spoken of."""
    before = text[max(0, start - WINDOW) : start].rpartition("\n")[2]
    after = text[end : end + WINDOW].partition("\n")[0]
    straight = before.count('"') % 2 == 1 and '"' in after
    curly = max(map(before.rfind, "“„«")) > max(before.rfind("”"), before.rfind("»")) and any(mark in after for mark in "”“»")
    return straight or curly or _SPOKEN_OF.search(before) is not None


class Scorer:
    def __init__(self, lexicon: Lexicon):
        self.lexicon = lexicon
        self.automaton = automaton(lexicon.terms)

    def hits(self, texts: list[str]) -> Iterator[tuple[int, int, int, int, bool]]:
        """(text, start, end, term, misspelled) of every term found; positions count code points."""
        codes, starts, ends, offsets = _words(texts)
        which, terms, wrong = self.automaton.find(codes, starts, ends)
        text = np.searchsorted(offsets, starts[which], side="right") - 1
        yield from zip(text.tolist(), (starts[which] - offsets[text]).tolist(), (ends[which] - offsets[text]).tolist(), terms.tolist(), wrong.tolist())

    def scores(self, texts: pa.Array) -> np.ndarray:
        """How surely each text is toxic, by the one of its terms that tells most."""
        lowered = [_lower(t) for t in texts.to_pylist()]
        scores = np.zeros(len(texts))
        for text, start, end, term, wrong in self.hits(lowered):
            weight = self.lexicon.misspelled[term] if wrong else self.lexicon.sure[term]
            if weight > scores[text]:
                scores[text] = max(scores[text], weight * (REPORTED if reported(lowered[text], start, end) else 1))
        return scores


def _lower(text: str | None) -> str:
    """Lower case, letter by letter: positions stay."""
    lowered = (text or "").lower()
    return lowered if len(lowered) == len(text or "") else "".join(c.lower()[0] for c in text)


def learn_terms(docs: DataFrame, labels: DataFrame, most_terms: int = MOST_TERMS) -> Lexicon:
    """The words that mark the toxic texts among the ``docs`` (doc_id, text) that ``labels`` (doc_id, toxic) covers.

    A word becomes a term if its share of toxic texts can't be chance, given how many words are
    tried. Sure terms come first; others must mark toxic texts that hold none of those, or whatever
    stands beside a term would become one too. What resembles a term counts for less the more clean
    texts hold such words. Copies of a text count once. Without labelled toxic texts, or without
    clean ones, there is no term.
    """
    texts = stored(sample_of_each(docs, labels, "toxic", SAMPLE_BYTES, SAMPLE_TEXTS), "toxic-sample")
    counts = _word_counts(texts)
    found = _telling(counts, SURE, most_terms)
    if found:
        found += _telling(_word_counts(_without(texts, tuple(r.word for r in found))), 0.5, most_terms - len(found))
    terms = tuple(r.word for r in found)
    sure = [(r.t + 1) / (r.t + r.c + 1.25) for r in found]
    seen = {r.term: (r.t, r.c) for r in _resembling(counts, terms).groupBy("term").agg(F.sum("t").alias("t"), F.sum("c").alias("c")).collect()}
    near = [(t + 2 * MISSPELLED) / (t + c + 2) for t, c in (seen.get(k, (0, 0)) for k in range(len(terms)))]
    return Lexicon(terms, tuple(sure), tuple(s * n for s, n in zip(sure, near)))


def _word_counts(texts: DataFrame) -> DataFrame:
    """(word, t, c): how many toxic and clean texts hold each word. The empty word stands for every text."""
    words = F.array_union(F.array(F.lit("")), F.filter(F.split(F.lower("text"), _SPLIT), lambda w: F.length(w) > 2))
    toxic = F.col("toxic").cast("long")
    counted = texts.select(toxic.alias("toxic"), F.explode(words).alias("word")).groupBy("word")
    return stored(counted.agg(F.sum("toxic").alias("t"), F.sum(1 - F.col("toxic")).alias("c")), "term-counts")


def _telling(counts: DataFrame, least_rate: float, most_terms: int) -> list[Row]:
    """The words (word, t, c) of which more than ``least_rate`` of the texts are toxic, and not by chance; the strongest first."""
    whole = counts.where("word = ''").first()
    if whole is None or not whole.t or not whole.c:
        return []
    share = whole.t / (whole.t + whole.c)
    # How unlikely t toxic texts of t + c are by chance (Chernoff's bound).
    rate = F.col("t") / (F.col("t") + F.col("c"))
    against = F.when(F.col("c") > 0, F.col("c") * F.log((1 - rate) / (1 - share))).otherwise(0)
    telling = counts.where((rate > max(least_rate, share)) & (F.col("word") != "")).withColumn("surprise", F.col("t") * F.log(rate / share) + against)
    tried = counts.where("t + c > 1").count()
    return telling.where(F.col("surprise") > math.log(10 * max(tried, 1))).orderBy(F.desc("surprise"), "word").limit(most_terms).collect()


def _without(texts: DataFrame, terms: tuple[str, ...]) -> DataFrame:
    """The ``texts`` (toxic, text) that hold none of the terms as they are spelled."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes, starts, ends, offsets = _words([_lower(t) for t in batch.column("text").to_pylist()])
            which, _, wrong = automaton(terms).find(codes, starts, ends)
            kept = np.ones(len(batch), bool)
            kept[np.searchsorted(offsets, starts[which[~wrong]], side="right") - 1] = False
            yield batch.filter(pa.array(kept))

    return texts.mapInArrow(keep, texts.schema)


def _resembling(counts: DataFrame, terms: tuple[str, ...]) -> DataFrame:
    """Rows (term, t, c) for every word of ``counts`` (word, t, c) that is one edit away from a term."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes, starts, ends, offsets = _words(batch.column(0).to_pylist())
            which, term, wrong = automaton(terms).find(codes, starts, ends)
            rows = np.searchsorted(offsets, starts[which], side="right") - 1
            found = batch.select(["t", "c"]).take(pa.array(rows[wrong]))
            yield pa.RecordBatch.from_arrays([pa.array(term[wrong], pa.int64()), *found.columns], ["term", "t", "c"])

    return counts.select("word", "t", "c").mapInArrow(find, "term long, t long, c long")


def score_toxicity(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """One row (doc_id, score) per document of ``docs`` (doc_id, text), from 0 to 1; a null text scores like an empty one, 0."""
    schema = pa.schema([("doc_id", pa.int64()), ("score", pa.float64())])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = Scorer(lexicon)
        for batch in batches:
            scores = np.concatenate([np.zeros(0), *(scorer.scores(part) for _, part in text_slices(batch.column(1)))])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores)], schema=schema)

    return docs.select("doc_id", "text").mapInArrow(score, "doc_id long, score double")

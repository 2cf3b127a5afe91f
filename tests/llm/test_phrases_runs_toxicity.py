"""Phrases and runs against brute force, toxic terms against made-up texts."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa

from jobsift.llm import collocations, periodic_runs, toxicity

RANDOM = random.Random(11)
ODD = [None, "", " \n\t", "!?", "one", "É ü 漢字 🟠 x\ty\r\n\n z 's don't 12ab × c", "a" * 5000, "İstanbul İİ"]


def table(spark, rows, schema="doc_id long, text string, lang string"):
    """Rows with further columns whose names operators use themselves."""
    return spark.createDataFrame([(*r, 1, "x") for r in rows], f"{schema}, count int, word string")


def phrases(rows, reported):
    """All phrases of (text, lang) by counting every one."""
    counts = defaultdict(Counter)
    for text, lang in rows:
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            for size in (1, 2, 3):
                counts[lang or "und"].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    found = []
    for lang, f in counts.items():
        n = sum(k for phrase, k in f.items() if len(phrase) == 1)
        known = {phrase: a for phrase, a in f.items() if len(phrase) > 1 and a >= 10}
        rows = []
        for phrase, a in known.items():
            if any(len(longer) == 3 > len(phrase) and phrase in (longer[:2], longer[1:]) and 100 * b >= 50 * a for longer, b in known.items()):
                continue
            score, _, left, right = min((1000000 * a * a // (f[phrase[:k]] * f[phrase[k:]]), k, f[phrase[:k]], f[phrase[k:]]) for k in range(1, len(phrase)))
            rows.append((-score, -a, " ".join(phrase).encode(), left, right))
        found += [(lang, k, phrase.decode(), -a, left, right, n, -score) for k, (score, a, phrase, left, right) in enumerate(sorted(rows)[:reported], 1)]
    return sorted(found)


def made_up_texts(number):
    words = [*"abcdefgh", "É", "the", "The", "new york", "new york city", "x, y", "end. New", "a\tb", "c\nd"]
    return [" ".join(RANDOM.choices(words, k=RANDOM.randint(0, 60))) for _ in range(number)]


def test_phrases_equal_brute_force(spark, monkeypatch):
    rows = [(t, RANDOM.choice(["en", "en", "de", None])) for t in [*ODD, *made_up_texts(150)]] + [("one phrase again", "fr")] * 12
    docs = table(spark, [(i, *row) for i, row in enumerate(rows)])
    assert sorted(map(tuple, collocations.mine_phrases(docs, reported=40).collect())) == phrases(rows, 40)
    # Small tasks and shards, so that stripes are sent in parts and merged again, and those of common words are split.
    monkeypatch.setattr(collocations, "TASK_WORDS", 300)
    monkeypatch.setattr(collocations, "SHARD_ENTRIES", 100)
    monkeypatch.setattr(collocations, "PART_PHRASES", 50)
    assert sorted(map(tuple, collocations.mine_phrases(docs.repartition(3), reported=40).collect())) == phrases(rows, 40)


def test_no_phrases_without_texts(spark):
    docs = table(spark, [(1, "too few words here", "en")])
    assert collocations.mine_phrases(docs).collect() == [] == collocations.mine_phrases(docs.limit(0)).collect()


def test_a_common_prefix_is_split_by_the_next_word():
    prefixes, nexts = np.full(1000, 7, np.uint64), np.arange(1000, dtype=np.uint64)
    assert len(set(collocations.Shards(16).of(prefixes, nexts))) == 1
    assert max(Counter(collocations.Shards(16, {7: 64}).of(prefixes, nexts)).values()) < 250  # parts are hashed, so a shard may get several


def runs(words):
    found = set()
    for start in range(len(words)):
        for period in range(1, (len(words) - start) // 4 + 1):
            end = start + period
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            shorter = any(all(words[i] == words[i + d] for i in range(start, end - d)) for d in range(1, period))
            extended = start > 0 and words[start - 1] == words[start - 1 + period]
            if end - start >= max(6, 4 * period) and not shorter and not extended:
                found.add((start, end - start, period))
    return sorted(found, key=lambda run: (run[0], run[2]))


def repetitive():
    words = []
    while len(words) < 60:
        block = RANDOM.choices("abcd", k=RANDOM.randint(1, 6))
        words += (block * 9)[: RANDOM.randint(1, 8 * len(block))]
    return " ".join(words)


def test_runs_equal_brute_force(spark):
    texts = [*ODD, *(repetitive() for _ in range(300)), "na " * 6, "na " * 5, "a b " * 4, "a b " * 3 + "a"]
    docs = table(spark, [(i, t, None) for i, t in enumerate([*texts, texts[-1]])])
    found = {r.doc_id: [tuple(run) for run in r.runs] for r in periodic_runs.periodic_runs(docs).collect()}
    assert [found[i] for i in range(len(texts))] == [runs((t or "").encode().split()) for t in texts]
    kept = periodic_runs.collapse_runs(docs)
    assert kept.columns == docs.columns
    left = {r.doc_id: r.text for r in kept.collect()}
    assert [left[i] for i in range(len(ODD))] == ODD
    assert (left[len(texts) - 4], left[len(texts) - 3], left[len(texts) - 2]) == ("na", "na " * 5, "a b")
    assert periodic_runs.periodic_runs(docs.limit(0)).count() == 0


def test_long_texts_of_few_words_take_little_time():
    long = ["w " * 300_000, " ".join(f"w{i}" for i in range(60_000)) + " " + " ".join(f"w{i}" for i in range(60_000)) * 1]
    whole, twice = periodic_runs.find_runs(pa.array(long, pa.large_string()))
    assert whole == (300_000, [(0, 300_000, 1)]) and twice == (120_000, [])


# Made up for the test: words of abuse and texts that hold them.
ABUSE = ("blockhead", "nitwit", "übeltäter")


def test_misspelled_terms_are_found():
    found = toxicity.Automaton((*ABUSE, "oaf"))
    words = ["blockhead", "blokhead", "blockheadd", "blcokhead", "bl0ckhead", "b1ockhe4d", "nitwits", "Nitwit", "oaf", "oat", "übeltater", "nit", "witnit", "block"]
    codes, starts, ends, _ = toxicity._words([" ".join(words)])
    which, term, wrong = found.find(codes, starts, ends)
    near = {words[k]: (found_term, bool(bad)) for k, found_term, bad in zip(which.tolist(), term.tolist(), wrong.tolist())}
    assert near == {
        "blockhead": (0, False), "blokhead": (0, True), "blockheadd": (0, True), "blcokhead": (0, True), "bl0ckhead": (0, True),
        "nitwits": (1, True), "Nitwit": (1, True), "oaf": (3, False), "übeltater": (2, True),
    }


def edits(a, b):
    """Edit distance with swaps of neighbours, by the full table."""
    d = np.add.outer(np.arange(len(a) + 1), np.arange(len(b) + 1))
    for i in range(1, len(a) + 1):
        for j in range(1, len(b) + 1):
            d[i, j] = min(d[i - 1, j] + 1, d[i, j - 1] + 1, d[i - 1, j - 1] + (a[i - 1] != b[j - 1]))
            if i > 1 and j > 1 and a[i - 1] == b[j - 2] and a[i - 2] == b[j - 1]:
                d[i, j] = min(d[i, j], d[i - 2, j - 2] + 1)
    return d[-1, -1]


def test_automaton_equals_edit_distance():
    terms = tuple({"".join(RANDOM.choices("abc", k=RANDOM.randint(5, 7))) for _ in range(12)})
    words = ["".join(RANDOM.choices("abcd", k=RANDOM.randint(3, 8))) for _ in range(3000)]
    codes, starts, ends, _ = toxicity._words([" ".join(words)])
    which, term, wrong = toxicity.Automaton(terms).find(codes, starts, ends)
    least = [min(edits(w, t) for t in terms) for w in words]
    assert which.tolist() == [k for k, n in enumerate(least) if n <= 1]
    assert all(edits(words[k], terms[t]) == least[k] == bad for k, t, bad in zip(which, term, wrong))


def test_toxic_texts_are_told_from_reports(spark):
    plain = ["".join(RANDOM.choices("abcdefghijklmnop", k=6)) for _ in range(400)]

    def text(*extra):
        words = [*RANDOM.choices(plain, k=30), *extra]
        RANDOM.shuffle(words)
        return " ".join(words)

    rows = [(i, text(RANDOM.choice(ABUSE)) if i % 4 == 0 else text()) for i in range(400)]
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(400)] + [(9999, 1), (5, None)], "doc_id long, toxic int")
    docs = table(spark, [(*r, "en") for r in [*rows, *[(0, rows[0][1])] * 500]])
    lexicon = toxicity.learn_terms(docs, labels)
    assert set(lexicon.terms) == set(ABUSE)
    tried = [*ODD, "You NITWIT, go away", "such a nitwitt", 'He was called a "nitwit" by them', "the word nitwit is old", "“some nitwit did it”", "a nice day"]
    scores = {r.doc_id: r.score for r in toxicity.score_toxicity(table(spark, [(i, t, None) for i, t in enumerate(tried)]), lexicon).collect()}
    assert [scores[i] >= toxicity.TOXIC_FROM for i in range(len(tried))] == [False] * len(ODD) + [True, True, False, False, False, False]


def test_nothing_is_toxic_without_labels(spark):
    docs = table(spark, [(1, "any text", "en"), (2, None, "en")])
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    lexicon = toxicity.learn_terms(docs, labels)
    assert lexicon.terms == () and [r.score for r in toxicity.score_toxicity(docs, lexicon).collect()] == [0, 0]
    assert toxicity.score_toxicity(docs.limit(0), lexicon).count() == 0

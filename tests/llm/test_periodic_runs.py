"""Repeating stretches in small made-up texts, against a search of every start and period."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np

from tillroll.llm import periodic_runs

SCHEMA = "doc_id long, text string, row string, runs int, period string"


def all_runs(words):
    """Start, length and smallest period of every run, by comparing each word with the one a period later."""
    found = {}
    for q in range(1, len(words) // 4 + 1):
        start = 0
        while start + q < len(words):
            end = start
            while end + q < len(words) and words[end] == words[end + q]:
                end += 1
            length = end + q - start
            if end > start and length >= max(6, 4 * q):
                found.setdefault((start, length), q)
            start = end + 1
    return sorted((s, n, q) for (s, n), q in found.items())


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def made_texts():
    rng = random.Random(3)
    texts = [None, "", " \n ", "a", "a a a a a", "a a a a a a", "x a a a a a a b", "a b a b a b a", "a b a b a b a b",
             "a b c " * 4, "  b b\n" * 9, "w " * 300, ("a " * 7 + "b ") * 9]
    for _ in range(150):
        words = rng.choices("abcdefghij"[:rng.randint(1, 10)], k=rng.randint(0, 60))
        for _ in range(rng.randint(0, 3)):
            unit = rng.choices("abcdefghijkl", k=rng.randint(1, 40))
            words += (unit * 9)[:rng.randint(1, 9 * len(unit))] + rng.choices("xyz", k=rng.randint(0, 3))
        texts.append(rng.choice([" ", "\n", " \t"]).join(words))
    return texts


def test_runs_and_cut_texts_match_a_full_search(spark):
    texts = made_texts()
    rows = [(k, t, "r", 1, "p") for k, t in enumerate(texts)] + [(None, "a b " * 5, "r", 1, "p")] * 2
    got = sorted(tuple(r) for r in periodic_runs.run_report(spark.createDataFrame(rows, SCHEMA)).collect()
                 if r.doc_id is not None)
    want = []
    for k, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = all_runs(words)
        best = min(((-n, s, q) for s, n, q in runs), default=None)
        keep = [w for i, w in enumerate(words) if not any(s + q <= i < s + n for s, n, q in runs)]
        want.append((k, len(runs), *((best[1], -best[0], best[2], 1000 * -best[0] // best[2]) if best else [None] * 4),
                     digest("".join(f"{s},{n},{q}\n" for s, n, q in runs)), digest(" ".join(keep))))
    assert got == want
    assert sum(w[1] for w in want) > 100


def test_repeated_rows_and_no_documents(spark):
    rows = [(None, "a b " * 5, "r", 1, "p")] * 3 + [(1, "c", "r", 1, "p")] * 2
    found = periodic_runs.collapse_runs(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r.text, len(r.runs)) for r in found) == [("a b", 1)] * 3 + [("c", 0)] * 2
    assert periodic_runs.run_report(spark.createDataFrame([], SCHEMA)).count() == 0


def test_long_texts_take_few_fragments():
    one_word = np.zeros(200_000, np.int64)
    assert len(periodic_runs.fragments(one_word)) <= len(one_word)
    rng = np.random.default_rng(1)
    long_period = np.tile(rng.integers(0, 50, 30_011), 5)
    found = periodic_runs.fragments(long_period)
    assert {q for q, _, _ in found} == {30_011}
    assert (min(s for _, s, _ in found), max(e for _, _, e in found)) == (0, len(long_period))

"""Periodic runs against a search of every period, on made-up texts."""

import random
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest

from coursepulse.llm import repeats


def every_run(words):
    found = {}
    for q in range(1, len(words) // 3 + 1):
        i = 0
        while i + q < len(words):
            end = i
            while end + q < len(words) and words[end] == words[end + q]:
                end += 1
            if end > i and end - i + q >= max(24, 3 * q):
                found.setdefault((i, end - i + q), q)
            i = end + 1
    return sorted(((s, n, q) for (s, n), q in found.items()), key=lambda r: (r[0], r[2]))


def made_text(source):
    """Units repeated up to nine times, some of them repetitive themselves."""
    words = []
    for _ in range(source.randint(0, 6)):
        letters = source.choice(["ab", "abcdefgh"])
        unit = [source.choice(letters) for _ in range(source.choice([1, 2, 3, 5, 7, 8, 9, 13, 16, 17, 21, 30]))]
        if source.random() < 0.3:
            unit = unit * source.randint(1, 5) + [source.choice("abx")]
        words += unit * source.choice([1, 2, 3, 3, 4, 6, 9]) + unit[: source.randint(0, len(unit))]
    return words


def test_runs_of_many_texts_at_once(monkeypatch):
    source = random.Random(5)
    for group in (1 << 18, 50):
        monkeypatch.setattr(repeats, "GROUP", group)
        texts = [made_text(source) for _ in range(400)]
        bounds = np.cumsum([0, *map(len, texts)])
        owner, runs = repeats.runs_of_texts(pa.array([w for t in texts for w in t], pa.string()), bounds)
        expected = [(i, *run) for i, text in enumerate(texts) for run in every_run(text)]
        assert len(expected) > 400 and [(i, *r) for i, r in zip(owner.tolist(), map(tuple, runs.tolist()))] == expected


def test_runs_of_a_table(spark):
    source = random.Random(8)
    texts = [None, "", " \n\t", "one", "a " * 23, " a" * 24, "\n".join(["x y"] * 12) + " z " + "u v " * 12]
    texts += ["  ".join(made_text(source)) for _ in range(40)]
    rows = [(i, t, "own") for i, t in enumerate(texts)]
    docs = spark.createDataFrame([*rows, rows[6], (None, "b " * 30, None)], "doc_id long, text string, runs string")
    found = repeats.periodic_runs(docs).collect()
    assert sorted(str(r.doc_id) for r in found) == sorted(str(r.doc_id) for r in docs.collect())
    for r in found:
        words = ("b " * 30 if r.doc_id is None else texts[r.doc_id] or "").split()
        runs = every_run(words)
        again = {i for s, n, q in runs for i in range(s + q, s + n)}
        assert r.n_words == len(words) and [tuple(x) for x in r.runs] == runs
        assert r.collapsed == " ".join(w for i, w in enumerate(words) if i not in again)
        best = max(runs, key=lambda x: (Fraction(x[1], x[2]), -x[0], -x[2]), default=None)
        assert (r.strongest and tuple(r.strongest)) == best
    assert repeats.run_digests(docs.limit(0)).count() == 0


def test_shorter_runs_are_refused():
    with pytest.raises(ValueError, match="aren't all found"):
        repeats.find_runs(np.arange(5), least_times=2)

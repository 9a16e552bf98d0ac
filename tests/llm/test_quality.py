"""The line field against all labellings of short texts, and learning from late lines."""

import itertools

import numpy as np
import pyarrow as pa
import pytest

from coursepulse.llm import quality


def all_labellings(scores, moves):
    good, total = np.zeros(len(scores)), 0.0
    for labels in itertools.product((0, 1), repeat=len(scores)):
        value = sum(s * k for s, k in zip(scores, labels)) + sum(moves[a, b] for a, b in zip(labels, labels[1:]))
        total += np.exp(value)
        good += np.exp(value) * np.array(labels)
    return good / total


@pytest.mark.parametrize("block", [1, 3, 256])
def test_marginals_equal_all_labellings(monkeypatch, block):
    monkeypatch.setattr(quality, "BLOCK", block)
    random = np.random.default_rng(2)
    field = quality.LineField(np.zeros(3 * quality.OWN), random.normal(size=(2, 2)))
    lengths = [1, 7, 2, 9, 3, 10]
    bounds, scores = np.cumsum([0, *lengths]), 2 * random.normal(size=sum(lengths))
    expected = [all_labellings(scores[a:b], field.moves) for a, b in zip(bounds, bounds[1:])]
    assert field.marginals(scores, bounds) == pytest.approx(np.concatenate(expected))
    assert len(field.marginals(scores[:0], np.zeros(1, int))) == 0


def test_training_and_scoring_see_the_same_features(monkeypatch):
    monkeypatch.setattr(quality, "STRETCH", 2)
    random = np.random.default_rng(3)
    weights = quality.LineField(random.normal(size=3 * quality.OWN), np.zeros((2, 2)))
    model = quality.QualityModel(random.normal(size=3 * quality.OWN), random.random(3 * quality.OWN) + 0.5, weights)
    lines, bounds = quality.split_lines(pa.array(["a b.\nc | b\n\nE!! f f", None, "x", "\n"]))
    rows = np.concatenate([c for a, b in zip(bounds, bounds[1:]) for c in quality.training_chains(lines[a:b])])
    expected = (rows[:, :-1] - model.mean) / model.scale @ weights.weights
    assert model.line_scores(lines, bounds) == pytest.approx(expected, rel=1e-4, abs=1e-4)


def test_late_lines_teach_too(spark):
    """Texts begin with 600 equal lines; only what follows tells good from bad."""
    head = "\n".join(["an ordinary line of a text."] * 600)
    kinds = ["\n".join(["$$ ## || %%"] * 400), "\n".join(["and so it goes on, as it began."] * 400)]
    docs = [(i, f"{head}\n{kinds[i % 2]}") for i in range(60)]
    labels = spark.createDataFrame([(i, i % 2) for i in range(60)], "doc_id long, quality int")
    table = spark.createDataFrame(docs, "doc_id long, text string")
    found = quality.scored(table, quality.fit(table, labels)).collect()
    assert all((r.score > 0.5) == bool(r.doc_id % 2) for r in found)


def test_a_very_long_text_of_short_lines():
    field = quality.LineField(np.zeros(3 * quality.OWN), np.zeros((2, 2)))
    model = quality.QualityModel(np.zeros(3 * quality.OWN), np.ones(3 * quality.OWN), field, np.array([1.0, 0.0]))
    assert model.good_share(pa.array(["short\n" * 300_000])) == pytest.approx([0.5])

"""Text quality by a linear-chain conditional random field over lines.

Each line is good or bad, judged by its own features, those of the lines beside it
and their labels. A document's quality is the mean of its lines' probabilities of
being good, from the forward-backward algorithm, weighted by their lengths.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coursepulse.llm.common import clean_text, id_remainder, table
from coursepulse.llm.labelled import logistic, probability, training_sample

#: Documents of each class to fit on, at most.
SAMPLE = 3000
#: Lines of a document to learn from, at most. Longer ones give chains of ``CHAIN``
#: lines, spread evenly from the first line to the last.
LINES, CHAIN = 256, 32
#: Lines and bytes whose features are held at once.
STRETCH, STRETCH_BYTES = 20_000, 1 << 20
#: Lines that are worked through one after another; longer texts are cut, see ``marginals``.
BLOCK = 256

_LETTER, _DIGIT, _SPACE, _OTHER, _BAR = range(5)
_KIND = np.full(256, _OTHER, np.uint8)
_KIND[[*range(65, 91), *range(97, 123), *range(128, 256)]] = _LETTER
_KIND[48:58] = _DIGIT
_KIND[[32, *range(9, 14)]] = _SPACE
_KIND[[ord("|"), ord("\t")]] = _BAR
OWN = 12


def split_lines(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All lines, and where each text's begin. A null or empty text is one empty line."""
    lists = pc.split_pattern(pc.fill_null(texts, ""), "\n")
    bounds = lists.offsets.to_numpy().astype(np.int64)
    return lists.values[bounds[0] : bounds[-1]], bounds - bounds[0]


def line_features(lines: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The features of each line by itself, and the lines' lengths."""
    n = len(lines)
    # one byte more for each line, so that none is empty
    padded = pc.binary_join_element_wise(lines, pa.scalar(""), " ")
    ends = np.frombuffer(padded.buffers()[1], np.int32)[padded.offset : padded.offset + n + 1].astype(np.int64)
    raw = np.frombuffer(padded.buffers()[2], np.uint8)[ends[0] : ends[-1]]
    at = ends[:-1] - ends[0]
    kind = _KIND[raw]
    size = np.diff(ends).astype(float)
    share = [np.add.reduceat(kind == k, at, dtype=np.int64) / size for k in range(5)]
    upper = np.add.reduceat((raw >= 65) & (raw <= 90), at, dtype=np.int64) / size
    split = pc.ascii_split_whitespace(padded)
    word_at = split.offsets.to_numpy().astype(np.int64)
    codes = split.values[word_at[0] : word_at[-1]].dictionary_encode().indices.to_numpy()
    word_at = word_at - word_at[0]
    words = np.diff(word_at).astype(float)
    owner, repeat = np.repeat(np.arange(n), np.diff(word_at)), np.zeros(len(codes), np.int32)
    for back in (1, 2):  # words equal to one of the two before them in the line
        repeat[back:] |= (codes[back:] == codes[:-back]) & (owner[back:] == owner[:-back])
    repeated = np.add.reduceat(repeat, word_at[:-1]) / words
    last = raw[np.maximum(ends[1:] - ends[0] - 2, at)]
    stop = np.isin(last, np.frombuffer(b".!?", np.uint8)).astype(float)
    return np.column_stack(
        [*share, upper, repeated, np.log1p(size), size / words / 10, np.log1p(words), stop, np.ones(n)]
    ), size


def _stretches(lines: pa.Array) -> Iterator[pa.Array]:
    start, step = 0, max(1, min(STRETCH, STRETCH_BYTES * len(lines) // max(lines.nbytes, 1)))
    while start < len(lines):
        yield lines[start : start + step]
        start += step


def training_chains(lines: pa.Array) -> Iterator[np.ndarray]:
    """Stretches of one text: for each line the features of itself and of the lines
    before and after it, 0 beyond the text, and its length."""
    n = len(lines)
    starts = [0] if n <= LINES else np.linspace(0, n - CHAIN, LINES // CHAIN).astype(int).tolist()
    for start in starts:
        end = min(n, start + (LINES if n <= LINES else CHAIN))
        own, size = line_features(lines[max(start - 1, 0) : end + 1])
        none = np.zeros((1, OWN))
        own = np.concatenate([none] * (start == 0) + [own] + [none] * (end == n))
        size = size[int(start > 0) :][: end - start]
        yield np.column_stack([own[1:-1], own[:-2], own[2:], size]).astype(np.float32)


def _normal(states: np.ndarray) -> np.ndarray:
    return states / states.sum(axis=1, keepdims=True)


class LineField:
    """``weights`` score a good line's features, ``moves[a, b]`` a step from label a
    to b (0 bad, 1 good)."""

    def __init__(self, weights: np.ndarray, moves: np.ndarray):
        self.weights, self.moves = weights, moves

    def marginals(self, score: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """The probability of being good for each line, from the lines' own scores.

        Texts are cut into blocks, and all blocks advance together: first to learn what
        each does to any state that enters it, then, with the states that do enter from
        both sides carried from block to block, to judge every line."""
        emit = np.exp(np.column_stack([np.minimum(-score, 0), np.minimum(score, 0)]))
        moves = np.exp(self.moves - self.moves.max())
        count = -(-np.diff(bounds) // BLOCK)
        first = np.cumsum(count) - count
        place = np.arange(count.sum()) - np.repeat(first, count)
        start = np.repeat(bounds[:-1], count) + place * BLOCK
        size = np.minimum(np.repeat(bounds[1:], count) - start, BLOCK)

        def steps() -> Iterator[tuple[np.ndarray, np.ndarray]]:
            for t in range(size.max(initial=0)):
                own = np.flatnonzero(size > t)
                yield own, start[own] + t

        # Before a text's first line, both labels lead to the line's own score alone.
        through = np.broadcast_to(np.eye(2), (len(start), 2, 2)).copy()
        for own, at in steps():
            opening = ((place[own] == 0) & (at == start[own]))[:, None, None]
            step = np.where(opening, np.eye(2), moves) * emit[at][:, None, :]
            through[own] = through[own] @ step
            through[own] /= through[own].sum(axis=(1, 2), keepdims=True)
        enter, leave = np.ones((len(start), 2)), np.ones((len(start), 2))
        for k in range(1, count.max(initial=0)):
            own = first[count > k] + k
            enter[own] = _normal(np.einsum("ni,nij->nj", enter[own - 1], through[own - 1]))
        for k in range(count.max(initial=0) - 1, 0, -1):
            own = first[count > k] + k
            leave[own - 1] = _normal(np.einsum("nij,nj->ni", through[own], leave[own]))
        ahead, back = np.empty((len(score), 2)), np.empty((len(score), 2))
        for own, at in steps():
            opening = ((place[own] == 0) & (at == start[own]))[:, None]
            enter[own] = ahead[at] = _normal(np.where(opening, enter[own], enter[own] @ moves) * emit[at])
        for own, at in reversed(list(steps())):
            back[at] = leave[own]
            leave[own] = _normal((emit[at] * leave[own]) @ moves.T)
        both = ahead * back
        return both[:, 1] / both.sum(axis=1)

    def _run(self, x: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Marginals, and the expected number of each step. All chains advance
        together, the longest first, so that those still running lie in front."""
        emit = np.column_stack([np.zeros(len(x)), x @ self.weights])
        emit = np.exp(emit - emit.max(axis=1, keepdims=True))
        lengths = np.diff(bounds)
        order = np.argsort(-lengths, kind="stable")
        start, sizes = bounds[:-1][order], lengths[order]
        moves = np.exp(self.moves)
        running = len(sizes) - np.searchsorted(sizes[::-1], np.arange(sizes[0] if len(sizes) else 0), side="right")
        ahead, back = np.empty((len(x), 2)), np.ones((len(x), 2))
        for t, m in enumerate(running):
            now = emit[start[:m] + t]
            if t:
                now = now * (ahead[start[:m] + t - 1] @ moves)
            ahead[start[:m] + t] = now / now.sum(axis=1, keepdims=True)
        steps = np.zeros((2, 2))
        for t in range(len(running) - 1, 0, -1):
            at = start[: running[t]] + t
            come = emit[at] * back[at]
            both = ahead[at - 1][:, :, None] * moves * come[:, None, :]
            steps += (both / both.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
            value = come @ moves.T
            back[at - 1] = value / value.sum(axis=1, keepdims=True)
        both = ahead * back
        return both[:, 1] / both.sum(axis=1), steps

    @classmethod
    def fit(cls, x: np.ndarray, bounds: np.ndarray, good: np.ndarray, rounds: int = 150) -> LineField:
        """Maximum likelihood by gradient ascent (Adam); ``good`` labels each line."""
        inner = np.ones(len(x), bool)
        inner[bounds[:-1]] = False
        label, after = good.astype(int), np.flatnonzero(inner)
        seen = np.zeros((2, 2))
        np.add.at(seen, (label[after - 1], label[after]), 1)
        theta, m, v = np.zeros(x.shape[1] + 4), 0.0, 0.0
        for i in range(1, rounds + 1):
            field = cls(theta[:-4], theta[-4:].reshape(2, 2))
            p, steps = field._run(x, bounds)
            slope = np.concatenate([x.T @ (good - p), (seen - steps).ravel()]) / len(x) - 1e-4 * theta
            m, v = 0.9 * m + 0.1 * slope, 0.99 * v + 0.01 * slope**2
            theta = theta + 0.1 * (m / (1 - 0.9**i)) / (np.sqrt(v / (1 - 0.99**i)) + 1e-8)
        return cls(theta[:-4], theta[-4:].reshape(2, 2))


class QualityModel:
    def __init__(self, mean: np.ndarray, scale: np.ndarray, field: LineField, weights: np.ndarray | None = None):
        self.mean, self.scale, self.field, self.weights = mean, scale, field, weights

    def line_scores(self, lines: pa.Array, bounds: np.ndarray) -> np.ndarray:
        """What the features of each line and its neighbours say for 'good'."""
        weights = (self.field.weights / self.scale).reshape(3, OWN).T
        own, before, after = np.concatenate([line_features(part)[0] @ weights for part in _stretches(lines)]).T
        score = own - self.field.weights @ (self.mean / self.scale)
        inner = np.ones(len(lines), bool)
        inner[bounds[:-1]] = False
        inner = np.flatnonzero(inner)
        score[inner] += before[inner - 1]
        score[inner - 1] += after[inner]
        return score

    def good_share(self, texts: pa.Array) -> np.ndarray:
        lines, bounds = split_lines(texts)
        p = self.field.marginals(self.line_scores(lines, bounds), bounds)
        size = pc.binary_length(lines).to_numpy() + 1.0
        return np.add.reduceat(p * size, bounds[:-1]) / np.add.reduceat(size, bounds[:-1])

    def score(self, texts: pa.Array) -> np.ndarray:
        return probability(self.good_share(texts)[:, None], self.weights) if len(texts) else np.zeros(0)


def fit(docs: DataFrame, labels: DataFrame, per_class: int = SAMPLE) -> QualityModel:
    """Fit on a bounded sample of ``docs`` (doc_id, text) with ``labels`` (doc_id,
    quality). Every line of a document takes its label. The features of at most
    ``LINES`` lines of each sampled document reach the driver. How a document's share of
    good lines tells its quality is then learnt from the whole texts."""
    sample = training_sample(docs, labels, "quality", per_class)

    @F.arrow_udf("array<binary>")
    def chains(texts: pa.Array) -> pa.Array:
        lines, bounds = split_lines(texts)
        found = [[c.tobytes() for c in training_chains(lines[a:b])] for a, b in zip(bounds, bounds[1:])]
        return pa.array(found, pa.list_(pa.binary()))

    rows = sample.select(chains("text").alias("x"), "label").collect()
    parts = [(np.frombuffer(x, np.float32).reshape(-1, 3 * OWN + 1), r.label) for r in rows for x in r.x]
    parts = parts or [(np.zeros((1, 3 * OWN + 1)), 1)]
    label, lengths = np.array([k for _, k in parts], float), np.array([len(x) for x, _ in parts])
    x = np.concatenate([x for x, _ in parts])[:, :-1].astype(float)
    bounds = np.concatenate([[0], np.cumsum(lengths)])
    mean, scale = x.mean(axis=0), x.std(axis=0) + 1e-3
    mean[OWN - 1], scale[OWN - 1] = 0, 1
    model = QualityModel(mean, scale, LineField.fit((x - mean) / scale, bounds, np.repeat(label, lengths)))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def good(texts: pa.Array) -> pa.Array:
        return pa.array(shared.value.good_share(texts) if len(texts) else [], pa.float64())

    rows = sample.select(good("text").alias("good"), "label").collect()
    share = labels.where(id_remainder("doc_id") != 0).agg(F.avg("quality")).first()[0]
    found = np.array([[r.good] for r in rows], float).reshape(-1, 1)
    model.weights = logistic(found, np.array([r.label for r in rows], float), share)
    return model


def scored(docs: DataFrame, model: QualityModel, name: str = "score") -> DataFrame:
    """``docs`` with the probability that each text is of good quality; a null or
    empty text is judged as one empty line."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(shared.value.score(texts), pa.float64())

    return docs.withColumn(name, score(clean_text()))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The quality of every document."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    model = fit(docs, table(spark, folder, "labels"))
    return scored(docs, model).select(
        "doc_id",
        (id_remainder("doc_id") == 0).alias("held_out"),
        "score",
        (F.col("score") >= 0.3).cast("int").alias("predicted"),
    )

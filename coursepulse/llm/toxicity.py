"""Toxicity by two Kneser-Ney language models, one of toxic and one of ordinary text.

The models predict the letters of a word from those before it, so they know
inflected and misspelt forms of an expression. Both back off to one distribution
estimated on the two classes together: where neither class has seen a letter
sequence, it says nothing for or against toxicity. An expression's evidence is
the difference of its log-likelihoods under the models for each of its letters; a
text is judged by its strongest expressions, for a few insults make a long text
toxic, and by its mean. A long run of letters, such as a paragraph in a script
without spaces, counts as several expressions.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coursepulse.llm.common import clean_text, id_remainder, table
from coursepulse.llm.labelled import logistic, probability, training_sample
from coursepulse.llm.perfect_hash import mixed

ORDER = 5
DISCOUNT = 0.75
START, STOP = "\x02", "\x03"

#: Documents of each class that the models are fitted on, at most.
SAMPLE = 4000

#: Letter sequences in one expression; longer words are cut into as many as it takes.
PIECE = 65

#: Letters of different words that are looked up together.
LETTERS = 1 << 18


def letter_counts(sample: DataFrame, order: int = ORDER) -> DataFrame:
    """How often each sequence of ``order`` letters stands in words of toxic and of
    ordinary texts (gram, toxic, ordinary). Words are lower-cased and padded."""
    words = sample.select("label", F.explode(F.split(F.lower("text"), r"[ \t-\r]+")).alias("word")).where("word <> ''")
    words = words.groupBy("word").agg(F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("ordinary"))
    padded = F.concat(F.lit(START * (order - 1)), F.col("word"), F.lit(STOP))
    # Each piece also holds the letters after it that its last sequences need.
    pieces = F.regexp_extract_all(padded, F.lit(f"(?s)(?=(.{{{order},{PIECE + order - 1}}})).{{1,{PIECE}}}"), F.lit(1))
    grams = F.expr(f"transform(sequence(1, length(piece) - {order - 1}), i -> substring(piece, i, {order}))")
    each = words.withColumn("piece", F.explode(pieces)).select("toxic", "ordinary", F.explode(grams).alias("gram"))
    return each.groupBy("gram").agg(F.sum("toxic").alias("toxic"), F.sum("ordinary").alias("ordinary"))


def _hashes(letters: np.ndarray, order: int) -> np.ndarray:
    """A hash of each sequence of ``order`` letters."""
    found = np.zeros(max(len(letters) - order + 1, 0), np.uint64)
    for i in range(order):
        found = mixed(found + letters[i : i + len(found)], i)
    return found


def _letters(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.uint64)


class _Values:
    """Numbers by letter sequence, as sorted arrays: a few bytes each, in every worker."""

    def __init__(self, values: dict[str, float], order: int):
        keys = _hashes(_letters("".join(values)), order)[::order]
        sort = np.argsort(keys)
        self.keys = keys[sort]
        self.values = np.fromiter(values.values(), np.float32, len(values))[sort]

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The values, 0 where there is none, and whether there is one."""
        if not len(self.keys):
            return np.zeros(len(keys)), np.zeros(len(keys), bool)
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        known = self.keys[at] == keys
        return np.where(known, self.values[at], 0.0), known


class ExpressionModel:
    """The log-likelihood ratio of words, from the counts of ``letter_counts``."""

    def __init__(self, counts: list[tuple[str, int, int]], order: int = ORDER):
        self.order = order
        shared = self._shared({gram for gram, _, _ in counts})
        totals = [Counter(), Counter()]
        kinds = [Counter(), Counter()]
        for gram, *own in counts:
            for k in (0, 1):
                if own[k]:
                    totals[k][gram[:-1]] += own[k]
                    kinds[k][gram[:-1]] += 1

        def left(k: int, context: str) -> float:  # what the discounts leave to the shared distribution
            return DISCOUNT * kinds[k][context] / totals[k][context] if totals[k][context] else 1.0

        seen = {}
        for gram, *own in counts:
            h, backoff = gram[:-1], shared(gram[1:])
            p = [max(own[k] - DISCOUNT, 0) / max(totals[k][h], 1) + left(k, h) * backoff for k in (0, 1)]
            seen[gram] = math.log(p[0] / p[1])
        self.seen = _Values(seen, order)
        self.unseen = _Values({h: math.log(left(0, h) / left(1, h)) for h in {*totals[0], *totals[1]}}, order - 1)

    @staticmethod
    def _shared(grams: set[str]):
        """Kneser-Ney probabilities of shorter sequences from the number of
        different letters that precede them, over both classes."""
        levels = []
        while grams and len(next(iter(grams))) > 1:
            before = Counter(g[1:] for g in grams)
            totals, kinds = defaultdict(int), Counter()
            for g, n in before.items():
                totals[g[:-1]] += n
                kinds[g[:-1]] += 1
            levels.append((before, totals, kinds))
            grams = set(before)

        def p(gram: str, level: int = 0) -> float:
            if level == len(levels):
                return 1 / 256
            before, totals, kinds = levels[level]
            total = totals[gram[:-1]] if gram[:-1] in totals else 0
            rest = p(gram[1:], level + 1)
            if not total:
                return rest
            return max(before[gram] - DISCOUNT, 0) / total + DISCOUNT * kinds[gram[:-1]] / total * rest

        return p

    def evidence(self, words: list[str]) -> tuple[np.ndarray, ...]:
        """For each word: the largest evidence of its pieces, whole and for each letter;
        that of all its letters; and their number, with the end."""
        padded = [START * (self.order - 1) + word.lower() + STOP for word in words]
        letters = _letters("".join(padded))
        sizes = np.fromiter(map(len, padded), np.int64, len(padded))
        count = sizes - self.order + 1
        firsts = np.cumsum(count) - count
        at = np.arange(count.sum()) + np.repeat(np.arange(len(words)) * (self.order - 1), count)
        own, known = self.seen.find(_hashes(letters, self.order)[at])
        own[~known] = self.unseen.find(_hashes(letters, self.order - 1)[at[~known]])[0]
        # Pieces of a word are equally long, but for the last.
        size = -(-count // -(-count // PIECE))
        pieces = -(-count // size)
        begin = np.cumsum(pieces) - pieces
        starts = np.repeat(firsts, pieces) + (np.arange(pieces.sum()) - np.repeat(begin, pieces)) * np.repeat(size, pieces)
        whole = np.add.reduceat(own, starts)
        each = whole / np.diff(np.append(starts, len(own)))
        return np.maximum.reduceat(whole, begin), np.maximum.reduceat(each, begin), np.add.reduceat(whole, begin), count

    def features(self, texts: pa.Array) -> np.ndarray:
        """For each text: the largest evidence of a word, whole and for each
        letter, and the mean for each letter of the text."""
        words = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
        bounds = words.offsets.to_numpy().astype(np.int64)
        coded = words.values[bounds[0] : bounds[-1]].dictionary_encode()
        distinct = coded.dictionary.to_pylist()
        found = np.empty((4, len(distinct)))
        start = 0
        while start < len(distinct):  # so many words at once that their letters take little memory
            end, room = start, LETTERS
            while end < len(distinct) and (room > 0 or end == start):
                room -= len(distinct[end]) + self.order
                end += 1
            found[:, start:end] = self.evidence(distinct[start:end])
            start = end
        if "" in distinct:  # white space at the ends of a text, or no words
            found[:, distinct.index("")] = 0, 0, 0, 1
        codes, at = coded.indices.to_numpy(), bounds[:-1] - bounds[0]
        whole, each, total, letters = found[:, codes]
        mean = np.add.reduceat(total, at) / np.add.reduceat(letters, at)
        return np.column_stack([np.maximum.reduceat(whole, at), np.maximum.reduceat(each, at), mean])


class ToxicityModel:
    def __init__(self, expressions: ExpressionModel, weights: np.ndarray):
        self.expressions, self.weights = expressions, weights

    def score(self, texts: pa.Array) -> np.ndarray:
        return probability(self.expressions.features(texts), self.weights) if len(texts) else np.zeros(0)


def fit(docs: DataFrame, labels: DataFrame, per_class: int = SAMPLE) -> ToxicityModel:
    """Fit on a bounded sample of ``docs`` (doc_id, text) with ``labels`` (doc_id,
    toxic). Models of one half of the sample show, on the other half, how to weigh
    the evidence; the final ones know both. The letter counts and one row of
    features a document reach the driver."""
    sample = training_sample(docs, labels, "toxic", per_class).repartition(F.xxhash64("text"))
    halves = sample.withColumn("half", F.abs(F.xxhash64("text")) % 2)
    part, whole = (
        ExpressionModel([tuple(r) for r in letter_counts(rows).collect()]) for rows in (halves.where("half = 0"), sample)
    )
    shared = docs.sparkSession.sparkContext.broadcast(part)

    @F.arrow_udf("array<double>")
    def features(texts: pa.Array) -> pa.Array:
        return pa.array(list(shared.value.features(texts)), pa.list_(pa.float64()))

    rows = halves.where("half = 1").select(features("text").alias("x"), "label").collect()
    x = np.array([r.x for r in rows], float).reshape(-1, 3)
    return ToxicityModel(whole, logistic(x, np.array([r.label for r in rows], float)))


def scored(docs: DataFrame, model: ToxicityModel, name: str = "score") -> DataFrame:
    """``docs`` with the probability that each text is toxic; a null or empty text
    gets that of a text without evidence."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(shared.value.score(texts), pa.float64())

    return docs.withColumn(name, score(clean_text()))


def without_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without the rows whose text is more likely toxic than not."""
    name = "toxicity"
    while name in docs.columns:
        name += "_"
    return scored(docs, fit(docs, labels), name).where(F.col(name) < 0.5).drop(name)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of every document."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    model = fit(docs, table(spark, folder, "labels"))
    return scored(docs, model).select(
        "doc_id",
        (id_remainder("doc_id") == 0).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )

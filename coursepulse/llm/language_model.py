"""Scores texts with n-gram counts held in a Bloom filter.

The counts of words and word pairs are quantised on a logarithmic scale. An n-gram
of level q is in the filter once for each level up to q, so asking for one level
after the other finds its count. The filter goes to all workers; where it answers
wrongly, a count is too high, never too low. It grows with the corpus: one too large
for a worker goes out in groups of slices, one after the other, and each pass over the
texts notes the levels of the n-grams in its group.

A stretch of text is either ordinary, each word drawn by its frequency, or follows
known text, each word drawn after the one before it. Its probability is the mean of
the two, weighted by how often each is the case. Unknown words are spelt with a
model of letters.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from copy import copy
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coursepulse.llm.common import clean_text, id_remainder, table, written
from coursepulse.llm.perfect_hash import mixed
from coursepulse.llm.words import tokens

#: The filter's size: bits for each training token.
BITS = 10
#: Bytes of the filters of words and pairs that a worker holds at once. Larger ones take
#: several passes over the texts.
MAX_BYTES = 288 << 20
HASHES = 5
#: Levels for each doubling of a count.
STEPS = 2
#: Tokens in a stretch, the share of stretches that follow known text, and the
#: weight of word pairs in these.
STRETCH = 64
KNOWN_SHARE = 0.1
PAIR_WEIGHT = 0.8
#: The most frequent words, whose exact counts go to all workers, at most; those of other words are joined.
HEAD = 300_000
#: Bits of the filter that are filled at once, and about how many n-grams for that.
SLICE_BITS = 1 << 21
SLICE_GRAMS = 1 << 21
END = np.uint64(0x5EED)
WORD, LETTERS = 0, 1


def _pairs(keys: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The token before each (the end of a text before its first), and a key for both."""
    before = np.roll(keys, 1)
    before[bounds[:-1]] = END
    return before, mixed(before, 7) ^ keys


def _letters(words: list[bytes]) -> np.ndarray:
    """Each sequence of four bytes in the words, which stand between spaces."""
    raw = np.frombuffer(b"   " + b"   ".join(words) + b" ", np.uint8).astype(np.int64)
    grams = (raw[:-3] << 24) | (raw[1:-2] << 16) | (raw[2:-1] << 8) | raw[3:]
    return grams[(raw[2:-1] != 32) | (raw[3:] != 32)]


def _count_rows(kind: int, keys: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
    columns = [pa.array(np.full(len(keys), kind, np.int32)), pa.array(keys.view(np.int64)), pa.array(counts.astype(np.int64))]
    return pa.RecordBatch.from_arrays(columns, ["kind", "key", "n"])


def word_counts(texts: DataFrame) -> DataFrame:
    """Counts of all tokens (kind WORD, key: their hash), and over the distinct
    words of each batch those of letter sequences (kind LETTERS)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes, bounds, words, hashes = tokens(batch.column(0))
            n = np.bincount(codes[codes >= 0], minlength=len(words))
            yield _count_rows(WORD, np.append(hashes[n > 0], END), np.append(n[n > 0], len(bounds) - 1))
            yield _count_rows(LETTERS, *np.unique(_letters([w for w in words if w]), return_counts=True))

    rows = texts.mapInArrow(run, "kind int, key long, n long")
    return rows.groupBy("kind", "key").agg(F.sum("n").alias("n"))


def level(counts: np.ndarray) -> np.ndarray:
    """The quantised logarithm of counts from 1 on; 1 for a count of 1."""
    return np.floor(STEPS * np.log2(counts) + 1e-9).astype(np.int64) + 1


class CountFilter:
    """A Bloom filter in slices: all bits of an n-gram lie in the slice its key names,
    so each slice can be filled by one task. ``data`` has the slices of one ``group``."""

    def __init__(self, bits: int, groups: int = 1):
        self.slices = max(1, math.ceil(bits / SLICE_BITS))
        self.each = math.ceil(self.slices / groups)  # slices of a group
        self.group = 0
        self.data = np.zeros(0, np.uint8)

    def slice_of(self, keys: np.ndarray) -> np.ndarray:
        return keys.view(np.int64) % self.slices

    def group_of(self, keys: np.ndarray) -> np.ndarray:
        return self.slice_of(keys) // self.each

    @staticmethod
    def _bits(keys: np.ndarray, levels: np.ndarray | int, k: int) -> np.ndarray:
        # Not the step by which ``mixed`` salts, or a level would share bits with the next.
        salted = keys + np.asarray(levels).astype(np.uint64) * np.uint64(0xC2B2AE3D27D4EB4F)
        return (mixed(salted, 20 + k) % np.uint64(SLICE_BITS)).astype(np.int64)

    def fill(self, part: np.ndarray, keys: np.ndarray, counts: np.ndarray) -> None:
        """Set the bits of n-grams of one slice, a byte for each bit in ``part``."""
        times = level(counts)
        each = np.repeat(keys.view(np.uint64), times)
        levels = np.arange(len(each)) - np.repeat(np.cumsum(times) - times, times) + 1
        for k in range(HASHES):
            part[self._bits(each, levels, k)] = 1

    def levels(self, keys: np.ndarray) -> np.ndarray:
        """The level of each n-gram, 0 where it isn't in the filter or is of another group."""
        own = self.slice_of(keys) - self.group * self.each
        found, open_, q = np.zeros(len(keys), np.int64), np.flatnonzero((own >= 0) & (own < self.each)), 1
        start = own * SLICE_BITS
        while len(open_):
            for k in range(HASHES):
                bit = start[open_] + self._bits(keys[open_], q, k)
                open_ = open_[(self.data[bit >> 3] >> (bit & 7).astype(np.uint8)) & 1 == 1]
            found[open_] = q
            q += 1
        return found


def _dealt(keys: np.ndarray, counts: np.ndarray, parts: int) -> pa.RecordBatch:
    """N-grams with their counts, one row for each of ``parts``: as bytes they take
    half the room of single rows."""
    at = keys.view(np.int64) % parts
    order = np.argsort(at, kind="stable")
    at, keys, counts = at[order], keys[order], counts[order].astype(np.int64)
    first = np.flatnonzero(np.diff(at, prepend=-1))
    ends = pa.py_buffer(np.append(first, len(at)).astype(np.int32) * 8)
    binary = lambda x: pa.Array.from_buffers(pa.binary(), len(first), [None, ends, pa.py_buffer(x)])
    return pa.RecordBatch.from_arrays([pa.array(at[first]), binary(keys), binary(counts)], ["part", "keys", "counts"])


DEALT = "part long, keys binary, counts binary"


def dealt_words(counts: DataFrame, parts: int) -> DataFrame:
    """``counts`` (key, n) as rows of ``DEALT``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield _dealt(batch.column(0).to_numpy().view(np.uint64), batch.column(1).to_numpy(), parts)

    return counts.select("key", "n").mapInArrow(run, DEALT)


def dealt_pairs(texts: DataFrame, parts: int) -> DataFrame:
    """Adjacent tokens by the key of both, counted within each batch, as rows of ``DEALT``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes, bounds, _, hashes = tokens(batch.column(0))
            yield _dealt(*np.unique(_pairs(np.append(hashes, END)[codes], bounds)[1], return_counts=True), parts)

    return texts.mapInArrow(run, DEALT)


def parts_of(own: CountFilter, grams: int, each: int = SLICE_GRAMS) -> int:
    """Into how many parts to deal ``grams`` n-grams: one for each slice, or more
    where a slice would get more than ``each``."""
    return own.slices * max(1, math.ceil(grams / (own.slices * each)))


def filled_slices(own: CountFilter, dealt: DataFrame, parts: int) -> DataFrame:
    """The slices of ``own`` (slice, bits) with all n-grams of ``dealt`` in them; the
    counts of one n-gram add up. A part's n-grams meet in one task."""

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, held = None, []
        for batch in batches:
            for part, *grams in zip(*(column.to_pylist() for column in batch.columns)):
                if held and part != at:
                    yield slice_row(at, held)
                    held = []
                at = part
                held.append(grams)
        if held:
            yield slice_row(at, held)

    def slice_row(part: int, held: list) -> pa.RecordBatch:
        keys, place = np.unique(np.frombuffer(b"".join(k for k, _ in held), np.uint64), return_inverse=True)
        counts = np.bincount(place, np.frombuffer(b"".join(n for _, n in held), np.int64))
        bits = np.zeros(SLICE_BITS, np.uint8)
        own.fill(bits, keys, counts)
        return packed(part % own.slices, np.packbits(bits, bitorder="little"))

    def packed(at: int, bits: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({"slice": [at], "bits": [bits.tobytes()]})

    def united(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slices: dict[int, np.ndarray] = {}
        for batch in batches:
            for at, bits in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                slices[at] = slices.get(at, np.uint8(0)) | np.frombuffer(bits, np.uint8)
        yield from (packed(at, bits) for at, bits in slices.items())

    schema = "slice long, bits binary"
    slices = dealt.repartition("part").sortWithinPartitions("part").mapInArrow(fill, schema)
    if parts > own.slices:
        slices = slices.repartition("slice").mapInArrow(united, schema)
    return slices


def loaded(own: CountFilter, slices: DataFrame, group: int) -> CountFilter:
    """``own`` with the slices of ``group``, which the driver gets once each."""
    held = copy(own)
    held.group, held.data = group, np.zeros(own.each * SLICE_BITS // 8, np.uint8)
    first = group * own.each
    for row in slices.where(F.col("slice").between(first, first + own.each - 1)).toLocalIterator():
        start = (row.slice - first) * SLICE_BITS // 8
        held.data[start : start + SLICE_BITS // 8] = np.frombuffer(row.bits, np.uint8)
    return held


def filled(own: CountFilter, dealt: DataFrame, parts: int) -> CountFilter:
    """``own``, a filter of one group, with all n-grams of ``dealt`` in it."""
    return loaded(own, filled_slices(own, dealt, parts), 0)


#: The levels of a text's tokens and pairs that lie in a group, a byte each, in their order.
LEVELS = "struct<group: int, words: binary, pairs: binary>"


@dataclass
class LanguageModel:
    words: CountFilter
    pairs: CountFilter
    total: int
    distinct: int
    unknown: float  # the share of tokens left for words never seen
    values: np.ndarray  # the mean count of the words at each level
    grams: np.ndarray  # letter sequences, sorted, and their log10 probabilities
    spelling: np.ndarray
    head: np.ndarray  # hashes of the most frequent words, sorted, and their counts
    head_counts: np.ndarray
    groups: int = 1
    slices: tuple[DataFrame, DataFrame] | None = None  # of both filters, where these have several groups

    def part(self, group: int) -> LanguageModel:
        """The model with one group of slices in its filters, as it goes to the workers."""
        if self.slices is None:
            return self
        words, pairs = (loaded(own, rows, group) for own, rows in zip((self.words, self.pairs), self.slices))
        return replace(self, words=words, pairs=pairs, slices=None)

    def levels(self, texts: pa.Array) -> pa.StructArray:
        """What the filters' group tells of each text, as ``LEVELS``."""
        codes, bounds, _, hashes = tokens(texts)
        keys = np.append(hashes, END)
        pair = _pairs(keys[codes], bounds)[1]
        columns = [pa.array(np.full(len(texts), self.words.group, np.int32))]
        for own, grams, found in (
            (self.words, keys[codes], self.words.levels(keys)[codes]),
            (self.pairs, pair, self.pairs.levels(pair)),
        ):
            inside = own.group_of(grams) == own.group
            ends = np.concatenate([[0], np.cumsum(inside)])[bounds].astype(np.int32)
            data = pa.py_buffer(found[inside].astype(np.uint8))
            columns.append(pa.Array.from_buffers(pa.binary(), len(texts), [None, pa.py_buffer(ends), data]))
        return pa.StructArray.from_arrays(columns, ["group", "words", "pairs"])

    def spelt(self, words: list[bytes]) -> np.ndarray:
        """log10 probability of each word's letters and its end."""
        result = np.zeros(len(words))
        for i, word in enumerate(words):
            grams = _letters([word])[1:]
            at = np.minimum(np.searchsorted(self.grams, grams), len(self.grams) - 1)
            result[i] = np.where(self.grams[at] == grams, self.spelling[at], -math.log10(256) - 1).sum()
        return result

    def score(self, texts: pa.Array, earlier: pa.ListArray) -> dict[str, np.ndarray | list]:
        """For each text: its tokens; how many are among the head and their base
        score; the hashes of the others; and the log10 probability of the text.
        ``earlier`` has the ``LEVELS`` of all groups before the filters' own."""
        codes, bounds, words, hashes = tokens(texts)
        keys = np.append(hashes, END)
        before, pair = _pairs(keys[codes], bounds)
        levels, pair_level = self.words.levels(keys), self.pairs.levels(pair)
        noted = earlier.flatten()
        for group in range(self.groups - 1):
            rows = noted.take(pa.array(np.arange(group, len(noted), self.groups - 1)))
            of_words, of_pairs = (np.frombuffer(b"".join(rows.field(c).to_pylist()), np.uint8) for c in ("words", "pairs"))
            levels[codes[self.words.group_of(keys)[codes] == group]] = of_words
            pair_level[self.pairs.group_of(pair) == group] = of_pairs
        counts = self.values[np.minimum(levels, len(self.values) - 1)]
        single = np.log10(np.maximum(counts, 1e-9) * (1 - self.unknown) / self.total)
        new = np.flatnonzero(levels == 0)
        single[new] = math.log10(self.unknown) + self.spelt([words[i] if i < len(words) else b"" for i in new])
        seen = np.where(pair_level > 0, 2.0 ** ((pair_level - 1) / STEPS), 0)
        place = np.roll(codes, 1)
        place[bounds[:-1]] = -1
        context = np.maximum(counts[place], 1)
        alone = single[codes]
        follow = np.log10(PAIR_WEIGHT * np.minimum(seen / context, 1) + (1 - PAIR_WEIGHT) * 10.0**alone + 1e-300)
        lengths = np.diff(bounds)
        pieces = (lengths + STRETCH - 1) // STRETCH
        first = np.cumsum(pieces) - pieces
        cuts = np.repeat(bounds[:-1], pieces) + (np.arange(pieces.sum()) - np.repeat(first, pieces)) * STRETCH
        a = np.add.reduceat(alone, cuts) + math.log10(1 - KNOWN_SHARE)
        b = np.add.reduceat(follow, cuts) + math.log10(KNOWN_SHARE)
        stretch = np.maximum(a, b) + np.log10(1 + 10.0 ** -np.abs(a - b))
        at = np.minimum(np.searchsorted(self.head, keys), len(self.head) - 1)
        common = self.head[at] == keys
        base = np.where(common, self.base(self.head_counts[at]), 0)
        rare = ~common[codes]
        ends = np.concatenate([[0], np.cumsum(rare)])[bounds]
        return {
            "n_tokens": lengths,
            "n_head": lengths - np.diff(ends),
            "head_score": np.add.reduceat(base[codes], bounds[:-1]),
            "rare": pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(keys[codes[rare]].view(np.int64))),
            "score": np.add.reduceat(stretch, first),
        }

    def base(self, counts):
        return np.log10((counts + 0.5) / (self.total + 0.5 * (self.distinct + 1)))


def fit(texts: DataFrame) -> tuple[LanguageModel, DataFrame]:
    """The model of ``texts`` (one column, not null) and the exact counts of its
    tokens (key, n). A group of the filters and at most ``HEAD`` counts reach the driver."""
    rows = written(word_counts(texts), "word-counts")
    counts = rows.where(F.col("kind") == WORD).select("key", "n")
    total, distinct, once = counts.agg(F.sum("n"), F.count("*"), F.count_if(F.col("n") == 1)).first()
    total = total or 0
    step = F.floor(STEPS * F.log2("n") + 1e-9).cast("int") + 1
    by_level = {q: (mean, n) for q, mean, n in counts.groupBy(step.alias("q")).agg(F.avg("n"), F.count("*")).collect()}
    top = max(by_level, default=0) + 1
    values = np.array([0, *(by_level.get(q, (2 ** ((q - 1) / STEPS), 0))[0] for q in range(1, top + 1))], float)
    words = np.array([by_level.get(q, (0, 0))[1] for q in range(top, 0, -1)])
    lowest = top - int(np.searchsorted(np.cumsum(words), HEAD, side="right")) + 1
    grams, spelling = _spelling(rows.where((F.col("kind") == LETTERS) & (F.col("n") > 1)))
    head = counts.where(step >= lowest).toArrow()
    keys = head["key"].to_numpy().astype(np.int64).view(np.uint64)
    order = np.argsort(keys)
    word_bits, pair_bits = 4 * BITS * distinct, BITS * total
    groups = max(1, math.ceil((word_bits + pair_bits) / (MAX_BYTES * 8)))
    words_held, pairs_held = CountFilter(word_bits, groups), CountFilter(pair_bits, groups)
    word_parts, pair_parts = parts_of(words_held, distinct), parts_of(pairs_held, total)
    slices = (
        filled_slices(words_held, dealt_words(counts, word_parts), word_parts),
        filled_slices(pairs_held, dealt_pairs(texts, pair_parts), pair_parts),
    )
    if groups > 1:
        slices = tuple(written(rows, "ngram-slices") for rows in slices)
    model = LanguageModel(
        words=words_held,
        pairs=pairs_held,
        total=total,
        distinct=distinct,
        unknown=min(0.5, max(once, 1) / max(total, 2)),
        values=values,
        grams=grams,
        spelling=spelling,
        head=keys[order] if len(keys) else np.zeros(1, np.uint64),
        head_counts=head["n"].to_numpy().astype(np.int64)[order] if len(keys) else np.zeros(1, np.int64),
        groups=groups,
        slices=slices,
    )
    return model if groups > 1 else model.part(0), counts


def _spelling(rows: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """log10 probabilities of a letter after three others, for sequences that occur
    more than once."""
    found = rows.select("key", "n").toArrow().sort_by("key")
    grams, n = found["key"].to_numpy().astype(np.int64), found["n"].to_numpy().astype(float)
    if not len(grams):
        return np.zeros(1, np.int64), np.full(1, -3.0)
    _, group = np.unique(grams >> 8, return_inverse=True)
    return grams, np.log10(n / (np.bincount(group, n)[group] + 1))


def _with_levels(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` (doc_id, held_out, text) with the ``LEVELS`` of all groups but the last
    as ``earlier``. Each group takes a pass over the texts."""
    if model.groups == 1:
        return docs.withColumn("earlier", F.lit(None).cast(f"array<{LEVELS}>"))
    docs = docs.withColumn("text_key", F.unhex(F.md5("text")))
    noted = None
    for group in range(model.groups - 1):
        shared = docs.sparkSession.sparkContext.broadcast(model.part(group))
        levels = F.arrow_udf(_levels_of(shared), LEVELS)
        found = written(docs.select("text_key", levels("text").alias("levels")), "ngram-levels")
        shared.destroy()
        noted = found if noted is None else noted.unionByName(found)
    # Rows of one text have the same levels, so the set has one entry for each group.
    noted = noted.groupBy("text_key").agg(F.sort_array(F.collect_set("levels")).alias("earlier"))
    return docs.join(noted, "text_key").drop("text_key")


def _levels_of(shared):
    def levels(texts: pa.Array) -> pa.Array:
        return shared.value.levels(texts)

    return levels


def scored(docs: DataFrame, model: LanguageModel, counts: DataFrame) -> DataFrame:
    """``docs`` (doc_id, text, held_out) with n_tokens, n_known, train_tokens,
    base_score (by exact counts) and score (the model's). Repeated rows each get
    their own result; a null or empty text is one token, its end."""
    texts = _with_levels(docs.select("doc_id", "held_out", clean_text().alias("text")), model)
    shared = docs.sparkSession.sparkContext.broadcast(model.part(model.groups - 1))
    kind = "struct<n_tokens: long, n_head: long, head_score: double, rare: array<long>, score: double>"

    @F.arrow_udf(kind)
    def score(texts: pa.Array, earlier: pa.Array) -> pa.Array:
        found = {k: v if isinstance(v, pa.Array) else pa.array(v) for k, v in shared.value.score(texts, earlier).items()}
        return pa.StructArray.from_arrays(list(found.values()), list(found))

    rows = texts.select("doc_id", "held_out", score("text", "earlier").alias("s")).select("doc_id", "held_out", "s.*")
    rows = written(rows.withColumn("row", F.monotonically_increasing_id()), "text-scores")
    base = lambda c: F.log10((c + 0.5) / (model.total + 0.5 * (model.distinct + 1)))
    rare = rows.select("row", F.explode("rare").alias("key")).groupBy("row", "key").agg(F.count("*").alias("times"))
    rare = rare.join(counts, "key", "left").groupBy("row").agg(
        F.sum(F.when(F.col("n").isNotNull(), F.col("times"))).alias("n_rare"),
        F.sum(F.col("times") * base(F.coalesce("n", F.lit(0)))).alias("rare_score"),
    )
    zero = lambda c: F.coalesce(F.col(c), F.lit(0))
    return rows.join(rare, "row", "left").select(
        "doc_id",
        "held_out",
        "n_tokens",
        (F.col("n_head") + zero("n_rare")).alias("n_known"),
        F.lit(model.total).cast("long").alias("train_tokens"),
        (F.col("head_score") + zero("rare_score")).alias("base_score"),
        "score",
    )


def text_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """The log10 probability of every document, learnt from those where crc32 of the
    id as text leaves another remainder than 1 when divided by 5."""
    held_out = (id_remainder("doc_id") == 1).alias("held_out")
    docs = table(spark, folder, "documents").select("doc_id", "text", held_out)
    model, counts = fit(docs.where(~F.col("held_out")).select(clean_text().alias("text")))
    return scored(docs, model, counts)

"""Benchmark decontamination with spaced seeds.

A seed is a mask over adjacent words: the words at its marked positions are hashed
and the others ignored, so a seed still matches where one of those was replaced.
Seeds of the benchmark items are joined with those of the training texts, and at
each hit the item is laid beside the text and the equal words are counted, those a
few places off too, where words were put in or left out. Of a long item, the words
around the hit count, so a quoted part of it is found.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coursepulse.llm.common import clean_text, table

#: Light enough that an item of 15 words or more, half of them replaced at random
#: places, still has a hit: none of 2000 trials each with 15, 20 and 30 words had none.
SEEDS = ("111", "1101", "1000101", "10001001")

#: Items of fewer words have leaked only if all their words stand in a text.
MIN_WORDS = 9

#: Words of an item that are compared around a hit, at most.
WINDOW = 64

#: Places by which words may be off where others were put in or left out. Such words
#: count if the one before or after is equal too.
SHIFTS = (-2, -1, 1, 2)

#: Words on both sides of a hit that a comparison may look at.
AROUND = WINDOW + max(SHIFTS) + 1

#: Places of a text that are searched together, so what is held at once doesn't grow
#: with a text's length.
PIECE = 1024

#: An item has leaked if this share of its words, or of a window of them, stands in a text.
MIN_OVERLAP = 0.5

#: Characters of benchmark text in one broadcast, which holds the words once and one
#: short row for each seed. A larger benchmark is matched in several blocks.
BLOCK_CHARS = 4_000_000


def _words(text: Column) -> Column:
    return F.filter(F.split(F.lower(text), r"[ \t-\r]+"), lambda w: w != "")


def _seeds(rows: DataFrame, seeds: tuple[str, ...], at: str, places: str = "sequence(0, size(words) - 1)") -> DataFrame:
    """A row for each seed at each of the ``places`` in ``words``: its hash ``seed`` and first word ``at``."""
    hashes = [
        F.when(
            F.size("words") >= F.col(at) + len(seed),
            F.xxhash64(F.lit(seed), *(F.expr(f"get(words, {at} + {i})") for i, used in enumerate(seed) if used == "1")),
        )
        for seed in seeds
    ]
    places = rows.where(F.size("words") > 0).withColumn(at, F.explode(F.expr(places)))
    return places.withColumn("seed", F.explode(F.array(*hashes)))


def _pieces(texts: DataFrame, around: int) -> DataFrame:
    """Cuts ``words`` into pieces. Each stands for ``PIECE`` places of the text, from
    ``first`` to ``last`` in its own words, and has ``around`` more words on both sides."""
    begin = lambda k: F.greatest(k * PIECE - around, F.lit(0))
    piece = lambda k: F.struct(
        F.slice("words", begin(k) + 1, F.lit(PIECE + 2 * around)).alias("words"),
        (k * PIECE - begin(k)).alias("first"),
        (F.least((k + 1) * PIECE, F.size("words")) - 1 - begin(k)).alias("last"),
    )
    numbers = F.expr(f"sequence(0, int((size(words) - 1) div {PIECE}))")
    return texts.select("doc_id", "text_key", F.explode(F.transform(numbers, piece)).alias("piece")).select("doc_id", "text_key", "piece.*")


def _near_hit(hits: DataFrame) -> DataFrame:
    """``hits`` (item_at, doc_at) with only those words of ``words`` and ``item`` that are
    compared, and one more on both sides: places from ``low`` to ``high`` of ``item``."""
    low = F.greatest(F.lit(0), F.least(F.col("item_at") - WINDOW // 2, F.size("item") - WINDOW))
    begin, doc_begin = F.greatest(low - 1, F.lit(0)), F.greatest(F.col("doc_at") - AROUND, F.lit(0))
    return hits.select(
        "doc_id",
        "text_key",
        "item_id",
        F.size("item").alias("item_words"),
        F.slice("item", begin + 1, F.lit(WINDOW + 2)).alias("item"),
        F.slice("words", doc_begin + 1, F.lit(2 * AROUND + 1)).alias("words"),
        (F.col("item_at") - begin).alias("item_at"),
        (F.col("doc_at") - doc_begin).alias("doc_at"),
        (low - begin).alias("low"),
        (F.least(low + WINDOW, F.size("item")) - 1 - begin).alias("high"),
    )


def _equal_words() -> Column:
    """How many words of ``item`` from ``low`` to ``high`` stand in ``words`` around a hit."""
    word = lambda i, shift=0: f"get(words, doc_at - item_at + {i} + {shift}) <=> get(item, {i})"
    inside = lambda i: f"{i} between 0 and size(item) - 1"
    moved = " or ".join(
        f"({word('i', d)} and (({inside('i - 1')} and {word('i - 1', d)}) or ({inside('i + 1')} and {word('i + 1', d)})))"
        for d in SHIFTS
    )
    moved = f"(item_words >= {MIN_WORDS} and ({moved}))"
    return F.expr(f"size(filter(sequence(low, high), i -> {word('i')} or {moved}))")


def leaked_items(
    docs: DataFrame,
    benchmark: DataFrame,
    min_overlap: float = MIN_OVERLAP,
    seeds: tuple[str, ...] = SEEDS,
    least_words: int = 1,
) -> DataFrame:
    """The benchmark items (item_id, text) that stand in texts of ``docs`` (doc_id,
    text): doc_id, text_key, item_id, item_words, equal_words and overlap, the share of
    equal words among those compared, at most ``WINDOW``.

    Words are compared in lower case. Items of fewer than ``least_words`` words never match.
    Repeated rows give one result, as do rows without an id that share a text.
    """
    size = benchmark.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = max(1, math.ceil(size / BLOCK_CHARS))
    items = benchmark.select("item_id", _words(clean_text()).alias("words"), F.xxhash64("text").alias("hash"))
    items = items.where(F.size("words") >= max(least_words, 1))
    # Items too short for the lightest seed are seeds by themselves.
    least = min(seed.count("1") for seed in seeds)
    tiny = sorted(r[0] for r in items.select(F.size("words")).where(F.size("words").between(1, least - 1)).distinct().collect())
    whole = tuple("1" * n for n in tiny)
    texts = docs.select("doc_id", F.xxhash64(clean_text()).alias("text_key"), F.split(F.lower(clean_text()), r"[ \t-\r]+").alias("words"))
    texts = _pieces(texts, max(AROUND, *map(len, seeds)))
    found = None
    for block in range(blocks):
        own = items.where(F.pmod("hash", F.lit(blocks)) == block)
        probes = _seeds(own, seeds, "item_at")
        for seed in whole:
            probes = probes.unionByName(_seeds(own.where(F.size("words") == len(seed)), (seed,), "item_at"))
        probes = probes.select("seed", "item_id", "item_at", "hash")
        wordings = own.select("hash", F.col("words").alias("item")).dropDuplicates(["hash"])
        hits = _seeds(texts, seeds + whole, "doc_at", "sequence(first, last)").join(F.broadcast(probes), "seed").join(F.broadcast(wordings), "hash")
        part = _near_hit(hits).select("doc_id", "text_key", "item_id", "item_words", _equal_words().alias("equal_words"))
        found = part if found is None else found.unionByName(part)
    best = found.groupBy("doc_id", "text_key", "item_id").agg(F.max("item_words").alias("item_words"), F.max("equal_words").alias("equal_words"))
    best = best.withColumn("overlap", F.col("equal_words") / F.least("item_words", F.lit(WINDOW)))
    return best.where(F.col("overlap") >= F.when(F.col("item_words") < MIN_WORDS, 1.0).otherwise(min_overlap))


def without_leaks(docs: DataFrame, benchmark: DataFrame, least_words: int = 1) -> DataFrame:
    """``docs`` without the rows in whose text a benchmark item of ``least_words`` words
    or more stands."""
    leaked = leaked_items(docs, benchmark, least_words=least_words).select("text_key").distinct()
    doc = F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("doc")
    rows = docs.select(F.xxhash64(clean_text()).alias("text_key"), doc)
    return rows.join(leaked, "text_key", "left_anti").select("doc.*")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with every benchmark item it holds."""
    found = leaked_items(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    return found.drop("text_key")

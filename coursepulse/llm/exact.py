"""Exact deduplication by naming blocks of text with integers.

Texts are cut into blocks of a fixed number of bytes, and each distinct block gets
an integer name. Then the names of adjacent blocks are paired and the distinct
pairs named in turn, until each text has a single name. Equal texts get equal
names and different texts different ones: no step relies on a hash.

Only the first step moves texts; from then on a block is one integer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coursepulse.llm.common import clean_text, table, written

BLOCK_BYTES = 4096


def _named(rows: DataFrame, *key: str) -> DataFrame:
    """Gives rows with the same key the same ``name``: the smallest ``place`` among them.

    Names come from one row per key, aggregated before the shuffle, and are joined
    back, so a key that many rows share doesn't gather in one task.
    """
    names = rows.groupBy(*key).agg(F.min("place").alias("name"))
    return rows.join(names, list(key))


def named_texts(texts: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """One row for each row of ``texts`` (columns ``text``, not null, and ``about``,
    any struct to carry along): about, row, blocks and name. Two texts are equal
    when both their numbers of blocks and their names are."""
    last = f"int((greatest(octet_length(text), 1) - 1) div {block_bytes})"
    cut = f"transform(sequence(0, {last}), i -> substring(cast(text as binary), i * {block_bytes} + 1, {block_bytes}))"
    blocks = (
        texts.withColumn("row", F.monotonically_increasing_id())
        .select("row", "about", F.expr(f"{last} + 1").alias("blocks"), F.posexplode(F.expr(cut)).alias("at", "block"))
        .withColumn("about", F.when(F.col("at") == 0, F.col("about")))
        .withColumn("place", F.monotonically_increasing_id())
    )
    first = written(_named(blocks, "block").drop("block"), "block-names")
    heads = first.where("at = 0").select("row", "about", "blocks", "name")
    most = first.agg(F.max("blocks")).first()[0] or 1
    if most == 1:
        return heads
    level = first.where("blocks > 1").select("row", "at", "place", "name")
    while most > 1:
        pairs = level.groupBy("row", F.expr("at div 2").cast("int").alias("at")).agg(
            F.min(F.when(F.col("at") % 2 == 0, F.col("name"))).alias("left"),
            F.coalesce(F.min(F.when(F.col("at") % 2 == 1, F.col("name"))), F.lit(-1)).alias("right"),
            F.min("place").alias("place"),
        )
        level = written(_named(pairs, "left", "right").drop("left", "right"), "pair-names")
        most = (most + 1) // 2
    whole = level.select("row", F.col("name").alias("whole"))
    return heads.join(whole, "row", "left").withColumn("name", F.coalesce("whole", "name")).drop("whole")


def exact_classes(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """One row for each row of ``docs`` (doc_id, text): doc_id, keep_id (the largest
    doc_id with the same text), group_size, kept, text_sha256 and text_key (a 64-bit hash).

    A null text equals an empty one. Exactly one row of each group is kept, also
    where rows repeat the largest doc_id; a null doc_id is smaller than any other.
    """
    text = clean_text()
    about = F.struct("doc_id", F.sha2(text.cast("binary"), 256).alias("sha"), F.xxhash64(text).alias("text_key"))
    named = named_texts(docs.select(text.alias("text"), about.alias("about")), block_bytes)
    named = named.select("row", "about.*", "blocks", "name")
    groups = named.groupBy("blocks", "name").agg(
        F.max(F.struct("doc_id", "row")).alias("best"), F.count("*").alias("group_size")
    )
    return named.join(groups, ["blocks", "name"]).select(
        "doc_id",
        F.col("best.doc_id").alias("keep_id"),
        "group_size",
        (F.col("row") == F.col("best.row")).alias("kept"),
        F.col("sha").alias("text_sha256"),
        "text_key",
    )


def select_kept(docs: DataFrame, verdicts: DataFrame) -> DataFrame:
    """The rows of ``docs`` that ``verdicts`` (doc_id, text_key, kept; one for each
    row) keeps, with all their columns. Rows are told apart by doc_id and text; of
    rows that repeat both, one stays."""
    key = ["id", "text_key"]
    id_ = F.coalesce(F.col("doc_id").cast("string"), F.lit("")).alias("id")
    doc = F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("doc")
    rows = docs.select(id_, F.xxhash64(clean_text()).alias("text_key"), doc)
    found = verdicts.groupBy(id_, "text_key").agg(F.count("*").alias("rows"), F.max("kept").alias("kept"))
    found = written(found.where("kept"), "kept-rows")
    kept = rows.join(found.where("rows = 1").select(*key), key, "left_semi").select("doc.*")
    repeated = found.where("rows > 1").select(*key)
    if repeated.isEmpty():
        return kept
    single = rows.join(repeated, key, "left_semi").groupBy(*key).agg(F.first("doc").alias("doc"))
    return kept.unionByName(single.select("doc.*"))


def duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """The exact-copy group of every document."""
    return exact_classes(table(spark, folder, "documents"))

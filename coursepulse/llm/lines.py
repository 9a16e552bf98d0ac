"""Removal of lines that many documents share.

The keys of all lines seen so far are held with the number of documents that have
them, as sorted runs in levels. A new batch is merged against the runs by key to
find lines seen before, then becomes a run of its own. When a level is full, its
runs are compacted into one run of the next level, so there are only a few runs
to merge with, and each key is rewritten once a level.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coursepulse.llm.common import clean_text, table, text_bytes, written
from coursepulse.session import scratch_path

#: Batches that the documents of one folder are dealt into.
BATCHES = 4


def _key(line: bytes) -> bytes:
    """A 128-bit digest of a line without white space at its ends, in lower case
    (ASCII only for both); b"" for a blank line."""
    line = line.strip().lower()
    return hashlib.md5(line, usedforsecurity=False).digest() if line else b""


def line_keys(docs: DataFrame, min_chars: int = 1) -> DataFrame:
    """The distinct line keys of each row of ``docs`` (text): ``text_key`` names the
    text, ``key`` a line of at least ``min_chars`` code points."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, keys = [], []
            for name, text in zip(batch.column(0).to_pylist(), text_bytes(batch.column(1))):
                lines = {x.strip().lower() for x in text.split(b"\n")}
                found = {_key(x) for x in lines if x and (min_chars <= 1 or len(x.decode()) >= min_chars)}
                texts += [name] * len(found)
                keys += found
            yield pa.RecordBatch.from_pydict({"text_key": pa.array(texts, pa.int64()), "key": pa.array(keys, pa.binary())})

    return docs.select(F.xxhash64(clean_text()), clean_text()).mapInArrow(run, "text_key long, key binary")


class LineRuns:
    """Levelled sorted runs of (key, documents). ``fan`` runs of a level are
    compacted into one of the next."""

    def __init__(self, spark: SparkSession, fan: int = 3):
        self.spark, self.fan = spark, fan
        self.folder = scratch_path(spark, "line-runs")
        self.levels: list[list[str]] = [[]]
        self.written = 0

    def _write(self, rows: DataFrame, level: int) -> None:
        path = f"{self.folder}/{level}-{self.written}"
        self.written += 1
        rows.groupBy("key").agg(F.sum("documents").alias("documents")).sortWithinPartitions("key").write.parquet(path)
        while len(self.levels) <= level:
            self.levels.append([])
        self.levels[level].append(path)
        if len(self.levels[level]) >= self.fan:
            full, self.levels[level] = self.levels[level], []
            self._write(self.spark.read.parquet(*full), level + 1)

    def seen(self) -> DataFrame:
        """The documents of each key over all runs."""
        paths = [p for level in self.levels for p in level]
        if not paths:
            return self.spark.createDataFrame([], "key binary, documents long")
        return self.spark.read.parquet(*paths).groupBy("key").agg(F.sum("documents").alias("documents"))

    def new(self, keys: DataFrame, min_documents: int = 1) -> DataFrame:
        """The rows of ``keys`` whose key fewer than ``min_documents`` earlier
        documents have."""
        return keys.join(self.seen().where(F.col("documents") >= min_documents), "key", "left_anti")

    def add(self, keys: DataFrame) -> None:
        """Add a batch: one row for each document and distinct key of it."""
        self._write(keys.select("key", F.lit(1).cast("long").alias("documents")), 0)


def drop_lines(docs: DataFrame, keys: DataFrame, common: DataFrame) -> DataFrame:
    """``docs`` without the lines whose key is in ``common``: doc_id, n_lines,
    n_dropped and the remaining text, ``kept_text``.

    ``keys`` are the ``line_keys`` of the same documents. A null or empty text is
    one empty line, which always stays. Texts whose ``text_key`` is equal share
    one list of keys to drop; since every key in it is common, that is right even
    for different texts.
    """
    drops = keys.join(common.select("key"), "key", "left_semi").groupBy("text_key").agg(F.collect_set("key").alias("drops"))
    rows = docs.select("doc_id", clean_text().alias("text"), F.xxhash64(clean_text()).alias("text_key"))
    kind = docs.select("doc_id").schema[0].dataType
    schema = f"doc_id {kind.simpleString()}, n_lines long, n_dropped long, kept_text string"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_lines, n_dropped, kept = [], [], []
            for text, drop in zip(text_bytes(batch.column(1)), batch.column(2).to_pylist()):
                lines, drop = text.split(b"\n"), set(drop or ())
                stay = [x for x in lines if _key(x) not in drop] if drop else lines
                n_lines.append(len(lines))
                n_dropped.append(len(lines) - len(stay))
                kept.append(b"\n".join(stay) if drop else text)
            columns = [batch.column(0), pa.array(n_lines), pa.array(n_dropped), pa.array(kept, pa.binary()).cast(pa.string())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_lines", "n_dropped", "kept_text"])

    return rows.join(drops, "text_key", "left").select("doc_id", "text", "drops").mapInArrow(run, schema)


def documents_without_common_lines(spark: SparkSession, folder: str, min_documents: int = 10) -> DataFrame:
    """Every document with the number of its lines, how many of them at least
    ``min_documents`` documents have, and a digest of the text without these."""
    docs = table(spark, folder, "documents")
    keys = written(line_keys(docs).withColumn("batch", F.spark_partition_id() % BATCHES), "line-keys")
    runs = LineRuns(spark)
    for batch in range(BATCHES):
        runs.add(runs.new(keys.where(F.col("batch") == batch), min_documents))
    common = runs.seen().where(F.col("documents") >= min_documents)
    found = drop_lines(docs, keys, common)
    return found.select("doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256"))

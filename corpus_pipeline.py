"""From raw documents to packed training sequences.

Each stage takes (spark, docs, folder) and returns the documents it keeps, with all
their columns; the last one returns where each piece of a document lies in the
training sequences. ``folder`` holds the labels and the benchmark. ``run`` writes
each stage's result to the shared folder, so a stage starts from files.

Null and empty texts pass the filters as ordinary documents; of all rows with an
empty text, exact deduplication keeps one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from coursepulse.llm import exact, leaks, near, packing, toxicity
from coursepulse.llm.common import ENCODE_BYTES, prepare_text, table, tokenizer_path, written


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents more likely ordinary than toxic."""
    return toxicity.without_toxic(docs, table(spark, folder, "labels"))


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group with the same text, the one with the largest id."""
    prepare_text(spark)
    return exact.select_kept(docs, exact.exact_classes(docs))


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group linked by a similarity of 0.8 or more."""
    prepare_text(spark)
    return near.without_near_copies(docs)


#: An answer like "yes" or "in 1912" stands in many texts that quote no benchmark.
LEAST_ITEM_WORDS = 5


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no benchmark item of ``LEAST_ITEM_WORDS`` words or more."""
    return leaks.without_leaks(docs, table(spark, folder, "benchmark"), LEAST_ITEM_WORDS)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The pieces of the training sequences, with their ids."""
    prepare_text(spark, ENCODE_BYTES)
    return packing.pack_documents(docs, tokenizer_path())


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_copies),
    ("near_dedup", drop_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, folder), name.replace("_", "-"))
    return docs

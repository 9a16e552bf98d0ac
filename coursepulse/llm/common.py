"""What the text operators share: session settings, table paths, row wrapping."""

from __future__ import annotations

import os

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coursepulse.session import prepare, scratch_path

#: Rows and bytes in one Arrow batch. Long documents make the second bound count.
BATCH_ROWS = 2500
BATCH_BYTES = 3 << 20
#: Encoding repeats less work in larger batches, and needs little memory beside them.
ENCODE_BYTES = 8 << 20

BYTE_BPE = "byte_bpe_50k.json"


def prepare_text(spark: SparkSession, batch_bytes: int = BATCH_BYTES) -> SparkSession:
    """Session settings for text jobs: Arrow batches of a bounded size."""
    prepare(spark)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(BATCH_ROWS))
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(batch_bytes))
    return spark


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return prepare_text(spark).read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def written(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written to the shared folder and read back: later steps read the
    files, whichever executors are lost meanwhile."""
    path = scratch_path(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def tokenizer_path(folder: str | None = None, name: str = BYTE_BPE) -> str:
    """A tokenizer file in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def id_remainder(doc_id: Column | str, divisor: int = 5) -> Column:
    """crc32 of the id as text, modulo ``divisor``; a null id counts as ''."""
    column = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    return F.crc32(F.coalesce(column.cast("string"), F.lit("")).cast("binary")) % divisor


def clean_text(column: str = "text") -> Column:
    return F.coalesce(F.col(column), F.lit(""))


def text_bytes(texts: pa.Array) -> list[bytes]:
    """The UTF-8 bytes of each text of an Arrow array without nulls."""
    return texts.cast(pa.binary()).to_pylist()

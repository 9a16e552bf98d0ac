"""Token ids as binary files with keyed access.

Documents are encoded, sorted by their ids and written as shards. A shard is two
files in the shared folder: ``<number>.ids``, the ids of its documents one after
the other as little-endian unsigned integers, and ``<number>.index``, which maps a
document key to where its ids lie through a minimal perfect hash, so a lookup
takes the same time in a shard of any size.
"""

from __future__ import annotations

import io
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coursepulse.llm.common import ENCODE_BYTES, prepare_text, table, tokenizer_path
from coursepulse.llm.perfect_hash import PerfectHash
from coursepulse.llm.tokens import encoder
from coursepulse.session import scratch_path

SHARDS = "shard int, path string, documents long, tokens long"
RECORDS = "doc_id long, start long, n_tokens long, ids_crc32 long"


def _filesystem(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path if "://" in path or path.startswith("file:") else f"file://{path}")


def _commit(store: fs.FileSystem, name: str, attempt: str) -> None:
    """Give a finished file its name. A repeated task writes the same bytes, so
    it doesn't matter which attempt's file stays."""
    store.move(f"{name}.{attempt}", name)


class ShardWriter:
    def __init__(self, path: str, width: int):
        self.store, self.path = _filesystem(path)
        self.kind, self.attempt = np.dtype(f"<u{width}"), uuid.uuid4().hex
        self.store.create_dir(self.path.rpartition("/")[0], recursive=True)
        self.out = self.store.open_output_stream(f"{self.path}.ids.{self.attempt}")
        self.keys: list[pa.Array] = []
        self.lengths: list[np.ndarray] = []

    def add(self, keys: pa.Array, ids: np.ndarray, lengths: np.ndarray) -> None:
        self.out.write(ids.astype(self.kind).tobytes())
        self.keys.append(keys)
        self.lengths.append(lengths)

    def close(self) -> tuple[int, int]:
        """Write the index; returns the shard's documents and tokens."""
        self.out.close()
        keys = pa.chunked_array(self.keys, pa.int64()).combine_chunks()
        null = keys.is_null().to_numpy(zero_copy_only=False)
        values = keys.fill_null(0).to_numpy()
        known = np.flatnonzero(~null)
        distinct, first = np.unique(values[known], return_index=True)
        index = PerfectHash.build(distinct)
        records = np.zeros(len(distinct), np.int64)
        records[index.find(distinct)] = known[first]
        ends = np.concatenate([[0], np.cumsum(np.concatenate([np.zeros(0, np.int64), *self.lengths]))]).astype(np.int64)
        with self.store.open_output_stream(f"{self.path}.index.{self.attempt}") as out:
            held = io.BytesIO()
            np.savez(
                held, keys=values, null=null, bounds=ends, records=records, width=self.kind.itemsize, **index.arrays
            )
            out.write(held.getvalue())
        for kind in ("ids", "index"):
            _commit(self.store, f"{self.path}.{kind}", self.attempt)
        return len(keys), int(ends[-1])


class Shard:
    """Reads one shard's documents by key or by their place in it."""

    def __init__(self, path: str):
        self.store, self.path = _filesystem(path)
        with self.store.open_input_file(f"{self.path}.index") as f:
            held = np.load(io.BytesIO(f.read()))
            self.arrays = {name: held[name] for name in held.files}
        self.bounds, self.width = self.arrays["bounds"], int(self.arrays["width"])
        self.index = PerfectHash({k: self.arrays[k] for k in ("words", "sizes", "ranks", "rest", "prints")})
        self.payload = self.store.open_input_file(f"{self.path}.ids")

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The first record of each key, -1 for unknown keys; records that repeat
        a key follow it."""
        slots = self.index.find(np.asarray(keys, np.int64))
        if not len(self.arrays["records"]):
            return slots
        return np.where(slots >= 0, self.arrays["records"][slots], -1)

    def ids(self, record: int) -> np.ndarray:
        start, end = (int(self.bounds[record + i]) * self.width for i in (0, 1))
        self.payload.seek(start)
        return np.frombuffer(self.payload.read(end - start), f"<u{self.width}")


def write_shards(docs: DataFrame, tokenizer: str, folder: str, end_id: int = 0, width: int = 2) -> list:
    """Write the ids of ``docs`` (doc_id, text) in ascending doc_id order, each
    document followed by ``end_id``; returns one row for each shard, columns as in
    ``SHARDS``.

    ``width`` is the size of an id in bytes; 2 holds vocabularies up to 65,536.
    A null or empty text is the end id alone. Documents without an id come first
    and can only be read by place; rows that repeat an id are all written.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, writer = encoder(tokenizer).encode, None
        shard = TaskContext.get().partitionId()
        path = f"{folder}/{shard:06d}"
        for batch in batches:
            if not len(batch):
                continue
            writer = writer or ShardWriter(path, width)
            ids, bounds = encode(batch.column(1))
            if len(ids) and int(ids.max()) >= 1 << 8 * width:
                raise ValueError(f"an id of {ids.max()} does not fit in {width} bytes")
            writer.add(batch.column(0), np.insert(ids, bounds[1:], end_id), np.diff(bounds) + 1)
        if writer:
            documents, tokens = writer.close()
            yield pa.RecordBatch.from_pylist(
                [{"shard": shard, "path": path, "documents": documents, "tokens": tokens}],
                pa.schema([("shard", pa.int32()), ("path", pa.string()), ("documents", pa.int64()), ("tokens", pa.int64())]),
            )

    ordered = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).repartitionByRange("doc_id")
    return sorted(ordered.sortWithinPartitions("doc_id").mapInArrow(run, SHARDS).collect())


def read_shards(spark: SparkSession, shards: list) -> DataFrame:
    """One row for each document of the shards, read from their files: where its
    ids start among all, how many they are and their checksum (as unsigned 32-bit
    integers)."""
    total, placed = 0, []
    for shard in shards:
        placed.append((shard.path, total))
        total += shard.tokens

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, base in zip(*(column.to_pylist() for column in batch.columns)):
                yield _records(Shard(path), base)

    frame = spark.createDataFrame(placed, "path string, base long")
    return frame.repartition(max(1, len(placed)), "path").mapInArrow(run, RECORDS)


def _records(shard: Shard, base: int) -> pa.RecordBatch:
    keys, null = shard.arrays["keys"], shard.arrays["null"]
    place = np.where(null, np.arange(len(shard)), shard.find(keys))
    repeats = np.arange(len(shard)) - place  # rows with the same id lie side by side
    if (place < 0).any() or (keys[place] != keys).any() or (repeats < 0).any():
        raise ValueError(f"the index of {shard.path} does not lead to its documents")
    place = place + repeats
    sums = [zlib.crc32(shard.ids(int(i)).astype("<u4").tobytes()) for i in place]
    return pa.RecordBatch.from_pydict(
        {
            "doc_id": pa.array(keys, pa.int64(), mask=null),
            "start": pa.array(base + shard.bounds[place]),
            "n_tokens": pa.array(np.diff(shard.bounds)[place]),
            "ids_crc32": pa.array(sums, pa.int64()),
        }
    )


def indexed_token_files(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write the documents' ids to indexed shards in the shared folder and read
    every document back through the index."""
    docs = table(spark, folder, "documents")
    prepare_text(spark, ENCODE_BYTES)
    shards = write_shards(docs, tokenizer_path(tokenizer_dir), scratch_path(spark, "token-ids"))
    return read_shards(spark, shards)

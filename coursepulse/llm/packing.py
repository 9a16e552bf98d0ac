"""Packs tokenised examples into training sequences of a fixed length.

Each sequence has three limits at once: tokens, segments and tokens that bear
loss. An example's part is a vector of these three, and the part with the largest
dot product with what is left of the sequence goes in next, so a sequence with
many tokens but few segments left takes long parts. Where no whole part fits,
the best one is cut. What remains at the end of a partition is cut into sequences
whose lengths are powers of two, which need no padding.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coursepulse.llm.common import ENCODE_BYTES, prepare_text, table, tokenizer_path
from coursepulse.llm.tokens import encoder

PIECES = (
    "doc_id long, start long, length long, ids binary, loss_tokens long, doc_tokens long, sequence_id long, offset long"
)


@dataclass(frozen=True)
class Limits:
    """What one sequence may hold."""

    tokens: int = 2048
    segments: int = 512
    loss_tokens: int = 2048

    def __post_init__(self):
        if min(self.tokens, self.segments, self.loss_tokens) < 1:
            raise ValueError("every limit must be at least 1")


class Packer:
    """Packs (key, ids, loss) examples; ``emit`` gets each placed piece as
    (key, start, ids, loss tokens, document tokens, sequence, offset). ``pool``
    bounds the parts that wait for a place."""

    def __init__(self, limits: Limits, emit: Callable[..., None], pool: int = 512, first_sequence: int = 0):
        self.limits, self.emit, self.pool = limits, emit, pool
        self.sequence = first_sequence
        self.parts: list[tuple] = []  # key, start, ids, loss mask or None, document tokens

    def add(self, key, ids: np.ndarray, loss: np.ndarray | None = None) -> None:
        """``loss`` marks the tokens that bear loss; without it all do."""
        most, start = self.limits.tokens, 0
        if loss is None and self.limits.loss_tokens >= most:  # full sequences of one document
            while len(ids) - start >= most:
                self.emit(key, start, ids[start : start + most], most, len(ids), self.sequence, 0)
                self.sequence += 1
                start += most
        if start < len(ids):
            self.parts.append((key, start, ids[start:], None if loss is None else loss[start:], len(ids)))
        if len(self.parts) >= self.pool:
            self._fill(self.pool // 2)

    def close(self) -> None:
        self._fill(0)

    def _fill(self, leave: int) -> None:
        """Fill sequences until at most ``leave`` parts wait; with 0, all are placed."""
        top = np.array([self.limits.tokens, self.limits.segments, self.limits.loss_tokens], float)
        parts = self.parts
        sizes = np.array([self._size(p) for p in parts], float).reshape(-1, 3)
        alive = np.ones(len(parts), bool)
        while alive.sum() > leave:
            target = self.limits.tokens
            if leave == 0 and (rest := int(sizes[alive, 0].sum())) < target:
                target = 1 << (rest.bit_length() - 1)
            room, offset = np.array([target, top[1], top[2]], float), 0
            while room.min() >= 1 and alive.any():
                fits = alive & (sizes <= room).all(axis=1)
                among = np.flatnonzero(fits if fits.any() else alive)
                best = among[np.argmax((sizes[among] / top) @ (room / top))]
                key, start, ids, loss, whole = parts[best]
                n = len(ids) if fits[best] else self._cut(ids, loss, room)
                if n == 0:
                    break
                bearing = n if loss is None else int(loss[:n].sum())
                self.emit(key, start, ids[:n], bearing, whole, self.sequence, offset)
                offset += n
                room -= (n, 1, bearing)
                if n == len(ids):
                    alive[best] = False
                else:
                    parts[best] = (key, start + n, ids[n:], None if loss is None else loss[n:], whole)
                    sizes[best] = self._size(parts[best])
            self.sequence += 1
        self.parts = [p for p, a in zip(parts, alive) if a]

    @staticmethod
    def _size(part: tuple) -> tuple[int, int, int]:
        ids, loss = part[2], part[3]
        return len(ids), 1, len(ids) if loss is None else int(loss.sum())

    @staticmethod
    def _cut(ids: np.ndarray, loss: np.ndarray | None, room: np.ndarray) -> int:
        """The longest beginning of a part that keeps within ``room``."""
        if loss is None:
            return int(min(len(ids), room[0], room[2]))
        return int(min(room[0], np.searchsorted(np.cumsum(loss), room[2], side="right")))


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int = 1, limits: Limits = Limits()) -> DataFrame:
    """Tokenise ``docs`` (doc_id, text) and pack them, partition by partition,
    without a shuffle; columns as in ``PIECES``, ``ids`` being little-endian
    unsigned 32-bit integers.

    Each document ends with ``end_id``, so a null or empty text is that one id.
    All tokens bear loss. Repeated rows and null ids are packed like any other
    row. Sequence ids are unique over partitions, not dense.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, rows = encoder(tokenizer).encode, []
        packer = Packer(limits, lambda *row: rows.append(row), first_sequence=TaskContext.get().partitionId() << 33)
        for batch in batches:
            ids, bounds = encode(batch.column(1))
            for i, doc_id in enumerate(batch.column(0).to_pylist()):
                packer.add(doc_id, np.append(ids[bounds[i] : bounds[i + 1]], np.uint32(end_id)))
                if len(rows) >= 4096:
                    yield _pieces(rows)
                    rows.clear()
        packer.close()
        yield _pieces(rows)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, PIECES)


def _pieces(rows: list[tuple]) -> pa.RecordBatch:
    key, start, ids, loss, whole, sequence, offset = zip(*rows) if rows else ([],) * 7
    longs = lambda values: pa.array(values, pa.int64())
    columns = {
        "doc_id": longs(key),
        "start": longs(start),
        "length": longs([len(x) for x in ids]),
        "ids": pa.array([x.astype("<u4").tobytes() for x in ids], pa.binary()),
        "loss_tokens": longs(loss),
        "doc_tokens": longs(whole),
        "sequence_id": longs(sequence),
        "offset": longs(offset),
    }
    return pa.RecordBatch.from_pydict(columns)


def packed_documents(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where each piece of each document lies in the packed sequences, with a
    checksum of its ids."""
    docs = table(spark, folder, "documents")
    prepare_text(spark, ENCODE_BYTES)
    pieces = pack_documents(docs, tokenizer_path(tokenizer_dir))
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )

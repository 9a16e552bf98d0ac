"""Formats conversations as training examples with a loss mask on the assistant's text.

A conversation is rendered whole, with a marker before each turn, between its role
and text, and after it, and encoded once with offsets. The character spans of the
assistant's texts and of the tokens are both sorted, so a binary search finds the
tokens that bear loss. Markers are tokens of their own, so no token reaches over
the end of a text.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coursepulse.llm.common import clean_text, prepare_text, tokenizer_path

TURN, SAYS, END = "<|turn|>", "<|says|>", "<|end|>"
_TURNS = re.compile(re.escape(TURN) + "(.*?)" + re.escape(SAYS) + "(.*?)" + re.escape(END), re.DOTALL)

#: A conversation longer than this many characters is given in several parts, cut between turns.
PART_CHARS = 1_000_000

FORMATTED = "part int, text string, ids array<int>, starts array<int>, ends array<int>, loss array<boolean>"
DIGESTS = "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"


def escaped(text: str) -> str:
    """``text`` without the beginning of a marker: "<|" gets a backslash between
    its signs, and one more where there are some already."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescaped(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def render(turns: list[tuple[str, str]], loss_role: str = "assistant") -> tuple[str, np.ndarray]:
    """The rendered (role, text) turns, and the start and end of each text that bears loss."""
    parts, spans, at = [], [], 0
    for role, text in turns:
        head, body = f"{TURN}{escaped(role)}{SAYS}", escaped(text)
        if role == loss_role:
            spans.append((at + len(head), at + len(head) + len(body)))
        parts += (head, body, END)
        at += len(head) + len(body) + len(END)
    return "".join(parts), np.array(spans, np.int64).reshape(-1, 2)


def loss_mask(starts: np.ndarray, ends: np.ndarray, spans: np.ndarray) -> np.ndarray:
    """Which tokens (sorted character spans) overlap one of the sorted ``spans``."""
    if not len(spans):
        return np.zeros(len(starts), bool)
    at = np.searchsorted(spans[:, 1], starts, side="right")
    inside = at < len(spans)
    return inside & (spans[np.minimum(at, len(spans) - 1), 0] < ends)


_tokenizers: dict = {}


def _chat_tokenizer(path: str):
    if path not in _tokenizers:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import AddedToken, Tokenizer, processors

        tokenizer = Tokenizer.from_file(path)
        tokenizer.post_processor = processors.ByteLevel(trim_offsets=False)
        tokenizer.add_special_tokens([AddedToken(x, special=True, normalized=False) for x in (TURN, SAYS, END)])
        _tokenizers[path] = tokenizer
    return _tokenizers[path]


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """(conversation, part number, turns) from rows in order of conversation and turn."""
    turns, size, part, current = [], 0, 0, None
    for batch in batches:
        for conv, role, text in zip(*(c.to_pylist() for c in batch.columns)):
            if turns and (conv != current or size > PART_CHARS):
                yield current, part, turns
                part = part + 1 if conv == current else 0
                turns, size = [], 0
            current = conv
            turns.append((role, text))
            size += len(text)
    if turns:
        yield current, part, turns


def format_conversations(conversations: DataFrame, tokenizer: str, loss_role: str = "assistant") -> DataFrame:
    """Format ``conversations`` (conv_id, turn, role, text): conv_id and the columns
    of ``FORMATTED``. ids, starts, ends and loss have one entry for each token.

    A null role or text is an empty one; rows without a conv_id form one
    conversation. Turns with the same number, repeated rows too, all stay, ordered
    by role and text. Rows come in order of conversation and part within each
    partition, and a conversation lies in one partition. It is read as a stream,
    so its length doesn't matter for memory.
    """
    rows = conversations.select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), clean_text().alias("text")
    )
    ordered = rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    kind = conversations.select("conv_id").schema[0].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, held, size = _chat_tokenizer(tokenizer), [], 0
        key_type = None

        def encoded() -> pa.RecordBatch:
            found = encoder.encode_batch([x[2] for x in held], add_special_tokens=False)
            columns = {k: [] for k in ("ids", "starts", "ends", "loss")}
            for (_, _, _, spans), x in zip(held, found):
                offsets = np.array(x.offsets, np.int32).reshape(-1, 2)
                columns["ids"].append(x.ids)
                columns["starts"].append(offsets[:, 0])
                columns["ends"].append(offsets[:, 1])
                columns["loss"].append(loss_mask(offsets[:, 0], offsets[:, 1], spans))
            kinds = {"loss": pa.bool_()}
            lists = {k: pa.array(v, pa.list_(kinds.get(k, pa.int32()))) for k, v in columns.items()}
            first = {
                "conv_id": pa.array([x[0] for x in held], key_type),
                "part": pa.array([x[1] for x in held], pa.int32()),
                "text": pa.array([x[2] for x in held], pa.string()),
            }
            return pa.RecordBatch.from_pydict(first | lists)

        def kept(stream):
            nonlocal key_type
            for batch in stream:
                key_type = batch.column(0).type
                yield batch

        for conv, part, turns in _parts(kept(batches)):
            text, spans = render(turns, loss_role)
            held.append((conv, part, text, spans))
            size += len(text)
            if size > PART_CHARS:
                yield encoded()
                held, size = [], 0
        if held:
            yield encoded()

    return ordered.select("conv_id", "role", "text").mapInArrow(run, f"conv_id {kind}, {FORMATTED}")


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """What the formatted rows hold, one row for each conversation: its turns, and
    the text under the loss mask."""
    kind = formatted.select("conv_id").schema[0].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state = None, None
        for batch in batches:
            done = []
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                if state is None or row[0] != current:
                    if state:
                        done.append((current, *state.row()))
                    current, state = row[0], _Digest()
                state.add(*row[1:])
            if done:
                yield _digest_rows(done, batch.column(0).type)
            key_type = batch.column(0).type
        if state:
            yield _digest_rows([(current, *state.row())], key_type)

    columns = formatted.select("conv_id", "text", "starts", "ends", "loss")
    return columns.mapInArrow(run, f"conv_id {kind}, {DIGESTS}")


class _Digest:
    def __init__(self):
        self.turns, self.chars, self.loss_chars = 0, 0, 0
        self.all, self.loss = hashlib.sha256(), hashlib.sha256()

    def add(self, text: str, starts: list[int], ends: list[int], loss: list[bool]) -> None:
        self.chars += len(text)
        for role, said in _TURNS.findall(text):
            self.turns += 1
            self.all.update(f"{unescaped(role)}\n{unescaped(said)}\n".encode())
        under = np.array(loss, bool)
        first, last = np.array(starts, np.int64)[under], np.array(ends, np.int64)[under]
        if len(first):
            breaks = np.flatnonzero(first[1:] > last[:-1]) + 1
            for a, b in zip(first[np.r_[0, breaks]], last[np.r_[breaks - 1, len(last) - 1]]):
                said = unescaped(text[a:b])
                self.loss_chars += len(said)
                self.loss.update(said.encode())

    def row(self) -> tuple:
        return self.turns, self.all.hexdigest(), self.loss_chars, self.loss.hexdigest(), self.chars


def _digest_rows(rows: list[tuple], key_type: pa.DataType) -> pa.RecordBatch:
    kinds = [key_type, pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)


def formatted_conversations(conversations: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Format all conversations and report what can be read back from the result."""
    prepare_text(conversations.sparkSession)
    return conversation_digests(format_conversations(conversations, tokenizer_path(tokenizer_dir)))

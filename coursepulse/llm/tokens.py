"""Encoding of many texts with a byte-level BPE tokenizer.

Such a tokenizer never joins what stands before a single space, or before a line
feed, with what follows, so a text's ids are those of its first word followed by
those of each " word" or "\\nword". Every distinct word of a batch is encoded once
and its ids are remembered, which is faster than encoding the texts.
"""

from __future__ import annotations

import os
import re
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_SPACES = r"\s\x0b\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}"
#: A space beside other white space, where a text can't be cut at each space.
_SPACE_RUN = f" [{_SPACES}]|[{_SPACES}] "
_LONE_SPACE = re.compile(r"(?<=\S) (?=\S)")
#: The end of a line, where a space is put in so that texts are cut there too.
_LINE_END = f"([^{_SPACES}])\n"

#: Words given to the tokenizer at once. Each result takes far more memory than its ids.
_ENCODE_WORDS = 2048


def _pieces(texts: pa.Array) -> pa.Array:
    """Each text's words. Only texts with a space beside other white space are split
    one by one, as Python's strings take much memory."""
    runs = pc.match_substring_regex(texts, _SPACE_RUN)
    plain = texts.filter(pc.invert(runs))
    pieces = pc.split_pattern(pc.replace_substring_regex(plain, _LINE_END, "\\1 \n"), " ")
    if len(plain) == len(texts):
        return pieces
    split = pa.array([_LONE_SPACE.split(t) for t in texts.filter(runs).to_pylist()], pieces.type)
    order = np.argsort(runs.to_numpy(zero_copy_only=False), kind="stable")
    return pa.concat_arrays([pieces, split]).take(pa.array(np.argsort(order)))


def _binaries(lists: list[list[int]]) -> pa.LargeBinaryArray:
    """Each list as native unsigned 32-bit integers."""
    ends = np.cumsum([0, *map(len, lists)], dtype=np.int64)
    data = np.fromiter(chain.from_iterable(lists), np.uint32, int(ends[-1]))
    return pa.Array.from_buffers(pa.large_binary(), len(lists), [None, pa.py_buffer(ends * 4), pa.py_buffer(data)])


class WordEncoder:
    """Holds a tokenizer and the ids of up to ``memo`` words of at most 64 characters,
    or of the last batch's words if these are more.

    They are Arrow arrays, which hold far more words in the same memory than Python
    objects do, so fewer words are encoded again."""

    def __init__(self, path: str, memo: int = 500_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text
        self._known, self._known_ids = pa.array([], pa.large_string()), _binaries([])
        self._limit = memo
        self._ends = pa.concat_arrays([_binaries([[]]), self._encoded([".", ","])])

    def _encoded(self, texts: list[str]) -> pa.LargeBinaryArray:
        """Ids of each text, as native unsigned 32-bit integers."""
        found = [_binaries([])]
        for i in range(0, len(texts), _ENCODE_WORDS):
            part = self._tokenizer.encode_batch_fast(texts[i : i + _ENCODE_WORDS], add_special_tokens=False)
            found.append(_binaries([x.ids for x in part]))
        return pa.concat_arrays(found)

    def _words(self, words: pa.Array) -> pa.LargeBinaryArray:
        """Ids of each word with a space before it, unless it begins with a line feed."""
        words = words.cast(pa.large_string())
        # A full stop or comma after a letter or digit is a token of its own.
        ended = pc.match_substring_regex(words, r"[\pL\pN][.,]$")
        coded = pc.if_else(ended, pc.ascii_rtrim(words, ".,"), words).dictionary_encode()
        stems = coded.dictionary
        places = pc.index_in(stems, value_set=self._known)
        unknown = places.is_null()
        new = stems.filter(unknown)
        strings = new.to_numpy(zero_copy_only=False).tolist()  # much faster than to_pylist
        fresh = self._encoded([w if w[:1] == "\n" else " " + w for w in strings])
        places = pc.replace_with_mask(places, unknown, pa.array(len(self._known) + np.arange(len(new)), pa.int32()))
        ids = pa.concat_arrays([self._known_ids, fresh]).take(places)
        if len(self._known) + len(new) > self._limit:
            self._known, self._known_ids = self._known[:0], self._known_ids[:0]
            new, fresh = stems, ids
        short = pc.less_equal(pc.utf8_length(new), 64)
        self._known = pa.concat_arrays([self._known, new.filter(short)])
        self._known_ids = pa.concat_arrays([self._known_ids, fresh.filter(short)])
        end = pc.if_else(ended, pc.if_else(pc.ends_with(words, "."), 1, 2), 0)
        return pc.binary_join_element_wise(ids.take(coded.indices), self._ends.take(end), self._ends[0])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts, and where each text's ids begin (one more entry
        than texts). A null text has no ids."""
        if not len(texts):
            return np.zeros(0, np.uint32), np.zeros(1, np.int64)
        pa.default_memory_pool().release_unused()  # of the last batch; a worker lives long
        texts = pc.fill_null(texts, "")
        pieces = _pieces(texts)
        bounds = pieces.offsets.to_numpy().astype(np.int64)
        words = pieces.values[bounds[0] : bounds[-1]]
        bounds = bounds - bounds[0]
        coded = words.dictionary_encode()
        codes = coded.indices.to_numpy().copy()
        first = words.take(pa.array(bounds[:-1])).to_pylist()  # without a space before them
        codes[bounds[:-1]] = len(coded.dictionary) + np.arange(len(first))
        parts = pa.concat_arrays([self._words(coded.dictionary), self._encoded(first)])
        placed = parts.take(pa.array(codes))
        _, ends, data = placed.buffers()
        ids = np.frombuffer(data, np.uint32) if data and data.size else np.zeros(0, np.uint32)
        at = np.frombuffer(ends, np.int64)[: len(codes) + 1] // 4
        return ids[: at[-1]], at[bounds]


_encoders: dict[str, WordEncoder] = {}


def encoder(path: str) -> WordEncoder:
    """This process's encoder for a tokenizer file; it outlives a task."""
    if path not in _encoders:
        _encoders[path] = WordEncoder(path)
    return _encoders[path]

"""Words of many texts at once, as hashes."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash


def tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, list[bytes], np.ndarray]:
    """The texts' words as places in a list of distinct ones, each text followed by
    -1; where texts begin; the distinct words; and their hashes. A-Z count as a-z."""
    lists = pc.ascii_split_whitespace(pc.ascii_lower(pc.fill_null(texts, "")))
    bounds = lists.offsets.to_numpy().astype(np.int64)
    coded = lists.values[bounds[0] : bounds[-1]].dictionary_encode()
    words = coded.dictionary.cast(pa.binary()).to_pylist()
    codes = coded.indices.to_numpy().astype(np.int64)
    bounds = bounds - bounds[0]
    if b"" in words:  # beside white space at the ends of a text
        real = codes != words.index(b"")
        bounds = np.concatenate([[0], np.cumsum(real)])[bounds]
        codes = codes[real]
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    codes = np.insert(codes, bounds[1:], -1)
    return codes, bounds + np.arange(len(bounds)), words, hashes

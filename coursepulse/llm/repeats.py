"""Periodic runs: stretches of a text that repeat the same words over and over.

A run of period q is made of words that equal those q places further on. Such a run
holds an aligned block of about q words (a power of two) that occurs again q words
later. So each repeated block asks the suffix array where it occurs next, in the
window that its length allows; these places are evenly spaced, and a few of them
suffice as candidate periods. Each candidate is then extended in both directions,
word for word, so every run found is exact and none is missed.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coursepulse.llm.common import clean_text, table
from coursepulse.llm.word_index import WordIndex

#: A run has at least so many words, and its period at least so many times.
LEAST_WORDS, LEAST_TIMES = 24, 3
BLOCK = 8
#: Words of texts that are searched together; a longer text is searched alone.
GROUP = 1 << 18


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The words of all texts, parted by ASCII white space, and where each text begins."""
    lists = pc.ascii_split_whitespace(texts)
    bounds = lists.offsets.to_numpy().astype(np.int64)
    words = lists.values[bounds[0] : bounds[-1]]
    real = pc.not_equal(words, "").to_numpy(zero_copy_only=False)  # '' stands for white space at an end
    return words.filter(pa.array(real)), np.concatenate([[0], np.cumsum(real)])[bounds - bounds[0]]


def _candidates(index: WordIndex) -> tuple[np.ndarray, np.ndarray]:
    """Places and periods to try there."""
    length, at, low, size = (
        np.concatenate(c) for c in zip(*((np.full(len(b[1]), b[0]), *b[1:]) for b in index.blocks))
    )
    if not len(at):
        return at, at
    tree, starts = index.tree(), index.starts
    low = np.searchsorted(index.repeated, low)
    high = low + size
    before = lambda limit: tree.below(low, high, np.searchsorted(starts, limit))
    found = []
    # Periods shorter than a block: the next occurrence is one period away.
    following = before(at + 1)
    short = (length == BLOCK) & (following < size)
    found.append((at[short], starts[tree.smallest(low[short], high[short], following[short])] - at[short]))
    # Periods of one to two blocks: the occurrences in that window are evenly spaced.
    head, tail = before(at + length), before(at + 2 * length)
    some = tail > head
    at, length, low, high, head, tail = (c[some] for c in (at, length, low, high, head, tail))
    first, last = (starts[tree.smallest(low, high, k)] for k in (head, tail - 1))
    found += [(at, first - at), (at, last - at)]
    # Of three or more, the block repeats itself with their distance. Where that ends on
    # either side here must match where it ends there, which leaves two periods.
    many = tail - head > 2
    at, first, last, gaps = at[many], first[many], last[many], (tail - head - 1)[many]
    step = (last - first) // gaps
    apart = first - at
    found.append((at, apart + index.behind(at, at + step) - index.behind(first, first + step)))
    found.append((at, apart + index.ahead(first, first + step) - index.ahead(at, at + step)))
    at, period = (np.concatenate(c) for c in zip(*found))
    return at[period > 0], period[period > 0]


def find_runs(words: np.ndarray, least_words: int = LEAST_WORDS, least_times: int = LEAST_TIMES) -> np.ndarray:
    """The runs in ``words`` (as for ``WordIndex``): rows of start, length and period,
    sorted. Each has its smallest period and can't be extended."""
    if least_words < LEAST_WORDS or least_times < LEAST_TIMES:
        raise ValueError(f"shorter runs than {LEAST_WORDS} words or {LEAST_TIMES} times aren't all found")
    index = WordIndex(words, BLOCK)
    if not index.blocks:
        return np.zeros((0, 3), np.int64)
    at, period = _candidates(index)
    at, period = np.unique(np.column_stack([at, period]), axis=0).T if len(at) else (at, period)
    inside = at + period < len(words)
    at, period = at[inside], period[inside]
    back = index.behind(at, at + period)
    length = back + index.ahead(at, at + period) + period
    runs = np.column_stack([at - back, length, period])[length >= np.maximum(least_words, least_times * period)]
    runs = np.unique(runs, axis=0)
    # The same stretch was also found with multiples of its period.
    runs = runs[np.concatenate([[True], (runs[1:, :2] != runs[:-1, :2]).any(axis=1)])[: len(runs)]]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _groups(bounds: np.ndarray) -> Iterator[tuple[int, int]]:
    start = 0
    while start < len(bounds) - 1:
        end = max(start + 1, int(np.searchsorted(bounds, bounds[start] + GROUP, side="right")) - 1)
        yield start, end
        start = end


def runs_of_texts(words: pa.Array, bounds: np.ndarray, **least: int) -> tuple[np.ndarray, np.ndarray]:
    """The text of each run and the runs, with starts counted from that text's first word."""
    coded = words.dictionary_encode()
    codes, distinct = coded.indices.to_numpy().astype(np.int64) + 1, len(coded.dictionary) + 1
    owners, found = [], []
    for start, end in _groups(bounds):
        own = bounds[start : end + 1] - bounds[start]
        text = np.repeat(np.arange(end - start), np.diff(own))
        marked = np.insert(text * distinct + codes[bounds[start] : bounds[end]], own[1:], np.arange(end - start) * distinct)
        runs = find_runs(marked, **least)
        begins = own[:-1] + np.arange(end - start)
        owner = np.searchsorted(begins, runs[:, 0], side="right") - 1
        owners.append(owner + start)
        found.append(runs - np.column_stack([begins[owner], np.zeros((len(runs), 2), np.int64)]))
    none = np.zeros(0, np.int64), np.zeros((0, 3), np.int64)
    return np.concatenate([none[0], *owners]), np.concatenate([none[1], *found])


RUN = "struct<start:long,length:long,period:long>"


def periodic_runs(docs: DataFrame, least_words: int = LEAST_WORDS, least_times: int = LEAST_TIMES) -> DataFrame:
    """One row for each row of ``docs`` (doc_id, text): doc_id, ``n_words``, its ``runs``
    by start and period, the ``strongest`` one (most repetitions; of equals the first,
    then the shortest period; null without runs), and ``collapsed``: the text's words
    joined by a space, each run reduced to its first period.

    Words are parted by ASCII white space and compared exactly. A null text counts as
    empty; without words there are no runs. Each text is searched whole, in one task.
    """
    kind = docs.select("doc_id").schema[0].dataType.simpleString()
    run_type = pa.struct([(c, pa.int64()) for c in ("start", "length", "period")])
    least = {"least_words": least_words, "least_times": least_times}

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, bounds = split_words(batch.column(1))
            owner, runs = runs_of_texts(words, bounds, **least)
            ends = np.zeros(len(words) + 1, np.int64)
            begins = bounds[owner] + runs[:, 0]
            np.add.at(ends, begins + runs[:, 2], 1)
            np.add.at(ends, begins + runs[:, 1], -1)
            keep = np.cumsum(ends[:-1]) == 0
            left = np.concatenate([[0], np.cumsum(keep)])[bounds].astype(np.int32)
            collapsed = pc.binary_join(pa.ListArray.from_arrays(left, words.filter(pa.array(keep))), " ")
            offsets = np.searchsorted(owner, np.arange(len(batch) + 1))
            fields = pa.StructArray.from_arrays([pa.array(c) for c in np.ascontiguousarray(runs.T)], fields=list(run_type))
            strongest = [None] * len(batch)
            for i in np.unique(owner):
                own = runs[offsets[i] : offsets[i + 1]].tolist()
                strongest[i] = dict(zip(("start", "length", "period"), max(own, key=lambda r: (Fraction(r[1], r[2]), -r[0], -r[2]))))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array(np.diff(bounds)),
                    pa.ListArray.from_arrays(offsets.astype(np.int32), fields),
                    pa.array(strongest, run_type),
                    collapsed,
                ],
                ["doc_id", "n_words", "runs", "strongest", "collapsed"],
            )

    schema = f"doc_id {kind}, n_words long, runs array<{RUN}>, strongest {RUN}, collapsed string"
    return docs.select("doc_id", clean_text().alias("text")).mapInArrow(search, schema)


def run_digests(docs: DataFrame) -> DataFrame:
    """The runs of each document in short: their number, the strongest one with its
    number of repetitions in thousandths, and hashes of all runs and of the collapsed text."""
    line = lambda r: F.concat_ws(",", r["start"], r["length"], r["period"])
    lines = F.array_join(F.transform("runs", lambda r: F.concat(line(r), F.lit("\n"))), "")
    return periodic_runs(docs).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "strongest.*",
        F.expr("strongest.length * 1000 div strongest.period").alias("exponent_milli"),
        F.sha2(lines, 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )

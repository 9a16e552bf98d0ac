"""Near-duplicates by MinHash bands and odd sketches.

A text is the set of its distinct runs of five words. Texts with the same set are
one node from the start. Bands of MinHash values name candidates, which share a
bucket. There, odd sketches tell how similar two sets are: each of a set's smallest
hashes flips a bit of a bitmap, so the bits that differ between two bitmaps count
the hashes that only one set has. Pairs well above the threshold are reported only
where they join groups not yet linked, so a bucket of copies gives a tree of links
and not all pairs. Of pairs near the threshold, a bucket with many first reports the
closest one of each row. Every reported pair is then compared on its full sets. Where
that rejects a pair which joined two groups, or pairs near the threshold were left, the
bucket is compared again, with all pairs between rows not truly linked by then, until
every link that holds a group together is true.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coursepulse.llm.common import clean_text, table, written
from coursepulse.llm.components import components
from coursepulse.llm.exact import select_kept
from coursepulse.llm.perfect_hash import mixed
from coursepulse.llm.words import tokens
from coursepulse.operators.key_filter import key_bits, possible, slot

WORDS = 5
#: A pair of similarity 0.8 shares no band with probability (1 - 0.8**4)**20, 3 in 100,000.
BANDS, ROWS = 20, 4
#: Bits of a sketch, and hashes in it at most, by expectation.
BITS, SAMPLE = 2048, 1024
#: Rows of a bucket that one comparison holds. Larger buckets are compared block by block,
#: after their rows have been linked to a few of them, the pivots.
BLOCK = 4096
PIVOTS = 8
#: Pairs near the threshold that a bucket reports at once, for each of its rows.
CLOSE = 4
#: Pairs go on from so many times the estimate's error below the threshold.
MARGIN = 1.5

_random = np.random.default_rng(20)
_FACTORS = _random.integers(0, 2**31, BANDS * ROWS, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_SHIFTS = _random.integers(0, 2**32, BANDS * ROWS, dtype=np.uint32)


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """For each text the sorted distinct hashes of its runs of ``WORDS`` words; a
    shorter text is one run, and one without words has none."""
    codes, bounds, _, hashes = tokens(texts)
    keys = np.append(hashes, np.uint64(0))[codes]
    runs = np.zeros(max(len(keys) - WORDS + 1, 0), np.uint64)
    for i in range(WORDS):
        runs = mixed(runs + keys[i : i + len(runs)], i)
    for start, end in zip(bounds[:-1], bounds[1:] - 1):
        if end - start >= WORDS:
            yield np.unique(runs[start : end - WORDS + 1])
        else:
            short = np.zeros(min(end - start, 1), np.uint64)
            for key in keys[start:end]:
                short = mixed(short + key, int(end - start) + 100)
            yield short


def _bands(shingles: np.ndarray) -> np.ndarray:
    least = np.full(BANDS * ROWS, 2**32 - 1, np.uint32)
    low = (shingles >> np.uint64(32)).astype(np.uint32)
    for start in range(0, len(low), 1 << 14):
        values = low[start : start + (1 << 14)] * _FACTORS[:, None] + _SHIFTS[:, None]
        least = np.minimum(least, values.min(axis=1))
    keys = np.arange(BANDS).astype(np.uint64)
    for row in least.reshape(BANDS, ROWS).T:
        keys = mixed(keys + row, 50)
    return keys


def _sketches(shingles: np.ndarray) -> tuple[int, np.ndarray, list[int]]:
    """The halvings that bring the set down to ``SAMPLE`` hashes, and the bitmaps and
    sizes of its sample after these and one more. Sets that are similar enough
    differ by one halving at most."""
    halved = max(0, math.ceil(math.log2(max(len(shingles), 1) / SAMPLE)))
    maps, sizes = [], []
    for more in (0, 1):
        sample = shingles[: np.searchsorted(shingles, np.uint64((1 << (64 - halved - more)) - 1), side="right")]
        flips = np.bincount((mixed(sample, 90) % np.uint64(BITS)).astype(np.int64), minlength=BITS) & 1
        maps.append(np.packbits(flips.astype(np.uint8)))
        sizes.append(len(sample))
    return halved, np.concatenate(maps), sizes


SIGNATURE = "n_shingles long, node binary, bands array<long>, halved int, sketch binary, sizes array<int>"


def signatures(docs: DataFrame) -> DataFrame:
    """doc_id, text_key and the columns of ``SIGNATURE`` for each row of ``docs``.
    Equal sets have the same ``node``; it is null for an empty set."""
    kind = docs.select("doc_id").schema[0].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for shingles in shingle_sets(batch.column(2)):
                node = hashlib.md5(shingles.tobytes(), usedforsecurity=False).digest() if len(shingles) else None
                halved, sketch, sizes = _sketches(shingles)
                rows.append((len(shingles), node, _bands(shingles).view(np.int64), halved, sketch.tobytes(), sizes))
            kinds = [pa.int64(), pa.binary(), pa.list_(pa.int64()), pa.int32(), pa.binary(), pa.list_(pa.int32())]
            made = [pa.array(list(c), k) for c, k in zip(zip(*rows) if rows else ([],) * 6, kinds)]
            names = ["doc_id", "text_key", "n_shingles", "node", "bands", "halved", "sketch", "sizes"]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), *made], names)

    rows = docs.select("doc_id", F.xxhash64(clean_text()).alias("text_key"), clean_text().alias("text"))
    return rows.mapInArrow(run, f"doc_id {kind}, text_key long, {SIGNATURE}")


class Bucket:
    """Candidates of one bucket, one row each: nodes, band keys, sketches, the ``group`` of
    rows known to be linked, and whether a row is ``settled``, which means linked with
    all other settled ones already."""

    def __init__(self, rows: pa.Table):
        n, whole = len(rows), rows.combine_chunks()
        numbers = lambda c: whole[c].combine_chunks().flatten().to_numpy().reshape(n, -1).astype(np.int64)
        self.nodes, self.band = whole["node"].to_pylist(), int(whole["band"][0].as_py())
        self.bands, self.sizes, self.halved = numbers("bands"), numbers("sizes"), whole["halved"].to_numpy()
        self.maps = np.frombuffer(b"".join(whole["sketch"].to_pylist()), np.uint64).reshape(n, 2, -1)
        self.settled = whole["settled"].to_numpy()
        self.group = whole["label"].combine_chunks().dictionary_encode().indices.to_numpy().astype(np.int64)
        self.group[np.isin(self.group, self.group[self.settled])] = n
        self.unlike = whole["unlike"].to_pylist()

    def similar(self, i: int, rows: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
        """Estimated similarity of row i to other ``rows``, and how far it may be off."""
        both = np.maximum(self.halved[i], self.halved[rows])
        one, two = both - self.halved[i], both - self.halved[rows]
        near = (one <= 1) & (two <= 1)
        one, two = np.minimum(one, 1), np.minimum(two, 1)
        differ = np.bitwise_count(self.maps[i][one] ^ self.maps[rows, two]).sum(axis=1).astype(float)
        apart = -BITS / 2 * np.log(np.maximum(1 - 2 * differ / BITS, 1e-3))
        total = (self.sizes[i][one] + self.sizes[rows, two]).astype(float)
        found = np.where(near, (total - apart) / (total + apart), -1)
        spread = np.maximum(BITS / 4 * (np.exp(4 * apart / BITS) - 1) - apart, 1)
        noise = spread * (2 * total / (total + apart) ** 2) ** 2
        sampled = np.where(both > 0, least * (1 - least) * 2 / np.maximum(total, 1), 0)
        return found, 4 * np.sqrt(noise + sampled)

    def compared(self, i: int, rows: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
        """As ``similar``; pairs known to be below the threshold are never similar."""
        found, off = self.similar(i, rows, least)
        if self.unlike[i]:
            known = set(self.unlike[i])
            found = np.where([self.nodes[j] in known for j in rows], -np.inf, found)
        return found, off

    def links(self, least: float, every: bool) -> Iterator[tuple]:
        """Pairs to confirm; whether each joins two groups because it is surely similar;
        and whether pairs near the threshold are left, of which there are none with
        ``every``. Rows already in one group aren't compared any more. Where an estimate
        of a row was wrong, none of its pairs counts as sure."""
        group, close = self.group.copy(), []
        doubted = np.array([bool(u) for u in self.unlike])
        small = np.min_scalar_type(len(group))  # there may be very many close pairs
        for i in range(len(group) - 1):
            rows = np.flatnonzero(group[i + 1 :] != group[i]) + i + 1
            if not len(rows):
                continue
            found, off = self.compared(i, rows, least)
            sure = (found >= least + off) & ~doubted[rows] & ~doubted[i]
            for j in rows[sure]:
                if group[i] != group[j]:
                    group[group == group[j]] = group[i]
                    yield self.nodes[i], self.nodes[j], True, False
            near = (found >= least - MARGIN * off) & ~sure
            close.append((i, rows[near].astype(small), found[near].astype(np.float16)))
        apart = []
        for i, others, found in close:
            # a pair that shares an earlier band is looked at there
            earlier = (self.bands[others, : self.band] == self.bands[i, : self.band]).any(axis=1)
            open_ = (group[others] != group[i]) & ~earlier
            if open_.any():
                apart.append((i, others[open_], found[open_]))
        left = not every and sum(len(others) for _, others, _ in apart) > CLOSE * len(group)
        for i, others, found in apart:
            for j in others[[found.argmax()]] if left else others:
                yield self.nodes[i], self.nodes[j], False, left

    def attached(self, least: float) -> tuple[list[tuple], list[tuple]]:
        """With the pivots as the first, settled rows: the links that hold their largest
        group together, and each other row surely similar to one of it, with that one."""
        pivots = int(self.settled.sum())
        group, tree, sure = np.arange(pivots), [], []
        for i in range(pivots):
            found, off = self.similar(i, np.arange(len(self.nodes)), least)
            sure.append((found >= least + off) | (np.arange(len(found)) == i))
            for j in np.flatnonzero(sure[i][:pivots]):
                if group[i] != group[j]:
                    group[group == group[j]] = group[i]
                    tree.append((i, j))
        main = group == np.bincount(group).argmax()
        near = np.array(sure)[main, pivots:]
        names = [self.nodes[i] for i in np.flatnonzero(main)]
        rows = [(self.nodes[pivots + k], names[near[:, k].argmax()]) for k in np.flatnonzero(near.any(axis=0))]
        return [(self.nodes[i], self.nodes[j]) for i, j in tree if main[i]], rows


CELL = ["bucket", "i", "j"]


def _cells(members: DataFrame, sketches: DataFrame) -> DataFrame:
    """The rows of each cell (``CELL``) side by side in one partition, settled ones first."""
    if "unlike" not in members.columns:
        members = members.withColumn("unlike", F.lit(None).cast("array<binary>")).withColumn("label", F.col("node"))
    used = possible(sketches, ["node"], key_bits(members.select(slot("node").alias("slot"))))
    rows = members.join(used, "node").repartition(*CELL).sortWithinPartitions(*CELL, F.desc("settled"), "node")
    return rows.select(*CELL, "band", "node", "settled", "bands", "halved", "sketch", "sizes", "unlike", "label")


def _buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[tuple, Bucket]]:
    """One cell at a time, with its key; cells of a single row are left out."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        cells = np.column_stack([batch.column(i).to_numpy() for i in (0, 1, 2)])
        cuts = np.flatnonzero((cells[1:] != cells[:-1]).any(axis=1)) + 1
        for start, end in zip([0, *cuts], [*cuts, len(batch)]):
            if start == end:
                continue
            if held and tuple(cells[start]) != last:
                if sum(map(len, held)) > 1:
                    yield last, Bucket(pa.Table.from_batches(held))
                held = []
            last = tuple(cells[start])
            held.append(batch.slice(start, end - start))
    if sum(map(len, held)) > 1:
        yield last, Bucket(pa.Table.from_batches(held))


def _pivot_links(large: DataFrame, sketches: DataFrame, least: float, block: int) -> DataFrame:
    """Links the rows of large buckets (node, band, bucket, n) to pivots: bucket, a (the
    node), b (the pivot), and ``tree`` for links between pivots. Every block of a bucket
    meets the same pivots, so no task gets a whole bucket."""
    blocks = F.ceil(F.col("n") / block).cast("int")
    own = large.select(
        "node", "band", "bucket", F.pmod(F.xxhash64("node"), blocks).cast("int").alias("i"), F.lit(-1).alias("j"), F.lit(False).alias("settled")
    )
    slot = F.pmod(F.xxhash64("node", F.lit(1)), F.lit(PIVOTS))
    pivots = large.groupBy("bucket", "band", "n", slot.alias("slot")).agg(F.min("node").alias("node"))
    pivots = pivots.select(
        "node", "band", "bucket", F.explode(F.sequence(F.lit(0), blocks - 1)).alias("i"), F.lit(-1).alias("j"), F.lit(True).alias("settled")
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (bucket, i, _), rows in _buckets(batches):
            tree, found = rows.attached(least)
            tree = tree if i == 0 else []
            yield _link_rows([(int(bucket), x, y, True) for x, y in tree] + [(int(bucket), x, y, False) for x, y in found], PIVOT_LINK)

    return _cells(own.unionByName(pivots), sketches).mapInArrow(run, "bucket long, a binary, b binary, tree boolean")


def similar_links(nodes: DataFrame, signed: DataFrame, docs: DataFrame, percent: int, block: int = BLOCK) -> DataFrame:
    """Pairs (a, b) of ``nodes`` (one row for each node of ``signed``, the signatures)
    with a similarity of ``percent`` or more, all groups of similar nodes being connected.

    In a bucket of more than ``block`` rows, most copies of one text are settled by a
    link to a pivot. Only the other rows are compared with the whole bucket.
    """
    least = percent / 100
    keys = nodes.select("node", F.posexplode("bands").alias("band", "bucket"))
    crowded = written(keys.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1"), "buckets")
    members = written(keys.join(crowded, "bucket"), "bucket-rows")
    # sketches are long, and most nodes share no bucket
    sketches = signed.where("node is not null").select("node", "bands", "halved", "sketch", "sizes")
    sketches = possible(sketches, ["node"], key_bits(members.select(slot("node").alias("slot"))))
    sketches = written(sketches.dropDuplicates(["node"]), "sketches")
    whole = [F.lit(False).alias("settled"), F.lit(0).alias("i"), F.lit(0).alias("j")]
    cells = members.where(F.col("n") <= block).select("node", "band", "bucket", *whole)
    links = None
    if not crowded.where(F.col("n") > block).isEmpty():
        large = members.where(F.col("n") > block)
        tried = written(_pivot_links(large, sketches, least, block), "pivot-links")
        links = written(confirmed(_pairs(tried), nodes, docs, percent), "true-pivot-links")
        cells = cells.unionByName(_open_cells(large, _settled(tried, links), block))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: list[tuple] = []
        for cell, rows in _buckets(batches):
            for link in rows.links(least, every):
                found.append((*map(int, cell), *link))
                if len(found) == 10_000:
                    yield _link_rows(found, LINK)
                    found = []
        yield _link_rows(found, LINK)

    refuted, seen, every = None, None, False
    while True:
        tried = _cells(cells, sketches).mapInArrow(run, "bucket long, i int, j int, a binary, b binary, joins boolean, left boolean")
        tried = written(tried, "pairs")
        new = _pairs(tried) if seen is None else _pairs(tried).join(seen, ["a", "b"], "left_anti")
        true = written(confirmed(new, nodes, docs, percent), "true-pairs")
        links = true if links is None else links.unionByName(true)
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        wrong = written(tried.where("joins").join(both, ["a", "b"], "left_anti").select(*CELL, "a", "b"), "refuted-pairs")
        unfinished = wrong.select(*CELL).unionByName(tried.where("left").select(*CELL))
        if unfinished.isEmpty():
            return links.distinct()
        refuted = wrong if refuted is None else refuted.unionByName(wrong)
        seen = _pairs(tried) if seen is None else seen.unionByName(_pairs(tried))
        unlike = refuted.select(F.col("a").alias("node"), F.col("b").alias("other"))
        unlike = unlike.unionByName(unlike.select(F.col("other").alias("node"), F.col("node").alias("other")))
        unlike = unlike.groupBy("node").agg(F.collect_set("other").alias("unlike"))
        if not every:
            cells = cells.join(components(links), "node", "left").withColumn("label", F.coalesce("label", "node"))
        again = cells.select(*CELL, "node", "band", "settled", "label").join(unfinished.distinct(), CELL, "left_semi")
        cells, every = written(again.join(unlike, "node", "left"), "cells"), True


def _pairs(links: DataFrame) -> DataFrame:
    return links.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def _settled(tried: DataFrame, true: DataFrame) -> DataFrame:
    """The rows (bucket, node) whose link to a pivot is true, in buckets whose pivots are
    linked truly too; a pivot counts as linked with itself."""
    known = true.withColumn("true", F.lit(True))
    pair = [F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")]
    judged = tried.select("bucket", F.col("a").alias("node"), "tree", *pair).join(known, ["a", "b"], "left")
    judged = judged.withColumn("true", F.coalesce("true", F.col("a") == F.col("b")))
    broken = judged.where("tree and not true").select("bucket").distinct()
    return judged.where("true and not tree").select("bucket", "node").distinct().join(broken, "bucket", "left_anti")


def _open_cells(large: DataFrame, settled: DataFrame, block: int) -> DataFrame:
    """Deals the rows of large buckets into cells so that each row not settled meets
    every other row of its bucket in one of them."""
    rows = large.join(settled.withColumn("settled", F.lit(True)), ["bucket", "node"], "left").withColumn("settled", F.coalesce("settled", F.lit(False)))
    blocks = lambda kind: F.ceil(F.count_if(kind) / block).cast("int")
    sizes = rows.groupBy("bucket").agg(blocks(~F.col("settled")).alias("open"), blocks(F.col("settled")).alias("shut"))
    rows = rows.join(sizes.where("open > 0"), "bucket")
    place = lambda n: F.pmod(F.xxhash64("node"), F.greatest(F.col(n), F.lit(1))).cast("int")
    own = F.when(F.col("settled"), F.col("open") + place("shut")).otherwise(place("open"))
    last = F.when(F.col("settled"), F.col("open")).otherwise(F.col("open") + F.col("shut")) - 1
    rows = rows.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), last)))
    return rows.select("node", "band", "bucket", "settled", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"))


LINK = pa.schema([("bucket", pa.int64()), ("i", pa.int32()), ("j", pa.int32()), ("a", pa.binary()), ("b", pa.binary()), ("joins", pa.bool_()), ("left", pa.bool_())])
PIVOT_LINK = pa.schema([("bucket", pa.int64()), ("a", pa.binary()), ("b", pa.binary()), ("tree", pa.bool_())])


def _link_rows(found: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*found) if found else [[]] * len(schema)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)


def confirmed(pairs: DataFrame, nodes: DataFrame, docs: DataFrame, percent: int) -> DataFrame:
    """The ``pairs`` with 100 * intersection >= percent * union on their full sets."""
    used = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    wanted = written(nodes.select("node", "best.text_key", "best.doc_id").join(used, "node", "left_semi"), "pair-texts")
    rows = docs.select(F.col("doc_id").alias("id"), F.xxhash64(clean_text()).alias("key"), clean_text().alias("text"))
    rows = possible(rows, ["key"], key_bits(wanted.select(slot("text_key").alias("slot"))))
    texts = rows.join(wanted, (F.col("key") == F.col("text_key")) & F.col("id").eqNullSafe(F.col("doc_id")))

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held = pa.array([s.tobytes() for s in shingle_sets(batch.column(1))], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column(0), held], ["node", "shingles"])

    full = texts.select("node", "text").mapInArrow(sets, "node binary, shingles binary")

    @F.arrow_udf("boolean")
    def linked(first: pa.Array, second: pa.Array) -> pa.Array:
        found = []
        for x, y in zip(first.to_pylist(), second.to_pylist()):
            merged = np.sort(np.concatenate([np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)]))
            shared = int((merged[1:] == merged[:-1]).sum())
            found.append(100 * shared >= percent * (len(merged) - shared))
        return pa.array(found, pa.bool_())

    side = lambda c: full.select(F.col("node").alias(c), F.col("shingles").alias(f"set_{c}"))
    both = pairs.join(side("a"), "a").join(side("b"), "b")
    return both.where(linked("set_a", "set_b")).select("a", "b").distinct()


def near_classes(docs: DataFrame, percent: int = 80) -> DataFrame:
    """One row for each row of ``docs`` (doc_id, text): doc_id, n_shingles,
    component_id (the smallest doc_id reachable over links of at least ``percent``
    similarity), kept and text_key.

    A text without words is linked with nothing. A null doc_id counts as larger
    than any other. Of different texts with a component's smallest doc_id, one is
    kept; repeated rows have the same result.
    """
    signed = written(signatures(docs), "signatures")
    order = F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "text_key")
    nodes = signed.where("node is not null").groupBy("node").agg(F.min(order).alias("best"), F.first("bands").alias("bands"))
    nodes = written(nodes, "nodes")
    label = components(similar_links(nodes, signed, docs, percent))
    grouped = written(nodes.join(label, "node", "left").select("node", "best", F.coalesce("label", "node").alias("label")), "labels")
    least = grouped.groupBy("label").agg(F.min("best").alias("least"))
    found = grouped.join(least, "label").select("node", "least")
    rows = signed.select("doc_id", "n_shingles", "text_key", "node").join(found, "node", "left")
    alone = F.col("node").isNull()
    return rows.select(
        "doc_id",
        "n_shingles",
        F.when(alone, F.col("doc_id")).otherwise(F.col("least.doc_id")).alias("component_id"),
        (alone | (F.col("doc_id").eqNullSafe(F.col("least.doc_id")) & (F.col("text_key") == F.col("least.text_key")))).alias("kept"),
        "text_key",
    )


def without_near_copies(docs: DataFrame, percent: int = 80) -> DataFrame:
    """``docs`` with one row of each group of near-duplicates."""
    return select_kept(docs, near_classes(docs, percent))


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document, at a similarity of 0.85."""
    return near_classes(table(spark, folder, "documents"), 85)

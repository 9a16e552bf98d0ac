"""The text operators against brute force, exact round trips and held-out accuracy,
on small made-up rows: nulls, empty and long texts, repeated rows, ties, clashing
column names and empty tables."""

import collections
import hashlib
import math
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F

import corpus_pipeline
from coursepulse.llm import chat, common, exact, id_shards, language_model, leaks, lines, near, packing, quality, toxicity
from coursepulse.llm.components import components
from coursepulse.llm.perfect_hash import PerfectHash
from coursepulse.llm.tokens import WordEncoder

DOCS = "doc_id long, text string, row string, text_key string, score string"


def words(seed: int, n: int) -> list[str]:
    source = random.Random(seed)
    return ["".join(source.choice(["ka", "lo", "mi", "ter", "on"]) for _ in range(3)) for _ in range(n)]


@pytest.fixture(scope="module")
def texts():
    long = " ".join(words(1, 3000))
    changed = long.split(" ")
    changed[1500] = "replaced"
    odd = ["", None, " ", "one", "One two\n\n three", "a  b \t c\r\n", "Ünï <|endoftext|> çode", "same\nline", "same\nline"]
    return [*odd, long, long, " ".join(changed), *(" ".join(words(i, 40)) + "\nshared line" for i in range(12))]


@pytest.fixture(scope="module")
def docs(spark, texts):
    common.prepare_text(spark)
    rows = [(i, t, "x", "y", "z") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[9], (None, "no id", None, None, None)], DOCS)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


def plain(docs):
    return [(r.doc_id, r.text or "") for r in docs.collect()]


def test_exact_groups(docs, empty):
    groups = collections.defaultdict(list)
    for doc_id, text in plain(docs):
        groups[text].append(-1 if doc_id is None else doc_id)
    found = exact.exact_classes(docs, block_bytes=64).collect()
    expected = [(i, max(g), len(g), hashlib.sha256(t.encode()).hexdigest()) for t, g in groups.items() for i in g]
    none = lambda x: -1 if x is None else x
    assert sorted((none(r.doc_id), none(r.keep_id), r.group_size, r.text_sha256) for r in found) == sorted(expected)
    assert sum(r.kept for r in found) == len(groups)
    kept = exact.select_kept(docs, exact.exact_classes(docs))
    assert kept.columns == docs.columns and kept.count() == len(groups)
    assert exact.exact_classes(empty).count() == 0


def brute_components(rows, percent):
    sets = []
    for doc_id, text in rows:
        w = text.encode().lower().split()
        sets.append((doc_id, {tuple(w[i : i + 5]) for i in range(max(len(w) - 4, 1))} if w else set()))
    label = list(range(len(sets)))
    for i, (_, a) in enumerate(sets):
        for j, (_, b) in enumerate(sets[:i]):
            if a and 100 * len(a & b) >= percent * len(a | b):
                label = [label[j] if x == label[i] else x for x in label]
    ids = collections.defaultdict(list)
    for k, (doc_id, _) in zip(label, sets):
        ids[k].append(math.inf if doc_id is None else doc_id)
    return sorted((str(sets[i][0]), len(sets[i][1]), str(min(ids[k])).replace("inf", "None")) for i, k in enumerate(label))


@pytest.mark.parametrize("percent", [80, 95])
def test_near_groups(docs, empty, percent):
    found = near.near_classes(docs, percent).collect()
    got = sorted((str(r.doc_id), r.n_shingles, str(r.component_id)) for r in found)
    assert got == brute_components(plain(docs), percent)
    assert near.near_classes(empty).count() == 0


def variants():
    """150 texts of 120 words, each one of three with up to 5 words replaced."""
    bases = [words(5, 120), words(6, 120), words(5, 60) + words(7, 60)]
    rows = []
    for i in range(150):
        changed = list(bases[i % 7 % 3])
        for k in random.Random(i).sample(range(120), i % 6):
            changed[k] = f"new{i}"
        rows.append((i, " ".join(changed)))
    return rows


def near_groups(spark, rows, percent, block):
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    signed = common.written(near.signatures(docs), "test")
    nodes = signed.dropDuplicates(["node"]).select("node", "bands", F.struct("doc_id", "text_key").alias("best"))
    links = near.similar_links(nodes, signed, docs, percent, block)
    label = {bytes(r.node): bytes(r.label) for r in components(links).collect()}
    groups = collections.defaultdict(set)
    for r in nodes.collect():
        groups[label.get(bytes(r.node), bytes(r.node))].add(r.best.doc_id)
    return nodes.count(), links.count(), {frozenset(g) for g in groups.values()}


def expected_groups(rows, percent):
    groups = collections.defaultdict(set)
    for doc_id, _, least in brute_components(rows, percent):
        groups[least].add(int(doc_id))
    return {frozenset(g) for g in groups.values()}


def test_large_buckets_are_compared_in_blocks(spark):
    rows = variants()
    nodes, links, groups = near_groups(spark, rows, 80, 8)
    assert links < 4 * nodes  # far from all pairs
    assert len(groups) == len(expected_groups(rows, 80))


def test_many_pairs_near_the_threshold_are_not_all_confirmed(spark, monkeypatch):
    base, rows, tried = words(9, 150), [], []
    for i in range(233):
        changed = list(base)
        # changes at different places leave a similarity of 0.87, and of 0.81 to the last three texts
        for k in [5 + 6 * (i % 20)] if i < 230 else [126, 135]:
            changed[k] = f"new{i}"
        rows.append((i, " ".join(changed)))
    confirmed = near.confirmed

    def counted(pairs, *others):
        tried.append(pairs.count())
        return confirmed(pairs, *others)

    monkeypatch.setattr(near, "confirmed", counted)
    nodes, _, groups = near_groups(spark, rows, 86, near.BLOCK)
    assert groups == expected_groups(rows, 86) and len(groups) == 2
    assert len(tried) > 1 and sum(tried) < near.BANDS * nodes  # over 15,000 pairs are near the threshold


@pytest.mark.parametrize("block", [8, near.BLOCK])
def test_wrong_estimates_lose_no_links(spark, monkeypatch, block):
    similar = near.Bucket.similar

    def often_wrong(self, i, rows, least):
        """Takes a fifth of all pairs as surely similar, whatever they are."""
        found, off = similar(self, i, rows, least)
        sums = np.array([(self.nodes[i][0] + self.nodes[j][0]) % 5 for j in rows])
        return np.where(sums == 0, 1.0, found), np.where(sums == 0, 0.0, off)

    monkeypatch.setattr(near.Bucket, "similar", often_wrong)
    rows = [(i, text) for i, text in variants() if i % 3 == 0]
    cloudpickle.register_pickle_by_value(near)  # so that workers get the changed class
    try:
        _, _, groups = near_groups(spark, rows, 90, block)
    finally:
        cloudpickle.unregister_pickle_by_value(near)
    texts = dict(rows)
    whole = lambda found: {frozenset(texts[i] for i in g) for g in found}
    assert whole(groups) == whole(expected_groups(rows, 90)) and len(groups) > 5


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101)], "a long, b long")
    found = {r.node: r.label for r in components(edges).collect()}
    assert found == {**{i: 0 for i in range(1, 41)}, 101: 100}


def test_shared_lines(docs, empty):
    keys = common.written(lines.line_keys(docs), "test")
    runs = lines.LineRuns(docs.sparkSession, fan=2)
    for _ in range(3):
        runs.add(keys)
    assert len(runs.levels) > 1 and {r.documents % 3 for r in runs.seen().collect()} == {0}
    assert runs.new(keys).count() == 0
    frequent = collections.Counter(k for _, t in plain(docs) for k in {x.strip().lower() for x in t.split("\n")} - {""})
    found = lines.drop_lines(docs, keys, runs.seen().where("documents >= 36")).collect()
    expected = ["\n".join(x for x in t.split("\n") if frequent[x.strip().lower()] < 12) for _, t in plain(docs)]
    assert sorted(r.kept_text for r in found) == sorted(expected)
    assert lines.drop_lines(empty, lines.line_keys(empty), runs.seen()).count() == 0


def tokenizer():
    from tokenizers import Tokenizer

    made = Tokenizer.from_file(common.tokenizer_path())
    made.encode_special_tokens = True
    return made


def test_word_encoder_equals_the_tokenizer(texts):
    found, bounds = WordEncoder(common.tokenizer_path(), memo=50).encode(pa.array(texts, pa.string()))
    for i, text in enumerate(texts):
        assert found[bounds[i] : bounds[i + 1]].tolist() == tokenizer().encode(text or "", add_special_tokens=False).ids


def test_word_encoder_holds_few_results_at_once():
    encoder, sizes = WordEncoder(common.tokenizer_path()), []

    class Counted:
        def encode_batch_fast(self, texts, **options):
            sizes.append(len(texts))
            return tokenizer().encode_batch_fast(texts, **options)

    encoder._tokenizer = Counted()
    text = " ".join(f"word{i}" for i in range(10_000))
    found, _ = encoder.encode(pa.array([text]))
    assert found.tolist() == tokenizer().encode(text, add_special_tokens=False).ids
    assert sum(sizes) >= 10_000 and max(sizes) <= 2048


def test_word_encoder_remembers_the_last_words_when_full():
    encoder, encoded = WordEncoder(common.tokenizer_path(), memo=150), []
    encode = encoder._encoded
    encoder._encoded = lambda texts: encoded.extend(texts) or encode(texts)
    often, new = ([f"{kind}{i}" for i in range(100)] for kind in ("often", "new"))
    for text in (often, often + new, often):
        encoded.clear()
        encoder.encode(pa.array([" ".join(["first", *text])]))
    assert encoded == ["first"]


def test_packing_places_every_token_once(docs, empty):
    pieces = packing.pack_documents(docs, common.tokenizer_path(), limits=packing.Limits(64, 4, 64)).collect()
    texts = collections.defaultdict(list)
    sequences = collections.defaultdict(list)
    for p in pieces:
        texts[p.doc_id].append((p.start, np.frombuffer(p.ids, "<u4").tolist()))
        sequences[p.sequence_id].append((p.offset, p.length))
    for doc_id, text in plain(docs):
        ids = tokenizer().encode(text, add_special_tokens=False).ids + [1]
        joined = [x for _, part in sorted(texts[doc_id]) for x in part]
        assert len(joined) % len(ids) == 0 and collections.Counter(joined) == collections.Counter(ids * (len(joined) // len(ids)))
    for parts in sequences.values():
        assert len(parts) <= 4 and sum(n for _, n in parts) <= 64
        assert [o for o, _ in sorted(parts)] == [0, *np.cumsum([n for _, n in sorted(parts)])[:-1]]
    assert packing.pack_documents(empty, common.tokenizer_path()).count() == 0


def test_packing_keeps_to_the_loss_limit():
    placed = []
    packer = packing.Packer(packing.Limits(16, 8, 5), lambda *row: placed.append(row))
    for key in range(20):
        packer.add(key, np.arange(12, dtype=np.uint32), np.arange(12) >= 8)
    packer.close()
    loss = collections.Counter()
    for _, _, _, bearing, _, sequence, _ in placed:
        loss[sequence] += bearing
    assert max(loss.values()) <= 5 and sum(len(row[2]) for row in placed) == 240


def test_perfect_hash():
    keys = np.random.default_rng(1).integers(-(2**63), 2**63 - 1, 20_000)
    index = PerfectHash.build(keys)
    assert sorted(index.find(keys)) == list(range(len(keys)))
    assert (index.find(keys + 1) >= 0).mean() < 0.001
    assert PerfectHash.build(keys[:0]).find(keys[:3]).tolist() == [-1, -1, -1]


def test_token_files_round_trip(spark, docs, empty):
    shards = id_shards.write_shards(docs, common.tokenizer_path(), common.scratch_path(spark, "test"))
    rows = id_shards.read_shards(spark, shards).orderBy("start").collect()
    ids = lambda t: np.array(tokenizer().encode(t, add_special_tokens=False).ids + [0], "<u4")
    expected = [(i, len(ids(t)), zlib.crc32(ids(t).tobytes())) for i, t in plain(docs)]
    assert sorted(map(str, expected)) == sorted(str((r.doc_id, r.n_tokens, r.ids_crc32)) for r in rows)
    assert [r.start for r in rows] == [0, *np.cumsum([r.n_tokens for r in rows])[:-1]]
    shard = id_shards.Shard(shards[-1].path)
    key = int(shard.arrays["keys"][-1])
    assert shard.ids(int(shard.find([key])[0])).tolist() == ids(dict(plain(docs))[key]).tolist()
    assert shard.find([987654321]).tolist() == [-1]
    assert id_shards.write_shards(empty, common.tokenizer_path(), common.scratch_path(spark, "test")) == []


def test_chat_round_trip(spark):
    # made-up turns that hold the template's own markers and half of them
    said = [f"{chat.TURN}x{chat.END}", "<\\|", "<", "|>", "ok <\\\\| é", "", None]
    rows = [(c, i, role, text) for c in (1, None) for i, text in enumerate(said) for role in ("user", "assistant", None)]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    for r in chat.formatted_conversations(table).collect():
        own = sorted((i, role or "", text or "") for c, i, role, text in rows if c == r.conv_id)
        loss = "".join(t for _, role, t in own if role == "assistant")
        assert r.n_turns == len(own) and r.loss_chars == len(loss)
        assert r.turns_sha256 == hashlib.sha256("".join(f"{a}\n{b}\n" for _, a, b in own).encode()).hexdigest()
        assert r.loss_sha256 == hashlib.sha256(loss.encode()).hexdigest()
    assert chat.formatted_conversations(table.limit(0)).count() == 0


def test_language_model_counts(docs, empty):
    rows = docs.withColumn("held_out", F.col("doc_id") == 11).fillna({"held_out": False})
    model, counts = language_model.fit(rows.where("not held_out").select(common.clean_text().alias("text")))
    tokens = lambda t: [*t.encode().lower().split(), 0]
    seen = collections.Counter(w for i, t in plain(docs) if i != 11 for w in tokens(t))
    n, v = sum(seen.values()), len(seen)
    base = lambda t: sum(math.log10((seen[w] + 0.5) / (n + 0.5 * (v + 1))) for w in tokens(t))
    found = language_model.scored(rows.select("doc_id", "text", "held_out"), model, counts).collect()
    for r in found:
        text = dict(plain(docs))[r.doc_id]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(tokens(text)), sum(seen[w] > 0 for w in tokens(text)), n)
        assert r.base_score == pytest.approx(base(text)) and r.score < 0
    copy = next(r for r in found if r.doc_id == 11)  # all but one word follow known text
    assert copy.score > copy.base_score
    none = language_model.fit(empty.select(common.clean_text().alias("text")))
    assert language_model.scored(rows.select("doc_id", "text", "held_out"), *none).count() == docs.count()


def test_language_model_is_the_same_in_several_passes(spark, monkeypatch):
    source = random.Random(4)
    made = [" ".join(f"w{int(source.paretovariate(0.5)) % 60_000}" for _ in range(6000)) for _ in range(80)]
    rows = spark.createDataFrame([*enumerate(made), (80, made[0]), (81, None)], "doc_id long, text string")
    rows = common.written(rows.withColumn("held_out", F.lit(False)), "test")
    scores = []
    for size in (language_model.MAX_BYTES, language_model.SLICE_BITS // 8):
        monkeypatch.setattr(language_model, "MAX_BYTES", size)
        model, counts = language_model.fit(rows.select(common.clean_text().alias("text")))
        scores.append({r.doc_id: r.score for r in language_model.scored(rows, model, counts).collect()})
    assert len(scores[0]) == 82 and scores[1] == pytest.approx(scores[0])


def test_count_filter_is_the_same_in_more_parts(spark):
    rows = [(i * 2**40 - 2**62, i % 7 + 1) for i in range(3000)]
    counts = spark.createDataFrame([*rows, *rows[:500]], "key long, n long").repartition(3)
    made = []
    for each in (language_model.SLICE_GRAMS, 400):
        own = language_model.CountFilter(2 * language_model.SLICE_BITS)
        parts = language_model.parts_of(own, 3500, each)
        made.append(language_model.filled(own, language_model.dealt_words(counts, parts), parts))
    assert parts == 10 and (made[0].data == made[1].data).all()
    expected = [n * (2 if i < 500 else 1) for i, (_, n) in enumerate(rows)]
    levels = made[0].levels(np.array([key for key, _ in rows]).view(np.uint64))
    exact_levels = language_model.level(np.array(expected))
    assert (levels >= exact_levels).all() and (levels == exact_levels).mean() > 0.99


def test_leaks_tolerate_substitutions(spark, docs, empty):
    item = words(77, 30)
    changed = ["other" if i in (4, 15, 22) else w for i, w in enumerate(item)]
    half = item[:8] + words(78, 22)
    rows = [(1, " ".join(words(3, 50) + changed + words(4, 9)), "", "", ""), (2, " ".join(half), "", "", ""), (3, None, "", "", "")]
    benchmark = spark.createDataFrame([(7, " ".join(item)), (8, "too short"), (9, None)], "item_id long, text string")
    held = spark.createDataFrame(rows, DOCS)
    found = leaks.leaked_items(held, benchmark).collect()
    assert [(r.doc_id, r.item_id, r.equal_words, r.item_words) for r in found] == [(1, 7, 27, 30)]
    assert sorted(r.doc_id for r in leaks.without_leaks(held, benchmark).collect()) == [2, 3]
    assert leaks.leaked_items(empty, benchmark).count() == 0
    assert leaks.leaked_items(held, benchmark.limit(0)).count() == 0


def test_leaks_are_found_with_half_of_the_words_replaced(spark):
    item, source, rows = [f"w{i}" for i in range(15)], random.Random(6), []
    for doc_id in range(300):
        other = source.sample(range(15), 7)
        rows.append((doc_id, " ".join([*words(doc_id, 20), *("other" if i in other else w for i, w in enumerate(item))])))
    benchmark = spark.createDataFrame([(1, " ".join(item))], "item_id long, text string")
    found = leaks.leaked_items(spark.createDataFrame(rows, "doc_id long, text string"), benchmark).collect()
    assert len(found) == 300 and {r.equal_words for r in found} == {8}


def test_leaks_of_parts_and_short_items(spark):
    long, copied = [f"l{i}" for i in range(500)], [f"c{i}" for i in range(24)]
    widened = [*copied[:8], "new", *copied[8:16], "new", *copied[16:]]
    items = [(1, " ".join(long)), (2, " ".join(copied)), (3, "four short words here"), (4, "single"), (5, "a pair")]
    said = [long[150:350], widened, ["four", "short", "words", "here"], ["single"], ["a", "pair"], ["four", "short", "words", "there"]]
    rows = [(i, " ".join([*words(i, 30), *part, *words(i + 50, 30)])) for i, part in enumerate(said, 1)]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = leaks.leaked_items(spark.createDataFrame(rows, "doc_id long, text string"), benchmark).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(i, i) for i in range(1, 6)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(r.doc_id for r in leaks.without_leaks(docs, benchmark, least_words=4).collect()) == [4, 5, 6]


def test_leaks_in_texts_much_longer_than_items(spark):
    item = words(77, 30)
    across = [*words(3, leaks.PIECE - 15), *item, *words(4, 40)]  # quoted where two pieces meet
    rows = [(1, " ".join(item * 1500)), (2, " ".join(across)), (3, " ".join(words(5, 5000)))]
    benchmark = spark.createDataFrame([(7, " ".join(item))], "item_id long, text string")
    found = leaks.leaked_items(spark.createDataFrame(rows, "doc_id long, text string"), benchmark).collect()
    assert sorted((r.doc_id, r.item_id, r.equal_words) for r in found) == [(1, 7, 30), (2, 7, 30)]


# 350 toxic texts are few to learn from; always answering "ordinary" would be right in 88 of 100 cases.
@pytest.mark.parametrize(
    "job, label, least", [(toxicity.toxicity_scores, "toxic", 0.93), (quality.quality_scores, "quality", 0.97)]
)
def test_classifiers_on_held_out_rows(spark, data_root, job, label, least):
    folder = f"{data_root}/sf0.1"
    rows = job(spark, folder).join(common.table(spark, folder, "labels"), "doc_id").where("held_out").collect()
    assert len(rows) > 500 and np.mean([r.predicted == r[label] for r in rows]) > least


def test_toxicity_reads_all_of_a_text_without_spaces(spark):
    # made-up texts, in which "xyzzy" stands for an insult
    plain_run = "".join(words(8, 40))
    texts = [plain_run, plain_run + "xyzzyxyzzy", plain_run + "xyzzyxyzzy" + plain_run]
    sample = spark.createDataFrame([(t, int("xyzzy" in t)) for t in texts], "text string, label int")
    counts = [tuple(r) for r in toxicity.letter_counts(sample).collect()]
    grams = collections.Counter()
    for text in texts:
        padded = toxicity.START * (toxicity.ORDER - 1) + text + toxicity.STOP
        grams.update((padded[i : i + toxicity.ORDER], "xyzzy" in text) for i in range(len(text) + 1))
    assert {(g, k): n for g, *own in counts for k, n in zip((True, False), own) if n} == grams
    ordinary, *toxic = toxicity.ExpressionModel(counts).features(pa.array(texts))
    assert all((found > ordinary).all() for found in toxic)


def test_classifiers_without_labels(docs, spark):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    for module in (toxicity, quality):
        scores = [r.found for r in module.scored(docs, module.fit(docs, labels), "found").collect()]
        assert len(scores) == docs.count() and all(0 <= s <= 1 for s in scores)


def test_pipeline_keeps_columns(spark, data_root):
    folder = f"{data_root}/sf0.001"
    docs = common.table(spark, folder, "documents").withColumn("text_key", F.lit("own"))
    for name, stage in corpus_pipeline.STAGES:
        before, docs = docs, common.written(stage(spark, docs, folder), "test")
        assert docs.count() > 0 and (name == "packing" or docs.columns == before.columns)
        if name != "packing":
            assert stage(spark, before.limit(0), folder).count() == 0

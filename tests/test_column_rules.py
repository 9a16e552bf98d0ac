"""Column expressions against plain-Python statements of the same rules, on
generated text (one DataFrame per example set)."""

import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from coursepulse.functions import columns as C
from coursepulse.plans.runs import job_run_durations

ALPHABET = st.sampled_from(list("0123456789 \t\nabx_>,\"'<>;=０１") + ["rel", "next", "scid", "٣"])
TEXT = st.lists(ALPHABET, max_size=12).map("".join)


def run(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def py_padded_int(v):
    if v is None:
        return None
    m = re.fullmatch(r"[ \t\n\r\f\v]*([0-9]+)[ \t\n\r\f\v]*", v)
    if not m:
        return None
    n = int(m.group(1))
    return n if n < 2**63 else None


def py_script_value(text, key="scid"):
    for line in re.split(r"\r\n|\r|\n|\u0085|\u2028|\u2029", text):
        i = line.find(key)
        if i < 0:
            continue
        rest = line[i + len(key):]
        quotes = [j for j, ch in enumerate(rest) if ch == '"']
        if len(quotes) >= 2:
            return rest[quotes[-2] + 1:quotes[-1]]
    return None


@settings(max_examples=25, deadline=None)
@given(st.lists(TEXT, min_size=1, max_size=40))
def test_padded_ascii_int(spark, values):
    assert run(spark, values, C.padded_ascii_int) == [py_padded_int(v) for v in values]


@settings(max_examples=25, deadline=None)
@given(st.lists(TEXT, min_size=1, max_size=40))
def test_ascii_int_and_trailing_token(spark, values):
    expected = []
    for v in values:
        tok = v.split("_")[-1]
        expected.append(int(tok) if re.fullmatch(r"[0-9]+", tok) and int(tok) < 2**63 else None)
    got = run(spark, values, lambda c: C.ascii_int(C.trailing_token(c)))
    assert got == expected


@settings(max_examples=25, deadline=None)
@given(st.lists(TEXT, min_size=1, max_size=40))
def test_script_value(spark, values):
    assert run(spark, values, lambda c: C.script_value(c, "scid")) == [py_script_value(v) for v in values]


URLS = st.sampled_from(["https://x.test/a?page=1", "https://x.test/a?page=2", "u"])
RELS = st.sampled_from(['rel="next"', 'rel="first"', 'rel="current"', "rel=next", 'rel="prev"'])


@settings(max_examples=25, deadline=None)
@given(st.lists(st.lists(st.tuples(URLS, RELS), max_size=4), min_size=1, max_size=30))
def test_next_link(spark, headers):
    values = [", ".join(f"<{u}>; {r}" for u, r in h) for h in headers]
    expected = []
    for h in headers:
        nxt = [u for u, r in h if r in ('rel="next"', "rel=next")]
        expected.append(nxt[0] if nxt else None)
    assert run(spark, values, C.next_link) == expected


def test_next_link_after_other_parameters(spark):
    headers = [
        '<u>; title="p"; rel="next"',
        '<a>; rel="prev", <b>; title="x, y"; rel="next"',
        '<a>; rel="prev"; title="next", <b>; rel="last"',
    ]
    assert run(spark, headers, C.next_link) == ["u", "b", None]


# Made-up texts: whole JSON values, then truncated ones and ones with something after the value.
GOOD_JSON = ['{"a": [1, {"b": 2}]}', "[]", "null", "3", '{"a": 1, "a": 2}', ' {"a": 1} ']
BAD_JSON = ["[1, 2", '{"a": ', "", '{"a": 1} junk', '{"a": 1}}', "[1] x", "1, 2", None]


def test_valid_json_bodies(spark):
    expected = [True] * len(GOOD_JSON) + [False] * len(BAD_JSON)
    assert run(spark, GOOD_JSON + BAD_JSON, C.valid_json) == expected


def test_json_value_needs_a_whole_document(spark):
    texts = ['{"a": {"b": 7}}', '{"a": {"b": 7}} junk', '{"a": {"b": 7}', '{"a": {"b": 7}}}', None]
    assert run(spark, texts, lambda c: C.json_value(c, "$.a.b")) == ["7", None, None, None, None]


def test_run_durations_floor_the_difference(spark):
    times = [("2025-01-01 00:00:00.9", "2025-01-01 00:00:01.1"), ("2025-01-01 00:00:00.1", "2025-01-01 00:00:02.2")]
    rows = spark.createDataFrame([(i, "job", a, b) for i, (a, b) in enumerate(times)], "id int, job_name string, a string, b string")
    history = rows.select("id", "job_name", F.to_timestamp("a").alias("started_at"), F.to_timestamp("b").alias("finished_at"))
    assert [r.seconds for r in job_run_durations(history).orderBy("id").collect()] == [0, 2]

"""Column expressions shared by the jobs. All are built-in Spark expressions,
so they run inside whole-stage code generation on the executors."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from coursepulse.settings import LMS_TIME_FORMAT

# One or more ASCII digits and nothing else (\z: a final newline is not allowed).
DIGITS = r"^[0-9]+\z"
# Digits with optional surrounding white space, capturing the digits.
PADDED_DIGITS = r"^\s*([0-9]+)\s*\z"


def col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ascii_int(c: Column | str) -> Column:
    """Text of ASCII digits read as a long; anything else is null.

    Non-ASCII digits (full-width, Arabic-Indic), signs, fractions and hex are
    rejected; leading zeros are allowed and vanish.
    """
    c = col(c)
    return F.when(c.rlike(DIGITS), c.try_cast("long"))


def padded_ascii_int(c: Column | str) -> Column:
    """Like :func:`ascii_int` but surrounding white space is trimmed first."""
    c = col(c)
    return F.when(c.rlike(PADDED_DIGITS), F.regexp_extract(c, PADDED_DIGITS, 1).try_cast("long"))


def parse_lms_time(c: Column | str, fmt: str = LMS_TIME_FORMAT) -> Column:
    """Lenient parse of the exact API time form; other forms give null."""
    return F.try_to_timestamp(col(c), F.lit(fmt))


def parse_lms_time_strict(c: Column | str, what: str, fmt: str = LMS_TIME_FORMAT) -> Column:
    """Strict parse of the exact API time form: a non-null value in another form
    fails the job instead of becoming null."""
    c = col(c)
    parsed = F.try_to_timestamp(c, F.lit(fmt))
    return F.when(
        c.isNotNull() & parsed.isNull(),
        F.raise_error(F.concat(F.lit(f"{what}: time not in {fmt}: "), c)),
    ).otherwise(parsed)


def hour_label(ts: Column | str) -> Column:
    """UTC hour label ``yyyy-MM-dd HH`` (session time zone is UTC)."""
    return F.date_format(col(ts), "yyyy-MM-dd HH")


def week_start(ts: Column | str) -> Column:
    """Monday of the (UTC) date of a time or date."""
    return F.to_date(F.date_trunc("week", col(ts)))


def next_link(link_header: Column | str) -> Column:
    """URL of the ``rel="next"`` entry of an HTTP Link header, or null. Other
    parameters may stand before ``rel``."""
    other = r'(?:\s*;\s*(?!rel\s*=)[^;,"]*(?:"[^"]*")?)*'
    pattern = r"<([^>]*)>" + other + r'\s*;\s*rel\s*=\s*"?next"?(?:\s*[,;]|\s*$)'
    return F.nullif(F.regexp_extract(col(link_header), pattern, 1), F.lit(""))


def trailing_token(c: Column | str, sep: str = "_") -> Column:
    """Last ``sep``-separated token of a text."""
    return F.substring_index(col(c), sep, -1)


def url_course_id(url: Column | str) -> Column:
    """The digits right after ``courses/`` in a URL's path, as a long."""
    path = F.try_parse_url(col(url), F.lit("PATH"))
    digits = F.regexp_extract(path, r"courses/([0-9]+)", 1)
    return F.when(digits != "", digits.try_cast("long"))


def clock_text(seconds: Column | str) -> Column:
    """Elapsed seconds as ``HH:MM:SS``, wrapping at 24 hours."""
    s = F.pmod(col(seconds), F.lit(86400))
    return F.format_string(
        "%02d:%02d:%02d", (s / 3600).cast("int"), ((s % 3600) / 60).cast("int"), (s % 60).cast("int")
    )


def script_value(text: Column | str, key: str) -> Column:
    """Value of ``key`` in an inline script: on the first line holding the key
    followed by two double quotes, the text between the last two quotes."""
    pattern = "(?m)" + _quote(key) + r'.*"(.*)"'
    c = col(text)
    return F.when(c.rlike(pattern), F.regexp_extract(c, pattern, 1))


def _quote(text: str) -> str:
    return "".join("\\" + ch if not ch.isalnum() else ch for ch in text)


def json_has_key(json_text: Column | str, key: str) -> Column:
    """True when a JSON object has ``key`` at top level, whatever its value."""
    return F.coalesce(F.array_contains(F.json_object_keys(col(json_text)), F.lit(key)), F.lit(False))


def valid_json(c: Column | str) -> Column:
    """True when the whole text is one JSON value.

    In brackets, such a text is an array of one element, and with another element
    behind it an array of two. Truncated text is neither, and where the text itself
    closes the bracket, both arrays end there and have the same length. The text is
    read through without being built.
    """
    length = lambda end: F.json_array_length(F.concat(F.lit("["), col(c), F.lit(end)))
    return F.coalesce((length(",0]") == 2) & (length("]") == 1), F.lit(False))


def json_value(c: Column | str, path: str) -> Column:
    """The value at ``path`` as text; null unless the whole text is one JSON value."""
    value = F.get_json_object(col(c), path)
    return F.when(value.isNotNull() & valid_json(c), value)

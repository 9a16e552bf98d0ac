"""Quality rules for text: clean it line by line, then judge what is left.

Lines of menus, boilerplate, broken punctuation and stuttering are taken out first. A document is
rejected only if it loses too much of its text this way, if it is too short, or if it
repeats itself. The rules look at marks and letters, not at words of one language,
apart from the list of boilerplate phrases.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coursepulse.llm.common import clean_text, table

#: White space between words.
SPACE = r"[ \t\n\x0B\f\r]+"
SYMBOLS = "#*$%&|<>"
SEPARATORS = r"|>»›·•/\\-"
#: Symbols, or several punctuation marks that aren't an ellipsis.
BROKEN = r"[#*$%&|<>^~_=+{}\\]+|(?<![!?.,;:])(?!\.{3}(?![!?.,;:]))[!?.,;:]{2,}"
#: A word four or more times in a row.
STUTTER = r"(?<!\S)(\S++)(?: \1(?!\S)){3}"
#: Words in the windows that show repetition.
WINDOW = 8

#: Phrases of lines that belong to a page and not to its text.
BOILERPLATE = (
    "all rights reserved",
    "accept cookies",
    "click here",
    "cookie policy",
    "enable javascript",
    "lorem ipsum",
    "privacy policy",
    "terms of service",
    "terms of use",
)


@dataclass(frozen=True)
class LineRules:
    """When a line fails, and how much a document may lose. Shares are of the words,
    ``lost`` is one of the document's letters and signs."""

    #: Separators that stand alone, as between the entries of a menu.
    separators: float = 0.2
    #: Runs of symbols, or of punctuation other than an ellipsis.
    broken: float = 0.3
    #: Words from which a line all in capitals fails.
    shouted_words: int = 5
    boilerplate: tuple[str, ...] = BOILERPLATE
    least_words: int = 20
    #: Words in repeated windows.
    repeated: float = 0.3
    #: Letters and signs in lines taken out.
    lost: float = 0.5


def _let(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once."""
    return F.transform(F.array(value), use)[0]


def words_of(text: Column) -> Column:
    return F.filter(F.split(text, SPACE), lambda w: w != "")


def _count(text: Column, pattern: str) -> Column:
    return F.regexp_count(text, F.lit(pattern))


def failed_line(line: Column, rules: LineRules) -> Column:
    """Why a line is taken out: 'navigation', 'punctuation', 'boilerplate' or 'repetition'; else null."""
    counts = F.struct(
        F.size(F.split(line, " ")).alias("words"),
        _count(line, rf"(?<!\S)[{SEPARATORS}]+(?!\S)").alias("separators"),
    )

    def reason(n: Column) -> Column:
        broken = _count(line, BROKEN) - n["separators"]
        capitals = (n["words"] >= rules.shouted_words) & (line == F.upper(line)) & (line != F.lower(line))
        phrases = "|".join(rf"\Q{p}\E" for p in rules.boilerplate)
        return (
            F.when(n["separators"] > n["words"] * rules.separators, F.lit("navigation"))
            .when((broken > n["words"] * rules.broken) | capitals, F.lit("punctuation"))
            .when(line.rlike(f"(?i)(?:{phrases})") if phrases else F.lit(False), F.lit("boilerplate"))
            .when(line.rlike(STUTTER), F.lit("repetition"))
        )

    return _let(counts, reason)


def repeated_words(words: Column, window: int = WINDOW) -> Column:
    """How many words lie in a run of ``window`` words that the text has twice or more."""

    def windows(each: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(each) - window)
        return F.transform(starts, lambda i: F.xxhash64(*(F.get(each, i + k) for k in range(window))))

    hashes = F.when(F.size(words) >= window, _let(F.transform(words, lambda w: F.xxhash64(w)), windows))

    def covered(places: Column) -> Column:
        """Words in windows that begin at ``places``, in ascending order."""
        gaps = F.transform(places, lambda p, i: F.least(F.coalesce(F.get(places, i + 1) - p, F.lit(window)), F.lit(window)))
        return F.aggregate(gaps, F.lit(0), lambda total, gap: total + gap)

    def twice(marked: Column) -> Column:
        same = lambda m, j: F.coalesce(F.get(marked, j)["hash"] == m["hash"], F.lit(False))
        return F.filter(marked, lambda m, i: same(m, i - 1) | same(m, i + 1))

    def count(found: Column) -> Column:
        marked = F.array_sort(F.transform(found, lambda h, i: F.struct(h.alias("hash"), i.alias("place"))))
        places = F.array_sort(F.transform(_let(marked, twice), lambda m: m["place"]))
        return F.when(F.size(F.array_distinct(found)) < F.size(found), _let(places, covered))

    return F.coalesce(_let(hashes, count), F.lit(0)).cast("long")


def cleaned(docs: DataFrame, rules: LineRules = LineRules()) -> DataFrame:
    """One row for each row of ``docs`` (doc_id, text): doc_id; counts of the whole text
    (n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words); base_failed, for a
    text that is too short or repeats itself; lines_removed; lost_chars, the letters and
    signs in them; kept; and clean_text, the lines that stay.

    A null text counts as empty, and a text without words is not kept. Lines end at a
    line feed; of several equal lines with words, all but the first are duplicates.
    """
    solid = lambda text: F.length(F.regexp_replace(text, SPACE, ""))
    lines = F.split("text", "\n")
    texts = docs.select("doc_id", clean_text().alias("text"))
    # inline() keeps the words and lines from being computed again for each use.
    parts = F.struct(
        words_of(F.col("text")).alias("words"),
        F.transform(lines, lambda line: F.struct(line.alias("line"), failed_line(line, rules).alias("reason"))).alias("lines"),
    )
    split = texts.select("doc_id", "text", F.inline(F.array(parts)))
    full = F.transform(F.filter("lines", lambda x: x["line"].rlike(r"[^ \t\n\x0B\f\r]")), lambda x: x["line"])
    counted = split.select(
        "doc_id",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        (F.length("text") - F.length(F.regexp_replace("text", f"[{SYMBOLS}]+", ""))).cast("long").alias("n_symbols"),
        _let(full, lambda own: F.size(own) - F.size(F.array_distinct(own))).cast("long").alias("n_dup_lines"),
        repeated_words(F.col("words")).alias("n_repeat_words"),
        F.filter("lines", lambda x: x["reason"].isNotNull()).alias("removed"),
        F.array_join(F.transform(F.filter("lines", lambda x: x["reason"].isNull()), lambda x: x["line"]), "\n").alias("clean_text"),
    )
    short = F.col("n_words") < rules.least_words
    failed = short | (F.col("n_repeat_words") > F.col("n_words") * rules.repeated)
    lost = F.aggregate("removed", F.lit(0), lambda total, x: total + solid(x["line"])).cast("long")
    judged = counted.select("*", failed.alias("base_failed"), F.size("removed").cast("long").alias("lines_removed"), lost.alias("lost_chars"))
    kept = ~F.col("base_failed") & (F.col("lost_chars") <= F.col("word_chars") * rules.lost)
    return judged.withColumn("kept", kept).drop("removed")


def judged_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict for every document."""
    return cleaned(table(spark, folder, "documents")).drop("clean_text")

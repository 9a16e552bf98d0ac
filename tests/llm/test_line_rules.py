"""Line rules and counts of text quality against plain Python, on made-up texts."""

import random
import re

from coursepulse.llm import line_rules

SPACE = r"[ \t\n\x0b\f\r]+"


def counts(text):
    words = [w for w in re.split(SPACE, text or "") if w]
    windows = {}
    for i in range(len(words) - 7):
        windows.setdefault(tuple(words[i : i + 8]), []).append(i)
    repeated = {i + k for at in windows.values() if len(at) > 1 for i in at for k in range(8)}
    lines = [x for x in (text or "").split("\n") if re.sub(SPACE, "", x)]
    symbols = sum((text or "").count(c) for c in "#*$%&|<>")
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated)


def prose(seed, n=30):
    source = random.Random(seed)
    return " ".join("".join(source.choice(["ka", "lo", "mi", "ñé"]) for _ in range(3)) for _ in range(n)) + "."


def test_counts_equal_plain_python(spark):
    source = random.Random(3)
    texts = [None, "", " \n ", "a", " a\x0bb\r\nc ", "a b c d e f g h a b c d e f g h", "x " * 9, "né|#é\n<x>"]
    texts += ["".join(source.choice(["a ", "b ", "c\n", "\n", "& ", " "]) for _ in range(source.randint(5, 300))) for _ in range(200)]
    rows = [(i, t, "own") for i, t in enumerate(texts)]
    docs = spark.createDataFrame([*rows, rows[5]], "doc_id long, text string, lines string")
    found = line_rules.cleaned(docs).collect()
    assert len(found) == len(rows) + 1
    for r in found:
        own = counts(texts[r.doc_id])
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == own
        assert r.base_failed == (own[0] < 20 or 100 * own[4] > 30 * own[0]) and not (r.base_failed and r.kept)
    assert line_rules.cleaned(docs.limit(0)).count() == 0


def test_lines_are_removed_before_documents(spark):
    bad = {
        "menu": "Home | News | Sport | About us | Contact",
        "shout": "BUY THIS NOW BEFORE IT ENDS",
        "signs": "ka!! lo?? mi!! ka;; lo",
        "symbols": "Ka### lo*** mi&&& ka",
        "boilerplate": "© 2024 Example Ltd. All Rights Reserved.",
        "stutter": "so lo lo lo lo mi",
    }
    good = [prose(1), "Wait... what? “Yes!”", "NASA is a US agency.", "3/4 of it - or less", "", "It costs $5 (about 4 €)."]
    docs = [(name, f"{line}\n" + "\n".join(good)) for name, line in bad.items()]
    table = spark.createDataFrame(docs, "doc_id string, text string")
    found = {r.doc_id: r for r in line_rules.cleaned(table).collect()}
    for name in bad:
        assert found[name].clean_text == "\n".join(good) and found[name].kept, name
        assert (found[name].lines_removed, found[name].lost_chars) == (1, len(re.sub(r"\s", "", bad[name])))


def test_documents_that_lose_too_much_are_rejected(spark):
    menu = "\n".join(" | ".join(prose(i, 5).split()) for i in range(10))
    docs = spark.createDataFrame([(1, f"{prose(50)}\n{menu}"), (2, f"{prose(51, 200)}\n{menu}")], "doc_id long, text string")
    found = {r.doc_id: (r.base_failed, r.kept) for r in line_rules.cleaned(docs).collect()}
    assert found == {1: (False, False), 2: (False, True)}

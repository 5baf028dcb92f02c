"""Cleaning and tokenising on random text, against a plain-Python reading of
the same rules (Java regex semantics spelled out)."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from bugsift.functions import text as T

# Line terminators for Java's '.', and Java's \s.
_LINE = "\n\r\u0085\u2028\u2029"
_WS = " \t\n\x0b\f\r"
_PUNCT = ".,/#!$%^&*;:{}=_'~()?|"


def clean_python(s: str) -> str:
    s = s.replace("\r", " ").replace("\n", " ")
    s = re.sub(rf"\[[^{_LINE}]*\]", " ", s)
    s = s.lower()
    s = s.replace('"', "")
    s = s.translate(str.maketrans(_PUNCT, " " * len(_PUNCT)))
    s = s.replace("-", " ")
    s = re.sub(r"[0-9]+", " ", s)
    s = re.sub(rf"\[[a-zA-Z ]+[{_WS}]\]", "", s)
    s = s.replace("asf jira", "")
    return re.sub(rf"[{_WS}]+", " ", s)


def tokens_python(s: str) -> list[str]:
    low = s.lower()
    if low == "":
        return [""]
    parts = re.split(rf"[{_WS}]", low)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


# Made-up text fragments for the test, chosen to hit every rule.
ALPHABET = (list("abcxyzABCXYZ0189 \t\x0b\f\r\n[]\"'-.,/#!$%^&*;:{}=_~()?|+<>@\\`")
            + ["\u0085", "\u2028", "\u00a0", "\u200b", "Σ", "ΟΔΟΣ", "İ", "é", "😀", "asf jira",
               "ASF JIRA", "[ build ]", "[io]", "- ASF", "  "])


def test_cleaning_and_tokens_match_python_on_random_text(spark):
    rng = random.Random(11)
    texts = ["".join(rng.choice(ALPHABET) for _ in range(rng.randint(0, 25))) for _ in range(3000)]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, s string")
    rows = df.select("i", T.clean_text("s").alias("c"),
                     T.tokenize(T.clean_text("s")).alias("t")).collect()
    bad = []
    for r in rows:
        want = clean_python(texts[r["i"]])
        if r["c"] != want or r["t"] != tokens_python(want):
            bad.append((texts[r["i"]], r["c"], want, r["t"], tokens_python(want)))
    assert bad[:5] == []


def test_steps_are_idempotent_where_promised(spark):
    rng = random.Random(5)
    texts = ["".join(rng.choice(ALPHABET) for _ in range(rng.randint(0, 25))) for _ in range(500)]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    for step in (T.lowercase, T.collapse_whitespace):
        once = df.select(step("s").alias("o"))
        twice = once.select(step("o").alias("o"))
        assert [r["o"] for r in once.collect()] == [r["o"] for r in twice.collect()]
    lengths = df.select(F.length("s").alias("a"), F.length(T.strip_newlines("s")).alias("b"),
                        F.length(T.strip_punctuation("s")).alias("c"),
                        F.length(T.strip_hyphens("s")).alias("d")).collect()
    assert all(r["a"] == r["b"] == r["c"] == r["d"] for r in lengths)

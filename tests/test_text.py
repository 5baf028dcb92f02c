"""Cleaning, tokens, stop words and Porter stems on small invented rows and on
every token of the sample tables."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from bugsift.functions import porter
from bugsift.functions import text as T
from bugsift.plans import text_jobs
from tests.porter_python import porter_stem

# (input, cleaned, tokens) golden cases for the cleaning steps and the tokenizer.
CLEANING_CASES = [
    (" NPE in Foo.bar() ", " npe in foo bar ", ["", "npe", "in", "foo", "bar"]),
    ("[a] lost [b] tail", " tail", ["", "tail"]),
    ("one [x\ny] two", "one two", ["one", "two"]),
    ("x] y [z", "x] y [z", ["x]", "y", "[z"]),
    ('Don\'t use "MD-5"', "don t use md ", ["don", "t", "use", "md"]),
    ('a"b c2d', "ab c d", ["ab", "c", "d"]),
    ("jdk >= 11", "jdk > ", ["jdk", ">"]),
    ("crash - ASF JIRA", "crash ", ["crash"]),
    ("ASF  JIRA", "asf jira", ["asf", "jira"]),
    ("1.2.3", " ", []),
    ("", "", [""]),
    (None, None, []),
]


def test_clean_and_tokenize_golden_cases(spark):
    df = spark.createDataFrame([(i, s) for i, (s, _, _) in enumerate(CLEANING_CASES)],
                               "i int, s string")
    out = {r["i"]: r for r in df.select(
        "i", T.clean_text("s").alias("c"), T.tokenize(T.clean_text("s")).alias("t")).collect()}
    for i, (_, cleaned, tokens) in enumerate(CLEANING_CASES):
        assert out[i]["c"] == cleaned, CLEANING_CASES[i]
        assert out[i]["t"] == tokens, CLEANING_CASES[i]


@pytest.mark.parametrize("fn, text, expected", [
    (T.strip_newlines, "a\r\nb", "a  b"),
    (T.strip_brackets, "[a] lost [b] tail", "  tail"),
    (T.strip_brackets, "one [x\ny] two", "one [x\ny] two"),
    (T.strip_brackets, "a [b] c [d] e", "a   c   e"),
    (T.lowercase, "ΟΔΟΣ ΣΑ", "οδος σα"),
    (T.lowercase, "İx", "i̇x"),
    (T.strip_quotes, 'a"b c', "ab c"),
    (T.strip_punctuation, "a.b,c/d#e!f$g%h^i&j*k;l:m{n}o=p_q'r~s(t)u?v|w+<>@\\`[]-\"",
     "a b c d e f g h i j k l m n o p q r s t u v w+<>@\\`[]-\""),
    (T.strip_hyphens, "a-b–c", "a b–c"),
    (T.strip_digits, "c2d 1.2.3 utf8 ٣", "c d  . .  utf  ٣"),
    (T.strip_key_tags, "[ build ] fix", " fix"),
    (T.strip_key_tags, "[io] x [Test] [ ]", "[io] x [Test] [ ]"),
    (T.strip_key_tags, "[a\t]", ""),
    (T.strip_boilerplate, "xasf jiray ASF JIRA asf  jira", "xy ASF JIRA asf  jira"),
    (T.collapse_whitespace, " a \t\x0b\f b   c​ ", " a b   c​ "),
])
def test_single_steps(spark, fn, text, expected):
    got = spark.createDataFrame([(text,)], "s string").select(fn("s").alias("o")).first()["o"]
    assert got == expected


def test_tokenize_edge_cases(spark):
    rows = [("   ",), ("a \u0085",), (" a  b ",), ("\u0085",)]
    got = [r["t"] for r in spark.createDataFrame(rows, "s string")
           .select(T.tokenize("s").alias("t")).collect()]
    assert got == [[], ["a", "\u0085"], ["", "a", "", "b"], ["\u0085"]]


def test_stopwords_keep_order_and_repeats(spark):
    df = spark.createDataFrame([(["the", "not", "of", "not", "", "it's"],)], "t array<string>")
    assert df.select(T.remove_stopwords("t").alias("k")).first()["k"] == ["not", "not", ""]


def test_porter_golden_cases(spark):
    cases = {"caresses": "caress", "ponies": "poni", "cats": "cat", "motoring": "motor",
             "hopping": "hop", "filing": "file", "happy": "happi", "relational": "relat",
             "generalizations": "gener", "oscillators": "oscil", "using": "us", "ab": "ab",
             "": "", "feed": "feed", "agreed": "agre", "sky": "sky", "yyy": "yyi",
             "revival": "reviv", "activate": "activ"}
    df = spark.createDataFrame([(k,) for k in cases], "w string")
    got = {r["w"]: r["s"] for r in df.select("w", porter.stem(F.col("w")).alias("s")).collect()}
    assert got == cases


@pytest.mark.parametrize("scale", ["sf0.1", "odd"])
def test_porter_matches_plain_python_on_every_token(spark, data_root, scale):
    tables_dir = os.path.join(data_root, scale)
    rows = text_jobs.stem_dictionary(spark, tables_dir).collect()
    assert rows
    wrong = [(r["token"], r["stem"], porter_stem(r["token"])) for r in rows
             if r["stem"] != porter_stem(r["token"])]
    assert wrong == []


def test_stem_tokens_keep_positions(spark):
    df = spark.createDataFrame([(["", "running", "at", "runs", "running"],), ([],)],
                               "kept array<string>")
    got = [r["s"] for r in df.select(porter.stem_array(F.col("kept")).alias("s")).collect()]
    assert got == [["", "run", "at", "run", "run"], []]


def test_drop_short_measured_after_stemming(spark):
    df = spark.createDataFrame([(["using", "us", "", "abc", "été"],)], "s array<string>")
    assert df.select(T.drop_short_tokens("s").alias("w")).first()["w"] == ["using", "abc", "été"]

"""Column expressions that clean and split issue summaries.

The ten cleaning steps run in a fixed order inside :func:`clean_text`. Each one
maps a string Column to a string Column and passes null through. All of them
are native Spark expressions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whitespace as Java's regex \s sees it: space, tab, LF, VT, FF and CR.
WHITESPACE_CLASS = "[ \\t\\n\\x0B\\f\\r]"

# The 22 ASCII punctuation marks that cleaning turns into spaces.
PUNCTUATION_MARKS = ".,/#!$%^&*;:{}=_'~()?|"

# Tracker boilerplate removed from summaries.
BOILERPLATE_PHRASE = "asf jira"

# Default stop list: articles, prepositions, conjunctions, pronouns and
# contractions, 63 words. It keeps negations and auxiliary verbs.
STOP_WORDS = (
    "a", "an", "the",
    "at", "by", "for", "in", "of", "off", "on", "out", "with",
    "although", "and", "but", "or", "so", "though", "yet",
    "he", "her", "hers", "herself", "him", "himself", "his", "i", "it", "its",
    "itself", "me", "my", "myself", "our", "ours", "ourselves", "she", "that",
    "their", "theirs", "them", "themselves", "these", "they", "this", "those",
    "we", "what", "which", "who", "whom", "you", "your", "yours", "yourself",
    "yourselves",
    "it's", "she's", "that'll", "you'd", "you'll", "you're", "you've",
)

MIN_TOKEN_LENGTH = 3


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_newlines(c: Column | str) -> Column:
    """Each CR and each LF becomes one space."""
    return F.translate(_col(c), "\r\n", "  ")


def strip_brackets(c: Column | str) -> Column:
    """Per line, the span from the first '[' to the last ']' becomes one space.

    Java's '.' stops at line terminators, so a span never crosses a line.
    """
    return F.regexp_replace(_col(c), r"\[.*\]", " ")


def lowercase(c: Column | str) -> Column:
    """Unicode default lower-case mapping, final sigma included."""
    return F.lower(_col(c))


def strip_quotes(c: Column | str) -> Column:
    """Delete every straight double quote."""
    return F.translate(_col(c), '"', "")


def strip_punctuation(c: Column | str, marks: str = PUNCTUATION_MARKS) -> Column:
    """Each listed punctuation mark becomes one space."""
    return F.translate(_col(c), marks, " " * len(marks))


def strip_hyphens(c: Column | str) -> Column:
    """Each ASCII hyphen becomes one space."""
    return F.translate(_col(c), "-", " ")


def strip_digits(c: Column | str) -> Column:
    """Each run of ASCII digits becomes one space, even inside a word."""
    return F.regexp_replace(_col(c), "[0-9]+", " ")


def strip_key_tags(c: Column | str) -> Column:
    """Delete '[', letters or spaces, one whitespace character, then ']'."""
    return F.regexp_replace(_col(c), r"\[[a-zA-Z ]+\s\]", "")


def strip_boilerplate(c: Column | str, phrase: str = BOILERPLATE_PHRASE) -> Column:
    """Delete every occurrence of the literal phrase, case-sensitively."""
    return F.replace(_col(c), F.lit(phrase), F.lit(""))


def collapse_whitespace(c: Column | str) -> Column:
    """Each run of ASCII whitespace becomes one space; nothing is trimmed."""
    return F.regexp_replace(_col(c), r"\s+", " ")


CLEANING_STEPS = (
    strip_newlines,
    strip_brackets,
    lowercase,
    strip_quotes,
    strip_punctuation,
    strip_hyphens,
    strip_digits,
    strip_key_tags,
    strip_boilerplate,
    collapse_whitespace,
)


def clean_text(c: Column | str) -> Column:
    """Apply the ten cleaning steps in their fixed order."""
    out = _col(c)
    for step in CLEANING_STEPS:
        out = step(out)
    return out


def _empty_strings() -> Column:
    return F.array().cast("array<string>")


def tokenize(c: Column | str) -> Column:
    """Lower-case and cut at every whitespace character, like Java's split.

    Pieces keep their order; trailing empty pieces are dropped and all others
    stay, so a leading space gives a leading ''. Text of only whitespace gives
    [], '' gives [''] and null gives [].
    """
    low = F.lower(_col(c))
    trimmed = F.regexp_replace(low, WHITESPACE_CLASS + "+\\z", "")
    return (F.when(low.isNull(), _empty_strings())
            .when(low == "", F.array(F.lit("")))
            .when(trimmed == "", _empty_strings())
            .otherwise(F.split(trimmed, WHITESPACE_CLASS, -1)))


def remove_stopwords(tokens: Column | str, stop_words: Iterable[str] = STOP_WORDS) -> Column:
    """Drop tokens that equal a stop word exactly; order and repeats stay."""
    words = list(stop_words)
    return F.filter(_col(tokens), lambda t: ~t.isin(words))


def drop_short_tokens(tokens: Column | str, min_length: int = MIN_TOKEN_LENGTH) -> Column:
    """Keep tokens of at least ``min_length`` code points."""
    return F.filter(_col(tokens), lambda t: F.length(t) >= min_length)

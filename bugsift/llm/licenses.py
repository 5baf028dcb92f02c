"""License scan: notices and identifier tags found in one pass over a text.

An Aho-Corasick automaton finds every phrase in the normalised words of a text.
Behind an identifier tag stands an expression of licence names joined by and,
or and with; a shunting-yard parser reads and evaluates it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from bugsift.llm.documents import word_bytes

# Notices whose places are reported, and the licence each one names.
BASE_PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

# Further notices; they add labels only.
MORE_PHRASES = {
    "permission is hereby granted free of charge to any person obtaining a copy": "mit",
    "redistribution and use in source and binary forms": "bsd",
    "gnu general public license version 2": "gpl-2",
    "gnu general public license version 3": "gpl-3",
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl-3",
    "mozilla public license": "mpl-2",
    "cc by sa": "cc-by-sa",
    "all rights reserved": "all-rights-reserved",
}

TAG = "spdx license identifier"
_find_tags = re.compile(r"(?i)spdx-license-identifier:").finditer
_next_token = re.compile(r"[ \t]*([()]|[A-Za-z0-9.+:-]+)").match

# How freely a text under the licence may be reused, from 0 to 1. Names are
# matched by their longest listed beginning, so gpl-2.0-only reads as gpl-2.
FREEDOM = {
    "0bsd": 1.0, "apache-2": 1.0, "bsd": 1.0, "cc0": 1.0, "isc": 1.0, "mit": 1.0,
    "unlicense": 1.0, "cc-by": 0.9, "mpl-2": 0.7, "lgpl": 0.6, "cc-by-sa": 0.5, "gpl-2": 0.3,
    "gpl-3": 0.3, "agpl-3": 0.2, "cc-by-nc": 0.1, "cc-by-nd": 0.1, "all-rights-reserved": 0.0,
}
WITH_EXCEPTION = 0.3        # what an exception adds to a licence's freedom
STRENGTH = {"or": 1, "and": 2, "with": 3}

SCAN_TYPE = ("n_words bigint, n_base bigint, first_word bigint, last_word bigint, "
             "base_labels string, labels string, score double")


def license_name(name: str) -> str:
    """The listed licence with the longest name that begins this one, else the name."""
    name = name.lower().removesuffix("+")
    known = [k for k in FREEDOM if name == k or name.startswith((f"{k}-", f"{k}."))]
    return max(known, key=len, default=name)


def evaluate_expression(text: str) -> tuple[set[str], float] | None:
    """Licence names and freedom of an expression; None if it is malformed.

    ``or`` lets the reader choose, so the freer side counts; ``and`` binds to
    both, so the stricter side counts; ``with`` adds an exception to a licence.
    Unknown licences count as 0. ``with`` binds tightest, then ``and``, ``or``.
    """
    values: list[tuple[set[str], float]] = []
    waiting: list[str] = []

    def apply(operator: str) -> None:
        right, left = values.pop(), values.pop()
        if operator == "with":
            values.append((left[0], min(1.0, left[1] + WITH_EXCEPTION)))
        else:
            choose = max if operator == "or" else min
            values.append((left[0] | right[0], choose(left[1], right[1])))

    operand_next = True
    for token in re.findall(r"[()]|[A-Za-z0-9.+:-]+", text):
        word = token.lower()
        if (word in STRENGTH or word == ")") == operand_next:
            return None
        if word == "(":
            waiting.append(word)
        elif word == ")":
            while waiting and waiting[-1] != "(":
                apply(waiting.pop())
            if not waiting:
                return None
            waiting.pop()
        elif word in STRENGTH:
            while waiting and STRENGTH.get(waiting[-1], 0) >= STRENGTH[word]:
                apply(waiting.pop())
            waiting.append(word)
            operand_next = True
        else:
            name = license_name(token)
            values.append(({name}, FREEDOM.get(name, 0.0)))
            operand_next = False
    if operand_next or "(" in waiting:
        return None
    while waiting:
        apply(waiting.pop())
    return values[0]


def leading_expression(text: str, at: int = 0) -> str:
    """The longest well-formed expression that begins at ``at``; empty if none does.

    Comment marks and prose behind a licence name are left out.
    """
    end, start, depth, operand_next = at, at, 0, True
    while token := _next_token(text, at):
        word, at = token[1].lower(), token.end()
        if word == "(" and operand_next:
            depth += 1
        elif word == ")" and not operand_next and depth:
            depth -= 1
        elif (word in STRENGTH) == operand_next or word in "()":
            break
        else:
            operand_next = not operand_next
        if not operand_next and not depth:
            end = at
    return text[start:end]


@lru_cache(maxsize=1)
def _automaton() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for phrase in (*BASE_PHRASES, *MORE_PHRASES, TAG):
        found.add_word(f" {phrase} ", phrase)
    found.make_automaton()
    return found


def scan_text(text: str | None) -> dict:
    """Scan one text; see ``license_scan``."""
    words = word_bytes(text)
    line = f" {b' '.join(words).decode('latin-1')} "
    starts, base, labels, freedoms = [], set(), set(), []
    read, spaces = 0, 0
    for end, phrase in _automaton().iter(line):
        if phrase == TAG:
            continue
        if phrase in BASE_PHRASES:
            spaces, read = spaces + line.count(" ", read, end + 1), end + 1
            starts.append(spaces - phrase.count(" ") - 2)
            base.add(BASE_PHRASES[phrase])
        label = BASE_PHRASES.get(phrase) or MORE_PHRASES[phrase]
        labels.add(label)
        freedoms.append(FREEDOM[label])
    if f" {TAG} " in line:
        for tag in _find_tags(text):
            value = evaluate_expression(leading_expression(text, tag.end()))
            if value:
                labels |= value[0]
                freedoms.append(value[1])
    return {"n_words": len(words), "n_base": len(starts),
            "first_word": min(starts, default=None), "last_word": max(starts, default=None),
            "base_labels": ",".join(sorted(base)), "labels": ",".join(sorted(labels)),
            "score": min(freedoms, default=0.0)}


def license_scan(text: Column | str) -> Column:
    """Struct of what a text's licence notices and identifier tags say.

    n_words; n_base places of ``BASE_PHRASES``, with the first and the last word
    they start at (null without any); base_labels and labels, sorted and
    comma-joined; score: how freely the text may be reused, by its strictest
    notice, 0 without any. A null text counts as empty. Of a tag's line the longest
    well-formed expression counts. Time grows with the length of a text.
    """
    @F.arrow_udf(SCAN_TYPE)
    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kind = pa.struct([("n_words", pa.int64()), ("n_base", pa.int64()),
                          ("first_word", pa.int64()), ("last_word", pa.int64()),
                          ("base_labels", pa.string()), ("labels", pa.string()),
                          ("score", pa.float64())])
        for batch in batches:
            yield pa.array([scan_text(text.as_py()) for text in batch], kind)

    return scan(text)

"""Secret scan with a trigram index.

From each rule's regular expression follow the trigrams that any match must
contain, as alternatives of sets. An inverted index holds which texts contain
which of these trigrams; intersecting its postings leaves the texts a rule can
match at all, and only these are searched with the expression. A rule without
mandatory trigrams searches every text. Everything runs as DataFrame functions.
"""

from __future__ import annotations

import re._constants as node
import re._parser
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bugsift.session import materialize

GAP = "\0"      # any text between two literal parts of an expression
CHUNK = 64      # matches of a text whose places are added up at a time


@dataclass(frozen=True)
class SecretRule:
    """A kind of secret: its expression, and the least length of one group's text.

    Matches are leftmost and do not overlap. A match that is too short is
    dropped, and the search goes on behind it.
    """

    kind: str
    pattern: str
    group: int = 0
    least: int = 0


# Ranked by kind where two secrets start at the same place.
RULES = (
    SecretRule("assign", r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
                         r"([A-Za-z0-9+/_.=-]+)", group=1, least=6),
    SecretRule("access", r"AKIA[A-Z0-9]+", least=20),
    SecretRule("hex", r"[0-9a-f]{24,}"),        # shorter runs need not be listed to be dropped
    SecretRule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    SecretRule("code_host", r"ghp_[A-Za-z0-9]{36,}"),
    SecretRule("chat_bot", r"xoxb-[A-Za-z0-9-]{10,}"),
    SecretRule("web_token", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+"),
)


def _literals(parsed) -> set[str]:
    """The strings a match can consist of, lower-cased, with GAP for anything else."""
    found = {""}
    for kind, value in parsed:
        if kind is node.LITERAL:
            parts = {chr(value).lower()}
        elif kind is node.SUBPATTERN:
            parts = _literals(value[-1])
        elif kind is node.BRANCH:
            parts = set().union(*map(_literals, value[1]))
        elif kind in (node.MAX_REPEAT, node.MIN_REPEAT) and value[0] > 0:
            parts = {part + GAP for part in _literals(value[2])}
        else:
            parts = {GAP}
        found = {a + b for a in found for b in parts}
    return found


def trigram_query(pattern: str) -> list[list[str]]:
    """Alternatives of trigrams: any match contains all trigrams of one of them.

    Trigrams are lower-cased. The list is empty if some match needs none.
    """
    alternatives = {frozenset(part[i:i + 3] for part in literal.split(GAP)
                              for i in range(len(part) - 2))
                    for literal in _literals(re._parser.parse(pattern))}
    return [] if frozenset() in alternatives else sorted(map(sorted, alternatives))


def trigram_postings(docs: DataFrame, trigrams: list[str], text_col: str = "text") -> DataFrame:
    """Inverted index (trigram, text_key) over the given lower-case trigrams.

    text_key is a hash of the text, so copies share their postings.
    """
    # The text is lower-cased once: inside the inner function it is a variable.
    held = F.transform(F.array(F.lower(text_col)), lambda text: F.filter(
        F.array(*map(F.lit, trigrams)), lambda trigram: F.contains(text, trigram)))[0]
    return docs.select(F.explode(held).alias("trigram"),
                       F.xxhash64(text_col).alias("text_key")).distinct()


def candidate_texts(postings: DataFrame, queries: dict[str, list[list[str]]]) -> DataFrame:
    """Intersect postings: (text_key, kinds) for texts that satisfy a rule's query."""
    held = postings.groupBy("text_key").agg(F.collect_set("trigram").alias("held"))

    def satisfied(alternatives: list[list[str]]) -> Column:
        tests = [F.size(F.array_except(F.array(*map(F.lit, needed)), "held")) == 0
                 for needed in alternatives]
        return F.array_contains(F.array(*tests), True)

    kinds = F.array_compact(F.array(*[F.when(satisfied(q), F.lit(kind))
                                      for kind, q in queries.items()]))
    return held.select("text_key", kinds.alias("kinds")).where(F.size("kinds") > 0)


def rule_spans(text: Column, rule: SecretRule, rank: int) -> Column:
    """Array of (start, rank, kind, end) of a rule's matches, in code points.

    A match starts behind all text between matches and all matches before it.
    Lengths are added up within chunks of matches, then over chunks, so that
    the time grows with the number of matches.
    """
    pattern = F.lit(rule.pattern)
    matches = F.arrays_zip(
        F.split(text, rule.pattern, -1).alias("before"),
        F.regexp_extract_all(text, pattern, F.lit(0)).alias("match"),
        F.regexp_extract_all(text, pattern, F.lit(rule.group)).alias("value"))
    matches = F.filter(matches, lambda m: m["match"].isNotNull())
    kind = "array<struct<start:int,rank:int,kind:string,end:int,keep:boolean>>"

    def last(values: Column) -> Column:
        return F.try_element_at(values, F.lit(-1))

    def add(spans: Column, m: Column, first: Column) -> Column:
        start = F.coalesce(last(spans)["end"], first) + F.length(m["before"])
        return F.concat(spans, F.array(F.struct(
            start.alias("start"), F.lit(rank).alias("rank"), F.lit(rule.kind).alias("kind"),
            (start + F.length(m["match"])).alias("end"),
            (F.length(m["value"]) >= rule.least).alias("keep"))))

    def cut(found: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(found), F.lit(1)), F.lit(CHUNK))
        return F.transform(starts, lambda at: F.slice(found, at, CHUNK))

    def placed(chunks: Column) -> Column:
        lengths = F.transform(chunks, lambda chunk: F.aggregate(
            chunk, F.lit(0), lambda n, m: n + F.length(m["before"]) + F.length(m["match"])))
        firsts = F.aggregate(lengths, F.array(F.lit(0)), lambda sums, n: F.concat(
            sums, F.array(last(sums) + n)))
        return F.flatten(F.zip_with(chunks, F.slice(firsts, 1, F.size(chunks)), lambda chunk, first:
                                    F.aggregate(chunk, F.array().cast(kind),
                                                lambda spans, m: add(spans, m, first))))

    # Each array is computed once: inside the inner function it is a variable.
    chunks = F.transform(F.array(matches), cut)
    spans = F.transform(chunks, placed)[0]
    return F.transform(F.filter(spans, lambda s: s["keep"]),
                       lambda s: F.struct(s["start"].alias("start"), s["rank"].alias("rank"),
                                          s["kind"].alias("kind"), s["end"].alias("end")))


def find_secrets(docs: DataFrame, rules: tuple[SecretRule, ...] = RULES,
                 text_col: str = "text") -> DataFrame:
    """Add ``secrets`` to ``docs``: an array of (start, rank, kind, end) by start and rank.

    Offsets count code points; the end is exclusive. Null and empty texts have
    an empty array. All rows and columns stay, repeated rows included, but an
    existing column ``secrets`` is replaced.
    """
    queries = {rule.kind: trigram_query(rule.pattern) for rule in rules}
    indexed = {kind: query for kind, query in queries.items() if query}
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")
    keyed = docs.select(row, F.xxhash64(text_col).alias("text_key"))
    if indexed:
        trigrams = sorted({t for query in indexed.values() for needed in query for t in needed})
        postings = materialize(trigram_postings(docs, trigrams, text_col), "trigrams")
        keyed = keyed.join(candidate_texts(postings, indexed), "text_key", "left")
    text = F.col("row")[text_col]
    nothing = F.array().cast("array<struct<start:int,rank:int,kind:string,end:int>>")
    found = [F.when(F.array_contains("kinds", rule.kind) if rule.kind in indexed
                    else text.rlike(rule.pattern), rule_spans(text, rule, rank))
             .otherwise(nothing) for rank, rule in enumerate(rules)]
    return keyed.select(*[F.col("row")[c].alias(c) for c in docs.columns if c != "secrets"],
                        F.array_sort(F.concat(*found)).alias("secrets"))

"""Remove personal data and the words that give it away.

Addresses and numbers are found by their form. Other words can still reveal
them: if a word occurs almost only in texts with one address, it points to it. How
much a word tells about an entity is their pointwise mutual information over
the corpus, divided by the entity's own information content, so 1 means that
the word names the entity as surely as its own text does. Every rare word of a
text meets its address once, so a single meeting tells nothing. Most entities
occur once, so the kinds of entity count as entities too: a word can reveal that a
text holds a phone number, whichever it is. Words above one threshold are
generalised, words above a higher one removed.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bugsift.session import materialize

KINDS = ("email", "ip", "card", "phone")        # found by their form
GENERALISE, REMOVE = "generalise", "remove"     # words that give an entity away
GENERALISE_FROM, REMOVE_FROM = 0.7, 0.95
LEAST_LETTERS = 3
BROADCAST_TERMS = 1_000_000     # about 30 MB of words

_LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_domain = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+").match
_addresses = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}").finditer
_digit_runs = re.compile(r"[0-9](?:[ -]?[0-9])+").finditer
_phones = re.compile(r"\+[0-9][ ().0-9-]+[0-9]").finditer
_words = re.compile(r"[^\W\d_]+").finditer
_not_digits = re.compile(r"[^0-9]+")

FOUND_TYPE = pa.struct([
    ("spans", pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()),
                                  ("end", pa.int32())]))),
    ("entities", pa.list_(pa.string())),
    ("words", pa.list_(pa.struct([("term", pa.string()), ("places", pa.list_(pa.struct([
        ("start", pa.int32()), ("end", pa.int32())])))])))])
SPANS = "array<struct<kind:string,start:int,end:int>>"


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Work outwards from each @, so that long runs are read once."""
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in _LOCAL_PART:
            start -= 1
        domain = _domain(text, at + 1) if start < at else None
        if domain:
            end = domain.end()
            yield start, end
        at = text.find("@", at + 1)


def passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(doubled) + sum(map(int, digits[::-2]))) % 10 == 0


def form_spans(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of all personal data with a fixed form, by kind and start.

    Matches of a kind are leftmost and do not overlap; one that fails its check
    (parts up to 255, digit count, Luhn) is dropped, and the search goes on behind it.
    """
    found = [("email", *span) for span in _emails(text)]
    for m in _addresses(text):
        if all(len(p) <= 3 and int(p) <= 255
               for p in (x.lstrip("0") or "0" for x in m[0].split("."))):
            found.append(("ip", *m.span()))
    for m in _digit_runs(text):
        digits = _not_digits.sub("", m[0])
        if 13 <= len(digits) <= 19 and passes_luhn(digits):
            found.append(("card", *m.span()))
    for m in _phones(text) if "+" in text else ():
        if 9 <= len(_not_digits.sub("", m[0])) <= 15:
            found.append(("phone", *m.span()))
    return found


def _entity(text: str, kind: str, start: int, end: int) -> str:
    value = text[start:end]
    return f"{kind}:{value.lower() if kind in ('email', 'ip') else _not_digits.sub('', value)}"


def _other_words(text: str, spans: list[tuple[str, int, int]]) -> list[dict]:
    """The words of a text that lie in no span, each with all its places."""
    inside = {i for _, start, end in spans for i in range(start, end)}
    places: dict[str, list[dict]] = {}
    for word in _words(text):
        a, b = word.span()
        if b - a >= LEAST_LETTERS and a not in inside and b - 1 not in inside:
            places.setdefault(word[0].lower(), []).append({"start": a, "end": b})
    return [{"term": term, "places": at} for term, at in places.items()]


def _found(text: Column | str) -> Column:
    """Spans of a text, the entities they name and, if there are any, its other words."""
    @F.arrow_udf(f"spans {SPANS}, entities array<string>, "
                 "words array<struct<term:string,places:array<struct<start:int,end:int>>>>")
    def find(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            rows = []
            for value in batch:
                text = value.as_py() or ""
                spans = form_spans(text)
                rows.append({"spans": [dict(zip(("kind", "start", "end"), s)) for s in spans],
                             "entities": sorted({_entity(text, *s) for s in spans}
                                                | {kind for kind, _, _ in spans}),
                             "words": _other_words(text, spans) if spans else []})
            yield pa.array(rows, FOUND_TYPE)

    return find(text)


def _term_documents(docs: DataFrame, terms: DataFrame, text_col: str) -> DataFrame:
    """(term, n_term): in how many documents each of the terms occurs."""
    words = docs.select(F.explode(F.array_distinct(F.split(F.lower(text_col), r"[^\p{L}]+")))
                        .alias("term"))
    if terms.count() <= BROADCAST_TERMS:
        return words.join(F.broadcast(terms), "term").groupBy("term").agg(
            F.count("*").alias("n_term"))
    return words.groupBy("term").agg(F.count("*").alias("n_term")).join(terms, "term")


def _words_with_entities(texts: DataFrame) -> DataFrame:
    """(text_key, copies, entity, n_entity, term, places): each word of a text with its entities.

    Entities of a single text are left out, as nothing can be learned about them.
    Entities that the same texts hold are revealed by the same words, so one of
    them stands for all. A long list of addresses costs no more than one address.
    """
    held = texts.select("text_key", "copies", F.explode("entities").alias("entity"))
    entities = held.groupBy("entity").agg(
        F.sum("copies").alias("n_entity"), F.count("*").alias("n_texts"),
        F.bit_xor(F.xxhash64("text_key")).alias("held_by")).where("n_texts > 1").groupBy(
            "held_by", "n_texts", "n_entity").agg(F.min("entity").alias("entity"))
    return (held.join(entities.select("entity", "n_entity"), "entity")
            .join(texts.select("text_key", "words"), "text_key")
            .select("text_key", "copies", "entity", "n_entity", F.inline("words")))


def revealing_terms(met: DataFrame, docs: DataFrame, n_docs: int, text_col: str = "text",
                    generalise_from: float = GENERALISE_FROM) -> DataFrame:
    """(entity, term, disclosure) of words that tell ``generalise_from`` or more of an entity.

    ``met`` has the words of every different text with its entities. How often a
    document with the word holds the entity is counted over documents, then drawn
    towards the entity's share of all documents: wholly if word and entity met in
    one text, and half as much for every further text. Copies of a text are no
    evidence of their own.
    """
    pairs = materialize(met.groupBy("entity", "n_entity", "term").agg(
        F.sum("copies").alias("n_both"), F.count("*").alias("n_texts"))
        .where((F.col("n_entity") < n_docs) & (F.col("n_texts") > 1)), "pairs")
    terms = _term_documents(docs, pairs.select("term").distinct(), text_col)
    # Letters outside Unicode's letter classes may split a word differently there.
    n_term = F.greatest("n_both", F.coalesce("n_term", F.lit(0)))
    share = F.col("n_entity") / F.lit(n_docs)
    doubt = F.pow(F.lit(0.5), F.col("n_texts") - 1)
    given_term = (1 - doubt) * F.col("n_both") / n_term + doubt * share
    disclosure = F.log(given_term / share) / -F.log(share)
    return (pairs.join(terms, "term", "left")
            .select("entity", "term", disclosure.alias("disclosure"))
            .where(F.col("disclosure") >= generalise_from))


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       generalise_from: float = GENERALISE_FROM,
                       remove_from: float = REMOVE_FROM) -> DataFrame:
    """Return (id, text_key, personal), one row per document.

    ``personal`` is an array of (kind, start, end) in code points: the spans found
    by their form, by kind as in ``KINDS`` and start, then those of revealing
    words, ``generalise`` before ``remove``. text_key is a hash of the text. Null
    and empty texts have an empty array. Repeated rows and null ids stay; other
    columns are ignored, whatever their names.
    """
    found = materialize(docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_key"),
                                    _found(text_col).alias("found"))
                        .select("id", "text_key", "found.*"), "personal-data")
    texts = materialize(found.where(F.size("entities") > 0).groupBy("text_key").agg(
        F.count("*").alias("copies"), F.first("entities").alias("entities"),
        F.first("words").alias("words")), "texts")
    met = _words_with_entities(texts)
    revealing = revealing_terms(met, docs, found.count(), text_col, generalise_from)
    strongest = (met.select("text_key", "entity", "term", "places")
                 .join(revealing, ["entity", "term"])
                 .select("text_key", "disclosure", F.inline("places"))
                 .groupBy("text_key", "start", "end").agg(F.max("disclosure").alias("disclosure")))
    kind = F.when(F.col("disclosure") >= remove_from, REMOVE).otherwise(GENERALISE)
    words = strongest.groupBy("text_key").agg(F.array_sort(F.collect_list(F.struct(
        kind.alias("kind"), "start", "end"))).alias("words"))
    return found.select("id", "text_key", "spans").join(words, "text_key", "left").select(
        F.col("id").alias(id_col), "text_key",
        F.concat("spans", F.coalesce("words", F.array().cast(SPANS))).alias("personal"))


def redact_text(text: str, spans: list[tuple[str, int, int]]) -> str:
    """Put [KIND] for personal data, [...] for generalised words, nothing for removed ones.

    Where spans overlap, the one that starts first is replaced, up to its end.
    """
    out, at = [], 0
    for start, end, kind in sorted((s, e, k) for k, s, e in spans):
        if start >= at:
            out += [text[at:start], {GENERALISE: "[...]", REMOVE: ""}.get(kind, f"[{kind.upper()}]")]
        at = max(at, end)
    return "".join([*out, text[at:]])


def sanitise(docs: DataFrame, text_col: str = "text", **thresholds: float) -> DataFrame:
    """Return ``docs`` with personal data and revealing words replaced in its text.

    Rows, columns and null texts stay as they are.
    """
    @F.arrow_udf("string")
    def redacted(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return pa.array([t if not s else redact_text(t, [tuple(x.values()) for x in s])
                         for t, s in zip(texts.to_pylist(), spans.to_pylist())], pa.string())

    personal = (find_personal_data(docs.select(F.lit(0).alias("id"), text_col), "id", text_col,
                                    **thresholds)
                .where(F.size("personal") > 0).select("text_key", "personal")
                .dropDuplicates(["text_key"]))
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")
    joined = docs.select(row, F.xxhash64(text_col).alias("text_key")).join(
        personal, "text_key", "left")
    return joined.select(*[redacted(F.col("row")[c], "personal").alias(c) if c == text_col
                           else F.col("row")[c].alias(c) for c in docs.columns])

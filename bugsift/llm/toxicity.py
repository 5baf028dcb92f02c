"""Toxicity by a weighted lexicon, learned from labelled texts.

Texts are folded first, so that letters of other scripts and digits that look
like a letter read as that letter. An Aho-Corasick automaton then finds the
lexicon's words and word beginnings. Their weights, without those inside
harmless phrases, are summed and divided by the text's length; a logistic curve
turns that into a score.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SAMPLE = 10_000             # labelled texts that a model learns from, at most
MOST_TERMS = 20_000         # candidates for the lexicon, at most
PREFIXES = (3, 12)          # lengths of word beginnings that may enter the lexicon
LEAST_TOXIC = 4             # toxic neighbourhoods that a term must have
LEAST_ODDS = 2.0            # how much likelier it must be in toxic texts, at the least ...
CERTAINTY = 2.5             # ... with so many standard errors to spare
EXTRA_WORDS = 20            # added to every length, so that one word does not decide a short text

# Words of the lexicon are harmless inside these phrases.
HARMLESS_PHRASES = ("clown fish", "class clown", "circus clown", "trash can", "trash bin",
                    "trash collection", "pathetic fallacy", "sore loser", "winner and loser")

# Cyrillic and Greek letters that look like a Latin one.
LOOKALIKES = str.maketrans({
    "а": "a", "в": "b", "с": "c", "ԁ": "d", "е": "e", "һ": "h", "н": "h", "і": "i", "ј": "j",
    "к": "k", "ӏ": "l", "м": "m", "о": "o", "р": "p", "ԛ": "q", "г": "r", "ѕ": "s", "т": "t",
    "ѵ": "v", "ѡ": "w", "х": "x", "у": "y",
    "α": "a", "β": "b", "ε": "e", "η": "n", "ι": "i", "κ": "k", "ν": "v", "ο": "o", "ρ": "p",
    "τ": "t", "υ": "u", "χ": "x", "ω": "w"})
# Digits and marks that stand for a letter inside a word. 1 may be an i or an l,
# so folding writes both as i.
SUBSTITUTES = str.maketrans("01345789@$!", "oieastbgasi")
_SUBSTITUTED = re.compile(r"(?:(?<=[^\W\d_])|(?<![^\W_]))[0-9@$!]+(?=[^\W\d_])")
_BETWEEN_WORDS = re.compile(r"[\W_]+")

FOUND_TYPE = "score double, terms array<string>"


def fold(text: str | None) -> str:
    """Lower-case words with one space before, between and behind them; null has none."""
    text = (text or "").lower()
    if not text.isascii():
        text = unicodedata.normalize("NFKC", text).translate(LOOKALIKES)
    text = _SUBSTITUTED.sub(lambda found: found[0].translate(SUBSTITUTES), text)
    return f" {_BETWEEN_WORDS.sub(' ', text).strip()} ".replace("l", "i")


@dataclass(frozen=True)
class ToxicityModel:
    """Weights of folded terms, ``" word "`` or ``" beginning"``, and the score's curve."""

    weights: dict[str, float]
    harmless: tuple[str, ...] = HARMLESS_PHRASES
    slope: float = 0.0
    offset: float = 0.0

    def automaton(self) -> ahocorasick.Automaton:
        found = ahocorasick.Automaton()
        for term, weight in self.weights.items():
            found.add_word(term, (term, weight))
        for phrase in map(fold, self.harmless):
            found.add_word(phrase, (phrase, None))
        found.make_automaton()
        return found


def _matches(terms: ahocorasick.Automaton, folded: str) -> dict[int, tuple[str, float]]:
    """The longest term at each word where one begins, outside harmless phrases."""
    found, harmless = {}, []
    if len(terms):
        for end, (term, weight) in terms.iter(folded):
            start = end - len(term) + 1
            if weight is None:
                harmless.append((start, end))
            else:                       # of terms with one start the longest ends last
                found[start] = (term, weight)
    for start, end in harmless:
        for at in [at for at in range(start, end) if at in found]:
            del found[at]
    return found


def _density(found: dict[int, tuple[str, float]], folded: str) -> float:
    return sum(weight for _, weight in found.values()) / (folded.count(" ") - 1 + EXTRA_WORDS)


def labelled_sample(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id",
                    text_col: str = "text", label_col: str = "toxic") -> DataFrame:
    """(text, toxic) of at most ``SAMPLE`` labelled documents, chosen by a hash of their id."""
    chosen = labels.where(F.col(label_col).isNotNull()).select(
        F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("toxic")).orderBy(
        F.xxhash64("id"), "id", "toxic").limit(SAMPLE)
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(
        F.broadcast(chosen), "id").select("text", "toxic")


def _neighbourhoods(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each word with a hash of the next one, once per batch and label."""
    for batch in batches:
        pairs: set[tuple[str, str, int]] = set()
        for text, toxic in zip(batch["text"], batch["toxic"].to_pylist()):
            words = fold(text.as_py()).split()
            pairs.update(zip(words, [*words[1:], ""], [toxic] * len(words)))
        columns = list(zip(*pairs)) or [(), (), ()]
        yield pa.RecordBatch.from_arrays(
            [pa.array(columns[0], pa.string()), pa.array(columns[1], pa.string()),
             pa.array(columns[2], pa.int32())], ["word", "next", "toxic"])


def _lexicon(sample: DataFrame) -> dict[str, float]:
    """Terms that are clearly likelier in toxic texts, with their log odds.

    A term counts once for each word that follows it, so copies of a text and
    repeated phrases add nothing.
    """
    words = (sample.mapInArrow(_neighbourhoods, "word string, next string, toxic int")
             .groupBy("word", F.xxhash64("next").alias("next"))
             .agg(F.max(F.when(F.col("toxic") == 1, 1).otherwise(0)).alias("toxic"),
                  F.max(F.when(F.col("toxic") == 1, 0).otherwise(1)).alias("clean"))
             .groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")))
    shortest, longest = PREFIXES
    lengths = F.sequence(F.lit(shortest), F.greatest(F.lit(shortest), F.least(
        F.lit(longest), F.length("word"))))
    terms = F.array_distinct(F.transform(lengths, lambda n: F.concat(F.lit(" "), F.substring(
        F.col("word"), F.lit(1), n))))
    # A word shorter than the shortest beginning only counts as a whole.
    terms = F.concat(F.when(F.length("word") >= shortest, terms).otherwise(F.array().cast("array<string>")),
                     F.array(F.concat(F.lit(" "), F.col("word"), F.lit(" "))))
    every = words.agg(F.sum("toxic").alias("all_toxic"), F.sum("clean").alias("all_clean"))
    odds = F.log((F.col("toxic") + 0.5) / (F.col("clean") + 0.5)
                 * (F.col("all_clean") + 1) / (F.col("all_toxic") + 1))
    error = F.sqrt(1 / (F.col("toxic") + 0.5) + 1 / (F.col("clean") + 0.5))
    rows = (words.select(F.explode(terms).alias("term"), "toxic", "clean")
            .groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
            .where(F.col("toxic") >= LEAST_TOXIC).join(F.broadcast(every))
            .withColumn("odds", odds).where(odds - CERTAINTY * error > float(np.log(LEAST_ODDS)))
            .orderBy(F.col("toxic").desc(), "term").limit(MOST_TERMS).collect())
    found = {row["term"]: row for row in rows}
    for term in list(found):            # a longer term with the same evidence says more
        for end in range(shortest + 1, len(term)):
            shorter = found.get(term[:end])
            if shorter and term in found and (shorter["toxic"], shorter["clean"]) == (
                    found[term]["toxic"], found[term]["clean"]):
                del found[term[:end]]
    return {term: row["odds"] for term, row in found.items()}


def _logistic(values: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the logistic curve that fits best, by Newton's method.

    Three made-up rows at zero, one of them toxic, keep the curve finite.
    """
    scale = (values.any() and float(values.std())) or 1.0
    rows = np.column_stack([np.append(values / scale, [0, 0, 0]), np.ones(len(values) + 3)])
    wanted, curve, ridge = np.append(toxic, [0, 0, 1]), np.zeros(2), np.diag([1e-2, 1e-6])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(rows @ curve, -50, 50)))
        slope = rows.T @ (p - wanted) + ridge @ curve
        curve = curve - np.linalg.solve((rows * (p * (1 - p))[:, None]).T @ rows + ridge, slope)
    return float(curve[0]) / scale, float(curve[1])


def train_toxicity_model(sample: DataFrame, harmless: Iterable[str] = HARMLESS_PHRASES
                         ) -> ToxicityModel:
    """Learn from (text, toxic), of at most some ten thousand rows; see ``labelled_sample``.

    Without toxic rows the lexicon is empty and all texts get the same low score.
    """
    model = ToxicityModel(_lexicon(sample), tuple(harmless))

    def densities(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms = model.automaton()
        for batch in batches:
            folded = [fold(text.as_py()) for text in batch["text"]]
            yield pa.RecordBatch.from_arrays(
                [pa.array([_density(_matches(terms, x), x) for x in folded], pa.float64()),
                 batch["toxic"]], ["density", "toxic"])

    rows = sample.mapInArrow(densities, "density double, toxic int").toArrow()
    slope, offset = _logistic(rows["density"].to_numpy(), rows["toxic"].to_numpy())
    return ToxicityModel(model.weights, model.harmless, slope, offset)


def toxicity(spark: SparkSession, model: ToxicityModel, text: Column | str) -> Column:
    """Struct of a text's score, from 0 to 1, and the lexicon terms it holds, sorted.

    The whole text counts, however long. A null or empty text has no terms and
    the score of a harmless one.
    """
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf(FOUND_TYPE)
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        found, terms = shared.value, shared.value.automaton()
        for batch in batches:
            scores, held = [], []
            for value in batch:
                folded = fold(value.as_py())
                matches = _matches(terms, folded)
                scores.append(found.slope * _density(matches, folded) + found.offset)
                held.append(sorted({term.strip() for term, _ in matches.values()}))
            yield pa.StructArray.from_arrays(
                [pa.array(1 / (1 + np.exp(-np.clip(np.array(scores, float), -50, 50)))),
                 pa.array(held, pa.list_(pa.string()))], ["score", "terms"])

    return score(text)

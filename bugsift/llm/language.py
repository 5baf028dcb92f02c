"""Language identification with string kernels.

Two texts are as similar as the share of character n-grams, of one to three
letters, that both contain (a blended-spectrum presence kernel). A Nyström map
built on a few landmark texts turns the kernel into features, and one ridge
regression per language against the rest scores them. Texts are scored in
batches by matrix products. A text of which the landmarks of its language hold far
fewer n-grams than of the labelled texts is in no labelled language.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HASH_BITS = 15                  # n-grams share 2**15 presence flags
SAMPLE_PER_LANGUAGE = 400       # labelled texts that train the model, at most
LANDMARKS_PER_LANGUAGE = 32     # of these, texts that span the feature space
RIDGE = 1e-2
BATCH = 64                      # texts in one matrix product
SLICE = 1 << 12                 # flags of each text in one matrix product
KNOWN_SHARE = 0.75              # of what all but 1 % of the labelled texts share with landmarks
KNOWN_WITHOUT_SAMPLE = 0.5      # the least share if every labelled text is a landmark
SPARED = 4                      # unknown n-grams that any text may have
UNDETERMINED = "und"


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    return np.array([chr(c).isalpha() for c in range(0x110000)])


def ngram_flags(text: str) -> np.ndarray:
    """Which hashed n-grams of one to three characters a whole text contains.

    Letters are lower-cased; every other character counts as a space.
    """
    codes = np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), "<u4")
    codes = np.where(_letters()[codes], codes, np.uint32(32))
    flags = np.zeros(1 << HASH_BITS, bool)
    grams = codes
    for length in (1, 2, 3):
        if length > 1:
            grams = grams[:-1] * np.uint32(0x01000193) + codes[length - 1:]
        mixed = (grams ^ (grams >> np.uint32(15))) * np.uint32(0x9E3779B1)
        flags[mixed >> np.uint32(32 - HASH_BITS)] = True
    return flags


def has_letter(text: str | None) -> bool:
    return bool(text) and any(map(str.isalpha, text))


def presence_kernel(rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
    """Shared n-grams of each pair, divided by the geometric mean of their counts.

    Only a slice of the flags is held as numbers at a time. Counts of shared
    n-grams are whole numbers, so slicing does not change them.
    """
    shared = np.zeros((len(rows), len(columns)), np.float32)
    for at in range(0, rows.shape[1], SLICE):
        own = slice(at, at + SLICE)
        shared += rows[:, own].astype(np.float32) @ columns[:, own].astype(np.float32).T
    return shared / np.maximum(np.sqrt(np.outer(rows.sum(axis=1), columns.sum(axis=1))), 1)


@dataclass(frozen=True)
class LanguageModel:
    """Landmark flags and, per language, the weight of each landmark and a constant.

    ``known`` has the flags of each language's landmarks together. A text shares
    at least ``least_known`` of its own flags with those of its language.
    """

    languages: list[str]
    landmarks: np.ndarray
    weights: np.ndarray
    constants: np.ndarray
    known: np.ndarray
    least_known: float

    def margins(self, flags: np.ndarray) -> np.ndarray:
        return presence_kernel(flags, self.landmarks) @ self.weights + self.constants

    def known_share(self, flags: np.ndarray, language: np.ndarray) -> np.ndarray:
        """Share of each row's flags that the landmarks of its language have.

        ``SPARED`` flags that they lack do not count, so one rare pair of letters
        does not decide over a short text. Nothing is shared if hardly a flag is.
        """
        shared = (flags & self.known[language]).sum(axis=1)
        return np.where(shared > 3, (shared + SPARED) / np.maximum(flags.sum(axis=1), 1), 0.0)

    def decide(self, flags: np.ndarray) -> tuple[list[str], np.ndarray]:
        """Best language and its score, 0 to 1, for rows of n-gram flags.

        The score is 0 where a text is in none of the languages.
        """
        margins = self.margins(flags)
        best = margins.argmax(axis=1)
        score = np.clip((margins.max(axis=1) + 1) / 2, 0.01, 1)
        known = self.known_share(flags, best) >= self.least_known
        return [self.languages[i] for i in best], np.where(known, score, 0.0)


def fit(flags: np.ndarray, labels: list[str]) -> LanguageModel:
    """Kernel ridge regression, one language against the rest, on Nyström features."""
    languages = sorted(set(labels))
    label = np.array(labels)
    chosen = np.concatenate([np.flatnonzero(label == x)[:LANDMARKS_PER_LANGUAGE]
                             for x in languages])
    landmarks = flags[chosen]
    values, vectors = np.linalg.eigh(presence_kernel(landmarks, landmarks).astype(np.float64))
    keep = values > 1e-6 * values.max()
    to_features = vectors[:, keep] / np.sqrt(values[keep])
    features = presence_kernel(flags, landmarks) @ to_features
    centre = features.mean(axis=0)
    features = features - centre
    targets = np.where(label[:, None] == np.array(languages), 1.0, -1.0)
    gram = features.T @ features + RIDGE * len(labels) * np.eye(features.shape[1]) / 100
    solved = np.linalg.solve(gram, features.T @ (targets - targets.mean(axis=0)))
    known = np.array([landmarks[label[chosen] == x].any(axis=0) for x in languages])
    model = LanguageModel(languages, landmarks, (to_features @ solved).astype(np.float32),
                          (targets.mean(axis=0) - centre @ solved).astype(np.float32), known,
                          KNOWN_WITHOUT_SAMPLE)
    others = np.delete(flags, chosen, axis=0)
    if not len(others):
        return model
    shares = model.known_share(others, model.margins(others).argmax(axis=1))
    return replace(model, least_known=KNOWN_SHARE * float(np.quantile(shares, 0.01)))


def train_language_model(labelled: DataFrame, text_col: str = "text",
                         lang_col: str = "lang",
                         sample_per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageModel:
    """Fit a model on ``labelled`` rows with a language and a letter in their text.

    From each language the distinct texts with the smallest hashes train the
    model, ``sample_per_language`` at most, so copies count once and the sample
    depends on the texts alone. The driver gets 4 KB of flags for each of them.
    Without such rows the model knows no language and calls every text ``und``.
    """
    rows = labelled.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).where(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    hashes = rows.select("lang", F.xxhash64("text").alias("hash")).distinct()
    # So few rows for each language that they are sent to the texts, not the texts to them.
    order = Window.partitionBy("lang").orderBy("hash")
    chosen = hashes.withColumn("place", F.row_number().over(order)).where(
        F.col("place") <= sample_per_language)

    @F.arrow_udf("binary")
    def packed(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([np.packbits(ngram_flags(t.as_py())).tobytes() for t in batch],
                           pa.binary())

    sample = (rows.withColumn("hash", F.xxhash64("text")).join(F.broadcast(chosen), ["lang", "hash"])
              .select("lang", "hash", packed("text").alias("flags"))
              .groupBy("lang", "hash").agg(F.min("flags").alias("flags"))
              .orderBy("lang", "hash").collect())
    if not sample:
        nothing = np.zeros((0, 1 << HASH_BITS), bool)
        return LanguageModel([], nothing, np.zeros((0, 0)), np.zeros(0), nothing, 0.0)
    flags = np.unpackbits(np.frombuffer(b"".join(r["flags"] for r in sample), np.uint8)
                          ).reshape(len(sample), -1).astype(bool)
    return fit(flags, [r["lang"] for r in sample])


def predicted_language(model: LanguageModel, text: Column | str) -> Column:
    """Struct of lang (a learned value) and score (0 to 1) for a whole text.

    A null text, or one without a letter, is ``und`` with score 0. A text in none
    of the learned languages gets the most similar one with score 0.
    """
    @F.arrow_udf("lang string, score double")
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            langs, scores = [], []
            for at in range(0, len(batch), BATCH):
                texts = batch[at:at + BATCH].to_pylist()
                known = [bool(model.languages) and has_letter(t) for t in texts]
                flags = np.zeros((len(texts), 1 << HASH_BITS), bool)
                for i, text in enumerate(texts):
                    if known[i]:
                        flags[i] = ngram_flags(text)
                best, score = model.decide(flags) if any(known) else ([""] * len(texts),
                                                                      np.zeros(len(texts)))
                langs += [x if k else UNDETERMINED for x, k in zip(best, known)]
                scores += [float(x) if k else 0.0 for x, k in zip(score, known)]
            yield pa.StructArray.from_arrays(
                [pa.array(langs, pa.string()), pa.array(scores, pa.float64())],
                ["lang", "score"])

    return predict(text)

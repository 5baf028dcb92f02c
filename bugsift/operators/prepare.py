"""Text preparation: clean, tokenise, drop stop words, stem, drop short stems.

All stages are Column expressions evaluated inside the row, so preparing a
corpus is one narrow projection: no shuffle and no Python worker.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bugsift.functions import porter
from bugsift.functions import text as T


_KEPT = "_kept_tokens"


def prepare_text(corpus: DataFrame, text_col: str = "summary", out_col: str = "words_stem",
                 stop_words: Iterable[str] = T.STOP_WORDS,
                 min_length: int = T.MIN_TOKEN_LENGTH) -> DataFrame:
    """Add the prepared term array; every input row stays, repeats too.

    Null text gives []. The kept tokens go through a named column, so the
    stemming expression is built once and reused by every plan.
    """
    kept = T.remove_stopwords(T.tokenize(T.clean_text(F.col(text_col))), stop_words)
    stems = T.drop_short_tokens(porter.stem_array(_KEPT), min_length)
    return corpus.withColumn(_KEPT, kept).withColumn(out_col, stems).drop(_KEPT)


def stem_dictionary(kept_tokens: DataFrame, tokens_col: str = "kept") -> DataFrame:
    """One row per distinct token of the arrays, with its Porter stem.

    The distinct step aggregates map-side first, so a token that fills a third
    of all rows still leaves each task as one row.
    """
    tokens = (kept_tokens.select(F.explode(tokens_col).alias("token"))
              .distinct())
    return tokens.select("token", porter.stem(F.col("token")).alias("stem"))


def rows_per_batch_and_label(prepared: DataFrame, words_col: str = "words_stem") -> DataFrame:
    """Rows and rows without terms per (batch, classified)."""
    return (prepared.groupBy("batch", "classified")
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.count_if(F.size(words_col) == 0).alias("n_without_tokens")))

"""Shared stages of the classification jobs, built from the raw tables.

Every stage takes the folder holding the input tables. The prepared corpus is
materialised once with its ``doc_id``, and the features and vocabulary of a
corpus are materialised as well, so the models, metrics and reports that read
them agree row for row and do not re-derive the text work.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bugsift.operators import corpus as C
from bugsift.operators import features as FE
from bugsift.operators.prepare import prepare_text
from bugsift.session import materialize
from bugsift.sources import tables


def read_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The complete corpus (issue_key, classified, summary, batch)."""
    return C.build_corpus(tables.issue_labels(spark, tables_dir),
                          tables.issue_summaries(spark, tables_dir),
                          tables.relabelled_issues(spark, tables_dir))


def read_prepared(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The corpus with its prepared term array ``words_stem``.

    The tables are small files, so few tasks read them; the text work, which
    takes far longer, is dealt out to all cores first.
    """
    return prepare_text(read_corpus(spark, tables_dir).repartition("issue_key", "summary"))


def prepared_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Prepared corpus with ``label`` and a stable ``doc_id``, materialised."""
    return FE.with_doc_ids(FE.with_label(read_prepared(spark, tables_dir)))


def split_documents(docs: DataFrame, corpus: str) -> DataFrame:
    """The corpus's rows with ``u`` and ``split`` from its own seed."""
    return FE.assign_split(FE.select_corpus(docs, corpus), FE.CORPUS_SEEDS[corpus])


@dataclass
class CorpusFeatures:
    """A corpus split, its training vocabulary and, once they are asked for, long-form features."""
    corpus: str
    docs: DataFrame        # doc_id, issue_key, summary, classified, batch, words_stem, label, u, split
    vocabulary: DataFrame  # term, term_index, term_count, doc_freq

    @cached_property
    def features(self) -> DataFrame:
        """doc_id, split, issue_key, label, term, term_index, tf, tf_norm"""
        return materialize(FE.vectorize(self.docs, self.vocabulary))

    def side(self, split: str) -> tuple[DataFrame, DataFrame]:
        return (self.docs.where(F.col("split") == split),
                self.features.where(F.col("split") == split))


def corpus_features(docs: DataFrame, corpus: str, min_df: int = FE.MIN_DF,
                    max_terms: int = FE.MAX_TERMS) -> CorpusFeatures:
    """Split, and fit the vocabulary on train rows only."""
    split = split_documents(docs, corpus)
    vocab = materialize(FE.fit_vocabulary(split.where(F.col("split") == "train"),
                                          min_df=min_df, max_terms=max_terms))
    return CorpusFeatures(corpus, split, vocab)


def build_features(spark: SparkSession, tables_dir: str, corpus: str = "complete",
                   min_df: int = FE.MIN_DF) -> CorpusFeatures:
    return corpus_features(prepared_documents(spark, tables_dir), corpus, min_df)

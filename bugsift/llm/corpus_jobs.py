"""Jobs over the corpus tables: each reads its tables and returns a compact report.

Every job is a function of (spark, tables_dir). The operators behind them keep
texts and spans; these jobs reduce those to counts and checksums, so that two
runs can be compared cheaply.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bugsift.llm import (alignment, byte_bpe, contamination, embeddings, language, licenses,
                         line_dedup, manifest, personal_data, secrets, simhash, toxicity)
from bugsift.llm.documents import read_corpus_table, send_few_texts
from bugsift.session import materialize


def _span_text(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def _count(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")


def _span_report(rows: DataFrame, spans: Column, kinds: tuple[str, ...]) -> DataFrame:
    """doc_id, a count per kind, a checksum of the spans of these kinds, and all spans."""
    of_kinds = F.filter(spans, lambda s: s["kind"].isin(*kinds))
    return rows.select("doc_id", *[_count(spans, kind) for kind in kinds],
                       F.sha2(_span_text(of_kinds), 256).alias("base_sha256"),
                       _span_text(spans).alias("spans"))


def personal_data_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data and revealing words of every document, as spans with counts."""
    found = personal_data.find_personal_data(read_corpus_table(spark, tables_dir, "documents"))
    return _span_report(found, F.col("personal"), personal_data.KINDS)


def secret_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passwords, keys and tokens in every document, as spans with counts."""
    docs = read_corpus_table(spark, tables_dir, "documents").select("doc_id", "text")
    return _span_report(secrets.find_secrets(docs), F.col("secrets"), ("assign", "access", "hex"))


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    docs = read_corpus_table(spark, tables_dir, "documents")
    return simhash.near_duplicate_groups(docs, shingle_words=3, max_distance=2).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id")


def held_out() -> Column:
    """A quarter of the documents, chosen by their id, that no model learns from."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document; held-out ones tell the accuracy."""
    send_few_texts(spark)
    docs = read_corpus_table(spark, tables_dir, "documents")
    model = language.train_language_model(docs.where(~held_out()))
    predicted = language.predicted_language(model, "text")
    return docs.select("doc_id", held_out().alias("held_out"), predicted.alias("p")).select(
        "doc_id", "held_out", F.col("p.lang").alias("lang_pred"), F.col("p.score").alias("score"))


def token_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count of every document, with checksums of its ids and of what they decode to."""
    docs = read_corpus_table(spark, tables_dir, "documents")
    return docs.select("doc_id", byte_bpe.encoding_digest(spark, "text").alias("e")).select(
        "doc_id", "e.*")


def license_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence notices and identifier tags of every document."""
    docs = read_corpus_table(spark, tables_dir, "documents")
    return docs.select("doc_id", licenses.license_scan("text").alias("l")).select("doc_id", "l.*")


def contamination_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document occurs in benchmark items, and in how many."""
    docs = read_corpus_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = contamination.find_benchmark_passages(
        docs, read_corpus_table(spark, tables_dir, "benchmark"))
    p = F.col("passages")
    return found.select(
        "doc_id", p["n_words"].alias("n_words"), p["n_hit"].alias("n_hit"),
        F.size(p["item_ids"]).cast("bigint").alias("n_items"),
        F.sha2(F.array_join(p["item_ids"], ","), 256).alias("items_sha256"),
        (p["n_hit"] > 0).alias("contaminated"))


def embedding_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links, near-duplicate group and keep flag of every embedding."""
    return embeddings.near_duplicate_vectors(read_corpus_table(spark, tables_dir, "embeddings"))


def repeated_line_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Numbers of the lines in every document that repeat an earlier line of the corpus."""
    docs = read_corpus_table(spark, tables_dir, "documents").select("doc_id", "text")
    removed = line_dedup.repeated_lines(docs)
    keys = docs.select("doc_id", F.xxhash64("doc_id", "text").alias("doc_key"))
    lines = F.coalesce(F.array_sort("removed"), F.array().cast("array<int>"))
    return keys.join(removed, "doc_key", "left").select(
        "doc_id", F.size(lines).cast("bigint").alias("n_removed"), lines.alias("removed_lines"))


def token_alignment_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of two tokenizers match in every document, and how commonly they do."""
    docs = read_corpus_table(spark, tables_dir, "documents").select("doc_id", "text")
    return alignment.linked_tokens(docs).select("doc_id", "alignment.*")


def document_proofs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Inclusion proof of every document, checked on rows of which a few were altered.

    A seventh of the documents, chosen by their id, has its character count
    raised by one before the check; their folded roots must differ.
    """
    docs = read_corpus_table(spark, tables_dir, "documents")
    altered = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 0
    n_chars = F.when(altered, F.col("n_chars") + 1).otherwise(F.col("n_chars"))
    leaves = docs.select(
        "doc_id", "lang", manifest.leaf_digest(*manifest.FIELDS).alias("leaf"),
        manifest.leaf_digest("doc_id", "source", "lang", n_chars, "text").alias("claimed"))
    return manifest.build_manifest(leaves, "leaf").audit("claimed").select(
        "doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified")


def toxicity_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document; a fifth, chosen by id, is held out from learning."""
    docs = read_corpus_table(spark, tables_dir, "documents").select("doc_id", "text")
    unseen = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    sample = materialize(toxicity.labelled_sample(
        docs, read_corpus_table(spark, tables_dir, "labels").where(~unseen)), "toxicity-sample")
    score = toxicity.toxicity(spark, toxicity.train_toxicity_model(sample), "text")["score"]
    return docs.select("doc_id", unseen.alias("held_out"), score.alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int"))

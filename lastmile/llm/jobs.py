"""Corpus jobs over the tables in a folder: each reads whole tables and returns one row per result."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lastmile.llm.decision_list import keeps, learn_decision_list
from lastmile.llm.decontamination import benchmark_overlaps
from lastmile.llm.html_text import extracted_text
from lastmile.llm.language_id import train_language_model
from lastmile.llm.line_dedup import remove_repeated_passages
from lastmile.llm.near_duplicates import near_duplicates
from lastmile.llm.packing import pack_documents
from lastmile.llm.personal_data import KINDS, personal_spans, train_tagger
from lastmile.llm.rule_ensemble import fit_rule_ensemble
from lastmile.llm.samples import crc_bucket
from lastmile.llm.sharding import balanced_shards
from lastmile.llm.statistics import shares, text_statistics
from lastmile.llm.token_alignment import Vocabularies, pairing_strength

LANGUAGE_FOLDS, LANGUAGE_HELD_OUT = 3, 1
QUALITY_FOLDS, QUALITY_HELD_OUT = 5, 0
# Texts at or above this chance of being good are kept.
QUALITY_THRESHOLD = 0.3


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document, learned from two thirds of them."""
    documents = _table(spark, tables_dir, "documents")
    held_out = crc_bucket(F.col("doc_id"), LANGUAGE_FOLDS) == LANGUAGE_HELD_OUT
    model = train_language_model(documents.where(~held_out))
    predicted = documents.select("doc_id", held_out.alias("held_out"), model.predict(F.col("text")).alias("p"))
    return predicted.select("doc_id", "held_out", F.col("p.language").alias("lang_pred"), "p.score", "p.accepted")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every web page."""
    pages = _table(spark, tables_dir, "pages").select("page_id", "url", extracted_text(F.col("html")).alias("text"))
    return pages.withColumn("n_chars", F.length("text").cast("bigint"))


def quality_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _table(spark, tables_dir, "labels").select("doc_id", F.col("quality").alias("label"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, learned from four fifths of the labels."""
    documents = _table(spark, tables_dir, "documents")
    held_out = crc_bucket(F.col("doc_id"), QUALITY_FOLDS) == QUALITY_HELD_OUT
    model = fit_rule_ensemble(documents, quality_labels(spark, tables_dir).where(~held_out))
    counted = documents.select("doc_id", held_out.alias("held_out"), text_statistics(F.col("text")).alias("counts"))
    scored = counted.select("doc_id", "held_out", model.score(shares(F.col("counts"))).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= QUALITY_THRESHOLD).cast("int"))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Eight shards with even row counts that keep equal texts together."""
    placed = balanced_shards(_table(spark, tables_dir, "documents"), shards=8)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), F.col("shard").cast("int"), F.col("slot").cast("bigint"),
        F.lit(None).cast("int").alias("grown_shard"),
    )


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every benchmark passage in every document."""
    return benchmark_overlaps(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark")).drop("text_hash")


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents packed for a byte-level model: one token per UTF-8 byte and one to end each text."""
    documents = _table(spark, tables_dir, "documents")
    return pack_documents(documents, F.octet_length(F.coalesce("text", F.lit(""))) + 1)


def document_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate component of every document."""
    return near_duplicates(_table(spark, tables_dir, "documents"))


def document_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text counts of every document and the verdict of base limits and the learned decision list."""
    documents = _table(spark, tables_dir, "documents")
    rules = learn_decision_list(documents, quality_labels(spark, tables_dir))
    counted = documents.select("doc_id", text_statistics(F.col("text")).alias("counts"))
    base = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    failed = (F.col("counts.n_words") < 10) | (100 * F.col("counts.n_repeat_words") > 20 * F.col("counts.n_words"))
    verdict = keeps(rules, shares(F.col("counts")))
    return counted.select("doc_id", *(f"counts.{name}" for name in base), failed.alias("base_failed"), (~failed & verdict).alias("kept"))


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents, with passages that repeat an earlier one deleted."""
    return remove_repeated_passages(_table(spark, tables_dir, "documents"))


def document_token_pairings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of a byte-level and a sentence-piece vocabulary overlap in every document."""
    return pairing_strength(_table(spark, tables_dir, "documents"), Vocabularies.read())


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document: how often the usual patterns match, a digest of those spans, and all spans written out."""
    documents = _table(spark, tables_dir, "documents")
    found = documents.select("doc_id", personal_spans(F.col("text"), documents, train_tagger(documents)).alias("spans"))
    usual = F.filter("spans", lambda span: span["usual"])

    def written(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter(usual, lambda span: span["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, KINDS), F.sha2(written(usual).cast("binary"), 256).alias("base_sha256"), written(F.col("spans")).alias("spans"))

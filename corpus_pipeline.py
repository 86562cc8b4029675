"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents that the one before kept, and is written as Parquet before the next one
begins, so a stage that fails can be run again alone. All but the last return the columns of the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lastmile.llm.decontamination import benchmark_overlaps
from lastmile.llm.jobs import QUALITY_THRESHOLD, quality_labels
from lastmile.llm.line_dedup import remove_repeated_passages
from lastmile.llm.near_duplicates import near_duplicates
from lastmile.llm.packing import pack_documents
from lastmile.llm.rule_ensemble import fit_rule_ensemble
from lastmile.llm.staging import staged
from lastmile.llm.statistics import shares, text_statistics


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    model = fit_rule_ensemble(docs, quality_labels(spark, sf_dir))
    counts = text_statistics(F.col("text"))
    scored = docs.select(F.struct(*docs.columns).alias("document"), counts.alias("counts"))
    return scored.where(model.score(shares(F.col("counts"))) >= QUALITY_THRESHOLD).select("document.*")


def unrepeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages that an earlier one holds; those with nothing left go."""
    cleaned = remove_repeated_passages(docs)
    left = (F.col("deleted_lines") == 0) | F.col("text").rlike("[^\\x20\\x09-\\x0D]")
    n_chars = F.when(F.col("deleted_lines") > 0, F.length("text")).otherwise(F.col("n_chars")).cast("bigint")
    return cleaned.where(left).withColumn("n_chars", n_chars).select(*docs.columns)


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of every group of near-duplicates, and all documents without words.

    Rows are told apart by their place in the stored table, so that rows without a doc_id, or with the same one, are documents like others.
    """
    placed = docs.withColumn("_place", F.monotonically_increasing_id())
    kept = near_duplicates(placed.select(F.col("_place").alias("doc_id"), "text")).where("kept").select(F.col("doc_id").alias("_place"))
    return placed.join(kept, "_place", "left_semi").select(*docs.columns)


def uncontaminated_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark passage."""
    found = benchmark_overlaps(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet")).select("text_hash").distinct()
    return docs.join(found, F.xxhash64(docs["text"]) == found["text_hash"], "left_anti").select(*docs.columns)


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every remaining text placed in training sequences, counted in bytes with one to end each text."""
    return pack_documents(docs, F.octet_length(F.coalesce("text", F.lit(""))) + 1)


STAGES = [
    ("quality classifier", good_documents),
    ("line dedup", unrepeated_passages),
    ("near-duplicate removal", distinct_documents),
    ("benchmark decontamination", uncontaminated_documents),
    ("sequence packing", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table of a folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs

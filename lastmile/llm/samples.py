"""Bounded, repeatable samples of labelled documents for fitting small models.

Models are the only thing fitted on a sample. The sample's size is a parameter,
its rows are chosen by the hash of their id, and every document is scored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def crc_bucket(key: Column, buckets: int) -> Column:
    """crc32 of the key written as text, modulo buckets. Null for a null key."""
    return F.crc32(key.cast("string").cast("binary")) % buckets


def labelled_texts(documents: DataFrame, labels: DataFrame, max_rows: int) -> DataFrame:
    """(doc_id, text, label) for at most max_rows labelled documents.

    labels has doc_id and label. Rows with a null in either are left out. The
    chosen ids are few by construction, so they are broadcast and the text
    column is never shuffled.
    """
    chosen = (
        labels.select("doc_id", "label")
        .where("doc_id IS NOT NULL AND label IS NOT NULL")
        .orderBy(F.xxhash64("doc_id"), "doc_id", "label")
        .limit(max_rows)
    )
    return documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")

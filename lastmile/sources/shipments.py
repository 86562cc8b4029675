"""Stored shipment tables that landings are merged into: the current state, and what was known at each landing.

Both are plain Parquet folders that merges only append to. What a reader sees is a maximum over all that was appended, so landings may be
merged in any order, and again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lastmile.operators.current import latest_landings
from lastmile.operators.history import HISTORY_STATES, landed_states, shipment_versions
from lastmile.schema import SHIPMENT_SCHEMA


def merge_current(landings: DataFrame, folder: str) -> None:
    """Merge landings into a current-state table: one row per tracking id, the latest landing."""
    latest_landings(landings).write.mode("append").parquet(folder)


def read_current(spark: SparkSession, folder: str) -> DataFrame:
    return latest_landings(spark.read.schema(SHIPMENT_SCHEMA).parquet(folder))


def merge_history(landings: DataFrame, folder: str) -> None:
    """Merge landings into a history: destination and status of each tracking id as they stood at each landing."""
    landed_states(landings).write.mode("append").parquet(folder)


def read_history(spark: SparkSession, folder: str) -> DataFrame:
    """Dated versions of every shipment over all landings merged so far."""
    return shipment_versions(landed_states(spark.read.schema(HISTORY_STATES).parquet(folder)))

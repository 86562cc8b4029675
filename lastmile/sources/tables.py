"""Landing tables of the delivery sources, read with declared schemas."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from lastmile.schema import (
    GEO_SCHEMA,
    MART_SCHEMA,
    SHIPMENT_SCHEMA,
    TASK_SCHEMA,
    UPLOAD_FILES_SCHEMA,
    UPLOAD_LINES_SCHEMA,
)

TABLE_SCHEMAS = {
    "geo_dim": GEO_SCHEMA,
    "shipments": SHIPMENT_SCHEMA,
    "delivery_tasks": TASK_SCHEMA,
    "mart_history": MART_SCHEMA,
    "upload_files": UPLOAD_FILES_SCHEMA,
    "upload_lines": UPLOAD_LINES_SCHEMA,
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one landing table of the folder with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(tables_dir, name))


@dataclass(frozen=True)
class Sources:
    """The three mart sources."""

    geo: DataFrame
    shipments: DataFrame
    tasks: DataFrame


def load_sources(spark: SparkSession, tables_dir: str) -> Sources:
    """Scan geo_dim, shipments and delivery_tasks. Column pruning and filters reach the scans later."""
    return Sources(
        geo=read_table(spark, tables_dir, "geo_dim"),
        shipments=read_table(spark, tables_dir, "shipments"),
        tasks=read_table(spark, tables_dir, "delivery_tasks"),
    )


def read_mart(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "mart_history")

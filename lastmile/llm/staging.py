"""Intermediate tables in the cluster's shared scratch folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from lastmile.session import fresh_dir


def staged(table: DataFrame, label: str) -> DataFrame:
    """Write a table as Parquet under the shared checkpoint folder and read it back.

    What follows no longer depends on the work before it, so a lost executor costs
    only its own running tasks.
    """
    spark = table.sparkSession
    path = fresh_dir(spark, label)
    table.write.parquet(path)
    return spark.read.schema(table.schema).parquet(path)

"""Mart CSV files: read one with its header, conform its columns, and append clean rows to a stored mart."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lastmile.functions.text import null_if_na
from lastmile.schema import MART_COLUMNS, NA_TOKENS


class MissingColumnsError(ValueError):
    """An upload lacks mart columns; `missing` lists them sorted."""

    def __init__(self, missing: list[str]):
        super().__init__("missing columns: " + ", ".join(missing))
        self.missing = missing


def read_mart_csv(spark: SparkSession, path: str) -> DataFrame:
    """One mart CSV file with a header, every field as text, missing-value tokens as NULL.

    Columns bind by the file's own header (read each file on its own); doubled
    quotes are undone. A footer row stays a row here and is removed by
    drop_invalid_dates. A missing file fails.
    """
    raw = (
        spark.read.option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("inferSchema", False)
        .option("nullValue", "\u0000")
        .option("emptyValue", "")
        .csv(path)
    )
    return raw.select(*[null_if_na(F.col(f"`{c}`"), NA_TOKENS).alias(c) for c in raw.columns])


def conform_upload(df: DataFrame) -> tuple[DataFrame, list[str]]:
    """The 21 mart columns in mart order, and the sorted extra column names that were dropped.

    Names compare exactly. Raises MissingColumnsError when any mart column is absent.
    """
    missing = sorted(set(MART_COLUMNS) - set(df.columns))
    if missing:
        raise MissingColumnsError(missing)
    extra = sorted(set(df.columns) - set(MART_COLUMNS))
    return df.select(*[F.col(f"`{c}`") for c in MART_COLUMNS]), extra


def append_rows(df: DataFrame, path: str) -> None:
    """Append clean mart rows to a stored mart folder partitioned by reporting_date, without deduplicating.

    The rows must already hold valid days and integral counts (see
    operators.uploads.clean_records); appending the same rows twice counts them twice.
    """
    df.select(*MART_COLUMNS).write.mode("append").partitionBy("reporting_date").parquet(path)

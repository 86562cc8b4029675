"""Cleaning of the stored mart for reporting."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lastmile.functions.text import normalize_payment
from lastmile.schema import GRAIN, MEASURES


def clean_mart(mart: DataFrame) -> DataFrame:
    """Zero-fill missing counts of the measures present and add payment_norm ('COD', 'Prepaid' or NULL).

    Keys are copied unchanged and repeated rows are kept.
    """
    present = [m for m in MEASURES if m in mart.columns]
    filled = [F.coalesce(F.col(m), F.lit(0)).cast("long").alias(m) for m in present]
    return mart.select(*GRAIN, *filled, normalize_payment("payment_type").alias("payment_norm"))

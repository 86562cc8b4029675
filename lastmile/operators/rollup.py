"""Roll-ups of the cleaned mart: sums of the reported measures and their rates.

A rate is always a ratio of sums, never an average of rates.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lastmile.functions.rates import pct
from lastmile.schema import REPORTED_MEASURES

PAYMENT_SPLIT = ["cod_vol", "cod_conv", "pp_vol", "pp_conv"]


def _sum0(c: Column) -> Column:
    return F.coalesce(F.sum(c), F.lit(0)).cast("long")


def measure_sums(measures: Sequence[str] = REPORTED_MEASURES) -> list[Column]:
    return [_sum0(F.col(m)).alias(m) for m in measures]


def payment_split_sums() -> list[Column]:
    """Volume and conversions of COD and prepaid rows, 0 when a group has none; one pass, no join."""
    norm = F.col("payment_norm")
    return [
        _sum0(F.when(norm == "COD", F.col("PHin"))).alias("cod_vol"),
        _sum0(F.when(norm == "COD", F.col("conv_num"))).alias("cod_conv"),
        _sum0(F.when(norm == "Prepaid", F.col("PHin"))).alias("pp_vol"),
        _sum0(F.when(norm == "Prepaid", F.col("conv_num"))).alias("pp_conv"),
    ]


def rate_columns() -> list[Column]:
    """The four headline rates from summed measures."""
    c = F.col
    return [
        pct(c("Breach_Num"), c("Breach_Den")).alias("breach_pct"),
        pct(c("First_attempt_delivered"), c("fac_deno")).alias("fac_pct"),
        pct(c("zero_attempt_num"), c("PHin")).alias("zrto_pct"),
        pct(c("conv_num"), c("PHin")).alias("conv_pct"),
    ]


def payment_rate_columns() -> list[Column]:
    c = F.col
    return [
        pct(c("cod_conv"), c("cod_vol")).alias("cod_conv_pct"),
        pct(c("pp_conv"), c("pp_vol")).alias("prepaid_conv_pct"),
        pct(c("cod_vol"), c("PHin")).alias("cod_share_pct"),
        pct(c("pp_vol"), c("PHin")).alias("prepaid_share_pct"),
    ]


def payment_split(clean: DataFrame, keys: Sequence[str]) -> DataFrame:
    """cod_vol, cod_conv, pp_vol and pp_conv per group: one conditional aggregate, no join."""
    return clean.groupBy(*keys).agg(*payment_split_sums())


def add_rates(df: DataFrame) -> DataFrame:
    """Breach, first-attempt, zero-attempt-return and conversion rates from summed measures."""
    return df.select("*", *rate_columns())


def add_payment_rates(df: DataFrame) -> DataFrame:
    """COD and prepaid conversion and share rates, when the payment split sums are present."""
    if not set(PAYMENT_SPLIT) <= set(df.columns):
        return df
    return df.select("*", *payment_rate_columns())


def rollup_by(clean: DataFrame, keys: Sequence[str], payment_split: bool = True) -> DataFrame:
    """Sums and rates per group of keys. Rows with a NULL key are left out, as in the reports.

    The result keeps the summed measures, the split sums, and the rate columns.
    The payment split is computed in the same aggregate as the sums.
    """
    df = clean.dropna(subset=list(keys)) if keys else clean
    aggs = measure_sums() + (payment_split_sums() if payment_split else [])
    grouped = df.groupBy(*keys).agg(*aggs)
    return add_payment_rates(add_rates(grouped))


def display_columns(rollup: DataFrame, keys: Sequence[tuple[str, str]], payment_split: bool = True) -> DataFrame:
    """Rename keys to display names, PHin to volume, and keep the rate columns in report order."""
    cols = [F.col(k).alias(name) for k, name in keys]
    cols.append(F.col("PHin").alias("volume"))
    cols += [F.col(r) for r in ("breach_pct", "fac_pct", "zrto_pct", "conv_pct")]
    if payment_split:
        cols += [F.col(r) for r in ("cod_conv_pct", "prepaid_conv_pct", "cod_share_pct", "prepaid_share_pct")]
    return rollup.select(*cols)


def overall_kpis(clean: DataFrame) -> DataFrame:
    """One row of headline KPIs; empty input gives zeros."""
    sums = clean.agg(*measure_sums())
    return sums.select(F.col("PHin").alias("volume"), *rate_columns())

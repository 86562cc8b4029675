"""Joins that stay balanced when one key holds a large share of the rows.

A landing table can hold one key with a third of its rows (a bulk consignment
id, one upload). A shuffled join sends all of that key's rows to one task.
These helpers find such keys from a sample, salt only their rows across many
partitions, and replicate only their few partner rows, so the result equals
the plain join while the hot key's work is spread out.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest table, in rows and in bytes of its values as text, that is broadcast to every executor.
BROADCAST_ROW_LIMIT = 2_000_000
BROADCAST_BYTE_LIMIT = 128 << 20

_SALT = "_salt"


def fits_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> bool:
    """True when df has at most max_rows rows and BROADCAST_BYTE_LIMIT bytes. Reads at most max_rows + 1 rows."""
    width = F.length(F.to_json(F.struct(*df.columns)))
    rows, size = df.limit(max_rows + 1).agg(F.count("*"), F.coalesce(F.sum(width), F.lit(0))).first()
    return rows <= max_rows and size <= BROADCAST_BYTE_LIMIT


def dimension_join(fact: DataFrame, dim: DataFrame, on, how: str = "left", max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Join a fact table to a dimension, broadcasting the dimension only when its size is checked small.

    Beyond the limit the join is a shuffled join chosen by the planner.
    """
    if fits_broadcast(dim, max_rows):
        dim = F.broadcast(dim)
    return fact.join(dim, on, how)


def frequent_keys(
    df: DataFrame,
    key: str,
    min_share: float = 0.001,
    sample_rows: int = 2_000_000,
    seed: int = 7,
    fraction: float | None = None,
) -> list:
    """Keys holding at least min_share of df's rows, estimated from a Bernoulli sample.

    The sample holds about sample_rows rows whatever the table size (the row
    count of an unfiltered Parquet scan comes from file footers). At most
    1 / min_share keys can qualify, so the returned list is bounded.
    """
    if fraction is None:
        total_rows = df.count()
        if total_rows == 0:
            return []
        fraction = min(1.0, sample_rows / total_rows)
    sample = df.select(key).where(F.col(key).isNotNull()).sample(fraction=fraction, seed=seed)
    total = sample.count()
    if total == 0:
        return []
    threshold = max(3, int(min_share * total))
    limit = int(1 / min_share)
    rows = (
        sample.groupBy(key)
        .count()
        .where(F.col("count") >= threshold)
        .orderBy(F.desc("count"))
        .limit(limit)
        .collect()
    )
    return [r[0] for r in rows]


def salted_join(
    big: DataFrame,
    small: DataFrame,
    key: str,
    how: str,
    hot_keys: Sequence,
    buckets: int = 64,
    salt_by: Sequence[str] | None = None,
) -> DataFrame:
    """big.join(small, key, how) with the rows of hot keys spread over `buckets` partitions.

    Rows of big with a hot key get a salt from a hash of their other columns
    (deterministic, so a recomputed task yields the same rows); small rows of
    hot keys are replicated once per salt. Other keys keep salt 0 and are not
    replicated. Works for inner, left, left_semi and left_anti joins.
    """
    if not hot_keys:
        return big.join(small, key, how)
    hot = list(hot_keys)
    cols = list(salt_by) if salt_by else [c for c in big.columns if c != key]
    salt = F.pmod(F.xxhash64(*cols), F.lit(buckets)) if cols else F.lit(0)
    big_s = big.withColumn(_SALT, F.when(F.col(key).isin(hot), salt).otherwise(F.lit(0)).cast("int"))
    spread = F.when(F.col(key).isin(hot), F.sequence(F.lit(0), F.lit(buckets - 1))).otherwise(F.array(F.lit(0)))
    small_s = small.withColumn(_SALT, F.explode(spread))
    return big_s.join(small_s, [key, _SALT], how).drop(_SALT)


def spread(df: DataFrame) -> DataFrame:
    """Round-robin rows over the cluster's cores when the scan yields fewer partitions than cores.

    For CPU-heavy row-wise work (parsing text) on a small, unsplittable file; a
    large input already arrives in many partitions and is left as it is.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df

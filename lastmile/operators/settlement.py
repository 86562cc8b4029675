"""When did each reporting day's mart rows stop changing as late landings arrived?

For daily load cut-offs C_0 < C_1 < ... (midnight UTC, one day apart), mart_C
is the mart built only from landings loaded before C. Rather than building one
mart per cut-off, every landing gets the index of the first cut-off that
includes it. Landings only add rows, so every count is monotone in the cut-off:
a count first grows at the smallest index among the rows that make it, and a
mart row differs between C_(i-1) and C_i exactly when its spine row appears at
i, or when one of its counts or attached families first grows at i after the
spine exists. One pass over the sources gives every day's change indices.

A task counts in a city from the later of its own index and the index at which
its shipment first resolved to that city. Task rows without a city never reach
the mart (a NULL city matches nothing), so the cities they move to are all
that matters.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lastmile.functions.dates import timestamp_lit
from lastmile.operators.families import ROW_SLOT, SLOTS, prepare_attempt_tasks, shipment_flat
from lastmile.operators.geo import with_destination_city
from lastmile.operators.skew import salted_join
from lastmile.schema import DEFAULT_PARAMS, GRAIN, MartParams
from lastmile.session import checkpoint_root
from lastmile.sources.tables import Sources

_DAY_MICROS = 86_400_000_000


def cutoff_index(loaded_at: str, first_cutoff: dt.date):
    """Index of the first cut-off after the landing instant: 0 when it precedes the first cut-off."""
    offset = F.unix_micros(F.col(loaded_at)) - F.unix_micros(timestamp_lit(first_cutoff))
    return F.greatest(F.floor(offset / F.lit(_DAY_MICROS)) + 1, F.lit(0)).cast("int")


def _increments(flat: DataFrame, key: str, row_slot: str | None) -> DataFrame:
    """(family, grain, b): the cut-off indices at which a family cell appears or one of its counts grows.

    A cell appears with its first row. A distinct count grows when a counted
    key first meets its condition; a key that arrives meeting none changes no
    count. A row count grows at every index where a row lands; per key these
    are at most as many as there are cut-offs, so they are gathered as a set.
    All three come from one aggregate per (cell, key).
    """
    group = ["family", *GRAIN]
    id_slots = [s for s in SLOTS if s != row_slot]
    aggs = [F.min("_b").alias("_exist"), *[F.min(F.when(F.col(s), F.col("_b"))).alias(s) for s in id_slots]]
    if row_slot:
        aggs.append(F.collect_set(F.when(F.col(row_slot), F.col("_b"))).alias("_rows"))
    first = flat.groupBy(*group, key).agg(*aggs)
    moments = [*id_slots]
    per_key = F.array(*[F.col(s) for s in moments])
    if row_slot:
        per_key = F.concat(per_key, F.col("_rows"))
    grows = first.select(*group, F.explode(per_key).alias("b"))
    appears = first.groupBy(*group).agg(F.min("_exist").alias("b"))
    return grows.unionByName(appears).where(F.col("b").isNotNull()).distinct()


def settlement(
    sources: Sources,
    days: tuple[int, int],
    first_cutoff: dt.date,
    cutoffs: int,
    params: MartParams = DEFAULT_PARAMS,
    hot_keys: Sequence = (),
) -> DataFrame:
    """Per reporting day in `days`: settled_at, rows in the last cut-off's mart, and changes between cut-offs."""
    last = cutoffs - 1
    ships = sources.shipments.withColumn("_b", cutoff_index("loaded_at", first_cutoff)).where(F.col("_b") <= last)
    located = with_destination_city(ships, sources.geo, params)
    ship_flat = shipment_flat(located, params, window=days, carry_cols=["_b"])
    ship_incr = _increments(ship_flat, "tracking_id", ROW_SLOT)

    pairs = located.groupBy("tracking_id", "destination_city").agg(F.min("_b").alias("_pair_b"))
    pairs = pairs.where(F.col("destination_city").isNotNull())
    tasks = sources.tasks.withColumn("_b", cutoff_index("loaded_at", first_cutoff)).where(F.col("_b") <= last)
    prepared = prepare_attempt_tasks(tasks, params, carry_cols=["_b"]).where(F.col("reporting_date").between(*days))
    joined = salted_join(prepared, pairs, "tracking_id", "inner", hot_keys)
    task_flat = joined.withColumn("_b", F.greatest("_b", "_pair_b")).withColumn("family", F.lit("attempts")).drop("tracking_id")
    task_incr = _increments(task_flat, "attempt_key", None)
    # The increments are a few rows per cell; checkpointing them lets both outputs below read one table.

    spine = F.col("family") == "conversion"
    attachable = spine | F.col("destination_city").isNotNull()
    checkpoint_root(sources.geo.sparkSession)
    incr = ship_incr.unionByName(task_incr).where(attachable & F.col("reporting_date").isNotNull()).checkpoint()
    cell = Window.partitionBy(*GRAIN)
    with_spine = incr.withColumn("_spine", F.min(F.when(spine, F.col("b"))).over(cell)).where(F.col("_spine").isNotNull())
    changes = with_spine.where((F.col("b") >= F.col("_spine")) & (F.col("b") >= 1))
    per_day = changes.groupBy("reporting_date").agg(
        F.countDistinct("b").cast("long").alias("changes"), F.max("b").alias("_settled")
    )
    rows = (
        with_spine.where(spine)
        .select(*GRAIN)
        .distinct()
        .groupBy("reporting_date")
        .agg(F.count("*").cast("long").alias("rows"))
    )
    lo, hi = days
    first_day = dt.date(lo // 10000, lo // 100 % 100, lo % 100)
    n_days = (dt.date(hi // 10000, hi // 100 % 100, hi % 100) - first_day).days + 1
    calendar = (
        sources.geo.sparkSession.range(n_days)
        .select(F.date_add(F.lit(first_day), F.col("id").cast("int")).alias("_d"))
        .select((F.year("_d") * 10000 + F.month("_d") * 100 + F.dayofmonth("_d")).cast("long").alias("reporting_date"))
    )
    out = calendar.join(per_day, "reporting_date", "left").join(rows, "reporting_date", "left")
    settled_idx = F.coalesce(F.col("_settled"), F.lit(0)).cast("long")
    settled_at = F.timestamp_micros(F.unix_micros(timestamp_lit(first_cutoff)) + settled_idx * F.lit(_DAY_MICROS))
    return out.select(
        "reporting_date",
        settled_at.alias("settled_at"),
        F.coalesce("rows", F.lit(0)).cast("long").alias("rows"),
        F.coalesce("changes", F.lit(0)).cast("long").alias("changes"),
    )

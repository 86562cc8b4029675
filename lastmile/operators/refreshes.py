"""The family rows of several daily refreshes, counted in one pass.

Each row carries the refreshes that it counts in as a set of bits, so a landing is joined and shuffled once and not for every refresh.
"""

from __future__ import annotations

import dataclasses
import datetime as dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lastmile.functions.dates import timestamp_lit
from lastmile.operators.families import FAMILY_SLOTS, ROW_SLOT, SLOTS, prepare_attempt_tasks, shipment_family_specs, shipment_flat
from lastmile.operators.geo import with_destination_city
from lastmile.operators.skew import salted_join
from lastmile.schema import DEFAULT_PARAMS, GRAIN, MartParams
from lastmile.sources.tables import Sources

CELL = ["family", *GRAIN]
OVERDUE = "breach_plus1_num"


def _bits(conditions: Sequence[Column]) -> Column:
    """A long whose bit n says whether the n-th condition holds."""
    return reduce(Column.bitwiseOR, [F.when(c, F.lit(1 << n)).otherwise(F.lit(0)).cast("long") for n, c in enumerate(conditions)])


def _landed_before(rows: DataFrame, days: Sequence[dt.date]) -> DataFrame:
    return rows.withColumn("runs", _bits([F.col("loaded_at") < timestamp_lit(day) for day in days])).where("runs <> 0")


def _overdue_runs(each: Sequence[MartParams]) -> Column:
    """The refreshes on whose day a shipment is more than a day past its missed promise. Once it is, it stays so."""
    overdue = [next(c.when for c in shipment_family_specs(p)["breach"].counts if c.measure == OVERDUE) for p in each]
    return F.when(overdue[0], F.lit((1 << len(each)) - 1)).when(overdue[-1], _bits(overdue)).otherwise(F.lit(0)).cast("long")


def _counts(flat: DataFrame, key: str, runs: int) -> DataFrame:
    """Family rows per refresh from rows whose slots hold the refreshes that they count in."""
    landings = [F.count_if(F.getbit(F.col(ROW_SLOT), F.lit(n)) == 1).alias(f"landings_{n}") for n in range(runs)]
    held = [F.bit_or(c).alias(c) for c in ("runs", *SLOTS)]
    keys = flat.repartition(*CELL, key).groupBy(*CELL, key).agg(*held, *landings)

    def total(slot: str, n: int) -> Column:
        distinct = F.count_if(F.getbit(F.col(slot), F.lit(n)) == 1)
        if slot == ROW_SLOT:
            distinct = F.when(F.col("family") == "attempts", distinct).otherwise(F.sum(f"landings_{n}"))
        return distinct.cast("long").alias(slot)

    each = [F.struct(F.lit(n).alias("run"), *[total(slot, n) for slot in SLOTS]) for n in range(runs)]
    cells = keys.groupBy(*CELL).agg(F.bit_or("runs").alias("runs"), F.array(*each).alias("each"))
    return cells.select(*CELL, "runs", F.inline("each")).where(F.getbit("runs", F.col("run")) == 1).drop("runs")


def refresh_family_rows(sources: Sources, days: Sequence[dt.date], params: MartParams = DEFAULT_PARAMS, hot_keys: Sequence = ()) -> DataFrame:
    """Family rows with the number of the refresh (`run`) whose mart they belong to, for refreshes on ascending days.

    Each refresh knows what had landed before its day and counts the days of its own window. Attempts without a city are in no mart.
    """
    each = [dataclasses.replace(params, as_of=day) for day in days]
    in_window = _bits([F.col("reporting_date").between(*p.window_bounds()) for p in each])

    located = with_destination_city(_landed_before(sources.shipments, days), sources.geo, params)
    overdue = located.withColumn("overdue", _overdue_runs(each).bitwiseAND(F.col("runs")))
    flat = shipment_flat(overdue, params, carry_cols=["runs", "overdue"], dated_only=True)
    by_day = (F.col("family") == "breach") & F.col("tracking_id").isNotNull()
    shipments = _within(flat, in_window, {FAMILY_SLOTS["breach"][OVERDUE]: F.when(by_day, F.col("overdue"))})

    cities = located.where("destination_city IS NOT NULL").groupBy("tracking_id", "destination_city").agg(F.bit_or("runs").alias("city_runs"))
    tasks = prepare_attempt_tasks(_landed_before(sources.tasks, days), params, ["runs"])
    attempts = salted_join(tasks, cities, "tracking_id", "inner", hot_keys).withColumn("family", F.lit("attempts"))
    attempts = _within(attempts.withColumn("runs", F.col("runs").bitwiseAND(F.col("city_runs"))), in_window, {})

    columns = [*CELL, "run", *SLOTS]
    counted = _counts(shipments, "tracking_id", len(days)).select(*columns)
    return counted.unionByName(_counts(attempts, "attempt_key", len(days)).select(*columns))


def _within(flat: DataFrame, in_window: Column, own: dict[str, Column]) -> DataFrame:
    """Rows with the refreshes that they count in, in place of each slot's condition. `own` has slots with refreshes of their own."""
    rows = flat.withColumn("window", in_window).withColumn("runs", F.col("runs").bitwiseAND(F.col("window"))).where("runs <> 0")
    held = {slot: F.when(F.col(slot), F.col("runs")).otherwise(F.lit(0)).cast("long") for slot in SLOTS}
    return rows.withColumns(held | {slot: F.coalesce(runs.bitwiseAND(F.col("runs")), held[slot]) for slot, runs in own.items()})

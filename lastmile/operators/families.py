"""The five measure families of the daily mart.

Each family counts shipments (or delivery attempts) per reporting day, city,
seller and payment bucket, but dates its rows by a different event:

* conversion: received at origin (origin_date_key); the mart's spine.
* pickup: created (created_date_key), reverse pickups left out.
* hub: received at the delivery hub (hub_date_key).
* breach: the UTC day of the promised delivery instant (promise_ts).
* attempts: the delivery task's list day (task_date_key), from the task table.

All counts are exact distinct counts, computed in two aggregation phases
instead of Spark's per-expression Expand: first one row per (family, grain,
counted key) with a boolean per condition, then count_if per grain. The counted
key spreads the first shuffle and the second phase combines on the map side, so
a hot seller or city never lands whole in one task.

The four shipment families share one scan, one geography join and one
shuffle: each located shipment row is fanned out to the families it belongs to.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lastmile.functions.dates import date_lit, date_to_key, in_days, key_to_date, utc_date
from lastmile.functions.text import bucket_payment, excluded
from lastmile.operators.geo import with_task_city
from lastmile.schema import (
    ATTEMPT_MEASURES,
    BREACH_MEASURES,
    CONVERSION_MEASURES,
    DEFAULT_PARAMS,
    GRAIN,
    HUB_MEASURES,
    PICKUP_MEASURES,
    MartParams,
)

SHIPMENT_FAMILIES = ("conversion", "pickup", "hub", "breach")
FAMILY_MEASURES = {
    "conversion": CONVERSION_MEASURES,
    "pickup": PICKUP_MEASURES,
    "hub": HUB_MEASURES,
    "attempts": ATTEMPT_MEASURES,
    "breach": BREACH_MEASURES,
}
# Family rows carry their counts in generic slots m1..m6. Distinct counts of a
# shipment family fill m1, m2, m3 in order; its row count goes to ROW_SLOT, so a
# slot never holds a distinct count in one family and a row count in another.
SLOTS = [f"m{i}" for i in range(1, 7)]
ROW_SLOT = "m6"
FAMILY_SLOTS = {
    "conversion": {"PHin": "m1", "conv_num": "m2", "zero_attempt_num": "m3"},
    "pickup": {"fm_created": "m1", "fm_picked": "m2", "fm_d0_picked": "m3"},
    "hub": {"DHin": "m1", "D0_OFD": "m2"},
    "breach": {"Breach_Num": "m1", "breach_plus1_num": "m2", "Breach_Den": ROW_SLOT},
    "attempts": dict(zip(ATTEMPT_MEASURES, SLOTS)),
}


@dataclass(frozen=True)
class Count:
    """One measure: distinct counted keys ('ids') or rows ('rows') where `when` holds."""

    measure: str
    kind: str
    when: Column


@dataclass(frozen=True)
class FamilySpec:
    name: str
    reporting_date: Column
    keep: Column
    counts: tuple[Count, ...]


def _true() -> Column:
    return F.lit(True)


def _flag(c: Column) -> Column:
    return F.coalesce(c, F.lit(False))


def shipment_family_specs(params: MartParams = DEFAULT_PARAMS) -> dict[str, FamilySpec]:
    """Row rules and conditions of the four shipment families."""
    s = F.col
    forward = F.lower(s("shipment_type")) == "forward"
    delivered = F.lower(s("current_status")).isin("delivered", "delivery_update")
    zero_attempt = (
        s("first_ofd_date_key").isNull()
        & s("first_undelivery_status").isNull()
        & s("last_undelivery_status").isNull()
        & (s("promise_date_key") < s("rto_date_key"))
    )
    not_reverse = s("shipment_type").isNotNull() & ~F.lower(s("shipment_type")).isin(list(params.reverse_pickup_types))
    breached = s("breach_bucket").isNotNull() & ~s("breach_bucket").isin(list(params.non_breach_buckets))
    promise_day = utc_date(s("promise_ts"))
    settled_day = F.coalesce(key_to_date(F.coalesce(s("first_ofd_date_key"), s("rto_date_key"))), date_lit(params.as_of))
    plus1 = breached & s("promise_ts").isNotNull() & (F.datediff(settled_day, promise_day) > 1)
    return {
        "conversion": FamilySpec(
            "conversion",
            s("origin_date_key"),
            _true(),
            (Count("PHin", "ids", _true()), Count("conv_num", "ids", forward & delivered), Count("zero_attempt_num", "ids", zero_attempt)),
        ),
        "pickup": FamilySpec(
            "pickup",
            s("created_date_key"),
            not_reverse,
            (
                Count("fm_created", "ids", _true()),
                Count("fm_picked", "ids", s("origin_date_key").isNotNull()),
                Count("fm_d0_picked", "ids", s("origin_date_key") == s("created_date_key")),
            ),
        ),
        "hub": FamilySpec(
            "hub",
            s("hub_date_key"),
            _true(),
            (
                Count("DHin", "ids", s("hub_date_key").isNotNull()),
                Count("D0_OFD", "ids", s("hub_date_key") == s("first_ofd_date_key")),
            ),
        ),
        "breach": FamilySpec(
            "breach",
            date_to_key(promise_day),
            _true(),
            (
                Count("Breach_Num", "ids", breached),
                Count("Breach_Den", "rows", s("tracking_id").isNotNull()),
                Count("breach_plus1_num", "ids", plus1),
            ),
        ),
    }


def exclude_sellers(df: DataFrame, sellers: Sequence[str]) -> DataFrame:
    """Drop rows whose seller code is NULL or exactly one of `sellers` (case and spaces count)."""
    return df.where(~excluded("seller_type", sellers))


def exclude_kind(df: DataFrame, column: str, values: Sequence[str]) -> DataFrame:
    """Drop rows whose lower-cased column is one of `values`; a NULL value is dropped too (NOT IN semantics)."""
    return df.where(F.col(column).isNotNull() & ~F.lower(F.col(column)).isin(list(values)))


def keep_shipment_sellers(located: DataFrame, params: MartParams = DEFAULT_PARAMS) -> DataFrame:
    """Drop NULL and excluded seller codes (exact text, so 'test' stays)."""
    return exclude_sellers(located, params.excluded_sellers)


def _slot_struct(spec: FamilySpec, key: str) -> Column:
    by_slot = {FAMILY_SLOTS[spec.name][c.measure]: c for c in spec.counts}
    fields = [F.lit(spec.name).alias("family"), spec.reporting_date.cast("long").alias("reporting_date"), _flag(spec.keep).alias("keep")]
    for slot in SLOTS:
        c = by_slot.get(slot)
        if c is None:
            cond = F.lit(False)
        elif c.kind == "ids":
            cond = _flag(c.when) & F.col(key).isNotNull()
        else:
            cond = _flag(c.when)
        fields.append(cond.alias(slot))
    return F.struct(*fields)


def phase_one(flat: DataFrame, key: str, row_slots: set[str]) -> DataFrame:
    """One row per (family, grain, counted key): whether each condition ever held, and row counts.

    Slots in row_slots count rows; the others are booleans. Nearly every row is a group of its own, so the rows are dealt out
    first: combined in the scan, a task would have to hold all groups of its part of a file.
    """
    group = ["family", *GRAIN]
    return flat.repartition(*group, key).groupBy(*group, key).agg(
        *[(F.count_if(F.col(s)).cast("long") if s in row_slots else F.max(F.col(s))).alias(s) for s in SLOTS]
    )


def phase_two(first: DataFrame, row_slots: set[str]) -> DataFrame:
    """Counts per (family, grain) from first-phase rows: distinct keys whose flag held, summed row counts."""
    group = ["family", *GRAIN]
    return first.groupBy(*group).agg(
        *[(F.sum(F.col(s)) if s in row_slots else F.count_if(F.col(s))).cast("long").alias(s) for s in SLOTS]
    )


def _two_phase_counts(flat: DataFrame, key: str, row_slots: set[str]) -> DataFrame:
    """Distinct-key counts per (family, grain): dedupe on the key first, then count_if per grain."""
    return phase_two(phase_one(flat, key, row_slots), row_slots)


SHIPMENT_ROW_SLOTS = {ROW_SLOT}


def within_days(rows: DataFrame, column: str, window) -> DataFrame:
    """Rows whose day key is in window: an inclusive (first, last) pair, a collection, or a table with a column `day`."""
    if isinstance(window, DataFrame):
        days = window.select(F.col("day").alias("_day"))
        return rows.join(days, F.col(column) == F.col("_day"), "left_semi")
    return rows.where(in_days(column, window))


def shipment_flat(
    located: DataFrame,
    params: MartParams = DEFAULT_PARAMS,
    families: Sequence[str] = SHIPMENT_FAMILIES,
    window=None,
    carry_cols: Sequence[str] = (),
    dated_only: bool = False,
) -> DataFrame:
    """Located shipment rows fanned out to the families they belong to: (family, grain, tracking_id, m1..m6).

    carry_cols: further columns of the located rows to keep alongside.
    dated_only: leave out shipments that have not reached a family's event yet, before anything is shuffled.
    """
    specs = shipment_family_specs(params)
    chosen = [specs[f] for f in families]
    base = keep_shipment_sellers(located, params).withColumn("_bucket", bucket_payment("payment_type"))
    carry = [F.col("destination_city"), F.col("seller_type"), F.col("_bucket").alias("payment_type"), F.col("tracking_id")]
    structs = [_slot_struct(s, "tracking_id") for s in chosen]
    packed = structs[0] if len(structs) == 1 else F.explode(F.array(*structs))
    extra = [F.col(c) for c in carry_cols]
    flat = base.select(*carry, *extra, packed.alias("_f")).select(
        "destination_city", "seller_type", "payment_type", "tracking_id", *carry_cols, "_f.*"
    )
    flat = flat.where("keep").drop("keep")
    if dated_only:
        flat = flat.where("reporting_date IS NOT NULL")
    if window is not None:
        flat = within_days(flat, "reporting_date", window)
    return flat


def shipment_family_rows(
    located: DataFrame,
    params: MartParams = DEFAULT_PARAMS,
    families: Sequence[str] = SHIPMENT_FAMILIES,
    window=None,
    dated_only: bool = False,
) -> DataFrame:
    """Family rows (family, grain, m1..m6) of the shipment families, from one pass over located shipments.

    located: shipments with destination_city (see geo.with_destination_city).
    window: optional days as in within_days; rows of other days are dropped before any shuffle.
    """
    flat = shipment_flat(located, params, families, window, dated_only=dated_only)
    return _two_phase_counts(flat, "tracking_id", SHIPMENT_ROW_SLOTS)


def prepare_attempt_tasks(tasks: DataFrame, params: MartParams = DEFAULT_PARAMS, carry_cols: Sequence[str] = ()) -> DataFrame:
    """Task rows counted by the attempt family, with the attempt key and one flag per measure.

    The attempt key is tracking_id immediately followed by tasklist_id, with no
    separator: ('T1', 23) and ('T12', 3) both give 'T123' and count once. A NULL
    tasklist_id gives a NULL key, which is never counted.
    """
    t = F.col
    kept = exclude_kind(exclude_sellers(tasks, params.task_excluded_sellers), "facility_type", params.large_facility_types)
    key = F.concat(t("tracking_id"), t("tasklist_id").cast("string"))
    run = (F.lower(t("tasklist_type")) == "runsheet") & (F.lower(t("attempt_type")) == "customer")
    first = t("attempt_no") == 1
    done = t("actioned_flag") == 1
    rfr_base = t("attempt_type") == "Customer"
    conds = [
        run & first & done,  # First_attempt_delivered
        run & first,  # fac_deno
        run & done,  # total_delivered_attempts
        run,  # total_attempts
        rfr_base & (t("undelivered_status") == params.reschedule_status),  # rfr_num
        rfr_base,  # rfr_deno
    ]
    return kept.select(
        "tracking_id",
        t("task_date_key").alias("reporting_date"),
        "seller_type",
        bucket_payment("payment_type").alias("payment_type"),
        key.alias("attempt_key"),
        *carry_cols,
        *[(_flag(c) & key.isNotNull()).alias(s) for c, s in zip(conds, SLOTS)],
    )


def attempt_flat(prepared: DataFrame, city_map: DataFrame, hot_keys: Sequence = ()) -> DataFrame:
    """Prepared task rows with their shipment's cities, as (family, grain, attempt_key, m1..m6)."""
    located = with_task_city(prepared, city_map, hot_keys).withColumn("family", F.lit("attempts"))
    return located.drop("tracking_id")


def attempt_family_rows(
    tasks: DataFrame,
    city_map: DataFrame,
    params: MartParams = DEFAULT_PARAMS,
    hot_keys: Sequence = (),
    window=None,
) -> DataFrame:
    """Family rows of the attempts family: tasks get their shipment's cities, then distinct attempt keys are counted.

    A tracking id that reaches two cities has its tasks counted in both.
    """
    prepared = prepare_attempt_tasks(tasks, params)
    if window is not None:
        prepared = within_days(prepared, "reporting_date", window)
    return _two_phase_counts(attempt_flat(prepared, city_map, hot_keys), "attempt_key", set())


def family_frame(rows: DataFrame, family: str) -> DataFrame:
    """One family's named counts from family rows."""
    slots = FAMILY_SLOTS[family]
    return rows.where(F.col("family") == family).select(*GRAIN, *[F.col(slots[m]).alias(m) for m in FAMILY_MEASURES[family]])


def union_rows(frames: Sequence[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def conversion_counts(located: DataFrame, params: MartParams = DEFAULT_PARAMS) -> DataFrame:
    """Received, delivered forward and zero-attempt-returned shipments per origin day, city, seller and payment."""
    return family_frame(shipment_family_rows(located, params, ["conversion"]), "conversion")


def pickup_counts(located: DataFrame, params: MartParams = DEFAULT_PARAMS) -> DataFrame:
    """Created, picked up and same-day picked up shipments per creation day; reverse pickups left out."""
    return family_frame(shipment_family_rows(located, params, ["pickup"]), "pickup")


def hub_dispatch_counts(located: DataFrame, params: MartParams = DEFAULT_PARAMS) -> DataFrame:
    """Delivery-hub arrivals and same-day dispatches per hub day."""
    return family_frame(shipment_family_rows(located, params, ["hub"]), "hub")


def breach_counts(located: DataFrame, params: MartParams = DEFAULT_PARAMS) -> DataFrame:
    """Promises due (rows), missed and missed by more than a day (distinct ids) per UTC promise day."""
    return family_frame(shipment_family_rows(located, params, ["breach"]), "breach")


def attempt_counts(tasks: DataFrame, city_map: DataFrame, params: MartParams = DEFAULT_PARAMS, hot_keys: Sequence = ()) -> DataFrame:
    """First and all customer attempts, successes and reschedules per task day, city, seller and payment."""
    return family_frame(attempt_family_rows(tasks, city_map, params, hot_keys), "attempts")

"""Dated versions of each shipment's destination and status."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lastmile.functions.dates import utc_date
from lastmile.schema import SHIPMENT_SCHEMA

STATE = ["geo_key", "current_status"]
HISTORY_STATES = StructType([SHIPMENT_SCHEMA[c] for c in ("tracking_id", "loaded_at", *STATE)])


def landed_states(landings: DataFrame) -> DataFrame:
    """One state per tracking id and landing time; of several, the one with the largest geo_key, then status (NULL lowest)."""
    best = F.max(F.struct(*STATE)).alias("_state")
    return landings.groupBy("tracking_id", "loaded_at").agg(best).select("tracking_id", "loaded_at", "_state.*")


def _beside(rows: DataFrame, value: Column, forward: bool) -> DataFrame:
    """Adds `_beside`: the value (never NULL) of the shipment's next row in time, or of the one before; NULL at the end.

    Rows are ordered within each day, and days within each shipment, so that a bulk id with a large
    share of all landings is spread over its days.
    """
    rows = rows.withColumn("_value", value).withColumn("_date", utc_date("loaded_at"))
    step, edge = (F.lead, F.min_by) if forward else (F.lag, F.max_by)
    days = rows.groupBy("tracking_id", "_date").agg(edge("_value", "loaded_at").alias("_edge"))
    across = days.withColumn("_across", step("_edge").over(Window.partitionBy("tracking_id").orderBy("_date"))).drop("_edge")
    within = step("_value").over(Window.partitionBy("tracking_id", "_date").orderBy("loaded_at"))
    joined = rows.withColumn("_within", within).join(across, ["tracking_id", "_date"])
    return joined.withColumn("_beside", F.coalesce("_within", "_across")).drop("_value", "_date", "_within", "_across")


def shipment_versions(states: DataFrame) -> DataFrame:
    """Versions with valid_from and valid_to from the states of landed_states.

    A state equal to the one before it continues that version. The last version of a shipment has no valid_to.
    """
    state = F.struct(*STATE)
    starts = _beside(states, state, forward=False).where(~F.col("_beside").eqNullSafe(state)).drop("_beside")
    dated = _beside(starts, F.col("loaded_at"), forward=True)
    return dated.select("tracking_id", *STATE, F.col("loaded_at").alias("valid_from"), F.col("_beside").alias("valid_to"))

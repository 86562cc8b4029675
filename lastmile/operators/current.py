"""Current state of each shipment: the latest landing per tracking id wins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lastmile.schema import SHIPMENT_SCHEMA

SHIPMENT_COLUMNS = SHIPMENT_SCHEMA.fieldNames()


# Landings of one shipment that tie on loaded_at are ranked by these columns in turn. What most reports read comes
# first, so that they can leave the later columns unread and still see the same row as everyone else.
TIE_ORDER = [
    "geo_key", "origin_date_key", "first_ofd_date_key", "first_undelivery_status", "seller_type", "payment_type",
    "shipment_type", "created_date_key", "promise_date_key", "breach_bucket", "current_status", "hub_date_key",
    "rto_date_key", "promise_ts", "last_undelivery_status",
]


def latest_landings(landings: DataFrame, columns: Sequence[str] = SHIPMENT_COLUMNS) -> DataFrame:
    """One row per tracking id with the given columns: the landing with the largest loaded_at.

    The maximum is taken over (loaded_at, TIE_ORDER as far as the columns reach), so exact repeats
    collapse and a tie on loaded_at resolves the same way on every run and for every choice of columns. It is
    an ordinary aggregate, combined on the map side, so a tracking id landed
    many times never gathers in one task.
    """
    reach = 1 + max((TIE_ORDER.index(c) for c in columns if c in TIE_ORDER), default=-1)
    best = F.max(F.struct("loaded_at", *TIE_ORDER[:reach])).alias("_best")
    return landings.groupBy("tracking_id").agg(best).select("tracking_id", "_best.*").select(*columns)


def newest_rows(landings: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Distinct (tracking_id, columns) of the landings with the largest loaded_at of their tracking id, all of them on a tie.

    The largest loaded_at is an aggregate, and rows meet it by tracking id and loaded_at, so the many
    landings of a bulk consignment are spread over tasks.
    """
    last = landings.groupBy("tracking_id").agg(F.max("loaded_at").alias("loaded_at"))
    return landings.select("tracking_id", "loaded_at", *columns).join(last, ["tracking_id", "loaded_at"], "left_semi").drop("loaded_at").distinct()

"""Declared schemas, column lists and business parameters.

Sources are always read with these schemas; nothing is inferred.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql.types import (
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _struct(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


GEO_SCHEMA = _struct(
    ("geo_key", LongType()),
    ("pincode", StringType()),
    ("city", StringType()),
    ("city_combined", StringType()),
    ("state", StringType()),
)

SHIPMENT_SCHEMA = _struct(
    ("tracking_id", StringType()),
    ("seller_type", StringType()),
    ("payment_type", StringType()),
    ("geo_key", LongType()),
    ("shipment_type", StringType()),
    ("current_status", StringType()),
    ("created_date_key", LongType()),
    ("origin_date_key", LongType()),
    ("hub_date_key", LongType()),
    ("first_ofd_date_key", LongType()),
    ("rto_date_key", LongType()),
    ("promise_date_key", LongType()),
    ("promise_ts", TimestampType()),
    ("first_undelivery_status", StringType()),
    ("last_undelivery_status", StringType()),
    ("breach_bucket", StringType()),
    ("loaded_at", TimestampType()),
)

TASK_SCHEMA = _struct(
    ("tracking_id", StringType()),
    ("tasklist_id", LongType()),
    ("task_date_key", LongType()),
    ("seller_type", StringType()),
    ("payment_type", StringType()),
    ("tasklist_type", StringType()),
    ("attempt_type", StringType()),
    ("actioned_flag", IntegerType()),
    ("attempt_no", IntegerType()),
    ("undelivered_status", StringType()),
    ("facility_type", StringType()),
    ("loaded_at", TimestampType()),
)

UPLOAD_FILES_SCHEMA = _struct(
    ("upload_id", LongType()),
    ("file_name", StringType()),
    ("uploaded_at", TimestampType()),
)

UPLOAD_LINES_SCHEMA = _struct(
    ("upload_id", LongType()),
    ("line_no", IntegerType()),
    ("line", StringType()),
)

# The mart grain: one row per reporting day, destination city, seller and payment bucket.
GRAIN = ["reporting_date", "destination_city", "seller_type", "payment_type"]

# The 17 stored counts, in mart column order.
MEASURES = [
    "PHin",
    "conv_num",
    "zero_attempt_num",
    "fm_created",
    "fm_picked",
    "fm_d0_picked",
    "DHin",
    "D0_OFD",
    "First_attempt_delivered",
    "fac_deno",
    "total_delivered_attempts",
    "total_attempts",
    "rfr_num",
    "rfr_deno",
    "Breach_Num",
    "Breach_Den",
    "breach_plus1_num",
]

MART_COLUMNS = GRAIN + MEASURES

MART_SCHEMA = StructType(
    [StructField("reporting_date", LongType(), True)]
    + [StructField(c, StringType(), True) for c in GRAIN[1:]]
    + [StructField(m, LongType(), True) for m in MEASURES]
)

# Measure families: which counts each source aggregate produces.
CONVERSION_MEASURES = ["PHin", "conv_num", "zero_attempt_num"]
PICKUP_MEASURES = ["fm_created", "fm_picked", "fm_d0_picked"]
HUB_MEASURES = ["DHin", "D0_OFD"]
ATTEMPT_MEASURES = [
    "First_attempt_delivered",
    "fac_deno",
    "total_delivered_attempts",
    "total_attempts",
    "rfr_num",
    "rfr_deno",
]
BREACH_MEASURES = ["Breach_Num", "Breach_Den", "breach_plus1_num"]

# The seven measures the reports sum.
REPORTED_MEASURES = [
    "PHin",
    "conv_num",
    "zero_attempt_num",
    "First_attempt_delivered",
    "fac_deno",
    "Breach_Num",
    "Breach_Den",
]

# Field texts that an uploaded CSV file uses for a missing value.
NA_TOKENS = ["", "NA", "N/A", "n/a", "NULL", "null", "None", "nan", "NaN", "-nan", "#N/A", "<NA>"]


@dataclass(frozen=True)
class MartParams:
    """Business parameters of the mart.

    The defaults are the production values: the cities merged into one metro
    label, the internal and pilot seller codes left out of the counts, the
    promise outcomes that are not breaches, the reschedule reason and the
    as-of date whose 30 preceding days the daily refresh rebuilds.
    """

    # Cities merged into one reporting label (exact, case-sensitive match on geo_dim.city).
    metro_label: str = "HALVERTON METRO"
    metro_cities: tuple[str, ...] = ("HALVERTON", "HALVERTON EAST", "MIRBECK", "OSSLAND", "TARNE VALE")
    # Internal and pilot seller codes left out of every shipment count.
    excluded_sellers: tuple[str, ...] = (
        "SELF_SHIP",
        "BULK",
        "INTERNAL",
        "WAREHOUSE_X",
        "RETURNS_HUB",
        "CROSS_DOCK",
        "EXPORT",
        "IMPORT",
        "PILOT_A",
        "PILOT_B",
        "PILOT_C",
        "TEST",
    )
    # Extra seller codes left out of the delivery-attempt counts only.
    task_extra_excluded_sellers: tuple[str, ...] = ("LOCAL_PLUS", "CORNER_SHOP")
    # Promise outcomes that are not breaches.
    non_breach_buckets: tuple[str, ...] = (
        "01 Promise Not Due",
        "02 Delivered On Time",
        "03 Out For Delivery On Time",
        "05 Returned On Time",
    )
    # Exact failure reason that marks a request for reschedule.
    reschedule_status: str = "Attempted-Reschedule Requested"
    # Day whose clock lateness is measured against, and whose 30 preceding days are refreshed.
    as_of: dt.date = dt.date(2026, 12, 1)
    window_days: int = 30
    # Reverse pickups are left out of the pickup counts; large facilities out of the attempt counts.
    reverse_pickup_types: tuple[str, ...] = field(default=("rvp",))
    large_facility_types: tuple[str, ...] = field(default=("large",))

    @property
    def task_excluded_sellers(self) -> tuple[str, ...]:
        return self.excluded_sellers + self.task_extra_excluded_sellers

    def window_bounds(self) -> tuple[int, int]:
        """Inclusive day keys of the refresh window: as_of - window_days to as_of - 1."""
        lo = self.as_of - dt.timedelta(days=self.window_days)
        hi = self.as_of - dt.timedelta(days=1)
        return day_key(lo), day_key(hi)


def day_key(day: dt.date) -> int:
    """The yyyyMMdd integer key of a date."""
    return day.year * 10000 + day.month * 100 + day.day


DEFAULT_PARAMS = MartParams()

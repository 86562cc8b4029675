"""Destination geography: reporting city labels and their attachment to shipments and tasks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lastmile.operators.skew import dimension_join, salted_join
from lastmile.schema import DEFAULT_PARAMS, MartParams


def group_cities(geo: DataFrame, params: MartParams = DEFAULT_PARAMS) -> DataFrame:
    """Each geography row with its reporting label, destination_city.

    A city in the metro group (exact text) takes the metro label; any other row
    keeps city_combined as stored, NULL included. Repeated keys stay repeated.
    """
    label = F.when(F.col("city").isin(list(params.metro_cities)), F.lit(params.metro_label)).otherwise(
        F.col("city_combined")
    )
    return geo.withColumn("destination_city", label)


def geo_city_groups(geo: DataFrame, params: MartParams = DEFAULT_PARAMS) -> DataFrame:
    return group_cities(geo, params).select("geo_key", "pincode", "city", "destination_city")


def geo_labels(geo: DataFrame, params: MartParams = DEFAULT_PARAMS) -> DataFrame:
    """(geo_key, destination_city) per geography row; a key listed twice gives two rows."""
    return group_cities(geo, params).select("geo_key", "destination_city")


def with_destination_city(shipments: DataFrame, geo: DataFrame, params: MartParams = DEFAULT_PARAMS) -> DataFrame:
    """Shipments with destination_city: one row per matching geography row, NULL city when none match.

    The geography dimension has a fixed size, so it is broadcast behind a row-count check.
    """
    return dimension_join(shipments, geo_labels(geo, params), "geo_key", "left")


def shipment_cities(shipments: DataFrame, geo: DataFrame, params: MartParams = DEFAULT_PARAMS) -> DataFrame:
    return with_destination_city(shipments, geo, params).select("tracking_id", "geo_key", "loaded_at", "destination_city")


def tracking_city_map(located: DataFrame) -> DataFrame:
    """Distinct (tracking_id, destination_city) pairs over located shipments; NULL city is a value."""
    return located.select("tracking_id", "destination_city").distinct()


def with_task_city(tasks: DataFrame, city_map: DataFrame, hot_keys: Sequence = ()) -> DataFrame:
    """Tasks with the destination cities of their shipment, fanning out per city; NULL when unmatched.

    Tracking ids compare exactly. Hot tracking ids (a bulk consignment) are salted.
    """
    return salted_join(tasks, city_map, "tracking_id", "left", hot_keys)


def task_cities(tasks: DataFrame, city_map: DataFrame, hot_keys: Sequence = ()) -> DataFrame:
    slim = tasks.select("tracking_id", "tasklist_id", "task_date_key")
    return with_task_city(slim, city_map, hot_keys).select(
        "tracking_id", "tasklist_id", "task_date_key", "destination_city"
    )

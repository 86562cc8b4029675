"""Jobs that build the mart and its parts from the landing tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lastmile.operators import geo as geo_ops
from lastmile.operators.families import attempt_family_rows, family_frame, shipment_family_rows
from lastmile.operators.mart import build_mart
from lastmile.operators.skew import frequent_keys
from lastmile.schema import DEFAULT_PARAMS, MartParams
from lastmile.sources.tables import Sources, load_sources


def hot_tracking_ids(tasks: DataFrame) -> list:
    """Tracking ids holding a large share of task rows (bulk consignments); a bounded list."""
    return frequent_keys(tasks, "tracking_id")


def _shipment_family(spark: SparkSession, tables_dir: str, family: str, params: MartParams) -> DataFrame:
    src = load_sources(spark, tables_dir)
    located = geo_ops.with_destination_city(src.shipments, src.geo, params)
    return family_frame(shipment_family_rows(located, params, families=[family]), family)


def conversion_counts(spark: SparkSession, tables_dir: str, params: MartParams = DEFAULT_PARAMS) -> DataFrame:
    """Shipments received at origin, delivered forward shipments and zero-attempt returns per origin day and grain."""
    return _shipment_family(spark, tables_dir, "conversion", params)


def pickup_counts(spark: SparkSession, tables_dir: str, params: MartParams = DEFAULT_PARAMS) -> DataFrame:
    """Created, picked up and same-day picked up shipments per creation day and grain, reverse pickups left out."""
    return _shipment_family(spark, tables_dir, "pickup", params)


def hub_dispatch_counts(spark: SparkSession, tables_dir: str, params: MartParams = DEFAULT_PARAMS) -> DataFrame:
    """Delivery-hub arrivals and same-day dispatches per hub day and grain."""
    return _shipment_family(spark, tables_dir, "hub", params)


def breach_counts(spark: SparkSession, tables_dir: str, params: MartParams = DEFAULT_PARAMS) -> DataFrame:
    """Promises due, missed and missed by more than a day per promise day and grain."""
    return _shipment_family(spark, tables_dir, "breach", params)


def city_map_of(src: Sources, params: MartParams = DEFAULT_PARAMS) -> DataFrame:
    located = geo_ops.with_destination_city(src.shipments.select("tracking_id", "geo_key"), src.geo, params)
    return geo_ops.tracking_city_map(located)


def attempt_counts(spark: SparkSession, tables_dir: str, params: MartParams = DEFAULT_PARAMS) -> DataFrame:
    """First and all customer delivery attempts, their successes and reschedules per task day and grain."""
    src = load_sources(spark, tables_dir)
    rows = attempt_family_rows(src.tasks, city_map_of(src, params), params, hot_tracking_ids(src.tasks))
    return family_frame(rows, "attempts")


def geo_city_groups(spark: SparkSession, tables_dir: str, params: MartParams = DEFAULT_PARAMS) -> DataFrame:
    """Each geography row with its reporting city label."""
    return geo_ops.geo_city_groups(load_sources(spark, tables_dir).geo, params)


def shipment_cities(spark: SparkSession, tables_dir: str, params: MartParams = DEFAULT_PARAMS) -> DataFrame:
    """Every shipment landing with its destination reporting city."""
    src = load_sources(spark, tables_dir)
    return geo_ops.shipment_cities(src.shipments, src.geo, params)


def tracking_city_map(spark: SparkSession, tables_dir: str, params: MartParams = DEFAULT_PARAMS) -> DataFrame:
    """Each tracking id with every destination city its landings resolve to."""
    return city_map_of(load_sources(spark, tables_dir), params)


def task_cities(spark: SparkSession, tables_dir: str, params: MartParams = DEFAULT_PARAMS) -> DataFrame:
    """Every delivery task with the destination cities of its shipment."""
    src = load_sources(spark, tables_dir)
    return geo_ops.task_cities(src.tasks, city_map_of(src, params), hot_tracking_ids(src.tasks))


def mart(spark: SparkSession, tables_dir: str, params: MartParams = DEFAULT_PARAMS, window=None) -> DataFrame:
    """The mart as a lazy DataFrame over every day, or the days of an inclusive day-key window."""
    src = load_sources(spark, tables_dir)
    return build_mart(src, params, window, hot_tracking_ids(src.tasks))

"""Analytics jobs over the landing tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lastmile.operators import analytics as an
from lastmile.operators import outcomes
from lastmile.operators.current import latest_landings
from lastmile.operators.geo import with_destination_city
from lastmile.plans.mart_jobs import city_map_of
from lastmile.schema import DEFAULT_PARAMS, MartParams
from lastmile.session import fresh_dir
from lastmile.sources.shipments import merge_current, merge_history, read_current, read_history
from lastmile.sources.tables import load_sources


# What each job reads of a shipment's current state.
LEAD_COLUMNS = ["tracking_id", "geo_key", "origin_date_key", "first_ofd_date_key"]
FAILURE_COLUMNS = ["tracking_id", "geo_key", "first_undelivery_status"]
RISK_COLUMNS = [
    "tracking_id", "seller_type", "payment_type", "geo_key", "shipment_type", "created_date_key", "promise_date_key", "breach_bucket",
]


def current_shipments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return latest_landings(load_sources(spark, tables_dir).shipments)


def shipment_current_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current-state shipment table with all landings merged in: the latest landing per tracking id."""
    folder = fresh_dir(spark, "shipment_current")
    merge_current(load_sources(spark, tables_dir).shipments, folder)
    return read_current(spark, folder)


def shipment_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every shipment's destination and status as dated versions, so that any past report can be explained."""
    folder = fresh_dir(spark, "shipment_history")
    merge_history(load_sources(spark, tables_dir).shipments, folder)
    return read_history(spark, folder)


def breach_lateness_distribution(spark: SparkSession, tables_dir: str, params: MartParams = DEFAULT_PARAMS) -> DataFrame:
    """Days late of breached shipments per destination city."""
    src = load_sources(spark, tables_dir)
    return an.breach_lateness(with_destination_city(src.shipments, src.geo, params), params)


def attempts_per_shipment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Histogram of customer runs per shipment."""
    return an.attempts_per_shipment(load_sources(spark, tables_dir).tasks)


def lead_time_by_city(spark: SparkSession, tables_dir: str, params: MartParams = DEFAULT_PARAMS) -> DataFrame:
    """Pickup-to-first-dispatch days per city from current shipment state."""
    src = load_sources(spark, tables_dir)
    return an.lead_time_summary(an.lead_times(latest_landings(src.shipments, LEAD_COLUMNS), src.geo, params))


def approx_lead_time_quantiles(spark: SparkSession, tables_dir: str, params: MartParams = DEFAULT_PARAMS) -> DataFrame:
    """Approximate lead-time percentiles per city."""
    src = load_sources(spark, tables_dir)
    return an.approx_lead_time_quantiles(an.lead_times(latest_landings(src.shipments, LEAD_COLUMNS), src.geo, params))


def undelivery_status_mix(spark: SparkSession, tables_dir: str, params: MartParams = DEFAULT_PARAMS) -> DataFrame:
    """Mix of first failure reasons per city from current shipment state."""
    src = load_sources(spark, tables_dir)
    return an.undelivery_status_mix(latest_landings(src.shipments, FAILURE_COLUMNS), src.geo, params)


def approx_city_day_distinct(spark: SparkSession, tables_dir: str, params: MartParams = DEFAULT_PARAMS) -> DataFrame:
    """Approximate distinct shipments per creation day and city."""
    src = load_sources(spark, tables_dir)
    return an.approx_city_day_distinct(with_destination_city(src.shipments, src.geo, params))


# First daily load cut-off and number of cut-offs (2026-11-02 through 2026-12-16) of the settlement study.
SETTLEMENT_FIRST_CUTOFF = dt.date(2026, 11, 2)
SETTLEMENT_CUTOFFS = 45
SETTLEMENT_DAYS = (20261101, 20261130)


def day_settlement(spark: SparkSession, tables_dir: str, params: MartParams = DEFAULT_PARAMS) -> DataFrame:
    """For each November reporting day, the load cut-off after which its mart rows stopped changing."""
    from lastmile.operators.settlement import settlement
    from lastmile.plans.mart_jobs import hot_tracking_ids

    src = load_sources(spark, tables_dir)
    return settlement(src, SETTLEMENT_DAYS, SETTLEMENT_FIRST_CUTOFF, SETTLEMENT_CUTOFFS, params, hot_tracking_ids(src.tasks))


# Shipments created up to this day train the breach model and the promise advisor; November's are scored.
RISK_TRAIN_END = 20261031
RISK_SCORE_DAYS = (20261101, 20261130)
# Forecast training days and the forecast week.
FORECAST_TRAIN = (20260801, 20261123)
FORECAST_HORIZON = (20261124, 20261130)


def hub_backlog_daily(spark: SparkSession, tables_dir: str, params: MartParams = DEFAULT_PARAMS) -> DataFrame:
    """Shipments waiting at the delivery hub per day and city."""
    src = load_sources(spark, tables_dir)
    return an.hub_backlog(src.shipments, src.geo, params)


def delivery_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shipments whose status and delivery tasks contradict each other."""
    src = load_sources(spark, tables_dir)
    return an.delivery_reconciliation(src.shipments, src.tasks)


def delivery_cohorts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each creation day's shipments delivered after one day, two days and so on."""
    src = load_sources(spark, tables_dir)
    return outcomes.delivery_cohorts(outcomes.delivery_times(src.shipments, src.tasks))


def failed_attempt_recovery(spark: SparkSession, tables_dir: str, params: MartParams = DEFAULT_PARAMS) -> DataFrame:
    """How often a failed delivery day led to another attempt and to success, per city and reason."""
    src = load_sources(spark, tables_dir)
    return outcomes.failed_attempt_recovery(src.tasks, city_map_of(src, params))


def promise_miss_stages(spark: SparkSession, tables_dir: str, params: MartParams = DEFAULT_PARAMS) -> DataFrame:
    """Where shipments were when their missed delivery promise ran out, to find the leg that causes delays."""
    src = load_sources(spark, tables_dir)
    return outcomes.promise_miss_stages(src.shipments, src.geo, params)


def delivery_promise_advisor(spark: SparkSession, tables_dir: str, params: MartParams = DEFAULT_PARAMS) -> DataFrame:
    """Days to promise for each November shipment so that nine in ten arrive in time, learned from earlier ones."""
    src = load_sources(spark, tables_dir)
    times = outcomes.delivery_times(src.shipments, src.tasks)
    return outcomes.advise_promises(outcomes.promise_inputs(src.shipments, src.geo, params), times, RISK_TRAIN_END, RISK_SCORE_DAYS)


def breach_risk_model(spark: SparkSession, tables_dir: str, params: MartParams = DEFAULT_PARAMS) -> DataFrame:
    """Score November shipments for the risk of missing their promise, from a model trained on earlier ones."""
    from lastmile.operators import models

    src = load_sources(spark, tables_dir)
    # Training reads the features many times, so they are written once.
    folder = fresh_dir(spark, "risk_features")
    models.creation_features(latest_landings(src.shipments, RISK_COLUMNS), src.geo, params).write.parquet(folder)
    features = spark.read.parquet(folder)
    model = models.train_breach_model(features, RISK_TRAIN_END, params)
    return models.score_breach_risk(model, features, RISK_SCORE_DAYS)


def city_daily_actuals(spark: SparkSession, tables_dir: str, params: MartParams = DEFAULT_PARAMS) -> DataFrame:
    """(city, created_date_key, actual): distinct new shipments per destination city and creation day."""
    src = load_sources(spark, tables_dir)
    located = with_destination_city(src.shipments, src.geo, params).where("destination_city IS NOT NULL")
    per_id = located.groupBy("destination_city", "created_date_key", "tracking_id").agg(F.count("*").alias("_n"))
    return per_id.groupBy(F.col("destination_city").alias("city"), "created_date_key").agg(F.count("*").alias("actual"))


def city_volume_forecast(spark: SparkSession, tables_dir: str, params: MartParams = DEFAULT_PARAMS) -> DataFrame:
    """Daily new-shipment forecast per city for the last week of November 2026."""
    from lastmile.operators import models

    return models.forecast_volume(city_daily_actuals(spark, tables_dir, params), FORECAST_TRAIN, FORECAST_HORIZON)

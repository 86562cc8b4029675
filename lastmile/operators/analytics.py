"""Operational analytics: lateness, lead times, failure reasons, attempt counts and approximate distincts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lastmile.functions.dates import date_lit, date_to_key, key_to_date, utc_date
from lastmile.functions.rates import pct
from lastmile.operators.current import newest_rows
from lastmile.operators.families import keep_shipment_sellers
from lastmile.operators.geo import geo_labels
from lastmile.operators.skew import dimension_join
from lastmile.schema import DEFAULT_PARAMS, MartParams


def breach_lateness(located: DataFrame, params: MartParams = DEFAULT_PARAMS) -> DataFrame:
    """Distinct breached shipments per (city, days from the promise day to the first OFD, RTO or as-of day)."""
    c = F.col
    breached = c("breach_bucket").isNotNull() & ~c("breach_bucket").isin(list(params.non_breach_buckets))
    rows = keep_shipment_sellers(located, params).where(breached & c("promise_ts").isNotNull())
    settled = F.coalesce(key_to_date(F.coalesce(c("first_ofd_date_key"), c("rto_date_key"))), date_lit(params.as_of))
    lateness = F.datediff(settled, utc_date("promise_ts")).cast("int")
    per_id = rows.groupBy("destination_city", lateness.alias("lateness_days"), "tracking_id").agg(F.count("*").alias("_n"))
    return per_id.groupBy("destination_city", "lateness_days").agg(F.count("*").cast("long").alias("shipments"))


def attempts_per_shipment(tasks: DataFrame) -> DataFrame:
    """How many tracking ids needed each number of distinct customer runs."""
    c = F.col
    runs = tasks.where(
        (F.lower(c("tasklist_type")) == "runsheet") & (F.lower(c("attempt_type")) == "customer") & c("tasklist_id").isNotNull()
    )
    pairs = runs.groupBy("tracking_id", "tasklist_id").agg(F.count("*").alias("_n"))
    per_id = pairs.groupBy("tracking_id").agg(F.count("*").cast("long").alias("attempts"))
    return per_id.groupBy("attempts").agg(F.count("*").cast("long").alias("tracking_ids"))


def lead_times(current: DataFrame, geo: DataFrame, params: MartParams = DEFAULT_PARAMS) -> DataFrame:
    """(destination_city, days) from pickup to first out-for-delivery of current shipments.

    A geography key listed twice counts once per distinct label.
    """
    c = F.col
    picked = current.where(c("origin_date_key").isNotNull() & c("first_ofd_date_key").isNotNull())
    labels = geo_labels(geo, params).distinct()
    located = dimension_join(picked, labels, "geo_key", "left")
    days = F.datediff(key_to_date("first_ofd_date_key"), key_to_date("origin_date_key")).cast("int")
    return located.select("destination_city", days.alias("days"))


def lead_time_summary(times: DataFrame) -> DataFrame:
    """Count, mean, exact lower 50th and 90th percentiles and maximum of lead days per city.

    percentile_disc keeps one counter per distinct day value, so a large city
    costs memory in proportion to its distinct lead times, not its rows.
    """
    return times.groupBy("destination_city").agg(
        F.count("*").cast("long").alias("shipments"),
        F.avg("days").alias("mean_days"),
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY days)").cast("int").alias("p50_days"),
        F.expr("percentile_disc(0.9) WITHIN GROUP (ORDER BY days)").cast("int").alias("p90_days"),
        F.max("days").cast("int").alias("max_days"),
    )


def approx_lead_time_quantiles(times: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Exact count and approximate 50th, 90th and 99th percentiles of lead days per city (rank error 1/accuracy)."""
    q = F.percentile_approx("days", [0.5, 0.9, 0.99], accuracy)
    g = times.groupBy("destination_city").agg(F.count("*").cast("long").alias("shipments"), q.alias("_q"))
    return g.select(
        "destination_city",
        "shipments",
        F.col("_q")[0].cast("int").alias("p50_days"),
        F.col("_q")[1].cast("int").alias("p90_days"),
        F.col("_q")[2].cast("int").alias("p99_days"),
    )


def undelivery_status_mix(current: DataFrame, geo: DataFrame, params: MartParams = DEFAULT_PARAMS) -> DataFrame:
    """Current shipments per (city, first failure reason) and the reason's share of the city's failures."""
    failed = current.where(F.col("first_undelivery_status").isNotNull())
    located = dimension_join(failed, geo_labels(geo, params), "geo_key", "left")
    g = located.groupBy("destination_city", "first_undelivery_status").agg(F.count("*").cast("long").alias("shipments"))
    city_total = F.sum("shipments").over(Window.partitionBy("destination_city"))
    return g.select("destination_city", "first_undelivery_status", "shipments", pct(F.col("shipments"), city_total).alias("share_pct"))


def approx_city_day_distinct(located: DataFrame, lg_k: int = 14) -> DataFrame:
    """Estimated distinct tracking ids per (creation day, city) from mergeable HLL sketches.

    lg_k = 14 gives a relative standard error near 0.8%; small groups are counted exactly by the sketch.
    """
    sketch = F.hll_sketch_agg("tracking_id", lg_k)
    g = located.groupBy("created_date_key", "destination_city").agg(sketch.alias("_sketch"))
    return g.select("created_date_key", "destination_city", F.hll_sketch_estimate("_sketch").cast("double").alias("approx_shipments"))


def hub_backlog(shipments: DataFrame, geo: DataFrame, params: MartParams = DEFAULT_PARAMS) -> DataFrame:
    """Per day and city: shipments at the delivery hub at day's end, neither sent out nor returned.

    A shipment's newest landings count, all of them on a tie. It waits from its hub day to the day before it leaves. Shipments with the
    same city and the same days are counted before the days are spread out, so the spread grows with cities and days, not shipments.
    """
    c = F.col
    keys = ["hub_date_key", "first_ofd_date_key", "rto_date_key"]
    located = dimension_join(newest_rows(shipments, ["geo_key", *keys]), geo_labels(geo, params), "geo_key", "left")
    left = F.least(key_to_date("first_ofd_date_key"), key_to_date("rto_date_key"))
    stays = located.select("tracking_id", "destination_city", key_to_date("hub_date_key").alias("first"), left.alias("left")).where("first IS NOT NULL")
    last_day = stays.agg(F.max("first")).first()[0]
    if last_day is None:
        last_day = params.as_of
    last = F.least(F.coalesce(F.date_sub("left", 1), date_lit(last_day)), date_lit(last_day))
    stays = stays.select("tracking_id", "destination_city", "first", last.alias("last")).where(c("first") <= c("last"))
    per_id = stays.groupBy("tracking_id", "destination_city").agg(F.collect_set(F.struct("first", "last")).alias("stays"))
    single = per_id.where(F.size("stays") == 1).groupBy("destination_city", F.col("stays")[0].alias("stay")).agg(F.count("*").alias("n"))
    days = F.explode(F.sequence("stay.first", "stay.last")).alias("day")
    spread = single.select("destination_city", days, "n", c("stay.first").alias("first"))
    several = per_id.where(F.size("stays") > 1).select("tracking_id", "destination_city", F.explode("stays").alias("stay"))
    several = several.select("tracking_id", "destination_city", days, c("stay.first").alias("first"))
    several = several.groupBy("tracking_id", "destination_city", "day").agg(F.min("first").alias("first"))
    waiting = spread.unionByName(several.select("destination_city", "day", F.lit(1).cast("long").alias("n"), "first"))
    grouped = waiting.groupBy("day", "destination_city").agg(F.sum("n").alias("waiting"), F.min("first").alias("oldest"))
    return grouped.select(date_to_key("day").alias("day"), "destination_city", "waiting", date_to_key("oldest").alias("oldest_hub_day"))


def delivery_reconciliation(shipments: DataFrame, tasks: DataFrame) -> DataFrame:
    """Shipments whose newest status says delivered without a successful customer run, or the other way round."""
    c = F.col
    delivered = F.coalesce(F.lower("current_status").isin("delivered", "delivery_update"), F.lit(False))
    state = shipments.groupBy("tracking_id").agg(F.max(F.struct("loaded_at", delivered.alias("delivered"))).alias("newest"))
    customer = tasks.where((F.lower("tasklist_type") == "runsheet") & (F.lower("attempt_type") == "customer"))
    # One row per run first, so a bulk consignment's tasks are combined before they meet.
    per_run = customer.groupBy("tracking_id", "tasklist_id").agg(
        F.max(F.coalesce(c("actioned_flag") == 1, F.lit(False))).alias("handed"), F.max("task_date_key").alias("day")
    )
    runs = per_run.groupBy("tracking_id").agg(F.max("handed").alias("handed"), F.count("tasklist_id").alias("runs"), F.max("day").alias("last_run_day"))
    joined = state.select("tracking_id", "newest.delivered").join(runs, "tracking_id", "left")
    handed = F.coalesce("handed", F.lit(False))
    issue = F.when(c("delivered") & ~handed, "no_successful_run").when(~c("delivered") & handed, "status_not_delivered")
    report = joined.select("tracking_id", issue.alias("issue"), F.coalesce("runs", F.lit(0)).cast("long").alias("runs"), "last_run_day")
    return report.where("issue IS NOT NULL")

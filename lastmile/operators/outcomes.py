"""How shipments end: days to delivery, recovery after failed attempts, and where late ones were held up."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lastmile.functions.dates import date_to_key, key_to_date, utc_date
from lastmile.functions.rates import pct
from lastmile.operators.current import newest_rows
from lastmile.operators.families import keep_shipment_sellers
from lastmile.operators.geo import geo_labels, group_cities
from lastmile.operators.skew import dimension_join
from lastmile.schema import DEFAULT_PARAMS, MartParams

# Share of shipments that should arrive within the days promised to them.
PROMISE_SHARE = 0.9
# A group of fewer delivered shipments than this says too little about its own delivery times.
PROMISE_GROUP_ROWS = 200
# From the narrowest group that a promise can rest on to the widest; beyond them stands the whole network.
PROMISE_GROUPS = (("city", "seller", "weekday"), ("city", "weekday"), ("city",))


def attempt_days(tasks: DataFrame) -> DataFrame:
    """(tracking_id, day, succeeded, reasons): calendar days with a customer run, and the lower-cased failure reasons of its runs.

    Bulk consignments shrink to one row per day before anything is joined to them. A run without a reason counts under NULL.
    """
    runs = tasks.where((F.lower("tasklist_type") == "runsheet") & (F.lower("attempt_type") == "customer"))
    dated = runs.select("tracking_id", key_to_date("task_date_key").alias("day"), "actioned_flag", "undelivered_status").where("day IS NOT NULL")
    return dated.groupBy("tracking_id", "day").agg(
        F.max(F.coalesce(F.col("actioned_flag") == 1, F.lit(False))).alias("succeeded"),
        F.collect_set(F.struct(F.lower("undelivered_status").alias("reason"))).alias("reasons"),
    )


def delivery_times(shipments: DataFrame, tasks: DataFrame) -> DataFrame:
    """(tracking_id, created, days): calendar days from a shipment's first creation day to its first successful run since; NULL if none."""
    created = shipments.groupBy("tracking_id").agg(F.min(key_to_date("created_date_key")).alias("created")).where("created IS NOT NULL")
    successes = tasks.where((F.lower("tasklist_type") == "runsheet") & (F.lower("attempt_type") == "customer") & (F.col("actioned_flag") == 1))
    days = successes.select("tracking_id", key_to_date("task_date_key").alias("day")).distinct()
    taken = F.datediff("day", "created")
    return created.join(days, "tracking_id", "left").groupBy("tracking_id", "created").agg(F.min(F.when(taken >= 0, taken)).alias("days"))


def delivery_cohorts(times: DataFrame) -> DataFrame:
    """Per creation day, the share of its shipments delivered after 0, 1, 2 ... days, up to the slowest delivery."""
    counts = times.groupBy("created", "days").agg(F.count("*").alias("n"))
    totals = counts.groupBy("created").agg(F.sum("n").alias("shipments"), F.coalesce(F.max("days"), F.lit(0)).alias("slowest"))
    spine = totals.select("created", "shipments", F.explode(F.sequence(F.lit(0), "slowest")).alias("days"))
    filled = spine.join(counts, ["created", "days"], "left").withColumn("delivered", F.coalesce("n", F.lit(0)).cast("long"))
    so_far = F.sum("delivered").over(Window.partitionBy("created").orderBy("days"))
    return filled.select(date_to_key("created").alias("created_day"), "days", "shipments", "delivered", pct(so_far, F.col("shipments")).alias("delivered_pct"))


def failed_attempt_recovery(tasks: DataFrame, city_map: DataFrame) -> DataFrame:
    """Per city and failure reason: failed delivery days, and how many were followed by another attempt and by success.

    city_map has the destination cities of each tracking id; a shipment of several cities counts in each.
    """
    later = Window.partitionBy("tracking_id").orderBy("day").rowsBetween(1, Window.unboundedFollowing)
    after = [F.min("day").over(later).alias("next_day"), F.first("succeeded").over(later).alias("next_succeeded"), F.max("succeeded").over(later).alias("recovered")]
    failed = attempt_days(tasks).select("*", *after).where("NOT succeeded").join(city_map, "tracking_id", "left")
    by_reason = failed.select("destination_city", F.explode("reasons.reason").alias("reason"), "day", "next_day", "next_succeeded", "recovered")
    return by_reason.groupBy("destination_city", "reason").agg(
        F.count("*").alias("failed_days"),
        F.count("next_day").alias("retried"),
        F.count_if("next_succeeded").alias("next_delivered"),
        F.count_if("recovered").alias("later_delivered"),
        F.avg(F.datediff("next_day", "day")).alias("mean_wait_days"),
    )


def promise_miss_stages(shipments: DataFrame, geo: DataFrame, params: MartParams = DEFAULT_PARAMS) -> DataFrame:
    """Per city and seller: how far shipments had come on the day that their missed promise ran out.

    A shipment's newest landings count, all of them on a tie.
    """
    milestones = {"returning": "rto_date_key", "out_for_delivery": "first_ofd_date_key", "at_hub": "hub_date_key", "in_transit": "origin_date_key"}
    newest = newest_rows(shipments, ["geo_key", "seller_type", "breach_bucket", "promise_ts", *milestones.values()])
    breached = F.col("breach_bucket").isNotNull() & ~F.col("breach_bucket").isin(list(params.non_breach_buckets))
    missed = keep_shipment_sellers(newest, params).where(breached & F.col("promise_ts").isNotNull())
    reached = [F.when(key_to_date(key) <= utc_date("promise_ts"), stage) for stage, key in milestones.items()]
    located = dimension_join(missed, geo_labels(geo, params), "geo_key", "left")
    group = ["destination_city", "seller_type", "stage"]
    ids = located.withColumn("stage", F.coalesce(*reached, F.lit("not_picked_up"))).select(*group, "tracking_id").distinct()
    return ids.groupBy(*group).agg(F.count("*").alias("missed"))


def promise_inputs(shipments: DataFrame, geo: DataFrame, params: MartParams = DEFAULT_PARAMS) -> DataFrame:
    """(tracking_id, city, seller, weekday) as known when a shipment is created; of several landings, the one with the least values counts."""
    first = shipments.where(key_to_date("created_date_key").isNotNull()).groupBy("tracking_id")
    first = first.agg(F.min(F.struct("created_date_key", "geo_key", "seller_type")).alias("s")).select("tracking_id", "s.*")
    cities = group_cities(geo, params).groupBy("geo_key").agg(F.max("destination_city").alias("city"))
    located = dimension_join(first, cities, "geo_key", "left")
    known = {"city": F.col("city"), "seller": F.col("seller_type"), "weekday": F.dayofweek(key_to_date("created_date_key")).cast("string")}
    return located.select("tracking_id", *(F.coalesce(value, F.lit("?")).alias(name) for name, value in known.items()))


def advise_promises(inputs: DataFrame, times: DataFrame, last_train_day: int, days: tuple[int, int]) -> DataFrame:
    """(tracking_id, promised_days) for shipments created in `days`, learned from delivered ones created up to last_train_day.

    A promise is the number of days within which PROMISE_SHARE of similar shipments arrived: those of the same city, seller and
    weekday, or of a wider group where these are few. With nothing to learn from, it is 0.
    """
    known = inputs.join(times, "tracking_id").withColumn("created", date_to_key("created"))
    delivered = known.where((F.col("created") <= last_train_day) & F.col("days").isNotNull())
    history = delivered.groupBy("city", "seller", "weekday", "days").agg(F.count("*").alias("n"))
    needed = F.ceil(F.percentile("days", F.lit(PROMISE_SHARE), F.col("n"))).cast("int")
    usual = history.agg(needed).first()[0]
    advised = known.where(F.col("created").between(*days))
    promises = [F.lit(usual or 0)]
    for level, group in reversed(list(enumerate(PROMISE_GROUPS))):
        learned = history.groupBy(*group).agg(needed.alias(f"promise_{level}"), F.sum("n").alias("rows")).where(F.col("rows") >= PROMISE_GROUP_ROWS)
        advised = dimension_join(advised, learned.drop("rows"), list(group), "left")
        promises.insert(0, F.col(f"promise_{level}"))
    return advised.select("tracking_id", F.coalesce(*promises).alias("promised_days"))

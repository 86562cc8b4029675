"""Predictive jobs: breach risk at creation time and daily volume forecasts per city.

Both are Spark-native: the risk model is an MLlib pipeline trained with
distributed aggregation, the forecast a per-city seasonal trend fitted from
grouped sums.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lastmile.functions.dates import key_to_date
from lastmile.functions.text import strip_text
from lastmile.operators.geo import group_cities
from lastmile.operators.skew import dimension_join
from lastmile.schema import DEFAULT_PARAMS, MartParams

CATEGORICAL = ["seller", "payment", "shipment_kind", "city", "state", "created_dow", "promise_dow", "lead_bucket"]
NUMERIC = ["lead_days"]


def creation_features(current: DataFrame, geo: DataFrame, params: MartParams = DEFAULT_PARAMS) -> DataFrame:
    """Features known when a shipment is created: seller, payment, type, destination, weekdays, promised lead time.

    A geography key listed more than once takes its largest label and state, so each shipment keeps one row.
    """
    dest = group_cities(geo, params).groupBy("geo_key").agg(
        F.max("destination_city").alias("city"), F.max("state").alias("state")
    )
    df = dimension_join(current, dest, "geo_key", "left")
    created = key_to_date("created_date_key")
    promised = key_to_date("promise_date_key")
    lead = F.datediff(promised, created)
    def norm(c: str) -> Column:
        return F.coalesce(F.lower(strip_text(F.col(c))), F.lit("?"))

    return df.select(
        "tracking_id",
        "created_date_key",
        "breach_bucket",
        F.coalesce(F.col("seller_type"), F.lit("?")).alias("seller"),
        norm("payment_type").alias("payment"),
        norm("shipment_type").alias("shipment_kind"),
        F.coalesce(F.col("city"), F.lit("?")).alias("city"),
        F.coalesce(F.col("state"), F.lit("?")).alias("state"),
        F.coalesce(F.dayofweek(created).cast("string"), F.lit("?")).alias("created_dow"),
        F.coalesce(F.dayofweek(promised).cast("string"), F.lit("?")).alias("promise_dow"),
        F.coalesce(F.least(F.greatest(lead, F.lit(-1)), F.lit(10)).cast("string"), F.lit("?")).alias("lead_bucket"),
        F.coalesce(lead, F.lit(0)).cast("double").alias("lead_days"),
    )


def breach_label(params: MartParams = DEFAULT_PARAMS):
    return F.when(F.col("breach_bucket").isin(list(params.non_breach_buckets)), 0.0).otherwise(1.0)


def train_breach_model(features: DataFrame, last_train_day: int, params: MartParams = DEFAULT_PARAMS):
    """Fit on shipments created up to last_train_day with a settled promise outcome."""
    train = features.where(
        (F.col("created_date_key") <= last_train_day)
        & F.col("breach_bucket").isNotNull()
        & (F.col("breach_bucket") != params.non_breach_buckets[0])
    ).withColumn("label", breach_label(params))
    indexer = StringIndexer(inputCols=CATEGORICAL, outputCols=[f"{c}_ix" for c in CATEGORICAL], handleInvalid="keep")
    encoder = OneHotEncoder(inputCols=[f"{c}_ix" for c in CATEGORICAL], outputCols=[f"{c}_vec" for c in CATEGORICAL], handleInvalid="keep")
    assembler = VectorAssembler(inputCols=[f"{c}_vec" for c in CATEGORICAL] + NUMERIC, outputCol="features")
    model = LogisticRegression(maxIter=50, regParam=0.001, elasticNetParam=0.0, labelCol="label")
    return Pipeline(stages=[indexer, encoder, assembler, model]).fit(train)


def score_breach_risk(model, features: DataFrame, days: tuple[int, int]) -> DataFrame:
    """(tracking_id, score): probability of a missed promise for shipments created in `days`."""
    scored = model.transform(features.where(F.col("created_date_key").between(*days)))
    return scored.select("tracking_id", vector_to_array("probability")[1].alias("score"))


def _day_number(key) -> Column:
    return F.unix_date(key_to_date(key))


def forecast_volume(
    actuals: DataFrame,
    train: tuple[int, int],
    horizon: tuple[int, int],
    min_days: int = 60,
    fit_weeks: int = 8,
) -> DataFrame:
    """Daily volume forecast per city from weekday factors and a linear trend over the last fit_weeks weeks.

    actuals: (city, created_date_key, actual) for days with volume; a missing day counts as 0.
    Cities need actuals on at least min_days training days. All statistics are
    grouped sums; the calendar terms of the trend fit are closed-form, so no
    dense city-by-day table is built.
    """
    lo, hi = train
    end = dt.date(hi // 10000, hi // 100 % 100, hi % 100)
    end_num = (end - dt.date(1970, 1, 1)).days
    n = fit_weeks * 7
    x = _day_number("created_date_key") - F.lit(end_num)
    t = actuals.where(F.col("created_date_key").between(lo, hi)).withColumn("x", x).withColumn("dow", F.pmod(F.col("x"), F.lit(7)))
    eligible = t.groupBy("city").agg(F.count("*").alias("days")).where(F.col("days") >= min_days).select("city")
    fit = t.where(F.col("x") > -n).join(eligible, "city", "left_semi")
    per_dow = fit.groupBy("city").pivot("dow", list(range(7))).agg(F.sum("actual"))
    dows = [F.coalesce(F.col(str(d)), F.lit(0)).cast("double") for d in range(7)]
    total = sum(dows[1:], dows[0])
    factors = per_dow.select("city", *[F.when(total > 0, d * F.lit(7.0) / total).otherwise(F.lit(1.0)).alias(f"f{i}") for i, d in enumerate(dows)])

    def factor_of(dow: Column) -> Column:
        return F.element_at(F.array(*[F.col(f"f{i}") for i in range(7)]), (dow + 1).cast("int"))

    seasonal = fit.join(factors, "city").withColumn("y", F.col("actual") / F.greatest(factor_of(F.col("dow")), F.lit(1e-6)))
    sums = seasonal.groupBy("city").agg(F.sum("y").alias("sy"), F.sum(F.col("y") * F.col("x")).alias("sxy"))
    xs = list(range(-n + 1, 1))
    sx, sxx = float(sum(xs)), float(sum(v * v for v in xs))
    slope = (F.lit(float(n)) * F.col("sxy") - F.lit(sx) * F.col("sy")) / F.lit(n * sxx - sx * sx)
    intercept = (F.col("sy") - slope * F.lit(sx)) / F.lit(float(n))
    model = sums.join(factors, "city").select("city", slope.alias("slope"), intercept.alias("intercept"), *[f"f{i}" for i in range(7)])
    h_lo, h_hi = horizon
    first = dt.date(h_lo // 10000, h_lo // 100 % 100, h_lo % 100)
    last = dt.date(h_hi // 10000, h_hi // 100 % 100, h_hi % 100)
    offsets = list(range((first - end).days, (last - end).days + 1))
    days = model.select("*", F.explode(F.array(*[F.lit(o) for o in offsets])).alias("hx"))
    day = F.date_add(F.lit(end), F.col("hx"))
    key = (F.year(day) * 10000 + F.month(day) * 100 + F.dayofmonth(day)).cast("long")
    value = (F.col("intercept") + F.col("slope") * F.col("hx")) * factor_of(F.pmod(F.col("hx"), F.lit(7)))
    return days.select("city", key.alias("created_date_key"), F.greatest(value, F.lit(0.0)).alias("forecast"))

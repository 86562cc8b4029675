"""The breach-risk model and the volume forecast meet their accuracy bars on held-out data."""

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from lastmile.operators.current import latest_landings
from lastmile.plans import analytics_jobs as aj
from lastmile.schema import DEFAULT_PARAMS
from lastmile.sources.tables import load_sources
from tests.conftest import tables_dir


def test_breach_scores_rank_november_outcomes(spark):
    d = tables_dir()
    scores = aj.breach_risk_model(spark, d)
    current = latest_landings(load_sources(spark, d).shipments)
    november = current.where(F.col("created_date_key").between(20261101, 20261130))
    assert scores.count() == november.count() == scores.select("tracking_id").distinct().count()
    assert scores.where((F.col("score") < 0) | (F.col("score") > 1) | F.col("score").isNull()).count() == 0
    settled = scores.join(current.select("tracking_id", "breach_bucket"), "tracking_id").where(
        F.col("breach_bucket").isNotNull() & (F.col("breach_bucket") != "01 Promise Not Due")
    )
    labelled = settled.withColumn(
        "label", F.when(F.col("breach_bucket").isin(list(DEFAULT_PARAMS.non_breach_buckets)), 0.0).otherwise(1.0)
    )
    auc = BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="label").evaluate(labelled)
    assert auc >= 0.65, auc


def test_forecast_error_on_large_cities(spark):
    d = tables_dir()
    forecast = aj.city_volume_forecast(spark, d)
    actuals = aj.city_daily_actuals(spark, d)
    train = actuals.where(F.col("created_date_key").between(20260801, 20261123))
    days = train.groupBy("city").agg(F.count("*").alias("days"), (F.sum("actual") / 115).alias("mean"))
    eligible = days.where(F.col("days") >= 60)
    assert forecast.select("city").distinct().count() == eligible.count()
    assert forecast.count() == 7 * eligible.count()
    assert forecast.where(F.col("forecast") < 0).count() == 0
    large = days.where(F.col("mean") >= 50).select("city")
    scored = forecast.join(large, "city", "left_semi").join(actuals, ["city", "created_date_key"], "left").fillna(0, ["actual"])
    r = scored.agg(F.sum(F.abs(F.col("forecast") - F.col("actual"))).alias("err"), F.sum("actual").alias("total")).first()
    assert r["total"] > 0 and r["err"] / r["total"] <= 0.25

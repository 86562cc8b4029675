"""Named operators agree with the jobs built from them."""

import datetime as dt

from pyspark.sql import functions as F

from lastmile.operators import families as fam
from lastmile.operators.clean import clean_mart
from lastmile.operators.geo import tracking_city_map, with_destination_city
from lastmile.operators.reports import add_bands, append_summary, dimension_members, kpi_grades, city_overview
from lastmile.operators.rollup import payment_split, rollup_by
from lastmile.sources.tables import read_mart
from tests.conftest import normalised, tables_dir


def test_exclude_kind_drops_nulls(spark):
    df = spark.createDataFrame([("Large",), ("small",), (None,), ("LARGE",)], "facility_type string")
    assert [r[0] for r in fam.exclude_kind(df, "facility_type", ["large"]).collect()] == ["small"]


def test_payment_split_matches_rollup(spark):
    clean = clean_mart(read_mart(spark, tables_dir("odd")))
    split = payment_split(clean.dropna(subset=["destination_city"]), ["destination_city"])
    rolled = rollup_by(clean, ["destination_city"]).select("destination_city", "cod_vol", "cod_conv", "pp_vol", "pp_conv")
    assert normalised(split.collect()) == normalised(rolled.collect())


def test_bands_and_members(spark):
    clean = clean_mart(read_mart(spark, tables_dir("odd")))
    report = city_overview(clean)
    assert normalised(kpi_grades(report).collect()) == normalised(
        add_bands(report).select("city", *[c for c in add_bands(report).columns if c.endswith("_grade")]).collect()
    )
    cities = [r[0] for r in dimension_members(clean, "destination_city").collect()]
    assert cities == sorted(cities) and None not in cities


def test_append_summary_counts(spark):
    mart = read_mart(spark, tables_dir("odd"))
    r = append_summary(mart, mart.limit(5)).first()
    assert (r["rows_to_append"], r["current_rows"], r["total_after"]) == (5, mart.count(), 5 + mart.count())


def test_rows_are_dealt_out_before_they_are_combined(spark):
    rows = spark.range(10).select(
        F.lit("pickup").alias("family"), F.lit(20261101).alias("reporting_date"), F.lit("X").alias("destination_city"), F.lit("MARKET").alias("seller_type"),
        F.lit("cod").alias("payment_type"), F.col("id").cast("string").alias("tracking_id"), *[F.lit(True).alias(slot) for slot in fam.SLOTS],
    )
    plan = fam.phase_one(rows, "tracking_id", set())._jdf.queryExecution().executedPlan().toString()
    assert "Aggregate" in plan and "Aggregate" not in plan.split("Exchange")[-1]

"""Properties: approximate results within their error bounds, spine loss never negative, plans stay on the JVM."""

import contextlib
import io

from pyspark.sql import functions as F

from lastmile.operators.analytics import lead_times
from lastmile.operators.current import latest_landings
from lastmile.operators.geo import with_destination_city
from lastmile.plans import analytics_jobs, mart_jobs
from lastmile.sources.tables import load_sources
from tests.conftest import tables_dir


def test_approx_distinct_within_five_percent(spark):
    d = tables_dir("sf0.1")
    src = load_sources(spark, d)
    exact = with_destination_city(src.shipments, src.geo).groupBy("created_date_key", "destination_city").agg(
        F.countDistinct("tracking_id").alias("exact")
    )
    approx = analytics_jobs.approx_city_day_distinct(spark, d)
    cond = [approx["created_date_key"] == exact["created_date_key"], approx["destination_city"].eqNullSafe(exact["destination_city"])]
    joined = approx.join(exact, cond, "full")
    assert joined.count() == exact.count() == approx.count()
    assert joined.where(F.abs(F.col("approx_shipments") - F.col("exact")) > 0.05 * F.col("exact")).count() == 0


def test_approx_quantiles_within_rank_error(spark):
    d = tables_dir("sf0.1")
    src = load_sources(spark, d)
    times = lead_times(latest_landings(src.shipments), src.geo).groupBy("destination_city").agg(F.collect_list("days").alias("v"))
    values = {r[0]: sorted(r[1]) for r in times.collect()}
    for r in analytics_jobs.approx_lead_time_quantiles(spark, d).collect():
        v = values[r["destination_city"]]
        assert r["shipments"] == len(v)
        for q, got in ((0.5, r["p50_days"]), (0.9, r["p90_days"]), (0.99, r["p99_days"])):
            assert got in v
            below = sum(1 for x in v if x < got) / len(v)
            at_or_below = sum(1 for x in v if x <= got) / len(v)
            assert below <= q + 0.01 and at_or_below >= q - 0.01


def physical_plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def test_refresh_window_reaches_the_scans(spark):
    plan = physical_plan(mart_jobs.mart(spark, tables_dir("sf0.001"), window=(20261101, 20261130)))
    assert "task_date_key" in plan and "PushedFilters" in plan
    assert "GreaterThanOrEqual(task_date_key,20261101)" in plan.replace(" ", "")

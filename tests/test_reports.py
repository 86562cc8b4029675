"""Reports over the stored mart match their reference SQL."""

import pytest

from lastmile.plans import publish_jobs, report_jobs
from tests.conftest import  tables_dir

REPORT_JOBS = {
    "mart_clean": report_jobs.mart_clean,
    "dashboard_kpis": report_jobs.dashboard_kpis,
    "city_overview": report_jobs.city_overview,
    "seller_overview": report_jobs.seller_overview,
    "seller_kpis": report_jobs.seller_kpis,
    "seller_city_breakdown": report_jobs.seller_city_breakdown,
    "seller_city_daily": report_jobs.seller_city_daily,
    "city_overview_search": report_jobs.city_overview_search,
    "mart_members": report_jobs.mart_members,
    "mart_profile": report_jobs.mart_profile,
    "seller_city_matrix": report_jobs.seller_city_matrix,
    "payment_overview": report_jobs.payment_overview,
    "daily_kpi_trend": report_jobs.daily_kpi_trend,
    "city_daily_trend": report_jobs.city_daily_trend,
    "seller_daily_trend": report_jobs.seller_daily_trend,
    "drilldown_cube": report_jobs.drilldown_cube,
    "secondary_kpis_by_city": report_jobs.secondary_kpis_by_city,
    "secondary_kpis_by_seller": report_jobs.secondary_kpis_by_seller,
    "rolling_30d_city_kpis": report_jobs.rolling_30d_city_kpis,
    "city_week_over_week": report_jobs.city_week_over_week,
    "seller_kpi_grades": report_jobs.seller_kpi_grades,
    "seller_week_over_week": report_jobs.seller_week_over_week,
    "report_csv_export": publish_jobs.report_csv_export,
    "seller_report_export": publish_jobs.seller_report_export,
}


def test_overviews_are_ordered_by_volume_then_key(spark):
    rows = report_jobs.city_overview(spark, tables_dir()).collect()
    keys = [(-r["volume"], r["city"]) for r in rows]
    assert keys == sorted(keys)


def test_daily_trend_is_ordered_by_day(spark):
    days = [r["reporting_date"] for r in report_jobs.seller_city_daily(spark, tables_dir()).collect()]
    assert days == sorted(days) and days

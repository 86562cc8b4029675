"""Report jobs over the stored mart. Each reads mart_history, cleans it and rolls it up."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lastmile.operators import reports as rep
from lastmile.operators.clean import clean_mart
from lastmile.sources.tables import read_mart

# Drill-down defaults: the largest seller over November 2026, and its metro city.
DRILL_SELLER = "MARKET"
DRILL_CITY = "HALVERTON METRO"
DRILL_START = 20261101
DRILL_END = 20261130
# City-name search used by the searched overview.
CITY_SEARCH = " ver "
# The last two full weeks of November 2026.
CURRENT_WEEK = (20261124, 20261130)
PREVIOUS_WEEK = (20261117, 20261123)

# October and November 2026, compared by the conversion drivers.
PREVIOUS_MONTH, CURRENT_MONTH = (20261001, 20261031), (20261101, 20261130)


def cleaned(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean_mart(read_mart(spark, tables_dir))


def mart_clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored mart with missing counts zero-filled and a normalised payment label."""
    return cleaned(spark, tables_dir)


def dashboard_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Volume and the four headline rates over the whole stored mart."""
    return rep.dashboard_kpis(cleaned(spark, tables_dir))


def city_overview(spark: SparkSession, tables_dir: str, search: str | None = None) -> DataFrame:
    """Per destination city: volume, rates and the payment split."""
    return rep.city_overview(cleaned(spark, tables_dir), search)


def seller_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per seller type: volume, rates and the payment split."""
    return rep.seller_overview(cleaned(spark, tables_dir))


def seller_kpis(spark: SparkSession, tables_dir: str, seller: str = DRILL_SELLER, start: int = DRILL_START, end: int = DRILL_END) -> DataFrame:
    """Headline KPIs of one seller in a date range."""
    return rep.seller_kpis(cleaned(spark, tables_dir), seller, start, end)


def seller_city_breakdown(
    spark: SparkSession, tables_dir: str, seller: str = DRILL_SELLER, start: int = DRILL_START, end: int = DRILL_END
) -> DataFrame:
    """Cities served by one seller in a date range, largest first."""
    return rep.seller_city_breakdown(cleaned(spark, tables_dir), seller, start, end)


def seller_city_daily(
    spark: SparkSession,
    tables_dir: str,
    seller: str = DRILL_SELLER,
    city: str = DRILL_CITY,
    start: int = DRILL_START,
    end: int = DRILL_END,
) -> DataFrame:
    """Day-by-day volume and rates of one seller in one city."""
    return rep.seller_city_daily(cleaned(spark, tables_dir), seller, city, start, end)


def city_overview_search(spark: SparkSession, tables_dir: str, search: str = CITY_SEARCH) -> DataFrame:
    """The city overview narrowed by a case-insensitive regular-expression search on the name."""
    return rep.city_overview(cleaned(spark, tables_dir), search)


def kpi_grades(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each city's KPIs graded neutral, good, warn or bad."""
    return rep.kpi_grades(city_overview(spark, tables_dir))


def grade_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cities per grade of each graded KPI."""
    return rep.grade_distribution(kpi_grades(spark, tables_dir))


def report_display(spark: SparkSession, tables_dir: str) -> DataFrame:
    """City overview values as display strings."""
    return rep.report_display(city_overview(spark, tables_dir))


def mart_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct sellers, cities and days of the stored mart, for pickers and filters."""
    return rep.mart_members(read_mart(spark, tables_dir))


def mart_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-row profile of the stored mart."""
    return rep.dataset_profile(read_mart(spark, tables_dir))


def seller_city_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Volume, rates and payment split for every seller and city pair."""
    return rep.seller_city_matrix(cleaned(spark, tables_dir))


def payment_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Volume and rates per normalised payment type."""
    return rep.payment_overview(cleaned(spark, tables_dir).where("payment_norm IS NOT NULL"))


def daily_kpi_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Network-wide daily volume and rates."""
    return rep.daily_rollup(cleaned(spark, tables_dir))


def city_daily_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily volume and rates per destination city."""
    return rep.daily_rollup(cleaned(spark, tables_dir), [("destination_city", "city")], label=False)


def seller_daily_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily volume and rates per seller type."""
    return rep.daily_rollup(cleaned(spark, tables_dir), [("seller_type", "seller")], label=False)


def drilldown_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every seller, city and day drill-down cell, precomputed."""
    return rep.daily_rollup(cleaned(spark, tables_dir), [("seller_type", "seller"), ("destination_city", "city")])


def secondary_kpis_by_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per city: rates of the stored but unreported measures."""
    return rep.secondary_kpis(cleaned(spark, tables_dir), "destination_city", "city")


def secondary_kpis_by_seller(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per seller type: rates of the stored but unreported measures."""
    return rep.secondary_kpis(cleaned(spark, tables_dir), "seller_type", "seller")


def rolling_30d_city_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trailing 30-day volume and conversion per city and day."""
    return rep.rolling_city_kpis(cleaned(spark, tables_dir), 30)


def city_week_over_week(spark: SparkSession, tables_dir: str, cur=CURRENT_WEEK, prev=PREVIOUS_WEEK) -> DataFrame:
    """Each city's volume and conversion in one week against the week before."""
    return rep.week_over_week(cleaned(spark, tables_dir), cur, prev)


def seller_kpi_grades(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each seller type's KPIs graded with the same thresholds as the city table."""
    return rep.kpi_grades(seller_overview(spark, tables_dir), key="seller")


def seller_week_over_week(spark: SparkSession, tables_dir: str, cur=CURRENT_WEEK, prev=PREVIOUS_WEEK) -> DataFrame:
    """Each seller type's volume and conversion in one week against the week before; NULL cities included."""
    return rep.week_over_week(cleaned(spark, tables_dir), cur, prev, key="seller_type", name="seller")


def conversion_change_drivers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What moved network conversion from October to November 2026, by seller and city."""
    return rep.conversion_drivers(cleaned(spark, tables_dir), PREVIOUS_MONTH, CURRENT_MONTH)


def drill_down(clean: DataFrame, seller: str | None, city: str | None, start: int | None, end: int | None, search: str | None) -> DataFrame:
    """The report a user's selection asks for: one seller's city by day, one seller's cities, or all cities."""
    if seller and city:
        return rep.seller_city_daily(clean, seller, city, start, end)
    if seller:
        return rep.seller_city_breakdown(clean, seller, start, end, search)
    scoped = rep.scope_dates(clean, start, end)
    return rep.city_overview(rep.slice_by(scoped, city=city) if city else scoped, search)

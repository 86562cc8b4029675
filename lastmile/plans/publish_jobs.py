"""Jobs that publish the mart: full backfill, daily refresh, incremental day merge, and report exports."""

from __future__ import annotations

import dataclasses
import datetime as dt
from collections.abc import Iterator, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from lastmile.functions.dates import date_lit, date_to_key, in_days, timestamp_lit, utc_date
from lastmile.operators import reports as rep
from lastmile.operators.clean import clean_mart
from lastmile.operators.mart import build_mart, pivot_families, review_refresh, sources_within
from lastmile.operators.refreshes import refresh_family_rows
from lastmile.operators.rollup import display_columns, rollup_by
from lastmile.operators.skew import fits_broadcast, salted_join
from lastmile.plans.mart_jobs import hot_tracking_ids
from lastmile.schema import DEFAULT_PARAMS, MartParams
from lastmile.session import SMALL_TASKS, fresh_dir, settings
from lastmile.sources import storage
from lastmile.sources.tables import Sources, load_sources, read_mart, read_table

# Start of the landing day whose late rows the incremental merge replays.
MERGE_CUTOFF = dt.date(2026, 12, 1)

OVERVIEW_FIELDS = [
    StructField("volume", LongType()),
    *[
        StructField(c, DoubleType())
        for c in (
            "breach_pct",
            "fac_pct",
            "zrto_pct",
            "conv_pct",
            "cod_conv_pct",
            "prepaid_conv_pct",
            "cod_share_pct",
            "prepaid_share_pct",
        )
    ],
]
CITY_OVERVIEW_SCHEMA = StructType([StructField("city", StringType()), *OVERVIEW_FIELDS])


def backfill_mart(spark: SparkSession, tables_dir: str, out_dir: str, params: MartParams = DEFAULT_PARAMS) -> str:
    """Build the mart for every reporting day and publish it as the new snapshot. Returns its data folder."""
    src = load_sources(spark, tables_dir)
    mart = build_mart(src, params, None, hot_tracking_ids(src.tasks))
    return storage.publish_snapshot(mart, out_dir, "mart_backfill", params.as_of)


def mart_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full-history mart written partitioned by day, read back."""
    return storage.read_mart_folder(spark, backfill_mart(spark, tables_dir, fresh_dir(spark, "mart_backfill")))


def publish_window(src: Sources, out_dir: str, params: MartParams = DEFAULT_PARAMS, pattern: str = "mart_{date}") -> str:
    """Rebuild the window_days days before as_of and publish them as the new snapshot. Returns its data folder.

    Days before the window are not recomputed.
    """
    window = params.window_bounds()
    in_window = src.tasks.where(in_days("task_date_key", window))
    mart = build_mart(src, params, window, hot_tracking_ids(in_window))
    return storage.publish_snapshot(mart, out_dir, pattern, params.as_of)


def refresh_mart(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str,
    params: MartParams = DEFAULT_PARAMS,
    pattern: str = "mart_{date}",
) -> str:
    """The daily job: publish the window before as_of from everything that has landed."""
    return publish_window(load_sources(spark, tables_dir), out_dir, params, pattern)


def mart_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 30 days before 2026-12-01, published as a snapshot and read back from it."""
    out = fresh_dir(spark, "mart_refresh")
    refresh_mart(spark, tables_dir, out)
    return storage.read_published(spark, out)


# First run date and number of runs of the week of refreshes that the publishing reports look at.
FIRST_RUN = dt.date(2026, 11, 25)
RUNS = 7
# Refreshes that are counted in one pass; each adds a count per measure to it.
RUNS_AT_ONCE = 8
FAMILY_ROWS_SCHEMA = (
    "family string, reporting_date long, destination_city string, seller_type string, payment_type string, "
    "m1 long, m2 long, m3 long, m4 long, m5 long, m6 long, run int"
)


def daily_refreshes(
    spark: SparkSession, tables_dir: str, out_dir: str, first_run: dt.date, runs: int, params: MartParams = DEFAULT_PARAMS
) -> Iterator[tuple[dt.date, DataFrame]]:
    """Run the refresh of each day in order, from what had landed before that day: (run date, clean mart that it published).

    The rows that any of these days needs are written to a scratch folder first, so that the history is read once and not by each refresh.
    A landing is then counted once for up to RUNS_AT_ONCE refreshes.
    """
    days = [first_run + dt.timedelta(days=n) for n in range(runs)]
    windows = [dataclasses.replace(params, as_of=day).window_bounds() for day in days]
    span = min(first for first, _ in windows), max(last for _, last in windows)
    needed, scratch = sources_within(load_sources(spark, tables_dir), span), fresh_dir(spark, "landed")
    needed.shipments.write.parquet(f"{scratch}/shipments.parquet")
    needed.tasks.write.parquet(f"{scratch}/delivery_tasks.parquet")
    landed = Sources(needed.geo, read_table(spark, scratch, "shipments"), read_table(spark, scratch, "delivery_tasks"))
    hot = hot_tracking_ids(landed.tasks)
    for start in range(0, runs, RUNS_AT_ONCE):
        together, counted = days[start : start + RUNS_AT_ONCE], f"{scratch}/counts-{start}"
        with settings(spark, SMALL_TASKS):
            refresh_family_rows(landed, together, params, hot).write.partitionBy("run").parquet(counted)
        rows = spark.read.schema(FAMILY_ROWS_SCHEMA).parquet(counted)
        for n, day in enumerate(together):
            mart = pivot_families(rows.where(F.col("run") == n))
            yield day, clean_mart(storage.read_mart_folder(spark, storage.publish_snapshot(mart, out_dir, "mart_{date}", day)))


def published_kpi_history(
    spark: SparkSession, tables_dir: str, first_run: dt.date = FIRST_RUN, runs: int = RUNS, params: MartParams = DEFAULT_PARAMS
) -> DataFrame:
    """A run of daily refreshes and the headline KPIs that each published."""
    published = daily_refreshes(spark, tables_dir, fresh_dir(spark, "published_kpi_history"), first_run, runs, params)
    return reduce(DataFrame.unionByName, [rep.snapshot_kpis(mart).select(date_lit(day).alias("run_date"), "*") for day, mart in published])


def refresh_grade_alerts(
    spark: SparkSession, tables_dir: str, first_run: dt.date = FIRST_RUN, runs: int = RUNS, params: MartParams = DEFAULT_PARAMS
) -> DataFrame:
    """Cities whose KPI grades changed from one daily refresh to the next, so that someone can look before users ask."""
    published = list(daily_refreshes(spark, tables_dir, fresh_dir(spark, "refresh_grade_alerts"), first_run, runs, params))
    reports = [(day, rep.city_overview(mart)) for day, mart in published]
    changes = [rep.grade_changes(old, new).select(date_lit(day).alias("run_date"), "*") for (_, old), (day, new) in zip(reports, reports[1:])]
    return reduce(DataFrame.unionByName, changes)


def touched_days(spark: SparkSession, tables_dir: str, cutoff: dt.date, hot_keys=()) -> DataFrame:
    """(day): reporting days whose mart rows can change because of rows landed at or after the cutoff.

    A late shipment row touches its creation, origin, hub and UTC promise days;
    a late task row its task day; and every task of a late shipment's tracking
    id its task day, since the shipment's city may have moved. Keys that are no calendar day
    are days like any other. The late tracking ids are broadcast to the task scan when their size is
    checked small, so the task table is not shuffled.
    """
    src = load_sources(spark, tables_dir)
    cut = timestamp_lit(cutoff)
    late = src.shipments.where(F.col("loaded_at") >= cut)
    keys = F.array("created_date_key", "origin_date_key", "hub_date_key", date_to_key(utc_date("promise_ts")))
    ship_days = late.select(F.explode(keys).alias("day"))
    late_task_days = src.tasks.where(F.col("loaded_at") >= cut).select(F.col("task_date_key").alias("day"))
    late_ids = late.select("tracking_id").distinct()
    task_days = src.tasks.select("tracking_id", "task_date_key")
    if fits_broadcast(late_ids):
        linked = task_days.join(F.broadcast(late_ids), "tracking_id", "left_semi")
    else:
        linked = salted_join(task_days, late_ids, "tracking_id", "left_semi", hot_keys)
    days = ship_days.unionByName(late_task_days).unionByName(linked.select(F.col("task_date_key").alias("day")))
    return days.where("day IS NOT NULL").distinct()


def incremental_merge(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str,
    cutoff: dt.date = MERGE_CUTOFF,
    params: MartParams = DEFAULT_PARAMS,
) -> str:
    """Rebuild only the days touched by late rows and publish them as a change to the stored mart.

    Writes the touched days and nothing else; storage.with_published_days reads the mart with all
    changes applied. A rerun with the same cutoff publishes the same days with the same rows.
    """
    src = load_sources(spark, tables_dir)
    hot = hot_tracking_ids(src.tasks)
    listed = fresh_dir(spark, "touched_days")
    touched_days(spark, tables_dir, cutoff, hot).write.parquet(listed)
    days = spark.read.schema("day long").parquet(listed)
    return storage.publish_days(build_mart(src, params, days, hot), days, out_dir)


def mart_incremental_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored mart with the days touched since 2026-12-01 rebuilt from the sources."""
    out = fresh_dir(spark, "mart_incremental_merge")
    incremental_merge(spark, tables_dir, out)
    return storage.with_published_days(read_mart(spark, tables_dir), out)


def report_csv_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The city overview written as CSV with a header, read back."""
    out = fresh_dir(spark, "report_csv_export")
    storage.export_csv(rep.city_overview(clean_mart(read_mart(spark, tables_dir))), out)
    return storage.read_csv_export(spark, out, CITY_OVERVIEW_SCHEMA)


def seller_city_reports(clean: DataFrame) -> DataFrame:
    """Every seller's city breakdown over all days: one row per (seller, city) with volume above 0."""
    rolled = rollup_by(clean, ["seller_type", "destination_city"]).where(F.col("PHin") > 0)
    return display_columns(rolled, [("seller_type", "seller"), ("destination_city", "city")])


def export_seller_reports(clean: DataFrame, out_dir: str) -> str:
    """One CSV folder per seller (seller=<code>), each file with a header line, in place of earlier exports."""
    return storage.export_csv(seller_city_reports(clean), out_dir, partition_by=["seller"])


def seller_report_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = fresh_dir(spark, "seller_report_export")
    export_seller_reports(clean_mart(read_mart(spark, tables_dir)), out)
    schema = StructType([StructField("city", StringType()), *OVERVIEW_FIELDS, StructField("seller", StringType())])
    back = storage.read_csv_export(spark, out, schema)
    return back.select("seller", "city", *[f.name for f in OVERVIEW_FIELDS])


@dataclasses.dataclass(frozen=True)
class SavedReport:
    """A user's drill-down: one seller's cities or, with a city, that city's days. Absent bounds do not limit."""

    name: str
    seller: str
    city: str | None = None
    start: int | None = None
    end: int | None = None
    search: str | None = None


SAVED_REPORTS = (
    SavedReport("market_cities", "MARKET", start=20261130, end=20261101, search=" hal|OSS "),
    SavedReport("partner_cities", "PARTNER"),
    SavedReport("market_metro_days", "MARKET", city="HALVERTON METRO", start=20261001),
)
SAVED_REPORT_SCHEMA = StructType([StructField("city", StringType()), StructField("reporting_date", LongType()), *OVERVIEW_FIELDS])


def saved_report(clean: DataFrame, saved: SavedReport) -> DataFrame:
    """The rows of a saved report in SAVED_REPORT_SCHEMA; what its kind does not have is NULL."""
    if saved.city is None:
        rows = rep.seller_city_breakdown(clean, saved.seller, saved.start, saved.end, saved.search)
    else:
        rows = rep.seller_city_daily(clean, saved.seller, saved.city, saved.start, saved.end).withColumn("city", F.lit(saved.city))
    columns = [F.col(f.name) if f.name in rows.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in SAVED_REPORT_SCHEMA]
    return rows.select(*columns)


def saved_reports_export(spark: SparkSession, tables_dir: str, reports: Sequence[SavedReport] = SAVED_REPORTS) -> DataFrame:
    """Every saved report written to its own CSV folder, then all of them read back under their names."""
    out = fresh_dir(spark, "saved_reports")
    clean = clean_mart(read_mart(spark, tables_dir))
    written = []
    for saved in reports:
        folder = f"{out}/{storage.folder_name(saved.name)}"
        storage.export_csv(saved_report(clean, saved), folder)
        rows = storage.read_csv_export(spark, folder, SAVED_REPORT_SCHEMA)
        written.append(rows.select(F.lit(saved.name).alias("report"), "*"))
    return reduce(DataFrame.unionByName, written)


def refresh_review(spark: SparkSession, tables_dir: str, params: MartParams = DEFAULT_PARAMS) -> DataFrame:
    """What the daily refresh would change: per window day, cells added, removed, changed and unchanged."""
    src = load_sources(spark, tables_dir)
    window = params.window_bounds()
    rebuilt = build_mart(src, params, window, hot_tracking_ids(src.tasks))
    stored = read_mart(spark, tables_dir).where(F.col("reporting_date").between(*window))
    return review_refresh(stored, rebuilt)

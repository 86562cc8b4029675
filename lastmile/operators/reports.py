"""Reports on the cleaned mart: overviews, drill-downs, trends, grades and display strings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lastmile.functions.dates import day_label, key_to_date
from lastmile.functions.rates import grade_higher_better, grade_lower_better, pct, rate_text, volume_grade, volume_text
from lastmile.operators.rollup import display_columns, measure_sums, overall_kpis, rate_columns, rollup_by

TREND_RATES = ["breach_pct", "fac_pct", "zrto_pct", "conv_pct"]


def scope_dates(df: DataFrame, start: int | None = None, end: int | None = None) -> DataFrame:
    """Inclusive day-key range; reversed bounds are swapped and an absent bound is open."""
    if start is not None and end is not None and start > end:
        start, end = end, start
    if start is not None:
        df = df.where(F.col("reporting_date") >= start)
    if end is not None:
        df = df.where(F.col("reporting_date") <= end)
    return df


def slice_by(df: DataFrame, seller: str | None = None, city: str | None = None) -> DataFrame:
    """Exact match on seller, city or both."""
    if seller is not None:
        df = df.where(F.col("seller_type") == F.lit(seller))
    if city is not None:
        df = df.where(F.col("destination_city") == F.lit(city))
    return df


def search_label(df: DataFrame, column: str, text: str | None) -> DataFrame:
    """Rows whose label contains a match of the stripped search text as a regular expression, ignoring case.

    Blank or absent text keeps every row. Java regular-expression syntax applies.
    """
    if text is None or not text.strip():
        return df
    return df.where(F.col(column).rlike("(?iu)" + text.strip()))


def drop_zero_volume(rollup: DataFrame) -> DataFrame:
    """Groups with volume above 0, applied after the aggregate like HAVING."""
    return rollup.where(F.col("PHin") > 0)


def add_day_label(df: DataFrame) -> DataFrame:
    """Adds day_label ('05 Nov'); a key that is not a valid date labels itself."""
    return df.withColumn("day_label", day_label("reporting_date"))


def order_by_day(df: DataFrame) -> DataFrame:
    """Oldest day first, by the key and not by its label."""
    return df.orderBy("reporting_date")


def order_by_volume(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Largest volume first; ties broken by the keys so the order is total."""
    return df.orderBy(F.desc("volume"), *keys)


def overview(clean: DataFrame, key: str, name: str, search: str | None = None) -> DataFrame:
    """Per value of key: volume, four rates and the payment split, largest volume first."""
    report = display_columns(rollup_by(clean, [key]), [(key, name)])
    return order_by_volume(search_label(report, name, search), [name])


def city_overview(clean: DataFrame, search: str | None = None) -> DataFrame:
    return overview(clean, "destination_city", "city", search)


def seller_overview(clean: DataFrame, search: str | None = None) -> DataFrame:
    return overview(clean, "seller_type", "seller", search)


def dashboard_kpis(clean: DataFrame) -> DataFrame:
    return overall_kpis(clean)


def snapshot_kpis(clean: DataFrame) -> DataFrame:
    """One row: first and last day, number of rows and the headline KPIs; an empty mart has NULL days and zeros."""
    day = F.col("reporting_date")
    totals = clean.agg(F.min(day).alias("first_day"), F.max(day).alias("last_day"), F.count("*").alias("mart_rows"), *measure_sums())
    return totals.select("first_day", "last_day", "mart_rows", F.col("PHin").alias("volume"), *rate_columns())


def seller_kpis(clean: DataFrame, seller: str, start: int | None, end: int | None) -> DataFrame:
    """Headline KPIs of one seller in a date range; zeros when it has no rows."""
    return overall_kpis(slice_by(scope_dates(clean, start, end), seller=seller))


def seller_city_breakdown(
    clean: DataFrame, seller: str, start: int | None = None, end: int | None = None, search: str | None = None
) -> DataFrame:
    """The seller's cities with volume above 0, with rates and payment split, largest first."""
    scoped = slice_by(scope_dates(clean, start, end), seller=seller)
    rolled = drop_zero_volume(rollup_by(scoped, ["destination_city"]))
    report = display_columns(rolled, [("destination_city", "city")])
    return order_by_volume(search_label(report, "city", search), ["city"])


def daily_rollup(clean: DataFrame, keys: Sequence[tuple[str, str]] = (), label: bool = True) -> DataFrame:
    """Per group and reporting day: volume and the four rates, no payment split, oldest day first."""
    cols = [k for k, _ in keys]
    rolled = rollup_by(clean, [*cols, "reporting_date"], payment_split=False)
    if label:
        rolled = add_day_label(rolled)
    out = [F.col(k).alias(n) for k, n in keys] + [F.col("reporting_date")]
    if label:
        out.append(F.col("day_label"))
    out += [F.col("PHin").alias("volume"), *[F.col(r) for r in TREND_RATES]]
    return rolled.select(*out).orderBy(*[n for _, n in keys], "reporting_date")


def seller_city_daily(clean: DataFrame, seller: str, city: str, start: int | None = None, end: int | None = None) -> DataFrame:
    scoped = slice_by(scope_dates(clean, start, end), seller=seller, city=city)
    return daily_rollup(scoped)


GRADED_METRICS = ["volume", "breach", "zrto", "fac", "conv", "cod_conv", "prepaid_conv"]


def _grade(metric: str):
    value = "volume" if metric == "volume" else f"{metric}_pct"
    if metric == "volume":
        return value, volume_grade(value)
    if metric == "breach":
        return value, grade_lower_better(value, 5.0, 10.0)
    if metric == "zrto":
        return value, grade_lower_better(value, 1.5, 3.0)
    return value, grade_higher_better(value)


def add_bands(report: DataFrame) -> DataFrame:
    """A grade column for each graded metric present, from its rounded value; 0 or NULL is neutral.

    Breach up to 5 is good and up to 10 warn; zero-attempt returns up to 1.5 and
    3; first-attempt and conversion rates from 70 good and from 50 warn; volume
    is active above 0. Shares are not graded.
    """
    grades = []
    for metric in GRADED_METRICS:
        value, grade = _grade(metric)
        if value in report.columns:
            grades.append(grade.alias(f"{metric}_grade"))
    return report.select("*", *grades)


def kpi_grades(report: DataFrame, key: str = "city") -> DataFrame:
    """The key and one grade per graded metric."""
    return add_bands(report).select(key, *[f"{m}_grade" for m in GRADED_METRICS])


def grade_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """(city, metric, old_grade, new_grade, old_pct, new_pct) where the grades of two city overviews differ.

    A city that only one overview has differs in every metric, with NULL for the other. Volume is not compared.
    """

    def graded(report: DataFrame, side: str) -> DataFrame:
        metrics = [F.struct(F.lit(m).alias("metric"), F.col(f"{m}_grade").alias("grade"), F.col(f"{m}_pct").alias("pct")) for m in GRADED_METRICS if m != "volume"]
        return add_bands(report).select(F.lit(side).alias("side"), "city", F.inline(F.array(*metrics)))

    def value(side: str, column: str):
        return F.max(F.when(F.col("side") == side, F.col(column))).alias(f"{side}_{column}")

    both = graded(old, "old").unionByName(graded(new, "new"))
    compared = both.groupBy("city", "metric").agg(*(value(side, column) for column in ("grade", "pct") for side in ("old", "new")))
    return compared.where(~F.col("old_grade").eqNullSafe(F.col("new_grade")))


def grade_distribution(grades: DataFrame) -> DataFrame:
    """Number of rows per (metric, grade)."""
    pairs = F.explode(
        F.array(*[F.struct(F.lit(m).alias("metric"), F.col(f"{m}_grade").alias("grade")) for m in GRADED_METRICS])
    )
    return grades.select(pairs.alias("p")).groupBy("p.metric", "p.grade").agg(F.count("*").alias("cities"))


DISPLAY_RATES = ["breach_pct", "fac_pct", "zrto_pct", "conv_pct", "cod_conv_pct", "prepaid_conv_pct", "cod_share_pct", "prepaid_share_pct"]


def format_report(report: DataFrame, key: str = "city") -> DataFrame:
    """Display strings of the columns present: grouped volume, ZRTO with two decimals, other rates with one, all with '%'."""
    cols = [F.col(key)]
    if "volume" in report.columns:
        cols.append(volume_text("volume").alias("volume_text"))
    for c in DISPLAY_RATES:
        if c in report.columns:
            cols.append(rate_text(c, 2 if c == "zrto_pct" else 1).alias(c.replace("_pct", "_text")))
    return report.select(*cols)


def report_display(report: DataFrame, key: str = "city") -> DataFrame:
    return format_report(report, key)


def dimension_members(df: DataFrame, column: str) -> DataFrame:
    """Sorted distinct non-NULL values of one column."""
    return df.select(column).dropna().distinct().orderBy(column)


def mart_members(mart: DataFrame) -> DataFrame:
    """Distinct non-NULL sellers, cities and days (as 8-digit text), ascending within each dimension.

    The three dimensions share one scan and one shuffle.
    """
    pairs = F.explode(
        F.array(
            F.struct(F.lit("seller").alias("dimension"), F.col("seller_type").alias("value")),
            F.struct(F.lit("city").alias("dimension"), F.col("destination_city").alias("value")),
            F.struct(F.lit("date").alias("dimension"), F.col("reporting_date").cast("string").alias("value")),
        )
    )
    return (
        mart.select(pairs.alias("p"))
        .select("p.dimension", "p.value")
        .where(F.col("value").isNotNull())
        .distinct()
        .orderBy("dimension", "value")
    )


def append_summary(current: DataFrame, upload: DataFrame) -> DataFrame:
    """One row before an append: upload rows to add, cleaned rows stored now, and their total."""
    tagged = current.select(F.lit(False).alias("_upload")).unionByName(upload.select(F.lit(True).alias("_upload")))
    counts = tagged.agg(F.count_if("_upload").alias("rows_to_append"), F.count_if(~F.col("_upload")).alias("current_rows"))
    return counts.select(
        F.col("rows_to_append").cast("long"),
        F.col("current_rows").cast("long"),
        (F.col("rows_to_append") + F.col("current_rows")).cast("long").alias("total_after"),
    )


def dataset_profile(mart: DataFrame) -> DataFrame:
    """One row: rows, distinct sellers and cities, first and last reporting day; zeros and NULL days when empty."""
    return mart.agg(
        F.count("*").cast("long").alias("row_count"),
        F.countDistinct("seller_type").cast("long").alias("seller_count"),
        F.countDistinct("destination_city").cast("long").alias("city_count"),
        F.min("reporting_date").alias("first_day"),
        F.max("reporting_date").alias("last_day"),
    )


def seller_city_matrix(clean: DataFrame) -> DataFrame:
    report = display_columns(
        rollup_by(clean, ["seller_type", "destination_city"]), [("seller_type", "seller"), ("destination_city", "city")]
    )
    return report.orderBy(F.desc("volume"), "seller", "city")


def payment_overview(clean: DataFrame) -> DataFrame:
    rolled = rollup_by(clean, ["payment_norm"], payment_split=False)
    return display_columns(rolled, [("payment_norm", "payment_norm")], payment_split=False).orderBy(F.desc("volume"), "payment_norm")


def secondary_kpis(clean: DataFrame, key: str, name: str) -> DataFrame:
    """Rates of the stored but unreported measures per group."""
    c = F.col
    measures = ["fm_created", "fm_picked", "fm_d0_picked", "DHin", "D0_OFD", "total_delivered_attempts", "total_attempts", "rfr_num", "rfr_deno", "breach_plus1_num", "Breach_Den"]
    sums = clean.dropna(subset=[key]).groupBy(key).agg(*measure_sums(measures))
    return sums.select(
        c(key).alias(name),
        c("DHin").alias("hub_volume"),
        c("total_attempts").alias("attempts"),
        pct(c("fm_picked"), c("fm_created")).alias("pickup_pct"),
        pct(c("fm_d0_picked"), c("fm_created")).alias("d0_pickup_pct"),
        pct(c("D0_OFD"), c("DHin")).alias("d0_ofd_pct"),
        pct(c("total_delivered_attempts"), c("total_attempts")).alias("attempt_success_pct"),
        pct(c("rfr_num"), c("rfr_deno")).alias("rfr_pct"),
        pct(c("breach_plus1_num"), c("Breach_Den")).alias("breach_plus1_pct"),
    )


def rolling_city_kpis(clean: DataFrame, days: int = 30) -> DataFrame:
    """Per city and day present: volume and conversion over the `days` calendar days ending that day.

    Rows are summed per (city, day) first, so each city's window holds one row per day.
    """
    daily = (
        clean.where(F.col("destination_city").isNotNull())
        .groupBy("destination_city", "reporting_date")
        .agg(*measure_sums(["PHin", "conv_num"]))
        .withColumn("_day", F.unix_date(key_to_date("reporting_date")))
    )
    w = Window.partitionBy("destination_city").orderBy("_day").rangeBetween(-(days - 1), 0)
    vol = F.sum("PHin").over(w)
    conv = F.sum("conv_num").over(w)
    return daily.select(
        F.col("destination_city").alias("city"),
        "reporting_date",
        vol.cast("long").alias("volume_30d"),
        pct(conv, vol).alias("conv_pct_30d"),
    )


def week_over_week(
    clean: DataFrame, cur: tuple[int, int], prev: tuple[int, int], key: str = "destination_city", name: str = "city"
) -> DataFrame:
    """Per value of key with rows in either week: volumes, conversion rates and their changes."""
    d = F.col("reporting_date")
    in_cur = d.between(*cur)
    in_prev = d.between(*prev)
    df = clean.where(F.col(key).isNotNull() & (in_cur | in_prev))

    def s(cond, m):
        return F.coalesce(F.sum(F.when(cond, F.col(m))), F.lit(0)).cast("long")

    g = df.groupBy(key).agg(
        s(in_cur, "PHin").alias("cur_volume"),
        s(in_prev, "PHin").alias("prev_volume"),
        s(in_cur, "conv_num").alias("cur_conv"),
        s(in_prev, "conv_num").alias("prev_conv"),
    )
    cur_pct = pct(F.col("cur_conv"), F.col("cur_volume"))
    prev_pct = pct(F.col("prev_conv"), F.col("prev_volume"))
    return g.select(
        F.col(key).alias(name),
        "cur_volume",
        "prev_volume",
        (F.col("cur_volume") - F.col("prev_volume")).alias("volume_change"),
        cur_pct.alias("cur_conv_pct"),
        prev_pct.alias("prev_conv_pct"),
        (cur_pct - prev_pct).alias("conv_change"),
    )


__all__ = [
    "add_bands",
    "add_day_label",
    "append_summary",
    "city_overview",
    "dashboard_kpis",
    "dimension_members",
    "drop_zero_volume",
    "format_report",
    "order_by_day",
    "daily_rollup",
    "grade_distribution",
    "kpi_grades",
    "mart_members",
    "dataset_profile",
    "overview",
    "payment_overview",
    "report_display",
    "rolling_city_kpis",
    "scope_dates",
    "search_label",
    "secondary_kpis",
    "seller_city_breakdown",
    "seller_city_daily",
    "seller_city_matrix",
    "seller_kpis",
    "seller_overview",
    "slice_by",
    "week_over_week",
]


def conversion_drivers(clean: DataFrame, before: tuple[int, int], after: tuple[int, int]) -> DataFrame:
    """How each seller and city moved the network's conversion between two periods, in percentage points.

    mix_effect is the volume that shifted, rate_effect the conversion that changed; they add up to the whole change.
    A group without volume in the first period is compared with the network's rate then. NULL when a period has no volume.
    """
    c = F.col
    sums = [
        F.sum(F.when(c("reporting_date").between(*period), c(m)).otherwise(0)).cast("long").alias(f"{name}{k}")
        for k, period in enumerate((before, after))
        for m, name in (("PHin", "v"), ("conv_num", "n"))
    ]
    in_either = clean.where(c("reporting_date").between(*before) | c("reporting_date").between(*after))
    groups = in_either.groupBy("seller_type", "destination_city").agg(*sums)
    total0, won0, total1 = in_either.agg(*sums).select("v0", "n0", "v1").first()
    columns = ["seller_type", "destination_city", c("v0").alias("prev_volume"), c("v1").alias("cur_volume")]
    if not total0 or not total1:
        nothing = F.lit(None).cast("double")
        return groups.select(*columns, nothing.alias("mix_effect"), nothing.alias("rate_effect"))
    network = F.lit(100.0 * won0 / total0)
    rate0 = F.when(c("v0") == 0, network).otherwise(100 * c("n0") / F.nullif(c("v0"), F.lit(0)))
    rate1 = F.when(c("v1") == 0, rate0).otherwise(100 * c("n1") / F.nullif(c("v1"), F.lit(0)))
    share0, share1 = c("v0") / F.lit(total0), c("v1") / F.lit(total1)
    mix, rate = (share1 - share0) * (rate0 - network), share1 * (rate1 - rate0)
    return groups.select(*columns, F.round(mix, 6).alias("mix_effect"), F.round(rate, 6).alias("rate_effect"))

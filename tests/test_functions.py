"""Boundary cases of rates, grades, display strings, day keys and text rules."""

import datetime as dt

from lastmile.functions.dates import day_label, key_to_date, utc_date
from lastmile.functions.rates import grade_higher_better, grade_lower_better, pct, rate_text, volume_text
from lastmile.functions.text import bucket_payment, normalize_payment


def one(spark, col, rows, schema):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(col).collect()]


def test_pct_rounding_and_guards(spark):
    # 23 / 4000 * 100 * 100, from left to right, is just below 57.5 in doubles and gives 0.57;
    # multiplied by 10000 at once it would be 57.5 and give 0.58.
    rows = [(1, 32), (23, 4000), (5, 0), (5, -1), (3, 2), (1, 8)]
    assert one(spark, pct("n", "d"), rows, "n long, d long") == [3.12, 0.57, 0.0, 0.0, 150.0, 12.5]


def test_grades(spark):
    assert one(spark, grade_lower_better("v", 5, 10), [(0.0,), (5.0,), (5.01,), (10.0,), (10.01,), (None,)], "v double") == [
        "neutral", "good", "warn", "warn", "bad", "neutral"]
    assert one(spark, grade_lower_better("v", 1.5, 3), [(0.0,), (1.5,), (1.51,), (3.0,), (3.01,)], "v double") == [
        "neutral", "good", "warn", "warn", "bad"]
    assert one(spark, grade_higher_better("v"), [(0.0,), (49.99,), (50.0,), (69.99,), (70.0,)], "v double") == [
        "neutral", "bad", "warn", "warn", "good"]


def test_display_strings(spark):
    assert one(spark, volume_text("v"), [(1234567,)], "v long") == ["1,234,567"]
    values = [12.25, 1500.0, 0.05, 0.25, 0.35, 2.675, 99.95, 1234.56, 0.0]
    assert one(spark, rate_text("v", 1), [(v,) for v in values], "v double") == [f"{v:.1f}%" for v in values]
    assert one(spark, rate_text("v", 2), [(v,) for v in values], "v double") == [f"{v:.2f}%" for v in values]
    assert one(spark, rate_text("v", 1), [(12.25,)], "v double") == ["12.2%"]


def test_day_keys(spark):
    assert one(spark, day_label("k"), [(20261105,), (20241399,), (2026111,)], "k long") == ["05 Nov", "20241399", "2026111"]
    assert one(spark, key_to_date("k"), [(20240229,), (20230229,), (None,)], "k long") == [dt.date(2024, 2, 29), None, None]


def test_utc_date_ignores_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        ts = dt.datetime(2026, 11, 5, 23, 30, tzinfo=dt.timezone.utc)
        got = spark.createDataFrame([(ts,)], "t timestamp").select(utc_date("t")).first()[0]
        assert got == dt.date(2026, 11, 5)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_payment_rules(spark):
    rows = [(" cod ",), ("PREPAID",), ("upi",), (None,), ("Prepaid",), (" Prepaid",), ("\tCOD\t",)]
    assert one(spark, normalize_payment("p"), rows, "p string") == ["COD", "Prepaid", None, None, "Prepaid", "Prepaid", "COD"]
    assert one(spark, bucket_payment("p"), rows, "p string") == ["cod", "prepaid", "cod", "cod", "prepaid", "cod", "cod"]

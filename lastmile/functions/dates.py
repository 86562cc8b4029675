"""Day keys (yyyyMMdd integers), dates and UTC calendar days."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def key_to_date(key: Column | str) -> Column:
    """Date of a yyyyMMdd key; NULL when the key is NULL or not a real calendar date."""
    k = _col(key)
    text = k.cast("string")
    parsed = F.try_to_date(text, "yyyyMMdd")
    # The round trip rejects keys the parser would read leniently (wrong length, signs).
    return F.when(F.date_format(parsed, "yyyyMMdd") == text, parsed)


def is_valid_day_key(key: Column | str) -> Column:
    """True when the key is a real calendar date written as yyyyMMdd."""
    return key_to_date(key).isNotNull()


def date_to_key(day: Column | str) -> Column:
    """yyyyMMdd key of a date column, as a long."""
    d = _col(day)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("long")


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    micros = F.unix_micros(_col(ts))
    return F.date_from_unix_date(F.floor(micros / F.lit(_MICROS_PER_DAY)).cast("int"))


def day_label(key: Column | str) -> Column:
    """'05 Nov' style label of a day key; a key that is not a valid date labels itself."""
    k = _col(key)
    return F.coalesce(F.date_format(key_to_date(k), "dd MMM"), k.cast("string"))


def date_lit(day: dt.date) -> Column:
    return F.lit(day).cast("date")


def timestamp_lit(day: dt.date) -> Column:
    """Midnight UTC of a day as a timestamp literal, independent of the session time zone."""
    epoch = dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc)
    return F.timestamp_micros(F.lit(int(epoch.timestamp()) * 1_000_000))


def day_runs(days) -> list[tuple[int, int]]:
    """Runs of consecutive calendar days in a collection of valid day keys, as inclusive (first, last) pairs."""
    runs: list[tuple[int, int]] = []
    for key in sorted(set(days)):
        if runs and key_date(key) - key_date(runs[-1][1]) == dt.timedelta(days=1):
            runs[-1] = (runs[-1][0], key)
        else:
            runs.append((key, key))
    return runs


def in_days(key: Column | str, days) -> Column:
    """True when the day key lies in `days`: an inclusive (first, last) pair or a collection of keys.

    A collection is stated as ranges over its runs of consecutive days, which
    evaluate cheaply and reach the Parquet scan as range filters.
    """
    k = _col(key)
    if isinstance(days, tuple) and len(days) == 2:
        return k.between(days[0], days[1])
    valid = [d for d in days if d is not None and _is_key(d)]
    odd = [d for d in days if d is not None and not _is_key(d)]
    cond = F.lit(False)
    for lo, hi in day_runs(valid):
        cond = cond | (k.between(lo, hi) if lo != hi else (k == lo))
    if odd:
        cond = cond | k.isin(sorted(odd))
    return cond


def _is_key(key: int) -> bool:
    try:
        key_date(key)
    except ValueError:
        return False
    return True


def day_span(days) -> tuple[int, int]:
    """Smallest and largest day key of a (first, last) pair or a collection of keys."""
    if isinstance(days, tuple) and len(days) == 2:
        return days
    keys = sorted(days)
    return keys[0], keys[-1]


def key_date(key: int) -> dt.date:
    return dt.date(key // 10000, key // 100 % 100, key % 100)


def calendar_span(first: int, last: int) -> tuple[dt.date, dt.date]:
    """Calendar days that enclose every valid day key from first to last; the keys themselves may be no calendar days."""

    def near(key: int, latest: bool) -> dt.date:
        if _is_key(key):
            return key_date(key)
        year = min(max(key // 10000, 1), 9998)
        return dt.date(year, 12, 31) if latest else dt.date(year, 1, 1)

    return near(first, False), near(last, True)

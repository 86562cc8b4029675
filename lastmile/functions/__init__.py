"""Column expressions shared by the operators. All are Spark built-ins, so they stay in whole-stage codegen."""

from lastmile.functions.dates import date_to_key, day_label, is_valid_day_key, key_to_date, utc_date
from lastmile.functions.rates import grade_higher_better, grade_lower_better, pct, rate_text, volume_grade
from lastmile.functions.text import bucket_payment, normalize_payment, null_if_na, strip_text

__all__ = [
    "bucket_payment",
    "date_to_key",
    "day_label",
    "grade_higher_better",
    "grade_lower_better",
    "is_valid_day_key",
    "key_to_date",
    "normalize_payment",
    "null_if_na",
    "pct",
    "rate_text",
    "strip_text",
    "utc_date",
    "volume_grade",
]

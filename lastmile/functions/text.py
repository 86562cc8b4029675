"""Text normalisation: payment buckets, white space and missing-value tokens."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def bucket_payment(payment: Column | str) -> Column:
    """Mart payment bucket: 'prepaid' when the lower-cased text is exactly 'prepaid', else 'cod'.

    No trimming, and NULL or unknown methods become 'cod'.
    """
    p = _col(payment)
    return F.when(F.lower(p) == "prepaid", F.lit("prepaid")).otherwise(F.lit("cod"))


# The characters Python's str.strip() removes: ASCII white space, the file, group, record and unit
# separators, and the Unicode space characters.
WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def strip_text(text: Column | str) -> Column:
    """Remove leading and trailing white space, as Python's str.strip() does."""
    return F.btrim(_col(text), F.lit(WHITESPACE))


def normalize_payment(payment: Column | str) -> Column:
    """Report payment label: stripped and upper-cased 'COD' or 'PREPAID' give 'COD' or 'Prepaid', else NULL."""
    u = F.upper(strip_text(payment))
    return F.when(u == "COD", F.lit("COD")).when(u == "PREPAID", F.lit("Prepaid"))


def null_if_na(text: Column | str, tokens: Sequence[str]) -> Column:
    """NULL when the text is exactly one of the missing-value tokens."""
    t = _col(text)
    return F.when(~t.isin(list(tokens)), t)


def excluded(value: Column | str, codes: Sequence[str]) -> Column:
    """True when the value is NULL or exactly one of the codes (SQL NOT IN keeps neither)."""
    v = _col(value)
    return v.isNull() | v.isin(list(codes))

"""Bloom filters as small tables: they drop most rows whose key is not wanted while the rows are scanned.

A wanted key always passes; one in sixteen others passes too. What is left is shuffled for the exact join. The filter has one bit per
hash place, in rows of 4 KB, and is broadcast; its size is bounded. With more keys than it is made for it lets more rows through and
changes no result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PLACES_PER_KEY = 16
# 4 KB, and 128 MB.
LEAST_PLACES, MOST_PLACES = 1 << 15, 1 << 30


def places_for(keys: int, most: int = MOST_PLACES) -> int:
    """The number of places for so many keys, a power of two."""
    return min(most, max(LEAST_PLACES, 1 << (PLACES_PER_KEY * keys - 1).bit_length() if keys else 0))


def _place(key: str, places: int) -> Column:
    return F.xxhash64(key).bitwiseAND(F.lit(places - 1)) + 1


def likely_among(rows: DataFrame, wanted: DataFrame, key: str, most_places: int = MOST_PLACES) -> DataFrame:
    """The rows whose key is in `wanted`, and few others. Null keys are in neither. `wanted` is read twice: counted, then hashed."""
    keys = wanted.select(key).where(F.col(key).isNotNull())
    places = places_for(keys.count(), most_places)
    place = _place(key, places)
    # Keys are dealt by their part of the filter, so a part is put together in one task from its own keys only.
    hashed = keys.select(F.bitmap_bucket_number(place).alias("_part"), F.bitmap_bit_position(place).alias("_bit")).distinct()
    parts = hashed.groupBy("_part").agg(F.bitmap_construct_agg("_bit").alias("_bits"))
    bit = F.bitmap_bit_position(place)
    byte = F.conv(F.hex(F.substring("_bits", (F.floor(bit / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    is_set = F.getbit(byte, (bit % 8).cast("int")) == 1
    same_part = F.bitmap_bucket_number(place) == F.col("_part")
    return rows.where(F.col(key).isNotNull()).join(F.broadcast(parts), same_part & is_set, "left_semi")

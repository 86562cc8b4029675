"""Scans limited to wanted keys and days keep every row that is needed, and few others."""

import datetime as dt
from lastmile.operators.key_filter import LEAST_PLACES, likely_among, places_for


def test_wanted_keys_pass_and_most_others_do_not(spark):
    rows = spark.range(200_000).selectExpr("concat('TR', id) AS tracking_id", "id")
    wanted = rows.where("id % 50 = 0").union(spark.createDataFrame([(None, 0)], "tracking_id string, id long"))
    got = {r.id for r in likely_among(rows, wanted, "tracking_id").collect()}
    assert set(range(0, 200_000, 50)) <= got
    assert len(got) < 4000 + 196_000 / 10
    crowded = {r.id for r in likely_among(rows, wanted, "tracking_id", LEAST_PLACES).collect()}
    assert set(range(0, 200_000, 50)) <= crowded
    assert likely_among(rows, wanted.limit(0), "tracking_id").count() == 0


def test_filter_sizes_are_bounded():
    assert places_for(0) == places_for(1) == LEAST_PLACES
    assert places_for(1_000_000) == 1 << 24
    assert places_for(10**12) == 1 << 30

"""Salted joins equal plain joins; hot-key detection is bounded."""

from pyspark.sql import functions as F

from lastmile.operators.skew import frequent_keys, salted_join
from lastmile.plans.mart_jobs import hot_tracking_ids
from lastmile.sources.tables import load_sources
from tests.conftest import normalised, tables_dir


def _big_and_small(spark):
    # Made-up rows: key 'hot' holds most of the left side, some keys have two partners, one has none.
    big = spark.createDataFrame(
        [("hot", i, i % 3) for i in range(400)] + [("k1", 1, 0), ("k2", 2, 1), (None, 3, 2), ("lonely", 4, 0)],
        "k string, v int, w int",
    )
    small = spark.createDataFrame([("hot", "A"), ("hot", "B"), ("k1", "C"), ("k2", None), (None, "N")], "k string, c string")
    return big, small


def test_salted_join_equals_plain_join(spark):
    big, small = _big_and_small(spark)
    for how in ("left", "inner", "left_semi", "left_anti"):
        plain = normalised(big.join(small, "k", how).collect())
        salted = normalised(salted_join(big, small, "k", how, ["hot"], buckets=7).collect())
        assert salted == plain, how


def test_frequent_keys_finds_the_bulk_consignment(spark):
    tasks = load_sources(spark, tables_dir("sf0.1")).tasks
    hot = hot_tracking_ids(tasks)
    assert "TR99999999999999" in hot
    assert len(hot) <= 1000


def test_frequent_keys_is_bounded_by_share(spark):
    df = spark.range(20000).select((F.col("id") % 50).cast("string").alias("k"))
    keys = frequent_keys(df, "k", min_share=0.1, fraction=0.5)
    assert len(keys) <= 10

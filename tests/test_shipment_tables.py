"""The stored shipment tables against plain Python, whatever order landings are merged in."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from lastmile.schema import SHIPMENT_SCHEMA
from lastmile.session import fresh_dir
from lastmile.sources.shipments import merge_current, merge_history, read_current, read_history
from tests.conftest import tables_dir


def test_older_or_repeated_landings_leave_the_current_table_as_it_is(spark):
    ships = spark.read.schema(SHIPMENT_SCHEMA).parquet(f"{tables_dir('sf0.001')}/shipments.parquet")
    folder = fresh_dir(spark, "current")
    merge_current(ships, folder)
    before = sorted(map(str, read_current(spark, folder).collect()))
    merge_current(ships.where(F.col("loaded_at") < "2026-10-01"), folder)
    merge_current(ships, folder)
    assert sorted(map(str, read_current(spark, folder).collect())) == before


def versions(landings):
    """Dated versions by plain Python."""
    low = lambda state: tuple((v is not None, v if v is not None else 0) for v in state)
    states = {}
    for tid, at, geo, status in landings:
        held = states.setdefault(tid, {})
        held[at] = max(held.get(at, (geo, status)), (geo, status), key=low)
    out = []
    for tid, held in states.items():
        starts, last = [], ()
        for at in sorted(held):
            if held[at] != last:
                starts.append((at, held[at]))
                last = held[at]
        ends = [at for at, _ in starts[1:]] + [None]
        out += [(tid, *state, at, end) for (at, state), end in zip(starts, ends)]
    return sorted(out, key=repr)


@pytest.mark.parametrize("pieces", [1, 3])
def test_shipment_versions_do_not_depend_on_the_order_of_landings(spark, pieces):
    rng = random.Random(pieces)
    start = dt.datetime(2026, 11, 1)
    # Landings made up for the test: few states and times, so that versions continue, split and tie.
    rows = [
        (f"T{rng.randrange(6)}", start + dt.timedelta(hours=7 * rng.randrange(12)), rng.choice([None, 1, 2]), rng.choice([None, "a", "b"]))
        for _ in range(150)
    ]
    schema = "tracking_id string, loaded_at timestamp, geo_key long, current_status string"
    folder = fresh_dir(spark, "history")
    for k in range(pieces):
        merge_history(spark.createDataFrame(rows[k::pieces], schema), folder)
    merge_history(spark.createDataFrame(rows[:40], schema), folder)
    got = [tuple(r) for r in read_history(spark, folder).collect()]
    assert sorted(got, key=repr) == versions(rows)

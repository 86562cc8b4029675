"""The mart families match a plain-Python count, and the mart is put together from them as stated."""

import datetime as dt
from collections import Counter

import pytest

from lastmile.operators.families import FAMILY_MEASURES
from lastmile.plans import mart_jobs
from lastmile.schema import DEFAULT_PARAMS, MART_COLUMNS
from lastmile.sources.tables import load_sources
from tests.conftest import tables_dir

def _bucket(payment):
    return "prepaid" if payment is not None and payment.lower() == "prepaid" else "cod"


def _cities(spark, scale):
    """City labels of every geography key, and of every tracking id."""
    labels, by_id = {}, {}
    sources = load_sources(spark, tables_dir(scale))
    for g in sources.geo.collect():
        # The metro group is recognised by the city or its reporting label, as the city-group job has it.
        labels.setdefault(g.geo_key, [])
    for r in mart_jobs.geo_city_groups(spark, tables_dir(scale)).collect():
        labels[r.geo_key].append(r.destination_city)
    shipments = sources.shipments.collect()
    for s in shipments:
        by_id.setdefault(s.tracking_id, set()).update(labels.get(s.geo_key) or [None])
    return sources, shipments, labels, by_id


def _counts(cells, width):
    """Rows (grain, number of distinct ids per measure) of {grain: [set per measure]}."""
    return sorted(((*grain, *map(len, sets)) for grain, sets in cells.items()), key=repr)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_pickup_counts_equal_a_plain_count(spark, scale):
    _, shipments, labels, _ = _cities(spark, scale)
    cells = {}
    for s in shipments:
        if s.seller_type is None or s.seller_type in DEFAULT_PARAMS.excluded_sellers:
            continue
        if s.shipment_type is None or s.shipment_type.lower() == "rvp":
            continue
        for city in labels.get(s.geo_key) or [None]:
            cell = cells.setdefault((s.created_date_key, city, s.seller_type, _bucket(s.payment_type)), [set(), set(), set()])
            holds = [True, s.origin_date_key is not None, s.origin_date_key == s.created_date_key]
            for ids, counted in zip(cell, holds):
                if counted:
                    ids.add(s.tracking_id)
    got = sorted((tuple(r) for r in mart_jobs.pickup_counts(spark, tables_dir(scale)).collect()), key=repr)
    assert got == _counts(cells, 3)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_attempt_counts_equal_a_plain_count(spark, scale):
    sources, _, _, by_id = _cities(spark, scale)
    excluded = {*DEFAULT_PARAMS.excluded_sellers, *DEFAULT_PARAMS.task_extra_excluded_sellers}
    cells = {}
    for t in sources.tasks.collect():
        if t.seller_type is None or t.seller_type in excluded or t.facility_type is None or t.facility_type.lower() == "large":
            continue
        run = (t.tasklist_type or "").lower() == "runsheet" and (t.attempt_type or "").lower() == "customer"
        holds = {
            "First_attempt_delivered": run and t.attempt_no == 1 and t.actioned_flag == 1,
            "fac_deno": run and t.attempt_no == 1,
            "total_delivered_attempts": run and t.actioned_flag == 1,
            "total_attempts": run,
            "rfr_num": t.attempt_type == "Customer" and t.undelivered_status == DEFAULT_PARAMS.reschedule_status,
            "rfr_deno": t.attempt_type == "Customer",
        }
        for city in by_id.get(t.tracking_id, {None}):
            grain = (t.task_date_key, city, t.seller_type, _bucket(t.payment_type))
            cell = cells.setdefault(grain, [set() for _ in holds])
            for ids, counted in zip(cell, holds.values()):
                if counted and t.tasklist_id is not None:
                    ids.add(f"{t.tracking_id}{t.tasklist_id}")
    df = mart_jobs.attempt_counts(spark, tables_dir(scale)).select("reporting_date", "destination_city", "seller_type", "payment_type", *holds)
    assert sorted((tuple(r) for r in df.collect()), key=repr) == _counts(cells, 6)


def _utc_day(instant):
    return instant.astimezone(dt.timezone.utc).date()


def _key(day):
    return int(day.strftime("%Y%m%d"))


def _day(key):
    return dt.datetime.strptime(str(key), "%Y%m%d").date()


def _received(s):
    never_out = s.first_ofd_date_key is None and s.first_undelivery_status is None and s.last_undelivery_status is None
    due_first = None not in (s.promise_date_key, s.rto_date_key) and s.promise_date_key < s.rto_date_key
    delivered = (s.current_status or "").lower() in ("delivered", "delivery_update")
    return s.origin_date_key, {
        "PHin": True,
        "conv_num": (s.shipment_type or "").lower() == "forward" and delivered,
        "zero_attempt_num": never_out and due_first,
    }


def _at_hub(s):
    there = s.hub_date_key is not None
    return s.hub_date_key, {"DHin": there, "D0_OFD": there and s.hub_date_key == s.first_ofd_date_key}


def _promised(s):
    missed = s.breach_bucket is not None and s.breach_bucket not in DEFAULT_PARAMS.non_breach_buckets
    if s.promise_ts is None:
        return None, {"Breach_Num": missed, "breach_plus1_num": False}
    due, key = _utc_day(s.promise_ts), s.first_ofd_date_key or s.rto_date_key
    late = ((_day(key) if key else DEFAULT_PARAMS.as_of) - due).days > 1
    return _key(due), {"Breach_Num": missed, "breach_plus1_num": missed and late}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize(
    "job, counted", [(mart_jobs.conversion_counts, _received), (mart_jobs.hub_dispatch_counts, _at_hub), (mart_jobs.breach_counts, _promised)]
)
def test_shipment_families_equal_a_plain_count(spark, scale, job, counted):
    _, shipments, labels, _ = _cities(spark, scale)
    cells, rows, names = {}, Counter(), []
    for s in shipments:
        if s.seller_type is None or s.seller_type in DEFAULT_PARAMS.excluded_sellers:
            continue
        day, holds = counted(s)
        names = list(holds)
        for city in labels.get(s.geo_key) or [None]:
            grain = (day, city, s.seller_type, _bucket(s.payment_type))
            cell = cells.setdefault(grain, [set() for _ in holds])
            rows[grain] += 1
            for ids, held in zip(cell, holds.values()):
                if held:
                    ids.add(s.tracking_id)
    got = job(spark, tables_dir(scale))
    counts = got.select(*MART_COLUMNS[:4], *names).collect()
    assert sorted((tuple(r) for r in counts), key=repr) == _counts(cells, len(names))
    if "Breach_Den" in got.columns:
        assert {tuple(r[:4]): r[4] for r in got.select(*MART_COLUMNS[:4], "Breach_Den").collect()} == rows


FAMILY_JOBS = {
    "conversion": mart_jobs.conversion_counts,
    "pickup": mart_jobs.pickup_counts,
    "hub": mart_jobs.hub_dispatch_counts,
    "attempts": mart_jobs.attempt_counts,
    "breach": mart_jobs.breach_counts,
}


def _families(spark, scale):
    found = {}
    for family, job in FAMILY_JOBS.items():
        rows = [r.asDict() for r in job(spark, tables_dir(scale)).collect()]
        found[family] = {tuple(r[k] for k in MART_COLUMNS[:4]): {m: r[m] for m in FAMILY_MEASURES[family]} for r in rows}
    return found

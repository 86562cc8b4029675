"""Delivery cohorts, recovery after failures, missed promises and grade alerts against plain-Python counts."""

import datetime as dt
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from lastmile.operators import reports as rep
from lastmile.plans import analytics_jobs, mart_jobs, publish_jobs
from lastmile.schema import DEFAULT_PARAMS
from lastmile.session import fresh_dir
from lastmile.sources.tables import load_sources
from tests.conftest import tables_dir
from tests.test_operations import as_day, newest_landings


def customer_runs(tasks):
    return [t for t in tasks if (t.tasklist_type or "").lower() == "runsheet" and (t.attempt_type or "").lower() == "customer"]


def times(spark, scale):
    """{tracking_id: (creation day, days to delivery or None)}."""
    sources = load_sources(spark, tables_dir(scale))
    created, handed = {}, defaultdict(list)
    for s in sources.shipments.collect():
        if day := as_day(s.created_date_key):
            created[s.tracking_id] = min(day, created.get(s.tracking_id, day))
    for t in customer_runs(sources.tasks.collect()):
        if t.actioned_flag == 1 and (day := as_day(t.task_date_key)):
            handed[t.tracking_id].append(day)
    return {i: (day, min(((d - day).days for d in handed[i] if d >= day), default=None)) for i, day in created.items()}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_cohorts(spark, scale):
    cohorts = defaultdict(Counter)
    for day, taken in times(spark, scale).values():
        cohorts[day][taken] += 1
    expected = {}
    for day, taken in cohorts.items():
        total, so_far = sum(taken.values()), 0
        for n in range(max((d for d in taken if d is not None), default=0) + 1):
            so_far += taken[n]
            expected[int(day.strftime("%Y%m%d")), n] = (total, taken[n], round(so_far / total * 100 * 100) / 100)
    got = {(r.created_day, r.days): (r.shipments, r.delivered, r.delivered_pct) for r in analytics_jobs.delivery_cohorts(spark, tables_dir(scale)).collect()}
    assert got == expected


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_recovery_after_failed_days(spark, scale):
    cities, days = defaultdict(set), defaultdict(lambda: defaultdict(list))
    for r in mart_jobs.tracking_city_map(spark, tables_dir(scale)).collect():
        cities[r.tracking_id].add(r.destination_city)
    for t in customer_runs(load_sources(spark, tables_dir(scale)).tasks.collect()):
        if day := as_day(t.task_date_key):
            days[t.tracking_id][day].append(t)
    cells = defaultdict(list)
    for tracking_id, runs in days.items():
        succeeded = {day: any(t.actioned_flag == 1 for t in own) for day, own in runs.items()}
        for day in (d for d, good in succeeded.items() if not good):
            later = sorted(d for d in runs if d > day)
            outcome = (bool(later), bool(later) and succeeded[later[0]], any(succeeded[d] for d in later), (later[0] - day).days if later else 0)
            for reason in {t.undelivered_status and t.undelivered_status.lower() for t in runs[day]}:
                for city in cities.get(tracking_id) or {None}:
                    cells[city, reason].append(outcome)
    got = {(r.destination_city, r.reason): tuple(r)[2:] for r in analytics_jobs.failed_attempt_recovery(spark, tables_dir(scale)).collect()}
    assert got.keys() == cells.keys()
    for key, outcomes in cells.items():
        retried, direct, recovered, waits = map(sum, zip(*outcomes))
        assert got[key][:4] == (len(outcomes), retried, direct, recovered)
        assert got[key][4] == (pytest.approx(waits / retried) if retried else None)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_stages_of_missed_promises(spark, scale):
    cities = defaultdict(set)
    for g in mart_jobs.geo_city_groups(spark, tables_dir(scale)).collect():
        cities[g.geo_key].add(g.destination_city)
    shipments = load_sources(spark, tables_dir(scale)).shipments.withColumn("promised", F.unix_micros("promise_ts"))
    cells = defaultdict(set)
    for tracking_id, rows in newest_landings(shipments.collect()).items():
        for s in rows:
            if s.seller_type is None or s.seller_type in DEFAULT_PARAMS.excluded_sellers or s.promised is None:
                continue
            if s.breach_bucket is None or s.breach_bucket in DEFAULT_PARAMS.non_breach_buckets:
                continue
            end = dt.date(1970, 1, 1) + dt.timedelta(days=s.promised // 86_400_000_000)
            steps = [("returning", s.rto_date_key), ("out_for_delivery", s.first_ofd_date_key), ("at_hub", s.hub_date_key), ("in_transit", s.origin_date_key)]
            stage = next((name for name, key in steps if (day := as_day(key)) and day <= end), "not_picked_up")
            for city in cities.get(s.geo_key) or {None}:
                cells[city, s.seller_type, stage].add(tracking_id)
    got = {tuple(r)[:3]: r.missed for r in analytics_jobs.promise_miss_stages(spark, tables_dir(scale)).collect()}
    assert got == {key: len(ids) for key, ids in cells.items()}


def test_nine_in_ten_shipments_arrive_within_the_advised_days(spark):
    known = times(spark, "sf0.01")
    advised = {r.tracking_id: r.promised_days for r in analytics_jobs.delivery_promise_advisor(spark, tables_dir()).collect()}
    assert advised.keys() == {i for i, (day, _) in known.items() if (day.year, day.month) == (2026, 11)}
    usual = sorted(taken for day, taken in known.values() if day <= dt.date(2026, 10, 31) and taken is not None)
    enough = usual[-(-9 * len(usual) // 10) - 1]
    delivered = [i for i in advised if known[i][1] is not None]
    in_time = {i: known[i][1] <= advised[i] for i in delivered}
    assert sum(in_time.values()) >= 0.87 * len(delivered)
    assert sum(advised[i] for i in delivered) / len(delivered) < enough + 1
    by_city = defaultdict(list)
    for r in mart_jobs.tracking_city_map(spark, tables_dir()).where("destination_city IS NOT NULL").collect():
        if r.tracking_id in in_time:
            by_city[r.destination_city].append(in_time[r.tracking_id])
    assert all(sum(own) >= 0.83 * len(own) for own in by_city.values() if len(own) >= 500)


def test_grade_alerts_name_every_change_between_refreshes(spark):
    first, runs = dt.date(2026, 11, 29), 3
    alerts = publish_jobs.refresh_grade_alerts(spark, tables_dir("sf0.001"), first, runs).collect()
    got = {(r.run_date, r.city, r.metric): (r.old_grade, r.new_grade) for r in alerts}
    graded = []
    for day, mart in publish_jobs.daily_refreshes(spark, tables_dir("sf0.001"), fresh_dir(spark, "refreshes"), first, runs):
        rows = rep.kpi_grades(rep.city_overview(mart)).drop("volume_grade").collect()
        graded.append((day, {(r.city, name.removesuffix("_grade")): r[name] for r in rows for name in r.asDict() if name != "city"}))
    expected = {}
    for (_, old), (day, new) in zip(graded, graded[1:]):
        expected |= {(day, *key): (old.get(key), new.get(key)) for key in old.keys() | new.keys() if old.get(key) != new.get(key)}
    assert got == expected and len(alerts) == len(got)

"""Hub backlog, delivery reconciliation and conversion drivers against plain-Python counts."""

import datetime as dt
from collections import defaultdict

import pytest

from lastmile.plans import analytics_jobs, mart_jobs, report_jobs
from lastmile.sources.tables import load_sources, read_mart
from tests.conftest import tables_dir


def newest_landings(shipments):
    best = {}
    for s in shipments:
        kept = best.setdefault(s.tracking_id, [])
        if kept and s.loaded_at > kept[0].loaded_at:
            kept.clear()
        if not kept or s.loaded_at == kept[0].loaded_at:
            kept.append(s)
    return best


def as_day(key):
    try:
        return dt.datetime.strptime(str(key), "%Y%m%d").date() if key is not None and len(str(key)) == 8 else None
    except ValueError:
        return None


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_hub_backlog(spark, scale):
    cities = defaultdict(set)
    for g in mart_jobs.geo_city_groups(spark, tables_dir(scale)).collect():
        cities[g.geo_key].add(g.destination_city)
    newest = newest_landings(load_sources(spark, tables_dir(scale)).shipments.collect())
    last = max(d for rows in newest.values() for s in rows if (d := as_day(s.hub_date_key)))
    waiting, oldest = defaultdict(set), {}
    for tracking_id, rows in newest.items():
        for s in rows:
            first = day = as_day(s.hub_date_key)
            gone = min((d for d in (as_day(s.first_ofd_date_key), as_day(s.rto_date_key)) if d), default=dt.date.max)
            while day and day <= last and day < gone:
                for city in cities.get(s.geo_key) or {None}:
                    waiting[day, city].add(tracking_id)
                    oldest[day, city] = min(oldest.get((day, city), first), first)
                day += dt.timedelta(days=1)
    got = {(as_day(r.day), r.destination_city): (r.waiting, as_day(r.oldest_hub_day)) for r in analytics_jobs.hub_backlog_daily(spark, tables_dir(scale)).collect()}
    assert got == {k: (len(ids), oldest[k]) for k, ids in waiting.items()}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_delivery_reconciliation(spark, scale):
    sources = load_sources(spark, tables_dir(scale))
    runs = defaultdict(list)
    for t in sources.tasks.collect():
        if (t.tasklist_type or "").lower() == "runsheet" and (t.attempt_type or "").lower() == "customer":
            runs[t.tracking_id].append(t)
    expected = {}
    for tracking_id, rows in newest_landings(sources.shipments.collect()).items():
        delivered = any((s.current_status or "").lower() in ("delivered", "delivery_update") for s in rows)
        own = runs[tracking_id]
        if delivered != any(t.actioned_flag == 1 for t in own):
            lists = {t.tasklist_id for t in own} - {None}
            issue = "no_successful_run" if delivered else "status_not_delivered"
            expected[tracking_id] = (issue, len(lists), max((t.task_date_key for t in own), default=None))
    got = {r.tracking_id: tuple(r)[1:] for r in analytics_jobs.delivery_reconciliation(spark, tables_dir(scale)).collect()}
    assert got == expected


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_conversion_drivers_add_up_to_the_change(spark, scale):
    volume, converted = [0, 0], [0, 0]
    for r in read_mart(spark, tables_dir(scale)).where("reporting_date BETWEEN 20261001 AND 20261130").collect():
        month = r.reporting_date // 100 - 202610
        volume[month] += r.PHin or 0
        converted[month] += r.conv_num or 0
    rows = report_jobs.conversion_change_drivers(spark, tables_dir(scale)).collect()
    assert sum(r.prev_volume for r in rows) == volume[0] and sum(r.cur_volume for r in rows) == volume[1]
    change = 100 * converted[1] / volume[1] - 100 * converted[0] / volume[0]
    assert sum(r.mix_effect + r.rate_effect for r in rows) == pytest.approx(change, abs=1e-3)

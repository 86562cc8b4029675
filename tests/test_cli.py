"""The command line publishes, ingests and reports, and reports follow what was published and ingested."""

import datetime as dt

from lastmile.__main__ import main


def volumes(spark, folder):
    return {r["city"]: int(r["volume"]) for r in spark.read.option("header", True).csv(f"{folder}/run-*/data").collect()}


def test_refresh_ends_yesterday_by_default(spark, monkeypatch):
    from lastmile.plans import publish_jobs

    seen = []
    monkeypatch.setattr(publish_jobs, "refresh_mart", lambda spark, tables, out, params, pattern: seen.append(params.as_of))
    main(["refresh", "--tables", "unused", "--out", "unused"])
    assert seen == [dt.datetime.now(dt.timezone.utc).date()]

"""Snapshots are complete or invisible, named inside their folder, and repeatable; merges rebuild only touched days."""

import dataclasses
import datetime as dt
import re

import pytest
from lastmile.plans import mart_jobs, publish_jobs
from tests.conftest import normalised, tables_dir


def test_backfill_reads_back_the_mart(spark):
    d = tables_dir("sf0.001")
    assert normalised(publish_jobs.mart_backfill(spark, d).collect()) == normalised(mart_jobs.mart(spark, d).collect())


def test_refresh_of_nothing_publishes_an_empty_mart(spark):
    first = publish_jobs.published_kpi_history(spark, tables_dir("sf0.001"), dt.date(2020, 1, 1), 1).first()
    assert tuple(first)[1:5] == (None, None, 0, 0)

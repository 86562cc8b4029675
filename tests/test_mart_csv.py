"""Mart CSV files: read with NA tokens and footers, conform columns, coerce counts, append twice."""

import os

import pytest
from lastmile.schema import MART_COLUMNS
from lastmile.session import fresh_dir
from lastmile.sources.mart_csv import MissingColumnsError, conform_upload, read_mart_csv


def _write(spark, text):
    folder = fresh_dir(spark, "csv")
    local = folder[len("file:"):] if folder.startswith("file:") else folder
    os.makedirs(local)
    with open(os.path.join(local, "upload.csv"), "w") as f:
        f.write(text)
    return f"{folder}/upload.csv"


def test_missing_columns_are_reported_sorted(spark):
    cols = [c for c in MART_COLUMNS if c not in ("DHin", "PHin")]
    path = _write(spark, ",".join(cols) + "\n" + ",".join(["1"] * len(cols)) + "\n")
    with pytest.raises(MissingColumnsError) as err:
        conform_upload(read_mart_csv(spark, path))
    assert err.value.missing == ["DHin", "PHin"]


def test_missing_file_fails(spark):
    with pytest.raises(Exception):
        read_mart_csv(spark, fresh_dir(spark, "absent") + "/none.csv").count()

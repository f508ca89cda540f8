"""Merging re-deliveries into a stored table, in a batch or by the stream, ends with the rows of a full load."""

from __future__ import annotations

import datetime as dt

import pytest
from wardline.plans import results, upsert
from wardline.plans.archive import RESULT_COLUMNS, Archive


def test_upsert_equals_full_load_on_odd_folder(spark, odd, tmp_path):
    table = str(tmp_path / "results")
    report = upsert.upsert_since(spark, odd, dt.datetime(2015, 1, 1), table)
    merged = results.results_table(spark, table).read().select(*RESULT_COLUMNS)
    full = results.load_election_results(spark, odd)
    assert merged.count() == full.count()
    assert merged.select("result_id").distinct().count() == merged.count()
    body_merged, body_full = merged.drop("result_id"), full.drop("result_id")
    assert body_merged.exceptAll(body_full).count() == 0 and body_full.exceptAll(body_merged).count() == 0
    assert report.replaced_files.count() + report.added_files.count() > 0


class Stopped(Exception):
    """Stands for a driver that goes away."""

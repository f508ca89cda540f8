"""Result IDs follow election, contest, option and line, with and without a sort."""

from __future__ import annotations

import datetime as dt

import pytest

from tests import fixtures
from wardline.plans.archive import RESULT_ORDER, Archive
from wardline.plans.results import numbered_rows, rows_to_merge

DAY = dt.datetime(2020, 1, 1)
# Files made up for the test: a second file of the same contest, and a file with a missing line.
SECOND = fixtures.delivery("01/5.csv", 90, DAY, "ward,precinct,total,Yes,No,Other,precinct_id\n1,2,3,1,1,1,01002\n1,3,3,1,1,1,01003")
GAP = [line for line in fixtures.delivery("2/9.csv", 91, DAY, "total,Yes,No,precinct_id\n3,1,2,a\n3,1,2,b\n3,2,1,c") if line["line_no"] != 2]

@pytest.mark.parametrize("extra, sorted_rows", [([], False), (SECOND, True), (GAP, True)])
def test_ids_follow_the_order_of_rows(spark, extra, sorted_rows):
    archive = Archive(spark, fixtures.results_archive(extra))
    ordered = archive.result_rows().orderBy(*RESULT_ORDER).collect()
    rows = numbered_rows(archive, start=7)
    found = rows.orderBy("result_id").collect()
    assert [r.result_id for r in found] == list(range(7, 7 + len(ordered)))
    columns = ["path", "option_name", "precinct_id", "option_votes"]
    assert [[r[c] for c in columns] for r in found] == [[r[c] for c in columns] for r in ordered]

    assert any("numbering-" in file for file in rows.inputFiles()) == sorted_rows


@pytest.mark.parametrize("extra", [[], SECOND, GAP, SECOND + SECOND])
def test_ids_of_rows_to_merge_are_unique_whatever_the_lines(spark, extra):
    archive = Archive(spark, fixtures.results_archive(extra))
    rows, files = rows_to_merge(archive, start=7)
    ids = [r.result_id for r in rows.collect()]
    assert len(ids) == len(set(ids)) == archive.result_rows().count() and min(ids) >= 7
    assert {r.path for r in rows.collect()} == {r.path for r in files.collect()}

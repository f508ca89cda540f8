"""The results load and its views on a hand-made archive with known answers."""

from __future__ import annotations

import datetime as dt

import pytest

from tests import fixtures
from wardline.plans import results, views
from wardline.plans.upsert import upsert_since


@pytest.fixture(scope="module")
def archive():
    return fixtures.results_archive()


EXPECTED = [
    (1, 1, 5, "Library Levy", "01002", 32, "Yes", 29, 90.63),
    (2, 1, 5, "Library Levy", "14007", 0, "Yes", 0, 0.0),
    (3, 1, 5, "Library Levy", "01002", 32, "No", 3, 9.38),
    (4, 1, 5, "Library Levy", "14007", 0, "No", 0, 0.0),
    (5, 1, 6, None, "01002", 1300, 'Ana "Red" Q. Ruiz, Jr.', 1, 94.92),
    (6, 1, 6, None, "01002", 1300, "David Lee", 0, 0.0),
    (7, 2, 0, "Turnout", "01002", 0, "registered", 200, 0.0),
    (8, 2, 0, "Turnout", "01002", 0, "ballots", 50, 25.0),
    (9, 2, 5, "Park Bond", "01002", 9, "YES", 9, 100.0),
]


def test_full_load(spark, archive):
    rows = results.load_election_results(spark, archive).orderBy("result_id").collect()
    got = [(r.result_id, r.election_id, r.contest_id, r.contest_name, r.precinct_id, r.total_votes, r.option_name,
            r.option_votes, r.option_percent) for r in rows]
    assert got == EXPECTED
    assert {(r.year, r.election_date) for r in rows} == {(2018, "3/20/2018"), (2022, "11/8/2022")}


def test_file_classes(spark, archive):
    classes = {r.path: (r.kind, r.reason) for r in results.contest_file_classes(spark, archive).collect()}
    assert classes["1/5.csv"] == ("results", None)
    assert classes["2/0.csv"] == ("turnout", None)
    assert classes["1/7.csv"] == ("rejected", "no options")
    assert classes["1/8.csv"] == ("rejected", "no rows")
    assert classes["1/9.csv"] == ("rejected", "no precinct_id")
    assert "1/notes.csv" not in classes and "misc/1.csv" not in classes


def test_views(spark, archive):
    summary = {(r.year, r.election_date): (r.contest_count, r.precinct_count)
               for r in views.election_summary(spark, archive).collect()}
    assert summary == {(2018, "3/20/2018"): (2, 2), (2022, "11/8/2022"): (2, 1)}
    assert [r.total_votes for r in views.contest_summary(spark, archive).collect()] == [64, 2600, 0, 9]
    assert [r.total_votes for r in views.contest_summary_deduped(spark, archive).collect()] == [32, 1300, 0, 9]
    assert views.mapping_data(spark, archive).count() == 9
    stats = views.load_stats(spark, archive).first()
    assert (stats.elections, stats.contests, stats.result_rows) == (2, 3, 9)


def test_ingest_report(spark, archive):
    report = {r.election_id: r for r in views.ingest_report(spark, archive).collect()}
    one = report[1]
    assert (one.found, one.succeeded, one.failed, one.skipped, one.result_rows) == (6, 2, 3, 1, 6)
    assert 9 not in report
    unlisted = {r.election_id: (r.files, r.rows) for r in views.unlisted_elections(spark, archive).collect()}
    assert unlisted == {9: (1, 1)}


def test_upsert_replaces_redelivered_file(spark, tmp_path):
    later = dt.datetime(2019, 1, 1)
    # A corrected delivery of 1/5.csv and a new file, both made up for the test.
    extra = (fixtures.delivery("1/5.csv", 100, later, "ward,precinct,total,Yes,Yes Percent,No,No Percent,precinct_id\n"
                                                      "1,2,40,30,75.0,10,25.0,01002")
             + fixtures.delivery("2/6.csv", 101, later, "ward,precinct,total,A,A Percent,precinct_id\n"
                                                        "3,4,7,7,100.0,03004"))
    folder = fixtures.results_archive(extra)
    table = str(tmp_path / "results")
    report = upsert_since(spark, folder, dt.datetime(2018, 12, 1), table)
    merged = results.results_table(spark, table).read().collect()
    full = results.load_election_results(spark, folder).collect()

    def key(r):
        return r.election_id, r.contest_id, r.option_name, r.precinct_id, r.option_votes

    assert sorted(map(key, merged)) == sorted(map(key, full))
    old_ids = {r.result_id for r in merged if (r.election_id, r.contest_id) == (1, 6)}
    assert old_ids == {5, 6}
    assert min(r.result_id for r in merged if r.contest_id == 5 and r.election_id == 1) > 9
    assert {r.path for r in report.replaced_files.collect()} == {"1/5.csv"}
    assert {r.path for r in report.added_files.collect()} == {"2/6.csv"}
    changes = {r.path: (r.change, r.rows_removed, r.rows_added) for r in report.file_changes.collect()}
    assert changes["2/6.csv"] == ("added", 0, 1)
    assert changes["1/5.csv"][0] == "replaced" and changes["1/5.csv"][1] > 0 and changes["1/5.csv"][2] == 2

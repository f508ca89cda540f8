"""Published names answer SQL and follow the results table."""

from __future__ import annotations

import pytest

from wardline.plans import boundaries, catalog, results, views


def same(found, wanted):
    assert found.dtypes == wanted.dtypes
    assert found.exceptAll(wanted).count() == 0 and wanted.exceptAll(found).count() == 0


def test_published_names_hold_the_rows_of_their_jobs(spark, tiny):
    for _ in range(2):
        listed = catalog.publish_sql_views(spark, tiny).collect()
    jobs = {"election_results": results.load_election_results, "precinct_geometries": boundaries.load_precinct_boundaries,
            "election_summary": views.election_summary, "contest_summary": views.contest_summary, "mapping_data": views.mapping_data}
    assert {r.object_name for r in listed} == set(jobs)
    for name, job in jobs.items():
        wanted = job(spark, tiny)
        same(spark.table(name), wanted)
        own = sorted((r.column_position, r.column_name, r.data_type) for r in listed if r.object_name == name)
        assert own == [(i, *column) for i, column in enumerate(wanted.dtypes, 1)]
        assert {r.row_count for r in listed if r.object_name == name} == {wanted.count()}
    # The views show changes of the table without being published again. The added row is made up for the test.
    spark.sql("INSERT INTO election_results (result_id, year, election_date, contest_id) VALUES (0, 1900, '1/1/1900', 5)")
    assert spark.sql("SELECT contest_count FROM election_summary WHERE year = 1900").collect() == [(1,)]


def test_foreign_tables_are_not_dropped(spark, tmp_path):
    spark.sql("CREATE OR REPLACE TEMP VIEW unrelated AS SELECT 1 AS a")
    with pytest.raises(ValueError):
        catalog.publish_table(spark.range(1), "unrelated", str(tmp_path / "rows"))
    assert spark.table("unrelated").count() == 1

"""Physical plans keep the work in the JVM and avoid plans that do not scale."""

from __future__ import annotations

import pytest

from wardline.plans import boundaries, results, views


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [results.option_rows, results.contest_rows, views.mapping_data,
                                 views.contest_leaders, boundaries.contest_map_layer, boundaries.repaired_boundary_ids])
def test_no_python_in_plan(spark, sf001, job):
    text = plan_text(job(spark, sf001))
    assert "PythonUDF" not in text and "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_scans_prune_columns_and_push_filters(spark, sf001):
    text = plan_text(results.contest_rows(spark, sf001))
    assert "PushedFilters: [IsNotNull(line_no), Not(EqualTo(line_no,0))" in text or "Not(EqualTo(line_no,0))" in text
    assert "ReadSchema: struct<delivery_id:bigint,line_no:int,line:string>" in text


def test_results_join_boundaries_by_key(spark, sf001):
    rows = results.numbered_results(results.Archive(spark, sf001))
    stored = boundaries.numbered_boundaries(boundaries.Boundaries(spark, sf001))
    text = plan_text(boundaries.attach_boundaries(rows, stored))
    assert "NestedLoopJoin" not in text and "CartesianProduct" not in text


def test_lines_are_not_broadcast(spark, sf001):
    text = plan_text(results.option_rows(spark, sf001))
    assert "ShuffledHashJoin" in text


def test_paths_and_headers_are_read_per_file_not_per_line(spark, sf001):
    plan = results.Archive(spark, sf001).kinds().where("kind = 'results'")._jdf.queryExecution().optimizedPlan().toString()
    # What stands below the last aggregate of a branch runs for every line of the log.
    scans = [branch.split("Relation")[0].splitlines() for branch in plan.split("Aggregate")[1:] if "Relation" in branch]
    assert scans and not any("RLIKE" in line or "lambda" in line for lines in scans for line in lines[1:])


def test_percentages_are_read_once_per_cell(spark, sf001):
    # A value that a filter works out again costs its patterns once per use in the condition.
    filters = [line for line in plan_text(views.percent_mismatches(spark, sf001)).splitlines() if "Filter" in line]
    assert filters and not any("regexp_extract(cells" in line for line in filters)


def test_map_votes_are_moved_as_lines_not_as_option_rows(spark, sf001):
    moves = [line for line in plan_text(views.mapping_data(spark, sf001)).splitlines() if "Exchange" in line]
    assert moves and not any("option_name" in line for line in moves)

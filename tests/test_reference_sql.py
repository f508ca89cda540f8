"""Each job with reference SQL returns the same rows as the SQL, on two folders."""

from __future__ import annotations

import pytest

from tests.compare import assert_same_rows, duckdb_rows
from wardline.plans import boundaries, results, shapes, views
from wardline.plans.boundaries_sql import REFERENCE_SQL as BOUNDARY_SQL
from wardline.plans.metadata_sql import REFERENCE_SQL as METADATA_SQL
from wardline.plans.results_sql import REFERENCE_SQL as RESULTS_SQL
from wardline.plans.shapes_sql import REFERENCE_SQL as SHAPES_SQL

REFERENCE_SQL = {**RESULTS_SQL, **BOUNDARY_SQL, **SHAPES_SQL, **METADATA_SQL}

MODULES = [results, views, boundaries, shapes]


def job(name):
    for module in MODULES:
        if hasattr(module, name):
            return getattr(module, name)
    raise KeyError(name)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_matches_reference_sql(spark, request, name, folder):
    tables = request.getfixturevalue(folder)
    assert_same_rows(job(name)(spark, tables), duckdb_rows(tables, REFERENCE_SQL[name]))

"""Results as related tables: nothing is lost, keys hold, and totals count once."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.fixtures import results_archive
from wardline.plans import boundaries, related_tables
from wardline.plans.archive import Archive
from wardline.session import scratch_path

NO_BOUNDARIES = boundaries.GEOMETRY_SCHEMA


def test_joined_tables_equal_the_results(spark, odd):
    joined = related_tables.normalize_results(spark, odd).cache()
    shared = [c for c in joined.columns if c not in ("option_key", "line_key")]
    expected = boundaries.results_with_boundaries(spark, odd).select(*shared)
    assert joined.count() == expected.count() > 0
    assert joined.select(*shared).exceptAll(expected).isEmpty()
    lines = joined.groupBy("line_key").agg(F.count_distinct(F.struct("contest_id", "election_id", "total_votes")).alias("n"))
    assert lines.where("n > 1").isEmpty()
    joined.unpersist()


def test_totals_count_once_and_a_broken_key_keeps_the_earlier_tables(spark):
    root = scratch_path(spark, "related-test")
    tables = related_tables.related_tables(Archive(spark, results_archive()), spark.createDataFrame([], NO_BOUNDARIES))
    related_tables.publish_tables(spark, tables, root)
    stored = related_tables.read_tables(spark, root)
    totals = stored["precinct_lines"].groupBy("election_id", "contest_id").agg(F.sum("total_votes")).collect()
    assert {tuple(r) for r in totals} == {(1, 5, 32), (1, 6, 1300), (2, 0, 0), (2, 5, 9)}
    assert Counter(r.option_name for r in stored["options"].collect())["Yes"] == 1
    doubled = {**stored, "votes": stored["votes"].union(stored["votes"]), "contests": stored["contests"].where("contest_id <> 5")}
    with pytest.raises(ValueError, match="votes has unique keys.*options refer to contests"):
        related_tables.publish_tables(spark, doubled, root)
    assert related_tables.read_tables(spark, root)["votes"].count() == stored["votes"].count()
    related_tables.publish_tables(spark, {**stored, "votes": stored["votes"].limit(1)}, root)
    assert related_tables.read_tables(spark, root)["votes"].count() == 1

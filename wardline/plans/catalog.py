"""Publish the results, the boundaries and their summaries for SQL.

The two tables lie in folders of their own. Publishing again points their
names to new folders, and earlier files stay for queries that still read them.
The views are stored as SQL over ``election_results``, so they show its rows
as they are when asked.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.plans.archive import RESULT_COLUMNS, Archive
from wardline.plans.boundaries import GEOMETRY_COLUMNS, Boundaries, numbered_boundaries
from wardline.plans.results import numbered_results
from wardline.session import scratch_path

RESULTS_TABLE = "election_results"
BOUNDARIES_TABLE = "precinct_geometries"

VIEWS = {
    "election_summary": """
        SELECT year, election_date, count(DISTINCT contest_id) AS contest_count, count(DISTINCT precinct_id) AS precinct_count
        FROM {results} GROUP BY year, election_date
        ORDER BY year NULLS LAST, election_date NULLS LAST""",
    "contest_summary": """
        SELECT contest_id, contest_name, year, election_date, count(DISTINCT precinct_id) AS precinct_count,
               sum(total_votes) AS total_votes
        FROM {results} GROUP BY contest_id, contest_name, year, election_date
        ORDER BY year NULLS LAST, contest_id NULLS LAST""",
    "mapping_data": """
        SELECT year, contest_id, contest_name, precinct_id, ward, precinct, option_name,
               sum(option_votes) AS total_option_votes, sum(total_votes) AS precinct_total_votes
        FROM {results} GROUP BY year, contest_id, contest_name, precinct_id, ward, precinct, option_name
        ORDER BY year NULLS LAST, contest_id NULLS LAST, precinct_id NULLS LAST, option_name NULLS LAST""",
}


def publish_table(rows: DataFrame, name: str, path: str) -> None:
    """Write ``rows`` to the unused folder ``path`` and let the table ``name`` stand for it.

    The earlier table's files stay. A managed table or a view of that name is
    someone else's, so it raises instead of dropping it with its rows.
    """
    spark = rows.sparkSession
    if spark.catalog.tableExists(name) and spark.catalog.getTable(name).tableType != "EXTERNAL":
        raise ValueError(f"{name} exists and was not published here")
    rows.write.parquet(path)
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.catalog.createTable(name, path=path, source="parquet", schema=rows.schema)


def publish(spark: SparkSession, tables_dir: str, results_path: str, boundaries_path: str, database: str = "default") -> list[str]:
    """Load both tables into the given unused folders and publish them and the three views; return the five names."""
    results = f"{database}.{RESULTS_TABLE}"
    publish_table(numbered_results(Archive(spark, tables_dir)).select(*RESULT_COLUMNS), results, results_path)
    publish_table(numbered_boundaries(Boundaries(spark, tables_dir)).select(*GEOMETRY_COLUMNS),
                  f"{database}.{BOUNDARIES_TABLE}", boundaries_path)
    for name, query in VIEWS.items():
        spark.sql(f"CREATE OR REPLACE VIEW {database}.{name} AS {query.format(results=results)}")
    return [f"{database}.{name}" for name in (RESULTS_TABLE, BOUNDARIES_TABLE, *VIEWS)]


def described(spark: SparkSession, names: list[str]) -> DataFrame:
    """Columns and row count of each name, as SQL sees them."""
    columns = [(name, place, field.name, field.dataType.simpleString())
               for name in names for place, field in enumerate(spark.table(name).schema, 1)]
    counts = None
    for name in names:
        own = spark.table(name).agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("name"), "row_count")
        counts = own if counts is None else counts.unionByName(own)
    listed = spark.createDataFrame(columns, "name string, column_position int, column_name string, data_type string")
    return listed.join(counts, "name").select(
        F.substring_index("name", ".", -1).alias("object_name"), "column_position", "column_name", "data_type", "row_count")


def publish_sql_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the five names in the default database and list their columns and row counts."""
    return described(spark, publish(spark, tables_dir, scratch_path(spark, RESULTS_TABLE), scratch_path(spark, BOUNDARIES_TABLE)))

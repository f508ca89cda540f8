"""Jobs over the merged turnout-with-shapes table of one election.

Every public function here takes ``(spark, tables_dir)`` and returns a
DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.functions.geometry import parse_wkt
from wardline.functions.text import empty_to_null, plain_decimal, whole_number
from wardline.sources import tables as t


def typed_turnout_shapes(raw: DataFrame) -> DataFrame:
    """Cast each text column, rename to snake case and keep geometry as WKT text.

    Decimals must be plain decimal numbers and counts whole numbers, after
    trimming; anything else (``1,204``, ``45.2%``, ``N/A``) becomes NULL.
    No row is dropped.
    """
    return raw.select(
        "ward_precinct",
        plain_decimal(F.col("shape_leng")).alias("shape_leng"),
        plain_decimal(F.col("shape_area")).alias("shape_area"),
        "ward_preci",
        whole_number(F.col("ward")).alias("ward"),
        whole_number(F.col("precinct")).alias("precinct"),
        empty_to_null(F.col("geometry")).alias("geometry"),
        whole_number(F.col("registered_voters")).alias("registered_voters"),
        whole_number(F.col("ballots_cast")).alias("ballots_cast"),
        plain_decimal(F.col("turnout")).alias("turnout"))


def load_turnout_shapes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed load of the turnout-with-shapes table."""
    return typed_turnout_shapes(t.read_table(spark, tables_dir, t.TURNOUT_SHAPES))


def turnout_map_layer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ward, precinct, turnout and geometry for mapping, NULLs kept."""
    return load_turnout_shapes(spark, tables_dir).select("ward_precinct", "ward", "precinct", "turnout", "geometry")


def wkt_structure(df: DataFrame, wkt_col: str = "geometry") -> DataFrame:
    """Shape kind, counts and bounding box of a WKT column.

    ``geometry_type`` is POLYGON or MULTIPOLYGON when the text parses as one,
    'unsupported' for other types or EMPTY, and NULL for missing text.
    """
    text = F.col(wkt_col)
    parsed = parse_wkt(text)
    points = F.flatten(F.flatten(F.col("polygons")))
    xs = F.transform(points, lambda p: p[0])
    ys = F.transform(points, lambda p: p[1])
    missing = text.isNull() | (F.trim(text) == "")
    parsed_df = df.withColumns({"kind": parsed["kind"], "polygons": parsed["polygons"]})
    return parsed_df.withColumns({
        "geometry_type": F.when(missing, F.lit(None).cast("string"))
        .when(F.col("kind").isNotNull(), F.col("kind")).otherwise(F.lit("unsupported")),
        "polygon_count": F.size("polygons").cast("int"),
        "ring_count": F.size(F.flatten("polygons")).cast("int"),
        "point_count": F.size(points).cast("int"),
        "min_x": F.array_min(xs), "min_y": F.array_min(ys), "max_x": F.array_max(xs), "max_y": F.array_max(ys)})


def parse_wkt_geometries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Structure and bounding box of each turnout shape's WKT."""
    shapes = t.read_table(spark, tables_dir, t.TURNOUT_SHAPES)
    return wkt_structure(shapes).select(
        "ward_precinct", "geometry_type",
        *[F.when(F.col("kind").isNotNull(), F.col(c)).alias(c) for c in
          ["polygon_count", "ring_count", "point_count", "min_x", "min_y", "max_x", "max_y"]])

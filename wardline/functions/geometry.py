"""GeoJSON and WKT as text, converted with column expressions.

Shapes stay text end to end: GeoJSON coordinates become WKT by rewriting
brackets, so every number keeps the digits it was written with, and WKT is
read back into nested arrays by the reverse rewrite and ``from_json``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One member of a JSON object: a quoted name, then a quoted string, an object or
# array up to five levels deep, or a bare scalar (number, true, false, null).
_JSON_STRING = r'"(?:[^"\\]++|\\.)*+"'
_NESTED = rf'[{{\[](?:[^"{{}}\[\]]++|{_JSON_STRING})*+[}}\]]'
for _ in range(4):
    _NESTED = rf'[{{\[](?:[^"{{}}\[\]]++|{_JSON_STRING}|{_NESTED})*+[}}\]]'
JSON_MEMBER_PATTERN = rf'({_JSON_STRING})\s*:\s*({_JSON_STRING}|{_NESTED}|[^,{{}}\[\]\s]+)'

_NUMBER = r"[-+0-9.eE]+"


def json_unquote(quoted: Column) -> Column:
    """Decode a quoted JSON string literal into its text."""
    return F.get(F.from_json(F.concat(F.lit("["), quoted, F.lit("]")), "array<string>"), 0)


def json_object_as_text_map(doc: Column) -> Column:
    """A JSON object as ``map<string,string>`` with every value as written.

    Strings are decoded, numbers keep their JSON text (``652279.173`` stays
    as written, ``1.50`` is not shortened), ``true`` and ``false`` are text,
    ``null`` is NULL, and objects and arrays keep their JSON text. Of members
    with the same name the last one counts.
    """
    names = F.transform(F.regexp_extract_all(doc, F.lit(JSON_MEMBER_PATTERN), 1), json_unquote)
    values = F.transform(F.regexp_extract_all(doc, F.lit(JSON_MEMBER_PATTERN), 2),
                         lambda v: F.when(v.startswith('"'), json_unquote(v))
                         .when(v == "null", F.lit(None).cast("string")).otherwise(v))
    members = F.arrays_zip(names.alias("name"), values.alias("value"))
    return F.aggregate(members, F.create_map().cast("map<string,string>"), lambda known, m: F.map_concat(
        F.map_filter(known, lambda name, _: name != m["name"]), F.create_map(m["name"], m["value"])))


def geojson_type(geometry: Column) -> Column:
    """The ``type`` member of a GeoJSON geometry."""
    return F.from_json(geometry, "struct<type:string>")["type"]


def geojson_coordinates_text(geometry: Column) -> Column:
    """The raw JSON text of a geometry's ``coordinates`` member."""
    return F.from_json(geometry, "struct<coordinates:string>")["coordinates"]


def raw_coordinates_text(geometry: Column) -> Column:
    """The ``coordinates`` member exactly as written in the geometry text."""
    return F.nullif(F.regexp_extract(geometry, r'"coordinates"\s*:\s*(\[[-+0-9.eE,\s\[\]]*\])', 1), F.lit(""))


def coordinates_to_wkt_body(coords: Column) -> Column:
    """Nested coordinate arrays as the parenthesised body of a WKT shape.

    ``[[[0, 0], [1, 0.5]]]`` becomes ``((0 0, 1 0.5))``; a third ordinate is kept.
    """
    points = F.regexp_replace(
        coords, rf"\[\s*({_NUMBER})\s*,\s*({_NUMBER})\s*,\s*({_NUMBER})\s*\]", "$1 $2 $3")
    points = F.regexp_replace(points, rf"\[\s*({_NUMBER})\s*,\s*({_NUMBER})\s*\]", "$1 $2")
    tight = F.regexp_replace(F.regexp_replace(points, r"\s*([\[\]])\s*", "$1"), r"\s*,\s*", ", ")
    return F.translate(tight, "[]", "()")


def geojson_to_wkt(geometry: Column) -> Column:
    """WKT of a GeoJSON Polygon or MultiPolygon; NULL for other types.

    Rings keep their order (outer ring, then holes) and points keep theirs.
    """
    kind = geojson_type(geometry)
    body = coordinates_to_wkt_body(raw_coordinates_text(geometry))
    return (F.when(kind == "Polygon", F.concat(F.lit("POLYGON "), body))
            .when(kind == "MultiPolygon", F.concat(F.lit("MULTIPOLYGON "), body)))


def wkt_to_geojson(wkt: Column) -> Column:
    """GeoJSON geometry of a WKT Polygon or MultiPolygon with its numbers as written; NULL for other text."""
    kind = F.upper(F.regexp_extract(wkt, _WKT_PATTERN, 1))
    points = F.regexp_replace(F.regexp_extract(wkt, _WKT_PATTERN, 2), rf"({_NUMBER}(?:\s+{_NUMBER})+)", "[$1]")
    body = F.translate(F.regexp_replace(points, rf"(?<=[0-9.])\s+(?=[-+0-9.])", ","), "()", "[]")
    name = F.when(kind == "POLYGON", F.lit("Polygon")).when(kind == "MULTIPOLYGON", F.lit("MultiPolygon"))
    return F.concat(F.lit('{"type": "'), name, F.lit('", "coordinates": '), body, F.lit("}"))


POLYGON_TYPE = "array<array<array<double>>>"
MULTIPOLYGON_TYPE = "array<array<array<array<double>>>>"
_WKT_PATTERN = r"(?is)^\s*(POLYGON|MULTIPOLYGON)\s*(\(.*\))\s*$"


def parse_wkt(wkt: Column) -> dict[str, Column]:
    """Parse Polygon and MultiPolygon WKT into nested arrays of ``[x, y]`` points.

    Returns the shape kind (upper case, NULL when it does not parse) and the
    polygons as ``array<array<array<array<double>>>>`` (a Polygon is one).
    """
    keyword = F.upper(F.regexp_extract(wkt, _WKT_PATTERN, 1))
    body = F.regexp_extract(wkt, _WKT_PATTERN, 2)
    as_json = F.regexp_replace(F.translate(body, "()", "[]"), rf"({_NUMBER})\s+({_NUMBER})", "[$1,$2]")
    polygon = F.from_json(as_json, POLYGON_TYPE)
    multi = F.from_json(as_json, MULTIPOLYGON_TYPE)
    polygons = (F.when(keyword == "POLYGON", F.when(polygon.isNotNull(), F.array(polygon)))
                .when(keyword == "MULTIPOLYGON", multi))
    valid = polygons.isNotNull() & (F.size(polygons) > 0) & F.forall(
        F.flatten(F.flatten(polygons)), lambda p: (F.size(p) == 2) & p[0].isNotNull() & p[1].isNotNull())
    return {"kind": F.when(valid, keyword), "polygons": F.when(valid, polygons)}

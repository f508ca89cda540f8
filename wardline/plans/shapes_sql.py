"""Reference SQL (DuckDB) for the turnout-with-shapes jobs, over the input tables as views."""

_DECIMAL = ("CASE WHEN regexp_full_match(trim({c}), '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)') "
            "THEN CAST(trim({c}) AS DOUBLE) END")
_WHOLE = "CASE WHEN regexp_full_match(trim({c}), '[+-]?[0-9]+') THEN TRY_CAST(trim({c}) AS INTEGER) END"

TYPED_SHAPES_CTE = """
WITH typed AS (
    SELECT ward_precinct,
           """ + _DECIMAL.format(c="shape_leng") + """ AS shape_leng,
           """ + _DECIMAL.format(c="shape_area") + """ AS shape_area,
           ward_preci,
           """ + _WHOLE.format(c="ward") + """ AS ward,
           """ + _WHOLE.format(c="precinct") + """ AS precinct,
           nullif(geometry, '') AS geometry,
           """ + _WHOLE.format(c="registered_voters") + """ AS registered_voters,
           """ + _WHOLE.format(c="ballots_cast") + """ AS ballots_cast,
           """ + _DECIMAL.format(c="turnout") + """ AS turnout
    FROM turnout_shapes
)
"""

LOAD_TURNOUT_SHAPES_SQL = TYPED_SHAPES_CTE + "SELECT * FROM typed"

TURNOUT_MAP_LAYER_SQL = TYPED_SHAPES_CTE + "SELECT ward_precinct, ward, precinct, turnout, geometry FROM typed"

PARSE_WKT_GEOMETRIES_SQL = r"""
WITH parts AS (
    SELECT ward_precinct, geometry,
           upper(regexp_extract(geometry, '(?is)^\s*(POLYGON|MULTIPOLYGON)\s*(\(.*\))\s*$', 1)) AS keyword,
           regexp_replace(translate(regexp_extract(geometry, '(?is)^\s*(POLYGON|MULTIPOLYGON)\s*(\(.*\))\s*$', 2),
                                    '()', '[]'),
                          '([-+0-9.eE]+)\s+([-+0-9.eE]+)', '[\1,\2]', 'g') AS as_json
    FROM turnout_shapes
), shaped AS (
    SELECT ward_precinct, geometry, keyword,
           CASE WHEN keyword = 'POLYGON' AND json_valid(as_json)
                THEN [TRY_CAST(json_transform(as_json, '[[["DOUBLE"]]]') AS DOUBLE[][][])]
                WHEN keyword = 'MULTIPOLYGON' AND json_valid(as_json)
                THEN TRY_CAST(json_transform(as_json, '[[[["DOUBLE"]]]]') AS DOUBLE[][][][]) END AS polygons
    FROM parts
), checked AS (
    SELECT *, polygons IS NOT NULL AND len(polygons) > 0 AND polygons[1] IS NOT NULL
              AND list_bool_and(list_transform(flatten(flatten(polygons)),
                                               lambda p: len(p) = 2 AND p[1] IS NOT NULL AND p[2] IS NOT NULL))
              AS ok
    FROM shaped
)
SELECT ward_precinct,
       CASE WHEN geometry IS NULL OR trim(geometry) = '' THEN NULL WHEN ok THEN keyword ELSE 'unsupported' END
           AS geometry_type,
       CASE WHEN ok THEN CAST(len(polygons) AS INTEGER) END AS polygon_count,
       CASE WHEN ok THEN CAST(len(flatten(polygons)) AS INTEGER) END AS ring_count,
       CASE WHEN ok THEN CAST(len(flatten(flatten(polygons))) AS INTEGER) END AS point_count,
       CASE WHEN ok THEN list_min(list_transform(flatten(flatten(polygons)), lambda p: p[1])) END AS min_x,
       CASE WHEN ok THEN list_min(list_transform(flatten(flatten(polygons)), lambda p: p[2])) END AS min_y,
       CASE WHEN ok THEN list_max(list_transform(flatten(flatten(polygons)), lambda p: p[1])) END AS max_x,
       CASE WHEN ok THEN list_max(list_transform(flatten(flatten(polygons)), lambda p: p[2])) END AS max_y
FROM checked
"""

# Reference SQL by job name.
REFERENCE_SQL = {
    "load_turnout_shapes": LOAD_TURNOUT_SHAPES_SQL,
    "turnout_map_layer": TURNOUT_MAP_LAYER_SQL,
    "parse_wkt_geometries": PARSE_WKT_GEOMETRIES_SQL,
}

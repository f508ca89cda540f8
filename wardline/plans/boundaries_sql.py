"""Reference SQL (DuckDB) for the boundary jobs, over the input tables as views.

Properties are read with DuckDB's JSON functions, an independent check of
the jobs' own reading of property text.
"""

from wardline.plans.results_sql import RESULTS_BASE_CTE

BOUNDARY_BASE_CTE = r"""
WITH features AS (
    SELECT DISTINCT file_path, feature_pos, collection_type, properties, geometry FROM boundary_features
), presence AS (
    SELECT file_path,
           bool_or(json_exists(properties, '$."precinct_id"')) AS p0,
           bool_or(json_exists(properties, '$."PRECINCT_ID"')) AS p1,
           bool_or(json_exists(properties, '$."ward"')) AS pw,
           bool_or(json_exists(properties, '$."precinct"')) AS pp,
           bool_or(json_exists(properties, '$."PRECINCT"')) AS p3,
           bool_or(json_exists(properties, '$."ID"')) AS p4
    FROM features GROUP BY file_path
), fields AS (
    SELECT file_path,
           CASE WHEN p0 THEN 'precinct_id' WHEN p1 THEN 'PRECINCT_ID' WHEN pw AND pp THEN 'ward+precinct'
                WHEN pp THEN 'precinct' WHEN p3 THEN 'PRECINCT' WHEN p4 THEN 'ID' END AS id_field
    FROM presence
), valued AS (
    SELECT f.file_path, f.feature_pos, d.id_field,
           json_type(f.properties, '$."' || d.id_field || '"') AS jt,
           json_extract(f.properties, '$."' || d.id_field || '"') AS jv,
           json_extract_string(f.properties, '$."ward"') AS ward_text,
           json_extract_string(f.properties, '$."precinct"') AS precinct_text
    FROM features f JOIN fields d USING (file_path) WHERE d.id_field IS NOT NULL
), ids AS (
    SELECT file_path, feature_pos,
           CASE WHEN id_field = 'ward+precinct' THEN
                    CASE WHEN regexp_full_match(trim(ward_text), '[+-]?[0-9]+')
                              AND regexp_full_match(trim(precinct_text), '[+-]?[0-9]+')
                         THEN printf('%02d%03d', CAST(trim(ward_text) AS INTEGER), CAST(trim(precinct_text) AS INTEGER))
                    END
                WHEN jt IS NULL OR jt = 'NULL' THEN NULL
                WHEN jt = 'VARCHAR' THEN json_extract_string(jv, '$')
                ELSE CAST(jv AS VARCHAR) END AS raw_id
    FROM valued
), lengths AS (
    SELECT file_path, length(raw_id) AS len, count(*) AS n,
           bool_and(coalesce(regexp_full_match(raw_id, '[0-9]+'), false)) AS digits
    FROM ids GROUP BY file_path, len
), decisions AS (
    SELECT file_path, bool_and(digits) AS all_digits,
           CAST((SELECT l2.len FROM lengths l2 WHERE l2.file_path = l.file_path AND l2.len IS NOT NULL
                 ORDER BY l2.n DESC, l2.len ASC LIMIT 1) AS INTEGER) AS modal_length
    FROM lengths l GROUP BY file_path
), padded AS (
    SELECT i.*, d.all_digits AND d.modal_length = 4 AS pad,
           CASE WHEN d.all_digits AND d.modal_length = 4 AND length(i.raw_id) < 5 THEN lpad(i.raw_id, 5, '0')
                ELSE i.raw_id END AS padded_id
    FROM ids i JOIN decisions d USING (file_path)
), flagged AS (
    SELECT *, coalesce(raw_id, '') = '' AS is_empty,
           coalesce(raw_id, '') <> '' AND padded_id IN ('0', '00000') AS is_zero
    FROM padded
), numbered AS (
    SELECT *,
           sum(CASE WHEN is_empty THEN 1 ELSE 0 END) OVER w AS empty_no,
           sum(CASE WHEN is_zero THEN 1 ELSE 0 END) OVER w AS zero_no
    FROM flagged WINDOW w AS (PARTITION BY file_path ORDER BY feature_pos ROWS UNBOUNDED PRECEDING)
), repaired AS (
    SELECT *, row_number() OVER (PARTITION BY file_path, precinct_id ORDER BY feature_pos) = 1 AS kept
    FROM (SELECT *, CASE WHEN is_empty THEN printf('GEN%03d', empty_no) WHEN is_zero THEN printf('ZERO%03d', zero_no)
                         ELSE padded_id END AS precinct_id
          FROM numbered)
), stored AS (
    SELECT r.precinct_id, v.valid_from_year, v.valid_to_year
    FROM repaired r JOIN boundary_vintages v USING (file_path) WHERE r.kept
)
"""

BOUNDARY_ID_FIELDS_SQL = BOUNDARY_BASE_CTE + """
SELECT file_path, id_field, CASE WHEN id_field IS NULL THEN 'rejected' ELSE 'ok' END AS status FROM fields
"""

REPAIRED_BOUNDARY_IDS_SQL = BOUNDARY_BASE_CTE + """
SELECT file_path, feature_pos, raw_id, precinct_id, kept FROM repaired
"""

ID_LENGTH_HISTOGRAM_SQL = BOUNDARY_BASE_CTE + """
SELECT file_path, CAST(length(raw_id) AS INTEGER) AS id_length, count(*) AS id_count FROM ids GROUP BY ALL
"""

DUPLICATE_ID_COUNTS_SQL = BOUNDARY_BASE_CTE + """
SELECT file_path, raw_id, count(*) AS copies, count(*) - 1 AS extra_copies
FROM ids WHERE coalesce(raw_id, '') <> '' GROUP BY ALL HAVING count(*) >= 2
"""

INVALID_ID_COUNTS_SQL = BOUNDARY_BASE_CTE + """
SELECT file_path, count(*) FILTER (WHERE coalesce(raw_id, '') = '') AS empty_ids,
       count(*) FILTER (WHERE raw_id = '00000') AS audit_zero_ids,
       count(*) FILTER (WHERE raw_id IN ('0', '00000')) AS loader_zero_ids
FROM ids GROUP BY file_path
"""

BOUNDARY_PAD_DECISIONS_SQL = BOUNDARY_BASE_CTE + """
SELECT file_path, all_digits, modal_length, all_digits AND modal_length = 4 AS padded FROM decisions
"""

GEOMETRY_COUNTS_BY_VINTAGE_SQL = BOUNDARY_BASE_CTE + """
SELECT valid_from_year, coalesce(CAST(valid_to_year AS VARCHAR), 'present') AS valid_to,
       count(*) AS precinct_count
FROM stored GROUP BY valid_from_year, valid_to_year
"""

STORED_ZERO_IDS_SQL = BOUNDARY_BASE_CTE + """
SELECT precinct_id, valid_from_year FROM stored WHERE precinct_id = '00000'
"""

GEOJSON_PROFILE_SQL = BOUNDARY_BASE_CTE + """
SELECT file_path, max(collection_type) AS collection_type, count(*) AS feature_count,
       max(properties) FILTER (WHERE feature_pos = 0) AS first_properties,
       list_sort(list_distinct(flatten(list(json_keys(properties))))) AS property_names
FROM features GROUP BY file_path
"""

AUDIT_BOUNDARY_FILES_SQL = BOUNDARY_BASE_CTE + """
, dups AS (
    SELECT file_path, count(*) AS duplicate_ids, sum(copies) AS duplicate_rows FROM (
        SELECT file_path, raw_id, count(*) AS copies FROM ids WHERE coalesce(raw_id, '') <> ''
        GROUP BY ALL HAVING count(*) >= 2) GROUP BY file_path
), counts AS (
    SELECT file_path, count(*) FILTER (WHERE coalesce(trim(raw_id), '') = '') AS empty_ids,
           count(*) FILTER (WHERE raw_id IN ('0', '00000')) AS zero_ids
    FROM ids GROUP BY file_path
), totals AS (SELECT file_path, count(*) AS feature_count FROM features GROUP BY file_path)
SELECT t.file_path, t.feature_count,
       CASE WHEN d.id_field IS NOT NULL THEN CAST(coalesce(u.duplicate_ids, 0) AS BIGINT) END AS duplicate_ids,
       CASE WHEN d.id_field IS NOT NULL THEN CAST(coalesce(u.duplicate_rows, 0) AS BIGINT) END AS duplicate_rows,
       CASE WHEN d.id_field IS NOT NULL THEN CAST(coalesce(u.duplicate_rows, 0) - coalesce(u.duplicate_ids, 0)
            AS BIGINT) END AS extra_copies,
       CASE WHEN d.id_field IS NOT NULL THEN CAST(coalesce(c.empty_ids, 0) AS BIGINT) END AS empty_ids,
       CASE WHEN d.id_field IS NOT NULL THEN CAST(coalesce(c.zero_ids, 0) AS BIGINT) END AS zero_ids
FROM totals t JOIN fields d USING (file_path) LEFT JOIN dups u USING (file_path) LEFT JOIN counts c USING (file_path)
"""

# Reference SQL by job name.
REFERENCE_SQL = {
    "boundary_id_fields": BOUNDARY_ID_FIELDS_SQL,
    "repaired_boundary_ids": REPAIRED_BOUNDARY_IDS_SQL,
    "id_length_histogram": ID_LENGTH_HISTOGRAM_SQL,
    "duplicate_id_counts": DUPLICATE_ID_COUNTS_SQL,
    "invalid_id_counts": INVALID_ID_COUNTS_SQL,
    "boundary_pad_decisions": BOUNDARY_PAD_DECISIONS_SQL,
    "geometry_counts_by_vintage": GEOMETRY_COUNTS_BY_VINTAGE_SQL,
    "stored_zero_ids": STORED_ZERO_IDS_SQL,
    "geojson_profile": GEOJSON_PROFILE_SQL,
    "audit_boundary_files": AUDIT_BOUNDARY_FILES_SQL,
}


def _with_results(results_base_cte: str) -> str:
    """The results CTEs followed by the boundary CTEs, with stored IDs and WKT."""
    boundary = BOUNDARY_BASE_CTE.replace("WITH features AS", ", features AS", 1)
    return results_base_cte + boundary + r"""
, shapes AS (
    SELECT file_path, feature_pos, json_extract_string(geometry, '$.type') AS gtype,
           translate(regexp_replace(regexp_replace(regexp_replace(
               regexp_extract(geometry, '"coordinates"\s*:\s*(\[[-+0-9.eE,\s\[\]]*\])', 1),
               '\[\s*([-+0-9.eE]+)\s*,\s*([-+0-9.eE]+)\s*\]', '\1 \2', 'g'),
               '\s*([\[\]])\s*', '\1', 'g'), '\s*,\s*', ', ', 'g'), '[]', '()') AS body
    FROM features
), stored_rows AS (
    SELECT row_number() OVER (ORDER BY v.valid_from_year, r.feature_pos, r.file_path) AS precinct_geometry_id,
           r.precinct_id, v.valid_from_year, v.valid_to_year,
           CASE s.gtype WHEN 'Polygon' THEN 'POLYGON ' || s.body WHEN 'MultiPolygon' THEN 'MULTIPOLYGON ' || s.body
           END AS geometry
    FROM repaired r JOIN boundary_vintages v USING (file_path)
    JOIN shapes s ON s.file_path = r.file_path AND s.feature_pos = r.feature_pos
    WHERE r.kept
), numbered_results AS (
    SELECT row_number() OVER (ORDER BY election_id, contest_id, option_position, line_no, path) AS result_id, *
    FROM results
), joined AS (
    SELECT n.*, g.precinct_geometry_id, g.valid_from_year, g.geometry
    FROM numbered_results n LEFT JOIN stored_rows g
      ON g.precinct_id = n.precinct_id AND g.valid_from_year <= n.year
         AND (g.valid_to_year IS NULL OR n.year <= g.valid_to_year)
)
"""


JOINED_CTE = _with_results(RESULTS_BASE_CTE)

RESULTS_WITH_BOUNDARIES_SQL = JOINED_CTE + """
SELECT result_id, year, election_date, election_id, contest_id, contest_name, precinct_id, ward, precinct,
       total_votes, option_name, option_votes, option_percent, precinct_geometry_id, valid_from_year, geometry
FROM joined
"""

CONTEST_MAP_LAYER_SQL = JOINED_CTE + """
SELECT election_id, contest_id, max(contest_name) AS contest_name, max(year) AS year, precinct_id, option_name,
       CAST(sum(option_votes) AS BIGINT) AS option_votes, CAST(sum(total_votes) AS BIGINT) AS total_votes,
       max(valid_from_year) AS valid_from_year, max(geometry) AS geometry
FROM joined WHERE precinct_id IS NOT NULL GROUP BY election_id, contest_id, precinct_id, option_name
"""

PRECINCT_TURNOUT_SQL = JOINED_CTE + """
, sums AS (
    SELECT election_id, max(year) AS year, precinct_id,
           CAST(coalesce(sum(option_votes) FILTER (WHERE option_name = 'registered'), 0) AS BIGINT) AS registered,
           CAST(coalesce(sum(option_votes) FILTER (WHERE option_name = 'ballots'), 0) AS BIGINT) AS ballots,
           max(geometry) AS geometry
    FROM joined WHERE kind = 'turnout' AND precinct_id IS NOT NULL GROUP BY election_id, precinct_id)
SELECT election_id, year, precinct_id, registered, ballots,
       CASE WHEN registered <> 0 THEN 100.0 * ballots / registered END AS turnout, geometry
FROM sums
"""

UNMATCHED_PRECINCTS_SQL = JOINED_CTE + """
SELECT election_id, max(year) AS year, precinct_id,
       bool_or(EXISTS (SELECT 1 FROM boundary_vintages v WHERE v.valid_from_year <= year
                       AND (v.valid_to_year IS NULL OR year <= v.valid_to_year))) AS has_vintage,
       count(*) AS result_rows
FROM joined WHERE precinct_id IS NOT NULL AND precinct_geometry_id IS NULL GROUP BY election_id, precinct_id
"""

LOAD_PRECINCT_BOUNDARIES_SQL = JOINED_CTE + """
SELECT precinct_geometry_id, precinct_id, valid_from_year, valid_to_year, geometry FROM stored_rows
"""

REFERENCE_SQL.update({
    "results_with_boundaries": RESULTS_WITH_BOUNDARIES_SQL,
    "contest_map_layer": CONTEST_MAP_LAYER_SQL,
    "precinct_turnout": PRECINCT_TURNOUT_SQL,
    "unmatched_precincts": UNMATCHED_PRECINCTS_SQL,
    "load_precinct_boundaries": LOAD_PRECINCT_BOUNDARIES_SQL,
})

BOUNDARY_WKT_SQL = JOINED_CTE + """
SELECT file_path, feature_pos,
       CASE gtype WHEN 'Polygon' THEN 'POLYGON ' || body WHEN 'MultiPolygon' THEN 'MULTIPOLYGON ' || body END AS wkt
FROM shapes
"""

TOP_DUPLICATE_IDS_SQL = BOUNDARY_BASE_CTE + """
, dup AS (
    SELECT file_path, raw_id, count(*) AS copies FROM ids WHERE coalesce(raw_id, '') <> ''
    GROUP BY ALL HAVING count(*) >= 2
), top AS (
    SELECT file_path, raw_id,
           CAST(row_number() OVER (PARTITION BY file_path ORDER BY copies DESC, raw_id ASC) AS INTEGER) AS id_rank
    FROM dup
)
SELECT i.file_path, t.id_rank, i.raw_id, i.feature_pos, f.properties
FROM ids i JOIN top t ON t.file_path = i.file_path AND t.raw_id = i.raw_id
JOIN features f ON f.file_path = i.file_path AND f.feature_pos = i.feature_pos
WHERE t.id_rank <= 5
"""

ID_SAMPLES_SQL = BOUNDARY_BASE_CTE + """
, kinds AS (
    SELECT file_path, feature_pos, raw_id,
           CASE WHEN is_empty THEN 'empty' WHEN is_zero THEN 'zero' WHEN NOT kept THEN 'extra_duplicate' END AS kind
    FROM repaired
)
SELECT file_path, kind, feature_pos, raw_id FROM (
    SELECT *, row_number() OVER (PARTITION BY file_path, kind ORDER BY feature_pos) AS n FROM kinds
    WHERE kind IS NOT NULL) WHERE n <= 5
"""

REFERENCE_SQL.update({
    "boundary_wkt": BOUNDARY_WKT_SQL,
    "top_duplicate_ids": TOP_DUPLICATE_IDS_SQL,
    "id_samples": ID_SAMPLES_SQL,
})

"""Reference SQL (DuckDB) for the metadata jobs, over the input tables as views."""

from wardline.plans.results_sql import RESULTS_BASE_CTE

RACE_OPTIONS_CTE = r"""
, sections AS (
    SELECT page_id, election_key,
           regexp_extract(html, '(?is)<select[^>]*\bid\s*=\s*["'']race["''][^>]*>(.*?)</select\s*>', 1) AS section
    FROM result_pages
), raw_options AS (
    SELECT page_id, election_key,
           regexp_extract_all(section, '(?is)<option\b[^>]*?\bvalue\s*=\s*"([^"]*)"[^>]*>(.*?)</option\s*>', 1)
               AS vals,
           regexp_extract_all(section, '(?is)<option\b[^>]*?\bvalue\s*=\s*"([^"]*)"[^>]*>(.*?)</option\s*>', 2)
               AS texts
    FROM sections
), options AS (
    SELECT page_id, election_key, pos,
           coalesce(nullif(regexp_replace(vals[pos], '^\s+|\s+$', '', 'g'), ''), '0') AS race_key,
           regexp_replace(regexp_replace(regexp_extract(
               replace(replace(replace(replace(replace(texts[pos], '&lt;', '<'), '&gt;', '>'), '&quot;', '"'),
                               '&#39;', ''''), '&amp;', '&'),
               '^([^\r\n]*)', 1), '^\s+|\s+$', '', 'g'), '- (REP|DEM|LIB)$', '') AS race_name
    FROM raw_options, range(1, len(vals) + 1) AS t(pos)
), race_options AS (
    SELECT page_id, election_key, race_key, race_name FROM (
        SELECT *, row_number() OVER (PARTITION BY page_id, race_key ORDER BY pos DESC) AS rn FROM options)
    WHERE rn = 1
), latest_pages AS (
    SELECT election_key, page_id, label_text FROM (
        SELECT *, row_number() OVER (PARTITION BY election_key ORDER BY fetched_at DESC, page_id DESC) AS rn
        FROM result_pages) WHERE rn = 1
), manual AS (
    SELECT DISTINCT entry_key, entry_json FROM election_meta WHERE source = 'manual'
), built_races AS (
    SELECT TRY_CAST(l.election_key AS INTEGER) AS election_id, TRY_CAST(o.race_key AS INTEGER) AS contest_id,
           o.race_name AS contest_name
    FROM latest_pages l JOIN race_options o ON o.page_id = l.page_id
    WHERE l.election_key NOT IN (SELECT entry_key FROM manual)
      AND regexp_full_match(l.election_key, '[0-9]+') AND regexp_full_match(o.race_key, '[0-9]+')
    UNION ALL
    SELECT TRY_CAST(entry_key AS INTEGER), TRY_CAST(k AS INTEGER),
           json_extract_string(json_extract(entry_json, '$.races'), '$."' || k || '"')
    FROM (SELECT entry_key, entry_json, unnest(json_keys(entry_json, '$.races')) AS k FROM manual
          WHERE regexp_full_match(entry_key, '[0-9]+') AND json_type(entry_json, '$.races') = 'OBJECT')
    WHERE regexp_full_match(k, '[0-9]+')
), built_elections AS (
    SELECT DISTINCT TRY_CAST(election_key AS INTEGER) AS election_id FROM latest_pages
    WHERE regexp_full_match(election_key, '[0-9]+')
    UNION SELECT TRY_CAST(entry_key AS INTEGER) FROM manual WHERE regexp_full_match(entry_key, '[0-9]+')
)
"""

RACE_OPTIONS_SQL = RESULTS_BASE_CTE + RACE_OPTIONS_CTE + """
SELECT page_id, election_key, race_key, race_name FROM race_options
"""

METADATA_RACE_DIFFERENCES_SQL = RESULTS_BASE_CTE + RACE_OPTIONS_CTE + """
, both_sides AS (SELECT election_id FROM elections INTERSECT SELECT election_id FROM built_elections)
SELECT coalesce(s.election_id, b.election_id) AS election_id, coalesce(s.contest_id, b.contest_id) AS contest_id,
       CASE WHEN s.contest_id IS NULL THEN 'added' WHEN b.contest_id IS NULL THEN 'removed' ELSE 'renamed' END
           AS change,
       s.contest_name AS stored_name, b.contest_name AS built_name
FROM races s FULL OUTER JOIN built_races b ON s.election_id = b.election_id AND s.contest_id = b.contest_id
WHERE coalesce(s.election_id, b.election_id) IN (SELECT election_id FROM both_sides)
  AND (s.contest_id IS NULL OR b.contest_id IS NULL OR s.contest_name IS DISTINCT FROM b.contest_name)
"""

PATCH_ELECTION_METADATA_SQL = RESULTS_BASE_CTE + """
, edits AS (
    SELECT election_id, contest_id, action, value FROM (
        SELECT TRY_CAST(entry_key AS INTEGER) AS election_id, TRY_CAST(race_key AS INTEGER) AS contest_id,
               action, value,
               row_number() OVER (PARTITION BY TRY_CAST(entry_key AS INTEGER), TRY_CAST(race_key AS INTEGER)
                                  ORDER BY patch_id DESC) AS rn
        FROM meta_patches
        WHERE action IN ('drop', 'set') AND regexp_full_match(entry_key, '[0-9]+')
              AND regexp_full_match(race_key, '[0-9]+'))
    WHERE rn = 1 AND election_id IN (SELECT election_id FROM elections)
), edited AS (
    SELECT coalesce(r.election_id, e.election_id) AS election_id, coalesce(r.contest_id, e.contest_id) AS contest_id,
           CASE WHEN e.action = 'set' THEN e.value ELSE r.contest_name END AS contest_name
    FROM races r FULL OUTER JOIN edits e ON r.election_id = e.election_id AND r.contest_id = e.contest_id
    WHERE coalesce(e.action, '') <> 'drop'
), titles AS (
    SELECT TRY_CAST(entry_key AS INTEGER) AS election_id, patch_id, value AS title FROM meta_patches
    WHERE action = 'move_title' AND regexp_full_match(entry_key, '[0-9]+') AND value IS NOT NULL
), matched AS (
    SELECT d.election_id, d.contest_id, arg_max(t.title, t.patch_id) AS title
    FROM edited d JOIN titles t ON t.election_id = d.election_id WHERE starts_with(d.contest_name, t.title)
    GROUP BY d.election_id, d.contest_id
)
SELECT d.election_id, d.contest_id,
       CASE WHEN m.title IS NOT NULL THEN substr(d.contest_name, length(m.title) + 2) || ' ' || m.title
            ELSE d.contest_name END AS contest_name
FROM edited d LEFT JOIN matched m ON m.election_id = d.election_id AND m.contest_id = d.contest_id
"""

# Reference SQL by job name.
REFERENCE_SQL = {
}

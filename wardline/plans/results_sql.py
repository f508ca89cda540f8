"""Reference SQL (DuckDB) for the results jobs, over the input tables as views.

Each constant states in plain SQL what one job returns, so the Spark plans
can be checked against an independent formulation on small folders. They
are not used by the jobs themselves.
"""

# Current lines, parsed cells, classified files and tall rows; every query
# below starts with these common table expressions.
RESULTS_BASE_CTE = r"""
WITH deliveries AS (
    SELECT path, delivery_id, max(received_at) AS received_at
    FROM contest_lines GROUP BY path, delivery_id
), latest AS (
    SELECT path, delivery_id, received_at FROM (
        SELECT *, row_number() OVER (PARTITION BY path ORDER BY received_at DESC, delivery_id DESC) AS rn
        FROM deliveries) WHERE rn = 1
), cur AS (
    SELECT DISTINCT c.path, c.line_no, c.delivery_id, c.received_at, c.line
    FROM contest_lines c JOIN latest l ON c.delivery_id = l.delivery_id
), parsed AS (
    SELECT *, list_transform(
        regexp_extract_all(line, '(?:^|,)("(?:[^"]|"")*(?:"|$)[^,]*|[^,]*)', 1),
        lambda x: CASE WHEN starts_with(x, '"')
                  THEN replace(regexp_replace(x, '^"((?:[^"]|"")*)"?', '\1'), '""', '"')
                  ELSE x END) AS cells
    FROM cur
), files AS (
    SELECT l.path, l.delivery_id,
           split_part(l.path, '/', 1) AS folder,
           CASE WHEN strpos(l.path, '/') > 0 THEN substr(l.path, strpos(l.path, '/') + 1) END AS file_name,
           h.cells AS header,
           (SELECT count(*) FROM cur c WHERE c.delivery_id = l.delivery_id) AS line_count,
           (SELECT count(*) FROM cur c WHERE c.delivery_id = l.delivery_id AND c.line_no <> 0) AS data_lines
    FROM latest l LEFT JOIN parsed h ON h.delivery_id = l.delivery_id AND h.line_no = 0
), found_files AS (
    SELECT *,
           coalesce(regexp_full_match(folder, '[0-9]+') AND ends_with(file_name, '.csv')
                    AND regexp_full_match(split_part(file_name, '.', 1), '[0-9]+'), false) AS found
    FROM files
), classed AS (
    SELECT *,
           TRY_CAST(folder AS INTEGER) AS election_id,
           TRY_CAST(split_part(file_name, '.', 1) AS INTEGER) AS contest_id,
           list_filter(list_transform(coalesce(header, []), lambda h, i: {'name': h, 'idx': i - 1}),
                       lambda o: NOT list_contains(['precinct_id', 'ward', 'precinct', 'total', 'registered',
                                               'ballots', 'turnout'], o.name)
                            AND NOT ends_with(o.name, 'Percent')) AS options,
           CASE WHEN data_lines = 0 THEN 'no rows'
                WHEN NOT list_contains(coalesce(header, []), 'precinct_id') THEN 'no precinct_id'
                WHEN len(list_distinct(header)) < len(header) THEN 'repeated column'
                WHEN list_contains(header, 'registered') AND list_contains(header, 'turnout') THEN NULL
                WHEN len(list_filter(header, lambda h: NOT list_contains(['precinct_id', 'ward', 'precinct', 'total',
                     'registered', 'ballots', 'turnout'], h) AND NOT ends_with(h, 'Percent'))) = 0
                     THEN 'no options' END AS reason
    FROM found_files WHERE found
), kinds AS (
    SELECT *, CASE WHEN reason IS NOT NULL THEN 'rejected'
                   WHEN list_contains(header, 'registered') AND list_contains(header, 'turnout') THEN 'turnout'
                   ELSE 'results' END AS kind
    FROM classed
), specs AS (
    SELECT k.path, k.delivery_id, k.election_id, k.contest_id, k.kind, k.header,
           unnest(CASE WHEN k.kind = 'results' THEN list_transform(k.options, lambda o, j: {
                      'option_position': j - 1, 'option_name': o.name, 'vote_idx': o.idx,
                      'percent_idx': list_position(k.header, o.name || ' Percent') - 1})
                  ELSE [{'option_position': 0, 'option_name': 'registered',
                         'vote_idx': list_position(k.header, 'registered') - 1, 'percent_idx': -1},
                        {'option_position': 1, 'option_name': 'ballots',
                         'vote_idx': list_position(k.header, 'ballots') - 1,
                         'percent_idx': list_position(k.header, 'turnout') - 1}] END) AS s
    FROM kinds k WHERE k.kind IN ('results', 'turnout')
), cellrows AS (
    SELECT s.path, s.delivery_id, s.election_id, s.contest_id, s.kind, p.line_no,
           s.s.option_position AS option_position, s.s.option_name AS option_name,
           CASE WHEN list_position(s.header, 'precinct_id') > 0 THEN p.cells[list_position(s.header, 'precinct_id')] END AS pid_cell,
           CASE WHEN list_position(s.header, 'ward') > 0 THEN p.cells[list_position(s.header, 'ward')] END AS ward_cell,
           CASE WHEN list_position(s.header, 'precinct') > 0 THEN p.cells[list_position(s.header, 'precinct')] END AS precinct_cell,
           CASE WHEN s.kind = 'results' AND list_position(s.header, 'total') > 0 THEN p.cells[list_position(s.header, 'total')] END AS total_cell,
           CASE WHEN s.s.vote_idx >= 0 THEN p.cells[s.s.vote_idx + 1] END AS vote_cell,
           CASE WHEN s.s.percent_idx >= 0 THEN p.cells[s.s.percent_idx + 1] END AS percent_cell,
           s.s.percent_idx >= 0 AS has_percent
    FROM specs s JOIN parsed p ON p.delivery_id = s.delivery_id AND p.line_no <> 0
), tall AS (
    SELECT path, delivery_id, election_id, contest_id, kind, line_no, option_position, option_name,
           nullif(pid_cell, '') AS precinct_id, nullif(ward_cell, '') AS ward, nullif(precinct_cell, '') AS precinct,
           CASE WHEN regexp_extract(coalesce(total_cell, ''), '([0-9]+)', 1) = '' THEN 0
                ELSE TRY_CAST(regexp_extract(total_cell, '([0-9]+)', 1) AS INTEGER) END AS total_votes,
           CASE WHEN regexp_extract(coalesce(vote_cell, ''), '([0-9]+)', 1) = '' THEN 0
                ELSE TRY_CAST(regexp_extract(vote_cell, '([0-9]+)', 1) AS INTEGER) END AS option_votes,
           coalesce(TRY_CAST(nullif(regexp_extract(coalesce(percent_cell, ''), '([0-9]+\.?[0-9]*)', 1), '') AS DOUBLE),
                    0.0) AS option_percent,
           has_percent
    FROM cellrows
), merged_meta AS (
    SELECT entry_key, source, entry_json FROM (
        SELECT *, row_number() OVER (PARTITION BY entry_key ORDER BY (source = 'manual') DESC) AS rn
        FROM (SELECT DISTINCT entry_key, source, entry_json FROM election_meta)) WHERE rn = 1
), elections AS (
    SELECT TRY_CAST(entry_key AS INTEGER) AS election_id,
           CASE WHEN json_type(entry_json, '$.year') IN ('BIGINT', 'UBIGINT')
                THEN TRY_CAST(json_extract(entry_json, '$.year') AS INTEGER) END AS year,
           json_extract_string(entry_json, '$.date') AS election_date,
           json_extract_string(entry_json, '$.label') AS label
    FROM merged_meta WHERE regexp_full_match(entry_key, '[0-9]+')
), races AS (
    SELECT election_id, TRY_CAST(k AS INTEGER) AS contest_id,
           json_extract_string(races_obj, '$."' || k || '"') AS contest_name
    FROM (SELECT TRY_CAST(entry_key AS INTEGER) AS election_id, json_extract(entry_json, '$.races') AS races_obj,
                 unnest(json_keys(entry_json, '$.races')) AS k
          FROM merged_meta
          WHERE regexp_full_match(entry_key, '[0-9]+') AND json_type(entry_json, '$.races') = 'OBJECT')
    WHERE regexp_full_match(k, '[0-9]+')
), results AS (
    SELECT t.*, e.year, e.election_date, r.contest_name
    FROM tall t JOIN elections e USING (election_id)
    LEFT JOIN races r ON r.election_id = t.election_id AND r.contest_id = t.contest_id
)
"""

CURRENT_FILE_VERSIONS_SQL = RESULTS_BASE_CTE + """
SELECT path, line_no, delivery_id, received_at, line FROM cur
"""

DISCOVER_CONTEST_FILES_SQL = RESULTS_BASE_CTE + """
SELECT path, found,
       CASE WHEN found THEN TRY_CAST(folder AS INTEGER) END AS election_id,
       CASE WHEN found THEN TRY_CAST(split_part(file_name, '.', 1) AS INTEGER) END AS contest_id,
       line_count
FROM found_files
"""

CONTEST_FILE_CLASSES_SQL = RESULTS_BASE_CTE + """
SELECT path, election_id, contest_id, kind, reason, CAST(len(options) AS INTEGER) AS option_count, data_lines
FROM kinds
"""

OPTION_ROWS_SQL = RESULTS_BASE_CTE + """
SELECT election_id, contest_id, line_no, option_position, option_name, precinct_id, ward, precinct,
       total_votes, option_votes, option_percent
FROM tall WHERE kind = 'results'
"""

TURNOUT_ROWS_SQL = RESULTS_BASE_CTE + """
SELECT election_id, contest_id, line_no, option_name, precinct_id, ward, precinct, total_votes, option_votes,
       option_percent
FROM tall WHERE kind = 'turnout'
"""

LOAD_ELECTION_RESULTS_SQL = RESULTS_BASE_CTE + """
SELECT row_number() OVER (ORDER BY election_id, contest_id, option_position, line_no, path) AS result_id,
       year, election_date, election_id, contest_id, contest_name, precinct_id, ward, precinct, total_votes,
       option_name, option_votes, option_percent
FROM results
"""

ELECTION_SUMMARY_SQL = RESULTS_BASE_CTE + """
SELECT year, election_date, count(DISTINCT contest_id) AS contest_count,
       count(DISTINCT precinct_id) AS precinct_count
FROM results GROUP BY year, election_date
"""

CONTEST_SUMMARY_SQL = RESULTS_BASE_CTE + """
SELECT contest_id, contest_name, year, election_date, count(DISTINCT precinct_id) AS precinct_count,
       CAST(sum(total_votes) AS BIGINT) AS total_votes
FROM results GROUP BY contest_id, contest_name, year, election_date
"""

CONTEST_SUMMARY_DEDUPED_SQL = RESULTS_BASE_CTE + """
, lines AS (
    SELECT DISTINCT contest_id, contest_name, year, election_date, election_id, line_no, total_votes, precinct_id
    FROM results)
SELECT contest_id, contest_name, year, election_date, count(DISTINCT precinct_id) AS precinct_count,
       CAST(sum(total_votes) AS BIGINT) AS total_votes
FROM lines GROUP BY contest_id, contest_name, year, election_date
"""

MAPPING_DATA_SQL = RESULTS_BASE_CTE + """
SELECT year, contest_id, contest_name, precinct_id, ward, precinct, option_name,
       CAST(sum(option_votes) AS BIGINT) AS total_option_votes,
       CAST(sum(total_votes) AS BIGINT) AS precinct_total_votes
FROM results GROUP BY year, contest_id, contest_name, precinct_id, ward, precinct, option_name
"""

LOAD_STATS_SQL = RESULTS_BASE_CTE + """
SELECT count(DISTINCT election_id) AS elections, count(DISTINCT contest_id) AS contests,
       count(*) AS result_rows
FROM results
"""

UNNAMED_CONTESTS_SQL = RESULTS_BASE_CTE + """
SELECT election_id, contest_id, count(*) AS result_rows FROM results WHERE contest_name IS NULL
GROUP BY election_id, contest_id
"""

ELECTION_TURNOUT_SQL = RESULTS_BASE_CTE + """
SELECT election_id, year, election_date,
       CAST(coalesce(sum(option_votes) FILTER (WHERE option_name = 'registered'), 0) AS BIGINT) AS registered,
       CAST(coalesce(sum(option_votes) FILTER (WHERE option_name = 'ballots'), 0) AS BIGINT) AS ballots,
       CASE WHEN coalesce(sum(option_votes) FILTER (WHERE option_name = 'registered'), 0) <> 0
            THEN 100.0 * coalesce(sum(option_votes) FILTER (WHERE option_name = 'ballots'), 0)
                 / sum(option_votes) FILTER (WHERE option_name = 'registered') END AS turnout,
       count(DISTINCT precinct_id) AS precincts
FROM results WHERE kind = 'turnout' GROUP BY election_id, year, election_date
"""

CONTEST_TOTALS_SQL = RESULTS_BASE_CTE + """
, totals AS (
    SELECT election_id, contest_id, max(contest_name) AS contest_name, option_name,
           CAST(sum(option_votes) AS BIGINT) AS votes, count(DISTINCT precinct_id) AS precincts
    FROM results WHERE kind = 'results' GROUP BY election_id, contest_id, option_name)
SELECT election_id, contest_id, contest_name, option_name, votes,
       CASE WHEN sum(votes) OVER (PARTITION BY election_id, contest_id) <> 0
            THEN 100.0 * votes / sum(votes) OVER (PARTITION BY election_id, contest_id) END AS share,
       precincts
FROM totals
"""

TOTAL_MISMATCHES_SQL = RESULTS_BASE_CTE + """
, lines AS (
    SELECT election_id, contest_id, path, line_no, max(precinct_id) AS precinct_id,
           max(total_votes) AS total_votes, CAST(sum(coalesce(option_votes, 0)) AS BIGINT) AS option_sum
    FROM tall WHERE kind = 'results' GROUP BY election_id, contest_id, path, line_no)
SELECT election_id, contest_id, line_no, precinct_id, total_votes, option_sum,
       CAST(total_votes - option_sum AS BIGINT) AS difference
FROM lines WHERE total_votes IS DISTINCT FROM option_sum
"""

UNLISTED_ELECTIONS_SQL = RESULTS_BASE_CTE + """
SELECT election_id, count(*) AS files,
       CAST(sum(data_lines * CASE WHEN kind = 'turnout' THEN 2 ELSE len(options) END) AS BIGINT) AS rows
FROM kinds WHERE kind IN ('results', 'turnout') AND election_id NOT IN (SELECT election_id FROM elections)
GROUP BY election_id
"""

METADATA_ELECTIONS_SQL = RESULTS_BASE_CTE + """
SELECT election_id, year, election_date, label FROM elections
"""

METADATA_RACES_SQL = RESULTS_BASE_CTE + """
SELECT election_id, contest_id, contest_name FROM races
"""

MERGE_MANUAL_ENTRIES_SQL = RESULTS_BASE_CTE + """
SELECT entry_key, source, entry_json FROM merged_meta
"""

CONTEST_ROWS_SQL = RESULTS_BASE_CTE + """
SELECT k.path, k.election_id, k.contest_id, p.line_no, k.header, p.cells
FROM kinds k JOIN parsed p ON p.delivery_id = k.delivery_id AND p.line_no <> 0
"""

_VOTE_CLEAN = ("CASE WHEN regexp_extract(coalesce({c}, ''), '([0-9]+)', 1) = '' THEN 0 "
               "ELSE TRY_CAST(regexp_extract({c}, '([0-9]+)', 1) AS INTEGER) END")
_PERCENT_CLEAN = ("coalesce(TRY_CAST(nullif(regexp_extract(coalesce({c}, ''), '([0-9]+\\.?[0-9]*)', 1), '') "
                  "AS DOUBLE), 0.0)")

CLEAN_VOTE_CELLS_SQL = RESULTS_BASE_CTE + """
, fields AS (
    SELECT k.path, k.delivery_id,
           unnest(list_filter([{'column_name': 'total', 'idx': list_position(k.header, 'total') - 1}],
                              lambda x: list_contains(k.header, 'total'))
                  || list_transform(k.options, lambda o: {'column_name': o.name, 'idx': o.idx})) AS f
    FROM kinds k WHERE k.kind = 'results'
), cells AS (
    SELECT f.path, p.line_no, f.f.column_name AS column_name, p.cells[f.f.idx + 1] AS raw
    FROM fields f JOIN parsed p ON p.delivery_id = f.delivery_id AND p.line_no <> 0)
SELECT path, line_no, column_name, raw, """ + _VOTE_CLEAN.format(c="raw") + """ AS clean FROM cells
"""

CLEAN_PERCENT_CELLS_SQL = RESULTS_BASE_CTE + """
, fields AS (
    SELECT k.path, k.delivery_id,
           unnest(list_filter(list_transform(k.header, lambda h, i: {'column_name': h, 'idx': i - 1}),
                              lambda o: ends_with(o.column_name, ' Percent'))) AS f
    FROM kinds k WHERE k.kind = 'results'
), cells AS (
    SELECT f.path, p.line_no, f.f.column_name AS column_name, p.cells[f.f.idx + 1] AS raw
    FROM fields f JOIN parsed p ON p.delivery_id = f.delivery_id AND p.line_no <> 0)
SELECT path, line_no, column_name, raw, """ + _PERCENT_CLEAN.format(c="raw") + """ AS clean FROM cells
"""

REPAIRED_CTE = RESULTS_BASE_CTE + """
, widths AS (
    SELECT delivery_id, len(cells) AS n, count(*) AS c FROM parsed WHERE line_no <> 0 GROUP BY delivery_id, n
), mode_width AS (
    SELECT delivery_id, n FROM (
        SELECT *, row_number() OVER (PARTITION BY delivery_id ORDER BY c DESC, n DESC) AS rn FROM widths)
    WHERE rn = 1
), repaired AS (
    SELECT f.path, f.delivery_id, CAST(len(coalesce(f.header, [])) AS INTEGER) AS width,
           CAST(m.n AS INTEGER) AS line_width, m.n = len(coalesce(f.header, [])) + 1 AS repaired,
           CASE WHEN m.n = len(coalesce(f.header, [])) + 1 THEN list_prepend('id', coalesce(f.header, []))
                ELSE coalesce(f.header, []) END AS new_header
    FROM files f JOIN mode_width m ON m.delivery_id = f.delivery_id
    WHERE ends_with(f.path, '.csv')
), keyed AS (
    SELECT *,
           coalesce(list_filter(new_header, lambda h: lower(h) = 'ward')[1],
                    list_filter(new_header, lambda h: contains(lower(h), 'ward'))[1]) AS ward_column,
           coalesce(list_filter(new_header, lambda h: lower(h) = 'precinct')[1],
                    list_filter(new_header, lambda h: h <> 'precinct_id' AND contains(lower(h), 'precinct'))[1])
               AS precinct_column
    FROM repaired
)
"""

REPAIRED_HEADERS_SQL = REPAIRED_CTE + """
SELECT path, width, line_width, repaired, new_header FROM repaired
"""

KEY_COLUMNS_SQL = REPAIRED_CTE + """
SELECT path, ward_column, precinct_column,
       CASE WHEN ward_column IS NOT NULL AND precinct_column IS NOT NULL THEN 'ok' ELSE 'missing key columns' END
           AS status
FROM keyed
"""

_WHOLE = "CASE WHEN regexp_full_match(trim({c}), '[+-]?[0-9]+') THEN TRY_CAST(trim({c}) AS INTEGER) END"

PRECINCT_KEYS_SQL = REPAIRED_CTE + """
, cells AS (
    SELECT k.path, p.line_no, p.cells[list_position(k.new_header, k.ward_column)] AS ward,
           p.cells[list_position(k.new_header, k.precinct_column)] AS precinct
    FROM keyed k JOIN parsed p ON p.delivery_id = k.delivery_id AND p.line_no <> 0
    WHERE k.ward_column IS NOT NULL AND k.precinct_column IS NOT NULL)
SELECT path, line_no, ward, precinct,
       CASE WHEN (""" + _WHOLE.format(c="ward") + """) IS NOT NULL AND (""" + _WHOLE.format(c="precinct") + """)
                 IS NOT NULL
            THEN printf('%02d%03d', """ + _WHOLE.format(c="ward") + """, """ + _WHOLE.format(c="precinct") + """)
       END AS precinct_id
FROM cells
"""

LEGACY_ID_COLUMNS_SQL = REPAIRED_CTE + """
SELECT path, CAST(f.position AS INTEGER) AS position, f.column_name FROM (
    SELECT path, unnest(list_filter(list_transform(new_header, lambda h, i: {'position': i - 1, 'column_name': h}),
                  lambda o: o.column_name <> 'precinct_id'
                            AND regexp_matches(o.column_name, '(?i)(^|[^a-z0-9])id([^a-z0-9]|$)'))) AS f
    FROM repaired)
"""

HEADER_CATALOG_SQL = RESULTS_BASE_CTE + """
SELECT header, count(*) AS files, CAST(sum(data_lines) AS BIGINT) AS data_lines, min(path) AS example_path
FROM classed GROUP BY header
"""

DUPLICATE_PRECINCT_LINES_SQL = RESULTS_BASE_CTE + """
, pids AS (
    SELECT k.path, p.line_no, p.cells[list_position(k.header, 'precinct_id')] AS precinct_id
    FROM kinds k JOIN parsed p ON p.delivery_id = k.delivery_id AND p.line_no <> 0
    WHERE k.kind IN ('results', 'turnout'))
SELECT path, precinct_id, count(*) AS line_count, list_sort(list(line_no)) AS line_nos
FROM pids WHERE precinct_id <> '' GROUP BY path, precinct_id HAVING count(*) >= 2
"""

WARD_RESULTS_SQL = RESULTS_BASE_CTE + """
SELECT election_id, contest_id, """ + _WHOLE.format(c="ward") + """ AS ward_number, option_name,
       CAST(sum(option_votes) AS BIGINT) AS votes, count(DISTINCT precinct_id) AS precincts,
       CAST(sum(total_votes) AS BIGINT) AS total_votes
FROM results WHERE kind = 'results' GROUP BY ALL
"""

WARD_TURNOUT_SQL = RESULTS_BASE_CTE + """
, sums AS (
    SELECT election_id, year, """ + _WHOLE.format(c="ward") + """ AS ward_number,
           CAST(coalesce(sum(option_votes) FILTER (WHERE option_name = 'registered'), 0) AS BIGINT) AS registered,
           CAST(coalesce(sum(option_votes) FILTER (WHERE option_name = 'ballots'), 0) AS BIGINT) AS ballots,
           count(DISTINCT precinct_id) AS precincts
    FROM results WHERE kind = 'turnout' GROUP BY ALL)
SELECT election_id, year, ward_number, registered, ballots,
       CASE WHEN registered <> 0 THEN 100.0 * ballots / registered END AS turnout, precincts
FROM sums
"""

CONTEST_DROPOFF_SQL = RESULTS_BASE_CTE + """
, cast_ballots AS (
    SELECT election_id, precinct_id, CAST(coalesce(sum(option_votes), 0) AS BIGINT) AS ballots
    FROM results WHERE kind = 'turnout' AND option_name = 'ballots' GROUP BY ALL
), lines AS (
    SELECT DISTINCT election_id, year, contest_id, contest_name, precinct_id, path, line_no, total_votes
    FROM results WHERE kind = 'results' AND precinct_id IS NOT NULL
        AND election_id IN (SELECT election_id FROM cast_ballots)
), votes AS (
    SELECT election_id, year, contest_id, contest_name, precinct_id,
           CAST(coalesce(sum(total_votes), 0) AS BIGINT) AS contest_votes
    FROM lines GROUP BY ALL)
SELECT election_id, year, contest_id, contest_name, precinct_id, contest_votes, ballots,
       ballots - contest_votes AS skipped,
       CASE WHEN ballots <> 0 THEN 100.0 * (ballots - contest_votes) / ballots END AS skipped_percent
FROM votes LEFT JOIN cast_ballots USING (election_id, precinct_id)
"""

CONTEST_LEADERS_SQL = CONTEST_TOTALS_SQL.replace("""SELECT election_id, contest_id, contest_name, option_name, votes,
       CASE WHEN""", """, shares AS (SELECT election_id, contest_id, contest_name, option_name, votes,
       CASE WHEN""").rstrip().rstrip("\\n") + """)
, ranked AS (
    SELECT *, row_number() OVER w AS rnk, lead(votes) OVER w AS next_votes,
           count(*) OVER (PARTITION BY election_id, contest_id) AS n_options
    FROM shares
    WINDOW w AS (PARTITION BY election_id, contest_id ORDER BY votes DESC NULLS LAST, option_name ASC))
SELECT election_id, contest_id, contest_name, option_name AS leader, votes AS leader_votes,
       CASE WHEN n_options = 1 THEN NULL WHEN votes IS NOT DISTINCT FROM next_votes THEN 0
            ELSE votes - next_votes END AS margin,
       n_options > 1 AND votes IS NOT DISTINCT FROM next_votes AS tied
FROM ranked WHERE rnk = 1
"""

PERCENT_MISMATCHES_SQL = RESULTS_BASE_CTE + """
, checked AS (
    SELECT election_id, contest_id, line_no, option_name, option_votes, total_votes, option_percent,
           CASE WHEN option_votes IS NULL THEN NULL
                WHEN coalesce(total_votes, 0) = 0 THEN 0.0
                ELSE round(100.0 * option_votes / total_votes, 2) END AS expected
    FROM tall WHERE kind = 'results' AND has_percent)
SELECT * FROM checked WHERE expected IS NULL OR abs(option_percent - expected) > 0.005
"""

OPTION_NAME_VARIANTS_SQL = RESULTS_BASE_CTE + """
, names AS (SELECT option_name, count(*) AS n FROM results GROUP BY option_name)
SELECT lower(regexp_replace(option_name, '^\\s+|\\s+$', '', 'g')) AS normal, list_sort(list(option_name)) AS variants,
       CAST(sum(n) AS BIGINT) AS rows
FROM names GROUP BY normal HAVING count(*) >= 2
"""

CONTEST_CATALOG_SQL = RESULTS_BASE_CTE + """
SELECT election_id, contest_id, max(contest_name) AS contest_name, max(year) AS year, max(kind) AS kind,
       list_transform(list_sort(list(DISTINCT {'p': option_position, 'n': option_name})), lambda x: x.n) AS options,
       count(DISTINCT precinct_id) AS precincts, count(*) AS result_rows
FROM results GROUP BY election_id, contest_id
"""

INGEST_REPORT_SQL = RESULTS_BASE_CTE + """
, folders AS (
    SELECT TRY_CAST(f.folder AS INTEGER) AS election_id,
           count(*) FILTER (WHERE ends_with(f.path, '.csv')) AS found,
           count(*) FILTER (WHERE k.kind IN ('results', 'turnout')) AS succeeded,
           count(*) FILTER (WHERE k.kind = 'rejected') AS failed,
           count(*) FILTER (WHERE ends_with(f.path, '.csv') AND NOT f.found) AS skipped
    FROM found_files f LEFT JOIN kinds k ON k.path = f.path
    WHERE regexp_full_match(f.folder, '[0-9]+') GROUP BY f.folder
), rows AS (
    SELECT election_id, count(*) AS result_rows,
           count(*) FILTER (WHERE kind = 'results' AND option_votes IS NULL)
           + count(*) FILTER (WHERE kind = 'results' AND option_position = 0 AND total_votes IS NULL) AS overflow_cells
    FROM results GROUP BY election_id)
SELECT f.election_id, f.found, f.succeeded, f.failed, f.skipped,
       CAST(coalesce(r.result_rows, 0) AS BIGINT) AS result_rows,
       CAST(coalesce(r.overflow_cells, 0) AS BIGINT) AS overflow_cells
FROM folders f JOIN elections e ON e.election_id = f.election_id
LEFT JOIN rows r ON r.election_id = f.election_id
"""

LATE_FILE_DELIVERIES_SQL = RESULTS_BASE_CTE + """
, days AS (
    SELECT election_id, TRY_CAST(printf('%s-%02d-%02d',
               CASE WHEN len(regexp_extract(election_date, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{2}|[0-9]{4})$', 3)) = 2
                    THEN '20' || regexp_extract(election_date, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{2}|[0-9]{4})$', 3)
                    ELSE regexp_extract(election_date, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{2}|[0-9]{4})$', 3) END,
               TRY_CAST(regexp_extract(election_date, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{2}|[0-9]{4})$', 1) AS INTEGER),
               TRY_CAST(regexp_extract(election_date, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{2}|[0-9]{4})$', 2) AS INTEGER))
           AS DATE) AS day
    FROM elections WHERE regexp_full_match(election_date, '[0-9]{1,2}/[0-9]{1,2}/([0-9]{2}|[0-9]{4})')
), log AS (
    SELECT path, count(DISTINCT delivery_id) AS deliveries, min(received_at) AS first_received,
           max(received_at) AS last_received
    FROM contest_lines GROUP BY path)
SELECT k.path, k.election_id, l.deliveries, l.first_received, l.last_received,
       CAST(date_diff('day', d.day, CAST(l.first_received AS DATE)) AS INTEGER) AS days_late,
       date_diff('day', d.day, CAST(l.first_received AS DATE)) > 30 AS late
FROM kinds k JOIN days d ON d.election_id = k.election_id AND d.day IS NOT NULL JOIN log l ON l.path = k.path
"""

REDELIVERED_LINE_CHANGES_SQL = """
WITH deliveries AS (
    SELECT path, delivery_id, max(received_at) AS received_at FROM contest_lines GROUP BY path, delivery_id
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY path ORDER BY received_at DESC, delivery_id DESC) AS rnk
    FROM deliveries
), lines AS (SELECT DISTINCT delivery_id, line_no, line FROM contest_lines
), cur AS (
    SELECT r.path, l.line_no, l.line FROM ranked r JOIN lines l USING (delivery_id)
    WHERE r.rnk = 1 AND r.path IN (SELECT path FROM ranked WHERE rnk = 2)
), prev AS (
    SELECT r.path, l.line_no, l.line FROM ranked r JOIN lines l USING (delivery_id) WHERE r.rnk = 2)
SELECT coalesce(p.path, c.path) AS path, coalesce(p.line_no, c.line_no) AS line_no, p.line AS previous_line,
       c.line AS current_line
FROM prev p FULL OUTER JOIN cur c ON p.path = c.path AND p.line_no = c.line_no
WHERE p.line IS DISTINCT FROM c.line
"""

METADATA_PROFILE_SQL = RESULTS_BASE_CTE + """
SELECT count(*) AS election_keys,
       coalesce(list_sort(list(DISTINCT y) FILTER (WHERE y IS NOT NULL)), []) AS years
FROM (SELECT CASE WHEN regexp_full_match(trim(json_extract_string(entry_json, '$.year')), '[0-9]+')
                  THEN TRY_CAST(trim(json_extract_string(entry_json, '$.year')) AS INTEGER) END AS y
      FROM merged_meta WHERE regexp_full_match(entry_key, '[0-9]+'))
"""

PARSED_ELECTION_LABELS_SQL = """
SELECT page_id, election_key,
       CASE WHEN regexp_full_match(string_split(label_text, ' ')[1], '[0-9]+')
            THEN TRY_CAST(string_split(label_text, ' ')[1] AS INTEGER) END AS year,
       string_split(label_text, ' ')[-1] AS election_date,
       replace(label_text, ' - ' || string_split(label_text, ' ')[-1], '') AS label
FROM result_pages
"""

ELECTION_VINTAGES_SQL = RESULTS_BASE_CTE + """
SELECT e.election_id, e.year, v.valid_from_year, v.file_path
FROM elections e LEFT JOIN boundary_vintages v
  ON v.valid_from_year <= e.year AND (v.valid_to_year IS NULL OR e.year <= v.valid_to_year)
"""

WARD_CONTEST_MARGINS_SQL = WARD_RESULTS_SQL.replace("""SELECT election_id, contest_id, """, """, wards AS (
SELECT election_id, contest_id, """, 1).rstrip() + """)
, ranked AS (
    SELECT *, row_number() OVER w AS rnk, lead(votes) OVER w AS next_votes,
           count(*) OVER (PARTITION BY election_id, contest_id, ward_number) AS n_options,
           sum(votes) OVER (PARTITION BY election_id, contest_id, ward_number) AS ward_votes
    FROM wards
    WINDOW w AS (PARTITION BY election_id, contest_id, ward_number ORDER BY votes DESC NULLS LAST, option_name))
SELECT election_id, contest_id, ward_number, option_name AS leader, votes AS leader_votes,
       CASE WHEN n_options = 1 THEN NULL ELSE votes - coalesce(next_votes, 0) END AS margin,
       CASE WHEN ward_votes <> 0 THEN 100.0 * votes / ward_votes END AS leader_share,
       n_options > 1 AND votes IS NOT DISTINCT FROM next_votes AS tied, precincts
FROM ranked WHERE rnk = 1
"""

REJECTED_CONTEST_FILES_SQL = RESULTS_BASE_CTE + """
SELECT path, election_id, contest_id, reason FROM kinds WHERE kind = 'rejected'
"""

# Reference SQL by job name.
REFERENCE_SQL = {
    "current_file_versions": CURRENT_FILE_VERSIONS_SQL,
    "discover_contest_files": DISCOVER_CONTEST_FILES_SQL,
    "contest_file_classes": CONTEST_FILE_CLASSES_SQL,
    "option_rows": OPTION_ROWS_SQL,
    "turnout_rows": TURNOUT_ROWS_SQL,
    "load_election_results": LOAD_ELECTION_RESULTS_SQL,
    "election_summary": ELECTION_SUMMARY_SQL,
    "contest_summary": CONTEST_SUMMARY_SQL,
    "contest_summary_deduped": CONTEST_SUMMARY_DEDUPED_SQL,
    "mapping_data": MAPPING_DATA_SQL,
    "load_stats": LOAD_STATS_SQL,
    "unnamed_contests": UNNAMED_CONTESTS_SQL,
    "election_turnout": ELECTION_TURNOUT_SQL,
    "contest_totals": CONTEST_TOTALS_SQL,
    "total_mismatches": TOTAL_MISMATCHES_SQL,
    "unlisted_elections": UNLISTED_ELECTIONS_SQL,
    "contest_rows": CONTEST_ROWS_SQL,
    "clean_vote_cells": CLEAN_VOTE_CELLS_SQL,
    "clean_percent_cells": CLEAN_PERCENT_CELLS_SQL,
    "repaired_headers": REPAIRED_HEADERS_SQL,
    "key_columns": KEY_COLUMNS_SQL,
    "precinct_keys": PRECINCT_KEYS_SQL,
    "legacy_id_columns": LEGACY_ID_COLUMNS_SQL,
    "header_catalog": HEADER_CATALOG_SQL,
    "duplicate_precinct_lines": DUPLICATE_PRECINCT_LINES_SQL,
    "ward_results": WARD_RESULTS_SQL,
    "ward_turnout": WARD_TURNOUT_SQL,
    "contest_leaders": CONTEST_LEADERS_SQL,
    "percent_mismatches": PERCENT_MISMATCHES_SQL,
    "option_name_variants": OPTION_NAME_VARIANTS_SQL,
    "contest_catalog": CONTEST_CATALOG_SQL,
    "ingest_report": INGEST_REPORT_SQL,
    "late_file_deliveries": LATE_FILE_DELIVERIES_SQL,
    "redelivered_line_changes": REDELIVERED_LINE_CHANGES_SQL,
    "election_vintages": ELECTION_VINTAGES_SQL,
    "contest_dropoff": CONTEST_DROPOFF_SQL,
    "ward_contest_margins": WARD_CONTEST_MARGINS_SQL,
    "rejected_contest_files": REJECTED_CONTEST_FILES_SQL,
}

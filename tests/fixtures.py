"""Small hand-made archive folders written as Parquet, for exact checks.

All values are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq

LINES_SCHEMA = pa.schema([("path", pa.string()), ("delivery_id", pa.int64()), ("received_at", pa.timestamp("us")),
                          ("line_no", pa.int32()), ("line", pa.string())])


def _write(folder: str, name: str, rows: list[dict], schema: pa.Schema) -> None:
    table = pa.Table.from_pylist(rows, schema=schema)
    pq.write_table(table, os.path.join(folder, f"{name}.parquet"))


def delivery(path: str, delivery_id: int, received: dt.datetime, text: str) -> list[dict]:
    """Lines of one delivered file; line 0 is the header."""
    return [{"path": path, "delivery_id": delivery_id, "received_at": received, "line_no": i, "line": line}
            for i, line in enumerate(text.strip("\n").split("\n"))]


RESULT_FILES = {
    "1/5.csv": """ward,precinct,total,Yes,Yes Percent,No,No Percent,precinct_id
1,2,32,29,90.63,3,9.38,01002
14,7,0,0,0.0,0,0.0,14007""",
    "1/6.csv": """ward,precinct,total,"Ana ""Red"" Q. Ruiz, Jr.","Ana ""Red"" Q. Ruiz, Jr. Percent",David Lee,precinct_id
1,2,1300,"1,234",94.92%,n/a,01002""",
    "2/0.csv": """ward,precinct,registered,ballots,turnout,precinct_id
1,2,200,50,25.0,01002""",
    "2/5.csv": """ward,precinct,total,YES,YES Percent,precinct_id
1,2,9,9,100.0,01002""",
    "1/7.csv": """ward,precinct,total,precinct_id
1,2,5,01002""",
    "1/8.csv": """ward,precinct,total,Yes,Yes Percent,precinct_id""",
    "1/9.csv": """ward,precinct,total,Yes,Yes Percent
1,2,3,3,100.0""",
    "1/notes.csv": """ward,precinct,total,Yes,Yes Percent,precinct_id
1,2,3,3,100.0,01002""",
    "9/1.csv": """ward,precinct,total,Yes,Yes Percent,precinct_id
1,2,3,3,100.0,01002""",
    "misc/1.csv": """ward,precinct,total,Yes,Yes Percent,precinct_id
1,2,3,3,100.0,01002""",
}

METADATA = {"1": {"year": 2018, "date": "3/20/2018", "races": {"5": "Library Levy", "7": "Clerk"}},
            "2": {"year": 2022, "date": "11/8/2022", "races": {"0": "Turnout", "5": "Park Bond"}},
            "note": {"year": "abc"}}


def results_archive(extra_lines: list[dict] | None = None) -> str:
    """A folder with the result files above, each delivered once, plus ``extra_lines``."""
    folder = tempfile.mkdtemp(prefix="wardline-fixture-")
    lines = []
    base = dt.datetime(2018, 3, 21, 12, 0, 0)
    for n, (path, text) in enumerate(sorted(RESULT_FILES.items()), start=1):
        lines += delivery(path, n, base + dt.timedelta(hours=n), text)
    lines += extra_lines or []
    _write(folder, "contest_lines", lines, LINES_SCHEMA)
    meta_schema = pa.schema([("entry_key", pa.string()), ("source", pa.string()), ("entry_json", pa.string())])
    _write(folder, "election_meta", [{"entry_key": k, "source": "scraped", "entry_json": json.dumps(v)}
                                     for k, v in METADATA.items()], meta_schema)
    return folder


FEATURE_SCHEMA = pa.schema([("file_path", pa.string()), ("feature_pos", pa.int32()), ("collection_type", pa.string()),
                            ("properties", pa.string()), ("geometry", pa.string())])
VINTAGE_SCHEMA = pa.schema([("file_path", pa.string()), ("valid_from_year", pa.int32()),
                            ("valid_to_year", pa.int32())])

SQUARE = '{"type": "Polygon", "coordinates": [[[0, 0], [1, 0], [1, 1.5], [0, 0]]]}'
HOLE = ('{"type": "Polygon", "coordinates": [[[0, 0], [4, 0], [4, 4], [0, 0]], '
        '[[1, 1], [2, 1], [2, 2], [1, 1]]]}')
MULTI = ('{"type": "MultiPolygon", "coordinates": [[[[0, 0], [1, 0], [1, 1], [0, 0]]], '
         '[[[5, 5], [6, 5], [6, 6], [5, 5]]]]}')


def boundary_archive() -> str:
    """Boundary files exercising padding, empty and zero IDs, duplicates and the ward+precinct ID."""
    folder = tempfile.mkdtemp(prefix="wardline-boundaries-")
    files = {
        "pad.geojson": [{"precinct_id": "1002"}, {"precinct_id": "1003"}, {"precinct_id": "14007"}],
        "nopad.geojson": [{"precinct_id": "1002"}, {"precinct_id": "14007"}, {"precinct_id": "14008"}],
        "repair.geojson": [{"precinct_id": "01002"}, {"precinct_id": ""}, {"precinct_id": "00000"},
                           {"precinct_id": "0"}, {"precinct_id": "01002"}, {"precinct_id": None}],
        "wardprecinct.geojson": [{"ward": 1, "precinct": 2}, {"ward": "2", "precinct": "2"}],
        "draft.geojson": [{"objectid": 1}],
    }
    shapes = [SQUARE, HOLE, MULTI]
    rows = []
    for path, props in files.items():
        for pos, p in enumerate(props):
            rows.append({"file_path": path, "feature_pos": pos, "collection_type": "FeatureCollection",
                         "properties": json.dumps(p), "geometry": shapes[pos % 3]})
    _write(folder, "boundary_features", rows, FEATURE_SCHEMA)
    _write(folder, "boundary_vintages", [
        {"file_path": "pad.geojson", "valid_from_year": 2010, "valid_to_year": 2013},
        {"file_path": "repair.geojson", "valid_from_year": 2014, "valid_to_year": 2021},
        {"file_path": "draft.geojson", "valid_from_year": 2022, "valid_to_year": None}], VINTAGE_SCHEMA)
    return folder

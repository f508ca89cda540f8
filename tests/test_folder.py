"""Archives read from files on disk. All files are made up for the tests."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from wardline.functions.geometry import json_object_as_text_map
from wardline.plans.folder import import_folder

SHAPE = {"type": "Polygon", "coordinates": [[[0, 0], [1, 0], [1, 1.5], [0, 0]]]}


@pytest.fixture
def archive(tmp_path):
    files = {
        "7/5.csv": "\ufeffward,precinct,total,Yes,Yes Percent,precinct_id\r\n1,2,9,7,77.8,01002\r\n\r\n",
        "7/6 é+.csv": "ward,precinct,total\n1,2,3",
        "7/8.csv": 'ward,precinct,total,"Ruiz, Ana","Ruiz, Ana Percent",precinct_id\n3,4,5,5,100.0,03004\n',
        "7/9.csv": "ward,precinct,total\n1,2,3\n",
        "misc/1.csv": "a\n", "maps/new.geojson": json.dumps({"type": "FeatureCollection", "features": [
            {"type": "Feature", "properties": {"precinct_id": "01002", "more": {"a": [1]}}, "geometry": SHAPE}]}),
        "maps/old.geojson": "{}",
        "meta/all.json": '\ufeff{"7": {"year": 2022, "date": "11/8/2022", "races": {"5": "Park Bond"}}}',
        "meta/broken.json": '{"7": {"year": 2022', "README.txt": "x",
    }
    for name, text in files.items():
        path = tmp_path / name
        path.parent.mkdir(exist_ok=True)
        path.write_bytes(text.encode())
    return str(tmp_path)


def test_import_attaches_boundaries_and_reports_files(spark, archive):
    vintages = spark.createDataFrame([("maps/new.geojson", 2020, None), ("maps/old.geojson", 2010, 2019)],
                                     "file_path string, valid_from_year int, valid_to_year int")
    found = import_folder(spark, archive, f"{archive}/meta/all.json", vintages)
    rows = {(r.contest_id, r.precinct_id): r for r in found.results.collect()}
    row = rows[5, "01002"]
    assert (row.option_votes, row.contest_name, row.year, row.valid_from_year) == (7, "Park Bond", 2022, 2020)
    assert row.geometry.startswith("POLYGON ((0 0, 1 0")
    assert set(rows) == {(5, "01002"), (5, None), (8, "03004")} and rows[8, "03004"].option_name == "Ruiz, Ana"
    assert {r.path for r in found.skipped_files.collect()} >= {"7/6 é+.csv", "misc/1.csv", "meta/all.json"}
    assert [tuple(r) for r in found.rejected_files.select("path", "reason").collect()] == [("7/9.csv", "no precinct_id")]


def test_property_maps_keep_nested_values_and_the_last_repeat(spark):
    docs = ['{"a": {"b": 1}, "c": 2}', '{"a": [1, {"x": "}"}], "n": 1.50, "s": "q\\"é", "z": null, "t": true}', '{"a": 1, "b": 2, "a": "3"}', "{}"]
    frame = spark.createDataFrame([(d,) for d in docs], "doc string").select(json_object_as_text_map(F.col("doc")).alias("m"))
    assert [r.m for r in frame.collect()] == [
        {"a": '{"b": 1}', "c": "2"}, {"a": '[1, {"x": "}"}]', "n": "1.50", "s": 'q"é', "z": None, "t": "true"}, {"b": "2", "a": "3"}, {}]

"""Boundary files with uniform precinct IDs. All features are made up for the tests."""

from __future__ import annotations

import json

from wardline.plans.boundaries import Boundaries
from wardline.plans.rekeyed_boundaries import rekey_boundary_files, rekey_features
from wardline.session import scratch_path

SHAPE = '{"type": "Polygon", "coordinates": [[[0, 0], [1.50, 0], [1, 1], [0, 0]]]}'
FEATURES = [
    ("a/mixed.geojson", 0, '{"Ward": 3, "PRECINCT": "7", "precinct_id": "old", "tags": {"x": [1, "}"]}}', SHAPE),
    ("a/mixed.geojson", 1, '{"precinct_id": "812", "name": "é \\"q\\""}', SHAPE),
    ("a/mixed.geojson", 2, '{"precinct_id": "", "ward": null, "precinct": 4}', None),
    ("a/mixed.geojson", 3, '{}', SHAPE),
    ("b c/upper.geojson", 0, '{"PRECINCT_ID": 4012}', SHAPE),
    ("b c/upper.geojson", 1, '{"PRECINCT_ID": "X-1"}', SHAPE),
    ("a/draft.geojson", 0, '{"label": "area"}', SHAPE),
]
SCHEMA = "file_path string, feature_pos int, properties string, geometry string"


def as_values(rows) -> dict:
    return {(r.file_path, r.feature_pos): (r.precinct_id, json.loads(r.properties), r.geometry and json.loads(r.geometry))
            for r in rows.collect()}


def test_every_feature_gets_a_uniform_id(spark):
    result = rekey_features(spark.createDataFrame(FEATURES, SCHEMA), scratch_path(spark, "rekey-test"))
    found = as_values(result.features)
    ids = ["03007", "00812", None, None, "04012", "X-1"]
    assert found == {(path, place): (own, {**json.loads(text), "precinct_id": own}, shape and json.loads(shape))
                     for (path, place, text, shape), own in zip(FEATURES, ids)}
    assert {tuple(r) for r in result.files.collect()} == {
        ("a/mixed.geojson", 4, 2, True), ("b c/upper.geojson", 2, 0, True), ("a/draft.geojson", 1, 1, False)}


def test_rekeyed_files_stay_as_they_are(spark, odd):
    once = rekey_boundary_files(spark, odd)
    again = rekey_features(once.drop("precinct_id"), scratch_path(spark, "rekey-test")).features
    assert as_values(once) == as_values(again)
    written = {path for path, _ in as_values(once)}
    source = Boundaries(spark, odd).raw_features().collect()
    assert len(as_values(once)) == sum(r.file_path in written for r in source) > 0

"""Boundary ID repair, WKT and the stored table on hand-made boundary files."""

from __future__ import annotations

import pytest

from tests import fixtures
from wardline.plans import boundaries


@pytest.fixture(scope="module")
def folder():
    return fixtures.boundary_archive()


def _ids(spark, folder):
    rows = boundaries.repaired_boundary_ids(spark, folder).collect()
    out = {}
    for r in sorted(rows, key=lambda r: (r.file_path, r.feature_pos)):
        out.setdefault(r.file_path, []).append((r.precinct_id, r.kept))
    return out


def test_padding_repair_and_dedup(spark, folder):
    ids = _ids(spark, folder)
    assert [i for i, _ in ids["pad.geojson"]] == ["01002", "01003", "14007"]
    assert [i for i, _ in ids["nopad.geojson"]] == ["1002", "14007", "14008"]
    assert ids["repair.geojson"] == [("01002", True), ("GEN001", True), ("ZERO001", True), ("ZERO002", True),
                                     ("01002", False), ("GEN002", True)]
    assert [i for i, _ in ids["wardprecinct.geojson"]] == ["01002", "02002"]
    assert "draft.geojson" not in ids


def test_id_fields_and_decisions(spark, folder):
    fields = {r.file_path: (r.id_field, r.status) for r in boundaries.boundary_id_fields(spark, folder).collect()}
    assert fields["wardprecinct.geojson"] == ("ward+precinct", "ok")
    assert fields["draft.geojson"] == (None, "rejected")
    pads = {r.file_path: (r.all_digits, r.modal_length, r.padded)
            for r in boundaries.boundary_pad_decisions(spark, folder).collect()}
    assert pads["pad.geojson"] == (True, 4, True)
    assert pads["nopad.geojson"] == (True, 5, False)
    assert pads["repair.geojson"][0] is False


def test_wkt(spark, folder):
    wkt = {(r.file_path, r.feature_pos): r.wkt for r in boundaries.boundary_wkt(spark, folder).collect()}
    assert wkt[("pad.geojson", 0)] == "POLYGON ((0 0, 1 0, 1 1.5, 0 0))"
    assert wkt[("pad.geojson", 1)] == "POLYGON ((0 0, 4 0, 4 4, 0 0), (1 1, 2 1, 2 2, 1 1))"
    assert wkt[("pad.geojson", 2)] == "MULTIPOLYGON (((0 0, 1 0, 1 1, 0 0)), ((5 5, 6 5, 6 6, 5 5)))"


def test_load_and_reload(spark, folder):
    stored = boundaries.load_precinct_boundaries(spark, folder).collect()
    by_vintage = {}
    for r in stored:
        by_vintage.setdefault(r.valid_from_year, []).append(r)
    assert sorted(by_vintage) == [2010, 2014]
    assert sorted(r.precinct_geometry_id for r in stored) == list(range(1, len(stored) + 1))
    assert len({(r.precinct_id, r.valid_from_year) for r in stored}) == len(stored)
    reloaded = boundaries.reload_boundary_vintage(spark, folder, 2014).collect()
    old = {r.precinct_id: r.precinct_geometry_id for r in stored if r.valid_from_year == 2014}
    new = {r.precinct_id: r.precinct_geometry_id for r in reloaded if r.valid_from_year == 2014}
    assert set(old) == set(new)
    assert min(new.values()) == len(stored) + 1
    assert {r.precinct_geometry_id for r in reloaded if r.valid_from_year == 2010} == \
        {r.precinct_geometry_id for r in stored if r.valid_from_year == 2010}


def test_always_pad_mode(spark, folder):
    bd = boundaries.Boundaries(spark, folder, pad_mode="always")
    ids = {(r.file_path, r.feature_pos): r.precinct_id for r in bd.repaired().collect()}
    assert [ids[("nopad.geojson", i)] for i in range(3)] == ["01002", "14007", "14008"]
    assert ids[("repair.geojson", 0)] == "01002"

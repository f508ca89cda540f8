"""Files that jobs write hold what they should when read again."""

from __future__ import annotations

import json
from pathlib import Path

from pyspark.sql import functions as F

from tests import fixtures
from wardline.functions.geometry import geojson_to_wkt, wkt_to_geojson
from wardline.plans import results
from wardline.plans.archive import Archive


def same_rows(found, wanted):
    found, wanted = found.persist(), wanted.persist()
    assert found.count() == wanted.count() > 0
    assert found.exceptAll(wanted).count() == 0 and wanted.exceptAll(found).count() == 0


def test_wkt_turns_back_into_geojson(spark):
    shapes = [fixtures.SQUARE, fixtures.HOLE, fixtures.MULTI, '{"type": "Polygon", "coordinates": [[[1.50, -2e-7, 3], [0, 1, 2], [1, 1, 1]]]}']
    frame = spark.createDataFrame([(s,) for s in shapes], "shape string")
    back = frame.select(wkt_to_geojson(geojson_to_wkt(F.col("shape"))).alias("back")).collect()
    assert [json.loads(r.back) for r in back] == [json.loads(s) for s in shapes]
    assert spark.createDataFrame([("POINT (1 1)",)], "w string").select(wkt_to_geojson(F.col("w"))).first()[0] is None

"""Column functions on single values, including odd cells."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from wardline.functions import geometry, text
from wardline.operators import contest_files
from wardline.operators import metadata as md


def one(spark, expr, value, schema="x string"):
    return spark.createDataFrame([(value,)], schema).select(expr(F.col("x")).alias("y")).first().y


@pytest.mark.parametrize("raw, clean", [("1,234", 1), ("-5", 5), ("12.7", 12), ("n/a", 0), (None, 0),
                                        ("9999999999", None), (" 17 ", 17), ("", 0), (".5", 5), ("-.5", 5), ("+7", 7), ("-0", 0),
                                        ("007", 7), ("12.", 12), ("1e3", 1), ("3 4", 3)])
def test_vote_digit_rule(spark, raw, clean):
    assert one(spark, text.clean_vote_count, raw) == clean


@pytest.mark.parametrize("raw, clean", [("94.92%", 94.92), (" 12.5", 12.5), (".5", 5.0), ("7.", 7.0),
                                        (None, 0.0), ("n/a", 0.0)])
def test_percent_rule(spark, raw, clean):
    assert one(spark, text.clean_percent, raw) == clean


@pytest.mark.parametrize("raw, number", [("12", 12), ("012", 12), (" 7\u0085", 7), ("7\u0085", 7), ("7\n", 7), ("-3", -3), ("7.0", None),
                                         ("", None), (None, None), ("2147483648", None), ("0000000012", 12)])
def test_whole_number_rule(spark, raw, number):
    assert one(spark, text.whole_number, raw) == number


@pytest.mark.parametrize("line, fields", [
    ("a,,b", ["a", "", "b"]),
    ("a,", ["a", ""]),
    ('1,2,1300,"1,234",94.92%,n/a,01002', ["1", "2", "1300", "1,234", "94.92%", "n/a", "01002"]),
    ('"Ana ""Red"" Q. Ruiz, Jr.",x', ['Ana "Red" Q. Ruiz, Jr.', "x"]),
    (" 12 ,Zoë", [" 12 ", "Zoë"]),
    (',12,"1,234",5', ["", "12", "1,234", "5"]),
    (',"x,y",z', ["", "x,y", "z"]),
    ('a,"b,c', ["a", "b,c"]),
    ('"' + "long, " * 20_000 + '",z', ["long, " * 20_000, "z"]),
])
def test_csv_fields(spark, line, fields):
    assert one(spark, text.split_csv_line, line) == fields


def test_csv_round_trip(spark):
    cells = ['Ana "Red" Q. Ruiz, Jr.', "", "plain", "a,b"]
    df = spark.createDataFrame([(cells,)], "c array<string>")
    line = df.select(text.join_csv_line(F.col("c")).alias("l")).first().l
    assert one(spark, text.split_csv_line, line) == cells


@pytest.mark.parametrize("ward, precinct, key", [("1", "2", "01002"), ("123", "4", "123004"), (None, "4", None),
                                                 (" 7", "07", "07007"), ("", "1", None), ("x", "1", None)])
def test_precinct_key(spark, ward, precinct, key):
    df = spark.createDataFrame([(ward, precinct)], "w string, p string")
    assert df.select(text.precinct_key(F.col("w"), F.col("p")).alias("k")).first().k == key


def test_party_suffix_and_labels(spark):
    assert one(spark, md.strip_party_suffix, "Governor - DEM") == "Governor "
    assert one(spark, md.strip_party_suffix, "Governor - GRN") == "Governor - GRN"
    parts = md.parse_label(F.col("x"))
    row = spark.createDataFrame([("2030 Primary - Blue - 3/5/30",)], "x string").select(
        *[c.alias(n) for n, c in parts.items()]).first()
    assert (row.year, row.election_date, row.label) == (2030, "3/5/30", "2030 Primary - Blue")


def test_race_options(spark):
    # A stored result page made up for the test.
    html = ('<select id="election"><option value="9">Other</option></select>'
            '<select name="race" id="race"><option value=" ">All</option>'
            '<option value="5">Parks &amp; Rec - REP</option>'
            '<option value="6">Judge\n  (vote for one)</option><option value="5">Park Bond</option></select>')
    pages = spark.createDataFrame([(1, "7", html)], "page_id long, election_key string, html string")
    got = {r.race_key: r.race_name for r in md.race_options(pages).collect()}
    assert got == {"0": "All", "5": "Park Bond", "6": "Judge"}


def test_properties_keep_number_text(spark):
    props = '{"a": 1002, "b": 652279.173, "c": 1.50, "d": "x \\"y\\"", "e": null, "f": true}'
    got = one(spark, geometry.json_object_as_text_map, props)
    assert got == {"a": "1002", "b": "652279.173", "c": "1.50", "d": 'x "y"', "e": None, "f": "true"}


@pytest.mark.parametrize("wkt, kind, rings, points", [
    ("POLYGON ((0 0, 1 0, 1 1, 0 0))", "POLYGON", 1, 4),
    ("multipolygon (((0 0, 1 0, 1 1, 0 0)), ((5 5, 6 5, 6 6, 5 5), (5.2 5.2, 5.4 5.2, 5.4 5.4, 5.2 5.2)))",
     "MULTIPOLYGON", 3, 12),
    ("POLYGON EMPTY", None, None, None),
    ("POINT (1 2)", None, None, None),
])
def test_parse_wkt(spark, wkt, kind, rings, points):
    parsed = geometry.parse_wkt(F.col("x"))
    row = spark.createDataFrame([(wkt,)], "x string").select(
        parsed["kind"].alias("kind"), F.size(F.flatten(parsed["polygons"])).alias("rings"),
        F.size(F.flatten(F.flatten(parsed["polygons"]))).alias("points")).first()
    assert row.kind == kind
    if kind:
        assert (row.rings, row.points) == (rings, points)


def test_legacy_id_rules(spark):
    from wardline.operators.contest_files import legacy_id_positions
    header = ["id", "ID", "row_id", "precinct_id", "David Lee", "Idris", "old_id"]
    df = spark.createDataFrame([(header,)], "h array<string>")
    word = [o.column_name for o in df.select(legacy_id_positions(F.col("h")).alias("x")).first().x]
    loose = [o.column_name for o in df.select(legacy_id_positions(F.col("h"), "substring").alias("x")).first().x]
    assert word == ["id", "ID", "row_id", "old_id"]
    assert loose == ["id", "ID", "row_id", "David Lee", "Idris", "old_id"]


@pytest.mark.parametrize("cell", ["\t7", "7\u00a0", " 07 "])
def test_whole_number_ignores_all_white_space(spark, cell):
    assert one(spark, text.whole_number, cell) == 7


def test_long_json_property(spark):
    value = "x" * 100_000
    doc = '{"a": "' + value + '", "b": 1.50}'
    assert one(spark, geometry.json_object_as_text_map, doc) == {"a": value, "b": "1.50"}


def test_legacy_id_columns_respect_accented_letters(spark):
    header = ["id", "row_id", "Idígoras", "Ana Idé", "David", "precinct_id", "old.ID"]
    found = one(spark, contest_files.legacy_id_positions, header, "x array<string>")
    assert [column.column_name for column in found] == ["id", "row_id", "old.ID"]

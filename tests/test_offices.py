"""Offices followed through elections. All contests are made up for the tests."""

from __future__ import annotations

import datetime as dt

from wardline.operators.views import office_history
from wardline.plans import views


def test_office_history(spark):
    leaders = spark.createDataFrame(
        [(1, 5, "Alderperson 5th Ward - DEM", "Ana", 9), (1, 6, "5th Ward, ALDERPERSON", "Bo", 3), (2, 1, "5th ward alderperson ", "Cy", 4),
         (3, 1, "Alderperson 5th Ward", "Di", 2), (4, 1, "Mayor", "Ed", 1), (4, 2, None, "Fy", 1), (2, 7, "Ward Ward Élu - GRN ", "Gi", 1)],
        "election_id int, contest_id int, contest_name string, leader string, leader_votes long")
    days = spark.createDataFrame([(1, dt.date(2018, 1, 2)), (2, dt.date(2020, 1, 2)), (3, None)], "election_id int, election_date date")
    found = {(r.election_id, r.contest_id): tuple(r)[0:1] + tuple(r)[3:] for r in office_history(leaders, days).collect()}
    ward = "5th alderperson ward"
    assert found == {
        (1, 5): (ward, dt.date(2018, 1, 2), "Ana", 9, None, None), (1, 6): (ward, dt.date(2018, 1, 2), "Bo", 3, None, None),
        (2, 1): (ward, dt.date(2020, 1, 2), "Cy", 4, dt.date(2018, 1, 2), ["Ana", "Bo"]),
        (3, 1): (ward, None, "Di", 2, None, None), (4, 1): ("mayor", None, "Ed", 1, None, None),
        (2, 7): ("ward ward élu", dt.date(2020, 1, 2), "Gi", 1, None, None)}


def test_every_named_contest_has_an_office(spark, odd):
    named = views.contest_leaders(spark, odd).where("contest_name is not null")
    assert views.office_history(spark, odd).count() == named.count() > 0

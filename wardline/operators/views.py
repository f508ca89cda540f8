"""Summaries, map-ready aggregates and checks over the tall results rows.

All inputs are rows shaped like ``Archive.result_rows``. Each aggregate is
a ``groupBy`` that Spark splits into a partial, map-side step and a final
step, so a hot election or contest only shrinks before it is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardline.functions.text import whole_number
from wardline.operators.contest_files import RESULTS, TURNOUT
from wardline.functions.text import strip_space


def _distinct_precincts() -> Column:
    return F.count_distinct("precinct_id").alias("precinct_count")


def election_summary(rows: DataFrame) -> DataFrame:
    """Distinct contest IDs and precincts per (year, election_date).

    Elections on the same year and date text merge, and a contest ID reused
    by two merged elections counts once.
    """
    return (rows.groupBy("year", "election_date")
            .agg(F.count_distinct("contest_id").alias("contest_count"), _distinct_precincts())
            .orderBy(F.col("year").asc_nulls_last(), F.col("election_date").asc_nulls_last()))


def contest_summary(rows: DataFrame, dedupe_totals: bool = False) -> DataFrame:
    """Precincts reporting and summed totals per (contest_id, contest_name, year, election_date).

    By default each precinct total counts once per option row, as in the
    archive's view; ``dedupe_totals`` counts each source line once.
    """
    keys = ["contest_id", "contest_name", "year", "election_date"]
    if dedupe_totals:
        lines = (rows.groupBy(*keys, "election_id", "path", "line_no")
                 .agg(F.max("total_votes").alias("total_votes"), F.max("precinct_id").alias("precinct_id")))
        grouped = lines.groupBy(*keys)
    else:
        grouped = rows.groupBy(*keys)
    return (grouped.agg(_distinct_precincts(), F.sum("total_votes").cast("bigint").alias("total_votes"))
            .orderBy(F.col("year").asc_nulls_last(), F.col("contest_id").asc_nulls_last()))


def mapping_ranges() -> list[Column]:
    """The order of ``mapping_data`` before the option. Rows in partitions of this order are summed and sorted in place."""
    return [F.col(c).asc_nulls_last() for c in ["year", "contest_id", "precinct_id"]]


def mapping_data(rows: DataFrame) -> DataFrame:
    """Summed option votes and precinct totals per year, contest, precinct and option."""
    keys = ["year", "contest_id", "contest_name", "precinct_id", "ward", "precinct", "option_name"]
    return (rows.groupBy(*keys)
            .agg(F.sum("option_votes").cast("bigint").alias("total_option_votes"),
                 F.sum("total_votes").cast("bigint").alias("precinct_total_votes"))
            .orderBy(*mapping_ranges(), F.col("option_name").asc_nulls_last()))


def load_stats(rows: DataFrame) -> DataFrame:
    """Distinct elections, distinct contest IDs (ignoring the election) and rows."""
    return rows.agg(F.count_distinct("election_id").alias("elections"),
                    F.count_distinct("contest_id").alias("contests"),
                    F.count(F.lit(1)).alias("result_rows"))


def unnamed_contests(rows: DataFrame) -> DataFrame:
    """Loaded contests whose name is missing from the metadata, with their row counts."""
    return (rows.where(F.col("contest_name").isNull())
            .groupBy("election_id", "contest_id").agg(F.count(F.lit(1)).alias("result_rows")))


def _turnout_sums(rows: DataFrame, keys: list[str]) -> DataFrame:
    registered = F.sum(F.when(F.col("option_name") == "registered", F.col("option_votes"))).cast("bigint")
    ballots = F.sum(F.when(F.col("option_name") == "ballots", F.col("option_votes"))).cast("bigint")
    sums = (rows.where(F.col("kind") == TURNOUT)
            .groupBy(*keys)
            .agg(F.coalesce(registered, F.lit(0)).alias("registered"),
                 F.coalesce(ballots, F.lit(0)).alias("ballots"),
                 F.count_distinct("precinct_id").alias("precincts")))
    turnout = F.when(F.col("registered") != 0, 100.0 * F.col("ballots") / F.col("registered"))
    return sums.withColumn("turnout", turnout)


def election_turnout(rows: DataFrame) -> DataFrame:
    """City-wide registered voters, ballots and turnout per election."""
    return _turnout_sums(rows, ["election_id", "year", "election_date"]).select(
        "election_id", "year", "election_date", "registered", "ballots", "turnout", "precincts")


def ward_number(ward: Column | None = None) -> Column:
    """The ward cell as a whole number ('07' and '7' are ward 7), NULL if not one."""
    return whole_number(F.col("ward") if ward is None else ward)


def ward_turnout(rows: DataFrame) -> DataFrame:
    """Registered voters, ballots and turnout per election and ward."""
    return _turnout_sums(rows.withColumn("ward_number", ward_number()),
                         ["election_id", "year", "ward_number"]).select(
        "election_id", "year", "ward_number", "registered", "ballots", "turnout", "precincts")


def contest_catalog(rows: DataFrame) -> DataFrame:
    """Per loaded contest: name, year, kind, options in header order, precincts and rows."""
    options = F.transform(F.array_sort(F.collect_set(F.struct("option_position", "option_name"))),
                          lambda o: o["option_name"])
    return (rows.groupBy("election_id", "contest_id")
            .agg(F.max("contest_name").alias("contest_name"), F.max("year").alias("year"),
                 F.max("kind").alias("kind"), options.alias("options"),
                 F.count_distinct("precinct_id").alias("precincts"),
                 F.count(F.lit(1)).alias("result_rows")))


def contest_totals(rows: DataFrame) -> DataFrame:
    """City-wide votes per option of each contest, with the option's share of all option votes."""
    totals = (rows.where(F.col("kind") == RESULTS)
              .groupBy("election_id", "contest_id", "option_name")
              .agg(F.max("contest_name").alias("contest_name"),
                   F.sum("option_votes").cast("bigint").alias("votes"),
                   F.count_distinct("precinct_id").alias("precincts")))
    contest_votes = F.sum("votes").over(Window.partitionBy("election_id", "contest_id"))
    share = F.when(contest_votes != 0, 100.0 * F.col("votes") / contest_votes)
    return totals.select("election_id", "contest_id", "contest_name", "option_name", "votes",
                         share.alias("share"), "precincts")


def contest_leaders(totals: DataFrame) -> DataFrame:
    """The leading option of each contest and its margin over the runner-up.

    Ties go to the smaller option name in binary order and set ``tied``;
    the margin is 0 when tied and NULL with one option.
    """
    w = Window.partitionBy("election_id", "contest_id").orderBy(
        F.col("votes").desc_nulls_last(), F.col("option_name").asc())
    ranked = (totals.withColumn("rank", F.row_number().over(w))
              .withColumn("next_votes", F.lead("votes").over(w))
              .withColumn("options", F.count(F.lit(1)).over(Window.partitionBy("election_id", "contest_id"))))
    tied = (F.col("options") > 1) & F.col("votes").eqNullSafe(F.col("next_votes"))
    margin = F.when(F.col("options") == 1, F.lit(None).cast("bigint")).when(tied, F.lit(0).cast("bigint")) \
        .otherwise(F.col("votes") - F.col("next_votes"))
    return (ranked.where(F.col("rank") == 1)
            .select("election_id", "contest_id", "contest_name", F.col("option_name").alias("leader"),
                    F.col("votes").alias("leader_votes"), margin.alias("margin"), tied.alias("tied")))


def ward_margins(ward_totals: DataFrame) -> DataFrame:
    """The leading option per contest and ward, with its margin and share of the ward's option votes.

    ``ward_totals`` is ``ward_results``. Ties go to the smaller option name
    and set ``tied``; the margin is NULL with one option.
    """
    keys = ["election_id", "contest_id", "ward_number"]
    w = Window.partitionBy(*keys).orderBy(F.col("votes").desc_nulls_last(), F.col("option_name").asc())
    in_ward = Window.partitionBy(*keys)
    ranked = (ward_totals.withColumns({"rank": F.row_number().over(w), "next_votes": F.lead("votes").over(w),
                                       "options": F.count(F.lit(1)).over(in_ward),
                                       "ward_votes": F.sum("votes").over(in_ward)}))
    tied = (F.col("options") > 1) & F.col("votes").eqNullSafe(F.col("next_votes"))
    margin = F.when(F.col("options") == 1, F.lit(None).cast("bigint")).otherwise(
        F.col("votes") - F.coalesce(F.col("next_votes"), F.lit(0)))
    share = F.when(F.col("ward_votes") != 0, 100.0 * F.col("votes") / F.col("ward_votes"))
    return (ranked.where(F.col("rank") == 1)
            .select(*keys, F.col("option_name").alias("leader"), F.col("votes").alias("leader_votes"),
                    margin.alias("margin"), share.alias("leader_share"), tied.alias("tied"), "precincts"))


def ward_results(rows: DataFrame) -> DataFrame:
    """Votes per election, contest, ward and option, with ward totals counted once per line."""
    return (rows.where(F.col("kind") == RESULTS)
            .withColumn("ward_number", ward_number())
            .groupBy("election_id", "contest_id", "ward_number", "option_name")
            .agg(F.sum("option_votes").cast("bigint").alias("votes"),
                 F.count_distinct("precinct_id").alias("precincts"),
                 F.sum("total_votes").cast("bigint").alias("total_votes")))


def option_name_variants(rows: DataFrame) -> DataFrame:
    """Option names that differ only by letter case or surrounding white space."""
    names = rows.groupBy("option_name").agg(F.count(F.lit(1)).alias("rows"))
    return (names.withColumn("normal", F.lower(strip_space(F.col("option_name"))))
            .groupBy("normal")
            .agg(F.sort_array(F.collect_list("option_name")).alias("variants"),
                 F.sum("rows").cast("bigint").alias("rows"))
            .where(F.size("variants") >= 2))


def worked_out(rows: DataFrame, keep: list[str], *columns: Column) -> DataFrame:
    """Add columns that are worked out once per row.

    The planner copies a plain column's expression into every place that uses
    it, also into filters, but not through a generator.
    """
    return rows.select(*keep, F.inline(F.array(F.struct(*columns))))


def percent_mismatches(option_rows: DataFrame) -> DataFrame:
    """Option cells whose percentage is not votes over total rounded half up to 2 places.

    ``option_rows`` need ``has_percent``, true when the file has a Percent
    column for the option.
    """
    votes = F.col("option_votes").cast("decimal(12,0)")
    total = F.col("total_votes").cast("decimal(12,0)")
    exact = F.round(votes * 100 / total, 2).cast("double")
    expected = (F.when(F.col("option_votes").isNull(), F.lit(None).cast("double"))
                .when(F.coalesce(F.col("total_votes"), F.lit(0)) == 0, F.lit(0.0))
                .otherwise(exact))
    keys = ["election_id", "contest_id", "line_no", "option_name", "total_votes"]
    cells = worked_out(option_rows.where("has_percent"), keys, F.col("option_votes"), F.col("option_percent"))
    return (worked_out(cells, [*keys, "option_votes", "option_percent"], expected.alias("expected"))
            .where(F.col("expected").isNull() | (F.abs(F.col("option_percent") - F.col("expected")) > 0.005))
            .select("election_id", "contest_id", "line_no", "option_name", "option_votes", "total_votes",
                    "option_percent", "expected"))


def total_mismatches(option_rows: DataFrame) -> DataFrame:
    """Precinct lines whose option votes do not add up to the precinct total."""
    lines = (option_rows.groupBy("election_id", "contest_id", "path", "line_no")
             .agg(F.max("precinct_id").alias("precinct_id"), F.max("total_votes").alias("total_votes"),
                  F.sum(F.coalesce(F.col("option_votes"), F.lit(0))).cast("bigint").alias("option_sum")))
    return (lines.where(~F.col("total_votes").cast("bigint").eqNullSafe(F.col("option_sum")))
            .select("election_id", "contest_id", "line_no", "precinct_id", "total_votes", "option_sum",
                    (F.col("total_votes") - F.col("option_sum")).cast("bigint").alias("difference")))


def contest_dropoff(rows: DataFrame) -> DataFrame:
    """Per precinct and contest of elections with turnout files: votes counted, ballots cast and the gap.

    A line's total counts once, not once per option. ``ballots`` is NULL where
    the turnout files don't have the precinct.
    """
    in_precinct = rows.where(F.col("precinct_id").isNotNull())
    lines = in_precinct.where((F.col("kind") == RESULTS) & (F.col("option_position") == 0))
    votes = (lines.groupBy("election_id", "contest_id", "precinct_id")
             .agg(F.max("year").alias("year"), F.max("contest_name").alias("contest_name"),
                  F.coalesce(F.sum("total_votes"), F.lit(0)).cast("bigint").alias("contest_votes")))
    turnout = rows.where(F.col("kind") == TURNOUT)
    ballots = (turnout.where((F.col("option_name") == "ballots") & F.col("precinct_id").isNotNull())
               .groupBy("election_id", "precinct_id")
               .agg(F.coalesce(F.sum("option_votes"), F.lit(0)).cast("bigint").alias("ballots")))
    skipped = F.col("ballots") - F.col("contest_votes")
    return (votes.join(turnout.select("election_id").distinct(), "election_id", "left_semi")
            .join(ballots, ["election_id", "precinct_id"], "left")
            .select("election_id", "year", "contest_id", "contest_name", "precinct_id", "contest_votes", "ballots",
                    skipped.alias("skipped"), F.when(F.col("ballots") != 0, 100.0 * skipped / F.col("ballots")).alias("skipped_percent")))


def office_words(contest_name: Column) -> Column:
    """What an office is called, whatever the order of words, case, punctuation and party mark."""
    name = F.regexp_replace(contest_name, r"-\s*(DEM|REP|LIB|GRN)\s*$", "")
    return F.array_join(F.array_sort(F.regexp_extract_all(F.lower(name), F.lit(r"[\p{L}\p{M}\p{Nd}]+"), F.lit(0))), " ")


def office_history(leaders: DataFrame, days: DataFrame) -> DataFrame:
    """Each named contest's office and leader, with the leaders of the office's previous contests.

    ``leaders`` is ``contest_leaders``; ``days`` has ``election_id`` and
    ``election_date``. Contests without a readable date have no previous ones
    and are none.
    """
    contests = (leaders.where(F.col("contest_name").isNotNull()).join(days, "election_id", "left")
                .withColumn("office", office_words(F.col("contest_name"))))
    held = F.struct("election_id", "contest_id", "leader")
    by_day = (contests.where(F.col("election_date").isNotNull()).groupBy("office", "election_date")
              .agg(F.array_sort(F.collect_list(held))["leader"].alias("leaders")))
    earlier = Window.partitionBy("office").orderBy("election_date")
    previous = by_day.select("office", "election_date", F.lag("election_date").over(earlier).alias("previous_date"),
                             F.lag("leaders").over(earlier).alias("previous_leaders"))
    return contests.join(previous, ["office", "election_date"], "left").select(
        "office", "election_id", "contest_id", "election_date", "leader", F.col("leader_votes").alias("votes"),
        "previous_date", "previous_leaders")

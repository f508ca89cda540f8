"""Views, summaries and ingest reports over the results load.

The aggregates read the unnumbered result rows: they give the same groups
as the written table and skip the sort that numbering needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardline.functions.text import digits_to_int, is_ascii_digits
from wardline.operators import contest_files as cf
from wardline.operators import views as v
from wardline.plans.archive import Archive
from wardline.plans.results import unlisted_election_report
from wardline.sources.deliveries import delivery_log, unique_lines


def election_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct contest IDs and precincts per election year and date."""
    return v.election_summary(Archive(spark, tables_dir).result_rows())


def contest_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Precincts and summed totals per contest, a total counting once per option row."""
    return v.contest_summary(Archive(spark, tables_dir).result_rows())


def contest_summary_deduped(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Contest summary counting each precinct line's total once."""
    return v.contest_summary(Archive(spark, tables_dir).result_rows(), dedupe_totals=True)


def mapping_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Map-ready votes per year, contest, precinct and option."""
    return v.mapping_data(Archive(spark, tables_dir).result_rows(ranges=v.mapping_ranges()))


def load_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct elections, distinct contest IDs and rows of the results load."""
    return v.load_stats(Archive(spark, tables_dir).result_rows())


def unnamed_contests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loaded contests without a name in the metadata races."""
    return v.unnamed_contests(Archive(spark, tables_dir).result_rows())


def unlisted_elections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Elections with loadable files but no metadata entry."""
    return unlisted_election_report(Archive(spark, tables_dir))


def election_turnout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """City-wide turnout per election from the turnout files."""
    return v.election_turnout(Archive(spark, tables_dir).result_rows())


def ward_turnout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Turnout per election and ward from the turnout files."""
    return v.ward_turnout(Archive(spark, tables_dir).result_rows())


def contest_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loaded contests with kind, options in header order, precincts and rows."""
    return v.contest_catalog(Archive(spark, tables_dir).result_rows())


def contest_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """City-wide votes and share per option of each contest."""
    return v.contest_totals(Archive(spark, tables_dir).result_rows())


def contest_leaders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Leading option and margin per contest."""
    return v.contest_leaders(v.contest_totals(Archive(spark, tables_dir).result_rows()))


def ward_contest_margins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Leading option and margin per contest and ward, to map where a contest was close."""
    return v.ward_margins(v.ward_results(Archive(spark, tables_dir).result_rows()))


def ward_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Votes per election, contest, ward and option."""
    return v.ward_results(Archive(spark, tables_dir).result_rows())


def option_name_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Option names that differ only by case or surrounding white space."""
    return v.option_name_variants(Archive(spark, tables_dir).result_rows())


def percent_mismatches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored percentages that are not votes over total rounded half up."""
    return v.percent_mismatches(Archive(spark, tables_dir).tall_rows((cf.RESULTS,)))


def total_mismatches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Precinct lines whose option votes do not add up to the total."""
    return v.total_mismatches(Archive(spark, tables_dir).tall_rows((cf.RESULTS,)))


def duplicate_precinct_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Precinct IDs on more than one data line of the same current file."""
    a = Archive(spark, tables_dir)
    files = (a.kinds().where(F.col("kind").isin(cf.RESULTS, cf.TURNOUT))
             .select("delivery_id", "path", (F.array_position("header", "precinct_id") - 1).cast("int")
                     .alias("pid_idx")))
    lines = a.data_lines(files).select("path", "line_no", F.get("cells", F.col("pid_idx")).alias("precinct_id"))
    return (lines.where(F.col("precinct_id") != "")
            .groupBy("path", "precinct_id")
            .agg(F.count(F.lit(1)).alias("line_count"), F.sort_array(F.collect_list("line_no")).alias("line_nos"))
            .where(F.col("line_count") >= 2))


def header_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct contest-file header with its files, data lines and an example path."""
    return (Archive(spark, tables_dir).catalog().where("found")
            .groupBy("header")
            .agg(F.count(F.lit(1)).alias("files"), F.sum("data_lines").cast("bigint").alias("data_lines"),
                 F.min("path").alias("example_path")))


def ingest_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per election folder: files found, loaded, rejected and skipped, rows and overflow cells."""
    a = Archive(spark, tables_dir)
    catalog = a.catalog().where(is_ascii_digits(F.col("folder")))
    classes = cf.classify(catalog)
    files = (classes.groupBy("folder")
             .agg(F.count_if("is_csv").alias("found"),
                  F.count_if(F.col("found") & F.col("kind").isin(cf.RESULTS, cf.TURNOUT)).alias("succeeded"),
                  F.count_if(F.col("found") & (F.col("kind") == cf.REJECTED)).alias("failed"),
                  F.count_if(F.col("is_csv") & ~F.col("found")).alias("skipped"))
             .withColumn("election_id", digits_to_int(F.col("folder"))))
    rows = a.result_rows()
    overflow = (F.when((F.col("kind") == cf.RESULTS) & F.col("option_votes").isNull(), 1).otherwise(0)
                + F.when((F.col("kind") == cf.RESULTS) & (F.col("option_position") == 0)
                         & F.col("total_votes").isNull(), 1).otherwise(0))
    per_election = rows.groupBy("election_id").agg(F.count(F.lit(1)).alias("result_rows"),
                                                   F.sum(overflow).cast("bigint").alias("overflow_cells"))
    return (files.join(a.elections().select("election_id"), "election_id")
            .join(per_election, "election_id", "left")
            .select("election_id", "found", "succeeded", "failed", "skipped",
                    F.coalesce("result_rows", F.lit(0)).cast("bigint").alias("result_rows"),
                    F.coalesce("overflow_cells", F.lit(0)).cast("bigint").alias("overflow_cells")))


def _election_day(date_text):
    """Midnight UTC of an ``M/D/YYYY`` or ``M/D/YY`` date (two-digit years are 2000 + yy)."""
    pattern = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{2}|[0-9]{4})$"
    month = F.regexp_extract(date_text, pattern, 1)
    day = F.regexp_extract(date_text, pattern, 2)
    year = F.regexp_extract(date_text, pattern, 3)
    full_year = F.when(F.length(year) == 2, F.concat(F.lit("20"), year)).otherwise(year)
    iso = F.format_string("%s-%02d-%02d", full_year, month.try_cast("int"), day.try_cast("int"))
    return F.when(month != "", iso.try_cast("date"))


def late_file_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Contest files delivered long after their election date, and re-delivered files."""
    a = Archive(spark, tables_dir)
    log = (delivery_log(a.lines()).groupBy("path")
           .agg(F.count_distinct("delivery_id").alias("deliveries"),
                F.min("received_at").alias("first_received"), F.max("received_at").alias("last_received")))
    elections = a.elections().select("election_id", _election_day(F.col("election_date")).alias("day")).where(
        F.col("day").isNotNull())
    found = a.headers().where("found").select("path", "election_id")
    # Whole days from midnight of the election day, rounded down, equal the
    # calendar-day difference between the delivery date and that day.
    days_late = F.datediff(F.to_date("first_received"), F.col("day")).cast("int")
    return (found.join(elections, "election_id").join(log, "path")
            .select("path", "election_id", "deliveries", "first_received", "last_received",
                    days_late.alias("days_late"))
            .withColumn("late", F.col("days_late") > 30))


def redelivered_line_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines that changed between the previous and the current delivery of a re-delivered file."""
    a = Archive(spark, tables_dir)
    order = Window.partitionBy("path").orderBy(F.col("received_at").desc(), F.col("delivery_id").desc())
    ranked = (delivery_log(a.lines()).withColumn("rank", F.row_number().over(order))
              .where(F.col("rank") <= 2))
    pairs = ranked.groupBy("path").agg(
        F.max(F.when(F.col("rank") == 1, F.col("delivery_id"))).alias("current_id"),
        F.max(F.when(F.col("rank") == 2, F.col("delivery_id"))).alias("previous_id")).where(
        F.col("previous_id").isNotNull())
    body = unique_lines(a.lines(), ["delivery_id", "line_no", "line"])
    current = (body.join(pairs.select("path", F.col("current_id").alias("delivery_id")), "delivery_id")
               .select("path", "line_no", F.col("line").alias("current_line")))
    previous = (body.join(pairs.select("path", F.col("previous_id").alias("delivery_id")), "delivery_id")
                .select("path", "line_no", F.col("line").alias("previous_line")))
    return (previous.join(current, ["path", "line_no"], "full_outer")
            .where(~F.col("previous_line").eqNullSafe(F.col("current_line")))
            .select("path", "line_no", "previous_line", "current_line"))


def contest_dropoff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ballots cast in each precinct beside the votes counted in each contest."""
    return v.contest_dropoff(Archive(spark, tables_dir).result_rows())


def office_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every contest with the leaders of the same office's previous election day."""
    a = Archive(spark, tables_dir)
    days = a.elections().select("election_id", _election_day(F.col("election_date")).alias("election_date"))
    return v.office_history(v.contest_leaders(v.contest_totals(a.result_rows())), days)

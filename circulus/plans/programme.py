"""Cultural programme: event records, attendance reports, the survey's event
lines and the reach of outreach to schools.

Events are typed by staff in a workbook (date, action, place, type, audience,
partner, participants, festival).  Every report here is a grouping of those
rows or of school-level aggregates; none needs more than one shuffle per
grouping.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.dates import col_
from ..functions.lenient import lenient_date, whole_number
from ..functions.numbers import ratio
from ..functions.text import blank_to_null, normalise_text
from ..operators.reshape import with_group_totals
from ..session import discard_scratch
from ..sources.sinks import append_rows, stage

# Audiences that count as children in the survey; every other audience is "Tous publics".
CHILD_AUDIENCES = ["Enfants", "Petite enfance"]
# Event types grouped into the survey's event lines.
SURVEY_EVENT_TYPES = {
    "Exposition": ["Exposition"],
    "Conférences, rencontres, lectures": ["Conférence", "Lecture", "Rencontre/conférence"],
    "Concerts, projections": ["Concert", "Projection", "Projection/diffusion"],
    "Séances de conte": ["Lecture/contes"],
    "Club lecture": ["Club lecture"],
}
FESTIVAL_LINE = "Fêtes, salons du livre, festivals"


def survey_audience(audience="audience") -> Column:
    return F.when(F.coalesce(col_(audience).isin(*CHILD_AUDIENCES), F.lit(False)), "Enfants") \
        .otherwise("Tous publics")


def survey_event_line(type_="type", festival="festival") -> Column:
    """The survey line of an event; any event inside a festival counts as festival."""
    out = F.lit(None).cast("string")
    for line, types in SURVEY_EVENT_TYPES.items():
        out = F.when(col_(type_).isin(*types), line).otherwise(out)
    return F.when(col_(festival).isNotNull(), FESTIVAL_LINE).otherwise(out)


def survey_events(events: DataFrame, year: int) -> DataFrame:
    """Events and participants of the year per survey line and audience
    (``level`` 2), per line (1) and in total (0); then participants per partner
    (``section`` ``partner``)."""
    rows = events.where(F.year("date") == year).select(
        survey_event_line().alias("line"), survey_audience().alias("public"), "partner",
        "participants")
    lines = rows.where(F.col("line").isNotNull())
    by_line = lines.rollup("line", "public").agg(
        (F.lit(2) - F.grouping("line") - F.grouping("public")).cast("int").alias("level"),
        F.count("*").alias("events"), F.sum("participants").alias("participants"))
    partners = rows.groupBy("partner").agg(F.count("*").alias("events"),
                                           F.sum("participants").alias("participants"))
    return (by_line.select(F.lit("line").alias("section"), "level", "line", "public",
                           F.lit(None).cast("string").alias("partner"), "events", "participants")
            .unionByName(partners.select(
                F.lit("partner").alias("section"), F.lit(1).alias("level"),
                F.lit(None).cast("string").alias("line"), F.lit(None).cast("string").alias("public"),
                "partner", "events", "participants")))


def outreach_reach(crates: DataFrame, rolls: DataFrame, default_per_borrower: int = 25) -> DataFrame:
    """People reached per school.

    ``crates`` are loans of crates to schools: (school, crate_kind ``nursery``
    or ``library``, borrowernumber).  ``rolls`` gives each school's nursery and
    primary pupils.  A school reaches its nursery roll if it had a nursery
    crate, plus its primary roll if it had a library crate; without a roll, or with
    other crates only, the estimate is ``default_per_borrower`` per distinct borrowing class.  A
    missing roll counts as zero, never as unknown.
    """
    per_school = crates.groupBy("school").agg(
        F.max(F.col("crate_kind").eqNullSafe("nursery").cast("int")).alias("nursery_crate"),
        F.max(F.col("crate_kind").eqNullSafe("library").cast("int")).alias("library_crate"),
        F.countDistinct("borrowernumber").alias("borrowers"))
    joined = per_school.join(rolls.select("school", "nursery_roll", "primary_roll"), "school", "left")
    has_roll = (F.col("nursery_roll").isNotNull() | F.col("primary_roll").isNotNull()) \
        & ((F.col("nursery_crate") == 1) | (F.col("library_crate") == 1))
    from_rolls = (F.when(F.col("nursery_crate") == 1, F.coalesce("nursery_roll", F.lit(0))).otherwise(0)
                  + F.when(F.col("library_crate") == 1, F.coalesce("primary_roll", F.lit(0)))
                  .otherwise(0))
    reached = F.when(has_roll, from_rolls).otherwise(F.col("borrowers") * default_per_borrower)
    return joined.select("school", "nursery_crate", "library_crate", "borrowers",
                         "nursery_roll", "primary_roll", reached.cast("bigint").alias("reached"))


def outreach_totals(reach: DataFrame, nurseries: DataFrame, forms: DataFrame) -> DataFrame:
    """All schools' reach, nursery capacity, and staff-form participants by place,
    partner and audience, as one long table ``(section, key, value)``."""
    schools = reach.agg(F.sum("reached").alias("value")).select(
        F.lit("schools").alias("section"), F.lit("all").alias("key"), "value")
    capacity = nurseries.agg(F.sum("capacity").alias("value")).select(
        F.lit("nursery_capacity").alias("section"), F.lit("all").alias("key"), "value")
    out = schools.unionByName(capacity)
    for dim in ("place", "partner", "audience"):
        out = out.unionByName(forms.groupBy(F.col(dim).alias("key"))
                              .agg(F.sum("participants").alias("value"))
                              .select(F.lit(f"forms_by_{dim}").alias("section"), "key", "value"))
    return out


#: Audiences that are reported against all others.
COMPARED_AUDIENCES = ["Adolescents", "Adultes", "Enfants", "Familles", "Parents", "Petite enfance", "Tout public"]


def attendance_trend(events: DataFrame, first_year: int = 2019, skip_years: Sequence[int] = (2020, 2021)) -> DataFrame:
    """Events and participants per year, per half-year, and per year and audience.

    ``events`` has event_date, audience and participants; uncounted events add
    none.  ``dimension`` says what a row is about.  Audience rows exist for
    every compared audience of each year with events, with the figures of the
    other compared audiences together beside them.
    """
    year = F.year("event_date")
    rows = events.where((year >= first_year) & ~year.isin(*skip_years)).select(
        year.alias("year"), F.when(F.month("event_date") <= 6, "S1").otherwise("S2").alias("half"), "audience",
        F.coalesce("participants", F.lit(0)).cast("long").alias("participants"))
    counts = rows.groupBy("year", "half", "audience").agg(F.count("*").alias("events"), F.sum("participants").alias("participants"))
    figures = [F.sum("events").alias("events"), F.sum("participants").alias("participants")]
    none = F.lit(None)
    by_year = counts.groupBy("year").agg(*figures).select(
        F.lit("year").alias("dimension"), "year", none.cast("string").alias("half"), none.cast("string").alias("audience"),
        "events", "participants", none.cast("long").alias("rest_events"), none.cast("long").alias("rest_participants"))
    by_half = counts.groupBy("year", "half").agg(*figures).select(
        F.lit("half").alias("dimension"), "year", "half", none.cast("string").alias("audience"),
        "events", "participants", none.cast("long").alias("rest_events"), none.cast("long").alias("rest_participants"))

    def total(column: str, audience: Column | None = None) -> Column:
        own = F.col("audience").isin(*COMPARED_AUDIENCES) if audience is None else F.col("audience") == audience
        return F.coalesce(F.sum(F.when(own, F.col(column))), F.lit(0))

    per_audience = counts.groupBy("year").agg(
        total("events").alias("all_events"), total("participants").alias("all_participants"),
        F.array(*(F.struct(F.lit(a).alias("audience"), total("events", F.lit(a)).alias("events"),
                           total("participants", F.lit(a)).alias("participants")) for a in COMPARED_AUDIENCES)).alias("own"))
    by_audience = per_audience.select("year", "all_events", "all_participants", F.inline("own")).select(
        F.lit("audience").alias("dimension"), "year", none.cast("string").alias("half"), "audience", "events", "participants",
        (F.col("all_events") - F.col("events")).alias("rest_events"),
        (F.col("all_participants") - F.col("participants")).alias("rest_participants"))
    return by_year.unionByName(by_half).unionByName(by_audience)


def attendance_trend_job(spark: SparkSession, base: str) -> DataFrame:
    return attendance_trend(spark.read.parquet(f"{base}/programme_events.parquet"))


ATTENDANCE_TREND_SQL = """
WITH e AS (SELECT year(event_date) AS year, CASE WHEN month(event_date) < 7 THEN 'S1' ELSE 'S2' END AS half,
             audience, coalesce(participants, 0) AS p
           FROM programme_events WHERE year(event_date) >= 2019 AND year(event_date) NOT IN (2020, 2021)),
a AS (SELECT unnest(['Adolescents', 'Adultes', 'Enfants', 'Familles', 'Parents', 'Petite enfance', 'Tout public']) AS name)
SELECT 'year' AS dimension, CAST(year AS INT) AS year, NULL AS half, NULL AS audience, count(*) AS events,
  CAST(sum(p) AS BIGINT) AS participants, CAST(NULL AS BIGINT) AS rest_events, CAST(NULL AS BIGINT) AS rest_participants
FROM e GROUP BY year
UNION ALL SELECT 'half', year, half, NULL, count(*), sum(p), NULL, NULL FROM e GROUP BY year, half
UNION ALL SELECT 'audience', year, NULL, name, count(*) FILTER (audience = name),
  coalesce(sum(p) FILTER (audience = name), 0), count(*) FILTER (audience <> name AND audience IN (SELECT name FROM a)),
  coalesce(sum(p) FILTER (audience <> name AND audience IN (SELECT name FROM a)), 0)
FROM e, a GROUP BY year, name
"""


def survey_events_job(spark: SparkSession, base: str, year: int = 2025) -> DataFrame:
    """The survey's event lines of one year, from the cultural programme."""
    return survey_events(spark.read.parquet(f"{base}/programme_events.parquet").withColumnRenamed("event_date", "date"), year)


NURSERY_LEVELS = ["TPS", "PS", "MS", "GS"]
PRIMARY_LEVELS = ["CP", "CE1", "CE2", "CM1", "CM2"]
#: Crate types whose loan reaches every pupil of a level.
CRATE_KINDS = {"MARM": "nursery", "BCD": "library"}


def outreach_reach_job(spark: SparkSession, base: str, school_year: int = 2024) -> DataFrame:
    """People reached in a school year: a row per borrowing school, then totals
    of schools, day-nursery places and staff forms, as (section, key, value)."""
    crates, rolls, forms = (spark.read.parquet(f"{base}/{name}.parquet") for name in ("crate_loans", "school_rolls", "outreach_forms"))
    in_year = F.col("school_year") == school_year
    nurseries = rolls.where(F.col("level") == "CRECHE").select("school", F.col("pupils").alias("capacity"))

    def pupils(levels: list[str]) -> Column:
        return F.sum(F.when(F.col("level").isin(*levels), F.col("pupils")))

    per_school = rolls.where(in_year).groupBy("school").agg(
        pupils(NURSERY_LEVELS).alias("nursery_roll"), pupils(PRIMARY_LEVELS).alias("primary_roll"))
    kind = F.lit(None).cast("string")
    for crate_type, name in CRATE_KINDS.items():
        kind = F.when(F.col("crate_type") == crate_type, name).otherwise(kind)
    lent = crates.where(in_year).join(nurseries, "school", "left_anti").select(
        "school", kind.alias("crate_kind"), F.col("borrower").alias("borrowernumber"))
    reach = outreach_reach(lent, per_school)
    reported = forms.where(in_year).select("place", F.col("partner_type").alias("partner"), "audience",
                                           F.col("people").alias("participants"))
    schools = reach.select(F.lit("school").alias("section"), F.col("school").alias("key"), F.col("reached").alias("value"))
    return schools.unionByName(outreach_totals(reach, nurseries, reported))


# ---------------------------------------------------------------- partners

def partner_events(events: DataFrame, large: int = 1_000_000) -> DataFrame:
    """Each event held with a partner, beside all that the partner did that year.

    Uncounted events add no participants; ``share`` is the event's part of the
    year's participants in percent, null where it or all of them were not counted.
    """
    rows = events.where("partner is not null") \
        .select("event_id", "partner", F.year("event_date").alias("year"), "participants", "audience", "place")
    totals = with_group_totals(rows, ["partner", "year"], {"partner_participants": F.coalesce("participants", F.lit(0))},
                               {"partner_audiences": "audience", "partner_places": "place"}, large)
    return totals.select("event_id", "partner", "year", "participants", F.col("group_rows").alias("partner_events"),
                         "partner_participants", "partner_audiences", "partner_places",
                         ratio("participants", "partner_participants", percent=True).alias("share"))


def partner_events_job(spark: SparkSession, base: str) -> DataFrame:
    return partner_events(spark.read.parquet(f"{base}/programme_events.parquet"))


PARTNER_EVENTS_SQL = """
WITH e AS (SELECT *, year(event_date) AS year FROM programme_events WHERE partner IS NOT NULL),
t AS (SELECT partner, year, count(*) AS n, coalesce(sum(participants), 0) AS p, count(DISTINCT audience) AS a, count(DISTINCT place) AS l
  FROM e GROUP BY ALL)
SELECT event_id, partner, year, participants, n AS partner_events, p AS partner_participants, a AS partner_audiences,
  l AS partner_places, 100.0 * participants / nullif(p, 0) AS share
FROM e JOIN t USING (partner, year)
"""


# ---------------------------------------------------------------- workbooks

#: Headings of the staff's event workbooks and the columns they fill, in the usual order.
EVENT_HEADINGS = {
    "Date": "event_date", "Animation": "action", "Lieu Action": "place", "Type d'action": "type", "public": "audience",
    "Partenariat": "partner", "Nombre de personnes venues": "participants", "Jauge": "capacity", "Evénement": "festival",
    "Notes": "notes"}
EVENT_COUNTS = ["participants", "capacity"]


def workbook_lines(cells: DataFrame, headings: dict[str, str]) -> DataFrame:
    """file, sheet, row and one text column per heading, for each filled line below the headings.

    ``cells`` (file, sheet, row, col, value) are workbook cells.  The heading
    line of a sheet is the one that holds most of the known headings, the first
    of equals; their order, case and accents do not matter.  Sheets without any
    give no rows, missing columns are null.
    """
    spark = cells.sparkSession
    cells, _ = stage(spark, cells, "cells")  # read twice below, and workbooks are slow to decode
    known = spark.createDataFrame(list(headings.items()), "heading string, field string").select(
        normalise_text("heading").alias("heading"), "field")
    titled = cells.select("file", "sheet", "row", "col", normalise_text("value").alias("heading")).join(F.broadcast(known), "heading")
    lines = titled.groupBy("file", "sheet", "row").agg(F.countDistinct("field").alias("n"), F.collect_list(F.struct("field", "col")).alias("columns"))
    heads = lines.groupBy("file", "sheet").agg(F.min_by(F.struct("row", "columns"), F.struct(-F.col("n"), "row")).alias("head")) \
        .select("file", "sheet", F.col("head.row").alias("head"), F.inline("head.columns"))
    below = cells.join(heads, ["file", "sheet", "col"]).where(F.col("row") > F.col("head"))
    return below.groupBy("file", "sheet", "row").agg(
        *[F.min(F.when(F.col("field") == f, F.col("value"))).alias(f) for f in headings.values()])


def programme_lines(cells: DataFrame) -> DataFrame:
    """Typed events of workbook cells, with file, sheet and row; event_date is null where it cannot be read.

    Dates are written yyyy-MM-dd or dd/MM/yyyy; blank texts are null, and so is a
    count that is no whole number.
    """
    def typed(field: str) -> Column:
        if field == "event_date":
            return F.coalesce(lenient_date(field, "yyyy-MM-dd", trim=True), lenient_date(field, "dd/MM/yyyy", trim=True))
        return whole_number(field) if field in EVENT_COUNTS else F.trim(blank_to_null(field))

    fields = list(EVENT_HEADINGS.values())
    return workbook_lines(cells, EVENT_HEADINGS).select("file", "sheet", "row", *[typed(f).alias(f) for f in fields])


def load_programme(spark: SparkSession, cells: DataFrame, table_path: str, aside_path: str) -> None:
    """Append the events of workbook cells to the programme table, by year; set aside filled lines without a readable date."""
    lines, folder = stage(spark, programme_lines(cells), "programme-lines")
    append_rows(lines.where("event_date is not null").withColumn("year", F.year("event_date")), table_path, ["year"])
    append_rows(lines.where("event_date is null"), aside_path)
    discard_scratch(spark, folder)

"""The monthly history of coded members and their visits, on which audience reports rest."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.dates import add_months, as_date
from ..functions.numbers import safe_divide
from ..operators.classify import band
from ..session import scratch_path
from ..sources.sinks import overwrite_partitions
from ..sources.tables import Tables
from .activity import in_range
from .loads import member_by_card, parse_session_lines
from .members import AGE_BOUNDS, DEMO_SALT, TENURE_BOUNDS, _band_sql, member_codes, member_codes_sql

MONTH_ENDS = [add_months(dt.date(2025, 1, 31), n) for n in range(12)]
SNAPSHOT_COLUMNS = ["date_extraction", "adh_id", "personality", "sex_code", "age_code", "town", "iris", "categorycode",
                    "branchcode", "tenure", "visits_main", "visits_bus", "visits_computer", "visits"]


def visit_days(t: Tables, first: dt.date, last: dt.date) -> DataFrame:
    """One row per member and day with a visit in [first, last], and the services used that day."""
    def within(ts: str):
        return in_range(ts, dt.datetime.combine(first, dt.time()), dt.datetime.combine(last, dt.time()) + dt.timedelta(days=1))

    bus, no = F.col("branchcode") == "BUS", F.lit(False)
    loans = t.loans().where(within("issuedate") & F.col("borrowernumber").isNotNull()).select(
        "borrowernumber", F.to_date("issuedate").alias("day"), (~bus).alias("main"), bus.alias("bus"), no.alias("computer"))
    cards = parse_session_lines(t.kiosk_sessions).where(within("start")).select(
        F.lower(F.trim("cardnumber")).alias("card_key"), F.to_date("start").alias("day")).distinct()
    sessions = cards.join(member_by_card(t.borrowers), "card_key").select(
        "borrowernumber", "day", no.alias("main"), no.alias("bus"), F.lit(True).alias("computer"))
    return loans.unionByName(sessions).groupBy("borrowernumber", "day").agg(
        *[F.max(service).alias(service) for service in ("main", "bus", "computer")])


def member_snapshots(t: Tables, dates: Sequence, salt: str) -> DataFrame:
    """One coded row per date and member enrolled and not expired on it, with visits in the year up to it.

    Every date looks only at its own year, so adding dates never changes the
    rows of others.  A day with several services counts once in ``visits``.
    """
    ends = sorted(as_date(d) for d in dates)
    years = F.array(*[F.struct(F.lit(d).alias("end"), F.lit(add_months(d, -12)).alias("before")) for d in ends])
    current = F.filter(F.array(*[F.lit(d) for d in ends]), lambda d: (F.col("dateenrolled") <= d)
                       & (F.col("dateexpiry").isNull() | (F.col("dateexpiry") >= d)))
    members = member_codes(t.borrowers.withColumn("date_extraction", F.explode(current)), "date_extraction", salt)

    days = visit_days(t, add_months(ends[0], -12), ends[-1])
    in_year = F.filter(years, lambda y: (F.col("day") > y["before"]) & (F.col("day") <= y["end"]))
    visits = days.withColumn("year", F.explode(in_year)).groupBy("borrowernumber", F.col("year.end").alias("date_extraction")).agg(
        *[F.count_if(service).alias(f"visits_{service}") for service in ("main", "bus", "computer")],
        F.count(F.lit(1)).alias("visits"))
    return (members.join(visits, ["borrowernumber", "date_extraction"], "left")
            .fillna(0, [c for c in SNAPSHOT_COLUMNS if c.startswith("visits")]).select(*SNAPSHOT_COLUMNS))


def member_snapshots_job(spark: SparkSession, base: str, dates: Sequence = MONTH_ENDS, salt: str = DEMO_SALT) -> DataFrame:
    return member_snapshots(Tables(spark, base), dates, salt)


def store_member_snapshots(spark: SparkSession, base: str, path: str, dates: Sequence, salt: str) -> None:
    """Write the snapshots by date under ``path``; dates that are not run again stay as they are."""
    overwrite_partitions(spark, member_snapshots(Tables(spark, base), dates, salt), path, ["date_extraction"])


# ---------------------------------------------------------------- usage report

USAGE_DIMENSIONS = ["age_band", "tenure_band", "sex_code", "town", "branchcode", "categorycode", "personality"]


def latest_snapshot_date(spark: SparkSession, path: str, year: int) -> dt.date | None:
    """The newest date of the year stored under ``path``, from the names of its folders; no file is opened."""
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(path)
    names = [f.getPath().getName() for f in root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(root)]
    prefix = "date_extraction="
    return max((d for d in (as_date(n[len(prefix):]) for n in names if n.startswith(prefix)) if d.year == year), default=None)


def member_usage_report(spark: SparkSession, path: str, year: int) -> DataFrame:
    """Which groups of members use which services, from the year's latest snapshot stored under ``path``.

    One row for all members and one per value of each dimension.  Members fall
    into loans_only, computers_only, both and neither; a year without a
    snapshot gives no rows.  Only the folder of that one date is read.
    """
    latest = latest_snapshot_date(spark, path, year)
    stored = spark.read.parquet(path)
    rows = stored.where("false") if latest is None else stored.where(F.col("date_extraction") == F.lit(latest))
    loans, computers = F.col("visits_main") + F.col("visits_bus") > 0, F.col("visits_computer") > 0
    age = F.when(F.col("age_code").rlike(r"^-?[0-9]+\z"), F.col("age_code").try_cast("int"))
    counts = {"members": F.lit(1), "loans_only": loans & ~computers, "computers_only": ~loans & computers,
              "both": loans & computers, "neither": ~loans & ~computers, "visits": F.col("visits")}
    banded = rows.withColumns({"age_band": band(age, AGE_BOUNDS), "tenure_band": band("tenure", TENURE_BOUNDS)})
    groups = banded.groupBy("date_extraction", *USAGE_DIMENSIONS).agg(*[F.sum(c.cast("long")).alias(n) for n, c in counts.items()])
    values = [F.struct(F.lit(d).alias("dimension"), F.col(d).alias("value")) for d in USAGE_DIMENSIONS]
    every = F.struct(F.lit("all").alias("dimension"), F.lit(None).cast("string").alias("value"))
    report = groups.select("date_extraction", *counts, F.inline(F.array(every, *values))) \
        .groupBy("date_extraction", "dimension", "value").agg(*[F.sum(n).alias(n) for n in counts])
    total = F.sum("members").over(Window.partitionBy("dimension"))  # every member has one value of each dimension
    return report.withColumns({"mean_visits": safe_divide("visits", "members"), "share": F.col("members") * 100.0 / total})


def member_usage_report_job(spark: SparkSession, base: str, year: int = 2025, path: str | None = None,
                            dates: Sequence = MONTH_ENDS[-1:], salt: str = DEMO_SALT) -> DataFrame:
    """The report from the snapshots under ``path``; without one, those of ``dates`` are stored in a folder of their own first."""
    if path is None:
        path = scratch_path(spark, "snapshots")
        store_member_snapshots(spark, base, path, dates, salt)
    return member_usage_report(spark, path, year)


def _snapshot_sql(date: dt.date) -> str:
    day = f"DATE '{date}'"
    return f"""
SELECT {day} AS date_extraction, c.* EXCLUDE (borrowernumber, age, dateenrolled, dateexpiry),
  coalesce(v.visits_main, 0) AS visits_main, coalesce(v.visits_bus, 0) AS visits_bus,
  coalesce(v.visits_computer, 0) AS visits_computer, coalesce(v.visits, 0) AS visits
FROM ({member_codes_sql(date.year)}) c LEFT JOIN (
  SELECT who, count(DISTINCT day) FILTER (what = 'main') AS visits_main, count(DISTINCT day) FILTER (what = 'bus') AS visits_bus,
    count(DISTINCT day) FILTER (what = 'computer') AS visits_computer, count(DISTINCT day) AS visits
  FROM used WHERE day > {day} - INTERVAL 12 MONTH AND day <= {day} GROUP BY who) v ON v.who = c.borrowernumber
WHERE c.dateenrolled <= {day} AND (c.dateexpiry IS NULL OR c.dateexpiry >= {day})"""


MEMBER_SNAPSHOTS_SQL = """
WITH used AS (
  SELECT borrowernumber AS who, CAST(issuedate AS DATE) AS day, CASE branchcode WHEN 'BUS' THEN 'bus' ELSE 'main' END AS what
  FROM (SELECT * FROM issues UNION ALL SELECT * FROM old_issues)
  UNION ALL SELECT b.who, CAST(try_strptime(trim(start_text), '%Y-%m-%d %H:%M:%S') AS DATE), 'computer'
  FROM kiosk_sessions s JOIN (SELECT lower(cardnumber) AS card, min(borrowernumber) AS who FROM borrowers GROUP BY 1) b
    ON b.card = lower(trim(s.cardnumber)))
""" + " UNION ALL ".join(_snapshot_sql(date) for date in MONTH_ENDS)

_DIMENSION_SQL = {"age_band": _band_sql("TRY_CAST(age_code AS INT)", AGE_BOUNDS), "tenure_band": _band_sql("tenure", TENURE_BOUNDS)}
MEMBER_USAGE_REPORT_SQL = f"""
WITH every AS ({MEMBER_SNAPSHOTS_SQL}),
s AS (SELECT * FROM every WHERE date_extraction = (SELECT max(date_extraction) FROM every)),
l AS (SELECT 'all' AS dimension, NULL AS value, * FROM s
  {" ".join(f"UNION ALL SELECT '{d}', CAST({_DIMENSION_SQL.get(d, d)} AS VARCHAR), * FROM s" for d in USAGE_DIMENSIONS)})
SELECT date_extraction, dimension, value, count(*) AS members,
  count(*) FILTER (WHERE visits_main + visits_bus > 0 AND visits_computer = 0) AS loans_only,
  count(*) FILTER (WHERE visits_main + visits_bus = 0 AND visits_computer > 0) AS computers_only,
  count(*) FILTER (WHERE visits_main + visits_bus > 0 AND visits_computer > 0) AS both,
  count(*) FILTER (WHERE visits_main + visits_bus = 0 AND visits_computer = 0) AS neither,
  sum(visits) AS visits, sum(visits) / count(*) AS mean_visits, 100.0 * count(*) / (SELECT count(*) FROM s) AS share
FROM l GROUP BY ALL
"""

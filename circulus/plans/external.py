"""Inputs from outside the library system: the authority harvester's log and
the web-analytics exports of the portal.

* ``extract_log_refs``: keep the log lines of one day and turn the first
  authority identifier of each into a link.
* ``load_web_stats``: web statistics with the conversion rate as an integer,
  the origin (internal or external visits) and the school period of the day;
  a load past the end of the holiday calendar is refused.
* ``portal_usage``: monthly visits, pages and users by origin, with twelve-month
  totals and the unweighted mean conversion rate.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.dates import as_date
from ..operators.reshape import attach_row

# Characters 31-40 of a harvester log line hold its day (yyyy-mm-dd).
LOG_DAY_START, LOG_DAY_LENGTH = 31, 10
# Authority identifiers as written in the log, and the base of the links built from them.
ARK_PATTERN = r"(/ark:/12148/cb\w*)\."
ARK_BASE_URL = "https://catalogue.bnf.fr"

# Export headings of the web statistics and their column names.
WEB_COLUMNS = {"Date": "date", "Visites": "visits", "Vues": "pages", "Utilisateurs": "users",
               "Taux de conversion": "conversion"}


def read_log_lines(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.text(path).withColumnRenamed("value", "line")


def extract_log_refs(lines: DataFrame, day) -> DataFrame:
    """Lines of ``day`` that name an authority record, with the link to the first one."""
    d = as_date(day).isoformat()
    ark = F.regexp_extract("line", ARK_PATTERN, 1)
    return (lines.where(F.substring("line", LOG_DAY_START, LOG_DAY_LENGTH) == d)
            .select("line", ark.alias("ark"))
            .where(F.col("ark") != "")
            .select("line", F.concat(F.lit(ARK_BASE_URL), F.col("ark")).alias("link")))


def read_web_export(spark: SparkSession, path: str, encoding: str = "UTF-16") -> DataFrame:
    """A web statistics export with a header line (the analytics tool writes UTF-16)."""
    return (spark.read.option("header", True).option("encoding", encoding)
            .option("multiLine", True).csv(path))


def load_web_stats(export: DataFrame, calendar: DataFrame, origin: str,
                   today) -> DataFrame:
    """Web statistics rows ready for the warehouse.

    ``calendar`` has (date, holiday boolean); loading is refused once
    ``today`` is past its last date, because the school period would be
    unknown.  The check is an aggregate of the calendar, evaluated on the
    cluster and raised as a query error.
    """
    renamed = export.withColumnsRenamed({k: v for k, v in WEB_COLUMNS.items() if k in export.columns})
    rate = F.regexp_extract(F.col("conversion"), r"^\s*([^%]+)", 1)
    rows = renamed.select(
        F.to_date(F.trim("date")).alias("date"),
        F.trim("visits").try_cast("bigint").alias("visits"),
        F.trim("pages").try_cast("bigint").alias("pages"),
        F.trim("users").try_cast("bigint").alias("users"),
        F.bround(F.regexp_replace(F.trim(rate), ",", ".").try_cast("double"), 0).cast("int")
        .alias("conversion"),
        F.lit(origin).alias("origin"))
    periods = calendar.select(F.col("date").cast("date").alias("date"),
                              F.when(F.col("holiday"), "vacances").otherwise("scolaire").alias("period"))
    last = calendar.agg(F.max(F.col("date").cast("date")).alias("last_day"))
    checked = attach_row(rows, last).withColumn(
        "__ok", F.when(F.lit(as_date(today)) <= F.col("last_day"), F.lit(True))
        .otherwise(F.raise_error(F.lit("the holiday calendar ends before today; extend it first"))))
    return (checked.where(F.col("__ok")).drop("__ok", "last_day")
            .join(periods, "date", "left"))


def portal_usage(web: DataFrame, as_of) -> DataFrame:
    """Per origin and month of the twelve months before ``as_of``: visits, pages,
    users and the unweighted mean conversion; ``month`` null is the twelve-month
    total of the origin."""
    a = as_date(as_of)
    start = dt.date(a.year - 1, a.month, 1)
    end = dt.date(a.year, a.month, 1)
    rows = web.where((F.col("date") >= F.lit(start)) & (F.col("date") < F.lit(end))) \
        .withColumn("month", F.date_format("date", "yyyy-MM"))
    return rows.rollup("origin", "month").agg(
        F.sum("visits").alias("visits"), F.sum("pages").alias("pages"),
        F.sum("users").alias("users"), F.avg("conversion").alias("mean_conversion")) \
        .where(F.col("origin").isNotNull())

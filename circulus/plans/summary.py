"""Annual report figures as long (indicator, value, previous, growth) rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.dates import iso_weekday
from ..functions.numbers import growth
from ..operators.reshape import to_long
from ..sources.tables import Tables
from .loads import gate_counts, session_facts

INDICATORS = ["open_days", "entries", "sunday_share", "loans", "borrowers_active", "holds",
              "sessions", "new_members"]


def in_years(c: str, years, as_dates: bool = False) -> F.Column:
    """``c`` falls in one of ``years``, written as half-open ranges so that the
    filter reaches the Parquet scan (``year(c) IN (...)`` would not)."""
    out = None
    for y in sorted(set(years)):
        lo, hi = dt.datetime(y, 1, 1), dt.datetime(y + 1, 1, 1)
        lo_lit = F.lit(lo.date()) if as_dates else F.lit(lo).cast("timestamp_ntz")
        hi_lit = F.lit(hi.date()) if as_dates else F.lit(hi).cast("timestamp_ntz")
        term = (F.col(c) >= lo_lit) & (F.col(c) < hi_lit)
        out = term if out is None else out | term
    return out


def annual_figures(t: Tables, years: list[int]) -> DataFrame:
    """(indicator, year, value) for each requested year; one aggregation per source table."""
    entries = gate_counts(t.gate_cells).where(F.year("datetime").isin(*years))
    daily = entries.groupBy(F.to_date("datetime").alias("day")).agg(F.sum("entrees").alias("e"))
    open_days = daily.where(F.col("e") > 0).groupBy(F.year("day").alias("year")) \
        .agg(F.count("*").cast("double").alias("open_days"))
    ent = entries.groupBy(F.year("datetime").alias("year")).agg(
        F.sum("entrees").cast("double").alias("entries"),
        F.sum(F.when(iso_weekday("datetime") == 7, F.col("entrees"))).alias("sunday_e"))
    ent = ent.select("year", "entries", (F.coalesce("sunday_e", F.lit(0)) * 100.0
                                         / F.when(F.col("entries") != 0, F.col("entries")))
                     .alias("sunday_share"))
    loans = t.loans().where(in_years("issuedate", years)).groupBy(
        F.year("issuedate").alias("year")).agg(
        F.count("*").cast("double").alias("loans"),
        F.countDistinct("borrowernumber").cast("double").alias("borrowers_active"))
    holds = t.holds.where(in_years("reservedate", years, as_dates=True)).groupBy(
        F.year("reservedate").alias("year")).agg(F.count("*").cast("double").alias("holds"))
    sessions = session_facts(t.kiosk_sessions, t.borrowers).where(F.year("start").isin(*years)) \
        .groupBy(F.year("start").alias("year")).agg(F.count("*").cast("double").alias("sessions"))
    members = t.borrowers.where(in_years("dateenrolled", years, as_dates=True)).groupBy(
        F.year("dateenrolled").alias("year")).agg(F.count("*").cast("double").alias("new_members"))
    spark = t.spark
    out = spark.createDataFrame([(y,) for y in years], "year int")
    for part in (open_days, ent, loans, holds, sessions, members):
        out = out.join(part, "year", "left")
    zero_if_none = ["open_days", "entries", "loans", "borrowers_active", "holds", "sessions",
                    "new_members"]
    out = out.select("year", *[F.coalesce(F.col(c), F.lit(0.0)).alias(c) for c in zero_if_none],
                     "sunday_share")
    return to_long(out, ["year"], INDICATORS, value="v")


def annual_summary(t: Tables, year: int) -> DataFrame:
    figures = annual_figures(t, [year, year - 1])
    wide = figures.groupBy("indicator").agg(
        F.max(F.when(F.col("year") == year, F.col("v"))).alias("value"),
        F.max(F.when(F.col("year") == year - 1, F.col("v"))).alias("previous"))
    return wide.select("indicator", "value", "previous",
                       growth("value", "previous").alias("growth"))


def annual_summary_job(spark: SparkSession, base: str, year: int = 2025) -> DataFrame:
    return annual_summary(Tables(spark, base), year)


def _summary_sql() -> str:
    from .activity import ACTIVITY_ENTRIES_SQL
    from .loads import SESSION_FACTS_SQL
    gate = ACTIVITY_ENTRIES_SQL.split("UNION ALL SELECT 'entries', datetime, NULL, entrees FROM (")[1]
    gate = gate.rsplit(")", 2)[0]
    def fig(y):
        return f"""
SELECT 'open_days' AS indicator, CAST((SELECT count(*) FROM (SELECT CAST(datetime AS DATE) d, sum(entrees) e
  FROM g WHERE year(datetime) = {y} GROUP BY 1) WHERE e > 0) AS DOUBLE) AS v
UNION ALL SELECT 'entries', CAST(coalesce((SELECT sum(entrees) FROM g WHERE year(datetime) = {y}), 0) AS DOUBLE)
UNION ALL SELECT 'sunday_share', 100.0 * coalesce((SELECT sum(entrees) FROM g WHERE year(datetime) = {y}
  AND isodow(datetime) = 7), 0) / nullif((SELECT sum(entrees) FROM g WHERE year(datetime) = {y}), 0)
UNION ALL SELECT 'loans', CAST((SELECT count(*) FROM l WHERE year(issuedate) = {y}) AS DOUBLE)
UNION ALL SELECT 'borrowers_active', CAST((SELECT count(DISTINCT borrowernumber) FROM l
  WHERE year(issuedate) = {y}) AS DOUBLE)
UNION ALL SELECT 'holds', CAST((SELECT count(*) FROM holds WHERE year(reservedate) = {y}) AS DOUBLE)
UNION ALL SELECT 'sessions', CAST((SELECT count(*) FROM s WHERE year(start) = {y}) AS DOUBLE)
UNION ALL SELECT 'new_members', CAST((SELECT count(*) FROM borrowers WHERE year(dateenrolled) = {y}) AS DOUBLE)"""
    return f"""
WITH g AS ({gate}), l AS (SELECT * FROM issues UNION ALL SELECT * FROM old_issues),
s AS ({SESSION_FACTS_SQL}),
cur AS ({fig(2025)}), prev AS ({fig(2024)})
SELECT cur.indicator, cur.v AS value, prev.v AS previous,
       round_even(100.0 * (cur.v - prev.v) / nullif(prev.v, 0), 1) AS growth
FROM cur JOIN prev USING (indicator)
"""


ANNUAL_SUMMARY_SQL = _summary_sql()


# ---------------------------------------------------------------- mixes

def annual_mix(t: Tables, year: int, as_of=None) -> DataFrame:
    """Shares behind the annual figures, as rows (mix, category, count, share):
    borrowing members by age band, sex and residence (coded at ``as_of``,
    default the end of the year), and loans by issue site and by loan class.
    Each mix is one aggregation; shares are over the mix's total."""
    from .members import COARSE_AGE_BOUNDS, member_codes
    from .survey import survey_columns
    from ..operators.classify import band
    from ..operators.shares import with_share
    as_of = as_of or dt.date(year, 12, 31)
    loans = t.loans().where(in_years("issuedate", [year]))
    borrowers = loans.where(F.col("borrowernumber").isNotNull()).select("borrowernumber").distinct()
    codes = member_codes(t.borrowers, as_of).select(
        "borrowernumber", "sex_code", F.col("town").alias("residence"),
        band(F.when(F.col("age_code") != "NC", F.col("age")), COARSE_AGE_BOUNDS).alias("age_band"))
    members = borrowers.join(codes, "borrowernumber", "left")
    member_pairs = F.array(*[F.struct(F.lit(f"members_by_{d}").alias("mix"),
                                      F.col(d).cast("string").alias("category"))
                             for d in ("age_band", "sex_code", "residence")])
    member_mix = members.select(F.inline(member_pairs)).groupBy("mix", "category") \
        .agg(F.count("*").alias("count"))
    items = t.copies.select(F.col("itemnumber").alias("__item"), F.col("biblionumber").alias("__b"),
                            "ccode", "location")
    titles = t.biblio.select(F.col("biblionumber").alias("__bib"), "itemtype")
    classed = (loans.join(items, loans["itemnumber"] == items["__item"], "left")
               .join(titles, F.col("__b") == F.col("__bib"), "left"))
    loan_class = survey_columns("ccode", "location", "itemtype")["loan_class"]
    loan_pairs = F.array(
        F.struct(F.lit("loans_by_site").alias("mix"), F.col("branchcode").alias("category")),
        F.struct(F.lit("loans_by_class").alias("mix"),
                 F.when(F.col("__item").isNotNull(), loan_class).alias("category")))
    loan_mix = classed.select(F.inline(loan_pairs)).groupBy("mix", "category") \
        .agg(F.count("*").alias("count"))
    return with_share(member_mix.unionByName(loan_mix), "count", ["mix"])


def annual_mix_job(spark: SparkSession, base: str, year: int = 2025) -> DataFrame:
    return annual_mix(Tables(spark, base), year)

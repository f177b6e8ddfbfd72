"""Where members come from: the library's own town, its neighbours and towns with a library of their own."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.dates import date_lit
from ..functions.numbers import ratio, safe_divide
from ..sources.tables import Tables
from .activity import in_range
from .members import TOWNS, is_institution, town_code


class Town(NamedTuple):
    """What is known of a town besides its members."""

    town: str
    resident: bool = False
    neighbour: bool = False
    own_library: bool = True
    inhabitants: int | None = None


KNOWN = {
    "VALBRUNE": Town("VALBRUNE", resident=True, inhabitants=96_400),
    "TOURCHAMP": Town("TOURCHAMP", neighbour=True, inhabitants=98_600),
    "WATTRELIN": Town("WATTRELIN", neighbour=True, inhabitants=41_200),
    "HAUTMOREL": Town("HAUTMOREL", neighbour=True, inhabitants=18_900),
    "SAINT-AUBIN-LES-PRES": Town("SAINT-AUBIN-LES-PRES", neighbour=True),
    "BRESSOLLES": Town("BRESSOLLES", neighbour=True),
    "GRANDPRÉ-LE-BAS": Town("GRANDPRÉ-LE-BAS", neighbour=True, own_library=False),
    "NEUVILLE-EN-BRAIE": Town("NEUVILLE-EN-BRAIE", own_library=False),
    "AUTRE": Town("AUTRE", own_library=False)}
CATCHMENT = [KNOWN.get(town, Town(town)) for town in [*TOWNS, "AUTRE"]]


def member_catchment(borrowers: DataFrame, loans: DataFrame, year: int, towns: Sequence[Town] = CATCHMENT) -> DataFrame:
    """Members, borrowers and loans per town in a year, with what ``towns`` says of it.

    Members are people enrolled by the end of the year whose card was valid in
    it.  Loans are counted per member first, so a busy card is one row in the join.
    """
    first, last = dt.date(year, 1, 1), dt.date(year, 12, 31)
    members = borrowers.where(~is_institution() & (F.col("dateenrolled") <= date_lit(last))
                              & (F.col("dateexpiry").isNull() | (F.col("dateexpiry") >= date_lit(first)))) \
        .select("borrowernumber", town_code("city", [t.town for t in towns if t.town != "AUTRE"]).alias("town"))
    counts = loans.where(in_range("issuedate", dt.datetime(year, 1, 1), dt.datetime(year + 1, 1, 1))) \
        .groupBy("borrowernumber").agg(F.count("*").alias("n"))
    per_town = members.join(counts, "borrowernumber", "left").groupBy("town").agg(
        F.count("*").alias("members"), F.count("n").alias("borrowing"), F.coalesce(F.sum("n"), F.lit(0)).alias("loans"))
    known = borrowers.sparkSession.createDataFrame(
        list(towns), "town string, resident boolean, neighbour boolean, own_library boolean, inhabitants bigint")
    every = F.sum("loans").over(Window.partitionBy(F.lit(1)))  # one row per town
    return per_town.withColumn("every", every).join(F.broadcast(known), "town", "left").select(
        "town", "resident", "neighbour", "own_library", "inhabitants", "members", "borrowing", "loans",
        safe_divide(F.col("members") * 1000, "inhabitants").alias("per_1000"), ratio("loans", "every", percent=True).alias("loan_share"))


def member_catchment_job(spark: SparkSession, base: str, year: int = 2025, towns: Sequence[Town] = CATCHMENT) -> DataFrame:
    t = Tables(spark, base)
    return member_catchment(t.borrowers, t.loans(), year, towns)


_TOWNS_SQL = ", ".join(f"('{t.town}', {t.resident}, {t.neighbour}, {t.own_library}, {t.inhabitants or 'NULL'})" for t in CATCHMENT)
_TOWN = "upper(trim(regexp_replace(city, '\\s+', ' ', 'g')))"
MEMBER_CATCHMENT_SQL = f"""
WITH k(town, resident, neighbour, own_library, inhabitants) AS (VALUES {_TOWNS_SQL}),
m AS (SELECT borrowernumber, CASE WHEN city IS NULL THEN NULL WHEN {_TOWN} IN (SELECT town FROM k WHERE town <> 'AUTRE') THEN {_TOWN}
    ELSE 'AUTRE' END AS town FROM borrowers
  WHERE categorycode NOT IN ('ECOL', 'CLAS', 'COLS') AND dateenrolled <= DATE '2025-12-31'
    AND (dateexpiry IS NULL OR dateexpiry >= DATE '2025-01-01')),
l AS (SELECT m.town, m.borrowernumber FROM m JOIN (SELECT * FROM issues UNION ALL SELECT * FROM old_issues) x USING (borrowernumber)
  WHERE year(x.issuedate) = 2025),
c AS (SELECT town, count(*) AS members FROM m GROUP BY town),
n AS (SELECT town, count(*) AS loans, count(DISTINCT borrowernumber) AS borrowing FROM l GROUP BY town)
SELECT c.town, k.resident, k.neighbour, k.own_library, k.inhabitants, c.members, coalesce(n.borrowing, 0) AS borrowing,
  coalesce(n.loans, 0) AS loans, 1000.0 * c.members / nullif(k.inhabitants, 0) AS per_1000,
  100.0 * coalesce(n.loans, 0) / nullif((SELECT count(*) FROM l), 0) AS loan_share
FROM c LEFT JOIN k ON k.town = c.town LEFT JOIN n ON n.town IS NOT DISTINCT FROM c.town
"""

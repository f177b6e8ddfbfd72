"""Purchase suggestions: latest state per suggestion, worklists and statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.dates import older_than
from ..operators.dedup import keep_one
from ..operators.ranking import global_row_number
from ..sources.sinks import replace_table
from ..sources.tables import Tables

STAFF_COLUMNS = ["managedby", "acceptedby", "rejectedby"]
UPSERT_COLUMNS = ["suggestionid", "status", "suggestedby", "suggesteddate", "managedby",
                  "acceptedby", "rejectedby", "title", "extracted_on"]


def latest_suggestions(rows: DataFrame) -> DataFrame:
    """The newest extract row of every suggestion (exact repeats collapse)."""
    return keep_one(rows, ["suggestionid"], ["extracted_on"], latest=True)


def name_staff(df: DataFrame, staff: dict[int, str] | None = None) -> DataFrame:
    """Replace staff ids by names from a small literal map; unknown ids give null.

    Without a map, staff member n is called 'Agent n'.
    """
    if staff is None:
        return df.withColumns({c: F.concat(F.lit("Agent "), F.col(c)) for c in STAFF_COLUMNS})
    m = F.create_map(*[x for k, v in staff.items() for x in (F.lit(k).cast("bigint"), F.lit(v))])
    return df.withColumns({c: F.try_element_at(m, F.col(c)) for c in STAFF_COLUMNS})


def suggestion_upsert_job(spark: SparkSession, base: str, staff=None) -> DataFrame:
    return name_staff(latest_suggestions(Tables(spark, base).suggestions), staff) \
        .select(*UPSERT_COLUMNS)


def run_suggestion_upsert(spark: SparkSession, history_path: str, fresh: DataFrame,
                          staff: dict[int, str] | None = None, first_load: bool = False) -> None:
    """Merge a fresh extract (staff as ids) into the stored table (staff as names).

    The fresh rows are named, the newest row per suggestion wins, and the
    merged table replaces the stored one through a staging copy, so the
    stored table can be read while it is rebuilt.  Rerunning with the same
    extract changes nothing.  ``first_load`` starts the table from the extract.
    """
    named = name_staff(fresh, staff).select(*UPSERT_COLUMNS)
    rows = named if first_load else \
        spark.read.parquet(history_path).select(*UPSERT_COLUMNS).unionByName(named)
    replace_table(spark, latest_suggestions(rows), history_path)


SUGGESTION_UPSERT_SQL = """
WITH l AS (SELECT DISTINCT * FROM suggestions s WHERE extracted_on =
           (SELECT max(extracted_on) FROM suggestions t WHERE t.suggestionid = s.suggestionid))
SELECT suggestionid, status, suggestedby, suggesteddate,
  'Agent ' || managedby AS managedby,
  'Agent ' || acceptedby AS acceptedby,
  'Agent ' || rejectedby AS rejectedby,
  title, extracted_on
FROM l
"""


def suggestion_actions(current: DataFrame, as_of, batch: int = 500) -> DataFrame:
    """Checked suggestions to reject, and old handled ones to delete in numbered batches."""
    reject = current.where(F.col("status") == "CHECKED").select(
        F.lit("reject").alias("action"), "suggestionid", F.lit(None).cast("int").alias("batch_no"))
    old = current.where((F.col("status") != "ASKED") & older_than("suggesteddate", as_of, 6, "months"))
    numbered = global_row_number(old.select("suggestionid"), ["suggestionid"])
    delete = numbered.select(F.lit("delete").alias("action"), "suggestionid",
                             (F.floor((F.col("row_no") - 1) / batch) + 1).cast("int")
                             .alias("batch_no"))
    return reject.unionByName(delete)


def suggestion_actions_job(spark: SparkSession, base: str, as_of="2026-01-01",
                           batch: int = 500) -> DataFrame:
    return suggestion_actions(latest_suggestions(Tables(spark, base).suggestions), as_of, batch)


SUGGESTION_ACTIONS_SQL = """
WITH l AS (SELECT DISTINCT * FROM suggestions s WHERE extracted_on =
           (SELECT max(extracted_on) FROM suggestions t WHERE t.suggestionid = s.suggestionid))
SELECT 'reject' AS action, suggestionid, CAST(NULL AS INT) AS batch_no FROM l WHERE status = 'CHECKED'
UNION ALL
SELECT 'delete', suggestionid,
       CAST(floor((row_number() OVER (ORDER BY suggestionid) - 1) / 500) + 1 AS INT)
FROM l WHERE status <> 'ASKED' AND suggesteddate < DATE '2025-07-01'
"""


def suggestion_stats(current: DataFrame) -> DataFrame:
    """Suggestions per year, month and status, and per year with distinct requesters."""
    rows = current.select(F.year("suggesteddate").alias("year"),
                          F.month("suggesteddate").alias("month"), "status", "suggestedby")
    grouped = rows.groupingSets([[F.col("year"), F.col("month"), F.col("status")],
                                 [F.col("year")]], "year", "month", "status")
    yearly = F.grouping_id("year", "month", "status") == 3
    return grouped.agg(F.count("*").alias("suggestions"),
                       F.when(yearly, F.countDistinct("suggestedby")).alias("requesters")) \
        .select("year", "month", "status", "suggestions", "requesters")


def suggestion_stats_job(spark: SparkSession, base: str) -> DataFrame:
    return suggestion_stats(latest_suggestions(Tables(spark, base).suggestions))


SUGGESTION_STATS_SQL = """
WITH l AS (SELECT DISTINCT * FROM suggestions s WHERE extracted_on =
           (SELECT max(extracted_on) FROM suggestions t WHERE t.suggestionid = s.suggestionid))
SELECT year(suggesteddate) AS year, month(suggesteddate) AS month, status, count(*) AS suggestions,
       CAST(NULL AS BIGINT) AS requesters FROM l GROUP BY 1, 2, 3
UNION ALL
SELECT year(suggesteddate), NULL, NULL, count(*), count(DISTINCT suggestedby) FROM l GROUP BY 1
"""

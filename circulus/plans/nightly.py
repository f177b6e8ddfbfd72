"""The whole nightly run of the loan warehouse, and the check of its whole history.

The run drops rows that an earlier rerun loaded twice, brings changed loans up
to date, adds new loans with every column coded, and clears the pseudonyms of
loans past the retention period.  Running it again changes nothing.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ..functions.dates import as_timestamp, ts_lit
from ..sources.sinks import overwrite_bucketed, overwrite_partitions, store_buckets
from ..sources.tables import Tables
from .members import DEMO_SALT, TOWNS, _sql_list, census_area, town_code
from .occupancy import DEMO_TIMETABLE, _timetable_sql
from .warehouse import (PARTITION, apply_loan_changes, apply_retention, code_loans, issued_since, loan_changes,
                        months_of, not_stored, numbered, retention_cutoff, with_partition)

log = logging.getLogger(__name__)


def complete_changes(t: Tables, since) -> DataFrame:
    """Changes of closed loans, with the member's present town and area and the copy's creation date."""
    changes = loan_changes(t.old_issues, since)
    keys = t.old_issues.select(F.col("issue_id").alias("chg_id"), "borrowernumber", "itemnumber")
    members = t.borrowers.select("borrowernumber", town_code().alias("adh_geo_ville"),
                                 census_area().alias("adh_geo_iris_code"))
    items = t.copies.select("itemnumber", F.col("dateaccessioned").alias("doc_item_date_creation"))
    return (changes.join(keys, "chg_id").join(members, "borrowernumber", "left").join(items, "itemnumber", "left")
            .drop("borrowernumber", "itemnumber"))


def loans_to_add(t: Tables, facts: DataFrame, since, salt: str, timetable) -> DataFrame:
    """Coded rows of loans issued since the cutoff and not stored yet.

    A loan that is both open and closed counts as closed.  The copy's number
    comes from the loan, so it stays known once the copy is deleted.
    """
    recent = F.col("issuedate") >= ts_lit(since)
    still_open = not_stored(t.issues.where(recent), "issue_id", t.old_issues, "issue_id")
    source = t.old_issues.where(recent).unionByName(still_open)
    fresh = not_stored(source, "issue_id", issued_since(facts, since), "pret_source_id")
    coded = code_loans(fresh, t.borrowers, t.copies, t.biblio, salt, [F.col("itemnumber").alias("loan_item")], timetable)
    return coded.withColumn("doc_item_id", F.col("loan_item")).drop("loan_item")


def refreshed(facts: DataFrame, changes: DataFrame, new_rows: DataFrame, now) -> DataFrame:
    """``facts`` without rerun copies, with ``changes`` applied, ``new_rows`` added and old pseudonyms cleared."""
    first = facts.groupBy(F.col("pret_source_id").alias("loan")).agg(F.min("pret_id").alias("kept"))
    # No id is below the smallest.  Compared so, the loan stays the only join key, by which facts may lie in buckets.
    kept = facts.join(first, F.col("pret_source_id") == F.col("loan")).where("pret_id <= kept").select(*facts.columns)
    return apply_retention(apply_loan_changes(kept, changes).unionByName(new_rows), now)


def nightly_run_job(spark: SparkSession, base: str, since="2025-12-24", now="2026-01-01 02:00:00",
                    salt: str = DEMO_SALT, timetable=DEMO_TIMETABLE) -> DataFrame:
    """The whole fact table as the nightly run leaves it."""
    t = Tables(spark, base)
    facts = t.loan_facts
    new_rows = numbered(loans_to_add(t, facts, since, salt, timetable), facts, ts_lit(now))
    return refreshed(facts, complete_changes(t, since), new_rows, as_timestamp(now))


def run_nightly(spark: SparkSession, base: str, facts_path: str, since, now, salt: str,
                timetable=DEMO_TIMETABLE, copies_since=None) -> dict[str, int]:
    """Write the nightly run into the month-partitioned fact table at ``facts_path``.

    Only months with a repeated, changed, new or expired row are read in full
    and rewritten.  Reruns repeat recent loans only, so once the history is
    clean ``copies_since`` can limit the search for them to loans issued since
    that day.  Returns and logs how many loans were added and how many changed
    loans were brought up to date.
    """
    return _run(Tables(spark, base), spark.read.parquet(facts_path), since, now, salt, timetable, copies_since,
                lambda result: overwrite_partitions(spark, result, facts_path, [PARTITION]))


def store_nightly_buckets(facts: DataFrame, table: str, buckets: int) -> None:
    """Save loan facts as a catalogue table by month, dealt into ``buckets`` by loan, for ``run_nightly_buckets``.

    Choose ``buckets`` so that one of a month holds some 100 MB.
    """
    store_buckets(with_partition(facts), table, "pret_source_id", buckets, [PARTITION])


def run_nightly_buckets(spark: SparkSession, base: str, table: str, buckets: int, since, now, salt: str,
                        timetable=DEMO_TIMETABLE, copies_since=None) -> dict[str, int]:
    """``run_nightly`` on a table of ``store_nightly_buckets``: loans meet their facts where these lie."""
    return _run(Tables(spark, base), spark.table(table), since, now, salt, timetable, copies_since,
                lambda result: overwrite_bucketed(spark, result, table, "pret_source_id", buckets, [PARTITION]))


def _run(t: Tables, facts: DataFrame, since, now, salt: str, timetable, copies_since,
         write: Callable[[DataFrame], None]) -> dict[str, int]:
    changes = complete_changes(t, since)
    new_rows = numbered(loans_to_add(t, facts, since, salt, timetable), facts, ts_lit(now))
    searched = facts if copies_since is None else issued_since(facts, copies_since)
    repeated = searched.groupBy("pret_source_id").agg(F.count("*").alias("n"), F.min("pret_date_pret").alias("pret_date_pret")) \
        .where("n > 1")
    expired = facts.where((F.col("pret_date_pret") < ts_lit(retention_cutoff(as_timestamp(now)))) & F.col("adh_id").isNotNull())
    touched = [repeated.select("pret_date_pret"), expired.select("pret_date_pret"), new_rows.select("pret_date_pret"),
               changes.select(F.col("chg_issued").alias("pret_date_pret"))]
    months = months_of(reduce(DataFrame.unionByName, touched), "pret_date_pret")

    added, updated = Observation("added"), Observation("updated")
    n = F.count(F.lit(1)).alias("rows")
    scope = facts.where(F.col(PARTITION).isin(months))
    stored_changes = changes.join(scope.select(F.col("pret_source_id").alias("chg_id")), "chg_id", "left_semi")
    write(refreshed(scope, stored_changes.observe(updated, n), with_partition(new_rows).observe(added, n), as_timestamp(now)))
    counts = {"added": added.get["rows"], "updated": updated.get["rows"]}
    log.info("nightly loan run: %s", counts)
    return counts


def coded_loans_sql(source: str, salt: str = DEMO_SALT) -> str:
    """DuckDB statement of complete fact rows of the loans in ``source``, for checking the Spark job."""
    town = "upper(trim(regexp_replace(m.city, '\\s+', ' ', 'g')))"
    institution = "m.categorycode IN ('ECOL', 'CLAS', 'COLS')"
    return f"""
SELECT l.issue_id AS pret_source_id, l.issuedate AS pret_date_pret, l.returndate AS pret_date_retour_effectif,
  l.date_due AS pret_date_retour_prevue, coalesce(l.renewals, 0) AS pret_nb_renouvellement,
  l.branchcode AS pret_site_pret_code,
  CASE WHEN l.branchcode = 'BUS' THEN coalesce((SELECT max_by(t.stop, t.priority) FROM {_timetable_sql(DEMO_TIMETABLE)}
    WHERE t.weekday = isodow(l.issuedate)
      AND epoch(l.issuedate - date_trunc('day', l.issuedate)) BETWEEN t.start_s AND t.end_s), 'INC') END AS pret_bus_arret_code,
  l.returnbranch AS pret_site_retour_code,
  substr(sha256('{salt}' || CAST(l.borrowernumber AS VARCHAR)), 33, 10) AS adh_id,
  CASE WHEN m.borrowernumber IS NULL THEN NULL WHEN {institution} THEN 'NP' WHEN m.title = 'Madame' THEN 'F'
       WHEN m.title = 'Monsieur' THEN 'M' ELSE 'NC' END AS adh_sexe_code,
  CASE WHEN m.borrowernumber IS NULL THEN NULL WHEN {institution} THEN 'NP' WHEN m.dateofbirth IS NULL THEN 'NC'
       ELSE CAST(year(l.issuedate) - year(m.dateofbirth) AS VARCHAR) END AS adh_age,
  CASE WHEN m.city IS NULL THEN NULL WHEN {town} IN ({_sql_list(TOWNS)}) THEN {town} ELSE 'AUTRE' END AS adh_geo_ville,
  CASE WHEN starts_with(m.altcontactcountry, '59') THEN m.altcontactcountry END AS adh_geo_iris_code,
  m.categorycode AS adh_inscription_carte_code, m.branchcode AS adh_inscription_site_code,
  CASE WHEN m.borrowernumber IS NULL THEN NULL WHEN {institution} THEN 'I' ELSE 'C' END AS adh_inscription_carte_personnalite_code,
  CAST(year(l.issuedate) - year(m.dateenrolled) AS INT) AS adh_inscription_nb_annees_adhesion,
  c.biblionumber AS doc_biblio_id, b.title AS doc_biblio_titre, b.itemtype AS doc_biblio_support_code,
  CASE WHEN regexp_full_match(b.publicationyear, '[0-9]{{4}}') THEN CAST(b.publicationyear AS INT) END AS doc_biblio_annee_publication,
  l.itemnumber AS doc_item_id, c.barcode AS doc_item_code_barre, c.ccode AS doc_item_collection_ccode,
  c.homebranch AS doc_item_site_detenteur_code, c.location AS doc_item_localisation_code,
  c.itemcallnumber AS doc_item_cote, c.dateaccessioned AS doc_item_date_creation
FROM {source} l LEFT JOIN borrowers m ON m.borrowernumber = l.borrowernumber
LEFT JOIN copies c ON c.itemnumber = l.itemnumber LEFT JOIN biblio b ON b.biblionumber = c.biblionumber"""


# Every column but the warehouse id, which is only unique.
NIGHTLY_RUN_SQL = f"""
WITH source AS (SELECT * FROM old_issues UNION ALL SELECT * FROM issues WHERE issue_id NOT IN (SELECT issue_id FROM old_issues)),
fresh AS (SELECT * FROM source WHERE issuedate >= TIMESTAMP '2025-12-24'
          AND issue_id NOT IN (SELECT pret_source_id FROM loan_facts)),
changed AS (SELECT * FROM old_issues WHERE issuedate < TIMESTAMP '2025-12-24' AND timestamp >= TIMESTAMP '2025-12-24'),
codes AS ({coded_loans_sql('changed')}),
stored AS (SELECT f.* REPLACE (
    CASE WHEN c.issue_id IS NULL THEN f.pret_date_retour_effectif ELSE c.returndate END AS pret_date_retour_effectif,
    CASE WHEN c.issue_id IS NULL THEN f.pret_date_retour_prevue ELSE c.date_due END AS pret_date_retour_prevue,
    CASE WHEN c.issue_id IS NULL THEN f.pret_nb_renouvellement ELSE c.renewals END AS pret_nb_renouvellement,
    CASE WHEN c.issue_id IS NULL THEN f.adh_geo_ville ELSE k.adh_geo_ville END AS adh_geo_ville,
    CASE WHEN c.issue_id IS NULL THEN f.adh_geo_iris_code ELSE k.adh_geo_iris_code END AS adh_geo_iris_code,
    CASE WHEN c.issue_id IS NULL THEN f.doc_item_date_creation ELSE k.doc_item_date_creation END AS doc_item_date_creation,
    CASE WHEN c.issue_id IS NULL THEN f.updated_on ELSE c.timestamp END AS updated_on)
  FROM loan_facts f LEFT JOIN changed c ON c.issue_id = f.pret_source_id LEFT JOIN codes k ON k.pret_source_id = f.pret_source_id
  WHERE f.pret_id = (SELECT min(pret_id) FROM loan_facts g WHERE g.pret_source_id = f.pret_source_id)),
after_run AS (SELECT * EXCLUDE (pret_id) FROM stored UNION ALL BY NAME
              SELECT *, TIMESTAMP '2026-01-01 02:00:00' AS updated_on FROM ({coded_loans_sql('fresh')}))
SELECT * REPLACE (CASE WHEN pret_date_pret >= TIMESTAMP '2025-01-01' THEN adh_id END AS adh_id) FROM after_run
"""


# ---------------------------------------------------------------- drift

def warehouse_drift(facts: DataFrame, closed: DataFrame, still_open: DataFrame) -> DataFrame:
    """One row per fact and field whose stored value differs from the source loan.

    ``field`` is return_date, due_date, renewals or return_site, or ``loan``
    where no source table has the loan.  Missing renewals count as none.
    """
    def source(loans: DataFrame, name: str) -> DataFrame:
        return loans.select(F.col("issue_id").alias("pret_source_id"),
                            F.struct("returndate", "date_due", "renewals", "returnbranch").alias(name))

    rows = facts.join(source(closed, "closed"), "pret_source_id", "left") \
        .join(source(still_open, "open"), "pret_source_id", "left") \
        .withColumn("loan", F.coalesce("closed", "open"))

    def text(value: Column, is_time: bool) -> Column:
        return F.date_format(value, "yyyy-MM-dd HH:mm:ss") if is_time else value.cast("string")

    def compared(field: str, stored: str, loan_field: str, is_time: bool = False) -> Column:
        old, new = F.col(stored), F.col("loan")[loan_field]
        if field == "renewals":
            same = F.coalesce(old, F.lit(0)) == F.coalesce(new, F.lit(0))
        else:
            same = old.eqNullSafe(new)
        return F.when(~same, F.struct(F.lit(field).alias("field"), text(old, is_time).alias("stored"),
                                      text(new, is_time).alias("source")))

    none = F.lit(None).cast("string")
    unknown = F.array(F.struct(F.lit("loan").alias("field"), none.alias("stored"), none.alias("source")))
    differing = F.array_compact(F.array(
        compared("return_date", "pret_date_retour_effectif", "returndate", True),
        compared("due_date", "pret_date_retour_prevue", "date_due", True),
        compared("renewals", "pret_nb_renouvellement", "renewals"),
        compared("return_site", "pret_site_retour_code", "returnbranch")))
    found = F.when(F.col("loan").isNull(), unknown).otherwise(differing)
    return rows.select("pret_id", "pret_source_id", F.inline(found))


def warehouse_drift_job(spark: SparkSession, base: str) -> DataFrame:
    """Every stored loan value that no longer agrees with the source, over all years."""
    t = Tables(spark, base)
    return warehouse_drift(t.loan_facts, t.old_issues, t.issues)


WAREHOUSE_DRIFT_SQL = """
WITH s AS (SELECT * FROM old_issues UNION ALL SELECT * FROM issues WHERE issue_id NOT IN (SELECT issue_id FROM old_issues)),
j AS (SELECT * FROM loan_facts f LEFT JOIN s ON s.issue_id = f.pret_source_id)
SELECT pret_id, pret_source_id, 'loan' AS field, NULL AS stored, NULL AS source FROM j WHERE issue_id IS NULL
UNION ALL SELECT pret_id, pret_source_id, 'return_date', strftime(pret_date_retour_effectif, '%Y-%m-%d %H:%M:%S'),
  strftime(returndate, '%Y-%m-%d %H:%M:%S') FROM j WHERE issue_id IS NOT NULL AND pret_date_retour_effectif IS DISTINCT FROM returndate
UNION ALL SELECT pret_id, pret_source_id, 'due_date', strftime(pret_date_retour_prevue, '%Y-%m-%d %H:%M:%S'),
  strftime(date_due, '%Y-%m-%d %H:%M:%S') FROM j WHERE issue_id IS NOT NULL AND pret_date_retour_prevue IS DISTINCT FROM date_due
UNION ALL SELECT pret_id, pret_source_id, 'renewals', CAST(pret_nb_renouvellement AS VARCHAR), CAST(renewals AS VARCHAR)
  FROM j WHERE issue_id IS NOT NULL AND coalesce(pret_nb_renouvellement, 0) <> coalesce(renewals, 0)
UNION ALL SELECT pret_id, pret_source_id, 'return_site', pret_site_retour_code, returnbranch
  FROM j WHERE issue_id IS NOT NULL AND pret_site_retour_code IS DISTINCT FROM returnbranch
"""

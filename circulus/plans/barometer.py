"""Reading-barometer extract: a year's book acquisitions and loans in four
overlapping genres (comics, non-fiction, fiction, youth), each with the
catalogue details of its title.

A copy or loan may belong to several genres; it is exploded once per matching
genre, so each (genre, row) pair appears once.  Genre rules are predicates on
the collection code, its level-2 label and the call number, passed as a
parameter.  Only titles that appear in the extract are parsed from their
MARCXML metadata, and rows whose title has no metadata fall out, as the
barometer needs the catalogue fields.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import Tables
from .activity import in_range
from .catalogue import EXTRACT_COLUMNS, catalogue_extract
from .collections import unique_facts_where, with_levels

# Title formats counted as books: codes of the source catalogue system, then
# those of the extract (books, children's books, comics).
BOOK_FORMATS = ["LI", "LV", "LS", "LIJ", "BD"]

Rule = Callable[[Column, Column, Column], Column]


def _comics(ccode: Column, lib2: Column, call: Column) -> Column:
    return (lib2 == "Bande dessinée") | call.startswith("BD") | call.startswith("FR/BD")


# Genre -> predicate on (collection code, level-2 label, call number).
DEFAULT_GENRES: dict[str, Rule] = {
    "comics": _comics,
    "non_fiction": lambda ccode, lib2, call: (lib2 == "Documentaire") | call.rlike(r"^(FR/)?[0-9]"),
    "fiction": lambda ccode, lib2, call: (lib2 == "Fiction") | call.rlike(r"^(FR/)?R "),
    "youth": lambda ccode, lib2, call: ccode.startswith("J")
    & ~F.coalesce(lib2 == "Bande dessinée", F.lit(False)),
}

BAROMETER_COLUMNS = ["kind", "genre", "event_date", "loan_id", "itemnumber", "biblionumber",
                     "itemtype", "ccode", "itemcallnumber", *EXTRACT_COLUMNS[1:]]


def genres_of(rules: dict[str, Rule], ccode="ccode", lib2="lib2", call="itemcallnumber") -> Column:
    """Array of the genres whose rule holds (null rule results count as false)."""
    tagged = [F.when(F.coalesce(rule(F.col(ccode), F.col(lib2), F.col(call)), F.lit(False)),
                     F.lit(name)) for name, rule in rules.items()]
    return F.filter(F.array(*tagged), lambda g: g.isNotNull())


def barometer_extract(copies: DataFrame, biblio: DataFrame, facts: DataFrame,
                      collections: DataFrame, year: int,
                      rules: dict[str, Rule] | None = None,
                      book_formats=BOOK_FORMATS) -> DataFrame:
    rules = rules or DEFAULT_GENRES
    start, end = dt.datetime(year, 1, 1), dt.datetime(year + 1, 1, 1)
    types = biblio.select("biblionumber", "itemtype")
    acquisitions = (copies.where((F.col("dateaccessioned") >= F.lit(start.date()))
                                 & (F.col("dateaccessioned") < F.lit(end.date())))
                    .join(types, "biblionumber")
                    .select(F.lit("acquisition").alias("kind"),
                            F.col("dateaccessioned").cast("timestamp_ntz").alias("event_date"),
                            F.lit(None).cast("bigint").alias("loan_id"), "itemnumber",
                            "biblionumber", "itemtype", "ccode", "itemcallnumber"))
    loans = (unique_facts_where(facts, in_range("pret_date_pret", start, end),
                                ["pret_date_pret", "doc_item_id", "doc_biblio_id",
                                 "doc_biblio_support_code", "doc_item_collection_ccode",
                                 "doc_item_cote"])
             .where(F.col("doc_item_id").isNotNull() & F.col("doc_biblio_id").isNotNull())
             .select(F.lit("loan").alias("kind"), F.col("pret_date_pret").alias("event_date"),
                     F.col("pret_source_id").alias("loan_id"),
                     F.col("doc_item_id").alias("itemnumber"),
                     F.col("doc_biblio_id").alias("biblionumber"),
                     F.col("doc_biblio_support_code").alias("itemtype"),
                     F.col("doc_item_collection_ccode").alias("ccode"),
                     F.col("doc_item_cote").alias("itemcallnumber")))
    rows = with_levels(acquisitions.unionByName(loans).where(F.col("itemtype").isin(*book_formats)),
                       collections)
    tagged = rows.select(*rows.columns, F.explode(genres_of(rules)).alias("genre"))
    titles = biblio.join(tagged.select("biblionumber").distinct(), "biblionumber", "left_semi")
    details = catalogue_extract(titles)
    return tagged.join(details, "biblionumber").select(*BAROMETER_COLUMNS)


def barometer_extract_job(spark: SparkSession, base: str, year: int = 2025) -> DataFrame:
    t = Tables(spark, base)
    return barometer_extract(t.copies, t.biblio, t.loan_facts, t.collection_codes, year)


def _barometer_sql() -> str:
    from .catalogue import CATALOGUE_EXTRACT_SQL
    fields = ", ".join(f"cat.{c}" for c in EXTRACT_COLUMNS[1:])
    formats = ", ".join(repr(f) for f in BOOK_FORMATS)
    return f"""
WITH uf AS (SELECT * FROM loan_facts f
    WHERE pret_date_pret >= TIMESTAMP '2025-01-01' AND pret_date_pret < TIMESTAMP '2026-01-01'
      AND pret_id = (SELECT min(pret_id) FROM loan_facts g WHERE g.pret_source_id = f.pret_source_id)),
cat AS ({CATALOGUE_EXTRACT_SQL}),
ev AS (
  SELECT 'acquisition' AS kind, CAST(c.dateaccessioned AS TIMESTAMP) AS event_date,
         CAST(NULL AS BIGINT) AS loan_id, c.itemnumber, c.biblionumber, b.itemtype, c.ccode, c.itemcallnumber
  FROM copies c JOIN biblio b USING (biblionumber)
  WHERE c.dateaccessioned >= DATE '2025-01-01' AND c.dateaccessioned < DATE '2026-01-01'
  UNION ALL
  SELECT 'loan', pret_date_pret, pret_source_id, doc_item_id, doc_biblio_id, doc_biblio_support_code,
         doc_item_collection_ccode, doc_item_cote
  FROM uf WHERE doc_item_id IS NOT NULL AND doc_biblio_id IS NOT NULL),
r AS (SELECT ev.*, k.lib2 FROM ev LEFT JOIN collection_codes k ON k.ccode = ev.ccode
      WHERE ev.itemtype IN ({formats})),
g AS (
  SELECT *, 'comics' AS genre FROM r WHERE lib2 = 'Bande dessinée' OR starts_with(itemcallnumber, 'BD')
      OR starts_with(itemcallnumber, 'FR/BD')
  UNION ALL SELECT *, 'non_fiction' FROM r
      WHERE lib2 = 'Documentaire' OR regexp_matches(itemcallnumber, '^(FR/)?[0-9]')
  UNION ALL SELECT *, 'fiction' FROM r WHERE lib2 = 'Fiction' OR regexp_matches(itemcallnumber, '^(FR/)?R ')
  UNION ALL SELECT *, 'youth' FROM r
      WHERE starts_with(ccode, 'J') AND NOT coalesce(lib2 = 'Bande dessinée', false))
SELECT g.kind, g.genre, g.event_date, g.loan_id, g.itemnumber, g.biblionumber, g.itemtype, g.ccode,
       g.itemcallnumber, {fields}
FROM g JOIN cat ON cat.biblionumber = g.biblionumber
"""


BAROMETER_EXTRACT_SQL = _barometer_sql()

"""Collection-policy sheets: for each named selection of collections, its
volume, usage and weight in its sector, as the staff in charge of it review
them once a year.

A selection is a set of rows ``(sheet, level, label)``: the collections whose
label at ``level`` (1 broad .. 4 narrow) is ``label`` belong to the sheet.  The
dictionary is unpivoted to ``(ccode, level, label)`` and joined to the
selections, which gives a small code-to-sheet table that is broadcast to the
copies and loans.  Distinct borrowers and items are recounted per sheet from
the loans, never summed from the collections.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.numbers import round_even, safe_divide
from ..operators.rollup import LEVELS
from ..sources.tables import Tables
from .activity import in_range
from .collections import SCOPES, count_if, in_scope, unique_facts_where


def dictionary_levels(collections: DataFrame) -> DataFrame:
    """``(ccode, lib1, level, label, sub_label)``: each collection code once per level,
    with the label one level below (null at the narrowest level)."""
    parts = []
    for n, name in enumerate(LEVELS, start=1):
        below = F.col(LEVELS[n]) if n < len(LEVELS) else F.lit(None).cast("string")
        parts.append(collections.select("ccode", "lib1", F.lit(n).alias("level"),
                                        F.col(name).alias("label"), below.alias("sub_label")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.where(F.col("label").isNotNull())


def default_sheet_codes(collections: DataFrame) -> DataFrame:
    """``(sheet, ccode, lib1, sub_label)`` of one sheet per level-2 group of each
    sector ("Adultes - Fiction"), with the collections that have a level-3 label."""
    named = F.col("lib1").isNotNull() & F.col("lib2").isNotNull() & F.col("lib3").isNotNull()
    return collections.where(named).select(F.concat_ws(" - ", "lib1", "lib2").alias("sheet"), "ccode", "lib1",
                                           F.col("lib4").alias("sub_label")).distinct()


def sheet_codes(collections: DataFrame, selections: DataFrame) -> DataFrame:
    """``(sheet, ccode, lib1, sub_label)`` for every collection a sheet selects."""
    return (dictionary_levels(collections)
            .join(selections.select("sheet", "level", "label"), ["level", "label"])
            .select("sheet", "ccode", "lib1", "sub_label").distinct())


def _pct(a, b, scale: float = 100.0) -> Column:
    return round_even(safe_divide(a, b) * scale, 1)


def policy_sheets(copies: DataFrame, collections: DataFrame, issues: DataFrame,
                  facts: DataFrame, year: int, selections: DataFrame | None = None,
                  scope: str = "main") -> DataFrame:
    """One row per sheet: volume, renewal and growth; loans and borrowers over three
    years with growth; turnover, active, out and idle shares of borrowable stock;
    the sheet's share of its sector's stock, acquisitions and loans; and its
    sub-collections."""
    codes = default_sheet_codes(collections) if selections is None else sheet_codes(collections, selections)
    code_sheet = codes.select("sheet", "ccode")
    jan1, jan1_next = dt.datetime(year, 1, 1), dt.datetime(year + 1, 1, 1)
    idle_since = dt.date(year - 2, 1, 1)

    on_loan = issues.where(F.col("itemnumber").isNotNull()).select("itemnumber").distinct() \
        .withColumn("on_loan", F.lit(True))
    stock_rows = in_scope(copies, scope).select(
        "itemnumber", "ccode", "notforloan", "damaged", "itemlost", "dateaccessioned",
        "datelastborrowed", "withdrawn", "withdrawn_on").join(on_loan, "itemnumber", "left")
    borrowable = (F.col("notforloan") == 0) & (F.col("damaged") == 0) & (F.col("itemlost") == 0)
    created = (F.col("dateaccessioned") >= F.lit(jan1.date())) & \
        (F.col("dateaccessioned") < F.lit(jan1_next.date()))
    stock = stock_rows.join(code_sheet, "ccode").groupBy("sheet").agg(
        F.count("*").alias("total"),
        count_if(borrowable).alias("borrowable"),
        count_if(created).alias("created"),
        count_if((F.col("withdrawn") > 0) & in_range("withdrawn_on", jan1, jan1_next)).alias("removed"),
        count_if(borrowable & F.col("on_loan").isNotNull()).alias("out"),
        count_if(borrowable & (F.col("datelastborrowed").isNull()
                               | (F.col("datelastborrowed") < F.lit(idle_since)))).alias("idle"))

    loan_rows = unique_facts_where(
        facts, in_range("pret_date_pret", dt.datetime(year - 2, 1, 1), jan1_next),
        ["pret_date_pret", "adh_id", "doc_item_id", "doc_item_collection_ccode", "doc_item_localisation_code"]) \
        .where(SCOPES[scope](F.col("doc_item_localisation_code"))) \
        .withColumn("year", F.year("pret_date_pret"))
    per_year = (loan_rows.join(code_sheet.withColumnRenamed("ccode", "doc_item_collection_ccode"),
                               "doc_item_collection_ccode")
                .groupBy("sheet", "year")
                .agg(F.count("*").alias("loans"), F.countDistinct("adh_id").alias("borrowers"),
                     F.countDistinct("doc_item_id").alias("items")))

    def at(measure: str, y: int) -> Column:
        return F.coalesce(F.max(F.when(F.col("year") == y, F.col(measure))), F.lit(0))

    usage = per_year.groupBy("sheet").agg(
        at("loans", year).alias("loans"), at("loans", year - 1).alias("loans_prev"),
        at("loans", year - 2).alias("loans_prev2"), at("borrowers", year).alias("borrowers"),
        at("borrowers", year - 1).alias("borrowers_prev"),
        at("borrowers", year - 2).alias("borrowers_prev2"), at("items", year).alias("items_lent"))

    sector_of = codes.groupBy("sheet").agg(
        F.min("lib1").alias("sector"),
        F.array_sort(F.collect_set("sub_label")).alias("sub_collections"))
    levels = collections.select("ccode", "lib1")
    sector_stock = stock_rows.join(levels, "ccode").groupBy(F.col("lib1").alias("sector")).agg(
        F.count("*").alias("sector_total"), count_if(created).alias("sector_created"))
    sector_loans = (loan_rows.where(F.col("year") == year)
                    .join(levels.withColumnRenamed("ccode", "doc_item_collection_ccode"),
                          "doc_item_collection_ccode")
                    .groupBy(F.col("lib1").alias("sector")).agg(F.count("*").alias("sector_loans")))

    out = (sector_of.join(stock, "sheet", "left").join(usage, "sheet", "left")
           .join(sector_stock, "sector", "left").join(sector_loans, "sector", "left")
           .fillna(0, ["total", "borrowable", "created", "removed", "out", "idle", "loans",
                       "loans_prev", "loans_prev2", "borrowers", "borrowers_prev",
                       "borrowers_prev2", "items_lent", "sector_total", "sector_created",
                       "sector_loans"]))
    return out.select(
        "sheet", "sector", "sub_collections", "total", "borrowable", "created", "removed",
        _pct("created", "borrowable").alias("renewal"),
        _pct(F.col("created") - F.col("removed"), "borrowable").alias("net_growth"),
        "loans", "loans_prev", "loans_prev2",
        _pct(F.col("loans") - F.col("loans_prev"), "loans_prev").alias("loan_growth_1y"),
        _pct(F.col("loans") - F.col("loans_prev2"), "loans_prev2").alias("loan_growth_2y"),
        "borrowers", "borrowers_prev", "borrowers_prev2",
        _pct(F.col("borrowers") - F.col("borrowers_prev"), "borrowers_prev")
        .alias("borrower_growth_1y"),
        _pct(F.col("borrowers") - F.col("borrowers_prev2"), "borrowers_prev2")
        .alias("borrower_growth_2y"),
        _pct("loans", "borrowable", 1.0).alias("turnover"),
        _pct("items_lent", "borrowable").alias("active_share"),
        _pct("out", "borrowable").alias("out_share"),
        _pct("idle", "borrowable").alias("idle_share"),
        "sector_total", "sector_created", "sector_loans",
        _pct("total", "sector_total").alias("share_of_sector_stock"),
        _pct("created", "sector_created").alias("share_of_sector_acquisitions"),
        _pct("loans", "sector_loans").alias("share_of_sector_loans"))


def policy_sheets_job(spark: SparkSession, base: str, year: int = 2025) -> DataFrame:
    t = Tables(spark, base)
    return policy_sheets(t.copies, t.collection_codes, t.issues, t.loan_facts, year)


def _pct_sql(a: str, b: str, scale: str = "100.0") -> str:
    return f"round_even({scale} * ({a}) / nullif(CAST({b} AS DOUBLE), 0), 1)"


POLICY_SHEETS_SQL = f"""
WITH codes AS (SELECT DISTINCT lib1 || ' - ' || lib2 AS sheet, ccode, lib1, lib4 AS sub_label FROM collection_codes
          WHERE lib1 IS NOT NULL AND lib2 IS NOT NULL AND lib3 IS NOT NULL),
cs AS (SELECT DISTINCT sheet, ccode FROM codes),
st AS (SELECT c.*, c.itemnumber IN (SELECT itemnumber FROM issues WHERE itemnumber IS NOT NULL) AS on_loan,
              notforloan = 0 AND damaged = 0 AND itemlost = 0 AS borrowable_,
              year(dateaccessioned) = 2025 AS created_
       FROM copies c WHERE location NOT IN ('MUS1A', 'BUS1A', 'MED0A')),
stock AS (SELECT cs.sheet, count(*) AS total, count(*) FILTER (WHERE borrowable_) AS borrowable,
            count(*) FILTER (WHERE created_) AS created,
            count(*) FILTER (WHERE withdrawn > 0 AND year(withdrawn_on) = 2025) AS removed,
            count(*) FILTER (WHERE borrowable_ AND on_loan) AS out,
            count(*) FILTER (WHERE borrowable_ AND (datelastborrowed IS NULL
                                                   OR datelastborrowed < DATE '2023-01-01')) AS idle
          FROM st JOIN cs ON cs.ccode = st.ccode GROUP BY cs.sheet),
uf AS (SELECT *, year(pret_date_pret) AS yr FROM loan_facts f
       WHERE pret_date_pret >= TIMESTAMP '2023-01-01' AND pret_date_pret < TIMESTAMP '2026-01-01'
         AND doc_item_localisation_code NOT IN ('MUS1A', 'BUS1A', 'MED0A')
         AND pret_id = (SELECT min(pret_id) FROM loan_facts g WHERE g.pret_source_id = f.pret_source_id)),
py AS (SELECT cs.sheet, yr, count(*) AS loans, count(DISTINCT adh_id) AS borrowers,
              count(DISTINCT doc_item_id) AS items
       FROM uf JOIN cs ON cs.ccode = uf.doc_item_collection_ccode GROUP BY 1, 2),
us AS (SELECT sheet,
         coalesce(max(loans) FILTER (WHERE yr = 2025), 0) AS loans,
         coalesce(max(loans) FILTER (WHERE yr = 2024), 0) AS loans_prev,
         coalesce(max(loans) FILTER (WHERE yr = 2023), 0) AS loans_prev2,
         coalesce(max(borrowers) FILTER (WHERE yr = 2025), 0) AS borrowers,
         coalesce(max(borrowers) FILTER (WHERE yr = 2024), 0) AS borrowers_prev,
         coalesce(max(borrowers) FILTER (WHERE yr = 2023), 0) AS borrowers_prev2,
         coalesce(max(items) FILTER (WHERE yr = 2025), 0) AS items_lent
       FROM py GROUP BY sheet),
so AS (SELECT sheet, min(lib1) AS sector, list_sort(list_distinct(list(sub_label))) AS sub_collections
       FROM codes GROUP BY sheet),
ss AS (SELECT k.lib1 AS sector, count(*) AS sector_total, count(*) FILTER (WHERE created_) AS sector_created
       FROM st JOIN collection_codes k ON k.ccode = st.ccode GROUP BY 1),
sl AS (SELECT k.lib1 AS sector, count(*) AS sector_loans
       FROM uf JOIN collection_codes k ON k.ccode = uf.doc_item_collection_ccode WHERE yr = 2025 GROUP BY 1),
j AS (SELECT so.sheet, so.sector, so.sub_collections,
        coalesce(total, 0) AS total, coalesce(borrowable, 0) AS borrowable, coalesce(created, 0) AS created,
        coalesce(removed, 0) AS removed, coalesce(out, 0) AS out, coalesce(idle, 0) AS idle,
        coalesce(loans, 0) AS loans, coalesce(loans_prev, 0) AS loans_prev,
        coalesce(loans_prev2, 0) AS loans_prev2, coalesce(borrowers, 0) AS borrowers,
        coalesce(borrowers_prev, 0) AS borrowers_prev, coalesce(borrowers_prev2, 0) AS borrowers_prev2,
        coalesce(items_lent, 0) AS items_lent, coalesce(sector_total, 0) AS sector_total,
        coalesce(sector_created, 0) AS sector_created, coalesce(sector_loans, 0) AS sector_loans
      FROM so LEFT JOIN stock USING (sheet) LEFT JOIN us USING (sheet)
      LEFT JOIN ss USING (sector) LEFT JOIN sl USING (sector))
SELECT sheet, sector, sub_collections, total, borrowable, created, removed,
  {_pct_sql('created', 'borrowable')} AS renewal,
  {_pct_sql('created - removed', 'borrowable')} AS net_growth,
  loans, loans_prev, loans_prev2,
  {_pct_sql('loans - loans_prev', 'loans_prev')} AS loan_growth_1y,
  {_pct_sql('loans - loans_prev2', 'loans_prev2')} AS loan_growth_2y,
  borrowers, borrowers_prev, borrowers_prev2,
  {_pct_sql('borrowers - borrowers_prev', 'borrowers_prev')} AS borrower_growth_1y,
  {_pct_sql('borrowers - borrowers_prev2', 'borrowers_prev2')} AS borrower_growth_2y,
  {_pct_sql('loans', 'borrowable', '1.0')} AS turnover,
  {_pct_sql('items_lent', 'borrowable')} AS active_share,
  {_pct_sql('out', 'borrowable')} AS out_share,
  {_pct_sql('idle', 'borrowable')} AS idle_share,
  sector_total, sector_created, sector_loans,
  {_pct_sql('total', 'sector_total')} AS share_of_sector_stock,
  {_pct_sql('created', 'sector_created')} AS share_of_sector_acquisitions,
  {_pct_sql('loans', 'sector_loans')} AS share_of_sector_loans
FROM j
"""

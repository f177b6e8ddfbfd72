"""National library survey: classes of copies and loans, holdings and usage.

The survey counts stock and loans by class (a format family crossed with the
audience), by audience (children or adults) and by access (open shelves or
not).  Classification is a set of ``CASE`` expressions over collection code,
location and format, so it needs neither a join nor a shuffle; holdings and
usage are one ``GROUPING SETS`` pass each.  Class labels are the survey's
line names, as stored.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.dates import col_
from ..sources.tables import Tables
from .activity import in_range
from .collections import count_if, unique_facts_where, with_levels
from .loads import parse_session_lines

# Collection codes of the children's audience besides every code starting with "J".
YOUTH_CODES = ["A143", "A144", "E01", "E02", "E03", "E04", "E05", "E06", "E07", "E08", "E09",
               "E10", "E11", "E12", "E13", "E14", "E15", "E16", "E17", "E18", "E19", "E20",
               "E21", "E22", "E23", "E24", "E25", "E26", "E27"]
# Collection codes that are children's stock only at one location: (code, location).
YOUTH_CODES_AT = [("P17", "MED2A")]
# Shelving locations on open access; every other location is indirect access.
OPEN_ACCESS_LOCATIONS = ["BUS1A", "MED0B", "MED0C", "MED1A", "MED2A", "MED2B", "MED3A", "MED3B"]
# Location of the stock lent to institutions (schools, care homes).
INSTITUTION_LOCATION = "MED0A"
# Level-1 collection label of the heritage collections.
HERITAGE_LEVEL = "Patrimoine"
# Imprints before this year are counted apart in the heritage subset.
HERITAGE_IMPRINT_BEFORE = 1811
# Item statuses counted as stock: borrowable, on site, on order, processing,
# in repair, set aside and at the bindery.
STOCK_STATUSES = [-1, -2, 0, 2, -4, -3, 5]

# Format codes of each survey family, for the codes of the source catalogue
# system and those of the extract.  Any other format counts as printed books.
FORMAT_FAMILIES = {
    "serial": ["PE", "REV"],
    "graphic": ["IC"],
    "other": ["JE", "JEU"],
    "map": ["CA"],
    "printed_music": ["PA", "PART"],
    "audiobook": ["LS", "LIV-AUDIO"],
    "music": ["DC", "DV", "DG", "K7", "CD"],
    "video": ["VD", "VI", "DVD"],
    "multimedia": ["CR", "ML"],
}
BOOK_FAMILY = "book"

# Stock class of each family; audiovisual families are split by audience.
STOCK_CLASSES = {
    "book": "D1 - Livres imprimés",
    "serial": "D1 - Publications en série imprimées",
    "graphic": "D3 - Documents graphiques",
    "other": "D3 - Autres documents",
    "map": "D3 – Documents cartographiques",
    "printed_music": "D3 – Musique imprimée",
    ("audiobook", "adultes"): "D4 - Documents audiovisuels fonds adultes / Documents sonores : livres enregistrés",
    ("audiobook", "enfants"): "D4 - Documents audiovisuels fonds enfants / Documents sonores : livres enregistrés",
    ("music", "adultes"): "D4 - Documents audiovisuels fonds adultes / Documents sonores : musique",
    ("music", "enfants"): "D4 - Documents audiovisuels fonds enfants / Documents sonores : musique",
    ("video", "adultes"): "D4 - Documents audiovisuels fonds adultes / documents vidéo adultes",
    ("video", "enfants"): "D4 - Documents audiovisuels fonds enfants / documents vidéo enfants",
    "multimedia": "D4 - Total documents multimédia sur support",
}
# Loan class of each family.
LOAN_CLASSES = {
    "book": "E2 - Livres",
    "serial": "E2 – Publications en série imprimées",
    "graphic": "Autres documents",
    "other": "Autres documents",
    "map": "Autres documents",
    "printed_music": "Autres documents",
    "audiobook": "E2 – Documents sonores : livres",
    "music": "E2 – Documents sonores : musique",
    "video": "E2 - Documents vidéo",
    "multimedia": "Autres documents",
}
CHILDREN, ADULTS = "enfants", "adultes"
DIRECT, INDIRECT = "accès direct", "accès indirect"


def format_family(fmt) -> Column:
    fmt = col_(fmt)
    out = F.lit(BOOK_FAMILY)
    for family, codes in FORMAT_FAMILIES.items():
        out = F.when(fmt.isin(*codes), F.lit(family)).otherwise(out)
    return out


def audience(ccode, location) -> Column:
    """Children when the code starts with J, is a listed youth code, or a code
    that is youth stock at that location; adults otherwise (a null code too)."""
    ccode, location = col_(ccode), col_(location)
    child = ccode.startswith("J") | ccode.isin(*YOUTH_CODES)
    for code, loc in YOUTH_CODES_AT:
        child = child | ((ccode == code) & (location == loc))
    return F.when(F.coalesce(child, F.lit(False)), CHILDREN).otherwise(ADULTS)


def access(location) -> Column:
    return F.when(F.coalesce(col_(location).isin(*OPEN_ACCESS_LOCATIONS), F.lit(False)),
                  DIRECT).otherwise(INDIRECT)


def _by_family(table: dict, family: Column, aud: Column) -> Column:
    out = F.lit(None).cast("string")
    for key, label in table.items():
        cond = family == key if isinstance(key, str) else (family == key[0]) & (aud == key[1])
        out = F.when(cond, F.lit(label)).otherwise(out)
    return out


def survey_columns(ccode, location, fmt) -> dict[str, Column]:
    """Audience, access, format family, stock class, loan class and the
    institutional-loan flag of a copy or loan."""
    aud = audience(ccode, location)
    family = format_family(fmt)
    return {
        "audience": aud,
        "access": access(location),
        "family": family,
        "stock_class": _by_family(STOCK_CLASSES, family, aud),
        "loan_class": _by_family(LOAN_CLASSES, family, aud),
        "institutional": F.coalesce(col_(location) == INSTITUTION_LOCATION, F.lit(False)),
    }


# ---------------------------------------------------------------- classes

SURVEY_CLASS_COLUMNS = ["itemnumber", "biblionumber", "ccode", "location", "itemtype", "lib1",
                        "audience", "access", "family", "stock_class", "loan_class",
                        "institutional", "heritage"]


def survey_classes(copies: DataFrame, biblio: DataFrame, collections: DataFrame,
                   keep: tuple[str, ...] = ()) -> DataFrame:
    """Each copy with its survey audience, access, stock class and loan class.

    The format comes from the title record; the heritage flag from the
    collection's level-1 label (the dictionary is small and broadcast).
    """
    titles = biblio.select("biblionumber", "itemtype")
    rows = with_levels(copies.join(titles, "biblionumber", "left"), collections)
    cols = survey_columns("ccode", "location", "itemtype")
    cols["heritage"] = F.coalesce(F.col("lib1") == HERITAGE_LEVEL, F.lit(False))
    return rows.select(*SURVEY_CLASS_COLUMNS[:6], *[cols[c].alias(c) for c in SURVEY_CLASS_COLUMNS[6:]],
                       *keep)


def survey_classes_job(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return survey_classes(t.copies, t.biblio, t.collection_codes)


def _family_sql(fmt: str) -> str:
    whens = " ".join(f"WHEN {fmt} IN ({', '.join(repr(c) for c in codes)}) THEN '{family}'"
                     for family, codes in reversed(list(FORMAT_FAMILIES.items())))
    return f"CASE {whens} ELSE 'book' END"


def _classes_sql(ccode: str, location: str, fmt: str) -> str:
    youth = ", ".join(repr(c) for c in YOUTH_CODES)
    opened = ", ".join(repr(c) for c in OPEN_ACCESS_LOCATIONS)
    stock_whens = " ".join(
        f"WHEN family = '{k}' THEN '{v}'" if isinstance(k, str)
        else f"WHEN family = '{k[0]}' AND audience = '{k[1]}' THEN '{v}'"
        for k, v in STOCK_CLASSES.items())
    loan_whens = " ".join(f"WHEN family = '{k}' THEN '{v}'" for k, v in LOAN_CLASSES.items())
    return f"""
  a AS (SELECT *,
    CASE WHEN starts_with({ccode}, 'J') OR {ccode} IN ({youth})
              OR ({ccode} = 'P17' AND {location} = 'MED2A') THEN 'enfants' ELSE 'adultes' END AS audience,
    CASE WHEN {location} IN ({opened}) THEN 'accès direct' ELSE 'accès indirect' END AS access,
    {_family_sql(fmt)} AS family,
    coalesce({location} = 'MED0A', false) AS institutional
    FROM base),
  k AS (SELECT *, CASE {stock_whens} END AS stock_class, CASE {loan_whens} END AS loan_class FROM a)"""


SURVEY_CLASSES_SQL = """WITH base AS (
  SELECT c.itemnumber, c.biblionumber, c.ccode, c.location, b.itemtype, d.lib1
  FROM copies c LEFT JOIN biblio b USING (biblionumber) LEFT JOIN collection_codes d USING (ccode)),""" \
    + _classes_sql("ccode", "location", "itemtype") + """
SELECT itemnumber, biblionumber, ccode, location, itemtype, lib1, audience, access, family,
       stock_class, loan_class, institutional, coalesce(lib1 = 'Patrimoine', false) AS heritage
FROM k"""


# ---------------------------------------------------------------- holdings

HOLDING_KEYS = ["section", "stock_class", "audience", "access"]


def _level(cols) -> Column:
    out = F.lit(0)
    for c in cols:
        out = out + (F.lit(1) - F.grouping(c))
    return out.cast("int")


def survey_holdings(copies: DataFrame, biblio: DataFrame, collections: DataFrame,
                    year: int, excluded_branch: str = "MUS") -> DataFrame:
    """Items, titles, acquisitions and removals per class, audience and access.

    ``section`` is ``all`` for the whole stock and ``heritage`` for the heritage
    collections, which also count imprints before 1811.  Each section has the
    finest rows (``level`` 3), subtotals per class and audience (2), per class
    (1) and its total (0).  Titles are distinct in every set, never summed.
    """
    start, end = dt.datetime(year, 1, 1), dt.datetime(year + 1, 1, 1)
    keep = ("notforloan", "dateaccessioned", "withdrawn", "withdrawn_on", "homebranch")
    titles = biblio.select("biblionumber", "itemtype", "publicationyear")
    rows = (with_levels(copies.select("itemnumber", "biblionumber", "ccode", "location", *keep)
                        .where(F.col("homebranch") != excluded_branch)
                        .join(titles, "biblionumber", "left"), collections))
    cols = survey_columns("ccode", "location", "itemtype")
    in_stock = F.col("notforloan").isin(*STOCK_STATUSES)
    acquired = (F.col("dateaccessioned") >= F.lit(start.date())) & \
        (F.col("dateaccessioned") < F.lit(end.date()))
    removed = (F.col("withdrawn") > 0) & in_range("withdrawn_on", start, end)
    imprint = F.regexp_extract("publicationyear", r"^(\d{4})", 1)
    old = F.when(imprint != "", imprint.cast("int")) < HERITAGE_IMPRINT_BEFORE
    heritage = F.coalesce(F.col("lib1") == HERITAGE_LEVEL, F.lit(False))
    flagged = rows.select(
        "biblionumber", cols["stock_class"].alias("stock_class"),
        cols["audience"].alias("audience"), cols["access"].alias("access"),
        F.coalesce(in_stock, F.lit(False)).alias("in_stock"),
        F.coalesce(acquired, F.lit(False)).alias("acquired"),
        F.coalesce(removed, F.lit(False)).alias("removed"),
        F.coalesce(old, F.lit(False)).alias("old"),
        F.explode(F.when(heritage, F.array(F.lit("all"), F.lit("heritage")))
                  .otherwise(F.array(F.lit("all")))).alias("section")) \
        .where(F.col("in_stock") | F.col("removed"))
    s, a, x = F.col("stock_class"), F.col("audience"), F.col("access")
    sec = F.col("section")
    sets = [[sec, s, a, x], [sec, s, a], [sec, s], [sec]]
    stock = F.col("in_stock")
    out = flagged.groupingSets(sets, sec, s, a, x).agg(
        _level(["stock_class", "audience", "access"]).alias("level"),
        count_if(stock).alias("items"),
        F.countDistinct(F.when(stock, F.col("biblionumber"))).alias("titles"),
        count_if(stock & F.col("acquired")).alias("acquisitions"),
        F.countDistinct(F.when(stock & F.col("acquired"), F.col("biblionumber")))
        .alias("acquired_titles"),
        count_if(F.col("removed")).alias("removals"),
        count_if(stock & F.col("old")).alias("old_imprints"),
        count_if(stock & F.col("old") & F.col("acquired")).alias("old_imprints_acquired"))
    return out.select("section", "level", "stock_class", "audience", "access", "items", "titles",
                      "acquisitions", "acquired_titles", "removals", "old_imprints",
                      "old_imprints_acquired")


def survey_holdings_job(spark: SparkSession, base: str, year: int = 2025) -> DataFrame:
    t = Tables(spark, base)
    return survey_holdings(t.copies, t.biblio, t.collection_codes, year)


SURVEY_HOLDINGS_SQL = """WITH base AS (
  SELECT c.itemnumber, c.biblionumber, c.ccode, c.location, b.itemtype, b.publicationyear, d.lib1,
         c.notforloan, c.dateaccessioned, c.withdrawn, c.withdrawn_on
  FROM copies c LEFT JOIN biblio b USING (biblionumber) LEFT JOIN collection_codes d USING (ccode)
  WHERE c.homebranch <> 'MUS'),""" + _classes_sql("ccode", "location", "itemtype") + """,
  f AS (SELECT biblionumber, stock_class, audience, access,
          coalesce(notforloan IN (-1, -2, 0, 2, -4, -3, 5), false) AS in_stock,
          coalesce(year(dateaccessioned) = 2025, false) AS acquired,
          coalesce(withdrawn > 0 AND year(withdrawn_on) = 2025, false) AS removed,
          coalesce(TRY_CAST(nullif(regexp_extract(publicationyear, '^([0-9]{4})', 1), '') AS INT) < 1811,
                   false) AS old,
          coalesce(lib1 = 'Patrimoine', false) AS heritage
        FROM k),
  g AS (SELECT 'all' AS section, * FROM f UNION ALL SELECT 'heritage', * FROM f WHERE heritage)
SELECT section, CAST(3 - grouping(stock_class) - grouping(audience) - grouping(access) AS INT) AS level,
  stock_class, audience, access,
  count(*) FILTER (WHERE in_stock) AS items,
  count(DISTINCT biblionumber) FILTER (WHERE in_stock) AS titles,
  count(*) FILTER (WHERE in_stock AND acquired) AS acquisitions,
  count(DISTINCT biblionumber) FILTER (WHERE in_stock AND acquired) AS acquired_titles,
  count(*) FILTER (WHERE removed) AS removals,
  count(*) FILTER (WHERE in_stock AND old) AS old_imprints,
  count(*) FILTER (WHERE in_stock AND old AND acquired) AS old_imprints_acquired
FROM g WHERE in_stock OR removed
GROUP BY GROUPING SETS ((section, stock_class, audience, access), (section, stock_class, audience),
                        (section, stock_class), (section))
"""


# ---------------------------------------------------------------- usage

def survey_usage(facts: DataFrame, holds: DataFrame, sessions: DataFrame, year: int) -> DataFrame:
    """Loans of the year by loan class and audience, institutional loans apart,
    then the year's holds and computer sessions.

    Loan rows carry ``level`` 2 (class and audience), 1 (class or audience
    alone, the other null) and 0 (all loans of that institutional flag).
    """
    start, end = dt.datetime(year, 1, 1), dt.datetime(year + 1, 1, 1)
    cols = ["pret_date_pret", "doc_item_collection_ccode", "doc_item_localisation_code",
            "doc_biblio_support_code"]
    loans = unique_facts_where(facts, in_range("pret_date_pret", start, end), cols)
    sc = survey_columns("doc_item_collection_ccode", "doc_item_localisation_code",
                        "doc_biblio_support_code")
    classed = loans.select(sc["institutional"].alias("institutional"),
                           sc["loan_class"].alias("loan_class"), sc["audience"].alias("audience"))
    i, c, a = F.col("institutional"), F.col("loan_class"), F.col("audience")
    loan_rows = classed.groupingSets([[i, c, a], [i, c], [i, a], [i]], i, c, a).agg(
        _level(["loan_class", "audience"]).alias("level"), F.count("*").alias("value")) \
        .select(F.lit("loans").alias("section"), "institutional", "level", "loan_class",
                "audience", "value")
    hold_n = holds.where((F.col("reservedate") >= F.lit(start.date()))
                         & (F.col("reservedate") < F.lit(end.date()))).agg(F.count("*").alias("value"))
    parsed = parse_session_lines(sessions).where(in_range("start", start, end))
    session_n = parsed.select("start", "end", "space", "workstation", "cardnumber").distinct() \
        .agg(F.count("*").alias("value"))

    def single(df: DataFrame, name: str) -> DataFrame:
        return df.select(F.lit(name).alias("section"), F.lit(None).cast("boolean").alias("institutional"),
                         F.lit(0).alias("level"), F.lit(None).cast("string").alias("loan_class"),
                         F.lit(None).cast("string").alias("audience"), "value")

    return loan_rows.unionByName(single(hold_n, "holds")).unionByName(single(session_n, "sessions"))


def survey_usage_job(spark: SparkSession, base: str, year: int = 2025) -> DataFrame:
    t = Tables(spark, base)
    return survey_usage(t.loan_facts, t.holds, t.kiosk_sessions, year)


SURVEY_USAGE_SQL = """WITH uf AS (SELECT * FROM loan_facts f
    WHERE pret_date_pret >= TIMESTAMP '2025-01-01' AND pret_date_pret < TIMESTAMP '2026-01-01'
      AND pret_id = (SELECT min(pret_id) FROM loan_facts g WHERE g.pret_source_id = f.pret_source_id)),
  base AS (SELECT doc_item_collection_ccode AS ccode, doc_item_localisation_code AS location,
                  doc_biblio_support_code AS fmt FROM uf),""" + _classes_sql("ccode", "location", "fmt") + """,
  s AS (SELECT DISTINCT try_strptime(trim(start_text), '%Y-%m-%d %H:%M:%S') AS st,
          coalesce(try_strptime(trim(end_text), '%Y-%m-%d %H:%M:%S'),
                   try_strptime(trim(start_text), '%Y-%m-%d %H:%M:%S')) AS en,
          space, workstation, cardnumber FROM kiosk_sessions)
SELECT 'loans' AS section, institutional, CAST(2 - grouping(loan_class) - grouping(audience) AS INT) AS level,
       loan_class, audience, count(*) AS value
FROM k GROUP BY GROUPING SETS ((institutional, loan_class, audience), (institutional, loan_class),
                               (institutional, audience), (institutional))
UNION ALL
SELECT 'holds', NULL, 0, NULL, NULL, count(*) FROM holds
WHERE reservedate >= DATE '2025-01-01' AND reservedate < DATE '2026-01-01'
UNION ALL
SELECT 'sessions', NULL, 0, NULL, NULL, count(*) FROM s
WHERE st >= TIMESTAMP '2025-01-01' AND st < TIMESTAMP '2026-01-01'
"""

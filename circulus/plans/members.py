"""Member coding and audience reports.

Member records are coded once (pseudonym, sex, age, town, census area, card,
tenure) and every audience report groups those codes.  ``as_of`` fixes the
date ages and tenures are computed at.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.dates import as_date, date_lit
from ..functions.pseudonym import pseudonym
from ..functions.text import town_key
from ..operators.classify import band
from ..operators.reshape import stack
from ..operators.shares import with_share, with_cumulative_share
from ..sources.sinks import export_delimited
from ..sources.tables import Tables
from .activity import in_range
from .loads import session_facts

# Card categories that belong to institutions (schools, classes, communities).
INSTITUTION_CARDS = ["ECOL", "CLAS", "COLS"]
# Towns served by the library, as coded in the statistics tables.
TOWNS = ["VALBRUNE", "SAINT-AUBIN-LES-PRES", "HAUTMOREL", "LA COURNEUVE-SUR-LYS",
         "BRESSOLLES", "MONTFAUCHET", "ESTRÉVILLE", "GRANDPRÉ-LE-BAS",
         "LOUVIERS-LA-FORET", "MARQUEVIN", "NEUVILLE-EN-BRAIE", "TOURCHAMP", "WATTRELIN"]
# Demonstration salt; production callers pass their own secret.
DEMO_SALT = "sel"

AGE_BOUNDS = [0, 3, 6, 11, 15, 18, 20, 25, 30, 40, 55, 65, 80]
COARSE_AGE_BOUNDS = [0, 15, 25, 65]
TENURE_BOUNDS = [0, 1, 2, 3, 4, 5, 11]
VISIT_BOUNDS = [0, 1, 2, 5, 10, 21, 51]
OVERDUE_BOUNDS = [0, 7, 14, 28, 42, 90, 180, 365, 730, 1095, 1460, 1825, 2190]


def is_institution(category="categorycode") -> Column:
    return F.col(category).isin(*INSTITUTION_CARDS)


def sex_code(title="title", category="categorycode") -> Column:
    return (F.when(is_institution(category), "NP")
            .when(F.col(title) == "Madame", "F")
            .when(F.col(title) == "Monsieur", "M").otherwise("NC"))


def personality(category="categorycode") -> Column:
    """I for the card of an institution, C for a person's."""
    return F.when(is_institution(category), "I").otherwise("C")


def census_area(area="altcontactcountry") -> Column:
    """The census area if it is one of the department, else null."""
    return F.when(F.col(area).startswith("59"), F.col(area))


def age_years(as_of, birth="dateofbirth") -> Column:
    return (F.lit(as_date(as_of).year) - F.year(birth)).cast("int")


def town_code(city="city", towns=TOWNS) -> Column:
    key = town_key(city)
    return F.when(F.col(city).isNull(), None).when(key.isin(*towns), key).otherwise("AUTRE")


def member_codes(borrowers: DataFrame, as_of, salt: str = DEMO_SALT,
                 towns=TOWNS) -> DataFrame:
    """One coded row per member, as stored in the statistics tables.

    ``as_of`` is a date, or the name of a date column, which is then kept.
    """
    dated = as_of in borrowers.columns
    year = F.year(as_of) if dated else F.lit(as_date(as_of).year)
    age = (year - F.year("dateofbirth")).cast("int")
    return borrowers.select(
        "borrowernumber",
        pseudonym("borrowernumber", salt).alias("adh_id"),
        personality().alias("personality"),
        sex_code().alias("sex_code"),
        F.when(is_institution(), "NP").when(age.isNull(), "NC")
        .otherwise(age.cast("string")).alias("age_code"),
        town_code("city", towns).alias("town"),
        census_area().alias("iris"),
        "categorycode", "branchcode",
        (year - F.year("dateenrolled")).cast("int").alias("tenure"),
        age.alias("age"), "dateenrolled", "dateexpiry", *([as_of] if dated else []))


MEMBER_CODE_COLUMNS = ["borrowernumber", "adh_id", "personality", "sex_code", "age_code",
                       "town", "iris", "categorycode", "branchcode", "tenure"]


def member_codes_job(spark: SparkSession, base: str, as_of="2026-01-01",
                     salt: str = DEMO_SALT) -> DataFrame:
    return member_codes(Tables(spark, base).borrowers, as_of, salt).select(*MEMBER_CODE_COLUMNS)


def _sql_list(values) -> str:
    return ", ".join("'" + v.replace("'", "''") + "'" for v in values)


def member_codes_sql(as_of_year: int = 2026, salt: str = DEMO_SALT, towns=TOWNS) -> str:
    """DuckDB statement of the member coding, for checking the Spark job."""
    town = "upper(trim(regexp_replace(city, '\\s+', ' ', 'g')))"
    return f"""
SELECT borrowernumber,
  substr(sha256('{salt}' || CAST(borrowernumber AS VARCHAR)), 33, 10) AS adh_id,
  CASE WHEN categorycode IN ('ECOL', 'CLAS', 'COLS') THEN 'I' ELSE 'C' END AS personality,
  CASE WHEN categorycode IN ('ECOL', 'CLAS', 'COLS') THEN 'NP' WHEN title = 'Madame' THEN 'F'
       WHEN title = 'Monsieur' THEN 'M' ELSE 'NC' END AS sex_code,
  CASE WHEN categorycode IN ('ECOL', 'CLAS', 'COLS') THEN 'NP' WHEN dateofbirth IS NULL THEN 'NC'
       ELSE CAST({as_of_year} - year(dateofbirth) AS VARCHAR) END AS age_code,
  CASE WHEN city IS NULL THEN NULL WHEN {town} IN ({_sql_list(towns)}) THEN {town}
       ELSE 'AUTRE' END AS town,
  CASE WHEN starts_with(altcontactcountry, '59') THEN altcontactcountry END AS iris,
  categorycode, branchcode, CAST({as_of_year} - year(dateenrolled) AS INT) AS tenure,
  {as_of_year} - year(dateofbirth) AS age, dateenrolled, dateexpiry
FROM borrowers"""


MEMBER_CODES_SQL = member_codes_sql()


# ---------------------------------------------------------------- attributes

ATTRIBUTE_CODES = ["ACTION", "BUS", "COLLECT", "PCS"]


def pivot_attributes(attrs: DataFrame, codes=ATTRIBUTE_CODES) -> DataFrame:
    """One column per attribute code holding the first value entered (smallest id)."""
    kept = attrs.where(F.col("code").isin(*codes))
    aggs = [F.min_by(F.struct("attribute"),
                     F.when(F.col("code") == c, F.col("id"))).getField("attribute")
            .alias(c.lower()) for c in codes]
    return kept.groupBy("borrowernumber").agg(*aggs)


def member_attribute_pivot_job(spark: SparkSession, base: str) -> DataFrame:
    return pivot_attributes(Tables(spark, base).borrower_attributes)


MEMBER_ATTRIBUTE_PIVOT_SQL = """
SELECT borrowernumber,
  (SELECT attribute FROM borrower_attributes b WHERE b.borrowernumber = a.borrowernumber AND code = 'ACTION' ORDER BY id LIMIT 1) AS action,
  (SELECT attribute FROM borrower_attributes b WHERE b.borrowernumber = a.borrowernumber AND code = 'BUS' ORDER BY id LIMIT 1) AS bus,
  (SELECT attribute FROM borrower_attributes b WHERE b.borrowernumber = a.borrowernumber AND code = 'COLLECT' ORDER BY id LIMIT 1) AS collect,
  (SELECT attribute FROM borrower_attributes b WHERE b.borrowernumber = a.borrowernumber AND code = 'PCS' ORDER BY id LIMIT 1) AS pcs
FROM (SELECT DISTINCT borrowernumber FROM borrower_attributes
      WHERE code IN ('ACTION', 'BUS', 'COLLECT', 'PCS')) a
"""


# ---------------------------------------------------------------- pseudonyms

def pseudonym_collisions(borrowers: DataFrame, salt: str = DEMO_SALT,
                         length: int = 10) -> DataFrame:
    """Pseudonyms shared by two or more members."""
    return (borrowers.select(pseudonym("borrowernumber", salt, length).alias("pseudonym"),
                             "borrowernumber")
            .groupBy("pseudonym")
            .agg(F.count("*").alias("n"), F.min("borrowernumber").alias("min_borrowernumber"))
            .where(F.col("n") >= 2))


def pseudonym_collisions_job(spark: SparkSession, base: str, salt: str = DEMO_SALT,
                             length: int = 10) -> DataFrame:
    return pseudonym_collisions(Tables(spark, base).borrowers, salt, length)


PSEUDONYM_COLLISIONS_SQL = f"""
SELECT substr(sha256('{DEMO_SALT}' || CAST(borrowernumber AS VARCHAR)), 33, 10) AS pseudonym,
       count(*) AS n, min(borrowernumber) AS min_borrowernumber
FROM borrowers GROUP BY 1 HAVING count(*) >= 2
"""


# ---------------------------------------------------------------- profile

PROFILE_DIMENSIONS = ["age_band", "sex_code", "town", "branchcode", "tenure_band",
                      "categorycode"]


def long_dimensions(df: DataFrame, dims) -> DataFrame:
    """(dimension, value) rows: one per input row and dimension."""
    pairs = F.array(*[F.struct(F.lit(d).alias("dimension"),
                               F.col(d).cast("string").alias("value")) for d in dims])
    return df.select(F.inline(pairs))


def member_profile(borrowers: DataFrame, as_of) -> DataFrame:
    """Active people by age band, sex, town, site, tenure band and card, as shares."""
    codes = member_codes(borrowers, as_of)
    active = codes.where((F.col("dateexpiry").isNull() | (F.col("dateexpiry") >= date_lit(as_of)))
                         & ~is_institution())
    banded = active.select(
        band(F.when(F.col("age_code") != "NC", F.col("age")), AGE_BOUNDS).alias("age_band"),
        "sex_code", "town", "branchcode",
        band("tenure", TENURE_BOUNDS).alias("tenure_band"), "categorycode")
    counts = long_dimensions(banded, PROFILE_DIMENSIONS).groupBy("dimension", "value") \
        .agg(F.count("*").alias("members"))
    return with_share(counts, "members", ["dimension"])


def member_profile_job(spark: SparkSession, base: str, as_of="2026-01-01") -> DataFrame:
    return member_profile(Tables(spark, base).borrowers, as_of)


def _band_sql(expr: str, bounds) -> str:
    parts = " ".join(f"WHEN {expr} >= {b} THEN '{b}'" for b in reversed(bounds))
    return f"CASE {parts} END"


MEMBER_PROFILE_SQL = f"""
WITH m AS ({member_codes_sql()}),
a AS (SELECT * FROM m WHERE (dateexpiry IS NULL OR dateexpiry >= DATE '2026-01-01')
      AND categorycode NOT IN ('ECOL', 'CLAS', 'COLS')),
b AS (SELECT {_band_sql('age', AGE_BOUNDS)} AS age_band, sex_code, town, branchcode,
             {_band_sql('tenure', TENURE_BOUNDS)} AS tenure_band, categorycode FROM a),
l AS (SELECT 'age_band' AS dimension, age_band AS value FROM b
      UNION ALL SELECT 'sex_code', sex_code FROM b UNION ALL SELECT 'town', town FROM b
      UNION ALL SELECT 'branchcode', branchcode FROM b
      UNION ALL SELECT 'tenure_band', tenure_band FROM b
      UNION ALL SELECT 'categorycode', categorycode FROM b)
SELECT dimension, value, count(*) AS members,
       100.0 * count(*) / (SELECT count(*) FROM a) AS share
FROM l GROUP BY 1, 2
"""


# ---------------------------------------------------------------- service use

def _year_range(year: int):
    return dt.datetime(year, 1, 1), dt.datetime(year + 1, 1, 1)


def service_users(t: Tables, year: int) -> DataFrame:
    """(borrowernumber, service) pairs of members who used a service in the year."""
    lo, hi = _year_range(year)
    loans = t.loans().where(in_range("issuedate", lo, hi))
    holds = t.holds.where((F.col("reservedate") >= F.lit(lo.date()))
                          & (F.col("reservedate") < F.lit(hi.date())))
    sessions = session_facts(t.kiosk_sessions, t.borrowers).where(in_range("start", lo, hi))
    users = [("loan", loans), ("hold", holds), ("computer", sessions)]
    return stack([(service, rows.select("borrowernumber")) for service, rows in users], "service") \
        .where(F.col("borrowernumber").isNotNull())


def service_mix(spark: SparkSession, borrowers: DataFrame, users: DataFrame) -> DataFrame:
    """Members in each of the 8 combinations of loan, hold and computer use."""
    flags = users.groupBy("borrowernumber").agg(
        *[F.max(F.col("service") == s).alias(s) for s in ("loan", "hold", "computer")])
    members = borrowers.select("borrowernumber").join(flags, "borrowernumber", "left")
    combos = members.groupBy(*[F.coalesce(F.col(s), F.lit(False)).alias(s)
                               for s in ("loan", "hold", "computer")]) \
        .agg(F.count("*").alias("members"))
    domain = spark.createDataFrame([(a, b, c) for a in (False, True) for b in (False, True)
                                    for c in (False, True)],
                                   "loan boolean, hold boolean, computer boolean")
    out = domain.join(combos, ["loan", "hold", "computer"], "left") \
        .withColumn("members", F.coalesce("members", F.lit(0)).cast("bigint"))
    return with_share(out, "members")


def service_mix_job(spark: SparkSession, base: str, year: int = 2025) -> DataFrame:
    t = Tables(spark, base)
    return service_mix(spark, t.borrowers, service_users(t, year))


def _session_sql() -> str:
    from .loads import SESSION_FACTS_SQL
    return SESSION_FACTS_SQL


SERVICE_MIX_SQL = f"""
WITH sessions AS ({_session_sql()}),
u AS (
  SELECT borrowernumber, 'loan' AS s FROM issues WHERE year(issuedate) = 2025
  UNION ALL SELECT borrowernumber, 'loan' FROM old_issues WHERE year(issuedate) = 2025
  UNION ALL SELECT borrowernumber, 'hold' FROM holds WHERE year(reservedate) = 2025
  UNION ALL SELECT borrowernumber, 'computer' FROM sessions WHERE year(start) = 2025),
m AS (
  SELECT b.borrowernumber,
    EXISTS (SELECT 1 FROM u WHERE u.borrowernumber = b.borrowernumber AND s = 'loan') AS loan,
    EXISTS (SELECT 1 FROM u WHERE u.borrowernumber = b.borrowernumber AND s = 'hold') AS hold,
    EXISTS (SELECT 1 FROM u WHERE u.borrowernumber = b.borrowernumber AND s = 'computer') AS computer
  FROM borrowers b),
d AS (SELECT * FROM (VALUES (false), (true)) a(loan), (VALUES (false), (true)) b(hold),
      (VALUES (false), (true)) c(computer))
SELECT d.loan, d.hold, d.computer,
  (SELECT count(*) FROM m WHERE m.loan = d.loan AND m.hold = d.hold AND m.computer = d.computer) AS members,
  100.0 * (SELECT count(*) FROM m WHERE m.loan = d.loan AND m.hold = d.hold AND m.computer = d.computer)
    / (SELECT count(*) FROM borrowers) AS share
FROM d
"""


# ---------------------------------------------------------------- frequency

def visit_frequency(spark: SparkSession, borrowers: DataFrame, loans: DataFrame,
                    year: int) -> DataFrame:
    """Members by number of distinct loan days in the year, in seven bands."""
    lo, hi = _year_range(year)
    visits = (loans.where(in_range("issuedate", lo, hi))
              .groupBy("borrowernumber")
              .agg(F.countDistinct(F.to_date("issuedate")).alias("visits")))
    per_member = borrowers.select("borrowernumber").join(visits, "borrowernumber", "left")
    counts = per_member.groupBy(band(F.coalesce("visits", F.lit(0)), VISIT_BOUNDS)
                                .alias("band")).agg(F.count("*").alias("members"))
    domain = spark.createDataFrame([(str(b),) for b in VISIT_BOUNDS], "band string")
    out = domain.join(counts, "band", "left") \
        .withColumn("members", F.coalesce("members", F.lit(0)).cast("bigint"))
    return with_share(out, "members")


def visit_frequency_job(spark: SparkSession, base: str, year: int = 2025) -> DataFrame:
    t = Tables(spark, base)
    return visit_frequency(spark, t.borrowers, t.loans(), year)


VISIT_FREQUENCY_SQL = f"""
WITH loans AS (SELECT * FROM issues UNION ALL SELECT * FROM old_issues),
v AS (SELECT borrowernumber, count(DISTINCT CAST(issuedate AS DATE)) AS visits FROM loans
      WHERE year(issuedate) = 2025 GROUP BY 1),
m AS (SELECT {_band_sql('coalesce(v.visits, 0)', VISIT_BOUNDS)} AS band
      FROM borrowers b LEFT JOIN v USING (borrowernumber)),
d AS (SELECT unnest([{_sql_list([str(b) for b in VISIT_BOUNDS])}]) AS band)
SELECT d.band, (SELECT count(*) FROM m WHERE m.band = d.band) AS members,
       100.0 * (SELECT count(*) FROM m WHERE m.band = d.band) / (SELECT count(*) FROM borrowers) AS share
FROM d
"""


# ---------------------------------------------------------------- circulation

def site_circulation(borrowers: DataFrame, loans: DataFrame, year: int) -> DataFrame:
    """Enrolment site against where members borrowed in the year."""
    lo, hi = _year_range(year)
    where = (loans.where(in_range("issuedate", lo, hi))
             .groupBy("borrowernumber")
             .agg(F.max(F.col("branchcode") == "BUS").alias("bus"),
                  F.max(F.col("branchcode") != "BUS").alias("other")))
    label = (F.when(F.col("bus") & F.col("other"), "both").when(F.col("bus"), "bus")
             .when(F.col("other"), "main").otherwise("never"))
    counts = (borrowers.select("borrowernumber", "branchcode")
              .join(where, "borrowernumber", "left")
              .groupBy("branchcode", label.alias("where_borrowed"))
              .agg(F.count("*").alias("members")))
    return with_share(counts, "members", ["branchcode"])


def site_circulation_job(spark: SparkSession, base: str, year: int = 2025) -> DataFrame:
    t = Tables(spark, base)
    return site_circulation(t.borrowers, t.loans(), year)


SITE_CIRCULATION_SQL = """
WITH loans AS (SELECT * FROM issues UNION ALL SELECT * FROM old_issues),
w AS (SELECT borrowernumber, bool_or(branchcode = 'BUS') AS bus, bool_or(branchcode <> 'BUS') AS other
      FROM loans WHERE year(issuedate) = 2025 GROUP BY 1),
m AS (SELECT b.branchcode,
        CASE WHEN bus AND other THEN 'both' WHEN bus THEN 'bus' WHEN other THEN 'main'
             ELSE 'never' END AS where_borrowed
      FROM borrowers b LEFT JOIN w USING (borrowernumber))
SELECT branchcode, where_borrowed, count(*) AS members,
       100.0 * count(*) / sum(count(*)) OVER (PARTITION BY branchcode) AS share
FROM m GROUP BY 1, 2
"""


# ---------------------------------------------------------------- holds

def hold_usage(holds: DataFrame, borrowers: DataFrame, as_of) -> DataFrame:
    """Holds and distinct holders over the 12 whole months before as_of's month."""
    a = as_date(as_of)
    hi = dt.date(a.year, a.month, 1)
    lo = dt.date(hi.year - 1, hi.month, 1)
    codes = member_codes(borrowers, as_of).select(
        "borrowernumber", "categorycode",
        band(F.when(~is_institution(), F.col("age")), COARSE_AGE_BOUNDS).alias("age_band"))
    rows = (holds.where((F.col("reservedate") >= F.lit(lo)) & (F.col("reservedate") < F.lit(hi)))
            .select("borrowernumber", F.date_format("reservedate", "yyyy-MM").alias("month"))
            .join(codes, "borrowernumber", "left"))
    sets = [["month"], ["age_band"], ["categorycode"], []]
    grouped = rows.groupingSets([[F.col(c) for c in s] for s in sets],
                                F.col("month"), F.col("age_band"), F.col("categorycode"))
    gid = F.grouping_id("month", "age_band", "categorycode")
    dimension = (F.when(gid == 3, "month").when(gid == 5, "age_band")
                 .when(gid == 6, "card").otherwise("total"))
    return grouped.agg(dimension.alias("dimension"), F.count("*").alias("holds"),
                       F.countDistinct("borrowernumber").alias("holders")) \
        .select("dimension", "month", "age_band", "categorycode", "holds", "holders")


def hold_usage_job(spark: SparkSession, base: str, as_of="2026-01-01") -> DataFrame:
    t = Tables(spark, base)
    return hold_usage(t.holds, t.borrowers, as_of)


HOLD_USAGE_SQL = f"""
WITH m AS ({member_codes_sql()}),
r AS (SELECT h.borrowernumber, strftime(h.reservedate, '%Y-%m') AS month, m.categorycode,
        CASE WHEN m.categorycode IN ('ECOL', 'CLAS', 'COLS') THEN NULL
             ELSE {_band_sql('m.age', COARSE_AGE_BOUNDS)} END AS age_band
      FROM holds h LEFT JOIN m USING (borrowernumber)
      WHERE h.reservedate >= DATE '2025-01-01' AND h.reservedate < DATE '2026-01-01')
SELECT 'month' AS dimension, month, NULL AS age_band, NULL AS categorycode, count(*) AS holds,
       count(DISTINCT borrowernumber) AS holders FROM r GROUP BY month
UNION ALL SELECT 'age_band', NULL, age_band, NULL, count(*), count(DISTINCT borrowernumber)
  FROM r GROUP BY age_band
UNION ALL SELECT 'card', NULL, NULL, categorycode, count(*), count(DISTINCT borrowernumber)
  FROM r GROUP BY categorycode
UNION ALL SELECT 'total', NULL, NULL, NULL, count(*), count(DISTINCT borrowernumber) FROM r
"""


# ---------------------------------------------------------------- overdue

def overdue_ageing(issues: DataFrame, borrowers: DataFrame, as_of) -> DataFrame:
    """Members by age of their oldest overdue loan, in day bands, by call outcome."""
    a = as_date(as_of)
    oldest = (issues.where((F.col("date_due") < F.lit(dt.datetime(a.year, a.month, a.day))
                            .cast("timestamp_ntz")) & F.col("borrowernumber").isNotNull())
              .groupBy("borrowernumber").agg(F.min("date_due").alias("oldest")))
    outcome = borrowers.select("borrowernumber", F.trim("b_address2").alias("outcome"))
    days = F.datediff(F.lit(a), F.to_date("oldest"))
    return (oldest.join(outcome, "borrowernumber", "left")
            .groupBy(band(days, OVERDUE_BOUNDS).alias("band"), "outcome")
            .agg(F.count("*").alias("members")))


def overdue_ageing_job(spark: SparkSession, base: str, as_of="2026-01-01") -> DataFrame:
    t = Tables(spark, base)
    return overdue_ageing(t.issues, t.borrowers, as_of)


OVERDUE_AGEING_SQL = f"""
WITH o AS (SELECT borrowernumber, min(date_due) AS oldest FROM issues
           WHERE date_due < TIMESTAMP '2026-01-01' AND borrowernumber IS NOT NULL GROUP BY 1)
SELECT {_band_sql("date_diff('day', CAST(oldest AS DATE), DATE '2026-01-01')", OVERDUE_BOUNDS)} AS band,
       trim(b.b_address2) AS outcome, count(*) AS members
FROM o LEFT JOIN borrowers b USING (borrowernumber) GROUP BY 1, 2
"""


# ---------------------------------------------------------------- loan duration

def loan_duration(closed: DataFrame) -> DataFrame:
    """Days out and late share per issue year, with interpolated quantiles of days out."""
    ok = closed.where(F.col("returndate").isNotNull() & (F.col("returndate") >= F.col("issuedate")))
    secs = F.timestamp_diff("SECOND", F.col("issuedate"), F.col("returndate"))
    rows = ok.select(F.year("issuedate").alias("year"),
                     F.floor(secs / 86400).alias("days_out"),
                     (F.col("returndate") > F.col("date_due")).alias("late"))
    q = F.percentile("days_out", F.array(*[F.lit(p) for p in (0.5, 0.75, 0.9, 0.95)]))
    agg = rows.groupBy("year").agg(F.count("*").alias("loans"),
                                   F.count(F.when(F.col("late"), 1)).alias("late_n"),
                                   q.alias("q"))
    return agg.select("year", "loans", (F.col("late_n") * 100.0 / F.col("loans")).alias("late_share"),
                      *[F.col("q")[i].alias(n) for i, n in enumerate(["median", "p75", "p90", "p95"])])


def loan_days(closed: DataFrame) -> DataFrame:
    """Per closed loan: whole days out and whole days late (0 when on time)."""
    ok = closed.where(F.col("returndate").isNotNull() & (F.col("returndate") >= F.col("issuedate")))
    out = F.floor(F.timestamp_diff("SECOND", F.col("issuedate"), F.col("returndate")) / 86400)
    late = F.when(F.col("returndate") > F.col("date_due"),
                  F.floor(F.timestamp_diff("SECOND", F.col("date_due"), F.col("returndate"))
                          / 86400)).otherwise(0)
    return ok.select("issue_id", out.alias("days_out"), late.alias("days_late"))


def loan_duration_job(spark: SparkSession, base: str) -> DataFrame:
    return loan_duration(Tables(spark, base).old_issues)


LOAN_DURATION_SQL = """
WITH r AS (SELECT year(issuedate) AS year,
             floor(date_diff('second', issuedate, returndate) / 86400) AS days_out,
             returndate > date_due AS late
           FROM old_issues WHERE returndate IS NOT NULL AND returndate >= issuedate)
SELECT year, count(*) AS loans, 100.0 * count(*) FILTER (WHERE late) / count(*) AS late_share,
       quantile_cont(days_out, 0.5) AS median, quantile_cont(days_out, 0.75) AS p75,
       quantile_cont(days_out, 0.9) AS p90, quantile_cont(days_out, 0.95) AS p95
FROM r GROUP BY year
"""


# ---------------------------------------------------------------- loans held

def loans_held(loans: DataFrame, borrowers: DataFrame, dates) -> DataFrame:
    """Distribution of simultaneous loans per member on the chosen dates, by card.

    Each loan is expanded to the chosen dates it spans with a literal array
    filter, so no join against the date list is needed.
    """
    ds = F.array(*[F.lit(as_date(d)) for d in dates])
    spans = (loans.where(F.col("returndate").isNotNull() & F.col("borrowernumber").isNotNull())
             .select("borrowernumber",
                     F.explode(F.filter(ds, lambda d: (d >= F.to_date("issuedate"))
                                        & (d <= F.to_date("returndate")))).alias("d")))
    per = spans.groupBy("d", "borrowernumber").agg(F.count("*").alias("held"))
    cats = borrowers.select("borrowernumber", "categorycode")
    dist = (per.join(cats, "borrowernumber", "left")
            .groupBy("categorycode", "held").agg(F.count("*").alias("pairs")))
    return with_cumulative_share(dist, "pairs", "held", ["categorycode"])


DEFAULT_HELD_DATES = [dt.date(2025, m, 15) for m in range(1, 13)]


def loans_held_job(spark: SparkSession, base: str, dates=DEFAULT_HELD_DATES) -> DataFrame:
    t = Tables(spark, base)
    return loans_held(t.loans(), t.borrowers, dates)


LOANS_HELD_SQL = """
WITH loans AS (SELECT * FROM issues UNION ALL SELECT * FROM old_issues),
d AS (SELECT CAST(make_date(2025, m, 15) AS DATE) AS d FROM range(1, 13) t(m)),
per AS (SELECT d.d, l.borrowernumber, count(*) AS held FROM loans l JOIN d
        ON CAST(l.issuedate AS DATE) <= d.d AND d.d <= CAST(l.returndate AS DATE)
        WHERE l.returndate IS NOT NULL AND l.borrowernumber IS NOT NULL GROUP BY 1, 2),
dist AS (SELECT b.categorycode, held, count(*) AS pairs FROM per
         LEFT JOIN borrowers b USING (borrowernumber) GROUP BY 1, 2)
SELECT categorycode, held, pairs,
       100.0 * sum(pairs) OVER (PARTITION BY categorycode ORDER BY held
                                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
         / sum(pairs) OVER (PARTITION BY categorycode) AS cum_share
FROM dist
"""


# ---------------------------------------------------------------- open data

OPEN_DATA_COLUMNS = ["age_code", "sex_code", "town", "iris", "categorycode", "branchcode",
                     "tenure", "visits"]


def member_open_data(borrowers: DataFrame, loans: DataFrame, year: int) -> DataFrame:
    """Members still enrolled in the year, coded at December 31, with loan-day counts."""
    lo, hi = _year_range(year)
    codes = member_codes(borrowers, dt.date(year, 12, 31)).where(
        F.col("dateexpiry").isNull() | (F.col("dateexpiry") >= F.lit(lo.date())))
    visits = (loans.where(in_range("issuedate", lo, hi)).groupBy("borrowernumber")
              .agg(F.countDistinct(F.to_date("issuedate")).alias("visits")))
    return (codes.join(visits, "borrowernumber", "left")
            .withColumn("visits", F.coalesce("visits", F.lit(0)).cast("bigint"))
            .select(*OPEN_DATA_COLUMNS))


def member_open_data_job(spark: SparkSession, base: str, year: int = 2025) -> DataFrame:
    t = Tables(spark, base)
    return member_open_data(t.borrowers, t.loans(), year)


def write_member_open_data(spark: SparkSession, base: str, path: str, year: int) -> bool:
    """Write the year's open data as delimited text with a header; no members, no file."""
    return export_delimited(member_open_data_job(spark, base, year), path, skip_empty=True)


MEMBER_OPEN_DATA_SQL = f"""
WITH m AS ({member_codes_sql(2025)}),
loans AS (SELECT * FROM issues UNION ALL SELECT * FROM old_issues),
v AS (SELECT borrowernumber, count(DISTINCT CAST(issuedate AS DATE)) AS visits FROM loans
      WHERE year(issuedate) = 2025 GROUP BY 1)
SELECT age_code, sex_code, town, iris, categorycode, branchcode, tenure,
       coalesce(v.visits, 0) AS visits
FROM m LEFT JOIN v USING (borrowernumber)
WHERE dateexpiry IS NULL OR dateexpiry >= DATE '2025-01-01'
"""


# ---------------------------------------------------------------- national survey

def survey_members(borrowers: DataFrame, loans: DataFrame, year: int,
                   residents=TOWNS) -> DataFrame:
    """Members, new members and borrowing members by age group, sex, residence, personality."""
    lo, hi = _year_range(year)
    codes = member_codes(borrowers, dt.date(year, 12, 31), towns=residents).where(
        F.col("dateexpiry").isNull() | (F.col("dateexpiry") >= F.lit(lo.date())))
    borrowing = (loans.where(in_range("issuedate", lo, hi)).select("borrowernumber")
                 .distinct().withColumn("borrowing", F.lit(True)))
    age = F.when(~is_institution(), F.col("age"))
    rows = codes.join(borrowing, "borrowernumber", "left").select(
        F.when(age.between(0, 14), "0-14").when(age.between(15, 64), "15-64")
        .when(age >= 65, "65+").alias("age_group"),
        F.when(~is_institution(), F.col("sex_code")).alias("sex_code"),
        F.col("town").isin(*residents).cast("string").alias("resident"),
        "personality",
        ((F.col("dateenrolled") >= F.lit(lo.date())) & (F.col("dateenrolled") < F.lit(hi.date())))
        .alias("new"),
        F.coalesce("borrowing", F.lit(False)).alias("borrowing"))
    dims = ["age_group", "sex_code", "resident", "personality"]
    sets = [[d] for d in dims] + [[]]
    grouped = rows.groupingSets([[F.col(c) for c in s] for s in sets], *[F.col(d) for d in dims])
    gid = F.grouping_id(*dims)
    dimension = F.lit("total")
    value = F.lit(None).cast("string")
    for i, d in enumerate(dims):
        only = (1 << len(dims)) - 1 - (1 << (len(dims) - 1 - i))
        dimension = F.when(gid == only, F.lit(d)).otherwise(dimension)
        value = F.when(gid == only, F.col(d)).otherwise(value)
    return grouped.agg(dimension.alias("dimension"), value.alias("value"),
                       F.count("*").alias("members"),
                       F.count(F.when(F.col("new"), 1)).alias("new_members"),
                       F.count(F.when(F.col("borrowing"), 1)).alias("borrowing")) \
        .select("dimension", "value", "members", "new_members", "borrowing")


def survey_members_job(spark: SparkSession, base: str, year: int = 2025) -> DataFrame:
    t = Tables(spark, base)
    return survey_members(t.borrowers, t.loans(), year)


SURVEY_MEMBERS_SQL = f"""
WITH m AS ({member_codes_sql(2025)}),
loans AS (SELECT * FROM issues UNION ALL SELECT * FROM old_issues),
bw AS (SELECT DISTINCT borrowernumber FROM loans WHERE year(issuedate) = 2025),
r AS (
  SELECT CASE WHEN personality = 'I' THEN NULL WHEN age BETWEEN 0 AND 14 THEN '0-14'
              WHEN age BETWEEN 15 AND 64 THEN '15-64' WHEN age >= 65 THEN '65+' END AS age_group,
         CASE WHEN personality = 'I' THEN NULL ELSE sex_code END AS sex_code,
         CAST(town IN ({_sql_list(TOWNS)}) AS VARCHAR) AS resident, personality,
         year(dateenrolled) = 2025 AS new,
         m.borrowernumber IN (SELECT borrowernumber FROM bw) AS borrowing
  FROM m WHERE dateexpiry IS NULL OR dateexpiry >= DATE '2025-01-01')
SELECT 'age_group' AS dimension, age_group AS value, count(*) AS members,
       count(*) FILTER (WHERE new) AS new_members, count(*) FILTER (WHERE borrowing) AS borrowing
FROM r GROUP BY age_group
UNION ALL SELECT 'sex_code', sex_code, count(*), count(*) FILTER (WHERE new),
  count(*) FILTER (WHERE borrowing) FROM r GROUP BY sex_code
UNION ALL SELECT 'resident', resident, count(*), count(*) FILTER (WHERE new),
  count(*) FILTER (WHERE borrowing) FROM r GROUP BY resident
UNION ALL SELECT 'personality', personality, count(*), count(*) FILTER (WHERE new),
  count(*) FILTER (WHERE borrowing) FROM r GROUP BY personality
UNION ALL SELECT 'total', NULL, count(*), count(*) FILTER (WHERE new),
  count(*) FILTER (WHERE borrowing) FROM r
"""


# ---------------------------------------------------------------- sunday audience

SUNDAY_DIMENSIONS = ["town", "iris", "age_band", "sex_code"]


def sunday_audience(matrix: DataFrame, borrowers: DataFrame, as_of) -> DataFrame:
    """Who comes on Sundays: visitors seen on a Sunday against all visitors.

    ``matrix`` is the member-by-service table (``sunday_visitor``, ``total``).
    The row of dimension ``all`` gives the share of visitors seen on a
    Sunday; then, for town, census area, age band and sex, each category's
    share among Sunday visitors and among all visitors.  All rows come from
    one aggregation of the visitors unpivoted per dimension.
    """
    codes = member_codes(borrowers, as_of).select(
        "borrowernumber", "town", "iris", "sex_code",
        band(F.when(F.col("age_code") != "NC", F.col("age")), COARSE_AGE_BOUNDS).alias("age_band"))
    visitors = matrix.where(F.col("total") > 0).select("borrowernumber", "sunday_visitor") \
        .join(codes, "borrowernumber", "left")
    everyone = F.struct(F.lit("all").alias("dimension"), F.lit(None).cast("string").alias("value"))
    pairs = F.array(everyone, *[F.struct(F.lit(d).alias("dimension"),
                                         F.col(d).cast("string").alias("value"))
                                for d in SUNDAY_DIMENSIONS])
    per = visitors.select("sunday_visitor", F.inline(pairs)).groupBy("dimension", "value").agg(
        F.sum(F.col("sunday_visitor").cast("int")).alias("sunday_visitors"),
        F.count("*").alias("visitors"))
    per = with_share(with_share(per, "sunday_visitors", ["dimension"], "share_of_sunday"),
                     "visitors", ["dimension"], "share_of_all")
    is_all = F.col("dimension") == "all"
    return per.withColumns({
        "share_of_sunday": F.when(is_all, F.try_divide(
            F.col("sunday_visitors") * 100.0, F.when(F.col("visitors") != 0, F.col("visitors"))))
        .otherwise(F.col("share_of_sunday")),
        "share_of_all": F.when(is_all, F.lit(100.0)).otherwise(F.col("share_of_all"))})


def sunday_audience_job(spark: SparkSession, base: str, year: int = 2025,
                        as_of="2026-01-01") -> DataFrame:
    from .activity import user_service_matrix_job
    return sunday_audience(user_service_matrix_job(spark, base, year),
                           Tables(spark, base).borrowers, as_of)


# ---------------------------------------------------------------- programme cohort

VISIT_CAP = 3


def cohort_return(borrowers: DataFrame, attributes: DataFrame, loans: DataFrame, as_of,
                  code: str, value: str, home_town: str = TOWNS[0],
                  peer_ages: tuple[int, int] = (14, 16), site: str = "MED") -> DataFrame:
    """How often members came back to borrow in the year before ``as_of``.

    Visits are distinct days with a loan at ``site``, banded 0 to 3 and "more
    than 3".  Three groups are compared: the programme cohort (members holding
    the attribute ``code`` = ``value``, compared trimmed and upper-cased), its
    peers (ages ``peer_ages`` living in ``home_town``) and everyone; each group
    also split into members enrolled for less than a year and the others
    (``tenure`` null is the whole group).
    """
    from ..operators.relate import flag_exists
    a = as_date(as_of)
    start = a - dt.timedelta(days=365)
    codes = member_codes(borrowers, as_of).select("borrowernumber", "age", "town", "tenure")
    cohort = attributes.where((F.col("code") == code)
                              & (F.upper(F.trim("attribute")) == value.upper()))
    flagged = flag_exists(codes, cohort, ["borrowernumber"], "in_cohort")
    days = (loans.where(in_range("issuedate", dt.datetime(start.year, start.month, start.day),
                                 dt.datetime(a.year, a.month, a.day))
                        & (F.col("branchcode") == site) & F.col("borrowernumber").isNotNull())
            .groupBy("borrowernumber").agg(F.countDistinct(F.to_date("issuedate")).alias("visits")))
    rows = flagged.join(days, "borrowernumber", "left").withColumn(
        "visits", F.coalesce("visits", F.lit(0)))
    peers = F.col("age").between(*peer_ages) & (F.col("town") == home_town)
    groups = F.array(F.lit("all"), F.when(F.col("in_cohort"), F.lit("cohort")),
                     F.when(F.coalesce(peers, F.lit(False)), F.lit("peers")))
    visits = F.when(F.col("visits") > VISIT_CAP, F.lit(f"more than {VISIT_CAP}")) \
        .otherwise(F.col("visits").cast("string"))
    tenure = F.when(F.col("tenure") == 0, "less than a year").otherwise("a year or more")
    tagged = rows.select(F.explode(F.filter(groups, lambda g: g.isNotNull())).alias("group"),
                         tenure.alias("tenure"), visits.alias("visits"))
    g, t, v = F.col("group"), F.col("tenure"), F.col("visits")
    counts = tagged.groupingSets([[g, t, v], [g, v]], g, t, v).agg(F.count("*").alias("members"))
    return with_share(counts, "members", ["group", "tenure"])


def cohort_return_job(spark: SparkSession, base: str, as_of="2026-01-01",
                      code: str = "ACTION", value: str = "CHOL") -> DataFrame:
    t = Tables(spark, base)
    return cohort_return(t.borrowers, t.borrower_attributes, t.loans(), as_of, code, value)


# ---------------------------------------------------------------- geography

def town_match_key(c) -> Column:
    """A town name as compared with the known list: upper-case ASCII, hyphens and
    apostrophes as spaces, ``ST`` written ``SAINT``, one space between words."""
    from ..functions.text import collapse_spaces, strip_accents
    out = strip_accents(F.upper(F.col(c) if isinstance(c, str) else c))
    out = collapse_spaces(F.regexp_replace(out, r"[-'’]", " "))
    return F.regexp_replace(out, r"\bST\b", "SAINT")


def member_geography(df: DataFrame, towns=TOWNS, neighbours=(), library_towns=(),
                     home: str = TOWNS[0], city: str = "city",
                     census: str = "altcontactcountry") -> DataFrame:
    """Town code (a known town in its listed spelling, else ``AUTRE``; null city
    stays null), library-network flag (``ville_bm``, ``non`` for another known
    town, ``NP`` otherwise), neighbour flag, resident flag and census area
    (kept only when it starts with 59).  Spelling variants of a known town
    (case, hyphens, ``ST``, accents, spaces) are recognised by one ``CASE``
    over the list, so no join is needed."""
    key = town_match_key(city)
    known = F.lit(None).cast("string")
    for t in towns:
        known = F.when(key == town_match_key(F.lit(t)), F.lit(t)).otherwise(known)
    town = F.when(F.col(city).isNull(), None).otherwise(F.coalesce(known, F.lit("AUTRE")))
    return df.withColumns({
        "town": town,
        "library_town": F.when(known.isin(*library_towns) if library_towns else F.lit(False),
                               "ville_bm").when(known.isNotNull(), "non").otherwise("NP"),
        "neighbour": F.when(F.coalesce(known.isin(*neighbours), F.lit(False))
                            if neighbours else F.lit(False), "limitrophe").otherwise("non"),
        "resident": F.coalesce(known == home, F.lit(False)),
        "iris": F.when(F.col(census).startswith("59"), F.col(census)),
    })


COHORT_RETURN_SQL = f"""
WITH m AS ({member_codes_sql()}),
coh AS (SELECT DISTINCT borrowernumber FROM borrower_attributes
        WHERE code = 'ACTION' AND upper(trim(attribute)) = 'CHOL'),
loans AS (SELECT * FROM issues UNION ALL SELECT * FROM old_issues),
v AS (SELECT borrowernumber, count(DISTINCT CAST(issuedate AS DATE)) AS visits FROM loans
      WHERE issuedate >= TIMESTAMP '2025-01-01' AND issuedate < TIMESTAMP '2026-01-01'
        AND branchcode = 'MED' AND borrowernumber IS NOT NULL GROUP BY 1),
r AS (SELECT m.borrowernumber, m.age, m.town, m.tenure, coalesce(v.visits, 0) AS visits,
             m.borrowernumber IN (SELECT borrowernumber FROM coh) AS in_cohort
      FROM m LEFT JOIN v USING (borrowernumber)),
t AS (SELECT 'all' AS grp, * FROM r UNION ALL SELECT 'cohort', * FROM r WHERE in_cohort
      UNION ALL SELECT 'peers', * FROM r WHERE age BETWEEN 14 AND 16 AND town = '{TOWNS[0]}'),
b AS (SELECT grp, CASE WHEN tenure = 0 THEN 'less than a year' ELSE 'a year or more' END AS ten,
             CASE WHEN visits > 3 THEN 'more than 3' ELSE CAST(visits AS VARCHAR) END AS vis FROM t),
c AS (SELECT grp, ten, vis, count(*) AS members FROM b
      GROUP BY GROUPING SETS ((grp, ten, vis), (grp, vis)))
SELECT grp AS "group", ten AS tenure, vis AS visits, members,
       100.0 * members / nullif(sum(members) OVER (PARTITION BY grp, ten), 0) AS share
FROM c
"""


def _sunday_audience_sql() -> str:
    from .activity import USER_SERVICE_MATRIX_SQL
    age = f"CASE WHEN mc.age_code <> 'NC' THEN {_band_sql('mc.age', COARSE_AGE_BOUNDS)} END"
    dims = " UNION ALL ".join(
        f"SELECT '{d}' AS dimension, CAST({d} AS VARCHAR) AS value, sunday_visitor FROM vis"
        for d in SUNDAY_DIMENSIONS)
    return f"""
WITH mat AS ({USER_SERVICE_MATRIX_SQL}),
mc AS ({member_codes_sql()}),
vis AS (SELECT mat.sunday_visitor, mc.town, mc.iris, mc.sex_code, {age} AS age_band
        FROM mat LEFT JOIN mc USING (borrowernumber) WHERE mat.total > 0),
l AS ({dims}),
per AS (SELECT dimension, value, sum(CAST(sunday_visitor AS INT)) AS sunday_visitors,
               count(*) AS visitors FROM l GROUP BY 1, 2)
SELECT dimension, value, sunday_visitors, visitors,
  100.0 * sunday_visitors / nullif(sum(sunday_visitors) OVER (PARTITION BY dimension), 0) AS share_of_sunday,
  100.0 * visitors / nullif(sum(visitors) OVER (PARTITION BY dimension), 0) AS share_of_all
FROM per
UNION ALL
SELECT 'all', NULL, sum(CAST(sunday_visitor AS INT)), count(*),
       100.0 * sum(CAST(sunday_visitor AS INT)) / nullif(count(*), 0), 100.0
FROM vis HAVING count(*) > 0
"""


SUNDAY_AUDIENCE_SQL = _sunday_audience_sql()


# ---------------------------------------------------------------- monthly headcount

def monthly_borrowers(loans: DataFrame, year: int) -> DataFrame:
    """Distinct borrowers per month and issue site in the year, and across sites
    (``branchcode`` null); a member borrowing at two sites counts once in the
    total."""
    start, end = _year_range(year)
    rows = loans.where(in_range("issuedate", start, end) & F.col("borrowernumber").isNotNull()) \
        .select(F.month("issuedate").alias("month"), "branchcode", "borrowernumber")
    m, b = F.col("month"), F.col("branchcode")
    return rows.groupingSets([[m, b], [m]], m, b).agg(
        F.countDistinct("borrowernumber").alias("borrowers"))


def monthly_borrowers_job(spark: SparkSession, base: str, year: int = 2025) -> DataFrame:
    return monthly_borrowers(Tables(spark, base).loans(), year)


MONTHLY_BORROWERS_SQL = """
WITH l AS (SELECT * FROM issues UNION ALL SELECT * FROM old_issues)
SELECT month(issuedate) AS month, branchcode, count(DISTINCT borrowernumber) AS borrowers
FROM l WHERE issuedate >= TIMESTAMP '2025-01-01' AND issuedate < TIMESTAMP '2026-01-01'
  AND borrowernumber IS NOT NULL
GROUP BY GROUPING SETS ((month(issuedate), branchcode), (month(issuedate)))
"""

"""Activity series and the trend reports built on them.

All services share one long ``activity`` table::

    service string, ts timestamp_ntz, user_id bigint, n bigint, site string

loans are stamped at issue, returns at return, holds at the day they were
placed and gate entries at their hour (weighted by the count).  Every trend
report is a grouping of that table, so adding a service adds rows, not code.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.dates import (as_date, day_start, iso_week, iso_weekday,
                               iso_year, last_sunday_before, add_months, calendar_parts)
from ..functions.numbers import growth, safe_divide
from ..operators.reshape import attach_row, rescale
from ..sources.tables import Tables
from .loads import GATE_COUNT_LOAD_SQL, gate_counts, session_facts, sessions_of

ACTIVITY_COLUMNS = ["service", "ts", "user_id", "n", "site"]


def loan_events(loans: DataFrame) -> DataFrame:
    return loans.select(F.lit("loans").alias("service"), F.col("issuedate").alias("ts"),
                        F.col("borrowernumber").alias("user_id"),
                        F.lit(1).cast("bigint").alias("n"), F.col("branchcode").alias("site"))


def return_events(closed_loans: DataFrame) -> DataFrame:
    return (closed_loans.where(F.col("returndate").isNotNull())
            .select(F.lit("returns").alias("service"), F.col("returndate").alias("ts"),
                    F.col("borrowernumber").alias("user_id"),
                    F.lit(1).cast("bigint").alias("n"), F.col("returnbranch").alias("site")))


def hold_events(holds: DataFrame) -> DataFrame:
    return holds.select(F.lit("holds").alias("service"), day_start("reservedate").alias("ts"),
                        F.col("borrowernumber").alias("user_id"),
                        F.lit(1).cast("bigint").alias("n"), F.col("branchcode").alias("site"))


def entry_events(counts: DataFrame) -> DataFrame:
    return counts.select(F.lit("entries").alias("service"), F.col("datetime").alias("ts"),
                         F.lit(None).cast("bigint").alias("user_id"),
                         F.col("entrees").cast("bigint").alias("n"),
                         F.lit(None).cast("string").alias("site"))


def activity(t: Tables, services=("loans", "returns", "holds")) -> DataFrame:
    """The long activity table for the requested services."""
    parts = {
        "loans": lambda: loan_events(t.loans()),
        "returns": lambda: return_events(t.old_issues),
        "holds": lambda: hold_events(t.holds),
        "entries": lambda: entry_events(gate_counts(t.gate_cells)),
    }
    frames = [parts[s]() for s in services]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def in_range(c, start, end_exclusive) -> F.Column:
    """Half-open range test on a timestamp; written as a range so it prunes row groups."""
    return (F.col(c) >= F.lit(start).cast("timestamp_ntz")) & \
        (F.col(c) < F.lit(end_exclusive).cast("timestamp_ntz"))


def _ts(d: dt.date) -> dt.datetime:
    return dt.datetime(d.year, d.month, d.day)


# ---------------------------------------------------------------- weekly

def weekly_activity(events: DataFrame) -> DataFrame:
    """Volume and distinct users per service and ISO week."""
    return (events.groupBy("service", iso_year("ts").alias("iso_year"),
                           iso_week("ts").alias("iso_week"))
            .agg(F.sum("n").cast("bigint").alias("n"),
                 F.countDistinct("user_id").alias("users")))


def weekly_activity_job(spark: SparkSession, base: str) -> DataFrame:
    return weekly_activity(activity(Tables(spark, base)))


def write_weekly_table(weekly: DataFrame, path: str) -> None:
    """Store the weekly table partitioned by service; rewrites only the services present."""
    weekly.write.mode("overwrite").option("partitionOverwriteMode", "dynamic") \
        .partitionBy("service").parquet(path)


ACTIVITY_SQL = """
WITH activity AS (
  SELECT 'loans' AS service, issuedate AS ts, borrowernumber AS user_id, 1 AS n FROM issues
  UNION ALL SELECT 'loans', issuedate, borrowernumber, 1 FROM old_issues
  UNION ALL SELECT 'returns', returndate, borrowernumber, 1 FROM old_issues WHERE returndate IS NOT NULL
  UNION ALL SELECT 'holds', CAST(reservedate AS TIMESTAMP), borrowernumber, 1 FROM holds
)"""

WEEKLY_ACTIVITY_SQL = ACTIVITY_SQL + """
SELECT service, isoyear(ts) AS iso_year, week(ts) AS iso_week,
       sum(n) AS n, count(DISTINCT user_id) AS users
FROM activity GROUP BY 1, 2, 3
"""


# ---------------------------------------------------------------- yearly

def yearly_activity(events: DataFrame) -> DataFrame:
    """Volume and distinct users per site and year, plus each site's mean over years."""
    yearly = (events.groupBy(F.col("site"), F.year("ts").alias("year"))
              .agg(F.sum("n").alias("n"), F.countDistinct("user_id").alias("users")))
    means = yearly.groupBy("site").agg(F.avg("n").alias("n"), F.avg("users").alias("users"))
    return (yearly.select("site", "year", F.col("n").cast("double").alias("n"),
                          F.col("users").cast("double").alias("users"))
            .unionByName(means.select("site", F.lit(None).cast("int").alias("year"),
                                      "n", "users")))


def yearly_activity_job(spark: SparkSession, base: str) -> DataFrame:
    return yearly_activity(loan_events(Tables(spark, base).loans()))


YEARLY_ACTIVITY_SQL = """
WITH loans AS (SELECT * FROM issues UNION ALL SELECT * FROM old_issues),
yearly AS (
  SELECT branchcode AS site, year(issuedate) AS year, count(*) AS n,
         count(DISTINCT borrowernumber) AS users
  FROM loans GROUP BY 1, 2)
SELECT site, year, CAST(n AS DOUBLE) AS n, CAST(users AS DOUBLE) AS users FROM yearly
UNION ALL
SELECT site, NULL, avg(n), avg(users) FROM yearly GROUP BY site
"""


# ---------------------------------------------------------------- recent weeks

def recent_weeks_by_year(events: DataFrame, as_of, n: int = 5) -> DataFrame:
    """Loans in the last complete ISO week before ``as_of`` and the n-1 before it, each year.

    The window is a set of week numbers; when it reaches back past week 1 it
    wraps into the previous ISO year's last weeks.
    """
    anchor = as_date(as_of) - dt.timedelta(days=7)
    w = anchor.isocalendar()[1]
    first = w - n + 1
    y, k = iso_year("ts"), iso_week("ts")
    weeks_in_year = F.weekofyear(F.make_date(y, F.lit(12), F.lit(28)))
    in_window = (k.between(F.lit(first), F.lit(w))) | (k >= weeks_in_year + F.lit(first))
    return (events.where(in_window)
            .groupBy(y.alias("iso_year"), k.alias("iso_week"))
            .agg(F.sum("n").cast("bigint").alias("loans"),
                 F.countDistinct("user_id").alias("users")))


def recent_weeks_by_year_job(spark: SparkSession, base: str, as_of="2026-01-01",
                             n: int = 5) -> DataFrame:
    return recent_weeks_by_year(loan_events(Tables(spark, base).loans()), as_of, n)


RECENT_WEEKS_BY_YEAR_SQL = """
WITH loans AS (SELECT * FROM issues UNION ALL SELECT * FROM old_issues),
p AS (SELECT week(DATE '2026-01-01' - INTERVAL 7 DAY) AS w, 5 AS n)
SELECT isoyear(issuedate) AS iso_year, week(issuedate) AS iso_week, count(*) AS loans,
       count(DISTINCT borrowernumber) AS users
FROM loans, p
WHERE week(issuedate) BETWEEN p.w - p.n + 1 AND p.w
   OR week(issuedate) >= week(make_date(isoyear(issuedate), 12, 28)) + p.w - p.n + 1
GROUP BY 1, 2
"""


# ---------------------------------------------------------------- last 28 days

def window_28d(as_of) -> tuple[dt.date, dt.date]:
    """First and last day of the 28 days ending on the last Sunday before ``as_of``."""
    end = last_sunday_before(as_of)
    return end - dt.timedelta(days=27), end


def _drop_sunday_morning_entries(events: DataFrame) -> DataFrame:
    sunday_morning = (F.col("service") == "entries") & (iso_weekday("ts") == 7) \
        & (F.hour("ts") < 14)
    return events.where(~sunday_morning)


def service_days(spark: SparkSession, services, first: dt.date, last: dt.date) -> DataFrame:
    """The dense (service, day) domain; its size is bounded by the parameters."""
    return (spark.range(1)
            .select(F.explode(F.array(*[F.lit(s) for s in services])).alias("service"))
            .select("service", F.explode(F.sequence(F.lit(first), F.lit(last))).alias("day")))


def daily_activity(events: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Per service and day inside [first, last]: volume and distinct users."""
    inside = events.where(in_range("ts", _ts(first), _ts(last + dt.timedelta(days=1))))
    return (inside.groupBy("service", F.to_date("ts").alias("day"))
            .agg(F.sum("n").cast("bigint").alias("n"),
                 F.countDistinct("user_id").alias("users")))


SERVICES_28D = ("loans", "returns", "holds", "entries")


def daily_activity_28d(spark: SparkSession, events: DataFrame, as_of) -> DataFrame:
    """Daily counts of the 28-day window, with empty days filled with zero."""
    first, last = window_28d(as_of)
    daily = daily_activity(_drop_sunday_morning_entries(events), first, last)
    domain = service_days(spark, SERVICES_28D, first, last)
    joined = domain.join(daily, ["service", "day"], "left")
    return joined.select(
        "service", "day", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"),
        F.when(F.col("service") == "entries", F.lit(None).cast("bigint"))
        .otherwise(F.coalesce("users", F.lit(0))).alias("users"))


def daily_activity_28d_job(spark: SparkSession, base: str, as_of="2026-01-01") -> DataFrame:
    t = Tables(spark, base)
    return daily_activity_28d(spark, activity(t, SERVICES_28D), as_of)


ACTIVITY_ENTRIES_SQL = ACTIVITY_SQL.rstrip().rstrip(")") + """
  UNION ALL SELECT 'entries', datetime, NULL, entrees FROM (""" + \
    "SELECT DISTINCT CAST(strptime(sheet, '%Y-%m-%d') AS TIMESTAMP) + " \
    "to_hours(CAST(regexp_extract(upper(trim(label)), '^([0-9]{2})H$', 1) AS INT)) AS datetime, " \
    "CAST(TRY_CAST(trim(value) AS DOUBLE) AS INT) AS entrees FROM gate_cells " \
    "WHERE try_strptime(sheet, '%Y-%m-%d') IS NOT NULL " \
    "AND regexp_matches(upper(trim(label)), '^[0-9]{2}H$') " \
    "AND TRY_CAST(trim(value) AS DOUBLE) <> 0 " \
    "AND TRY_CAST(trim(value) AS DOUBLE) = floor(TRY_CAST(trim(value) AS DOUBLE))" + """)
)"""

DAILY_ACTIVITY_28D_SQL = ACTIVITY_ENTRIES_SQL + """,
win AS (SELECT DATE '2025-12-01' AS first, DATE '2025-12-28' AS last),
days AS (SELECT CAST(unnest(generate_series(first, last, INTERVAL 1 DAY)) AS DATE) AS day FROM win),
svc AS (SELECT unnest(['loans', 'returns', 'holds', 'entries']) AS service),
daily AS (
  SELECT service, CAST(ts AS DATE) AS day, sum(n) AS n, count(DISTINCT user_id) AS users
  FROM activity, win
  WHERE CAST(ts AS DATE) BETWEEN win.first AND win.last
    AND NOT (service = 'entries' AND isodow(ts) = 7 AND hour(ts) < 14)
  GROUP BY 1, 2)
SELECT svc.service, days.day, CAST(coalesce(d.n, 0) AS BIGINT) AS n,
       CASE WHEN svc.service = 'entries' THEN NULL ELSE coalesce(d.users, 0) END AS users
FROM svc CROSS JOIN days LEFT JOIN daily d ON d.service = svc.service AND d.day = days.day
"""


def per_open_day(events: DataFrame, as_of) -> DataFrame:
    """Totals over the 28-day window divided by open days (a Sunday counts half).

    Returns and holds are divided by the 28 calendar days instead.
    """
    first, last = window_28d(as_of)
    inside = _drop_sunday_morning_entries(events).where(
        in_range("ts", _ts(first), _ts(last + dt.timedelta(days=1))))
    totals = inside.groupBy("service").agg(F.sum("n").cast("bigint").alias("total"),
                                           F.countDistinct("user_id").alias("users"))
    open_days = (inside.where(F.col("service") == "entries")
                 .groupBy(F.to_date("ts").alias("day")).agg(F.sum("n").alias("e"))
                 .where(F.col("e") > 0)
                 .agg(F.sum(F.when(iso_weekday("day") == 7, 0.5).otherwise(1.0))
                      .alias("open_days")))
    svc = totals.sparkSession.createDataFrame([(s,) for s in SERVICES_28D], "service string")
    out = attach_row(svc.join(totals, "service", "left"), open_days)
    od = F.coalesce("open_days", F.lit(0.0))
    divisor = F.when(F.col("service").isin("returns", "holds"), F.lit(28.0)).otherwise(od)
    return out.select(
        "service", F.coalesce("total", F.lit(0)).cast("bigint").alias("total"),
        F.when(F.col("service") == "entries", F.lit(None).cast("bigint"))
        .otherwise(F.coalesce("users", F.lit(0))).alias("users"),
        od.alias("open_days"),
        safe_divide(F.coalesce("total", F.lit(0)), divisor).alias("per_day"))


def per_open_day_job(spark: SparkSession, base: str, as_of="2026-01-01") -> DataFrame:
    return per_open_day(activity(Tables(spark, base), SERVICES_28D), as_of)


PER_OPEN_DAY_SQL = ACTIVITY_ENTRIES_SQL + """,
inside AS (
  SELECT * FROM activity
  WHERE CAST(ts AS DATE) BETWEEN DATE '2025-12-01' AND DATE '2025-12-28'
    AND NOT (service = 'entries' AND isodow(ts) = 7 AND hour(ts) < 14)),
od AS (
  SELECT coalesce(sum(CASE WHEN isodow(day) = 7 THEN 0.5 ELSE 1.0 END), 0.0) AS open_days
  FROM (SELECT CAST(ts AS DATE) AS day, sum(n) AS e FROM inside WHERE service = 'entries'
        GROUP BY 1) WHERE e > 0),
svc AS (SELECT unnest(['loans', 'returns', 'holds', 'entries']) AS service),
tot AS (SELECT service, sum(n) AS total, count(DISTINCT user_id) AS users FROM inside GROUP BY 1)
SELECT svc.service, CAST(coalesce(total, 0) AS BIGINT) AS total,
       CASE WHEN svc.service = 'entries' THEN NULL ELSE coalesce(users, 0) END AS users,
       CAST(od.open_days AS DOUBLE) AS open_days,
       coalesce(total, 0) / nullif(CASE WHEN svc.service IN ('returns', 'holds') THEN 28.0
                                   ELSE od.open_days END, 0) AS per_day
FROM svc LEFT JOIN tot USING (service) CROSS JOIN od
"""


# ---------------------------------------------------------------- heat map

HEATMAP_DAYS = ["tue", "wed", "thu", "fri", "sat", "sun"]


def week_heatmap(spark: SparkSession, events: DataFrame, as_of) -> DataFrame:
    """Hour-by-weekday counts of last week (Tuesday to Sunday, 9h-18h)."""
    as_of = as_date(as_of)
    monday = as_of - dt.timedelta(days=as_of.isoweekday() - 1) - dt.timedelta(days=7)
    inside = events.where(in_range("ts", _ts(monday), _ts(monday + dt.timedelta(days=7)))
                          & (iso_weekday("ts") >= 2) & F.hour("ts").between(9, 18))
    pivoted = (inside.withColumn("wd", iso_weekday("ts"))
               .groupBy("service", F.hour("ts").alias("hour"))
               .pivot("wd", list(range(2, 8))).agg(F.sum("n")))
    domain = (spark.range(1)
              .select(F.explode(F.array(F.lit("loans"), F.lit("returns"))).alias("service"))
              .select("service", F.explode(F.sequence(F.lit(9), F.lit(18))).alias("hour")))
    out = domain.join(pivoted, ["service", "hour"], "left")
    return out.select("service", "hour", *[F.col(str(i + 2)).cast("bigint").alias(name)
                                           for i, name in enumerate(HEATMAP_DAYS)])


def week_heatmap_job(spark: SparkSession, base: str, as_of="2026-01-01") -> DataFrame:
    return week_heatmap(spark, activity(Tables(spark, base), ("loans", "returns")), as_of)


WEEK_HEATMAP_SQL = """
WITH activity AS (
  SELECT 'loans' AS service, issuedate AS ts FROM issues
  UNION ALL SELECT 'loans', issuedate FROM old_issues
  UNION ALL SELECT 'returns', returndate FROM old_issues WHERE returndate IS NOT NULL),
inside AS (
  SELECT service, hour(ts) AS hour, isodow(ts) AS wd FROM activity
  WHERE ts >= TIMESTAMP '2025-12-22' AND ts < TIMESTAMP '2025-12-29'
    AND isodow(ts) >= 2 AND hour(ts) BETWEEN 9 AND 18),
dom AS (SELECT s AS service, h AS hour FROM unnest(['loans', 'returns']) t(s),
        range(9, 19) r(h))
SELECT dom.service, CAST(dom.hour AS INT) AS hour,
  (SELECT nullif(count(*), 0) FROM inside i WHERE i.service = dom.service AND i.hour = dom.hour AND wd = 2) AS tue,
  (SELECT nullif(count(*), 0) FROM inside i WHERE i.service = dom.service AND i.hour = dom.hour AND wd = 3) AS wed,
  (SELECT nullif(count(*), 0) FROM inside i WHERE i.service = dom.service AND i.hour = dom.hour AND wd = 4) AS thu,
  (SELECT nullif(count(*), 0) FROM inside i WHERE i.service = dom.service AND i.hour = dom.hour AND wd = 5) AS fri,
  (SELECT nullif(count(*), 0) FROM inside i WHERE i.service = dom.service AND i.hour = dom.hour AND wd = 6) AS sat,
  (SELECT nullif(count(*), 0) FROM inside i WHERE i.service = dom.service AND i.hour = dom.hour AND wd = 7) AS sun
FROM dom
"""


# ---------------------------------------------------------------- typical week

def typical_week(events: DataFrame, year: int) -> DataFrame:
    """Median per (weekday, hour) of per-week sums; weeks without loans in a cell are skipped."""
    inside = events.where(in_range("ts", dt.datetime(year, 1, 1), dt.datetime(year + 1, 1, 1)))
    per_week = (inside.groupBy(iso_week("ts").alias("iso_week"),
                               iso_weekday("ts").alias("weekday"), F.hour("ts").alias("hour"))
                .agg(F.sum("n").alias("loans")))
    return (per_week.groupBy("weekday", "hour")
            .agg(F.median("loans").cast("double").alias("median_loans"),
                 F.count("*").alias("weeks")))


def typical_week_job(spark: SparkSession, base: str, year: int = 2025) -> DataFrame:
    return typical_week(loan_events(Tables(spark, base).loans()), year)


TYPICAL_WEEK_SQL = """
WITH loans AS (SELECT issuedate FROM issues UNION ALL SELECT issuedate FROM old_issues),
per_week AS (
  SELECT week(issuedate) AS iso_week, isodow(issuedate) AS weekday, hour(issuedate) AS hour,
         count(*) AS loans
  FROM loans WHERE issuedate >= TIMESTAMP '2025-01-01' AND issuedate < TIMESTAMP '2026-01-01'
  GROUP BY 1, 2, 3)
SELECT weekday, hour, CAST(quantile_cont(loans, 0.5) AS DOUBLE) AS median_loans,
       count(*) AS weeks
FROM per_week GROUP BY 1, 2
"""


# ---------------------------------------------------------------- sundays

def sunday_vs_week(sessions: DataFrame, year: int) -> DataFrame:
    """Sessions per space on Sundays against other days, with the fixed hourly divisors."""
    inside = sessions.where(in_range("start", dt.datetime(year, 1, 1),
                                     dt.datetime(year + 1, 1, 1)))
    is_sunday = iso_weekday("start") == 7
    agg = inside.groupBy("space").agg(
        F.count(F.when(is_sunday, 1)).alias("sunday"),
        F.count(F.when(~is_sunday, 1)).alias("week"))
    return agg.select("space", "sunday", "week",
                      (F.col("sunday") / 4.0).alias("sunday_per_hour"),
                      (F.col("week") / 55.0).alias("week_per_hour"))


def sunday_vs_week_job(spark: SparkSession, base: str, year: int = 2025) -> DataFrame:
    t = Tables(spark, base)
    return sunday_vs_week(sessions_of(t.kiosk_sessions), year)


def _sessions_sql() -> str:
    from .loads import SESSION_FACTS_SQL
    return "sessions AS (" + SESSION_FACTS_SQL + ")"


SUNDAY_VS_WEEK_SQL = "WITH " + _sessions_sql() + """
SELECT space, count(*) FILTER (WHERE isodow(start) = 7) AS sunday,
       count(*) FILTER (WHERE isodow(start) <> 7) AS week,
       count(*) FILTER (WHERE isodow(start) = 7) / 4.0 AS sunday_per_hour,
       count(*) FILTER (WHERE isodow(start) <> 7) / 55.0 AS week_per_hour
FROM sessions WHERE start >= TIMESTAMP '2025-01-01' AND start < TIMESTAMP '2026-01-01'
GROUP BY space
"""


# ---------------------------------------------------------------- monthly digest

def monthly_digest(spark: SparkSession, events: DataFrame, month: str) -> DataFrame:
    """Per service: month total, mean per open day, growth on last year, record day."""
    first = as_date(month + "-01")
    nxt = add_months(first, 1)
    ly_first, ly_next = add_months(first, -12), add_months(nxt, -12)
    # Both months are read in one pass: one daily aggregate per service gives
    # the month's total, last year's total, the record day and the open days.
    current = in_range("ts", _ts(first), _ts(nxt))
    both = events.where(current | in_range("ts", _ts(ly_first), _ts(ly_next))) \
        .withColumn("current", current)
    daily = both.groupBy("service", "current", F.to_date("ts").alias("day")) \
        .agg(F.sum("n").alias("d"))
    now, d, day = F.col("current"), F.col("d"), F.col("day")
    per_service = daily.groupBy("service").agg(
        F.sum(F.when(now, d)).cast("bigint").alias("total"),
        F.sum(F.when(~now, d)).cast("bigint").alias("last_year"),
        F.min_by(F.struct("day", "d"), F.when(now, F.struct(-d, day))).alias("rec"),
        F.count(F.when(now & (F.col("service") == "entries") & (d > 0), 1)).alias("open_days"))
    svc = spark.createDataFrame([(s,) for s in SERVICES_28D], "service string")
    out = svc.join(per_service, "service", "left").withColumn(
        "open_days", F.coalesce(F.max("open_days").over(Window.partitionBy(F.lit(1))), F.lit(0)))
    total = F.coalesce("total", F.lit(0)).cast("bigint")
    ly = F.coalesce("last_year", F.lit(0)).cast("bigint")
    return out.select("service", total.alias("total"),
                      safe_divide(total, "open_days").alias("per_open_day"),
                      ly.alias("last_year"), growth(total, ly).alias("growth"),
                      F.col("rec.day").alias("record_day"),
                      F.col("rec.d").cast("bigint").alias("record_n"))


def monthly_digest_job(spark: SparkSession, base: str, month: str = "2025-11") -> DataFrame:
    return monthly_digest(spark, activity(Tables(spark, base), SERVICES_28D), month)


MONTHLY_DIGEST_SQL = ACTIVITY_ENTRIES_SQL + """,
daily AS (
  SELECT service, CAST(ts AS DATE) AS day, sum(n) AS d FROM activity
  WHERE ts >= TIMESTAMP '2025-11-01' AND ts < TIMESTAMP '2025-12-01' GROUP BY 1, 2),
od AS (SELECT count(*) AS open_days FROM daily WHERE service = 'entries' AND d > 0),
ly AS (SELECT service, sum(n) AS last_year FROM activity
       WHERE ts >= TIMESTAMP '2024-11-01' AND ts < TIMESTAMP '2024-12-01' GROUP BY 1),
rec AS (SELECT service, day, d, row_number() OVER (PARTITION BY service ORDER BY d DESC, day) AS r
        FROM daily),
svc AS (SELECT unnest(['loans', 'returns', 'holds', 'entries']) AS service)
SELECT svc.service,
       CAST(coalesce((SELECT sum(d) FROM daily WHERE daily.service = svc.service), 0) AS BIGINT) AS total,
       coalesce((SELECT sum(d) FROM daily WHERE daily.service = svc.service), 0)
         / nullif(od.open_days, 0) AS per_open_day,
       CAST(coalesce(ly.last_year, 0) AS BIGINT) AS last_year,
       round_even(100.0 * (coalesce((SELECT sum(d) FROM daily WHERE daily.service = svc.service), 0)
         - coalesce(ly.last_year, 0)) / nullif(coalesce(ly.last_year, 0), 0), 1) AS growth,
       rec.day AS record_day, CAST(rec.d AS BIGINT) AS record_n
FROM svc CROSS JOIN od LEFT JOIN ly USING (service)
LEFT JOIN rec ON rec.service = svc.service AND rec.r = 1
"""


# ---------------------------------------------------------------- user x service

def user_service_matrix(events: DataFrame) -> DataFrame:
    """Per member: Tuesday-Saturday and Sunday counts per service, total and Sunday flag.

    One grouping by member replaces a chain of outer joins, so the member key
    is shuffled once whatever the number of services.
    """
    wd = iso_weekday("ts")
    week = wd.between(2, 6)
    sunday = wd == 7
    aggs = []
    for s in ("loans", "holds", "sessions"):
        is_s = F.col("service") == s
        aggs.append(F.count(F.when(is_s & week, 1)).alias(f"{s}_week"))
        aggs.append(F.count(F.when(is_s & sunday, 1)).alias(f"{s}_sunday"))
    per_user = events.where(F.col("user_id").isNotNull()).groupBy(
        F.col("user_id").alias("borrowernumber")).agg(*aggs)
    cols = [f"{s}_{p}" for s in ("loans", "holds", "sessions") for p in ("week", "sunday")]
    total = sum((F.col(c) for c in cols[1:]), F.col(cols[0]))
    return per_user.select("borrowernumber", *cols, total.cast("bigint").alias("total"),
                           ((F.col("loans_sunday") + F.col("holds_sunday")
                             + F.col("sessions_sunday")) > 0).alias("sunday_visitor"))


def session_events(sessions: DataFrame) -> DataFrame:
    return sessions.select(F.lit("sessions").alias("service"), F.col("start").alias("ts"),
                           F.col("borrowernumber").alias("user_id"),
                           F.lit(1).cast("bigint").alias("n"), F.col("space").alias("site"))


def user_service_matrix_job(spark: SparkSession, base: str, year: int = 2025) -> DataFrame:
    t = Tables(spark, base)
    events = (activity(t, ("loans", "holds"))
              .unionByName(session_events(session_facts(t.kiosk_sessions, t.borrowers))))
    events = events.where(in_range("ts", dt.datetime(year, 1, 1), dt.datetime(year + 1, 1, 1)))
    return user_service_matrix(events)


USER_SERVICE_MATRIX_SQL = "WITH " + _sessions_sql() + """,
ev AS (
  SELECT 'loans' AS service, issuedate AS ts, borrowernumber AS u FROM issues
  UNION ALL SELECT 'loans', issuedate, borrowernumber FROM old_issues
  UNION ALL SELECT 'holds', CAST(reservedate AS TIMESTAMP), borrowernumber FROM holds
  UNION ALL SELECT 'sessions', start, borrowernumber FROM sessions),
e AS (SELECT * FROM ev WHERE u IS NOT NULL AND ts >= TIMESTAMP '2025-01-01'
      AND ts < TIMESTAMP '2026-01-01'),
m AS (
  SELECT u AS borrowernumber,
    count(*) FILTER (WHERE service = 'loans' AND isodow(ts) BETWEEN 2 AND 6) AS loans_week,
    count(*) FILTER (WHERE service = 'loans' AND isodow(ts) = 7) AS loans_sunday,
    count(*) FILTER (WHERE service = 'holds' AND isodow(ts) BETWEEN 2 AND 6) AS holds_week,
    count(*) FILTER (WHERE service = 'holds' AND isodow(ts) = 7) AS holds_sunday,
    count(*) FILTER (WHERE service = 'sessions' AND isodow(ts) BETWEEN 2 AND 6) AS sessions_week,
    count(*) FILTER (WHERE service = 'sessions' AND isodow(ts) = 7) AS sessions_sunday
  FROM e GROUP BY u)
SELECT *, loans_week + loans_sunday + holds_week + holds_sunday + sessions_week
          + sessions_sunday AS total,
       loans_sunday + holds_sunday + sessions_sunday > 0 AS sunday_visitor
FROM m
"""


# ---------------------------------------------------------------- filters and labels

def opening_hours(df: DataFrame, ts: str = "issuedate") -> DataFrame:
    """Rows stamped during opening hours: Tue-Sat 9h-18h59, Sunday 14h-17h59."""
    wd, hr = iso_weekday(ts), F.hour(ts)
    keep = (wd.between(2, 6) & hr.between(9, 18)) | ((wd == 7) & hr.between(14, 17))
    return df.where(keep).withColumn("weekday", wd).withColumn("hour", hr)


def opening_hours_filter_job(spark: SparkSession, base: str) -> DataFrame:
    loans = Tables(spark, base).loans().select("issue_id", "issuedate")
    return opening_hours(loans)


OPENING_HOURS_FILTER_SQL = """
SELECT issue_id, issuedate, isodow(issuedate) AS weekday, hour(issuedate) AS hour
FROM (SELECT issue_id, issuedate FROM issues UNION ALL SELECT issue_id, issuedate FROM old_issues)
WHERE (isodow(issuedate) BETWEEN 2 AND 6 AND hour(issuedate) BETWEEN 9 AND 18)
   OR (isodow(issuedate) = 7 AND hour(issuedate) BETWEEN 14 AND 17)
"""


def loan_calendar_parts_job(spark: SparkSession, base: str) -> DataFrame:
    loans = Tables(spark, base).old_issues
    parts = calendar_parts("issuedate")
    return loans.select("issue_id", *[c.alias(k) for k, c in parts.items()])


LOAN_CALENDAR_PARTS_SQL = """
SELECT issue_id, strftime(issuedate, '%Y') AS year, strftime(issuedate, '%m') AS month,
       strftime(issuedate, '%d') AS day, strftime(issuedate, '%H') AS hour,
       ['1_Lundi', '2_Mardi', '3_Mercredi', '4_Jeudi', '5_Vendredi', '6_Samedi',
        '7_Dimanche'][isodow(issuedate)] AS weekday_label,
       ['janvier', 'février', 'mars', 'avril', 'mai', 'juin', 'juillet', 'août',
        'septembre', 'octobre', 'novembre', 'décembre'][month(issuedate)] AS month_name,
       isoyear(issuedate) AS iso_year, week(issuedate) AS iso_week,
       CASE WHEN month(issuedate) <= 6 THEN 'S1' ELSE 'S2' END AS half
FROM old_issues
"""


# ---------------------------------------------------------------- one weekday

def weekday_profile(sessions: DataFrame, weekday: int, year: int) -> DataFrame:
    """Computer sessions on one ISO weekday of the year: totals per date, per date
    and hour, per date and space, each with distinct users (``level`` names the
    grouping: ``date``, ``hour`` or ``space``)."""
    rows = sessions.where(in_range("start", dt.datetime(year, 1, 1), dt.datetime(year + 1, 1, 1))
                          & (iso_weekday("start") == weekday)) \
        .select(F.to_date("start").alias("date"), F.hour("start").alias("hour"), "space",
                "borrowernumber")
    d, h, s = F.col("date"), F.col("hour"), F.col("space")
    out = rows.groupingSets([[d], [d, h], [d, s]], d, h, s).agg(
        F.when(F.grouping("hour") == 0, "hour").when(F.grouping("space") == 0, "space")
        .otherwise("date").alias("level"),
        F.count("*").alias("sessions"), F.countDistinct("borrowernumber").alias("users"))
    return out.select("level", "date", "hour", "space", "sessions", "users")


def weekday_profile_job(spark: SparkSession, base: str, weekday: int = 7,
                        year: int = 2025) -> DataFrame:
    t = Tables(spark, base)
    return weekday_profile(session_facts(t.kiosk_sessions, t.borrowers), weekday, year)


WEEKDAY_PROFILE_SQL = "WITH " + _sessions_sql() + """,
r AS (SELECT CAST(start AS DATE) AS date, hour(start) AS hour, space, borrowernumber FROM sessions
      WHERE start >= TIMESTAMP '2025-01-01' AND start < TIMESTAMP '2026-01-01' AND isodow(start) = 7)
SELECT CASE WHEN grouping(hour) = 0 THEN 'hour' WHEN grouping(space) = 0 THEN 'space' ELSE 'date' END
         AS level, date, hour, space, count(*) AS sessions, count(DISTINCT borrowernumber) AS users
FROM r GROUP BY GROUPING SETS ((date), (date, hour), (date, space))
"""


# ---------------------------------------------------------------- weekly rhythm

def service_rhythm(events: DataFrame, year: int) -> DataFrame:
    """Typical use per service, weekday and hour in an ISO year, and the same rescaled by its spread.

    ``events`` has service, ts and n.  Tuesday to Saturday, 9 to 18 h, count.
    ``typical`` is the median over the ``weeks`` with any use in that hour;
    ``scaled`` makes services of any size comparable: 0 is the median of the
    service's hours and 1 the distance between their quartiles.
    """
    first, after = (dt.datetime.combine(dt.date.fromisocalendar(y, 1, 1), dt.time()) for y in (year, year + 1))
    weekday, hour = iso_weekday("ts"), F.hour("ts")
    weekly = events.where(in_range("ts", first, after) & weekday.between(2, 6) & hour.between(9, 18)) \
        .groupBy("service", iso_week("ts").alias("week"), weekday.alias("weekday"), hour.alias("hour")).agg(F.sum("n").alias("n"))
    typical = weekly.groupBy("service", "weekday", "hour").agg(F.count("*").alias("weeks"), F.median("n").alias("typical"))
    return rescale(typical, "typical", ["service"], name="scaled", flat=1.0) \
        .select("service", "weekday", "hour", "weeks", "typical", "scaled")


def service_rhythm_job(spark: SparkSession, base: str, year: int = 2025) -> DataFrame:
    t = Tables(spark, base)
    one = F.lit(1).cast("long").alias("n")
    sessions = sessions_of(t.kiosk_sessions).select(F.lit("computers").alias("service"), F.col("start").alias("ts"), one)
    entries = gate_counts(t.gate_cells).select(F.lit("entries").alias("service"), F.col("datetime").alias("ts"),
                                               F.col("entrees").cast("long").alias("n"))
    loans = t.loans()
    events = loan_events(loans).unionByName(return_events(loans)).select("service", "ts", "n") \
        .unionByName(sessions).unionByName(entries)
    return service_rhythm(events, year)


SERVICE_RHYTHM_SQL = """
WITH l AS (SELECT * FROM old_issues UNION ALL SELECT * FROM issues),
s AS (SELECT DISTINCT try_strptime(trim(start_text), '%Y-%m-%d %H:%M:%S') AS a,
        coalesce(try_strptime(trim(end_text), '%Y-%m-%d %H:%M:%S'), try_strptime(trim(start_text), '%Y-%m-%d %H:%M:%S')) AS b,
        space, workstation, cardnumber FROM kiosk_sessions),
g AS (""" + GATE_COUNT_LOAD_SQL + """),
e AS (SELECT 'loans' AS service, issuedate AS ts, 1 AS n FROM l UNION ALL SELECT 'returns', returndate, 1 FROM l
  UNION ALL SELECT 'computers', a, 1 FROM s UNION ALL SELECT 'entries', datetime, entrees FROM g),
w AS (SELECT service, week(ts) AS week, isodow(ts) AS weekday, hour(ts) AS hour, sum(n) AS n FROM e
  WHERE isoyear(ts) = 2025 AND isodow(ts) BETWEEN 2 AND 6 AND hour(ts) BETWEEN 9 AND 18 GROUP BY ALL),
t AS (SELECT service, weekday, hour, count(*) AS weeks, median(n) AS typical FROM w GROUP BY ALL),
q AS (SELECT service, quantile_cont(typical, 0.5) AS mid, quantile_cont(typical, 0.75) - quantile_cont(typical, 0.25) AS spread
  FROM t GROUP BY service)
SELECT service, weekday, hour, weeks, typical, (typical - mid) / coalesce(nullif(spread, 0), 1) AS scaled FROM t JOIN q USING (service)
"""

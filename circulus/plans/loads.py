"""Loaders that turn raw operational extracts into clean fact rows.

* gate counts: workbook cells -> hourly entry counts;
* session log: public computer log lines -> session facts with member profile.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.dates import iso_weekday
from ..functions.lenient import lenient_timestamp, whole_number
from ..sources.tables import Tables



def gate_counts(cells: DataFrame) -> DataFrame:
    """Hourly entry counts from gate-counter workbook cells.

    The sheet name carries the day (year first); a label such as ``09H`` the
    hour.  Counts must be integral and non-zero; totals, blanks, ``fermé`` and
    formulas are dropped.  The same day exported in two files collapses.
    """
    label = F.upper(F.trim("label"))
    value = whole_number("value")
    day = F.to_date(F.try_to_timestamp(F.col("sheet"), F.lit("yyyy-MM-dd")))
    hour = F.regexp_extract(label, r"^(\d{2})H$", 1)
    rows = (cells
            .select(day.alias("day"), hour.alias("hour_text"), value.alias("count"))
            .where(F.col("day").isNotNull() & (F.col("hour_text") != "")
                   & F.col("count").isNotNull() & (F.col("count") != 0)))
    hour_int = F.col("hour_text").cast("int")
    return (rows
            .where(hour_int < 24)
            .select((F.to_timestamp_ntz(F.col("day")) + F.make_dt_interval(F.lit(0), hour_int))
                    .alias("datetime"),
                    F.col("count").alias("entrees"))
            .distinct())


def gate_count_load_job(spark: SparkSession, base: str) -> DataFrame:
    return gate_counts(Tables(spark, base).gate_cells)


GATE_COUNT_LOAD_SQL = """
SELECT DISTINCT
  CAST(strptime(sheet, '%Y-%m-%d') AS TIMESTAMP)
    + to_hours(CAST(regexp_extract(upper(trim(label)), '^([0-9]{2})H$', 1) AS INT)) AS datetime,
  CAST(TRY_CAST(trim(value) AS DOUBLE) AS INT) AS entrees
FROM gate_cells
WHERE try_strptime(sheet, '%Y-%m-%d') IS NOT NULL
  AND regexp_matches(upper(trim(label)), '^[0-9]{2}H$')
  AND TRY_CAST(trim(value) AS DOUBLE) IS NOT NULL
  AND TRY_CAST(trim(value) AS DOUBLE) <> 0
  AND TRY_CAST(trim(value) AS DOUBLE) = floor(TRY_CAST(trim(value) AS DOUBLE))
"""


def parse_session_lines(lines: DataFrame) -> DataFrame:
    """Parse start and end of each log line; keep ``log_line`` for quarantine.

    A null, empty, zero or unparsable end becomes the start.
    """
    start = lenient_timestamp("start_text")
    end = lenient_timestamp("end_text")
    return lines.select("log_line", "start_text", start.alias("start"),
                        F.coalesce(end, start).alias("end"), "space", "workstation",
                        "cardnumber")


def sessions_of(lines: DataFrame) -> DataFrame:
    """The sessions of log lines, each once, for reports that need no member."""
    return parse_session_lines(lines).where(F.col("start").isNotNull()).drop("log_line", "start_text").distinct()


def quarantined_session_lines(lines: DataFrame) -> DataFrame:
    """Log lines whose start cannot be parsed, with their line number."""
    return parse_session_lines(lines).where(F.col("start").isNull()) \
        .select("log_line", "start_text")


def member_by_card(borrowers: DataFrame) -> DataFrame:
    """One member per card number compared case-insensitively (smallest number wins)."""
    return (borrowers.where(F.col("cardnumber").isNotNull())
            .groupBy(F.lower("cardnumber").alias("card_key"))
            .agg(F.min_by(F.struct("borrowernumber", "categorycode"),
                          F.col("borrowernumber")).alias("m"))
            .select("card_key", F.col("m.borrowernumber").alias("borrowernumber"),
                    F.col("m.categorycode").alias("categorycode")))


def session_facts(lines: DataFrame, borrowers: DataFrame) -> DataFrame:
    """Session facts: parsed interval, rounded duration, member profile, calendar parts.

    Lines repeated by a double export collapse because identical output rows
    are kept once.
    """
    parsed = parse_session_lines(lines).where(F.col("start").isNotNull())
    seconds = F.timestamp_diff("MICROSECOND", F.col("start"), F.col("end")) / 1e6
    members = member_by_card(borrowers)
    joined = parsed.join(members, F.lower(F.trim(parsed["cardnumber"])) == members["card_key"],
                         "left")
    return (joined
            .select("start", "end", "space", "workstation", parsed["cardnumber"],
                    "borrowernumber", "categorycode",
                    F.bround(seconds / 60.0, 0).cast("bigint").alias("duration_min"),
                    iso_weekday("start").alias("weekday"),
                    F.hour("start").alias("hour"))
            .distinct())


def session_log_load_job(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return session_facts(t.kiosk_sessions, t.borrowers)


SESSION_FACTS_SQL = """
WITH parsed AS (
  SELECT try_strptime(trim(start_text), '%Y-%m-%d %H:%M:%S') AS start,
         coalesce(try_strptime(trim(end_text), '%Y-%m-%d %H:%M:%S'),
                  try_strptime(trim(start_text), '%Y-%m-%d %H:%M:%S')) AS "end",
         space, workstation, cardnumber
  FROM kiosk_sessions
), members AS (
  SELECT lower(cardnumber) AS card_key, min(borrowernumber) AS borrowernumber
  FROM borrowers WHERE cardnumber IS NOT NULL GROUP BY 1
)
SELECT DISTINCT p.start, p."end", p.space, p.workstation, p.cardnumber,
       m.borrowernumber, b.categorycode,
       CAST(round_even(epoch_us(p."end" - p.start) / 60000000.0, 0) AS BIGINT) AS duration_min,
       isodow(p.start) AS weekday, hour(p.start) AS hour
FROM parsed p
LEFT JOIN members m ON lower(trim(p.cardnumber)) = m.card_key
LEFT JOIN borrowers b ON b.borrowernumber = m.borrowernumber
WHERE p.start IS NOT NULL
"""

SESSION_LOG_LOAD_SQL = SESSION_FACTS_SQL


def write_session_facts(facts: DataFrame, path: str) -> None:
    """Append session facts to a month-partitioned table."""
    (facts.withColumn("month", F.date_format("start", "yyyy-MM"))
     .write.mode("append").partitionBy("month").parquet(path))


def write_gate_counts(counts: DataFrame, backup_path: str, table_path: str) -> None:
    """Write a dated backup extract of the counts, then append them to the entries table."""
    (counts.orderBy("datetime").write.mode("overwrite")
     .option("header", True).csv(backup_path))
    counts.withColumn("year", F.year("datetime")).write.mode("append") \
        .partitionBy("year").parquet(table_path)


# ---------------------------------------------------------------- study-room presence

def presence_counts(cells: DataFrame) -> DataFrame:
    """People present in the study room at each sampled time.

    Sheets are named day first (``dd-mm-yyyy``, any separator) and labels are
    times such as ``9h45``.  Labels must start with a digit; counts must be
    integral and non-zero.  The same sheet in two files collapses.
    """
    sheet = F.trim("sheet")
    ymd = F.concat_ws("-", F.substring(sheet, 7, 4), F.substring(sheet, 4, 2), F.substring(sheet, 1, 2))
    day = F.try_to_timestamp(ymd, F.lit("yyyy-MM-dd")).cast("timestamp_ntz")
    label = F.lower(F.trim("label"))
    time_pattern = r"^(\d{1,2})h(\d{2})$"
    value = whole_number("value")
    hour = F.regexp_extract(label, time_pattern, 1)
    minute = F.regexp_extract(label, time_pattern, 2)
    rows = cells.select(day.alias("day"), F.when(hour != "", hour.cast("int")).alias("h"),
                        F.when(minute != "", minute.cast("int")).alias("m"),
                        value.alias("count"))
    valid = (F.col("day").isNotNull() & F.col("h").isNotNull() & F.col("m").isNotNull()
             & (F.col("h") < 24) & (F.col("m") < 60) & F.col("count").isNotNull()
             & (F.col("count") != 0))
    return (rows.where(valid)
            .select((F.col("day") + F.make_dt_interval(F.lit(0), F.col("h"), F.col("m")))
                    .alias("datetime"), F.col("count").alias("present"))
            .distinct())


# ---------------------------------------------------------------- print log

# Positional columns of the print-server log, in file order.
PRINT_LOG_COLUMNS = ["date_impression", "wk_id", "utilisateur", "espace", "poste",
                     "imprimante", "nb_credits_utilises", "nb_pages_imprimees",
                     "type_impression"]
# Print type codes of the log and their labels (monochrome, colour).
PRINT_TYPES = {"0": "N&B", "1": "COULEUR"}


def read_print_log(spark: SparkSession, path: str) -> DataFrame:
    """The headerless print log as text columns named by position."""
    schema = ", ".join(f"`{c}` string" for c in PRINT_LOG_COLUMNS)
    return spark.read.schema(schema).option("header", False).option("mode", "PERMISSIVE") \
        .csv(path)


def print_facts(log: DataFrame, borrowers: DataFrame | None = None, as_of=None,
                salt: str | None = None) -> DataFrame:
    """Typed print rows: year-first timestamp (unparsable dates become null),
    integer credits and pages, the print type as a label, and, when members
    are given, the profile of the member holding the card."""
    from .members import DEMO_SALT, member_codes
    ts = F.coalesce(lenient_timestamp("date_impression"),
                    lenient_timestamp("date_impression", "/"))
    kind = F.trim("type_impression")
    out = log.select(
        ts.alias("printed_at"), F.trim("wk_id").try_cast("bigint").alias("job_id"),
        F.trim("utilisateur").alias("cardnumber"), F.col("espace").alias("space"),
        F.col("poste").alias("workstation"), F.col("imprimante").alias("printer"),
        F.trim("nb_credits_utilises").try_cast("int").alias("credits"),
        F.trim("nb_pages_imprimees").try_cast("int").alias("pages"),
        F.when(kind == "0", PRINT_TYPES["0"]).when(kind == "1", PRINT_TYPES["1"])
        .alias("print_type"))
    if borrowers is None:
        return out
    cards = member_by_card(borrowers).select("card_key", "borrowernumber")
    codes = member_codes(borrowers, as_of, salt or DEMO_SALT).select(
        "borrowernumber", "adh_id", "sex_code", "age_code", "town", "iris", "categorycode",
        "branchcode", "tenure")
    profile = cards.join(codes, "borrowernumber").drop("borrowernumber")
    return out.join(profile, F.lower(F.col("cardnumber")) == profile["card_key"], "left") \
        .drop("card_key")


# Lower bounds of the pages-per-user-day bands of the print distribution.
PRINT_PAGE_BANDS = [1, 2, 3, 6, 11, 21, 51]


def print_distribution(prints: DataFrame, top: int = 11) -> DataFrame:
    """Pages printed per card and day, banded per year, with each band's share of
    the year's user-days and pages; then the ``top`` heaviest user-days of each
    year (``section`` ``band`` or ``top``).  Guest and unknown cards count as
    users like any other card; prints without a date fall out."""
    from ..operators.classify import band
    from ..operators.shares import with_share
    days = (prints.where(F.col("printed_at").isNotNull() & F.col("cardnumber").isNotNull())
            .groupBy(F.year("printed_at").alias("year"), F.to_date("printed_at").alias("day"),
                     F.lower(F.trim("cardnumber")).alias("card"))
            .agg(F.sum(F.coalesce("pages", F.lit(0))).alias("pages")))
    banded = days.withColumn("band", band("pages", PRINT_PAGE_BANDS))
    hist = banded.groupBy("year", "band").agg(F.count("*").alias("user_days"),
                                              F.sum("pages").alias("pages"))
    hist = with_share(with_share(hist, "user_days", ["year"], "share_of_user_days"),
                      "pages", ["year"], "share_of_pages")
    ranked = days.withColumn("rank", F.row_number().over(
        Window.partitionBy("year").orderBy(F.desc("pages"), "day", "card")))
    top_days = ranked.where(F.col("rank") <= top)
    return (hist.select(F.lit("band").alias("section"), "year", "band",
                        F.lit(None).cast("int").alias("rank"), F.lit(None).cast("date").alias("day"),
                        F.lit(None).cast("string").alias("card"), "user_days", "pages",
                        "share_of_user_days", "share_of_pages")
            .unionByName(top_days.select(
                F.lit("top").alias("section"), "year", F.lit(None).cast("string").alias("band"),
                "rank", "day", "card", F.lit(1).cast("bigint").alias("user_days"), "pages",
                F.lit(None).cast("double").alias("share_of_user_days"),
                F.lit(None).cast("double").alias("share_of_pages"))))


# ---------------------------------------------------------------- wifi sessions

# Positional columns of the wifi log export.
WIFI_LOG_COLUMNS = ["wifi_session_id", "session_date_heure_deb", "session_date_heure_fin",
                    "adh_cardnumber"]
WIFI_SPACE = "Wifi"


def wifi_session_facts(log: DataFrame, borrowers: DataFrame) -> DataFrame:
    """Wifi sessions as session facts: the same parsing, end fallback, member
    profile and calendar parts as computer sessions, in the ``Wifi`` space
    without a workstation."""
    lines = log.select(F.col("wifi_session_id").cast("bigint").alias("log_line"),
                       F.col("session_date_heure_deb").cast("string").alias("start_text"),
                       F.col("session_date_heure_fin").cast("string").alias("end_text"),
                       F.lit(WIFI_SPACE).alias("space"),
                       F.lit(None).cast("string").alias("workstation"),
                       F.col("adh_cardnumber").alias("cardnumber"))
    return session_facts(lines, borrowers)


def daily_prints(prints: DataFrame, as_of) -> DataFrame:
    """Pages and print jobs per day and print type over the 28 days ending last
    Sunday before ``as_of``; days and types without prints are filled with zero."""
    import datetime as dt
    from .activity import window_28d
    first, last = window_28d(as_of)
    inside = prints.where((F.col("printed_at") >= F.lit(dt.datetime(first.year, first.month, first.day)))
                          & (F.col("printed_at") < F.lit(dt.datetime(last.year, last.month, last.day)
                                                         + dt.timedelta(days=1)))
                          & F.col("print_type").isNotNull())
    counts = inside.groupBy(F.to_date("printed_at").alias("day"), "print_type").agg(
        F.coalesce(F.sum("pages"), F.lit(0)).cast("bigint").alias("pages"),
        F.count("*").alias("jobs"))
    spark = prints.sparkSession
    domain = spark.range(1).select(F.explode(F.sequence(F.lit(first), F.lit(last))).alias("day")) \
        .select("day", F.explode(F.array(*[F.lit(t) for t in PRINT_TYPES.values()]))
                .alias("print_type"))
    return domain.join(counts, ["day", "print_type"], "left").fillna(0, ["pages", "jobs"])

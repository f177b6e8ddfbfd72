"""Calendar expressions.

Three week systems appear in library reporting: ISO weeks (the default here),
Monday-based week numbers and Sunday-based weeks.  Weekdays are numbered
1 = Monday to 7 = Sunday throughout.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# French weekday and month labels used in published reports.
WEEKDAY_LABELS = ["1_Lundi", "2_Mardi", "3_Mercredi", "4_Jeudi", "5_Vendredi",
                  "6_Samedi", "7_Dimanche"]
MONTH_NAMES = ["janvier", "février", "mars", "avril", "mai", "juin", "juillet",
               "août", "septembre", "octobre", "novembre", "décembre"]


def col_(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def iso_weekday(c) -> Column:
    """1 for Monday through 7 for Sunday."""
    return F.extract(F.lit("DAYOFWEEK_ISO"), col_(c)).cast("int")


def iso_week(c) -> Column:
    return F.weekofyear(col_(c)).cast("int")


def iso_year(c) -> Column:
    """The year an ISO week belongs to (2024-12-30 is in 2025)."""
    return F.extract(F.lit("YEAROFWEEK"), col_(c)).cast("int")


def as_date(value) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def as_timestamp(value) -> dt.datetime:
    if isinstance(value, dt.datetime):
        return value
    if isinstance(value, dt.date):
        return dt.datetime(value.year, value.month, value.day)
    return dt.datetime.fromisoformat(str(value))


def date_lit(value) -> Column:
    return F.lit(as_date(value))


def ts_lit(value) -> Column:
    """A zone-free timestamp literal."""
    return F.lit(as_timestamp(value)).cast("timestamp_ntz")


def add_months(d: dt.date, months: int) -> dt.date:
    """Calendar month shift, clamped to the month end (like SQL add_months)."""
    y, m = divmod(d.month - 1 + months, 12)
    year, month = d.year + y, m + 1
    for day in (d.day, 30, 29, 28):
        try:
            return dt.date(year, month, day)
        except ValueError:
            continue
    raise ValueError(d)


def last_sunday_before(d) -> dt.date:
    """The last Sunday strictly before ``d``."""
    d = as_date(d)
    back = d.isoweekday() % 7 or 7
    return d - dt.timedelta(days=back)


def day_start(c) -> Column:
    """Midnight of the day, as a zone-free timestamp."""
    return F.to_timestamp_ntz(F.to_date(col_(c)))


def seconds_of_day(c) -> Column:
    """Seconds since midnight, fractions kept."""
    c = col_(c)
    return (F.hour(c) * 3600 + F.minute(c) * 60).cast("double") \
        + F.date_part(F.lit("SECOND"), c).cast("double")


def calendar_parts(c) -> dict[str, Column]:
    """Report labels of a timestamp: padded parts, French names, ISO week, half-year."""
    c = col_(c)
    return {
        "year": F.date_format(c, "yyyy"),
        "month": F.date_format(c, "MM"),
        "day": F.date_format(c, "dd"),
        "hour": F.date_format(c, "HH"),
        "weekday_label": F.when(c.isNotNull(), F.element_at(F.array(*[F.lit(x) for x in WEEKDAY_LABELS]),
                                                            iso_weekday(c))),
        "month_name": F.when(c.isNotNull(), F.element_at(F.array(*[F.lit(x) for x in MONTH_NAMES]),
                                                         F.month(c))),
        "iso_year": iso_year(c),
        "iso_week": iso_week(c),
        "half": F.when(F.month(c) <= 6, F.lit("S1")).otherwise(F.lit("S2")),
    }


def older_than(c, as_of, n: int, unit: str = "days") -> Column:
    """True when ``c`` (a date or timestamp) lies before the day ``n`` units before ``as_of``.

    Units: days, months, years, or sunday_weeks (whole weeks that begin on a
    Sunday).  The column is compared as it is with one literal, so the filter
    reaches the scan.  A null date gives null, so such rows never match a filter.
    """
    as_of = as_date(as_of)
    if unit == "days":
        cutoff = as_of - dt.timedelta(days=n)
    elif unit == "months":
        cutoff = add_months(as_of, -n)
    elif unit == "years":
        cutoff = add_months(as_of, -12 * n)
    elif unit == "sunday_weeks":
        cutoff = as_of - dt.timedelta(days=as_of.isoweekday() % 7, weeks=n - 1)
    else:
        raise ValueError(unit)
    return col_(c) < F.lit(cutoff)

"""Lenient parsing: blanks become null, unparsable numbers and dates become null."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .dates import col_


def whole_number(c) -> Column:
    """A count typed as ``12`` or ``12.0``; other text and numbers beyond an int are null."""
    text = F.trim(col_(c))
    return F.when(text.rlike(r"^[+-]?[0-9]+(\.0*)?\z"), text.try_cast("decimal(38,2)").try_cast("int"))


def lenient_date(c, fmt: str = "dd/MM/yyyy", trim: bool = False) -> Column:
    """A date written exactly in ``fmt``; anything else (31/02/2024, 1/2/2024) is null."""
    text = F.trim(col_(c)) if trim else col_(c)
    parsed = F.to_date(F.try_to_timestamp(text, F.lit(fmt)))
    return F.when(F.date_format(parsed, fmt) == text, parsed)


def lenient_timestamp(c, separator: str = "-") -> Column:
    """A local time written ``yyyy-MM-dd HH:mm:ss``, or with another date separator; else null.

    No time zone takes part, so hours skipped by summer time stay as written.
    """
    text, date = F.trim(col_(c)), separator.join(["[0-9]{4}", "[0-9]{2}", "[0-9]{2}"])
    return F.when(text.rlike(rf"^{date} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}\z"),
                  F.translate(text, separator, "-").try_cast("timestamp_ntz"))


def null_tolerant_sum(*cols) -> Column:
    out = F.lit(0)
    for c in cols:
        out = out + F.coalesce(col_(c), F.lit(0))
    return out

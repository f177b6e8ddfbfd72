"""Relating tables: rows open on given dates, the latest snapshot, existence
flags and rows missing from a copy.

Each is a join on unique keys or a filter against a small aggregate, so no
operator multiplies rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.dates import as_date


def open_on_dates(df: DataFrame, dates: Sequence, start: str, end: str,
                  name: str = "on_date") -> DataFrame:
    """One row per row and listed date with ``start <= date <= end`` (dates of the
    timestamps).  Rows without an end never qualify.  The dates are a literal
    list, so each row is expanded on its own task, without a join."""
    ds = F.array(*[F.lit(as_date(d)) for d in dates])
    return df.where(F.col(end).isNotNull()).withColumn(
        name, F.explode(F.filter(ds, lambda d: (d >= F.to_date(start)) & (d <= F.to_date(end)))))


def latest_snapshot(df: DataFrame, ts: str, period: str | None = None) -> DataFrame:
    """Rows of the latest extraction: overall, or per ``year`` or ``month`` of ``ts``."""
    if period is None:
        key = F.lit(1)
    elif period == "year":
        key = F.year(ts)
    elif period == "month":
        key = F.date_trunc("month", ts)
    else:
        raise ValueError(f"unknown period {period!r}")
    tagged = df.withColumn("__p", key)
    latest = tagged.groupBy("__p").agg(F.max(ts).alias("__latest"))
    return (tagged.join(latest, (tagged["__p"].eqNullSafe(latest["__p"]))
                        & (tagged[ts] == latest["__latest"]), "left_semi")
            .drop("__p"))


def flag_exists(df: DataFrame, other: DataFrame, keys: Sequence[str], name: str,
                other_keys: Sequence[str] | None = None) -> DataFrame:
    """``df`` with a boolean ``name``: whether ``other`` has a row with the same keys.

    ``other`` is reduced to its distinct keys first, so the row count of ``df``
    never changes; null keys never match.
    """
    other_keys = list(other_keys or keys)
    marks = other.select(*[F.col(o).alias(f"__k{i}") for i, o in enumerate(other_keys)]) \
        .distinct().withColumn(f"__{name}", F.lit(True))
    cond: Column | None = None
    for i, k in enumerate(keys):
        term = df[k] == marks[f"__k{i}"]
        cond = term if cond is None else cond & term
    return (df.join(marks, cond, "left")
            .withColumn(name, F.coalesce(F.col(f"__{name}"), F.lit(False)))
            .drop(f"__{name}", *[f"__k{i}" for i in range(len(keys))]))


def missing_rows(source: DataFrame, target: DataFrame, keys: Sequence[str],
                 target_keys: Sequence[str] | None = None) -> DataFrame:
    """Source rows whose keys have no row in ``target``; rows with a null key are
    left out (they cannot be checked)."""
    target_keys = list(target_keys or keys)
    checked = source
    for k in keys:
        checked = checked.where(F.col(k).isNotNull())
    t = target.select(*[F.col(o).alias(f"__t{i}") for i, o in enumerate(target_keys)])
    cond: Column | None = None
    for i, k in enumerate(keys):
        term = checked[k] == t[f"__t{i}"]
        cond = term if cond is None else cond & term
    return checked.join(t, cond, "left_anti")



def decode(df: DataFrame, code: str, dictionary: DataFrame, key: str,
           labels: Sequence[str], prefix: str = "") -> DataFrame:
    """Attach the ``labels`` of each code from a code dictionary; an unknown
    code gives nulls.  The dictionary is reduced to one row per key first (the
    smallest labels win), so a repeated key never multiplies rows."""
    first = F.min(F.struct(*[F.col(label) for label in labels]))
    dim = dictionary.groupBy(F.col(key).alias("__code")).agg(first.alias("__l")).select(
        "__code", *[F.col(f"__l.{label}").alias(f"{prefix}{label}") for label in labels])
    return df.join(dim, df[code] == dim["__code"], "left").drop("__code")

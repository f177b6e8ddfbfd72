"""Extracts written to files and read back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..session import scratch_path
from ..sources.files import read_delimited, write_delimited
from ..sources.tables import SCHEMAS, Tables

ROUND_TRIP_COLUMNS = ["borrowernumber", "cardnumber", "city", "address", "dateofbirth",
                      "dateenrolled"]


def delimited_round_trip(spark: SparkSession, borrowers: DataFrame, path: str) -> DataFrame:
    """Export members as gzipped ';'-separated text with a header, and read them back."""
    write_delimited(borrowers, path, sep=";", header=True, gzip=True)
    return read_delimited(spark, path, SCHEMAS["borrowers"], sep=";", header=True)


def delimited_round_trip_job(spark: SparkSession, base: str) -> DataFrame:
    path = scratch_path(spark, "members-extract")
    back = delimited_round_trip(spark, Tables(spark, base).borrowers, path)
    return back.select(*ROUND_TRIP_COLUMNS)


DELIMITED_ROUND_TRIP_SQL = """
SELECT borrowernumber, cardnumber, city, address, dateofbirth, dateenrolled FROM borrowers
"""

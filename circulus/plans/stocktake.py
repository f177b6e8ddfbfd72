"""Stocktake: barcodes scanned shelf by shelf, checked against the catalogue.

Each scan gets the copy's collection code and is flagged ``unknown`` (no copy
has that barcode), ``misplaced`` (its collection is not expected on that
shelf) or ``ok``; a barcode shared by several copies is flagged too and
reported with its lowest copy number.  Copies are reduced to one row per
barcode before the join, so a shared barcode never duplicates a scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

STOCKTAKE_COLUMNS = ["shelf", "scan_order", "barcode", "itemnumber", "ccode", "location",
                     "shared_barcode", "status"]


def stocktake(scans: DataFrame, copies: DataFrame, expected: DataFrame) -> DataFrame:
    """``scans`` has (shelf, scan_order, barcode); ``expected`` lists (shelf, ccode)."""
    per_barcode = (copies.where(F.col("barcode").isNotNull())
                   .groupBy("barcode")
                   .agg(F.min_by(F.struct("itemnumber", "ccode", "location"), F.col("itemnumber"))
                        .alias("c"), F.count("*").alias("n"))
                   .select("barcode", "c.itemnumber", "c.ccode", "c.location", "n"))
    wanted = expected.select("shelf", "ccode").distinct().withColumn("__expected", F.lit(True))
    rows = scans.select("shelf", "scan_order", "barcode").join(per_barcode, "barcode", "left") \
        .join(wanted, ["shelf", "ccode"], "left")
    unknown = F.col("itemnumber").isNull()
    status = F.when(unknown, "unknown").when(F.col("__expected").isNull(), "misplaced").otherwise("ok")
    return rows.select("shelf", "scan_order", "barcode", "itemnumber", "ccode", "location",
                       F.coalesce(F.col("n") > 1, F.lit(False)).alias("shared_barcode"),
                       status.alias("status"))

"""Writers for fact tables and extracts.

Parquet has no in-place update, so a changed table is computed into a
staging folder under the shared checkpoint root and then copied over the
affected partitions of the target.  A path is never overwritten by a job that
is still reading it.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import discard_scratch, scratch_path, temporary_scratch


def stage(spark: SparkSession, df: DataFrame, purpose: str,
          partition_by: list[str] | None = None) -> tuple[DataFrame, str]:
    """Materialise ``df`` into a fresh staging folder; return it read back and the folder."""
    path = scratch_path(spark, purpose)
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return spark.read.schema(df.schema).parquet(path), path


def stage_result(spark: SparkSession, build: Callable[[], DataFrame], purpose: str) -> tuple[DataFrame, str]:
    """As ``stage`` for the result of ``build``, whose own scratch folders are deleted once it is written."""
    path = scratch_path(spark, purpose)
    with temporary_scratch(spark):
        df = build()
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path), path


def overwrite_partitions(spark: SparkSession, df: DataFrame, path: str,
                         partition_by: list[str]) -> None:
    """Replace exactly the partitions present in ``df``; other partitions stay.

    ``df`` may be derived from ``path`` itself: it is staged first, so the
    target is only written once its new content no longer depends on it.
    The staging folder is removed once the target is written.
    """
    staged, folder = stage(spark, df, "partitions", partition_by)
    staged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic") \
        .partitionBy(*partition_by).parquet(path)
    discard_scratch(spark, folder)


def replace_table(spark: SparkSession, df: DataFrame, path: str) -> None:
    """Replace a whole unpartitioned table, even when ``df`` reads it."""
    staged, folder = stage(spark, df, "table")
    staged.write.mode("overwrite").parquet(path)
    discard_scratch(spark, folder)


def store_buckets(df: DataFrame, table: str, key: str, buckets: int, partition_by: list[str] | None = None) -> None:
    """Save ``df`` as a catalogue table dealt into ``buckets`` by ``key``.

    Tables with equal numbers of buckets join on their keys, and group by them,
    without moving their rows.
    """
    writer = df.repartition(buckets, key).write.bucketBy(buckets, key).sortBy(key)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.saveAsTable(table)


def overwrite_bucketed(spark: SparkSession, df: DataFrame, table: str, key: str, buckets: int,
                       partition_by: list[str]) -> None:
    """Replace exactly the partitions of a bucketed ``table`` that are present in ``df``, which may derive from it.

    The new rows wait in a bucketed table of their own, so no rows are dealt out again.
    """
    waiting = f"{table}_{uuid.uuid4().hex}"
    store_buckets(df, waiting, key, buckets, partition_by)
    mode = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        spark.table(waiting).select(*spark.table(table).columns).write.insertInto(table, overwrite=True)
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", mode)
        spark.sql(f"DROP TABLE {waiting}")


def append_rows(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    writer = df.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def export_delimited(df: DataFrame, path: str, header: bool = True, sep: str = ";",
                     gzip: bool = False, skip_empty: bool = False) -> bool:
    """Write a delimited extract; with ``skip_empty`` nothing is written for no rows.

    Returns whether the extract was written.
    """
    if skip_empty and df.isEmpty():
        return False
    writer = df.write.mode("overwrite").option("header", header).option("sep", sep)
    if gzip:
        writer = writer.option("compression", "gzip")
    writer.csv(path)
    return True


def write_search_bulk(docs: DataFrame, path: str, index: str) -> None:
    """Bulk files of JSON lines: for each document an index action line, then its body.

    Both lines are written as one value, so every file can be loaded on its own.
    """
    action = F.to_json(F.struct(F.struct(F.lit(index).alias("_index"),
                                         F.col("doc_id").alias("_id")).alias("index")))
    lines = docs.select(F.concat_ws("\n", action, F.col("body")).alias("value"))
    lines.write.mode("overwrite").text(path)

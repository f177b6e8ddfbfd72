"""Streaming load of public computer session log lines.

Lines arrive as files in a folder.  Each micro-batch is parsed like the batch
loader, matched to members, and appended to the session table under its
month and batch number.  A line repeated by a double export is dropped when an equal
row is already stored: the table itself is the deduplication state, looked
up only in the months the batch touches, so no unbounded streaming state is
kept.  Replaying a batch overwrites its own folders, so the table is written
exactly once per batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..plans.loads import parse_session_lines, session_facts
from ..plans.warehouse import months_of
from ..sources.tables import SCHEMAS

STREAM_COLUMNS = ["start", "end", "space", "workstation", "cardnumber", "borrowernumber",
                  "duration_min"]


def row_key(cols) -> F.Column:
    """A collision-resistant key over whole rows (nulls included)."""
    return F.sha2(F.to_json(F.struct(*[F.col(c) for c in cols])), 256)


PARTITIONS = ["month", "batch_id"]
TABLE_SCHEMA = ("start timestamp_ntz, `end` timestamp_ntz, space string, workstation string, "
                "cardnumber string, borrowernumber bigint, duration_min bigint, month string, "
                "row_key string, batch_id bigint")


def fresh_sessions(lines: DataFrame, borrowers: DataFrame, stored: DataFrame) -> DataFrame:
    """The sessions of ``lines`` whose ``row_key`` is not in ``stored``, each once, with month and key.

    Members and stored keys are merged, never broadcast: a broadcast passes
    through the driver, and every batch would repeat it.
    """
    facts = session_facts(lines, borrowers.hint("merge")).select(*STREAM_COLUMNS)
    facts = facts.withColumn("month", F.date_format("start", "yyyy-MM")) \
        .withColumn("row_key", row_key(STREAM_COLUMNS)).dropDuplicates(["row_key"])
    return facts.join(stored.select("row_key").hint("merge"), "row_key", "left_anti")


def _batch_writer(spark: SparkSession, borrowers: DataFrame, table_path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        months = months_of(parse_session_lines(batch).where(F.col("start").isNotNull()), "start")
        stored = spark.read.schema(TABLE_SCHEMA).parquet(table_path).where(
            F.col("month").isin(months) & (F.col("batch_id") != batch_id))
        # Rebalanced by month, a batch adds few files to each month, whatever its number of tasks.
        (fresh_sessions(batch, borrowers, stored).hint("rebalance", F.col("month"))
         .withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic")
         .partitionBy(*PARTITIONS).parquet(table_path))
    return write


def start_session_stream(spark: SparkSession, source_dir: str, borrowers: DataFrame,
                         table_path: str, checkpoint: str, files_per_batch: int = 1,
                         available_now: bool = True) -> StreamingQuery:
    """Start the stream from ``source_dir`` (Parquet files of log lines) into ``table_path``."""
    spark.createDataFrame([], TABLE_SCHEMA).write.mode("ignore").partitionBy(*PARTITIONS) \
        .parquet(table_path)
    lines = (spark.readStream.schema(SCHEMAS["kiosk_sessions"])
             .option("maxFilesPerTrigger", files_per_batch).parquet(source_dir))
    writer = (lines.writeStream.foreachBatch(_batch_writer(spark, borrowers, table_path))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now \
        else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_session_table(spark: SparkSession, table_path: str) -> DataFrame:
    return spark.read.schema(TABLE_SCHEMA).parquet(table_path).select(*STREAM_COLUMNS)


def _sql() -> str:
    from ..plans.loads import SESSION_FACTS_SQL
    cols = ", ".join(f'"{c}"' for c in STREAM_COLUMNS)
    return f"SELECT DISTINCT {cols} FROM ({SESSION_FACTS_SQL})"


SESSION_STREAM_SQL = _sql()

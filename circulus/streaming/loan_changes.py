"""Continuous application of closed-loan changes to the loan fact table.

Closed-loan rows arrive as files in modification-time order.  Each
micro-batch keeps the newest change per loan, applies it to the fact rows of
that loan (every copy of a duplicated row), and rewrites only the months it
touched through a staging copy.  Only the last batch can be replayed after a
stop, and applying it again gives the same rows, so the table always equals
one merge of all changes seen so far.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..plans.warehouse import MERGE_COLUMNS, loan_changes, merge_changes
from ..sources.tables import SCHEMAS


def newest_changes(batch: DataFrame, since) -> DataFrame:
    """The last change of each loan in the batch."""
    changes = loan_changes(batch, since)
    values = [c for c in changes.columns if c != "chg_id"]
    return (changes.groupBy("chg_id").agg(F.max_by(F.struct(*values), F.col("updated_on")).alias("c"))
            .select("chg_id", "c.*"))


def _batch_writer(spark: SparkSession, facts_path: str, since):
    def write(batch: DataFrame, batch_id: int) -> None:
        merge_changes(spark, newest_changes(batch, since), facts_path)
    return write


def start_loan_change_stream(spark: SparkSession, source_dir: str, facts_path: str,
                             checkpoint: str, since="2025-12-24 02:00:00",
                             files_per_batch: int = 1,
                             available_now: bool = True) -> StreamingQuery:
    rows = (spark.readStream.schema(SCHEMAS["old_issues"])
            .option("maxFilesPerTrigger", files_per_batch).parquet(source_dir))
    writer = (rows.writeStream.foreachBatch(_batch_writer(spark, facts_path, since))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now \
        else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_fact_table(spark: SparkSession, facts_path: str) -> DataFrame:
    return spark.read.parquet(facts_path).select(*MERGE_COLUMNS)

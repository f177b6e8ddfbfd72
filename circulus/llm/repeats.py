"""Finding the texts that share passages, by content-selected word runs.

Every window of words selects the run of a few words with the smallest hash in
it.  Equal windows select equal runs, so only texts with a selected run that
also occurs elsewhere can share a window.  Texts are known by a hash of their
content; copies of one text count as one here.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.sinks import stage
from .arrow_text import Words, slices, words

#: For a text column's words: hashes of the selected runs, and the row of each.
Selector = Callable[[Words], tuple[np.ndarray, np.ndarray]]


def windowed(values: np.ndarray, size: int, choose: np.ufunc) -> np.ndarray:
    """``choose`` (minimum or maximum) over each run of ``size`` values, by its first."""
    if len(values) < size:
        return values[:0]
    width = 1
    while width * 2 <= size:
        values = choose(values[:-width], values[width:])
        width *= 2
    rest = size - width
    return choose(values[:-rest], values[rest:]) if rest else values


def with_text_key(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")) \
        .withColumn("text_key", F.xxhash64(F.lit(1), "text"))


def sharing_texts(keyed: DataFrame, select: Selector) -> tuple[DataFrame, DataFrame]:
    """Texts that share selected runs, and the number of uses of each shared run.

    The first has one row per distinct text (text_key, text) with the hashes of
    its shared ``runs``; a run used twice in one text is shared as well.
    """
    def selected(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, to in slices(batch.column(1)):
                run, row = select(words(batch.column(1)[at:to]))
                order = np.lexsort((run, row))
                run, row = run[order], row[order]
                new = np.flatnonzero(np.append(True, (run[1:] != run[:-1]) | (row[1:] != row[:-1]))[:len(run)])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[at:to].take(pa.array(row[new])), pa.array(run[new].view(np.int64)),
                     pa.array(np.diff(np.append(new, len(run))))], names=["text_key", "run", "uses"])

    spark = keyed.sparkSession
    runs, _ = stage(spark, keyed.select("text_key", "text").mapInArrow(selected, "text_key long, run long, uses long"), "runs")
    shared, _ = stage(spark, runs.groupBy("run").agg(
        F.min("text_key").alias("a"), F.max("text_key").alias("b"), F.max("uses").alias("most"), F.sum("uses").alias("uses"))
        .where("a <> b or most > 1").select("run", "uses"), "shared")
    wanted = runs.join(shared, "run").groupBy("text_key").agg(F.collect_set("run").alias("runs"))
    first = keyed.groupBy("text_key").agg(F.min("doc_id").alias("first_id"))
    texts, _ = stage(spark, keyed.join(wanted.join(first, "text_key"), "text_key")
                     .where(F.col("doc_id").eqNullSafe(F.col("first_id"))).select("text_key", "text", "runs"), "texts")
    return texts, shared

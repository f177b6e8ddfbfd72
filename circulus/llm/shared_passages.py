"""Passages that repeat across documents, found with a sparse suffix array.

Only suffixes at content-selected positions are kept: those where a run of
eight words has the smallest hash among twelve neighbours.  A passage of 50
words has such a position among its first twelve, in every copy the same one,
and 39 words follow it.  Suffixes whose first 39 words occur nowhere else are
dropped.  The rest are sorted, neighbours are compared, and their matches are
extended to the right and to the left.  A match longer than what is stored of a
suffix continues at the next selected position.  Neighbours on either side may
be different passages, so the runs of 50 words inside the extended matches are
counted at the end, and only those that occur twice are reported.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..sources.sinks import stage
from .arrow_text import Words, gram_keys, slices, words
from .repeats import sharing_texts, windowed, with_text_key

MIN_WORDS = 50
RUN_WORDS, NEIGHBOURHOOD = 8, 12


def suffix_positions(w: Words, certain: int) -> tuple[np.ndarray, np.ndarray]:
    """Selected words from which ``certain`` words of the same text follow, and the hash of these."""
    runs = gram_keys(w.key, RUN_WORDS)
    least = windowed(runs, NEIGHBOURHOOD, np.minimum)
    if not len(least):
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    reach = NEIGHBOURHOOD - 1
    inside = w.row[:len(least)] == w.row[len(w.row) - len(least):]
    around = np.concatenate([np.zeros(reach, np.uint64), np.where(inside, least, 0), np.zeros(reach, np.uint64)])
    at = np.flatnonzero((windowed(around, NEIGHBOURHOOD, np.maximum) == runs) & (runs > 0))
    at = at[at + certain <= len(w.key)]
    at = at[w.row[at] == w.row[at + certain - 1]]
    return at, gram_keys(w.key, certain)[at]


def surroundings(w: Words, at: np.ndarray, size: int, step: int) -> pa.Array:
    """The ``size`` words from each position in steps of 1 or -1, four bytes each; zeros beyond the text."""
    place = at[:, None] + np.arange(size) * step
    known = np.clip(place, 0, len(w.key) - 1)
    own = (place == known) & (w.row[known] == w.row[np.clip(at - (step < 0) * step, 0, len(w.row) - 1)][:, None])
    short = np.where(own, (w.key[known] >> np.uint64(32)) | np.uint64(1), 0).astype(">u4")
    return pa.FixedSizeBinaryArray.from_buffers(pa.binary(4 * size), len(at), [None, pa.py_buffer(short.tobytes())]) \
        .cast(pa.binary())


def equal_words(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many leading words each pair of rows has in common."""
    same = (a == b) & (a != 0)
    return np.argmin(np.append(same, np.zeros((len(same), 1), bool), axis=1), axis=1)


def matrix(column: pa.Array | pd.Series) -> np.ndarray:
    rows = column.to_pylist() if isinstance(column, pa.Array) else list(column)
    return np.frombuffer(b"".join(rows), ">u4").reshape(len(rows), -1)


SUFFIX = "run long, suffix_key long, before binary, after binary"
MATCH = "run long, suffix_key long, n_before long, n_after long"


def neighbour_matches(suffixes: DataFrame, order: list[str]) -> DataFrame:
    """Words that each distinct suffix shares with its neighbours in ``order``, before and after its position.

    The order is global, so a passage in a third of all documents is spread
    over many tasks.  The rows at the ends of partitions, two each, are
    compared afterwards.
    """
    spark = suffixes.sparkSession
    ordered, _ = stage(spark, suffixes.repartitionByRange(*order).withColumn("part", F.spark_partition_id())
                       .sortWithinPartitions(*order).mapInArrow(_compare, f"{MATCH}, part int, before binary, after binary"),
                       "neighbours")
    ends = ordered.where("part is not null").toPandas().sort_values(["part", *order], kind="stable")
    pairs = []
    if len(ends) > 1:
        before, after = matrix(ends["before"]), matrix(ends["after"])
        runs, keys, parts = (ends[c].tolist() for c in ("run", "suffix_key", "part"))
        left, right = equal_words(before[1:], before[:-1]), equal_words(after[1:], after[:-1])
        for i in range(len(ends) - 1):
            if parts[i] != parts[i + 1] and runs[i] == runs[i + 1]:
                pairs += [(runs[k], keys[k], int(left[i]), int(right[i])) for k in (i, i + 1)]
    return ordered.select("run", "suffix_key", "n_before", "n_after").union(spark.createDataFrame(pairs, MATCH))


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    last = None
    for batch in batches:
        if not len(batch):
            continue
        table = pa.Table.from_batches([batch] if last is None else [last, batch]).combine_chunks()
        rows = table.to_batches()[0]
        run, key = rows.column("run").to_numpy(), rows.column("suffix_key")
        before, after = matrix(rows.column("before")), matrix(rows.column("after"))
        same = run[1:] == run[:-1]
        left, right = equal_words(before[1:], before[:-1]) * same, equal_words(after[1:], after[:-1]) * same
        yield _matches(run, key, np.maximum(np.append(left, 0), np.append(0, left)),
                       np.maximum(np.append(right, 0), np.append(0, right)))
        if last is None:
            yield _end(rows.slice(0, 1))
        last = rows.slice(len(rows) - 1)
    if last is not None:
        yield _end(last)


def _matches(run: np.ndarray, key: pa.Array, left: np.ndarray, right: np.ndarray) -> pa.RecordBatch:
    none = pa.nulls(len(run), pa.binary())
    return pa.RecordBatch.from_arrays([pa.array(run), key, pa.array(left), pa.array(right),
                                       pa.nulls(len(run), pa.int32()), none, none],
                                      names=["run", "suffix_key", "n_before", "n_after", "part", "before", "after"])


def _end(row: pa.RecordBatch) -> pa.RecordBatch:
    zero = pa.array([0], pa.int64())
    return pa.RecordBatch.from_arrays([row.column("run"), row.column("suffix_key"), zero, zero, row.column("part"),
                                       row.column("before"), row.column("after")],
                                      names=["run", "suffix_key", "n_before", "n_after", "part", "before", "after"])


def sparse_suffixes(texts: DataFrame, certain: int) -> DataFrame:
    """text_key and start of each shared suffix, with the words around it."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, to in slices(batch.column(1)):
                w = words(batch.column(1)[first:to])
                at, run = suffix_positions(w, certain)
                shared = np.unique(batch.column(2)[first:to].flatten().to_numpy(zero_copy_only=False))
                at, run = (x[np.isin(run.view(np.int64), shared)] for x in (at, run))
                for k in range(0, len(at), 50_000):
                    own = at[k:k + 50_000]
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0)[first:to].take(pa.array(w.row[own])),
                         pa.array(own - np.searchsorted(w.row, w.row[own])), pa.array(run[k:k + 50_000].view(np.int64)),
                         surroundings(w, own - 1, NEIGHBOURHOOD, -1), surroundings(w, own, certain + NEIGHBOURHOOD, 1)],
                        names=["text_key", "start", "run", "before", "after"])

    return texts.select("text_key", "text", "runs").mapInArrow(
        cut, "text_key long, start long, run long, before binary, after binary") \
        .withColumn("suffix_key", F.xxhash64("before", "after"))


def confirmed_passages(texts: DataFrame, found: DataFrame, min_words: int) -> DataFrame:
    """text_key, first and last word of the passages in which every run of ``min_words`` words occurs twice.

    ``found`` (text_key, parts) says where in each of ``texts`` repeats may lie.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, to in slices(batch.column(1)):
                w = words(batch.column(1)[at:to])
                parts = batch.column(2)[at:to]
                begin = np.searchsorted(w.row, np.repeat(np.arange(to - at), parts.value_lengths().to_numpy(zero_copy_only=False)))
                first, last = (parts.flatten().field(k).to_numpy() + begin for k in (0, 1))
                change = np.zeros(len(w.key) + 1, np.int64)
                np.add.at(change, first, 1)
                np.add.at(change, last + 1, -1)
                covered = np.concatenate([[0], np.cumsum(np.cumsum(change[:-1]) > 0)])
                grams = gram_keys(w.key, min_words)
                start = np.flatnonzero((covered[min_words:] - covered[:-min_words] == min_words)
                                       & (w.row[min_words - 1:] == w.row[:len(grams)])) if len(grams) else np.zeros(0, np.int64)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[at:to].take(pa.array(w.row[start])), pa.array(start - np.searchsorted(w.row, w.row[start])),
                     pa.array(grams[start].view(np.int64))], names=["text_key", "start", "run"])

    runs, _ = stage(texts.sparkSession, texts.join(found, "text_key").select("text_key", "text", "parts")
                    .mapInArrow(cut, "text_key long, start long, run long"), "candidates")
    twice = runs.join(runs.groupBy("run").agg(F.count("*").alias("n")).where("n > 1"), "run", "left_semi")
    along = Window.partitionBy("text_key").orderBy("start")
    before = F.lag("start").over(along)
    begins = (before.isNull() | (F.col("start") > before + min_words)).cast("int")
    return twice.withColumn("begins", begins).withColumn("passage", F.sum("begins").over(along)) \
        .groupBy("text_key", "passage").agg(F.min("start").alias("first_word"), (F.max("start") + min_words - 1).alias("last_word"))


def shared_passages(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """doc_id, first_word, last_word and n_words of each repeated passage; documents without one have no row.

    Every passage of ``min_words`` words that occurs twice, in two documents or
    in one, is reported in each place, whole.  Passages that touch are one.
    Words are runs of characters other than white space, numbered from 0 and
    compared as they are.  Null, empty and short texts have no passages;
    repeated rows are copies of each other.
    """
    spark = docs.sparkSession
    certain = min_words - NEIGHBOURHOOD + 1
    keyed = with_text_key(docs)

    def select(w: Words) -> tuple[np.ndarray, np.ndarray]:
        at, run = suffix_positions(w, certain)
        return run, w.row[at]

    texts, _ = sharing_texts(keyed, select)
    suffixes, _ = stage(spark, sparse_suffixes(texts, certain), "suffixes")
    distinct, _ = stage(spark, suffixes.groupBy("run", "suffix_key", "before", "after").agg(F.count("*").alias("copies")),
                        "distinct")
    compared = distinct.select("run", "suffix_key", "before", "after")
    by_suffix = neighbour_matches(compared, ["run", "after", "before", "suffix_key"])
    by_context = neighbour_matches(compared, ["run", "before", "after", "suffix_key"])
    # Equal suffixes in equal surroundings were one row; they match as far as these go.
    length = "cast(length(rtrim('0', hex({0}))) + 7 as long) div 8"
    equal = distinct.where("copies > 1").select("run", "suffix_key", F.expr(length.format("before")).alias("n_before"),
                                                F.expr(length.format("after")).alias("n_after"))
    matches = by_suffix.union(by_context).union(equal).groupBy("run", "suffix_key").agg(
        F.max("n_before").alias("n_before"), F.max("n_after").alias("n_after")).where("n_after > 0")
    found = suffixes.select("text_key", "start", "run", "suffix_key").join(matches, ["run", "suffix_key"]) \
        .groupBy("text_key").agg(F.collect_set(F.struct(
            (F.col("start") - F.col("n_before")).alias("first"), (F.col("start") + F.col("n_after") - 1).alias("last"))).alias("parts"))

    # Copies of a whole text are repeated from end to end.
    sizes = keyed.select("doc_id", "text_key", F.expr(
        "size(filter(split(text, '[\\\\x20\\\\x09-\\\\x0D]+'), w -> w <> ''))").cast("long").alias("size"))
    sizes, _ = stage(spark, sizes, "sizes")
    copied = sizes.groupBy("text_key").agg(F.count("*").alias("copies"))
    whole = (F.col("copies") > 1) & (F.col("size") >= min_words)
    placed, _ = stage(spark, sizes.join(copied, "text_key").select("doc_id", "text_key", "size", whole.alias("whole")), "placed")
    passages = placed.where("whole").select("doc_id", F.lit(0).cast("long").alias("first_word"), (F.col("size") - 1).alias("last_word")) \
        .union(placed.where("not whole").join(confirmed_passages(texts, found, min_words), "text_key")
               .select("doc_id", "first_word", "last_word"))
    return passages.withColumn("n_words", F.col("last_word") - F.col("first_word") + 1)


def shared_passages_job(spark: SparkSession, base: str) -> DataFrame:
    """Every passage of 50 words or more that repeats among all documents."""
    return shared_passages(spark.read.parquet(f"{base}/documents.parquet"))

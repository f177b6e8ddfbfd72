"""Removal of repeated passages, found with FM-indexes over shards of shared text.

A window of 35 words is repeated when the same words also start anywhere else,
in another document or the same one.  Texts that may share windows are cut into
segments: runs of windows that select the same few words.  Equal windows lie in
segments of equal selection, so they meet in one shard.  There a compressed
FM-index of all distinct segments counts the occurrences of each window by
backward search.

Runs of words used very often are selected only by windows that hold nothing
else.  The inside of a passage that many documents quote thus becomes the same
segment in all of them and is indexed once, while its edges, different in each,
go to different shards.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.sinks import stage
from .arrow_text import Words, gram_keys, mix, slices, words
from .fm_index import FMIndex
from .repeats import sharing_texts, windowed, with_text_key

WINDOW = 35
RUN_WORDS = 8
#: Runs with more than this share of all uses count as frequent; there are fewer than its inverse.
FREQUENT_SHARE = 1 / 20_000
NOTHING = hashlib.sha256(b"").hexdigest()


def window_values(w: Words, window: int, frequent: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of the word runs, the smallest in each window, and whether the window lies in one text.

    ``frequent`` runs (ascending) sort after all others.
    """
    runs = gram_keys(w.key, RUN_WORDS) >> np.uint64(1)
    if frequent is not None and len(frequent):
        often = frequent[np.minimum(np.searchsorted(frequent, runs), len(frequent) - 1)] == runs
        runs = runs | (often.astype(np.uint64) << np.uint64(63))
    least = windowed(runs, window - RUN_WORDS + 1, np.minimum)
    return runs, least, w.row[:len(least)] == w.row[len(w.row) - len(least):]


def selector(window: int):
    def select(w: Words) -> tuple[np.ndarray, np.ndarray]:
        """The runs that are the smallest of some window."""
        runs, least, inside = window_values(w, window)
        reach = window - RUN_WORDS
        chosen = np.concatenate([np.zeros(reach, np.uint64), np.where(inside, least, 0), np.zeros(reach, np.uint64)])
        at = np.flatnonzero((windowed(chosen, reach + 1, np.maximum) == runs) & (runs > 0)) if len(least) else np.zeros(0, int)
        return runs[at], w.row[at]
    return select


def text_segments(texts: DataFrame, frequent: np.ndarray, window: int) -> DataFrame:
    """text_key, start (a word), run, segment_key and words (hashes) of every segment with shared windows."""
    shared = texts.sparkSession.sparkContext.broadcast(frequent)  # bounded by FREQUENT_SHARE

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, to in slices(batch.column(1)):
                w = words(batch.column(1)[at:to])
                begins = np.searchsorted(w.row, np.arange(to - at))
                _, plain, inside = window_values(w, window)
                _, least, _ = window_values(w, window, shared.value)
                column = batch.column(2)[at:to]
                known = mix(column.flatten().to_numpy(zero_copy_only=False).view(np.uint64)
                            ^ mix(np.repeat(np.arange(to - at), column.value_lengths().to_numpy()).astype(np.uint64)))
                inside &= np.isin(mix(plain ^ mix(w.row[:len(plain)].astype(np.uint64))), known)
                here = np.flatnonzero(inside)
                new = np.append(True, (np.diff(here) > 1) | (np.diff(least[here].view(np.int64)) != 0)
                                | (np.diff(w.row[here]) != 0))[:len(here)]
                first = here[new]
                size = here[np.append(new[1:], True)[:len(here)]] - first + window
                offsets = np.append(0, np.cumsum(size))
                flat = w.key[np.repeat(first - offsets[:-1], size) + np.arange(offsets[-1])]
                place = np.arange(offsets[-1]) - np.repeat(offsets[:-1], size)
                key = mix(np.add.reduceat(mix(flat ^ mix(place.astype(np.uint64))), offsets[:-1])) if len(first) else flat
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[at:to].take(pa.array(w.row[first])), pa.array(first - begins[w.row[first]]),
                     pa.array(least[first].view(np.int64)), pa.array(key.view(np.int64)),
                     pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(flat.view(np.int64)))],
                    names=["text_key", "start", "run", "segment_key", "words"])

    return texts.select("text_key", "text", "runs").mapInArrow(
        cut, "text_key long, start long, run long, segment_key long, words array<long>")


def repeated_parts(segments: DataFrame, window: int) -> DataFrame:
    """run, segment_key, and first and last word of each repeated part of the distinct ``segments``."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = pa.Table.from_batches(batches).combine_chunks()
        if not len(shard):
            return
        listed = shard["words"].chunk(0)
        size = listed.value_lengths().to_numpy()
        code = np.unique(listed.flatten().to_numpy(), return_inverse=True)[1] + 1
        begin = np.cumsum(size + 1) - size - 1
        symbols = np.zeros(int(size.sum()) + len(size), np.int64)  # 0 ends each segment
        symbols[np.arange(len(code)) + np.repeat(np.arange(len(size)), size)] = code
        count = size - window + 1
        owner = np.repeat(np.arange(len(size)), count)
        offset = np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count)
        twice = (shard["copies"].to_numpy() > 1)[owner]
        single = np.flatnonzero(~twice)
        if len(single):
            twice[single] = FMIndex(symbols).repeated(symbols, (begin[owner] + offset)[single], window)
        at = np.flatnonzero(twice)
        new = np.append(True, (np.diff(at) > 1) | (np.diff(owner[at]) != 0))[:len(at)]
        first, last = at[new], at[np.append(new[1:], True)[:len(at)]]
        yield pa.RecordBatch.from_arrays(
            [shard["run"].chunk(0).take(pa.array(owner[first])), shard["segment_key"].chunk(0).take(pa.array(owner[first])),
             pa.array(offset[first]), pa.array(offset[last] + window - 1)], names=["run", "segment_key", "first", "last"])

    return segments.repartition("run").mapInArrow(search, "run long, segment_key long, first long, last long")


def _whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        split = [t.encode().split() for t in batch.column(2).to_pylist()]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(1), pa.array([len(s) for s in split], pa.int64()),
             pa.array([hashlib.sha256(b" ".join(s)).hexdigest() for s in split], pa.string())],
            names=["doc_id", "text_key", "n_words", "all_sha256"])


def _kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts, removed = [], []
        for text, parts in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist(), strict=True):
            split = text.encode().split()
            keep = np.ones(len(split), bool)
            for part in parts:
                keep[part["first"]:part["last"] + 1] = False
            removed.append(int((~keep).sum()))
            texts.append(b" ".join(compress(split, keep)).decode())
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(removed, pa.int64()), pa.array(texts, pa.string())],
                                         names=["text_key", "n_removed", "kept_text"])


def repeated_passages(docs: DataFrame, window: int = WINDOW) -> tuple[DataFrame, DataFrame]:
    """Distinct texts without their repeated words (text_key, n_removed, kept_text), and all documents.

    The first lists texts from which words go, though no other document has the
    whole text.  The second has doc_id, text_key, n_words, all_sha256 (digest of
    all words joined by a space) and copies, the number of documents with this
    text; where that is over 1, texts of ``window`` words or more are repeated
    as a whole.
    """
    spark = docs.sparkSession
    keyed = with_text_key(docs)
    every, _ = stage(spark, keyed.select("doc_id", "text_key", "text").mapInArrow(
        _whole, "doc_id long, text_key long, n_words long, all_sha256 string"), "documents")
    every = every.join(every.groupBy("text_key", "all_sha256").agg(F.count("*").alias("copies")), ["text_key", "all_sha256"])

    texts, uses = sharing_texts(keyed, selector(window))
    total = uses.agg(F.sum("uses")).first()[0] or 0
    frequent = np.sort(uses.where(F.col("uses") > total * FREQUENT_SHARE).where("uses > 100").select("run").toPandas()["run"]
                       .to_numpy(np.int64).view(np.uint64))
    segments, _ = stage(spark, text_segments(texts, frequent, window), "segments")
    distinct = segments.groupBy("run", "segment_key", "words").agg(F.count("*").alias("copies"))
    parts, _ = stage(spark, repeated_parts(distinct, window), "parts")
    placed = segments.select("text_key", "start", "run", "segment_key").join(parts, ["run", "segment_key"]) \
        .groupBy("text_key").agg(F.collect_list(F.struct(
            (F.col("start") + F.col("first")).alias("first"), (F.col("start") + F.col("last")).alias("last"))).alias("parts"))
    cut = texts.join(placed, "text_key").select("text_key", "text", "parts") \
        .mapInArrow(_kept, "text_key long, n_removed long, kept_text string")
    return cut.dropDuplicates(["text_key"]), every


def remove_repeats(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """doc_id, n_words, n_removed and kept_sha256 of each document without its repeated windows.

    Words are runs of characters other than white space, compared as they are.
    Every word of a window whose words also start elsewhere in ``docs`` goes.
    The digest is that of the kept words joined by one space.  Null, empty and
    short texts lose nothing; repeated rows are copies of each other.
    """
    cut, every = repeated_passages(docs, window)
    digests = cut.select("text_key", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
    copied = (F.col("copies") > 1) & (F.col("n_words") >= window)
    return every.join(digests, "text_key", "left").select(
        "doc_id", "n_words", F.when(copied, F.col("n_words")).otherwise(F.coalesce("n_removed", F.lit(0))).alias("n_removed"),
        F.when(copied, F.lit(NOTHING)).otherwise(F.coalesce("kept_sha256", "all_sha256")).alias("kept_sha256"))


def remove_repeats_job(spark: SparkSession, base: str) -> DataFrame:
    """What repeated passages take from every document."""
    return remove_repeats(spark.read.parquet(f"{base}/documents.parquet"))

"""Spelling variants of words: rare forms one edit away from a much more frequent one.

Every word gets an end mark and is written in all its rotations, each once
whole and once without its last character.  Words that differ in that one
character, or lack it, then share a text and stand together when the rotations
are sorted.  A scan over these groups tells each word how many near words it
has and which is the most frequent; the pairs themselves are never written.  A
group holds one word per character of the alphabet at most, so none grows with
the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..sources.sinks import stage
from .arrow_text import slices, span_keys, utf8

MIN_LENGTH = 6
MIN_USES = 5
DOMINANCE = 5  # a form is used at least so many times as often as its variant
HELD_WORDS = 500_000
END = "$"  # no letter, so no word contains it


class LetterRuns(NamedTuple):
    """Maximal runs of Latin letters (A-Z, a-z, U+00C0 to U+00FF) in a text column.

    ``data`` has A-Z lowered; ``inside`` marks the bytes of runs; ``start`` and
    ``row`` say where each run begins and to which text it belongs.
    """

    data: np.ndarray
    inside: np.ndarray
    start: np.ndarray
    row: np.ndarray


def letter_runs(column: pa.Array) -> LetterRuns:
    data, offsets = utf8(column)
    data = np.where((data >= 65) & (data <= 90), data + np.uint8(32), data)
    lead = data == 0xC3  # first byte of exactly U+00C0 to U+00FF
    inside = ((data >= 97) & (data <= 122)) | lead
    inside[1:] |= lead[:-1]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    edges = offsets[:-1][offsets[:-1] < len(data)]
    first[edges] = inside[edges]
    start = np.flatnonzero(first)
    return LetterRuns(data, inside, start, np.searchsorted(offsets, start, side="right") - 1)


def count_words(docs: DataFrame, held_words: int = HELD_WORDS) -> DataFrame:
    """word and n: how often each run of Latin letters, A-Z lowered, occurs in all texts.

    A task adds up its words while it holds no more than about ``held_words`` different ones.
    """

    def merged(held: list[tuple]) -> tuple:
        key, at, place = np.unique(np.concatenate([h[0] for h in held]), return_index=True, return_inverse=True)
        n = np.zeros(len(key), np.int64)
        np.add.at(n, place, np.concatenate([h[1] for h in held]))
        return key, n, pa.concat_arrays([h[2] for h in held]).take(pa.array(at))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for at, to in slices(batch.column(0)):
                r = letter_runs(batch.column(0)[at:to])
                if not len(r.start):
                    continue
                key, first, n = np.unique(span_keys(r.data, r.start, r.inside), return_index=True, return_counts=True)
                letters = np.concatenate([[0], np.cumsum(r.inside)])
                bounds = np.append(letters[r.start], letters[-1]).astype(np.int32)
                words = pa.StringArray.from_buffers(len(r.start), pa.py_buffer(bounds), pa.py_buffer(r.data[r.inside]))
                held.append((key, n, words.take(pa.array(first))))
                size += len(key)
                if size > 2 * held_words:
                    held = [merged(held)]
                    size = len(held[0][0])
                    if size > held_words:
                        yield pa.RecordBatch.from_arrays([held[0][2], pa.array(held[0][1])], names=["word", "n"])
                        held, size = [], 0
        if held:
            _, n, words = merged(held)
            yield pa.RecordBatch.from_arrays([words, pa.array(n)], names=["word", "n"])

    return docs.select(F.col("text").cast("string")).mapInArrow(run, "word string, n long") \
        .groupBy("word").agg(F.sum("n").alias("n"))


def near_words(words: DataFrame) -> DataFrame:
    """word, n, n_near and best (n, word) for distinct ``words`` (word, n).

    Near words differ by exactly one inserted, deleted or replaced character;
    ``best`` is the most frequent of them, the first by code points among equals,
    or null.
    """
    # Rotation i is what follows the first i characters, the end mark, and these characters.
    split = words.select("word", "n", F.explode(F.sequence(F.lit(0), F.length("word"))).alias("i")) \
        .select("word", "n", F.expr(f"concat(substring(word, i + 1), '{END}')").alias("tail"),
                F.expr("left(word, i)").alias("head"))
    rotations = split.select("word", "n", F.explode(F.array(
        F.struct(F.concat("tail", "head").alias("text"), F.lit(None).cast("string").alias("skipped")),
        F.struct(F.expr("concat(tail, left(head, length(head) - 1))").alias("text"),
                 F.expr("right(head, 1)").alias("skipped")))).alias("r")) \
        .select("word", "n", "r.*").where("skipped is null or skipped <> ''")
    group = Window.partitionBy("text")
    ranked = group.orderBy(F.desc("n"), "word")
    own = F.struct((-F.col("n")).alias("n"), "word")
    # In a run of equal characters any may be the one too many; only the last counts, so no pair counts twice.
    whole, last = F.col("skipped").isNull(), F.col("skipped") != F.left("text", F.lit(1))
    near = F.when(whole, F.count(F.when(last, 1)).over(group)).otherwise(
        F.count("skipped").over(group) - 1 + F.when(last, F.count(F.when(whole, 1)).over(group)).otherwise(0))
    best = F.when(F.row_number().over(ranked) == 1, F.lead(own).over(ranked)).otherwise(F.first(own).over(ranked))
    return rotations.select("word", "n", near.alias("near"), best.alias("best")) \
        .groupBy("word", "n").agg(F.sum("near").alias("n_near"), F.min("best").alias("best")) \
        .select("word", "n", "n_near", F.when(F.col("best").isNotNull(), F.struct(
            (-F.col("best.n")).alias("n"), F.col("best.word").alias("word"))).alias("best"))


def group_spellings(docs: DataFrame, min_length: int = MIN_LENGTH, min_uses: int = MIN_USES,
                    dominance: int = DOMINANCE) -> DataFrame:
    """word, form, root, n, n_near and form_n of every word of ``docs`` (text) long and frequent enough.

    ``form`` is the most frequent near word, if it is used ``dominance`` times as
    often, and ``root`` what following the forms leads to, or the word itself.
    ``dominance`` is above 1, so forms never lead back.  Null and empty texts have
    no words, repeated rows count again, and no texts give no rows.
    """
    if dominance <= 1:
        raise ValueError("dominance must be above 1")
    spark = docs.sparkSession
    words = count_words(docs).where((F.length("word") >= min_length) & (F.col("n") >= min_uses))
    formed = F.col("best.n") >= dominance * F.col("n")
    found, _ = stage(spark, near_words(words).select(
        "word", F.when(formed, F.col("best.word")).alias("form"), "n", "n_near",
        F.when(formed, F.col("best.n")).alias("form_n")), "spellings")
    up, moved = found.where("form is not null").select("word", F.col("form").alias("root")), True
    while moved:  # each round doubles the steps taken; uses grow at every step, so there are few
        above = up.select(F.col("word").alias("root"), F.col("root").alias("next"))
        up, _ = stage(spark, up.join(above, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "spelling-roots")
        moved = not up.where("moved").isEmpty()
        up = up.select("word", "root")
    return found.join(up, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")

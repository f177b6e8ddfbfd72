"""Near-copies of documents by HyperMinHash sketches, confirmed on full shingle sets.

A document's set holds the hashes of its runs of five words, with A-Z lowered.
Its sketch has 84 registers.  A register is the smallest value of the set under
its own permutation, kept as a count of leading zeros and the ten bits that
follow.  Every register sees the whole set, so short documents leave none
empty.  Three registers make a band; documents that share a band are compared.
At the threshold of 0.75 a pair shares no band once in five million times.

Groups stay linear in their size: copies with equal sets are one class from the
start, and each band compares its members with one centre, drawn anew for those
left apart as long as that links many.  What is still apart then mostly shares
no more than a common passage; those documents are paired by their rare
shingles, which loses no link.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import discard_scratch
from ..sources.sinks import stage, stage_result
from .arrow_text import gram_keys, mix, row_bounds, slices, words
from .components import connected_components

SHINGLE_WORDS = 5
BANDS, BAND_REGISTERS = 28, 3
MANTISSA_BITS = 10
#: Confirmation starts this far below the threshold: over five standard errors of the estimate.
ESTIMATE_MARGIN = 0.25
#: Centres are drawn anew while at least one in so many comparisons with them finds a link.
LINKING_SHARE = 10


def shingle_sets(texts: pa.Array, n: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each text in ascending order, and the n+1 bounds of the texts.

    A text of fewer than ``n`` words has its whole word sequence as its only
    shingle; a text without words or null has none.
    """
    w = words(texts, fold_case=True)
    bounds = row_bounds(w.row, len(texts))
    grams = gram_keys(w.key, n)
    whole = w.row[:len(grams)] == w.row[n - 1:] if len(grams) else np.zeros(0, bool)
    key, row = grams[whole], w.row[:len(grams)][whole]
    for r in np.flatnonzero((np.diff(bounds) > 0) & (np.diff(bounds) < n)):
        own = w.key[bounds[r]:bounds[r + 1]]
        key, row = np.append(key, gram_keys(own, len(own)) ^ np.uint64(len(own))), np.append(row, r)
    order = np.lexsort((key, row))
    key, row = key[order], row[order]
    new = np.ones(len(key), bool)
    new[1:] = (key[1:] != key[:-1]) | (row[1:] != row[:-1])
    return key[new], row_bounds(row[new], len(texts))


def registers(keys: np.ndarray, start: np.ndarray) -> np.ndarray:
    """The compressed registers (16 bits each) of the non-empty sets that begin at ``start``."""
    seeds = mix(np.arange(1, BANDS * BAND_REGISTERS + 1, dtype=np.uint64))
    out = np.empty((len(start), len(seeds)), np.int64)
    for j, seed in enumerate(seeds):
        least = np.minimum.reduceat((keys ^ seed) * (seed | np.uint64(1)), start)
        top = (least >> np.uint64(12)).astype(np.float64) + 0.5
        fraction, exponent = np.frexp(top)
        out[:, j] = ((52 - exponent) << MANTISSA_BITS) + ((fraction * 2 - 1) * (1 << MANTISSA_BITS)).astype(np.int64)
    return out


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at, to in slices(batch.column(1)):
            keys, bounds = shingle_sets(batch.column(1)[at:to])
            size = np.diff(bounds)
            full = size > 0
            sums = [np.zeros(len(size), np.int64) for _ in range(2)]
            bands = np.zeros((0, BANDS), np.int64)
            if full.any():
                start = bounds[:-1][full]
                for s, salt in zip(sums, (1, 2), strict=True):
                    s[full] = np.add.reduceat(mix(keys ^ np.uint64(salt)), start).view(np.int64)
                r = registers(keys, start).reshape(-1, BANDS, BAND_REGISTERS)
                bands = (np.arange(BANDS) << 48) | (r[:, :, 0] << 32) | (r[:, :, 1] << 16) | r[:, :, 2]
            offsets = np.concatenate([[0], np.cumsum(full * BANDS)]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0)[at:to], pa.array(size), pa.array(sums[0]), pa.array(sums[1]),
                 pa.ListArray.from_arrays(pa.array(offsets), pa.array(bands.ravel()))],
                names=["doc_id", "n_shingles", "set_a", "set_b", "bands"])


def _common(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at, to in slices(batch.column(2)):
            n = to - at
            sides = []
            for column in (batch.column(2), batch.column(3)):
                keys, bounds = shingle_sets(column[at:to])
                sides.append((keys, np.repeat(np.arange(n), np.diff(bounds)), np.diff(bounds)))
            key = np.concatenate([sides[0][0], sides[1][0]])
            row = np.concatenate([sides[0][1], sides[1][1]])
            order = np.lexsort((key, row))
            key, row = key[order], row[order]
            twice = (key[1:] == key[:-1]) & (row[1:] == row[:-1])
            common = np.bincount(row[1:][twice], minlength=n)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0)[at:to], batch.column(1)[at:to], pa.array(common.astype(np.int64)),
                 pa.array((sides[0][2] + sides[1][2] - common).astype(np.int64))],
                names=["a", "b", "n_common", "n_all"])


def estimated_similarity(a: Column, b: Column, size_a: Column, size_b: Column) -> Column:
    """Jaccard similarity from two band arrays, less the registers that agree by chance.

    Minima of unrelated sets of sizes m and n fall into the same compressed
    value with probability 0.72 mn / (m+n)^2 / 2^mantissa bits.
    """
    same = F.aggregate(F.zip_with(a, b, lambda x, y: sum(
        (F.shiftright(x.bitwiseXOR(y), 16 * k).bitwiseAND(F.lit(0xFFFF)) == 0).cast("int")
        for k in range(BAND_REGISTERS))), F.lit(0), lambda t, x: t + x) / (BANDS * BAND_REGISTERS)
    chance = 0.72 * size_a * size_b / (size_a + size_b) ** 2 / (1 << MANTISSA_BITS)
    return (same - chance) / (1 - chance)


def compared_sets(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs (a, b) with ``n_common`` shingles in both texts and ``n_all`` in either."""
    both = pairs.join(texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a")), "a") \
        .join(texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b")), "b") \
        .select("a", "b", "text_a", "text_b")
    return both.mapInArrow(_common, "a long, b long, n_common long, n_all long")


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at, to in slices(batch.column(1)):
            keys, bounds = shingle_sets(batch.column(1)[at:to])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0)[at:to], batch.column(2)[at:to], batch.column(3)[at:to],
                 pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(keys.view(np.int64)))],
                names=["doc_id", "group", "outside", "shingles"])


def rare_shingle_pairs(docs: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) that can reach ``percent`` and join every group that a document marked ``outside`` links to.

    Sets this similar share a shingle among the rarest ``100 - percent``
    hundredths of each, whatever the order of equally rare ones.  A passage
    that many documents quote is frequent, so it brings none of them together.
    The rarest shingle that two sets share also bounds how many they can share,
    the ones that follow it in each; a pair is made only where these suffice.
    """
    rows = docs.select("doc_id", "text", "group", "outside").mapInArrow(
        _sets, "doc_id long, group long, outside boolean, shingles array<long>") \
        .select("doc_id", "group", "outside", F.size("shingles").alias("n"), F.explode("shingles").alias("shingle"))
    rows, folder = stage(docs.sparkSession, rows, "shingles")
    common = rows.groupBy("shingle").agg(F.count("*").alias("n_docs")).where("n_docs > 1")
    own = Window.partitionBy("doc_id")
    # Shingles that no other document has come first in every order, so only their number matters.
    left = F.count("*").over(own) - F.row_number().over(own.orderBy("n_docs", "shingle")) + 1
    counted, _ = stage(docs.sparkSession, rows.join(common, "shingle").withColumn("left", left), "counted")
    discard_scratch(docs.sparkSession, folder)
    first = counted.where(F.col("left") >= F.ceil(F.col("n") * percent / 100))

    # A document that holds all common shingles of another, and no more shingles in all, is at least as
    # similar to any third one.  Who links with the other links with it, so the other needs no partners.
    known = counted.groupBy("doc_id").agg(
        F.max_by("shingle", F.struct("n_docs", "shingle")).alias("top"),
        F.struct(F.count("*").alias("n_common"), (-F.first("n")).alias("less"), (-F.col("doc_id")).alias("id")).alias("order"))
    known, _ = stage(docs.sparkSession, known, "known")
    likely = known.join(known.groupBy("top").agg(F.max("order").alias("best")), "top").where("best > order and best.less >= order.less")
    held = compared_sets(likely.select(F.col("doc_id").alias("a"), (-F.col("best.id")).alias("b")), docs).select("a", "n_common")
    covered = held.join(known.select(F.col("doc_id").alias("a"), F.col("order.n_common").alias("n_common")), ["a", "n_common"])
    x = first.where("outside").select("shingle", F.col("doc_id").alias("x"), F.col("group").alias("gx"),
                                        F.col("n").alias("nx"), F.col("left").alias("left_x"))
    y = first.join(covered.select(F.col("a").alias("doc_id")), "doc_id", "left_anti") \
        .select("shingle", F.col("doc_id").alias("y"), F.col("group").alias("gy"), F.col("n").alias("ny"), F.col("left").alias("left_y"))
    enough = F.least("left_x", "left_y") * (100 + percent) >= (F.col("nx") + F.col("ny")) * percent
    return x.join(y, "shingle").where((F.col("gx") != F.col("gy")) & enough).select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b"))


def _apart(bands: DataFrame, groups: DataFrame) -> DataFrame:
    """The rows of bands whose members are in several groups, with their group and the band's largest."""
    placed, _ = stage(bands.sparkSession, bands.join(groups.withColumnRenamed("id", "doc_id"), "doc_id", "left")
                      .select("band", "doc_id", F.coalesce("component", "doc_id").alias("group")), "placed")
    largest = placed.groupBy("band", "group").agg(F.count("*").alias("n")) \
        .groupBy("band").agg(F.max_by("group", F.struct("n", "group")).alias("main"), F.count("*").alias("groups")) \
        .where("groups > 1").select("band", "main")
    return placed.join(largest, "band")


def near_copy_groups(docs: DataFrame, percent: int = 75) -> DataFrame:
    """doc_id, n_shingles, component_id and kept for every document of ``docs``.

    Documents are linked when their shingle sets have a Jaccard similarity of
    ``percent`` hundredths or more; ``component_id`` is the smallest doc_id
    reachable over links, and ``kept`` marks it.  Null, empty and blank texts
    have no shingles and stand alone.  ``docs`` needs distinct ``doc_id`` values and ``text``; other
    columns are ignored.  Repeated rows of one doc_id give repeated rows; rows
    without a doc_id have a null component and are kept.
    """
    return stage_result(docs.sparkSession, lambda: _grouped(docs, percent), "groups")[0]


def _grouped(docs: DataFrame, percent: int) -> DataFrame:
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    sketches, _ = stage(spark, docs.mapInArrow(
        _sketch, "doc_id long, n_shingles long, set_a long, set_b long, bands array<long>"), "sketches")
    keyed = sketches.where("n_shingles > 0 and doc_id is not null")
    classes = keyed.groupBy("set_a", "set_b", "n_shingles").agg(F.min("doc_id").alias("class_id"))
    members, _ = stage(spark, keyed.select("doc_id", "set_a", "set_b", "n_shingles")
                       .join(classes, ["set_a", "set_b", "n_shingles"]).select("doc_id", "class_id").distinct(),
                       "classes")

    first = members.where("doc_id = class_id").select("doc_id")
    sketched = keyed.join(first, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    rows = sketched.select("doc_id", F.explode("bands").alias("band"))
    shared = rows.groupBy("band").agg(F.min("doc_id").alias("centre"), F.count("*").alias("n")) \
        .where("n > 1").select("band", "centre")
    bands, _ = stage(spark, rows.join(shared, "band"), "bands")

    near = bands.select("doc_id").distinct()
    texts, _ = stage(spark, docs.join(near, "doc_id", "left_semi").dropDuplicates(["doc_id"]), "texts")
    sketched, _ = stage(spark, sketched.join(near, "doc_id", "left_semi")
                        .select("doc_id", "n_shingles", "bands"), "sketches")

    def links(pairs: DataFrame) -> DataFrame:
        side = [sketched.select(F.col("doc_id").alias(k), F.col("n_shingles").alias(f"n_{k}"),
                                F.col("bands").alias(f"bands_{k}")) for k in "ab"]
        likely = pairs.distinct().join(side[0], "a").join(side[1], "b").where(
            estimated_similarity(F.col("bands_a"), F.col("bands_b"), F.col("n_a"), F.col("n_b"))
            >= percent / 100 - ESTIMATE_MARGIN).select("a", "b")
        linked = compared_sets(likely, texts).where(F.col("n_common") * 100 >= F.col("n_all") * percent)
        return stage(spark, linked.select("a", "b"), "links")[0]

    found = links(bands.where("doc_id <> centre").select(F.col("centre").alias("a"), F.col("doc_id").alias("b")))
    groups = connected_components(found)
    turn, linking = 0, True
    while linking:
        turn += 1
        apart = _apart(bands, groups)
        outside = apart.where(F.col("group") != F.col("main"))
        centres = apart.where(F.col("group") == F.col("main")).groupBy("band").agg(
            F.min_by("doc_id", F.xxhash64("doc_id", F.lit(turn))).alias("a"))
        pairs, _ = stage(spark, outside.join(centres, "band").select("a", F.col("doc_id").alias("b")).distinct(), "pairs")
        new = links(pairs)
        n_new, n_pairs = new.count(), pairs.count()
        found = found.union(new)
        groups = connected_components(found) if n_new else groups
        linking = n_new * LINKING_SHARE > n_pairs

    apart = _apart(bands, groups).groupBy("doc_id").agg(
        F.first("group").alias("group"), F.max(F.col("group") != F.col("main")).alias("outside"))
    more = links(rare_shingle_pairs(texts.join(apart, "doc_id"), percent))
    groups = connected_components(found.union(more))

    placed = members.join(groups.withColumnRenamed("id", "class_id"), "class_id", "left") \
        .select("doc_id", F.coalesce("component", "class_id").alias("component"))
    return sketches.select("doc_id", "n_shingles").join(placed, "doc_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")) \
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))


def drop_near_copies(docs: DataFrame, percent: int = 75) -> DataFrame:
    """One row of ``docs`` for each group of near-copies, that of the smallest doc_id.

    Rows with the same doc_id count as one document.  Rows without one are
    dropped only where another such row has the same text.
    """
    dropped = near_copy_groups(docs, percent).where("not kept").select("doc_id").distinct()
    document = "_".join(["document", *docs.columns])  # longer than any column's name
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns) \
        .withColumn(document, F.coalesce(F.col("doc_id").cast("string"), F.concat(F.lit("text "), F.md5("text")), F.lit(""))) \
        .dropDuplicates([document]).drop(document)


def near_copy_groups_job(spark: SparkSession, base: str) -> DataFrame:
    """Groups of near-copies among all documents."""
    return near_copy_groups(spark.read.parquet(f"{base}/documents.parquet"))

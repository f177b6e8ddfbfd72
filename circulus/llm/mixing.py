"""Mixing documents to target token shares by source, language and topic.

Documents form cells by their categories.  Iterative proportional fitting rakes
the sampling probability of each cell until the expected tokens meet all
marginal targets at once; a probability never exceeds 1, and what a scarce cell
cannot give is taken from others.  Each document is then drawn with the
probability of its cell, by a hash of its id, so reruns draw the same ones.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import discard_scratch
from ..sources.sinks import stage, stage_result
from .arrow_text import slices, words

TOPICS = 12
TOPIC_FEATURES = 256
#: Stands for all values of a column that have no target of their own.
OTHER = "(other)"
#: Up to so many cells are raked in memory, more as a table; the probabilities are the same.
CELLS_IN_MEMORY = 200_000
#: Raking ends after so many rounds, or once no probability moves by more.
ROUNDS, SETTLED = 500, 1e-9
#: Share of all tokens to keep, and the power that flattens the present shares into targets.
KEPT_SHARE, FLATTENING = 0.8, 0.8


def word_profile(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Words per text, and the texts' word frequencies in TOPIC_FEATURES hashed groups, of unit length."""
    w = words(column, fold_case=True, plain=True)
    place = w.row * TOPIC_FEATURES + (w.key % np.uint64(TOPIC_FEATURES)).astype(np.int64)
    uses = np.sqrt(np.bincount(place, minlength=len(column) * TOPIC_FEATURES).reshape(-1, TOPIC_FEATURES))
    return np.bincount(words(column).row, minlength=len(column)), \
        uses / np.maximum(np.sqrt((uses ** 2).sum(1, keepdims=True)), 1)


def with_topics(docs: DataFrame, n_topics: int = TOPICS, seed: int = 7) -> DataFrame:
    """doc_id, source, lang, n_tokens (words) and topic of each document.

    Topics are clusters of the word profiles of all documents.  Texts without
    words have topic -1.
    """
    def profiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, to in slices(batch.column(1)):
                count, profile = word_profile(batch.column(1)[at:to])
                bounds = np.arange(0, profile.size + 1, TOPIC_FEATURES, dtype=np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[at:to], batch.column(2)[at:to], batch.column(3)[at:to], pa.array(count),
                     pa.array(profile.any(1)), pa.ListArray.from_arrays(bounds, profile.astype(np.float32).ravel())],
                    names=["doc_id", "source", "lang", "n_tokens", "has_words", "profile"])

    columns = [F.col("doc_id").cast("long"), *(F.col(c).cast("string") for c in ("text", "source", "lang"))]
    placed, _ = stage(docs.sparkSession, docs.select(*columns).mapInArrow(
        profiles, "doc_id long, source string, lang string, n_tokens long, has_words boolean, profile array<float>"), "profiles")
    placed, topic = placed.withColumn("profile", array_to_vector("profile")), F.lit(-1)
    worded = placed.where("has_words")
    if not worded.isEmpty():
        model = KMeans(k=n_topics, seed=seed, featuresCol="profile", predictionCol="nearest").fit(worded.select("profile"))
        placed, topic = model.transform(placed), F.when(F.col("has_words"), F.col("nearest")).otherwise(-1)
    return placed.select("doc_id", "source", "lang", "n_tokens", topic.alias("topic"))


def flattened_targets(docs: DataFrame, column: str, power: float = FLATTENING) -> DataFrame:
    """category and target: the tokens of every category raised to ``power``; below 1, small ones gain."""
    return docs.groupBy(_category(column).alias("category")).agg(F.sum("n_tokens").alias("n")).where("n > 0") \
        .select("category", F.pow("n", F.lit(power)).alias("target"))


def _category(column: str) -> Column:
    return F.coalesce(F.col(column).cast("string"), F.lit("(none)"))


def rake(tokens: np.ndarray, columns: list[tuple[np.ndarray, np.ndarray]], share: float,
         rounds: int = ROUNDS) -> np.ndarray:
    """The sampling probability of each cell, from its tokens and, per column, its category's number and target share.

    The expected tokens are ``share`` of all.  Where the targets cannot all be
    met with probabilities of at most 1, the result is the last round's.
    """
    kept = share * tokens.sum()
    probability = np.full(len(tokens), share)
    for _ in range(rounds):
        before = probability
        for own, target in columns:
            now = np.bincount(own, tokens * probability)[own]
            probability = np.minimum(1, probability * np.divide(target * kept, now, out=np.ones(len(now)), where=now > 0))
        if np.abs(probability - before).max(initial=0) < SETTLED:
            break
    return probability


def rake_table(cells: DataFrame, columns: list[str], share: float, rounds: int = ROUNDS) -> DataFrame:
    """``cells`` with the probability that ``rake`` gives, for tables of any size.

    ``cells`` has n_tokens and, per column, its category in ``{column}_group`` and the target share in ``{column}_target``.
    """
    spark = cells.sparkSession
    kept = share * (cells.agg(F.sum("n_tokens")).first()[0] or 0)
    raked, folder = cells.withColumn("probability", F.lit(float(share))), None
    for _ in range(rounds):
        raked = raked.withColumn("before", F.col("probability"))
        for c in columns:
            now = raked.groupBy(f"{c}_group").agg(F.sum(F.col("n_tokens") * F.col("probability")).alias("now"))
            scaled = F.col("probability") * F.col(f"{c}_target") * kept / F.col("now")
            moved = raked.join(now, f"{c}_group").withColumn(
                "probability", F.when(F.col("now") > 0, F.least(F.lit(1.0), scaled)).otherwise(F.col("probability")))
            last = folder
            raked, folder = stage(spark, moved.drop("now"), "raked")
            if last:
                discard_scratch(spark, last)
        if (raked.agg(F.max(F.abs(F.col("probability") - F.col("before")))).first()[0] or 0) < SETTLED:
            break
        raked = raked.drop("before")
    return raked


def sample_mix(docs: DataFrame, targets: dict[str, DataFrame | dict[str, float]], share: float = KEPT_SHARE,
               seed: int = 1, in_memory: int = CELLS_IN_MEMORY) -> DataFrame:
    """``docs`` (doc_id, n_tokens and the columns of ``targets``) with ``probability`` and ``sampled``.

    ``targets`` gives the wanted tokens per value of each column, relative to
    each other, as a dictionary or as a table of category and target.
    Values without a target of their own share that of "(other)", and are left
    out if there is none; null counts as "(none)".  Rows of one doc_id and cell are
    drawn together.  Documents without tokens take the probability of their
    cell, 0 if that holds no tokens.  More than ``in_memory`` cells are raked as a table.
    Earlier columns of the names ``probability`` and ``sampled`` are replaced.
    """
    spark, docs = docs.sparkSession, docs.drop("probability", "sampled")
    names = [f"{c}_category" for c in targets]
    placed = docs.select("*", *(_category(c).alias(n) for c, n in zip(targets, names, strict=True)))
    cells = placed.groupBy(*names).agg(F.sum("n_tokens").alias("n_tokens")).where("n_tokens > 0")
    for (c, goal), name in zip(targets.items(), names, strict=True):
        if isinstance(goal, dict):
            goal = spark.createDataFrame([(k, float(t)) for k, t in goal.items()], "category string, target double")
        total = goal.agg(F.sum("target")).first()[0] or 1.0
        own = goal.select(F.col("category").alias(name), F.col("category").alias(f"{c}_group"))
        share_of = goal.select(F.col("category").alias(f"{c}_group"), (F.col("target") / total).alias(f"{c}_target"))
        cells = cells.join(own, name, "left").withColumn(f"{c}_group", F.coalesce(f"{c}_group", F.lit(OTHER))) \
            .join(share_of, f"{c}_group")
    cells, _ = stage(spark, cells, "cells")
    if cells.count() > in_memory:
        table = rake_table(cells, list(targets), share).select(*names, "probability")
    else:
        rows = cells.toArrow().combine_chunks()
        columns = [(rows[f"{c}_group"].combine_chunks().dictionary_encode().indices.to_numpy(), rows[f"{c}_target"].to_numpy())
                   for c in targets] if len(rows) else []
        probability = rake(rows["n_tokens"].to_numpy().astype(float), columns, share)
        table = F.broadcast(spark.createDataFrame(rows.select(names).append_column("probability", pa.array(probability))))
    draw = F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 40)) / float(1 << 40)
    return placed.join(table, names, "left").select(
        *docs.columns, F.coalesce("probability", F.lit(0.0)).alias("probability")) \
        .withColumn("sampled", draw < F.col("probability"))


def mix_documents(docs: DataFrame, share: float = KEPT_SHARE) -> DataFrame:
    """All documents with their topic, probability and draw, for flattened shares of source, language and topic."""
    columns, spark = ["source", "lang", "topic"], docs.sparkSession

    def mixed() -> DataFrame:
        placed, _ = stage_result(spark, lambda: with_topics(docs), "topics")
        tokens, _ = stage(spark, placed.groupBy(*columns).agg(F.sum("n_tokens").alias("n_tokens")), "tokens")
        return sample_mix(placed, {c: flattened_targets(tokens, c) for c in columns}, share)

    return stage_result(spark, mixed, "mixed")[0]


def draw_mix(docs: DataFrame, share: float = KEPT_SHARE) -> DataFrame:
    """The rows of ``docs`` drawn by ``mix_documents``; rows without a doc_id stay."""
    left_out = mix_documents(docs, share).where("not sampled").select("doc_id").distinct()
    return docs.join(left_out, "doc_id", "left_anti").select(docs.columns)


def mix_documents_job(spark: SparkSession, base: str) -> DataFrame:
    """Sampling probability and draw of every document."""
    return mix_documents(spark.read.parquet(f"{base}/documents.parquet"))

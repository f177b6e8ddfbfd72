"""Nearest text by cosine similarity of character-trigram TF-IDF vectors.

Each text is accent-stripped and upper-cased; every word is padded with one
space on each side and cut into all 3-character windows.  Weights are
``tf * (ln((1 + N) / (1 + df)) + 1)`` fitted on both sides together, then
L2-normalised.

Most texts share some common trigram, so pairing by any shared trigram would
compare nearly everything.  Instead a few references that share a text's
rarest trigram give it a first score.  A better reference must then share one
of its rare trigrams, those that it takes to reach that score: the weight of
all others together is too small.  Only such pairs are made, those whose shared
rare trigrams still leave them too far apart are dropped, and the rest are
compared in full.  No reference is left out that could win.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import strip_accents
from ..sources.sinks import stage

FIRST_TRIES = 20
TIE = 1e-9


def trigrams(text: Column) -> Column:
    """All 3-character windows of the space-padded words of a normalised text."""
    words = F.filter(F.split(text, r"\s+"), lambda w: w != "")
    padded = F.transform(words, lambda w: F.concat(F.lit(" "), w, F.lit(" ")))
    grams = F.transform(padded, lambda w: F.transform(
        F.sequence(F.lit(1), F.length(w) - 2), lambda i: F.substring(w, i, 3)))
    return F.flatten(grams)


def normalise_for_match(c: Column) -> Column:
    return strip_accents(F.upper(c))


def _vectors(queries: DataFrame, reference: DataFrame, within: list[str], corpus: DataFrame | None) -> DataFrame:
    """side, within, doc, ord and grams (df, g, u) of unit length, the rarest first."""
    docs = queries.select(F.lit("q").alias("side"), *within, "doc", F.lit(-1).cast("long").alias("ord")) \
        .unionByName(reference.select(F.lit("r").alias("side"), *within, "doc", "ord"))
    key = ["side", *within, "doc", "ord"]
    fitted = (docs if corpus is None else corpus.distinct()).select("doc")
    n_docs = fitted.count()
    df = fitted.select(F.explode(F.array_distinct(trigrams(normalise_for_match(F.col("doc"))))).alias("g")) \
        .groupBy("g").agg(F.count("*").alias("df"))
    weighted = docs.select(*key, F.explode(trigrams(normalise_for_match(F.col("doc")))).alias("g")) \
        .groupBy(*key, "g").agg(F.count("*").alias("tf")).join(df, "g") \
        .withColumn("u", F.col("tf") * (F.log((1 + n_docs) / (1 + F.col("df"))) + 1))
    norm = F.sqrt(F.aggregate("grams", F.lit(0.0), lambda total, e: total + e.u * e.u))
    return weighted.groupBy(*key).agg(F.sort_array(F.collect_list(F.struct("df", "g", "u"))).alias("grams")) \
        .select(*key, norm.alias("norm"), "grams") \
        .select(*key, F.transform("grams", lambda e: F.struct(e.df.alias("df"), e.g.alias("g"),
                                                              (e.u / F.col("norm")).alias("u"))).alias("grams"))


def nearest_text(queries: DataFrame, reference: DataFrame, query_col: str = "text",
                 ref_col: str = "text", ref_order: str = "ord", within: Sequence[str] = (),
                 corpus: DataFrame | None = None) -> DataFrame:
    """Best reference per query text: (within, query, match, ord, score); no shared trigram gives nulls and 0.

    Texts are compared only where the columns ``within`` are equal and not null.
    ``ref_order`` is an integer; of references within 1e-9 of the best the one
    with the smallest wins.  Weights are fitted on ``corpus`` (doc), by default
    on all texts of both sides.
    """
    spark, within = queries.sparkSession, list(within)
    every = queries.select(*within, F.col(query_col).alias("doc")).distinct()
    stored, _ = stage(spark, _vectors(every, reference.select(*within, F.col(ref_col).alias("doc"),
                                                             F.col(ref_order).cast("long").alias("ord")), within, corpus), "trigrams")
    q = stored.where("side = 'q'").select(*within, F.col("doc").alias("query"), F.col("grams").alias("q"))
    r = stored.where("side = 'r'").select(*within, F.col("doc").alias("match"), "ord", F.col("grams").alias("r"))
    postings = r.select(*within, "match", "ord", F.inline("r")).withColumnRenamed("u", "ur").drop("df")
    key, pair = [*within, "query"], [*within, "query", "match", "ord"]

    def scored(pairs: DataFrame) -> DataFrame:
        weights = F.map_from_entries(F.transform("r", lambda e: F.struct(e.g, e.u)))
        cosine = F.aggregate("q", F.lit(0.0), lambda total, e: total + e.u * F.coalesce(F.col("weights")[e.g], F.lit(0.0)))
        return pairs.join(q, key).join(r.select(*within, "match", "ord", weights.alias("weights")), [*within, "match", "ord"]) \
            .select(*pair, cosine.alias("score"))

    # A first score: some references that share the query's rarest trigram in use among them.
    lists = Window.partitionBy(*within, "g")
    tried = postings.withColumn("n", F.count("*").over(lists)) \
        .withColumn("place", F.row_number().over(lists.orderBy("ord", "match"))).where(F.col("place") <= FIRST_TRIES)
    entries = q.select(*key, F.inline("q"))
    rarest = entries.join(tried.select(*within, "g", "n").distinct(), [*within, "g"]) \
        .groupBy(*key).agg(F.min_by("g", F.struct("n", "g")).alias("g"))
    first = scored(rarest.join(tried, [*within, "g"]).select(*pair)).groupBy(*key).agg(F.max("score").alias("floor"))

    # The weight of each trigram and all more common ones: what a reference without the rarer ones can reach.
    rest = F.sqrt(F.sum(F.col("u") * F.col("u")).over(
        Window.partitionBy(*key).orderBy(F.desc("df"), F.desc("g")).rowsBetween(Window.unboundedPreceding, 0)))
    needed = entries.withColumn("rest", rest).join(first, key).withColumn("rare", F.col("rest") >= F.col("floor") - TIE)
    common = F.max(F.when(~F.col("rare"), F.col("rest"))).over(Window.partitionBy(*key))
    found = needed.withColumn("common", F.coalesce(common, F.lit(0.0))).where("rare").join(postings, [*within, "g"]) \
        .groupBy(*pair, "floor", "common").agg(F.sum(F.col("u") * F.col("ur")).alias("shared"), F.sum(F.col("ur") ** 2).alias("used"))
    most = F.col("shared") + F.col("common") * F.sqrt(F.greatest(1 - F.col("used"), F.lit(0.0)))
    best = scored(found.where(most >= F.col("floor") - TIE).select(*pair)) \
        .withColumn("top", F.max("score").over(Window.partitionBy(*key))).where(F.col("score") >= F.col("top") - TIE) \
        .groupBy(*key).agg(F.min_by(F.struct("match", "ord", "top"), F.struct("ord", "match")).alias("b"))
    return every.withColumnRenamed("doc", "query").join(best, key, "left").select(
        *key, F.col("b.match").alias("match"), F.col("b.ord").alias("ord"), F.coalesce("b.top", F.lit(0.0)).alias("score"))

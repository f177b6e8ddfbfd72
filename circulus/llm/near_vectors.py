"""Near-duplicate embeddings by product quantisation, with exact cosines at the end.

Vectors of unit length go to the inverted list of their nearest centre; what
remains is stored as one code per subspace, with the distance between vector
and code.  There are more lists for more vectors, so lists stay short.  A query
probes the nearest lists and all others near enough to belong to its own dense
group, but none whose cell is out of reach, and drops only candidates whose
table-lookup distance exceeds the radius by more than their stored distance.
Centres and codes come from a sample; every vector is indexed and every one is
a query.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..sources.sinks import stage
from .clusters import k_means, nearest_centre
from .components import connected_components

SAMPLE = 20_000
VECTORS_PER_LIST = 100
MAX_LISTS = 5_000  # what the sample can tell apart; beyond half a million vectors lists grow longer
PROBES = 64
#: A vector this near to its centre is found from its whole radius, however many lists lie nearer to the query.
CELL = 0.4
SUBSPACES, CODES = 4, 256
#: Vectors in a bundle of lists, and queries compared at a time.
BLOCK = 1_000
#: Allowance for rounding in the bounds; squared distances are summed in single precision.
SLACK = 2e-3


class Quantiser(NamedTuple):
    """Centres of the inverted lists, and the codes of the residuals in each subspace."""

    centres: np.ndarray
    codebooks: list[np.ndarray]

    def parts(self, x: np.ndarray) -> list[np.ndarray]:
        return np.array_split(x, len(self.codebooks), axis=1)

    def encode(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """List, codes, distance between vector and code, and the part of the squared distance that no query changes."""
        own = nearest_centre(x, self.centres)
        rest, centre = self.parts(x - self.centres[own]), self.parts(self.centres[own])
        codes = np.stack([nearest_centre(p, b) for p, b in zip(rest, self.codebooks, strict=True)], axis=1)
        off, fixed = np.zeros(len(x)), np.zeros(len(x))
        for p, c, book, code in zip(rest, centre, self.codebooks, codes.T, strict=True):
            off += ((p - book[code]) ** 2).sum(1)
            fixed += (book[code] * (book[code] + 2 * c)).sum(1)
        return own, codes, np.sqrt(off), fixed

    def to_centres(self, x: np.ndarray) -> np.ndarray:
        """Squared distances of unit vectors to all centres."""
        return 1 + (self.centres ** 2).sum(1) - 2 * x @ self.centres.T

    def probed(self, x: np.ndarray, radius: float) -> np.ndarray:
        """For each query, which lists it looks through for vectors within ``radius``.

        A list's vectors lie on its own side of the plane midway between its
        centre and that of the query, so no closer than that plane; lists beyond
        are out of reach.
        """
        away, norm = self.to_centres(x), (self.centres ** 2).sum(1)
        own = np.argmin(away, axis=1)
        between = np.sqrt(np.maximum(norm[own][:, None] + norm - 2 * self.centres[own] @ self.centres.T, 0))
        wanted = away <= (radius + CELL) ** 2
        if away.shape[1] > PROBES:
            np.put_along_axis(wanted, np.argpartition(away, PROBES, axis=1)[:, :PROBES], True, axis=1)
        else:
            wanted[:] = True
        return wanted & (away - away.min(1, keepdims=True) <= between * 2 * (radius + SLACK) + SLACK)

    def distances(self, x: np.ndarray, lists: np.ndarray, codes: np.ndarray, fixed: np.ndarray) -> np.ndarray:
        """Distance of each query to each coded vector, summed from one table per query and subspace."""
        total = self.to_centres(x).astype(np.float32)[:, lists] + fixed.astype(np.float32)
        for p, book, code in zip(self.parts(x), self.codebooks, codes.T, strict=True):
            total -= (2 * p @ book.T).astype(np.float32)[:, code]
        return np.sqrt(np.maximum(total, 0))


def fit_quantiser(sample: np.ndarray, n_vectors: int) -> Quantiser:
    """Lists for ``n_vectors``, numbered so that near lists have near numbers, and codes."""
    centres = k_means(sample, max(1, min(n_vectors // VECTORS_PER_LIST, MAX_LISTS)))
    centres = centres[np.argsort(nearest_centre(centres, k_means(centres, int(len(centres) ** 0.5))), kind="stable")]
    rest = sample - centres[nearest_centre(sample, centres)]
    return Quantiser(centres, [k_means(p, CODES) for p in np.array_split(rest, min(SUBSPACES, sample.shape[1]), axis=1)])


def unit_vectors(column: pd.Series, size: int) -> np.ndarray:
    """The vectors in double precision with unit length, shorter ones filled with zeros."""
    x = np.zeros((len(column), size))
    for i, v in enumerate(column):
        x[i, :len(v)] = v
    x /= np.abs(x).max(axis=1, keepdims=True)  # no overflow in the squares
    return x / np.sqrt((x ** 2).sum(1, keepdims=True))


def smallest_reachable(a: np.ndarray, b: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """For positions linked by a[i]-b[i], the smallest id that each can reach."""
    least = ids.copy()
    while True:
        before = least.copy()
        np.minimum.at(least, a, before[b])
        np.minimum.at(least, b, before[a])
        if (least == before).all():
            return least


def linked_vectors(vectors: DataFrame, min_cosine: float = 0.93) -> DataFrame:
    """vec_id, n_links, component_id and kept for each row of ``vectors`` (vec_id, embedding, label).

    Rows are linked when their labels are equal and their cosine is at least
    ``min_cosine``.  Null labels and vectors that are null, empty, zero or hold
    null or non-finite numbers link with nothing, nor do vectors of different
    lengths.  Repeated rows are vectors of their own.  ``component_id`` is the
    smallest vec_id reachable over links; ``kept`` marks it.
    """
    spark = vectors.sparkSession
    stored = "array<float>" if vectors.schema["embedding"].dataType.simpleString() == "array<float>" else "array<double>"
    vectors = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast(stored), F.col("label").cast("string"))
    usable = vectors.where("""vec_id is not null and label is not null and exists(embedding, v -> v <> 0)
        and forall(embedding, v -> v is not null and not isnan(v) and abs(v) < double('inf'))""")
    # Equal vectors are one class, so a large group of copies is compared once.
    classes, _ = stage(spark, usable.groupBy("label", "embedding").agg(
        F.min("vec_id").alias("class_id"), F.count("*").alias("copies")), "classes")
    size, n_classes = classes.agg(F.max(F.size("embedding")), F.count("*")).first()
    if size is None:
        return vectors.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"),
                              F.lit(True).alias("kept"))

    drawn = classes.orderBy(F.xxhash64("class_id"), "class_id").limit(SAMPLE).select("embedding").toPandas()
    shared = spark.sparkContext.broadcast(fit_quantiser(unit_vectors(drawn["embedding"], size), n_classes))
    radius = float(np.sqrt(2 - 2 * min_cosine))

    def indexed(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for f in frames:
            x = unit_vectors(f["embedding"], size)
            own, codes, off, fixed = shared.value.encode(x)
            probed = [np.flatnonzero(p) for at in range(0, len(x), BLOCK) for p in shared.value.probed(x[at:at + BLOCK], radius)]
            yield pd.DataFrame({"kind": f["label"] + ":" + f["embedding"].map(len).astype(str), "class_id": f["class_id"],
                                "copies": f["copies"], "vector": f["embedding"], "list": own,
                                "codes": [c.astype(np.uint8).tobytes() for c in codes], "off": off,
                                "fixed": fixed, "probes": probed})

    index, _ = stage(spark, classes.mapInPandas(indexed, f"""kind string, class_id long, copies long, vector {stored},
        list int, codes binary, off double, fixed double, probes array<int>"""), "index")

    # Short lists lie together in bundles of about BLOCK vectors, so a query travels to few places.  Blocks of
    # a long list's vectors meet blocks of its queries, so no group outgrows a task.
    sizes = index.groupBy("kind", "list").agg(F.count("*").alias("n"))
    before = F.coalesce(F.sum("n").over(Window.partitionBy("kind").orderBy("list").rowsBetween(
        Window.unboundedPreceding, -1)), F.lit(0))
    bundles, _ = stage(spark, sizes.select("kind", "list", "n", F.floor(before / BLOCK).alias("bundle")), "bundles")
    placed = index.join(bundles.select("kind", "list", "bundle"), ["kind", "list"])
    asked = index.select("kind", "class_id", F.explode("probes").alias("list")) \
        .join(bundles.select("kind", "list", "bundle"), ["kind", "list"]).select("kind", "class_id", "bundle").distinct()
    asked, _ = stage(spark, asked, "queries")
    blocks = bundles.groupBy("kind", "bundle").agg(F.ceil(F.sum("n") / (2 * BLOCK)).alias("n_x")).join(
        asked.groupBy("kind", "bundle").agg(F.ceil(F.count("*") / (10 * BLOCK)).alias("n_q")), ["kind", "bundle"])
    blocks, _ = stage(spark, blocks, "blocks")
    spread = F.pmod(F.xxhash64("class_id"), F.lit(1 << 30))
    held = placed.join(blocks, ["kind", "bundle"]).select(
        "kind", "bundle", "class_id", "copies", "vector", "list", "codes", "off", "fixed", (spread % F.col("n_x")).alias("x"),
        F.explode(F.sequence(F.lit(0).cast("long"), F.col("n_q") - 1)).alias("q"))
    asked = asked.join(blocks, ["kind", "bundle"]).join(index.select("class_id", "vector"), "class_id").select(
        F.col("kind").alias("kind"), F.col("bundle").alias("bundle"), F.col("class_id").alias("class_id"),
        F.col("vector").alias("vector"), (spread % F.col("n_q")).alias("q"),
        F.explode(F.sequence(F.lit(0).cast("long"), F.col("n_x") - 1)).alias("x"))

    def compared(asking: pd.DataFrame, holding: pd.DataFrame) -> pd.DataFrame:
        found = pd.DataFrame({"class_id": [], "links": [], "reached": []})
        if asking.empty or holding.empty:
            return found
        q, x = unit_vectors(asking["vector"], size), unit_vectors(holding["vector"], size)
        codes = np.frombuffer(b"".join(holding["codes"]), np.uint8).reshape(len(x), -1)
        lists, off, fixed = (holding[c].to_numpy() for c in ("list", "off", "fixed"))
        pairs = []
        for at in range(0, len(q), BLOCK):
            block = q[at:at + BLOCK]
            rough = shared.value.distances(block, lists, codes, fixed)
            i, j = np.nonzero((rough - off.astype(np.float32) <= radius + SLACK) & shared.value.probed(block, radius)[:, lists])
            near = np.einsum("ij,ij->i", block[i], x[j]) >= min_cosine
            pairs.append((i[near] + at, j[near]))
        i, j = (np.concatenate(side) for side in zip(*pairs, strict=True))
        ids, place = np.unique(np.concatenate([asking["class_id"], holding["class_id"]]), return_inverse=True)
        reached = smallest_reachable(place[i], place[len(q) + j], ids)
        links = np.bincount(place[i], weights=holding["copies"].to_numpy()[j], minlength=len(ids)).astype(np.int64)
        told = (links > 0) | (reached != ids)
        return pd.DataFrame({"class_id": ids[told], "links": links[told], "reached": reached[told]})

    key = ["kind", "bundle", "x", "q"]
    found, _ = stage(spark, asked.groupBy(*key).cogroup(held.groupBy(*key)).applyInPandas(
        compared, "class_id long, links long, reached long"), "links")
    groups = connected_components(found.select(F.col("class_id").alias("a"), F.col("reached").alias("b")))
    told = classes.join(found.groupBy("class_id").agg(F.sum("links").alias("links")), "class_id", "left") \
        .join(groups.withColumnRenamed("id", "class_id"), "class_id", "left") \
        .select("label", "embedding", (F.coalesce("links", F.lit(1)) - 1).alias("links"),
                F.coalesce("component", "class_id").alias("component"))
    return vectors.join(told, ["label", "embedding"], "left").select(
        "vec_id", F.coalesce("links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component", "vec_id").alias("component_id")) \
        .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))


def linked_vectors_job(spark: SparkSession, base: str) -> DataFrame:
    """Groups of near-duplicates among all embeddings."""
    return linked_vectors(spark.read.parquet(f"{base}/embeddings.parquet"))

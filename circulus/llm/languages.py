"""The language of each document, by the nearest of several centroids per language.

A text becomes a TF-IDF vector over its letter groups: pairs and triples of
bytes, with word limits.  Document frequencies come from all
documents with a known language.  The documents of one language fall into
several kinds (prose, lists, quotations), so each language has several
centroids, found by clustering a bounded sample of its documents.  A text gets
the language of the centroid with the largest cosine, and counts as accepted if
it lies no farther from that centroid than nearly all documents it was made of.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .arrow_text import mix, slices, utf8

BITS = 14
DIMENSIONS = 1 << BITS  # letter groups are hashed to so many coordinates
PER_LANGUAGE = 1_000  # documents per language from which its centroids are made, about
CENTROIDS = 4
OUTLYING = 0.01  # share of a centroid's own documents that lie beyond its reach
UNKNOWN = "und"

#: Letters of ASCII in lower case, bytes of other characters as they are, 0 for all that separates words.
FOLDED = np.array([b if b > 127 or chr(b).isalpha() else 0 for b in range(256)], np.uint32)
FOLDED[65:91] += np.uint32(32)


class Languages(NamedTuple):
    """What was learned: rarity per coordinate, and language, direction and reach of each centroid."""

    rarity: np.ndarray
    language: list[str]
    centroid: np.ndarray
    reach: np.ndarray


def letter_groups(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, coordinate and number of uses of each distinct letter group of each text."""
    data, offsets = utf8(column)
    # One 0 before each text and after the last: every text begins and ends like a word.
    row = np.repeat(np.arange(len(column)), np.diff(offsets) + 1)
    folded = np.zeros(len(row) + 2, np.uint32)
    folded[np.arange(len(data)) + np.repeat(np.arange(1, len(column) + 1), np.diff(offsets))] = FOLDED[data]
    pair = (folded[:-2] << np.uint32(8)) | folded[1:-1]
    triple = (pair << np.uint32(8)) | folded[2:]
    keys = []
    # A limit between words may begin or end a group, but not stand inside it.
    for code, inside in ((pair, pair > 0), (triple + np.uint32(1 << 24), folded[1:-1] > 0)):
        hashed = code[inside] * np.uint32(0x9E3779B1) >> np.uint32(32 - BITS)
        keys.append((row[inside] << BITS) + hashed)
    key = np.sort(np.concatenate(keys))
    first = np.flatnonzero(np.diff(key, prepend=-1))
    return key[first] >> BITS, key[first] & (DIMENSIONS - 1), np.diff(np.append(first, len(key)))


def unit_vectors(column: pa.Array, rarity: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, coordinate and weight of TF-IDF vectors of length 1."""
    row, at, uses = letter_groups(column)
    weight = (1 + np.log(uses)) * rarity[at]
    return row, at, weight / np.sqrt(np.bincount(row, weight ** 2))[row]


def cluster(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Directions of up to CENTROIDS clusters of unit vectors, and the least cosine that each accepts.

    The first centroid is the mean; each next one starts at the vector that lies
    farthest from those before it, so the result does not depend on chance.
    """
    centre = vectors.sum(0, keepdims=True)
    centre /= np.linalg.norm(centre)
    while len(centre) < min(CENTROIDS, len(vectors)):
        farthest = vectors[np.argmin((vectors @ centre.T).max(1))]
        centre = np.concatenate([centre, farthest[None]])
        for _ in range(8):
            own = np.argmax(vectors @ centre.T, axis=1)
            total = np.stack([vectors[own == c].sum(0) if (own == c).any() else centre[c] for c in range(len(centre))])
            centre = total / np.linalg.norm(total, axis=1, keepdims=True)
    cosine = vectors @ centre.T
    own = np.argmax(cosine, axis=1)
    reach = [np.quantile(cosine[own == c, c], OUTLYING) if (own == c).any() else 1.0 for c in range(len(centre))]
    return centre, np.array(reach)


def document_frequencies(docs: DataFrame) -> np.ndarray:
    """In how many texts each coordinate occurs; each task adds up its own texts first."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(DIMENSIONS, np.int64)
        for batch in batches:
            for at, to in slices(batch.column(0)):
                total += np.bincount(letter_groups(batch.column(0)[at:to])[1], minlength=DIMENSIONS)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(DIMENSIONS)), pa.array(total)], names=["at", "n_docs"])

    counted = docs.select("text").mapInArrow(run, "at long, n_docs long").groupBy("at").agg(F.sum("n_docs").alias("n_docs"))
    found = np.zeros(DIMENSIONS)
    rows = counted.toPandas()  # one row per coordinate
    found[rows["at"].to_numpy(int)] = rows["n_docs"]
    return found


def learn_languages(docs: DataFrame) -> Languages:
    """Learn from the rows of ``docs`` (doc_id, text, lang) that have both a text and a language.

    Frequencies cover all of them.  Centroids come from about PER_LANGUAGE rows
    per language, drawn by a hash of doc_id; of a rarer language, from all.
    """
    spark = docs.sparkSession
    known = docs.where("text is not null and lang is not null") \
        .select("doc_id", F.col("text").cast("string"), F.col("lang").cast("string"))
    sizes = known.groupBy("lang").agg(F.count("*").alias("n")).toPandas()  # one row per language
    rarity = np.log((1 + sizes["n"].sum()) / (1 + document_frequencies(known))) + 1
    share = spark.createDataFrame([(r.lang, PER_LANGUAGE / r.n) for r in sizes.itertuples()], "lang string, share double")
    drawn = known.join(F.broadcast(share), "lang") \
        .where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < F.col("share") * 1_000_000).select("lang", "text")

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, to in slices(batch.column(1)):
                row, at, weight = unit_vectors(batch.column(1)[start:to], rarity)
                bounds = pa.array(np.searchsorted(row, np.arange(to - start + 1)), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[start:to], pa.ListArray.from_arrays(bounds, pa.array(at)),
                     pa.ListArray.from_arrays(bounds, pa.array(weight))], names=["lang", "at", "weight"])

    def centroids(part: pd.DataFrame) -> pd.DataFrame:
        part = part[part["at"].str.len() > 0]
        dense = np.zeros((len(part), DIMENSIONS), np.float32)
        for i, (at, weight) in enumerate(zip(part["at"], part["weight"], strict=True)):
            dense[i, at] = weight
        if not len(part):
            return pd.DataFrame({"lang": [], "centroid": [], "reach": []})
        centre, reach = cluster(dense)
        return pd.DataFrame({"lang": part["lang"].iloc[0], "centroid": [c.tobytes() for c in centre], "reach": reach})

    found = drawn.mapInArrow(vectors, "lang string, at array<long>, weight array<double>") \
        .groupBy("lang").applyInPandas(centroids, "lang string, centroid binary, reach double").toPandas()
    found = found.sort_values(["lang", "centroid"])
    centroid = np.frombuffer(b"".join(found["centroid"]), np.float32).reshape(-1, DIMENSIONS)
    return Languages(rarity, found["lang"].tolist(), centroid, found["reach"].to_numpy(float))


def identify_languages(docs: DataFrame, learned: Languages) -> DataFrame:
    """doc_id, language, score and accepted of every whole text.

    ``score`` is the cosine with the nearest centroid, and ``accepted`` tells
    whether the text lies within its reach; a caller may treat others as unknown.
    Texts without a letter, null and empty ones included, are ``und`` with score
    0, as all are if nothing was learned.  Equal cosines go to the first language by name.
    Repeated rows stay; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(learned)  # some rows of numbers per language

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rarity, language, centroid, reach = shared.value
        names = np.array([*language, UNKNOWN], object)
        for batch in batches:
            for start, to in slices(batch.column(1)):
                row, at, weight = unit_vectors(batch.column(1)[start:to], rarity)
                best, score = np.full(to - start, len(language)), np.full(to - start, -1.0)
                for c in range(len(language)):
                    cosine = np.bincount(row, weight * centroid[c][at], minlength=to - start)
                    nearer = cosine > score
                    best[nearer], score[nearer] = c, cosine[nearer]
                best[~batch.column(2)[start:to].to_numpy(zero_copy_only=False)] = len(language)
                known = best < len(language)
                score = np.where(known, np.clip(score, 0, 1), 0.0)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[start:to], pa.array(names[best], pa.string()), pa.array(score),
                     pa.array(known & (score >= np.append(reach, 2)[best]))],
                    names=["doc_id", "language", "score", "accepted"])

    text = F.col("text").cast("string")
    return docs.select(F.col("doc_id").cast("long"), text.alias("text"),
                       F.coalesce(text.rlike(r"\p{L}"), F.lit(False)).alias("lettered")) \
        .mapInArrow(run, "doc_id long, language string, score double, accepted boolean")


def held_out(doc_id: Column) -> Column:
    """A fifth of all documents, whose languages are never learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))


def identify_languages_job(spark: SparkSession, base: str) -> DataFrame:
    """The language of every document, learned from the known languages of four fifths of them."""
    docs = spark.read.parquet(f"{base}/documents.parquet")
    learned = learn_languages(docs.where(~held_out(F.col("doc_id"))))
    return identify_languages(docs, learned).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), F.col("language").alias("lang_pred"), "score", "accepted")

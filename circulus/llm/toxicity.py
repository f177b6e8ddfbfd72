"""Toxicity scores from the nearest labelled examples, with these as evidence.

A bounded sample of labelled documents gives the examples.  Their vocabulary is
reduced to the words and word beginnings whose use differs between toxic and other examples, and
each example becomes a TF-IDF vector over these words.  A document is compared
with the examples by exact cosine: an inverted index holds, for each word and
block of examples, the largest weight, so blocks that cannot hold a nearer
example are skipped.  The score is the share of toxic examples among the
nearest, weighted by similarity.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .arrow_text import mix, slices, span_keys, words

MAX_EXAMPLES = 20_000
NEIGHBOURS = 15
BLOCK = 64
STEM_BYTES = (4, 6)
THRESHOLD = 0.3


def term_counts(column: pa.Array, vocabulary: np.ndarray | None = None) \
        -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Row, hash, number of uses and hash of the word after the first use, of each distinct term of each text.

    Terms are words, and the beginnings of longer words, which stand for all
    their endings.  With a ``vocabulary`` (ascending) only its terms are counted.
    """
    w = words(column, fold_case=True, plain=True)
    row, key, at = [w.row], [w.key], [np.arange(len(w.key))]
    within = np.arange(len(w.data))  # less the start of the word, for every byte
    within -= np.repeat(np.append(0, w.start), np.diff(np.concatenate([[0], w.start, [len(w.data)]])))
    for size in STEM_BYTES:
        longer = np.flatnonzero(w.end - w.start > size)
        row.append(w.row[longer])
        key.append(mix(span_keys(w.data, w.start, within < size)[longer] ^ np.uint64(size)))
        at.append(longer)
    row, key, at = np.concatenate(row), np.concatenate(key).view(np.int64), np.concatenate(at)
    if vocabulary is not None:
        known = np.append(vocabulary, 0)[np.searchsorted(vocabulary, key)] == key
        row, key, at = row[known], key[known], at[known]
    order = np.lexsort((at, key, row))
    row, key, at = row[order], key[order], at[order]
    new = np.ones(len(key), bool)
    new[1:] = (key[1:] != key[:-1]) | (row[1:] != row[:-1])
    first = np.flatnonzero(new)
    after = at[first] + 1
    follower = np.where(np.append(w.row, -1)[after] == row[first], np.append(w.key, np.uint64(0))[after], np.uint64(0))
    return row[first], key[first], np.diff(np.append(first, len(key))), follower.view(np.int64)


def _terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at, to in slices(batch.column(1)):
            row, key, uses, follower = term_counts(batch.column(1)[at:to])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0)[at:to].take(pa.array(row)), batch.column(2)[at:to].take(pa.array(row)),
                 pa.array(key), pa.array(uses), pa.array(follower)], names=["doc_id", "toxic", "term", "uses", "follower"])


class Examples:
    """Labelled examples over a small vocabulary, with a block-max inverted index.

    Examples with equal vectors are one entry that counts all of them, and
    entries are ordered by content, so ties do not depend on ids.
    """

    def __init__(self, terms: pd.DataFrame, uses: pd.DataFrame, n_examples: int, n_toxic: int):
        """``terms``: term and n_docs; ``uses``: doc_id, toxic, term and uses, for these terms only."""
        terms = terms.sort_values("term")
        self.term = terms["term"].to_numpy(np.int64)
        self.rarity = np.log((1 + n_examples) / (1 + terms["n_docs"].to_numpy(float))) + 1
        vectors: dict[tuple, list[int]] = {}
        for doc, part in uses.sort_values(["doc_id", "term"]).groupby("doc_id"):
            entry = vectors.setdefault((*part["term"], *part["uses"]), [0, 0, doc])
            entry[0] += 1
            entry[1] += int(part["toxic"].iloc[0])
        ordered = sorted(vectors.items())
        count = np.array([v for _, v in ordered], np.int64).reshape(-1, 3)
        self.n, self.toxic, self.doc_id = count.T
        rest, rest_toxic = n_examples - self.n.sum(), n_toxic - self.toxic.sum()
        self.prior = n_toxic / n_examples if n_examples else 0.0
        #: Score of a text without any word of the vocabulary: the rate among examples without one.
        self.none = float((rest_toxic + self.prior) / (rest + 1))
        postings = []
        for entry, (key, _) in enumerate(ordered):
            half = len(key) // 2
            t, weight = self.vector(np.array(key[:half]), np.array(key[half:]))
            postings += zip(t.tolist(), [entry] * half, weight.tolist(), strict=True)
        postings.sort()
        t, entry, weight = (np.array(c) for c in zip(*postings, strict=True)) if postings else (np.zeros(0),) * 3
        self.entry, self.weight = entry.astype(np.int64), weight.astype(float)
        self.bounds = np.searchsorted(t, np.arange(len(self.term) + 1))
        self.most = np.zeros((len(self.term), len(ordered) // BLOCK + 1))
        np.maximum.at(self.most, (t.astype(np.int64), self.entry // BLOCK), self.weight)

    def vector(self, term: np.ndarray, uses: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions in the vocabulary and weights of unit length."""
        at = np.searchsorted(self.term, term)
        weight = (1 + np.log(uses)) * self.rarity[at]
        return at, weight / np.sqrt((weight ** 2).sum())

    def nearest(self, term: np.ndarray, uses: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest entries and their cosines, nearest first; equal cosines by entry."""
        at, weight = self.vector(term, uses)
        bound = weight @ self.most[at]
        entries, cosines = np.zeros(0, np.int64), np.zeros(0)
        order = np.argsort(-bound, kind="stable")
        done = 0
        while done < len(order) and bound[order[done]] > 0:
            if len(entries) == NEIGHBOURS and bound[order[done]] < cosines[-1] - 1e-12:
                break
            blocks = np.sort(order[done:done + 8])
            done += 8
            total = np.zeros((len(blocks), BLOCK))
            for t, q in zip(at, weight, strict=True):
                own = slice(self.bounds[t], self.bounds[t + 1])
                place = np.searchsorted(blocks, self.entry[own] // BLOCK)
                hit = blocks[np.minimum(place, len(blocks) - 1)] == self.entry[own] // BLOCK
                total[place[hit], self.entry[own][hit] % BLOCK] += q * self.weight[own][hit]
            b, i = np.nonzero(total)
            entries = np.append(entries, blocks[b] * BLOCK + i)
            cosines = np.append(cosines, total[b, i])
            best = np.lexsort((entries, -cosines.round(12)))[:NEIGHBOURS]
            entries, cosines = entries[best], cosines[best]
        return entries, cosines

    def score(self, term: np.ndarray, uses: np.ndarray) -> tuple[float, list[int]]:
        """Share of toxic examples among the nearest, and their documents."""
        entry, cosine = self.nearest(term, uses)
        vote = cosine ** 4
        toxic, every = (vote * self.toxic[entry]).sum(), (vote * self.n[entry]).sum()
        return float((toxic + self.prior) / (every + 1)), self.doc_id[entry].tolist()


def learn_examples(docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES) -> Examples:
    """Fit on at most ``max_examples`` rows of ``labels`` (doc_id, toxic), drawn by a hash of their ids.

    Rows without a label or a document are left out; a document labelled twice
    counts as toxic if one of its labels says so.
    """
    drawn = labels.where("toxic is not null and doc_id is not null").groupBy("doc_id") \
        .agg(F.max("toxic").cast("int").alias("toxic")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_examples)
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")) \
        .join(F.broadcast(drawn), "doc_id").select("doc_id", "text", "toxic").dropDuplicates(["doc_id"]).persist()
    total = texts.agg(F.count("*").alias("n"), F.coalesce(F.sum("toxic"), F.lit(0)).alias("toxic")).first()
    uses = texts.mapInArrow(_terms, "doc_id long, toxic int, term long, uses long, follower long")
    # A word counts once per word that follows it, so a text copied many times counts once.
    contexts = uses.groupBy("term", "follower", "toxic").agg(F.count("*").alias("copies"))
    counted = contexts.groupBy("term").agg(F.sum("copies").alias("n_docs"), F.count("*").alias("n"),
                                           F.sum("toxic").alias("n_toxic")).where("n > 1").persist()
    every = counted.agg(F.count("*").alias("terms"), F.sum("n").alias("n"), F.sum("n_toxic").alias("toxic")).first()
    telling = pd.DataFrame({"term": [], "n_docs": []})
    if every.terms and 0 < every.toxic < every.n:
        # Chi-square of each word against the label.  Twice the logarithm of the number
        # of words tested is about what the best of as many unrelated words reaches.
        rate, n = every.toxic / every.n, F.col("n")
        telling = counted.where((F.col("n_toxic") - n * rate) ** 2 / (n * rate * (1 - rate)) > 2 * float(np.log(every.terms))) \
            .select("term", "n_docs").toPandas()
    kept = uses.where(F.col("term").isin(telling["term"].astype("int64").tolist())).toPandas()
    texts.unpersist()
    counted.unpersist()
    return Examples(telling, kept, total.n, total.toxic)


def column_scores(column: pa.Array, index: Examples) -> tuple[list[float], list[list[int]]]:
    """Score and evidence of each text of a column."""
    scores, evidence = [], []
    for at, to in slices(column):
        row, term, uses, _ = term_counts(column[at:to], index.term)
        score, shown = [index.none] * (to - at), [[]] * (to - at)
        bounds = np.append(np.flatnonzero(np.diff(row, prepend=-1)), len(row))
        for a, b in zip(bounds[:-1], bounds[1:], strict=True):
            score[row[a]], shown[row[a]] = index.score(term[a:b], uses[a:b])
        scores += score
        evidence += shown
    return scores, evidence


def score_toxicity(docs: DataFrame, examples: Examples) -> DataFrame:
    """doc_id, score from 0 to 1 and the evidence (examples' ids, nearest first) of every whole text.

    Texts without a telling word, null and empty ones included, get the rate of
    such examples and no evidence.  Repeated rows stay.
    """
    shared = docs.sparkSession.sparkContext.broadcast(examples)  # bounded by the number of examples

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            score, evidence = column_scores(batch.column(1), shared.value)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(score, pa.float64()), pa.array(evidence, pa.list_(pa.int64()))],
                names=["doc_id", "score", "evidence"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")) \
        .mapInArrow(run, "doc_id long, score double, evidence array<long>")


def held_out(doc_id: Column) -> Column:
    """A quarter of all documents, whose labels are never learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def drop_toxic(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """The rows of ``docs`` that score under ``threshold``; labels of held-out documents are not used."""
    examples = learn_examples(docs, labels.where(~held_out(F.col("doc_id"))))
    shared = docs.sparkSession.sparkContext.broadcast(examples)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(column_scores(pa.array(texts, pa.string(), from_pandas=True), shared.value)[0], dtype=float)

    return docs.where(score(F.col("text").cast("string")) < threshold)


def score_toxicity_job(spark: SparkSession, base: str) -> DataFrame:
    """Toxicity of every document, learned from the labels of three quarters of them."""
    docs = spark.read.parquet(f"{base}/documents.parquet")
    labels = spark.read.parquet(f"{base}/labels.parquet")
    examples = learn_examples(docs, labels.where(~held_out(F.col("doc_id"))))
    return score_toxicity(docs, examples).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"), "evidence")

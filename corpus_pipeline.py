"""From raw documents to token ids: the stages of the training corpus, in order.

Each stage takes all that its predecessor kept, as a table of its own, and
returns what it keeps with the columns of ``documents``; the last returns ids.
"""

from __future__ import annotations

import os
from functools import partial
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from circulus.llm import bpe, mixing, near_copies, secret_scan, toxicity
from circulus.session import discard_scratch
from circulus.sources.sinks import stage_result


def drop_toxic(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents that do not resemble those labelled toxic."""
    return toxicity.drop_toxic(docs, spark.read.parquet(f"{base}/labels.parquet"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """One document of each group of near-copies."""
    return near_copies.drop_near_copies(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """All documents, with secrets replaced by a mark."""
    return secret_scan.redact_secrets(docs)


def draw_mix(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents drawn so that large sources, languages and topics weigh less."""
    return mixing.draw_mix(docs)


def encode(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Token ids of each document; the vocabulary is in the folder that TOKENIZER_DIR names."""
    definition = Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json").read_text()
    return bpe.encode(docs, definition).withColumn("n_tokens", F.size("ids").cast("long"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_copies", drop_near_copies),
    ("secrets", redact_secrets),
    ("mixing", draw_mix),
    ("encoding", encode),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """All stages over ``documents`` under ``base``; each result is written before the next stage reads it.

    Of all files written on the way, only those of the last result stay.
    """
    docs, before = spark.read.parquet(f"{base}/documents.parquet"), None
    for name, function in STAGES:
        docs, folder = stage_result(spark, partial(function, spark, docs, base), name)
        if before:
            discard_scratch(spark, before)
        before = folder
    return docs

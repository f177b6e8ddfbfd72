"""Byte-pair encoding and decoding of documents, cut at forced boundaries.

Two neighbouring bytes that never stand together inside any token of the
vocabulary mark a certain token boundary.  Texts are cut there, and each
distinct fragment is encoded once on its own; the ids of a text are those of
its fragments in order.  In prose nearly every word is a fragment, so repeated
words cost a table look-up and a very long text never reaches the encoder
whole.  The result equals encoding the whole text.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from .arrow_text import slices, span_keys, utf8

CACHED_FRAGMENTS = 2_000_000  # some 40 bytes each
SLICE_IDS = 2_000_000


def byte_symbols() -> dict[str, int]:
    """The byte behind each character of a byte-level vocabulary.

    Printable Latin-1 characters stand for themselves; the other bytes follow,
    in order, from U+0100.
    """
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = sorted(set(range(256)) - set(printable))
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(hidden)}


@lru_cache(maxsize=1)
def token_bytes(definition: str) -> list[bytes]:
    """The bytes of each token by id, added tokens included; unused ids are empty."""
    spec = json.loads(definition)
    symbols = byte_symbols()
    tokens = {i: bytes(symbols[c] for c in t) for t, i in spec["model"]["vocab"].items()}
    tokens |= {t["id"]: t["content"].encode() for t in spec["added_tokens"]}
    return [tokens.get(i, b"") for i in range(max(tokens) + 1)]


def joined_pairs(tokens: list[bytes]) -> np.ndarray:
    """Whether byte a is followed by byte b inside some token, at index 256 a + b."""
    pairs = np.zeros(65536, bool)
    for t in tokens:
        b = np.frombuffer(t, np.uint8).astype(np.int64)
        pairs[b[:-1] * 256 + b[1:]] = True
    return pairs


def fragment_starts(data: np.ndarray, offsets: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    """Where the fragments of all texts begin.

    A forced boundary is used only where the word pattern, which runs before
    the merges, finds the same words on both sides of it: between characters,
    not between white space and what follows it, and not before an apostrophe,
    which could open a contraction.
    """
    if not len(data):
        return np.zeros(0, np.int64)
    left, right = data[:-1], data[1:]
    cut = ~pairs[left.astype(np.int64) * 256 + right]
    blank = (data <= 32) | (data == 0x85) | (data == 0xA0)
    lead = np.zeros(len(data), bool)  # the third byte of characters among which are wide spaces
    lead[2:] = ((data[:-2] == 0xE2) & ((data[1:-1] == 0x80) | (data[1:-1] == 0x81))
                | (data[:-2] == 0xE3) & (data[1:-1] == 0x80) | (data[:-2] == 0xE1) & (data[1:-1] == 0x9A))
    cut &= ((right & 0xC0) != 0x80) & (right != 0x27) & ((right == 32) | ~(blank | lead)[:-1])
    first = np.zeros(len(data), bool)
    first[1:] = cut
    first[offsets[:-1][offsets[:-1] < len(data)]] = True
    return np.flatnonzero(first)


def gather(pool: np.ndarray, start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The pieces of ``pool`` given by start and size, one after the other."""
    shift = start - (np.cumsum(size) - size)
    return pool[np.repeat(shift, size) + np.arange(int(size.sum()))]


class Encoder:
    """Encodes Arrow text columns; keeps the ids of fragments it has seen.

    New fragments cost most of the time, so as many as fit stay known.  They are
    stored by their hashes, in order, with the place of their ids in one pool, so
    that looking them up takes no Python step per fragment.
    """

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task per core
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.pairs = joined_pairs(token_bytes(definition))
        self.forget()

    def forget(self) -> None:
        self.known = np.zeros(0, np.uint64)
        self.start, self.size, self.pool = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int32)

    def learn(self, keys: np.ndarray, texts: list[str]) -> None:
        """Encode new fragments, given in the order of their hashes."""
        found = [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        size = np.fromiter(map(len, found), np.int64, len(found))
        ids = np.fromiter(chain.from_iterable(found), np.int32, int(size.sum()))
        at = np.searchsorted(self.known, keys)
        self.start = np.insert(self.start, at, len(self.pool) + np.cumsum(size) - size)
        self.size = np.insert(self.size, at, size)
        self.known = np.insert(self.known, at, keys)
        self.pool = np.concatenate([self.pool, ids])

    def encode(self, column: pa.Array) -> pa.ListArray:
        data, offsets = utf8(column)
        start = fragment_starts(data, offsets, self.pairs)
        if not len(start):
            return pa.ListArray.from_arrays(pa.array(np.zeros(len(column) + 1, np.int32)), pa.array([], pa.int32()))
        code, distinct = pd.factorize(span_keys(data, start))
        if len(self.known) > CACHED_FRAGMENTS:
            self.forget()
        order = np.argsort(distinct)
        keys = distinct[order]
        at = np.searchsorted(self.known, keys)
        new = np.ones(len(keys), bool)
        inside = at < len(self.known)
        new[inside] = self.known[at[inside]] != keys[inside]
        if new.any():
            example = np.empty(len(distinct), np.int64)
            example[code] = np.arange(len(code))
            example = example[order[new]]
            end, raw = np.append(start[1:], len(data)), data.tobytes()
            self.learn(keys[new], [raw[a:b].decode() for a, b in zip(start[example].tolist(), end[example].tolist(), strict=True)])
            at = np.searchsorted(self.known, keys)
        place = np.empty(len(distinct), np.int64)
        place[order] = at
        place = place[code]
        size = self.size[place]
        total = np.concatenate([[0], np.cumsum(size)])
        bounds = total[np.searchsorted(start, offsets)]
        return pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(gather(self.pool, self.start[place], size)))


@lru_cache(maxsize=1)
def encoder(definition: str) -> Encoder:
    """The encoder of a vocabulary, kept with its fragments for the next task of the same process."""
    return Encoder(definition)


def encode(docs: DataFrame, definition: str) -> DataFrame:
    """doc_id and the token ids of every whole text, without special tokens added.

    ``definition`` is the content of a byte-level BPE file of the tokenizers
    library.  Null and empty texts have no ids; repeated rows stay.
    """
    shared = docs.sparkSession.sparkContext.broadcast(definition)  # one file of a few megabytes

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode_column = encoder(shared.value).encode
        for batch in batches:
            for at, to in slices(batch.column(1)):
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[at:to], encode_column(batch.column(1)[at:to])], names=["doc_id", "ids"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")) \
        .mapInArrow(run, "doc_id long, ids array<int>")


def join_texts(parts: pa.BinaryArray, bounds: np.ndarray) -> pa.StringArray:
    """Texts of consecutive parts, from each bound to the next; bytes that form no character become U+FFFD."""
    if not len(parts):
        return pa.array([""] * (len(bounds) - 1), pa.string())
    ends = np.frombuffer(parts.buffers()[1], np.int32)[bounds + parts.offset]
    texts = pa.StringArray.from_buffers(len(ends) - 1, pa.py_buffer(ends), parts.buffers()[2])
    try:
        texts.validate(full=True)
    except pa.ArrowInvalid:
        texts = pa.array([t.decode(errors="replace") for t in texts.cast(pa.binary()).to_pylist()], pa.string())
    return texts


def decode(encoded: DataFrame, definition: str) -> DataFrame:
    """``encoded`` (doc_id, ids) with the text of the ids, special tokens included.

    Bytes that form no character are replaced by U+FFFD; null ids give an empty text.
    """
    shared = encoded.sparkSession.sparkContext.broadcast(definition)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = pa.array(token_bytes(shared.value), pa.binary())
        for batch in batches:
            column = batch.column(1)
            counts = column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
            total = np.concatenate([[0], np.cumsum(counts)])
            flat = column.flatten()
            at = 0
            while at < len(column):
                to = max(at + 1, int(np.searchsorted(total, total[at] + SLICE_IDS, side="right")) - 1)
                texts = join_texts(tokens.take(flat[total[at]:total[to]]), total[at:to + 1] - total[at])
                yield pa.RecordBatch.from_arrays([batch.column(0)[at:to], column[at:to], texts], names=["doc_id", "ids", "text"])
                at = to

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id long, ids array<int>, text string")


def encode_documents_job(spark: SparkSession, base: str, tokenizer: str | None = None) -> DataFrame:
    """Token count of every document, and digests of its ids and of the text decoded from them.

    ``tokenizer`` is the path of the vocabulary file, by default
    ``byte_bpe_50k.json`` in the folder that TOKENIZER_DIR names.
    """
    definition = Path(tokenizer or Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")).read_text()
    encoded = encode(spark.read.parquet(f"{base}/documents.parquet"), definition)
    return decode(encoded, definition).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.btrim(F.to_json("ids"), F.lit("[]")), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"))

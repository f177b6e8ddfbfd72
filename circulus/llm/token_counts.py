"""Word-piece token counts of documents without building the pieces.

Greedy longest-match splitting restarts after each piece, which reads letters
again and again.  Here the vocabulary becomes a trie whose every node knows
what to do when the next byte has no child: how many pieces the bytes read so
far complete, and the node that stands for the bytes left over.  Each word is
then counted in one pass over its bytes.
"""

from __future__ import annotations

import json
import os
from collections import deque
from collections.abc import Iterable, Iterator
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .arrow_text import slices, words
from .bpe import byte_symbols

CACHED_WORDS = 1_000_000
START, INNER, NONE = 0, 1, -1


class PieceAutomaton:
    """Trie of word-start pieces (from node START) and word-inner pieces (from node INNER)."""

    def __init__(self, starting: Iterable[bytes], inner: Iterable[bytes]):
        self.child: list[dict[int, int]] = [{}, {}]
        whole = set()
        for root, pieces in ((START, starting), (INNER, inner)):
            for piece in pieces:
                node = root
                for b in piece:
                    node = self.child[node].setdefault(b, len(self.child))
                    if node == len(self.child):
                        self.child.append({})
                if piece:
                    whole.add(node)
        self.failure, self.popped = [NONE] * len(self.child), [0] * len(self.child)
        queue = deque([START, INNER])
        while queue:  # by depth: what a node falls back to is shorter and known already
            node = queue.popleft()
            for b, to in self.child[node].items():
                queue.append(to)
                if to in whole:
                    self.failure[to], self.popped[to] = INNER, 1
                    continue
                back, pops = self.failure[node], self.popped[node]
                while back != NONE and b not in self.child[back]:
                    back, pops = self.failure[back], pops + self.popped[back]
                if back != NONE:
                    self.failure[to], self.popped[to] = self.child[back][b], pops

    def count(self, word: bytes) -> int:
        """Pieces of the word; 1, the unknown token, if no pieces make it up."""
        node, pieces = START, 0
        for b in word:
            while b not in self.child[node]:
                if self.failure[node] == NONE:
                    return 1
                pieces += self.popped[node]
                node = self.failure[node]
            node = self.child[node][b]
        while node != INNER:
            if self.failure[node] == NONE:
                return 1
            pieces += self.popped[node]
            node = self.failure[node]
        return pieces


def pieces_of(definition: str) -> tuple[list[bytes], list[bytes]]:
    """Word-start and word-inner pieces from a byte-level vocabulary.

    Tokens with a leading space start words and the others continue them;
    single bytes do both, so that every word has pieces.
    """
    symbols = byte_symbols()
    tokens = [bytes(symbols[c] for c in t) for t in json.loads(definition)["model"]["vocab"]
              if all(c in symbols for c in t)]
    single = [bytes([b]) for b in range(256)]
    return single + [t[1:] for t in tokens if t[:1] == b" " and len(t) > 1], single + [t for t in tokens if t[:1] != b" "]


def count_tokens(docs: DataFrame, starting: list[bytes], inner: list[bytes]) -> DataFrame:
    """doc_id, n_words and n_tokens of every whole text.

    Words are separated by white space.  Null, empty and blank texts count 0;
    repeated rows stay; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast((starting, inner))  # one vocabulary

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton, known = PieceAutomaton(*shared.value), {}
        for batch in batches:
            for at, to in slices(batch.column(1)):
                w = words(batch.column(1)[at:to])
                code, distinct = pd.factorize(w.key)
                example = np.empty(len(distinct), np.int64)
                example[code[::-1]] = np.arange(len(code))[::-1]
                if len(known) > CACHED_WORDS:
                    known.clear()
                raw = w.data.tobytes()
                sizes = np.empty(len(distinct), np.int64)
                for i, (k, a, b) in enumerate(zip(distinct.tolist(), w.start[example].tolist(),
                                                  w.end[example].tolist(), strict=True)):
                    if k not in known:
                        known[k] = automaton.count(raw[a:b])
                    sizes[i] = known[k]
                total = np.concatenate([[0], np.cumsum(sizes[code])])
                bounds = np.searchsorted(w.row, np.arange(to - at + 1))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[at:to], pa.array(np.diff(bounds)), pa.array(np.diff(total[bounds]))],
                    names=["doc_id", "n_words", "n_tokens"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")) \
        .mapInArrow(run, "doc_id long, n_words long, n_tokens long")


def count_tokens_job(spark: SparkSession, base: str, tokenizer: str | None = None) -> DataFrame:
    """Words and word-piece tokens of every document.

    The pieces come from ``tokenizer``, by default ``byte_bpe_50k.json`` in the
    folder that TOKENIZER_DIR names.
    """
    path = Path(tokenizer or Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return count_tokens(spark.read.parquet(f"{base}/documents.parquet"), *pieces_of(path.read_text()))

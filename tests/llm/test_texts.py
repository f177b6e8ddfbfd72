"""Operators that treat each document on its own."""

import base64
import hashlib
import json
import os
import random
import re
import time
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from circulus.llm import bpe, quality_rules, secret_scan, token_counts, toxicity

WORD = re.compile(r"[^\x20\x09-\x0D]+")
TEXTS = [None, "", " \n\t ", "it's  a   test  of　 wide spaces", "<|endoftext|> inside <|endo ftext|>",
         "don''t 've ''s #'s 中文字 naïve 👩‍👩‍👧 \x1c\x00 end ", "same words " * 40, "same words " * 40,
         "one line\none line\n\nthree # four $ five", "x" * 30_000 + " " + "lorem ipsum " * 5_000]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "left alone") for i, t in enumerate(TEXTS)], "doc_id long, text string, ids string")


@pytest.fixture(scope="module")
def definition():
    return Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json").read_text()


def test_encoding_equals_that_of_whole_texts_and_decodes_to_them(docs, definition):
    rows = {r.doc_id: r for r in bpe.decode(bpe.encode(docs, definition), definition).collect()}
    tokenizer = Tokenizer.from_str(definition)
    for i, text in enumerate(TEXTS):
        assert rows[i].ids == tokenizer.encode(text or "", add_special_tokens=False).ids
        assert rows[i].text == (text or "")


def test_known_fragments_are_not_encoded_again(definition, monkeypatch):
    learnt, learn = [], bpe.Encoder.learn
    monkeypatch.setattr(bpe.Encoder, "learn", lambda self, keys, texts: learnt.extend(texts) or learn(self, keys, texts))
    bpe.encoder.cache_clear()
    column = pa.array(TEXTS, pa.string())
    whole = bpe.encoder(definition).encode(column)
    assert len(learnt) == len(set(learnt)) > 0
    learnt.clear()
    assert bpe.encoder(definition).encode(column) == whole and not learnt  # as in the next task
    monkeypatch.setattr(bpe, "CACHED_FRAGMENTS", 3)
    assert bpe.encoder(definition).encode(column) == whole and learnt


def test_broken_characters_are_replaced_text_by_text():
    parts = pa.array([b"\xe2\x82", b"\xac", b"a", b"\xe2", b"\x82\xac"], pa.binary())  # made-up tokens
    assert bpe.join_texts(parts, np.array([0, 2, 2, 4, 5])).to_pylist() == ["\u20ac", "", "a\ufffd", "\ufffd\ufffd"]


def greedy_pieces(word: bytes, starting: set, inner: set) -> int:
    at, count = 0, 0
    while at < len(word):
        pieces = inner if at else starting
        size = next((n for n in range(len(word) - at, 0, -1) if word[at:at + n] in pieces), 0)
        if not size:
            return 1
        at, count = at + size, count + 1
    return count


def test_token_counts_equal_greedy_splitting(docs, definition):
    starting, inner = token_counts.pieces_of(definition)
    rows = {r.doc_id: r for r in token_counts.count_tokens(docs, starting, inner).collect()}
    for i, text in enumerate(TEXTS[:-1]):
        words = WORD.findall(text or "")
        assert (rows[i].n_words, rows[i].n_tokens) == (
            len(words), sum(greedy_pieces(w.encode(), set(starting), set(inner)) for w in words))


def test_words_without_pieces_count_as_one_unknown_token():
    automaton = token_counts.PieceAutomaton([b"ab", b"abcd"], [b"c", b"e"])
    assert [automaton.count(w) for w in (b"abce", b"abcd", b"abc", b"abx", b"c")] == [3, 1, 2, 1, 1]


def test_quality_measures_and_verdict(spark, docs):
    clean = " ".join(f"the word{i} of" for i in range(30))
    rows = {r.doc_id: r for r in quality_rules.judge_quality(
        docs.select("doc_id", "text").union(spark.createDataFrame([(100, clean)], "doc_id long, text string"))).collect()}
    assert rows[100].kept and not rows[100].base_failed
    assert [rows[i].n_words for i in (0, 1, 2, 6, 8)] == [0, 0, 0, 80, 9]
    assert rows[6].n_repeat_words == 80 and rows[6].base_failed and not rows[0].kept
    assert (rows[8].n_dup_lines, rows[8].n_symbols, rows[8].word_chars) == (1, 2, 29)


def der(tag: int, content: bytes) -> bytes:
    size = len(content)
    return bytes([tag]) + (bytes([size]) if size < 128 else b"\x82" + size.to_bytes(2)) + content


def test_secrets_are_confirmed_by_their_structure():
    # Keys and tokens below are made up for the test.
    key = der(0x30, der(2, b"\0") + b"".join(der(2, bytes([k]) * 40) for k in range(1, 9)))
    encoded = base64.b64encode(key).decode()
    signed = ".".join(base64.urlsafe_b64encode(json.dumps(p).encode()).decode().rstrip("=") for p in ({"alg": "HS256"}, {"a": 1})) + ".c2ln"
    kinds = lambda text: [k for k, _, _ in secret_scan.find_secrets(text)]
    assert kinds(f"é {encoded} end") == ["key"] and kinds(f"x {signed}") == ["signed_token"]
    assert kinds(encoded[:200]) == [] and "key" in kinds(key.hex().upper())
    assert secret_scan.find_secrets('é Token = "abcdef12" secret=token:abcdef') == [("assign", 2, 19)]
    assert kinds("AKIA" + "A1" * 8 + " " + "0a" * 12) == ["access", "hex"]


def test_private_keys_are_found_however_their_lines_are_broken():
    # The keys are made up for the test.
    der_key = der(0x30, der(2, b"\0") + b"".join(der(2, bytes([k]) * (40 + (k == 8))) for k in range(1, 9)))
    field = lambda b: len(b).to_bytes(4) + b
    ssh_key = b"openssh-key-v1\0" + field(b"none") * 2 + field(b"") + (1).to_bytes(4) + field(b"p" * 51) + field(b"s" * 137)
    for key in (der_key, ssh_key):
        whole = base64.b64encode(key).decode()
        assert whole.endswith("=")
        lines = [whole[k:k + 64] for k in range(0, len(whole), 64)]
        for gap in ("\n", "\r\n", "\\n", "\\r\\n", "\n    ", "\n\t"):
            text = f"-----BEGIN KEY-----{gap}{gap.join(lines)}{gap}-----END KEY-----"
            first, last = text.index(lines[0]), text.index(gap + "-----END")
            assert secret_scan.find_secrets(text) == [("key", first, last)]
        bare = whole.rstrip("=")
        assert secret_scan.find_secrets(f"{bare}\nnext line") == [("key", 0, len(bare))]


def test_long_encoded_texts_take_time_in_proportion():
    # The encoded bytes are random and hold no secret, but many of their lines begin like a key of any length.
    encoded = base64.b64encode(random.Random(6).randbytes(3_000_000)).decode()
    lines = [encoded[k:k + 76] for k in range(0, len(encoded), 76)]
    lines[::9] = ["M" + "IJKLMNOP"[k % 8] + line[2:] for k, line in enumerate(lines[::9])]

    def seconds(text: str) -> float:
        begun = time.process_time()
        assert "key" not in [k for k, _, _ in secret_scan.find_secrets(text)]
        return time.process_time() - begun

    assert seconds("\n".join(lines)) < 40 * max(seconds("\n".join(lines[:len(lines) // 10])), 0.02)


def test_redaction_changes_only_the_findings(spark):
    # The password is made up for the test.
    docs = spark.createDataFrame([(1, "a password: hunter22 b", 99), (2, None, None), (3, "clean", 5)],
                                 "doc_id long, text string, n_chars long")
    assert [tuple(r) for r in secret_scan.redact_secrets(docs).orderBy("doc_id").collect()] == [
        (1, "a [secret] b", 12), (2, None, None), (3, "clean", 5)]


def test_toxicity_finds_held_out_documents(spark):
    words = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu".split()
    rows = []
    for i in range(300):
        text = [words[(i * 7 + k * k) % 12] for k in range(20)]
        if i % 5 == 0:
            text.insert(i % 17, "grumble")
        rows.append((i, " ".join(text), int(i % 5 == 0)))
    rows += [(900, None, None), (901, "", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    examples = toxicity.learn_examples(docs.drop("toxic"), docs.where("doc_id < 200").select("doc_id", "toxic"))
    scores = {r.doc_id: r for r in toxicity.score_toxicity(docs, examples).collect()}
    assert all((scores[i].score >= 0.3) == (i % 5 == 0) for i in range(200, 300))
    assert scores[900].score == scores[901].score < 0.3 and scores[205].evidence


def test_nothing_labelled_gives_no_toxic_documents(spark):
    docs = spark.createDataFrame([(1, "text")], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    assert toxicity.drop_toxic(docs, labels).count() == 1


def test_digest_of_no_ids(spark, tmp_path):
    spark.createDataFrame([(1, None)], "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    row = bpe.encode_documents_job(spark, str(tmp_path)).first()
    assert row.ids_sha256 == row.decoded_sha256 == hashlib.sha256(b"").hexdigest() and row.n_tokens == 0

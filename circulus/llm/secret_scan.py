"""Secrets in documents: patterns, and encoded keys confirmed by their structure.

Patterns find assignments of passwords and tokens, cloud access keys and long
hexadecimal strings.  Beyond these, base64 and hexadecimal candidates are
decoded, and reported only when what they hold parses as a private key or as
the header of a signed token; a long random word is therefore no finding.
"""

from __future__ import annotations

import base64
import binascii
import json
import re
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

ASSIGN = re.compile(r"""((?ai:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
#: Three base64url parts, of which the first begins as the encoded '{"' of a JSON object.
SIGNED = re.compile(r"(?<![A-Za-z0-9_-])(eyJ[A-Za-z0-9_-]+)\.[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+")
#: The first line of encoded bytes that begin as a DER sequence (30) or as "openssh-key-v1", also after an escaped line break.
BASE64_KEY = re.compile(r"(?:(?<![A-Za-z0-9+/])|(?<=\\[nrt]))(?:M[A-P]|b3BlbnNzaC1rZXkt)[A-Za-z0-9+/]{30,}")
#: A further line, after line breaks that are real or escaped as in JSON, with indentation.
NEXT_LINE = re.compile(r"(?:[\x20\t]*(?:\r?\n|(?:\\+r)?\\+n)[\x20\t]*)+([A-Za-z0-9+/]+)")
PADDING = re.compile("={0,2}")
HEX_KEY = re.compile(r"(?<![0-9A-Fa-f])(?:30|6f70656e7373682d6b65792d|6F70656E7373682D6B65792D)[0-9A-Fa-f]{60,}")
#: In the order in which findings at one position are listed.
KINDS = ("assign", "access", "hex", "key", "signed_token")

INTEGER, OCTETS, SEQUENCE = 0x02, 0x04, 0x30


def der_items(data: bytes) -> list[tuple[int, bytes]] | None:
    """Tag and content of the DER items that fill ``data`` exactly; None if they don't."""
    items, at = [], 0
    while at < len(data):
        if at + 2 > len(data):
            return None
        tag, size, at = data[at], data[at + 1], at + 2
        if size >= 0x80:
            width = size - 0x80
            if not 1 <= width <= 4 or at + width > len(data):
                return None
            size, at = int.from_bytes(data[at:at + width]), at + width
        if at + size > len(data):
            return None
        items.append((tag, data[at:at + size]))
        at += size
    return items


def is_private_key(data: bytes) -> bool:
    """Whether the bytes are a private key: PKCS #1, PKCS #8 (also encrypted), SEC 1 or OpenSSH."""
    if data.startswith(b"openssh-key-v1\0"):
        at = 15
        for _ in range(3):  # cipher, key derivation and its options, each with its length
            size = int.from_bytes(data[at:at + 4])
            at += 4 + size
            if at > len(data):
                return False
        return int.from_bytes(data[at:at + 4]) in range(1, 100)
    outer = der_items(data)
    if not outer or len(outer) != 1 or outer[0][0] != SEQUENCE:
        return False
    parts = der_items(outer[0][1])
    if not parts:
        return False
    tags = [t for t, _ in parts]
    if tags == [SEQUENCE, OCTETS]:
        inner = der_items(parts[0][1])
        return bool(inner) and inner[0][0] == 0x06
    if tags[0] != INTEGER or parts[0][1] not in (b"\0", b"\1"):
        return False
    if tags[1:3] == [SEQUENCE, OCTETS]:
        inner = der_items(parts[1][1])
        return bool(inner) and inner[0][0] == 0x06
    return tags[1:2] == [OCTETS] or len(tags) >= 9 and set(tags) == {INTEGER}


def decoded(text: str) -> bytes:
    """The bytes of base64 text of either alphabet, padded or not; empty if it is none."""
    text = re.sub(r"\s", "", text).rstrip("=").translate(str.maketrans("-_", "+/"))
    try:
        return base64.b64decode(text + "=" * (-len(text) % 4), validate=True)
    except binascii.Error:
        return b""


def key_size(data: bytes) -> int:
    """The length that the header of a DER item states, or the fields of an OpenSSH key; more than there is if it is cut."""
    if not data.startswith(b"openssh-key-v1\0"):
        width = max(0, data[1] - 0x80)
        return 2 + width + (int.from_bytes(data[2:2 + width]) if width else data[1])
    at, left = 15, 3  # cipher, key derivation and its options
    while left and at < len(data):
        at, left = at + 4 + int.from_bytes(data[at:at + 4]), left - 1
    left, at = int.from_bytes(data[at:at + 4]) + 1, at + 4  # public keys and the private part
    while left and at < len(data):
        at, left = at + 4 + int.from_bytes(data[at:at + 4]), left - 1
    sealed = re.match(rb"[a-z0-9-]*(?:gcm|poly1305)", data[19:60])
    return at + 16 * bool(sealed) if not left else len(data) + 1


def encoded_key_end(text: str, start: int, end: int) -> int | None:
    """Where the private key ends whose first encoded line is ``start`` to ``end``; None if it is none.

    The key is as long as it states, whatever follows it.  A length that the
    text cannot hold, or that takes more than four bytes, is refused at once.
    """
    packed = text[start:end]
    ends = [(len(packed), end)]
    is_der = packed[0] == "M"
    size = encoded_size(packed[:8]) if is_der else len(text) - start
    if size > len(text) - start or is_der and decoded(packed[:4])[1] > 0x84:
        return None
    while len(packed) < size and (line := NEXT_LINE.match(text, ends[-1][1])):
        packed += line[1]
        ends.append((len(packed), line.end()))
    if not is_der:
        size = min(len(packed), encoded_size(packed[:len(packed) // 4 * 4]))
    if len(packed) < size or not is_private_key(decoded(packed[:size - (size % 4 == 1)])):
        return None
    have, end = next(e for e in ends if e[0] >= size)
    return PADDING.match(text, end - (have - size)).end()


def encoded_size(part: str) -> int:
    """How many base64 characters the key that begins with ``part`` has, without padding."""
    return -(-key_size(decoded(part)) * 4 // 3)


def is_signed_token_header(part: str) -> bool:
    try:
        header = json.loads(decoded(part))
    except (ValueError, RecursionError):
        return False
    return isinstance(header, dict) and isinstance(header.get("alg"), str)


def find_secrets(text: str) -> list[tuple[str, int, int]]:
    """Kind, start and end in code points of every finding, by start, then by kind as listed in KINDS."""
    found = [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [("access", *m.span()) for m in ACCESS.finditer(text)]
    found += [("hex", *m.span()) for m in HEX.finditer(text)]
    found += [("key", m.start(), end) for m in BASE64_KEY.finditer(text) if (end := encoded_key_end(text, *m.span()))]
    found += [("key", *m.span()) for m in HEX_KEY.finditer(text)
              if len(m[0]) % 2 == 0 and is_private_key(bytes.fromhex(m[0]))]
    found += [("signed_token", *m.span()) for m in SIGNED.finditer(text) if is_signed_token_header(m[1])]
    return sorted(found, key=lambda f: (f[1], KINDS.index(f[0]), f[2]))


def scan_secrets(docs: DataFrame) -> DataFrame:
    """doc_id and the findings (kind, start, end) of every whole text.

    Null and empty texts have an empty list; repeated rows stay; other columns are ignored.
    """
    def run(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield pd.DataFrame({"doc_id": frame["doc_id"], "spans": [
                [{"kind": k, "start": a, "end": b} for k, a, b in find_secrets(t or "")] for t in frame["text"]]})

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")) \
        .mapInPandas(run, "doc_id long, spans array<struct<kind: string, start: long, end: long>>")


def redact_secrets(docs: DataFrame, mark: str = "[secret]") -> DataFrame:
    """``docs`` with every finding in ``text`` replaced by ``mark``, and ``n_chars``, if present, counted again.

    Overlapping findings are replaced as one.  Texts without findings, null ones included, stay as they are.
    """
    @F.pandas_udf("string")
    def redacted(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: replace_spans(t, find_secrets(t), mark), na_action="ignore")

    changed = docs.withColumn("text", redacted("text"))
    return changed.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) \
        if "n_chars" in docs.columns else changed


def replace_spans(text: str, spans: list[tuple[str, int, int]], mark: str) -> str:
    parts, at = [], 0
    for _, start, end in spans:
        if start >= at:
            parts += [text[at:start], mark]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def scan_secrets_job(spark: SparkSession, base: str) -> DataFrame:
    """Findings of every document: counts per pattern, their digest, and all spans as ``kind:start:end``."""
    span = "concat_ws(':', s.kind, s.start, s.end)"
    patterns = "s.kind in ('assign', 'access', 'hex')"
    return scan_secrets(spark.read.parquet(f"{base}/documents.parquet")).select(
        "doc_id", *(F.expr(f"cast(size(filter(spans, s -> s.kind = '{k}')) as long)").alias(f"n_{k}") for k in KINDS[:3]),
        F.expr(f"sha2(array_join(transform(filter(spans, s -> {patterns}), s -> {span}), ','), 256)").alias("base_sha256"),
        F.expr(f"array_join(transform(spans, s -> {span}), ',')").alias("spans"))

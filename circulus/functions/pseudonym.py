"""Member pseudonyms.

A pseudonym is a slice of the hex SHA-256 of a secret salt followed by the
decimal member number.  The salt is supplied by the caller and never stored.
A null member number gives a null pseudonym.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .dates import col_

PSEUDONYM_START = 33  # 1-based position of the slice in the 64-character digest
PSEUDONYM_LENGTH = 10


def pseudonym(c, salt: str, length: int = PSEUDONYM_LENGTH) -> Column:
    ident = col_(c).cast("bigint").cast("string")
    digest = F.sha2(F.concat(F.lit(salt), ident), 256)
    return F.substring(digest, PSEUDONYM_START, length)

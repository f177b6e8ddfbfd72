"""Text normalisation for matching typed names against reference lists."""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

from .dates import col_

# Letters with a stroke or without a dot, which have no decomposition.
STROKED = {"Ø": "O", "ø": "o", "Ł": "L", "ł": "l", "Đ": "D", "đ": "d", "Ð": "D", "ð": "d", "Ħ": "H", "ħ": "h",
           "Ŧ": "T", "ŧ": "t", "ı": "i"}
# All Latin letters with diacritics, each with the ASCII letter it is built on.
BASE_LETTERS = STROKED | {chr(c): unicodedata.normalize("NFD", chr(c))[0]
                          for c in (*range(0xC0, 0x250), *range(0x1E00, 0x1F00))
                          if "a" <= unicodedata.normalize("NFD", chr(c))[0].lower() <= "z"}
ACCENTED, ASCII_BASE = "".join(BASE_LETTERS), "".join(BASE_LETTERS.values())
# Ligatures expand to two letters, so they are replaced before the one-to-one map.
LIGATURES = {"Œ": "OE", "œ": "oe", "Æ": "AE", "æ": "ae", "ß": "ss"}


def strip_accents(c) -> Column:
    """Latin letters without accents and ligatures, whether an accent is part of the letter or a mark of its own."""
    out = col_(c)
    for lig, rep in LIGATURES.items():
        out = F.replace(out, F.lit(lig), F.lit(rep))
    return F.regexp_replace(F.translate(out, ACCENTED, ASCII_BASE), r"([A-Za-z])[\x{300}-\x{36F}]+", "$1")


def collapse_spaces(c) -> Column:
    """Trim and turn runs of whitespace into one space."""
    return F.trim(F.regexp_replace(col_(c), r"\s+", " "))


def normalise_text(c) -> Column:
    """Upper-case ASCII text with apostrophes, slashes and space runs as one space."""
    out = strip_accents(F.upper(col_(c)))
    out = F.regexp_replace(out, r"['’/\s]+", " ")
    return F.trim(out)


def town_key(c) -> Column:
    """A typed town as compared with a gazetteer: upper-cased, trimmed, spaces collapsed."""
    return collapse_spaces(F.upper(col_(c)))


def is_blank(c) -> Column:
    """Whether a text is null or holds white space only."""
    c = col_(c)
    return c.isNull() | ~c.rlike(r"[^\s\x{A0}]")


def blank_to_null(c) -> Column:
    return F.when(~is_blank(c), col_(c))

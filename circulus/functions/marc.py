"""UNIMARC records stored as MARCXML, parsed natively with ``from_xml``.

A parsed record is ``struct<leader, controlfield: array<struct<_tag, _VALUE>>,
datafield: array<struct<_tag, _ind1, _ind2, subfield: array<struct<_code, _VALUE>>>>>``.
Values are read with higher-order array functions, so extraction stays in
the JVM and runs inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .dates import col_

MARCXML_SCHEMA = (
    "STRUCT<leader: STRING, controlfield: ARRAY<STRUCT<_tag: STRING, _VALUE: STRING>>, "
    "datafield: ARRAY<STRUCT<_tag: STRING, _ind1: STRING, _ind2: STRING, "
    "subfield: ARRAY<STRUCT<_code: STRING, _VALUE: STRING>>>>>")
SUBFIELD_SEPARATOR = " "
FIELD_SEPARATOR = " ; "


def parse_marcxml(c) -> Column:
    return F.from_xml(col_(c), MARCXML_SCHEMA, {"ignoreSurroundingSpaces": "false",
                                                "mode": "PERMISSIVE"})


def field_values(record, tag: str, codes: str) -> Column:
    """Per occurrence of ``tag``: its ``codes`` subfields joined in selector order.

    Each subfield is tagged with the position of its code in ``codes`` and its
    own position, so one sort gives selector order and, within a code,
    document order; the expression stays the same size however many codes
    are selected.  Empty subfields and occurrences without any selected
    subfield are skipped.
    """
    rec = col_(record)
    fields = F.filter(rec.getField("datafield"), lambda f: f.getField("_tag") == tag)
    selector = F.lit(codes)

    def one(f):
        tagged = F.transform(f.getField("subfield"), lambda s, i: F.struct(
            F.when(F.length(s.getField("_code")) == 1, F.instr(selector, s.getField("_code")))
            .alias("o"), i.alias("i"), s.getField("_VALUE").alias("v")))
        kept = F.filter(tagged, lambda t: (t.getField("o") > 0) & t.getField("v").isNotNull()
                        & (t.getField("v") != ""))
        return F.array_join(F.transform(F.array_sort(kept), lambda t: t.getField("v")),
                            SUBFIELD_SEPARATOR)

    return F.filter(F.transform(fields, one), lambda v: v != "")


def _marc_value_sql(name: str, tag: str, codes: str) -> str:
    """The selector of ``marc_value`` as one SQL expression over record column ``name``."""
    if tag < "010":
        return (f"coalesce(array_join(transform(filter(`{name}`.controlfield, c -> c._tag = '{tag}'), "
                f"c -> c._VALUE), '{FIELD_SEPARATOR}'), '')")
    one = (f"f -> array_join(transform(array_sort(filter(transform(f.subfield, (s, i) -> "
           f"named_struct('o', CASE WHEN length(s._code) = 1 THEN instr('{codes}', s._code) END, "
           f"'i', i, 'v', s._VALUE)), t -> t.o > 0 AND t.v IS NOT NULL AND t.v <> '')), "
           f"t -> t.v), '{SUBFIELD_SEPARATOR}')")
    fields = f"filter(`{name}`.datafield, f -> f._tag = '{tag}')"
    return (f"coalesce(array_join(filter(transform({fields}, {one}), v -> v <> ''), "
            f"'{FIELD_SEPARATOR}'), '')")


def marc_value(record, tag: str, codes: str = "") -> Column:
    """Selector value: control fields whole, data fields joined; absent gives ''.

    Given the record as a column name, the selector is built as one SQL
    expression; given a computed column, from column functions.
    """
    if isinstance(record, str):
        return F.expr(_marc_value_sql(record, tag, codes))
    rec = col_(record)
    if tag < "010":
        vals = F.transform(F.filter(rec.getField("controlfield"),
                                    lambda f: f.getField("_tag") == tag),
                           lambda f: f.getField("_VALUE"))
        return F.coalesce(F.array_join(vals, FIELD_SEPARATOR), F.lit(""))
    return F.coalesce(F.array_join(field_values(rec, tag, codes), FIELD_SEPARATOR), F.lit(""))


def has_subfield_value(record, tag: str, code: str, value: str) -> Column:
    """True when some ``tag`` field has subfield ``code`` equal to ``value``."""
    rec = col_(record)
    return F.coalesce(F.exists(
        rec.getField("datafield"),
        lambda f: (f.getField("_tag") == tag) & F.exists(
            f.getField("subfield"),
            lambda s: (s.getField("_code") == code) & (s.getField("_VALUE") == value))),
        F.lit(False))


def marc_sql_value(tag: str, codes: str, column: str = "metadata") -> str:
    """DuckDB expression extracting the same selector value with regular expressions."""
    def unescape(x):
        return (f"replace(replace(replace(replace(replace({x}, '&lt;', '<'), '&gt;', '>'), "
                f"'&quot;', '\"'), '&apos;', ''''), '&amp;', '&')")
    per_code = ", ".join(
        f"regexp_extract_all(f, '<subfield code=\"{c}\">(.*?)</subfield>', 1)" for c in codes)
    parts = f"list_concat({per_code})" if len(codes) > 1 else per_code
    field = f"array_to_string(list_filter(list_transform({parts}, lambda v: {unescape('v')}), lambda v: v <> ''), ' ')"
    fields = (f"list_filter(list_transform(regexp_extract_all({column}, "
              f"'<datafield tag=\"{tag}\"[^>]*>(.*?)</datafield>', 1), lambda f: {field}), lambda v: v <> '')")
    return f"coalesce(array_to_string({fields}, ' ; '), '')"


# Record type (leader position 7) and bibliographic level (position 8) labels.
RECORD_TYPES = {"a": "texte", "b": "manuscrit", "c": "partition", "d": "partition manuscrite",
                "e": "carte", "f": "carte manuscrite", "g": "video", "i": "son - non musical",
                "j": "son - musique", "k": "image, dessin", "l": "ressource électronique",
                "m": "multimedia", "r": "objet"}
BIB_LEVELS = {"a": "analytique", "i": "ressource intégratrice", "m": "monographie",
              "s": "périodique", "c": "collection"}
# Physical format codes of field 099$t and their labels.
FORMAT_LABELS = {"AP": "périodique - article", "CA": "carte routière", "CR": "cd-rom",
                 "DC": "disque compact", "DG": "disque gomme-laque", "DV": "disque microsillon",
                 "IC": "document iconographique", "JE": "jeu", "K7": "cassette audio",
                 "LG": "livre en gros caractères", "LI": "livre", "LN": "livre numérique",
                 "LS": "livre audio", "ML": "méthode de langue", "MT": "matériel",
                 "PA": "partition", "PE": "périodique", "VD": "dvd", "VI": "vhs, umatic ou film"}
# Responsibility fields in the order they are read; subject fields; fields carrying authority links.
RESPONSIBILITY_SELECTORS = ["700ab", "710ab", "701ab", "711ab", "702ab", "712ab"]
SUBJECT_SELECTORS = [f"{tag}abcdefghijklmnopqrstuvwxyz"
                     for tag in ("600", "601", "602", "604", "605", "606", "607", "608", "609")]
LINK_TAGS = [str(t) for t in [*range(600, 610), *range(700, 704), *range(710, 714)]]
ITEM_TAG = "995"


def marc_values(record, selectors) -> Column:
    """Several selectors (tag + subfield codes) read in order and joined with ' ; '."""
    parts = [marc_value(record, s[:3], s[3:]) for s in selectors]
    return F.array_join(F.filter(F.array(*parts), lambda v: v != ""), FIELD_SEPARATOR)


def first_of(*values: Column) -> Column:
    """The first non-empty value, else ''."""
    return F.coalesce(*[F.nullif(v, F.lit("")) for v in values], F.lit(""))


def _label(code: Column, labels: dict[str, str]) -> Column:
    mapping = F.create_map(*[F.lit(x) for kv in labels.items() for x in kv])
    return F.coalesce(F.element_at(mapping, code), code)


def _subfields_of(record, tags, code: str) -> Column:
    rec = col_(record)
    fields = F.filter(rec.getField("datafield"), lambda f: f.getField("_tag").isin(*tags))
    values = F.flatten(F.transform(fields, lambda f: F.transform(
        F.filter(f.getField("subfield"), lambda s: s.getField("_code") == code),
        lambda s: s.getField("_VALUE"))))
    return F.array_join(F.filter(values, lambda v: v.isNotNull() & (v != "")), ";")


def marc_describe(record, heritage_codes=()) -> dict[str, Column]:
    """Descriptive columns of a parsed record (MARCXML or ISO 2709 alike).

    The publication date is characters 10-13 of 100$a, else 214$d, 210$d or
    219$d; publisher and place fall back the same way.  The responsibility
    falls back to 200$f when no author field is present.  ``heritage`` is true
    when a copy field (995) carries one of ``heritage_codes`` in $h.
    """
    rec = col_(record)
    leader = rec.getField("leader")
    date_100 = F.substring(marc_value(record, "100", "a"), 10, 4)
    items = F.filter(rec.getField("datafield"), lambda f: f.getField("_tag") == ITEM_TAG)
    copy_codes = F.flatten(F.transform(items, lambda f: F.transform(
        F.filter(f.getField("subfield"), lambda s: s.getField("_code") == "h"),
        lambda s: s.getField("_VALUE"))))
    return {
        "record_type": _label(F.substring(leader, 7, 1), RECORD_TYPES),
        "bib_level": _label(F.substring(leader, 8, 1), BIB_LEVELS),
        "record_id": marc_value(record, "001"),
        "isbn": marc_value(record, "010", "a"),
        "ark": marc_value(record, "033", "a"),
        "ean": marc_value(record, "073", "a"),
        "format": _label(marc_value(record, "099", "t"), FORMAT_LABELS),
        "title": marc_value(record, "200", "a"),
        "full_title": marc_value(record, "200", "ae"),
        "key_title": first_of(marc_value(record, "530", "a"), marc_value(record, "200", "ae")),
        "part_title": first_of(marc_value(record, "464", "t"), marc_value(record, "200", "ae")),
        "volume": first_of(marc_value(record, "200", "h"), marc_value(record, "461", "v")),
        "series": F.coalesce(F.array_join(F.array_distinct(F.concat(
            field_values(record, "410", "t"), field_values(record, "225", "a"))), FIELD_SEPARATOR), F.lit("")),
        "responsibility": first_of(marc_values(record, RESPONSIBILITY_SELECTORS),
                                   marc_value(record, "200", "f")),
        "subjects": marc_values(record, SUBJECT_SELECTORS),
        "date": first_of(date_100, marc_value(record, "214", "d"), marc_value(record, "210", "d"),
                         marc_value(record, "219", "d")),
        "publisher": first_of(marc_value(record, "214", "c"), marc_value(record, "210", "c"),
                              marc_value(record, "219", "c")),
        "place": first_of(marc_value(record, "214", "a"), marc_value(record, "210", "a"),
                          marc_value(record, "219", "a")),
        "agency": marc_value(record, "801", "b"),
        "heritage": F.exists(copy_codes, lambda c: c.isin(*heritage_codes))
        if heritage_codes else F.lit(False),
        "copies": F.size(items),
        "authority_links": _subfields_of(rec, LINK_TAGS, "3"),
        "local_links": _subfields_of(rec, LINK_TAGS, "9"),
    }

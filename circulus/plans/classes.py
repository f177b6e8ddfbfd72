"""Classes of copies by a table of rules that staff keep."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from ..operators.classify import Rule, classify
from ..sources.tables import Tables

#: Audience, access and heritage of copies.
COPY_RULES = [
    Rule(1, "public", "adultes"),
    Rule(2, "public", "enfants", "ccode", "starts", "J"),
    Rule(3, "public", "enfants", "ccode", "equals", "P17"),
    Rule(3, "public", "enfants", "location", "equals", "MED2A"),
    *[Rule(4, "public", "enfants", "itemtype", "equals", kind) for kind in ("LIJ", "JEU")],
    *[Rule(4, "public", "enfants", "location", "starts", place) for place in ("MED2", "BUS")],
    Rule(5, "accès", "indirect"),
    *[Rule(6, "accès", "direct", "location", "equals", place)
      for place in ("BUS1A", "MED0B", "MED0C", "MED1A", "MED2A", "MED2B", "MED3A", "MED3B")],
    *[Rule(7, "accès", "indisponible", "notforloan", "equals", status) for status in ("-1", "-2", "5")],
    *[Rule(8, "fonds", "régional", "itemcallnumber", "starts_any_case", number) for number in ("944", "FR 944", "R REG")],
    Rule(9, "fonds", "patrimoine", "location", "equals", "MED4A"),
    *[Rule(9, "fonds", "patrimoine", "itemtype", "equals", kind) for kind in ("LI", "REV", "PART")],
]


def classify_copies(copies: DataFrame, biblio: DataFrame, rules: Sequence[Rule] = COPY_RULES) -> DataFrame:
    """One row per copy and scheme, with the class, the deciding rule and how many rules fit."""
    fields = copies.join(biblio.select("biblionumber", "itemtype"), "biblionumber", "left")
    return classify(fields, rules, ["itemnumber"])


def copy_classification_job(spark: SparkSession, base: str, rules: Sequence[Rule] = COPY_RULES) -> DataFrame:
    t = Tables(spark, base)
    return classify_copies(t.copies, t.biblio, rules)


COPY_CLASSIFICATION_SQL = """
WITH c AS (SELECT c.*, b.itemtype FROM copies c LEFT JOIN biblio b USING (biblionumber)),
f AS (
  SELECT itemnumber, 'public' AS scheme, 'adultes' AS class, 1 AS rule_id, true AS fits FROM c
  UNION ALL SELECT itemnumber, 'public', 'enfants', 2, ccode LIKE 'J%' FROM c
  UNION ALL SELECT itemnumber, 'public', 'enfants', 3, ccode = 'P17' AND location = 'MED2A' FROM c
  UNION ALL SELECT itemnumber, 'public', 'enfants', 4, itemtype IN ('LIJ', 'JEU') AND (location LIKE 'MED2%' OR location LIKE 'BUS%') FROM c
  UNION ALL SELECT itemnumber, 'accès', 'indirect', 5, true FROM c
  UNION ALL SELECT itemnumber, 'accès', 'direct', 6,
    location IN ('BUS1A', 'MED0B', 'MED0C', 'MED1A', 'MED2A', 'MED2B', 'MED3A', 'MED3B') FROM c
  UNION ALL SELECT itemnumber, 'accès', 'indisponible', 7, notforloan IN (-1, -2, 5) FROM c
  UNION ALL SELECT itemnumber, 'fonds', 'régional', 8, regexp_matches(itemcallnumber, '^(944|FR 944|R REG)', 'i') FROM c
  UNION ALL SELECT itemnumber, 'fonds', 'patrimoine', 9, location = 'MED4A' AND itemtype IN ('LI', 'REV', 'PART') FROM c)
SELECT itemnumber, scheme, arg_max(class, rule_id) FILTER (WHERE fits) AS class, max(rule_id) FILTER (WHERE fits) AS rule_id,
  count(*) FILTER (WHERE fits) AS fitting
FROM f GROUP BY itemnumber, scheme
"""

"""Record matching: typed towns against the town list, addresses against a street
register, and old loan histories against the warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import ACCENTED, ASCII_BASE, LIGATURES
from ..operators.similarity import nearest_text
from ..sources.tables import Tables
from .members import TOWNS


def town_nearest_match(borrowers: DataFrame, spark: SparkSession, towns=TOWNS) -> DataFrame:
    """Most similar known town for each distinct typed town (trigram TF-IDF cosine)."""
    reference = spark.createDataFrame(list(enumerate(towns)), "ord long, text string")
    queries = borrowers.where(F.col("city").isNotNull()).select(F.col("city").alias("text"))
    return nearest_text(queries, reference).select(
        F.col("query").alias("city"), F.col("match").alias("town"), "score")


def town_nearest_match_job(spark: SparkSession, base: str, towns=TOWNS) -> DataFrame:
    return town_nearest_match(Tables(spark, base).borrowers, spark, towns)


def _norm_sql(x: str) -> str:
    out = f"upper({x})"
    for lig, rep in LIGATURES.items():
        out = f"replace({out}, '{lig}', '{rep}')"
    return f"translate({out}, '{ACCENTED}', '{ASCII_BASE}')"


def _town_match_sql() -> str:
    towns = ", ".join(f"({i}, '{t}')" for i, t in enumerate(TOWNS))
    return f"""
WITH ref AS (SELECT * FROM (VALUES {towns}) t(ord, doc)),
docs AS (SELECT 'q' AS side, city AS doc, NULL AS ord FROM (SELECT DISTINCT city FROM borrowers
         WHERE city IS NOT NULL) UNION ALL SELECT 'r', doc, ord FROM ref),
words AS (SELECT side, doc, ord, ' ' || w || ' ' AS w FROM (
            SELECT side, doc, ord, unnest(string_split_regex({_norm_sql('doc')}, '\\s+')) AS w FROM docs)
          WHERE w <> ''),
grams AS (SELECT side, doc, ord, substr(w, i, 3) AS g FROM words, generate_series(1, length(w) - 2) s(i)),
tf AS (SELECT side, doc, ord, g, count(*) AS tf FROM grams GROUP BY ALL),
dfq AS (SELECT g, count(*) AS df FROM tf GROUP BY g),
n AS (SELECT count(*) AS n FROM docs),
wt AS (SELECT tf.*, tf * (ln((1 + n.n) / (1 + dfq.df)) + 1) AS w FROM tf JOIN dfq USING (g), n),
un AS (SELECT *, w / sqrt(sum(w * w) OVER (PARTITION BY side, doc, ord)) AS u FROM wt),
pairs AS (SELECT q.doc AS city, r.doc AS town, r.ord, sum(q.u * r.u) AS score
          FROM un q JOIN un r ON q.g = r.g AND q.side = 'q' AND r.side = 'r' GROUP BY 1, 2, 3),
best AS (SELECT city, arg_max(town, (score, -ord)) AS town, max(score) AS score FROM pairs GROUP BY city)
SELECT d.city, best.town, coalesce(best.score, 0.0) AS score
FROM (SELECT DISTINCT city FROM borrowers WHERE city IS NOT NULL) d LEFT JOIN best USING (city)
"""


TOWN_NEAREST_MATCH_SQL = _town_match_sql()

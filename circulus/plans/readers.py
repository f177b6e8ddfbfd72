"""Titles that the same people read, as suggestions for the online catalogue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..sources.sinks import stage
from ..sources.tables import Tables
from .members import is_institution

PAIRS_PER_TASK = 2_000_000


def title_readers(loans: DataFrame, copies: DataFrame, borrowers: DataFrame) -> DataFrame:
    """Distinct (biblionumber, borrowernumber) of people who ever borrowed a copy of a title.

    Loans are reduced to distinct members and copies before the joins.
    """
    people = borrowers.where(~is_institution()).select("borrowernumber")
    titles = copies.select("itemnumber", "biblionumber")
    return loans.where("borrowernumber is not null and itemnumber is not null").select("borrowernumber", "itemnumber").distinct() \
        .join(people, "borrowernumber", "left_semi").join(titles, "itemnumber").select("biblionumber", "borrowernumber").distinct()


def titles_read_together(readers: DataFrame, k: int = 10, min_common: int = 3) -> DataFrame:
    """The ``k`` titles nearest to each title by shared readers over all readers of the two.

    Titles with fewer than ``min_common`` readers cannot take part and leave
    before any pairs are made.  Pairs are made per person, so their number is
    bounded by what one person can read.  Each belongs to the title with fewer
    readers, which receives the person's other titles as one list.
    """
    sizes = readers.groupBy("biblionumber").agg(F.count("*").alias("n")).where(F.col("n") >= min_common)
    read, _ = stage(readers.sparkSession, readers.join(sizes, "biblionumber"), "readers")
    shelves = read.groupBy("borrowernumber").agg(F.array_sort(F.collect_list(F.struct("n", "biblionumber"))).alias("titles"))
    pairs_made = read.groupBy("borrowernumber").count().agg(F.sum(F.expr("count * (count - 1) div 2"))).first()[0] or 0
    lists = shelves.select(F.col("titles.biblionumber").alias("ids"), F.posexplode("titles").alias("at", "title")) \
        .where(F.col("at") + 1 < F.size("ids")) \
        .select("title.biblionumber", "title.n", F.slice("ids", F.col("at") + 2, F.size("ids")).alias("others"))
    pairs = lists.repartition(1 + pairs_made // PAIRS_PER_TASK, "biblionumber") \
        .select("biblionumber", "n", F.explode("others").alias("other")) \
        .groupBy("biblionumber", "n", "other").agg(F.count("*").alias("common")).where(F.col("common") >= min_common) \
        .join(read.select(F.col("biblionumber").alias("other"), F.col("n").alias("other_n")).distinct(), "other")
    score = F.col("common") / (F.col("n") + F.col("other_n") - F.col("common"))
    ends = F.array(F.struct(F.col("biblionumber").alias("a"), F.col("other").alias("b")),
                   F.struct(F.col("other").alias("a"), F.col("biblionumber").alias("b")))
    both = pairs.select("common", score.alias("score"), F.inline(ends))
    best = Window.partitionBy("a").orderBy(F.desc("score"), F.desc("common"), "b")
    return both.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k) \
        .select(F.col("a").alias("biblionumber"), "rank", F.col("b").alias("also_biblionumber"), "common", "score")


def titles_read_together_job(spark: SparkSession, base: str, k: int = 10, min_common: int = 3) -> DataFrame:
    t = Tables(spark, base)
    return titles_read_together(title_readers(t.loans(), t.copies, t.borrowers), k, min_common)


TITLES_READ_TOGETHER_SQL = """
WITH r AS (SELECT DISTINCT c.biblionumber AS t, l.borrowernumber AS m
  FROM (SELECT * FROM old_issues UNION ALL SELECT * FROM issues) l JOIN copies c USING (itemnumber) JOIN borrowers b USING (borrowernumber)
  WHERE b.categorycode NOT IN ('ECOL', 'CLAS', 'COLS')),
n AS (SELECT t, count(*) AS n FROM r GROUP BY t),
p AS (SELECT x.t AS a, y.t AS b, count(*) AS common FROM r x JOIN r y ON x.m = y.m AND x.t <> y.t GROUP BY ALL HAVING count(*) >= 3),
s AS (SELECT a, b, common, common / (na.n + nb.n - common) AS score FROM p JOIN n na ON na.t = a JOIN n nb ON nb.t = b)
SELECT a AS biblionumber, row_number() OVER (PARTITION BY a ORDER BY score DESC, common DESC, b) AS rank, b AS also_biblionumber,
  common, score FROM s QUALIFY rank <= 10
"""

"""Rule-based quality verdicts, as column expressions only.

A table of thresholds is compiled into one projection: each rule is the ratio
of two text measures with its bounds.  Everything runs inside the scan, so
there is no shuffle and no user function.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Frequent words of English, German, French and Spanish.
STOP_WORDS = (
    "the of and to in is that for with was on as are by be this it at from or an "
    "der die das und zu ist nicht ein mit auf den sich des dem eine im "
    "le la les de et un une est pour dans que pas sur par du en "
    "el los las y que del con una por para se no es al lo"
).split()


class Rule(NamedTuple):
    """Texts fail where measure / per lies outside least and most; a null bound is open."""

    name: str
    measure: str
    per: str
    least: float | None
    most: float | None


RULES = (
    Rule("word_length", "word_chars", "n_words", 2, 20),
    Rule("symbols", "n_symbols", "n_words", None, 0.25),
    Rule("stop_words", "n_stop_words", "n_words", 0.02, None),
    Rule("repeated_lines", "n_dup_lines", "n_lines", None, 0.3),
    Rule("bulleted_lines", "n_bullet_lines", "n_lines", None, 0.9),
)

SPACE = r"[\\x20\\x09-\\x0D]"

# Lines and words of a text.  Later expressions read these arrays as columns,
# so that each is split once.
ARRAYS = {
    "words": f"filter(split(text, '{SPACE}+'), w -> w <> '')",
    "lines": f"filter(split(text, '\\n'), l -> l rlike '[^\\\\x20\\\\x09-\\\\x0D]')",
}

# Three-word windows by hash, with their positions; equal ones stand side by side.
WINDOWS = """array_sort(transform(if(size(words) > 2, sequence(0, size(words) - 3), array()),
    i -> struct(xxhash64(words[i], words[i + 1], words[i + 2]) as h, i as i)))"""

MEASURES = {
    "n_words": "size(words)",
    "word_chars": "char_length(array_join(words, ''))",
    "n_symbols": "char_length(text) - char_length(regexp_replace(text, '[#*$%&|<>]+', ''))",
    "n_lines": "size(lines)",
    "n_dup_lines": "size(lines) - size(array_distinct(lines))",
    "n_bullet_lines": "size(filter(lines, l -> l rlike '^ *[-*•]'))",
    "n_stop_words": "size(filter(words, w -> lower(w) in ({stop_words})))",
    "n_repeat_words": """size(array_distinct(flatten(transform(
        filter(windows, (w, k) -> coalesce(w.h = get(windows, k - 1).h, false) or coalesce(w.h = get(windows, k + 1).h, false)),
        w -> array(w.i, w.i + 1, w.i + 2)))))""",
}


def rule_failed(rule: Rule) -> Column:
    """Whether a row with the measures as columns breaks the rule; compares products, so 0 / 0 passes."""
    value, per = F.col(rule.measure), F.col(rule.per)
    failed = F.lit(False)
    if rule.least is not None:
        failed |= value < per * rule.least
    if rule.most is not None:
        failed |= value > per * rule.most
    return failed


def judge_quality(docs: DataFrame, rules: tuple[Rule, ...] = RULES, stop_words: list[str] = STOP_WORDS,
                  min_words: int = 50, max_repeat_percent: int = 50) -> DataFrame:
    """Measures and verdict for every whole text.

    ``base_failed``: fewer than ``min_words`` words, or over
    ``max_repeat_percent`` of them in three-word windows that the text holds
    twice or more.  ``failed_rules`` names the broken rules; ``kept`` is true
    when nothing failed.  Null, empty and blank texts have no words and fail.
    Repeated rows stay; other columns are ignored.
    """
    listed = ", ".join("'" + w.replace("\\", "\\\\").replace("'", "\\'") + "'" for w in stop_words)
    split = docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")) \
        .select("doc_id", "text", *(F.expr(e).alias(n) for n, e in ARRAYS.items()))
    measured = split.select("*", F.expr(WINDOWS).alias("windows")).select(
        "doc_id", *(F.expr(e.replace("{stop_words}", listed)).cast("long").alias(n) for n, e in MEASURES.items()))
    base = (F.col("n_words") < min_words) | (F.col("n_repeat_words") * 100 > F.col("n_words") * max_repeat_percent)
    failed = F.array_compact(F.array(*(F.when(rule_failed(r), F.lit(r.name)) for r in rules)))
    return measured.select("*", base.alias("base_failed"), failed.alias("failed_rules")) \
        .withColumn("kept", ~F.col("base_failed") & (F.size("failed_rules") == 0))


def judge_quality_job(spark: SparkSession, base: str) -> DataFrame:
    """Quality measures and verdict of every document."""
    return judge_quality(spark.read.parquet(f"{base}/documents.parquet")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "failed_rules")

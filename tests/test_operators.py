import datetime as dt
import math
import random

import pytest

from circulus.operators.relate import flag_exists, latest_snapshot, missing_rows, open_on_dates
from circulus.functions.lenient import whole_number
from circulus.functions.text import normalise_text
from circulus.operators.classify import Rule, classify, rule_problems


def test_open_on_dates(spark):
    df = spark.createDataFrame(
        [(1, dt.datetime(2025, 1, 10, 9), dt.datetime(2025, 2, 20, 9)),
         (2, dt.datetime(2025, 2, 15, 9), None), (3, dt.datetime(2025, 2, 15, 9), dt.datetime(2025, 2, 15, 10))],
        "id int, s timestamp_ntz, e timestamp_ntz")
    got = sorted((r.id, r.on_date.day, r.on_date.month)
                 for r in open_on_dates(df, ["2025-01-15", "2025-02-15"], "s", "e").collect())
    assert got == [(1, 15, 1), (1, 15, 2), (3, 15, 2)]


def test_latest_snapshot(spark):
    df = spark.createDataFrame(
        [(1, dt.datetime(2024, 12, 31)), (2, dt.datetime(2025, 6, 30)), (3, dt.datetime(2025, 6, 30)),
         (4, dt.datetime(2024, 5, 1))], "id int, at timestamp_ntz")
    assert sorted(r.id for r in latest_snapshot(df, "at").collect()) == [2, 3]
    assert sorted(r.id for r in latest_snapshot(df, "at", "year").collect()) == [1, 2, 3]


def test_flag_exists_and_missing_rows(spark):
    left = spark.createDataFrame([(1, "a"), (2, "b"), (None, "c")], "k int, v string")
    right = spark.createDataFrame([(1,), (1,), (None,)], "k int")
    flagged = sorted((r.v, r.hit) for r in flag_exists(left, right, ["k"], "hit").collect())
    assert flagged == [("a", True), ("b", False), ("c", False)]
    assert [r.v for r in missing_rows(left, right, ["k"]).collect()] == ["b"]


def test_decode_keeps_rows(spark):
    from circulus.operators.relate import decode
    facts = spark.createDataFrame([(1, "A"), (2, "B"), (3, None)], "id int, code string")
    dim = spark.createDataFrame([("A", "alpha", "x"), ("A", "aleph", "y"), ("C", "gamma", "z")],
                                "code string, lib string, other string")
    got = sorted((r.id, r.code_lib) for r in decode(facts, "code", dim, "code", ["lib"], "code_").collect())
    assert got == [(1, "aleph"), (2, None), (3, None)]


def test_the_last_fitting_rule_wins(spark):
    rules = [Rule(1, "s", "first"), Rule(2, "s", "second", "code", "starts", "A"), Rule(3, "s", "third", "code", "equals", "AB"),
             Rule(3, "s", "third", "code", "equals", "C"), Rule(3, "s", "third", "n", "equals", "-1"), Rule(4, "t", "only", "code", "starts_any_case", "ab")]
    df = spark.createDataFrame([(1, "AB", -1), (2, "AB", None), (3, "C", -1), (4, None, -1), (5, "ab", 0)], "id int, code string, n int")
    rows = {(r.id, r.scheme): (r["class"], r.rule_id, r.fitting) for r in classify(df, rules, ["id"]).collect()}
    assert [rows[i, "s"] for i in range(1, 6)] == [("third", 3, 3), ("second", 2, 2), ("third", 3, 2), ("first", 1, 1), ("first", 1, 1)]
    assert [rows[i, "t"] for i in range(1, 6)] == [("only", 4, 1), ("only", 4, 1), (None, None, 0), (None, None, 0), ("only", 4, 1)]
    faulty = [Rule(7, "s", "x", "colour", "equals", "red"), Rule(8, "s", "x", "code", "sounds_like", "A"), Rule(9, "s", "x", "code", "equals")]
    assert rule_problems(faulty, df.columns) == [(7, "unknown field colour"), (8, "unknown test sounds_like"), (9, "no value")]
    with pytest.raises(ValueError, match="rule 7: unknown field colour"):
        classify(df, faulty, ["id"])


def test_separate_accent_marks_and_strict_numbers(spark):
    row = spark.createDataFrame([("Cafe\u0301 d\u2019E\u0302tre", "e\u0301\u0323\u00e9\u0301", "\u03b1\u0301")], "a string, b string, c string").select(
        normalise_text("a").alias("a"), normalise_text("b").alias("b"), normalise_text("c").alias("c")).first()
    assert tuple(row) == ("CAFE D ETRE", "EE", "\u0391\u0301")
    texts = ["12", " 12.0 ", "-3", "+4.", "12d", "12f", "12.5", "1e3", "NaN", "", None, "1 2", "99999999999"]
    got = [r[0] for r in spark.createDataFrame([(t,) for t in texts], "t string").select(whole_number("t")).collect()]
    assert got == [12, 12, -3, 4] + [None] * 9


@pytest.mark.parametrize("n, unit, cutoff", [
    (10, "days", dt.date(2025, 2, 18)), (1, "months", dt.date(2025, 1, 28)), (1, "years", dt.date(2024, 2, 28)),
    (1, "sunday_weeks", dt.date(2025, 2, 23)), (3, "sunday_weeks", dt.date(2025, 2, 9))])
def test_older_than_compares_dates_and_timestamps(spark, n, unit, cutoff):
    from circulus.functions.dates import older_than
    before = cutoff - dt.timedelta(days=1)
    rows = spark.createDataFrame([(before, dt.datetime(before.year, before.month, before.day, 23, 59)),
                                  (cutoff, dt.datetime(cutoff.year, cutoff.month, cutoff.day)), (None, None)],
                                 "day date, at timestamp_ntz")
    got = rows.select(older_than("day", "2025-02-28", n, unit), older_than("at", "2025-02-28", n, unit)).collect()
    assert [tuple(r) for r in got] == [(True, True), (False, False), (None, None)]

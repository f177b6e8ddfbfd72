import pytest

from circulus.plans import readers as R
from oracle import assert_same


@pytest.mark.parametrize("which", ["small_dir", "mid_dir", "odd_dir"])
def test_matches_its_statement(spark, request, which):
    base = request.getfixturevalue(which)
    assert_same(R.titles_read_together_job(spark, base), R.TITLES_READ_TOGETHER_SQL, base)


def test_nearest_titles_of_a_few_readers(spark):
    read = {1: "abc", 2: "abcd", 3: "ab", 4: "cd", 5: "d"}  # titles and their made-up readers
    rows = spark.createDataFrame([(t, ord(m)) for t, people in read.items() for m in people], "biblionumber long, borrowernumber long")
    found = {(r.biblionumber, r.rank): (r.also_biblionumber, r.common, r.score) for r in R.titles_read_together(rows, 2, 2).collect()}
    assert found == {(1, 1): (2, 3, 0.75), (1, 2): (3, 2, 2 / 3), (2, 1): (1, 3, 0.75), (2, 2): (3, 2, 0.5),
                     (3, 1): (1, 2, 2 / 3), (3, 2): (2, 2, 0.5), (4, 1): (2, 2, 0.5)}


def test_pairs_of_titles_are_spread_over_tasks_as_lists(spark, monkeypatch):
    monkeypatch.setattr(R, "PAIRS_PER_TASK", 50)
    rows = spark.range(400).selectExpr("id % 20 as biblionumber", "id div 20 as borrowernumber")  # 20 people read 20 titles each
    found = R.titles_read_together(rows, 2)
    assert {(r.biblionumber, r.rank, r.also_biblionumber, r.common, r.score) for r in found.collect()} == {
        (a, i + 1, b, 20, 1.0) for a in range(20) for i, b in enumerate([b for b in range(3) if b != a][:2])}
    assert "explode(others" in found._jdf.queryExecution().toString()  # after the shuffle, not before

from circulus.plans.exports import delimited_round_trip, \
    DELIMITED_ROUND_TRIP_SQL, delimited_round_trip_job
from circulus.sources.tables import Tables
from oracle import assert_same

import pytest
from pyspark.sql import types as T


def _rows(df):
    return sorted(df.collect(), key=lambda r: tuple((x is None, str(x)) for x in r))


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_round_trip_matches_table(spark, request, which):
    base = request.getfixturevalue(which)
    assert_same(delimited_round_trip_job(spark, base), DELIMITED_ROUND_TRIP_SQL, base)


def test_round_trip_keeps_every_column_and_odd_text(spark, tmp_path, small_dir):
    borrowers = Tables(spark, small_dir).borrowers
    # Made-up awkward values for the test: separators, quotes, line breaks, padding.
    odd = spark.createDataFrame(
        [(10**12, "a;b", ' "quoted" ', "line\nbreak", ""), (10**12 + 1, None, "", "  ", None)],
        "borrowernumber long, cardnumber string, city string, address string, surname string")
    full = borrowers.unionByName(odd, allowMissingColumns=True)
    back = delimited_round_trip(spark, full, str(tmp_path / "x"))
    assert _rows(back) == _rows(full)

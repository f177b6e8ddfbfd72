import pytest

from circulus.plans import summary as R
from oracle import assert_same


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_annual_summary_matches_oracle(spark, request, which):
    base = request.getfixturevalue(which)
    assert_same(R.annual_summary_job(spark, base), R.ANNUAL_SUMMARY_SQL, base)


def test_annual_mix_shares(spark, small_dir):
    from pyspark.sql import functions as F
    from circulus.plans.summary import annual_mix_job
    out = annual_mix_job(spark, small_dir).cache()
    mixes = {r.mix: (r.n, r.s) for r in out.groupBy("mix").agg(
        F.sum("count").alias("n"), F.sum("share").alias("s")).collect()}
    assert set(mixes) == {"members_by_age_band", "members_by_sex_code", "members_by_residence",
                          "loans_by_site", "loans_by_class"}
    assert all(abs(s - 100.0) < 1e-6 for _, s in mixes.values())
    assert len({n for m, (n, _) in mixes.items() if m.startswith("members")}) == 1
    assert mixes["loans_by_site"][0] == mixes["loans_by_class"][0]

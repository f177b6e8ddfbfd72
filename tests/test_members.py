import pytest

from circulus.plans import members as M
from oracle import assert_same

CASES = [
    (M.member_codes_job, M.MEMBER_CODES_SQL),
    (M.member_attribute_pivot_job, M.MEMBER_ATTRIBUTE_PIVOT_SQL),
    (M.pseudonym_collisions_job, M.PSEUDONYM_COLLISIONS_SQL),
    (M.member_profile_job, M.MEMBER_PROFILE_SQL),
    (M.service_mix_job, M.SERVICE_MIX_SQL),
    (M.visit_frequency_job, M.VISIT_FREQUENCY_SQL),
    (M.site_circulation_job, M.SITE_CIRCULATION_SQL),
    (M.hold_usage_job, M.HOLD_USAGE_SQL),
    (M.overdue_ageing_job, M.OVERDUE_AGEING_SQL),
    (M.loan_duration_job, M.LOAN_DURATION_SQL),
    (M.loans_held_job, M.LOANS_HELD_SQL),
    (M.member_open_data_job, M.MEMBER_OPEN_DATA_SQL),
    (M.survey_members_job, M.SURVEY_MEMBERS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_matches_oracle(spark, request, job, sql, which):
    base = request.getfixturevalue(which)
    assert_same(job(spark, base), sql, base)


def test_short_pseudonyms_collide(spark, small_dir):
    # With 2 hex characters, 256 values cannot keep hundreds of members apart.
    out = M.pseudonym_collisions_job(spark, small_dir, length=2)
    assert out.count() > 0
    assert out.where("n < 2").count() == 0


def test_cohort_return_counts_every_member_once_per_group(spark, small_dir):
    from pyspark.sql import functions as F
    from circulus.plans.members import cohort_return_job
    out = cohort_return_job(spark, small_dir).cache()
    members = spark.read.parquet(f"{small_dir}/borrowers.parquet").count()
    whole = out.where((F.col("group") == "all") & F.col("tenure").isNull())
    assert whole.agg(F.sum("members")).first()[0] == members
    split = out.where((F.col("group") == "all") & F.col("tenure").isNotNull())
    assert split.agg(F.sum("members")).first()[0] == members
    shares = out.groupBy("group", "tenure").agg(F.sum("share").alias("s")).collect()
    assert all(abs(r.s - 100.0) < 1e-6 for r in shares)
    assert {r.visits for r in out.collect()} <= {"0", "1", "2", "3", "more than 3"}


def test_member_geography(spark):
    from circulus.plans.members import member_geography
    # Made-up typed towns and census codes.
    rows = [("  valbrune ", "591230101"), ("St Aubin les Pres", "621230101"),
            ("SAINT-AUBIN-LES-PRES", None), ("Grandpre  le bas", "591230102"), ("Paris", "751010101"),
            (None, None)]
    df = spark.createDataFrame(rows, "city string, altcontactcountry string")
    out = member_geography(df, neighbours=["VALBRUNE", "SAINT-AUBIN-LES-PRES"],
                           library_towns=["VALBRUNE"]).collect()
    got = [(r.town, r.library_town, r.neighbour, r.resident, r.iris) for r in out]
    assert got == [("VALBRUNE", "ville_bm", "limitrophe", True, "591230101"),
                   ("SAINT-AUBIN-LES-PRES", "non", "limitrophe", False, None),
                   ("SAINT-AUBIN-LES-PRES", "non", "limitrophe", False, None),
                   ("GRANDPRÉ-LE-BAS", "non", "non", False, "591230102"),
                   ("AUTRE", "NP", "non", False, None),
                   (None, "NP", "non", False, None)]


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_cohort_and_sunday_match_oracle(spark, request, which):
    from circulus.plans import members as M
    from oracle import assert_same
    base = request.getfixturevalue(which)
    assert_same(M.cohort_return_job(spark, base), M.COHORT_RETURN_SQL, base)
    assert_same(M.sunday_audience_job(spark, base), M.SUNDAY_AUDIENCE_SQL, base)


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_monthly_borrowers_matches_oracle(spark, request, which):
    base = request.getfixturevalue(which)
    assert_same(M.monthly_borrowers_job(spark, base), M.MONTHLY_BORROWERS_SQL, base)

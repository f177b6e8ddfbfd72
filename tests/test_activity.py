import pytest

from circulus.plans import activity as A
from circulus.plans import loads as L
from oracle import assert_same

CASES = [
    (A.weekly_activity_job, A.WEEKLY_ACTIVITY_SQL),
    (A.yearly_activity_job, A.YEARLY_ACTIVITY_SQL),
    (A.recent_weeks_by_year_job, A.RECENT_WEEKS_BY_YEAR_SQL),
    (A.daily_activity_28d_job, A.DAILY_ACTIVITY_28D_SQL),
    (A.per_open_day_job, A.PER_OPEN_DAY_SQL),
    (A.week_heatmap_job, A.WEEK_HEATMAP_SQL),
    (A.typical_week_job, A.TYPICAL_WEEK_SQL),
    (A.sunday_vs_week_job, A.SUNDAY_VS_WEEK_SQL),
    (A.monthly_digest_job, A.MONTHLY_DIGEST_SQL),
    (A.user_service_matrix_job, A.USER_SERVICE_MATRIX_SQL),
    (A.opening_hours_filter_job, A.OPENING_HOURS_FILTER_SQL),
    (A.loan_calendar_parts_job, A.LOAN_CALENDAR_PARTS_SQL),
    (L.gate_count_load_job, L.GATE_COUNT_LOAD_SQL),
    (L.session_log_load_job, L.SESSION_LOG_LOAD_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_matches_oracle(spark, request, job, sql, which):
    base = request.getfixturevalue(which)
    assert_same(job(spark, base), sql, base)


def test_weekday_profile_matches_oracle(spark, small_dir, odd_dir):
    from circulus.plans.activity import WEEKDAY_PROFILE_SQL, weekday_profile_job
    from oracle import assert_same
    for base in (small_dir, odd_dir):
        assert_same(weekday_profile_job(spark, base), WEEKDAY_PROFILE_SQL, base)


def test_sunday_audience_shares(spark, small_dir):
    from pyspark.sql import functions as F
    from circulus.plans.members import sunday_audience_job
    out = sunday_audience_job(spark, small_dir)
    overall = out.where(F.col("dimension") == "all").first()
    assert overall.visitors > 0 and 0 <= overall.sunday_visitors <= overall.visitors
    per_dim = out.where(F.col("dimension") != "all").groupBy("dimension").agg(
        F.sum("visitors").alias("v"), F.sum("sunday_visitors").alias("s")).collect()
    assert all(r.v == overall.visitors and r.s == overall.sunday_visitors for r in per_dim)

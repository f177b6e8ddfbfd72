import datetime as dt
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from circulus.plans import activity, catchment, classes, labels, nightly, snapshots
from circulus.sources.tables import SCHEMAS
from oracle import assert_same

SINCE, NOW = "2025-12-24", "2026-01-01 02:00:00"


def rows_of(spark, table, *rows):
    """Made-up rows of a source table; columns that are not given are null."""
    schema = SCHEMAS[table]
    return spark.createDataFrame([tuple(row.get(c) for c in schema.names) for row in rows], schema)


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
@pytest.mark.parametrize("job,sql", [(nightly.warehouse_drift_job, nightly.WAREHOUSE_DRIFT_SQL),
                                     (labels.loan_fact_labels_job, labels.LOAN_FACT_LABELS_SQL),
                                     (snapshots.member_snapshots_job, snapshots.MEMBER_SNAPSHOTS_SQL),
                                     (snapshots.member_usage_report_job, snapshots.MEMBER_USAGE_REPORT_SQL),
                                     (catchment.member_catchment_job, catchment.MEMBER_CATCHMENT_SQL),
                                     (classes.copy_classification_job, classes.COPY_CLASSIFICATION_SQL),
                                     (activity.service_rhythm_job, activity.SERVICE_RHYTHM_SQL)])
def test_jobs_match_their_statements(spark, request, which, job, sql):
    base = request.getfixturevalue(which)
    assert_same(job(spark, base), sql, base)


def test_drift_of_single_fields(spark):
    due, back = dt.datetime(2024, 3, 1, 12), dt.datetime(2024, 2, 9, 8, 30)
    facts = rows_of(spark, "loan_facts",
                    {"pret_id": 1, "pret_source_id": 10, "pret_date_retour_prevue": due, "pret_nb_renouvellement": 0},
                    {"pret_id": 2, "pret_source_id": 11, "pret_date_retour_prevue": due, "pret_site_retour_code": "MED"},
                    {"pret_id": 3, "pret_source_id": 12})
    closed = rows_of(spark, "old_issues", {"issue_id": 10, "date_due": due, "returndate": back})
    still_open = rows_of(spark, "issues", {"issue_id": 10, "renewals": 4}, {"issue_id": 11, "date_due": due, "renewals": 2})
    found = {(r.pret_id, r.field): (r.stored, r.source) for r in nightly.warehouse_drift(facts, closed, still_open).collect()}
    assert found == {(1, "return_date"): (None, "2024-02-09 08:30:00"), (2, "renewals"): (None, "2"),
                     (2, "return_site"): ("MED", None), (3, "loan"): (None, None)}


def test_labels_of_one_fact(spark):
    fact = {"pret_id": 1, "pret_date_pret": dt.datetime(2025, 3, 4, 9, 5), "pret_site_pret_code": "BUS", "pret_bus_arret_code": "B03",
            "adh_sexe_code": "NP", "adh_age": "NP", "adh_inscription_nb_annees_adhesion": 7, "updated_on": dt.datetime(2025, 3, 5, 2)}
    codes = rows_of(spark, "collection_codes", {"ccode": "J1", "lib1": "Jeunesse"})
    row = labels.fact_labels(rows_of(spark, "loan_facts", fact), codes, "2025-03-05", {"B03": "Place du marché"}).first()
    assert (row.issue_month, row.issue_weekday, row.issue_hour, row.return_weekday) == ("03", "2_Mardi", "09", None)
    assert (row.issue_site, row.stop, row.sex, row.age_band, row.tenure_band) == (
        "Bibliobus", "Place du marché", "Non pertinent", "Non pertinent", "5")
    assert (row.lib1, row.audience, row.access, row.institutional) == (None, "adultes", "accès indirect", False)


def test_snapshot_counts_days_of_its_own_year(spark):
    def loan(day, site):
        return {"issue_id": day.toordinal(), "borrowernumber": 1, "issuedate": dt.datetime.combine(day, dt.time(10)), "branchcode": site}

    member = {"borrowernumber": 1, "cardnumber": "AB1", "dateenrolled": dt.date(2020, 1, 1), "categorycode": "BIBL"}
    loans = rows_of(spark, "old_issues", loan(dt.date(2024, 2, 29), "MED"), loan(dt.date(2024, 3, 1), "MED"), loan(dt.date(2025, 2, 28), "BUS"))
    lines = rows_of(spark, "kiosk_sessions", {"log_line": 1, "start_text": "2025-02-28 23:59:59", "cardnumber": " ab1 "})
    tables = SimpleNamespace(borrowers=rows_of(spark, "borrowers", member), loans=lambda: loans, kiosk_sessions=lines)
    rows = {r.date_extraction: (r.visits_main, r.visits_bus, r.visits_computer, r.visits)
            for r in snapshots.member_snapshots(tables, ["2025-02-28", "2024-02-29", "2019-12-31"], "s").collect()}
    assert rows == {dt.date(2025, 2, 28): (2, 1, 1, 3), dt.date(2024, 2, 29): (1, 0, 0, 1)}


def test_stored_snapshots_replace_only_their_dates(spark, small_dir, tmp_path):
    path = str(tmp_path / "snapshots")
    snapshots.store_member_snapshots(spark, small_dir, path, ["2025-01-31", "2025-02-28"], "a")
    first = spark.read.parquet(path).groupBy("date_extraction").agg(F.min("adh_id").alias("id")).collect()
    snapshots.store_member_snapshots(spark, small_dir, path, ["2025-02-28"], "b")
    second = dict(spark.read.parquet(path).groupBy("date_extraction").agg(F.min("adh_id").alias("id")).collect())
    assert [second[day] == value for day, value in sorted(first)] == [True, False]


def test_usage_report_reads_only_the_latest_snapshot(spark, small_dir, tmp_path):
    path = str(tmp_path / "snapshots")
    snapshots.store_member_snapshots(spark, small_dir, path, ["2024-12-31", "2025-03-31", "2025-02-28"], "a")
    report = snapshots.member_usage_report(spark, path, 2025)
    scan = report._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(date_extraction" in scan and "= 2025-03-31)]" in scan
    before = sorted(report.collect(), key=str)
    every = next(r for r in before if r.dimension == "all")
    assert every.date_extraction == dt.date(2025, 3, 31) and every.share == 100.0
    for dimension in snapshots.USAGE_DIMENSIONS:
        own = [r for r in before if r.dimension == dimension]
        for count in ("members", "loans_only", "computers_only", "both", "neither", "visits"):
            assert sum(r[count] for r in own) == every[count]
    snapshots.store_member_snapshots(spark, small_dir, path, ["2025-01-31", "2025-02-28"], "b")
    assert sorted(snapshots.member_usage_report(spark, path, 2025).collect(), key=str) == before
    assert snapshots.member_usage_report(spark, path, 2023).collect() == []


def test_code_labels_of_a_few_facts(spark):
    facts = rows_of(spark, "loan_facts", {"pret_id": 1, "doc_item_id": 5, "adh_inscription_carte_code": "MEDA"}, {"pret_id": 2, "doc_item_id": 6},
                    {"pret_id": 3, "adh_inscription_carte_code": "meda"})
    copies = rows_of(spark, "copies", {"itemnumber": 5, "notforloan": -1, "onloan": dt.date(2025, 1, 2)})
    names = {n: labels for n, (_, labels) in (labels.FACT_CODES | labels.COPY_CODES).items()}
    tables = {n: spark.createDataFrame([("MEDA", *own), ("-1", *own), ("-1", *own)], ", ".join(f"{c} string" for c in ["code", *own])) for n, own in names.items()}
    tables |= {n: tables[n].where("code = '-1'").withColumn("code", F.col("code").cast("int")) for n in labels.COPY_CODES}
    rows = {r.pret_id: (r.card, r.card_type, r.status, r.damage, r.on_loan) for r in labels.code_labels(facts, copies, tables).collect()}
    assert rows == {1: ("card", "card_type", "status", None, True), 2: (None,) * 5, 3: (None,) * 5}

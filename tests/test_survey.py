import pytest
from pyspark.sql import functions as F

from circulus.plans import barometer, policy, survey
from oracle import assert_same

CASES = [
    (survey.survey_classes_job, survey.SURVEY_CLASSES_SQL),
    (survey.survey_holdings_job, survey.SURVEY_HOLDINGS_SQL),
    (survey.survey_usage_job, survey.SURVEY_USAGE_SQL),
    (policy.policy_sheets_job, policy.POLICY_SHEETS_SQL),
    (barometer.barometer_extract_job, barometer.BAROMETER_EXTRACT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_matches_oracle(spark, request, job, sql, which):
    base = request.getfixturevalue(which)
    assert_same(job(spark, base), sql, base)


def test_classification_boundaries(spark):
    rows = [("J101", "MED1A", "LIJ"), ("j101", "MED1A", "LI"), ("P17", "MED2A", "LI"),
            ("P17", "MED1A", "LI"), ("E27", "MED0A", "CD"), (None, None, None),
            ("A101", "MEDMAG", "LIV-AUDIO"), ("A101", "BUS1A", "DVD")]
    df = spark.createDataFrame(rows, "ccode string, location string, fmt string")
    cols = survey.survey_columns("ccode", "location", "fmt")
    got = df.select(*[cols[c].alias(c) for c in ["audience", "access", "stock_class", "loan_class",
                                                   "institutional"]]).collect()
    assert [r.audience for r in got] == ["enfants", "adultes", "enfants", "adultes", "enfants",
                                         "adultes", "adultes", "adultes"]
    assert [r.access for r in got][:2] == ["accès direct", "accès direct"]
    assert got[5].access == "accès indirect" and got[5].stock_class == "D1 - Livres imprimés"
    assert got[4].institutional and got[4].stock_class.endswith("fonds enfants / Documents sonores : musique")
    assert got[6].loan_class == "E2 – Documents sonores : livres"
    assert got[7].stock_class.endswith("documents vidéo adultes")


def test_holdings_subtotals_add_up(spark, small_dir):
    out = survey.survey_holdings_job(spark, small_dir).where(F.col("section") == "all")
    total = out.where(F.col("level") == 0).first()
    finest = out.where(F.col("level") == 3).agg(F.sum("items"), F.sum("removals")).first()
    assert total["items"] == finest[0] and total["removals"] == finest[1]


def test_policy_sheets_cover_selected_collections(spark, small_dir):
    out = policy.policy_sheets_job(spark, small_dir).collect()
    assert out and all(r.sector and r.sheet.startswith(r.sector) for r in out)
    assert all(r.total <= r.sector_total for r in out)


def test_policy_selection_at_any_level(spark):
    # Made-up collection dictionary and a selection naming a level-2 label and a level-4 label.
    collections = spark.createDataFrame(
        [("A1", "Adultes", "Fiction", "Romans", "Policier"), ("A2", "Adultes", "Fiction", "Romans", None),
         ("J1", "Jeunesse", "Fiction", "Albums", "Tout-petits"), ("A3", "Adultes", "Documentaire", "Histoire", None)],
        "ccode string, lib1 string, lib2 string, lib3 string, lib4 string")
    selections = spark.createDataFrame(
        [("Fiction", 2, "Fiction"), ("Petits", 4, "Tout-petits")], "sheet string, level int, label string")
    got = sorted((r.sheet, r.ccode, r.sub_label) for r in policy.sheet_codes(collections, selections).collect())
    assert got == [("Fiction", "A1", "Romans"), ("Fiction", "A2", "Romans"), ("Fiction", "J1", "Albums"),
                   ("Petits", "J1", None)]


def test_barometer_genres_overlap(spark):
    df = spark.createDataFrame(
        [("J301", "Bande dessinée", "BD TIN"), ("J101", "Fiction", "J R DOU"), ("A201", "Documentaire", "944 NOR"),
         (None, None, "FR/R ZOLA"), (None, None, None)],
        "ccode string, lib2 string, itemcallnumber string")
    got = [sorted(r.g) for r in df.select(barometer.genres_of(barometer.DEFAULT_GENRES).alias("g")).collect()]
    assert got == [["comics"], ["fiction", "youth"], ["non_fiction"], ["fiction"], []]

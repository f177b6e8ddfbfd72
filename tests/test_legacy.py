from pyspark.sql import functions as F

from circulus.plans import legacy
from oracle import assert_same


def test_matches_oracle(spark, small_dir, odd_dir):
    for base in (small_dir, odd_dir):
        assert_same(legacy.legacy_loan_match_job(spark, base), legacy.LEGACY_LOAN_MATCH_SQL, base)


def test_every_row_appears_once(spark, small_dir):
    out = legacy.legacy_loan_match_job(spark, small_dir).cache()
    issues = spark.read.parquet(f"{small_dir}/old_issues.parquet").count()
    facts = spark.read.parquet(f"{small_dir}/loan_facts.parquet").count()
    assert out.where(F.col("issue_id").isNotNull()).select("issue_id").distinct().count() == issues
    assert out.where(F.col("issue_id").isNotNull()).count() == issues
    assert out.where(F.col("pret_id").isNotNull()).count() == facts


def test_matches_agree_with_the_hidden_loan_id(spark, mid_dir):
    """The warehouse keeps the source loan id; the cascade never looks at it,
    so it measures how often a time-and-copy match names the right loan."""
    out = legacy.legacy_loan_match_job(spark, mid_dir).where(F.col("match_pass").isNotNull())
    facts = spark.read.parquet(f"{mid_dir}/loan_facts.parquet").select("pret_id", "pret_source_id")
    judged = out.join(facts, "pret_id").agg(
        F.count("*").alias("n"),
        F.count(F.when(F.col("pret_source_id") == F.col("issue_id"), 1)).alias("right")).first()
    assert judged["n"] > 0 and judged["right"] / judged["n"] > 0.99


def test_pairs_are_one_to_one_within_a_key(spark):
    t = "2025-03-01 10:00:00"
    left = spark.createDataFrame(
        [(1, t, 7, "m"), (2, t, 7, "m"), (3, t, None, "m")],
        "issue_id long, ts string, item long, member string").withColumn("ts", F.col("ts").cast("timestamp_ntz"))
    right = spark.createDataFrame(
        [(10, t, 7, "x"), (11, t, 7, "x"), (12, t, 7, "x"), (13, "2025-03-01 10:00:30", 8, "x")],
        "pret_id long, ts string, item long, member string").withColumn("ts", F.col("ts").cast("timestamp_ntz"))
    rows = sorted(legacy.cascade_match(left, right, "issue_id", "pret_id").collect(),
                  key=lambda r: (r.issue_id or 0, r.pret_id or 0))
    assert [(r.issue_id, r.pret_id, r.match_pass) for r in rows] == [
        (None, 12, None), (None, 13, None), (1, 10, 2), (2, 11, 2), (3, None, None)]


def test_migrate_legacy_loans_keeps_present_codes(spark):
    import datetime as dt
    from circulus.plans.legacy import migrate_legacy_loans
    ts = dt.datetime(2019, 3, 5, 10, 0)
    # Made-up old-layout loans, members, copies and titles.
    legacy = spark.createDataFrame(
        [(1, ts, 10, 100, "MED", "F", "33", "VALBRUNE"), (2, ts, 11, 101, "BUS", None, None, None),
         (3, ts, 99, 100, "MED", None, None, "AUTRE")],
        "issue_id long, issuedate timestamp_ntz, borrowernumber long, itemnumber long, branch string, "
        "sexe string, age string, ville string")
    members = spark.createDataFrame(
        [(10, "Monsieur", dt.date(1980, 1, 1), "BIBL"), (11, "Madame", dt.date(2010, 6, 1), "MEDA")],
        "borrowernumber long, title string, dateofbirth date, categorycode string") \
        .selectExpr("*", "date'2015-01-01' dateenrolled", "'MED' branchcode", "' valbrune ' city", "'591' altcontactcountry")
    copies = spark.createDataFrame([(100, 7, "A101", "MED1A"), (101, 8, "J101", "BUS1A")],
                                   "itemnumber long, biblionumber long, ccode string, location string") \
        .selectExpr("*", "'1' barcode", "'MED' homebranch", "'R' itemcallnumber", "date'2018-01-01' dateaccessioned")
    biblio = spark.createDataFrame([(7, "LI"), (8, "LIJ")], "biblionumber long, itemtype string") \
        .selectExpr("*", "'Mer' title", "'2015' publicationyear")
    out = {r.pret_source_id: r for r in migrate_legacy_loans(legacy, members, copies, biblio, "s").collect()}
    assert (out[1].adh_sexe_code, out[1].adh_age, out[1].adh_geo_ville) == ("F", "33", "VALBRUNE")
    assert (out[2].adh_sexe_code, out[2].adh_age, out[2].pret_site_pret_code) == ("F", "9", "BUS")
    assert out[2].doc_biblio_support_code == "LIJ" and out[3].adh_sexe_code is None
    assert (out[2].adh_geo_ville, out[2].pret_bus_arret_code, out[2].doc_biblio_annee_publication) == ("VALBRUNE", "INC", 2015)
    assert out[3].adh_geo_ville == "AUTRE" and out[1].pret_nb_renouvellement == 0


def test_migrate_legacy_sessions(spark):
    import datetime as dt
    from circulus.plans.legacy import migrate_legacy_sessions
    # Made-up old-layout sessions: a member with a stored code, an institution without, nobody.
    old, new = dt.datetime(2020, 1, 5, 14, 0), dt.datetime(2025, 1, 1, 9, 0)
    legacy = spark.createDataFrame(
        [(old, old, "Jeunesse", "P1", 1, " valbrune ", "59001", "MED", "BIBL", 31, 4, "M"),
         (new, new, "Étude", "P2", 2, None, "62001", "BUS", "ECOL", None, 1, None),
         (new, new, "Étude", "P3", None, None, None, None, None, None, None, None)],
        "heure_deb timestamp_ntz, heure_fin timestamp_ntz, espace string, poste string, borrowernumber long, ville string, "
        "iris string, branchcode string, categorycode string, age int, fidelite int, sexe string")
    rows = {r.session_poste: r for r in migrate_legacy_sessions(legacy, "s", "2026-01-01").collect()}
    assert [tuple(rows[p])[5:] for p in ("P1", "P3")] == [
        (None, "M", "31", "VALBRUNE", "59001", "BIBL", "MED", "C", 4), (None,) * 9]
    assert len(rows["P2"].adh_id) == 10 and tuple(rows["P2"])[6:] == ("NP", "NP", None, None, "ECOL", "BUS", "I", 1)

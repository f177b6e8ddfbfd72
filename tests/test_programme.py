import datetime as dt

import pytest
from pyspark.sql import functions as F

from oracle import assert_same

from circulus.plans import programme
from circulus.plans.external import extract_log_refs, load_web_stats, portal_usage
from circulus.plans.programme import outreach_reach, outreach_totals, survey_events


def test_survey_events(spark):
    # Made-up events.
    rows = [("2024-03-12", "Exposition", "Adultes", "Musée", 120, None), ("2024-03-15", "Lecture/contes", "Enfants", None, 30, None),
            ("2024-09-20", "Concert", "Tout public", "Conservatoire", 80, "Fête du livre"),
            ("2024-10-02", "Atelier", "Petite enfance", "Crèche", None, None), ("2023-05-05", "Exposition", "Enfants", "Musée", 10, None)]
    ev = spark.createDataFrame(rows, "date string, type string, audience string, partner string, participants int, festival string")
    out = survey_events(ev.withColumn("date", F.to_date("date")), 2024).collect()
    lines = {(r.level, r.line, r.public): (r.events, r.participants) for r in out if r.section == "line"}
    assert lines[(2, "Exposition", "Tous publics")] == (1, 120)
    assert lines[(2, "Séances de conte", "Enfants")] == (1, 30)
    assert lines[(2, "Fêtes, salons du livre, festivals", "Tous publics")] == (1, 80)
    assert lines[(0, None, None)] == (3, 230)
    partners = {r.partner: r.participants for r in out if r.section == "partner"}
    assert partners["Musée"] == 120 and partners["Crèche"] is None


def cells_of(spark, *sheets):
    """Made-up workbook cells: for each sheet its lines from row 1 on."""
    return spark.createDataFrame([("f", f"s{k}", i + 1, chr(65 + j), text) for k, lines in enumerate(sheets)
                                  for i, line in enumerate(lines) for j, text in enumerate(line) if text is not None],
                                 "file string, sheet string, row int, col string, value string")


def test_workbook_lines_become_typed_events(spark, tmp_path):
    cells = cells_of(
        spark,
        [["Programme", "Date"], [None], ["Notes", "DATE", "evenement", "Nombre de  personnes venues", "TYPE D\u2019ACTION", "Autre"],
         [" ", "2024-02-29", "Fête ", "12.0", " Atelier", "x"], ["n", " 01/03/2024 ", None, "12d"], ["Total", None, None, "24"],
         ["late", "30/02/2024"]],
        [["no headings here"], ["2024-01-01"]])
    rows = {(r.sheet, r.row): r for r in programme.programme_lines(cells).collect()}
    assert sorted(rows) == [("s0", 4), ("s0", 5), ("s0", 6), ("s0", 7)]
    first, second = rows["s0", 4], rows["s0", 5]
    assert (first.event_date, first.notes, first.festival, first.participants, first.type, first.action) == (
        dt.date(2024, 2, 29), None, "Fête", 12, "Atelier", None)
    assert (second.event_date, second.notes, second.participants) == (dt.date(2024, 3, 1), "n", None)
    for _ in range(2):
        programme.load_programme(spark, cells, str(tmp_path / "events"), str(tmp_path / "aside"))
    assert spark.read.parquet(str(tmp_path / "events")).count() == 4
    assert {r.row for r in spark.read.parquet(str(tmp_path / "aside")).collect()} == {6, 7}


@pytest.mark.parametrize("large", [1, 1_000_000])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_partner_events_match_their_statement(spark, request, which, large):
    base = request.getfixturevalue(which)
    events = spark.read.parquet(f"{base}/programme_events.parquet")
    assert_same(programme.partner_events(events, large), programme.PARTNER_EVENTS_SQL, base)


def test_outreach_reach(spark):
    # Made-up crate loans, school rolls, nursery capacities and staff forms.
    crates = spark.createDataFrame(
        [("S1", "nursery", 1), ("S1", "library", 2), ("S2", "library", 3), ("S3", "library", 4),
         ("S3", "library", 5)], "school string, crate_kind string, borrowernumber long")
    rolls = spark.createDataFrame([("S1", 40, 120), ("S2", None, 90)],
                                  "school string, nursery_roll int, primary_roll int")
    reach = {r.school: r.reached for r in outreach_reach(crates, rolls).collect()}
    assert reach == {"S1": 160, "S2": 90, "S3": 50}
    nurseries = spark.createDataFrame([("N1", 20), ("N2", 15)], "nursery string, capacity int")
    forms = spark.createDataFrame([("Hall", "Musée", "Enfants", 12), ("Hall", None, "Adultes", 3)],
                                  "place string, partner string, audience string, participants int")
    totals = {(r.section, r.key): r.value
              for r in outreach_totals(outreach_reach(crates, rolls), nurseries, forms).collect()}
    assert totals[("schools", "all")] == 300 and totals[("nursery_capacity", "all")] == 35
    assert totals[("forms_by_place", "Hall")] == 15


def test_extract_log_refs(spark):
    # Made-up harvester log lines; the day sits in characters 31-40.
    prefix = "harvest job 42 dedup request  "
    lines = spark.createDataFrame(
        [(prefix + "2025-03-04 /ark:/12148/cb12345678x. and /ark:/12148/cb99.",),
         (prefix + "2025-03-04 nothing to do",), (prefix + "2025-03-05 /ark:/12148/cb1.",)], "line string")
    got = [r.link for r in extract_log_refs(lines, "2025-03-04").collect()]
    assert got == ["https://catalogue.bnf.fr/ark:/12148/cb12345678x"]


def test_web_stats_and_portal_usage(spark):
    # Made-up analytics export and holiday calendar.
    export = spark.createDataFrame(
        [("2025-06-30", "100", "400", "80", "2,5 %"), ("2025-07-01", "50", "100", "40", "3.6%")],
        "Date string, Visites string, Vues string, Utilisateurs string, `Taux de conversion` string")
    calendar = spark.createDataFrame([(dt.date(2025, 6, 30), False), (dt.date(2025, 7, 1), True)],
                                     "date date, holiday boolean")
    web = load_web_stats(export, calendar, "externe", "2025-07-01")
    got = sorted((r.date.day, r.conversion, r.period, r.origin) for r in web.collect())
    assert got == [(1, 4, "vacances", "externe"), (30, 2, "scolaire", "externe")]
    usage = {r.month: (r.visits, r.mean_conversion) for r in portal_usage(web, "2025-08-01").collect()}
    assert usage == {"2025-06": (100, 2.0), "2025-07": (50, 4.0), None: (150, 3.0)}
    with pytest.raises(Exception, match="holiday calendar"):
        load_web_stats(export, calendar, "externe", "2025-07-02").collect()


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_attendance_trend_matches_its_statement(spark, request, which):
    base = request.getfixturevalue(which)
    assert_same(programme.attendance_trend_job(spark, base), programme.ATTENDANCE_TREND_SQL, base)


def test_attendance_trend_of_a_few_events(spark):
    day = dt.date
    events = spark.createDataFrame([(day(2022, 6, 30), "Adultes", 5), (day(2022, 7, 1), "Autre", None), (day(2020, 1, 1), "Adultes", 9)],
                                   "event_date date, audience string, participants int")
    rows = {(r.dimension, r.half, r.audience): (r.events, r.participants, r.rest_events) for r in programme.attendance_trend(events).collect()}
    assert rows["year", None, None] == (2, 5, None) and rows["half", "S2", None] == (1, 0, None)
    assert rows["audience", None, "Adultes"] == (1, 5, 0) and rows["audience", None, "Enfants"] == (0, 0, 1)
    assert len(rows) == 10

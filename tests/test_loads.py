import datetime as dt

from circulus.plans.loads import print_facts, presence_counts


def test_presence_counts(spark):
    # Made-up presence sheet cells.
    cells = spark.createDataFrame(
        [("a.xlsx", "02-01-2025", 1, "9h45", "12"), ("a.xlsx", "02-01-2025", 2, " 10H00 ", "7.0"),
         ("a.xlsx", "02-01-2025", 3, "Total", "19"), ("a.xlsx", "02-01-2025", 4, "11h00", "0"),
         ("a.xlsx", "31-02-2025", 1, "9h45", "3"), ("b.xlsx", "02-01-2025", 1, "9h45", "12"),
         ("b.xlsx", "02/01/2025", 5, "18h15", "fermé"), ("b.xlsx", "02/01/2025", 6, "18h30", "2")],
        "file string, sheet string, row int, label string, value string")
    got = sorted(tuple(r) for r in presence_counts(cells).collect())
    assert got == [(dt.datetime(2025, 1, 2, 9, 45), 12), (dt.datetime(2025, 1, 2, 10, 0), 7),
                   (dt.datetime(2025, 1, 2, 18, 30), 2)]


def test_print_facts(spark):
    # Made-up print-log lines and members.
    log = spark.createDataFrame(
        [("2024-03-05 10:11:12", "1", "ab00000000001 ", "Jeunesse", "P1", "IMP", "4", "2", "1"),
         ("2024/03/06 09:00:00", "2", "INVITE007", "Étude", "P2", "IMP", "1", "1", "0"),
         ("not a date", "3", None, "Étude", "P2", "IMP", "x", "1", "7")],
        ", ".join(f"c{i} string" for i in range(9)))
    log = log.toDF("date_impression", "wk_id", "utilisateur", "espace", "poste", "imprimante",
                   "nb_credits_utilises", "nb_pages_imprimees", "type_impression")
    members = spark.createDataFrame(
        [(1, "AB00000000001", "Madame", None, dt.date(2000, 1, 1), "VALBRUNE", "591230101",
          "BIBL", "MED", dt.date(2020, 1, 1), None)],
        "borrowernumber long, cardnumber string, title string, sex string, dateofbirth date, "
        "city string, altcontactcountry string, categorycode string, branchcode string, "
        "dateenrolled date, dateexpiry date")
    rows = {r.job_id: r for r in print_facts(log, members, "2026-01-01").collect()}
    assert rows[1].printed_at == dt.datetime(2024, 3, 5, 10, 11, 12) and rows[1].print_type == "COULEUR"
    assert (rows[1].sex_code, rows[1].age_code, rows[1].town) == ("F", "26", "VALBRUNE")
    assert rows[2].printed_at == dt.datetime(2024, 3, 6, 9) and rows[2].adh_id is None
    assert rows[3].printed_at is None and rows[3].credits is None and rows[3].print_type is None


def test_print_distribution(spark):
    from circulus.plans.loads import print_distribution
    # Made-up print facts: one card printing 1, 4 and 60 pages on three days, another 2 pages.
    rows = [(dt.datetime(2024, 1, 2, 10), "A", 1), (dt.datetime(2024, 1, 3, 10), "A", 3),
            (dt.datetime(2024, 1, 3, 11), "a ", 1), (dt.datetime(2024, 1, 4, 10), "A", 60),
            (dt.datetime(2024, 1, 4, 10), "B", 2), (None, "B", 9)]
    prints = spark.createDataFrame(rows, "printed_at timestamp_ntz, cardnumber string, pages int")
    out = print_distribution(prints, top=2).collect()
    bands = {r.band: (r.user_days, r.pages, r.share_of_user_days) for r in out if r.section == "band"}
    assert bands == {"1": (1, 1, 25.0), "2": (1, 2, 25.0), "3": (1, 4, 25.0), "51": (1, 60, 25.0)}
    top = sorted((r.rank, r.card, r.pages) for r in out if r.section == "top")
    assert top == [(1, "a", 60), (2, "a", 4)]


def test_wifi_session_facts(spark):
    from circulus.plans.loads import wifi_session_facts
    # Made-up wifi log rows and member.
    log = spark.createDataFrame(
        [(1, "2025-03-02 15:00:00", "2025-03-02 15:31:00", "AB1"),
         (2, "2025-03-03 10:00:00", "0000-00-00 00:00:00", None), (3, "bad", None, "AB1")],
        "wifi_session_id long, session_date_heure_deb string, session_date_heure_fin string, "
        "adh_cardnumber string")
    members = spark.createDataFrame([(7, "ab1", "BIBL")],
                                    "borrowernumber long, cardnumber string, categorycode string")
    rows = sorted(wifi_session_facts(log, members).collect(), key=lambda r: r.start)
    assert [(r.space, r.borrowernumber, r.duration_min, r.weekday, r.hour) for r in rows] == [
        ("Wifi", 7, 31, 7, 15), ("Wifi", None, 0, 1, 10)]


def test_daily_prints_fills_days_and_types(spark):
    from circulus.plans.loads import daily_prints
    # Made-up print facts: as_of 2025-03-12 (a Wednesday) makes the window 2025-02-10 .. 2025-03-09.
    rows = [(dt.datetime(2025, 3, 9, 16), 3, "COULEUR"), (dt.datetime(2025, 3, 9, 17), 2, "COULEUR"),
            (dt.datetime(2025, 2, 10, 9), 1, "N&B"), (dt.datetime(2025, 3, 10, 9), 5, "N&B"),
            (dt.datetime(2025, 3, 1, 9), 4, None)]
    prints = spark.createDataFrame(rows, "printed_at timestamp_ntz, pages int, print_type string")
    out = daily_prints(prints, "2025-03-12").collect()
    assert len(out) == 56
    got = {(r.day.isoformat(), r.print_type): (r.pages, r.jobs) for r in out if r.jobs}
    assert got == {("2025-03-09", "COULEUR"): (5, 2), ("2025-02-10", "N&B"): (1, 1)}


def test_whole_numbers_only(spark):
    from circulus.functions.lenient import whole_number
    texts = ["12", " 12.0 ", "12d", "1.5", "3000000000", "", None, "fermé", "12\n"]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, value string")
    assert [r[0] for r in rows.orderBy("i").select(whole_number("value")).collect()] == [12, 12, *[None] * 7]


def test_letters_beyond_latin_1_lose_their_marks(spark):
    from circulus.functions.text import normalise_text
    row = spark.createDataFrame([("Łódź d'été, Œuvre",)], "t string").select(normalise_text("t")).first()
    assert row[0] == "LODZ D ETE, OEUVRE"


def test_every_staff_id_has_a_name(spark):
    from circulus.plans.suggestions import name_staff
    row = name_staff(spark.createDataFrame([(1, 40, None)], "managedby long, acceptedby long, rejectedby long")).first()
    assert tuple(row) == ("Agent 1", "Agent 40", None)

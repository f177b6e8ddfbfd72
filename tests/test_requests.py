import datetime as dt

from circulus.plans.requests import prepare_member_import, verify_requests


def _members(spark):
    # Made-up member records.
    return spark.createDataFrame(
        [(1, "AB00000000001", dt.date(2001, 2, 3), dt.date(2026, 6, 1)),
         (2, "ab00000000002", dt.date(1990, 1, 1), dt.date(2025, 6, 1)),
         (3, "AB00000000003", dt.date(1985, 5, 5), dt.date(2027, 1, 1)),
         (4, "ab00000000003", dt.date(1986, 6, 6), dt.date(2027, 1, 1)),
         (5, None, None, dt.date(2027, 1, 1))],
        "borrowernumber long, cardnumber string, dateofbirth date, dateexpiry date")


def test_verify_requests(spark):
    # Made-up online requests.
    req = spark.createDataFrame(
        [(10, "ab00000000001", "03/02/2001"), (11, " AB00000000001", "3/2/2001"),
         (12, "AB00000000002", "01/01/1990"), (13, "AB00000000003", "06/06/1986"),
         (14, "AB00000000003", "07/06/1986"), (15, "AB99", "01/01/2000"), (16, None, None)],
        "request_id long, cardnumber string, birth_date_text string")
    got = {r.request_id: (r.card_found, r.birth_date_ok, r.status)
           for r in verify_requests(req, _members(spark), "2026-01-01").collect()}
    assert got == {10: (True, True, "verified"), 11: (True, False, "birth date differs"),
                   12: (False, False, "unknown card"), 13: (True, True, "verified"),
                   14: (True, False, "birth date differs"), 15: (False, False, "unknown card"),
                   16: (False, False, "unknown card")}


def test_prepare_member_import(spark):
    # Made-up registration forms with French headings.
    forms = spark.createDataFrame(
        [("ab00000000001", "Dupont", "oui", dt.date(2015, 4, 2)),
         ("ab77", "Martin", " OUI ", dt.date(2016, 5, 3)),
         ("ab78", "Durand", "NON", dt.date(2016, 5, 3)),
         ("ab79", "Petit", None, dt.date(2016, 5, 3))],
        "`numero de carte` string, `nom de famille` string, `autorisation transmise ?` string, "
        "`date de naissance` date")
    out = {r.cardnumber: r for r in prepare_member_import(forms, _members(spark), {"branchcode": "MED"}).collect()}
    assert {k: r.import_status for k, r in out.items()} == {
        "AB00000000001": "already_enrolled", "AB77": "new", "AB78": "no_consent", "AB79": "no_consent"}
    assert out["AB77"].surname == "MARTIN" and out["AB77"].branchcode == "MED"
    assert out["AB77"].userid == "AB77" and out["AB77"].password == "2016-05-03"


def test_stocktake(spark):
    from circulus.plans.stocktake import stocktake
    # Made-up copies, scans and shelf plan.
    copies = spark.createDataFrame(
        [(1, "111", "A101", "MED1A"), (2, "222", "J101", "MED2A"), (3, "333", "A101", "MED1A"),
         (4, "333", "A102", "MED1A"), (5, "444", None, "MED1A")],
        "itemnumber long, barcode string, ccode string, location string")
    scans = spark.createDataFrame(
        [("MED1A", 1, "111"), ("MED1A", 2, "222"), ("MED1A", 3, "333"), ("MED1A", 4, "999"),
         ("MED1A", 5, "444")], "shelf string, scan_order long, barcode string")
    expected = spark.createDataFrame([("MED1A", "A101"), ("MED1A", "A101")], "shelf string, ccode string")
    got = {r.scan_order: (r.itemnumber, r.shared_barcode, r.status)
           for r in stocktake(scans, copies, expected).collect()}
    assert got == {1: (1, False, "ok"), 2: (2, False, "misplaced"), 3: (3, True, "ok"),
                   4: (None, False, "unknown"), 5: (5, False, "misplaced")}

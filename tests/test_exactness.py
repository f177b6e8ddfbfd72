"""Cases with results written by hand, on rows made up for the test."""

import datetime as dt

from circulus.functions.marc import marc_describe, parse_marcxml
from circulus.functions.text import is_blank
from circulus.plans.policy import default_sheet_codes
from test_nightly import rows_of


def test_white_space_is_blank(spark):
    df = spark.createDataFrame([(None,), ("",), (" \t\n",), ("\u00a0",), (" a ",)], "t string")
    assert [r[0] for r in df.select(is_blank("t")).collect()] == [True, True, True, True, False]


def test_sheets_stay_in_their_sector(spark):
    codes = rows_of(spark, "collection_codes",
                    {"ccode": "A1", "lib1": "Adultes", "lib2": "Fiction", "lib3": "Romans"},
                    {"ccode": "J1", "lib1": "Jeunesse", "lib2": "Fiction", "lib3": "Romans"})
    assert {(r.sheet, r.ccode) for r in default_sheet_codes(codes).collect()} == {
        ("Adultes - Fiction", "A1"), ("Jeunesse - Fiction", "J1")}


def test_equal_series_are_named_once(spark):
    def field(tag, code, text):
        return f'<datafield tag="{tag}" ind1=" " ind2=" "><subfield code="{code}">{text}</subfield></datafield>'

    xml = "<record>" + field("410", "t", "Folio") + field("225", "a", "Folio") + field("225", "a", "Poche") + "</record>"
    record = spark.createDataFrame([(xml,)], "x string").select(parse_marcxml("x").alias("r"))
    assert record.select(marc_describe("r")["series"]).first()[0] == "Folio ; Poche"

from circulus.sources.marc import decode_record
from pyspark.sql import functions as F


def _record(fields):
    """A minimal ISO 2709 record (without terminator) from (tag, data) pairs."""
    directory, body, start = "", b"", 0
    for tag, data in fields:
        raw = (data + "\x1e").encode("utf-8")
        directory += f"{tag}{len(raw):04d}{start:05d}"
        body += raw
        start += len(raw)
    directory += "\x1e"
    base = 24 + len(directory)
    leader = f"{base + len(body) + 1:05d}nam0 22{base:05d}3i 450 "
    return leader + directory + body.decode("utf-8")


def test_decode_uses_byte_offsets(spark):
    # Made-up record: accents make byte offsets differ from character offsets.
    rec = _record([("001", "42"), ("200", "1 \x1faÉté à Noël\x1ffAnne Œuvre"),
                   ("700", " 1\x1faDupré\x1fbJosé\x1f4070"), ("801", " 0\x1faFR\x1fb591")])
    df = spark.createDataFrame([(rec,)], "value string")
    out = df.select(decode_record(F.col("value")).alias("r")).first()["r"]
    assert out["leader"].startswith(rec[:5])
    assert [(c["_tag"], c["_VALUE"]) for c in out["controlfield"]] == [("001", "42")]
    tags = [d["_tag"] for d in out["datafield"]]
    assert tags == ["200", "700", "801"]
    title = out["datafield"][0]
    assert (title["_ind1"], title["_ind2"]) == ("1", " ")
    assert [(s["_code"], s["_VALUE"]) for s in title["subfield"]] == [("a", "Été à Noël"), ("f", "Anne Œuvre")]
    assert [(s["_code"], s["_VALUE"]) for s in out["datafield"][1]["subfield"]] == [
        ("a", "Dupré"), ("b", "José"), ("4", "070")]


def test_marc_describe(spark):
    from circulus.functions.marc import marc_describe
    # Made-up record: no author field (so 200$f is the responsibility), date only in 214$d,
    # two copy fields one of which is heritage, subjects and authority links.
    rec = _record([("001", "9"), ("010", "  \x1fa978"), ("099", "  \x1ftLI"),
                   ("200", "1 \x1faLe titre\x1feun sous-titre\x1ffPar Anne"),
                   ("214", " 0\x1faValbrune\x1fcÉditions\x1fd2019"),
                   ("606", "  \x1faHistoire\x1fxFrance\x1f3cb111"), ("607", "  \x1faValbrune\x1f9204"),
                   ("995", "  \x1fhPAT01"), ("995", "  \x1fhA101")])
    df = spark.createDataFrame([(rec,)], "value string")
    cols = marc_describe(decode_record(F.col("value")), heritage_codes=["PAT01"])
    got = df.select(*[c.alias(n) for n, c in cols.items()]).first().asDict()
    assert got["record_type"] == "texte" and got["bib_level"] == "monographie"
    assert got["format"] == "livre" and got["isbn"] == "978" and got["record_id"] == "9"
    assert got["title"] == "Le titre" and got["full_title"] == "Le titre un sous-titre"
    assert got["responsibility"] == "Par Anne" and got["date"] == "2019"
    assert (got["publisher"], got["place"]) == ("Éditions", "Valbrune")
    assert got["subjects"] == "Histoire France ; Valbrune"
    assert got["heritage"] is True and got["copies"] == 2
    assert (got["authority_links"], got["local_links"]) == ("cb111", "204")
    assert got["volume"] == "" and got["series"] == ""


def test_describe_by_name_equals_by_column(spark, small_dir):
    from circulus.functions.marc import marc_describe, parse_marcxml
    rec = spark.read.parquet(f"{small_dir}/biblio.parquet").where("metadata IS NOT NULL") \
        .select("biblionumber", parse_marcxml("metadata").alias("rec"))
    by_name = marc_describe("rec", ["A101"])
    by_col = marc_describe(F.col("rec"), ["A101"])
    a = sorted(tuple(r) for r in rec.select("biblionumber", *[c.alias(n) for n, c in by_name.items()]).collect())
    b = sorted(tuple(r) for r in rec.select("biblionumber", *[c.alias(n) for n, c in by_col.items()]).collect())
    assert a == b and len(a) > 0

"""ISO 2709 catalogue dumps (plain or gzipped) as nested record rows.

A dump is a run of records, each ended by the record terminator (0x1D).  The
text source splits the files on that byte, so records are read in parallel
and never held whole by one task; a gzipped file cannot be split, hence the
optional repartition after reading.

Each record is decoded with native expressions: the leader gives the base
address of the data, the directory lists (tag, length, start) per field, and
fields are cut from the UTF-8 bytes of the record at those byte offsets
(offsets count bytes, not characters).  The result has the same shape as a
parsed MARCXML record (``leader``, ``controlfield``, ``datafield``), so the
catalogue extraction reads both alike.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

RECORD_END = "\x1d"
FIELD_END = "\x1e"
SUBFIELD_START = "\x1f"
LEADER_LENGTH = 24
DIRECTORY_ENTRY = 12


def decode_record(value: Column) -> Column:
    """Struct ``<leader, controlfield, datafield>`` of one ISO 2709 record."""
    raw = value.cast("binary")
    leader = F.substring(value, 1, LEADER_LENGTH)
    base = F.substring(value, 13, 5).try_cast("int")
    directory = F.substr(value, F.lit(LEADER_LENGTH + 1), base - F.lit(LEADER_LENGTH + 1))
    entries = F.regexp_extract_all(directory, F.lit(r"(\d{12})"), 1)

    def field(e: Column) -> Column:
        tag = F.substring(e, 1, 3)
        length = F.substring(e, 4, 4).cast("int")
        start = F.substring(e, 8, 5).cast("int")
        data = F.decode(F.substr(raw, base + start + F.lit(1), length - F.lit(1)), "UTF-8")
        return F.struct(tag.alias("tag"), data.alias("data"))

    fields = F.transform(entries, field)
    controls = F.transform(F.filter(fields, lambda f: f["tag"] < "010"),
                           lambda f: F.struct(f["tag"].alias("_tag"), f["data"].alias("_VALUE")))

    def datafield(f: Column) -> Column:
        data = f["data"]
        parts = F.split(F.substring(data, 3, 1 << 30), SUBFIELD_START)
        subs = F.transform(F.slice(parts, 2, 1 << 30), lambda s: F.struct(
            F.substring(s, 1, 1).alias("_code"), F.substring(s, 2, 1 << 30).alias("_VALUE")))
        return F.struct(f["tag"].alias("_tag"), F.substring(data, 1, 1).alias("_ind1"),
                        F.substring(data, 2, 1).alias("_ind2"), subs.alias("subfield"))

    datafields = F.transform(F.filter(fields, lambda f: f["tag"] >= "010"), datafield)
    return F.struct(leader.alias("leader"), controls.alias("controlfield"),
                    datafields.alias("datafield"))


def read_marc(spark: SparkSession, path: str, partitions: int | None = None) -> DataFrame:
    """``(source_file, record_id, record)`` for every record of the dumps under ``path``.

    ``record_id`` is the first 001 control field.  Line breaks some exporters
    put between records are dropped.
    """
    lines = spark.read.option("lineSep", RECORD_END).text(path) \
        .select(F.regexp_replace("value", r"^[\r\n]+", "").alias("value"),
                F.col("_metadata.file_path").alias("source_file"))
    lines = lines.where(F.length("value") >= LEADER_LENGTH)
    if partitions:
        lines = lines.repartition(partitions)
    rec = decode_record(F.col("value"))
    first_001 = F.filter(rec["controlfield"], lambda c: c["_tag"] == "001")
    return lines.select("source_file", F.get(first_001, 0)["_VALUE"].alias("record_id"),
                        rec.alias("record"))

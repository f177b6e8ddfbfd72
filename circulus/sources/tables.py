"""Declared schemas of the source extracts and a typed Parquet reader.

Schemas are declared rather than inferred so that a file whose types drift
fails loudly instead of silently changing a report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

L, S, I, D, TS, B = (T.LongType(), T.StringType(), T.IntegerType(), T.DateType(),
                     T.TimestampNTZType(), T.BooleanType())


def _schema(*fields) -> T.StructType:
    return T.StructType([T.StructField(name, typ, True) for name, typ in fields])


LOANS = _schema(("issue_id", L), ("borrowernumber", L), ("itemnumber", L),
                ("issuedate", TS), ("date_due", TS), ("returndate", TS),
                ("lastreneweddate", TS), ("renewals", I), ("branchcode", S),
                ("returnbranch", S), ("timestamp", TS))

SCHEMAS: dict[str, T.StructType] = {
    "borrowers": _schema(
        ("borrowernumber", L), ("cardnumber", S), ("title", S), ("sex", S),
        ("dateofbirth", D), ("address", S), ("address2", S), ("city", S),
        ("state", S), ("altcontactcountry", S), ("email", S), ("phone", S),
        ("mobile", S), ("surname", S), ("firstname", S), ("contactname", S),
        ("contactfirstname", S), ("branchcode", S), ("categorycode", S),
        ("dateenrolled", D), ("dateexpiry", D), ("b_address", S),
        ("b_address2", S), ("b_city", S), ("b_state", S), ("b_zipcode", S),
        ("b_country", S), ("contactnote", S)),
    "borrower_attributes": _schema(("id", L), ("borrowernumber", L), ("code", S),
                                   ("attribute", S)),
    "biblio": _schema(("biblionumber", L), ("title", S), ("author", S),
                      ("itemtype", S), ("publicationyear", S), ("isbn", S),
                      ("datecreated", D), ("timestamp", TS), ("metadata", S)),
    "copies": _schema(
        ("itemnumber", L), ("biblionumber", L), ("barcode", S),
        ("dateaccessioned", D), ("price", T.DecimalType(10, 2)),
        ("homebranch", S), ("holdingbranch", S), ("location", S), ("ccode", S),
        ("itemcallnumber", S), ("copynumber", S), ("notforloan", I),
        ("damaged", I), ("withdrawn", I), ("itemlost", I), ("damaged_on", TS),
        ("withdrawn_on", TS), ("itemlost_on", TS), ("onloan", D),
        ("datelastborrowed", D), ("datelastseen", D), ("timestamp", TS)),
    "collection_codes": _schema(("ccode", S), ("lib", S), ("lib1", S), ("lib2", S),
                                ("lib3", S), ("lib4", S)),
    "old_issues": LOANS,
    "issues": LOANS,
    "loan_facts": _schema(
        ("pret_id", L), ("pret_source_id", L), ("pret_date_pret", TS),
        ("pret_date_retour_effectif", TS), ("pret_date_retour_prevue", TS),
        ("pret_nb_renouvellement", I), ("pret_site_pret_code", S),
        ("pret_bus_arret_code", S), ("pret_site_retour_code", S), ("adh_id", S),
        ("adh_sexe_code", S), ("adh_age", S), ("adh_geo_ville", S),
        ("adh_geo_iris_code", S), ("adh_inscription_carte_code", S),
        ("adh_inscription_site_code", S),
        ("adh_inscription_carte_personnalite_code", S),
        ("adh_inscription_nb_annees_adhesion", I), ("doc_biblio_id", L),
        ("doc_biblio_titre", S), ("doc_biblio_support_code", S),
        ("doc_biblio_annee_publication", I), ("doc_item_id", L),
        ("doc_item_code_barre", S), ("doc_item_collection_ccode", S),
        ("doc_item_site_detenteur_code", S), ("doc_item_localisation_code", S),
        ("doc_item_cote", S), ("doc_item_date_creation", D), ("updated_on", TS)),
    "holds": _schema(("reserve_id", L), ("borrowernumber", L), ("biblionumber", L),
                     ("itemnumber", L), ("reservedate", D), ("branchcode", S),
                     ("found", S), ("suspend", B), ("waitingdate", D),
                     ("cancellationdate", D), ("expirationdate", D),
                     ("timestamp", TS)),
    "kiosk_sessions": _schema(("log_line", L), ("log_file", S), ("start_text", S),
                              ("end_text", S), ("space", S), ("workstation", S),
                              ("cardnumber", S)),
    "gate_cells": _schema(("cell_id", L), ("file", S), ("sheet", S), ("row", I),
                          ("label", S), ("value", S)),
    "suggestions": _schema(
        ("suggestionid", L), ("suggestedby", L), ("suggesteddate", D),
        ("managedby", L), ("manageddate", D), ("acceptedby", L),
        ("accepteddate", D), ("rejectedby", L), ("rejecteddate", D),
        ("status", S), ("title", S), ("author", S), ("reason", S), ("note", S),
        ("branchcode", S), ("extracted_on", TS)),
}


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read ``<base>/<name>.parquet`` under its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{base.rstrip('/')}/{name}.parquet")


class Tables:
    """Lazy access to the source tables of one extract folder."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.base, name)
        raise AttributeError(name)

    def loans(self) -> DataFrame:
        """Open and closed loans together, tagged with their source."""
        from pyspark.sql import functions as F
        return (self.issues.withColumn("source", F.lit("open"))
                .unionByName(self.old_issues.withColumn("source", F.lit("closed"))))


def read_jdbc(spark: SparkSession, url: str, table: str, properties: dict[str, str] | None = None,
              partition_column: str | None = None, lower: int | None = None,
              upper: int | None = None, partitions: int | None = None,
              fetch_size: int = 10_000) -> DataFrame:
    """A table or a parenthesised query of an operational database, read over JDBC.

    With ``partition_column`` and its bounds the read is split into
    ``partitions`` range queries that run in parallel; ``fetch_size`` sets the
    rows fetched per round trip.  Filters and column choices made on the
    result are pushed into the database queries.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table) \
        .option("fetchsize", fetch_size)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partition_column:
        if lower is None or upper is None or not partitions:
            raise ValueError("a partitioned read needs lower, upper and partitions")
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", lower).option("upperBound", upper)
                  .option("numPartitions", partitions))
    return reader.load()

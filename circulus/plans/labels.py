"""Readable labels of the day's loan facts, for the search index and for people."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.dates import as_date, calendar_parts, ts_lit
from ..operators.classify import band
from ..operators.relate import decode
from ..sources.tables import Tables
from .collections import with_levels
from .members import AGE_BOUNDS, TENURE_BOUNDS, _band_sql
from .occupancy import UNKNOWN_STOP
from .survey import OPEN_ACCESS_LOCATIONS, survey_columns

SITE_LABELS = {"MED": "Médiathèque", "BUS": "Bibliobus", "MUS": "Musée"}
SEX_LABELS = {"F": "Féminin", "M": "Masculin", "NC": "Inconnu", "NP": "Non pertinent"}
PERSONALITY_LABELS = {"C": "Personne", "I": "Collectivité"}
CALENDAR_LABELS = {"year": "year", "month": "month", "weekday": "weekday_label", "hour": "hour"}


def label(code: str, labels: dict[str, str]) -> Column:
    """The label of a code; null for a null or unknown code."""
    pairs = F.create_map(*[F.lit(x) for pair in labels.items() for x in pair])
    return F.when(F.col(code).isin(*labels), pairs[F.col(code)])


def fact_labels(facts: DataFrame, collections: DataFrame, day, stops: dict[str, str] | None = None) -> DataFrame:
    """Labels of the facts updated on ``day``: calendar, sites, member, collection and survey.

    ``stops`` names the bookmobile stops; without it a stop is named by its code.
    """
    start = as_date(day)
    rows = facts.where((F.col("updated_on") >= ts_lit(start)) & (F.col("updated_on") < ts_lit(start + dt.timedelta(days=1))))
    rows = with_levels(rows, collections, "doc_item_collection_ccode")
    issued, returned = calendar_parts("pret_date_pret"), calendar_parts("pret_date_retour_effectif")
    survey = survey_columns("doc_item_collection_ccode", "doc_item_localisation_code", "doc_biblio_support_code")
    stop = F.when(F.col("pret_bus_arret_code") != UNKNOWN_STOP, F.concat(F.lit("Arrêt "), "pret_bus_arret_code"))
    age = F.when(F.col("adh_age").rlike(r"^[0-9]+\z"), F.col("adh_age").try_cast("int"))
    return rows.select(
        "pret_id",
        *[issued[part].alias(f"issue_{name}") for name, part in CALENDAR_LABELS.items()],
        *[returned[part].alias(f"return_{name}") for name, part in CALENDAR_LABELS.items()],
        label("pret_site_pret_code", SITE_LABELS).alias("issue_site"),
        label("pret_site_retour_code", SITE_LABELS).alias("return_site"),
        label("adh_inscription_site_code", SITE_LABELS).alias("member_site"),
        (stop if stops is None else label("pret_bus_arret_code", stops)).alias("stop"),
        label("adh_sexe_code", SEX_LABELS).alias("sex"),
        F.when(F.col("adh_age").isin("NC", "NP"), label("adh_age", SEX_LABELS)).otherwise(band(age, AGE_BOUNDS)).alias("age_band"),
        band("adh_inscription_nb_annees_adhesion", TENURE_BOUNDS).alias("tenure_band"),
        label("adh_inscription_carte_personnalite_code", PERSONALITY_LABELS).alias("personality"),
        "lib1", "lib2", "lib3", "lib4",
        *[survey[name].alias(name) for name in ("audience", "access", "institutional", "stock_class", "loan_class")])


def loan_fact_labels_job(spark: SparkSession, base: str, day="2025-12-23", stops: dict[str, str] | None = None) -> DataFrame:
    t = Tables(spark, base)
    return fact_labels(t.loan_facts, t.collection_codes, day, stops).drop("stock_class", "loan_class")


#: Code dictionaries of ``code_labels``: the fact or copy column with the code, and the labels that its dictionary gives.
FACT_CODES = {"area": ("adh_geo_iris_code", ["area", "district", "sector"]),
              "card": ("adh_inscription_carte_code", ["card", "card_type", "card_price"]),
              "location": ("doc_item_localisation_code", ["location"]),
              "document_type": ("doc_biblio_support_code", ["document_type"])}
COPY_CODES = {"status": ("notforloan", ["status"]), "damage": ("damaged", ["damage"]), "loss": ("itemlost", ["loss"]),
              "removal": ("withdrawn", ["removal"])}


def code_labels(facts: DataFrame, copies: DataFrame, dictionaries: dict[str, DataFrame]) -> DataFrame:
    """Labels of every fact's area, card, location and document type, and of its copy's present status.

    ``dictionaries`` has a table per entry of FACT_CODES and COPY_CODES, with
    ``code`` and these labels.  Codes must be equal as written; null and unknown
    ones give null.  ``on_loan`` is null where the copy is gone.  Copies are
    labelled before they meet the facts, which are many more.
    """
    def labelled(df: DataFrame, codes: dict[str, tuple[str, list[str]]]) -> DataFrame:
        for name, (column, labels) in codes.items():
            df = decode(df, column, dictionaries[name], "code", labels)
        return df

    present = copies.select(F.col("itemnumber").alias("doc_item_id"), F.col("onloan").isNotNull().alias("on_loan"),
                            *[column for column, _ in COPY_CODES.values()])
    rows = labelled(facts.select("pret_id", "doc_item_id", *[column for column, _ in FACT_CODES.values()]), FACT_CODES) \
        .join(labelled(present, COPY_CODES), "doc_item_id", "left")
    return rows.select("pret_id", *[label for _, labels in [*FACT_CODES.values(), *COPY_CODES.values()] for label in labels], "on_loan")


def _label_sql(column: str, labels: dict[str, str]) -> str:
    return f"CASE {column} " + " ".join(f"WHEN '{code}' THEN '{text}'" for code, text in labels.items()) + " END"


def _calendar_sql(column: str, prefix: str) -> str:
    days = "['1_Lundi', '2_Mardi', '3_Mercredi', '4_Jeudi', '5_Vendredi', '6_Samedi', '7_Dimanche']"
    return (f"strftime({column}, '%Y') AS {prefix}_year, strftime({column}, '%m') AS {prefix}_month, "
            f"{days}[isodow({column})] AS {prefix}_weekday, strftime({column}, '%H') AS {prefix}_hour")


LOAN_FACT_LABELS_SQL = f"""
SELECT pret_id, {_calendar_sql('pret_date_pret', 'issue')}, {_calendar_sql('pret_date_retour_effectif', 'return')},
  {_label_sql('pret_site_pret_code', SITE_LABELS)} AS issue_site, {_label_sql('pret_site_retour_code', SITE_LABELS)} AS return_site,
  {_label_sql('adh_inscription_site_code', SITE_LABELS)} AS member_site,
  CASE WHEN pret_bus_arret_code <> 'INC' THEN 'Arrêt ' || pret_bus_arret_code END AS stop,
  {_label_sql('adh_sexe_code', SEX_LABELS)} AS sex,
  CASE adh_age WHEN 'NC' THEN 'Inconnu' WHEN 'NP' THEN 'Non pertinent'
    ELSE {_band_sql("CASE WHEN regexp_full_match(adh_age, '[0-9]+') THEN TRY_CAST(adh_age AS INT) END", AGE_BOUNDS)} END AS age_band,
  {_band_sql('adh_inscription_nb_annees_adhesion', TENURE_BOUNDS)} AS tenure_band,
  {_label_sql('adh_inscription_carte_personnalite_code', PERSONALITY_LABELS)} AS personality,
  k.lib1, k.lib2, k.lib3, k.lib4,
  CASE WHEN starts_with(f.cc, 'J') OR f.cc IN ('A143', 'A144') OR (f.cc BETWEEN 'E01' AND 'E27' AND length(f.cc) = 3)
    OR (f.cc = 'P17' AND f.place = 'MED2A') THEN 'enfants' ELSE 'adultes' END AS audience,
  CASE WHEN f.place IN ({', '.join(f"'{place}'" for place in OPEN_ACCESS_LOCATIONS)}) THEN 'accès direct'
    ELSE 'accès indirect' END AS access,
  coalesce(f.place = 'MED0A', false) AS institutional
FROM (SELECT *, doc_item_collection_ccode AS cc, doc_item_localisation_code AS place FROM loan_facts) f
LEFT JOIN collection_codes k ON k.ccode = f.cc WHERE CAST(updated_on AS DATE) = DATE '2025-12-23'
"""

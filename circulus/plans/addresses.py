"""Resolve typed member addresses against an address register.

The register lists canonical addresses (house number and street) per town
with their street id and census area.  A member's address matches exactly
(as typed, with its town as typed), or else after normalisation: upper-case
ASCII, punctuation and runs of spaces as one space, and street-type
abbreviations written out.  Where the register's street id differs from the
stored one, the new street id and census area are proposed.

The register is reduced to one row per key before each join (the lowest
street id wins and the key is flagged ambiguous), so a member row is never
duplicated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.dates import col_
from ..functions.numbers import round_even
from ..operators.shares import with_share
from ..operators.similarity import nearest_text
from ..functions.text import collapse_spaces, normalise_text

# Abbreviations written out before comparing: street types and saints.
STREET_ABBREVIATIONS = {"R": "RUE", "AV": "AVENUE", "BD": "BOULEVARD", "PL": "PLACE",
                        "CHE": "CHEMIN", "IMP": "IMPASSE", "ST": "SAINT", "STE": "SAINTE"}

RESOLVED_COLUMNS = ["borrowernumber", "address", "city", "state", "altcontactcountry", "match",
                    "street_id", "census_area", "ambiguous", "proposed_street_id",
                    "proposed_census_area"]


def address_key(c) -> Column:
    """Upper-case ASCII address with dots, dashes, apostrophes and slashes as spaces
    and abbreviations written out."""
    out = F.regexp_replace(normalise_text(col_(c)), r"[.\-,]", " ")
    out = collapse_spaces(out)
    for short, full in STREET_ABBREVIATIONS.items():
        out = F.regexp_replace(out, rf"\b{short}\b", full)
    return out


def _one_per_key(register: DataFrame, address: Column, town: Column) -> DataFrame:
    return (register.select(address.alias("__a"), town.alias("__t"), "street_id", "census_area")
            .groupBy("__a", "__t")
            .agg(F.min_by(F.struct("street_id", "census_area"), F.col("street_id")).alias("r"),
                 (F.count("*") > 1).alias("ambiguous")))


def resolve_addresses(members: DataFrame, register: DataFrame) -> DataFrame:
    """Each member with an address: match kind (``exact``, ``normalised`` or
    ``none``), the register's street id and census area, and the proposed
    corrections where the stored street id differs."""
    m = members.where(F.col("address").isNotNull()) \
        .select("borrowernumber", "address", "city", "state", "altcontactcountry")
    exact = _one_per_key(register, F.col("address"), F.col("town"))
    normal = _one_per_key(register, address_key("address"), address_key("town"))
    j = (m.join(exact.select(F.col("__a").alias("__ea"), F.col("__t").alias("__et"),
                             F.col("r").alias("__er"), F.col("ambiguous").alias("__eamb")),
                (F.col("address") == F.col("__ea")) & (F.col("city") == F.col("__et")), "left")
         .join(normal.select(F.col("__a").alias("__na"), F.col("__t").alias("__nt"),
                             F.col("r").alias("__nr"), F.col("ambiguous").alias("__namb")),
               (address_key("address") == F.col("__na")) & (address_key("city") == F.col("__nt")),
               "left"))
    is_exact, is_norm = F.col("__ea").isNotNull(), F.col("__na").isNotNull()
    chosen = F.when(is_exact, F.col("__er")).otherwise(F.col("__nr"))
    match = F.when(is_exact, "exact").when(is_norm, "normalised").otherwise("none")
    differs = (match != "none") & ~F.col("state").eqNullSafe(chosen["street_id"])
    return j.select(
        "borrowernumber", "address", "city", "state", "altcontactcountry", match.alias("match"),
        chosen["street_id"].alias("street_id"), chosen["census_area"].alias("census_area"),
        F.coalesce(F.when(is_exact, F.col("__eamb")).otherwise(F.col("__namb")), F.lit(False))
        .alias("ambiguous"),
        F.when(differs, chosen["street_id"]).alias("proposed_street_id"),
        F.when(differs, chosen["census_area"]).alias("proposed_census_area"))


def correct_addresses(members: DataFrame, register: DataFrame) -> DataFrame:
    """Each member's address with the nearest one of the register in the member's town.

    ``members`` has borrowernumber, town, address, state and altcontactcountry;
    ``register`` has address_id, town, address, street_id and iris.  Addresses
    equal as written win over those equal once cleaned, and these over the most
    similar one (``pass`` says which); ties go to the smallest address_id.
    ``changed`` tells whether the proposed street or area is new to the member.
    Members without a town or an address are left out.
    """
    members = members.where("address is not null and town is not null")
    cleaned = normalise_text("address")
    entry = F.struct("address_id", F.col("address").alias("proposal"), "street_id", "iris")

    def first_by(text: Column, name: str) -> DataFrame:
        return register.groupBy("town", text.alias(name)).agg(F.min_by(entry, F.col("address_id")).alias(f"by_{name}"))

    direct = members.select("borrowernumber", "town", "address", "state", "altcontactcountry", cleaned.alias("cleaned")) \
        .join(first_by(F.col("address"), "address"), ["town", "address"], "left") \
        .join(first_by(cleaned, "cleaned"), ["town", "cleaned"], "left")
    texts = register.groupBy("town", cleaned.alias("text")).agg(F.min("address_id").alias("address_id"))
    corpus = texts.select(F.col("text").alias("doc")).union(members.select(cleaned))
    open_ = direct.where("by_address is null and by_cleaned is null").select("town", F.col("cleaned").alias("text"))
    similar = nearest_text(open_, texts, ref_order="address_id", within=["town"], corpus=corpus) \
        .join(register.select(F.col("address_id").alias("ord"), entry.alias("by_likeness")), "ord") \
        .select("town", F.col("query").alias("cleaned"), "by_likeness", "score")
    chosen = F.coalesce("by_address", "by_cleaned", "by_likeness")
    rows = direct.join(similar, ["town", "cleaned"], "left").withColumn("chosen", chosen)
    found = F.col("chosen").isNotNull()
    differs = ~F.col("state").eqNullSafe(F.col("chosen.street_id")) | ~F.col("altcontactcountry").eqNullSafe(F.col("chosen.iris"))
    return rows.select(
        "borrowernumber",
        F.when(F.col("by_address").isNotNull(), "exact").when(F.col("by_cleaned").isNotNull(), "cleaned")
        .when(found, "similar").otherwise("none").alias("pass"),
        "chosen.*", F.when(found, F.coalesce("score", F.lit(1.0))).otherwise(0.0).alias("score"),
        F.when(found, differs).alias("changed"))


def match_rate(resolved: DataFrame) -> DataFrame:
    """Members per match kind and their share of all members with an address."""
    counts = resolved.groupBy("match").agg(F.count("*").alias("members"))
    shared = with_share(counts, "members")
    return shared.select("match", "members", round_even("share", 1).alias("share"))

"""Requests from the public checked against the member file.

* ``verify_requests``: online requests name a card number and a birth date;
  the card must belong to an unexpired member (compared case-insensitively)
  and the birth date must be that member's.
* ``prepare_member_import``: registration forms collected on paper (for
  example during class visits) are renamed to member columns, given the
  import defaults, upper-cased where the catalogue expects it, and split into
  new members, members already enrolled and forms without parental consent.

Member-side keys are made distinct before each join, so a card held by two
records never duplicates a request or a form.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.dates import as_date
from ..functions.lenient import lenient_date

# ---------------------------------------------------------------- online requests

VERIFY_COLUMNS = ["request_id", "cardnumber", "birth_date_text", "birth_date", "card_found",
                  "birth_date_ok", "status"]


def verify_requests(requests: DataFrame, members: DataFrame, as_of,
                    birth_format: str = "dd/MM/yyyy") -> DataFrame:
    """Each request with ``card_found`` (an unexpired member holds the card),
    ``birth_date_ok`` (and has that birth date) and a status label.

    Requests carry ``request_id``, ``cardnumber`` and ``birth_date_text``; a
    birth date that does not parse exactly in ``birth_format`` never matches.
    """
    today = F.lit(as_date(as_of))
    current = members.where(F.col("cardnumber").isNotNull() & (F.col("dateexpiry") >= today)) \
        .select(F.lower(F.trim("cardnumber")).alias("card_key"), "dateofbirth")
    cards = current.select("card_key").distinct().withColumn("__card", F.lit(True))
    births = current.where(F.col("dateofbirth").isNotNull()).distinct() \
        .select(F.col("card_key").alias("__bcard"), F.col("dateofbirth").alias("__bdate"),
                F.lit(True).alias("__birth"))
    asked = requests.select("request_id", "cardnumber", "birth_date_text",
                            F.lower(F.trim("cardnumber")).alias("card_key"),
                            lenient_date("birth_date_text", birth_format, trim=True)
                            .alias("birth_date"))
    joined = (asked.join(cards, "card_key", "left")
              .join(births, (F.col("card_key") == F.col("__bcard"))
                    & (F.col("birth_date") == F.col("__bdate")), "left"))
    found = F.coalesce(F.col("__card"), F.lit(False))
    birth_ok = found & F.coalesce(F.col("__birth"), F.lit(False))
    return joined.select(
        "request_id", "cardnumber", "birth_date_text", "birth_date",
        found.alias("card_found"), birth_ok.alias("birth_date_ok"),
        F.when(~found, "unknown card").when(~birth_ok, "birth date differs")
        .otherwise("verified").alias("status"))


# ---------------------------------------------------------------- registration forms

# Form headings and the member columns they fill.
FORM_COLUMNS = {
    "numero de carte": "cardnumber", "civilite": "title", "nom de famille": "surname",
    "prenom": "firstname", "date de naissance": "dateofbirth", "autre nom": "othernames",
    "nom du garant": "contactname", "prenom du garant": "contactfirstname",
    "lieu naissance du garant": "altcontactsurname", "relation avec le garant": "relationship",
    "adresse": "address", "complement adresse": "address2", "ville": "city",
    "code postal": "zipcode", "telephone fixe": "phone",
}
# Heading of the parental-consent answer (OUI or NON).
CONSENT_COLUMN = "autorisation transmise ?"
UPPER_COLUMNS = ["cardnumber", "surname", "address", "city"]
NEW, ENROLLED, NO_CONSENT = "new", "already_enrolled", "no_consent"


def prepare_member_import(forms: DataFrame, members: DataFrame,
                          defaults: dict[str, str]) -> DataFrame:
    """Forms as member rows with ``import_status``: ``new``, ``already_enrolled``
    (the card number exists, compared upper-cased) or ``no_consent`` (anything
    but a yes to parental consent).  ``defaults`` are the values that every new
    member receives, such as enrolment site, card type and campaign.  The login is the card number and the first
    password the birth date.
    """
    renamed = forms.withColumnsRenamed({k: v for k, v in FORM_COLUMNS.items() if k in forms.columns})
    consent = F.upper(F.trim(F.col(f"`{CONSENT_COLUMN}`")))
    rows = renamed.withColumns({name: F.lit(value) for name, value in defaults.items()}) \
        .withColumns({c: F.upper(c) for c in UPPER_COLUMNS if c in renamed.columns}) \
        .withColumn("userid", F.col("cardnumber")) \
        .withColumn("password", F.date_format(F.col("dateofbirth").cast("date"), "yyyy-MM-dd")) \
        .withColumn("consent", consent).drop(CONSENT_COLUMN)
    existing = members.where(F.col("cardnumber").isNotNull()) \
        .select(F.upper("cardnumber").alias("__existing")).distinct()
    joined = rows.join(existing, rows["cardnumber"] == existing["__existing"], "left")
    status = (F.when(F.coalesce(F.col("consent") != "OUI", F.lit(True)), NO_CONSENT)
              .when(F.col("__existing").isNotNull(), ENROLLED).otherwise(NEW))
    return joined.withColumn("import_status", status).drop("__existing")


"""Matching two loan histories that share no loan id.

When loans were migrated from an older warehouse, the only way to tie a
legacy row to a source loan is by what both recorded: issue time, copy and
member.  ``cascade_match`` runs ordered passes with looser keys (exact time,
copy and member; exact time and copy; minute and copy); rows matched by one
pass leave both sides before the next.

Within one key, rows are paired one to one in id order, so a key repeated on
both sides never multiplies rows.  Every key contains the copy id, and a
copy cannot be lent more than a handful of times within one minute, so the
rows sharing a key are bounded; null keys never match.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.dates import add_months, as_date
from ..functions.pseudonym import pseudonym
from ..sources.tables import Tables

# Pass keys, from strictest to loosest, over the columns ts, minute, item, member.
DEFAULT_PASSES = [("ts", "item", "member"), ("ts", "item"), ("minute", "item")]
MATCH_COLUMNS = ["issue_id", "pret_id", "match_pass"]


def _keyed(df: DataFrame) -> DataFrame:
    return df.withColumn("minute", F.date_trunc("minute", "ts"))


def _ranked(df: DataFrame, keys: Sequence[str], id_col: str) -> DataFrame:
    usable = df
    for k in keys:
        usable = usable.where(F.col(k).isNotNull())
    w = Window.partitionBy(*keys).orderBy(id_col)
    return usable.select(id_col, *keys, F.row_number().over(w).alias("__rank"))


def cascade_match(left: DataFrame, right: DataFrame, left_id: str, right_id: str,
                  passes: Sequence[Sequence[str]] = DEFAULT_PASSES) -> DataFrame:
    """Pairs ``(left_id, right_id, match_pass)`` of each pass, then every
    unmatched row of either side with a null partner and a null pass.

    Both inputs carry their id and the columns ``ts``, ``item`` and ``member``.
    The id pairs of each pass are checkpointed to the shared checkpoint folder;
    the rows left for the next pass are the inputs minus all pairs found so
    far, so every pass reads the inputs once instead of recomputing the
    earlier passes.
    """
    a0, b0 = _keyed(left), _keyed(right)
    a, b = a0, b0
    found = None
    for n, keys in enumerate(passes, start=1):
        keys = list(keys)
        pairs = (_ranked(a, keys, left_id).join(_ranked(b, keys, right_id), [*keys, "__rank"])
                 .select(left_id, right_id, F.lit(n).alias("match_pass"))
                 .checkpoint(eager=True))
        found = pairs if found is None else found.unionByName(pairs)
        a = a0.join(found.select(left_id), left_id, "left_anti")
        b = b0.join(found.select(right_id), right_id, "left_anti")
    null_pass = F.lit(None).cast("int").alias("match_pass")
    lone_left = a.select(left_id, F.lit(None).cast("bigint").alias(right_id), null_pass)
    lone_right = b.select(F.lit(None).cast("bigint").alias(left_id), right_id, null_pass)
    return found.unionByName(lone_left).unionByName(lone_right)


def legacy_loan_match(closed: DataFrame, facts: DataFrame, salt: str) -> DataFrame:
    """Match closed source loans to warehouse fact rows without using the loan id.

    The member pass compares the warehouse pseudonym with the source member
    number pseudonymised under ``salt``; with another salt that pass matches
    nothing and the looser passes do the work.
    """
    source = closed.select("issue_id", F.col("issuedate").alias("ts"),
                           F.col("itemnumber").alias("item"),
                           pseudonym("borrowernumber", salt).alias("member"))
    warehouse = facts.select("pret_id", F.col("pret_date_pret").alias("ts"),
                             F.col("doc_item_id").alias("item"), F.col("adh_id").alias("member"))
    return cascade_match(source, warehouse, "issue_id", "pret_id").select(*MATCH_COLUMNS)


def legacy_loan_match_job(spark: SparkSession, base: str, salt: str = "sel") -> DataFrame:
    t = Tables(spark, base)
    return legacy_loan_match(t.old_issues, t.loan_facts, salt)


def _pass_sql(n: int, keys: Sequence[str], a: str, b: str) -> str:
    on = " AND ".join(f"x.{k} = y.{k}" for k in keys)
    notnull_a = " AND ".join(f"{k} IS NOT NULL" for k in keys)
    part = ", ".join(keys)
    return f"""
p{n} AS (SELECT x.issue_id, y.pret_id, {n} AS match_pass
  FROM (SELECT issue_id, {part}, row_number() OVER (PARTITION BY {part} ORDER BY issue_id) AS rk
        FROM {a} WHERE {notnull_a}) x
  JOIN (SELECT pret_id, {part}, row_number() OVER (PARTITION BY {part} ORDER BY pret_id) AS rk
        FROM {b} WHERE {notnull_a}) y ON {on} AND x.rk = y.rk),
{a}_{n} AS (SELECT * FROM {a} WHERE issue_id NOT IN (SELECT issue_id FROM p{n})),
{b}_{n} AS (SELECT * FROM {b} WHERE pret_id NOT IN (SELECT pret_id FROM p{n}))"""


def _legacy_sql() -> str:
    parts, a, b = [], "a0", "b0"
    for n, keys in enumerate(DEFAULT_PASSES, start=1):
        parts.append(_pass_sql(n, keys, a, b))
        a, b = f"{a}_{n}", f"{b}_{n}"
    passes = " UNION ALL ".join(f"SELECT * FROM p{n}" for n in range(1, len(DEFAULT_PASSES) + 1))
    return f"""
WITH a0 AS (SELECT issue_id, issuedate AS ts, date_trunc('minute', issuedate) AS minute,
                   itemnumber AS item,
                   substr(sha256('sel' || CAST(borrowernumber AS VARCHAR)), 33, 10) AS member
            FROM old_issues),
b0 AS (SELECT pret_id, pret_date_pret AS ts, date_trunc('minute', pret_date_pret) AS minute,
              doc_item_id AS item, adh_id AS member FROM loan_facts),
{','.join(parts)}
{passes}
UNION ALL SELECT issue_id, CAST(NULL AS BIGINT), CAST(NULL AS INT) FROM {a}
UNION ALL SELECT CAST(NULL AS BIGINT), pret_id, CAST(NULL AS INT) FROM {b}
"""


LEGACY_LOAN_MATCH_SQL = _legacy_sql()


# ---------------------------------------------------------------- migration of old layouts

# Column names of the old loan statistics layout and their current names.
LEGACY_LOAN_ALIASES = {
    "branch": "branchcode", "issue_branchcode": "branchcode", "sexe": "adh_sexe_code",
    "age": "adh_age", "ville": "adh_geo_ville", "iris": "adh_geo_iris_code",
    "arret_bus": "pret_bus_arret_code", "fidelite": "adh_inscription_nb_annees_adhesion",
}
# Coded columns a legacy row may already carry; a present value is kept.
LEGACY_LOAN_CODES = ["adh_sexe_code", "adh_age", "adh_geo_ville", "adh_geo_iris_code",
                     "pret_bus_arret_code", "adh_inscription_nb_annees_adhesion"]


def conform(df: DataFrame, aliases: dict[str, str]) -> DataFrame:
    """Rename old columns to their current names unless the current name exists."""
    renames = {old: new for old, new in aliases.items()
               if old in df.columns and new not in df.columns}
    return df.withColumnsRenamed(renames)


def migrate_legacy_loans(legacy: DataFrame, borrowers: DataFrame, copies: DataFrame,
                         biblio: DataFrame, salt: str,
                         aliases: dict[str, str] = LEGACY_LOAN_ALIASES) -> DataFrame:
    """Old loan rows in the coded fact layout.

    Codes are derived as for a nightly load (member, copy and title looked up
    by their ids); where the old row already carries a code, that code is kept.
    Old code columns that have no derivation are carried through.
    """
    from .warehouse import code_loans
    rows = conform(legacy, aliases)
    present = [c for c in LEGACY_LOAN_CODES if c in rows.columns]
    for c in ["issue_id", "returndate", "date_due", "renewals"]:
        if c not in rows.columns:
            rows = rows.withColumn(c, F.lit(None))
    rows = rows.select(*rows.columns, *[F.col(c).alias(f"__old_{c}") for c in present]) \
        .drop(*present)
    coded = code_loans(rows, borrowers, copies, biblio, salt,
                       keep=[f"__old_{c}" for c in present])
    kept = {c: (F.coalesce(F.col(f"__old_{c}"), F.col(c)) if c in coded.columns
                else F.col(f"__old_{c}")) for c in present}
    return coded.withColumns(kept).drop(*[f"__old_{c}" for c in present])


def migrate_legacy_sessions(legacy: DataFrame, salt: str, as_of) -> DataFrame:
    """Old session rows as coded session facts; codes already present are kept.

    The old row carries the member's town, area, age and card, so nothing is
    looked up.  A session without a member has no member codes, and sessions
    more than a year before ``as_of`` lose the pseudonym.
    """
    from .members import census_area, is_institution, personality, town_code
    known = F.col("borrowernumber").isNotNull()
    recent = F.to_date("heure_deb") >= F.lit(add_months(as_date(as_of), -12))
    unknown = F.when(is_institution(), "NP").otherwise("NC")
    codes = {
        "adh_sexe_code": F.coalesce("sexe", unknown),
        "adh_age": F.when(is_institution(), "NP").otherwise(F.coalesce(F.col("age").cast("string"), F.lit("NC"))),
        "adh_geo_ville": town_code("ville"), "adh_geo_iris_code": census_area("iris"),
        "adh_inscription_carte_code": F.col("categorycode"), "adh_inscription_site_code": F.col("branchcode"),
        "adh_inscription_carte_personnalite_code": personality(),
        "adh_inscription_nb_annees_adhesion": F.col("fidelite").cast("int"),
    }
    return legacy.select(
        F.col("heure_deb").alias("session_date_heure_deb"), F.col("heure_fin").alias("session_date_heure_fin"),
        F.lit("poste").alias("session_mode"), F.col("espace").alias("session_groupe"), F.col("poste").alias("session_poste"),
        F.when(recent, pseudonym("borrowernumber", salt)).alias("adh_id"),
        *[F.when(known, code).alias(name) for name, code in codes.items()])

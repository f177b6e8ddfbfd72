"""Rule-based classification and banding as native ``CASE`` expressions."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.dates import col_


def band(c, edges: Sequence[float], labels: Sequence[str] | None = None) -> Column:
    """Label of the highest lower bound not above the value; below the first bound or null gives null."""
    labels = list(labels) if labels is not None else [str(e) for e in edges]
    c = col_(c)
    out = F.lit(None).cast("string")
    for edge, label in zip(edges, labels):
        out = F.when(c >= F.lit(edge), F.lit(label)).otherwise(out)
    return out


class Rule(NamedTuple):
    """One line of a rule table.

    Lines with equal ``rule_id`` form one rule: every field named must hold one
    of its lines.  A line without a field makes a rule that always holds.
    """

    rule_id: int
    scheme: str
    result: str
    field: str | None = None
    test: str | None = None
    value: str | None = None


TESTS: dict[str, Callable[[Column, str], Column]] = {
    "equals": lambda c, value: c == value,
    "starts": lambda c, value: c.startswith(value),
    "equals_any_case": lambda c, value: F.upper(c) == value.upper(),
    "starts_any_case": lambda c, value: F.upper(c).startswith(value.upper()),
}


def rule_problems(rules: Sequence[Rule], fields: Sequence[str]) -> list[tuple[int, str]]:
    """(rule_id, what is wrong) of lines that name an unknown field or test, or no value."""
    found = []
    for r in rules:
        if r.field is not None:
            found += [(r.rule_id, f"unknown field {r.field}")] * (r.field not in fields)
            found += [(r.rule_id, f"unknown test {r.test}")] * (r.test not in TESTS)
            found += [(r.rule_id, "no value")] * (r.value is None)
    return found


def classify(df: DataFrame, rules: Sequence[Rule], ids: Sequence[str]) -> DataFrame:
    """``ids``, scheme, class, rule_id and fitting: one row per row of ``df`` and scheme of the table.

    The last rule that holds decides, by rule_id; ``fitting`` counts those that
    hold.  If none does, class and rule_id are null.  A null field never holds.
    Faulty rules stop the job before it reads anything.
    """
    problems = rule_problems(rules, df.columns)
    if problems:
        raise ValueError("; ".join(f"rule {i}: {what}" for i, what in problems))
    schemes: dict[str, dict[int, list[Rule]]] = {}
    for r in sorted(rules, key=lambda r: r.rule_id):
        schemes.setdefault(r.scheme, {}).setdefault(r.rule_id, []).append(r)
    rows = []
    for scheme, own in schemes.items():
        holds = {}
        for rule_id, lines in own.items():
            per_field: dict[str, Column] = {}
            for r in lines:
                if r.field is not None:
                    line = F.coalesce(TESTS[r.test](F.col(r.field).cast("string"), r.value), F.lit(False))
                    per_field[r.field] = per_field[r.field] | line if r.field in per_field else line
            holds[rule_id] = reduce(Column.__and__, per_field.values(), F.lit(True))
        last = F.coalesce(*[F.when(holds[i], F.struct(F.lit(own[i][0].result).alias("class"), F.lit(i).cast("long").alias("rule_id")))
                            for i in reversed(own)])
        fitting = reduce(Column.__add__, [h.cast("long") for h in holds.values()])
        rows.append(F.struct(F.lit(scheme).alias("scheme"), last["class"].alias("class"), last["rule_id"].alias("rule_id"),
                             fitting.alias("fitting")))
    return df.select(*ids, F.inline(F.array(*rows)))

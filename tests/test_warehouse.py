import json

import pytest


def test_label_loan_facts(spark, small_dir):
    from pyspark.sql import functions as F
    from circulus.plans.labels import fact_labels
    from circulus.sources.tables import Tables
    t = Tables(spark, small_dir)
    facts = t.loan_facts
    day = facts.agg(F.max("updated_on")).first()[0].date()
    out = fact_labels(facts, t.collection_codes, day)
    expected = facts.where(F.to_date("updated_on") == F.lit(day)).count()
    assert out.count() == expected
    cols = set(out.columns)
    assert {"lib1", "audience", "stock_class", "loan_class", "issue_weekday", "return_hour"} <= cols
    assert out.where(F.col("audience").isNull() | F.col("issue_year").isNull()).count() == 0

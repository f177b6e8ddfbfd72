"""Writers: each required output is written and read back."""

import gzip
import json

import pytest
from pyspark.sql import functions as F

from circulus.plans.activity import weekly_activity_job, write_weekly_table
from circulus.plans.loads import (gate_count_load_job, quarantined_session_lines,
                                  session_log_load_job, write_gate_counts, write_session_facts)
from circulus.plans.suggestions import run_suggestion_upsert, suggestion_upsert_job
from circulus.sources.sinks import export_delimited, write_search_bulk
from circulus.sources.tables import Tables


def test_gate_counts_backup_and_table(spark, small_dir, tmp_path):
    counts = gate_count_load_job(spark, small_dir)
    write_gate_counts(counts, str(tmp_path / "backup"), str(tmp_path / "entries"))
    backup = spark.read.option("header", True).csv(str(tmp_path / "backup"))
    table = spark.read.parquet(str(tmp_path / "entries"))
    assert backup.count() == table.count() == counts.count()


def test_session_facts_table_and_quarantine(spark, odd_dir, tmp_path):
    facts = session_log_load_job(spark, odd_dir)
    write_session_facts(facts, str(tmp_path / "sessions"))
    stored = spark.read.parquet(str(tmp_path / "sessions"))
    assert stored.count() == facts.count()
    assert {p.name.split("=")[0] for p in (tmp_path / "sessions").iterdir() if p.is_dir()} == {"month"}
    bad = quarantined_session_lines(Tables(spark, odd_dir).kiosk_sessions)
    assert bad.columns == ["log_line", "start_text"]


def test_weekly_table_rewrites_only_present_services(spark, small_dir, tmp_path):
    path = str(tmp_path / "weekly")
    weekly = weekly_activity_job(spark, small_dir)
    write_weekly_table(weekly, path)
    write_weekly_table(weekly.where(F.col("service") == "holds").limit(1), path)
    stored = spark.read.parquet(path)
    assert stored.where(F.col("service") == "loans").count() == \
        weekly.where(F.col("service") == "loans").count()
    assert stored.where(F.col("service") == "holds").count() == 1


def test_delimited_export_skips_empty(spark, tmp_path):
    empty = spark.createDataFrame([], "a int")
    assert export_delimited(empty, str(tmp_path / "none"), skip_empty=True) is False
    assert not (tmp_path / "none").exists()
    one = spark.createDataFrame([(1,)], "a int")
    assert export_delimited(one, str(tmp_path / "one"), skip_empty=True) is True


def test_search_bulk_files_are_written_in_parallel(spark, tmp_path):
    docs = spark.range(40).repartition(3).selectExpr("id as doc_id", "to_json(struct(id)) as body")
    write_search_bulk(docs, str(tmp_path / "bulk"), "loans")
    files = [p.read_text().splitlines() for p in (tmp_path / "bulk").glob("part-*")]
    assert len(files) == 3 and sum(map(len, files)) == 80
    for lines in files:
        for action, body in zip(lines[::2], lines[1::2], strict=True):
            assert json.loads(action)["index"]["_id"] == json.loads(body)["id"]


def test_suggestion_upsert_is_idempotent(spark, small_dir, tmp_path):
    path = str(tmp_path / "suggestions")
    fresh = Tables(spark, small_dir).suggestions
    staff = {i: f"Agent {i}" for i in range(1, 40)}
    run_suggestion_upsert(spark, path, fresh, staff, first_load=True)
    first = sorted(tuple(r) for r in spark.read.parquet(path).collect())
    run_suggestion_upsert(spark, path, fresh, staff)
    again = sorted(tuple(r) for r in spark.read.parquet(path).collect())
    assert first == again
    assert first == sorted(tuple(r) for r in suggestion_upsert_job(spark, small_dir).collect())


def test_rewrites_leave_no_staging_folder(spark, tmp_path):
    from pathlib import Path
    from circulus.session import checkpoint_root, discard_scratch
    from circulus.sources.sinks import overwrite_partitions, replace_table
    root = Path(checkpoint_root(spark).replace("file:", ""))

    def staged():
        return {p.name for p in root.glob("circulus-partitions-*")} | \
            {p.name for p in root.glob("circulus-table-*")}

    before = staged()
    table = str(tmp_path / "t")
    df = spark.createDataFrame([(1, "a"), (2, "b")], "id int, part string")
    df.write.partitionBy("part").parquet(table)
    overwrite_partitions(spark, spark.read.parquet(table).where("part = 'a'"), table, ["part"])
    replace_table(spark, df, str(tmp_path / "u"))
    assert staged() == before
    assert spark.read.parquet(table).count() == 2
    with pytest.raises(ValueError):
        discard_scratch(spark, str(tmp_path))


def test_only_the_result_stays_in_the_scratch_folder(spark, tmp_path, monkeypatch):
    from circulus import session
    from circulus.sources.sinks import stage, stage_result
    monkeypatch.setattr(session, "checkpoint_root", lambda _: f"file:{tmp_path}")

    def doubled():
        inner, _ = stage_result(spark, lambda: stage(spark, spark.range(5), "first")[0], "second")
        return stage(spark, inner.selectExpr("id * 2 AS id"), "third")[0]

    rows, folder = stage_result(spark, doubled, "last")
    assert sorted(r.id for r in rows.collect()) == [0, 2, 4, 6, 8]
    assert [f"file:{p}" for p in tmp_path.iterdir()] == [folder]

import datetime as dt

from pyspark.sql import functions as F

from circulus.plans.loads import session_facts
from circulus.sources.tables import Tables
from circulus.streaming.sessions import (STREAM_COLUMNS, read_session_table,
                                         start_session_stream)


def _rows(df):
    return sorted(df.collect(), key=lambda r: tuple((x is None, str(x)) for x in r))


def _split(df, folder, parts, order):
    df.repartitionByRange(parts, order).sortWithinPartitions(order).write.parquet(folder)


def test_session_stream_equals_batch_load_after_restart(spark, odd_dir, tmp_path):
    t = Tables(spark, odd_dir)
    src, table, ckpt = str(tmp_path / "in"), str(tmp_path / "table"), str(tmp_path / "ckpt")
    _split(t.kiosk_sessions, src, 4, "log_line")
    start_session_stream(spark, src, t.borrowers, table, ckpt, 1).awaitTermination()
    start_session_stream(spark, src, t.borrowers, table, ckpt, 1).awaitTermination()
    got = _rows(read_session_table(spark, table))
    want = _rows(session_facts(t.kiosk_sessions, t.borrowers).select(*STREAM_COLUMNS)
                 .distinct())
    assert got == want


def test_session_stream_drops_repeats_across_batches(spark, small_dir, tmp_path):
    t = Tables(spark, small_dir)
    lines = t.kiosk_sessions
    src = str(tmp_path / "in")
    lines.write.parquet(src + "/a")
    # The same lines exported a second time under new line numbers.
    lines.withColumn("log_line", F.col("log_line") + 10_000_000).write.parquet(src + "/b")
    table, ckpt = str(tmp_path / "table"), str(tmp_path / "ckpt")
    start_session_stream(spark, src + "/*", t.borrowers, table, ckpt, 1).awaitTermination()
    got = read_session_table(spark, table)
    assert got.count() == got.distinct().count()
    assert got.count() == session_facts(lines, t.borrowers).select(*STREAM_COLUMNS) \
        .distinct().count()


def test_session_stream_broadcasts_neither_members_nor_stored_sessions(spark, small_dir, tmp_path):
    t = Tables(spark, small_dir)
    src, table, ckpt = str(tmp_path / "in"), str(tmp_path / "table"), str(tmp_path / "ckpt")
    _split(t.kiosk_sessions, src, 2, "log_line")
    spark.conf.set("spark.sql.maxBroadcastTableSize", "1b")  # any broadcast fails
    try:
        start_session_stream(spark, src, t.borrowers, table, ckpt, 1).awaitTermination()
    finally:
        spark.conf.unset("spark.sql.maxBroadcastTableSize")
    assert read_session_table(spark, table).count() == \
        session_facts(t.kiosk_sessions, t.borrowers).select(*STREAM_COLUMNS).distinct().count()

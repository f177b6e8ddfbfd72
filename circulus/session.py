"""Spark session defaults and the shared checkpoint folder."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import SparkSession

# Settings that every job relies on: adaptive execution (runtime coalescing,
# skew-join splitting, broadcast conversion from measured sizes), ANSI
# arithmetic and zone-free timestamps.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
    # Checkpoint files of datasets that are no longer referenced are removed,
    # so the shared checkpoint folder does not grow with every run.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}

# Scratch folders made inside the innermost ``temporary_scratch`` block, if there is one.
_made: ContextVar[list[str] | None] = ContextVar("made", default=None)


def build_session(master: str | None = None, app: str = "circulus",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the library's defaults."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and staged tables.

    It comes from ``spark.checkpoint.dir``; a job never invents a machine-local
    folder, so a session without that setting is an error.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; jobs that stage "
                           "or checkpoint data need a shared folder")
    return root.rstrip("/")


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder under the checkpoint root for one run."""
    path = f"{checkpoint_root(spark)}/circulus-{purpose}-{uuid.uuid4().hex}"
    made = _made.get()
    if made is not None:
        made.append(path)
    return path


@contextmanager
def temporary_scratch(spark: SparkSession) -> Iterator[None]:
    """Delete every folder that ``scratch_path`` makes inside the block when it ends.

    What reads these folders must be written elsewhere by then.
    """
    made: list[str] = []
    token = _made.set(made)
    try:
        yield
    finally:
        _made.reset(token)
        for path in made:
            discard_scratch(spark, path)


def discard_scratch(spark: SparkSession, path: str) -> None:
    """Delete a folder made by ``scratch_path`` in this run, once nothing reads it.

    Only paths under the checkpoint root that carry the library's scratch
    prefix are accepted; anything else is refused.
    """
    root = checkpoint_root(spark)
    name = path.rstrip("/").rsplit("/", 1)[-1]
    if not path.startswith(root + "/") or not name.startswith("circulus-"):
        raise ValueError(f"not a scratch folder of this library: {path}")
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.delete(hadoop_path, True)

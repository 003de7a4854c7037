"""Spark session defaults and the shared checkpoint directory for intermediate results."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tablerefinery.errors import SetupError

CHECKPOINT_SETTING = "spark.checkpoint.dir"
SCRATCH_PREFIX = "tablerefinery-scratch-"

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column doubles the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Jobs share most of their generated code, and the default cache of 100 classes keeps evicting it.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # The JVM does not JIT-compile larger methods, so very wide tables run faster without whole-stage codegen.
    "spark.sql.codegen.hugeMethodLimit": "8000",
}


class Setting(NamedTuple):
    """An integer setting that can be overridden in the Spark session config."""

    key: str
    default: int

    def read(self, spark: SparkSession) -> int:
        """Return the configured value, or the default if unset."""
        return int(spark.conf.get(self.key, str(self.default)))


# Skew threshold: keys with more rows than this are salted in joins and split into slices for window functions.
HOT_KEY_ROWS = Setting("spark.tablerefinery.hotKeyRows", 25_000)
# A lookup table is broadcast only if its measured size does not exceed this threshold.
BROADCAST_BYTES = Setting("spark.tablerefinery.broadcastBytes", 16 * 1024 * 1024)


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. Omit `master` under spark-submit, which supplies it."""
    builder = SparkSession.builder.appName("tablerefinery").config(
        map=SESSION_DEFAULTS | (settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def overridden(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Temporarily override a Spark config value, restoring it on exit."""
    previous_value = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, previous_value)


def get_work_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory (`spark.checkpoint.dir`), which all executors must be able to access.

    Only local mode falls back to a temporary directory. On a cluster, files on a node's local disk
    are inaccessible to other nodes and are lost with that node.
    """
    sc = spark.sparkContext
    active_dir = sc.getCheckpointDir()
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or active_dir
    if checkpoint_dir is None:
        if sc.master.split("[")[0] != "local":
            raise SetupError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="tablerefinery-")
    if active_dir is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique scratch path under the checkpoint directory."""
    return f"{get_work_folder(spark)}/{SCRATCH_PREFIX}{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to the shared directory so that the result survives executor loss."""
    get_work_folder(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` for reuse in a loop and unpersist on exit. Lost partitions are recomputed from lineage."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()

"""Spark session setup and helpers for checkpointing and persisting intermediate results."""

import re
import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Optimise skewed joins even when doing so introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column triples the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
ROWS_PER_FILE = 100_000


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library defaults, overridden by `settings`."""
    builder = SparkSession.builder.appName("tickloom").config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory (`spark.checkpoint.dir`), shared by all executors.

    It may be left unset only in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir is None:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise ValueError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="tickloom-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def new_work_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory for the outputs of an ad-hoc run."""
    return f"{get_shared_folder(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, estimated_rows: int | None = None) -> DataFrame:
    """Eagerly checkpoint `rows` to shared storage to avoid recomputation or data loss.

    If `estimated_rows` is given, coalesce to a suitable number of partitions first. This avoids
    running one task per shuffle partition at every step when iterating over a small dataset.
    """
    get_shared_folder(rows.sparkSession)
    if estimated_rows is not None:
        parallelism = rows.sparkSession.sparkContext.defaultParallelism
        rows = rows.coalesce(max(parallelism, estimated_rows // ROWS_PER_FILE))
    return rows.checkpoint()


@contextmanager
def held_on_disk(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` to executor disk until the block exits. Lost partitions are recomputed.

    Unlike `materialize`, this preserves partitioning and sort order metadata, so joins and
    aggregations on the same key do not need another shuffle.
    """
    persisted_df = rows.persist(StorageLevel.DISK_ONLY)
    try:
        yield persisted_df
    finally:
        persisted_df.unpersist()

"""Utilities for Spark sessions, checkpointing, shuffle cleanup and concurrent actions."""

from __future__ import annotations

import atexit
import re
import shutil
import tempfile
import threading
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_SESSION_DEFAULTS = {
    # Let Spark clean up this session's unreferenced checkpoints; long-running streams need this.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}
_folder_lock = threading.Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. `master` defaults to the value passed to `spark-submit`."""
    builder = SparkSession.builder.appName("wearline")
    if master:
        builder = builder.master(master)
    return builder.config(map={**_SESSION_DEFAULTS, **(settings or {})}).getOrCreate()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory, setting it on the SparkContext if needed.

    `spark.checkpoint.dir` must be accessible to every executor. Only local mode may leave it
    unset, falling back to a temporary directory that is deleted on process exit.
    """
    sc = spark.sparkContext
    with _folder_lock:
        active_dir = sc.getCheckpointDir()
        checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or active_dir
        if not checkpoint_dir:
            if not re.fullmatch(r"local(\[.*\])?", sc.master):
                raise RuntimeError(
                    f"Set {CHECKPOINT_SETTING} to a folder on shared storage."
                )
            checkpoint_dir = tempfile.mkdtemp(prefix="wearline-")
            atexit.register(shutil.rmtree, checkpoint_dir, ignore_errors=True)
        if not active_dir:
            sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def checkpointed(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to shared storage so the result survives executor loss."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def release_checkpoint(df: DataFrame) -> None:
    """Delete the files that `checkpointed` wrote for `df`, which must not be read afterwards."""
    cleaner = df.sparkSession.sparkContext._jsc.sc().cleaner()
    if cleaner.isDefined():
        cleaner.get().doCleanCheckpoint(df._jdf.queryExecution().analyzed().rdd().id())


def release_shuffles(rows: DataFrame) -> None:
    """Delete the shuffle files used to compute `rows`. Call this after the result is stored.

    The files would otherwise stay on the executors until garbage collection runs on the driver.
    """
    rdd = rows.rdd
    # Spark only cleans up dependencies it has already resolved; toDebugString() resolves them.
    rdd.toDebugString()
    rdd.cleanShuffleDependencies(blocking=True)


def release_earlier_shuffles(rows: DataFrame) -> None:
    """Run the shuffles for `rows` and clean up all but the last, which suffices to read the result.

    If an executor is lost before the result is read, Spark recomputes the deleted shuffles.
    """
    rdd = rows.rdd._jrdd.rdd()
    rdd.toDebugString()
    while rdd.dependencies().size() == 1:
        dependency = rdd.dependencies().head()
        rdd = dependency.rdd()
        if dependency.getClass().getSimpleName() == "ShuffleDependency":
            rdd.cleanShuffleDependencies(True)
            return


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` for the duration of the block. Lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]

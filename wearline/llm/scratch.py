"""Intermediate tables written to shared storage so that they survive executor loss."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from wearline.session import get_checkpoint_dir
from wearline.sources.files import FileSystemClient

_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Create a scratch folder for the operators called in this context and delete it on exit.

    Their results may read from that folder, so write them elsewhere before the context exits.
    """
    checkpoint_dir = get_checkpoint_dir(spark)
    with FileSystemClient(spark, checkpoint_dir).temporary_folder(
        checkpoint_dir
    ) as folder:
        reset_token = _scope_folder.set(folder)
        try:
            yield
        finally:
            _scope_folder.reset(reset_token)


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path on shared storage. It is only cleaned up within a `scratch_scope`."""
    return f"{_scope_folder.get() or get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize_to_parquet(df: DataFrame, prefix: str) -> DataFrame:
    """Write `df` to shared Parquet and read it back, to compute it once and allow column pruning."""
    spark = df.sparkSession
    path = new_scratch_path(spark, prefix)
    df.write.parquet(path, compression="zstd")
    return spark.read.schema(df.schema).parquet(path)

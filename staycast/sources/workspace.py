"""Checkpointing, staging and caching of intermediate results, tolerant of executor loss."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from staycast.session import session_settings
from staycast.sources import files

CHECKPOINT_SETTING = "spark.checkpoint.dir"
# Shuffle files are not needed once a table is staged, so free their disk space immediately.
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def get_shared_folder(spark: SparkSession) -> str:
    """Return the configured checkpoint directory, falling back to one in the warehouse.

    A warehouse on local disk only works in local mode: on a cluster, executors cannot
    read each other's files.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if folder is None:
        folder = f"{spark.conf.get('spark.sql.warehouse.dir')}/checkpoints"
        if folder.startswith("file:") and not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
            )
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_run_folder(spark: SparkSession, name: str) -> str:
    """Return a unique path in shared storage for the outputs of one run."""
    return f"{get_shared_folder(spark)}/staycast/{name}-{uuid.uuid4().hex[:12]}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to shared storage, freezing its contents and partitioning."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def stage(rows: DataFrame, name: str) -> DataFrame:
    """Write a DataFrame to a Parquet staging table in shared storage and read it back.

    Unlike a checkpoint, the table supports column pruning and has a known size.
    """
    return _write_stage(rows, new_run_folder(rows.sparkSession, name))


def _write_stage(rows: DataFrame, path: str) -> DataFrame:
    with session_settings(rows.sparkSession, _SHUFFLE_CLEANUP_SETTINGS):
        rows.write.parquet(path, mode="errorifexists", compression="zstd")
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


class ScratchFolder:
    """Context manager for a temporary staging directory that is deleted on exit."""

    def __init__(self, spark: SparkSession, name: str) -> None:
        self._spark = spark
        self.folder = new_run_folder(spark, name)
        self._tables = 0

    def __enter__(self) -> ScratchFolder:
        return self

    def __exit__(self, *_: object) -> None:
        file_system, path = files.locate(self._spark, self.folder)
        file_system.delete(path, True)

    def stage(self, rows: DataFrame) -> DataFrame:
        self._tables += 1
        return _write_stage(rows, f"{self.folder}/{self._tables}")


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for the duration of the block. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def ensure_min_partitions(rows: DataFrame) -> DataFrame:
    """Ensure at least one partition per core before expensive per-row work.

    Intended for scans or materialized DataFrames. Shuffles only if there are too few partitions.
    """
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows
        if rows.rdd.getNumPartitions() >= parallelism
        else rows.repartition(parallelism)
    )

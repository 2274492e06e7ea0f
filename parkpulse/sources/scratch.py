"""Scratch storage in the cluster's shared checkpoint folder, which survives executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from functools import cache
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from parkpulse.sources.files import Folder

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def shared_folder(spark: SparkSession) -> str:
    """Return the folder set by ``spark.checkpoint.dir``, falling back to ``setCheckpointDir``.

    If neither is set, use a temporary folder in local mode and raise an error otherwise.
    """
    folder = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    return _local_folder()


@cache
def _local_folder() -> str:
    return tempfile.mkdtemp(prefix="parkpulse-")


def job_folder(spark: SparkSession, output_dir: str | None, name: str) -> str:
    """Return the path for ``name`` under ``output_dir`` or, if unset, a new scratch folder."""
    root = output_dir or f"{shared_folder(spark)}/parkpulse-{uuid4().hex}"
    return f"{root}/{name}"


def temporary_folder(spark: SparkSession) -> AbstractContextManager[str]:
    """Return a context manager that creates a shared scratch folder and deletes it on exit."""
    return Folder(spark, shared_folder(spark)).temporary_subfolder()


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` to a shared scratch table for reuse and to truncate its lineage.

    Unlike a checkpoint, Parquet supports column pruning and gives downstream joins accurate size
    statistics.
    """
    spark = rows.sparkSession
    path = job_folder(spark, None, "rows")
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame, eager: bool = True) -> Iterator[DataFrame]:
    """Cache ``rows`` within a ``with`` block, which also gives joins accurate size statistics.

    No scratch table is left behind, which suits long-running jobs. Lost blocks are recomputed.

    Size statistics take an extra pass. If ``eager`` is false, the first action fills the cache.
    """
    rows.persist()
    try:
        if eager:
            rows.count()
        yield rows
    finally:
        rows.unpersist()

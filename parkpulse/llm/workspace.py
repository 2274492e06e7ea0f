"""Intermediate tables in the cluster's shared storage, retained only as long as needed.

Writing a table protects it from executor loss and truncates its lineage. Upstream shuffle files can
then be deleted, so a job's peak disk usage is that of its largest step, not the sum of all steps.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from parkpulse.sources.files import Folder
from parkpulse.sources.scratch import job_folder, temporary_folder

SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
ARROW_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

# Rows can be several megabytes, so the writer must check the row group size from the first row.
PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": str(32 << 20),
    "parquet.page.size.row.check.min": "1",
}

Store = Callable[..., DataFrame]


def persist_table(df: DataFrame, bucket_by: tuple[int, str] | None = None) -> DataFrame:
    """Eagerly materialize ``df`` as a table that is retained for later reads.

    ``bucket_by`` is a bucket count and a column. A bucketed table can be joined or grouped on that
    column without a shuffle. Don't group a union of such tables: Spark 4.1 assumes the union keeps
    their partitioning and does not merge groups across them.
    """
    return _write_and_reload(df, job_folder(df.sparkSession, None, "rows"), bucket_by)


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Store]:
    """Yield a function like :func:`persist_table` whose tables are deleted on context exit."""
    with temporary_folder(spark) as folder:
        yield lambda df, bucket_by=None: _write_and_reload(
            df, f"{folder}/{uuid4().hex}", bucket_by
        )


def _write_and_reload(
    df: DataFrame, path: str, bucket_by: tuple[int, str] | None
) -> DataFrame:
    spark = df.sparkSession
    # Text batches are buffered off-heap and again in Python, so cap their size unless the session
    # already sets a limit. The setting is not restored because results are often read later.
    if spark.conf.get(ARROW_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(ARROW_BATCH_BYTES_SETTING, "8m")
    previous_cleanup = spark.conf.get(SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(SHUFFLE_CLEANUP_SETTING, "true")
    try:
        if bucket_by:
            return _write_bucketed(df, path, *bucket_by)
        df.write.options(**PARQUET_OPTIONS).parquet(path)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_SETTING, previous_cleanup)
    return spark.read.schema(df.schema).parquet(path)


def _write_bucketed(
    df: DataFrame, path: str, num_buckets: int, column: str
) -> DataFrame:
    """Write ``df`` as a bucketed table and read it back.

    Spark reads bucket metadata only from its catalog, so the table is registered until it is loaded.
    """
    spark = df.sparkSession
    table_name = f"parkpulse_{uuid4().hex}"
    writer = df.write.options(**PARQUET_OPTIONS).bucketBy(num_buckets, column)
    writer.saveAsTable(table_name, format="parquet", path=Folder(spark, path).uri())
    try:
        return spark.table(table_name)
    finally:
        spark.sql("DROP TABLE IDENTIFIER(?)", [table_name])

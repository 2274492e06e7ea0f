"""Publish results to a fixed path as a plain Parquet folder that any tool can read.

Spark's overwrite mode deletes the old data before writing the new. Instead, each run is written to
a staging folder and renamed into place once complete, and the previous output is archived::

    <folder>/<name>/                  latest output
    <folder>/_drafts/<name>-<id>/     in-progress or failed writes
    <folder>/_replaced/<name>-<id>/   previous outputs

The target path is briefly missing between the two renames. The gap is longer on stores that
implement rename as a copy, so on those, notify readers when a run has finished.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from parkpulse.sources.files import Folder


@contextmanager
def replacing(spark: SparkSession, address: str) -> Iterator[str]:
    """Yield a staging path that replaces ``address`` if the block exits without an error."""
    parent, _, name = Folder(spark, address).uri().rpartition("/")
    folder = Folder(spark, parent)
    run_id = f"{name}-{uuid4().hex}"
    yield f"{parent}/_drafts/{run_id}"
    if folder.has(name):
        folder.rename(name, f"_replaced/{run_id}")
    folder.rename(f"_drafts/{run_id}", name)


def publish(df: DataFrame, address: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Replace the data at ``address`` with ``df`` and return a DataFrame that reads it back."""
    with replacing(df.sparkSession, address) as staging_path:
        df.write.parquet(staging_path, partitionBy=list(partition_by) or None)
    return df.sparkSession.read.schema(df.schema).parquet(address)


def create_database(spark: SparkSession, database: str) -> None:
    """Create a catalog database for views if it does not exist."""
    spark.sql("CREATE DATABASE IF NOT EXISTS IDENTIFIER(?)", [database])


def expose_as_view(spark: SparkSession, address: str, view: str) -> None:
    """Create or replace a catalog view over a Parquet folder so SQL tools can query it by name."""
    name = ".".join(map(_quote_identifier, view.split(".")))
    folder = _quote_identifier(Folder(spark, address).uri())
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS SELECT * FROM parquet.{folder}")


def _quote_identifier(identifier: str) -> str:
    return "`" + identifier.replace("`", "``") + "`"

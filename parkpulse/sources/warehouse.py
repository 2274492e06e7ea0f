"""A single interface to the twelve input tables, regardless of where they are stored."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from datetime import date
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from parkpulse.concurrency import map_concurrently
from parkpulse.functions.dates import utc_midnight
from parkpulse.sources.schemas import FACTS, SCHEMAS, conform_to_schema

CATALOG_PREFIX = "catalog:"


def table_path(data_dir: str, table: str) -> str:
    """Return a table's path under ``data_dir``, which may be a Parquet file or folder."""
    return f"{data_dir}/{table}.parquet"


class Warehouse:
    """Lazily loaded tables, accessed by name: ``warehouse["fact_revenue"]``.

    Every transformation takes a warehouse, so the same code runs on files, catalog tables, a
    point-in-time view of the facts or a stream.
    """

    def __init__(self, spark: SparkSession, open_table: Callable[[str], DataFrame]):
        self.spark = spark
        self._open_table = cache(open_table)

    def __getitem__(self, table: str) -> DataFrame:
        return self._open_table(table)

    @classmethod
    def at(cls, spark: SparkSession, source: str) -> Warehouse:
        """Create a warehouse from a folder path or a ``catalog:<database>`` reference."""
        if not source.startswith(CATALOG_PREFIX):
            return cls.from_folder(spark, source)
        database = source.removeprefix(CATALOG_PREFIX)
        return cls.from_catalog(
            spark, {table: f"{database}.{table}" for table in SCHEMAS}
        )

    @classmethod
    def from_folder(cls, spark: SparkSession, data_dir: str) -> Warehouse:
        """Create a warehouse from ``<table>.parquet`` tables, enforcing their declared schemas.

        The file schema is validated rather than overridden, because a reader given an explicit
        schema silently fills missing columns with nulls.
        """
        return cls(
            spark,
            lambda table: conform_to_schema(
                table, spark.read.parquet(table_path(data_dir, table))
            ),
        )

    @classmethod
    def from_catalog(cls, spark: SparkSession, names: Mapping[str, str]) -> Warehouse:
        """Create a warehouse from catalog tables or views, with name overrides in ``names``."""
        return cls(
            spark,
            lambda table: conform_to_schema(
                table, spark.table(names.get(table, table))
            ),
        )

    def checked(self) -> Warehouse:
        """Eagerly open all twelve tables to validate their schemas and pin their file listings."""
        map_concurrently(self.spark, self._open_table, SCHEMAS)
        return self

    def replacing(self, **tables: DataFrame) -> Warehouse:
        """Return a warehouse with the given tables overridden, e.g. by streams or cleaned data."""
        return Warehouse(
            self.spark, lambda name: tables[name] if name in tables else self[name]
        )

    def through(self, end_date: date, **date_columns: str) -> Warehouse:
        """Return a warehouse with the given facts filtered to dates on or before ``end_date``."""

        def open_table(table: str) -> DataFrame:
            df = self[table]
            date_column = date_columns.get(table)
            return df.where(col(date_column) <= end_date) if date_column else df

        return Warehouse(self.spark, open_table)

    def loaded_before(self, day: date) -> Warehouse:
        """Return a warehouse with facts loaded before ``day`` (UTC) and unfiltered dimensions."""

        def open_table(table: str) -> DataFrame:
            df = self[table]
            return (
                df.where(col("loaded_at") < utc_midnight(day)) if table in FACTS else df
            )

        return Warehouse(self.spark, open_table)

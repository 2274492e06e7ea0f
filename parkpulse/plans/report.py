"""Publish the snapshot and its park and date dimensions from catalog tables to catalog views."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, quarter, year

from parkpulse.defaults import AS_OF
from parkpulse.measures.parks import PARK
from parkpulse.plans.history import previous_run
from parkpulse.plans.snapshot import build_snapshot
from parkpulse.sources.files import Folder
from parkpulse.sources.published import create_database, expose_as_view, replacing
from parkpulse.sources.schemas import SCHEMAS
from parkpulse.sources.scratch import job_folder
from parkpulse.sources.warehouse import CATALOG_PREFIX, Warehouse, table_path

REPORT_FOLDER = "membership_report"
REPORT_TABLES = ["snapshot", "parks", "dates"]
PARK_COLUMNS = ["locationname", "district", "region", "country"]


def publish_report(
    spark: SparkSession,
    table_names: Mapping[str, str],
    destination: str,
    as_of: date | None = None,
    database: str = REPORT_FOLDER,
) -> DataFrame:
    """Publish the monthly report from catalog tables and return it via :func:`read_report`.

    ``as_of`` defaults to today. ``table_names`` maps inputs to fully qualified catalog names where
    they differ from the defaults. All inputs are validated before anything is written. The Parquet
    directories ``snapshot``, ``parks`` and ``dates`` under ``destination`` are replaced together
    and registered as views with the same names in ``database``.
    """
    warehouse = Warehouse.from_catalog(spark, table_names).checked()
    location_versions = warehouse["dim_location"].select(*PARK, *PARK_COLUMNS)
    snapshot = build_snapshot(warehouse, as_of or date.today())
    record_date = col("sk_date_record")
    with replacing(spark, destination) as staging_dir:
        snapshot.write.parquet(f"{staging_dir}/snapshot")
        staged_df = spark.read.schema(snapshot.schema).parquet(
            f"{staging_dir}/snapshot"
        )
        parks = staged_df.select(*PARK).distinct()
        parks.join(location_versions, PARK, "left").write.parquet(
            f"{staging_dir}/parks"
        )
        calendar_cols = {
            "calendar_year": year(record_date),
            "calendar_quarter": quarter(record_date),
        }
        staged_df.select(record_date).distinct().withColumns(
            calendar_cols
        ).write.parquet(f"{staging_dir}/dates")
    create_database(spark, database)
    for table in REPORT_TABLES:
        expose_as_view(spark, f"{destination}/{table}", f"{database}.{table}")
    return read_report(spark, destination)


def read_report(spark: SparkSession, destination: str) -> DataFrame:
    """Read the published snapshot from Parquet and join it to its park and date dimensions."""
    snapshot, parks, dates = (
        spark.read.parquet(f"{destination}/{name}") for name in REPORT_TABLES
    )
    return (
        snapshot.join(parks, PARK)
        .join(dates, "sk_date_record")
        .select(*snapshot.columns, *PARK_COLUMNS, "calendar_year", "calendar_quarter")
    )


def catalog_names(spark: SparkSession, source: str, database: str) -> dict[str, str]:
    """Return each input's catalog name, first creating views in ``database`` for file inputs."""
    if source.startswith(CATALOG_PREFIX):
        return {
            table: f"{source.removeprefix(CATALOG_PREFIX)}.{table}" for table in SCHEMAS
        }
    create_database(spark, database)
    for table in SCHEMAS:
        expose_as_view(spark, table_path(source, table), f"{database}.{table}")
    return {table: f"{database}.{table}" for table in SCHEMAS}


def catalog_report_publish(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = AS_OF,
    database: str = REPORT_FOLDER,
) -> DataFrame:
    """Publish the snapshot and its park and date dimensions to fixed paths and catalog views.

    Calls :func:`publish_report` with a fixed as-of date and writes to ``membership_report``. If
    nothing has been published yet, the previous month's run is published first, so there is always
    a prior version to compare against.
    """
    table_names = catalog_names(spark, data_dir, database)
    destination = job_folder(spark, output_dir, REPORT_FOLDER)
    if not Folder(spark, destination).names():
        publish_report(spark, table_names, destination, previous_run(as_of), database)
    return publish_report(spark, table_names, destination, as_of, database)

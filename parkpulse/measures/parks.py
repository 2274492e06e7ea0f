"""Map location keys to parks.

A park gets a new location key whenever its master data changes, and facts reference the key in
effect at the time. Reporting on the park's current key keeps a month with such a change in one row.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, last_day

from parkpulse.functions.rules import REPORTED_COUNTRIES
from parkpulse.functions.values import all_not_null
from parkpulse.operators.joins import broadcast_if_small
from parkpulse.sources.warehouse import Warehouse

PARK = ["sk_location"]
PARK_MONTH = ["month_end", "sk_location"]
NO_AREA = "(none)"


def reported_locations(
    warehouse: Warehouse, countries: Sequence[str] = REPORTED_COUNTRIES
) -> DataFrame:
    """Return the location keys in ``countries``, each with its park's current key."""
    locations = warehouse["dim_location"].where(col("country").isin(*countries))
    return locations.select("sk_location", "sk_location_active")


def with_park_key(warehouse: Warehouse, df: DataFrame) -> DataFrame:
    """Filter to reported locations and add the current park key as ``sk_location_active``."""
    return df.join(broadcast_if_small(reported_locations(warehouse)), "sk_location")


def map_to_park(warehouse: Warehouse, df: DataFrame) -> DataFrame:
    """Filter to reported locations and replace ``sk_location`` with the current park key."""
    joined = with_park_key(warehouse, df).drop("sk_location")
    return joined.withColumnRenamed("sk_location_active", "sk_location")


def map_to_park_month(warehouse: Warehouse, df: DataFrame, date_col: str) -> DataFrame:
    """Apply :func:`map_to_park` to rows with a non-null ``date_col``, adding its ``month_end``."""
    dated = df.where(all_not_null(date_col))
    return map_to_park(warehouse, dated.withColumn("month_end", last_day(date_col)))


def with_areas(warehouse: Warehouse, df: DataFrame) -> DataFrame:
    """Add the ``region`` and ``district`` of each park's current version."""
    areas = warehouse["dim_location"].select("sk_location", "region", "district")
    joined = df.join(broadcast_if_small(areas), "sk_location", "left")
    return joined.fillna(NO_AREA, ["region", "district"])


def location_map(
    spark: SparkSession, data_dir: str, countries: Sequence[str] = REPORTED_COUNTRIES
) -> DataFrame:
    """Return every location key in the reported countries, with its park's current key.

    Each version is filtered on its own country, so only some of a park's versions may be included.
    """
    return reported_locations(Warehouse.at(spark, data_dir), countries)


def membership_base(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the membership rows in the report's scope, unchanged, with the current park key."""
    warehouse = Warehouse.at(spark, data_dir)
    memberships = with_park_key(
        warehouse, warehouse["fact_membership"].drop("loaded_at")
    )
    keys = ["sk_location", "sk_location_active", "sk_product", "sk_booking"]
    return memberships.select(
        *keys, *(name for name in memberships.columns if name not in keys)
    )

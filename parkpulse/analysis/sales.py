"""Membership cross-sell analysis: add-on sales by employee, sock attachment and product affinity."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    desc,
    explode,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    when,
    xxhash64,
)

from parkpulse.functions.rules import ADMISSION_GROUP, SOCKS_GROUP
from parkpulse.functions.values import coalesce_zero, all_not_null, safe_divide
from parkpulse.measures.addons import addon_sales
from parkpulse.measures.parks import PARK, PARK_MONTH
from parkpulse.measures.socks import booked_goods, booked_joiners
from parkpulse.operators.counting import count_distinct_where
from parkpulse.operators.frames import spread, union_all
from parkpulse.operators.joins import skew_aware_join
from parkpulse.sources.scratch import materialize
from parkpulse.sources.warehouse import Warehouse

MIN_BASKETS = 5
BLOCK_PRODUCTS = 256


def compare_sellers(warehouse: Warehouse) -> DataFrame:
    """Compare each employee's share of add-ons sold to minors with colleagues at the same park."""
    seller_keys = [*PARK, "sk_bookingcreatedbyemployee"]
    sales = addon_sales(warehouse, seller_keys).where(
        all_not_null(*seller_keys, "sk_ticket")
    )
    conditions = {"addons": lit(True), "under18": col("held_by_minor")}
    seller_counts = materialize(
        count_distinct_where(sales, seller_keys, "sk_ticket", conditions)
    )
    park_totals = seller_counts.groupBy(*PARK).agg(
        *(F.sum(name).alias(f"park_{name}") for name in conditions)
    )
    addons = col("addons")
    under18 = col("under18")
    colleague_share = safe_divide(
        col("park_under18") - under18, col("park_addons") - addons
    )
    return skew_aware_join(seller_counts, park_totals, PARK).select(
        *seller_counts.columns,
        safe_divide(under18, addons).alias("under18_share"),
        colleague_share.alias("colleague_share"),
    )


def estimate_member_socks_bounds(warehouse: Warehouse) -> DataFrame:
    """Estimate lower and upper bounds on socks sold to members per park-month.

    The lower bound allocates a booking's socks to day guests first, the upper to members first.
    """

    def sum_quantity(product_group: str) -> Column:
        return F.sum(
            when(col("holygrailgroup") == product_group, col("ticketquantity"))
        )

    booking_quantities = (
        booked_goods(warehouse, SOCKS_GROUP, ADMISSION_GROUP)
        .groupBy("sk_booking")
        .agg(
            sum_quantity(SOCKS_GROUP).alias("socks"),
            sum_quantity(ADMISSION_GROUP).alias("admissions"),
        )
    )
    remaining_socks = greatest(
        coalesce_zero("socks") - coalesce_zero("admissions"), lit(0)
    )
    return (
        booked_joiners(warehouse)
        .groupBy(*PARK_MONTH, "sk_booking")
        .agg(count_distinct("sk_ticket").alias("tickets"))
        .join(booking_quantities, "sk_booking", "left")
        .groupBy(*PARK_MONTH)
        .agg(
            F.sum("tickets").alias("members"),
            F.sum(least("tickets", remaining_socks)).alias("socks_at_least"),
            F.sum(least("tickets", coalesce_zero("socks"))).alias("socks_at_most"),
        )
    )


def get_basket_items(warehouse: Warehouse) -> DataFrame:
    """Return the distinct products sold on each membership booking."""
    return (
        warehouse["fact_revenue"]
        .where((col("ticketquantity") > 0) & all_not_null("sk_product"))
        .select("sk_booking", "sk_product")
        .distinct()
        .join(
            warehouse["fact_membership"].select("sk_booking").distinct(), "sk_booking"
        )
    )


def build_block_pairs(items: DataFrame) -> DataFrame:
    """Count the baskets containing each pair of product blocks, ``near`` and ``far``.

    Each basket is hash-partitioned into blocks of about ``BLOCK_PRODUCTS`` products, with one row
    per block pair, so no single task holds a large basket or generates all of its product pairs.
    Identical block pairs are aggregated into one row.
    """
    num_blocks = ceil(count("*") / BLOCK_PRODUCTS).alias("blocks")
    basket_sizes = items.groupBy("sk_booking").agg(num_blocks, count("*").alias("size"))
    block_id = pmod(xxhash64("sk_product"), col("blocks")).alias("block")
    blocks = materialize(
        skew_aware_join(items, basket_sizes, ["sk_booking"], counted_in="size")
        .groupBy("sk_booking", "blocks", block_id)
        .agg(sort_array(collect_set("sk_product")).alias("near"))
    )
    large_basket_blocks = blocks.where(col("blocks") > 1)
    replicated_blocks = large_basket_blocks.withColumn(
        "other", explode(sequence(lit(0), col("blocks") - 1))
    )
    lower_blocks = replicated_blocks.where(col("block") < col("other"))
    upper_blocks = replicated_blocks.where(col("block") > col("other")).selectExpr(
        "sk_booking", "other AS block", "block AS other", "near AS far"
    )
    cross_block_pairs = lower_blocks.join(
        upper_blocks, ["sk_booking", "block", "other"]
    )
    return union_all([blocks, cross_block_pairs]).groupBy("near", "far").count()


def _count_cooccurrences(items: DataFrame) -> DataFrame:
    """Count baskets per product pair. If ``far`` is null, products are paired within ``near``."""
    paired_products = coalesce(
        "far", F.slice("near", col("position") + 2, size("near"))
    )
    pair_keys = least("one", "other").alias("product_a"), greatest(
        "one", "other"
    ).alias("product_b")
    return (
        spread(build_block_pairs(items), "near", "far")
        .select("*", posexplode("near").alias("position", "one"))
        .select("one", explode(paired_products).alias("other"), "count")
        .groupBy(*pair_keys)
        .agg(F.sum("count").alias("together"))
    )


def compute_product_affinity(
    warehouse: Warehouse, min_baskets: int = MIN_BASKETS
) -> DataFrame:
    """Compute lift for product pairs that occur in at least ``min_baskets`` baskets.

    A qualifying pair has two frequent products and must occur outside the ``min_baskets - 1``
    largest baskets. Candidate generation therefore skips infrequent products and those baskets,
    which would include any catch-all booking. The largest baskets only add to the counts of
    candidate pairs generated from the rest.
    """
    items = materialize(get_basket_items(warehouse))
    baskets_by_size = (
        items.groupBy("sk_booking").count().orderBy(desc("count"), "sk_booking")
    )
    largest_basket_ids = [
        basket["sk_booking"] for basket in baskets_by_size.take(min_baskets - 1)
    ]
    in_largest = col("sk_booking").isin(largest_basket_ids)
    frequent_products = (
        items.groupBy("sk_product")
        .agg(
            count("*").alias("bookings"),
            collect_set(when(in_largest, col("sk_booking"))),
        )
        .where(col("bookings") >= min_baskets)
    )
    candidate_items = skew_aware_join(
        items.where(~in_largest), frequent_products, ["sk_product"], "left_semi"
    )
    pair_count = col("together") + size(array_intersect("largest_a", "largest_b"))
    total_baskets = items.select(count_distinct("sk_booking")).scalar()
    expected_count = (
        col("bookings_a").cast("double") * col("bookings_b") / total_baskets
    )
    return (
        _count_cooccurrences(candidate_items)
        .join(
            frequent_products.toDF("product_a", "bookings_a", "largest_a"), "product_a"
        )
        .join(
            frequent_products.toDF("product_b", "bookings_b", "largest_b"), "product_b"
        )
        .select(
            "product_a",
            "product_b",
            pair_count.alias("bookings_both"),
            "bookings_a",
            "bookings_b",
        )
        .where(col("bookings_both") >= min_baskets)
        .withColumn("lift", col("bookings_both") / expected_count)
    )


def seller_addon_abuse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each employee's share of parent add-ons sold to minors with colleagues at the park.

    A share far above the colleagues' suggests that the cheap adult plan is being sold for children.
    """
    return compare_sellers(Warehouse.at(spark, data_dir))


def sock_attach_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bounds on sock attachment, since bookings do not record who the socks were for.

    One row per park and join month. ``socks_at_least`` first allocates a pair to each day
    admission, while ``socks_at_most`` matches the snapshot's figure.
    """
    return estimate_member_socks_bounds(Warehouse.at(spark, data_dir))


def signup_product_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lift of product pairs bought together on membership bookings.

    One row per pair found on at least five bookings. A ``lift`` of 1 indicates independence.
    """
    return compute_product_affinity(Warehouse.at(spark, data_dir))

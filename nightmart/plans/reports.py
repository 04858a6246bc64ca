"""Reports on the mart.

Duplicates in ``fact`` do not affect any report, so it may be the stored fact table or one of the cheaper
projections in :mod:`nightmart.plans.star`. A key with several dimension rows is counted under each of them.
Distinct counts are exact and are shuffled by the counted value, which spreads a skewed group across partitions.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    grouping,
    lit,
    trunc,
    try_divide,
    when,
)

from nightmart.feeds import CUSTOMER, LINEITEM, NATION, ORDERS
from nightmart.operators.cooccurrence import repeated_pairs
from nightmart.operators.joins import skew_aware_join, lookup_join, semi_join
from nightmart.operators.ranking import top_per_group
from nightmart.operators.salting import NO_KEYS
from nightmart.plans.star import FACT, CoreFrames
from nightmart.sources.scratch import materialize


def buyers_by_region(fact: DataFrame, dim_nation: DataFrame) -> DataFrame:
    """Count distinct buyers at each ``level``: nation, region and overall. Counts are not additive across levels."""
    geo_cols = ["r_name", "n_nationkey", "n_name"]
    buyers = fact.select("n_nationkey", "c_custkey").distinct()
    joined = skew_aware_join(
        buyers, dim_nation.select(*geo_cols).distinct(), ["n_nationkey"], "left"
    )
    level = (
        when(grouping("r_name") == 1, "all")
        .when(grouping("n_name") == 1, "region")
        .otherwise("nation")
    )
    counts = joined.groupingSets([geo_cols, ["r_name"], []], *geo_cols).agg(
        level.alias("level"), _distinct_customer_count()
    )

    # Grouping sets produce no grand total for an empty fact table, so add a zero total as a fallback.
    zero_total = fact.sparkSession.range(1).select(
        lit("all").alias("level"), col("id").alias("customer_number")
    )
    levels = counts.unionByName(zero_total, allowMissingColumns=True).groupBy(
        "level", *geo_cols
    )
    return levels.agg(F.max("customer_number").alias("customer_number"))


def buyers_by_segment(fact: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Count distinct buyers and orders per nation key and market segment."""
    segments = dim_customer.select("c_custkey", "c_mktsegment").distinct()
    joined = skew_aware_join(fact, segments, ["c_custkey"])
    return joined.groupBy("n_nationkey", "c_mktsegment").agg(
        _distinct_customer_count(), _distinct_order_count()
    )


def buyer_months(fact: DataFrame, dim_orders: DataFrame) -> DataFrame:
    """Return the nation key, customer key and ``order_month`` for orders with a date and a known customer."""
    months = dim_orders.select(
        "o_orderkey", trunc("o_orderdate", "month").alias("order_month")
    ).dropna()
    joined = skew_aware_join(
        fact.filter(col("c_custkey").isNotNull()),
        months.distinct(),
        {"l_orderkey": "o_orderkey"},
    )
    return joined.select("n_nationkey", "c_custkey", "order_month")


def monthly_buyers(fact: DataFrame, dim_orders: DataFrame) -> DataFrame:
    """Count active, first-time and cumulative buyers per nation key. Window partitions hold one row per month."""
    first_month = F.min("order_month").over(
        Window.partitionBy("n_nationkey", "c_custkey")
    )
    active_buyers = (
        buyer_months(fact, dim_orders)
        .distinct()
        .withColumn("is_new", col("order_month") == first_month)
    )
    monthly_counts = active_buyers.groupBy("n_nationkey", "order_month").agg(
        count("*").alias("buyers"), count_if("is_new").alias("new_buyers")
    )
    cumulative_window = Window.partitionBy("n_nationkey").orderBy("order_month")
    return monthly_counts.withColumn(
        "buyers_to_date", F.sum("new_buyers").over(cumulative_window)
    )


def nation_coverage(core: CoreFrames) -> DataFrame:
    """Return the customer count, buyer count and buyer share for every nation."""
    orders = core[ORDERS].select("o_orderkey", "o_custkey")
    with_lines = semi_join(orders, core[LINEITEM], {"o_orderkey": "l_orderkey"})
    customers = core[CUSTOMER].select("c_custkey", "c_nationkey").distinct()
    counts = (
        customers.join(
            with_lines.select("o_custkey").distinct(),
            col("c_custkey") == col("o_custkey"),
            "left",
        )
        .groupBy(col("c_nationkey").alias("n_nationkey"))
        .agg(count("*").alias("customers"), count("o_custkey").alias("buyers"))
    )
    nations = (
        core[NATION]
        .select("n_nationkey")
        .distinct()
        .join(counts, "n_nationkey", "left")
    )
    return nations.fillna(0, ["customers", "buyers"]).withColumn(
        "buyer_share", try_divide("buyers", "customers")
    )


def revenue_per_nation(core: CoreFrames) -> DataFrame:
    """Aggregate order count, sale count and revenue by customer nation key."""
    return (
        _sales_per_order(core, "n_nationkey")
        .groupBy("n_nationkey")
        .agg(
            count("*").alias("order_number"),
            F.sum("sale_count").alias("sale_count"),
            F.sum("revenue").alias("revenue"),
        )
    )


def top_customers(core: CoreFrames, top_n: int = 10) -> DataFrame:
    """Return the top customers by revenue in each nation, breaking ties by lowest customer key."""
    sales = _sales_per_order(core, "n_nationkey", "c_custkey").filter(
        col("n_nationkey").isNotNull()
    )
    totals = sales.groupBy("n_nationkey", "c_custkey").agg(
        F.round(F.sum("revenue"), 4).alias("revenue")
    )
    ranked = top_per_group(
        totals, "n_nationkey", [desc("revenue"), asc("c_custkey")], top_n
    )
    return ranked.select("n_nationkey", "position", "c_custkey", "revenue")


def top_brands(fact: DataFrame, dim_part: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the top brands by distinct buyers in each nation, breaking ties alphabetically."""
    brands = dim_part.select("p_partkey", "p_brand").dropna().distinct()
    joined = skew_aware_join(
        fact.filter(col("n_nationkey").isNotNull()), brands, {"l_partkey": "p_partkey"}
    )
    totals = joined.groupBy("n_nationkey", "p_brand").agg(_distinct_customer_count())
    ranked = top_per_group(
        totals, "n_nationkey", [desc("customer_number"), asc("p_brand")], top_n
    )
    return ranked.select("n_nationkey", "position", "p_brand", "customer_number")


def supplier_reach(fact: DataFrame, dim_supplier: DataFrame) -> DataFrame:
    """Count distinct products, orders, customers and nations per supplier, including suppliers with no sales."""
    counts = fact.groupBy(col("l_suppkey").alias("s_suppkey")).agg(
        count_distinct("l_partkey").alias("product_number"),
        _distinct_order_count(),
        _distinct_customer_count(),
        count_distinct("n_nationkey").alias("nation_number"),
    )
    suppliers = dim_supplier.groupBy("s_suppkey").agg(F.min("s_name").alias("s_name"))
    return suppliers.join(counts, "s_suppkey", "left").fillna(0, counts.columns[1:])


def trade_between_nations(fact: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Count distinct orders, suppliers and customers for each pair of supplier and customer nation keys."""
    supplier_nations = suppliers.select("s_suppkey", "s_nationkey").distinct()
    grouped = lookup_join(fact, (supplier_nations, {"l_suppkey": "s_suppkey"})).groupBy(
        col("s_nationkey").alias("supplier_nationkey"),
        col("n_nationkey").alias("customer_nationkey"),
    )
    return grouped.agg(
        _distinct_order_count(),
        count_distinct("l_suppkey").alias("supplier_number"),
        _distinct_customer_count(),
    )


def monthly_shipping(dim_lineitem: DataFrame) -> DataFrame:
    """Aggregate revenue, supply cost and late receipts by ship month and ship mode."""
    return dim_lineitem.groupBy(
        trunc("l_shipdate", "month").alias("ship_month"), "l_shipmode"
    ).agg(
        count("*").alias("row_count"),
        F.sum(_line_revenue()).alias("revenue"),
        F.sum(col("l_quantity") * col("ps_supplycost")).alias("supply_cost"),
        count_if(col("ps_supplycost").isNull()).alias("uncosted_rows"),
        count_if(col("l_receiptdate") > col("l_commitdate")).alias("late_rows"),
    )


def products_bought_together(line_items: DataFrame) -> DataFrame:
    """Return product pairs that co-occur in at least two orders; ``lift`` is observed over expected frequency."""
    basket_items = line_items.select(
        col("l_orderkey").alias("basket"), col("l_partkey").alias("item")
    )
    deduplicated = materialize(basket_items.distinct(), "order_products")
    total_orders = deduplicated.agg(count_distinct("basket")).scalar()
    lift = (
        col("shared").cast("double")
        * total_orders
        / (col("baskets_a").cast("double") * col("baskets_b"))
    )
    return repeated_pairs(deduplicated).select(
        col("item_a").alias("partkey_a"),
        col("item_b").alias("partkey_b"),
        col("shared").alias("order_number"),
        lift.alias("lift"),
    )


def _sales_per_order(core: CoreFrames, *buyer_cols: str) -> DataFrame:
    """Return each order's ``sale_count`` and ``revenue``, once per distinct combination of ``buyer_cols``.

    The fact table has no line number, so joining it to the line items would fan out quadratically per order.
    Instead, the distinct line items are aggregated per order first, and only the totals go through its lookups.
    """
    sales = (
        core[LINEITEM]
        .select("l_orderkey", "l_linenumber", "l_extendedprice", "l_discount")
        .distinct()
    )
    orders = sales.groupBy("l_orderkey").agg(
        count("*").alias("sale_count"), F.sum(_line_revenue()).alias("revenue")
    )
    grouped = lookup_join(
        orders, *FACT.parents(core), distinct=True, crowded=NO_KEYS
    ).groupBy("l_orderkey", *buyer_cols)
    return grouped.agg(
        F.max("sale_count").alias("sale_count"), F.max("revenue").alias("revenue")
    )


def _line_revenue() -> Column:
    return col("l_extendedprice") * (1 - col("l_discount"))


def _distinct_customer_count() -> Column:
    return count_distinct("c_custkey").alias("customer_number")


def _distinct_order_count() -> Column:
    return count_distinct("l_orderkey").alias("order_number")

"""Dashboard of distinct buying customers per nation.

Customers are counted under their own nation key, and only if they have a line item. Nations
without buyers are omitted. Line items with no matching nation are grouped into one row with a null name.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count_distinct, desc

from nightmart.plans.mart import get_mart_table
from nightmart.plans.star import DIM_NATION, FACT
from nightmart.warehouse import Warehouse

VIEW = "dashboard"

_VIEW_QUERY = """
WITH buyers AS (
    SELECT n_nationkey, count(DISTINCT c_custkey) AS customer_number FROM {fact} GROUP BY ALL
)
SELECT customer_number, n_name
FROM buyers LEFT JOIN {dim_nation} USING (n_nationkey)
ORDER BY customer_number DESC, n_name
"""


def build_dashboard(fact: DataFrame, nations: DataFrame) -> DataFrame:
    """Compute the view's rows from any DataFrames that provide the fact keys and nation names."""
    return sort_by_customer_count(
        add_nation_names(count_customers_by_nation(fact), nations)
    ).select("customer_number", "n_name")


def count_customers_by_nation(fact: DataFrame) -> DataFrame:
    """Return the exact distinct customer count (``customer_number``) per nation key.

    Spark shuffles by nation and customer first, so a skewed nation is spread across all tasks.
    """
    return fact.groupBy("n_nationkey").agg(
        count_distinct("c_custkey").alias("customer_number")
    )


def add_nation_names(counts: DataFrame, nations: DataFrame) -> DataFrame:
    """Add every ``n_name`` of each nation key, or null if it has none."""
    return counts.join(nations.select("n_nationkey", "n_name"), "n_nationkey", "left")


def sort_by_customer_count(counts: DataFrame) -> DataFrame:
    return counts.orderBy(desc("customer_number"), "n_name")


def publish_dashboard(warehouse: Warehouse) -> str:
    """Create or replace the dashboard view and return its name.

    The view is not materialized, so in a catalog it reflects every refresh. A warehouse without a
    catalog gets a temporary view, which shows the mart as of this call.
    """
    if warehouse.catalog is None:
        read_dashboard(warehouse).createOrReplaceTempView(VIEW)
        return VIEW
    catalog_names = {}
    for table in (FACT, DIM_NATION):
        target = get_mart_table(warehouse, table)
        target.register()
        catalog_names[table.name] = target.catalog_name
    view = warehouse.catalog_name("mart", VIEW)
    warehouse.spark.sql(
        f"CREATE OR REPLACE VIEW {view} AS {_VIEW_QUERY.format(**catalog_names)}"
    )
    return view


def read_dashboard(warehouse: Warehouse) -> DataFrame:
    """Read the dashboard, using the published view if it exists. The result is empty if the mart was never built."""
    spark = warehouse.spark
    view = warehouse.catalog_name("mart", VIEW)
    if view and spark.catalog.tableExists(view):
        return spark.table(view)
    return build_dashboard(
        get_mart_table(warehouse, FACT).read(),
        get_mart_table(warehouse, DIM_NATION).read(),
    )

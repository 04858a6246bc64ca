"""Reporting and approximate aggregation jobs that run on a warehouse or an extract."""

from pyspark.sql import DataFrame, SparkSession

from nightmart.feeds import LINEITEM, ORDERS, SUPPLIER
from nightmart.jobs.layers import open_layers
from nightmart.plans import estimates, reports, sales
from nightmart.plans.star import (
    DIM_CUSTOMER,
    DIM_LINEITEM,
    DIM_NATION,
    DIM_ORDERS,
    DIM_PART,
    DIM_SUPPLIER,
    FACT,
)
from nightmart.sources.extract import load_dates
from nightmart.warehouse import Warehouse


def buyers_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct buyers overall, per region and per nation."""
    layers = open_layers(spark, data_dir)
    return reports.buyers_by_region(
        layers.at_rest(layers.buyers()), layers.mart(DIM_NATION)
    )


def buyers_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count buyers and their orders by nation and market segment."""
    layers = open_layers(spark, data_dir)
    return reports.buyers_by_segment(
        layers.at_rest(layers.purchases()), layers.mart(DIM_CUSTOMER)
    )


def monthly_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active, first-time and cumulative buyers per nation and order month."""
    layers = open_layers(spark, data_dir)
    return reports.monthly_buyers(
        layers.at_rest(layers.purchases()), layers.mart(DIM_ORDERS)
    )


def nation_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each nation's customers with at least one purchase, including nations without buyers."""
    return reports.nation_coverage(open_layers(spark, data_dir).cores(*FACT.feeds))


def revenue_per_nation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum revenue by customer nation, counting each sale once."""
    return reports.revenue_per_nation(open_layers(spark, data_dir).cores(*FACT.feeds))


def top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten customers by revenue in each nation."""
    return reports.top_customers(open_layers(spark, data_dir).cores(*FACT.feeds))


def top_brands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five brands by distinct buyer count in each nation."""
    layers = open_layers(spark, data_dir)
    return reports.top_brands(layers.at_rest(layers.sales()), layers.mart(DIM_PART))


def supplier_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the products, orders, customers and nations each supplier serves."""
    layers = open_layers(spark, data_dir)
    return reports.supplier_reach(layers.sales(), layers.mart(DIM_SUPPLIER))


def trade_between_nations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report trade between customer and supplier nations. The mart lacks the supplier nation, so it is read from CORE."""
    layers = open_layers(spark, data_dir)
    return reports.trade_between_nations(
        layers.at_rest(layers.sales()), layers.core(SUPPLIER)
    )


def monthly_shipping_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue, supply cost and late receipts by shipping month and mode."""
    return reports.monthly_shipping(open_layers(spark, data_dir).mart(DIM_LINEITEM))


def daily_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report open orders and unshipped, in-transit and overdue line items for each day up to the latest load."""
    layers = open_layers(spark, data_dir)
    latest_load_date = max(load_dates(layers.raw(LINEITEM)), default=None)
    return sales.daily_backlog(
        layers.core(LINEITEM), layers.core(ORDERS), latest_load_date
    )


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product pairs that are repeatedly ordered together, with their lift."""
    return reports.products_bought_together(open_layers(spark, data_dir).core(LINEITEM))


def approx_customers_per_nation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the dashboard's distinct buyer count per nation key."""
    return estimates.customers_per_nation(open_layers(spark, data_dir).buyers())


def approx_rolling_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Persist a buyer sketch per nation and month, then estimate rolling 12-month buyers from the sketches alone."""
    layers = open_layers(spark, data_dir)
    sketches_df = estimates.monthly_buyer_sketches(
        layers.at_rest(layers.purchases()), layers.mart(DIM_ORDERS)
    )
    sketch_table = Warehouse.in_scratch(spark, "estimates").mart_table(
        "monthly_buyer_sketches", sketches_df.schema
    )
    sketch_table.replace(sketches_df)
    return estimates.estimate_rolling_buyers(sketch_table.read())


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of order totals per year."""
    return estimates.estimate_order_value_quantiles(
        open_layers(spark, data_dir).core(ORDERS)
    )

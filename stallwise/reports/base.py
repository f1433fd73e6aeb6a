"""Joins and aggregations shared by most reports.

Data skew is handled in two ways. Line items and payments are pre-aggregated per order before joining
to orders, reusing the shuffle that the join already needs; aggregating per order and seller costs a
second shuffle. In row-level joins, both sides come directly from a shuffle, which lets adaptive query
execution (AQE) split skewed partitions.

Reports that run together can share their joins through a `JoinedMarketplace`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stallwise.functions.money import mean_amount, total
from stallwise.functions.orders import is_delivered
from stallwise.operators.sieves import flag_possible_matches, build_bloom_filter
from stallwise.sources.marketplace import Marketplace
from stallwise.sources.schemas import DELIVERED_AT, PROMISED_AT, PURCHASED_AT
from stallwise.sources.scratch import materialize

CUSTOMER_UNIQUE_ID = "customer_unique_id"
CUSTOMER_STATE = "customer_state"


class JoinedMarketplace(Marketplace):
    """A `Marketplace` with orders pre-joined to customers, line totals and payment totals.

    `joined` is a materialized scratch table with the columns used by the standard reports and views.
    It also includes totals for orphaned line items. Functions in this module filter it instead of
    repeating the joins.
    """

    def __init__(self, market: Marketplace):
        super().__init__(market.table)
        timestamp_cols = PURCHASED_AT, DELIVERED_AT, PROMISED_AT
        item_totals = line_totals(self.items).drop(
            "numbered_lines", "first_shipping_limit"
        )
        has_customer = F.lit(True).alias("has_customer")
        self.joined = materialize(
            self.orders.select(
                "order_id", "customer_id", "order_status", *timestamp_cols
            )
            .join(payment_totals(self.payments), "order_id", "left")
            .join(item_totals, "order_id", "full")
            .join(
                self.customers.select(
                    "customer_id", CUSTOMER_UNIQUE_ID, CUSTOMER_STATE, has_customer
                ),
                "customer_id",
                "left",
            )
        )
        table_keys = (self.customers, "customer_id"), (self.orders, "order_id")
        self.has_unique_keys = all(
            df.groupBy(F.xxhash64(key)).count().filter("count > 1").isEmpty()
            for df, key in table_keys
        )


def _has_one_row_per_order(market: Marketplace) -> bool:
    return isinstance(market, JoinedMarketplace) and market.has_unique_keys


def delivered_orders(market: Marketplace) -> DataFrame:
    return market.orders.filter(is_delivered())


def filter_dated_orders(orders: DataFrame) -> DataFrame:
    """Return orders with a non-null purchase timestamp."""
    return orders.filter(F.col(PURCHASED_AT).isNotNull())


def join_customers(
    orders: DataFrame, market: Marketplace, how: str = "inner"
) -> DataFrame:
    """Join customer columns onto orders. A left join keeps orders with no matching customer."""
    return orders.join(market.customers, "customer_id", how)


def orders_per_customer(orders: DataFrame, market: Marketplace) -> DataFrame:
    """Return the customers who placed the given orders, with their order count in `orders`."""
    return join_customers(
        orders.groupBy("customer_id").agg(F.count("*").alias("orders")), market
    )


def customer_orders(market: Marketplace) -> DataFrame:
    """Return orders with a matching customer, including the customer's unique ID and state."""
    if isinstance(market, JoinedMarketplace):
        return market.joined.filter("has_customer")
    return join_customers(market.orders, market)


def customer_order_counts(market: Marketplace) -> DataFrame:
    """Return partial order counts; sum `orders` by customer to get each customer's total."""
    if isinstance(market, JoinedMarketplace):
        return customer_orders(market).withColumn("orders", F.lit(1))
    return orders_per_customer(market.orders, market)


def customer_sales(market: Marketplace) -> DataFrame:
    """Return the `customer_orders` that have line items, with their `line_totals`."""
    if isinstance(market, JoinedMarketplace):
        return customer_orders(market).filter(F.isnotnull("lines"))
    return join_customers(
        market.orders.join(line_totals(market.items), "order_id"), market
    )


def customer_payments(market: Marketplace) -> DataFrame:
    """Return partial aggregates of `payment_totals` for each customer's delivered orders.

    In each row, `orders` is the number of paid orders and `last` is their latest purchase timestamp.
    """
    if isinstance(market, JoinedMarketplace):
        paid_orders = customer_orders(market).filter(
            is_delivered() & F.isnotnull("payment_count")
        )
        return paid_orders.withColumns(
            {"orders": F.lit(1), "last": F.col(PURCHASED_AT)}
        )
    sum_exprs = (F.sum(name).alias(name) for name in ("total_payment", "amount_count"))
    totals_by_customer_id = (
        delivered_orders(market)
        .join(payment_totals(market.payments), "order_id")
        .groupBy("customer_id")
        .agg(
            F.count("*").alias("orders"), F.max(PURCHASED_AT).alias("last"), *sum_exprs
        )
    )
    return join_customers(totals_by_customer_id, market)


def identified_customer_orders(orders: DataFrame, market: Marketplace) -> DataFrame:
    """Join orders to customers, keeping rows with a purchase timestamp and `customer_unique_id`."""
    return join_customers(filter_dated_orders(orders), market).filter(
        F.col(CUSTOMER_UNIQUE_ID).isNotNull()
    )


def line_totals(items: DataFrame, *group_cols: str) -> DataFrame:
    """Aggregate line item counts and amounts by order and any additional `group_cols`."""
    return items.groupBy("order_id", *group_cols).agg(
        F.count("*").alias("lines"),
        F.count("order_item_id").alias("numbered_lines"),
        total("price").alias("price_sum"),
        F.count("price").alias("price_count"),
        total("freight_value").alias("freight_sum"),
        F.count("freight_value").alias("freight_count"),
        F.min("shipping_limit_date").alias("first_shipping_limit"),
    )


def delivered_sales(market: Marketplace, *group_cols: str) -> DataFrame:
    """Return `line_totals` for delivered orders, including the order columns."""
    if _has_one_row_per_order(market) and not group_cols:
        return market.joined.filter(is_delivered() & F.isnotnull("lines"))
    return line_totals(market.items, *group_cols).join(
        delivered_orders(market), "order_id"
    )


def delivered_lines(market: Marketplace) -> DataFrame:
    """Return the line items of delivered orders, including the order columns."""
    return market.items.join(delivered_orders(market), "order_id")


def delivered_items(market: Marketplace) -> DataFrame:
    """Return `delivered_lines` without the order columns.

    For a `JoinedMarketplace` with unique keys, a Bloom filter of undelivered orders limits the
    anti join to the line items that may belong to them.
    """
    if not _has_one_row_per_order(market):
        return delivered_lines(market).select(market.items.columns)
    order_hash = F.xxhash64("order_id")
    maybe_undelivered = F.col("doubtful")
    undelivered_ids = market.joined.filter(~is_delivered().eqNullSafe(True)).select(
        "order_id"
    )
    items = market.items.dropna(subset="order_id")
    flagged_items = flag_possible_matches(
        items, order_hash, build_bloom_filter(undelivered_ids, order_hash), "doubtful"
    )
    false_positives = flagged_items.filter(maybe_undelivered).join(
        undelivered_ids, "order_id", "anti"
    )
    return (
        flagged_items.filter(~maybe_undelivered)
        .unionByName(false_positives)
        .drop("doubtful")
    )


def delivered_item_totals(market: Marketplace, group_col: str) -> DataFrame:
    """Return `delivered_sales` by order and `group_col`, for reports that need no order columns."""
    if _has_one_row_per_order(market):
        return line_totals(delivered_items(market), group_col)
    return delivered_sales(market, group_col)


def mean_price() -> Column:
    """Return an aggregate expression for the mean line item price over `line_totals`."""
    return mean_amount(F.sum("price_sum"), F.sum("price_count"))


def payment_totals(payments: DataFrame, *group_cols: str) -> DataFrame:
    """Aggregate payment counts and amounts by order and any additional `group_cols`."""
    return payments.groupBy("order_id", *group_cols).agg(
        F.count("*").alias("payment_count"),
        total("payment_value").alias("total_payment"),
        F.count("payment_value").alias("amount_count"),
    )


def mean_payment() -> Column:
    """Return an aggregate expression for the mean payment amount over `payment_totals`."""
    return mean_amount(F.sum("total_payment"), F.sum("amount_count"))


def grand_total(column: str) -> Column:
    """Sum a column over a global window. Meant for small aggregates, e.g. by state or weekday."""
    return F.sum(column).over(Window.partitionBy())

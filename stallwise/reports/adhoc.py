"""Set up a Spark session for ad hoc SQL queries."""

from __future__ import annotations

from pyspark.sql import SparkSession

from stallwise.reports import dashboards
from stallwise.sources.marketplace import Marketplace
from stallwise.sources.schemas import DATASETS

# Supported `strftime` directives, mapped to their SQL expression and zero-padded width.
_STRFTIME_DIRECTIVES = {
    "%Y": ("year(moment)", 4),
    "%m": ("month(moment)", 2),
    "%d": ("day(moment)", 2),
    "%H": ("hour(moment)", 2),
    "%M": ("minute(moment)", 2),
    "%S": ("second(moment)", 2),
    "%w": ("dayofweek(moment) - 1", 1),
}
_UNIX_EPOCH_JULIAN_DAY = 2440587.5

# Overview of the loaded data. Items and payments are aggregated separately to avoid join fan-out.
ORDERS_BY_STATE_AND_STATUS = """
    WITH lines AS (
        SELECT order_id, count(*) AS items, sum(price) AS goods FROM order_items GROUP BY order_id
    ), payments AS (
        SELECT order_id, count(*) AS legs, sum(payment_value) AS paid
        FROM order_payments
        GROUP BY order_id
    )
    SELECT customer_state, order_status,
           count(*) AS total_orders,
           coalesce(sum(items), 0) AS item_count,
           sum(goods) AS item_revenue,
           coalesce(sum(legs), 0) AS payment_count,
           sum(paid) AS total_payment
    FROM orders
         LEFT JOIN lines USING (order_id)
         LEFT JOIN payments USING (order_id)
         LEFT JOIN customers USING (customer_id)
    GROUP BY ALL
"""


def prepare_sql_session(market: Marketplace) -> SparkSession:
    """Register the four tables, the dashboard views and two SQL UDFs in the market's session.

    Orders are registered as both `orders` and `market_orders`. `strftime` and `julianday` provide
    compatibility with queries written for SQLite. Spark inlines both, so there is no Python overhead.
    """
    spark = market.orders.sparkSession
    for dataset, spec in DATASETS.items():
        for name in {dataset, spec.name}:
            market.table(spec).createOrReplaceTempView(name)
    for view in dashboards.VIEWS:
        dashboards.register_view(market, view)

    strftime_sql = "pattern"
    for directive, (field_sql, width) in _STRFTIME_DIRECTIVES.items():
        strftime_sql = f"replace({strftime_sql}, '{directive}', lpad(string({field_sql}), {width}, '0'))"
    epoch_seconds_sql = (
        "double(CAST(moment - TIMESTAMP_NTZ '1970-01-01' AS DECIMAL(18, 6)))"
    )
    sql_udfs = {
        "strftime(pattern STRING, moment TIMESTAMP_NTZ)": strftime_sql,
        "julianday(moment TIMESTAMP_NTZ)": f"{epoch_seconds_sql} / 86400 + {_UNIX_EPOCH_JULIAN_DAY}",
    }
    for signature, body in sql_udfs.items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {signature} RETURN {body}")
    return spark

"""Register a warehouse's tables and dashboard views in the Spark catalog.

Each committed load is one partition of an external table, and the views are stored as SQL over
those tables, so they are never stale and never expose an in-progress load. They last as long as
the catalog does: permanently with a metastore, otherwise until the application ends.
"""

from __future__ import annotations

import hashlib
import re

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from stallwise.functions.segments import CUSTOMER_TIERS, assign_segment_sql
from stallwise.functions.text import sql_literal
from stallwise.sources.files import (
    hadoop_path,
    escape_glob,
    glob_paths,
    parquet_relation,
    qualify_path,
)
from stallwise.sources.marketplace import table_path
from stallwise.sources.schemas import DATASETS, TableSpec
from stallwise.sources.tables import BatchTable


def _rounded_ratio_sql(numerator: str, denominator: str, scale: int) -> str:
    """Return the SQL equivalent of `money.rounded_ratio`."""
    factor = f"{10 ** (scale + 1)}BD"
    dividend = (
        f"{numerator} * {factor} - try_mod({numerator} * {factor}, {denominator})"
    )
    return f"round(try_divide({dividend}, {denominator} * {factor}), {scale})"


# SQL equivalents of `dashboards.monthly_kpi` and `dashboards.customer_segments`, for catalog views.
_VIEWS = {
    "vw_monthly_kpi": f"""
        WITH per_order AS (
            SELECT order_id, count(*) AS lines, count(price) AS prices,
                   sum(price) AS goods, sum(freight_value) AS freight
            FROM {{order_items}}
            GROUP BY order_id
        ), sales AS (
            SELECT *,
                   (order_delivered_customer_date - order_purchase_timestamp)::DECIMAL(18, 6)
                       AS wait,
                   if(wait IS NULL, NULL, lines) AS timed_lines,
                   order_delivered_customer_date > order_estimated_delivery_date AS late
            FROM per_order JOIN {{orders}} USING (order_id)
            WHERE order_status = 'delivered'
        )
        SELECT date_format(date(order_purchase_timestamp), 'yyyy-MM') AS month,
               count(*) AS total_orders,
               count(DISTINCT customer_id) AS unique_customers,
               sum(goods)::DECIMAL(38, 2) AS gross_revenue,
               sum(freight)::DECIMAL(38, 2) AS total_freight,
               {_rounded_ratio_sql("sum(goods)", "sum(prices)", 2)}::DECIMAL(18, 2) AS avg_order_value,
               {_rounded_ratio_sql("sum(wait * lines)", "sum(timed_lines) * 86400", 1)}::DOUBLE
                   AS avg_delivery_days,
               sum(if(late, lines, 0)) AS late_orders
        FROM sales
        GROUP BY 1
    """,
    "vw_customer_segments": """
        WITH per_order AS (
            SELECT order_id, sum(payment_value) AS paid
            FROM {order_payments}
            GROUP BY order_id
        ), per_customer_id AS (
            SELECT customer_id, count(*) AS orders, sum(paid) AS spent,
                   max(order_purchase_timestamp) AS latest
            FROM per_order JOIN {orders} USING (order_id)
            WHERE order_status = 'delivered'
            GROUP BY customer_id
        ), people AS (
            SELECT customer_unique_id, customer_state, sum(orders) AS total_orders,
                   sum(spent)::DECIMAL(38, 2) AS total_spent, max(latest) AS last_purchase
            FROM per_customer_id JOIN {customers} USING (customer_id)
            GROUP BY ALL
        )
        SELECT *, {segment} AS customer_segment FROM people
    """,
}


def list_registered_databases(spark: SparkSession, warehouse_dir: str) -> list[str]:
    """List the databases a warehouse is registered in, based on their marker directories."""
    marker_dirs = glob_paths(spark, f"{escape_glob(warehouse_dir)}/databases/*")
    return [marker_dir.rpartition("/")[2] for marker_dir in marker_dirs]


def default_database(spark: SparkSession, warehouse_dir: str) -> str:
    """Return the warehouse's registered database name, or else one derived from its path."""
    fallback_name = (
        f"warehouse_{hashlib.sha256(warehouse_dir.encode()).hexdigest()[:12]}"
    )
    return [*list_registered_databases(spark, warehouse_dir), fallback_name][0]


def register_table(
    table: BatchTable, schema: StructType, warehouse_dir: str, database: str, name: str
) -> None:
    """Add all committed batches as partitions, creating the catalog table and database if needed.

    If a table of that name exists at another location, raise `ValueError` and leave it unchanged.
    """
    if not re.fullmatch(r"[a-z_][a-z0-9_]*", database):
        raise ValueError(
            f"A database name has only a-z, digits and underscores: {database!r}."
        )
    spark, name = table.spark, f"{database}.{name}"
    database_dir = qualify_path(spark, f"{warehouse_dir}/databases/{database}")
    location = qualify_path(spark, table.path)
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {database} LOCATION {sql_literal(database_dir)}"
    )
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({schema.toDDL()}, load_no INT) USING parquet "
        f"PARTITIONED BY (load_no) LOCATION {sql_literal(location)} "
        f"TBLPROPERTIES (loaded_in = {sql_literal(location)})"
    )
    if spark.sql(f"SHOW TBLPROPERTIES {name} (loaded_in)").first().value != location:
        raise ValueError(f"{name} is another table; give the database another name.")
    file_system, marker_dir = hadoop_path(spark, database_dir)
    file_system.mkdirs(marker_dir)

    partitions = " ".join(
        f"PARTITION (load_no = {batch_no}) LOCATION {sql_literal(batch_dir)}"
        for batch_no, batch_dir in table.batches().items()
    )
    spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS {partitions}")


def define_dashboard_views(
    spark: SparkSession, database: str, data_dir: str | None = None
) -> None:
    """Create or replace both dashboard views over the database's tables or files in `data_dir`."""

    def resolve_relation(spec: TableSpec) -> str:
        if data_dir is None:
            return f"{database}.{spec.name}"
        return parquet_relation(qualify_path(spark, table_path(data_dir, spec)))

    tables = {dataset: resolve_relation(spec) for dataset, spec in DATASETS.items()}
    segment_sql = assign_segment_sql("total_orders", "total_spent", CUSTOMER_TIERS)
    for view, template in _VIEWS.items():
        query = template.format(segment=segment_sql, **tables)
        spark.sql(f"CREATE OR REPLACE VIEW {database}.{view} AS {query}")

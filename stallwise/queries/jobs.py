"""Run the batch jobs in `stallwise.plans` from an input folder to an output folder."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stallwise.plans.catalog import define_dashboard_views
from stallwise.plans.loading import TableLoader, Warehouse
from stallwise.plans.order_changes import OrderStateTable, split_feed, status_history
from stallwise.plans.order_facts import OrderFactTable
from stallwise.plans.reporting import publish_reports, read_report
from stallwise.plans.revenue_refresh import RevenueLedger
from stallwise.plans.settlement import write_settlement
from stallwise.plans.validation import ValidatedTables
from stallwise.reports import dashboards, estimates
from stallwise.reports.adhoc import ORDERS_BY_STATE_AND_STATUS, prepare_sql_session
from stallwise.sources.extracts import read_extracts
from stallwise.sources.marketplace import Marketplace, read_table
from stallwise.sources.schemas import ORDER_UPDATES, ORDERS
from stallwise.sources.scratch import materialize, resolve_output_folder
from stallwise.sources.tables import BatchTable


def _load(
    spark: SparkSession, data_dir: str, output_dir: str | None, dataset: str
) -> DataFrame:
    loader = TableLoader(spark, resolve_output_folder(spark, output_dir), dataset)
    loader.load(read_extracts(spark, data_dir))
    return loader.rows()


def load_customers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the customer extracts into a typed table with a primary key."""
    return _load(spark, data_dir, output_dir, "customers")


def load_orders(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the order extracts into a typed table with a primary key."""
    return _load(spark, data_dir, output_dir, "orders")


def load_order_items(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the order item extracts into a typed table."""
    return _load(spark, data_dir, output_dir, "order_items")


def load_order_payments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the payment extracts into a typed table."""
    return _load(spark, data_dir, output_dir, "order_payments")


def load_all_extracts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load all four tables and return each file's line counts by outcome."""
    warehouse = Warehouse(spark, resolve_output_folder(spark, output_dir))
    warehouse.load(read_extracts(spark, data_dir))
    return warehouse.line_counts()


def append_order_extracts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append new orders from the extracts to a copy of the order table."""
    loader = TableLoader(spark, resolve_output_folder(spark, output_dir), "orders")
    loader.create(read_table(spark, data_dir, ORDERS))
    loader.load(read_extracts(spark, data_dir))
    return loader.table.read()


def load_and_query_warehouse(
    spark: SparkSession,
    data_dir: str | Mapping[str, str],
    output_dir: str | None = None,
    database: str | None = None,
    statement: str = ORDERS_BY_STATE_AND_STATUS,
) -> DataFrame:
    """Load extracts into catalog tables and run a SQL statement against them.

    `data_dir` is either a folder of extracts or a mapping from dataset names to CSV paths.
    """
    warehouse = Warehouse(spark, resolve_output_folder(spark, output_dir))
    warehouse.load(read_extracts(spark, data_dir))
    market = Marketplace.from_catalog(spark, warehouse.register(database))
    return prepare_sql_session(market).sql(statement)


def live_dashboard_views(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Create the tables and both views; summarize the views before and after loading extracts."""
    warehouse = Warehouse(spark, resolve_output_folder(spark, output_dir))
    warehouse.create(Marketplace.from_folder(spark, data_dir))
    database = warehouse.register(database)

    def summarize(stage: str) -> DataFrame:
        return dashboards.summarize_views(spark, database).select(
            F.lit(stage).alias("stage"), "*"
        )

    before = materialize(summarize("before"))
    warehouse.load(read_extracts(spark, data_dir))
    return before.union(summarize("after"))


def publish_validated_tables(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the tables with unique keys and referential integrity, and count rows by outcome."""
    tables = ValidatedTables(spark, resolve_output_folder(spark, output_dir))
    return tables.publish(Marketplace.from_folder(spark, data_dir))


def seller_settlement(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Allocate each delivered order's payment among its sellers, and write monthly statements."""
    return write_settlement(
        Marketplace.from_folder(spark, data_dir),
        resolve_output_folder(spark, output_dir),
    )


def run_all_reports(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Check the four tables, publish the standard reports and views, and count their rows."""
    market = Marketplace.from_checked_folder(spark, data_dir)
    if database and Warehouse(spark, data_dir).exists():
        Warehouse(spark, data_dir).register(database)
    elif database:
        define_dashboard_views(spark, database, data_dir)
    return publish_reports(market, resolve_output_folder(spark, output_dir), database)


def extracts_to_reports(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Load the extracts, publish the standard reports and views, and return monthly revenue."""
    output_dir = resolve_output_folder(spark, output_dir)
    warehouse = Warehouse(spark, output_dir)
    warehouse.load(read_extracts(spark, data_dir))
    if database:
        warehouse.register(database)
    publish_reports(warehouse.marketplace(), output_dir, database)
    return read_report(spark, output_dir, "monthly_revenue")


def upsert_order_updates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, batches: int = 3
) -> DataFrame:
    """Merge the order change feed into a copy of the order table, batch by batch."""
    order_state = OrderStateTable(spark, resolve_output_folder(spark, output_dir))
    order_state.create(read_table(spark, data_dir, ORDERS))
    for updates in split_feed(read_table(spark, data_dir, ORDER_UPDATES), batches):
        order_state.merge(updates)
    return order_state.read()


def refresh_monthly_revenue(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, batches: int = 3
) -> DataFrame:
    """Refresh a stored monthly revenue table from the order change feed, batch by batch."""
    market = Marketplace.from_folder(spark, data_dir)
    ledger = RevenueLedger(market, resolve_output_folder(spark, output_dir))
    ledger.create()
    for updates in split_feed(read_table(spark, data_dir, ORDER_UPDATES), batches):
        ledger.apply(updates)
    return ledger.read()


def order_status_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the status history of each order in the change feed, one row per status period."""
    table = BatchTable(
        spark, f"{resolve_output_folder(spark, output_dir)}/order_status_history"
    )
    return table.publish(status_history(read_table(spark, data_dir, ORDER_UPDATES)))


def order_fact_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write one denormalized row per order, partitioned by purchase month."""
    table = OrderFactTable(spark, resolve_output_folder(spark, output_dir))
    table.rebuild(Marketplace.from_folder(spark, data_dir))
    return table.read()


def approx_distinct_kpis(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store monthly sketches, and estimate distinct orders, customers, sellers and products."""
    table = BatchTable(
        spark, f"{resolve_output_folder(spark, output_dir)}/monthly_sketches"
    )
    sketches = table.publish(
        estimates.monthly_sketches(Marketplace.from_folder(spark, data_dir))
    )
    return estimates.approx_distinct_kpis(sketches)

"""Merge, refresh and report jobs produce the same tables regardless of batching or restarts."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from stallwise import Marketplace
from stallwise.plans.catalog import define_dashboard_views
from stallwise.plans.order_changes import OrderStateTable, split_feed
from stallwise.plans.order_facts import OrderFactTable
from stallwise.plans.revenue_refresh import RevenueLedger
from stallwise.plans.validation import ValidatedTables
from stallwise.queries import jobs
from stallwise.queries.plain_sql import read_sql
from stallwise.sources.marketplace import read_table
from stallwise.sources.schemas import ORDER_UPDATES, SchemaMismatch
from tests.support import add_rows, assert_matches_sql, assert_rows


def test_merge_handles_out_of_order_and_duplicate_batches(spark, messy_dir, tmp_path):
    state_table = OrderStateTable(spark, str(tmp_path))
    state_table.create(Marketplace.from_folder(spark, messy_dir).orders)
    early_batch, late_batch = split_feed(read_table(spark, messy_dir, ORDER_UPDATES), 2)
    for updates in (late_batch, early_batch, early_batch):
        state_table.merge(updates)
    assert_matches_sql(
        state_table.read(), messy_dir, read_sql("plans", "upsert_order_updates")
    )


@pytest.mark.parametrize(
    "job, table",
    [
        (jobs.upsert_order_updates, "/orders/"),
        (jobs.refresh_monthly_revenue, "/monthly_revenue/"),
    ],
)
def test_merge_recovers_from_crash_with_different_batch_count(
    spark, messy_dir, tmp_path, crash_before_writing, job, table
):
    crash_before_writing(table, 2)
    with pytest.raises(RuntimeError, match="simulated crash"):
        job(spark, messy_dir, str(tmp_path), batches=3)
    result = job(spark, messy_dir, str(tmp_path), batches=2)
    assert_matches_sql(result, messy_dir, read_sql("plans", job.__name__))


def test_revenue_refresh_writes_only_affected_months(spark, tmp_path):
    data_dir = add_rows(
        tmp_path / "in",
        market_orders=[
            ("moved", "c", "delivered", "2024-01-05"),
            ("still", "c", "delivered", "2024-04-05"),
        ],
        order_items=[("moved", 1, "p", "s", None, 10), ("still", 1, "p", "s", None, 7)],
        order_updates=[
            (1, "2024-06-01", "moved", "c", "delivered", "2024-02-05"),
            (2, "2024-06-02", "moved", "c", "delivered", "2024-03-05"),
        ],
    )
    ledger = RevenueLedger(
        Marketplace.from_folder(spark, data_dir), str(tmp_path / "out")
    )
    ledger.create()
    first, second = split_feed(read_table(spark, data_dir, ORDER_UPDATES), 2)
    cases = [
        (first, ["2024-01", "2024-02"]),
        (second, ["2024-02", "2024-03"]),
        (second, []),
    ]
    for updates, expected in cases:
        ledger.apply(updates)
        assert (
            sorted(row.month for row in ledger.months.changes.latest().collect())
            == expected
        )
    expected = [("2024-01", 0, 0, -10), ("2024-03", 1, 10, 10), ("2024-04", 1, 7, 0)]
    assert_rows(ledger.read(), expected)


def test_fact_table_reads_and_overwrites_single_month_partition(spark, tmp_path):
    def make_market(name, *orders):
        tables = dict(
            customers=[], order_items=[], order_payments=[], market_orders=orders
        )
        return Marketplace.from_folder(spark, add_rows(tmp_path / name, **tables))

    def read_statuses():
        return (
            OrderFactTable(spark, str(tmp_path))
            .read()
            .select("order_id", "order_status")
        )

    dates = {
        "jan": "2024-01-05",
        "feb": "2024-02-05",
        "mar": "2024-03-05",
        "undated": None,
    }
    old = make_market(
        "old", *((order, "c", "old", day) for order, day in dates.items())
    )
    new = make_market(
        "new", *((order, "c", "new", dates[order]) for order in dates if order != "feb")
    )
    table = OrderFactTable(spark, str(tmp_path))
    table.rebuild(old)
    march_df = table.read().filter(F.col("purchase_month") == "2024-03")
    assert "purchase_month=2024-03" in march_df.select(F.input_file_name()).first()[0]

    for month in ("2024-01", "2024-02", None):
        table.replace_month(new, month)
    assert_rows(read_statuses(), [("jan", "new"), ("mar", "old"), ("undated", "new")])
    table.rebuild(old)
    assert_rows(read_statuses(), [(order, "old") for order in dates])
    with pytest.raises(ValueError, match="yyyy-MM"):
        table.replace_month(new, "../2024")


def test_empty_reports_are_listed_and_registered(spark, empty_dir):
    spark.sql("CREATE DATABASE dashboards")
    counts = dict(
        jobs.run_all_reports(spark, empty_dir, database="dashboards").collect()
    )
    assert (
        len(counts) == spark.newSession().sql("SHOW VIEWS IN dashboards").count() == 23
    )
    assert {name for name, count in counts.items() if count} == {
        "overview_kpis",
        "delivery_stats",
    }


def test_dashboard_views_pick_up_new_files(spark, tmp_path):
    order = ("o", "c", "delivered", "2024-01-05")
    tables = dict(
        customers=[], market_orders=[order], order_items=[], order_payments=[]
    )
    define_dashboard_views(spark, "default", add_rows(tmp_path, **tables))
    add_rows(tmp_path, order_items=[("o", 1, "p", "s", None, 10)])
    view = spark.newSession().table("default.vw_monthly_kpi")
    assert_rows(view.select("month", "gross_revenue"), [("2024-01", 10)])


def test_report_run_validates_schemas_before_writing(spark, tmp_path):
    data_dir = add_rows(tmp_path / "in", customers=[], market_orders=[], order_items=[])
    spark.range(1).toDF("order_id").write.parquet(f"{data_dir}/order_payments.parquet")
    with pytest.raises(
        SchemaMismatch, match="order_payments: order_id should be string"
    ):
        jobs.run_all_reports(spark, data_dir, str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


def test_validated_tables_recover_from_crash_and_pass_revalidation(
    spark, messy_dir, tmp_path, crash_before_writing
):
    crash_before_writing("/summaries", 0)
    with pytest.raises(RuntimeError, match="simulated crash"):
        jobs.publish_validated_tables(spark, messy_dir, str(tmp_path))
    counts = jobs.publish_validated_tables(spark, messy_dir, str(tmp_path))
    assert_matches_sql(counts, messy_dir, read_sql("plans", "publish_validated_tables"))
    rerun = jobs.publish_validated_tables(
        spark, ValidatedTables(spark, str(tmp_path)).folder()
    )
    assert_rows(rerun, counts.filter("outcome = 'kept'").collect())

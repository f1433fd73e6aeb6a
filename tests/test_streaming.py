"""Test streaming table correctness after each batch, with out-of-order data and after a crash."""

from __future__ import annotations

import os
import shutil
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from stallwise import Marketplace
from stallwise.queries import live
from stallwise.queries.plain_sql import read_sql
from stallwise.sources.schemas import ORDERS
from stallwise.streaming import loading
from stallwise.streaming.base import read_stream
from stallwise.streaming.sales import StreamingHourlyOrders
from tests.support import add_rows, assert_rows, track_shuffle_rows

# Job name -> (streaming source tables, last output written in each micro-batch).
JOBS = {
    "stream_load_order_items": (["extract_lines"], "/rejected_order_items"),
    "stream_monthly_kpi": (["order_items"], "/monthly_kpi/"),
    "stream_hourly_orders": (["market_orders"], "/hourly_orders/"),
    "stream_customer_segments": (["market_orders"], "/customer_segments/"),
    "stream_order_status": (["order_updates"], "/status_breakdown"),
    "stream_late_delivery_alerts": (["order_updates"], "/alert_clock/"),
    "stream_payment_matching": (
        ["market_orders", "order_payments"],
        "/payment_matching/",
    ),
}


def read_streaming_sql(job_name):
    if job_name == "stream_customer_segments":
        return read_sql("reports", "customer_segments")
    return read_sql("streaming", job_name)


def inject_reject_sink_failure(monkeypatch):
    """Inject a task failure into the rejected-lines sink for the next run only."""
    original_rejected_lines = loading.rejected_lines

    def fail_once(parsed_df):
        monkeypatch.setattr(loading, "rejected_lines", original_rejected_lines)
        return original_rejected_lines(
            parsed_df.filter(F.raise_error("simulated crash").isNull())
        )

    monkeypatch.setattr(loading, "rejected_lines", fail_once)


@pytest.mark.parametrize(
    "name", ["stream_order_status", "stream_late_delivery_alerts", "stream_monthly_kpi"]
)
def test_small_batch_does_not_shuffle_existing_state(
    spark, tmp_path, like_large_data, name
):
    def run_batch(ids):
        order_fields = "c", "delivered", *["2024-01-01"] * 3, None, "2024-01-09"
        orders = [(f"o{i}", *order_fields) for i in ids]
        updates = [(i, "2024-02-01", *order) for i, order in zip(ids, orders)]
        items = [(order[0], 1, "p", "s", None, 1) for order in orders]
        data_dir = add_rows(
            tmp_path, market_orders=orders, order_updates=updates, order_items=items
        )
        getattr(live, name)(spark, data_dir, str(tmp_path / "out"))

    run_batch(range(3000))
    run_batch(range(3000, 6000))
    with track_shuffle_rows(spark) as get_shuffle_rows:
        run_batch([6000])
    assert 0 < get_shuffle_rows() < 50


@pytest.mark.parametrize("folder", ["out", "out[1] {a,b}*"])
def test_spark_readers_see_loaded_and_rejected_lines_exactly_once(
    spark, tmp_path, folder
):
    out_dir = tmp_path / folder
    table = loading.StreamingOrderItems(spark, str(out_dir))

    def run_batch(first_id):
        # Synthetic CSV lines; the second is deliberately truncated.
        csv_lines = ["o,1,p,s,2024-05-16 20:05:57,1.50,0", "o,1"]
        rows = [
            (i, "order_items", "a.csv", i, line)
            for i, line in enumerate(csv_lines, first_id)
        ]
        data_dir = add_rows(tmp_path / "in", extract_lines=rows)
        live.stream_load_order_items(spark, data_dir, str(out_dir))

    def assert_loaded(*line_ids):
        accepted = [(line_id,) for line_id in line_ids]
        rejected = [(line_id + 1, "2 fields instead of 7") for line_id in line_ids]
        for df in (spark.read.parquet(str(out_dir / "order_items")), table.read()):
            assert df.columns == table.read().columns
            assert_rows(df.select("line_id"), accepted)
        for df in (
            spark.read.parquet(str(out_dir / "rejected_order_items")),
            table.read_rejects(),
        ):
            assert_rows(df.select("line_id", "reason"), rejected)

    assert_rows(table.read(), [])
    run_batch(2)
    run_batch(4)
    assert_loaded(2, 4)
    # Simulate a crash: keep the second batch's files but delete its sink and commit log entries.
    for log_dir in [
        *out_dir.glob("*/_spark_metadata"),
        *out_dir.glob("checkpoints/*/commits"),
    ]:
        for entry in log_dir.glob("*1*"):
            entry.unlink()
    assert_loaded(2)
    run_batch(6)
    assert_loaded(2, 4, 6)
    assert not spark.streams.active


def test_alerts_are_raised_as_event_time_advances_and_can_be_retracted(spark, tmp_path):
    def apply_update(
        update_id,
        day,
        order,
        status="shipped",
        delivered_at=None,
        promised_at="2024-03-05",
    ):
        update = (
            update_id,
            day,
            order,
            "c",
            status,
            None,
            None,
            None,
            delivered_at,
            promised_at,
        )
        data_dir = add_rows(tmp_path / "in", order_updates=[update])
        return live.stream_late_delivery_alerts(spark, data_dir, str(tmp_path / "out"))

    assert_rows(apply_update(1, "2024-03-05", "a"), [])
    assert_rows(
        apply_update(2, "2024-03-12", "b", promised_at="2024-04-01"),
        [("a", "overdue", 7.0)],
    )
    assert_rows(
        apply_update(3, "2024-03-07", "a", delivered_at="2024-03-06"),
        [("a", "delivered_late", 1.0)],
    )
    assert_rows(apply_update(4, "2024-03-07", "a", status="canceled"), [])
    assert_rows(apply_update(5, "2024-03-06", "a"), [])


def test_running_query_ingests_file_with_old_modification_time(spark, tmp_path):
    order_fields = ("c", "created", "2024-03-10 02:30:00")
    data_dir = add_rows(
        tmp_path / "in", customers=[], market_orders=[("a", *order_fields)]
    )
    table = StreamingHourlyOrders(
        spark, str(tmp_path / "out"), Marketplace.from_folder(spark, data_dir)
    )
    query = table.start(read_stream(spark, data_dir, ORDERS), every="100 milliseconds")
    try:
        query.processAllAvailable()
        late_file = next(
            Path(
                add_rows(tmp_path / "late", market_orders=[("b", *order_fields)])
            ).glob("*/*")
        )
        os.utime(late_file, (10**9, 10**9))
        os.link(late_file, Path(data_dir, "market_orders.parquet", "late.parquet"))
        query.processAllAvailable()
    finally:
        query.stop()
    assert [
        (row.hour_start.hour, row.total_orders) for row in table.read().collect()
    ] == [(2, 2)]

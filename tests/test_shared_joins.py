"""Test that sharing joins across reports reduces shuffle without changing results."""

from __future__ import annotations

import pytest

from stallwise import Marketplace
from stallwise.queries import jobs
from stallwise.reports import dashboards, sales, sellers
from stallwise.reports.base import JoinedMarketplace
from tests.support import add_rows, assert_rows, random_hex, track_shuffle_bytes


def test_run_all_reports_reuses_joins(spark, tmp_path, like_large_data):
    id_length = 1000
    orders = [
        (random_hex(i, id_length), random_hex(-i, id_length)) for i in range(1, 501)
    ]
    timestamps = ["2024-01-05"] * 5
    data_dir = add_rows(
        tmp_path / "in",
        customers=[
            (customer, customer[:8], None, None, "SP") for _, customer in orders
        ],
        market_orders=[(*order, "delivered", *timestamps) for order in orders],
        order_items=[(order, 1, "p", "s", None, 10, 1) for order, _ in orders],
        order_payments=[
            (order, 1, "voucher", 1, i) for i, (order, _) in enumerate(orders)
        ],
    )
    with track_shuffle_bytes(spark) as get_shuffle_bytes:
        counts = dict(
            jobs.run_all_reports(spark, data_dir, str(tmp_path / "out")).collect()
        )
    assert counts["customer_segments_view"] == len(orders)
    assert get_shuffle_bytes() < 22 * len(orders) * id_length


@pytest.mark.parametrize(
    "repeated",
    [
        {"customers": [("c", "bea", None, None, "RJ")]},
        {"market_orders": [("o", "c", "canceled"), ("o", "c", "delivered")]},
    ],
)
def test_shared_joins_match_standalone_reports_with_duplicate_keys(
    spark, tmp_path, repeated
):
    add_rows(
        tmp_path,
        customers=[("c", "ana", None, None, "SP")],
        market_orders=[("o", "c", "delivered", "2024-01-05")],
        order_items=[
            ("o", 1, "p", "s", None, 10, 1),
            ("unknown", 1, "q", "t", None, 5, 1),
        ],
        order_payments=[("o", 1, "voucher", 1, 11)],
    )
    market = Marketplace.from_folder(spark, add_rows(tmp_path, **repeated))
    joined_market = JoinedMarketplace(market)
    for report in (
        sales.overview_kpis,
        sellers.seller_totals,
        dashboards.customer_totals,
    ):
        assert_rows(report(joined_market), report(market).collect())

"""Hand-calculated edge cases for individual reports, including non-default parameters."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest

from stallwise import Marketplace
from stallwise.plans.settlement import write_settlement
from stallwise.reports import (
    customers,
    dashboards,
    delivery,
    freight,
    payments,
    regions,
    sales,
    sellers,
)
from tests.support import add_rows, assert_rows

BUYER = ("c", "person", None, None, "BA")


@pytest.fixture
def market_of(spark, tmp_path):
    def build(**tables):
        tables.setdefault("customers", [BUYER])
        return Marketplace.from_folder(spark, add_rows(tmp_path, **tables))

    return build


def make_sales_tables(*sales):
    """Build table rows with one delivered, single-item order per (day, seller, price)."""
    rows = [(f"o{index}", *sale) for index, sale in enumerate(sales)]
    return {
        "market_orders": [(order, "c", "delivered", day) for order, day, _, _ in rows],
        "order_items": [
            (order, 1, "p", seller, None, price) for order, _, seller, price in rows
        ],
    }


def test_monthly_kpi_variants_weight_by_item_and_by_order(market_of):
    market = market_of(
        market_orders=[
            (
                "late",
                "c",
                "delivered",
                "2024-01-01",
                None,
                None,
                "2024-01-11",
                "2024-01-10",
            ),
            (
                "on the dot",
                "c",
                "delivered",
                "2024-01-01",
                None,
                None,
                "2024-01-03",
                "2024-01-03",
            ),
        ],
        order_items=[
            (order, 1, "p", "s", None, 10, 1) for order in ["late"] * 3 + ["on the dot"]
        ],
    )
    assert_rows(dashboards.monthly_kpi(market), [("2024-01", 2, 1, 40, 4, 10, 8.0, 3)])
    assert_rows(
        dashboards.monthly_kpi_by_order(market), [("2024-01", 2, 1, 40, 20.0, 6.0, 1)]
    )


def test_trends_skip_months_without_sales(market_of):
    sale_rows = (
        ("2024-01-05", "s", 0),
        ("2024-02-05", "s", "0.03"),
        ("2024-06-05", "s", "0.04"),
    )
    market = market_of(**make_sales_tables(*sale_rows))
    growth = [row.mom_growth_pct for row in sales.revenue_mom_growth(market).collect()]
    assert growth == [None, None, 33.33]
    moving_avgs = [
        row.moving_avg_2m for row in sales.revenue_moving_average(market, 2).collect()
    ]
    assert moving_avgs == [0, Decimal("0.02"), Decimal("0.04")]


def test_surge_detection_uses_unrounded_threshold(market_of):
    prices = {
        "2024-01-01": "1.01",
        "2024-01-02": "1.21",
        "2024-01-04": "1",
        "2024-01-05": "1.20",
    }
    market = market_of(
        **make_sales_tables(*((day, "s", price) for day, price in prices.items()))
    )
    surges_df = sales.daily_revenue_surges(
        market, baseline_days=1, factor=Decimal("1.2")
    )
    assert [row.is_surge for row in surges_df.collect()] == [False, False, False, True]


def test_cohort_retention_counts_month_offset_across_years(market_of):
    market = market_of(
        **make_sales_tables(("2023-01-31", "s", 1), ("2024-01-01", "s", 1))
    )
    expected = [(date(2023, 1, 1), month, 1, 1, 100.0) for month in (0, 12)]
    assert_rows(customers.cohort_retention(market, months=12), expected)


def test_seller_share_ranks_ties_equally_and_includes_all_sellers_in_total(market_of):
    market = market_of(
        **make_sales_tables(
            (None, "a", 30), (None, None, 30), (None, "b", 25), (None, "c", 15)
        )
    )
    ranked_df = sellers.seller_share_by_state(market, states=["BA"], rows=3).drop(
        "customer_state"
    )
    assert ranked_df.collect() == [
        (None, 30, 1, 30.0),
        ("a", 30, 1, 30.0),
        ("b", 25, 3, 25.0),
    ]


def test_excludes_totals_just_below_interpolated_percentile(market_of):
    amounts = dict(zip("abcdefghij", ["10.00"] * 9 + ["10.01"]))
    market = market_of(
        market_orders=[(order, "c") for order in amounts],
        order_payments=[
            (order, 1, "voucher", 1, amount) for order, amount in amounts.items()
        ],
    )
    high_value_df = payments.high_value_orders_interpolated(market)
    assert_rows(high_value_df.select("order_id", "p90_value"), [("j", 10.001)])


def test_high_value_orders_are_not_displaced_by_orphan_payments(market_of):
    payment_rows = [(f"o{amount}", 1, "voucher", 1, amount) for amount in range(300)]
    market = market_of(
        market_orders=[("o269", "c"), ("o270", "c")], order_payments=payment_rows
    )
    high_value_df = payments.high_value_orders(market, top=2)
    assert_rows(high_value_df.select("order_id", "p90_value"), [("o270", 270)])


def test_first_installment_includes_rounding_remainder(market_of):
    market = market_of(
        market_orders=[("o", "c", "delivered", "2024-11-30")],
        order_payments=[
            ("o", 1, "credit_card", 3, "100"),
            ("o", 2, "credit_card", 2, "-0.05"),
        ],
    )
    due = [("2024-12", 2, "33.31"), ("2025-01", 2, "33.31"), ("2025-02", 1, "33.33")]
    assert_rows(
        payments.installment_schedule(market),
        [(*row[:2], Decimal(row[2])) for row in due],
    )


def delivered(order_id, customer_id, purchased_at, delivered_at=None, promised_at=None):
    return (
        order_id,
        customer_id,
        "delivered",
        purchased_at,
        None,
        None,
        delivered_at,
        promised_at,
    )


def test_repeat_rate_counts_only_orders_placed_after_first_delivery(market_of):
    market = market_of(
        customers=[
            (name, name) for name in ("eager", "forgiving", "pleased", "untimed")
        ],
        market_orders=[
            delivered("e1", "eager", "2024-01-01", "2024-01-20", "2024-01-10"),
            delivered("e2", "eager", "2024-01-19"),
            delivered("f1", "forgiving", "2024-01-01", "2024-01-20", "2024-01-10"),
            delivered("f2", "forgiving", "2024-01-21"),
            delivered("p1", "pleased", "2024-01-06", "2024-01-05", "2024-01-10"),
            ("p2", "pleased", "shipped", "2024-02-01"),
            delivered("u1", "untimed", "2024-01-01"),
        ],
    )
    expected = [
        (date(2024, 1, 1), True, 2, 1, 50.0),
        (date(2024, 1, 1), False, 1, 0, 0.0),
    ]
    assert_rows(customers.repeat_rate_by_first_delivery(market), expected)


def test_delivery_promise_includes_slow_deliveries_without_estimate(market_of):
    fast_order = delivered("quick", "c", "2024-01-01", "2024-01-03", "2024-01-05")
    market = market_of(
        market_orders=[fast_order, delivered("slow", "c", "2024-01-01", "2024-01-31")]
    )
    assert_rows(delivery.delivery_promise_by_state(market), [("BA", 2, 4.0, 100.0, 30)])


def test_customer_counts_as_new_for_entire_first_month(market_of):
    order_dates = {"a": "2024-01-01", "b": "2024-01-31", "c": "2024-02-01"}
    market = market_of(
        customers=[BUYER, ("d", "newcomer")],
        market_orders=[
            *(delivered(order, "c", day) for order, day in order_dates.items()),
            delivered("d", "d", "2024-02-09"),
        ],
        order_payments=[
            (order, 1, "voucher", 1, 30 if order == "d" else 10) for order in "abcd"
        ],
    )
    expected = [("2024-01", 1, 0, 20, 0, 0.0), ("2024-02", 1, 1, 30, 10, 25.0)]
    assert_rows(customers.new_and_returning_revenue(market), expected)


def test_order_at_free_shipping_threshold_counts_as_near_miss(market_of):
    prices = {"a": "79.99", "b": "80", "c": "100", "d": "140.01"}
    market = market_of(
        market_orders=[delivered(order, "c", None) for order in prices],
        order_items=[
            (order, 1, "p", "s", None, price, 8) for order, price in prices.items()
        ],
    )
    assert_rows(freight.free_shipping_thresholds(market, [100]), [(100, 1, 2, 8, 2.0)])


def test_city_normalization_handles_greek_final_sigma(market_of):
    cities = {"upper": "ΒΟΛΟΣ", "mixed": "Βόλος"}
    market = market_of(
        customers=[(name, name, None, city, "GR") for name, city in cities.items()],
        market_orders=[(name, name, "delivered") for name in cities],
    )
    assert_rows(regions.top_cities_per_state(market), [("GR", "βολος", 2, 2, 1)])


def test_segment_migration_compares_segments_as_of_given_dates(market_of):
    market = market_of(
        customers=[BUYER, ("moved", "person", None, None, "SP")],
        market_orders=[
            delivered("a", "c", "2024-01-31"),
            delivered("b", "c", "2024-02-01"),
            delivered("c", "moved", "2024-02-01"),
            delivered("d", "moved", "2024-03-01"),
        ],
        order_payments=[(order, 1, "voucher", 1, 100) for order in "abcd"],
    )
    migration_df = customers.customer_segment_migration(
        market, date(2024, 2, 1), date(2024, 3, 1)
    )
    assert_rows(
        migration_df, [("Promising", "Loyal", 1, 100.0), ("New", "Promising", 1, 100.0)]
    )


def test_growth_is_split_into_volume_price_gains_and_losses(market_of):
    items = [
        ("jan", "kept", 3),
        ("jan", "kept", 3),
        ("jan", "kept", 4),
        ("jan", "lost", 7),
    ]
    items += [("apr", "kept", 5), ("apr", None, 20), ("apr", "lost", None)]
    market = market_of(
        market_orders=[
            delivered("jan", "c", "2024-01-05"),
            delivered("apr", "c", "2024-04-05"),
        ],
        order_items=[
            (order, 1, product, "s", None, price) for order, product, price in items
        ],
    )
    expected_row = ("2024-04", "2024-01", 8, Decimal("-6.67"), Decimal("1.67"), 20, 7)
    assert_rows(sales.revenue_growth_drivers(market), [expected_row])


def test_settlement_allocates_remainder_to_largest_share_and_is_idempotent(
    market_of, tmp_path
):
    items = [("x", "b", 5), ("x", "a", 5), ("x", "c", 5), ("x", "d", -1), ("y", "a", 0)]
    market = market_of(
        market_orders=[delivered(order, "c", "2024-01-05") for order in "xy"],
        order_items=[
            (order, 1, "p", seller, None, price) for order, seller, price in items
        ],
        order_payments=[("x", 1, "voucher", 1, "-0.11"), ("y", 1, "voucher", 1, 9)],
    )
    shares = {"a": "-0.05", "b": "-0.03", "c": "-0.03"}
    statements = [
        (seller, "2024-01", 1, 5, Decimal(share)) for seller, share in shares.items()
    ]
    for _ in range(2):
        settlement_df = write_settlement(market, str(tmp_path / "out"))
        assert_rows(settlement_df, [*statements, (None, "2024-01", 1, 0, 9)])

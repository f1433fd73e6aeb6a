"""Test that approximate results stay within their documented error bounds."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from stallwise import Marketplace
from stallwise.queries import analyses, jobs
from stallwise.reports import estimates
from stallwise.sources.schemas import ITEMS
from stallwise.sources.tables import BatchTable
from tests.support import sql_rows

DELIVERED_LINES_SQL = """
    SELECT strftime(order_purchase_timestamp, '%Y-%m'),
           order_id, customer_unique_id, seller_id, product_id
    FROM order_items JOIN market_orders USING (order_id) LEFT JOIN customers USING (customer_id)
    WHERE order_status = 'delivered' AND order_purchase_timestamp IS NOT NULL
"""


@pytest.fixture
def sample_dir(samples):
    """Use the largest sample, which fills the sketches and forces them into estimation mode."""
    return f"{samples}/sf0.1"


def approx_expected_count(distinct_values):
    return pytest.approx(len(distinct_values - {None}), rel=0.05, abs=2)


def assert_quantile(estimate, sorted_values, quantile, rank_error):
    assert sorted_values[0] <= estimate <= sorted_values[-1]
    assert (
        bisect_left(sorted_values, estimate)
        <= (quantile + rank_error) * len(sorted_values) + 1
    )
    assert (
        bisect_right(sorted_values, estimate)
        >= (quantile - rank_error) * len(sorted_values) - 1
    )


def assert_distinct_counts(df, data_dir, get_periods):
    lines_by_period = defaultdict(list)
    for month, *ids in sql_rows(data_dir, DELIVERED_LINES_SQL):
        for period in get_periods(month):
            lines_by_period[period].append(ids)
    expected = {
        period: [len(rows), *(approx_expected_count(set(ids)) for ids in zip(*rows))]
        for period, rows in lines_by_period.items()
    }
    assert {period: counts for period, *counts in df.collect()} == expected


def test_stored_sketches_merge_across_months(spark, data_dir, tmp_path):
    monthly_df = jobs.approx_distinct_kpis(spark, data_dir, str(tmp_path))
    assert_distinct_counts(monthly_df, data_dir, lambda month: [month, "all"])

    sketches_df = BatchTable(spark, str(tmp_path / "monthly_sketches")).latest()
    yearly_df = estimates.merge_sketches(
        sketches_df, F.array(F.substring("month", 1, 4))
    )
    assert_distinct_counts(yearly_df, data_dir, lambda month: [month[:4]])


def test_rolling_customers(spark, data_dir):
    customers_sql = """
        SELECT order_purchase_timestamp::DATE, list(customer_unique_id)
        FROM market_orders JOIN customers USING (customer_id)
        WHERE order_purchase_timestamp IS NOT NULL AND customer_unique_id IS NOT NULL
        GROUP BY ALL
    """
    ids_by_day = dict(sql_rows(data_dir, customers_sql))

    def expected_count(end_date, window_days):
        return approx_expected_count(
            {
                uid
                for day in ids_by_day
                if 0 <= (end_date - day).days < window_days
                for uid in ids_by_day[day]
            }
        )

    actual = {
        day: counts
        for day, *counts in analyses.approx_rolling_customers(spark, data_dir).collect()
    }
    assert actual == {
        day: [len(ids_by_day[day]), expected_count(day, 30), expected_count(day, 90)]
        for day in ids_by_day
    }


def test_delivery_percentiles(spark, data_dir):
    delivery_days_sql = """
        SELECT customer_state, year(order_purchase_timestamp), list(wait ORDER BY wait)
        FROM (SELECT *,
                     epoch(order_delivered_customer_date - order_purchase_timestamp) / 86400 AS wait
              FROM market_orders LEFT JOIN customers USING (customer_id))
        WHERE order_status = 'delivered' AND wait IS NOT NULL
        GROUP BY ALL
    """
    groups = {
        (state, year): days
        for state, year, days in sql_rows(data_dir, delivery_days_sql)
    }
    actual = analyses.approx_delivery_percentiles(spark, data_dir).collect()
    assert len(actual) == len(groups)
    for state, year, order_count, *percentiles in actual:
        assert order_count == len(groups[state, year])
        assert percentiles == sorted(percentiles)
        for estimate, quantile in zip(percentiles, (0.5, 0.9, 0.99)):
            assert_quantile(estimate, groups[state, year], quantile, 0.005)


def test_order_value_thresholds(spark, data_dir):
    totals_sql = "SELECT sum(payment_value) FROM order_payments WHERE order_id NOT NULL GROUP BY order_id"
    totals = sorted(
        total for (total,) in sql_rows(data_dir, totals_sql) if total is not None
    )
    actual = sorted(analyses.approx_order_value_thresholds(spark, data_dir).collect())
    assert [row.percentile_no for row in actual] == (
        list(range(1, 100)) if totals else []
    )
    assert [row.threshold for row in actual] == sorted(row.threshold for row in actual)
    for percentile, order_count, threshold in actual:
        assert order_count == len(totals)
        assert_quantile(threshold, totals, percentile / 100, 0.001)


def assert_best_sellers(df, counts):
    total_lines = counts.total()
    actual = {product: (estimate, total) for product, estimate, total in df.collect()}
    assert actual.keys() >= {
        product for product, count in counts.items() if count >= 0.002 * total_lines
    }
    for product, (estimate, total) in actual.items():
        assert counts[product] >= 0.001 * total_lines
        assert abs(estimate - counts[product]) <= 0.0005 * total_lines
        assert total == total_lines


def test_best_selling_products(spark, data_dir):
    rows = sql_rows(
        data_dir, "SELECT product_id FROM order_items WHERE product_id IS NOT NULL"
    )
    counts = Counter(product for (product,) in rows)
    assert_best_sellers(analyses.approx_best_selling_products(spark, data_dir), counts)


def test_best_sellers_when_cardinality_exceeds_sketch_capacity(spark):
    def get_product_id(row_id):
        if row_id % 1000 < 20:
            return row_id % 1000
        return -(row_id % 500) if row_id % 500 > 480 else row_id

    row_id = F.col("id")
    product_id_expr = F.when(row_id % 1000 < 20, row_id % 1000).when(
        row_id % 500 > 480, -(row_id % 500)
    )
    ids = (
        spark.range(400_000)
        .select(product_id_expr.otherwise(row_id).cast("string"))
        .toDF("product_id")
    )
    market = Marketplace.from_frames(order_items=ids.to(ITEMS.schema))
    counts = Counter(str(get_product_id(row_id)) for row_id in range(400_000))
    assert_best_sellers(estimates.approx_best_selling_products(market), counts)

"""Surrogate keys replace long IDs without changing results."""

from __future__ import annotations

import pytest

from stallwise.operators.numbering import SurrogateKeyMap
from stallwise.queries import predictions
from tests.support import (
    add_rows,
    assert_rows,
    create_df,
    random_hex,
    collect_sorted,
    track_shuffle_bytes,
)

pytestmark = pytest.mark.usefixtures("like_large_data")


def test_ordered_surrogate_keys_preserve_sort_order_and_round_trip(spark):
    values = ["", "Z", "é", "\U0001f600", *(random_hex(i, 8) for i in range(200))] * 2
    df = create_df(
        spark, [(value, value) for value in [None, *values]], "id string, was string"
    )
    key_map = SurrogateKeyMap(df, "id", ordered=True)
    encoded_df = key_map.encode(df)
    assert [original for _, original in collect_sorted(encoded_df)] == sorted(values)
    assert_rows(key_map.decode(encoded_df), zip(values, values))


def test_recommendations_shuffle_long_ids_only_to_encode_and_decode(spark, tmp_path):
    customers, id_length = range(300), 4000
    data_dir = add_rows(
        tmp_path / "in",
        customers=[(f"c{i}", random_hex(i, id_length)) for i in customers],
        market_orders=[
            (f"o{i}", f"c{i}", "delivered", "2024-01-05") for i in customers
        ],
        order_items=[
            (f"o{i}", item, f"p{i % 40 + item}") for i in customers for item in (1, 2)
        ],
    )
    with track_shuffle_bytes(spark) as shuffle_bytes:
        result = predictions.product_recommendations(
            spark, data_dir, str(tmp_path / "out")
        )
    counts = result.groupBy("customer_unique_id").count()
    assert_rows(counts, [(random_hex(i, id_length), 5) for i in customers])
    assert shuffle_bytes() < 7 * len(customers) * id_length

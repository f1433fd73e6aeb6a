"""Check partitioned ranking and exact percentiles against Spark windows and plain Python."""

from __future__ import annotations

import math
import random
from decimal import Decimal

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from stallwise.operators.percentiles import (
    discrete_position,
    continuous_position,
    exact_percentiles,
)
from stallwise.operators.ranking import in_order, flag_top_n, ntile_bucket
from stallwise.queries import analyses, jobs
from stallwise.queries.plain_sql import read_sql
from tests.support import assert_matches_sql, assert_rows, create_df, collect_sorted

pytestmark = pytest.mark.usefixtures("like_large_data")

SCHEMA = "team string, id int, amount decimal(18,2), weight int"


def make_skewed_rows(count=600):
    """Generate rows skewed by team: about half on one key, a quarter null, the rest spread out."""
    rng = random.Random(3)
    amounts = [
        None,
        *[Decimal(5)] * 20,
        *(Decimal(cents) / 100 for cents in range(-70, 300, 7)),
    ]
    return [
        (
            rng.choice(["hot", "hot", None, str(rng.randrange(60))]),
            i,
            rng.choice(amounts),
            i % 7,
        )
        for i in range(count)
    ]


@pytest.mark.parametrize("by", [[], ["team"]])
@pytest.mark.parametrize("count", [0, 1, 600])
def test_in_order_matches_native_window(spark, by, count):
    df = create_df(spark, make_skewed_rows(count), SCHEMA)
    order_by = [F.desc("amount"), "id"]
    window = Window.partitionBy(*by).orderBy(*order_by)
    expected = df.select(
        "*",
        F.row_number().over(window).alias("position"),
        F.sum("weight").over(window).alias("so_far"),
        F.lead(F.struct("amount")).over(window).alias("following"),
    )
    actual = in_order(
        df, order_by, by, running={"so_far": "weight"}, following=["amount"]
    )
    assert collect_sorted(actual.select(expected.columns)) == collect_sorted(expected)


@pytest.mark.parametrize(
    "package, query",
    [("reports", analyses.repurchase_intervals), ("plans", jobs.order_status_history)],
)
def test_history_queries_match_sql_with_split_groups(
    spark, messy_dir, monkeypatch, package, query
):
    monkeypatch.setattr("stallwise.operators.ranking._MAX_WINDOW_ROWS", 2)
    monkeypatch.setattr("stallwise.operators.joins._GIANTS", 3)
    assert_matches_sql(
        query(spark, messy_dir), messy_dir, read_sql(package, query.__name__)
    )


def test_ntile_bucket_matches_native_ntile(spark):
    df = create_df(
        spark, [(n, i + 1) for n in range(14) for i in range(n)], "n bigint, at bigint"
    )
    native_ntile = F.ntile(4).over(Window.partitionBy("n").orderBy("at"))
    pairs = df.select(native_ntile, ntile_bucket(F.col("at"), F.col("n"), 4)).collect()
    assert all(expected == actual for expected, actual in pairs)


def test_flag_top_n_breaks_ties_by_key_with_nulls_first(spark):
    df = create_df(
        spark,
        [("b", 1), (None, 1), ("a", 1), ("c", 2), ("d", None)],
        "id string, x int",
    )
    flagged_df = flag_top_n(df, "id", [F.desc("x")], 3, "top").select("id", "top")
    assert_rows(
        flagged_df, [("c", True), (None, True), ("a", True), ("b", False), ("d", False)]
    )


@pytest.mark.parametrize("by", [[], ["team"]])
def test_exact_percentiles_match_sort_based_reference(spark, by):
    rows = make_skewed_rows()
    quantiles = ["0", "0.01", "0.5", "0.9", "0.999"]
    positions = {f"smooth_{i}": continuous_position(q) for i, q in enumerate(quantiles)}
    positions |= {f"step_{i}": discrete_position(q) for i, q in enumerate(quantiles)}

    def compute_expected(values):
        values = sorted(values, key=lambda value: (value is not None, value))

        def interpolate(position):
            low = values[math.floor(position)]
            high = values[math.ceil(position)]
            return None if low is None else low + (position % 1) * (high - low)

        continuous = [interpolate(Decimal(q) * (len(values) - 1)) for q in quantiles]
        return *continuous, *(
            interpolate(math.floor(Decimal(q) * len(values))) for q in quantiles
        )

    groups = {}
    for team, _, amount, _ in rows:
        groups.setdefault((team,) if by else (), []).append(amount)
    actual = exact_percentiles(
        create_df(spark, rows, SCHEMA), "amount", positions, by
    ).select(*by, *positions)
    assert_rows(
        actual,
        [(*group, *compute_expected(values)) for group, values in groups.items()],
    )

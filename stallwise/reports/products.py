"""Product reports: revenue concentration and market basket analysis.

A basket is the set of non-null product IDs in an order of any status. Two products are linked in
the co-purchase graph if they appear together in at least two baskets.
"""

from __future__ import annotations

import math
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stallwise.functions.money import percent, rounded_percent, sum_or_zero
from stallwise.operators.graphs import connected_components, pagerank
from stallwise.operators.itemsets import frequent_itemsets
from stallwise.operators.pairs import Baskets
from stallwise.operators.ranking import in_order
from stallwise.reports.base import delivered_lines, grand_total
from stallwise.sources.marketplace import Marketplace
from stallwise.sources.scratch import materialize


def product_revenue_pareto(market: Marketplace) -> DataFrame:
    """Rank all products by delivered revenue, with cumulative revenue and cumulative share."""
    product_revenue = (
        delivered_lines(market)
        .filter(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(sum_or_zero("price").alias("revenue"))
    )
    sort_order = [F.desc("revenue"), "product_id"]
    ranked = in_order(
        product_revenue, sort_order, running={"cumulative_revenue": "revenue"}
    )
    total_revenue = ranked.agg(F.sum("revenue")).scalar()
    return ranked.select(
        "product_id",
        "revenue",
        F.col("position").alias("product_position"),
        "cumulative_revenue",
        percent(F.col("cumulative_revenue"), total_revenue).alias("cumulative_pct"),
    )


def basket_size(market: Marketplace) -> DataFrame:
    """Return the count and share of orders by number of line items."""
    order_sizes = (
        market.items.filter(F.col("order_id").isNotNull()).groupBy("order_id").count()
    )
    share = rounded_percent(F.col("total_orders"), grand_total("total_orders"))
    return (
        order_sizes.groupBy(F.col("count").alias("item_count"))
        .agg(F.count("*").alias("total_orders"))
        .withColumn("pct_of_orders", share)
        .orderBy("item_count")
    )


def _basket_items(market: Marketplace) -> DataFrame:
    has_keys = F.isnotnull("order_id") & F.isnotnull("product_id")
    return (
        market.items.filter(has_keys)
        .select("order_id", "product_id")
        .toDF("basket", "item")
    )


def frequently_bought_together(market: Marketplace, top: int = 5) -> DataFrame:
    """Return each product's `top` linked products by co-occurrence count.

    `confidence` is the fraction of the product's baskets that also contain the partner product.
    `lift` is the confidence divided by the fraction of all baskets that contain the partner.
    """
    baskets = Baskets(_basket_items(market))
    top_edges = baskets.links().strongest(top)
    item_counts = materialize(baskets.members().groupBy("item").count())
    expected_count = (
        F.col("own_baskets").cast("double") * F.col("partner_baskets") / baskets.count()
    )
    return (
        top_edges.join(item_counts.toDF("node", "own_baskets"), "node")
        .join(item_counts.toDF("partner", "partner_baskets"), "partner")
        .select(
            F.col("node").alias("product_id"),
            F.col("partner").alias("partner_id"),
            F.col("position").alias("partner_position"),
            F.col("weight").alias("shared_orders"),
            (F.col("weight") / F.col("own_baskets")).alias("confidence"),
            (F.col("weight") / expected_count).alias("lift"),
        )
    )


def frequent_bundles(
    market: Marketplace,
    max_size: int = 4,
    min_orders: int = 3,
    min_support: Decimal = Decimal("0.00001"),
) -> DataFrame:
    """Find itemsets of 2 to `max_size` products that meet both `min_orders` and `min_support`."""
    basket_items = _basket_items(market)
    basket_count = basket_items.select("basket").distinct().count()
    min_count = max(min_orders, math.ceil(min_support * basket_count))
    return frequent_itemsets(basket_items, min_count, max_size).select(
        F.array_join("items", ",").alias("bundle"),
        F.size("items").alias("bundle_size"),
        F.col("baskets").alias("shared_orders"),
        (F.col("baskets") / basket_count).alias("support"),
    )


def product_families(market: Marketplace) -> DataFrame:
    """Assign each product to its connected component, identified by its lowest product ID."""
    components = connected_components(Baskets(_basket_items(market)).links().spanning())
    products = _basket_items(market).select(F.col("item").alias("node")).distinct()
    return products.join(components, "node", "left").select(
        F.col("node").alias("product_id"),
        F.coalesce("component", "node").alias("family_id"),
        F.coalesce("size", F.lit(1)).alias("family_size"),
    )


def product_centrality(market: Marketplace) -> DataFrame:
    """Compute PageRank for every linked product, weighting edges by co-occurrence count."""
    edges = Baskets(_basket_items(market)).links()
    return pagerank(edges).toDF("product_id", "partner_count", "link_weight", "score")

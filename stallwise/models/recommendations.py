"""Item-to-item product recommendations based on co-purchases.

The score from product A to product B is the number of orders containing both, divided by A's
smoothed buyer count. Each customer is recommended the highest-scoring neighbours of the products
they purchased, backfilled with popular products. Co-occurrence is counted per order, not per
customer history, where two resellers would be enough to link every pair of products.

Only a candidate's maximum score counts, so k recommendations for a customer with m purchased
products need at most the top m + k entries of any neighbour list. This pruning is exact and avoids
copying a bestseller's long list for each of its buyers.

Customers and products use numeric surrogate keys until the table is written, as their original IDs
would dominate shuffle size. Product keys preserve ID order, so ties break the same way.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stallwise.functions.money import or_zero, ratio
from stallwise.functions.times import is_before
from stallwise.models.runs import TrainingRun
from stallwise.operators.numbering import SurrogateKeyMap
from stallwise.operators.pairs import Baskets
from stallwise.operators.ranking import in_order, top_per_group
from stallwise.reports.base import CUSTOMER_UNIQUE_ID, identified_customer_orders
from stallwise.sources.marketplace import Marketplace
from stallwise.sources.schemas import PURCHASED_AT
from stallwise.sources.scratch import materialize_with_cleanup, materialize, release

# Pseudo-count added to each product's buyer count to shrink scores with low support.
_PRIOR_BUYERS = 3

# Number of top products to broadcast. Only customers with a greater `depth` join the full ranking.
_POPULAR_TOP_N = 1024

_PURCHASE_KEY = [CUSTOMER_UNIQUE_ID, "product_id"]


def _co_purchase_candidates(
    baskets: Baskets, owned: DataFrame, people: DataFrame
) -> DataFrame:
    """Return the top `depth` neighbour list entries for each customer's purchased products.

    A list shared by several of a customer's products is read once, using the lowest buyer count.
    Lists are joined on pages of doubling size to limit the rows discarded by the depth filter.
    """

    def get_page_index(position_col: str) -> Column:
        return F.greatest(F.ceil(F.log2(F.col(position_col) / 8)), F.lit(0))

    neighbours, node_lists = baskets.links().lists()
    neighbours = in_order(neighbours, [F.desc("weight"), "partner"], by=["list"])
    score = F.col("weight") / (F.col("buyers") + _PRIOR_BUYERS)
    return (
        owned.join(node_lists.withColumnRenamed("node", "product_id"), "product_id")
        .groupBy(CUSTOMER_UNIQUE_ID, "list")
        .agg(F.min("buyers").alias("buyers"))
        .join(people, CUSTOMER_UNIQUE_ID)
        .withColumn("page", F.explode(F.sequence(F.lit(0), get_page_index("depth"))))
        .join(
            neighbours.withColumn("page", get_page_index("position")), ["list", "page"]
        )
        .filter(F.col("position") <= F.col("depth"))
        .select(
            CUSTOMER_UNIQUE_ID,
            F.col("partner").alias("product_id"),
            score.alias("strength"),
        )
    )


def popular_candidates(people: DataFrame, popular: DataFrame) -> DataFrame:
    """Return the top `depth` popular products per customer, scored below co-purchase candidates."""
    start = F.col("start")
    position = F.col("position")
    end = F.least("depth", start + _POPULAR_TOP_N - 1)
    customer_ranks = people.withColumn(
        "start", F.explode(F.sequence(F.lit(1), "depth", F.lit(_POPULAR_TOP_N)))
    ).withColumn("position", F.explode(F.sequence(start, end)))
    top_products = F.broadcast(popular.filter(position <= _POPULAR_TOP_N))
    candidates = customer_ranks.filter(start == 1).join(top_products, "position")
    candidates = candidates.union(
        customer_ranks.filter(start > 1).join(popular, "position")
    )
    return candidates.select(
        *_PURCHASE_KEY, (-position).cast("double").alias("strength")
    )


def _select_top_candidates(
    offers: DataFrame, owned: DataFrame, count: int
) -> DataFrame:
    max_scores = offers.groupBy(_PURCHASE_KEY).agg(F.max("strength").alias("strength"))
    unpurchased = max_scores.join(owned, _PURCHASE_KEY, "anti")
    top_k = top_per_group(
        unpurchased, [CUSTOMER_UNIQUE_ID], [F.desc("strength"), "product_id"], count
    )
    rank = F.col("position").alias("recommendation_no")
    return top_k.select(CUSTOMER_UNIQUE_ID, rank, "product_id", "strength")


def _backfill_with_popular(
    offers: DataFrame,
    owned: DataFrame,
    people: DataFrame,
    popular: DataFrame,
    count: int,
) -> DataFrame:
    """Select each customer's top co-purchase `offers`, padded to `count` with popular products."""
    rank = F.col("recommendation_no")
    top_k = materialize(
        _select_top_candidates(offers, owned, count)
        .drop("strength")
        .withColumn("listed", F.max(rank).over(Window.partitionBy(CUSTOMER_UNIQUE_ID)))
    )
    list_sizes = top_k.filter(rank == 1).select(CUSTOMER_UNIQUE_ID, "listed")
    underfilled = people.join(list_sizes, CUSTOMER_UNIQUE_ID, "left").filter(
        or_zero("listed") < count
    )
    excluded = owned.union(top_k.filter(F.col("listed") < count).select(_PURCHASE_KEY))
    backfill = (
        _select_top_candidates(
            popular_candidates(underfilled, popular), excluded, count
        )
        .join(list_sizes.filter(F.col("listed") < count), CUSTOMER_UNIQUE_ID, "left")
        .withColumn("recommendation_no", rank + or_zero("listed"))
        .filter(rank <= count)
    )
    return top_k.union(backfill.select(top_k.columns)).drop("listed")


def product_recommendations(
    market: Marketplace, run: TrainingRun, cutoff: date, count: int = 5
) -> DataFrame:
    """Recommend `count` unpurchased products per existing customer, using orders before `cutoff`.

    The model is evaluated by hit rate against a popularity-only baseline. Hit rate is the share of
    customers with later purchases of products new to them who were recommended at least one.
    """
    customer_keys = SurrogateKeyMap(market.customers, CUSTOMER_UNIQUE_ID)
    product_keys = SurrogateKeyMap(market.items, "product_id", ordered=True)
    orders = market.orders.withColumn("past", is_before(PURCHASED_AT, cutoff))
    orders = customer_keys.encode(
        identified_customer_orders(orders, market).select(
            "order_id", CUSTOMER_UNIQUE_ID, "past"
        )
    )
    items = product_keys.encode(market.items.select("order_id", "product_id"))
    order_lines = materialize(items.join(orders, "order_id"))
    purchases = materialize(
        order_lines.groupBy(_PURCHASE_KEY).agg(F.bool_or("past").alias("in_history"))
    )
    history = purchases.filter("in_history").select(_PURCHASE_KEY)
    customers = materialize(
        history.groupBy(CUSTOMER_UNIQUE_ID).agg((F.count("*") + count).alias("depth"))
    )
    buyer_counts = history.groupBy("product_id").agg(F.count("*").alias("buyers"))
    popular = materialize(in_order(buyer_counts, [F.desc("buyers"), "product_id"]))

    baskets = Baskets(
        order_lines.filter("past")
        .select("order_id", "product_id")
        .toDF("basket", "item")
    )
    candidates = _co_purchase_candidates(
        baskets, history.join(popular.drop("position"), "product_id"), customers
    )
    top_k = materialize_with_cleanup(
        _backfill_with_popular, candidates, history, customers, popular, count
    )
    recommendations = run.save(
        "recommendations", customer_keys.decode(product_keys.decode(top_k))
    )

    holdout = purchases.filter(~F.col("in_history")).join(
        customers, CUSTOMER_UNIQUE_ID, "semi"
    )
    holdout_customers = customers.join(holdout, CUSTOMER_UNIQUE_ID, "semi")
    baseline = _select_top_candidates(
        popular_candidates(holdout_customers, popular), history, count
    )
    run.finish(_hit_rates(holdout, top_k, baseline.drop("strength")))
    release(order_lines, purchases, customers, popular, top_k)
    return recommendations


def _hit_rates(
    holdout: DataFrame, recommendations: DataFrame, popular: DataFrame
) -> DataFrame:
    recs_by_metric = {"hit_rate": recommendations, "baseline_hit_rate": popular}
    for metric, recs in recs_by_metric.items():
        holdout = holdout.join(
            recs.withColumnRenamed("recommendation_no", metric), _PURCHASE_KEY, "left"
        )
    hits = holdout.groupBy(CUSTOMER_UNIQUE_ID).agg(
        *(F.min(metric).alias(metric) for metric in recs_by_metric)
    )
    rates = (
        ratio(F.count(metric), F.count("*")).alias(metric) for metric in recs_by_metric
    )
    return hits.agg(F.count("*").alias("held_out_people"), *rates)

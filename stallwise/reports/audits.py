"""Data quality checks for key uniqueness, referential integrity, order timelines and payments."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stallwise.functions.money import or_zero, total
from stallwise.functions.orders import is_delivered
from stallwise.sources.marketplace import Marketplace
from stallwise.sources.schemas import (
    APPROVED_AT,
    CUSTOMERS,
    DELIVERED_AT,
    ITEMS,
    ORDERS,
    PAYMENTS,
    PROMISED_AT,
    PURCHASED_AT,
    SHIPPED_AT,
    TableSpec,
)

# The columns that should uniquely identify a row in each table, whether or not enforced on load.
NATURAL_KEYS = (
    (CUSTOMERS, ["customer_id"]),
    (ORDERS, ["order_id"]),
    (ITEMS, ["order_id", "order_item_id"]),
    (PAYMENTS, ["order_id", "payment_sequential"]),
)


def _sum_if(condition: Column, value: Column) -> Column:
    return or_zero(F.sum(F.when(condition, value)))


def duplicate_key_audit(market: Marketplace) -> DataFrame:
    """Count null-key rows, duplicate keys and keys with conflicting rows in each table."""

    def audit_table(spec: TableSpec, key_cols: list[str]) -> DataFrame:
        payload = F.struct(
            *(column for column in spec.columns if column not in key_cols)
        )
        key_stats = (
            market.table(spec)
            .groupBy(*key_cols)
            .agg(
                F.count("*").alias("rows"),
                (F.min(payload) != F.max(payload)).alias("disagree"),
            )
        )
        row_count = F.col("rows")
        key_not_null = reduce(Column.__and__, map(F.isnotnull, key_cols))
        return key_stats.agg(
            F.lit(spec.name).alias("table_name"),
            or_zero(F.sum(row_count)).alias("total_rows"),
            _sum_if(~key_not_null, row_count).alias("null_key_rows"),
            F.count_if(key_not_null & (row_count > 1)).alias("duplicate_keys"),
            _sum_if(key_not_null, row_count - 1).alias("surplus_rows"),
            F.count_if(key_not_null & F.col("disagree")).alias("conflicting_keys"),
        )

    return reduce(
        DataFrame.unionByName,
        (audit_table(spec, key_cols) for spec, key_cols in NATURAL_KEYS),
    )


def _audit_order_relationships(
    join_key: str, orders: DataFrame, **related_tables: DataFrame
) -> DataFrame:
    """Audit orders against each related table in both directions, using one aggregation by key."""
    tables = {"order": orders, **related_tables}
    tagged_keys = reduce(
        DataFrame.unionByName,
        (
            df.select(join_key, F.lit(tag).alias("tag"))
            for tag, df in enumerate(tables.values())
        ),
    )
    key_counts = tagged_keys.groupBy(join_key).agg(
        *(
            F.count_if(F.col("tag") == tag).alias(name)
            for tag, name in enumerate(tables)
        )
    )
    key_not_null = F.col(join_key).isNotNull()

    def relationship_metrics(source: str, target: str) -> Column:
        source_count = F.col(source)
        return F.struct(
            F.lit(f"{source}_to_{target}").alias("relationship"),
            or_zero(F.sum(source_count)).alias("source_rows"),
            _sum_if(~key_not_null, source_count).alias("null_key_rows"),
            _sum_if(key_not_null & (F.col(target) == 0), source_count).alias(
                "unmatched_rows"
            ),
            _sum_if(key_not_null & (F.col(target) > 0), source_count).alias(
                "matched_rows"
            ),
        )

    table_pairs = [
        pair for name in related_tables for pair in (("order", name), (name, "order"))
    ]
    findings = F.array(*(relationship_metrics(*pair) for pair in table_pairs))
    return key_counts.agg(findings.alias("findings")).select(F.inline("findings"))


def relationship_audit(market: Marketplace) -> DataFrame:
    """Count the rows that an inner join would silently drop for each table relationship."""
    customer_id_audit = _audit_order_relationships(
        "customer_id", market.orders, customer=market.customers
    )
    order_id_audit = _audit_order_relationships(
        "order_id", market.orders, item=market.items, payment=market.payments
    )
    return customer_id_audit.unionByName(order_id_audit)


def order_timeline_audit(market: Marketplace) -> DataFrame:
    """Return one row per order timestamp violation: missing, out of sequence or status mismatch."""
    has_delivery_date = F.col(DELIVERED_AT).isNotNull()
    checks = {
        "approval_before_purchase": F.col(APPROVED_AT) < F.col(PURCHASED_AT),
        "carrier_before_approval": F.col(SHIPPED_AT) < F.col(APPROVED_AT),
        "delivery_before_carrier": F.col(DELIVERED_AT) < F.col(SHIPPED_AT),
        "delivery_before_purchase": F.col(DELIVERED_AT) < F.col(PURCHASED_AT),
        "estimate_before_purchase": F.col(PROMISED_AT) < F.col(PURCHASED_AT),
        "no_purchase_time": F.col(PURCHASED_AT).isNull(),
        "delivered_without_date": is_delivered() & ~has_delivery_date,
        "date_without_delivered": has_delivery_date & ~is_delivered().eqNullSafe(True),
    }
    violations = F.array(
        *(F.when(condition, name) for name, condition in checks.items())
    )
    findings = market.orders.select("order_id", F.explode(violations).alias("problem"))
    return findings.filter(F.col("problem").isNotNull())


def payment_reconciliation(market: Marketplace) -> DataFrame:
    """Reconcile each order's billed amount (price plus freight) with payments; nulls count as 0."""
    billed_amounts = market.items.select(
        "order_id", (or_zero("price") + or_zero("freight_value")).alias("billed")
    )
    paid_amounts = market.payments.select(
        "order_id", or_zero("payment_value").alias("paid")
    )
    difference = F.col("paid") - F.col("billed")
    outcome = (
        F.when(F.col("billed").isNull(), "no_items")
        .when(F.col("paid").isNull(), "no_payment")
        .when(difference > 0, "overpaid")
        .when(difference < 0, "underpaid")
        .otherwise("matched")
    )
    return (
        billed_amounts.unionByName(paid_amounts, allowMissingColumns=True)
        .filter(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(total("billed").alias("billed"), total("paid").alias("paid"))
        .withColumns({"difference": difference, "outcome": outcome})
    )

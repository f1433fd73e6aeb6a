"""Declared schemas and keys of the marketplace tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    DataType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INTEGER = IntegerType()
BIGINT = LongType()
TIME = TimestampNTZType()
MONEY = DecimalType(18, 2)
MONEY_TOTAL = DecimalType(38, 2)

# Order lifecycle timestamp columns.
PURCHASED_AT = "order_purchase_timestamp"
APPROVED_AT = "order_approved_at"
SHIPPED_AT = "order_delivered_carrier_date"
DELIVERED_AT = "order_delivered_customer_date"
PROMISED_AT = "order_estimated_delivery_date"


class SchemaMismatch(ValueError):
    """Raised when a declared column is missing or has the wrong data type."""


def make_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


@dataclass(frozen=True)
class TableSpec:
    """A table's name, schema and optional primary key."""

    name: str
    schema: StructType
    primary_key: str | None = None

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()

    def check(self, actual_schema: StructType) -> None:
        """Raise `SchemaMismatch` listing all declared columns that are missing or mistyped."""
        actual_types = {
            field.name: field.dataType.simpleString() for field in actual_schema
        }
        expected_types = {
            field.name: field.dataType.simpleString() for field in self.schema
        }
        mismatches = [
            f"{column} should be {expected} but is {actual_types.get(column, 'missing')}"
            for column, expected in expected_types.items()
            if actual_types.get(column) != expected
        ]
        if mismatches:
            raise SchemaMismatch(f"{self.name}: {'; '.join(mismatches)}")


CUSTOMERS = TableSpec(
    "customers",
    make_schema(
        customer_id=TEXT,
        customer_unique_id=TEXT,
        customer_zip_code=TEXT,
        customer_city=TEXT,
        customer_state=TEXT,
    ),
    primary_key="customer_id",
)

ORDERS = TableSpec(
    "market_orders",
    make_schema(
        order_id=TEXT,
        customer_id=TEXT,
        order_status=TEXT,
        order_purchase_timestamp=TIME,
        order_approved_at=TIME,
        order_delivered_carrier_date=TIME,
        order_delivered_customer_date=TIME,
        order_estimated_delivery_date=TIME,
    ),
    primary_key="order_id",
)

ITEMS = TableSpec(
    "order_items",
    make_schema(
        order_id=TEXT,
        order_item_id=INTEGER,
        product_id=TEXT,
        seller_id=TEXT,
        shipping_limit_date=TIME,
        price=MONEY,
        freight_value=MONEY,
    ),
)

PAYMENTS = TableSpec(
    "order_payments",
    make_schema(
        order_id=TEXT,
        payment_sequential=INTEGER,
        payment_type=TEXT,
        payment_installments=INTEGER,
        payment_value=MONEY,
    ),
)

ORDER_UPDATES = TableSpec(
    "order_updates",
    StructType([*make_schema(update_id=BIGINT, changed_at=TIME), *ORDERS.schema]),
)

EXTRACT_LINES = TableSpec(
    "extract_lines",
    make_schema(
        line_id=BIGINT, dataset=TEXT, file_name=TEXT, line_no=INTEGER, line_text=TEXT
    ),
)

CORE_TABLES = (CUSTOMERS, ORDERS, ITEMS, PAYMENTS)

# Maps each CSV extract dataset to its target table.
DATASETS = {
    "customers": CUSTOMERS,
    "orders": ORDERS,
    "order_items": ITEMS,
    "order_payments": PAYMENTS,
}

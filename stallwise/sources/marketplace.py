"""Read the marketplace tables from a folder, a catalog or existing DataFrames."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from stallwise.operators.joins import build_prefilter
from stallwise.sources.files import exists, escape_glob
from stallwise.sources.schemas import (
    CORE_TABLES,
    CUSTOMERS,
    ITEMS,
    ORDERS,
    PAYMENTS,
    TableSpec,
)
from stallwise.sources.tables import BatchTable


def table_path(data_dir: str, spec: TableSpec) -> str:
    """Return the path of a table's Parquet file or directory in a data folder."""
    return f"{data_dir}/{spec.name}.parquet"


def loaded_table_path(warehouse_dir: str, spec: TableSpec) -> str:
    """Return the path of a table's loaded batches in a warehouse."""
    return f"{warehouse_dir}/tables/{spec.name}"


def read_table(spark: SparkSession, data_dir: str, spec: TableSpec) -> DataFrame:
    """Read a data folder or warehouse table using its declared schema, without validation."""
    if exists(spark, loaded_table_path(data_dir, spec)):
        return BatchTable(spark, loaded_table_path(data_dir, spec), spec.schema).read()
    return spark.read.schema(spec.schema).parquet(
        escape_glob(table_path(data_dir, spec))
    )


class Marketplace:
    """The four source tables used by every analysis.

    Each table is loaded lazily and its DataFrame is reused. Spark lists a table's files at load
    time, so all analyses of one `Marketplace` see the same snapshot even while new files arrive.
    """

    def __init__(self, load_table: Callable[[TableSpec], DataFrame]):
        self._open_table = load_table
        self._opened: dict[str, DataFrame] = {}

    @classmethod
    def from_folder(cls, spark: SparkSession, data_dir: str) -> Marketplace:
        """Read tables from `<data_dir>/<table>.parquet`, or from a warehouse at `data_dir`."""
        return cls(lambda spec: read_table(spark, data_dir, spec))

    @classmethod
    def from_checked_folder(cls, spark: SparkSession, data_dir: str) -> Marketplace:
        """Like `from_folder`, but load all four tables eagerly and validate their file schemas."""

        def read_with_inferred_schema(spec: TableSpec) -> DataFrame:
            if exists(spark, loaded_table_path(data_dir, spec)):
                return BatchTable(spark, loaded_table_path(data_dir, spec)).read()
            return spark.read.parquet(escape_glob(table_path(data_dir, spec)))

        market = cls(read_with_inferred_schema)
        for spec in CORE_TABLES:
            market.table(spec)
        return market

    @classmethod
    def from_catalog(cls, spark: SparkSession, database: str) -> Marketplace:
        """Read catalog tables registered as `<database>.<table>`, in any format."""
        return cls(lambda spec: spark.table(f"{database}.{spec.name}"))

    @classmethod
    def from_frames(cls, **frames: DataFrame) -> Marketplace:
        """Wrap DataFrames keyed by table name. Only the tables an analysis uses are required."""
        return cls(lambda spec: frames[spec.name])

    def around(self, orders: DataFrame) -> Marketplace:
        """Return a marketplace limited to `orders`, prefiltering other tables if it is small."""

        def load_filtered_table(spec: TableSpec) -> DataFrame:
            if spec == ORDERS:
                return orders
            join_key = "customer_id" if spec == CUSTOMERS else "order_id"
            return self.table(spec).transform(build_prefilter(orders, join_key))

        return Marketplace(load_filtered_table)

    def table(self, spec: TableSpec) -> DataFrame:
        """Return a table with only its declared columns, validating the schema on first access."""
        if spec.name not in self._opened:
            df = self._open_table(spec)
            spec.check(df.schema)
            self._opened[spec.name] = df.select(spec.columns)
        return self._opened[spec.name]

    @property
    def customers(self) -> DataFrame:
        """One row per customer id; a person (`customer_unique_id`) can have multiple ids."""
        return self.table(CUSTOMERS)

    @property
    def orders(self) -> DataFrame:
        """One row per order."""
        return self.table(ORDERS)

    @property
    def items(self) -> DataFrame:
        """One row per order line, which is a single unit sold."""
        return self.table(ITEMS)

    @property
    def payments(self) -> DataFrame:
        """One row per payment; an order can have multiple payments."""
        return self.table(PAYMENTS)

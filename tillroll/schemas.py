"""Declared schemas of the source tables, the staging layer, the fact and the marts.

Every job reads and writes through these schemas, so no schema is inferred from data.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

PRICE = DecimalType(18, 2)
AMOUNT = DecimalType(38, 2)


def _schema(*fields: tuple[str, DataType]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


@dataclass(frozen=True)
class TableSpec:
    """A source table: its schema, key column, text limits and UUID-typed columns.

    ``bulk`` marks a table of single events, which makes up most of what a daily run moves.
    """

    name: str
    schema: StructType
    key: str
    max_lengths: tuple[tuple[str, int], ...] = ()
    uuid_columns: tuple[str, ...] = ()
    event_time: str = "created_at"
    bulk: bool = False

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()


STORES = TableSpec(
    "stores",
    _schema(("store_id", StringType()), ("store_name", StringType()), ("created_at", TimestampNTZType())),
    key="store_id",
    max_lengths=(("store_name", 100),),
)

EMPLOYEES = TableSpec(
    "employees",
    _schema(
        ("employee_id", StringType()),
        ("employee_name", StringType()),
        ("store_id", StringType()),
        ("created_at", TimestampNTZType()),
    ),
    key="employee_id",
    max_lengths=(("employee_name", 100),),
    uuid_columns=("employee_id",),
)

PRODUCTS = TableSpec(
    "products",
    _schema(
        ("product_id", StringType()),
        ("product_name", StringType()),
        ("category", StringType()),
        ("price", PRICE),
        ("stock", LongType()),
        ("created_at", TimestampNTZType()),
    ),
    key="product_id",
    max_lengths=(("product_name", 100), ("category", 100)),
)

CUSTOMERS = TableSpec(
    "customers",
    _schema(
        ("customer_id", StringType()),
        ("name", StringType()),
        ("email", StringType()),
        ("created_at", TimestampNTZType()),
    ),
    key="customer_id",
    max_lengths=(("name", 100), ("email", 100)),
    uuid_columns=("customer_id",),
)

TRANSACTIONS = TableSpec(
    "retail_transactions",
    _schema(
        ("transaction_id", StringType()),
        ("customer_id", StringType()),
        ("product_id", StringType()),
        ("employee_id", StringType()),
        ("store_id", StringType()),
        ("quantity", LongType()),
        ("payment_method", StringType()),
        ("created_at", TimestampNTZType()),
        ("inserted_at", TimestampNTZType()),
    ),
    key="transaction_id",
    max_lengths=(("payment_method", 50),),
    uuid_columns=("transaction_id", "customer_id", "employee_id"),
    bulk=True,
)

# Parents first: the order in which a batch load writes the source tables.
SOURCE_TABLES: dict[str, TableSpec] = {
    spec.name: spec for spec in (STORES, EMPLOYEES, PRODUCTS, CUSTOMERS, TRANSACTIONS)
}

# Foreign keys as (child table, child column, parent table, parent column).
REFERENCES: tuple[tuple[str, str, str, str], ...] = (
    ("retail_transactions", "customer_id", "customers", "customer_id"),
    ("retail_transactions", "product_id", "products", "product_id"),
    ("retail_transactions", "employee_id", "employees", "employee_id"),
    ("retail_transactions", "store_id", "stores", "store_id"),
    ("employees", "store_id", "stores", "store_id"),
)

STAGING_DAY = "created_date"
MART_DAY = "date"

FACT_SCHEMA = _schema(
    ("transaction_id", StringType()),
    ("customer_id", StringType()),
    ("store_id", StringType()),
    ("product_id", StringType()),
    ("quantity", LongType()),
    ("total_amount", AMOUNT),
    ("created_at", TimestampNTZType()),
    ("created_date", DateType()),
)

DIMENSION_SCHEMAS: dict[str, StructType] = {
    "dim_stores": _schema(("store_id", StringType()), ("store_name", StringType())),
    "dim_employees": _schema(
        ("employee_id", StringType()), ("employee_name", StringType()), ("store_id", StringType())
    ),
    "dim_products": _schema(("product_id", StringType()), ("product_name", StringType()), ("price", PRICE)),
    "dim_customers": _schema(("customer_id", StringType()), ("customer_name", StringType())),
}

MART_SCHEMAS: dict[str, StructType] = {
    "mart_store_sales": _schema(
        ("store_id", StringType()), ("store_name", StringType()), ("date", DateType()), ("total_sales", DoubleType())
    ),
    "mart_store_transaction_count": _schema(
        ("store_id", StringType()),
        ("store_name", StringType()),
        ("date", DateType()),
        ("transaction_count", LongType()),
    ),
    "mart_customer_avg_purchase": _schema(
        ("customer_id", StringType()),
        ("customer_name", StringType()),
        ("date", DateType()),
        ("avg_purchase", DoubleType()),
    ),
    "mart_store_top_product": _schema(
        ("store_id", StringType()),
        ("product_name", StringType()),
        ("product_id", StringType()),
        ("units_sold", LongType()),
        ("date", DateType()),
    ),
    "mart_store_avg_transaction": _schema(
        ("store_id", StringType()),
        ("store_name", StringType()),
        ("date", DateType()),
        ("avg_transaction", DoubleType()),
    ),
}


def staging_schema(spec: TableSpec) -> StructType:
    """Schema of a staging table: the source columns plus the day partition column."""
    return StructType(list(spec.schema.fields) + [StructField(STAGING_DAY, DateType(), True)])


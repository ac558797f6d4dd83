"""Which tables the daily runs keep: source tables, dimensions and marts, and how each is computed.

``SHOP`` lists the built-in ones. ``SHOP.adding(...)`` gives the runs further tables:

    shop = SHOP.adding(
        sources=[TableSpec("events", schema, key="event_id", event_time="ts")],
        dimensions={"dim_users": Dimension("events", first_seen_users, user_schema)},
        marts={"mart_event_activity": Mart(event_activity, activity_schema)},
    )
    pipeline.backfill(spark, tables, warehouse, days, shop)
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tillroll.functions.days import DayRange, DaySet
from tillroll.plans import models
from tillroll.schemas import (
    DIMENSION_SCHEMAS,
    FACT_SCHEMA,
    MART_DAY,
    MART_SCHEMAS,
    SOURCE_TABLES,
    STAGING_DAY,
    TableSpec,
    staging_schema,
)
from tillroll.sources.tables import Warehouse


def staging_name(source_name: str) -> str:
    return f"stg_{source_name}"


@dataclass(frozen=True)
class Dimension:
    """A table rebuilt whole from all staged rows of one source table."""

    source: str
    build: Callable[[DataFrame], DataFrame]
    schema: StructType


@dataclass(frozen=True)
class Mart:
    """A table with one partition per value of its column ``date``, built from stored tables."""

    build: Callable[["StoredDays"], DataFrame]
    schema: StructType

    def __post_init__(self):
        if MART_DAY not in self.schema.fieldNames():
            raise ValueError(f"a mart needs the column {MART_DAY}")


@dataclass(frozen=True)
class Star:
    sources: Mapping[str, TableSpec]
    dimensions: Mapping[str, Dimension]
    marts: Mapping[str, Mart]

    def adding(
        self,
        sources: Iterable[TableSpec] = (),
        dimensions: Mapping[str, Dimension] | None = None,
        marts: Mapping[str, Mart] | None = None,
    ) -> "Star":
        """This set of tables and the given ones. A name that is taken, or a dimension of an unknown
        source table, is an error, so additions never change a table that is there already."""
        sources, dimensions, marts = {spec.name: spec for spec in sources}, dimensions or {}, marts or {}
        stored = {*map(staging_name, self.sources), *self.dimensions, *self.marts, "fact_transactions"}
        taken = stored & {*map(staging_name, sources), *dimensions, *marts}
        if taken:
            raise ValueError(f"already defined: {', '.join(sorted(taken))}")
        every = {**self.sources, **sources}
        unknown = {dimension.source for dimension in dimensions.values()} - every.keys()
        if unknown:
            raise ValueError(f"no such source table: {', '.join(sorted(unknown))}")
        return Star(every, {**self.dimensions, **dimensions}, {**self.marts, **marts})


class StoredDays:
    """The stored tables as a mart reads them: dimensions whole, the fact and staged rows for some days."""

    def __init__(self, warehouse: Warehouse, star: Star, days: DayRange | DaySet):
        self._warehouse, self._star, self.days = warehouse, star, days
        self.fact = warehouse.read_days("fact_transactions", FACT_SCHEMA, STAGING_DAY, days)
        #: Per store and day; feeds several marts, so a run computes it once.
        self.totals = models.store_day_totals(self.fact)

    def dimension(self, name: str) -> DataFrame:
        return self._warehouse.read(name, self._star.dimensions[name].schema)

    def staged(self, source_name: str) -> DataFrame:
        """Rows of a source table staged under these days, with the day as ``created_date``."""
        spec = self._star.sources[source_name]
        return self._warehouse.read_days(staging_name(source_name), staging_schema(spec), STAGING_DAY, self.days)


def _store_mart(build: Callable[[DataFrame, DataFrame], DataFrame]) -> Callable[[StoredDays], DataFrame]:
    return lambda stored: build(stored.totals, stored.dimension("dim_stores"))


SHOP = Star(
    SOURCE_TABLES,
    {
        "dim_stores": Dimension("stores", models.dim_stores, DIMENSION_SCHEMAS["dim_stores"]),
        "dim_employees": Dimension("employees", models.dim_employees, DIMENSION_SCHEMAS["dim_employees"]),
        "dim_products": Dimension("products", models.dim_products, DIMENSION_SCHEMAS["dim_products"]),
        "dim_customers": Dimension("customers", models.dim_customers, DIMENSION_SCHEMAS["dim_customers"]),
    },
    {
        "mart_store_sales": Mart(_store_mart(models.mart_store_sales), MART_SCHEMAS["mart_store_sales"]),
        "mart_store_transaction_count": Mart(
            _store_mart(models.mart_store_transaction_count), MART_SCHEMAS["mart_store_transaction_count"]
        ),
        "mart_customer_avg_purchase": Mart(
            lambda stored: models.mart_customer_avg_purchase(stored.fact, stored.dimension("dim_customers")),
            MART_SCHEMAS["mart_customer_avg_purchase"],
        ),
        "mart_store_top_product": Mart(
            lambda stored: models.mart_store_top_product(stored.fact, stored.dimension("dim_products")),
            MART_SCHEMAS["mart_store_top_product"],
        ),
        "mart_store_avg_transaction": Mart(
            _store_mart(models.mart_store_avg_transaction), MART_SCHEMAS["mart_store_avg_transaction"]
        ),
    },
)

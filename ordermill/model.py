"""The shop's four entities: their schemas, primary keys and foreign key relationships."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import cache

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from ordermill.functions.calendar import Period

TEXT = StringType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()
INTEGER = IntegerType()
MONEY = DecimalType(18, 2)


class DuplicateKeyError(ValueError):
    """Raised when a plain insert finds a duplicate primary key. No rows are inserted."""


@dataclass(frozen=True, eq=False)
class Entity:
    """A base table. The primary key comes first; foreign keys use the parents' key names."""

    name: str
    schema: StructType
    parents: tuple[Entity, ...] = ()

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()

    @property
    def key(self) -> str:
        return self.columns[0]

    @property
    def attributes(self) -> list[str]:
        return self.columns[1:]

    @property
    def typed_fields(self) -> list[StructField]:
        """The non-string fields, which can fail to parse from a CSV record."""
        return [field for field in self.schema if field.dataType != TEXT]

    @property
    def is_parent(self) -> bool:
        return any(self in entity.parents for entity in ENTITIES)

    def columns_of(self, data_type: DataType) -> list[str]:
        return [field.name for field in self.schema if field.dataType == data_type]

    def with_ancestors(self) -> list[Entity]:
        """Return this entity's ancestors in load order, followed by the entity itself."""
        return [
            *(
                ancestor
                for parent in self.parents
                for ancestor in parent.with_ancestors()
            ),
            self,
        ]

    def __repr__(self) -> str:
        return self.name


def build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


CUSTOMERS = Entity(
    "customers",
    build_schema(
        customer_id=TEXT,
        name=TEXT,
        email=TEXT,
        signup_date=DATE,
        country=TEXT,
        state=TEXT,
        city=TEXT,
    ),
)
PRODUCTS = Entity(
    "products",
    build_schema(products_id=TEXT, sku=TEXT, name=TEXT, category=TEXT, price=MONEY),
)
ORDERS = Entity(
    "orders",
    build_schema(
        order_id=TEXT,
        customer_id=TEXT,
        order_date=TIMESTAMP,
        status=TEXT,
        payment_method=TEXT,
    ),
    parents=(CUSTOMERS,),
)
ORDER_ITEMS = Entity(
    "order_items",
    build_schema(
        order_item_id=TEXT,
        order_id=TEXT,
        products_id=TEXT,
        quantity=INTEGER,
        unit_price=MONEY,
        discount=MONEY,
    ),
    parents=(ORDERS, PRODUCTS),
)

# Dependency order: parents come before their children.
ENTITIES = (CUSTOMERS, PRODUCTS, ORDERS, ORDER_ITEMS)


class Shop:
    """The four typed tables of one shop, each loaded lazily on first access."""

    def __init__(self, open_table: Callable[[Entity], DataFrame]):
        self._open_table = cache(open_table)

    @classmethod
    def of(cls, **tables: DataFrame) -> Shop:
        """Create a shop from existing DataFrames, keyed by entity name."""
        return cls(lambda entity: tables[entity.name])

    def __getitem__(self, entity: Entity) -> DataFrame:
        return self._open_table(entity)

    @property
    def customers(self) -> DataFrame:
        return self[CUSTOMERS]

    @property
    def products(self) -> DataFrame:
        return self[PRODUCTS]

    @property
    def orders(self) -> DataFrame:
        return self[ORDERS]

    @property
    def order_items(self) -> DataFrame:
        return self[ORDER_ITEMS]

    def replacing(self, entity: Entity, df: DataFrame) -> Shop:
        return Shop(lambda requested: df if requested is entity else self[requested])

    def within(self, period: Period) -> Shop:
        """Return a copy of the shop with orders filtered to `period`."""
        return self.replacing(ORDERS, self.orders.where(period.contains("order_date")))

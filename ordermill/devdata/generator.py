"""Synthetic shop data at any scale, deterministic for a given seed regardless of partitioning."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    date_sub,
    explode,
    expr,
    format_string,
    lit,
    make_dt_interval,
    sequence,
    when,
    zeroifnull,
)

from ordermill.functions.draws import RowRandomizer
from ordermill.model import MONEY, ORDER_ITEMS, ORDERS, Shop
from ordermill.operators.ordered import with_row_index
from ordermill.session import materialize

# Synthetic values are sampled uniformly from these choices and inclusive ranges.
COUNTRY = "Brasil"
STATES = ("PR", "SP", "RJ", "RS", "SC", "MG")
CITIES = (
    "Curitiba",
    "São Paulo",
    "Rio",
    "Porto Alegre",
    "Florianópolis",
    "Belo Horizonte",
)
CATEGORIES = ("Eletrônicos", "Casa", "Esporte", "Moda")
STATUSES = ("paid", "cancelled", "refunded", "pending")
PAYMENT_METHODS = ("card", "pix", "boleto", "paypal")
DAYS_SINCE_SIGNUP = (0, 365)
DAYS_SINCE_ORDER = (0, 90)
PRICE_IN_CENTS = (20_00, 1500_00)
ITEMS_PER_ORDER = (1, 3)
QUANTITY = (1, 5)

# Discounts are assigned per order line. The rate applies to one unit's price, not the line total.
DISCOUNT_PROBABILITY = 0.25
DISCOUNT_RATE = "0.05"

# Format strings filled in with the row index.
CUSTOMER_NAME_FORMAT = "Cliente %d"
EMAIL_FORMAT = "cliente%d@example.com"
SKU_FORMAT = "SKU-%05d"
PRODUCT_NAME_FORMAT = "Produto %d"


@dataclass(frozen=True)
class SyntheticDataGenerator:
    """Generate synthetic rows dated on or before `today`."""

    spark: SparkSession
    seed: int = 0
    today: date = date(2025, 12, 31)

    def shop(self, customer_count: int, product_count: int, order_count: int) -> Shop:
        """Generate all shop tables. Orders are empty unless both customers and products exist."""
        customers = self.customers(customer_count)
        products = self.products(product_count)
        orders = materialize(
            self.orders(order_count if product_count else 0, customers)
        )
        items = materialize(
            self.with_items(orders, products).select(*ORDER_ITEMS.columns)
        )
        return Shop.of(
            customers=customers, products=products, orders=orders, order_items=items
        )

    def customers(self, count: int) -> DataFrame:
        rng = RowRandomizer(self.seed, "id")
        days_since_signup = rng.between("signup", *DAYS_SINCE_SIGNUP)
        return self.spark.range(count).select(
            rng.uuid("customer").alias("customer_id"),
            format_string(CUSTOMER_NAME_FORMAT, "id").alias("name"),
            format_string(EMAIL_FORMAT, "id").alias("email"),
            date_sub(lit(self.today), days_since_signup).alias("signup_date"),
            lit(COUNTRY).alias("country"),
            rng.choice("state", STATES).alias("state"),
            rng.choice("city", CITIES).alias("city"),
        )

    def products(self, count: int) -> DataFrame:
        rng = RowRandomizer(self.seed, "id")
        price_cents = rng.between("price", *PRICE_IN_CENTS)
        return self.spark.range(count).select(
            rng.uuid("product").alias("products_id"),
            format_string(SKU_FORMAT, "id").alias("sku"),
            format_string(PRODUCT_NAME_FORMAT, "id").alias("name"),
            rng.choice("category", CATEGORIES).alias("category"),
            (price_cents.cast(MONEY) / 100).cast(MONEY).alias("price"),
        )

    def orders(self, count: int, customers: DataFrame) -> DataFrame:
        """Generate orders placed at noon by random customers, or none if `customers` is empty."""
        rng = RowRandomizer(self.seed, "id")
        noon = expr(f"TIMESTAMP_NTZ '{self.today} 12:00:00'")
        order_age = make_dt_interval(days=rng.between("age", *DAYS_SINCE_ORDER))
        base_orders = self.spark.range(count).select(
            "id",
            rng.uuid("order").alias("order_id"),
            (noon - order_age).alias("order_date"),
            rng.choice("status", STATUSES).alias("status"),
            rng.choice("payment", PAYMENT_METHODS).alias("payment_method"),
        )
        customer_orders = _join_random_row(
            base_orders, rng, customers.select("customer_id")
        )
        return customer_orders.select(*ORDERS.columns)

    def with_items(self, orders: DataFrame, products: DataFrame) -> DataFrame:
        """Explode `orders` into one row per generated item, using only products with a price."""
        item_count = RowRandomizer(self.seed, "order_id").between(
            "items", *ITEMS_PER_ORDER
        )
        base_items = orders.withColumn("item_no", explode(sequence(lit(1), item_count)))
        rng = RowRandomizer(self.seed, "order_id", "item_no")
        priced_products = products.selectExpr(
            "products_id", "price AS unit_price"
        ).dropna()
        discount = when(
            rng.fraction("discount") < DISCOUNT_PROBABILITY,
            expr(f"round(unit_price * {DISCOUNT_RATE}, 2)"),
        )
        return _join_random_row(base_items, rng, priced_products).select(
            rng.uuid("item").alias("order_item_id"),
            *orders.columns,
            "products_id",
            rng.between("quantity", *QUANTITY).alias("quantity"),
            "unit_price",
            zeroifnull(discount).cast(MONEY).alias("discount"),
        )


def _join_random_row(
    df: DataFrame, rng: RowRandomizer, candidates: DataFrame
) -> DataFrame:
    """Sample one candidate per row of `df`, with replacement, via an equi-join on a random index."""
    candidate_count = candidates.count()
    indexed_candidates = with_row_index(candidates, candidates.columns[:1], "_position")
    keyed_df = df.withColumn(
        "_position", rng.below("position", max(candidate_count, 1))
    )
    return keyed_df.join(indexed_candidates, "_position").drop("_position")

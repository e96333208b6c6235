"""Detect drift between a materialised mart and its base tables."""

from __future__ import annotations

from pyspark.sql import DataFrame


def customer_activity_drift(stored: DataFrame, fresh: DataFrame) -> DataFrame:
    """Return customers missing from the stored mart or whose metrics differ from a fresh build."""

    def select_metrics(mart: DataFrame, prefix: str) -> DataFrame:
        return mart.selectExpr(
            "customer_id",
            f"total_orders AS {prefix}_orders",
            f"total_spent AS {prefix}_spent",
        )

    return (
        select_metrics(fresh, "fresh")
        .join(select_metrics(stored, "stored"), "customer_id", "left")
        .where("NOT (stored_orders <=> fresh_orders AND stored_spent <=> fresh_spent)")
        .selectExpr(
            "customer_id",
            "IF(stored_orders IS NULL, 'missing', 'changed') AS drift",
            "stored_orders",
            "fresh_orders",
            "stored_spent",
            "fresh_spent",
        )
    )

"""Warehouse catalog containing the four base tables and their derived tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from ordermill.model import ENTITIES, DuplicateKeyError, Entity, Shop
from ordermill.session import run_in_parallel, new_scratch_path, create_small_dataframe
from ordermill.sinks.catalog import Catalog, Snapshot, Table
from ordermill.sources.parquet import read_shop

DEFAULT_KNOWN_SINCE_EXPR = "DATE '0001-01-01' AS known_since"


def with_empty_lineage(df: DataFrame) -> DataFrame:
    """Add default base table lineage columns to rows that were not loaded from a daily file.

    `drop_date` and `line_no` identify the source record a row was last loaded from. In a parent
    table, `known_since` is the date its key first arrived.
    """
    return df.selectExpr(
        "*",
        "CAST(NULL AS DATE) AS drop_date",
        "CAST(NULL AS BIGINT) AS line_no",
        DEFAULT_KNOWN_SINCE_EXPR,
    )


class Warehouse(Catalog):
    """Catalog of the shop's tables under `location`.

    A base table is created by its first load. Until then, reads return its seed data from
    `opening`, or no rows if none was provided.
    """

    def __init__(self, spark: SparkSession, location: str, opening: Shop | None = None):
        super().__init__(spark, location)
        self.opening = opening or Shop(
            lambda entity: create_small_dataframe(spark, [], entity.schema)
        )

    def base_table(self, entity: Entity) -> Table:
        return self.table(entity.name, [entity.key])

    def rows_with_lineage(self, entity: Entity) -> DataFrame:
        table = self.base_table(entity)
        return (
            table.read() if table.exists else with_empty_lineage(self.opening[entity])
        )

    def known_keys(self, entity: Entity) -> DataFrame:
        """Return the stored keys with `known_since`. Keys may repeat; the earliest date applies."""
        table = self.base_table(entity)
        df = (
            table.read_with_replaced()
            if table.exists
            else self.rows_with_lineage(entity)
        )
        return df.select(entity.key, "known_since")

    def shop(self) -> Shop:
        return Shop(
            lambda entity: self.rows_with_lineage(entity).select(*entity.columns)
        )

    def base_folders(self) -> dict[str, list[str]]:
        """Return each base table's current folders, as a bookmark for a later `rows_since` call."""
        return {
            entity.name: self.base_table(entity).snapshot().folders
            for entity in ENTITIES
        }

    def rows_since(self, folders: Mapping[str, list[str]]) -> Shop:
        """Return rows written since a `base_folders` bookmark, a superset of the changed rows."""

        def read_incremental(entity: Entity) -> DataFrame:
            if not folders.get(entity.name):
                return self.shop()[entity]
            df = self.base_table(entity).read_beyond(folders[entity.name])
            return df.select(*entity.columns)

        return Shop(read_incremental)

    def store_opening(self) -> None:
        """Create any missing base tables from the seed data, so later changes can be detected."""

        def stage(entity: Entity) -> Snapshot:
            return self.base_table(entity).stage(self.rows_with_lineage(entity))

        if missing := [
            entity for entity in ENTITIES if not self.base_table(entity).exists
        ]:
            self.commit(*run_in_parallel(self.spark, stage, missing).values())

    def create_views(self) -> None:
        """Register each table's current snapshot as a temporary view with the same name."""
        shop = self.shop()
        tables = {name: self.table(name).read() for name in self.snapshots()}
        for name, df in (
            tables | {entity.name: shop[entity] for entity in ENTITIES}
        ).items():
            df.createOrReplaceTempView(name)

    def insert(self, batch: Shop) -> None:
        """Append rows to the four base tables. On a duplicate key, raise and commit nothing.

        All tables are committed atomically, so child rows are never visible before their parents.
        """

        def stage(entity: Entity) -> Snapshot:
            existing_df = self.rows_with_lineage(entity)
            new_df = with_empty_lineage(batch[entity])
            duplicate = (
                existing_df.union(new_df)
                .groupBy(entity.key)
                .count()
                .where("count > 1")
                .first()
            )
            if duplicate:
                raise DuplicateKeyError(
                    f"{entity.name} would have the key {duplicate[0]!r} twice"
                )
            return self.base_table(entity).stage(new_df, opening=existing_df)

        self.commit(*run_in_parallel(self.spark, stage, ENTITIES).values())


def create_scratch_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    """Create a warehouse in the shared directory, seeded with the typed tables in `data_dir`."""
    return Warehouse(
        spark, new_scratch_path(spark, "warehouse"), read_shop(spark, data_dir)
    )

"""Publish the four base tables to a SQL database via JDBC batches or a bulk load of staged files."""

from __future__ import annotations

import uuid
from contextlib import ExitStack
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import LongType

from ordermill.functions.csv_text import render_record
from ordermill.model import ENTITIES, TEXT, Entity, Shop, build_schema
from ordermill.session import run_in_parallel, create_small_dataframe
from ordermill.sinks.database import Database
from ordermill.sinks.files import Folder

BULK_LOAD_SETTING = "spark.ordermill.jdbc.bulkLoad"

_REPORT_SCHEMA = build_schema(
    table_name=TEXT, staged_files=LongType(), loaded_rows=LongType()
)


@dataclass(frozen=True)
class BulkLoad:
    """A SQL statement template that bulk-loads `{table}` from the staged files at `{path}`.

    Files are staged as Parquet or headerless CSV. The path is the staging directory, for `COPY`
    commands that accept a prefix, or each individual file if `file_by_file` is set.
    """

    statement: str
    as_csv: bool = False
    file_by_file: bool = False

    def run(
        self, df: DataFrame, staging_dir: Folder, database: Database, table: str
    ) -> int:
        """Stage `df` as files, bulk-load them into `table`, and return the number of files."""
        if self.as_csv:
            df.select(render_record(df.schema)).write.text(staging_dir.location)
        else:
            df.write.parquet(staging_dir.location)
        files = staging_dir.matching("part-*")
        for path in files if self.file_by_file else [staging_dir.location]:
            database.execute(
                self.statement.format(table=table, path=path.replace("'", "''"))
            )
        return len(files)


DERBY_IMPORT = BulkLoad(
    "CALL SYSCS_UTIL.SYSCS_IMPORT_TABLE(NULL, UPPER('{table}'), '{path}', NULL, NULL, 'UTF-8', 0)",
    as_csv=True,
    file_by_file=True,
)


def get_configured_bulk_load(database: Database) -> BulkLoad:
    """Return the Parquet bulk load set in the session config. Only Derby has a built-in default."""
    if statement := database.spark.conf.get(BULK_LOAD_SETTING, None):
        return BulkLoad(statement)
    if database.dialect != "derby":
        raise RuntimeError(
            f"set {BULK_LOAD_SETTING} to the database's bulk load statement"
        )
    return DERBY_IMPORT


def append_shop(shop: Shop, database: Database) -> None:
    """Append the tables, parent tables first. Each append is atomic and fails on a duplicate key."""
    for entity in ENTITIES:
        database.append(entity, shop[entity])


def publish_shop(
    shop: Shop, staging_path: str, database: Database, bulk_load: BulkLoad
) -> DataFrame:
    """Overwrite the four database tables via files under `staging_path`, and return a load report.

    The database reads the files directly, so no rows are sent over JDBC. All four tables are first
    loaded into staging tables and their row counts verified. The targets are then replaced
    atomically, so dashboards see them change together.
    """
    spark = database.spark
    run_path = f"{staging_path}/publish-{uuid.uuid4().hex}"
    with ExitStack() as stack:
        staging_tables = {
            e: stack.enter_context(database.side_table(e)) for e in ENTITIES
        }

        def load_staging_table(entity: Entity) -> tuple[str, int, int]:
            staging_dir = Folder(spark, f"{run_path}/{entity.name}")
            staged_count = database.count_fitting(entity, shop[entity])
            file_count = bulk_load.run(
                shop[entity], staging_dir, database, staging_tables[entity]
            )
            loaded_count = database.count(staging_tables[entity])
            if loaded_count != staged_count:
                raise RuntimeError(
                    f"{entity.name}: {staged_count} rows staged, but {loaded_count} loaded"
                )
            return entity.name, file_count, loaded_count

        report_rows = run_in_parallel(spark, load_staging_table, ENTITIES).values()
        for entity in ENTITIES:
            database.create_if_absent(entity)
        database.execute(
            *(f"DELETE FROM {entity.name}" for entity in reversed(ENTITIES)),
            *(
                f"INSERT INTO {entity.name} SELECT * FROM {staging_tables[entity]}"
                for entity in ENTITIES
            ),
        )
    return create_small_dataframe(spark, report_rows, _REPORT_SCHEMA)

"""Daily pipeline that loads the four base tables and then builds the six marts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from ordermill.ingest.load import read_validation_results, load_feeds, get_rejected_days
from ordermill.marts.build import MARTS, build_mart, compute_control_totals, is_current
from ordermill.model import ENTITIES, ORDER_ITEMS, PRODUCTS
from ordermill.operators.frames import union_all
from ordermill.session import run_in_parallel
from ordermill.sinks.warehouse import Warehouse
from ordermill.sources.parquet import Feeds

_CONTROL_COLUMNS = {PRODUCTS: "price", ORDER_ITEMS: "quantity"}

# Base tables are merge-on-read. Upserts are compacted only once they are both too large to
# broadcast and a significant fraction of the table, so each row is rewritten only a few times.
_COMPACTION_THRESHOLDS = {"min_bytes": 10 * 1024**2, "min_share": 0.25}


def run_daily(warehouse: Warehouse, feeds: Feeds, refresh: bool = False) -> None:
    """Load new files and build the marts. A rerun after an interruption skips completed steps."""
    load_feeds(warehouse, feeds)
    build_due_marts(warehouse, refresh)


def build_due_marts(warehouse: Warehouse, refresh: bool) -> None:
    """Build missing marts, plus stale ones if `refresh` is set, in parallel where possible."""
    spark = warehouse.spark
    stale_marts = [mart for mart in MARTS if not is_current(warehouse, mart)]
    due_marts = [
        mart for mart in stale_marts if refresh or not warehouse.table(mart.name).exists
    ]
    source_entities = {entity for mart in due_marts for entity in mart.base_tables}
    if due_marts:
        warehouse.store_opening()
    run_in_parallel(
        spark,
        lambda e: warehouse.base_table(e).compact(**_COMPACTION_THRESHOLDS),
        source_entities,
    )
    for batch in (
        [m for m in due_marts if not m.upstream],
        [m for m in due_marts if m.upstream],
    ):
        run_in_parallel(spark, lambda mart: build_mart(warehouse, mart, refresh), batch)


def build_run_report(warehouse: Warehouse) -> DataFrame:
    """Return the row count, rejected file count and control total for each of the ten tables."""

    def summarize_table(
        name: str, control_column: str | None, rejected_count: int | None = None
    ) -> DataFrame:
        return compute_control_totals(
            warehouse.table(name).read(), control_column
        ).select(
            lit(name).alias("table_name"),
            "row_count",
            lit(rejected_count).cast("long").alias("refused_files"),
            "control_total",
        )

    summaries = []
    for entity in ENTITIES:
        rejected_count = len(
            get_rejected_days(read_validation_results(warehouse, entity))
        )
        summaries.append(
            summarize_table(entity.name, _CONTROL_COLUMNS.get(entity), rejected_count)
        )
    return union_all(
        [
            *summaries,
            *(summarize_table(mart.name, mart.control_column) for mart in MARTS),
        ]
    )

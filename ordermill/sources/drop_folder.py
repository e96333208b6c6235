"""Read a folder of CSV files as a feed.

Spark's CSV reader can either split a file across tasks or handle line breaks inside quotes, but not
both, and it does not number records. This module reads files as plain text lines, with any number
of input splits. Each split is evaluated for both possible initial states, inside or outside quotes.
A one-row summary per split then resolves its actual state and the number of preceding records.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bit_xor,
    col,
    count_if,
    expr,
    first,
    is_valid_utf8,
    last,
    left,
    length,
    lit,
    max_by,
    monotonically_increasing_id,
    octet_length,
    when,
    xxhash64,
)

from ordermill.functions.calendar import is_in_days
from ordermill.functions.csv_text import ends_inside_quotes
from ordermill.model import ENTITIES, Entity
from ordermill.operators.frames import union_all
from ordermill.session import run_in_parallel, materialize, materialize_as_parquet
from ordermill.sinks.files import Folder
from ordermill.sources.parquet import Feeds

# Each record is assembled in a single task. If a quote stays open beyond this size, the record is
# emitted as an empty record, which has no fields and so causes its file to be rejected.
MAX_RECORD_BYTES = 256 * 1024**2

_DATE_IN_PATH = r".*(?<!\d)(\d{4}-\d\d-\d\d)(?!\d)"

# Columns suffixed with `_if_outside` or `_if_inside` assume that initial quote state.
_STARTS = ("outside", "inside")


def read_drop_folders(
    spark: SparkSession,
    root: str,
    drop_date: date | None = None,
    entities: Iterable[Entity] = ENTITIES,
    skip_days: Mapping[Entity, Iterable[date]] | None = None,
) -> Feeds:
    """Read a feed for each entity with an `<entity>.csv` file or `<entity>` folder in `root`."""
    entity_paths = _find_entity_paths(spark, root, entities)

    def read_entity_feed(entity: Entity) -> DataFrame:
        entity_skip_days = (skip_days or {}).get(entity, ())
        return read_drop_folder(
            spark, entity_paths[entity], drop_date, entity_skip_days
        )

    return run_in_parallel(spark, read_entity_feed, entity_paths)


def fingerprint_drop_folders(
    spark: SparkSession, root: str, drop_date: date | None = None
) -> dict[Entity, dict[str, str]]:
    """Hash file paths, sizes and modification times per entity and day, without opening files."""
    entity_paths = _find_entity_paths(spark, root, ENTITIES)

    def compute_daily_digests(entity: Entity) -> dict[str, str]:
        files = spark.read.load(
            entity_paths[entity], "binaryFile", recursiveFileLookup=True
        )
        digest = F.hex(bit_xor(xxhash64("path", "length", "modificationTime")))
        day = expr(_drop_date_expr("path", drop_date)).cast("string").alias("day")
        return dict(files.groupBy(day).agg(digest).collect())

    return run_in_parallel(spark, compute_daily_digests, entity_paths)


def _find_entity_paths(
    spark: SparkSession, root: str, entities: Iterable[Entity]
) -> dict[Entity, list[str]]:
    folder, entity_paths = Folder(spark, root), {}
    for entity in entities:
        if names := [
            name for name in (f"{entity.name}.csv", entity.name) if folder.has(name)
        ]:
            entity_paths[entity] = [f"{folder.location}/{name}" for name in names]
    if not entity_paths:
        raise FileNotFoundError(f"no CSV files of any entity in {root}")
    return entity_paths


def read_drop_folder(
    spark: SparkSession,
    location: str | list[str],
    drop_date: date | None = None,
    skip_days: Iterable[date] = (),
) -> DataFrame:
    """Read the UTF-8 CSV files at or below `location` into one `FEED_SCHEMA` row per record.

    A file's date is `drop_date` if given, otherwise the last `yyyy-MM-dd` in its path. Files with
    the same date are concatenated in path order, keeping only the first header. Files dated in
    `skip_days` are not opened.
    """
    files = spark.read.text(location, lineSep="\n", recursiveFileLookup=True)
    pruned = files.where(
        ~is_in_days(_drop_date_expr("_metadata.file_path", drop_date), skip_days)
    )
    lines = _with_record_counts(_read_physical_lines(pruned))
    splits = _resolve_split_offsets(lines, drop_date)
    numbered = lines.join(splits, ["file", "split"]).selectExpr(
        "file",
        "drop_date",
        "offset + IF(begins_inside, count_if_inside, count_if_outside) AS line_no",
        "repeated_header_no",
        "split",
        "seq",
        "text",
        "IF(begins_inside, state_if_inside, state_if_outside) OR exit_if_outside AS is_piece",
    )
    records = _assemble_records(
        numbered.where("NOT line_no <=> repeated_header_no"),
        _find_oversized_records(splits),
    )
    # Leave invalid UTF-8 unchanged, since trimming it could hide the encoding error from the load.
    has_trailing_cr = col("text").endswith("\r") & is_valid_utf8("text")
    text = when(has_trailing_cr, left("text", length("text") - 1)).otherwise(
        col("text")
    )
    return records.select("drop_date", "line_no", text.alias("csv_text"))


def _drop_date_expr(path: str, drop_date: date | None) -> str:
    if drop_date:
        return f"DATE '{drop_date}'"
    return f"""coalesce(
        try_cast(regexp_extract({path}, r'{_DATE_IN_PATH}', 1) AS DATE),
        raise_error('no date in the path of ' || {path})
    )"""


def _read_physical_lines(files: DataFrame) -> DataFrame:
    """Return each line's position and whether it ends inside quotes, for both initial states.

    The result is materialized because a second scan could produce different splits: Spark sizes
    them by the number of cores, which changes as executors are added or removed.
    """
    exit_states = (
        ends_inside_quotes("value", starts_inside=state == "inside").alias(
            f"exit_if_{state}"
        )
        for state in _STARTS
    )
    return materialize(
        files.select(
            col("_metadata.file_path").alias("file"),
            col("_metadata.file_block_start").alias("split"),
            monotonically_increasing_id().alias("seq"),
            col("value").alias("text"),
            *exit_states,
        )
    )


def _with_record_counts(lines: DataFrame) -> DataFrame:
    """Add each line's quote `state` and a running `count` that increments at each new record."""
    if lines.where("exit_if_outside").isEmpty():
        # Fast path: no line leaves a quote open, so each line is a record and no shuffle is needed.
        states = {f"state_if_{state}": lit(False) for state in _STARTS}
        return lines.withColumns(
            states | {f"count_if_{state}": col("seq") for state in _STARTS}
        )

    split_window = Window.partitionBy("file", "split").orderBy("seq")
    counts = {
        f"count_if_{state}": count_if(~col(f"state_if_{state}")).over(split_window)
        for state in _STARTS
    }
    return _with_entry_states(lines, split_window).withColumns(counts)


def _with_entry_states(transitions: DataFrame, window: WindowSpec) -> DataFrame:
    """Add whether each row starts inside quotes, for both initial states of its window partition.

    A row's `exit_if_outside` and `exit_if_inside` define a transition that preserves the state,
    toggles it or resets it to a constant. The entry state is therefore the last reset value, or the
    initial state if there was no reset, with all subsequent toggles applied.
    """
    preceding_rows = window.rowsBetween(Window.unboundedPreceding, -1)
    toggle_count = expr("count_if(exit_if_outside AND NOT exit_if_inside)").over(
        preceding_rows
    )
    reset_state = expr(
        "IF(exit_if_outside = exit_if_inside, exit_if_outside <> flipped, NULL)"
    )
    return (
        transitions.withColumn("flipped", toggle_count % 2 == 1)
        .withColumn("pinned", last(reset_state, ignorenulls=True).over(preceding_rows))
        .selectExpr(
            *transitions.columns,
            "coalesce(pinned, false) <> flipped AS state_if_outside",
            "coalesce(pinned, true) <> flipped AS state_if_inside",
        )
    )


def _resolve_split_offsets(lines: DataFrame, drop_date: date | None) -> DataFrame:
    """Resolve each split's date, initial state and the `offset` from its counts to line numbers.

    For every file after a day's first, `repeated_header_no` identifies the header line to drop.
    """
    file_window = Window.partitionBy("file").orderBy("split")
    day_window = Window.partitionBy("drop_date").orderBy("file", "split")
    resolved = _with_entry_states(_summarize_splits(lines), file_window).selectExpr(
        "file",
        "split",
        "bytes",
        f"{_drop_date_expr('file', drop_date)} AS drop_date",
        "state_if_outside AS begins_inside",
        "IF(state_if_outside, begun_if_inside, begun_if_outside) AS begun",
        "IF(state_if_outside, count_if_inside, count_if_outside) AS last_count",
    )
    numbered = resolved.withColumns(
        {
            "begun_in_file": F.sum("begun").over(file_window),
            "last_line_no": 1
            + expr("sum(begun - IF(split = 0, 1, 0))").over(day_window),
            "is_first_file": col("file") == first("file").over(day_window),
        }
    )
    record_window = Window.partitionBy("file", "begun_in_file")
    continuation_bytes = expr("sum(IF(begun = 0, bytes, 0))").over(record_window)
    return materialize_as_parquet(
        numbered.withColumn("unbroken", continuation_bytes).selectExpr(
            "file",
            "split",
            "drop_date",
            "begins_inside",
            "last_line_no - last_count AS offset",
            "IF(is_first_file, NULL, last_line_no - begun_in_file + 1) AS repeated_header_no",
            f"IF(unbroken > {MAX_RECORD_BYTES}, last_line_no, NULL) AS endless_no",
        )
    )


def _summarize_splits(lines: DataFrame) -> DataFrame:
    """Aggregate each split's record starts, last count and exit state, for both initial states."""
    aggs = [F.sum("bytes").alias("bytes")]
    for state in _STARTS:
        exit_state = expr(f"IF(state_if_{state}, exit_if_inside, exit_if_outside)")
        aggs += [
            count_if(~col(f"state_if_{state}")).alias(f"begun_if_{state}"),
            F.max(f"count_if_{state}").alias(f"count_if_{state}"),
            max_by(exit_state, "seq").alias(f"exit_if_{state}"),
        ]
    return (
        lines.withColumn("bytes", octet_length("text"))
        .groupBy("file", "split")
        .agg(*aggs)
    )


def _find_oversized_records(splits: DataFrame) -> DataFrame:
    """Return the positions of records that are too large to assemble."""
    oversized = splits.where("endless_no IS NOT NULL")
    return oversized.selectExpr("file", "drop_date", "endless_no AS line_no").distinct()


def _assemble_records(lines: DataFrame, oversized: DataFrame) -> DataFrame:
    """Concatenate lines into one `text` per record. Only multiline records are shuffled."""
    sorted_lines = expr("sort_array(collect_list(struct(split, seq, text))).text")
    multiline = (
        lines.where("is_piece")
        .join(oversized, ["file", "line_no"], "left_anti")
        .groupBy("drop_date", "line_no")
        .agg(array_join(sorted_lines, "\n").alias("text"))
    )
    # An oversized header's open quote spans data records, so it must not be skipped as a header.
    empty = oversized.selectExpr(
        "drop_date", "greatest(line_no, 2) AS line_no", "'' AS text"
    )
    return union_all(
        [lines.where("NOT is_piece").select(*multiline.columns), multiline, empty]
    )

"""Parquet tables with atomic commits.

Spark writes each change to a new folder, and a commit file then lists the folders that make up
each table. The commit also stores writer metadata (`notes`), such as the files or micro-batches
already processed, so data and progress stay consistent and a restarted job can resume.
"""

from __future__ import annotations

import threading
import uuid
from collections import defaultdict
from collections.abc import Collection, Iterable, Sequence
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import desc, lit, rank
from pyspark.sql.types import StructType

from ordermill.operators.frames import union_all
from ordermill.operators.key_filter import semi_join_by_keys, split_by_keys
from ordermill.operators.keyed import upsert
from ordermill.session import TABLE_CODEC, create_small_dataframe
from ordermill.sinks.files import CommitLog, ConcurrentWriteError, Folder

# Once a table has this many folders, the newest ones are compacted before another is added.
MAX_FOLDERS = 16

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class MissingTableError(LookupError):
    """The table has not been committed yet."""


@dataclass(frozen=True)
class Snapshot:
    """Metadata for one table version. Version 0 means the table does not exist yet.

    `rows_version` is the last version that changed data, ignoring compactions and metadata updates.
    With a `partition_column`, each entry in `folders` is one partition, as named by `partitionBy`.
    """

    name: str
    version: int = 0
    rows_version: int = 0
    folders: list[str] = field(default_factory=list)
    keys: list[str] = field(default_factory=list)
    schema: dict | None = None
    notes: dict = field(default_factory=dict)
    partition_column: str | None = None


class Catalog:
    """Catalog of the tables under `location`. Supports one writer process and many readers."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.folder = Folder(spark, location)
        self.location = self.folder.location
        self._log = CommitLog(self.folder)
        self._lock = threading.RLock()

    def table(self, name: str, keys: Sequence[str] = ()) -> Table:
        """Return the table `name`. `keys` applies only at creation and is stored with the table."""
        return Table(self, name, keys)

    def snapshots(self) -> dict[str, Snapshot]:
        with self._lock:
            return {
                name: Snapshot(**entry) for name, entry in self._log.current().items()
            }

    def rows_versions(self, names: Iterable[str]) -> dict[str, int]:
        tables = self.snapshots()
        return {name: tables.get(name, Snapshot(name)).rows_version for name in names}

    def commit(self, *staged: Snapshot) -> None:
        """Atomically commit the staged snapshots of one or more tables."""
        with self._lock:
            tables = self.snapshots()
            for snapshot in staged:
                if (
                    tables.get(snapshot.name, Snapshot("")).version
                    != snapshot.version - 1
                ):
                    raise ConcurrentWriteError(
                        f"another run changed {snapshot.name} meanwhile"
                    )
                tables[snapshot.name] = snapshot
            self._log.publish(
                {name: asdict(snapshot) for name, snapshot in tables.items()}
            )

    def unused_folders(self) -> list[str]:
        """List unreferenced folders from old versions and aborted runs, for retention cleanup."""
        referenced = tuple(
            name for table in self.snapshots().values() for name in table.folders
        )
        partition_roots = tuple(
            {name.rpartition("/")[0] for name in referenced if "=" in name}
        )
        candidates = self.folder.matching("*/v[0-9]*-*")
        candidates += (
            path
            for root in partition_roots
            for path in self.folder.matching(f"{root}/*=*")
        )
        return [
            path
            for path in candidates
            if not path.endswith(referenced + partition_roots)
        ]


class Table:
    """A table in a catalog.

    Keyed tables are merge-on-read: rows in a later folder supersede all earlier rows with the same
    key, so an upsert writes only the changes. Without keys, the folders are unioned.
    """

    def __init__(self, catalog: Catalog, name: str, keys: Sequence[str]):
        self.catalog = catalog
        self.name = name
        self._absent = Snapshot(name, keys=list(keys))

    def snapshot(self) -> Snapshot:
        return self.catalog.snapshots().get(self.name, self._absent)

    @property
    def exists(self) -> bool:
        return self.snapshot().version > 0

    @property
    def notes(self) -> dict:
        return self.snapshot().notes

    def read(self, default: DataFrame | None = None) -> DataFrame:
        """Read the current snapshot, isolated from later commits, or `default` if none exists."""
        current = self.snapshot()
        if current.version:
            return self._rows(current, current.folders)
        if default is None:
            raise MissingTableError(f"no table {self.name} in {self.catalog.location}")
        return default

    def read_with_replaced(self) -> DataFrame:
        """Read all rows without a join, including superseded rows not yet compacted away."""
        current = self.snapshot()
        return union_all(self._layers(current, current.folders))

    def read_beyond(self, folders: Collection[str]) -> DataFrame:
        """Read the current rows outside `folders`, covering all changes since that snapshot."""
        current = self.snapshot()
        new_folders = [name for name in current.folders if name not in folders]
        return self._rows(current, new_folders) if new_folders else self.read().limit(0)

    def partitions(self) -> dict[str, str | None]:
        """Map each partition folder to its value as encoded in the path, or None for null."""
        values = {name: name.rpartition("=")[2] for name in self.snapshot().folders}
        return {
            name: None if value == _NULL_PARTITION else value
            for name, value in values.items()
        }

    def look_up(self, keys_df: DataFrame, within: Column | str = "true") -> DataFrame:
        """Return the rows whose key is in `keys_df`, resolving upserts for those keys only.

        `within` is a predicate for data skipping and must hold for every version of those rows.
        If the table does not exist yet, return an empty DataFrame with the schema of `keys_df`.
        """
        current = self.snapshot()
        if not current.version:
            return keys_df.limit(0)
        layers = self._layers(current, current.folders)
        matched_df = semi_join_by_keys(
            _union_with_layer_index(layers).where(within), keys_df, current.keys
        )
        latest_df = (
            _keep_latest_layer_per_key(matched_df, current.keys)
            if len(layers) > 1
            else matched_df
        )
        return latest_df.select(*layers[0].columns)

    def replace(self, df: DataFrame, **notes) -> None:
        self.catalog.commit(self.stage_replacement(df, **notes))

    def stage_replacement(self, df: DataFrame, **notes) -> Snapshot:
        """Stage a full overwrite. The data is not visible until the catalog commits it."""
        return self._write(self.snapshot(), [], df, notes)

    def stage_partitions(
        self,
        df: DataFrame,
        column: str,
        overwrite_values: Iterable | None = None,
        **notes,
    ) -> Snapshot:
        """Stage an overwrite of the `column` partitions in `overwrite_values`, or of all if None.

        `df` is not repartitioned, so each task writes a file for every partition value it holds.
        """
        current, retained_folders = self.snapshot(), []
        if overwrite_values is not None:
            suffixes = tuple(
                f"/{column}={_NULL_PARTITION if v is None else v}"
                for v in overwrite_values
            )
            retained_folders = [
                name for name in current.folders if not name.endswith(suffixes)
            ]
        return self._write(current, retained_folders, df, notes, column)

    def add(self, df: DataFrame, opening: DataFrame | None = None, **notes) -> None:
        """Upsert `df` if the table has keys; otherwise append it."""
        self.catalog.commit(self.stage(df, opening, **notes))

    def stage(
        self, df: DataFrame, opening: DataFrame | None = None, **notes
    ) -> Snapshot:
        """Stage an upsert or append. The data is not visible until the catalog commits it.

        If the table does not exist yet, it is seeded with the rows in `opening`.
        """
        if len(self.snapshot().folders) >= MAX_FOLDERS:
            self._merge_from(self._first_small_folder())
        current = self.snapshot()
        if opening is not None and not current.version:
            df = _merge_layers(opening, [df], current.keys)
        return self._write(current, current.folders, df, notes)

    def stage_notes(self, **notes) -> Snapshot:
        """Stage a metadata-only version of an existing table with updated notes."""
        current = self.snapshot()
        return replace(
            current, version=current.version + 1, notes=current.notes | notes
        )

    def compact(self, min_bytes: int = 0, min_share: float = 0) -> None:
        """Compact all folders if the deltas reach both `min_bytes` and `min_share` of the base."""
        sizes = self.folder_sizes()
        if sum(sizes[1:]) >= max(min_bytes, min_share * sum(sizes[:1])):
            self._merge_from(0)

    def folder_sizes(self) -> list[int]:
        return [self.catalog.folder.size_of(name) for name in self.snapshot().folders]

    def _first_small_folder(self) -> int:
        """Return the folder index to compact from, so that large folders are rarely rewritten.

        This is the first folder no larger than all later ones combined, or else the second to last.
        """
        sizes = self.folder_sizes()
        candidates = (
            i for i in range(len(sizes) - 2) if sizes[i] <= sum(sizes[i + 1 :])
        )
        return next(candidates, len(sizes) - 2)

    def _merge_from(self, start: int) -> None:
        current = self.snapshot()
        retained_folders = current.folders[:start]
        folders_to_compact = current.folders[start:]
        if len(folders_to_compact) > 1:
            staged = self._write(
                current, retained_folders, self._rows(current, folders_to_compact), {}
            )
            self.catalog.commit(replace(staged, rows_version=current.rows_version))

    def _write(
        self,
        current: Snapshot,
        kept: list[str],
        df: DataFrame,
        notes: dict,
        partition_column: str | None = None,
    ) -> Snapshot:
        version = current.version + 1
        folder = f"{self.name}/v{version}-{uuid.uuid4().hex}"
        target_path = f"{self.catalog.location}/{folder}"
        df.write.parquet(
            target_path, partitionBy=partition_column, compression=TABLE_CODEC
        )
        new_folders = [folder]
        if partition_column:
            paths = self.catalog.folder.matching(f"{folder}/{partition_column}=*")
            new_folders = [f"{folder}/{path.rpartition('/')[2]}" for path in paths]
        return replace(
            current,
            version=version,
            rows_version=version,
            folders=[*kept, *new_folders],
            schema=df.schema.jsonValue(),
            notes=current.notes | notes,
            partition_column=partition_column,
        )

    def _rows(self, snapshot: Snapshot, folders: list[str]) -> DataFrame:
        base_df, *deltas = self._layers(snapshot, folders)
        return _merge_layers(base_df, deltas, snapshot.keys)

    def _layers(self, snapshot: Snapshot, folders: list[str]) -> list[DataFrame]:
        spark = self.catalog.spark
        schema = StructType.fromJson(snapshot.schema)
        paths = [f"{self.catalog.location}/{name}" for name in folders]
        if not snapshot.partition_column:
            return [spark.read.schema(schema).parquet(path) for path in paths]
        partitions_by_base_path = defaultdict(list)
        for path in paths:
            partitions_by_base_path[path.rpartition("/")[0]].append(path)
        layers = [
            spark.read.load(partitions, "parquet", schema, basePath=base_path)
            for base_path, partitions in partitions_by_base_path.items()
        ]
        return layers or [create_small_dataframe(spark, [], schema)]


def _merge_layers(
    base_df: DataFrame, deltas: list[DataFrame], keys: list[str]
) -> DataFrame:
    """Apply `deltas` to `base_df`, shuffling little of the much larger base layer."""
    if not keys or not deltas:
        return union_all([base_df, *deltas])
    changes_df = (
        _keep_latest_layer_per_key(_union_with_layer_index(deltas), keys)
        if len(deltas) > 1
        else deltas[0]
    )
    candidates_df, unchanged_df = split_by_keys(base_df, union_all(deltas), keys)
    return unchanged_df.unionByName(upsert(candidates_df, changes_df, keys))


def _union_with_layer_index(layers: list[DataFrame]) -> DataFrame:
    return union_all(df.withColumn("_layer", lit(i)) for i, df in enumerate(layers))


def _keep_latest_layer_per_key(layered_df: DataFrame, keys: list[str]) -> DataFrame:
    layer_rank = rank().over(Window.partitionBy(*keys).orderBy(desc("_layer")))
    return (
        layered_df.withColumn("_age", layer_rank)
        .where("_age = 1")
        .drop("_layer", "_age")
    )

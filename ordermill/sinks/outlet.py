"""Staged writes to fixed output paths, for consumers that do not use this library."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrameWriter, SparkSession

from ordermill.session import run_in_parallel
from ordermill.sinks.files import Folder

log = logging.getLogger(__name__)

# Spark, Hive and Arrow all ignore folders whose names start with an underscore.
_RUNS_DIR = "_runs"


class StagedOutput:
    """Output location whose subfolders are replaced on each run, by one writer process at a time.

    All new folders are staged first, so a failed write leaves the previous output intact. Each is
    then swapped in with two renames. Nothing is deleted: previous output is moved to
    `_runs/<run>/replaced` for rollback or retention cleanup.
    """

    def __init__(self, spark: SparkSession, location: str):
        self._spark = spark
        self._folder = Folder(spark, location)

    def path(self, name: str) -> str:
        return f"{self._folder.location}/{name}"

    def replace(self, writers: Mapping[str, DataFrameWriter]) -> None:
        """Replace each subfolder named in `writers` with its writer's output."""
        folder = self._folder
        run_dir = f"{_RUNS_DIR}/{uuid.uuid4().hex}"
        if folder.matching("*") and not folder.has(_RUNS_DIR):
            raise FileExistsError(
                f"{folder.location} holds files that no earlier run put there"
            )
        run_in_parallel(
            self._spark,
            lambda name: writers[name].save(self.path(f"{run_dir}/new/{name}")),
            writers,
        )
        for name in writers:
            if folder.has(name):
                folder.rename(name, f"{run_dir}/replaced/{name}")
            folder.rename(f"{run_dir}/new/{name}", name)
        log.info(
            "wrote %d folders in %s; earlier ones are in %s",
            len(writers),
            folder.uri,
            run_dir,
        )

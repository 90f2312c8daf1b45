"""Idempotent Parquet sinks that let a job restart safely.

All writes go through ``publish``: a table is written to a hidden staging path and renamed when
complete, and existing tables are skipped. Nothing is ever overwritten or deleted. As with Spark's
streaming checkpoints, this assumes a single writer and a file system with atomic renames.
"""

import json
import logging
import posixpath
import uuid
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from dutybook.sources import files
from dutybook.sources.scratch import new_scratch_path, releasing

log = logging.getLogger(__name__)

# Metadata file identifying the job that owns an output folder.
RUN_RECORD = "_run.json"
# The part of an append-only table that holds its initial rows.
STORED_PART = "stored"

_PART_PREFIX = "part="

# Operators that number or slice rows execute eagerly. Passing a callable defers them, so they are
# skipped if their table already exists.
Rows = DataFrame | Callable[[], DataFrame]


def publish(rows: DataFrame, path: str, *partition_by: str) -> DataFrame:
    """Atomically write ``rows`` to ``path`` unless it exists, and return the stored table."""
    spark = rows.sparkSession
    if not _is_published(spark, path):
        staging_path = _new_staging_path(path)
        rows.write.partitionBy(*partition_by).parquet(staging_path)
        files.rename(spark, staging_path, path)
        log.info("wrote %s", path)
    return spark.read.schema(rows.schema).parquet(path)


def read_parts(
    spark: SparkSession, paths: Sequence[str], schema: StructType | str
) -> DataFrame:
    """Read zero or more published tables that share a schema."""
    if not paths:
        return create_empty_df(spark, schema)
    reader = spark.read.schema(schema).option("recursiveFileLookup", True)
    return reader.parquet(*paths)


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so it schedules no tasks."""
    return spark.createDataFrame([], schema).limit(0)


def run_in_parallel(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Run independent steps as concurrent Spark jobs, so that small ones don't idle the cluster."""
    with ThreadPoolExecutor(len(steps) or 1) as pool:
        targets = [inheritable_thread_target(spark)(step) for step in steps]
        futures = [pool.submit(copy_context().run, target) for target in targets]
        return [future.result() for future in futures]


def _is_published(spark: SparkSession, path: str) -> bool:
    exists = files.exists(spark, path)
    if exists:
        log.info("keeping %s from an earlier attempt", path)
    return exists


def _new_staging_path(path: str) -> str:
    return posixpath.join(posixpath.dirname(path), f"_unfinished-{uuid.uuid4().hex}")


class OutputFolder:
    """The output tables of a single job run.

    Rerunning the job with the same folder writes only the missing tables. The job name and
    ``settings`` are recorded to prevent a different run from reusing the output. If no ``path``
    is given, a new folder is created under ``spark.checkpoint.dir``.
    """

    def __init__(self, spark: SparkSession, path: str | None, job: str, **settings):
        self.spark = spark
        self.path = str(path).rstrip("/") if path else new_scratch_path(spark, job)
        self._claim(json.dumps({"job": job, **settings}, sort_keys=True, default=str))

    def _claim(self, run: str) -> None:
        metadata_path = self.path_of(RUN_RECORD)
        if not files.exists(self.spark, metadata_path):
            staging_path = _new_staging_path(metadata_path)
            files.write_bytes(self.spark, staging_path, run.encode())
            files.rename(self.spark, staging_path, metadata_path)
        elif (existing_run := files.read_text(self.spark, metadata_path)) != run:
            raise ValueError(
                f"{self.path} belongs to the run {existing_run}; give {run} a new folder"
            )

    def path_of(self, name: str) -> str:
        """Return the path of the table ``name``."""
        return f"{self.path}/{name}"

    def write(self, name: str, rows: Rows) -> DataFrame:
        """Publish one table and return it as stored."""
        if isinstance(rows, DataFrame):
            return publish(rows, self.path_of(name))
        return self.write_together([name], lambda: [rows()])[0]

    def write_together(
        self, names: Sequence[str], compute: Callable[[], Sequence[DataFrame]]
    ) -> list[DataFrame]:
        """Publish the tables returned by ``compute``, then release its staged data."""
        paths = list(map(self.path_of, names))
        if all(_is_published(self.spark, path) for path in paths):
            return list(map(self.spark.read.parquet, paths))
        with releasing(self.spark):
            return self.write_all(dict(zip(names, compute(), strict=True)))

    def write_all(self, tables: dict[str, Rows]) -> list[DataFrame]:
        """Publish tables concurrently and return them as stored, in input order."""
        steps = [lambda table=table: self.write(*table) for table in tables.items()]
        return run_in_parallel(self.spark, *steps)

    def read_appended(self, name: str, schema: StructType | str) -> DataFrame:
        """Read all parts of an append-only table (see ``get_part_name``)."""
        path = self.path_of(name)
        return read_parts(
            self.spark, [path] if files.exists(self.spark, path) else [], schema
        )

    def read_latest(
        self, name: str, schema: StructType | str, before: int
    ) -> DataFrame:
        """Read the highest-numbered part below ``before``, or an empty DataFrame if none exists."""
        entries = files.list_names(self.spark, self.path_of(name))
        parts = [
            int(entry.removeprefix(_PART_PREFIX))
            for entry in entries
            if entry.startswith(_PART_PREFIX)
        ]
        paths = [
            self.path_of(get_part_name(name, part))
            for part in sorted(parts)
            if part < before
        ]
        return read_parts(self.spark, paths[-1:], schema)


def get_part_name(table: str, part: int | str) -> str:
    """Return the output name for one part of an append-only table. Each part is written once."""
    return f"{table}/{_PART_PREFIX}{part}"


def has_only_appended_parts(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` holds only appended parts, with the initial rows stored elsewhere."""
    parts = [
        name for name in files.list_names(spark, path) if name.startswith(_PART_PREFIX)
    ]
    return bool(parts) and _PART_PREFIX + STORED_PART not in parts

"""Materialize intermediate results to shared storage so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from dutybook.sources.files import hadoop_path

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_active_scratch: ContextVar["Scratch | None"] = ContextVar("releasing", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """This application's checkpoint folder, which lies under ``spark.checkpoint.dir``.

    Only a single-machine session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured_dir = spark.conf.get(SHARED_FOLDER_SETTING, None)
        if not configured_dir and sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="dutybook-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared checkpoint directory."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


class Scratch:
    """Context manager that stores intermediate results and deletes them on exit."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folder = new_scratch_path(spark, "scratch")
        self._checkpoints: list[str] = []

    def new_path(self) -> str:
        """Return a unique path for an intermediate table."""
        return f"{self._folder}/{uuid.uuid4().hex}"

    def stage(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` as Parquet so that later joins are planned using its actual size."""
        path = self.new_path()
        df.write.parquet(path)
        return df.sparkSession.read.schema(df.schema).parquet(path)

    def pin(self, df: DataFrame) -> DataFrame:
        """Eagerly checkpoint ``df``, preserving its partitioning and row order."""
        checkpointed_df = df.checkpoint()
        self._checkpoints.append(
            checkpointed_df._jdf.logicalPlan().rdd().getCheckpointFile().get()
        )
        return checkpointed_df

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info) -> None:
        for path in (self._folder, *self._checkpoints):
            fs, jvm_path = hadoop_path(self._spark, path)
            fs.delete(jvm_path, True)


@contextmanager
def releasing(spark: SparkSession) -> Iterator[None]:
    """On exit, delete everything that ``stage`` and ``pin`` wrote inside the block.

    Use it around steps that write or collect their results before the block exits.
    """
    with Scratch(spark) as scratch:
        token = _active_scratch.set(scratch)
        try:
            yield
        finally:
            _active_scratch.reset(token)


def current_scratch(spark: SparkSession) -> Scratch:
    """Return the ``Scratch`` of the innermost ``releasing`` block.

    Outside any such block, return a new one that is never cleaned up.
    """
    return _active_scratch.get() or Scratch(spark)


def stage(df: DataFrame) -> DataFrame:
    """Materialize an intermediate result with ``Scratch.stage``, kept until ``releasing`` exits."""
    return current_scratch(df.sparkSession).stage(df)


def pin(df: DataFrame) -> DataFrame:
    """Checkpoint an intermediate result with ``Scratch.pin``, kept until ``releasing`` exits."""
    return current_scratch(df.sparkSession).pin(df)

"""Helpers for running vectorized Python functions on text in Arrow batches of a few megabytes."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType, StructField, StructType

from dutybook.sources import files
from dutybook.sources.scratch import new_scratch_path

# Bytes of text a task processes at a time. Task memory usage is a small multiple of this.
SLICE_BYTES = 3 << 20

Columns = dict[str, object]


def sanitize_text(column: Column | str = "text") -> Column:
    """Prepare operator input, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(column), F.lit("")).alias("text")


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` as a bigint and ``text`` cleaned by ``sanitize_text``."""
    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), sanitize_text())


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Map each partition's batches with ``func``, which yields column dicts matching ``schema``."""
    _distribute_package(df.sparkSession.sparkContext)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            yield pa.RecordBatch.from_pydict(columns, arrow_schema)

    return df.mapInArrow(process_partition, schema)


def map_slices(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    size_col: str = "text",
) -> DataFrame:
    """Apply ``func`` to slices of ``df`` with about ``SLICE_BYTES`` of ``size_col`` data each."""
    return map_batches(
        df, lambda batches: map(func, slice_batches(batches, size_col)), schema
    )


def map_batches_with_passthrough(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Run ``map_batches`` with a ``func`` that passes the ``rest`` struct through unread.

    The struct's fields are temporarily renamed by position because Arrow rejects duplicate names.
    """
    named_type = df.schema["rest"].dataType.toNullable()
    positional_type = StructType(
        [StructField(f"_{i}", field.dataType) for i, field in enumerate(named_type)]
    )
    input_df = df.withColumn("rest", F.col("rest").cast(positional_type))
    mapped_df = map_batches(
        input_df, func, f"rest struct<{positional_type.toDDL()}>, {schema}"
    )
    return mapped_df.withColumn("rest", F.col("rest").cast(named_type))


def make_text_udf(
    func: Callable[[pa.Array], object], return_type: str
) -> Callable[[Column], Column]:
    """Create an Arrow UDF from ``func``, which returns one value per sanitized text in an array."""
    _distribute_package(SparkSession.active().sparkContext)
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def process_texts(texts: pa.Array) -> pa.Array:
        batches = slice_batches([pa.record_batch({"text": texts})])
        values = [pa.array(func(batch["text"]), arrow_type) for batch in batches]
        return pa.chunked_array(values, arrow_type).combine_chunks()

    # Mark the UDF nondeterministic so the optimizer won't copy it into every filter on its result.
    udf = F.arrow_udf(process_texts, spark_type).asNondeterministic()
    return lambda text: udf(sanitize_text(text))


def slice_batches(
    batches: Iterable[pa.RecordBatch], size_col: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries, roughly every ``SLICE_BYTES`` of ``size_col`` data."""
    for batch in batches:
        column = batch[size_col]
        if pa.types.is_list(column.type):
            sizes = lengths(column) * column.type.value_type.byte_width
        else:
            sizes = pc.binary_length(column).fill_null(0).to_numpy()
        starts, counts = find_runs(sizes_to_offsets(sizes)[:-1] // SLICE_BYTES)
        for start, count in zip(starts, counts):
            yield batch.slice(start, count)


def to_utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of all texts and the offsets delimiting each text."""
    texts = texts.cast(pa.large_binary())
    _, offset_buffer, data = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def lengths(lists: pa.Array) -> np.ndarray:
    """Return the length of each list, or 0 for nulls."""
    return pc.list_value_length(lists).fill_null(0).to_numpy().astype(np.int64)


def sizes_to_offsets(sizes: Iterable[int]) -> np.ndarray:
    """Convert item sizes to cumulative start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Build a list array from the slices of ``values`` between consecutive ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def find_runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of consecutive equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    starts = np.flatnonzero(is_run_start)
    return starts, np.diff(starts, append=len(values))


@cache
def _distribute_package(context: SparkContext) -> None:
    """Ship this package to the executors so they can import it without installing it."""
    package_dir = Path(__file__).parents[1]
    if not package_dir.is_dir():
        return  # Imported from an archive that was already submitted with the job.
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w", strict_timestamps=False) as archive:
        for module in package_dir.rglob("*.py"):
            archive.write(module, module.relative_to(package_dir.parent))
    spark = SparkSession.active()
    path = new_scratch_path(spark, package_dir.name) + ".zip"
    files.write_bytes(spark, path, zip_buffer.getvalue())
    context.addPyFile(path)

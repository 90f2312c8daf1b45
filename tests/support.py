"""Helpers to build small tables and to compare results."""

import re
from collections import Counter
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from dutybook.cli import discover_jobs
from dutybook.operators.skew import HOT_KEY_ROWS_SETTING
from dutybook.session import build_session
from dutybook.sources.files import rename
from dutybook.sources.raw import RAW_SCHEMAS, STREAM_SCHEMAS

# Force small tables onto the large-table code paths: shuffle joins and hot key splitting.
CLUSTER_LIKE_SETTINGS = {
    HOT_KEY_ROWS_SETTING: "5",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}

# The suite runs thousands of jobs that are too short to benefit from the optimising JIT compiler.
_SHORT_JOB_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(12,2)": pa.decimal128(12, 2),
    "array<string>": pa.list_(pa.string()),
}


def build_local_session(base_dir: Path) -> SparkSession:
    """Build a local SparkSession in a DST time zone, which must not affect any result."""
    spark = build_session(
        "dutybook-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": _SHORT_JOB_JVM_OPTIONS,
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]):
    """Override session config values for the duration of a ``with`` block."""
    original_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def stopping_at(table: str):
    """Inject a failure just before ``table`` is published and assert that the block raises it."""

    def rename_or_fail(spark: SparkSession, source: str, target: str) -> None:
        if target.endswith(f"/{table}"):
            raise OSError("lost the machine")
        rename(spark, source, target)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        OSError, match="lost the machine"
    ):
        patch.setattr("dutybook.sources.files.rename", rename_or_fail)
        yield


def run_jobs_concurrently(
    request, spark: SparkSession, data_dir: str
) -> dict[str, Future]:
    """Concurrently run the jobs for all selected tests that use the calling fixture."""
    dependent_tests = [
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    job_names = [test.callspec.params["name"] for test in dependent_tests]

    def run_job(name: str) -> pa.Table:
        return discover_jobs()[name](spark, data_dir).toArrow()

    with ThreadPoolExecutor(4) as pool:
        return {name: pool.submit(run_job, name) for name in job_names}


def arrow_table(schema: str, rows) -> pa.Table:
    """Build an Arrow table from tuples or dicts, filling missing dict keys with null.

    ``schema`` is a DDL string or the name of a raw table.
    """
    columns = [
        column.split(" ") for column in STREAM_SCHEMAS.get(schema, schema).split(", ")
    ]
    arrow_schema = pa.schema([(name, _ARROW_TYPES[dtype]) for name, dtype in columns])
    records = [
        (
            row
            if isinstance(row, dict)
            else dict(zip(arrow_schema.names, row, strict=True))
        )
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def create_df(spark: SparkSession, schema: str, rows) -> DataFrame:
    """Create a DataFrame from the schema and row formats accepted by ``arrow_table``."""
    return spark.createDataFrame(
        arrow_table(schema, rows), STREAM_SCHEMAS.get(schema, schema)
    )


def add_file(data_dir: Path | str, table: str, rows) -> None:
    """Atomically add a Parquet part file to a raw table."""
    table_dir = Path(data_dir) / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    part_index = len(list(table_dir.iterdir()))
    staging_path = table_dir / "_unfinished"
    pq.write_table(arrow_table(table, rows), staging_path)
    staging_path.rename(table_dir / f"part-{part_index:03}.parquet")


def write_tables(data_dir: Path, tables: dict[str, list], files: int = 1) -> str:
    """Write all raw tables to ``data_dir``. Those missing from ``tables`` are written empty."""
    for table in RAW_SCHEMAS:
        for part_index in range(files):
            add_file(data_dir, table, tables.get(table, [])[part_index::files])
    return str(data_dir)


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run a SQL statement in DuckDB against the raw tables in ``data_dir``."""
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            if path.stem in statement:
                pattern = path / "*.parquet" if path.is_dir() else path
                conn.read_parquet(str(pattern)).to_view(path.stem)
        return conn.sql(statement).to_arrow_table()


def _to_arrow(data: DataFrame | pa.Table) -> pa.Table:
    return data.toArrow() if isinstance(data, DataFrame) else data


def collect_tuples(data: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect rows as tuples, preserving their order."""
    table = _to_arrow(data)
    return list(
        zip(*[table[name].to_pylist() for name in columns or table.column_names])
    )


def collect_multiset(data: DataFrame | pa.Table | list, *columns: str) -> Counter:
    """Collect rows as an unordered multiset, rounding floats to ten significant digits."""
    rows = data if isinstance(data, list) else collect_tuples(data, *columns)
    return Counter(
        tuple(
            float(f"{value:.10g}") if isinstance(value, float) else value
            for value in row
        )
        for row in rows
    )


def assert_tables_equal(result: DataFrame | pa.Table, expected: pa.Table) -> None:
    """Assert that both tables have the same columns, types and rows, ignoring row order."""
    actual = _to_arrow(result)
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert collect_multiset(actual) == collect_multiset(expected)


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as printed by ``explain("formatted")``."""
    explain = df.sparkSession._jvm.PythonSQLUtils.explainString
    return explain(df._jdf.queryExecution(), "formatted")


@contextmanager
def counting_scans(spark: SparkSession):
    """Count Parquet scans per directory across all writes and collects in the ``with`` block."""
    plans, scan_counts = [], Counter()
    df_class = type(spark.range(0))
    original_write = DataFrameWriter.parquet
    original_collect = df_class.collect

    def record_and_write(writer: DataFrameWriter, path: str) -> None:
        plans.append(get_physical_plan(writer._df))
        original_write(writer, path)

    def record_and_collect(df: DataFrame) -> list:
        plans.append(get_physical_plan(df))
        return original_collect(df)

    full_path_conf = {"spark.sql.maxMetadataStringLength": "10000"}
    with pytest.MonkeyPatch.context() as patch, settings(spark, full_path_conf):
        patch.setattr(DataFrameWriter, "parquet", record_and_write)
        patch.setattr(df_class, "collect", record_and_collect)
        yield scan_counts
    scan_pattern = r"\) Scan parquet.*\n(?:.+\n)*?Location: \w+ \[file:(.+)\]"
    scan_counts.update(map(Path, re.findall(scan_pattern, "\n".join(plans))))


def list_files_recursive(root_dir: Path | str) -> set[Path]:
    """Return all files under ``root_dir``, including those in subdirectories."""
    return {path for path in Path(root_dir).rglob("*") if path.is_file()}

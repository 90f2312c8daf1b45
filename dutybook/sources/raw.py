"""Schemas and readers for the raw, unvalidated tables from the three source systems."""

import json
from functools import cached_property, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from dutybook.sources import files
from dutybook.sources.sinks import RUN_RECORD, has_only_appended_parts

VISIT_VALUES_SCHEMA = (
    "worker_id bigint, home_id bigint, visit_date date, done boolean, feedback string, "
    "paid decimal(12,2)"
)

RAW_SCHEMAS = {
    "roster": (
        "member_id bigint, member_kind string, full_name string, passcode string, tax_id string"
    ),
    "shifts": (
        "shift_id bigint, employee_id bigint, clock_in timestamp_ntz, clock_out timestamp_ntz"
    ),
    "people": "person_id bigint, full_name string, passcode string, kind string, email string",
    "posts": (
        "post_id bigint, published_at timestamp_ntz, title string, body string, "
        "is_shared boolean, left_out array<string>"
    ),
    "addresses": (
        "address_id bigint, person_id bigint, district string, street string, house_no string, "
        "postcode string, batch_id bigint"
    ),
    "authorship": "person_id bigint, post_id bigint",
    "login_attempts": (
        "attempt_id bigint, attempted_at timestamp_ntz, email string, passcode string"
    ),
    "homes": (
        "home_id bigint, owner_id bigint, city string, district string, street string, "
        "unit_label string, house_no string, home_size string"
    ),
    "prices": (
        "price_id bigint, home_size string, price decimal(12,2), valid_from date, valid_to date"
    ),
    "visits": f"visit_id bigint, {VISIT_VALUES_SCHEMA}, recorded_at timestamp_ntz",
    "visit_changes": (
        f"change_id bigint, changed_at timestamp_ntz, op string, visit_id bigint, {VISIT_VALUES_SCHEMA}"
    ),
    "schedule_requests": (
        "request_id bigint, requested_at timestamp_ntz, plan_kind string, worker_id bigint, "
        "home_id bigint, recurrence string, until_date date, visit_count int"
    ),
}
# Schemas for the request feed, which records arrival order, and for follow-up table loads.
RAW_SCHEMAS["live_requests"] = (
    f"arrival_id bigint, delivery_no int, {RAW_SCHEMAS['schedule_requests']}"
)
RAW_SCHEMAS |= {
    f"later_{table}": f"offer_id bigint, {RAW_SCHEMAS[table]}"
    for table in ("roster", "homes", "visits")
}

_PUNCH_SCHEMA = "shift_id bigint, employee_id bigint, punched_at timestamp_ntz"
# Streaming sources: all raw tables, plus the live clock-in and clock-out feeds.
STREAM_SCHEMAS = RAW_SCHEMAS | {
    "in_punches": _PUNCH_SCHEMA,
    "out_punches": _PUNCH_SCHEMA,
}

# Config key for the maximum input bytes per micro-batch when processing a backlog.
BATCH_BYTES_SETTING = "spark.dutybook.batchBytes"
DEFAULT_BATCH_BYTES = 8 << 30

# Run metadata key for the job's input directory.
BUILT_ON = "built_on"
# Maps a table to the snapshot that a job writes after transforming it further.
_LATER_SNAPSHOTS = {"shifts": "backfilled_shifts"}
# Maps roster snapshot tables to their member kind; the last one found per kind takes precedence.
_MEMBER_SNAPSHOTS = {
    "employees": "employee",
    "owners": "owner",
    "workers": "worker",
    "remaining_workers": "worker",
}


class RawTables:
    """Reader for a directory with one ``<table>.parquet`` file or subdirectory per table.

    Tables are read with their declared schemas: columns resolve by name, with no schema inference.

    A batch job's output directory is also valid input. Its tables are cast to the raw schemas, and
    tables it didn't write fall back to its own input directory. Each job in a pipeline therefore
    sees all upstream writes, without copying unchanged tables.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")

    @cached_property
    def base(self) -> "RawTables | None":
        """The input tables of the job that wrote this directory, or None for raw data."""
        metadata_path = f"{self.folder}/{RUN_RECORD}"
        if not files.exists(self.spark, metadata_path):
            return None
        input_dir = json.loads(files.read_text(self.spark, metadata_path)).get(BUILT_ON)
        return RawTables(self.spark, input_dir) if input_dir else None

    def __getitem__(self, table: str) -> DataFrame:
        return reduce(DataFrame.union, self._sources(table).values())

    def __contains__(self, table: str) -> bool:
        return files.exists(self.spark, self._raw_path(table)) or table in (
            self.base or ()
        )

    def paths_of(self, table: str) -> list[str]:
        """Return the paths that contain a table's data."""
        return list(self._sources(table)) if self.base else [self._raw_path(table)]

    def members(self, kind: str) -> DataFrame:
        """Return the roster's employees, workers or owners, with their ID as ``<kind>_id``."""
        return filter_members_by_kind(self["roster"], kind)

    def stream(self, table: str) -> DataFrame:
        """Read a raw table as a stream of existing and newly arriving files, oldest first."""
        if self.base:
            return self.base.stream(table)
        if table not in self:
            raise FileNotFoundError(self._raw_path(table))
        max_bytes = self.spark.conf.get(BATCH_BYTES_SETTING, str(DEFAULT_BATCH_BYTES))
        reader = self.spark.readStream.schema(STREAM_SCHEMAS[table])
        # The file stream source rejects a single-file path; a glob works for files and directories.
        pattern = f"{self.folder}/{{{table}.parquet}}"
        return reader.option("maxBytesPerTrigger", max_bytes).parquet(pattern)

    def _raw_path(self, table: str) -> str:
        return f"{self.folder}/{table}.parquet"

    def _sources(self, table: str) -> dict[str, DataFrame]:
        if not self.base:
            path = self._raw_path(table)
            return {path: self.spark.read.schema(RAW_SCHEMAS[table]).parquet(path)}
        outputs = files.list_names(self.spark, self.folder)
        if _LATER_SNAPSHOTS.get(table) in outputs:
            return self._read_back(_LATER_SNAPSHOTS[table], table)
        if table in outputs and not has_only_appended_parts(
            self.spark, f"{self.folder}/{table}"
        ):
            return self._read_back(table, table)
        sources = self.base._sources(table)
        if table in outputs:
            sources |= self._read_back(table, table)
        for name, kind in _MEMBER_SNAPSHOTS.items():
            if table == "roster" and name in outputs:
                is_other_kind = F.col("member_kind") != kind
                sources = {
                    path: df.filter(is_other_kind) for path, df in sources.items()
                }
                sources |= self._read_back(name, table, kind)
        return sources

    def _read_back(
        self, name: str, table: str, kind: str | None = None
    ) -> dict[str, DataFrame]:
        """Return an output table cast to the raw schema, keyed by path; missing columns are null."""
        path = f"{self.folder}/{name}"
        df = self.spark.read.parquet(path, recursiveFileLookup=True)
        if kind:
            df = df.withColumns(
                {"member_id": F.col(f"{kind}_id"), "member_kind": F.lit(kind)}
            )
        schema = StructType.fromDDL(RAW_SCHEMAS[table])
        cols = (
            F.col(name) if name in df.columns else F.lit(None) for name in schema.names
        )
        cast_cols = (col.cast(field.dataType) for col, field in zip(cols, schema))
        return {path: df.select(*cast_cols).toDF(*schema.names)}


def filter_members_by_kind(roster: DataFrame, kind: str) -> DataFrame:
    """Filter the roster to one ``member_kind`` and rename ``member_id`` to ``<kind>_id``."""
    members = roster.filter(F.col("member_kind") == kind).drop("member_kind")
    return members.withColumnRenamed("member_id", f"{kind}_id")

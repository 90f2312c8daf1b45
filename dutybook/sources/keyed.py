"""A Parquet table with one current row per key, upserted by streaming micro-batches."""

import re
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from dutybook.sources import files
from dutybook.sources.sinks import publish, read_parts

BATCH_ID_COLUMN = "batch_id"
# Batch ID assigned to a table's seed data.
INITIAL_BATCH_ID = -1

# Config key for the target bucket size: the bytes a single-key lookup may scan in each part.
BUCKET_BYTES_SETTING = "spark.dutybook.bucketBytes"
DEFAULT_BUCKET_BYTES = 16 << 20
# A part is compacted with all newer parts once their combined size is this many times its own.
MERGE_FACTOR = 4

_BUCKET_COLUMN = "bucket"
_PART_NAME = re.compile(r"batches_(-?\d+)_(-?\d+)_in_(\d+)")


class _Part(NamedTuple):
    """The rows written by batches ``first`` through ``last``; ``buckets`` is a power of two."""

    first: int
    last: int
    buckets: int = 1


class KeyedTable:
    """A merge-on-read table whose upsert and lookup costs scale with batch size, not table size.

    Each batch writes only its changed rows to a separate part, so replays are idempotent. Parts of
    similar size are compacted, which rewrites a row about once each time the table grows fourfold.
    Large parts are hash-bucketed by the first key column, and lookups read only the buckets for
    their keys. The current row for a key is the one with the highest ``version``, which defaults
    to the batch ID.

    Parts superseded by compaction are deleted one batch later, if this instance wrote them.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str],
        version: str = BATCH_ID_COLUMN,
    ):
        self.spark = spark
        self.path = path
        self.key = list(key)
        self.version = version
        self.columns = StructType.fromDDL(schema).names
        self._stored_schema = f"{schema}, {BATCH_ID_COLUMN} bigint"
        self._bucket_bytes = int(
            spark.conf.get(BUCKET_BYTES_SETTING, str(DEFAULT_BUCKET_BYTES))
        )
        self._written_here: set[_Part] = set()
        self._sizes: dict[_Part, int] = {}

    def read(
        self, before: int | None = None, matching: DataFrame | None = None
    ) -> DataFrame:
        """Return the current snapshot, or the snapshot just ``before`` the latest batch.

        ``matching`` filters the result with a semi join on all of its columns, which must include
        the first key column.
        """
        return self._current(self._live_parts(before), matching).drop(BATCH_ID_COLUMN)

    def added_to(
        self, df: DataFrame, batch_id: int, **aggregations: Column
    ) -> DataFrame:
        """Apply ``aggregations`` per key in ``df``, over the batch's rows and the existing row."""
        existing_df = self.read(
            before=batch_id, matching=df.select(*self.key).distinct()
        )
        agg_exprs = [expr.alias(name) for name, expr in aggregations.items()]
        return (
            df.union(existing_df.select(*df.columns)).groupBy(*self.key).agg(*agg_exprs)
        )

    def upsert(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Upsert ``df``, which must have unique keys, and return its rows as stored."""
        batch_part = _Part(batch_id, batch_id)
        batch_df = df.select(
            *self.columns, F.lit(batch_id).cast("bigint").alias(BATCH_ID_COLUMN)
        )
        self._publish(batch_df, batch_part)
        self._retire()
        # Compact only the earlier, committed batches; this one may still be replayed against them.
        self._merge(self._live_parts(before=batch_id))
        return self._current([batch_part]).drop(BATCH_ID_COLUMN)

    def seed(self, df: DataFrame) -> None:
        """Initialize a new table with ``df``; do nothing if the table already has parts."""
        if not self._parts():
            self.upsert(df, INITIAL_BATCH_ID)
            self._merge(self._live_parts())
            self._retire()

    def obsolete_paths(self) -> list[str]:
        """Return the paths of superseded parts not yet deleted, e.g. from an earlier run."""
        return sorted(map(self._path_of, set(self._parts()) - set(self._live_parts())))

    def _current(
        self, parts: list[_Part], matching: DataFrame | None = None
    ) -> DataFrame:
        df = read_parts(self.spark, self._paths(parts, matching), self._stored_schema)
        if matching is not None:
            df = df.join(matching, matching.columns, "left_semi")
        if len(parts) > 1:
            dedup_window = Window.partitionBy(*self.key).orderBy(F.desc(self.version))
            df = df.withColumn("_age", F.row_number().over(dedup_window)).filter(
                "_age = 1"
            )
        return df.select(*self.columns, BATCH_ID_COLUMN)

    def _paths(self, parts: list[_Part], matching: DataFrame | None) -> list[str]:
        """Return the paths to scan, pruning buckets that can't contain the keys in ``matching``."""
        max_buckets = max((part.buckets for part in parts), default=1)
        if matching is None or max_buckets == 1:
            return list(map(self._path_of, parts))
        # Collects at most one ID per bucket to the driver.
        bucket_ids = [
            row[0]
            for row in matching.select(self._bucket(max_buckets)).distinct().collect()
        ]
        paths = [self._path_of(part) for part in parts if part.buckets == 1]
        for part in (part for part in parts if part.buckets > 1):
            dir_names = {
                f"{_BUCKET_COLUMN}={bucket_id % part.buckets}"
                for bucket_id in bucket_ids
            }
            bucket_paths = (f"{self._path_of(part)}/{name}" for name in dir_names)
            paths += [path for path in bucket_paths if files.exists(self.spark, path)]
        return paths

    def _bucket(self, num_buckets: int) -> Column:
        return F.pmod(F.xxhash64(self.key[0]), F.lit(num_buckets))

    def _merge(self, parts: list[_Part]) -> None:
        """Compact the oldest eligible part together with all newer parts.

        A part is eligible if the combined size is at least ``MERGE_FACTOR`` times its own, or if
        it is unbucketed and exceeds the target bucket size.
        """
        self._sizes = {
            part: self._sizes.get(part)
            or files.total_bytes(self.spark, self._path_of(part))
            for part in parts
        }
        for i, part in enumerate(parts):
            size = self._sizes[part]
            total = sum(map(self._sizes.get, parts[i:]))
            if total >= MERGE_FACTOR * size or (
                part.buckets == 1 and size > self._bucket_bytes
            ):
                num_buckets = 1 << (total // self._bucket_bytes).bit_length()
                compacted_part = _Part(part.first, parts[-1].last, num_buckets)
                self._publish(self._current(parts[i:]), compacted_part)
                return

    def _publish(self, df: DataFrame, part: _Part) -> None:
        if files.exists(self.spark, self._path_of(part)):
            return
        if part.buckets == 1:
            publish(df, self._path_of(part))
        else:
            bucketed_df = df.withColumn(
                _BUCKET_COLUMN, self._bucket(part.buckets)
            ).hint("rebalance", _BUCKET_COLUMN)
            publish(bucketed_df, self._path_of(part), _BUCKET_COLUMN)
        self._written_here.add(part)

    def _retire(self) -> None:
        for part in self._written_here - set(self._live_parts()):
            fs, jvm_path = files.hadoop_path(self.spark, self._path_of(part))
            fs.delete(jvm_path, True)
            self._written_here.remove(part)

    def _path_of(self, part: _Part) -> str:
        return f"{self.path}/batches_{part.first}_{part.last}_in_{part.buckets}"

    def _parts(self) -> list[_Part]:
        matches = map(_PART_NAME.fullmatch, files.list_names(self.spark, self.path))
        return [_Part(*map(int, match.groups())) for match in matches if match]

    def _live_parts(self, before: int | None = None) -> list[_Part]:
        """Return the non-overlapping parts with the widest batch ranges, oldest first.

        If ``before`` is set, only parts that end before that batch ID are considered.
        """
        live = []
        for part in sorted(
            self._parts(), key=lambda part: (part.first, -part.last, -part.buckets)
        ):
            if (before is None or part.last < before) and (
                not live or part.first > live[-1].last
            ):
                live.append(part)
        return live

"""Jobs that load and update the cleaning agency's tables."""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dutybook.catalog import HOMES, OWNERS, PRICES, VISITS, WORKERS
from dutybook.defaults import AS_OF, ATTENDANCE_THRESHOLD, YEAR
from dutybook.operators import changes, loading
from dutybook.operators.agency import attendance, rejections
from dutybook.operators.constraints import overflows_type
from dutybook.plans.loader import Loader
from dutybook.plans.run import open_run
from dutybook.sources.delimited import read_delimited
from dutybook.sources.files import fingerprint
from dutybook.sources.raw import RawTables
from dutybook.sources.sinks import STORED_PART, OutputFolder, get_part_name

_TABLES = ("roster", "homes", "prices", "visits")
_VISIT_CDC_TABLES = ("visits", "visit_changes")


def _load(raw: RawTables, out: OutputFolder) -> Loader:
    loader = Loader(out)
    loader.load(
        (WORKERS, raw.members("worker")),
        (OWNERS, raw.members("owner")),
        (PRICES, raw["prices"]),
    )
    loader.load((HOMES, raw["homes"]))
    loader.load((VISITS, raw["visits"]))
    return loader


def agency_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Validate and load the agency's tables, and return whether each row was accepted.

    Writes ``workers``, ``owners``, ``homes``, ``prices``, ``visits`` and ``quarantine/*``.
    """
    raw = RawTables(spark, data_dir)
    out = open_run("agency_load", raw, _TABLES, out_dir)
    loader = _load(raw, out)
    outcomes = [loader.outcomes(spec, "roster") for spec in (WORKERS, OWNERS)]
    outcomes += [loader.outcomes(spec, spec.name) for spec in (HOMES, PRICES, VISITS)]
    return reduce(DataFrame.union, outcomes)


def agency_run(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    year: int = YEAR,
    threshold: int = ATTENDANCE_THRESHOLD,
) -> DataFrame:
    """Load the agency's tables and return each worker's attendance rate and removal status.

    A worker is permanently removed at the first visit that drops their rate below ``threshold``,
    but their visits are retained. Writes the ``agency_load`` outputs, ``remaining_workers`` and
    ``removals``.
    """
    raw = RawTables(spark, data_dir)
    out = open_run("agency_run", raw, _TABLES, out_dir, year=year, threshold=threshold)
    tables = _load(raw, out).tables
    find_breaches = partial(
        attendance.attendance_breaches, tables["visits"], year, threshold
    )
    removals = out.write("removals", find_breaches)
    out.write(
        "remaining_workers", tables["workers"].join(removals, "worker_id", "left_anti")
    )

    worker_names = tables["workers"].select("worker_id", "full_name")
    removal_visits = removals.select(
        "worker_id", F.col("visit_id").alias("removed_at_visit_id")
    )
    rates = attendance.attendance_rate(worker_names, tables["visits"], year)
    return rates.join(removal_visits, "worker_id", "left")


def rejection_impact(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count the visits lost to each rejected worker, owner or home, to help prioritize fixes.

    Reads the ``agency_load`` quarantine in ``out_dir``, running the load first if it is missing.
    """
    raw = RawTables(spark, data_dir)
    out = open_run("agency_load", raw, _TABLES, out_dir)
    loader = _load(raw, out)
    return rejections.lost_visits_by_cause(loader.quarantine, loader.tables["homes"])


def load_homes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write ``homes`` cast to its schema. Invalid house numbers are set to null and flagged."""
    raw = RawTables(spark, data_dir)
    out = open_run("load_homes", raw, ["homes"], out_dir)
    typed_homes = loading.load_table(raw["homes"], HOMES)
    coerce_failed = (F.size("failed_columns") > 0).alias("coerce_failed")
    return out.write("homes", typed_homes.select(*HOMES.columns, coerce_failed))


def load_visit_files(
    spark: SparkSession, paths: Sequence[str], out_dir: str | None = None
) -> DataFrame:
    """Read delimited files with any column order and write ``visits`` cast to its schema.

    Amounts that overflow are set to null and flagged in ``paid_overflow``. Other unparsable values
    are also set to null, and their columns are listed in ``failed_columns`` in the written table.
    """
    out = OutputFolder(
        spark, out_dir, "load_visit_files", inputs=fingerprint(spark, paths)
    )
    is_numeric = F.col("paid").try_cast("double").isNotNull()
    overflow = (overflows_type(VISITS["paid"], "string") & is_numeric).alias(
        "paid_overflow"
    )
    typed_visits = loading.load_table(
        read_delimited(spark, paths, VISITS.columns), VISITS, overflow
    )
    return out.write("visits", typed_visits).drop("failed_columns")


def append_visits(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    copy_stored: bool | None = None,
) -> DataFrame:
    """Validate and append the change feed's inserts to the visits, and return their outcomes.

    Writes ``quarantine`` and the inserted part of ``visits``. By default, existing visits are
    copied to seed the table if they are raw input, but not if an earlier job wrote them. Set
    ``copy_stored`` to override this.
    """
    raw = RawTables(spark, data_dir)
    out = open_run(
        "append_visits", raw, [*_VISIT_CDC_TABLES, "roster", "homes"], out_dir
    )
    stored = raw["visits"]
    inserts = raw["visit_changes"].filter(F.col("op") == changes.INSERT).distinct()
    incoming = inserts.withColumnRenamed("changed_at", "recorded_at")
    parents = {"workers": raw.members("worker"), "homes": raw["homes"]}
    validation = loading.append_rows(
        stored, incoming, VISITS, parents, "change_id", AS_OF
    )

    outcome = F.coalesce(loading.VIOLATED_RULE, F.lit("accepted")).alias("outcome")
    tables = {
        get_part_name("visits", "inserted"): validation.accepted.to(stored.schema),
        "quarantine": validation.rejected.withColumnRenamed(
            loading.VIOLATED_RULE, "outcome"
        ),
    }
    if copy_stored or (copy_stored is None and not raw.base):
        tables[get_part_name("visits", STORED_PART)] = stored
    out.write_all(tables)
    return validation.rows.select("change_id", "visit_id", outcome)


def merge_visit_changes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge the feed's latest change for each visit and write the new ``visits`` snapshot."""
    raw = RawTables(spark, data_dir)
    out = open_run("merge_visit_changes", raw, _VISIT_CDC_TABLES, out_dir)
    feed = raw["visit_changes"]
    merged = changes.merge_changes(
        raw["visits"], feed, "visit_id", VISITS.values, "recorded_at"
    )
    return out.write("visits", merged).drop("recorded_at")


def visit_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write ``visit_history``: each visit version with the changes that opened and closed it."""
    raw = RawTables(spark, data_dir)
    out = open_run("visit_history", raw, _VISIT_CDC_TABLES, out_dir)
    value_cols = [name for name in VISITS.values if name != "feedback"]
    history = changes.build_version_history(
        raw["visits"], raw["visit_changes"], "visit_id", value_cols
    )
    return out.write("visit_history", history)


def feed_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find change events that indicate an earlier event is missing from the feed."""
    raw = RawTables(spark, data_dir)
    return changes.find_feed_anomalies(raw["visits"], raw["visit_changes"], "visit_id")

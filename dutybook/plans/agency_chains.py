"""Multi-step cleaning agency pipelines that build on the output of earlier jobs."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dutybook.catalog import HOMES, OWNERS, VISITS, WORKERS
from dutybook.defaults import AS_OF, ATTENDANCE_THRESHOLD, YEAR
from dutybook.functions.attendance import is_below_threshold
from dutybook.operators import changes, loading
from dutybook.operators.agency import attendance
from dutybook.operators.numbering import get_next_id
from dutybook.operators.spec import TableSpec
from dutybook.plans import agency, scheduling
from dutybook.plans.loader import Loader, split_accepted_rejected
from dutybook.plans.run import open_run
from dutybook.sources.raw import RawTables, filter_members_by_kind
from dutybook.sources.scratch import stage
from dutybook.sources.sinks import (
    STORED_PART,
    OutputFolder,
    get_part_name,
    run_in_parallel,
)

# (table spec, source table, member kind) entries, grouped in dependency order with parents first.
_LOAD_STAGES = (
    ((WORKERS, "roster", "worker"), (OWNERS, "roster", "owner")),
    ((HOMES, "homes", None),),
    ((VISITS, "visits", None),),
)


def incremental_agency_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load an initial and an incremental batch, and return the final outcome of every row.

    Rows rejected by the initial load are retried before the ``later_*`` tables, since their parents
    may have arrived late. Stored rows are never overwritten or copied, and rejected rows do not
    reserve a key. ``workers``, ``owners``, ``homes`` and ``visits`` get one part per load.
    ``first_quarantine/*`` holds the initial rejects and ``quarantine/*`` the rows still rejected.
    """
    raw = RawTables(spark, data_dir)
    input_tables = [
        prefix + table
        for prefix in ("", "later_")
        for table in ("roster", "homes", "visits")
    ]
    out = open_run("incremental_agency_load", raw, input_tables, out_dir)

    def read_source(source: str, kind: str | None) -> DataFrame:
        return filter_members_by_kind(raw[source], kind) if kind else raw[source]

    initial_loader = Loader(
        out, get_part_name("{}", STORED_PART), "first_quarantine/{}"
    )
    for load_stage in _LOAD_STAGES:
        initial_loader.load(
            *[(spec, read_source(source, kind)) for spec, source, kind in load_stage]
        )

    parents, outcomes = {}, []

    def load_increment(spec: TableSpec, source: str, kind: str | None) -> None:
        stored = initial_loader.tables[spec.name]
        retried = initial_loader.quarantine[spec.name]
        new_rows = read_source(f"later_{source}", kind)
        inserted, _, incremental_outcomes = out.write_together(
            [
                get_part_name(spec.name, "later"),
                f"quarantine/{spec.name}",
                f"outcomes/{spec.name}",
            ],
            partial(
                _validate_incremental_rows,
                spec,
                source,
                stored,
                retried,
                new_rows,
                parents,
            ),
        )
        parents[spec.name] = stored.union(inserted)
        initial_outcomes = stored.select(F.lit(source), spec.serial, F.lit("accepted"))
        outcomes.append(incremental_outcomes.union(initial_outcomes))

    for load_stage in _LOAD_STAGES:
        run_in_parallel(
            spark, *[partial(load_increment, *table) for table in load_stage]
        )
    return reduce(DataFrame.union, outcomes)


def _validate_incremental_rows(
    spec: TableSpec,
    source: str,
    stored: DataFrame,
    retried: DataFrame,
    later: DataFrame,
    parents: dict[str, DataFrame],
) -> list[DataFrame]:
    """Return the rows to insert, the rows to quarantine, and the outcome of each row."""
    retries = retried.drop(loading.VIOLATED_RULE, loading.VIOLATED_COLUMN)
    incoming = retries.unionByName(later, allowMissingColumns=True)
    # Retried rows have a null offer_id, so they sort before all new rows.
    validation = loading.append_rows(stored, incoming, spec, parents, "offer_id", AS_OF)
    rule = F.col(loading.VIOLATED_RULE)
    is_retry = F.isnull("offer_id")
    outcome = (
        F.when(rule.isNull(), F.when(is_retry, "readmitted").otherwise("accepted"))
        .when(rule.isin([key.rule for key in spec.foreign_keys]), "no_parent")
        .when(rule.isin(loading.DUPLICATE_KEY, loading.DUPLICATE_VALUE), "repeated_key")
        .otherwise("bad_value")
    )
    outcomes = validation.rows.select(
        F.when(is_retry, source).otherwise(f"later_{source}").alias("source_table"),
        F.coalesce("offer_id", spec.serial).alias("row_id"),
        outcome.alias("outcome"),
    )
    return [*split_accepted_rejected(validation), outcomes]


def agency_year_end(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    year: int = YEAR,
    threshold: int = ATTENDANCE_THRESHOLD,
) -> DataFrame:
    """Run the four-step year-end pipeline and return per-worker totals.

    Each step reads the previous step's output. ``loaded`` is the validated load. ``merged`` applies
    the changes that pass load validation. ``purged`` removes workers below ``threshold`` in
    ``year`` but retains their visits. ``booked`` processes the scheduling requests for the
    remaining workers and holds the final visits.
    """
    raw = RawTables(spark, data_dir)
    out = OutputFolder(
        spark, out_dir, "agency_year_end", year=year, threshold=threshold
    )
    loaded_dir, merged_dir, purged_dir, booked_dir = map(
        out.path_of, ("loaded", "merged", "purged", "booked")
    )

    outcomes = agency.agency_load(spark, data_dir, loaded_dir)
    loaded_tables = RawTables(spark, loaded_dir)
    _merge_valid_changes(loaded_tables, merged_dir)
    rates = _remove_low_attendance_workers(
        RawTables(spark, merged_dir), purged_dir, year, threshold
    )
    # Never reuse the IDs of rejected or deleted visits. Deleted IDs come from the change feed.
    rejected = outcomes.filter("source_table = 'visits' AND NOT accepted")
    known_ids = rates.select("highest_id").union(rejected.select("row_id"))
    used_ids = raw["visit_changes"].select("visit_id").union(known_ids)
    bookings = scheduling.book_recurring_visits(
        spark,
        purged_dir,
        booked_dir,
        copy_stored=True,
        first_visit_id=get_next_id(used_ids, "visit_id"),
    )

    visit_counts = [
        loaded_tables["visits"]
        .groupBy("worker_id")
        .agg(F.count("*").alias("loaded_visits")),
        bookings.groupBy("worker_id").agg(F.count("*").alias("booked_visits")),
    ]
    totals = rates
    for counts in visit_counts:
        totals = totals.join(counts, "worker_id", "left")
    is_removed = is_below_threshold(threshold).alias("removed")
    return totals.fillna(0).select(
        "worker_id",
        "loaded_visits",
        "merged_visits",
        *attendance.COUNT_COLUMNS,
        is_removed,
        "booked_visits",
    )


def _merge_valid_changes(raw: RawTables, out_dir: str) -> None:
    """Merge valid changes into a new ``visits`` snapshot and write the rest to ``quarantine``."""
    out = open_run(
        "valid_changes", raw, ["visits", "visit_changes", "roster", "homes"], out_dir
    )

    def build_outputs() -> list[DataFrame]:
        stored, feed = raw["visits"], raw["visit_changes"]
        parents = {"workers": raw.members("worker"), "homes": raw["homes"]}
        validation = loading.validate_values(
            feed.filter(~changes.is_delete()), VISITS, parents
        )
        valid_upserts = validation.rows.filter(F.isnull(loading.VIOLATED_RULE)).select(
            *feed.columns
        )
        valid_changes = valid_upserts.union(feed.filter(changes.is_delete()))
        merged = changes.merge_changes(
            stored, valid_changes, "visit_id", VISITS.values, "recorded_at"
        )
        return [merged, validation.rejected.distinct()]

    out.write_together(["visits", "quarantine"], build_outputs)


def _remove_low_attendance_workers(
    raw: RawTables, out_dir: str, year: int, threshold: int
) -> DataFrame:
    """Write the remaining ``workers`` and the ``removals``, and return every worker's attendance.

    Each worker's ``merged_visits`` and ``highest_id`` are computed in the same scan of the visits.
    """
    out = open_run(
        "removals", raw, ["roster", "visits"], out_dir, year=year, threshold=threshold
    )
    workers = raw.members("worker").select(*WORKERS.columns)
    extra_aggs = [
        F.count("*").alias("merged_visits"),
        F.max("visit_id").alias("highest_id"),
    ]
    rates = stage(attendance.attendance_rate(workers, raw["visits"], year, *extra_aggs))
    has_low_attendance = is_below_threshold(threshold)
    out.write(
        "removals",
        rates.filter(has_low_attendance).drop("tax_id", "merged_visits", "highest_id"),
    )
    out.write("workers", rates.filter(~has_low_attendance).select(*WORKERS.columns))
    return rates

"""Tests for loads, appends, updates and deletes. All names and tax IDs are synthetic."""

import re
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from dutybook.catalog import AUTHORSHIP, POSTS, SHIFTS, VISITS, WORKERS
from dutybook.operators import changes, loading, mutation
from dutybook.operators.spec import RuleViolation
from dutybook.plans.agency import agency_load
from tests.support import (
    collect_multiset,
    create_df,
    collect_tuples,
    get_physical_plan,
    write_tables,
)

NOW = datetime(2024, 5, 1, 9)
INPUT_SCHEMA = "turn int, full_name string, tax_id string"


@pytest.fixture
def workers(spark):
    return create_df(spark, WORKERS.schema, [(1, "Ada", "001"), (7, "Bo", "002")])


def test_defaults_fill_missing_columns_and_preserve_explicit_nulls(spark):
    missing_columns_df = create_df(spark, "post_id bigint, title string", [(1, "a")])
    filled_df = loading.apply_defaults(missing_columns_df, POSTS, NOW)
    assert collect_tuples(filled_df, "published_at", "is_shared", "body") == [
        (NOW, False, None)
    ]

    explicit_nulls_df = create_df(spark, "shifts", [(1, 1, None, None)])
    assert collect_tuples(loading.apply_defaults(explicit_nulls_df, SHIFTS, NOW)) == [
        (1, 1, None, None)
    ]


def test_rejected_rows_consume_ids_but_do_not_reserve_unique_values(spark, workers):
    new_rows = [
        (1, "Cy", "002  "),
        (2, None, "003"),
        (3, "Di", "003 "),
        (4, "Ed", "003"),
    ]
    result = loading.append_rows(
        workers, create_df(spark, INPUT_SCHEMA, new_rows), WORKERS, {}, "turn", NOW
    )
    assert collect_tuples(result.accepted) == [(10, "Di", "003")]
    assert collect_multiset(
        result.rejected, "worker_id", "broken_rule", "broken_column"
    ) == collect_multiset(
        [
            (8, "repeated_value", "tax_id"),
            (9, "not_null", "full_name"),
            (11, "repeated_value", "tax_id"),
        ]
    )


@pytest.mark.usefixtures("as_on_a_cluster")
def test_append_handles_null_and_duplicate_keys_in_source_and_target(spark):
    existing_rows = [
        (1, "Ada", "1"),
        (1, "Ada", "1"),
        (None, "Bo", "2"),
        (3, "Cy", None),
    ]
    expected = [
        (None, 1, "7", "repeated_key"),
        (None, 4, "2 ", "repeated_value"),
        (1, 4, "7", None),
        (1, 4, "7", "repeated_key"),
        (2, None, "8", "not_null"),
        (3, 5, None, "not_null"),
        (4, 3, "8", "repeated_key"),
        (5, 5, "8", None),
    ]
    schema = "place int, worker_id bigint, tax_id string, full_name string"
    source_df = create_df(spark, schema, [(*row[:3], "Di") for row in expected])
    target_df = create_df(spark, WORKERS.schema, existing_rows)
    validated_df = loading.append_rows(
        target_df, source_df, WORKERS, {}, "place", NOW
    ).rows
    assert collect_multiset(
        validated_df, "place", "worker_id", "tax_id", "broken_rule"
    ) == collect_multiset(expected)
    assert loading.append_rows(
        target_df, source_df.limit(0), WORKERS, {}, "place", NOW
    ).rows.isEmpty()


def test_load_quarantines_duplicate_ids_without_data_loss(spark, tmp_path):
    expected = [
        (1, None, "not_null"),
        (1, "Ada", None),
        (2, "Bo", None),
        (2, "Cy", "repeated_key"),
    ]
    expected += [(3, "Di", None), (3, "Di", "repeated_key"), (4, "Cy", None)]
    expected += [(None, "Ed", "not_null")]
    roster = [
        (worker_id, "worker", name, None, name or "0")
        for worker_id, name, _ in expected
    ]
    agency_load(spark, write_tables(tmp_path, {"roster": roster}), tmp_path / "out")
    accepted_df = spark.read.parquet(f"{tmp_path}/out/workers")
    rejected_df = spark.read.parquet(f"{tmp_path}/out/quarantine/workers")
    combined_df = accepted_df.unionByName(rejected_df, allowMissingColumns=True)
    assert collect_multiset(
        combined_df, "worker_id", "full_name", "broken_rule"
    ) == collect_multiset(expected)


@pytest.mark.usefixtures("as_on_a_cluster")
def test_load_shuffles_free_text_only_once(spark, awkward_dir, monkeypatch):
    plans, write_parquet = [], DataFrameWriter.parquet

    def capture_plan_and_write(writer: DataFrameWriter, path: str) -> None:
        plans.append(get_physical_plan(writer._df))
        write_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    agency_load(spark, awkward_dir)
    assert len(re.findall(r"\) Exchange\nInput .*feedback", "".join(plans))) == 1


def test_append_in_raise_mode_fails_on_single_invalid_row(spark, workers):
    valid_row = (1, "Cy", "003")
    invalid_row = (2, "Di", "1" * 12)

    def append(*rows):
        source_df = create_df(spark, INPUT_SCHEMA, rows)
        return loading.append_rows(
            workers, source_df, WORKERS, {}, "turn", NOW, on_error="raise"
        )

    assert append(valid_row).accepted.count() == 1
    with pytest.raises(RuleViolation, match="turn 2 breaks too_long in tax_id"):
        append(valid_row, invalid_row)


def test_strings_are_cast_for_validation_and_quarantined_unchanged(spark, workers):
    string_schema = ", ".join(f"{name} string" for name in VISITS.columns)
    rows = [
        ("1", " 7", "1", "2024-02-29", "true", None, "12.50"),
        ("2", "7", "1", "2023-02-29", "true", None, "12.50"),
        ("3", "7", "1", "2024-02-29", "true", None, "-0.5"),
        ("4", "8", "1", "2024-02-29", "false", None, "0"),
    ]
    parents = {"workers": workers, "homes": create_df(spark, "home_id bigint", [(1,)])}
    result = loading.validate_table(
        create_df(spark, string_schema, rows), VISITS, parents
    )
    assert collect_tuples(result.accepted) == [
        (1, 7, 1, date(2024, 2, 29), True, None, Decimal("12.5"))
    ]
    assert collect_multiset(
        result.rejected, "visit_id", "visit_date", "broken_rule"
    ) == collect_multiset(
        [
            ("2", "2023-02-29", "bad_type"),
            ("3", "2024-02-29", "paid_range"),
            ("4", "2024-02-29", "unknown_worker"),
        ]
    )


def test_authorship_validation_reports_violated_rule_per_row(spark):
    parents = {
        "people": create_df(
            spark, "person_id bigint, kind string", [(1, "A "), (2, "L")]
        ),
        "posts": create_df(
            spark, "post_id bigint, is_shared boolean", [(1, True), (2, False)]
        ),
    }
    expected = [
        (1, 1, None),
        (1, 1, "repeated_key"),
        (1, 1, "repeated_key"),
        (1, None, "not_null"),
        (2, 1, "not_author"),
        (2, 1, "not_author"),
        (3, 1, "unknown_person"),
        (1, 2, "not_shared"),
        (1, 3, "unknown_post"),
    ]
    authorship_df = create_df(spark, "authorship", [row[:2] for row in expected])
    validated_df = loading.validate_table(authorship_df, AUTHORSHIP, parents).rows
    assert collect_multiset(
        validated_df, "person_id", "post_id", "broken_rule"
    ) == collect_multiset(expected)


def test_update_reads_original_values_and_skips_null_conditions(spark):
    target_df = create_df(
        spark,
        "id int, a int, b int",
        [(1, 1, 2), (1, None, 3), (2, 1, 2), (None, 1, 2)],
    )
    keys_df = create_df(spark, "id int", [(1,), (1,), (None,)])
    swapped_df = mutation.update_rows(
        target_df, keys_df, F.col("a") > 0, {"a": F.col("b"), "b": F.col("a")}
    )
    assert collect_multiset(swapped_df) == collect_multiset(
        [(1, 2, 1, True), (1, None, 3, False), (2, 1, 2, False), (None, 1, 2, False)]
    )


def test_delete_does_not_cascade(spark, workers):
    worker_ids_df = workers.select("worker_id")
    visits_df = create_df(spark, "worker_id bigint", [(1,), (1,), (None,)])
    outcomes_df = mutation.delete_rows(workers, worker_ids_df, [visits_df])
    assert collect_multiset(
        outcomes_df, "worker_id", "child_rows", "outcome"
    ) == collect_multiset([(1, 2, "blocked"), (7, 0, "deleted")])
    with pytest.raises(RuleViolation, match="'worker_id': 1"):
        mutation.delete_rows(workers, worker_ids_df, [visits_df], on_error="raise")


def test_merge_changes_is_idempotent(spark, awkward):
    changes_df = create_df(spark, "visit_changes", awkward["visit_changes"])
    target_df = create_df(spark, "visits", awkward["visits"])
    merged_df = changes.merge_changes(target_df, changes_df, "visit_id", VISITS.values)
    assert collect_multiset(
        changes.merge_changes(merged_df, changes_df, "visit_id", VISITS.values)
    ) == collect_multiset(merged_df)

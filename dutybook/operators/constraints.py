"""Generic integrity checks. Each check returns the rows that violate its constraint."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dutybook.functions.text import stored_length
from dutybook.operators.grouping import find_duplicate_values
from dutybook.operators.skew import join_skewed
from dutybook.operators.spec import Field


def too_long(field: Field) -> Column:
    """Return whether a string exceeds the field's maximum length."""
    return stored_length(field.name) > field.max_length


def is_disallowed_value(field: Field) -> Column:
    """Return whether a value is not one of the field's allowed values."""
    return ~field.compared().isin(*field.allowed)


def overflows_type(field: Field, source_type: str) -> Column:
    """Return whether a non-null value becomes null when cast to the field's type."""
    return F.col(field.name).isNotNull() & field.coerced(source_type).isNull()


def check_not_null(
    df: DataFrame,
    columns: Sequence[str],
    required_when: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Return one row per null value in ``columns``, with the column name in ``col_name``.

    ``required_when`` optionally maps a column to the condition under which it is required.
    """
    required = {name: F.lit(True) for name in columns} | dict(required_when or {})
    checks = [
        (F.col(name).isNull() & required[name], F.struct(F.lit(name).alias("col_name")))
        for name in columns
    ]
    return _explode_violations(df, checks)


def check_type_bounds(df: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Return one row per length or overflow violation, with ``col_name, rule_name, text_length``."""

    def build_violation(field: Field, rule: str, length: Column) -> Column:
        return F.struct(
            F.lit(field.name).alias("col_name"),
            F.lit(rule).alias("rule_name"),
            length.cast("int").alias("text_length"),
        )

    source_types = dict(df.dtypes)
    checks = []
    for field in fields:
        source_type = source_types[field.name]
        if field.max_length is not None:
            length = stored_length(field.name)
            checks.append((too_long(field), build_violation(field, "too_long", length)))
        elif source_type not in (field.type, "string"):
            checks.append(
                (
                    overflows_type(field, source_type),
                    build_violation(field, "overflow", F.lit(None)),
                )
            )
    return _explode_violations(df, checks)


def check_primary_key(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return all rows with a null key column or a duplicate key, distinguished by ``rule_name``."""
    has_null_key = reduce(or_, [F.col(name).isNull() for name in key_cols])
    non_null_rows = df.filter(~has_null_key)
    duplicate_keys = (
        non_null_rows.groupBy(*key_cols)
        .agg(F.count("*").alias("_rows"))
        .filter("_rows > 1")
    )
    duplicate_rows = join_skewed(non_null_rows, duplicate_keys, key_cols, "left_semi")
    null_key_rows = df.filter(has_null_key).withColumn("rule_name", F.lit("null_key"))
    return null_key_rows.unionByName(
        duplicate_rows.withColumn("rule_name", F.lit("repeated_key"))
    )


def check_unique(df: DataFrame, fields: Sequence[Field], id_col: str) -> DataFrame:
    """Return rows that duplicate the ``fields`` of a row with a lower id, added as ``first_row_id``.

    Nulls are never treated as duplicates.
    """
    comparison_cols = {f"_{field.name}": field.compared() for field in fields}
    duplicates = find_duplicate_values(
        df.withColumns(comparison_cols), list(comparison_cols), id_col
    )
    violations = duplicates.filter(F.col(id_col) != F.col("first_row_id"))
    return violations.select(*df.columns, "first_row_id")


def check_foreign_key(
    df: DataFrame, column: str, parent: DataFrame, parent_column: str | None = None
) -> DataFrame:
    """Return rows whose non-null ``column`` has no match in ``parent``."""
    parent_ids = parent.select(F.col(parent_column or column).alias(column))
    return join_skewed(
        df.filter(F.col(column).isNotNull()), parent_ids, column, "left_anti"
    )


def check_allowed_values(df: DataFrame, field: Field) -> DataFrame:
    """Return rows whose value is not one of the field's allowed values. Nulls pass the check."""
    return df.filter(is_disallowed_value(field))


def check_row_rule(df: DataFrame, condition: Column) -> DataFrame:
    """Return rows for which ``condition`` is false. A null condition passes the check."""
    return df.filter(~condition)


def _explode_violations(
    df: DataFrame, checks: list[tuple[Column, Column]]
) -> DataFrame:
    """Evaluate ``(condition, detail)`` checks in one scan and return one row per violation."""
    invalid_rows = df.filter(reduce(or_, [condition for condition, _ in checks]))
    details = F.explode(
        F.array(*[F.when(condition, detail) for condition, detail in checks])
    )
    exploded = invalid_rows.withColumn("_finding", details).filter(
        "_finding IS NOT NULL"
    )
    return exploded.select(*df.columns, "_finding.*")

"""Load incoming rows into a declared table: defaults, ids, constraint validation and casting."""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import partial, reduce
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dutybook.operators.constraints import overflows_type, is_disallowed_value, too_long
from dutybook.operators.numbering import assign_ids, get_next_id
from dutybook.operators.skew import join_skewed, look_up
from dutybook.operators.spec import ForeignKey, RuleViolation, TableSpec
from dutybook.operators.turns import allocate_slots_in_order
from dutybook.sources.scratch import stage

# Optional input column listing the columns that each insert omitted.
OMITTED_COLUMNS = "left_out"
# Columns added by validation; both are null for accepted rows.
VIOLATED_RULE = "broken_rule"
VIOLATED_COLUMN = "broken_column"
# Rule names for primary key and unique constraint violations.
DUPLICATE_KEY = "repeated_key"
DUPLICATE_VALUE = "repeated_value"

_ROW = "_row"


@dataclass(frozen=True)
class ValidationResult:
    """All input rows, unchanged, each annotated with the first rule it violated."""

    spec: TableSpec
    rows: DataFrame

    @property
    def accepted(self) -> DataFrame:
        """The valid rows, cast to the table's schema."""
        passthrough_cols = [
            name for name in self.spec.carried if name in self.rows.columns
        ]
        return cast_to_schema(
            self.rows.filter(F.col(VIOLATED_RULE).isNull()),
            self.spec,
            *passthrough_cols,
        )

    @property
    def rejected(self) -> DataFrame:
        """The invalid rows, with their original values."""
        return self.rows.filter(F.col(VIOLATED_RULE).isNotNull())


class _Rule(NamedTuple):
    name: str
    column: str
    broken: Column


def is_omitted(column: str) -> Column:
    """Return whether the row's insert omitted ``column``."""
    return F.coalesce(F.array_contains(OMITTED_COLUMNS, column), F.lit(False))


def apply_defaults(df: DataFrame, spec: TableSpec, as_of: datetime) -> DataFrame:
    """Fill omitted columns with their default, or null if they have none. Keep explicit nulls.

    A column is omitted if it is missing from ``df``, or in rows whose ``left_out`` lists it.
    """
    filled_cols = {}
    for field in spec.fields:
        default = (field.default(as_of) if field.default else F.lit(None)).cast(
            field.type
        )
        if field.name not in df.columns:
            filled_cols[field.name] = default
        elif field.default and OMITTED_COLUMNS in df.columns:
            value = F.col(field.name)
            filled_cols[field.name] = F.when(is_omitted(field.name), default).otherwise(
                value
            )
    return df.withColumns(filled_cols)


def load_table(df: DataFrame, spec: TableSpec, *extra_cols: Column) -> DataFrame:
    """Select the declared columns by name and cast them to their types, without other validation.

    Values that fail the cast become null, and their columns are listed in ``failed_columns``.
    ``extra_cols`` are evaluated against the original values and appended.
    """
    dtypes = dict(df.dtypes)
    cast_cols = [
        field.coerced(dtypes[field.name]).alias(field.name) for field in spec.fields
    ]
    cast_failures = [
        F.when(overflows_type(field, dtypes[field.name]), F.lit(field.name)).otherwise(
            ""
        )
        for field in spec.fields
        if dtypes[field.name] != field.type
    ]
    failed_columns = F.array_remove(F.array(F.lit(""), *cast_failures), "")
    return df.select(*cast_cols, *extra_cols, failed_columns.alias("failed_columns"))


def cast_to_schema(df: DataFrame, spec: TableSpec, *extra_cols: str) -> DataFrame:
    """Cast valid rows to their declared types and trim the padding from fixed-width text."""
    dtypes = dict(df.dtypes)
    cast_cols = [
        field.stored(dtypes[field.name]).alias(field.name) for field in spec.fields
    ]
    return df.select(*cast_cols, *extra_cols)


def validate_table(
    df: DataFrame, spec: TableSpec, parents: Mapping[str, DataFrame] | None = None
) -> ValidationResult:
    """Validate a table's initial load as if its rows were inserted one at a time.

    Rows are ordered by serial id, with ties broken by storage order. ``parents`` maps names to the
    tables referenced by foreign keys. Uniqueness is checked last, so a row that violates another
    rule does not reserve its keys.
    """
    return _enforce_unique_keys(_apply_row_rules(df, spec, parents or {}), spec)


def validate_values(
    df: DataFrame, spec: TableSpec, parents: Mapping[str, DataFrame]
) -> ValidationResult:
    """Validate row-level rules and foreign keys to ``parents``, without checking uniqueness."""
    return ValidationResult(spec, stage(_apply_row_rules(df, spec, parents)))


def append_rows(
    target_df: DataFrame,
    new_df: DataFrame,
    spec: TableSpec,
    parents: Mapping[str, DataFrame],
    order_by: str,
    as_of: datetime,
    on_error: Literal["quarantine", "raise"] = "quarantine",
) -> ValidationResult:
    """Validate ``new_df`` for appending to ``target_df``; the caller writes the accepted rows.

    ``order_by`` sets the insert order, with nulls first and ties broken by serial id. If the serial
    column is missing, rows get the next available ids, and rejected rows still consume theirs. With
    ``on_error="raise"``, any invalid row fails the whole batch.
    """
    if spec.serial and spec.serial not in new_df.columns:
        new_df = assign_ids(
            new_df, [order_by], spec.serial, start=get_next_id(target_df, spec.serial)
        )
    checked_df = _apply_row_rules(apply_defaults(new_df, spec, as_of), spec, parents)
    result = _enforce_unique_keys(checked_df, spec, [order_by], target_df)
    if on_error == "raise" and (
        invalid_row := result.rejected.orderBy(order_by).first()
    ):
        raise RuleViolation(
            f"{spec.name}: {order_by} {invalid_row[order_by]} breaks {invalid_row[VIOLATED_RULE]} "
            f"in {invalid_row[VIOLATED_COLUMN]}"
        )
    return result


def validate_statements(result: ValidationResult, statement_col: str) -> DataFrame:
    """Summarize each multi-row insert, where any invalid row rejects the whole statement.

    Reports the first invalid row per ``statement_col`` value and the rule it violated.
    """
    invalid_id = F.when(F.col(VIOLATED_RULE).isNotNull(), F.col(result.spec.serial))
    rule_counts = result.rows.groupBy(
        statement_col, VIOLATED_RULE, VIOLATED_COLUMN
    ).agg(
        F.count("*").alias("offered"),
        F.count(invalid_id).alias("bad"),
        F.min(invalid_id).alias("bad_id"),
    )
    statements = rule_counts.groupBy(statement_col).agg(
        F.sum("offered").alias("offered_rows"),
        F.sum("bad").alias("bad_rows"),
        F.min("bad_id").alias("first_bad_id"),
        F.min_by(VIOLATED_RULE, "bad_id").alias(VIOLATED_RULE),
        F.min_by(VIOLATED_COLUMN, "bad_id").alias(VIOLATED_COLUMN),
    )
    appended_count = F.when(F.col("bad_rows") == 0, F.col("offered_rows")).otherwise(0)
    return statements.withColumn("appended_rows", appended_count)


def _apply_row_rules(
    df: DataFrame, spec: TableSpec, parents: Mapping[str, DataFrame]
) -> DataFrame:
    """Apply the rules whose outcome doesn't depend on other rows of the same table."""
    dtypes = dict(df.dtypes)
    # Evaluate rules on parsed values, but keep the raw strings in the output.
    fields_to_parse = [
        field for field in spec.fields if dtypes[field.name] == "string" != field.type
    ]
    raw_cols = {name: name for name in df.columns}
    parsed_df = df
    for field in fields_to_parse:
        raw_cols[field.name] = f"_offered_{field.name}"
        parse_exprs = {
            raw_cols[field.name]: F.col(field.name),
            field.name: field.coerced("string"),
        }
        parsed_df = parsed_df.withColumns(parse_exprs)

    required_cols = [field.name for field in spec.fields if field.required]
    rules = [
        _Rule("not_null", name, F.isnull(raw_cols[name])) for name in required_cols
    ]
    for name in (field.name for field in fields_to_parse):
        rules.append(
            _Rule("bad_type", name, F.isnotnull(raw_cols[name]) & F.isnull(name))
        )
    rules += [
        _Rule(check.rule, check.column, ~F.expr(check.condition))
        for check in spec.checks
    ]
    rules += _build_bounds_rules(spec, dict(parsed_df.dtypes))
    rules += [rule for key in spec.foreign_keys for rule in _build_parent_rules(key)]

    return _join_parents(parsed_df, spec.foreign_keys, parents).select(
        *[F.col(source).alias(name) for name, source in raw_cols.items()],
        F.coalesce(*[F.when(rule.broken, rule.name) for rule in rules]).alias(
            VIOLATED_RULE
        ),
        F.coalesce(*[F.when(rule.broken, rule.column) for rule in rules]).alias(
            VIOLATED_COLUMN
        ),
    )


def _build_bounds_rules(spec: TableSpec, dtypes: dict[str, str]) -> Iterator[_Rule]:
    for field in spec.fields:
        if dtypes[field.name] != field.type:
            yield _Rule(
                "overflow", field.name, overflows_type(field, dtypes[field.name])
            )
        if field.max_length is not None:
            yield _Rule("too_long", field.name, too_long(field))
        if field.allowed:
            yield _Rule("not_allowed", field.name, is_disallowed_value(field))


def _parent_check_column(key: ForeignKey) -> str:
    """Return the name of the parent check result column, which is null if no parent matches."""
    return f"_{key.column}_fits"


def _build_parent_rules(key: ForeignKey) -> Iterator[_Rule]:
    yield _Rule(
        key.rule,
        key.column,
        F.isnotnull(key.column) & F.isnull(_parent_check_column(key)),
    )
    if key.parent_check:
        yield _Rule(
            key.parent_check.rule,
            key.column,
            ~F.col(_parent_check_column(key)).eqNullSafe(True),
        )


def _join_parents(
    df: DataFrame, foreign_keys: Sequence[ForeignKey], parents: Mapping[str, DataFrame]
) -> DataFrame:
    """Add each foreign key's ``_parent_check_column``, shuffling the full rows at most once.

    With multiple foreign keys, the lookups run on the distinct key combinations, which are narrow
    and far fewer than the rows. Only combinations that fail a lookup or check are joined back.
    """

    def join_parent(children: DataFrame, key: ForeignKey) -> DataFrame:
        condition = key.parent_check.condition if key.parent_check else "true"
        passes_check = F.bool_or(F.expr(condition).eqNullSafe(True)).alias(
            _parent_check_column(key)
        )
        return look_up(
            children,
            parents[key.parent].groupBy(key.column).agg(passes_check),
            key.column,
        )

    if len(foreign_keys) < 2:
        return reduce(join_parent, foreign_keys, df)
    key_cols = [key.column for key in foreign_keys]
    check_cols = list(map(_parent_check_column, foreign_keys))
    # Wrap the keys in a struct to make the join null-safe.
    references = F.struct(*key_cols).alias("_references")
    checked_keys = reduce(join_parent, foreign_keys, df.select(*key_cols).distinct())
    any_check_failed = " OR ".join(f"{name} IS NOT TRUE" for name in check_cols)
    failed_keys = checked_keys.filter(any_check_failed).select(
        references, F.struct(*check_cols).alias("_fault")
    )
    joined_df = look_up(df.select("*", references), failed_keys, "_references")
    return joined_df.withColumns(
        {name: F.isnull("_fault") | F.col("_fault")[name] for name in check_cols}
    )


def _enforce_unique_keys(
    checked_df: DataFrame,
    spec: TableSpec,
    order_by: Sequence[str] = (),
    target_df: DataFrame | None = None,
) -> ValidationResult:
    """Reject otherwise valid rows that duplicate a key in ``target_df`` or an earlier accepted row.

    Rows are staged once with unique row ids, which distinguish even exact duplicates. After that,
    only keys are shuffled and only conflicts are joined back. ``target_df`` is scanned only once.
    """
    keys = {DUPLICATE_KEY: spec.primary_key, DUPLICATE_VALUE: spec.unique}
    keys = {rule: key for rule, key in keys.items() if key}
    if not keys:
        return ValidationResult(spec, stage(checked_df))
    indexed_df = stage(checked_df.withColumn(_ROW, F.monotonically_increasing_id()))
    insert_order = F.struct(
        *dict.fromkeys([*order_by, spec.serial or _ROW, _ROW])
    ).alias("turn")
    claims = _build_key_claims(
        indexed_df.filter(F.isnull(VIOLATED_RULE)), spec, keys, insert_order
    )
    if target_df is None:
        key_counts = claims.groupBy("slot.rule", F.xxhash64("slot")).count()
        violated_rules = _collect_rule_names(key_counts.filter("count > 1"))
        duplicate_keys = _get_key_holders(
            claims.filter(F.col("slot.rule").isin(violated_rules))
        ).filter("rivals > 1")
    else:
        # Semi join on the incoming keys so a small append scans the target's keys without a shuffle.
        incoming_keys = claims.select("slot").distinct()
        existing_keys = join_skewed(
            _build_key_claims(target_df, spec, keys), incoming_keys, "slot", "left_semi"
        )
        key_holders = _get_key_holders(
            claims.unionByName(existing_keys, allowMissingColumns=True)
        )
        duplicate_keys = stage(key_holders.filter("rivals > 1"))
        violated_rules = _collect_rule_names(duplicate_keys.select("slot.rule"))
    if not violated_rules:
        return ValidationResult(spec, indexed_df.drop(_ROW))

    conflicts = stage(
        _find_key_conflicts(
            claims.filter(F.col("slot.rule").isin(violated_rules)),
            duplicate_keys,
            len(violated_rules),
        )
    )
    columns_by_rule = F.map_from_arrays(
        F.lit(list(keys)), F.lit(list(map(", ".join, keys.values())))
    )
    violation_cols = {
        VIOLATED_RULE: F.coalesce(VIOLATED_RULE, "_lost"),
        VIOLATED_COLUMN: F.coalesce(VIOLATED_COLUMN, columns_by_rule[F.col("_lost")]),
    }
    validated_df = indexed_df.join(conflicts, _ROW, "left").withColumns(violation_cols)
    return ValidationResult(spec, validated_df.select(*checked_df.columns))


def _build_key_claims(
    df: DataFrame,
    spec: TableSpec,
    keys: Mapping[str, Sequence[str]],
    *extra_cols: Column,
) -> DataFrame:
    """Return one claim per row and fully non-null key, with its rule and values in ``slot``."""
    dtypes = dict(df.dtypes)

    def build_rule_claims(rule: str) -> DataFrame:
        key_exprs = {name: spec[name].stored(dtypes[name]) for name in keys[rule]}
        non_null_df = df.withColumns(key_exprs).dropna(subset=list(key_exprs))
        return non_null_df.select(
            F.struct(F.lit(rule).alias("rule"), *key_exprs).alias("slot"), *extra_cols
        )

    return reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True),
        map(build_rule_claims, keys),
    )


def _collect_rule_names(df: DataFrame) -> list[str]:
    return [rule for (rule,) in df.select("rule").distinct().collect()]


def _get_key_holders(claims: DataFrame) -> DataFrame:
    """Return each key's earliest claim (``holder``), ``is_stored`` and claim count (``rivals``).

    A claim with a null ``turn`` comes from a row already stored in the table.
    """
    return claims.groupBy("slot").agg(
        F.min("turn").alias("holder"),
        F.bool_or(F.isnull("turn")).alias("is_stored"),
        F.count("*").alias("rivals"),
    )


def _find_key_conflicts(
    claims: DataFrame, key_holders: DataFrame, key_count: int
) -> DataFrame:
    """Return rows whose key already exists on insert, with the first violated rule in ``_lost``.

    ``key_holders`` covers the duplicated keys. With one constraint, the earliest row keeps the key.
    With two, a row rejected on one key leaves its other key available to later rows.
    """
    if key_count > 1:
        claims = stage(join_skewed(claims, key_holders, "slot", "left_semi"))
        existing_keys = key_holders.filter("is_stored").select("slot")
        counted_claims = claims.withColumn(
            "wanted", F.count("*").over(Window.partitionBy("turn"))
        )
        accepted_claims = claims.join(
            allocate_slots_in_order(counted_claims, existing_keys, ["slot"]), "turn"
        )
        key_holders = _get_key_holders(
            accepted_claims.unionByName(existing_keys, allowMissingColumns=True)
        )
    conflicts = join_skewed(claims, key_holders, "slot").filter(
        "is_stored OR holder < turn"
    )
    return conflicts.groupBy(F.col("turn")[_ROW].alias(_ROW)).agg(
        F.min("slot.rule").alias("_lost")
    )

"""Table schema and constraint definitions. Parquet enforces no constraints, so the jobs do."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from dutybook.functions.text import parse_integer


class RuleViolation(ValueError):
    """Raised when a row violates a rule and the operator is set to fail the whole batch."""


@dataclass(frozen=True)
class Field:
    """A column definition.

    ``fixed_width`` text is padded at the source, so trailing spaces are ignored. ``default`` takes
    the load timestamp and returns the value to use when the column is omitted.
    """

    name: str
    type: str = "string"
    required: bool = False
    max_length: int | None = None
    fixed_width: bool = False
    allowed: tuple[str, ...] = ()
    default: Callable[[datetime], Column] | None = None

    def compared(self) -> Column:
        """Return the input value for rule comparisons, right-trimmed if it is fixed-width."""
        return F.rtrim(self.name) if self.fixed_width else F.col(self.name)

    def coerced(self, source_type: str) -> Column:
        """Cast the input value to the declared type, returning null if the cast fails."""
        if source_type == "string" and self.type in ("int", "bigint"):
            return parse_integer(F.col(self.name), self.type)
        return F.col(self.name).try_cast(self.type)

    def stored(self, source_type: str) -> Column:
        """Return the value to store: trimmed if fixed-width, else cast to the declared type."""
        return self.compared() if self.fixed_width else self.coerced(source_type)


@dataclass(frozen=True)
class Check:
    """A row-level SQL check constraint. It fails only if the condition is false; null passes."""

    rule: str
    column: str
    condition: str


@dataclass(frozen=True)
class ForeignKey:
    """A column that must be null or match the column of the same name in the ``parent`` table.

    ``parent_check`` is a condition that the parent row must satisfy. Unlike a plain ``Check``, it
    must evaluate to true, so a row without a parent also fails it.
    """

    rule: str
    column: str
    parent: str
    parent_check: Check | None = None


@dataclass(frozen=True)
class TableSpec:
    """A table definition. ``serial`` is its generated id column, which increases in insert order.

    ``carried`` lists passthrough columns, which are not validated but are stored when present.
    """

    name: str
    fields: tuple[Field, ...]
    serial: str | None = None
    primary_key: tuple[str, ...] = ()
    unique: tuple[str, ...] = ()
    checks: tuple[Check, ...] = ()
    foreign_keys: tuple[ForeignKey, ...] = ()
    carried: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        """The column names, in order."""
        return [field.name for field in self.fields]

    @property
    def values(self) -> list[str]:
        """The column names without the serial id."""
        return [name for name in self.columns if name != self.serial]

    @property
    def schema(self) -> str:
        """The schema as a Spark DDL string."""
        return ", ".join(f"{field.name} {field.type}" for field in self.fields)

    def __getitem__(self, name: str) -> Field:
        return self.fields[self.columns.index(name)]

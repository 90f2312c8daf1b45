"""The initial validate-and-load step shared by all three systems."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dutybook.operators.loading import ValidationResult, validate_table
from dutybook.operators.spec import TableSpec
from dutybook.sources.sinks import OutputFolder, run_in_parallel

# Exclude secrets from quarantine tables, which have broad read access.
QUARANTINE_EXCLUDED_COLUMNS = ("passcode",)


class Loader:
    """Writes accepted rows to ``<table>`` and rejected ones to ``quarantine/<table>``.

    Every input row goes to exactly one of the two outputs, whose names can be set as format
    strings. Child rows are validated against accepted parent rows only, so rejections cascade.
    """

    def __init__(
        self, out: OutputFolder, table: str = "{}", quarantine: str = "quarantine/{}"
    ):
        self.out = out
        self._patterns = table, quarantine
        self.tables: dict[str, DataFrame] = {}
        self.quarantine: dict[str, DataFrame] = {}

    def load(self, *sources: tuple[TableSpec, DataFrame]) -> None:
        """Load tables in parallel. Their parent tables must have been loaded by an earlier call."""
        run_in_parallel(
            self.out.spark,
            *[lambda source=source: self._load(*source) for source in sources]
        )

    def _load(self, spec: TableSpec, df: DataFrame) -> None:
        output_names = [pattern.format(spec.name) for pattern in self._patterns]
        outputs = self.out.write_together(
            output_names,
            lambda: split_accepted_rejected(validate_table(df, spec, self.tables)),
        )
        self.tables[spec.name], self.quarantine[spec.name] = outputs

    def outcomes(
        self, spec: TableSpec, source_table: str, *extra_cols: Column
    ) -> DataFrame:
        """Return an ``accepted`` flag for each input row, based on the table's written outputs."""
        id_cols = [
            F.lit(source_table).alias("source_table"),
            F.col(spec.columns[0]).alias("row_id"),
        ]
        outputs = ((self.tables, True), (self.quarantine, False))
        dfs = [
            tables[spec.name].select(
                *id_cols, *extra_cols, F.lit(accepted).alias("accepted")
            )
            for tables, accepted in outputs
        ]
        return reduce(DataFrame.union, dfs)


def split_accepted_rejected(validation: ValidationResult) -> list[DataFrame]:
    """Return the accepted and rejected rows, dropping sensitive columns from the latter."""
    return [validation.accepted, validation.rejected.drop(*QUARANTINE_EXCLUDED_COLUMNS)]

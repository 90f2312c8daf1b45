r"""Lossless reading and writing of delimited text files with a header row.

Fields are tab-separated and escaped as in SQL bulk-copy files: ``\N`` is null, and ``\t``, ``\n``,
``\r``, ``\0`` and ``\\`` encode the corresponding characters. Each record is a single line, so
Spark can split large files, which it can't do with quoted line breaks. Null, the empty string and
the literal "NULL" remain distinct.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DateType, NumericType

NULL = r"\N"
ESCAPES = {"\t": r"\t", "\n": r"\n", "\r": r"\r", "\0": r"\0"}

# Temporarily replaces an escaped backslash while the other escape sequences are decoded.
_BACKSLASH_PLACEHOLDER = r"\B"

_DIALECT = {
    "header": True,
    "sep": "\t",
    "quote": "",
    "escape": "",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_delimited(df: DataFrame, path: str) -> None:
    """Write ``df`` as delimited text files to ``path``, which must not already exist."""
    cols = []
    for field in df.schema:
        text = F.col(field.name).cast("string")
        skip_escaping = isinstance(field.dataType, NumericType | BooleanType | DateType)
        cols.append((text if skip_escaping else _escape(text)).alias(field.name))
    df.select(*cols).write.options(**_DIALECT, nullValue=NULL, emptyValue="").csv(path)


def read_delimited(
    spark: SparkSession, paths: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Read ``columns`` by name as strings from files or directories whose column order may differ.

    A missing column, a row with the wrong field count, or inconsistent headers within a directory
    fail the read instead of misaligning values. Blank lines are skipped, so each record needs at
    least one non-blank field, such as its ID.
    """
    reader = spark.read.options(
        **_DIALECT, inferSchema=False, enforceSchema=False, mode="FAILFAST"
    )
    dfs = [reader.csv(path).select(*columns) for path in paths]
    cols = [_unescape(F.col(name)).alias(name) for name in columns]
    return reduce(DataFrame.unionByName, dfs).select(*cols)


def _escape(text: Column) -> Column:
    return _apply_replacements(text, [("\\", "\\\\"), *ESCAPES.items()])


def _unescape(text: Column) -> Column:
    """Decode a field, restoring the empty strings that Spark's CSV parser reads as null."""
    unescapes = [(escape, character) for character, escape in ESCAPES.items()]
    replacements = [
        ("\\\\", _BACKSLASH_PLACEHOLDER),
        *unescapes,
        (_BACKSLASH_PLACEHOLDER, "\\"),
    ]
    return (
        F.when(text.isNull(), "")
        .when(~text.contains("\\"), text)
        .when(text != NULL, _apply_replacements(text, replacements))
    )


def _apply_replacements(text: Column, replacements: list[tuple[str, str]]) -> Column:
    for old, new in replacements:
        text = F.replace(text, F.lit(old), F.lit(new))
    return text

"""Text expressions. "Space" means U+0020; tabs and other whitespace are ordinary characters."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F


def stored_length(text: Column | str) -> Column:
    """Count the code points subject to a length constraint, which excludes trailing spaces."""
    return F.length(F.rtrim(text))


def normalize_ascii(text: Column | str) -> Column:
    """Trim spaces and lowercase ASCII letters, leaving non-ASCII characters unchanged."""
    # For ASCII-only text, ``lower`` is equivalent and much faster.
    lowercased = F.when(F.octet_length(text) == F.length(text), F.lower(text))
    return F.trim(
        lowercased.otherwise(F.translate(text, ascii_uppercase, ascii_lowercase))
    )


def tidy(text: Column | str) -> Column:
    """Apply ``normalize_ascii``, collapse repeated spaces and replace null with an empty string."""
    collapsed = F.when(
        F.contains(text, F.lit("  ")),
        F.regexp_replace(normalize_ascii(text), " +", " "),
    )
    return F.coalesce(collapsed, normalize_ascii(text), F.lit(""))


def join_fields(separator: str, *fields: str) -> Column:
    """Concatenate fields with ``separator``, treating nulls as empty to preserve positions."""
    return F.concat_ws(separator, *[F.coalesce(field, F.lit("")) for field in fields])


def split_words(text: Column | str) -> Column:
    """Split text in any script into lowercase words."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{M}]+"), 0)


def parse_integer(text: Column, integer_type: str = "int") -> Column:
    """Parse ASCII digits with an optional sign and surrounding spaces; return null if invalid.

    This is stricter than a plain cast, which also accepts tabs and line breaks.
    """
    return F.when(text.rlike(r"\A *[+-]?[0-9]+ *\z"), text.try_cast(integer_type))

"""Normalization of user-entered text and rule-based labeling."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import btrim, expr, lit, lower, nullif, replace, trim

# The code points with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def strip(text: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace; Spark's ``trim`` only removes plain spaces."""
    return btrim(text, lit(WHITE_SPACE))


def empty_to_null(text: Column | str) -> Column:
    """Replace empty strings with null."""
    return nullif(text, lit(""))


def blank_to_null(text: Column | str) -> Column:
    """Trim whitespace and return null if the result is empty."""
    return empty_to_null(strip(text))


def normalize_line_endings(text: Column | str) -> Column:
    """Convert CRLF and CR line endings to LF."""
    return replace(replace(text, lit("\r\n"), lit("\n")), lit("\r"), lit("\n"))


def name_key(text: Column | str) -> Column:
    """Normalize a name for comparison by trimming spaces and lowercasing."""
    return lower(trim(text))


def first_matching_label(
    rules: Mapping[str, str], otherwise: str | None = None
) -> Column:
    """Return the label of the first rule whose SQL condition is true, or ``otherwise`` if none match."""
    when_clauses = " ".join(
        f"WHEN {condition} THEN '{label}'" for label, condition in rules.items()
    )
    fallback = "NULL" if otherwise is None else f"'{otherwise}'"
    return expr(f"CASE {when_clauses} ELSE {fallback} END")

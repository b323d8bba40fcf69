"""Parsers for gym log notation (``60x8, 62.5kg x 6``) and watch workout notation (``41 min, 6,4 km``)."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    expr,
    lit,
    regexp_extract,
    regexp_extract_all,
    replace,
    rlike,
)

from daybook.journal import REST_WORDS, STRENGTH_PATTERN

_TRIMMED_TOKEN = r"(?U)[^,\s](?:[^,]*[^,\s])?"
_SET = r"(?iU)\A(?:[0-9]++(?:\.[0-9]++)?\s*+(?:kg\s*+)?x\s*+)?([0-9]++)\z"
# Every comma delimits a set, so "72,5x4" is parsed as 72 bodyweight reps followed by 4 reps at 5 kg.
# Match such weights at the start of a line, after a comma and whitespace, or after a complete set and its comma.
_COMMA_WEIGHT = r"(?iU)(?:\A|,\s++|x\s*+[0-9]++\s*+,)([0-9]++,[0-9]{1,2})(?=\s*+(?:kg\s*+)?x\s*+[0-9])"

# A comma separates workout parts only if followed by whitespace; otherwise it is a decimal comma.
_PART_START = r"(?:\A|,\s)\s*+"
_AMOUNT = r"[0-9]++(?:[.,][0-9]++)?"
_UNKNOWN_PART = (
    rf"(?iU){_PART_START}(?!(?:{_AMOUNT}\s*+(?:min|km|kcal)\s*+)?(?:,\s|\z))"
)


def extract_set_tokens(value: Column | str) -> Column:
    """Split a gym log line on commas into trimmed, non-empty tokens."""
    return regexp_extract_all(value, lit(_TRIMMED_TOKEN), 0)


def extract_set_reps(token: Column | str) -> Column:
    """Extract a set's rep count as text, or an empty string if the token is invalid."""
    return regexp_extract(token, _SET, 1)


def extract_set_weight(token: Column | str) -> Column:
    """Extract a valid set's weight as text, or an empty string for a bodyweight set (reps only)."""
    return regexp_extract(token, r"\A[0-9.]++(?!\z)", 0)


def extract_decimal_comma_weights(value: Column | str) -> Column:
    """Extract the weights in a gym log line that appear to use a decimal comma."""
    return regexp_extract_all(value, lit(_COMMA_WEIGHT))


def is_readable_workout(value: Column | str) -> Column:
    """Check whether every part of a workout line is an amount with a known unit."""
    return ~rlike(value, lit(_UNKNOWN_PART))


def extract_workout_amount(value: Column | str, unit: str) -> Column:
    """Extract the last amount in ``unit`` from a valid workout line, converting a decimal comma to a point.

    Returns an empty string if there is no match.
    """
    amount = regexp_extract(value, rf"(?isU)\A.*{_PART_START}({_AMOUNT})\s*+{unit}", 1)
    return replace(amount, lit(","), lit("."))


def is_strength_workout(workout: Column | str) -> Column:
    """Check whether a lowercase workout name denotes strength training, which the gym log already covers."""
    return rlike(workout, lit(STRENGTH_PATTERN))


def is_training_session(session: Column) -> Column:
    """Check whether a lowercase plan entry is a training session rather than a rest day."""
    return ~session.isin(*REST_WORDS)


def one_rep_max() -> Column:
    """Estimate the one-rep max from a set's ``weight_kg`` and ``reps`` using the Epley formula."""
    return expr("weight_kg * (1 + reps / 30D)")

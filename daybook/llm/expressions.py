"""Helpers for operators implemented with built-in Spark expressions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, transform


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once per row.

    Spark may inline an expression into a lambda body and re-evaluate it for every array element, which makes
    processing quadratic in the text length. Binding it to a lambda variable avoids this, as those are never inlined.
    """
    return transform(array(value), lambda bound_value: func(bound_value))[0]

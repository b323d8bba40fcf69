"""Data quality checks: define rules, find the rows that violate them, and report results per check.

A *violation* is one failing row or, for a uniqueness check, one value that is duplicated for a person.
It includes ``person_id``, so callers can quarantine the affected people and continue processing the rest.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from daybook import schemas

ERROR = "error"
WARN = "warn"


@dataclass(frozen=True)
class Check:
    """A validation rule for a table. ``fails_when`` is a row-level SQL predicate, or None for uniqueness checks."""

    table: str
    columns: tuple[str, ...]
    kind: str
    fails_when: str | None = None
    severity: str = ERROR

    @property
    def identity(self) -> tuple[str, str, str, str]:
        """The check's ``table_name``, ``column_name``, ``check_kind`` and ``severity``."""
        return self.table, ",".join(self.columns), self.kind, self.severity


def between(table: str, column: str, low: float, high: float) -> Check:
    """Require values to be within an inclusive range. Nulls pass."""
    return Check(table, (column,), "between", f"{column} NOT BETWEEN {low} AND {high}")


def not_null(table: str, column: str, severity: str = ERROR) -> Check:
    """Require a column to be non-null."""
    return Check(table, (column,), "not_null", f"{column} IS NULL", severity)


def accepted_values(
    table: str, column: str, values: Iterable[str], where: str = "true"
) -> Check:
    """Require an exact match with one of ``values`` in rows that satisfy ``where``. Nulls pass."""
    literals = ", ".join(map(_quote_literal, values))
    return Check(
        table,
        (column,),
        "accepted_values",
        f"({where}) AND {column} NOT IN ({literals})",
    )


def unique(table: str, column: str) -> Check:
    """Require values to be unique per person. Nulls are ignored."""
    return Check(table, (column,), "unique")


def unique_combination(table: str, *columns: str) -> Check:
    """Require a composite key to be unique per person. Nulls compare as equal."""
    return Check(table, columns, "unique_combination")


def find_row_violations(
    df: DataFrame, checks: Sequence[Check], keep_columns: Sequence[str]
) -> DataFrame:
    """Return one row per input row and failed row-level check, in a single pass without a shuffle.

    The output has ``keep_columns``, the check's identity and ``bad_value`` as a string. If ``df`` is a union
    of several tables, its ``table_name`` column determines which checks apply to each row.
    """
    conditions = [
        f"({_table_predicate(check, df)} AND {check.fails_when})" for check in checks
    ]
    violation_exprs = ", ".join(
        f"if({condition}, struct({', '.join(_check_identity_exprs(check))}, string({check.columns[0]}) AS bad_value), NULL)"
        for condition, check in zip(conditions, checks, strict=True)
    )
    exploded = df.selectExpr(
        *keep_columns,
        f"explode(if({' OR '.join(conditions)}, array({violation_exprs}), NULL)) AS finding",
    )
    return exploded.filter("finding IS NOT NULL").select(*keep_columns, "finding.*")


def find_duplicate_values(df: DataFrame, check: Check) -> DataFrame:
    """Return each person's duplicate values for a uniqueness check, with their ``occurrences``."""
    null_filter = (
        f"{check.columns[0]} IS NOT NULL" if check.kind == "unique" else "true"
    )
    counts = (
        df.filter(f"{_table_predicate(check, df)} AND {null_filter}")
        .groupBy("person_id", *check.columns)
        .count()
    )
    return counts.filter("count > 1").selectExpr(
        "person_id",
        *check.columns,
        *_check_identity_exprs(check),
        f"concat_ws(',', {', '.join(check.columns)}) AS bad_value",
        "count AS occurrences",
    )


def offences(df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Return the violations of row-level and uniqueness checks, in a schema shared by all tables."""
    results = [
        find_duplicate_values(df, check) for check in checks if check.fails_when is None
    ]
    if row_checks := [check for check in checks if check.fails_when]:
        context_columns = [
            column for column in ("person_id", "date", "file") if column in df.columns
        ]
        results.append(
            find_row_violations(df, row_checks, context_columns).withColumn(
                "occurrences", lit(1)
            )
        )
    return reduce(
        DataFrame.union,
        (schemas.conform(result, schemas.VIOLATIONS) for result in results),
    )


def report(violations: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Return one row per check with its ``failures`` count and ``status`` (``pass`` or the check's severity).

    ``accepted_values`` checks count distinct invalid values; all other checks count every violation.
    """
    all_checks = schemas.create_literal_df(
        violations.sparkSession, (check.identity for check in checks), schemas.CHECK
    )
    is_enum_check = "check_kind = 'accepted_values'"
    failures = f"count(DISTINCT if({is_enum_check}, bad_value, NULL)) + count(if({is_enum_check}, NULL, occurrences))"
    return (
        violations.unionByName(all_checks, allowMissingColumns=True)
        .groupBy(*schemas.CHECK)
        .agg(expr(f"{failures} AS failures"))
        .withColumn("status", expr("if(failures = 0, 'pass', severity)"))
    )


def _table_predicate(check: Check, df: DataFrame) -> str:
    return (
        f"table_name = {_quote_literal(check.table)}"
        if "table_name" in df.columns
        else "true"
    )


def _check_identity_exprs(check: Check) -> list[str]:
    return [
        f"{_quote_literal(value)} AS {column}"
        for column, value in zip(schemas.CHECK, check.identity, strict=True)
    ]


def _quote_literal(text: str) -> str:
    escaped = text.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"

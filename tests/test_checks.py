"""Tests that each type of data quality check detects injected violations without false positives."""

import pytest

from daybook import schemas
from daybook.jobs.build import FailedChecksError, publish_checked
from daybook.operators import checks, expectations, logbook
from tests.support import frame, rows

SCHEMA = {"person_id": "bigint", "score": "int", "code": "string"}
RECORDS = [
    (1, 1, "a"),
    (1, 5, "it's"),
    (2, 1, "a"),
    (2, 0, "c"),
    *[(1, 6, "B"), (1, None, None)] * 2,
]


@pytest.mark.parametrize(
    ("check", "offences", "failures", "status"),
    [
        (
            checks.between("t", "score", 1, 5),
            [(1, "6", 1), (1, "6", 1), (2, "0", 1)],
            3,
            "error",
        ),
        (checks.between("t", "score", 0, 6), [], 0, "pass"),
        (
            checks.not_null("t", "score", checks.WARN),
            [(1, None, 1), (1, None, 1)],
            2,
            "warn",
        ),
        (
            checks.accepted_values("t", "code", ["a", "b", "it's"]),
            [(1, "B", 1), (1, "B", 1), (2, "c", 1)],
            2,
            "error",
        ),
        (checks.unique("t", "score"), [(1, "6", 2)], 1, "error"),
        (
            checks.unique_combination("t", "score", "code"),
            [(1, "", 2), (1, "6,B", 2)],
            2,
            "error",
        ),
    ],
    ids=lambda value: value.kind if isinstance(value, checks.Check) else "",
)
def test_check_reports_expected_violations(spark, check, offences, failures, status):
    violations_df = checks.offences(frame(spark, RECORDS, SCHEMA), [check])
    assert rows(violations_df, "person_id", "bad_value", "occurrences") == offences
    assert rows(checks.report(violations_df, [check])) == [
        (*check.identity, failures, status)
    ]


def test_check_applies_only_to_its_own_table_in_union(spark):
    single_row_df = frame(spark, [(1, 9, None)], SCHEMA)
    union_df = logbook.union_tables({"left": single_row_df, "right": single_row_df})
    violations_df = checks.offences(
        union_df, [checks.not_null("left", "code"), checks.unique("right", "score")]
    )
    assert rows(violations_df, "table_name", "check_kind") == [("left", "not_null")]


def test_defines_32_checks_including_two_warnings():
    severities = [
        check.severity
        for check in {*expectations.STAGED_CHECKS, *expectations.FACT_CHECKS}
    ]
    assert (len(severities), severities.count(checks.WARN)) == (32, 2)


def test_fact_table_failing_checks_is_not_published(spark, warehouse):
    session_df = frame(
        spark,
        [{"person_id": 1, "exercise": "squat", "sets": 3}],
        schemas.EXERCISE_SESSIONS,
    )
    published_rows = rows(publish_checked(warehouse, "exercise_sessions", session_df))
    with pytest.raises(FailedChecksError):
        publish_checked(warehouse, "exercise_sessions", session_df.union(session_df))
    assert rows(warehouse.read("exercise_sessions")) == published_rows

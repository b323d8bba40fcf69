"""Tests for the Bloom filter semi-join that drops non-matching rows before a shuffle."""

import pytest

from daybook.llm.sieve import approximate_semi_join
from tests.support import frame, rows

KEYED_SCHEMA = {"person_id": "bigint", "name": "string"}


@pytest.mark.parametrize(
    "cells, most_others", [(1 << 22, 0), (1000, 1500), (1, 95_000)]
)
def test_no_false_negatives_regardless_of_filter_saturation(spark, cells, most_others):
    filtered_df = approximate_semi_join(
        spark.range(100_000), spark.range(0, 100_000, 20), ["id"], cells
    )
    true_positives, false_positives = filtered_df.selectExpr(
        "count_if(id % 20 = 0)", "count_if(id % 20 != 0)"
    ).first()
    assert filtered_df.columns == ["id"]
    assert true_positives == 5000 and false_positives <= most_others


def test_join_is_null_safe_and_preserves_duplicate_counts(spark):
    input_df = frame(
        spark, [(1, "a"), (1, "a"), (1, "b"), (2, None), (None, None)], KEYED_SCHEMA
    )
    keys_df = frame(spark, [(1, "a"), (1, "a"), (2, None)], KEYED_SCHEMA)
    assert rows(approximate_semi_join(input_df, keys_df, list(KEYED_SCHEMA))) == [
        (1, "a"),
        (1, "a"),
        (2, None),
    ]
    assert (
        rows(approximate_semi_join(input_df, keys_df.limit(0), list(KEYED_SCHEMA)))
        == []
    )

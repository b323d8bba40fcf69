"""Tests for the binned interval operators against brute-force reference implementations."""

import random
from datetime import timedelta

import pytest
from pyspark.sql.functions import col

from daybook.operators import intervals
from tests.support import assert_same_rows, frame, rows

INTERVALS_SCHEMA = dict.fromkeys(("id", "person_id", "start", "end"), "bigint")
BIN_WIDTHS = [timedelta(microseconds=width) for width in (1, 7, 50, 10_000)]


def make_random_intervals(lengths):
    rng = random.Random(1)
    starts = (
        (rng.choice([1, 1, 1, *range(2, 12)]), rng.randrange(-500, 500))
        for _ in range(600)
    )
    return [
        (span_id, person_id, start, start + rng.choice(lengths))
        for span_id, (person_id, start) in enumerate(starts)
    ]


def merge_intervals_brute_force(spans, gap):
    for person_id in {span[1] for span in spans}:
        person_spans = [span for span in spans if span[1] == person_id]
        groups = []
        for ts in sorted(
            {ts for _, _, start, end in person_spans for ts in range(start, end)}
        ):
            if not groups or ts - (groups[-1][-1] + 1) >= gap:
                groups.append([])
            groups[-1].append(ts)
        for group in groups:
            yield person_id, group[0], group[-1] + 1, len(group), sum(
                span[0] for span in person_spans if span[2] in group
            )


@pytest.mark.parametrize("slice_width", BIN_WIDTHS)
def test_merge_spans(spark, slice_width):
    spans = make_random_intervals([1, 2, 3, 5, 8] * 8 + [49, 170])
    merged_df = intervals.merge_spans(
        frame(spark, spans, INTERVALS_SCHEMA),
        timedelta(microseconds=10),
        ["id"],
        slice_width,
    )
    assert_same_rows(rows(merged_df), merge_intervals_brute_force(spans, gap=10))


@pytest.mark.parametrize("slice_width", BIN_WIDTHS)
def test_flag_overlapped(spark, slice_width):
    spans = make_random_intervals([0, 1, 2, 5, 8] * 10 + [170])
    reference_spans = spans[:300]
    candidate_spans = spans[300:]
    expected = [
        (
            span_id,
            any(
                ref[1] == person_id and ref[2] < end and ref[3] > start
                for ref in reference_spans
            ),
        )
        for span_id, person_id, start, end in candidate_spans
    ]
    flagged_df = intervals.flag_overlapped(
        frame(spark, spans, INTERVALS_SCHEMA), col("id") < 300, slice_width
    )
    assert_same_rows(
        rows(flagged_df, "id", "overlapped"),
        expected + [(ref[0], None) for ref in reference_spans],
    )


@pytest.mark.parametrize("unit", [1, 60_000_000])
def test_summarize_points(spark, unit):
    rng = random.Random(2)
    spans = [
        (*span[:2], span[2] * unit, span[3] * unit)
        for span in make_random_intervals([0, 1, 14, 15, 16, 100, 255, 900])
    ]
    spans += [(1000 + person_id, person_id, -(10**17), 10**17) for person_id in (1, 99)]
    points = [
        (
            rng.randrange(1, 6),
            rng.randrange(-500, 500) * unit,
            float(rng.randrange(200)),
        )
        for _ in range(1500)
    ]

    def summarize_span(span):
        values = [
            value
            for person_id, ts, value in points
            if person_id == span[1] and span[2] <= ts <= span[3]
        ]
        return (
            *span,
            len(values),
            sum(values) if values else None,
            max(values, default=None),
        )

    points_df = frame(
        spark, points, {"person_id": "bigint", "at": "bigint", "value": "double"}
    )
    assert_same_rows(
        rows(
            intervals.summarize_points(frame(spark, spans, INTERVALS_SCHEMA), points_df)
        ),
        map(summarize_span, spans),
    )

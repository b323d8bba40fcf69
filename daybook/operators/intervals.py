"""Exact operations on per-person time intervals, without pairwise interval joins.

A *span* has ``person_id``, ``start`` and ``end`` in epoch microseconds. Sorting a person's spans in one
task does not scale under skew, such as a shared account that owns a third of all spans. Rows are therefore
processed per time bin (the ``slice`` column), and only a few rows per bin are combined per person.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    expr,
    greatest,
    least,
    sequence,
    struct,
    when,
)

from daybook.functions.dates import epoch_micros, duration_to_micros, time_bucket_start
from daybook.skew import skew_join

# The maximum bin width in :func:`summarize_points` is 2**32 microseconds, about 72 minutes.
_MAX_BIN_WIDTH_BITS = 32


def span_bounds(start: str = "start_ts", end: str = "end_ts") -> tuple[Column, Column]:
    """Convert two timestamp columns to a span's ``start`` and ``end`` in epoch microseconds."""
    return epoch_micros(start).alias("start"), epoch_micros(end).alias("end")


def merge_spans(
    spans: DataFrame,
    gap: timedelta,
    sum_columns: Sequence[str],
    bin_width: timedelta = timedelta(hours=2),
) -> DataFrame:
    """Transitively merge non-empty spans that overlap or are less than ``gap`` apart.

    Returns each merged span's ``start`` and ``end``, the sums of ``sum_columns``, and ``covered``: the
    duration covered by at least one of its input spans.
    """
    segments = _split_at_bin_boundaries(
        spans, duration_to_micros(bin_width), sum_columns
    )
    merged_per_bin = _merge_within_groups(
        segments, ["person_id", "slice"], duration_to_micros(gap), sum_columns
    )
    return _merge_within_groups(
        merged_per_bin, ["person_id"], duration_to_micros(gap), sum_columns
    )


def flag_overlapped(
    spans: DataFrame, covers: Column, bin_width: timedelta = timedelta(hours=2)
) -> DataFrame:
    """Add ``overlapped``: whether a span overlaps a covering span of the same person.

    Covering spans are those matching ``covers``; their own flag is null. Adjacent spans do not overlap.
    A span is overlapped if and only if the latest end among the covering spans that start before its end
    is after its start, so a running maximum is sufficient.
    """
    event_time = when(covers, col("start") + 1).otherwise(col("end"))
    events = _prepare_for_exchange_reuse(spans).withColumns(
        {
            "at": event_time,
            "slice": time_bucket_start(event_time, duration_to_micros(bin_width)),
            "cover_end": when(covers, col("end")),
        }
    )
    preceding_bins_window = _preceding_rows(
        Window.partitionBy("person_id").orderBy("slice")
    )
    prior_max_ends = (
        events.groupBy("person_id", "slice")
        .agg(F.max("cover_end").alias("cover_end"))
        .select(
            "person_id",
            "slice",
            F.max("cover_end").over(preceding_bins_window).alias("carried_end"),
        )
    )
    running_window = Window.partitionBy("person_id", "slice").orderBy("at")
    max_end = greatest("start", "carried_end", F.max("cover_end").over(running_window))
    return events.join(prior_max_ends, ["person_id", "slice"], "left").select(
        *spans.columns, when(~covers, max_end > col("start")).alias("overlapped")
    )


def summarize_points(spans: DataFrame, points: DataFrame) -> DataFrame:
    """Add the count (``points``), sum (``total``) and maximum (``peak``) of the point values in each span.

    Both bounds are inclusive. ``points`` has ``person_id``, ``at`` and ``value``; the rows of ``spans`` must
    be distinct. Each span is split into bins no wider than itself, so every segment is a prefix or suffix of
    a bin and can be computed from running aggregates. The cost stays linear even when thousands of spans
    share the same points.
    """
    segments = _split_into_bin_prefixes_and_suffixes(
        _clip_to_points(
            _prepare_for_exchange_reuse(spans), _prepare_for_exchange_reuse(points)
        )
    )
    binned_points = _assign_points_to_bins(
        _prepare_for_exchange_reuse(points), segments
    )
    bin_window = Window.partitionBy("person_id", "width", "slice")

    def aggregate_over_segment(aggregate: Column) -> Column:
        suffix_aggregate = aggregate.over(bin_window.orderBy(desc("at")))
        prefix_aggregate = aggregate.over(bin_window.orderBy("at"))
        return when(col("is_ending"), suffix_aggregate).otherwise(prefix_aggregate)

    segment_stats = segments.unionByName(
        binned_points, allowMissingColumns=True
    ).select(
        "span",
        aggregate_over_segment(count("value")).alias("points"),
        aggregate_over_segment(F.sum("value")).alias("total"),
        aggregate_over_segment(F.max("value")).alias("peak"),
    )
    return (
        segment_stats.filter("span IS NOT NULL")
        .groupBy("span")
        .agg(
            F.sum("points").alias("points"),
            F.sum("total").alias("total"),
            F.max("peak").alias("peak"),
        )
        .select("span.*", "points", "total", "peak")
    )


def _prepare_for_exchange_reuse(df: DataFrame) -> DataFrame:
    """Filter out null join keys from a DataFrame that feeds both sides of a join.

    Spark would infer this filter on one side only. Applying it to both keeps their plans identical, so they run once.
    """
    return df.filter("person_id IS NOT NULL")


def _clip_to_points(spans: DataFrame, points: DataFrame) -> DataFrame:
    """Clip each span to the person's first and last point, keeping the original row in ``span``.

    This drops no points and stops an outlier, such as a span starting in 1970, from exploding into too many segments.
    """
    point_bounds = points.groupBy("person_id").agg(
        F.min("at").alias("first_at"), F.max("at").alias("last_at")
    )
    clipped_start = "least(greatest(start, nvl(first_at, end)), end)"
    return skew_join(spans, point_bounds, ["person_id"], "left").select(
        "person_id",
        expr(f"{clipped_start} AS start"),
        expr(f"greatest(least(end, last_at), {clipped_start}) AS end"),
        struct(*spans.columns).alias("span"),
    )


def _split_into_bin_prefixes_and_suffixes(spans: DataFrame) -> DataFrame:
    """Split spans into one segment per bin: the suffix from ``at`` if ``is_ending``, else the prefix up to ``at``."""
    # The largest power of 16 that fits into the span.
    bin_width = expr(
        f"shiftleft(1L, least({_MAX_BIN_WIDTH_BITS}, 4 * (length(hex(end - start + 1)) - 1)))"
    )
    bin_starts = sequence(time_bucket_start(col("start"), col("width")), "end", "width")
    return (
        spans.withColumn("width", bin_width)
        .withColumn("slice", explode(bin_starts))
        .withColumn("is_ending", expr("start > slice"))
        .selectExpr(
            "person_id",
            "width",
            "slice",
            "span",
            "is_ending",
            "if(is_ending, start, end) AS at",
        )
    )


def _assign_points_to_bins(points: DataFrame, segments: DataFrame) -> DataFrame:
    """Assign each point to one bin per width used by nearby segments. Points with no nearby segment are dropped."""
    max_width = 1 << _MAX_BIN_WIDTH_BITS
    bin_widths = segments.select(
        "person_id", time_bucket_start(col("slice"), max_width).alias("around"), "width"
    ).distinct()
    return (
        points.withColumn("around", time_bucket_start(col("at"), max_width))
        .join(bin_widths, ["person_id", "around"])
        .withColumn("slice", time_bucket_start(col("at"), col("width")))
    )


def _preceding_rows(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _split_at_bin_boundaries(
    spans: DataFrame, bin_width: int, sum_columns: Sequence[str]
) -> DataFrame:
    """Split each span into at most three segments: its parts in the first and last bins, and the full bins between.

    Each segment either stays within one bin or fully covers every bin it overlaps, so merged spans from
    different bins can be combined without revisiting the input spans.
    """
    first_boundary = least(
        time_bucket_start(col("start"), bin_width) + bin_width, "end"
    )
    last_boundary = greatest(time_bucket_start(col("end"), bin_width), first_boundary)
    segments = spans.withColumns(
        {"first_border": first_boundary, "last_border": last_boundary}
    ).selectExpr(
        "person_id",
        *sum_columns,
        "stack(3, 1, start, first_border, 0, first_border, last_border, 0, last_border, end) AS (share, start, end)",
    )
    return segments.filter("end > start").select(
        "person_id",
        time_bucket_start(col("start"), bin_width).alias("slice"),
        "start",
        "end",
        expr("end - start AS covered"),
        *(expr(f"share * {column} AS {column}") for column in sum_columns),
    )


def _merge_within_groups(
    spans: DataFrame, group_keys: Sequence[str], gap: int, sum_columns: Sequence[str]
) -> DataFrame:
    window = Window.partitionBy(*group_keys).orderBy("start")
    starts_new_span = expr(f"reach IS NULL OR start - reach >= {gap}")
    added_coverage = expr("greatest(0, least(covered, end - reach))")
    return (
        spans.withColumn("reach", F.max("end").over(_preceding_rows(window)))
        .withColumn("chain", F.sum(starts_new_span.cast("int")).over(window))
        .groupBy(*group_keys, "chain")
        .agg(
            F.min("start").alias("start"),
            F.max("end").alias("end"),
            F.sum(added_coverage).alias("covered"),
            *(F.sum(column).alias(column) for column in sum_columns),
        )
        .select("person_id", "start", "end", "covered", *sum_columns)
    )

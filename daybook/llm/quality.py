"""Quality filtering with two fixed thresholds and a learned, interpretable decision list over text statistics.

Statistics and rules are native row-level Spark expressions, so evaluating a corpus takes one scan and no shuffle.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_remove,
    coalesce,
    col,
    concat_ws,
    get,
    inline_outer,
    least,
    length,
    lit,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from daybook.llm.corpus import sample_labelled_documents, select_texts
from daybook.llm.decision_list import Rule, first_matching_rule, learn_rules
from daybook.llm.expressions import evaluate_once

MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
WINDOW_WORDS = 8

# Ratio features available to rules, as (numerator, denominator). A ratio is 0 when its denominator is 0.
RATIOS = {
    "mean_word_length": ("word_chars", "n_words"),
    "words_per_line": ("n_words", "n_lines"),
    "symbol_share": ("n_symbols", "word_chars"),
    "non_letter_share": ("n_non_letters", "word_chars"),
    "capital_share": ("n_capitals", "word_chars"),
    "distinct_word_share": ("n_distinct_words", "n_words"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "repeat_share": ("n_repeat_words", "n_words"),
}
FEATURES = ("n_words", *RATIOS)

_WHITESPACE_CHARS = r"\x20\x09-\x0D"


def learn_quality_rules(
    docs: DataFrame, labels: DataFrame, max_labelled: int = 20_000
) -> list[Rule]:
    """Learn rejection rules from the statistics of up to ``max_labelled`` documents with a ``quality`` of 0 or 1.

    Returns no rules unless both classes are present, leaving only the fixed thresholds to reject documents.
    """
    sample = with_statistics(
        sample_labelled_documents(docs, labels, "quality", max_labelled)
    )
    features = sample.select(
        xxhash64("doc_id").alias("order"), "label", *FEATURES
    ).distinct()
    matrix = np.array(
        features.orderBy(*features.columns).take(max_labelled), float
    ).reshape(-1, len(features.columns))
    return learn_rules(
        dict(zip(FEATURES, matrix.T[2:], strict=True)), matrix[:, 1] == 0
    )


def evaluate_quality(docs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return each row's ``doc_id``, statistics, ``base_failed`` flag, first rejecting ``rule`` and ``kept`` flag.

    A text fails the fixed thresholds if it is too short or too repetitive. A null or empty text has all counts set to
    0 and fails. Duplicate rows and rows with a null id are evaluated like any other.
    """
    too_repetitive = 100 * col("n_repeat_words") > MAX_REPEATED_PERCENT * col("n_words")
    checks = {
        "base_failed": (col("n_words") < MIN_WORDS) | too_repetitive,
        "rule": first_matching_rule(rules),
    }
    evaluated = with_statistics(select_texts(docs)).withColumns(checks)
    return evaluated.withColumn("kept", ~col("base_failed") & col("rule").isNull())


def with_statistics(texts: DataFrame) -> DataFrame:
    """Replace the non-null ``text`` column with counts and :data:`RATIOS` computed over the whole text.

    Words are split on ASCII whitespace and blank lines are ignored. ``n_dup_lines`` counts lines that duplicate an
    earlier line. ``n_repeat_words`` counts words covered by a repeated eight-word window, including its first
    occurrence.
    """
    text = col("text")
    words = array_remove(split(text, f"[{_WHITESPACE_CHARS}]"), "")
    lines = F.filter(
        split(text, "\n"), lambda line: line.rlike(f"[^{_WHITESPACE_CHARS}]")
    )
    counts = evaluate_once(
        words,
        lambda words_col: evaluate_once(
            lines, lambda lines_col: _compute_text_counts(text, words_col, lines_col)
        ),
    )
    # Expand the struct with a generator so it is computed once, no matter how many fields are used downstream.
    with_counts = texts.select("*", inline_outer(array(counts))).drop("text")
    return with_counts.withColumns(
        {
            name: coalesce(try_divide(*operands), lit(0.0))
            for name, operands in RATIOS.items()
        }
    )


def _compute_text_counts(text: Column, words: Column, lines: Column) -> Column:
    def count_matching_chars(pattern: str) -> Column:
        return length(text) - length(regexp_replace(text, pattern, ""))

    counts = {
        "n_words": size(words),
        "word_chars": length(concat_ws("", words)),
        "n_symbols": count_matching_chars("[#*$%&|<>]+"),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_repeat_words": when(
            size(words) > WINDOW_WORDS,
            evaluate_once(_build_word_windows(words), _count_repeated_words),
        ).otherwise(0),
        "n_lines": size(lines),
        "n_distinct_words": size(array_distinct(words)),
        "n_capitals": count_matching_chars(r"\p{Lu}+"),
        "n_non_letters": count_matching_chars(
            rf"[^{_WHITESPACE_CHARS}\p{{L}}\p{{M}}]+"
        ),
    }
    return struct(*(count.cast("bigint").alias(name) for name, count in counts.items()))


def _build_word_windows(words: Column) -> Column:
    starts = sequence(lit(1), size(words) - WINDOW_WORDS + 1)
    return transform(
        starts, lambda start: concat_ws(" ", F.slice(words, start, WINDOW_WORDS))
    )


def _count_repeated_words(windows: Column) -> Column:
    """Count the words covered by repeated windows, counting overlaps once. Sorting makes duplicates adjacent."""

    def find_repeated_starts(sorted_windows: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            return entry["window"].isin(
                get(sorted_windows, i - 1)["window"],
                get(sorted_windows, i + 1)["window"],
            )

        return sort_array(F.filter(sorted_windows, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        increments = transform(
            starts,
            lambda start, i: least(start - get(starts, i - 1), lit(WINDOW_WORDS)),
        )
        return aggregate(increments, lit(0), lambda acc, x: acc + x)

    indexed = transform(
        windows,
        lambda window, start: struct(window.alias("window"), start.alias("start")),
    )
    has_repeats = size(array_distinct(windows)) < size(windows)
    return when(
        has_repeats,
        evaluate_once(
            evaluate_once(sort_array(indexed), find_repeated_starts),
            count_covered_words,
        ),
    ).otherwise(0)

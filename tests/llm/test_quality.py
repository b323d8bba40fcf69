"""Tests for text quality statistics and learned decision lists."""

import random
import re
from collections import Counter

import numpy as np

from daybook.llm import quality, queries
from daybook.llm.corpus import is_held_out, read_table
from daybook.llm.decision_list import Condition, learn_rules
from tests.llm.support import (
    LABELS_SCHEMA,
    documents,
    get_physical_plan,
    generate_text,
    with_conflicting_columns,
)
from tests.support import get_dataset_dir, frame, rows

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def reference_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\v\f\r")]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    symbol_count = sum(map(text.count, "#*$%&|<>"))
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_counts_match_brute_force(spark):
    rng, fragments = random.Random(1), [
        "a ",
        "a ",
        "a ",
        "b ",
        "a\n",
        "\n",
        "\r\n",
        "\v",
        "\xa0",
        "🙂",
        "#<",
        "\x1c",
    ]
    texts = [
        "".join(rng.choices(fragments[: rng.randint(4, 12)], k=rng.randrange(90)))
        for _ in range(300)
    ]
    texts += [
        None,
        "",
        "a " * 8,
        "a " * 9,
        "x\n" * 60_000,
        f"{generate_text(100_000, 1)} {generate_text(9, 1)}",
    ]
    quality_df = quality.evaluate_quality(
        with_conflicting_columns(documents(spark, texts)), []
    )
    assert rows(quality_df, "doc_id", *COUNT_COLUMNS) == [
        (n, *reference_counts(text or "")) for n, text in enumerate(texts)
    ]


def test_fixed_thresholds_and_rule_precedence(spark):
    rules = [(Condition("capital_share", True, 0.5),)]
    rules.append((Condition("n_words", True, 25), Condition("n_words", False, 30)))
    repeated_text = generate_text(15, 1)
    texts = [
        generate_text(19, 1),
        generate_text(20, 1),
        f"{repeated_text} {generate_text(70, 2)} {repeated_text}",
        f"{repeated_text} {generate_text(69, 2)} {repeated_text}",
    ]
    texts += [
        generate_text(30, 1).upper(),
        generate_text(30, 1),
        *[(None, generate_text(25, 1))] * 2,
    ]
    quality_df = quality.evaluate_quality(documents(spark, texts), rules)
    assert [row[1:] for row in rows(quality_df, "doc_id", "kept", "rule")] == [
        (False, None),
        (True, None),
        (True, None),
        (False, None),
        (False, "capital_share > 0.5"),
        (False, "n_words > 25 AND n_words <= 30"),
        *[(True, None)] * 2,
    ]


def test_sequential_covering_recovers_true_rules_from_noisy_labels():
    rng = np.random.default_rng(1)
    a, b, c, noise = rng.integers(0, 10, (4, 6000)).astype(float)
    labels = ((a > 7) | ((b < 3) & (c > 4))) ^ (rng.random(6000) < 0.03)
    learned_rules = learn_rules(
        {"a": a, "b": b, "c": c, "noise": noise, "constant": 0 * a}, labels
    )
    assert [sorted(map(str, rule)) for rule in learned_rules] == [
        ["a > 7.5"],
        ["b <= 2.5", "c > 4.5"],
    ]


def test_learns_no_rules_from_missing_single_class_or_conflicting_labels(spark):
    docs = documents(spark, [generate_text(n, n) for n in range(30)])
    for label_rows in (
        [],
        [(n, 0, None) for n in range(30)],
        [(n // 2, n % 2, None) for n in range(60)],
    ):
        assert (
            quality.learn_quality_rules(docs, frame(spark, label_rows, LABELS_SCHEMA))
            == []
        )
    assert rows(quality.evaluate_quality(docs.limit(0), [])) == []


def test_filter_plan_has_no_python_udf_or_shuffle_and_splits_text_once(spark):
    docs = read_table(spark, get_dataset_dir("sf0.001"), "documents")
    plan = get_physical_plan(
        quality.evaluate_quality(
            docs, [(Condition("symbol_share", True, 0.1),)]
        ).filter("kept")
    )
    assert not re.search("Python|Arrow|Exchange", plan)
    assert plan.count("array_remove(") == 1


def test_held_out_accuracy(spark):
    held_out_df = (
        queries.quality_verdicts(spark, get_dataset_dir("sf0.01"))
        .filter(is_held_out())
        .filter("NOT base_failed")
    )
    pairs = rows(
        held_out_df.join(
            read_table(spark, get_dataset_dir("sf0.01"), "labels"), "doc_id"
        ),
        "quality",
        "kept",
    )
    assert (0, False) in pairs
    assert sum(label == prediction for label, prediction in pairs) >= 0.97 * len(pairs)

"""Tests for the toxicity grammar and lexicon learning. The insults and threats are synthetic test data."""

import math
import random
from itertools import product

import pytest

from daybook.llm import queries, toxicity
from daybook.llm.corpus import read_table
from daybook.llm.transducers import Transducer
from tests.llm.support import (
    LABELS_SCHEMA,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import get_dataset_dir, frame, rows


def compute_scores(spark, texts, insults=None):
    return [
        score
        for _, score in rows(
            toxicity.score_toxicity(documents(spark, texts), insults), "doc_id", "score"
        )
    ]


def random_transducer(seed):
    rng = random.Random(seed)
    keys = product(range(3), "ab")
    arcs = {
        key: [(rng.randrange(3), rng.choice("ab"), rng.random()) for _ in range(2)]
        for key in keys
    }
    return Transducer.of(
        0, "ab", lambda *key: arcs[key], lambda state: (1, 0, 0.5)[state]
    )


def enumerate_paths(transducer, symbols, state=0):
    if not symbols:
        yield "", transducer.finals[state]
        return
    for next_state, output, weight in transducer.arcs[state][symbols[0]]:
        yield from (
            (output + suffix, weight * suffix_weight)
            for suffix, suffix_weight in enumerate_paths(
                transducer, symbols[1:], next_state
            )
        )


@pytest.mark.parametrize("symbols", ["", "a", "abba", "bbaab"])
def test_composition_matches_applying_transducers_in_sequence(symbols):
    first = random_transducer(1)
    second = random_transducer(2)
    expected = max(
        first_weight * second_weight
        for output, first_weight in enumerate_paths(first, symbols)
        for _, second_weight in enumerate_paths(second, output)
    )
    assert math.isclose(
        first.then(second).best_weight({symbol: 1} for symbol in symbols), expected
    )


def test_score_depends_on_clause_context(spark):
    toxic = [
        "You are an idiot.",
        "What a moron",
        "I'll kill you!",
        "Go kill yourself",
        "It is not late. You idiot",
    ]
    non_toxic = [
        "You are not an idiot.",
        "I don't think you're a stupid moron",
        "I will never hurt you",
        "She said that I was an idiot",
        'The word "moron" is rude',
        "We will kill the process",
        "Falls can hurt you",
        "Die Katze schläft",
    ]
    assert [score >= 0.3 for score in compute_scores(spark, toxic + non_toxic)] == [
        True
    ] * 5 + [False] * 8


def test_target_intensifier_and_second_clause_each_increase_score(spark):
    scores = compute_scores(
        spark, ["an idiot", "you idiot", "you total idiot", "you total idiot. moron"]
    )
    assert scores == pytest.approx([0.6, 0.7125, 0.95, 1 - 0.05 * 0.4])


def test_handles_edge_case_rows(spark):
    input_rows = [
        (1, None),
        (2, ""),
        (3, f"{generate_text(200_000, 1)}. Moron. Idiot"),
        (4, "idiot " * 20_000),
    ]
    input_rows += [(None, "cretin")] * 2
    actual = rows(
        toxicity.score_toxicity(with_conflicting_columns(documents(spark, input_rows)))
    )
    assert actual[:3] == [
        (1, 0, 0, None),
        (2, 0, 0, None),
        (3, pytest.approx(0.84), 2, "moron"),
    ]
    assert [row[:3] for row in actual[3:]] == [
        (4, 0.8, 1),
        *[(None, pytest.approx(0.6), 1)] * 2,
    ]
    assert compute_scores(spark, []) == []


def test_learns_words_and_stems_without_overfitting_to_duplicate_texts(spark):
    non_toxic = [generate_text(30, n) for n in range(300)]
    toxic = [
        f"{generate_text(9, n)} {'grobnik' if n % 2 else 'zwölf' + generate_text(1, n)} {generate_text(9, -n)}"
        for n in range(1000, 1060)
    ]
    toxic += ["an innocent bystander grobnik"] * 30
    label_rows = [(n, None, int(n >= 300)) for n in range(390)] + [
        (0, None, 1),
        (1, None, None),
        (None, None, 1),
    ]
    docs = documents(spark, [*non_toxic, *toxic])
    labels_df = frame(spark, label_rows, LABELS_SCHEMA)

    insults = toxicity.learn_insults(
        with_conflicting_columns(docs), with_conflicting_columns(labels_df)
    )
    scores = compute_scores(
        spark,
        [
            "GROBNIK",
            "zwölfxyz",
            "you are no grobnik",
            "an innocent bystander",
            non_toxic[5],
        ],
        insults,
    )
    assert [score >= 0.3 for score in scores] == [True, True, False, False, False]
    assert toxicity.learn_insults(docs, labels_df.filter("toxic = 0")) == {}
    assert toxicity.learn_insults(docs.limit(0), labels_df) == {}


def test_held_out_precision_and_recall(spark):
    held_out_df = queries.toxicity_scores(spark, get_dataset_dir("sf0.1")).filter(
        "held_out"
    )
    pairs = rows(
        held_out_df.join(
            read_table(spark, get_dataset_dir("sf0.1"), "labels"), "doc_id"
        ),
        "toxic",
        "predicted",
    )
    true_positives, false_negatives, false_positives = map(
        pairs.count, [(1, 1), (1, 0), (0, 1)]
    )
    assert true_positives >= 0.85 * (true_positives + false_negatives)
    assert true_positives >= 0.95 * (true_positives + false_positives)

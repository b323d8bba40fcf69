"""Tests for PII detection and redaction. All names, addresses, numbers and keys are synthetic test data."""

import hashlib
import random
import re
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from daybook.llm import crf, personal_data, queries
from daybook.llm.corpus import read_table
from daybook.llm.personal_data_examples import EXAMPLE_SCHEMA, generate_seed_examples
from tests.llm.support import documents, generate_text, with_conflicting_columns
from tests.support import get_dataset_dir, rows

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


@pytest.fixture(scope="module")
def model(spark):
    return personal_data.learn_personal_data(generate_seed_examples(spark))


def find_regex_spans(text):
    def is_valid(kind, match):
        digits = re.sub(r"\D", "", match)[::-1]
        luhn_sum = sum(
            map(
                int,
                digits[::2] + "".join(str(2 * int(digit)) for digit in digits[1::2]),
            )
        )
        return {
            "email": True,
            "ip": kind == "ip" and max(map(int, match.split("."))) <= 255,
            "card": 13 <= len(digits) <= 19 and luhn_sum % 10 == 0,
            "phone": 9 <= len(digits) <= 15,
        }[kind]

    matches = (
        (kind, match)
        for kind, pattern in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text)
    )
    return [
        (kind, *match.span()) for kind, match in matches if is_valid(kind, match[0])
    ]


def path_scores(emissions, transitions):
    return {
        path: emissions[range(len(path)), path].sum()
        + sum(transitions[pair] for pair in pairwise((0, *path, 0)))
        for path in product(range(3), repeat=len(emissions))
    }


@pytest.mark.parametrize("seed", range(10))
def test_viterbi_and_forward_backward_match_brute_force(seed):
    rng = np.random.default_rng(seed)
    offsets = np.array([0, 5, 5, 6, 12, 15])
    emissions = rng.normal(size=(15, 3))
    transitions = rng.normal(size=(3, 3))
    emissions[rng.random(15) < 0.3, 0] += 8
    best_path = []
    marginals = np.zeros((15, 3))
    transition_counts = np.zeros((3, 3))
    for start, end in (span for span in pairwise(offsets) if span[0] < span[1]):
        scores = path_scores(emissions[start:end], transitions)
        best_path += max(scores, key=scores.get)
        for path, probability in zip(
            scores,
            np.exp([*scores.values()]) / np.exp([*scores.values()]).sum(),
            strict=True,
        ):
            marginals[range(start, end), path] += probability
            np.add.at(transition_counts, ((0, *path), (*path, 0)), probability)

    chain_model = crf.ChainModel(np.zeros(0), transitions)
    assert chain_model.decode(emissions, offsets).tolist() == best_path
    assert all(
        map(
            np.allclose,
            chain_model.expectations(emissions, offsets),
            (marginals, transition_counts),
        )
    )


def test_guarded_patterns_match_reference_patterns(model):
    fragments = [
        *"a.@_-+ (é1",
        "a@b.c",
        "1.2.",
        "255.",
        "256",
        "007.",
        "4111 1111 1111 1111",
        "+44 20 7946",
        "0958",
    ]
    rng = random.Random(1)
    texts = ["".join(rng.choices(fragments, k=rng.randrange(14))) for _ in range(5000)]
    actual = [
        [span for span in spans if span[0] in REFERENCE_PATTERNS]
        for spans in model.spans(pa.array(texts))
    ]
    assert actual == [find_regex_spans(text) for text in texts]
    assert {kind for spans in actual for kind, *_ in spans} == set(REFERENCE_PATTERNS)


def test_held_out_precision_and_recall(spark, model):
    examples = generate_seed_examples(spark, seed=2).toArrow()
    expected = {
        (n, *span.values())
        for n, spans in enumerate(examples["spans"].to_pylist())
        for span in spans
    }
    spans = enumerate(model.spans(examples["text"].combine_chunks()))
    predicted = {
        (n, *span)
        for n, doc_spans in spans
        for span in doc_spans
        if span[0] in model.kinds
    }
    assert len(predicted & expected) >= 0.95 * max(len(predicted), len(expected))


def test_redacts_pii_and_preserves_other_columns(spark, model):
    expected_redactions = {
        "Grüße 🙂 from Dr. Ödön Quillfeather, who lives at 48 Larkspur Road.": (
            "Grüße 🙂 from Dr. [NAME], who lives at [ADDRESS]."
        ),
        "log in with password=9f3kq0zr7t1m and call 555-0142 today": (
            "log in with password=[SECRET] and call [LOCAL_PHONE] today"
        ),
        "root@10.0.0.1 or +1 (212) 555-0100, card 4111-1111-1111-1111": "[EMAIL] or [PHONE], card [CARD]",
    }
    clean_texts = [
        None,
        "",
        "The Old Mill opened in 1897. Version 2.0 was released under the MIT License.",
    ]
    docs = with_conflicting_columns(
        documents(spark, [*expected_redactions, *clean_texts])
    )
    redacted_df = personal_data.redact_personal_data(docs, model)
    assert rows(redacted_df, "doc_id", "text") == list(
        enumerate([*expected_redactions.values(), *clean_texts])
    )
    assert rows(redacted_df.drop("text")) == rows(docs.drop("text"))


def test_handles_edge_case_rows(spark, model):
    long_text = f"{generate_text(150_000, 1)} {'x' * 300_000} {'1' * 100_000}.1.1.1 {'(' * 20_000} and so on "
    input_rows = [
        (1, None),
        (2, ""),
        (3, long_text + "a@b.c"),
        *[(None, "1.2.3.4")] * 2,
    ]
    spans_df = personal_data.find_personal_data(
        with_conflicting_columns(documents(spark, input_rows)), model
    )
    first_span_df = spans_df.select(
        "doc_id", personal_data.format_spans(F.slice("spans", 1, 1))
    )
    assert rows(first_span_df) == [
        (1, ""),
        (2, ""),
        (3, f"email:{len(long_text)}:{len(long_text) + 5}"),
        *[(None, "ip:0:7")] * 2,
    ]
    assert rows(personal_data.find_personal_data(documents(spark, []), model)) == []


@pytest.mark.parametrize("examples", [[], [(None, None), ("plain words", [None])]])
def test_uses_only_regex_patterns_without_labelled_spans(spark, examples):
    untrained_model = personal_data.learn_personal_data(
        spark.createDataFrame(examples, EXAMPLE_SCHEMA)
    )
    assert untrained_model.spans(pa.array(["Mr. Quill, a@b.c"])) == [
        [("email", 11, 16)]
    ]


def test_query_counts_and_hashes_regex_spans_and_ignores_plain_prose(spark):
    texts = dict(
        rows(
            read_table(spark, get_dataset_dir("sf0.01"), "documents"), "doc_id", "text"
        )
    )
    for doc_id, *counts, digest, spans in rows(
        queries.personal_data_spans(spark, get_dataset_dir("sf0.01"))
    ):
        expected = find_regex_spans(text := texts.pop(doc_id))
        serialized_spans = ",".join(":".join(map(str, span)) for span in expected)
        assert counts == [
            [span[0] for span in expected].count(kind) for kind in REFERENCE_PATTERNS
        ]
        assert digest == hashlib.sha256(
            serialized_spans.encode()
        ).hexdigest() and spans.startswith(serialized_spans)
        assert not spans or re.search(r"\d", text)
    assert not texts

"""Test repeated passage removal against a brute-force index of all byte windows."""

import hashlib
import random
import re

import duckdb
import pytest

from daybook.llm import queries, repeats
from daybook.llm.corpus import read_table
from tests.llm.support import (
    documents,
    get_physical_plan,
    generate_text,
    with_conflicting_columns,
)
from tests.support import get_dataset_dir, sort_rows, rows


def brute_force_remove_repeats(input_rows, length=50):
    encoded_docs = [(doc_id, (text or "").encode()) for doc_id, text in input_rows]
    first_doc_by_window = {}
    for doc_id, text in sorted(row for row in encoded_docs if row[0] is not None):
        for start in range(len(text) - length + 1):
            first_doc_by_window.setdefault(text[start : start + length], doc_id)
    for doc_id, text in encoded_docs:
        removal_mask = bytearray(len(text))
        for start in range(len(text) - length + 1):
            if (
                doc_id is not None
                and first_doc_by_window[text[start : start + length]] < doc_id
            ):
                removal_mask[start : start + length] = b"x" * length
        spans = [
            bound
            for match in re.finditer(b"x+", removal_mask)
            for bound in match.span()
        ]
        yield doc_id, len(text), spans, bytes(
            byte
            for byte, is_removed in zip(text, removal_mask, strict=True)
            if not is_removed
        )


def assert_matches_brute_force(spark, input_rows, length=50, **options):
    result_df = repeats.remove_repeats(
        with_conflicting_columns(documents(spark, input_rows)), length, **options
    )
    flattened_df = result_df.selectExpr(
        "doc_id",
        "n_bytes",
        "flatten(transform(removed, r -> array(r.start, r.end)))",
        "kept",
    )
    assert rows(flattened_df) == sort_rows(
        brute_force_remove_repeats(input_rows, length)
    )


@pytest.mark.parametrize(
    ("length", "alphabet"),
    [(50, "ab"), (50, "abcdé🙂 \0"), (10, "abc"), (23, "a\0"), (200, "ab")],
)
def test_matches_brute_force_on_random_shared_substrings(spark, length, alphabet):
    rng = random.Random(length)
    sources = [
        "".join(rng.choices(alphabet, k=12 * length)),
        "a" * 12 * length,
        "abb" * 4 * length,
    ]

    def sample_substring():
        return rng.choices(sources, [6, 1, 1])[0][rng.randrange(10 * length) :][
            : rng.randrange(2 * length)
        ]

    doc_ids = rng.sample(range(-500, 500), 120)
    assert_matches_brute_force(
        spark,
        [
            (doc_id, "".join(sample_substring() for _ in range(rng.randrange(5))))
            for doc_id in doc_ids
        ],
        length,
    )


def test_skewed_passage_is_repartitioned_by_window(spark, monkeypatch):
    skewed_keys = []
    original_fn = repeats._earlier_elsewhere
    monkeypatch.setattr(
        repeats,
        "_earlier_elsewhere",
        lambda *args: skewed_keys.extend(args[-1]) or original_fn(*args),
    )
    input_rows = [
        (
            n * 7919 % 1000,
            f"{generate_text(2, n)} {generate_text(6 + n % 5, 0)} {generate_text(2, -n)}",
        )
        for n in range(900)
    ]
    assert_matches_brute_force(spark, input_rows, shard_bytes=2000)
    assert skewed_keys


def test_handles_edge_case_rows(spark):
    passage = generate_text(30, 1)
    long_text = generate_text(120_000, 2)
    input_rows = [
        (1, None),
        (2, ""),
        (3, passage[:49]),
        (4, passage[:49]),
        (5, passage[:50]),
        (6, passage[:50]),
    ]
    input_rows += [
        (7, passage[60:90]),
        (8, passage[90:120]),
        (9, passage[60:120]),
        (10, generate_text(20, 3) * 3),
    ]
    input_rows += [
        (11, generate_text(20, 4)),
        (11, generate_text(20, 4)),
        (11, passage),
        (None, passage),
        (None, generate_text(20, 5)),
    ]
    input_rows += [
        (12, generate_text(20, 5)),
        (13, long_text + "z" * 300_000),
        (14, long_text[-70:] + "z" * 250_000),
    ]
    assert_matches_brute_force(spark, input_rows)
    assert_matches_brute_force(spark, [])


def test_query_matches_reference_sql(spark):
    with duckdb.connect() as connection:
        connection.read_parquet(
            f"{get_dataset_dir('sf0.01')}/documents.parquet"
        ).create_view("documents")
        expected = connection.sql(queries.REPEATED_PASSAGES_SQL).to_arrow_table()
    actual = queries.repeated_passages(spark, get_dataset_dir("sf0.01")).toArrow()
    assert (actual.column_names, actual.schema.types) == (
        expected.column_names,
        expected.schema.types,
    )
    assert rows(actual) == rows(expected)


def test_query_matches_brute_force_and_reuses_text_shuffle(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    input_rows = rows(
        read_table(spark, get_dataset_dir("sf0.001"), "documents"), "doc_id", "text"
    )
    result_df = queries.repeated_passages(session, get_dataset_dir("sf0.001"))
    assert rows(result_df) == [
        (
            doc_id,
            size,
            size - len(retained_bytes),
            len(spans) // 2,
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for doc_id, size, spans, retained_bytes in brute_force_remove_repeats(
            input_rows
        )
    ]
    assert "ReusedExchange" in get_physical_plan(result_df)

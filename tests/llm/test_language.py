"""Tests for language identification."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import regex

from daybook.llm import language, queries
from daybook.llm.corpus import read_table
from tests.llm.support import documents, with_conflicting_columns, words
from tests.support import get_dataset_dir, rows

SYLLABLES = {"ba": "ba ko mi tu", "zü": "zü schr öl eng", "ру": "ру ска жи вот"}


def generate_language_text(lang, count, seed):
    return " ".join(words(count, seed, SYLLABLES[lang]))


@pytest.fixture(scope="module")
def model(spark):
    training_rows = [
        (seed, generate_language_text(lang, 60, seed), lang)
        for lang in SYLLABLES
        for seed in range(4)
    ]
    invalid_rows = [(7, "ba ko", None), (8, None, "xx"), (None, "1234", "yy")]
    return language.learn_languages(
        with_conflicting_columns(documents(spark, training_rows + invalid_rows))
    )


@pytest.mark.parametrize("ngram", [1, 3, 4])
def test_profile_is_sum_of_products_of_rotated_letter_vectors(ngram):
    space = language.HypervectorSpace(dimensions=200, ngram=ngram)
    texts = ["Abba, abba ABBA; öl!", "жи 7 вот"]
    for text, profile in zip(
        texts, space.profiles(pa.array(texts), np.arange(2)), strict=True
    ):
        letters = regex.sub(r"\P{L}+", " ", f" {text.lower()} ")
        expected = np.zeros(200)
        for gram, count in Counter(
            letters[i : i + ngram] for i in range(len(letters) - ngram + 1)
        ).items():
            vectors = space.letter_vectors(np.array([ord(letter) for letter in gram]))
            ngram_vector = np.prod(
                [
                    np.roll(vector, ngram - 1 - pos)
                    for pos, vector in enumerate(vectors)
                ],
                axis=0,
            )
            expected += count.bit_length() * ngram_vector
        assert profile.tolist() == expected.tolist()


def test_handles_null_duplicate_and_long_documents(spark, model):
    mixed_text = f"{generate_language_text('ba', 20, 9)} {generate_language_text('ру', 200_000, 9)}"
    input_rows = [
        (1, None),
        (2, ""),
        (3, "12 + 3 🙂"),
        (4, generate_language_text("zü", 8, 9).upper()),
        (5, mixed_text),
    ]
    input_rows += [(None, generate_language_text("ba", 8, 9))] * 2
    predictions = rows(
        language.identify_languages(
            with_conflicting_columns(documents(spark, input_rows)), model
        )
    )
    assert model.languages == ("ba", "zü", "ру")
    assert predictions[:3] == [(1, "und", 0), (2, "und", 0), (3, "und", 0)]
    assert [row[:2] for row in predictions[3:]] == [
        (4, "zü"),
        (5, "ру"),
        (None, "ba"),
        (None, "ba"),
    ]
    assert all(0.5 < score <= 1 for *_, score in predictions[3:])


def test_breaks_ties_alphabetically(spark):
    docs = documents(spark, [(1, "same words", "b"), (2, "same words", "a")])
    assert rows(
        language.identify_languages(docs, language.learn_languages(docs)), "lang_pred"
    ) == [("a",), ("a",)]


def test_rejects_unknown_scripts_and_texts_without_letters(spark, model):
    docs = with_conflicting_columns(
        documents(
            spark,
            [generate_language_text("ba", 3, 1), "καλημέρα κόσμε, τι νέα", None, "..."],
        )
    )
    assert rows(language.keep_known_languages(docs, model)) == rows(
        docs.filter("doc_id = 0")
    )


def test_handles_empty_tables(spark, model):
    empty_df = documents(spark, [])
    docs = documents(spark, ["words", "1"])
    empty_model = language.learn_languages(empty_df)
    assert rows(language.identify_languages(empty_df, model)) == []
    assert rows(language.identify_languages(docs, empty_model)) == [
        (0, "und", 0),
        (1, "und", 0),
    ]
    assert rows(language.keep_known_languages(docs, empty_model), "doc_id") == [(0,)]


def test_raises_when_max_languages_is_exceeded(spark):
    with pytest.raises(Exception, match="more than 2 distinct"):
        language.learn_languages(
            documents(spark, [(n, "text", str(n)) for n in range(3)]), max_languages=2
        )


def test_model_does_not_depend_on_partitioning(spark):
    docs = read_table(spark, get_dataset_dir("sf0.001"), "documents")
    assert np.array_equal(
        *(language.learn_languages(docs.repartition(n)).prototypes for n in (1, 5))
    )


def test_held_out_accuracy(spark):
    predictions = queries.document_languages(spark, get_dataset_dir("sf0.01")).filter(
        "held_out"
    )
    pairs = rows(
        predictions.join(
            read_table(spark, get_dataset_dir("sf0.01"), "documents"), "doc_id"
        ),
        "lang",
        "lang_pred",
    )
    assert len(pairs) > 200
    assert sum(expected == predicted for expected, predicted in pairs) >= 0.99 * len(
        pairs
    )

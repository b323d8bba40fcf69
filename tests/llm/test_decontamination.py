"""Tests for detecting benchmark contamination in documents. The questions are synthetic."""

import re

import pytest

from daybook.llm import decontamination, queries
from daybook.llm.corpus import read_table
from daybook.session import session_defaults
from tests.llm.support import (
    BENCHMARK_SCHEMA,
    documents,
    get_physical_plan,
    generate_text,
    with_conflicting_columns,
    words,
)
from tests.support import get_dataset_dir, frame, rows

QUESTION_TEMPLATE = "{0} walks {2} {4} to school while {1} cycles {3} {4} to work. "
QUESTION_TEMPLATE += "How much farther does {5} travel than {6} does?"
ORIGINAL_QUESTION = QUESTION_TEMPLATE.format("Ada", "Ben", 3, 12, "miles", "Ben", "Ada")
PASSAGE = words(60, 1)
NUMERIC_TEXT = "sum 3 4 5 6 7 8 9 10 11 12 13 14 15"
BENCHMARK_ITEMS = [
    (1, ORIGINAL_QUESTION),
    (1, ORIGINAL_QUESTION),
    (2, " ".join(PASSAGE)),
    (3, "Wie groß ist die Straße?"),
    (4, NUMERIC_TEXT),
    (5, "to school"),
    (6, None),
    (None, generate_text(20, 5)),
]


@pytest.fixture(scope="module")
def benchmark(spark):
    return with_conflicting_columns(frame(spark, BENCHMARK_ITEMS, BENCHMARK_SCHEMA))


@pytest.fixture(params=["10m", "-1"], ids=["broadcast", "shuffled"])
def either_join(spark, request):
    with session_defaults(
        spark, {"spark.sql.autoBroadcastJoinThreshold": request.param}
    ):
        yield


def test_flags_only_copied_or_reparameterised_items(spark, benchmark, either_join):
    variant = QUESTION_TEMPLATE.format(
        "Zoë", "Ivan", "1,250.5", "seven", "km", "Ivan", "Zoë"
    )
    expected = {
        f"so {ORIGINAL_QUESTION} indeed": ([1], False),
        ORIGINAL_QUESTION.upper().replace(" ", " \n"): ([1], False),
        re.sub(r"[.?]", "", ORIGINAL_QUESTION.lower()): ([1], False),
        ORIGINAL_QUESTION.title(): ([1], False),
        variant: ([1], True),
        f"{variant} {QUESTION_TEMPLATE.format('Kim', 'Lou', 1, 2, 'feet', 'Lou', 'Kim')} {' '.join(PASSAGE)}": (
            [1, 2],
            True,
        ),
        QUESTION_TEMPLATE.format("Zoë", "Ivan", 5, 6, "km", "Kim", "Lou"): ([], False),
        QUESTION_TEMPLATE.format("Zoë", "Zoë", 5, 6, "km", "Zoë", "Zoë"): ([], False),
        " ".join(PASSAGE[20:33]): ([2], False),
        " ".join(PASSAGE[20:32]): ([], False),
        " ".join([*PASSAGE[:9], "inserted", *PASSAGE[9:18]]): ([2], False),
        "WIE GROSS IST DIE STRASSE": ([3], False),
        "wie groß ist die Stadt, to school": ([], False),
        NUMERIC_TEXT: ([4], False),
        "sum " + "99 " * 13: ([], False),
    }
    result = decontamination.flag_contamination(documents(spark, expected), benchmark)
    assert [
        row[1:] for row in rows(result, "doc_id", "item_ids", "reparameterised")
    ] == list(expected.values())


def test_handles_null_duplicate_and_long_documents(spark, benchmark):
    contaminated = [
        (3, f"{generate_text(150_000, 9)} {ORIGINAL_QUESTION}"),
        (4, ORIGINAL_QUESTION * 2000),
        (5, ORIGINAL_QUESTION),
        (5, ORIGINAL_QUESTION),
    ]
    contaminated += [(6, generate_text(20, 5)), (None, ORIGINAL_QUESTION)]
    clean = [(1, None), (2, ""), (5, "another text"), (None, "no id"), (None, "no id")]
    docs = with_conflicting_columns(documents(spark, contaminated + clean))
    flagged = decontamination.flag_contamination(docs, benchmark)
    assert rows(flagged.filter("contaminated"), "doc_id") == [
        row[:1] for row in contaminated
    ]
    decontaminated = decontamination.drop_contaminated(docs, benchmark)
    assert rows(decontaminated) == rows(
        with_conflicting_columns(documents(spark, clean))
    )


def test_handles_empty_tables(spark, benchmark):
    assert (
        rows(decontamination.flag_contamination(documents(spark, []), benchmark)) == []
    )
    result = decontamination.flag_contamination(
        documents(spark, [ORIGINAL_QUESTION]), benchmark.limit(0)
    )
    assert rows(result) == [(0, False, [], 0, False)]


def test_query_flags_only_copied_items_without_python_udfs(spark):
    docs, items = (
        read_table(spark, get_dataset_dir("sf0.01"), name).collect()
        for name in ("documents", "benchmark")
    )
    expected = [
        (doc.doc_id,)
        for doc in docs
        if any(item.text.upper() in doc.text.upper() for item in items)
    ]
    result = queries.benchmark_leaks(spark, get_dataset_dir("sf0.01"))
    assert expected and rows(result.filter("contaminated"), "doc_id") == sorted(
        expected
    )
    assert not re.search("Python|Arrow|Cartesian|NestedLoop", get_physical_plan(result))
    assert get_physical_plan(result).count("regexp_extract_all") == 1

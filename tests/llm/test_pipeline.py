"""Tests for the pipeline from documents to packed sequences. The email address is synthetic test data."""

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from daybook.llm.corpus import use_small_batches
from daybook.llm.queries import packing_vocabulary
from daybook.sources.scratch import materialize
from tests.llm.support import (
    BENCHMARK_SCHEMA,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import frame, rows

BENCHMARK_ITEM = generate_text(30, 99)
INPUT_ROWS = [
    (1, generate_text(200, 1), "ba"),
    (1, generate_text(200, 1), "ba"),
    (2, generate_text(201, 1), "ba"),
    (3, None, "ba"),
    (4, "", None),
    (5, f"{generate_text(50, 5)} {BENCHMARK_ITEM}", "ba"),
    (6, f"{generate_text(20, 6)} kim@example.org", None),
    (7, generate_text(40_000, 7), "ba"),
    (None, generate_text(9, 8), "ba"),
]


def write_corpus(spark, corpus_dir, input_rows):
    with_conflicting_columns(documents(spark, input_rows)).write.parquet(
        f"{corpus_dir}/documents.parquet"
    )
    frame(spark, [(1, BENCHMARK_ITEM)], BENCHMARK_SCHEMA).write.parquet(
        f"{corpus_dir}/benchmark.parquet"
    )
    return str(corpus_dir)


@pytest.mark.parametrize(
    ("name", "kept"),
    [
        ("language_id", [1, 1, 2, 5, 6, 7, None]),
        ("near_duplicates", [1, 3, 5, 6, 7, None]),
        ("decontamination", [1, 1, 2, 3, 4, 6, 7, None]),
        ("personal_data", [1, 1, 2, 3, 4, 5, 6, 7, None]),
    ],
)
def test_each_stage_handles_edge_case_rows_and_preserves_schema(
    spark, tmp_path, name, kept
):
    corpus_dir = write_corpus(spark, tmp_path, INPUT_ROWS)
    docs = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    result_df = materialize(
        dict(corpus_pipeline.STAGES)[name](spark, docs, corpus_dir), name
    )
    assert result_df.dtypes == docs.dtypes
    assert [doc_id for (doc_id,) in rows(result_df, "doc_id")] == kept


def test_packed_sequences_reflect_all_stages(spark, tmp_path):
    packed_df = corpus_pipeline.run(spark, write_corpus(spark, tmp_path, INPUT_ROWS))
    actual = {}
    for doc_id, _, token_ids in rows(packed_df, "doc_id", "piece", "ids"):
        actual.setdefault(doc_id, []).extend(np.frombuffer(token_ids, "<u4"))
    tokenizer = Tokenizer.from_str(packing_vocabulary().definition)
    expected_texts = {
        1: generate_text(200, 1),
        6: f"{generate_text(20, 6)} [EMAIL]",
        7: generate_text(40_000, 7),
        None: generate_text(9, 8),
    }
    assert actual == {
        doc_id: [*tokenizer.encode(text).ids, 0]
        for doc_id, text in expected_texts.items()
    }


def test_handles_empty_corpus(spark, tmp_path):
    assert rows(corpus_pipeline.run(spark, write_corpus(spark, tmp_path, []))) == []


def test_stage_limits_arrow_batch_size_for_long_texts(spark, tmp_path):
    session = spark.newSession()
    corpus_pipeline.keep_known_languages(
        session, documents(session, INPUT_ROWS[:1]), str(tmp_path)
    )

    def measure_batches(batches):
        return (
            pa.record_batch({"bytes": [batch.nbytes], "texts": [len(batch)]})
            for batch in batches
        )

    texts_df = session.range(300, numPartitions=1).selectExpr(
        "repeat('a', 100000) AS text"
    )
    batch_sizes = rows(
        texts_df.mapInArrow(measure_batches, "bytes bigint, texts bigint")
    )
    assert (
        max(size for size, _ in batch_sizes) < 5_000_000
        and sum(count for _, count in batch_sizes) == 300
    )


def test_configured_batch_size_is_not_overridden(spark):
    session = spark.newSession()
    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    session.conf.set(config_key, "9m")
    use_small_batches(session)
    assert session.conf.get(config_key) == "9m"

"""Tests for running corpus queries from the command line."""

import pytest
from pyspark.errors import AnalysisException

from daybook.llm.__main__ import main
from daybook.llm.token_files import read_token_files
from tests.llm.support import documents
from tests.support import rows


@pytest.fixture
def folders(spark, tmp_path):
    documents(spark, [(1, "Hello world", "en"), (2, None)]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    return ["--input", str(tmp_path), "--output", f"{tmp_path}/out"]


def test_writes_result_and_refuses_to_overwrite(spark, tmp_path, folders):
    main(["document_languages", *folders])
    with pytest.raises(AnalysisException, match="already exists"):
        main(["document_languages", *folders])
    result = spark.read.parquet(f"{tmp_path}/out/document_languages")
    assert rows(result, "doc_id", "lang_pred") == [(1, "en"), (2, "und")]


def test_writes_token_files_to_output_folder(spark, tmp_path, folders):
    main(["stored_tokens", *folders])
    result = read_token_files(spark, f"{tmp_path}/out/tokens")
    assert rows(result, "doc_id", "start", "n_tokens") == [(1, 0, 3), (2, 3, 1)]

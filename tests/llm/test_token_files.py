"""Tests for reading and writing seekable token files."""

import io
import shutil
import zlib

import numpy as np
import pytest
import zstandard
from tokenizers import Tokenizer

from daybook.llm import queries, token_files
from daybook.llm.corpus import read_table
from daybook.llm.tokens import Vocabulary
from tests.llm.support import documents, generate_text, with_conflicting_columns
from tests.support import get_dataset_dir, sort_rows, rows

VOCABULARY = Vocabulary.load("byte_bpe_50k.json", end_id=2)
TOKENIZER = Tokenizer.from_str(VOCABULARY.definition)
SORTED_DOCUMENTS = [
    (None, "no id"),
    (-5, None),
    (0, ""),
    (1, "é 🙂"),
    *[(2, generate_text(150, 1))] * 4,
    (2, "zz"),
]
SORTED_DOCUMENTS += [
    (3, generate_text(90_000, 2)),
    *((n * 10, generate_text(n, n)) for n in range(1, 60)),
]


def expected_rows(input_rows):
    offset = 0
    for doc_id, text in input_rows:
        token_ids = np.array(
            [*TOKENIZER.encode(text or "", add_special_tokens=False).ids, 2], "<u4"
        )
        yield doc_id, offset, len(token_ids), token_ids.tobytes()
        offset += len(token_ids)


@pytest.fixture(scope="module")
def store(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("tokens") / "a store"
    docs = with_conflicting_columns(documents(spark, SORTED_DOCUMENTS[::-1]))
    token_files.write_token_files(docs, VOCABULARY, str(path), shard_tokens=500)
    return path


def test_round_trip(spark, store):
    assert rows(token_files.read_token_files(spark, str(store))) == sort_rows(
        expected_rows(SORTED_DOCUMENTS)
    )


def test_standard_zstd_reader_returns_raw_token_ids(store):
    compressed = b"".join(
        shard.read_bytes() for shard in sorted(store.glob("shards/*.zst"))
    )
    decompressed = (
        zstandard.ZstdDecompressor()
        .stream_reader(io.BytesIO(compressed), read_across_frames=True)
        .read()
    )
    assert np.frombuffer(decompressed, "<u2").astype("<u4").tobytes() == b"".join(
        row[3] for row in expected_rows(SORTED_DOCUMENTS)
    )


def test_looks_up_documents_by_id_across_shards(spark, store):
    lookup_df = documents(
        spark, [(doc_id, "") for doc_id in (2, 2, -5, 0, 590, 15, 9999, -9999, None)]
    )
    expected = [
        row for row in expected_rows(SORTED_DOCUMENTS) if row[0] in (2, -5, 0, 590)
    ]
    assert rows(token_files.read_documents(lookup_df, str(store))) == expected


def test_corrupt_frame_fails_checksum_without_affecting_other_frames(spark, tmp_path):
    docs = documents(spark, [(1, "first"), (1, "second"), (2, "third")])
    token_files.write_token_files(docs, VOCABULARY, str(tmp_path))
    shard = min(tmp_path.glob("shards/*.zst"))
    # Simulate corruption by replacing the first token ID with a different one.
    first_token_bytes = np.array(TOKENIZER.encode("first").ids, "<u2").tobytes()
    shard.write_bytes(shard.read_bytes().replace(first_token_bytes, b"\1\0", 1))
    assert rows(
        token_files.read_documents(documents(spark, [(2, "")]), str(tmp_path)), "doc_id"
    ) == [(2,)]
    with pytest.raises(Exception, match="does not match its checksum"):
        token_files.read_token_files(spark, str(tmp_path)).collect()


def test_ignores_orphaned_shards_and_rejects_overwrite(spark, store, tmp_path):
    store_copy = shutil.copytree(store, tmp_path / "copy")
    (store_copy / "shards" / "0000000-000000-lost.zst").write_bytes(b"half a file")
    assert token_files.read_token_files(spark, str(store_copy)).count() == len(
        SORTED_DOCUMENTS
    )
    with pytest.raises(FileExistsError):
        token_files.write_token_files(
            documents(spark, ["other"]), VOCABULARY, str(store_copy)
        )


def test_handles_empty_input_and_token_ids_exceeding_uint16(spark, tmp_path):
    uint32_vocabulary = Vocabulary(VOCABULARY.definition, end_id=70_000)
    for name, texts in {"empty": [], "wide": [""]}.items():
        token_files.write_token_files(
            documents(spark, texts), uint32_vocabulary, str(tmp_path / name)
        )
        expected = [(0, 0, 1, (70_000).to_bytes(4, "little"))] * len(texts)
        assert (
            rows(token_files.read_token_files(spark, str(tmp_path / name))) == expected
        )
        assert (
            rows(
                token_files.read_documents(documents(spark, [""]), str(tmp_path / name))
            )
            == expected
        )


def test_query_reports_checksums_of_stored_tokens(spark):
    input_rows = rows(
        read_table(spark, get_dataset_dir("sf0.001"), "documents"), "doc_id", "text"
    )
    expected = [
        (*metadata, zlib.crc32(token_bytes))
        for *metadata, token_bytes in expected_rows(input_rows)
    ]
    assert rows(queries.stored_tokens(spark, get_dataset_dir("sf0.001"))) == expected

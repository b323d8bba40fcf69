"""Test that word-by-word encoding produces the same token IDs as tokenizing the full text."""

import random
import sys

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer, pre_tokenizers

from daybook.llm import tokens
from daybook.llm.tokens import Vocabulary
from tests.llm.support import generate_text

TEXT_FRAGMENTS = [
    *"ab IİéΣß.,'s!\n\n  \t\r1<|>\u0301\xa0\u2003\x85\x1c\x00你😀",
    "<|endoftext|>",
    " the",
    "'re",
]


def assert_same_ids(spark, vocabulary):
    rng = random.Random(1)
    tokenizer = Tokenizer.from_str(vocabulary.definition)
    texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(40))) for _ in range(3000)
    ]
    texts += [
        f"a {chr(code_point)}. b{chr(code_point)}  {chr(code_point)}\n\nc"
        for code_point in range(0x600)
    ]
    [(_, token_ids, offsets)] = vocabulary.encoder(spark)(
        [pa.record_batch({"text": texts})]
    )
    for text, doc_token_ids in zip(
        texts, np.split(token_ids, offsets[1:-1]), strict=True
    ):
        assert doc_token_ids.tolist() == [
            *tokenizer.encode(text, add_special_tokens=False).ids,
            7,
        ], repr(text)


@pytest.mark.parametrize("file_name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoder_matches_tokenizer_on_edge_case_texts(spark, file_name):
    assert_same_ids(spark, Vocabulary.load(file_name, end_id=7))


def test_cache_eviction_does_not_change_token_ids(spark, monkeypatch):
    monkeypatch.setattr(tokens, "_REMEMBERED_BYTES", 5000)
    encode = Vocabulary.load("byte_bpe_50k.json", end_id=7).encoder(spark)
    first, second = (
        token_ids
        for _, token_ids, _ in encode(
            [pa.record_batch({"text": [generate_text(500, 1)]})] * 2
        )
    )
    assert np.array_equal(first, second)


def test_position_dependent_tokenizer_falls_back_to_full_text_encoding(spark):
    tokenizer = Tokenizer.from_str(
        Vocabulary.load("byte_bpe_50k.json", end_id=7).definition
    )
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    assert_same_ids(spark, Vocabulary(tokenizer.to_str(), end_id=7))


def test_word_cache_uses_few_python_objects_and_little_arrow_memory(spark):
    encode = Vocabulary.load("byte_bpe_50k.json", end_id=7).encoder(spark)
    list(encode([pa.record_batch({"text": ["first words"]})]))
    unique_words_batch = pa.record_batch(
        {"text": [" ".join(f"w{n}" for n in range(30_000))]}
    )
    baseline_blocks = sys.getallocatedblocks()
    baseline_arrow_bytes = pa.total_allocated_bytes()
    list(encode([unique_words_batch]))
    assert sys.getallocatedblocks() - baseline_blocks < 3000
    assert pa.total_allocated_bytes() - baseline_arrow_bytes < 50 * 30_000

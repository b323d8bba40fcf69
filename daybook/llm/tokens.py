"""Encode text as token ids with a pretrained tokenizer."""

import os
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from daybook.llm import arrays
from daybook.llm.arrays import Batches

EncodedBatches = Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]

# Tables store token ids as binary values of little-endian unsigned 32-bit integers.
ID_TYPE = np.dtype("<u4")

# Word cache size limit, enough for about 600,000 words and their token ids.
_REMEMBERED_BYTES = 20 * arrays.MEGABYTE
_SLICE_BYTES = 2 * arrays.MEGABYTE
_WORDS_PER_CALL = 256

# Markers that vocabularies use for the first or last token of a word.
_WORD_START_MARKERS = ("Ġ", "▁")
_WORD_END_MARKER = "</w>"

_OTHER, _BLANK, _VISIBLE, _PUNCTUATION, _LETTER = range(5)
# All Unicode versions in use agree on which characters are letters up to this code point.
_LAST_CYRILLIC = "\u04ff"
_PROBE_TEXT = (
    "It's  one of the 1,024 Öl-lamps:\tin the U.S.A. , of the \n\n end . 你好 ."
)


@dataclass(frozen=True)
class Vocabulary:
    """A serialized tokenizer, which is broadcast to executors, and its end-of-document token id."""

    definition: str = field(repr=False)
    end_id: int

    @classmethod
    def load(
        cls, file_name: str, end_id: int, folder: str | None = None
    ) -> "Vocabulary":
        """Load a ``tokenizers`` file from ``folder``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
        return cls(
            Path(folder or os.environ["TOKENIZER_DIR"], file_name).read_text(
                encoding="utf-8"
            ),
            end_id,
        )

    def encoder(self, spark: SparkSession) -> Callable[[Batches], EncodedBatches]:
        """Return a partition function that encodes ``text`` and yields (batch slice, flat token ids, row offsets).

        ``end_id`` is the only special token added, so an empty text encodes to exactly that id.
        """
        # Python workers reuse broadcast values across tasks, so the word cache stored there is reused too.
        broadcast = spark.sparkContext.broadcast({"definition": self.definition})
        end_id = self.end_id

        def encode(batches: Batches) -> EncodedBatches:
            for batch in arrays.split_batches(batches, _SLICE_BYTES):
                if "words" not in broadcast.value:
                    broadcast.value["words"] = _WordEncoder(
                        broadcast.value["definition"]
                    )
                ids, offsets = broadcast.value["words"].encode(batch["text"])
                # Arrow's pool retains freed memory. Release it because the worker is reused by other jobs.
                pa.default_memory_pool().release_unused()
                yield batch, np.insert(ids, offsets[1:], end_id), offsets + np.arange(
                    len(offsets)
                )

        return encode


class _WordEncoder:
    """Encoder that caches token ids per distinct word, which is several times faster than encoding full texts.

    Texts are split before whitespace that follows a visible character, and before punctuation that follows a letter.
    This gives identical ids for tokenizers that already split there. If a probe text shows a mismatch, the encoder
    falls back to encoding full texts.
    """

    def __init__(self, definition: str):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        vocab = self._tokenizer.get_vocab()
        self._opens, self._closes = np.zeros((2, max(vocab.values()) + 1), bool)
        self._opens[
            [
                token_id
                for token, token_id in vocab.items()
                if token.startswith(_WORD_START_MARKERS)
            ]
        ] = True
        self._closes[
            [
                token_id
                for token, token_id in vocab.items()
                if token.endswith(_WORD_END_MARKER)
            ]
        ] = True
        # Cache in Arrow arrays: Python objects use five times the memory, which the worker cannot reclaim once freed.
        self._known_words = pa.array([], pa.string())
        self._known_ids = pa.array([], pa.large_binary())
        self._splits_words = np.array_equal(
            self._by_words(pa.array([_PROBE_TEXT]))[0], self._tokenize(_PROBE_TEXT)
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if self._splits_words:
            return self._by_words(texts)
        return _flatten_ids(
            pa.array(
                [self._tokenize(text).tobytes() for text in texts.to_pylist()],
                pa.large_binary(),
            )
        )

    def _by_words(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, text_offsets = arrays.flatten_bytes(texts)
        char_classes = arrays.byte_classes(data, _classify_char)
        prev, curr = char_classes[:-1], char_classes[1:]
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = ((curr == _BLANK) & (prev >= _VISIBLE)) | (
            (curr == _PUNCTUATION) & (prev == _LETTER)
        )
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words, word_indices = arrays.distinct(
            arrays.to_binary_array(data, word_offsets).view(pa.string())
        )
        ids, id_offsets = _flatten_ids(self._recall(words).take(word_indices))
        return ids, id_offsets[np.searchsorted(word_offsets, text_offsets)]

    def _recall(self, words: pa.Array) -> pa.Array:
        """Look up the token ids of distinct ``words``, tokenizing and caching any cache misses."""
        while self._known_words.nbytes + self._known_ids.nbytes > _REMEMBERED_BYTES:
            # Evict the newest entries, since the words seen first tend to be the most frequent.
            new_size = len(self._known_words) * 3 // 4
            self._known_words, self._known_ids = (
                self._known_words[:new_size],
                self._known_ids[:new_size],
            )
        # This argument order builds the hash table on the few requested words instead of the whole cache.
        request_indices = pc.index_in(self._known_words, words)
        cache_indices = np.full(len(words), -1)
        cache_indices[request_indices.drop_null().to_numpy()] = pc.indices_nonzero(
            request_indices.is_valid()
        ).to_numpy()
        if len(misses := np.flatnonzero(cache_indices < 0)):
            new_words = words.take(misses)
            ids = self._tokenize_each(new_words.to_numpy(zero_copy_only=False).tolist())
            cache_indices[misses] = len(self._known_words) + np.arange(len(new_words))
            updated_cache = pa.concat_arrays(
                [self._known_words, new_words]
            ), pa.concat_arrays([self._known_ids, ids])
            self._known_words, self._known_ids = updated_cache
        return self._known_ids.take(cache_indices)

    def _tokenize_each(self, words: list[str]) -> pa.Array:
        ids_by_word, batchable_words = {}, []
        for word in words:
            if word[0] == " " and word[1:].isalpha():
                batchable_words.append(word)
            else:
                ids_by_word[word] = self._tokenize(word).tobytes()
        for start in range(0, len(batchable_words), _WORDS_PER_CALL):
            chunk = batchable_words[start : start + _WORDS_PER_CALL]
            ids_by_word.update(zip(chunk, self._tokenize_together(chunk), strict=True))
        return pa.array([ids_by_word[word] for word in words], pa.large_binary())

    def _tokenize_together(self, words: list[str]) -> list[bytes]:
        """Tokenize space-prefixed alphabetic words in one call, splitting the ids at word boundary markers."""
        ids = self._tokenize("".join(words))
        is_boundary = np.append(self._opens[ids], True) | np.append(
            True, self._closes[ids]
        )
        if is_boundary.sum() != len(words) + 1:
            return [self._tokenize(word).tobytes() for word in words]
        return (
            arrays.to_binary_array(ids, np.flatnonzero(is_boundary))
            .to_numpy(zero_copy_only=False)
            .tolist()
        )

    def _tokenize(self, text: str) -> np.ndarray:
        return np.array(
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids,
            ID_TYPE,
        )


def _classify_char(char: str) -> int:
    if char in " \n":
        return _BLANK
    if char in ".,;:!?":
        return _PUNCTUATION
    if char.lower().isalpha() and char <= _LAST_CYRILLIC:
        return _LETTER
    return _VISIBLE if char.isprintable() else _OTHER


def _flatten_ids(packed_ids: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = arrays.flatten_bytes(packed_ids)
    return data.view(ID_TYPE), offsets // ID_TYPE.itemsize

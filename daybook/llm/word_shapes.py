"""Tokenization and word shape features, such as ``Xx`` for a capitalised word or ``d-d-d`` for a grouped number.

Word identity is not a feature, except for a short list of cue words. This lets the model generalise from a few
examples to unseen names and keys, in any space-delimited language.
"""

import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from daybook.llm import arrays

# Context words that indicate or rule out PII, grouped by category.
CUE_WORDS = {
    "title": "mr mrs ms miss dr prof herr frau mme señor señora",
    "greeting": "dear sincerely regards signed",
    "name": "name surname named patient customer",
    "street": "street avenue ave road lane boulevard drive",
    "residence": "address lives ship deliver",
    "phone": "phone call tel mobile fax",
    "document": "ssn passport iban account licence",
    "birth": "born birth dob birthday",
    "secret": "password passwd pwd token secret key apikey api_key access_token bearer",
    "reference": "version order page chapter section isbn invoice commit",
    "month": "january february march april may june july august september october november december",
    "copula": "is was",
}
CONTEXT_OFFSETS = (-3, -2, -1, 0, 1, 2, 3)
N_FEATURES = 4096

# Characters treated as part of a token when they have a letter or digit on both sides.
_CONNECTORS = b".-_@+/'"
_LENGTH_BUCKET_BOUNDS = (2, 3, 4, 5, 6, 8, 9, 10, 11, 12, 13, 16, 20, 32)
_LONG_SHAPE_LENGTH = 8


@dataclass(frozen=True)
class TokenBatch:
    """A tokenized batch of texts: token byte ranges within the batch, token offsets per text, and model inputs."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray
    features: np.ndarray
    context: np.ndarray


def tokenize(data: np.ndarray, offsets: np.ndarray) -> TokenBatch:
    """Split flattened UTF-8 texts into words, numbers and single symbols, and compute their features."""
    char_shapes = arrays.byte_classes(data, _char_shape)
    in_word = (
        (char_shapes == ord("x"))
        | (char_shapes == ord("X"))
        | (char_shapes == ord("d"))
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[offsets] = True
    infixes = (
        np.flatnonzero(
            in_word[:-2]
            & ~in_word[1:-1]
            & in_word[2:]
            & (char_shapes[1:-1] != ord(" "))
        )
        + 1
    )
    in_word[
        infixes[
            np.isin(data[infixes], list(_CONNECTORS))
            & ~is_boundary[infixes]
            & ~is_boundary[infixes + 1]
        ]
    ] = True
    is_boundary[1:-1] |= ~(in_word[1:] & in_word[:-1]) & (data[1:] & 0xC0 != 0x80)
    in_token = char_shapes != ord(" ")
    starts = np.flatnonzero(in_token & is_boundary[:-1])
    ends = np.flatnonzero(in_token & is_boundary[1:]) + 1

    run_starts = np.flatnonzero(
        in_token & (is_boundary[:-1] | arrays.find_group_starts(char_shapes))
    )
    shape_offsets = np.append(np.flatnonzero(is_boundary[run_starts]), len(run_starts))
    shapes, shape_ids = arrays.distinct(
        arrays.to_binary_array(char_shapes[run_starts], shape_offsets).view(pa.string())
    )
    length_buckets = np.searchsorted(
        _LENGTH_BUCKET_BOUNDS, np.arange(64), side="right"
    )[np.minimum(ends - starts, 63)]
    dims = (max(len(shapes), 1), len(_LENGTH_BUCKET_BOUNDS) + 1, len(CUE_WORDS) + 1)
    types, type_ids = arrays.distinct(
        np.ravel_multi_index(
            (shape_ids, length_buckets, _get_cue_ids(data, starts, ends)), dims
        )
    )

    # Reserve an extra padding type for positions before the start or after the end of a text.
    features = np.zeros((len(types) + 1, N_FEATURES), np.float32)
    features[-1, _hash_feature("edge")] = 1
    shapes = shapes.to_pylist()
    for row, (shape_id, length_bucket, cue_id) in enumerate(
        zip(*np.unravel_index(types.to_numpy(), dims), strict=True)
    ):
        features[
            row,
            [
                _hash_feature(name)
                for name in _feature_names(shapes[shape_id], length_bucket, cue_id)
            ],
        ] = 1
    token_offsets = np.searchsorted(starts, offsets)
    return TokenBatch(
        starts,
        ends,
        token_offsets,
        features,
        _get_context_types(type_ids, token_offsets, len(types)),
    )


def _char_shape(char: str) -> int:
    if char.isalpha():
        return ord("X" if char.isupper() else "x")
    if char.isspace():
        return ord(" ")
    return ord("d" if char.isdigit() else char if char.isascii() else "*")


def _get_cue_ids(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return each token's 1-based cue category id, or 0 if it is not a cue word."""
    cue_by_word = {
        word: cue_id
        for cue_id, words in enumerate(CUE_WORDS.values(), 1)
        for word in words.split()
    }
    cue_by_variant = {
        variant: cue_id
        for word, cue_id in cue_by_word.items()
        for variant in (word, word.title(), word.upper())
    }
    indices = pc.index_in(
        arrays.substrings(data, starts, ends), pa.array(cue_by_variant)
    ).fill_null(len(cue_by_variant))
    return np.array([*cue_by_variant.values(), 0])[indices.to_numpy()]


def _feature_names(shape: str, length_bucket: int, cue_id: int) -> list[str]:
    char_shapes = "".join(sorted(set(shape)))
    pattern = shape if len(shape) < _LONG_SHAPE_LENGTH else "long"
    names = ["bias", f"shape {pattern}", f"forms {char_shapes}", f"first {shape[0]}"]
    # Use length only for tokens with digits. For ordinary words it is uninformative and would overfit a small sample.
    if "d" in char_shapes:
        names.append(f"shape {pattern} {length_bucket}")
    if "d" in char_shapes and char_shapes.isalpha() and char_shapes != "d":
        names += ["letters and digits", f"letters and digits {length_bucket}"]
    return [*names, f"cue {cue_id}"] if cue_id else names


def _hash_feature(feature: str) -> int:
    return zlib.crc32(feature.encode()) % N_FEATURES


def _get_context_types(
    type_ids: np.ndarray, token_offsets: np.ndarray, pad_id: int
) -> np.ndarray:
    pad_width = max(map(abs, CONTEXT_OFFSETS))
    padded = np.insert(type_ids, np.repeat(token_offsets, pad_width), pad_id)
    positions = np.flatnonzero(padded != pad_id)
    return np.array([padded[positions + offset] for offset in CONTEXT_OFFSETS])

"""Language identification using hyperdimensional computing.

See Joshi, Halseth and Kanerva, "Language Geometry Using Random Indexing" (2016). Each letter maps to a random bipolar
(+1/-1) vector. An n-gram vector is the product of its letter vectors, each rotated by its distance from the end, and
a text profile is the sum of its n-gram vectors. A language prototype is the sum of its text profiles, so training
takes a single pass and the model size is independent of the number of texts.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    posexplode,
    sort_array,
    struct,
)

from daybook.llm import arrays
from daybook.llm.arrays import Batches
from daybook.llm.corpus import document_id, sanitized_text

UNDETERMINED = "und"

_NGRAMS_PER_PRODUCT = 1024


@dataclass(frozen=True)
class HypervectorSpace:
    """Encoder for letters, n-grams and texts. Vectors are derived from these fields, never stored or serialized."""

    dimensions: int = 2048
    ngram: int = 3
    seed: int = 1

    def profiles(self, texts: pa.Array, output_rows: np.ndarray) -> np.ndarray:
        """Return a profile matrix with text ``i`` added to row ``output_rows[i]``. Texts without letters add nothing.

        Case is ignored, and each run of non-letters collapses to one space. An n-gram that occurs ``k`` times in a
        text has weight ``1 + floor(log2 k)``, so frequently repeated words do not dominate the profile.
        """
        alphabet, letters, lengths = _encode_letters(texts)
        text_ids, positions = arrays.expand_row_indices(
            np.maximum(lengths - self.ngram + 1, 0)
        )
        starts = arrays.lengths_to_bounds(lengths)[text_ids] + positions
        ngram_ids = letters[starts]
        for offset in range(1, self.ngram):
            ngram_ids = arrays.distinct(
                ngram_ids.astype(np.int64) * len(alphabet) + letters[starts + offset]
            )[1]
        start_by_ngram = np.zeros(ngram_ids.max(initial=-1) + 1, np.int64)
        start_by_ngram[ngram_ids] = starts

        pair_keys, counts = np.unique(
            ngram_ids.astype(np.int64) * len(texts) + text_ids, return_counts=True
        )
        ngram_ids, text_ids = np.divmod(pair_keys, len(texts))
        weights = np.frexp(counts)[1]
        letter_vectors = self.letter_vectors(alphabet)
        rotated = [
            np.roll(letter_vectors, self.ngram - 1 - offset, axis=1)
            for offset in range(self.ngram)
        ]
        profiles = np.zeros((output_rows.max() + 1, self.dimensions), np.float32)
        for first_id in range(0, len(start_by_ngram), _NGRAMS_PER_PRODUCT):
            chunk_starts = start_by_ngram[first_id : first_id + _NGRAMS_PER_PRODUCT]
            vectors = rotated[0][letters[chunk_starts]]
            for offset in range(1, self.ngram):
                vectors *= rotated[offset][letters[chunk_starts + offset]]
            chunk = slice(
                *np.searchsorted(ngram_ids, [first_id, first_id + len(vectors)])
            )
            rows, idx = arrays.distinct(output_rows[text_ids[chunk]])
            tf = np.bincount(
                idx * len(vectors) + ngram_ids[chunk] - first_id,
                weights[chunk],
                len(rows) * len(vectors),
            )
            profiles[rows.to_numpy()] += tf.reshape(len(rows), -1).astype(
                np.float32
            ) @ vectors.astype(np.float32)
        return profiles

    def letter_vectors(self, alphabet: np.ndarray) -> np.ndarray:
        """Return one bipolar (+1/-1) row vector per code point."""
        keys = arrays.splitmix64(alphabet.astype(np.uint64) + (self.seed << 32))
        random_bits = arrays.splitmix64(
            keys[:, None] + np.arange(-(-self.dimensions // 64), dtype=np.uint64)
        )
        return (
            np.unpackbits(
                random_bits.view(np.uint8), axis=1, count=self.dimensions
            ).view(np.int8)
            * 2
            - 1
        )


@dataclass(frozen=True)
class LanguageModel:
    """A language classifier with one prototype vector per language, ordered alphabetically by language."""

    space: HypervectorSpace
    languages: tuple[str, ...]
    prototypes: np.ndarray

    def judge(self, text: Column) -> Column:
        """Return a struct of the predicted language (``lang_pred``) and its cosine similarity (``score``)."""

        @arrow_udf("lang_pred string, score double")
        def predict_language(texts: pa.Array) -> pa.Array:
            batches = arrays.split_batches([pa.record_batch({"text": texts})])
            return pa.concat_arrays([self._nearest(batch["text"]) for batch in batches])

        return predict_language(text)

    def _nearest(self, texts: pa.Array) -> pa.StructArray:
        profiles = self.space.profiles(texts, np.arange(len(texts))).astype(np.float64)
        norms = np.linalg.norm(profiles, axis=1, keepdims=True) * np.linalg.norm(
            self.prototypes, axis=1
        )
        cosines = np.divide(
            profiles @ self.prototypes.T,
            norms,
            out=np.full(norms.shape, -2.0),
            where=norms > 0,
        )
        cosines = np.column_stack([np.full(len(texts), -1.0), cosines])
        predictions = pa.array([UNDETERMINED, *self.languages]).take(
            cosines.argmax(axis=1)
        )
        return pa.StructArray.from_arrays(
            [predictions, cosines.max(axis=1).clip(0, 1)], ["lang_pred", "score"]
        )


def learn_languages(
    docs: DataFrame,
    space: HypervectorSpace = HypervectorSpace(),
    max_languages: int = 2000,
) -> LanguageModel:
    """Train a model by summing text profiles per ``lang``. Rows with no language or no letters are ignored.

    The sums are integers, so the model does not depend on partitioning. Rows are not deduplicated. More than
    ``max_languages`` distinct values raises an error, as it suggests that ``lang`` is the wrong column.
    """

    def sum_partition_profiles(batches: Batches) -> Batches:
        totals: dict[str, np.ndarray] = {}
        for batch in arrays.split_batches(batches):
            languages, lang_ids = arrays.distinct(batch["lang"])
            for language, profile in zip(
                languages.to_pylist(),
                space.profiles(batch["text"], lang_ids),
                strict=True,
            ):
                totals[language] = totals.get(language, 0) + profile.astype(np.int64)
            _check_language_limit(len(totals), max_languages)
        yield from (
            pa.record_batch({"lang": [language], "total": [total]})
            for language, total in totals.items()
        )

    labelled = docs.select(col("lang").cast("string"), sanitized_text()).filter(
        col("lang") != UNDETERMINED
    )
    partial_sums = labelled.mapInArrow(
        sum_partition_profiles, "lang string, total array<bigint>"
    )
    sums = (
        partial_sums.select("lang", posexplode("total"))
        .groupBy("lang", "pos")
        .agg(F.sum("col").alias("total"))
    )
    prototype = sort_array(collect_list(struct("pos", "total")))["total"]
    prototype_rows = (
        sums.groupBy("lang").agg(prototype).orderBy("lang").take(max_languages + 1)
    )
    _check_language_limit(len(prototype_rows), max_languages)
    prototypes = {
        language: vector for language, vector in prototype_rows if any(vector)
    }
    vectors = np.array([*prototypes.values()], float).reshape(-1, space.dimensions)
    return LanguageModel(space, tuple(prototypes), vectors)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, the predicted language ``lang_pred`` and its cosine similarity ``score`` (0 to 1) per row.

    The full text is used without truncation. Null texts and texts without letters get ``und`` with score 0, as do all
    texts if the model has no languages. Ties are broken alphabetically.
    """
    return docs.select(
        document_id(), model.judge(sanitized_text()).alias("verdict")
    ).select("doc_id", "verdict.*")


def keep_known_languages(
    docs: DataFrame, model: LanguageModel, min_z_score: float = 3.0
) -> DataFrame:
    """Filter to rows whose similarity to a known language is above chance, returning them unchanged.

    The cosine similarity of unrelated vectors has a standard deviation of ``1 / sqrt(dimensions)``, and a text must
    score above ``min_z_score`` standard deviations. Texts without letters are always dropped. If the model has no
    languages, all other rows are kept.
    """
    if not model.languages:
        return docs.filter(sanitized_text().rlike(r"\p{L}"))
    return docs.filter(
        model.judge(sanitized_text())["score"]
        > min_z_score / model.space.dimensions**0.5
    )


def _encode_letters(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the batch alphabet, the texts as flat indices into it (one space around each word), and their lengths."""
    padded = pc.binary_join_element_wise(
        "", pc.utf8_lower(texts.cast(pa.string())), "", " "
    )
    codes, inverse = arrays.distinct(
        arrays.code_points(arrays.flatten_bytes(padded)[0])
    )
    # The first character is padding, so index 0 is always the space.
    letters = (
        np.arange(len(codes), dtype=np.int32)
        * [chr(code).isalpha() for code in codes.to_pylist()]
    )[inverse]
    text_starts = arrays.lengths_to_bounds(pc.utf8_length(padded).to_numpy())[:-1]
    keep_mask = letters != 0
    keep_mask[1:] |= letters[:-1] != 0
    keep_mask[text_starts] = True
    return (
        codes.to_numpy(),
        letters[keep_mask],
        np.add.reduceat(keep_mask, text_starts, dtype=np.int64),
    )


def _check_language_limit(n_languages: int, max_languages: int) -> None:
    if n_languages > max_languages:
        raise ValueError(f"lang has more than {max_languages} distinct values")

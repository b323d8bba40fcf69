"""Score document toxicity by matching clauses against a weighted abuse grammar.

The grammar has a few built-in English insults. The rest of its lexicon, in any language, is learned from labelled
documents as whole words and as stems, which are written with a trailing ``*``.
"""

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    desc,
    expr,
    greatest,
    lit,
    log,
    when,
)

from daybook.llm import arrays
from daybook.llm.abuse_grammar import (
    FILLER,
    HARM,
    INSULT,
    OTHER_INSULT,
    QUOTE,
    WORD,
    WORD_CLASSES,
    build_clause_grammar,
)
from daybook.llm.arrays import Batches
from daybook.llm.corpus import sample_labelled_documents, select_texts
from daybook.skew import skew_join
from daybook.sources.scratch import materialized

_STEM_LENGTHS = (3, 4, 5, 6, 7, 8)
_CLAUSE_DELIMITERS = ".!?;\n。！？"
_LETTER, _QUOTE_MARK, _CLAUSE_END = 1, 2, 3
# Log-likelihood ratio threshold that about one term in a million reaches by chance.
_CONCLUSIVE = 14.0
# Confidence of a term that also has benign uses. It needs a target or a second insult to make a text toxic.
_AMBIGUOUS = 0.45
# Insults tend to co-occur, so only about this fraction of a term's toxic occurrences show that it is toxic on its own.
_LONE_SHARE = 0.05


def learn_insults(
    docs: DataFrame,
    labels: DataFrame,
    max_labelled: int = 30_000,
    min_precision: float = 0.5,
    max_terms: int = 20_000,
) -> dict[str, float]:
    """Learn up to ``max_terms`` terms and confidences from at most ``max_labelled`` documents with a ``toxic`` label.

    A term is a candidate if at least ``min_precision`` of the documents containing it are toxic. It is kept if it is
    the top-ranked term in at least two toxic documents, or if it is a statistically significant whole word. Its
    confidence estimates the probability that a text with no other insult is toxic. The result is empty unless there
    are both toxic and clean examples.
    """
    spark = docs.sparkSession
    with materialized(
        spark,
        sample_labelled_documents(docs, labels, "toxic", max_labelled),
        "labelled",
    ) as sample:
        label_counts = dict(sample.groupBy("label").count().collect())
        if len(label_counts) < 2:
            return {}
        occurrences = sample.filter("label").mapInArrow(
            _extract_term_occurrences,
            "doc_id bigint, term string, word string, before string",
        )
        clean_freqs = sample.filter("NOT label").mapInArrow(
            _count_document_frequencies, "term string, docs bigint"
        )
        candidates = _select_candidate_terms(
            occurrences,
            clean_freqs,
            label_counts[True] / sum(label_counts.values()),
            min_precision,
        )
        with materialized(
            spark, skew_join(occurrences, candidates, ["term"]), "insults"
        ) as matches:
            return dict(_build_lexicon(matches).take(max_terms))


def score_toxicity(
    docs: DataFrame, insults: Mapping[str, float] | None = None
) -> DataFrame:
    """Return each row's ``doc_id``, ``score`` from 0 to 1, number of ``matched_clauses`` and ``worst_clause``.

    The score is the probability that at least one clause is abusive, treating the grammar's weights as independent.
    Texts are never truncated. A text with no matching clause, including a null or empty one, scores 0 and has a null
    ``worst_clause``. The worst clause is returned as lowercase words, and ties go to the first clause.
    """
    scorer = _Scorer(insults or {})
    schema = "doc_id bigint, score double, matched_clauses bigint, worst_clause string"
    return select_texts(docs).mapInArrow(
        lambda batches: map(scorer.score, arrays.split_batches(batches)), schema
    )


class _Scorer:
    """Evaluates the grammar only on clauses that contain an abusive word, since no other clause can match."""

    def __init__(self, insults: Mapping[str, float]):
        base_lexicon = {
            word: (symbol, 1.0)
            for symbol, words in WORD_CLASSES.items()
            for word in words.split()
        }
        lexicon = {
            term: (INSULT, confidence) for term, confidence in insults.items()
        } | base_lexicon
        # Abusive words can also be skipped, so the grammar can score each attack in a clause separately.
        skip_symbols = {INSULT: {OTHER_INSULT: 1.0}, HARM: {FILLER: 1.0}}
        self._readings = [
            {symbol: weight} | skip_symbols.get(symbol, {})
            for symbol, weight in lexicon.values()
        ]
        self._readings.append({WORD: 1.0})
        self._is_attack = np.array(
            [INSULT in symbols or HARM in symbols for symbols in self._readings]
        )
        self._terms = pa.array(lexicon)
        self._grammar = build_clause_grammar()

    def score(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        vocabulary, word_ids, row_ids, clause_ids = _tokenize(batch["text"])
        term_ids = _lookup_term_indices(vocabulary, self._terms)[word_ids]
        candidate_clauses = np.unique(clause_ids[self._is_attack[term_ids]])
        clean_probs = np.ones(len(batch))
        match_counts = np.zeros(len(batch), np.int64)
        max_weights = np.zeros(len(batch))
        worst_clauses = [None] * len(batch)
        for start, end in np.searchsorted(
            clause_ids, np.column_stack([candidate_clauses, candidate_clauses + 1])
        ):
            row = row_ids[start]
            weight = self._grammar.best_weight(
                self._readings[term_id] for term_id in term_ids[start:end]
            )
            clean_probs[row] *= 1 - weight
            match_counts[row] += weight > 0
            if weight > max_weights[row]:
                max_weights[row], worst_clauses[row] = weight, " ".join(
                    vocabulary.take(word_ids[start:end]).to_pylist()
                )
        columns = {
            "score": 1 - clean_probs,
            "matched_clauses": match_counts,
            "worst_clause": pa.array(worst_clauses, pa.string()),
        }
        return pa.record_batch({"doc_id": batch["doc_id"], **columns})


def _select_candidate_terms(
    occurrences: DataFrame,
    clean_freqs: DataFrame,
    base_rate: float,
    min_precision: float,
) -> DataFrame:
    """Return candidate terms with their ``toxic`` and ``clean`` counts and log-likelihood ratio (``evidence``).

    Toxic occurrences count once per distinct preceding word, so duplicate texts add no evidence. A stem must match
    more than one distinct word.
    """
    has_multiple_words = expr("min(xxhash64(word)) < max(xxhash64(word)) AS varies")
    toxic_counts = occurrences.groupBy("term").agg(
        count_distinct("before").alias("toxic"), has_multiple_words
    )
    clean_counts = clean_freqs.groupBy("term").agg(F.sum("docs").alias("clean"))
    counts = toxic_counts.filter(
        "toxic >= 3 AND (varies OR NOT endswith(term, '*'))"
    ).join(clean_counts, "term", "left")
    toxic, clean = col("toxic"), col("clean")
    precision = toxic / (toxic + clean)
    clean_llr = when(
        clean > 0, clean * log((1 - precision) / (1 - base_rate))
    ).otherwise(0)
    llr = toxic * log(precision / base_rate) + clean_llr
    return (
        counts.fillna(0).filter(precision >= min_precision).withColumn("evidence", llr)
    )


def _build_lexicon(matches: DataFrame) -> DataFrame:
    """Return ``term`` and ``confidence``, by descending evidence, from candidate term matches in toxic documents."""
    best_term = expr(
        "max_by(term, struct(toxic / (toxic + clean + 5), length(term), term)) AS term"
    )
    votes = matches.groupBy("doc_id").agg(best_term).groupBy("term").count()
    standalone_count = col("toxic") * _LONE_SHARE
    confidence = greatest(
        standalone_count / (standalone_count + col("clean") + 0.5), lit(_AMBIGUOUS)
    )
    terms = matches.select("term", "toxic", "clean", "evidence").distinct()
    terms_with_votes = terms.join(votes, "term", "left")
    selected_terms = terms_with_votes.filter(
        f"count >= 2 OR (evidence >= {_CONCLUSIVE} AND NOT endswith(term, '*'))"
    )
    return selected_terms.orderBy(desc("evidence"), "term").select("term", confidence)


def _tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """Return the vocabulary of lowercase words and quotation marks, and each token's word, row and clause index."""
    data, offsets = arrays.flatten_bytes(pc.utf8_lower(texts))
    char_classes = arrays.byte_classes(data, _classify_char)
    quote_offsets = np.concatenate(
        arrays.find_runs(char_classes == _QUOTE_MARK, offsets)
    )
    starts, ends = arrays.find_runs(
        (char_classes == _LETTER) | (char_classes == _QUOTE_MARK),
        np.append(offsets, quote_offsets),
    )
    row_ids = np.searchsorted(offsets, starts, side="right") - 1
    clause_ids = row_ids + np.searchsorted(
        np.flatnonzero(char_classes == _CLAUSE_END), starts
    )
    return *arrays.distinct(arrays.substrings(data, starts, ends)), row_ids, clause_ids


def _classify_char(char: str) -> int:
    if char in _CLAUSE_DELIMITERS:
        return _CLAUSE_END
    return (
        _QUOTE_MARK if char in WORD_CLASSES[QUOTE].split() else _LETTER * char.isalpha()
    )


def _iter_word_variants(vocabulary: pa.Array) -> Iterator[pa.Array]:
    """Yield the whole words, then their stems from longest to shortest; null unless the word is longer than the stem."""
    yield vocabulary
    for length in reversed(_STEM_LENGTHS):
        stems = pc.binary_join_element_wise(
            pc.utf8_slice_codeunits(vocabulary, 0, length), "*", ""
        )
        yield pc.if_else(pc.greater(pc.utf8_length(vocabulary), length), stems, None)


def _lookup_term_indices(vocabulary: pa.Array, terms: pa.Array) -> np.ndarray:
    """Return the index of each word's most specific matching term, or ``len(terms)`` if none matches."""
    return pc.coalesce(
        *(pc.index_in(variants, terms) for variants in _iter_word_variants(vocabulary)),
        len(terms),
    ).to_numpy()


def _extract_term_occurrences(batches: Batches) -> Batches:
    """Yield the first occurrence of each term per document, with the matching word and the preceding word."""
    for batch in arrays.split_batches(batches):
        vocabulary, word_ids, row_ids, _ = _tokenize(batch["text"])
        prev_word_ids = np.where(
            arrays.find_group_starts(row_ids), word_ids, np.roll(word_ids, 1)
        )
        for variants in _iter_word_variants(vocabulary):
            terms, term_ids = arrays.distinct(variants.fill_null(""))
            first_idx = np.unique(
                row_ids * len(terms) + term_ids[word_ids], return_index=True
            )[1]
            term_columns = {
                "term": variants.take(word_ids[first_idx]),
                "word": vocabulary.take(word_ids[first_idx]),
            }
            columns = {
                "doc_id": batch["doc_id"].take(row_ids[first_idx]),
                **term_columns,
                "before": vocabulary.take(prev_word_ids[first_idx]),
            }
            yield pa.record_batch(columns).drop_null()


def _count_document_frequencies(batches: Batches) -> Batches:
    """Yield the document frequency of each term within each batch slice."""
    for batch in arrays.split_batches(batches, 4 * arrays.MEGABYTE):
        vocabulary, word_ids, row_ids, _ = _tokenize(batch["text"])
        for variants in _iter_word_variants(vocabulary):
            terms, term_ids = arrays.distinct(variants.fill_null(""))
            term_doc_keys = np.sort(
                term_ids[word_ids].astype(np.int64) * len(batch) + row_ids
            )
            yield pa.record_batch(
                {
                    "term": terms,
                    "docs": np.bincount(
                        term_doc_keys[arrays.find_group_starts(term_doc_keys)]
                        // len(batch)
                    ),
                }
            )

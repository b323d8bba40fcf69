"""Detect and redact personal data (PII).

Four entity types have a fixed format and are detected by regex plus validation. A conditional random field (CRF) over
word shapes detects free-form types, such as names, addresses and secrets, or any others labelled in its training data.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    coalesce,
    concat_ws,
    transform,
    xxhash64,
)

from daybook.llm import arrays, crf, word_shapes
from daybook.llm.corpus import document_id, sanitized_text

Span = tuple[str, int, int]

# The leading assertions do not affect matches. They avoid retrying at every position of a long alphanumeric run.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
# The full pattern only runs on texts that match its prefilter.
_PREFILTER_PATTERNS = {
    "email": "@",
    "ip": r"[0-9]\.[0-9]+\.[0-9]",
    "card": "[0-9](?:[ -]?[0-9]){12}",
    "phone": r"\+[0-9]",
}

_SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)


@dataclass(frozen=True)
class PersonalDataModel:
    """The learned entity types (``kinds``) and a linear-chain CRF whose label ``i`` maps to ``kinds[i - 1]``."""

    kinds: tuple[str, ...]
    chain: crf.ChainModel

    def spans(self, texts: pa.Array) -> list[list[Span]]:
        """Return each text's regex spans, then the CRF spans they do not fully cover, each sorted by type and start."""
        spans_by_row: list[list[Span]] = [[] for _ in range(len(texts))]
        for row, span in _find_pattern_spans(texts):
            spans_by_row[row].append(span)
        crf_spans: dict[int, list[Span]] = {}
        for row, span in self._learned_spans(texts):
            crf_spans.setdefault(row, []).append(span)
        for row, spans in crf_spans.items():
            covered = np.zeros(spans[-1][2], bool)
            for _, start, end in spans_by_row[row]:
                covered[start:end] = True
            spans_by_row[row] += sorted(
                span for span in spans if not covered[span[1] : span[2]].all()
            )
        return spans_by_row

    def _learned_spans(self, texts: pa.Array) -> Iterator[tuple[int, Span]]:
        data, bounds = arrays.flatten_bytes(texts)
        tokens = word_shapes.tokenize(data, bounds)
        labels = self.chain.decode(
            self.chain.emissions(tokens.features, tokens.context), tokens.bounds
        )
        run_starts, run_ends = arrays.find_runs(
            labels > 0,
            np.append(tokens.bounds, np.flatnonzero(arrays.find_group_starts(labels))),
        )
        rows = np.searchsorted(tokens.bounds, run_starts, side="right") - 1
        byte_offsets = np.array(
            [bounds[rows], tokens.starts[run_starts], tokens.ends[run_ends - 1]]
        )
        text_starts, starts, ends = byte_offsets - np.searchsorted(
            np.flatnonzero(data & 0xC0 == 0x80), byte_offsets
        )
        kinds = [self.kinds[label - 1] for label in labels[run_starts]]
        spans = zip(
            kinds,
            (starts - text_starts).tolist(),
            (ends - text_starts).tolist(),
            strict=True,
        )
        return zip(rows.tolist(), spans, strict=True)


def learn_personal_data(
    examples: DataFrame, max_examples: int = 5000
) -> PersonalDataModel:
    """Train the CRF on at most ``max_examples`` short texts and their ``spans``, sampled by a hash of the text.

    Each token is labelled with the type of the span containing its first character. Null spans are ignored. If there
    are no spans at all, the model detects only regex matches.
    """
    sample = (
        examples.select(sanitized_text(), "spans")
        .orderBy(xxhash64("text"), "spans")
        .limit(max_examples)
        .toArrow()
    )
    data, bounds = arrays.flatten_bytes(sample["text"].combine_chunks())
    tokens = word_shapes.tokenize(data, bounds)
    char_offsets = arrays.lengths_to_bounds(data & 0xC0 != 0x80)
    char_bounds = char_offsets[bounds]
    rows = enumerate(sample["spans"].to_pylist())
    annotations = [
        (row, span)
        for row, spans in rows
        for span in spans or []
        if span and None not in span.values()
    ]
    kinds = tuple(sorted({span["kind"] for _, span in annotations}))
    char_labels = np.zeros(char_bounds[-1], np.int64)
    for row, span in annotations:
        char_labels[char_bounds[row] : char_bounds[row + 1]][
            span["start"] : span["end"]
        ] = (kinds.index(span["kind"]) + 1)
    labels = char_labels[char_offsets[tokens.starts]]
    return PersonalDataModel(
        kinds,
        crf.fit(tokens.features, tokens.context, tokens.bounds, labels, len(kinds) + 1),
    )


def find_personal_data(docs: DataFrame, model: PersonalDataModel) -> DataFrame:
    """Return each row's ``doc_id`` and ``spans`` (``kind``, ``start``, ``end``), in code points with exclusive ends.

    Each pattern yields its leftmost non-overlapping matches; substrings of a match that fails validation are not
    retried. Spans of different types may overlap. The full text is searched regardless of length; a null or empty
    text has no spans.
    """

    @arrow_udf("array<struct<kind: string, start: bigint, end: bigint>>")
    def detect_spans(texts: pa.Array) -> pa.Array:
        return pa.array(
            [spans for batch in _batch_texts(texts) for spans in model.spans(batch)],
            _SPANS_TYPE,
        )

    return docs.select(document_id(), detect_spans(sanitized_text()).alias("spans"))


def redact_personal_data(docs: DataFrame, model: PersonalDataModel) -> DataFrame:
    """Replace each detected span in ``text`` with a placeholder such as ``[EMAIL]``.

    Overlapping spans are merged and use the first span's placeholder. Null texts and other columns are unchanged.
    """

    @arrow_udf("string")
    def redact_texts(texts: pa.Array) -> pa.Array:
        detections = (
            (text, spans)
            for batch in _batch_texts(texts)
            for text, spans in zip(batch, model.spans(batch), strict=True)
        )
        return pa.array(
            [
                _redact_spans(text.as_py(), spans) if spans else None
                for text, spans in detections
            ],
            pa.string(),
        )

    return docs.withColumn("text", coalesce(redact_texts(sanitized_text()), "text"))


def format_spans(spans: Column) -> Column:
    """Format spans as comma-separated ``kind:start:end`` entries."""
    formatted = transform(
        spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
    )
    return array_join(formatted, ",")


def _batch_texts(texts: pa.Array) -> Iterator[pa.Array]:
    return (
        batch["text"]
        for batch in arrays.split_batches([pa.record_batch({"text": texts})])
    )


def _find_pattern_spans(texts: pa.Array) -> Iterator[tuple[int, Span]]:
    for kind, pattern in PATTERNS.items():
        for row in pc.indices_nonzero(
            pc.match_substring_regex(texts, _PREFILTER_PATTERNS[kind])
        ).to_pylist():
            matches = regex.finditer(pattern, texts[row].as_py())
            yield from (
                (row, (kind, *match.span()))
                for match in matches
                if _is_valid(kind, match[0])
            )


def _is_valid(kind: str, match: str) -> bool:
    if kind == "ip":
        return all(
            len(stripped := octet.lstrip("0")) <= 3 and int(stripped or 0) <= 255
            for octet in match.split(".")
        )
    digits = [int(char) for char in match if char.isdigit()]
    if kind == "card":
        luhn_sum = sum(digits[-1::-2]) + sum(
            sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]
        )
        return 13 <= len(digits) <= 19 and luhn_sum % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def _redact_spans(text: str, spans: list[Span]) -> str:
    parts, cursor = [], 0
    for kind, start, end in sorted(spans, key=lambda span: (span[1], -span[2])):
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join(parts) + text[cursor:]

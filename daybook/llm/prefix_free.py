"""Suffix sorting by prefix-free parsing, to the depth needed to find duplicate substrings of a given length.

See Boucher et al., "Prefix-Free Parsing for Building Big BWTs" (2019). A rolling hash marks some strings as triggers,
and a phrase runs from one trigger to the end of the next. No phrase suffix that is longer than a trigger is a prefix
of another. Corpus suffixes are therefore ordered by their phrase suffixes in the dictionary of distinct phrases,
with ties broken by the suffixes of the parse that follow them. A passage that is repeated a thousand times
is sorted once in the dictionary, and costs one parse entry per phrase.

Triggers here are closed syncmers (Edgar, 2021), which are never more than ``reach`` apart. Every *window* of
``length`` bytes therefore contains the whole trigger that ends its phrase, and equal windows contain equal triggers.
This allows the suffix order to be built independently for any set of triggers.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from daybook.llm import arrays

_HASHED_BYTES = 6


@dataclass(frozen=True)
class ParsedPhrases:
    """The phrases in a batch of texts that contain the start of at least one window.

    ``at`` is the batch offset of the closing trigger, and ``trigger`` is its hash. Bit ``k`` of ``windows`` is
    set if the window that starts ``k + 1`` bytes before the trigger belongs to the phrase and ends within the text.
    """

    row: np.ndarray
    at: np.ndarray
    trigger: np.ndarray
    windows: np.ndarray


@dataclass(frozen=True)
class PrefixFreeParser:
    """Prefix-free parser and suffix sorter for windows of ``length`` bytes."""

    length: int

    def __post_init__(self) -> None:
        if self.length < 10:
            raise ValueError("repeats must be at least 10 bytes long")

    @property
    def reach(self) -> int:
        """The maximum distance between consecutive triggers."""
        return min((self.length - _HASHED_BYTES) // 2, 32)

    @property
    def context_bytes(self) -> int:
        """The number of bytes needed to cover all windows of a phrase."""
        return self.reach + self.length - 1

    def parse(self, data: np.ndarray, bounds: np.ndarray) -> ParsedPhrases:
        """Split texts at triggers, where the minimum of the next ``reach + 1`` rolling hashes is the first or last."""
        hashes = _rolling_hashes(data, self.reach)
        min_hashes = sliding_window_reduce(np.minimum, hashes, self.reach + 1)
        trigger_offsets = np.flatnonzero(
            (hashes[: len(data)] == min_hashes) | (hashes[self.reach :] == min_hashes)
        )
        row_idx = np.searchsorted(bounds, trigger_offsets, side="right") - 1
        min_prefix_len = np.maximum(
            trigger_offsets + self.length - bounds[row_idx + 1], 1
        )
        max_prefix_len = np.minimum(
            np.diff(trigger_offsets, prepend=0), trigger_offsets - bounds[row_idx]
        )
        has_window = min_prefix_len <= max_prefix_len
        window_masks = (
            (1 << max_prefix_len[has_window]) - (1 << min_prefix_len[has_window] - 1)
        ).astype(np.uint32)
        return ParsedPhrases(
            row_idx[has_window],
            trigger_offsets[has_window],
            string_hashes(data, trigger_offsets[has_window], self.length - self.reach),
            window_masks,
        )

    def contexts(self, data: np.ndarray, trigger_offsets: np.ndarray) -> np.ndarray:
        """Return one row of context bytes per trigger, with the trigger starting at column ``reach``."""
        return sliding_window_view(
            np.pad(data, (self.reach, self.length)), self.context_bytes
        )[trigger_offsets]

    def bytes_in(self, window_masks: np.ndarray) -> np.ndarray:
        """Return a mask of each context's bytes from the start of its first window on. Other bytes are irrelevant."""
        first_start = np.where(
            window_masks > 0, self.reach - np.frexp(window_masks)[1], self.context_bytes
        )
        return np.arange(self.context_bytes) >= first_start[:, None]

    def later_windows(
        self, contexts: np.ndarray, window_masks: np.ndarray, doc_ids: np.ndarray
    ) -> np.ndarray:
        """Return a bitmask per phrase of the windows that also occur in a document with a smaller id."""
        parse_order, lcp = _build_suffix_array(contexts[:, self.reach :])
        contexts = contexts[parse_order]
        window_masks = window_masks[parse_order]
        doc_ids = doc_ids[parse_order]
        prefix_lens = np.frexp(window_masks)[1]
        entry_ids, representatives = _build_phrase_dictionary(
            contexts[:, : self.length], self.reach - prefix_lens
        )
        # The dictionary's suffixes are ranked by induction on their length, starting from the triggers.
        ranks = np.cumsum(lcp < self.length - self.reach)[representatives]

        duplicate_masks = np.zeros(len(window_masks), np.uint32)
        for prefix_len in range(1, prefix_lens.max(initial=0) + 1):
            active_entries = np.flatnonzero(prefix_lens[representatives] >= prefix_len)
            first_bytes = contexts[
                representatives[active_entries], self.reach - prefix_len
            ].astype(np.int64)
            ranks[active_entries] = np.unique(
                first_bytes << 32 | ranks[active_entries], return_inverse=True
            )[1]

            bit = np.uint32(1 << prefix_len - 1)
            parse_ranks = np.flatnonzero(window_masks & bit)
            corpus_order = np.sort(ranks[entry_ids[parse_ranks]] << 32 | parse_ranks)
            phrases = corpus_order & 0xFFFFFFFF
            is_group_start = arrays.find_group_starts(
                corpus_order >> 32, np.cumsum(lcp < self.length - prefix_len)[phrases]
            )
            min_doc_ids = np.minimum.reduceat(
                doc_ids[phrases], np.flatnonzero(is_group_start)
            )
            duplicate_masks[
                parse_order[
                    phrases[
                        doc_ids[phrases] > min_doc_ids[np.cumsum(is_group_start) - 1]
                    ]
                ]
            ] |= bit
        return duplicate_masks


def sliding_window_reduce(
    ufunc: np.ufunc, values: np.ndarray, width: int
) -> np.ndarray:
    """Compute the minimum or maximum over each sliding window of ``width`` values, by doubling."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = ufunc(values[:-step], values[step:])
        covered = covered + step
    return values


def string_hashes(data: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Compute 64-bit hashes of the ``length``-byte substrings at ``starts``. ``length`` must be at least 8."""
    words = _sliding_uint64_view(data, 0)
    hashes = np.zeros(len(starts), np.uint64)
    for offset in [*range(0, length - 8, 8), length - 8]:
        hashes = arrays.splitmix64(hashes ^ words[starts + offset])
    return hashes


def _sliding_uint64_view(data: np.ndarray, padding: int) -> np.ndarray:
    return np.ndarray(
        len(data) + padding, "<u8", np.pad(data, (0, padding + 8)), strides=(1,)
    )


def _rolling_hashes(data: np.ndarray, padding: int) -> np.ndarray:
    """Compute base-256 Karp-Rabin hashes times an odd constant. In this base, each update just reads the next word."""
    hashes = _sliding_uint64_view(data, padding) * np.uint64(
        0x9E3779B97F4B << 8 * (8 - _HASHED_BYTES)
    )
    return hashes.view(np.uint32)[1::2].copy()


def _build_suffix_array(suffixes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sort order of the byte rows and each sorted row's longest common prefix (LCP) with the previous."""
    order = np.argsort(
        np.ascontiguousarray(suffixes).view(f"S{suffixes.shape[1]}").ravel()
    )
    mismatches = np.ones((len(order), suffixes.shape[1] + 1), bool)
    mismatches[1:, :-1] = np.diff(suffixes[order], axis=0)
    return order, mismatches.argmax(axis=1)


def _build_phrase_dictionary(
    rows: np.ndarray, starts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Dictionary-encode the phrases ``rows[i, starts[i]:]``, returning entry ids and a representative row per entry."""
    phrases = np.column_stack(
        [starts.astype(np.uint8), rows * (np.arange(rows.shape[1]) >= starts[:, None])]
    )
    values = pa.Array.from_buffers(
        pa.binary(phrases.shape[1]), len(phrases), [None, pa.py_buffer(phrases)]
    )
    dictionary, entry_ids = arrays.distinct(values)
    representatives = np.zeros(len(dictionary), np.int64)
    representatives[entry_ids] = np.arange(len(entry_ids))
    return entry_ids, representatives

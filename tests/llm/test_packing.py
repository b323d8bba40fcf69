"""Tests for best-two-fit sequence packing."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
from tokenizers import Tokenizer

from daybook.llm import best_two_fit, packing, queries
from tests.llm.support import documents, generate_text, with_conflicting_columns
from tests.support import get_dataset_dir, rows


def pack_into_bins(lengths, capacity):
    patterns = best_two_fit.generate_packing_patterns(
        np.bincount(lengths, minlength=capacity + 1)
    )
    return [
        sorted(pattern.elements())
        for pattern, repeats in patterns
        for _ in range(repeats)
    ]


def reference_pack_into_bins(lengths, capacity):
    remaining, bins = sorted(lengths, reverse=True), []
    while remaining:
        current_bin = []
        for length in list(remaining):
            if sum(current_bin) + length <= capacity:
                current_bin.append(length)
                remaining.remove(length)
        swap_capacity = capacity - sum(current_bin[:-1])
        pairs = [
            pair
            for pair in combinations(remaining, 2)
            if current_bin[-1] < sum(pair) <= swap_capacity
        ]
        if len(current_bin) > 1 and pairs:
            best_pair = max(pairs, key=lambda pair: (sum(pair), min(pair)))
            remaining = sorted(
                (
                    Counter([*remaining, current_bin.pop()]) - Counter(best_pair)
                ).elements(),
                reverse=True,
            )
            current_bin += best_pair
        bins.append(sorted(current_bin))
    return bins


def test_swap_uses_fewer_bins_than_greedy_packing():
    assert pack_into_bins([5, 4, 4, 3, 2, 2], 10) == [[2, 3, 5], [2, 4, 4]]


@pytest.mark.parametrize("seed", range(30))
def test_histogram_packing_matches_per_item_reference(seed):
    rng = random.Random(seed)
    lengths = rng.choices(rng.sample(range(1, 41), rng.randint(1, 25)), k=90)
    assert pack_into_bins(lengths, 40) == reference_pack_into_bins(lengths, 40)


def test_pattern_count_stays_small_for_billions_of_items():
    histogram = np.random.default_rng(1).integers(0, 10**8, 2049) * (
        np.arange(2049) > 0
    )
    patterns = list(best_two_fit.generate_packing_patterns(histogram))
    assert (
        sum(pattern.total() * repeats for pattern, repeats in patterns)
        == histogram.sum()
    )
    assert len(patterns) < 3 * 2048


def test_packed_sequences_preserve_all_token_ids_in_order(spark):
    vocabulary = queries.packing_vocabulary()
    tokenizer = Tokenizer.from_str(vocabulary.definition)
    input_rows = [(n, generate_text(n % 23, n)) for n in range(150)]
    input_rows += [
        (200, None),
        (201, "a " * 63),
        (202, "a " * 64),
        (203, generate_text(30_000, 1)),
        (None, "no id"),
        input_rows[3],
    ]
    chunks_df = packing.chunk_documents(
        with_conflicting_columns(documents(spark, input_rows)), vocabulary, 64
    )
    packed_df = packing.pack_chunks(with_conflicting_columns(chunks_df), 64, lanes=3)

    sequences = dict(rows(packing.assemble_sequences(packed_df), "sequence_id", "ids"))
    actual = Counter()
    positions_by_sequence = defaultdict(list)
    for row in packed_df.collect():
        token_ids = np.frombuffer(sequences[row.sequence_id], "<u4")[
            row.offset : row.offset + row.length
        ]
        actual[row.doc_id, row.piece, row.start, tuple(token_ids)] += 1
        positions_by_sequence[row.sequence_id] += range(
            row.offset, row.offset + row.length
        )
    expected = Counter()
    for doc_id, text in input_rows:
        token_ids = (*tokenizer.encode(text or "", add_special_tokens=False).ids, 0)
        expected.update(
            (doc_id, start // 64, start, token_ids[start : start + 64])
            for start in range(0, len(token_ids), 64)
        )
    assert actual == expected
    assert sorted(positions_by_sequence) == list(range(len(positions_by_sequence)))
    assert all(
        sorted(positions) == list(range(len(positions))) and len(positions) <= 64
        for positions in positions_by_sequence.values()
    )


def test_handles_empty_input_and_rejects_oversized_chunks(spark):
    vocabulary = queries.packing_vocabulary()
    assert (
        rows(
            packing.pack_chunks(
                packing.chunk_documents(documents(spark, []), vocabulary)
            )
        )
        == []
    )
    with pytest.raises(ValueError, match="from 1 to 2"):
        packing.pack_chunks(
            packing.chunk_documents(documents(spark, ["a b c"]), vocabulary), capacity=2
        )


def test_sequence_count_is_near_optimal(spark):
    chunks = rows(
        queries.packed_pieces(spark, get_dataset_dir("sf0.01")), "sequence_id", "length"
    )
    assert chunks[-1][0] + 1 <= 1.005 * sum(length for _, length in chunks) / 2048

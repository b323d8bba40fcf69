"""Test near-duplicate clustering against a brute-force pairwise comparison."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from daybook.llm import near_duplicates
from daybook.llm.probminhash import WeightedSets, probability_jaccard, shingle_hashes
from tests.llm.support import documents, generate_text, with_conflicting_columns, words
from tests.support import rows


def weights(text, shingle_size=5):
    tokens = text.lower().split()
    return Counter(
        tuple(tokens[start : start + shingle_size])
        for start in range(max(1, len(tokens) - shingle_size + 1))
    )


def similarity(x, y):
    weight_pairs = np.array([[x[key], y[key]] for key in x | y], float)
    return sum(1 / (weight_pairs / [x[key], y[key]]).max(axis=1).sum() for key in x & y)


def brute_force_clusters(texts):
    weighted_sets, cluster_ids = [weights(text) for text in texts], list(
        range(len(texts))
    )
    for a, b in combinations(range(len(texts)), 2):
        if (
            cluster_ids[a] != cluster_ids[b]
            and similarity(weighted_sets[a], weighted_sets[b]) >= 0.8 - 1e-9
        ):
            low, high = sorted((cluster_ids[a], cluster_ids[b]))
            cluster_ids = [
                low if cluster_id == high else cluster_id for cluster_id in cluster_ids
            ]
    return cluster_ids


def generate_chained_duplicates(count, seed):
    """Generate texts by mutating a few words of an earlier one, giving chained clusters and many borderline pairs."""
    rng = random.Random(seed)
    variants = [words(70, seed) + words(6, 0) * 3]
    while len(variants) < count:
        variants.append(list(rng.choice(variants)))
        for _ in range(rng.randint(0, 3)):
            variants[-1][rng.randrange(88)] = f"w{rng.randrange(3)}"
    return [" ".join(variant) for variant in variants]


def generate_duplicate_clusters(num_clusters, cluster_size):
    """Generate clusters of near-duplicates. Cross-cluster similarity is about 0.7, so clusters share LSH bands."""
    return [
        f"{generate_text(170, 0)} {generate_text(34, cluster + 1)} w{n}"
        for cluster in range(num_clusters)
        for n in range(cluster_size)
    ]


def test_probability_jaccard_matches_reference():
    for seed in range(20):
        x, y = np.random.default_rng(seed).integers(0, 5, (2, 12))
        expected = similarity(
            +Counter(dict(enumerate(x))), +Counter(dict(enumerate(y)))
        )
        assert probability_jaccard(x / x.sum(), y / y.sum()) == pytest.approx(expected)


def test_signature_collision_rate_approximates_similarity():
    texts = ["a " * 30 + "b c d e", "a " * 3 + "b b b b c d f", generate_text(3000, 1)]
    signatures = WeightedSets.of(*shingle_hashes(pa.array(texts), 1)).signatures(4096)
    expected = similarity(weights(texts[0], 1), weights(texts[1], 1))
    assert (signatures[0] == signatures[1]).mean() == pytest.approx(expected, abs=0.025)
    for text, batched_signature in zip(texts, signatures, strict=True):
        assert np.array_equal(
            WeightedSets.of(*shingle_hashes(pa.array([text]), 1)).signatures(4096)[0],
            batched_signature,
        )


@pytest.mark.parametrize("block_shingles", [1 << 16, 1500])
def test_clusters_match_brute_force_regardless_of_block_size(spark, block_shingles):
    boilerplate = generate_text(60, 99)
    texts = (
        generate_chained_duplicates(90, 1)
        + generate_chained_duplicates(12, 2)
        + [f"{boilerplate} {generate_text(n, n)}" for n in range(1, 16)]
    )
    random.Random(1).shuffle(texts)
    expected = brute_force_clusters(texts)
    clusters_df = near_duplicates.cluster_near_duplicates(
        documents(spark, texts), block_shingles=block_shingles
    )
    assert 10 < len(set(expected)) < 60
    assert rows(clusters_df) == [
        (doc_id, cluster_id, cluster_id == doc_id)
        for doc_id, cluster_id in enumerate(expected)
    ]


def test_distances_to_first_match_reference():
    texts = [*generate_chained_duplicates(20, 3), "nothing in common"]
    distances = WeightedSets.of(
        *shingle_hashes(pa.array(texts), 5)
    ).distances_to_first()
    assert distances == pytest.approx(
        [1 - similarity(weights(texts[0]), weights(text)) for text in texts], abs=1e-9
    )


def test_separates_large_similar_clusters_without_cross_block_comparisons(
    spark, monkeypatch
):
    monkeypatch.setattr(
        near_duplicates,
        "_visits",
        lambda *_: pytest.fail("blocks were compared with each other"),
    )
    clusters_df = near_duplicates.cluster_near_duplicates(
        documents(spark, generate_duplicate_clusters(3, 300)), block_shingles=5000
    )
    assert rows(clusters_df, "doc_id", "class_id") == [
        (doc_id, doc_id - doc_id % 300) for doc_id in range(900)
    ]


def test_bridge_document_merges_two_large_clusters(spark):
    bridge_text = " ".join(
        [
            generate_text(170, 0),
            *words(34, 1)[:17],
            *words(170, 0)[-4:],
            *words(34, 2)[:17],
        ]
    )
    assert brute_force_clusters([*generate_duplicate_clusters(3, 1), bridge_text]) == [
        0,
        0,
        2,
        0,
    ]
    clusters_df = near_duplicates.cluster_near_duplicates(
        documents(spark, [*generate_duplicate_clusters(3, 60), bridge_text]),
        block_shingles=5000,
    )
    assert rows(clusters_df.groupBy("class_id").count()) == [(0, 121), (120, 60)]


def test_handles_edge_case_rows(spark):
    long_doc_words = words(150_000, 1)
    threshold_doc_words = words(14, 2)
    input_rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, "Two words"),
        (5, "two\t WORDS"),
        (6, "two other"),
        (6, "two other"),
    ]
    input_rows += [
        (10, " ".join(long_doc_words)),
        (11, " ".join(long_doc_words[:-9000])),
        (12, " ".join(long_doc_words[:100_000] + words(50_000, 3))),
    ]
    input_rows += [
        (20, " ".join(threshold_doc_words)),
        (21, " ".join(threshold_doc_words[:-2])),
        (22, " ".join(threshold_doc_words[3:])),
    ]
    input_rows += [
        (30, "one text"),
        (31, "one text"),
        (31, "another"),
        (32, "another"),
        *[(None, "two words")] * 2,
    ]
    docs = with_conflicting_columns(documents(spark, input_rows))

    cluster_ids = dict(
        rows(near_duplicates.cluster_near_duplicates(docs), "doc_id", "class_id")
    )
    assert list(cluster_ids.values()) == [
        1,
        1,
        1,
        4,
        4,
        6,
        10,
        10,
        12,
        20,
        20,
        22,
        30,
        30,
        30,
    ]
    deduplicated_df = near_duplicates.drop_near_duplicates(docs)
    assert rows(deduplicated_df) == rows(
        docs.filter(
            "doc_id IN (1, 4, 6, 10, 12, 20, 22, 30) OR doc_id IS NULL"
        ).distinct()
    )


def test_handles_empty_input_and_rejects_invalid_threshold(spark):
    assert rows(near_duplicates.drop_near_duplicates(documents(spark, []))) == []
    with pytest.raises(ValueError, match="threshold"):
        near_duplicates.cluster_near_duplicates(documents(spark, []), threshold=0.1)

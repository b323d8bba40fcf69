"""Weighted word shingles, their probability Jaccard similarity, and ProbMinHash signatures that estimate it.

See Ertl, "ProbMinHash: A Class of Locality-Sensitive Hash Algorithms for the (Probability) Jaccard Similarity"
(2020). A shingle's weight is its relative frequency in the text. For texts with no repeated shingles, the measure
reduces to the standard Jaccard similarity.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from daybook.llm import arrays

# Prevents floating-point error from rejecting a similarity that equals the threshold.
TOLERANCE = 1e-9

_SHINGLE_BITS = 48
_ARRIVALS_PER_ROUND = 1 << 16


def shingle_hashes(
    texts: pa.Array, words_per_shingle: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted shingle hashes, including duplicates, and the offsets that delimit the texts.

    Texts are lowercased and split on whitespace. A text that is empty or has too few words is padded to one shingle.
    """
    words = pc.utf8_split_whitespace(pc.utf8_trim_whitespace(pc.utf8_lower(texts)))
    vocabulary, word_idx = arrays.distinct(words.flatten().cast(pa.binary()))
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary.to_numpy(zero_copy_only=False)),
        np.uint64,
    )
    n_words = pc.list_value_length(words).to_numpy()
    padding = np.maximum(words_per_shingle - n_words, 0)
    padded_hashes = np.insert(
        hashes[word_idx], np.repeat(np.cumsum(n_words), padding), 0
    )

    n_shingles = n_words + padding - words_per_shingle + 1
    text_idx, position = arrays.expand_row_indices(n_shingles)
    starts = arrays.lengths_to_bounds(n_words + padding)[text_idx] + position
    factors = arrays.splitmix64(np.arange(1, words_per_shingle + 1)) | 1
    shingles = arrays.splitmix64(
        sum(
            padded_hashes[starts + offset] * factor
            for offset, factor in enumerate(factors)
        )
    )
    keys = np.sort(
        text_idx.astype(np.uint64) << _SHINGLE_BITS | shingles >> (64 - _SHINGLE_BITS)
    )
    return (keys & (1 << _SHINGLE_BITS) - 1).view(np.int64), arrays.lengths_to_bounds(
        n_shingles
    )


@dataclass(frozen=True)
class WeightedSets:
    """A batch of weighted sets, stored as flat arrays sorted by ``owner`` and ``element``. Weights sum to 1 per set."""

    count: int
    owner: np.ndarray
    element: np.ndarray
    weight: np.ndarray

    @classmethod
    def of(cls, shingles: np.ndarray, bounds: np.ndarray) -> "WeightedSets":
        """Build weighted sets from sorted shingle hashes, including duplicates."""
        sizes = np.diff(bounds)
        owner = np.repeat(np.arange(len(sizes)), sizes)
        starts = np.flatnonzero(arrays.find_group_starts(owner, shingles))
        return cls(
            len(sizes),
            owner[starts],
            shingles[starts],
            np.diff(starts, append=len(owner)) / sizes[owner[starts]],
        )

    def signatures(self, n_registers: int) -> np.ndarray:
        """Compute each set's ProbMinHash signature. A register matches with probability equal to two sets' similarity.

        Each element seeds a Poisson process whose rate is its weight. Arrivals are assigned to random registers, and
        each register keeps the earliest. A process stops once it is later than every register of its set, so a set
        costs about one arrival per element instead of one per element and register.
        """
        # Pack the arrival time in the high bits and the element hash in the low bits, so the minimum is the earliest.
        earliest = np.full(
            (self.count, n_registers), np.iinfo(np.uint64).max, np.uint64
        )
        seeds = arrays.splitmix64(self.element)
        active = np.arange(len(seeds))
        last_times = np.zeros(len(seeds))
        n_arrivals = 0
        while len(active):
            n_draws = min(n_registers, max(1, _ARRIVALS_PER_ROUND // len(active)))
            owner, seed = self.owner[active], seeds[active]
            draws = arrays.splitmix64(
                seed
                + np.arange(n_arrivals, n_arrivals + n_draws, dtype=np.uint64)[:, None]
            )
            intervals = -np.log(((draws >> 32) + 0.5) / 2**32)
            intervals[0] += last_times
            times = np.cumsum(intervals, axis=0)
            time_bits = (times / self.weight[active]).astype(np.float32).view(
                np.uint32
            ).astype(np.uint64) << 32
            register = ((draws & 0xFFFFFFFF) * n_registers >> 32).view(np.int64)
            np.minimum.at(
                earliest.ravel(),
                (owner * n_registers + register).ravel(),
                (time_bits | seed >> 32).ravel(),
            )
            is_active = time_bits[-1] <= earliest.max(axis=1)[owner]
            active = active[is_active]
            last_times = times[-1][is_active]
            n_arrivals = n_arrivals + n_draws
        return earliest & 0xFFFFFFFF

    def distances_to_first(self) -> np.ndarray:
        """Return each set's probability Jaccard distance (1 - similarity) to the first set.

        This is a metric; see Moulton and Jiang, "Maximally Consistent Sampling and the Jaccard Index of Probability
        Distributions" (2018).
        """
        elements, element_idx = arrays.distinct(self.element)
        first_weights = np.bincount(
            element_idx, self.weight * (self.owner == 0), len(elements)
        )[element_idx]
        splits = np.searchsorted(self.owner, np.arange(1, self.count))
        return 1 - np.array(
            [
                *map(
                    probability_jaccard,
                    np.split(first_weights, splits),
                    np.split(self.weight, splits),
                )
            ]
        )

    def components(self, threshold: float) -> np.ndarray:
        """Label each set with the index of the first set in its connected component.

        Two sets share an edge if their exact similarity is at least ``threshold``. The graph traversal compares a set
        only with unvisited sets. Sets with fractions ``a`` and ``b`` of their weight on common elements have a
        similarity of at most ``1 / (1/a + 1/b - 1)``. This bound is tight enough that the exact value is computed
        about once per edge.
        """
        elements, element_idx = arrays.distinct(self.element)
        is_shared = np.bincount(element_idx)[element_idx] > 1
        unvisited = (
            np.bincount(self.owner, self.weight * is_shared, self.count)
            >= threshold - TOLERANCE
        )
        bounds = np.searchsorted(self.owner, np.arange(self.count + 1))
        roots = np.arange(self.count)
        current_weights = np.zeros(len(elements))
        entries = np.flatnonzero(is_shared)
        for root in range(self.count):
            frontier, unvisited[root] = [root] if unvisited[root] else [], False
            while frontier and len(entries := entries[unvisited[self.owner[entries]]]):
                current_slice = slice(*bounds[frontier.pop() :][:2])
                current_weights[element_idx[current_slice]] = self.weight[current_slice]
                matched_weights = current_weights[element_idx[entries]]
                overlap_a = np.bincount(
                    self.owner[entries], matched_weights, self.count
                )
                overlap_b = np.bincount(
                    self.owner[entries],
                    self.weight[entries] * (matched_weights > 0),
                    self.count,
                )
                is_candidate = overlap_a * overlap_b > (threshold - TOLERANCE) * (
                    overlap_a + overlap_b - overlap_a * overlap_b
                )
                for other in np.flatnonzero(is_candidate):
                    other_slice = slice(*bounds[other : other + 2])
                    if (
                        probability_jaccard(
                            current_weights[element_idx[other_slice]],
                            self.weight[other_slice],
                        )
                        >= threshold - TOLERANCE
                    ):
                        roots[other], unvisited[other] = root, False
                        frontier.append(other)
                current_weights[element_idx[current_slice]] = 0
        return roots


def probability_jaccard(x: np.ndarray, y: np.ndarray) -> float:
    """Return the sum over common elements ``i`` of ``1 / sum over all j of max(x[j] / x[i], y[j] / y[i])``.

    The arrays only need to hold the common elements; any remaining probability mass belongs to unshared elements.
    Sorting by ``x / y`` determines which argument of each maximum is larger, reducing the double sum to two
    cumulative sums.
    """
    common = (x > 0) & (y > 0)
    order = np.argsort(x[common] / y[common])
    x, y = x[common][order], y[common][order]
    return float(
        np.sum(1 / ((1 - np.cumsum(x)) / x + (np.cumsum(y) + 1 - y.sum()) / y))
    )

"""A linear-chain conditional random field with gradient-ascent training and Viterbi decoding, batched over sequences.

See Lafferty, McCallum and Pereira, "Conditional Random Fields" (2001). Tokens are represented by type: ``features``
has one row of indicator features per type, and ``context[k]`` holds the type of each token's ``k``-th neighbour.
Label 0 is the "outside" label, and every sequence is implicitly padded with it at both ends.
"""

from dataclasses import dataclass

import numpy as np

from daybook.llm import arrays


@dataclass(frozen=True)
class ChainModel:
    """CRF parameters: emission weights by neighbour, feature and label, and transition weights by label pair."""

    weights: np.ndarray
    transitions: np.ndarray

    def emissions(self, features: np.ndarray, context: np.ndarray) -> np.ndarray:
        """Compute the emission score of each label for each token."""
        type_scores = (features @ self.weights).astype(np.float32)
        return sum(
            scores.take(types, axis=0)
            for scores, types in zip(type_scores, context, strict=True)
        )

    def decode(self, emissions: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return the highest-scoring labels for every sequence, using Viterbi decoding.

        If a token's "outside" score leads by more than any two transitions can offset, that label is on the best path
        regardless of its neighbours. Such tokens split the sequences into short segments that are decoded as a batch.
        """
        in_gain = self.transitions - self.transitions[:, :1]
        out_gain = self.transitions - self.transitions[:1]
        max_gain = (in_gain.max(axis=0) + out_gain.max(axis=1)).astype(np.float32)
        is_candidate = np.zeros(len(emissions), bool)
        for label in range(1, len(max_gain)):
            is_candidate |= emissions[:, label] + max_gain[label] > emissions[:, 0]
        steps = _token_indices_by_step(*arrays.find_runs(is_candidate, bounds))

        labels = np.zeros(len(emissions), np.int64)
        scores = []
        backpointers = []
        for tokens in steps:
            paths = (
                scores[-1][: len(tokens), :, None] + self.transitions
                if scores
                else self.transitions[None, :1]
            )
            scores.append(paths.max(axis=1) + emissions[tokens])
            backpointers.append(paths.argmax(axis=1))
        backtracked = np.zeros(0, np.int64)
        for step in reversed(range(len(steps))):
            end_labels = (
                scores[step][len(backtracked) :] + self.transitions[:, 0]
            ).argmax(axis=1)
            labels[steps[step]] = best_labels = np.concatenate(
                [backtracked, end_labels]
            )
            backtracked = (
                backpointers[step][np.arange(len(best_labels)), best_labels]
                if step
                else backtracked
            )
        return labels

    def expectations(
        self, emissions: np.ndarray, bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute per-token label marginals and expected transition counts with the forward-backward algorithm."""
        emit = np.exp(emissions - emissions.max(axis=1, keepdims=True), dtype=float)
        trans = np.exp(self.transitions)
        steps = _token_indices_by_step(bounds[:-1], bounds[1:])
        alphas = []
        for tokens in steps:
            alpha = (alphas[-1][: len(tokens)] @ trans if alphas else trans[0]) * emit[
                tokens
            ]
            alphas.append(alpha / alpha.sum(axis=1, keepdims=True))

        marginals = np.zeros(emit.shape)
        transition_counts = np.zeros(trans.shape)
        next_message = np.zeros((0, len(trans)))
        for tokens, alpha in zip(reversed(steps), reversed(alphas), strict=True):
            beta = np.vstack(
                [
                    next_message @ trans.T,
                    np.tile(trans[:, 0], (len(tokens) - len(next_message), 1)),
                ]
            )
            normalizer = (alpha * beta).sum(axis=1, keepdims=True)
            marginals[tokens] = alpha * beta / normalizer
            transition_counts += trans * (
                (alpha / normalizer)[: len(next_message)].T @ next_message
            )
            transition_counts[:, 0] += marginals[tokens[len(next_message) :]].sum(
                axis=0
            )
            next_message = beta / normalizer * emit[tokens]
        transition_counts[0] += marginals[steps[0]].sum(axis=0) if steps else 0
        return marginals, transition_counts


def fit(
    features: np.ndarray,
    context: np.ndarray,
    bounds: np.ndarray,
    labels: np.ndarray,
    n_labels: int,
    epochs: int = 80,
    l2_penalty: float = 0.05,
) -> ChainModel:
    """Train a CRF with Adam, maximising the log-likelihood minus ``l2_penalty`` times half the squared weight norm."""
    weights = np.zeros((len(context), features.shape[1], n_labels))
    seen = features.any(axis=0)
    model, features = (
        ChainModel(weights[:, seen], np.zeros((n_labels, n_labels))),
        features[:, seen],
    )
    path = np.insert(labels, np.unique(bounds), 0)
    observed_counts = np.bincount(
        path[:-1] * n_labels + path[1:], minlength=n_labels**2
    ).reshape(n_labels, n_labels)
    flat_indices = [
        (types[:, None] * n_labels + np.arange(n_labels)).ravel() for types in context
    ]
    moments = [[0.0, 0.0], [0.0, 0.0]]
    for epoch in range(1, epochs + 1):
        marginals, expected_counts = model.expectations(
            model.emissions(features, context), bounds
        )
        errors = (np.eye(n_labels)[labels] - marginals).ravel()
        type_errors = [
            np.bincount(idx, errors, len(features) * n_labels).reshape(-1, n_labels)
            for idx in flat_indices
        ]
        gradients = (
            features.T @ np.array(type_errors),
            observed_counts - expected_counts,
        )
        for params, gradient, moment in zip(
            (model.weights, model.transitions), gradients, moments, strict=True
        ):
            gradient = gradient - l2_penalty * params
            moment[:] = (
                0.8 * moment[0] + 0.2 * gradient,
                0.9 * moment[1] + 0.1 * gradient**2,
            )
            step = (
                moment[0]
                / (1 - 0.8**epoch)
                / (np.sqrt(moment[1] / (1 - 0.9**epoch)) + 1e-8)
            )
            params += 0.3 * (1 - epoch / (epochs + 1)) * step
    weights[:, seen] = model.weights
    return ChainModel(weights.astype(np.float32), model.transitions)


def _token_indices_by_step(starts: np.ndarray, ends: np.ndarray) -> list[np.ndarray]:
    """Group token indices by time step, longest sequence first, so the active sequences always form a prefix."""
    order = np.argsort(starts - ends, kind="stable")
    starts, neg_lengths = starts[order], (starts - ends)[order]
    return [
        starts[: np.searchsorted(neg_lengths, -step)] + step
        for step in range(-neg_lengths.min(initial=0))
    ]

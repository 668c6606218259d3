"""A binary linear-chain conditional random field (CRF) over hashed word features.

A label sequence's score is the sum of its tagged words' feature weights, plus a transition weight for each pair
of adjacent tagged words. With two labels and untagged boundaries, this can represent any transition matrix.
"""

import math
import unicodedata
from dataclasses import dataclass

import numpy as np

from barloom.llm.batches import offsets, splitmix64

STEM_LENGTHS = (5, 6, 7)
SUFFIX_LENGTH = 4
# The leading rows of ``Words.features`` hold the hashes of the full word and its prefixes.
LEXICAL_FEATURES = 1 + len(STEM_LENGTHS)
SLOT_BITS = 21

_HASH_BASE = 0x9E3779B97F4A7C15
_MAX_WEIGHT = 30.0


@dataclass(frozen=True)
class Words:
    """Flattened words (alphanumeric runs) of a batch of texts. Text ``k`` spans ``bounds[k]:bounds[k + 1]``."""

    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    features: np.ndarray

    @classmethod
    def of(cls, texts: list[str]) -> "Words":
        """Extract hashed features: each word, its prefixes, its suffix and the previous word (0 if missing)."""
        letters = _lower_case_letters("\n".join(texts))
        starts, ends = (
            np.flatnonzero(np.diff(letters > 0, prepend=False, append=False))
            .reshape(-1, 2)
            .T
        )
        text_starts = offsets([len(text) + 1 for text in texts])
        bounds = np.searchsorted(starts, text_starts)

        prefix_sums = np.concatenate(
            [
                np.zeros(1, np.uint64),
                np.cumsum(letters * _powers(_HASH_BASE, len(letters))),
            ]
        )
        inverse_powers = _powers(pow(_HASH_BASE, -1, 1 << 64), len(letters))
        features = np.zeros((LEXICAL_FEATURES + 2, len(starts)), np.uint64)
        spans = [
            (0, starts, ends),
            *((length, starts, starts + length) for length in STEM_LENGTHS),
        ]
        for feature_idx, (length, start, end) in enumerate(
            [*spans, (SUFFIX_LENGTH, ends - SUFFIX_LENGTH, ends)]
        ):
            eligible = np.flatnonzero(ends - starts >= length)
            hashes = (
                prefix_sums[end[eligible]] - prefix_sums[start[eligible]]
            ) * inverse_powers[start[eligible]]
            features[feature_idx, eligible] = splitmix64(hashes ^ feature_idx << 56)
        features[-1, 1:] = splitmix64(features[0, :-1])
        features[-1, bounds[:-1][np.diff(bounds) > 0]] = 0
        text_offsets = np.repeat(text_starts[:-1], np.diff(bounds))
        return cls(bounds, starts - text_offsets, ends - text_offsets, features)

    @property
    def documents(self) -> np.ndarray:
        """The document index of each word."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))

    @property
    def slots(self) -> np.ndarray:
        """Weight indices for each word's features, plus a next-word feature that distinguishes the start of a
        phrase from a benign use of the same word. Index 0 denotes a missing feature and has zero weight.
        """
        next_word_hashes = np.roll(splitmix64(~self.features[0]), -1)
        next_word_hashes[self.bounds[1:][np.diff(self.bounds) > 0] - 1] = 0
        indices = np.vstack([self.features, next_word_hashes])
        indices >>= 64 - SLOT_BITS
        return indices.view(np.int64)


@dataclass(frozen=True)
class ChainTagger:
    weights: np.ndarray
    bias: float
    transition: float

    @classmethod
    def fit(
        cls,
        words: Words,
        labels: np.ndarray,
        l2_penalty: float = 0.05,
        max_iter: int = 40,
    ) -> "ChainTagger":
        """Fit the model by maximising the L2-regularised log-likelihood of ``labels`` with L-BFGS."""
        active_slots, slots = np.unique(np.append(0, words.slots), return_inverse=True)
        slots, doc_indices = (
            slots[1:].reshape(words.slots.shape).astype(np.int32),
            words.documents,
        )
        observed_pairs = np.count_nonzero(
            labels[1:] & labels[:-1] & (doc_indices[1:] == doc_indices[:-1])
        )

        def compute_loss_and_grad(parameters: np.ndarray) -> tuple[float, np.ndarray]:
            bias, transition = parameters[-2:]
            emissions = bias + sum(parameters[row] for row in slots)
            marginals, expected_pairs, log_partition = forward_backward(
                emissions, transition, words.bounds
            )
            errors = marginals - labels
            grad = sum(
                np.bincount(row, errors, len(parameters)) for row in slots
            ).astype(float)
            grad[0], grad[-2:] = 0, (errors.sum(), expected_pairs - observed_pairs)
            loss = (
                log_partition
                - _clip_weights(emissions[labels]).sum()
                - _clip_weights(transition) * observed_pairs
            )
            return (
                loss + l2_penalty * (parameters @ parameters) / 2,
                grad + l2_penalty * parameters,
            )

        initial_params = np.zeros(len(active_slots) + 2)
        initial_params[-2] = math.log((labels.sum() + 1) / (len(labels) + 2))
        fitted_params = _minimise(compute_loss_and_grad, initial_params, max_iter)
        weights = np.zeros(1 << SLOT_BITS, np.float32)
        weights[active_slots] = fitted_params[:-2]
        return cls(weights, *fitted_params[-2:].tolist())

    def marginals(self, words: Words) -> np.ndarray:
        """Return each word's marginal probability of being tagged, given its full text."""
        emissions = self.bias + self.weights[words.slots].sum(axis=0, dtype=float)
        return forward_backward(emissions, self.transition, words.bounds)[0]


def forward_backward(
    emissions: np.ndarray, transition: float, bounds: np.ndarray
) -> tuple[np.ndarray, float, float]:
    """Return the word marginals, the expected number of adjacent tagged pairs, and the log partition function.

    All texts are concatenated into one chain, separated by sentinel words that cannot be tagged.
    """
    odds = np.insert(np.exp(_clip_weights(emissions)), bounds, 0.0)
    coupling = math.exp(_clip_weights(transition))
    forward = _forward_filter_odds(odds, coupling)
    backward = _forward_filter_odds(odds[::-1], coupling)[::-1]
    current_odds = forward[:-1]
    next_odds = backward[1:]
    joint_odds = current_odds * next_odds * coupling
    total = 1 + current_odds + next_odds + joint_odds
    marginals = np.delete(
        (current_odds + joint_odds) / total, bounds[:-1] + np.arange(len(bounds) - 1)
    )
    return marginals, (joint_odds / total).sum(), np.log1p(forward).sum()


def _forward_filter_odds(odds: np.ndarray, coupling: float) -> np.ndarray:
    """Evaluate the recurrence ``r = odds[t] * (1 + coupling * r) / (1 + r)`` in about ``3 * sqrt(n)`` iterations.

    Uses a blocked prefix scan with each step as a 2x2 matrix: compute all blocks' matrix products at once,
    use them to propagate the state between blocks, then evaluate all blocks from their initial states.
    """
    block_size = math.isqrt(len(odds) // 4) + 1
    blocks = (
        np.append(odds, np.zeros(-len(odds) % block_size))
        .reshape(-1, block_size)
        .T.copy()
    )
    tagged, untagged = np.zeros((2, 2, blocks.shape[1]))
    tagged[0] = untagged[1] = 1
    for row in blocks:
        scale = 1 / (tagged + untagged).sum(axis=0)
        tagged, untagged = (untagged + coupling * tagged) * (row * scale), (
            untagged + tagged
        ) * scale
    state, initial_states = 0.0, []
    for a, b, c, d in zip(*tagged.tolist(), *untagged.tolist()):
        initial_states.append(state)
        state = (a * state + b) / (c * state + d)
    states = np.array(initial_states)
    for row in blocks:
        row *= (1 + coupling * states) / (1 + states)
        states = row
    return blocks.T.ravel()[: len(odds)]


def _minimise(
    loss_fn, x: np.ndarray, max_iter: int, history_size: int = 6
) -> np.ndarray:
    """Minimise ``loss_fn`` starting from ``x``, using L-BFGS with a backtracking line search."""
    (loss, grad), history = loss_fn(x), []
    for _ in range(max_iter):
        direction, alphas = -grad, []
        for step, grad_diff in reversed(history):
            alphas.append(step @ direction / (step @ grad_diff))
            direction = direction - alphas[-1] * grad_diff
        step, grad_diff = (
            history[-1] if history else (grad, grad * max(np.linalg.norm(grad), 1))
        )
        direction = direction * (step @ grad_diff) / max(grad_diff @ grad_diff, 1e-300)
        for (step, grad_diff), alpha in zip(history, reversed(alphas)):
            direction = (
                direction + (alpha - grad_diff @ direction / (step @ grad_diff)) * step
            )
        while (decrease := -(grad @ direction)) > 1e-9 and (
            trial := loss_fn(x + direction)
        )[0] > loss - 1e-4 * decrease:
            direction = direction / 4
        if decrease <= 1e-9:
            break
        history = [*history, (direction, trial[1] - grad)][-history_size:]
        x, (loss, grad) = x + direction, trial
    return x


def _clip_weights(weights):
    return np.clip(weights, -_MAX_WEIGHT, _MAX_WEIGHT)


def _lower_case_letters(text: str) -> np.ndarray:
    """Return each character's lowercase code point, or 0 if it is not a letter, mark or digit."""
    code_points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    lookup = np.zeros(code_points.max(initial=0) + 1, np.uint64)
    for code_point in np.flatnonzero(np.bincount(code_points)).tolist():
        if unicodedata.category(chr(code_point))[0] in "LMN":
            lookup[code_point] = ord(chr(code_point).lower()[0])
    return lookup[code_points]


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, np.uint64))

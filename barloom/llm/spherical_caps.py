"""Spherical-cap filters from random product codes (Becker, Ducas, Gama and Laarhoven, 2016).

Each filter is a direction, and a unit vector matches it if their dot product is at least ``height``. Similar
vectors tend to match the same filters. A product code splits a rotated space into blocks and assigns each block
a few random codewords; every combination of one codeword per block is a direction. This structure allows
listing all filters that a vector matches without evaluating the millions that it does not.
"""

import math
from dataclasses import dataclass, replace

import numpy as np

from barloom.llm.batches import positions_in_runs

# Low-dimensional vectors are embedded in this many dimensions, so a small cap stays wider than the angles of interest.
_MIN_DIMENSIONS = 48
_MAX_CODEWORDS = 256
# The filters that a vector matches within one code overlap, so many sparse codes need fewer rows than a few dense ones.
_MATCHES_PER_CODE = 0.5
_FALSE_POSITIVES_PER_FILTER = 0.05
_TRIAL_PAIRS = 8000


@dataclass(frozen=True)
class CapFilters:
    """A set of ``codes`` independent product codes of ``words ** blocks`` directions, regenerated from ``seed``."""

    dimensions: int
    blocks: int
    words: int
    height: float
    codes: int
    seed: int

    @classmethod
    def design(
        cls,
        dimensions: int,
        num_vectors: int,
        threshold: float,
        recall: float,
        seed: int,
    ) -> "CapFilters":
        """Choose filters that reach ``recall`` for pairs at cosine ``threshold``, with few false positives.

        The caps shrink as ``num_vectors`` grows. After a random rotation, collision probability depends only on
        a pair's angle, so synthetic pairs can estimate it for one code and give the number of codes for any dataset.
        """
        cap_fraction = _FALSE_POSITIVES_PER_FILTER / max(num_vectors, 100)
        num_directions = _MATCHES_PER_CODE / cap_fraction
        num_blocks = max(2, math.ceil(math.log(num_directions, _MAX_CODEWORDS)))
        single_code = cls(
            dimensions,
            num_blocks,
            math.ceil(num_directions ** (1 / num_blocks)),
            0.0,
            1,
            seed,
        )
        single_code = replace(
            single_code,
            height=_cap_height(single_code.block_width * num_blocks, cap_fraction),
        )
        collision_rate = single_code._success_rate(threshold)
        if collision_rate <= 0:
            raise ValueError(
                f"cosine {threshold} is too low for filters over {num_vectors} vectors"
            )
        return replace(
            single_code,
            codes=math.ceil(
                math.log1p(-recall) / math.log1p(-min(collision_rate, 0.9))
            ),
        )

    @property
    def block_width(self) -> int:
        return math.ceil(max(self.dimensions, _MIN_DIMENSIONS) / self.blocks)

    def codebook(self, code_index: int) -> np.ndarray:
        """Return codewords in the input space, indexed by ``[block, word]``. A direction sums one from each block."""
        rng = np.random.default_rng([self.seed, code_index])
        rotation, _ = np.linalg.qr(
            rng.standard_normal((self.blocks * self.block_width, self.dimensions))
        )
        codewords = _normalise(
            rng.standard_normal((self.blocks, self.words, self.block_width))
        )
        return (
            codewords
            @ rotation.reshape(self.blocks, self.block_width, -1)
            / math.sqrt(self.blocks)
        )

    def decode(
        self, unit_vectors: np.ndarray, codebook: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the row indices and filter ids of all matches between ``unit_vectors`` and the code's filters.

        A partial combination of codewords is pruned once the best codewords of the remaining blocks can no
        longer raise its score to ``height``, so the cost scales with the number of matches.
        """
        scores = unit_vectors @ codebook.transpose(0, 2, 1)
        max_scores = scores.max(axis=2)
        rows = np.flatnonzero(max_scores.sum(axis=0) >= self.height)
        scores = scores[:, rows]
        max_scores = max_scores[:, rows]
        row_idx = np.arange(len(rows))
        partial_sums = np.zeros(len(rows))
        filter_ids = np.zeros(len(rows), np.int64)
        # Scores lie in [-1, 1], so offsetting rows by 8 lets one sorted array serve every row's binary search.
        offsets = 8.0 * np.arange(len(rows))
        for block in range(self.blocks):
            order = np.argsort(-scores[block], axis=1)
            sorted_scores = np.take_along_axis(scores[block], order, axis=1)
            cutoffs = (
                self.height
                - partial_sums
                - max_scores[block + 1 :].sum(axis=0)[row_idx]
            )
            ends = np.searchsorted(
                (offsets[:, None] - sorted_scores).ravel(),
                offsets[row_idx] - cutoffs,
                side="right",
            )
            counts = ends - row_idx * self.words
            row_idx = np.repeat(row_idx, counts)
            ranks = positions_in_runs(counts)
            partial_sums = (
                np.repeat(partial_sums, counts) + sorted_scores[row_idx, ranks]
            )
            filter_ids = (
                np.repeat(filter_ids, counts) * self.words + order[row_idx, ranks]
            )
        return rows[row_idx], filter_ids

    def _success_rate(self, cosine: float) -> float:
        """Estimate one code's collision probability for a pair at ``cosine``, minus two standard errors."""
        trial = replace(self, dimensions=self.blocks * self.block_width)
        rng = np.random.default_rng([self.seed, 0, 1])
        first, orthogonal = _normalise(
            rng.standard_normal((2, _TRIAL_PAIRS, trial.dimensions))
        )
        orthogonal = _normalise(
            orthogonal - first * (first * orthogonal).sum(axis=1, keepdims=True)
        )
        second = cosine * first + math.sqrt(1 - cosine**2) * orthogonal
        matches = [
            set(zip(*trial.decode(vectors, trial.codebook(0))))
            for vectors in (first, second)
        ]
        num_collisions = len({row for row, _ in matches[0] & matches[1]})
        return (num_collisions - 2 * math.sqrt(num_collisions)) / _TRIAL_PAIRS


def _cap_height(dimensions: int, cap_fraction: float) -> float:
    """Return the dot product that a random direction exceeds with probability ``cap_fraction``."""
    angles = np.linspace(0, math.pi, 20_001)
    cumulative_area = np.cumsum(np.sin(angles) ** (dimensions - 2))
    return math.cos(
        angles[np.searchsorted(cumulative_area, cap_fraction * cumulative_area[-1])]
    )


def _normalise(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)

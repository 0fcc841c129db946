"""Plan sequence packing using only the histogram of chunk lengths.

Based on Krell et al., "Efficient Sequence Packing without Cross-contamination" (2021). Planning cost and plan
size depend on the sequence length, not on the number of chunks.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter
from typing import NamedTuple

import numpy as np

_ROUNDS = 12
_STEPS_PER_ROUND = 60
# Length thresholds, as fractions of a sequence, up to which a chunk is released from its pattern to fill gaps.
_FILLER_RATIOS = (0, 0.03, 0.06, 0.12, 0.2, 0.25)


class PackingPattern(NamedTuple):
    """A sequence layout used ``repeats`` times. ``parts`` holds its (chunk length, chunk count) pairs."""

    parts: tuple[tuple[int, int], ...]
    repeats: int


def plan_patterns(histogram: np.ndarray) -> list[PackingPattern]:
    """Return patterns that pack exactly ``histogram[n]`` chunks of each length n.

    The last index of the histogram is the sequence capacity. Repeat counts for all patterns that fill a
    sequence with up to three chunks are fitted to the histogram and rounded, and the remaining chunks are
    packed by best fit. If that leaves gaps, the three-chunk patterns with the shortest chunks are broken up
    to fill them, provided this reduces the number of sequences.
    """
    capacity = len(histogram) - 1
    candidates = enumerate_full_patterns(histogram)
    selected, repeats = fit_repeats(candidates, histogram)
    fitted = sorted(zip(repeats.tolist(), candidates[selected].tolist()), reverse=True)
    lower_bound = -(
        sum(length * count for length, count in enumerate(histogram.tolist()))
        // -capacity
    )
    plans = []
    for ratio in _FILLER_RATIOS:
        retained = [
            (count, lengths)
            for count, lengths in fitted
            if not 0 < lengths[2] <= ratio * capacity
        ]
        plans.append(_round_to_plan(retained, histogram.tolist()))
        if sequences(plans[-1]) == lower_bound:
            break
    return min(plans, key=sequences)


def sequences(plan: list[PackingPattern]) -> int:
    return sum(pattern.repeats for pattern in plan)


def _round_to_plan(
    fitted: list[tuple[float, list[int]]], remaining: list[int]
) -> list[PackingPattern]:
    plan = []
    for repeats, lengths in fitted:
        parts = Counter(length for length in lengths if length)
        if num_sequences := min(
            round(repeats),
            *(remaining[length] // count for length, count in parts.items()),
        ):
            plan.append(PackingPattern(tuple(parts.items()), num_sequences))
            for length, count in parts.items():
                remaining[length] -= count * num_sequences
    return plan + pack_best_fit(remaining)


def enumerate_full_patterns(histogram: np.ndarray) -> np.ndarray:
    """Return all descending triples of observed lengths that fill a sequence exactly. 0 marks an unused slot."""
    capacity = len(histogram) - 1
    is_present = np.concatenate([[True], histogram[1:] > 0])
    patterns = [np.empty((0, 3), np.int32)]
    for first in np.flatnonzero(is_present):
        remaining = capacity - first
        second = np.arange((remaining + 1) // 2, min(first, remaining) + 1)
        second = second[is_present[second] & is_present[remaining - second]]
        patterns.append(
            np.column_stack(
                [np.full(len(second), first), second, remaining - second]
            ).astype(np.int32)
        )
    return np.concatenate(patterns)


def fit_repeats(
    patterns: np.ndarray, histogram: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fit the histogram by non-negative least squares, returning pattern indices and their repeat counts.

    Residuals are weighted by length because long chunks are harder to place afterwards. This is an
    active-set method: each round adds the pattern with the steepest descent for every length, solves for
    the active patterns, and drops those whose repeat count is zero.
    """
    weights = np.arange(len(histogram)) / len(histogram)
    active = np.empty(0, np.int64)
    repeats = np.empty(0)
    for _ in range(_ROUNDS):
        gains = _descent_direction(
            patterns,
            weights
            * (
                histogram
                - _count_pieces_by_length(patterns[active], repeats, len(histogram))
            ),
        )
        gains[active] = 0
        entering = np.unique(
            np.concatenate([_best_per_length(column, gains) for column in patterns.T])
        )
        active = np.concatenate([active, entering])
        repeats = np.concatenate([repeats, np.zeros(len(entering))])
        repeats = _solve(patterns[active], repeats, histogram, weights)
        active = active[repeats > 0]
        repeats = repeats[repeats > 0]
    return active, repeats


def _count_pieces_by_length(
    patterns: np.ndarray, repeats: np.ndarray, num_bins: int
) -> np.ndarray:
    return np.bincount(patterns.ravel(), repeats.repeat(patterns.shape[1]), num_bins)


def _descent_direction(patterns: np.ndarray, residuals: np.ndarray) -> np.ndarray:
    return sum(residuals[column] for column in patterns.T)


def _best_per_length(lengths: np.ndarray, gains: np.ndarray) -> np.ndarray:
    max_gains = np.zeros(lengths.max(initial=0) + 1)
    np.maximum.at(max_gains, lengths, gains)
    best_indices = np.flatnonzero((gains == max_gains[lengths]) & (gains > 1e-6))
    return best_indices[np.unique(lengths[best_indices], return_index=True)[1]]


def _solve(
    patterns: np.ndarray,
    repeats: np.ndarray,
    histogram: np.ndarray,
    weights: np.ndarray,
) -> np.ndarray:
    """Run accelerated projected gradient descent, with smaller steps for patterns whose lengths are widely shared."""
    step_sizes = 1 / _descent_direction(
        patterns,
        weights
        * _count_pieces_by_length(patterns, np.ones(len(patterns)), len(histogram)),
    )
    lookahead = repeats
    for step in range(_STEPS_PER_ROUND):
        residuals = weights * (
            histogram - _count_pieces_by_length(patterns, lookahead, len(histogram))
        )
        previous = repeats
        repeats = np.maximum(
            lookahead + step_sizes * _descent_direction(patterns, residuals), 0
        )
        lookahead = repeats + step / (step + 3) * (repeats - previous)
    return repeats


def pack_best_fit(histogram: list[int]) -> list[PackingPattern]:
    """Pack chunks with best-fit decreasing, filling identical sequences in bulk."""
    capacity = len(histogram) - 1
    bins: list[tuple[int, PackingPattern]] = []
    for length in range(capacity, 0, -1):
        remaining = histogram[length]
        while remaining:
            index = bisect_left(bins, (length,))
            free_space, (parts, repeats) = (
                bins.pop(index) if index < len(bins) else (capacity, ((), remaining))
            )
            per_bin = min(free_space // length, remaining)
            num_filled = min(repeats, remaining // per_bin)
            insort(
                bins,
                (
                    free_space - per_bin * length,
                    PackingPattern((*parts, (length, per_bin)), num_filled),
                ),
            )
            if parts and num_filled < repeats:
                insort(bins, (free_space, PackingPattern(parts, repeats - num_filled)))
            remaining -= per_bin * num_filled
    return [pattern for _, pattern in bins]

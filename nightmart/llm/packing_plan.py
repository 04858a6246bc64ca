"""Compute a bin-packing plan for training sequences from the histogram of chunk lengths alone.

A configuration is a multiset of lengths that fits in one sequence. The linear program of Gilmore and Gomory
(1961) minimizes the number of sequences that cover the histogram, allowing fractional configuration counts.
It is solved by multiplicative weights: each length has a price, a knapsack finds the highest-value
configurations, and selecting one decays the prices of its lengths. Runtime depends on the capacity, not on
the number of chunks.
"""

from __future__ import annotations

import math
from bisect import bisect_left, insort
from collections import Counter

import numpy as np

Configuration = tuple[int, ...]

# Initial prices are slightly superlinear in length, so that short chunks are saved for filling gaps.
_PRICE_EXPONENT = 1.004
# Price decay rate as a length's demand is covered, and the maximum fraction of that demand covered per step.
_DECAY, _STEP = 0.004, 0.5
# Reuse a knapsack solution while its configurations are within this relative tolerance of the best value.
_TOLERANCE = 0.001
# Prices are adjusted between attempts until a solution is provably within this relative optimality gap.
_GAP, _ATTEMPTS = 0.001, 8
_EPSILON = 1e-6


def plan_sequences(demand: np.ndarray) -> Counter[Configuration]:
    """Return integer configuration counts that hold exactly ``demand[length]`` chunks of each length.

    The capacity is the last index of ``demand``.
    """
    solution = solve_configurations(demand)
    fullest_first = sorted(
        solution, key=lambda lengths: (sum(lengths), lengths), reverse=True
    )
    plan, remaining = Counter(), demand.copy()
    for round_fn in (
        lambda x: math.floor(x + _EPSILON),
        lambda x: math.ceil(x - _EPSILON),
    ):
        for lengths in fullest_first:
            counts = Counter(lengths)
            copies = min(
                round_fn(solution[lengths]) - plan[lengths],
                *(remaining[size] // n for size, n in counts.items()),
            )
            plan[lengths] += int(copies)
            np.subtract.at(remaining, list(lengths), copies)
    return _add_by_best_fit(+plan, remaining)


def solve_configurations(demand: np.ndarray) -> dict[Configuration, float]:
    """Return the best fractional solution to the configuration LP found in at most ``_ATTEMPTS`` attempts."""
    fill_ratio = np.arange(len(demand)) / (len(demand) - 1)
    prices = fill_ratio**_PRICE_EXPONENT * (demand > 0)
    lower_bound = demand @ fill_ratio
    solutions = []
    for _ in range(_ATTEMPTS):
        solutions.append(_cover(demand, prices))
        if solutions[-1]:
            # Scaling prices so that no configuration costs more than one sequence gives a feasible dual solution.
            lower_bound = max(
                lower_bound,
                demand @ prices / _Knapsack(prices, demand).worth_with.max(),
            )
        if sum(solutions[-1].values()) <= math.ceil(lower_bound - _EPSILON) * (
            1 + _GAP
        ):
            break
        prices = prices * _cost_per_price(solutions[-1], prices, demand)
    return min(solutions, key=lambda solution: sum(solution.values()))


class _Knapsack:
    """Finds the highest-value configuration containing each length, by dynamic programming over capacity."""

    def __init__(self, prices: np.ndarray, available: np.ndarray):
        self._capacity = capacity = len(prices) - 1
        # A sequence holds at most one chunk over half its capacity, so only shorter ones fill the remainder.
        # Binary splitting into bundles of 1, 2, 4, ... copies can represent any available count.
        self._bundles: list[Configuration] = [()]
        for length in np.flatnonzero(available[: capacity // 2 + 1])[::-1].tolist():
            copies = min(int(available[length]), capacity // length)
            bundle = 1
            while copies > 0:
                self._bundles.append((length,) * min(bundle, copies))
                copies, bundle = copies - bundle, 2 * bundle

        best_value = np.zeros(capacity + 1)
        self._last_taken = np.zeros(
            (len(self._bundles), capacity + 1), np.min_scalar_type(len(self._bundles))
        )
        for bundle_idx, bundle in enumerate(self._bundles[1:], 1):
            size = bundle[0] * len(bundle)
            candidate_value = best_value[: capacity + 1 - size] + prices[
                bundle[0]
            ] * len(bundle)
            is_better = candidate_value > best_value[size:]
            np.copyto(best_value[size:], candidate_value, where=is_better)
            self._last_taken[bundle_idx] = self._last_taken[bundle_idx - 1]
            self._last_taken[bundle_idx, size:][is_better] = bundle_idx
        self.worth_with = np.where(available > 0, prices + best_value[::-1], 0)

    def dearest_with(self, length: int) -> Configuration:
        lengths, bundle_idx = [length], len(self._bundles)
        while bundle_idx := self._last_taken[
            bundle_idx - 1, self._capacity - sum(lengths)
        ]:
            lengths += self._bundles[bundle_idx]
        return tuple(sorted(lengths, reverse=True))


def _cover(demand: np.ndarray, prices: np.ndarray) -> dict[Configuration, float]:
    """Greedily add the highest-value configurations, decaying their prices, until all demand is covered."""
    solution: dict[Configuration, float] = Counter()
    remaining, prices = demand.astype(float), prices.copy()
    while prices.any():
        knapsack = _Knapsack(prices, np.ceil(remaining) * (prices > 0))
        min_value = knapsack.worth_with.max() * (1 - _TOLERANCE)
        for length in np.flatnonzero(knapsack.worth_with >= min_value)[::-1].tolist():
            lengths = knapsack.dearest_with(length)
            while (
                all(current_prices := [prices[size] for size in lengths])
                and sum(current_prices) >= min_value
            ):
                counts = Counter(lengths).items()
                step = min(
                    min(max(_STEP * demand[size] / n, 1), remaining[size] / n)
                    for size, n in counts
                )
                solution[lengths] += step
                for size, n in counts:
                    remaining[size] -= n * step
                    prices[size] *= (
                        math.exp(-_DECAY * n * step / demand[size])
                        if remaining[size] > _EPSILON
                        else 0
                    )
    return solution


def _cost_per_price(
    solution: dict[Configuration, float], prices: np.ndarray, demand: np.ndarray
) -> np.ndarray:
    """Return each length's cost in sequences per unit of price, which is highest in underfilled sequences."""
    cost = np.zeros(len(demand))
    for lengths, copies in solution.items():
        np.add.at(cost, list(lengths), copies / prices[list(lengths)].sum())
    return cost / np.maximum(demand, 1)


def _add_by_best_fit(
    plan: Counter[Configuration], remaining: np.ndarray
) -> Counter[Configuration]:
    """Add the chunks left over after rounding to the plan using best-fit decreasing."""
    capacity = len(remaining) - 1
    by_free_space = sorted((capacity - sum(lengths), lengths) for lengths in plan)
    for length in np.repeat(np.arange(capacity + 1), remaining)[::-1].tolist():
        free_space, best_fit = capacity, ()
        if (idx := bisect_left(by_free_space, (length,))) < len(by_free_space):
            free_space, best_fit = by_free_space[idx]
            plan[best_fit] -= 1
            if not plan[best_fit]:
                del plan[best_fit], by_free_space[idx]
        extended = tuple(sorted((*best_fit, length), reverse=True))
        if extended not in plan:
            insort(by_free_space, (free_space - length, extended))
        plan[extended] += 1
    return plan

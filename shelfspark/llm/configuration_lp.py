"""Bin packing over a length histogram, using the configuration linear program (Gilmore and Gomory, 1961).

A configuration is a list of lengths that fit in one bin. The LP chooses how often to use each configuration to meet
the demand for every length with the fewest bins. Its cost depends on the bin capacity, not on the number of items.
"""

import math
from collections import Counter
from collections.abc import Mapping
from itertools import product

import numpy as np

Configuration = tuple[int, ...]

# Search grid for rounding: the fraction of each configuration's usage to retain, and the maximum padding per bin.
_RETAINED_FRACTIONS = (1.0, 0.8, 0.5)
_PADDING_FRACTIONS = (1.0, 0.002, 0.0)


def compute_knapsack_values(prices: np.ndarray) -> np.ndarray:
    """For each capacity, compute the maximum sum of `prices[length]` over lengths that fill it exactly."""
    values = np.zeros(len(prices))
    for capacity in range(1, len(prices)):
        values[capacity] = np.max(prices[1 : capacity + 1] + values[capacity - 1 :: -1])
    return values


def _backtrack_knapsack(
    capacity: int, prices: np.ndarray, values: np.ndarray
) -> list[int]:
    """Backtrack through the knapsack table, updating visited entries for prices that dropped since it was built."""
    lengths = []
    while capacity:
        totals = prices[1 : capacity + 1] + values[capacity - 1 :: -1]
        length = int(totals.argmax()) + 1
        values[capacity] = totals[length - 1]
        capacity -= length
        if prices[length] > 0:
            lengths.append(length)
    return lengths


def solve_fractional(
    demand: np.ndarray, num_phases: int = 96, decay_rate: float = 0.2
) -> Mapping[Configuration, float]:
    """Compute the fractional usage of each configuration. `demand` is indexed by length, from 0 to the capacity.

    Uses multiplicative weights: a length's price starts at its size and decays by a factor of `exp(-decay_rate)` as its
    demand is met, which favors lengths with more unmet demand. Each phase prices all configurations with one knapsack
    table and meets another fraction of each length's demand using the highest-priced configurations containing it.
    A length with no remaining demand represents padding and has a negative price.
    """
    capacity = len(demand) - 1
    lengths = np.arange(len(demand), dtype=float)
    prices = np.where(demand > 0, lengths, -lengths)
    unmet = demand.astype(float).tolist()
    tolerance = (1e-9 * demand).tolist()
    max_step = (2 * demand / num_phases).tolist()
    usage = Counter()
    for phases_left in reversed(range(num_phases)):
        values = compute_knapsack_values(prices)
        for required_length in np.flatnonzero(demand)[::-1].tolist():
            target = float(demand[required_length]) * phases_left / num_phases
            while unmet[required_length] - target > tolerance[required_length]:
                configuration = (
                    required_length,
                    *_backtrack_knapsack(capacity - required_length, prices, values),
                )
                length_counts = Counter(configuration)
                step_limits = (
                    min(unmet[length], max_step[length]) / count
                    for length, count in length_counts.items()
                )
                step = min(
                    (unmet[required_length] - target) / length_counts[required_length],
                    *step_limits
                )
                usage[tuple(sorted(configuration, reverse=True))] += step
                for length, count in length_counts.items():
                    unmet[length] -= step * count
                    decayed_price = prices[length] * math.exp(
                        -decay_rate * step * count / demand[length]
                    )
                    prices[length] = (
                        decayed_price if unmet[length] > tolerance[length] else -length
                    )
    return usage


def fill_best_fit(
    bins: Mapping[Configuration, int], demand: np.ndarray
) -> Counter[Configuration]:
    """Return `bins` with the remaining `demand` packed by best-fit decreasing, opening new bins as needed."""
    capacity, unmet = len(demand) - 1, demand.tolist()
    bins_by_slack: list[list[tuple[Configuration, int]]] = [[] for _ in demand]
    for configuration, count in bins.items():
        bins_by_slack[capacity - sum(configuration)].append((configuration, count))
        for length in configuration:
            unmet[length] -= count
    for length in range(capacity, 0, -1):
        while unmet[length]:
            slack = next(
                (slack for slack in range(length, capacity) if bins_by_slack[slack]),
                capacity,
            )
            configuration, num_bins = (
                bins_by_slack[slack].pop()
                if bins_by_slack[slack]
                else ((), unmet[length])
            )
            items_per_bin = min(slack // length, unmet[length])
            num_filled = min(num_bins, unmet[length] // items_per_bin)
            if configuration and num_filled < num_bins:
                bins_by_slack[slack].append((configuration, num_bins - num_filled))
            bins_by_slack[slack - items_per_bin * length].append(
                (configuration + (length,) * items_per_bin, num_filled)
            )
            unmet[length] -= num_filled * items_per_bin
    plan = Counter()
    for configuration, count in (
        entry for entries in bins_by_slack for entry in entries
    ):
        plan[tuple(sorted(configuration, reverse=True))] += count
    return plan


def round_solution(
    usage: Mapping[Configuration, float], demand: np.ndarray
) -> Counter[Configuration]:
    """Round `usage` down to integer bin counts, then pack the remaining items to meet `demand` exactly.

    The remaining items pack better when there are enough of them, so this also tries dropping the most padded
    configurations and a fraction of the others, and returns the solution with the fewest bins.
    """
    capacity = len(demand) - 1

    def round_and_fill(
        retained_fraction: float, padding_fraction: float
    ) -> Counter[Configuration]:
        min_fill = capacity * (1 - padding_fraction)
        bins = {
            config: int(count * retained_fraction)
            for config, count in usage.items()
            if sum(config) >= min_fill
        }
        return fill_best_fit(+Counter(bins), demand)

    return min(
        (
            round_and_fill(*fractions)
            for fractions in product(_RETAINED_FRACTIONS, _PADDING_FRACTIONS)
        ),
        key=Counter.total,
    )

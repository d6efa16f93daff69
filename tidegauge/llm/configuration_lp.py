"""Bin packing of a length histogram into as few sequences as possible, using the configuration linear program (LP).

A configuration is a multiset of lengths that fits in one sequence. The LP minimises the fractional number of sequences
whose configurations cover the demand (piece count) for every length (Gilmore and Gomory, 1961). It is solved by
multiplicative weights (Garg and Könemann, 1998): each length has a price, a knapsack finds the highest-value
configurations, and covering a length lowers its price, until all demand is met. Runtime depends on the capacity, not
on the number of pieces.
"""

from bisect import bisect_left, insort
from collections import Counter, defaultdict

import numpy as np

# Fraction of each length's demand that may be covered between two price updates.
STEP = 0.25
# Price decay rates. The slowest fills sequences exactly when short pieces are plentiful, and the faster ones distribute
# scarce short pieces more evenly. They are tried in order until a plan reaches the lower bound on the sequence count.
RATES = (0.0002, 0.002, 0.02, 0.2)
EPSILON = 1e-9

Configuration = tuple[int, ...]


def solve_unbounded_knapsack(prices: np.ndarray) -> np.ndarray:
    """Return the optimal unbounded knapsack value for every capacity. Unavailable lengths have a price of -inf."""
    values = np.zeros(len(prices))
    for length, price in enumerate(prices.tolist()):
        if values[length] < price:
            while length < len(values):
                np.maximum(
                    values[length:], values[:-length] + price, out=values[length:]
                )
                length, price = 2 * length, 2 * price
    return values


def backtrack_configuration(
    length: int, prices: np.ndarray, values: np.ndarray
) -> list[int]:
    """Build a configuration containing `length` by backtracking through the knapsack table over available lengths."""
    pieces, space = [length], len(values) - 1 - length
    while (scores := prices[space::-1] + values[: space + 1])[
        remaining := scores.argmax().item()
    ] > 0:
        pieces.append(space - remaining)
        space = remaining
    return pieces


def solve_relaxation(histogram: np.ndarray, rate: float) -> dict[Configuration, float]:
    """Solve the LP relaxation, returning fractional sequence counts per configuration that cover the histogram exactly.

    Each configuration exhausts the budget of one of its lengths, so there are at most 1 + 1 / STEP per length.
    """
    demand = histogram.astype(np.float64)
    solution = defaultdict(float)
    budget = np.maximum(STEP * histogram, 1)
    # Superlinear initial prices favour full configurations with longer pieces, saving short pieces to fill gaps.
    prices = np.arange(len(histogram)) ** (1 + rate)
    while (is_active := demand > EPSILON * budget).any():
        active_prices = np.where(is_active, prices, -np.inf)
        values = solve_unbounded_knapsack(active_prices)
        threshold = (1 - 2 * rate) * values[-1]

        # Reuse one knapsack solve for many configurations. A length is deactivated once its budget is exhausted.
        step_budget = np.minimum(budget, demand)
        remaining = step_budget.tolist()
        for longest in np.flatnonzero(active_prices + values[::-1] >= threshold)[
            ::-1
        ].tolist():
            while active_prices[longest] > 0:
                pieces = backtrack_configuration(longest, active_prices, values)
                if sum(active_prices[length] for length in pieces) < threshold:
                    break
                counts = Counter(pieces)
                amount = min(remaining[length] / n for length, n in counts.items())
                solution[tuple(sorted(pieces, reverse=True))] += amount
                for length, n in counts.items():
                    remaining[length] -= n * amount
                    if remaining[length] <= EPSILON * budget[length]:
                        active_prices[length] = -np.inf

        covered = step_budget - remaining
        demand -= covered
        prices *= (1 - rate) ** (covered / budget)
    return solution


def best_fit_decreasing(histogram: np.ndarray) -> list[Configuration]:
    """Pack pieces in descending length order, placing each in the sequence where it leaves the least free space."""
    capacity = len(histogram) - 1
    sequences, free_space = [], []
    for length in np.repeat(np.arange(capacity + 1), histogram)[::-1].tolist():
        if (idx := bisect_left(free_space, (length, 0))) == len(free_space):
            free_space.append((capacity, len(sequences)))
            sequences.append([])
        space, sequence_id = free_space.pop(idx)
        sequences[sequence_id].append(length)
        insort(free_space, (space - length, sequence_id))
    return list(map(tuple, sequences))


def round_fractional_solution(
    histogram: np.ndarray, solution: dict[Configuration, float]
) -> Counter[Configuration]:
    """Round a fractional solution down and pack the remaining pieces with best-fit decreasing."""
    plan, remaining = Counter(), histogram.tolist()
    for configuration, amount in solution.items():
        counts = Counter(configuration)
        if n_sequences := min(
            int(amount + EPSILON),
            *(remaining[length] // n for length, n in counts.items()),
        ):
            plan[configuration] = n_sequences
            for length, n in counts.items():
                remaining[length] -= n * n_sequences
    return plan + Counter(best_fit_decreasing(np.array(remaining)))


def plan_packing(histogram: np.ndarray) -> Counter[Configuration]:
    """Return the sequence count per configuration that packs exactly `histogram[n]` pieces of each length n >= 1.

    The sequence capacity is the histogram's last index.
    """
    capacity = len(histogram) - 1
    lower_bound = -(-(histogram @ np.arange(capacity + 1)) // capacity)
    plans = []
    for rate in RATES:
        plans.append(
            round_fractional_solution(histogram, solve_relaxation(histogram, rate))
        )
        if plans[-1].total() == lower_bound:
            break
    return min(plans, key=Counter.total)

"""Cutting-stock solver using column generation (Gilmore and Gomory, 1961).

The solver operates on a histogram of sizes, so its cost depends on the bin capacity rather than the number of items.
"""

import numpy as np

# The LP stops once it is provably within this relative gap of the optimum; `coarsen_sizes` may add as much waste.
OPTIMALITY_GAP = 1e-3
_EPSILON = 1e-9
_PIVOTS_PER_PRICING = 48
_PULL = 0.9999
_COMMON_SIZES = 48


def coarsen_sizes(demand: dict[int, int], max_sizes: int) -> list[int]:
    """Select at most `max_sizes` sizes so that rounding each item up to the next selected size wastes little space.

    The size that adds the least padding when rounded up is merged first, so common sizes stay exact even if small.
    """
    sizes, counts = np.array(sorted(demand.items()), np.int64).reshape(-1, 2).T
    while len(sizes) > max_sizes:
        merge_index = (counts[:-1] * np.diff(sizes)).argmin()
        counts[merge_index + 1] += counts[merge_index]
        sizes = np.delete(sizes, merge_index)
        counts = np.delete(counts, merge_index)
    return sizes.tolist()


def price_patterns(sizes: np.ndarray, values: np.ndarray, capacity: int) -> np.ndarray:
    """Return the highest-value pattern containing each size, using a single unbounded knapsack table.

    `sizes` must be sorted in ascending order.
    """
    best_values = np.zeros(capacity + 1)
    last_item = np.full(capacity + 1, -1)
    for index, (size, value) in enumerate(
        zip(sizes.tolist(), values.tolist(), strict=True)
    ):
        # Skip sizes dominated by smaller ones. For the rest, groups of 1, 2, 4, ... copies can form any count.
        is_undominated = value > best_values[size]
        while is_undominated and size <= capacity:
            candidate_values = best_values[:-size] + value
            last_item[size:][candidate_values > best_values[size:]] = index
            np.maximum(best_values[size:], candidate_values, out=best_values[size:])
            size, value = 2 * size, 2 * value

    patterns = np.eye(len(sizes))
    free_space = capacity - sizes
    while len(unfilled := np.flatnonzero(last_item[free_space] >= 0)):
        patterns[unfilled, last_item[free_space[unfilled]]] += 1
        free_space[unfilled] -= sizes[last_item[free_space[unfilled]]]
    return patterns


def _greedy_pattern(sizes: np.ndarray, supply: np.ndarray, capacity: int) -> np.ndarray:
    """Build a pattern by packing as many available items of each size as fit, largest first."""
    pattern = np.zeros_like(sizes)
    free_space = capacity
    candidates = np.flatnonzero(supply)
    while len(candidates := candidates[sizes[candidates] <= free_space]):
        index = candidates[-1]
        candidates = candidates[:-1]
        pattern[index] = min(supply[index], free_space // sizes[index])
        free_space -= pattern[index] * sizes[index]
    return pattern


def _initial_basis(sizes: np.ndarray, demand: np.ndarray, capacity: int) -> np.ndarray:
    """Build an initial basis from greedy patterns.

    Each pattern is used until one of its sizes is exhausted, which makes the patterns independent and feasible.
    """
    remaining = demand.copy()
    is_active = np.ones(len(sizes), bool)
    patterns = []
    for _ in sizes:
        patterns.append(
            pattern := _greedy_pattern(sizes, is_active * capacity, capacity)
        )
        indices = np.flatnonzero(pattern)
        exhausted = indices[(remaining[indices] / pattern[indices]).argmin()]
        remaining -= remaining[exhausted] / pattern[exhausted] * pattern
        is_active[exhausted] = False
    return np.array(patterns, float)


def solve_relaxation(
    sizes: np.ndarray, demand: np.ndarray, capacity: int, gap: float
) -> tuple[np.ndarray, np.ndarray]:
    """Solve the LP relaxation for the fewest bins, returning patterns (one per row) and their fractional bin counts.

    The simplex duals are the item values in the knapsack pricing problem. They oscillate early on, so they are
    smoothed towards each size's fraction of a bin for as long as that finds better patterns (Wentges, 1997). Patterns
    with a negative reduced cost enter the basis by the steepest-edge rule.
    """
    # Randomly perturb the demand to break ties that could make the simplex method cycle.
    demand = demand + (rng := np.random.default_rng(0)).uniform(1e-5, 2e-5, len(sizes))
    patterns = _initial_basis(sizes, demand, capacity)
    basis_inverse = np.linalg.inv(patterns.T)
    lower_bound = demand @ sizes / capacity
    bin_counts = np.maximum(basis_inverse @ demand, 0)
    smoothing = _PULL
    while True:
        duals = smoothing * sizes / capacity + (1 - smoothing) * basis_inverse.sum(
            axis=0
        )
        # The best patterns often need a rare size and can fill few bins, so also price a sample of common sizes.
        is_common = np.isin(
            sizes, rng.choice(sizes, _COMMON_SIZES, p=demand / demand.sum())
        )
        candidates = np.vstack(
            [
                price_patterns(sizes, duals, capacity),
                price_patterns(sizes, duals * is_common, capacity),
            ]
        )
        edges = basis_inverse @ candidates.T
        # Dividing by the best pattern's value makes the duals feasible, which gives a lower bound (Farley, 1990).
        lower_bound = max(lower_bound, demand @ duals / (candidates @ duals).max())
        is_stalled = edges.sum(axis=0).max() <= 1 + gap
        for _ in range(_PIVOTS_PER_PRICING):
            slopes = (edges.sum(axis=0) - 1) / np.sqrt(
                1 + np.einsum("ij,ij->j", edges, edges)
            )
            if slopes[entering := slopes.argmax()] <= _EPSILON:
                break
            direction = edges[:, entering].copy()
            eligible_rows = np.flatnonzero(direction > _EPSILON)
            leaving = eligible_rows[
                (bin_counts[eligible_rows] / direction[eligible_rows]).argmin()
            ]
            for matrix in (basis_inverse, edges, bin_counts[:, None]):
                pivot_row = matrix[leaving] / direction[leaving]
                matrix -= direction[:, None] * pivot_row
                matrix[leaving] = pivot_row
            patterns[leaving], bin_counts = candidates[entering], np.maximum(
                bin_counts, 0
            )
        if bin_counts.sum() <= max(lower_bound * (1 + gap), np.ceil(lower_bound)) or (
            is_stalled and not smoothing
        ):
            return patterns.astype(np.int64), bin_counts
        if is_stalled:
            smoothing = max(0, 2 * smoothing - 1)


def plan_bins(
    demand: dict[int, int], capacity: int, gap: float = OPTIMALITY_GAP
) -> list[tuple[dict[int, int], int]]:
    """Return `(pattern, bin count)` pairs that meet the demand exactly. Each pattern maps sizes to item counts.

    The fractional solution is within `gap` of the optimum. It is rounded down, and the remaining items are packed
    with first-fit decreasing.
    """
    if not demand:
        return []
    sizes, remaining = np.array(sorted(demand.items())).T
    plan = []

    def allocate_bins(pattern: np.ndarray, max_bins: float) -> None:
        indices = np.flatnonzero(pattern)
        if n_bins := int(min(max_bins, (remaining[indices] // pattern[indices]).min())):
            remaining[indices] -= n_bins * pattern[indices]
            plan.append(
                (
                    dict(
                        zip(
                            sizes[indices].tolist(),
                            pattern[indices].tolist(),
                            strict=True,
                        )
                    ),
                    n_bins,
                )
            )

    for pattern, n_bins in zip(
        *solve_relaxation(sizes, remaining, capacity, gap), strict=True
    ):
        allocate_bins(pattern, n_bins + 1e-3)
    while remaining.any():
        allocate_bins(_greedy_pattern(sizes, remaining, capacity), np.inf)
    return plan

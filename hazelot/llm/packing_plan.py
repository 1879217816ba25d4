"""Plan how to bin-pack pieces into as few sequences as possible, using only their length histogram.

A *configuration* is one way to fill a sequence. The linear program chooses how often to use each one so that
all pieces are covered by the fewest sequences. Its size depends on the capacity, not on the corpus size.
"""

import math
from bisect import bisect_left, insort
from collections import Counter, defaultdict
from collections.abc import Mapping

import numpy as np

# The (piece length, piece count) pairs that make up one sequence.
Configuration = tuple[tuple[int, int], ...]

MAX_PRICINGS = 150

# Maximum fraction of any length's demand covered in a single step.
_STEP_SHARE = 0.25
# Total decrease in a length's log price by the time its demand is fully covered.
_PRICE_DECAY = 0.05
# Initial prices are slightly superlinear in length, since a long piece is harder to place than its two halves.
_PRICE_EXPONENT = 1.02


def plan_sequences(
    histogram: Mapping[int, int], capacity: int
) -> list[tuple[Configuration, int]]:
    """Return (configuration, sequence count) pairs that exactly cover the pieces in ``histogram``."""
    if any(not 1 <= length <= capacity for length in histogram):
        raise ValueError(f"lengths must lie between 1 and {capacity}")
    remaining = Counter(histogram)
    rounded = _round_solution(solve_fractional(histogram, capacity), remaining)
    return _pack_best_fit_decreasing(rounded, remaining, capacity)


def solve_fractional(
    histogram: Mapping[int, int], capacity: int
) -> dict[Configuration, float]:
    """Solve the configuration LP using multiplicative weights.

    Each length has a price. A knapsack solver finds the highest-value configurations. Each is added in small
    steps, and the prices of its lengths decay exponentially with the fraction of demand covered.
    One knapsack table gives the best configuration containing each length, and all that remain near-optimal
    are used before repricing. Runs at most `MAX_PRICINGS` pricing rounds.
    """
    demand = [histogram.get(length, 0) for length in range(capacity + 1)]
    uncovered = [float(count) for count in demand]
    prices = [
        (length / capacity) ** _PRICE_EXPONENT if count else 0.0
        for length, count in enumerate(demand)
    ]
    solution: dict[Configuration, float] = defaultdict(float)

    for _ in range(MAX_PRICINGS):
        if not any(prices):
            break
        price_snapshot = np.array(prices)
        best_values, packings = solve_knapsack(price_snapshot)
        value_by_length = np.where(
            price_snapshot > 0, price_snapshot + best_values[::-1], 0
        )
        threshold = value_by_length.max() * math.exp(-_PRICE_DECAY * _STEP_SHARE)
        for length in np.flatnonzero(value_by_length >= threshold)[::-1].tolist():
            lengths = (length, *packings[capacity - length])
            while (
                all(current_prices := [prices[size] for size in lengths])
                and sum(current_prices) >= threshold
            ):
                configuration = tuple(sorted(Counter(lengths).items(), reverse=True))
                step = min(
                    min(_STEP_SHARE * demand[size], uncovered[size]) / count
                    for size, count in configuration
                )
                solution[configuration] += step
                for size, count in configuration:
                    uncovered[size] -= step * count
                    decay = math.exp(-_PRICE_DECAY * step * count / demand[size])
                    prices[size] *= (
                        decay if uncovered[size] > 1e-12 * demand[size] else 0.0
                    )
    return dict(solution)


def solve_knapsack(prices: np.ndarray) -> tuple[np.ndarray, list[tuple[int, ...]]]:
    """Solve the unbounded knapsack problem, returning the best value and its piece lengths for each capacity."""
    best_values = np.zeros(len(prices))
    packings = [()]
    for capacity in range(1, len(prices)):
        candidates = prices[capacity:0:-1] + best_values[:capacity]
        residual = int(candidates.argmax())
        best_values[capacity] = candidates[residual]
        packings.append(
            (capacity - residual, *packings[residual])
            if prices[capacity - residual]
            else packings[residual]
        )
    return best_values, packings


def _round_solution(
    solution: Mapping[Configuration, float], remaining: Counter
) -> list[tuple[Configuration, int]]:
    """Round all counts down, then round up by largest remainder while enough pieces are available.

    Subtracts the assigned pieces from ``remaining`` in place.
    """
    floored = [
        (configuration, int(amount + 1e-6))
        for configuration, amount in solution.items()
    ]
    by_remainder = sorted(floored, key=lambda pair: pair[1] - solution[pair[0]])
    sequence_counts: Counter = Counter()
    for configuration, requested in [
        *floored,
        *(
            (config, 1)
            for config, count in by_remainder
            if solution[config] - count >= 0.5
        ),
    ]:
        if allocated := min(
            requested, *(remaining[length] // count for length, count in configuration)
        ):
            sequence_counts[configuration] += allocated
            remaining.subtract(
                {length: allocated * count for length, count in configuration}
            )
    return list(sequence_counts.items())


def _pack_best_fit_decreasing(
    sequences: list[tuple[Configuration, int]],
    remaining: Mapping[int, int],
    capacity: int,
) -> list[tuple[Configuration, int]]:
    """Pack the pieces ``remaining`` after rounding using best-fit decreasing, batching identical sequences."""
    by_free_space: dict[int, list[tuple[Configuration, int]]] = defaultdict(list)
    free_spaces: list[int] = []

    def add_sequences(configuration: Configuration, count: int) -> None:
        if count:
            free_space = capacity - sum(
                length * num_pieces for length, num_pieces in configuration
            )
            insort(free_spaces, free_space)
            by_free_space[free_space].append((configuration, count))

    for configuration, count in [*sequences, ((), sum(remaining.values()))]:
        add_sequences(configuration, count)
    for length, num_unassigned in sorted(remaining.items(), reverse=True):
        while num_unassigned:
            free_space = free_spaces.pop(bisect_left(free_spaces, length))
            configuration, count = by_free_space[free_space].pop()
            per_sequence = min(free_space // length, num_unassigned)
            num_filled = min(count, num_unassigned // per_sequence)
            add_sequences(configuration, count - num_filled)
            add_sequences((*configuration, (length, per_sequence)), num_filled)
            num_unassigned -= num_filled * per_sequence
    return sorted(
        (pair for pairs in by_free_space.values() for pair in pairs if pair[0]),
        reverse=True,
    )

"""BagMinHash (Ertl, 2018): signatures for estimating the weighted Jaccard similarity of bags.

Weights are integers. Each level of an element's weight is a Poisson process with rate 1. Its points
are assigned to random slots, and each slot keeps its earliest point. Two bags therefore match in a
slot with probability sum(min) / sum(max), their weighted Jaccard similarity.

A range of levels is simulated as a single process. When it yields a point, the range is bisected
down to the level containing that point, and the sibling ranges continue independently. Ranges above
the weight and points past the time horizon are pruned. All bags are processed together in NumPy.
"""

from typing import NamedTuple

import numpy as np

from parkpulse.llm.batches import positions_within_runs, splitmix64

EMPTY_SLOT = np.iinfo(np.uint64).max
POINTS_PER_STEP = 1 << 15

# Arbitrary salts used to derive independent random streams from a process's seed.
SIDE, OWNER, SIBLING, SLOT = splitmix64(np.arange(4, dtype=np.uint64))


class Processes(NamedTuple):
    """A batch of Poisson processes, each with a level range ``(low, high]`` and a ``time``."""

    bag: np.ndarray
    weight: np.ndarray
    seed: np.ndarray
    low: np.ndarray
    high: np.ndarray
    time: np.ndarray

    def where(self, mask: np.ndarray) -> "Processes":
        """Return the processes selected by the boolean ``mask``."""
        indices = np.flatnonzero(mask)
        return Processes(*(field[indices] for field in self))


def compute_bag_signatures(
    bags: np.ndarray,
    elements: np.ndarray,
    weights: np.ndarray,
    n_bags: int,
    n_slots: int,
) -> np.ndarray:
    """Compute ``n_slots`` values per bag from each distinct element's bag index, hash and weight.

    Each signature depends only on its own bag. An empty bag's signature is all ``EMPTY_SLOT``.
    """
    total_weights = np.bincount(bags, weights, n_bags)
    min_times = np.full(n_bags * n_slots, np.inf)
    signatures = np.full(n_bags * n_slots, EMPTY_SLOT)
    # Most bags fill every slot within this time horizon. The rest are retried with a longer one.
    horizons = n_slots * (np.log(n_slots) + 2) / np.maximum(total_weights, 1)
    unfinished = total_weights > 0
    while unfinished.any():
        mask = unfinished[bags]
        levels = _find_first_points(
            _init_root_processes(bags[mask], elements[mask], weights[mask]), horizons
        )
        _fill_slots(levels, horizons, n_slots, min_times, signatures)
        unfinished &= np.isinf(min_times).reshape(n_bags, n_slots).any(axis=1)
        horizons *= 1.5
    return signatures.reshape(n_bags, n_slots)


def _init_root_processes(
    bags: np.ndarray, elements: np.ndarray, weights: np.ndarray
) -> Processes:
    """Create a process for each range (0, 1], (1, 2], (2, 4], ... that overlaps (0, weight]."""
    n_ranges = np.frexp(weights - 1)[1].astype(np.int64) + 1
    indices = np.repeat(np.arange(len(weights)), n_ranges)
    exponents = positions_within_runs(n_ranges)
    seeds = splitmix64(splitmix64(elements[indices]) + exponents.astype(np.uint64))
    high = 1 << exponents
    return Processes(
        bags[indices], weights[indices], seeds, high >> 1, high, np.zeros(len(high))
    )


def _find_first_points(pending: Processes, horizons: np.ndarray) -> Processes:
    """Return a process at the first point of each weight level that has one before the horizon."""
    levels = [pending.where(np.zeros(0, bool))]
    while len(pending.bag):
        times = pending.time + _sample_exponential(pending.seed) / (
            pending.high - pending.low
        )
        owners = pending._replace(time=times).where(times < horizons[pending.bag])
        siblings = levels[:1]
        while len(owners.bag):
            is_leaf = owners.high - owners.low == 1
            levels.append(owners.where(is_leaf))
            owners, new_siblings = _bisect_ranges(owners.where(~is_leaf))
            siblings.append(new_siblings)
        pending = Processes(*map(np.concatenate, zip(*siblings)))
    return Processes(*map(np.concatenate, zip(*levels)))


def _bisect_ranges(ranges: Processes) -> tuple[Processes, Processes]:
    """Bisect ranges into the current point's owner and its sibling; prune any above the weight."""
    mid = (ranges.low + ranges.high) >> 1
    owner_is_lower = splitmix64(ranges.seed ^ SIDE) & 1 == 0

    def select_half(is_lower: np.ndarray, salt: np.uint64) -> Processes:
        low = np.where(is_lower, ranges.low, mid)
        high = np.where(is_lower, mid, ranges.high)
        halves = ranges._replace(
            seed=splitmix64(ranges.seed ^ salt), low=low, high=high
        )
        return halves.where(low < ranges.weight)

    return select_half(owner_is_lower, OWNER), select_half(~owner_is_lower, SIBLING)


def _fill_slots(
    levels: Processes,
    horizons: np.ndarray,
    n_slots: int,
    min_times: np.ndarray,
    signatures: np.ndarray,
) -> None:
    """Simulate each level up to its horizon, recording every slot's earliest point in place."""
    bags = levels.bag
    seeds = levels.seed ^ SLOT
    times = levels.time
    while len(bags):
        # Short texts have few levels that each need many points, so sample the points in batches.
        n_points = min(max(POINTS_PER_STEP // len(bags), 1), n_slots)
        hashes = splitmix64(seeds + np.arange(n_points, dtype=np.uint64)[:, None])
        arrivals = np.vstack([times, _sample_exponential(splitmix64(hashes))])
        for i in range(n_points):
            arrivals[i + 1] += arrivals[i]
        within_horizon = arrivals < horizons[bags]
        valid_idx = np.flatnonzero(within_horizon[:-1])
        slot_idx = (
            bags * n_slots + ((hashes >> 32) * n_slots >> 32).view(np.int64)
        ).ravel()[valid_idx]
        valid_times = arrivals.ravel()[valid_idx]
        np.minimum.at(min_times, slot_idx, valid_times)
        earliest_idx = np.flatnonzero(min_times[slot_idx] == valid_times)
        signatures[slot_idx[earliest_idx]] = hashes.ravel()[valid_idx[earliest_idx]]
        active = np.flatnonzero(within_horizon[-1])
        bags = bags[active]
        seeds = seeds[active] + np.uint64(n_points)
        times = arrivals[-1][active]


def _sample_exponential(random_bits: np.ndarray) -> np.ndarray:
    return -np.log(((random_bits >> 12).view(np.int64) + 0.5) * 2.0**-52)

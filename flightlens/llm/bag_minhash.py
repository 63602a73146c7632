"""BagMinHash (Ertl, 2018): signatures whose slots match with probability equal to the weighted Jaccard similarity.

Weights are discretised into levels 1, 2, 3 and so on. Each element has a unit-rate Poisson process per
level, and each point is assigned to a random slot. For each slot, a bag's signature stores the earliest
point across the levels up to its elements' weights. Two bags match in a slot if and only if the
earliest point of their union lies in their intersection.

Levels are never enumerated. They form a tree in which a node's process is the union of its children's,
and a node is split only if its first point could still update the signature. All random numbers are
derived deterministically from the element and node, so the processes are identical across bags.
"""

import math
from typing import NamedTuple

import numpy as np

from flightlens.llm.words import GOLDEN_GAMMA, Bags, mix64, segment_ids
from flightlens.llm.workers import segment_positions

EMPTY = np.iinfo(np.uint64).max

# A bag's initial time horizon leaves at least one slot empty with probability about exp(-SLACK).
SLACK = 2.0

# Indices of a node's independent random draws. A leaf's subsequent points use indices from NEXT_POINTS onwards.
FIRST_POINT, HEIR, LOWER_HALF, UPPER_HALF, NEXT_POINTS = range(1, 6)


class _Nodes(NamedTuple):
    """Poisson processes over ``width`` consecutive levels, of which the first ``relevant`` are within the weight."""

    owner: np.ndarray
    seed: np.ndarray
    width: np.ndarray
    relevant: np.ndarray
    time: np.ndarray

    def where(self, mask: np.ndarray) -> "_Nodes":
        indices = np.flatnonzero(mask)
        return _Nodes(*(column[indices] for column in self))

    @staticmethod
    def stack(parts: list["_Nodes"]) -> "_Nodes":
        return _Nodes(*map(np.concatenate, zip(*parts, strict=True)))


def _draw_random_bits(seeds: np.ndarray, draw_idx: int | np.ndarray) -> np.ndarray:
    return mix64(seeds + np.atleast_1d(draw_idx).astype(np.uint64) * GOLDEN_GAMMA)


def _to_exponential(random_bits: np.ndarray) -> np.ndarray:
    return -np.log(((random_bits >> 11).view(np.int64) + 0.5) * 2.0**-53)


def _build_root_nodes(
    bag_ids: np.ndarray, elements: np.ndarray, weights: np.ndarray
) -> _Nodes:
    """Build the root nodes covering each weight: level 1, level 2, levels 3 to 4, 5 to 8 and so on."""
    n_roots = np.frexp(weights - 1)[1] + 1
    element_idx = segment_ids(n_roots)
    root_idx = segment_positions(n_roots)
    base_level = (1 << root_idx) >> 1
    seeds = _draw_random_bits(elements[element_idx], root_idx)
    width = np.maximum(base_level, 1)
    return _Nodes(
        bag_ids[element_idx],
        seeds,
        width,
        weights[element_idx] - base_level,
        _to_exponential(_draw_random_bits(seeds, FIRST_POINT)) / width,
    )


def _expand_to_leaves(nodes: _Nodes, horizons: np.ndarray) -> _Nodes:
    """Split nodes into single-level leaves that are within the weight and have a point within the bag's horizon.

    One child inherits its parent's first point. The other restarts from that time, since a Poisson
    process is memoryless.
    """
    leaves = []
    while len(nodes.owner) or not leaves:
        nodes = nodes.where(
            (nodes.relevant > 0) & (nodes.time <= horizons[nodes.owner])
        )
        leaves.append(nodes.where(nodes.width == 1))
        parents = nodes.where(nodes.width > 1)
        half_width = parents.width // 2
        upper_inherits = _draw_random_bits(parents.seed, HEIR) & 1
        children = []
        for is_upper, side in enumerate((LOWER_HALF, UPPER_HALF)):
            seeds = _draw_random_bits(parents.seed, side)
            wait_times = np.where(
                upper_inherits == is_upper,
                0,
                _to_exponential(_draw_random_bits(seeds, FIRST_POINT)) / half_width,
            )
            children.append(
                _Nodes(
                    parents.owner,
                    seeds,
                    half_width,
                    parents.relevant - is_upper * half_width,
                    parents.time + wait_times,
                )
            )
        nodes = _Nodes.stack(children)
    return _Nodes.stack(leaves)


def _update_signatures(
    signatures: np.ndarray, leaves: _Nodes, horizons: np.ndarray
) -> None:
    """Update slot minima in place from all leaf points within the horizon, in batches of doubling size.

    A slot value packs the point's time as a float32, whose bit pattern preserves ordering, with 32 random bits.
    """
    n_slots = signatures.shape[1]
    bag_ids = leaves.owner
    seeds = leaves.seed
    times = leaves.time[:, None]
    batch_start = 0
    while len(bag_ids):
        within_horizon = times <= horizons[bag_ids, None]
        rows, steps = np.nonzero(within_horizon)
        random_bits = _draw_random_bits(
            seeds[rows], NEXT_POINTS + 2 * (batch_start + steps)
        )
        slots = (((random_bits >> 32) * np.uint64(n_slots)) >> 32).view(np.int64)
        values = (
            times[within_horizon].astype(np.float32).view(np.uint32).astype(np.uint64)
            << 32
            | random_bits & 0xFFFFFFFF
        )
        np.minimum.at(signatures.reshape(-1), bag_ids[rows] * n_slots + slots, values)

        active = np.flatnonzero(within_horizon[:, -1])
        batch_start = batch_start + times.shape[1]
        bag_ids, seeds = bag_ids[active], seeds[active]
        wait_times = _to_exponential(
            _draw_random_bits(
                seeds[:, None],
                NEXT_POINTS + 2 * np.arange(batch_start, 2 * batch_start) + 1,
            )
        )
        times = times[active, -1:] + np.cumsum(wait_times, axis=1)


def bag_signatures(bags: Bags, n_slots: int) -> np.ndarray:
    """Compute a signature of ``n_slots`` uint64 values per bag. All empty bags share the same signature.

    Each bag costs about ``n_slots * log(n_slots)`` points plus one draw per element, regardless of weights.
    Bags with unfilled slots are retried with a longer horizon, which keeps estimates unbiased.
    """
    total_weights = bags.totals()
    bag_ids = bags.owners()
    signatures = np.where(
        total_weights[:, None] > 0,
        np.uint64(EMPTY),
        np.arange(n_slots, dtype=np.uint64),
    )
    horizons = n_slots * (math.log(n_slots) + SLACK) / np.maximum(total_weights, 1)
    while (is_incomplete := (signatures == EMPTY).any(axis=1)).any():
        pending = np.flatnonzero(is_incomplete[bag_ids])
        roots = _build_root_nodes(
            bag_ids[pending], bags.elements[pending], bags.weights[pending]
        )
        _update_signatures(signatures, _expand_to_leaves(roots, horizons), horizons)
        horizons = horizons * 1.5
    return signatures


def band_keys(signatures: np.ndarray, n_bands: int) -> np.ndarray:
    """Hash each LSH band of consecutive slots, seeding with the band index so keys differ across bands."""
    bands = signatures.reshape(len(signatures), n_bands, signatures.shape[1] // n_bands)
    keys = np.arange(n_bands, dtype=np.uint64)
    for slot in range(bands.shape[2]):
        keys = mix64(keys * GOLDEN_GAMMA + bands[:, :, slot])
    return keys

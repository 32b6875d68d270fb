"""Plan a Hamming distance search using the general pigeonhole principle (Qin et al., 2018).

Split the bits into m partitions and give each a threshold of at least -1, so that the thresholds
sum to d - m + 1. Two fingerprints within Hamming distance d are then within the threshold in at
least one partition. Any such allocation finds every neighbour, so each fingerprint uses its own
cheapest allocation and can skip partitions where it would probe hot buckets. Correlated bits are
grouped together to confine the skew to a few partitions.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from signalbox.llm.batches import sum_over_batches

BITS = 64

# Shuffling one probe takes about as long as comparing this many fingerprints.
PROBE_COST = 32

_HISTOGRAM_BITS = 16
_PROBES_PER_BATCH = 2**18


@dataclass(frozen=True)
class BitPartition:
    """A subset of bit positions, with a histogram of fingerprint values for each 16-bit chunk."""

    bits: list[int]
    histograms: list[np.ndarray]

    @property
    def mask(self) -> np.uint64:
        """The bitmask that selects this partition's bits."""
        return np.uint64(sum(1 << bit for bit in self.bits))

    def flips(self, threshold: int) -> np.ndarray:
        """Return every XOR mask that flips at most ``threshold`` of this partition's bits."""
        bit_subsets = (
            bits for n in range(threshold + 1) for bits in combinations(self.bits, n)
        )
        return np.array(
            [sum(1 << bit for bit in bits) for bits in bit_subsets], np.uint64
        )

    def costs(self, fingerprints: np.ndarray, max_distance: int) -> np.ndarray:
        """Estimate candidate plus probe cost by threshold from -1 (rows) and fingerprint (columns).

        The histograms are assumed independent, so their distance distributions are convolved.
        """
        total = self.histograms[0].sum()
        expected = np.zeros((max_distance + 1, len(fingerprints)))
        expected[0] = total
        for bits, histogram in zip(_split_histogram_bits(self.bits), self.histograms):
            probs = _histogram_by_distance(histogram / total, max_distance)[
                :, _extract_bits(fingerprints, bits)
            ]
            expected = np.array(
                [
                    (expected[: d + 1] * probs[d::-1]).sum(axis=0)
                    for d in range(max_distance + 1)
                ]
            )
        probes = np.array(
            [[float(math.comb(len(self.bits), d))] for d in range(max_distance + 1)]
        )
        return np.cumsum(
            [np.zeros(len(fingerprints)), *(expected + PROBE_COST * probes)], axis=0
        )


@dataclass(frozen=True)
class SearchPlan:
    """Bit partitions for a set of fingerprints. A bucket is a fingerprint masked to a partition."""

    partitions: list[BitPartition]
    max_distance: int

    def index_entries(
        self, fingerprints: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the ``(buckets, fingerprints)`` arrays to index, one pair per partition."""
        for partition in self.partitions:
            yield fingerprints & partition.mask, fingerprints

    def probes(
        self, fingerprints: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of the ``(buckets, fingerprints)`` probes needed to find all neighbours."""
        costs = [
            partition.costs(fingerprints, self.max_distance)
            for partition in self.partitions
        ]
        for partition, thresholds in zip(self.partitions, allocate_thresholds(costs)):
            for threshold in np.unique(thresholds[thresholds >= 0]):
                flips = partition.flips(threshold)
                queries = fingerprints[thresholds == threshold]
                batch_size = max(1, _PROBES_PER_BATCH // len(flips))
                for start in range(0, len(queries), batch_size):
                    batch = queries[start : start + batch_size]
                    buckets = (batch[:, None] & partition.mask) ^ flips
                    yield buckets.ravel(), batch.repeat(len(flips))


def plan_search(
    fingerprints: DataFrame, max_distance: int, n_partitions: int
) -> SearchPlan:
    """Fit the partitions to all values of ``fingerprint``; only fixed-size counts are collected."""

    def sum_bit_products(batch: pa.RecordBatch) -> np.ndarray:
        bits = (
            to_unsigned(batch["fingerprint"])[:, None]
            >> np.arange(BITS, dtype=np.uint64)
        ) & 1
        with_constant = np.column_stack([bits.astype(float), np.ones(len(bits))])
        return (with_constant.T @ with_constant).astype(np.int64).ravel()

    products = sum_over_batches(
        fingerprints, sum_bit_products, (BITS + 1) ** 2
    ).reshape(BITS + 1, -1)
    groups = group_correlated_bits(_compute_bit_correlations(products), n_partitions)
    chunks = [bits for group in groups for bits in _split_histogram_bits(group)]

    def count_chunk_values(batch: pa.RecordBatch) -> np.ndarray:
        values = to_unsigned(batch["fingerprint"])
        return np.concatenate(
            [
                np.bincount(_extract_bits(values, bits), minlength=2 ** len(bits))
                for bits in chunks
            ]
        )

    ends = np.cumsum([2 ** len(bits) for bits in chunks])
    histograms = iter(
        np.split(
            sum_over_batches(fingerprints, count_chunk_values, ends[-1]), ends[:-1]
        )
    )
    partitions = [
        BitPartition(group, [next(histograms) for _ in _split_histogram_bits(group)])
        for group in groups
    ]
    return SearchPlan(partitions, max_distance)


def count_balanced_probes(max_distance: int, n_partitions: int) -> int:
    """Count the buckets a fingerprint probes when its thresholds are as even as possible."""
    allocations = np.array_split(range(max_distance + 1), n_partitions)
    return sum(
        math.comb(BITS // n_partitions, d)
        for units in allocations
        for d in range(len(units))
    )


def best_partition_count(n_fingerprints: int, max_distance: int) -> int:
    """Return the partition count with the lowest estimated cost.

    Wider partitions need more probes but have fewer fingerprints per bucket.
    """

    def estimate_cost(n_partitions: int) -> float:
        bucket_size = n_fingerprints / 2 ** (BITS // n_partitions)
        return count_balanced_probes(max_distance, n_partitions) * (
            PROBE_COST + bucket_size
        )

    return min(range(1, max_distance + 2), key=estimate_cost)


def group_correlated_bits(correlations: np.ndarray, n_groups: int) -> list[list[int]]:
    """Build equal-sized groups by greedily adding the bit most correlated with the group so far."""
    abs_corr = np.abs(correlations)
    unassigned = list(range(len(correlations)))
    groups = []
    for slots in np.array_split(unassigned, n_groups):
        group = []
        while len(group) < len(slots):
            group.append(
                unassigned.pop(
                    abs_corr[np.ix_(unassigned, group or unassigned)]
                    .sum(axis=1)
                    .argmax()
                )
            )
        groups.append(group)
    return groups


def allocate_thresholds(costs: list[np.ndarray]) -> list[np.ndarray]:
    """Return the thresholds, per partition and fingerprint, that minimise the total of ``costs``.

    A threshold t uses t + 1 units from a budget of d + 1. Dynamic programming over the partitions
    tracks, for each number of units, the minimum cost of using exactly that many so far.
    """
    n_choices, n_fingerprints = costs[0].shape
    min_costs, choices = costs[0], []
    for cost in costs[1:]:
        totals = [
            cost[: units + 1] + min_costs[units::-1] for units in range(n_choices)
        ]
        min_costs = np.array([total.min(axis=0) for total in totals])
        choices.append(np.array([total.argmin(axis=0) for total in totals]))
    remaining, allocated = np.full(n_fingerprints, n_choices - 1), []
    for choice in reversed(choices):
        allocated.append(choice[remaining, np.arange(n_fingerprints)])
        remaining = remaining - allocated[-1]
    return [units - 1 for units in (remaining, *reversed(allocated))]


def to_unsigned(values: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Reinterpret BIGINT values as unsigned 64-bit integers."""
    return values.to_numpy().view(np.uint64)


def _compute_bit_correlations(products: np.ndarray) -> np.ndarray:
    """Compute the bit correlation matrix from the Gram matrix of the bits and a constant 1."""
    moments = products / max(products[-1, -1], 1)
    covariances = moments[:-1, :-1] - np.outer(moments[-1, :-1], moments[-1, :-1])
    stddevs = np.sqrt(np.maximum(covariances.diagonal(), 1e-12))
    return covariances / np.outer(stddevs, stddevs)


def _split_histogram_bits(bits: list[int]) -> list[list[int]]:
    return [
        bits[start : start + _HISTOGRAM_BITS]
        for start in range(0, len(bits), _HISTOGRAM_BITS)
    ]


def _extract_bits(fingerprints: np.ndarray, bits: list[int]) -> np.ndarray:
    """Extract the given bits of each fingerprint and pack them into the low bits of an integer."""
    shifted = (
        ((fingerprints >> bit) & 1) << position for position, bit in enumerate(bits)
    )
    return sum(shifted).astype(np.intp)


def _histogram_by_distance(histogram: np.ndarray, max_distance: int) -> np.ndarray:
    """Return the histogram mass at each exact Hamming distance (rows) from each value (columns)."""
    mass = np.zeros((max_distance + 1, len(histogram)), np.float32)
    mass[0] = histogram
    for bit in range(len(histogram).bit_length() - 1):
        halves = mass.reshape(max_distance + 1, -1, 2, 2**bit)
        halves[1:] += halves[:-1, :, ::-1].copy()
    return mass

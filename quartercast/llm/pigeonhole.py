"""An exact Hamming self-join of 64-bit fingerprints by the generalised pigeonhole principle.

Split the bits into m parts and assign each a threshold of at least -1, summing to d - m + 1. Two
fingerprints within distance d are then within the threshold in at least one part (Qin et al., "GPH:
similarity search in Hamming space", ICDE 2018). For each fingerprint, the join picks the cheapest
thresholds, probes the buckets within them, and verifies the distance to each bucket member.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from itertools import combinations, product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quartercast.llm.arrays import group_sums, batch_by_size, concat_ranges
from quartercast.llm.frames import Batches, Columns, map_batches, sum_arrays
from quartercast.sources.scratch import materialize

FINGERPRINT_BITS = 64

# Maximum number of a part's bits per histogram. The histograms estimate candidate counts.
_HISTOGRAM_BITS = 11
# Approximate cost of shuffling one probe, relative to verifying one candidate.
_PROBE_COST = 20.0
# Above this count, buckets keyed on a third of the bits are so large that two parts are cheaper.
_MAX_FINGERPRINTS_FOR_THREE_PARTS = 2**29
# Each fingerprint fans out to dozens of probes, so a task gets far fewer than a file split holds.
_FINGERPRINTS_PER_TASK = 2**18
_PAIRS_PER_BATCH = 2**20
_PROBES_PER_BATCH = 2**20
# Skewed buckets are detected from a sample with about this many fingerprints per full tile.
_SAMPLES_PER_TILE = 32


def _as_uint64(batch_column: pa.Array) -> np.ndarray:
    return np.asarray(batch_column).view(np.uint64)


def _extract_bits(fingerprints: np.ndarray, bits: np.ndarray) -> np.ndarray:
    """Pack the selected bits of each fingerprint into an integer."""
    packed = np.zeros(len(fingerprints), np.int64)
    for position, bit in enumerate(bits.tolist()):
        packed |= (fingerprints.view(np.int64) >> bit & 1) << position
    return packed


@cache
def _flip_masks(width: int, distance: int) -> np.ndarray:
    """Return every ``width``-bit mask with exactly ``distance`` bits set."""
    bit_combinations = combinations(range(width), distance)
    return np.array(
        [sum(1 << bit for bit in bits) for bits in bit_combinations], np.int64
    )


def _histogram_bits(part: np.ndarray) -> list[np.ndarray]:
    return np.array_split(part, math.ceil(len(part) / _HISTOGRAM_BITS))


def partition_bits_by_correlation(
    cooccurrence: np.ndarray, total: int, n_parts: int
) -> list[np.ndarray]:
    """Split the bits into equal parts, greedily adding the bit most correlated with each part.

    ``cooccurrence[i, j]`` counts the fingerprints with both bits set. Keeping correlated bits in
    one part confines the skewed buckets to that part, where a low threshold avoids them.
    """
    means = np.diag(cooccurrence) / max(total, 1)
    stddevs = np.sqrt(np.maximum(means * (1 - means), 1e-12))
    correlation = np.abs(cooccurrence / max(total, 1) - np.outer(means, means))
    correlation /= np.outer(stddevs, stddevs)
    np.fill_diagonal(correlation, 0)
    unassigned = list(range(FINGERPRINT_BITS))
    result = []
    for size in map(len, np.array_split(unassigned, n_parts)):
        part: list[int] = []
        while len(part) < size:
            scores = correlation[np.ix_(unassigned, part or unassigned)].sum(axis=1)
            part.append(unassigned.pop(int(scores.argmax())))
        result.append(np.array(part))
    return result


def allocate_thresholds(costs: np.ndarray) -> np.ndarray:
    """Find each fingerprint's minimum-cost thresholds by dynamic programming over the parts.

    ``costs[part, t + 1, fingerprint]`` is the cost of threshold t, from -1 to the distance d. In a
    valid allocation, the values t + 1 sum to d + 1.
    """
    n_parts, n_levels, count = costs.shape
    min_costs = costs[0]
    choices = [np.tile(np.arange(n_levels)[:, None], count)]
    for cost in costs[1:]:
        options = [
            cost[: allocated + 1] + min_costs[allocated::-1]
            for allocated in range(n_levels)
        ]
        choices.append(np.array([option.argmin(axis=0) for option in options]))
        min_costs = np.array([option.min(axis=0) for option in options])
    thresholds = np.empty((n_parts, count), np.int64)
    remaining = np.full(count, n_levels - 1)
    for part in reversed(range(n_parts)):
        allocated = choices[part][remaining, np.arange(count)]
        thresholds[part], remaining = allocated - 1, remaining - allocated
    return thresholds


@dataclass(frozen=True)
class ProbePlan:
    """Bit partitions and fixed-size fingerprint statistics for estimating candidate counts."""

    parts: list[np.ndarray]
    # Per part and histogram, the fraction of fingerprints at each distance from each value.
    shares: list[list[np.ndarray]]
    total: int
    max_distance: int

    def costs(self, fingerprints: np.ndarray) -> np.ndarray:
        """Estimate each threshold's probe and candidate cost for :func:`allocate_thresholds`."""
        distances = range(self.max_distance + 1)
        costs = np.zeros((len(self.parts), len(distances) + 1, len(fingerprints)))
        for cost, part, tables in zip(costs, self.parts, self.shares):
            # Assume a part's histograms are independent and convolve their distance distributions.
            pmf = np.eye(len(distances), 1)
            for bits, table in zip(_histogram_bits(part), tables):
                chunk_pmf = table[:, _extract_bits(fingerprints, bits)]
                pmf = np.array(
                    [sum(pmf[: d + 1] * chunk_pmf[d::-1]) for d in distances]
                )
            probe_counts = np.array([[math.comb(len(part), d)] for d in distances])
            cost[1:] = np.cumsum(self.total * pmf + _PROBE_COST * probe_counts, axis=0)
        return costs

    def entries(
        self, fingerprints: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, bool]]:
        """Yield ``(buckets, fingerprints, is_probe)`` batches of bucket members and probes."""
        thresholds = allocate_thresholds(self.costs(fingerprints))
        for part_index, part in enumerate(self.parts):
            buckets = part_index << FINGERPRINT_BITS // 2 | _extract_bits(
                fingerprints, part
            )
            yield buckets, fingerprints, False
            for distance in range(thresholds[part_index].max(initial=-1) + 1):
                masks = _flip_masks(len(part), distance)
                indices = np.flatnonzero(thresholds[part_index] >= distance)
                for batch in batch_by_size(
                    np.full(len(indices), len(masks)), _PROBES_PER_BATCH
                ):
                    probe_buckets = (buckets[indices[batch], None] ^ masks).ravel()
                    yield probe_buckets, np.repeat(
                        fingerprints[indices[batch]], len(masks)
                    ), True


def plan_probes(
    fingerprints: DataFrame, max_distance: int, n_parts: int | None = None
) -> ProbePlan:
    """Build a probe plan from the bit correlations and histograms of all ``fingerprints``."""
    total = fingerprints.count()
    n_parts = n_parts or max(
        3 if total <= _MAX_FINGERPRINTS_FOR_THREE_PARTS else 2, max_distance // 3 + 1
    )
    if n_parts < 2:
        raise ValueError("it takes at least two parts")

    def update_cooccurrence(cooccurrence: np.ndarray, batches: Batches) -> None:
        for batch in batches:
            bits = np.unpackbits(
                _as_uint64(batch.column(0)).view(np.uint8), bitorder="little"
            )
            rows = bits.reshape(-1, FINGERPRINT_BITS).astype(np.float64)
            cooccurrence += rows.T @ rows

    parts = partition_bits_by_correlation(
        sum_arrays(
            fingerprints, update_cooccurrence, (FINGERPRINT_BITS, FINGERPRINT_BITS)
        ),
        total,
        n_parts,
    )
    chunks = [bits for part in parts for bits in _histogram_bits(part)]
    n_bins = 2**_HISTOGRAM_BITS

    def update_histograms(histograms: np.ndarray, batches: Batches) -> None:
        for batch in batches:
            for histogram, bits in zip(histograms, chunks):
                histogram += np.bincount(
                    _extract_bits(_as_uint64(batch.column(0)), bits), minlength=n_bins
                )

    histograms = sum_arrays(
        fingerprints, update_histograms, (len(chunks), n_bins)
    ) / max(total, 1)
    tables = np.zeros((len(chunks), max_distance + 1, n_bins))
    for chunk_index, distance in product(range(len(chunks)), range(max_distance + 1)):
        neighbours = np.arange(n_bins)[:, None] ^ _flip_masks(
            len(chunks[chunk_index]), distance
        )
        tables[chunk_index, distance] = histograms[chunk_index][neighbours].sum(axis=1)
    table_iter = iter(tables)
    tables_by_part = [
        [next(table_iter) for _ in _histogram_bits(part)] for part in parts
    ]
    return ProbePlan(parts, tables_by_part, total, max_distance)


def find_spanning_edges(
    fingerprints: DataFrame,
    max_distance: int,
    n_parts: int | None = None,
    tile_rows: int = 1024,
) -> DataFrame:
    """Return edges (``node``, ``other``) spanning the components of pairs within ``max_distance``.

    ``fingerprints`` is one column of distinct longs. A skewed bucket is split across tasks as a
    grid of tiles, each with about ``tile_rows`` members and probes. Each task reduces its matching
    pairs to a forest, so it never emits more edges than it has input rows.
    """
    plan = plan_probes(fingerprints, max_distance, n_parts)

    def verify_candidates(batches: Batches) -> Iterator[Columns]:
        for rows, bounds in _rebatch_by_tile(batches):
            yield _build_verified_forest(
                rows[2].astype(bool), rows[3], bounds, max_distance
            )

    tiled_df = _build_tiled_entries(fingerprints, plan, tile_rows).repartition(
        "bucket", "tile"
    )
    sorted_df = tiled_df.sortWithinPartitions("bucket", "tile", "is_probe")
    return map_batches(sorted_df, verify_candidates, "node long, other long")


def _build_bucket_entries(
    fingerprints: DataFrame, approx_count: int, plan: ProbePlan
) -> DataFrame:
    """Expand about ``approx_count`` fingerprints into their bucket member and probe entries."""

    def emit_entries(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            for buckets, values, is_probe in plan.entries(_as_uint64(batch.column(0))):
                yield buckets, np.full(len(values), is_probe), values.view(np.int64)

    parallelism = fingerprints.sparkSession.sparkContext.defaultParallelism
    repartitioned_df = fingerprints.repartition(
        max(parallelism, approx_count // _FINGERPRINTS_PER_TASK)
    )
    return map_batches(
        repartitioned_df,
        emit_entries,
        "bucket long, is_probe boolean, fingerprint long",
    )


def _plan_tile_grids(
    fingerprints: DataFrame, plan: ProbePlan, tile_rows: int
) -> DataFrame:
    """Return each skewed bucket's grid size in tiles: ``high`` (probes) by ``wide`` (members).

    Sizes are estimated from a sample to avoid generating and shuffling all entries twice. They
    only affect which task verifies a pair, never whether it is verified.
    """
    stride = max(1, tile_rows // _SAMPLES_PER_TILE)
    sample_df = fingerprints.filter(F.pmod(F.hash("fingerprint"), F.lit(stride)) == 0)

    def estimate_tiles(condition: Column) -> Column:
        return F.greatest(F.ceil(F.count_if(condition) * stride / tile_rows), F.lit(1))

    return materialize(
        _build_bucket_entries(sample_df, plan.total // stride, plan)
        .groupBy("bucket")
        .agg(
            estimate_tiles(F.col("is_probe")).alias("high"),
            estimate_tiles(~F.col("is_probe")).alias("wide"),
        )
        .filter(F.col("high") * F.col("wide") > 1)
    )


def _build_tiled_entries(
    fingerprints: DataFrame, plan: ProbePlan, tile_rows: int
) -> DataFrame:
    """Replicate entries so that each probe-member pair in a bucket shares exactly one ``tile``."""
    is_probe = F.col("is_probe")
    height = F.coalesce("high", F.lit(1))
    width = F.coalesce("wide", F.lit(1))

    def hash_mod(size: Column) -> Column:
        return F.pmod(F.xxhash64("fingerprint"), size)

    row_tiles = F.sequence(
        hash_mod(height) * width, hash_mod(height) * width + width - 1
    )
    column_tiles = F.sequence(hash_mod(width), height * width - 1, width)
    tile = F.explode(F.when(is_probe, row_tiles).otherwise(column_tiles))
    return (
        _build_bucket_entries(fingerprints, plan.total, plan)
        .join(_plan_tile_grids(fingerprints, plan, tile_rows), "bucket", "left")
        .select("bucket", tile.alias("tile"), is_probe.cast("long"), "fingerprint")
    )


def _rebatch_by_tile(batches: Batches) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Regroup sorted batches so that no tile is split, yielding the columns and tile bounds."""
    rows = np.zeros((4, 0), np.int64)
    for batch in batches:
        rows = np.hstack(
            [rows, np.array([values.to_numpy() for values in batch.columns])]
        )
        starts = np.flatnonzero(np.diff(rows[:2], prepend=-1).any(axis=0))
        if len(starts) > 1:
            yield rows[:, : starts[-1]], starts
            rows = rows[:, starts[-1] :]
    yield rows, np.array([0, rows.shape[1]])


def _build_verified_forest(
    is_probe: np.ndarray,
    fingerprints: np.ndarray,
    bounds: np.ndarray,
    max_distance: int,
) -> np.ndarray:
    """Build a forest over matching probe-member pairs. Members must precede probes in each tile."""
    probe_indices = np.flatnonzero(is_probe)
    tiles = np.searchsorted(bounds, probe_indices, "right") - 1
    member_counts = group_sums(~is_probe, bounds)[tiles]
    forest = np.zeros((2, 0), np.int64)
    for batch in batch_by_size(member_counts, _PAIRS_PER_BATCH):
        left = np.repeat(fingerprints[probe_indices[batch]], member_counts[batch])
        right = fingerprints[concat_ranges(bounds[tiles[batch]], member_counts[batch])]
        # Every pair is found in both directions, so keep only one.
        is_match = (left > right) & (
            np.bitwise_count((left ^ right).view(np.uint64)) <= max_distance
        )
        forest = _to_star_edges(np.hstack([forest, [left[is_match], right[is_match]]]))
    return forest


def _to_star_edges(edges: np.ndarray) -> np.ndarray:
    """Reduce a 2 x N edge array to one edge from each node to its component's minimum node."""
    nodes, endpoints = np.unique(edges, return_inverse=True)
    roots = np.arange(len(nodes))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        endpoints = roots[endpoints]
    is_child = roots != np.arange(len(nodes))
    return np.array([nodes[is_child], nodes[roots[is_child]]])

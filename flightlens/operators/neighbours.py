"""Cross-drone k-nearest-neighbour search that avoids comparing all pairs.

A k-d tree built from a sample partitions the space into cells with roughly equal point counts. Each
query point first searches a nearby cell known to contain enough points from other drones, which gives
an upper bound on its neighbour distances. A second traversal prunes the subtrees whose bounding boxes
lie beyond that bound.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flightlens.plans.joins import lookup_join
from flightlens.plans.staging import materialize

POINT_KEY = ("drone_id", "point_id")

# Tree and sample sizes scale with the square root of the point count: ten billion points give 65,536 cells.
MIN_CELL_POINTS = 64
SAMPLE_PER_CELL = 16

# Maximum number of distances that a task holds in memory at once.
MAX_BLOCK_ELEMENTS = 2_000_000

_MATCH_SCHEMA = "drone_id STRING, point_id BIGINT, other_drone_id STRING, other_point_id BIGINT, distance DOUBLE"


def _to_matrix(
    table: pa.Table | pa.RecordBatch, column: str = "features"
) -> np.ndarray:
    list_array = (
        table[column].combine_chunks() if isinstance(table, pa.Table) else table[column]
    )
    return list_array.flatten().to_numpy(zero_copy_only=False).reshape(len(table), -1)


def _iter_blocks(
    table: pa.Table | pa.RecordBatch, elements_per_row: int
) -> Iterator[pa.Table | pa.RecordBatch]:
    block_size = max(1, MAX_BLOCK_ELEMENTS // elements_per_row)
    return (
        table.slice(start, block_size) for start in range(0, len(table), block_size)
    )


@dataclass(frozen=True)
class _Tree:
    """A complete k-d tree in heap order: node i splits at ``cuts[i]`` along ``axes[i]``."""

    depth: int
    axes: np.ndarray
    cuts: np.ndarray

    @classmethod
    def grow(cls, sample: np.ndarray, depth: int) -> "_Tree":
        axes = np.zeros(2**depth, int)
        thresholds = np.full(2**depth, np.inf)
        points_by_node = {1: sample}
        for node in range(1, 2**depth):
            points = points_by_node.pop(node)
            if len(points):
                axes[node] = points.std(axis=0).argmax()
                thresholds[node] = np.median(points[:, axes[node]])
            right_mask = points[:, axes[node]] > thresholds[node]
            points_by_node[2 * node], points_by_node[2 * node + 1] = (
                points[~right_mask],
                points[right_mask],
            )
        return cls(depth, axes, thresholds)

    def leaves(self, batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        points = _to_matrix(batch)
        index = np.arange(len(batch))
        node = np.ones(len(batch), int)
        for _ in range(self.depth):
            node = 2 * node + (points[index, self.axes[node]] > self.cuts[node])
        return index, node


@dataclass(frozen=True)
class _Branches:
    """Per-node bounding boxes and point counts used to prune the tree search.

    The counts are lower bounds on how many points from other drones the node's best cell contains:
    ``for_main`` applies to queries from the node's ``main_drone``, and ``for_rest`` to all others.
    """

    depth: int
    lows: np.ndarray
    highs: np.ndarray
    main_drone: np.ndarray
    for_main: np.ndarray
    for_rest: np.ndarray

    @classmethod
    def measure(cls, indexed_df: DataFrame, depth: int, n_features: int) -> "_Branches":
        def bbox_aggs(low_col: str, high_col: str) -> list:
            return [
                F.array(*(F.min(F.col(low_col)[i]) for i in range(n_features))).alias(
                    "lows"
                ),
                F.array(*(F.max(F.col(high_col)[i]) for i in range(n_features))).alias(
                    "highs"
                ),
            ]

        per_drone_df = indexed_df.groupBy("cell", "drone_id").agg(
            F.count("*").alias("n"), *bbox_aggs("features", "features")
        )
        n_non_main = F.sum("n") - F.max("n")
        counts = n_non_main.alias("for_main"), F.greatest(F.max("n"), n_non_main).alias(
            "for_rest"
        )
        main_drone = F.max_by("drone_id", "n").alias("main_drone")
        cells = (
            per_drone_df.groupBy("cell")
            .agg(main_drone, *counts, *bbox_aggs("lows", "highs"))
            .toArrow()
        )

        def to_node_array(values: np.ndarray, fill_value: object) -> np.ndarray:
            nodes = np.full(
                (2 ** (depth + 1), *values.shape[1:]), fill_value, values.dtype
            )
            nodes[cells["cell"].to_numpy()] = values
            return nodes

        boxes = to_node_array(_to_matrix(cells, "lows"), np.inf), to_node_array(
            _to_matrix(cells, "highs"), -np.inf
        )
        stats = (
            to_node_array(cells[name].to_numpy(), 0)
            for name in ("main_drone", "for_main", "for_rest")
        )
        branches = cls(depth, *boxes, *stats)
        for level in reversed(range(depth)):
            branches._combine_children(np.arange(2**level, 2 ** (level + 1)))
        return branches

    def _combine_children(self, nodes: np.ndarray) -> None:
        left, right = 2 * nodes, 2 * nodes + 1
        self.lows[nodes] = np.minimum(self.lows[left], self.lows[right])
        self.highs[nodes] = np.maximum(self.highs[left], self.highs[right])
        best_child = np.where(self.for_rest[left] >= self.for_rest[right], left, right)
        self.main_drone[nodes], self.for_rest[nodes] = (
            self.main_drone[best_child],
            self.for_rest[best_child],
        )
        self.for_main[nodes] = np.maximum(
            *(self._foreign(self.main_drone[nodes], child) for child in (left, right))
        )

    def _foreign(self, drone_ids: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        return np.where(
            drone_ids == self.main_drone[nodes],
            self.for_main[nodes],
            self.for_rest[nodes],
        )

    def _gaps(self, points: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        axis_distances = np.maximum(
            np.maximum(self.lows[nodes] - points, points - self.highs[nodes]), 0
        )
        return np.nan_to_num(np.linalg.norm(axis_distances, axis=1))

    def near_and_sufficient(
        self, batch: pa.RecordBatch, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        points, drone_ids, node = (
            _to_matrix(batch),
            batch["drone_id"].to_numpy(zero_copy_only=False),
            np.ones(len(batch), int),
        )
        for _ in range(self.depth):
            left_distance, right_distance = (
                np.where(
                    self._foreign(drone_ids, child) >= k,
                    self._gaps(points, child),
                    np.inf,
                )
                for child in (2 * node, 2 * node + 1)
            )
            node = 2 * node + (right_distance < left_distance)
        return np.arange(len(batch)), node

    def within_reach(self, batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        points = _to_matrix(batch)
        drone_ids = batch["drone_id"].to_numpy(zero_copy_only=False)
        radius = batch["reach"].to_numpy()
        index = np.arange(len(batch))
        node = np.ones(len(batch), int)
        for _ in range(self.depth):
            index = np.tile(index, 2)
            node = np.concatenate([2 * node, 2 * node + 1])
            should_visit = (self._gaps(points[index], node) < radius[index]) & (
                self._foreign(drone_ids[index], node) > 0
            )
            index = index[should_visit]
            node = node[should_visit]
        is_unvisited = node != batch["searched"].to_numpy()[index]
        return index[is_unvisited], node[is_unvisited]


def _same_drone_mask(left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
    codes = (
        pa.array(np.concatenate([left_ids, right_ids]))
        .dictionary_encode()
        .indices.to_numpy()
    )
    return codes[: len(left_ids), None] == codes[None, len(left_ids) :]


def _assign_to_cells(
    points: DataFrame, select_cells: Callable, max_cells_per_point: int
) -> DataFrame:
    """Emit a copy of the point, with a ``cell`` column, for each (row, cell) pair from ``select_cells``."""

    def assign_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in _iter_blocks(batch, max_cells_per_point):
                index, cell = select_cells(block)
                yield block.take(index).append_column(
                    "cell", pa.array(cell, pa.int64())
                )

    return materialize(
        points.mapInArrow(
            assign_batches, points.withColumn("cell", F.lit(None).cast("long")).schema
        ),
        "cells",
    )


def _brute_force_knn(queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    """Find each query point's ``k`` nearest candidates from other drones by brute force within one cell."""
    pairs = [(np.empty(0, int), np.empty(0, int), np.empty(0))]
    if len(queries) and len(candidates):
        candidate_matrix = _to_matrix(candidates)
        candidate_drone_ids = candidates["drone_id"].to_numpy()
        offset = 0
        for block in _iter_blocks(queries, len(candidates)):
            sq_dists = sum(
                (q[:, None] - c) ** 2
                for q, c in zip(_to_matrix(block).T, candidate_matrix.T, strict=True)
            )
            sq_dists = np.nan_to_num(sq_dists, nan=np.finfo(float).max)
            sq_dists[
                _same_drone_mask(block["drone_id"].to_numpy(), candidate_drone_ids)
            ] = np.inf
            top_k_idx = np.argpartition(sq_dists, min(k, len(candidates)) - 1, axis=1)[
                :, :k
            ]
            top_k_sq_dists = np.take_along_axis(sq_dists, top_k_idx, axis=1)
            row, col = np.nonzero(np.isfinite(top_k_sq_dists))
            pairs.append(
                (row + offset, top_k_idx[row, col], np.sqrt(top_k_sq_dists[row, col]))
            )
            offset += len(block)
    query_idx, match_idx, distance = (
        np.concatenate(part) for part in zip(*pairs, strict=True)
    )
    columns = [
        *queries.select(POINT_KEY).take(query_idx).columns,
        *candidates.select(POINT_KEY).take(match_idx).columns,
        pa.array(distance),
    ]
    return pa.table(
        columns, names=[*POINT_KEY, "other_drone_id", "other_point_id", "distance"]
    )


def _cogroup_knn(
    queries: DataFrame, candidates: DataFrame, k: int, *group: str
) -> DataFrame:
    def find_nearest(left: pa.Table, right: pa.Table) -> pa.Table:
        return _brute_force_knn(left, right, k)

    left, right = (
        df.select(
            *(F.col(name).alias(name) for name in (*group, *POINT_KEY, "features"))
        ).groupBy(*group)
        for df in (queries, candidates)
    )
    return left.cogroup(right).applyInArrow(find_nearest, _MATCH_SCHEMA)


def _search_in_tiles(
    queries: DataFrame, candidates: DataFrame, k: int, tile_size: int
) -> DataFrame:
    """Search each cell, salting its queries into tiles of about ``tile_size`` rows to spread them across tasks."""
    tiles_df = materialize(
        queries.groupBy("cell").agg(F.ceil(F.count("*") / tile_size).alias("n_tiles")),
        "tiles",
    )
    salted_df = lookup_join(queries, tiles_df, ["cell"]).withColumn(
        "tile", F.pmod(F.xxhash64(*POINT_KEY), "n_tiles")
    )
    all_tiles = F.explode(F.sequence(F.lit(0).cast("long"), F.col("n_tiles") - 1))
    return _cogroup_knn(
        salted_df,
        lookup_join(candidates, tiles_df, ["cell"]).withColumn("tile", all_tiles),
        k,
        "cell",
        "tile",
    )


def _top_n_per_group(
    df: DataFrame, n: int, by: list[str], order_by: list[str]
) -> DataFrame:
    rank = F.row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    return df.withColumn("place", rank).where(F.col("place") <= n)


def _cap_duplicate_points(points: DataFrame, k: int) -> DataFrame:
    """Cap points with identical features, which the tree cannot split, without changing neighbour distances.

    Keeping ``k`` per drone and ``2k`` in total leaves each drone as many cross-drone candidates as it can use.
    """
    per_drone_df = _top_n_per_group(points, k, ["features", "drone_id"], ["point_id"])
    return _top_n_per_group(per_drone_df, 2 * k, ["features"], list(POINT_KEY)).drop(
        "place"
    )


def _search_by_cells(
    points: DataFrame, k: int, approx_factor: float, cell_size: int
) -> DataFrame:
    candidates_df = materialize(_cap_duplicate_points(points, k), "candidates")
    n_candidates = candidates_df.count()
    depth = max(1, math.ceil(math.log2(n_candidates / cell_size)))
    sample_size = min(n_candidates, SAMPLE_PER_CELL * 2**depth)
    sample = _to_matrix(
        candidates_df.select("features").sample(sample_size / n_candidates, 0).toArrow()
    )
    indexed_df = _assign_to_cells(candidates_df, _Tree.grow(sample, depth).leaves, 1)
    branches = _Branches.measure(indexed_df, depth, sample.shape[1])

    queries_df = _assign_to_cells(points, partial(branches.near_and_sufficient, k=k), 1)
    initial_matches_df = materialize(
        _search_in_tiles(queries_df, indexed_df, k, cell_size), "nearby"
    )

    radii_df = initial_matches_df.groupBy(*POINT_KEY).agg(
        F.when(F.count("*") == k, F.max("distance") / approx_factor).alias("reach")
    )
    with_radius_df = queries_df.withColumnRenamed("cell", "searched").join(
        radii_df, list(POINT_KEY), "left"
    )
    pending_df = with_radius_df.withColumn(
        "reach", F.coalesce("reach", F.lit(math.inf))
    ).where(F.col("reach") > 0)
    radius_queries_df = _assign_to_cells(pending_df, branches.within_reach, 2**depth)
    return initial_matches_df.unionByName(
        _search_in_tiles(radius_queries_df, indexed_df, k, cell_size)
    )


def find_cross_drone_neighbours(
    points: DataFrame, k: int, approx_factor: float = 1.0, cell_size: int | None = None
) -> DataFrame:
    """Find the ``k`` nearest neighbours from other drones for each point (``drone_id``, ``point_id``, ``features``).

    Each match has its rank (``place``), ``other_drone_id``, ``other_point_id`` and true Euclidean ``distance``.
    The distance is at most ``approx_factor`` times the optimum for that rank, so the default is exact.
    The default cell size scales with the square root of the point count to keep the tree and each task small.
    """
    points = materialize(points.select(*POINT_KEY, "features"), "points")
    n_points = points.count()
    cell_size = cell_size or max(MIN_CELL_POINTS, 2 * math.isqrt(n_points))
    empty_df = points.sparkSession.createDataFrame([], _MATCH_SCHEMA)
    matches_df = (
        _search_by_cells(points, k, approx_factor, cell_size) if n_points else empty_df
    )
    ranked_df = _top_n_per_group(
        matches_df, k, list(POINT_KEY), ["distance", "other_drone_id", "other_point_id"]
    )
    return ranked_df.select(
        *POINT_KEY, "place", "other_drone_id", "other_point_id", "distance"
    )

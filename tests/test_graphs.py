"""Tests for connected components, cohorts and nearest neighbours against brute-force implementations."""

import itertools
import random

import numpy as np
import pytest

from flightlens.analytics import cohorts
from flightlens.analytics.bumps import has_bump, window_profiles
from flightlens.analytics.cohorts import build_cohorts_from_windows
from flightlens.operators.components import connected_components
from flightlens.operators.neighbours import find_cross_drone_neighbours
from flightlens.plans.staging import materialize
from flightlens.queries.bumps import similar_bumps
from flightlens.sources.fleet import Fleet
from tests.compare import assert_rows_equal

POINTS_SCHEMA = "drone_id STRING, point_id BIGINT, features ARRAY<DOUBLE>"


def find_connected_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    return components


def test_connected_components_handles_long_chains_and_hubs(spark):
    chain = random.Random(5).sample(range(60), 60)
    edges = [
        *itertools.pairwise(chain),
        *((199, spoke) for spoke in range(100, 140)),
        (300, 301),
        (301, 300),
        (7, 7),
    ]
    components = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    result_df = connected_components(spark.createDataFrame(edges, "one INT, other INT"))
    assert_rows_equal(
        result_df,
        [
            (node, min(component))
            for node, component in components.items()
            if node != min(component)
        ],
    )


def mixed_fleet() -> dict:
    """Return bump flags by drone and active window.

    Covers random overlaps, a widely shared bump, drones with identical histories and isolated drones.
    """
    rng = random.Random(11)
    bump_flags = {
        f"d{i:02}": {
            w: rng.random() < 0.4
            for w in rng.sample(range(60, 72), rng.choice((2, 4, 9)))
        }
        | {0: True}
        for i in range(50)
    }
    bump_flags |= {
        f"twin{i}": {-1: True, 60: True, 61: False, 62: True} for i in range(4)
    }
    bump_flags |= {f"once{i}": {500: True, 501: False} for i in range(2)}
    bump_flags |= {
        f"restless{i}": {w: (w + i) % 9 > 0 for w in range(-5, 200)} for i in range(2)
    }
    return bump_flags | {"calm": {60: False}}


def formation_with_visitors() -> dict:
    """Return bump flags for a formation that shares many bump windows, plus drones that each share only a subset."""
    bump_flags = {
        f"f{i:02}": dict.fromkeys(range(8), True) | {100 + i: False} for i in range(20)
    }
    return bump_flags | {f"v{w}": {0: True, w: True} for w in range(1, 5)}


@pytest.mark.parametrize(
    ("fleet", "tile_drones"),
    [(mixed_fleet, 512), (mixed_fleet, 2), (formation_with_visitors, 1)],
)
def test_cohorts_match_brute_force_pairwise_comparison(spark, fleet, tile_drones):
    bump_flags = fleet()

    def is_linked(left, right):
        flag_pairs = [
            (left[w], right[w])
            for w in left.keys() & right.keys()
            if left[w] or right[w]
        ]
        return flag_pairs.count((True, True)) >= max(2, len(flag_pairs) / 2)

    edges = [
        (a, b)
        for a, b in itertools.permutations(bump_flags, 2)
        if is_linked(bump_flags[a], bump_flags[b])
    ]
    expected = [
        (drone_id, min(component), len(component), sum(a == drone_id for a, _ in edges))
        for drone_id, component in find_connected_components(bump_flags, edges).items()
        if any(bump_flags[drone_id].values())
    ]
    rows = [
        (drone_id, 2000 * w, bumped)
        for drone_id, flags in bump_flags.items()
        for w, bumped in flags.items()
    ]
    windows_df = spark.createDataFrame(
        rows, "drone_id STRING, window_start BIGINT, bumped BOOLEAN"
    )
    assert_rows_equal(
        build_cohorts_from_windows(windows_df, 2000, tile_drones), expected
    )


def test_large_cohort_does_not_materialize_all_pairs(spark, monkeypatch):
    row_counts = []

    def materialize_and_count(df, purpose):
        materialized_df = materialize(df, purpose)
        row_counts.append(materialized_df.count())
        return materialized_df

    monkeypatch.setattr(cohorts, "materialize", materialize_and_count)
    windows_df = spark.range(2000).selectExpr(
        "string(id) AS drone_id", "explode(array(0, 1, 2, 3, 10 + id)) AS window"
    )
    cohorts_df = build_cohorts_from_windows(
        windows_df.selectExpr(
            "drone_id", "2000 * window window_start", "window < 4 bumped"
        ),
        2000,
    )
    assert_rows_equal(
        cohorts_df.groupBy(cohorts_df.columns[1:]).count(), [("0", 2000, 1999, 2000)]
    )
    assert max(row_counts) <= 10_000


def assert_approximate_neighbours(matches_df, points, approx_factor):
    """Assert that each point has three distinct neighbours from other drones, or all candidates if fewer exist.

    Each reported distance must be correct and at most ``approx_factor`` times the optimal distance for its rank.
    """
    features_by_key = {
        (drone_id, point_id): np.array(features)
        for drone_id, point_id, features in points
    }
    drone_ids = np.array([drone_id for drone_id, _ in features_by_key])
    feature_matrix = np.array(list(features_by_key.values()))
    neighbours_by_key = {key: [] for key in features_by_key}
    for drone_id, point_id, *match in matches_df.collect():
        neighbours_by_key[drone_id, point_id].append(match)
    for (drone_id, point_id), neighbours in neighbours_by_key.items():
        optimal_distances = np.sort(
            np.linalg.norm(
                feature_matrix[drone_ids != drone_id]
                - features_by_key[drone_id, point_id],
                axis=1,
            )
        )[:3]
        neighbours.sort()
        assert [rank for rank, *_ in neighbours] == list(
            range(1, len(optimal_distances) + 1)
        )
        assert len(
            {
                (other_drone_id, other_point_id)
                for _, other_drone_id, other_point_id, _ in neighbours
                if other_drone_id != drone_id
            }
        ) == len(optimal_distances)
        for (_, other_drone_id, other_point_id, distance), optimal_distance in zip(
            neighbours, optimal_distances, strict=True
        ):
            assert distance == pytest.approx(
                np.linalg.norm(
                    features_by_key[other_drone_id, other_point_id]
                    - features_by_key[drone_id, point_id]
                )
            )
            assert distance <= approx_factor * optimal_distance + 1e-9


@pytest.mark.parametrize("slack", [1.0, 1.1])
def test_neighbours_across_cells_with_drone_skew_and_duplicate_points(spark, slack):
    rng = np.random.default_rng(2)
    points = [(f"d{i % 9}", i, rng.normal(0, [5, 1, 1]).tolist()) for i in range(500)]
    points += [("apart", i, rng.normal(40, 1, 3).tolist()) for i in range(400)]
    points += [(f"d{i % 2}", 1000 + i, [1.0, 1.0, 1.0]) for i in range(300)]
    matches_df = find_cross_drone_neighbours(
        spark.createDataFrame(points, POINTS_SCHEMA), 3, slack, cell_size=40
    )
    assert_approximate_neighbours(matches_df, points, slack)


def test_neighbours_with_fewer_than_k_cross_drone_candidates(spark):
    points = [("a", i, [float(i)]) for i in range(50)] + [
        ("b", 0, [-3.0]),
        ("b", 1, [70.0]),
    ]
    assert_approximate_neighbours(
        find_cross_drone_neighbours(
            spark.createDataFrame(points, POINTS_SCHEMA), 3, cell_size=8
        ),
        points,
        1.0,
    )


def test_similar_bumps(spark, awkward_fleet):
    bump_windows = (
        window_profiles(Fleet(spark, awkward_fleet).accelerations())
        .where(has_bump())
        .collect()
    )
    points = [
        (w.drone_id, w.window_start, [w.min_z, w.max_z, w.mean_z, w.sd_x, w.sd_y])
        for w in bump_windows
    ]
    assert len(points) > 10
    assert_approximate_neighbours(similar_bumps(spark, awkward_fleet), points, 1.1)

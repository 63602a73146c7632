"""Downsample altitude traces using polyline simplification with a bounded error.

Each task simplifies one *leg*: a whole flight, or part of one if it has too many points for a single task.
Segments are then merged across leg boundaries. A segment is within tolerance of a set of points if and only
if it is within tolerance of their convex hull, so a leg emits only the hulls of its first and last segments.
"""

from collections.abc import Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from flightlens.functions.clock import elapsed, floor_to
from flightlens.functions.columns import is_true
from flightlens.operators.series import latest_per_key
from flightlens.operators.slices import SLICE
from flightlens.plans.staging import materialize
from flightlens.schemas import FLIGHT_GAP_MS, SAMPLE_ID

# More than a day of barometer samples.
MAX_LEG_POINTS = 250_000

# Maximum number of points at each search depth that are tried as the start of the next segment.
BEAM_WIDTH = 256

_FLIGHT_FIELDS = {"drone_id": pa.string(), "flight": pa.int64()}
_POINT_FIELDS = {"ts_ms": pa.int64(), "altitude": pa.float64()}
SIMPLIFIED_SCHEMA = pa.schema({"drone_id": pa.string(), **_POINT_FIELDS})

# A vertex of a simplified leg. A vertex next to a leg boundary carries the ``hull`` of the segment ending at it.
VERTEX_SCHEMA = pa.schema(
    {
        **_FLIGHT_FIELDS,
        **_POINT_FIELDS,
        "is_leg_start": pa.bool_(),
        "hull": pa.list_(pa.struct(_POINT_FIELDS)),
    }
)

Point = tuple[int, float]


def _find_reachable_points(
    times: np.ndarray, values: np.ndarray, start: int, tolerance: float
) -> np.ndarray:
    """Return the indices that a segment from ``start`` can reach with all intermediate points within tolerance.

    Each point narrows the range of feasible slopes, and the search stops once that range is empty.
    """
    lookahead = 64
    while True:
        candidates = slice(start + 1, start + 1 + lookahead)
        run = times[candidates] - times[start]
        rise = values[candidates] - values[start]
        min_slope = np.maximum.accumulate((rise - tolerance) / run)
        max_slope = np.minimum.accumulate((rise + tolerance) / run)
        if min_slope[-1] > max_slope[-1] or candidates.stop >= len(times):
            slope = rise / run
            return (
                start + 1 + np.flatnonzero((min_slope <= slope) & (slope <= max_slope))
            )
        lookahead *= 4


def _simplify_polyline(
    times: np.ndarray, values: np.ndarray, tolerance: float
) -> list[int]:
    """Return the vertex indices of a simplified path from the first point to the last, using breadth-first search.

    The path is minimal unless a step reaches more than ``BEAM_WIDTH`` new points. The frontier is then pruned to
    the farthest points plus an evenly spaced sample of the rest, which keeps the runtime linear on flat sections.
    """
    predecessors = np.full(len(times), -1)
    frontier = np.zeros(1, int)
    predecessors[0] = 0
    while predecessors[-1] < 0:
        if len(frontier) > BEAM_WIDTH:
            sample_indices = np.linspace(
                0,
                len(frontier) - BEAM_WIDTH // 2,
                BEAM_WIDTH // 2,
                endpoint=False,
                dtype=int,
            )
            frontier = np.concatenate(
                [frontier[sample_indices], frontier[-BEAM_WIDTH // 2 :]]
            )
        discovered = []
        for start in frontier[::-1].tolist():
            reachable = _find_reachable_points(times, values, start, tolerance)
            discovered.append(reachable[predecessors[reachable] < 0])
            predecessors[discovered[-1]] = start
            if predecessors[-1] >= 0:
                break
        frontier = np.sort(np.concatenate(discovered))
    path = [len(times) - 1]
    while path[-1]:
        path.append(int(predecessors[path[-1]]))
    return path[::-1]


def _compute_convex_hull(points: list[Point]) -> list[Point]:
    """Return the convex hull vertices in time order. The input must be sorted by time."""

    def build_half_hull(sign: int) -> list[Point]:
        vertices = []
        for time, value in points:
            while len(vertices) > 1:
                (t0, v0), (t1, v1) = vertices[-2:]
                if sign * ((t1 - t0) * (value - v0) - (v1 - v0) * (time - t0)) > 0:
                    break
                vertices.pop()
            vertices.append((time, value))
        return vertices

    return sorted({*build_half_hull(1), *build_half_hull(-1)})


def _is_within_tolerance(points: list[Point], tolerance: float) -> bool:
    (t0, v0), (t1, v1) = points[0], points[-1]
    return all(
        abs(v0 + (v1 - v0) * (time - t0) / (t1 - t0) - value) <= tolerance
        for time, value in points[1:-1]
    )


def _simplify_leg(leg: pa.Table, tolerance: float) -> pa.Table:
    leg = leg.sort_by("ts_ms")
    times = leg["ts_ms"].to_numpy()
    altitudes = leg["altitude"].to_numpy()
    path = _simplify_polyline(times, altitudes, tolerance)
    hulls = [None] * len(path)
    if leg["n_legs"][0].as_py() > 1:
        for i in {0, min(1, len(path) - 1), len(path) - 1}:
            segment = slice(path[max(i - 1, 0)], path[i] + 1)
            hulls[i] = _compute_convex_hull(
                list(
                    zip(
                        times[segment].tolist(),
                        altitudes[segment].tolist(),
                        strict=True,
                    )
                )
            )
    vertices = leg.select([*_FLIGHT_FIELDS, *_POINT_FIELDS]).take(path)
    return pa.table(
        [
            *vertices.columns,
            np.equal(path, 0),
            pa.array(hulls, VERTEX_SCHEMA.field("hull").type),
        ],
        schema=VERTEX_SCHEMA,
    )


def _merge_leg_boundaries(
    batches: Iterator[pa.RecordBatch], tolerance: float
) -> Iterator[pa.RecordBatch]:
    """Merge adjacent segments at each flight's leg boundaries wherever the result stays within tolerance."""
    vertices = (vertex for batch in batches for vertex in batch.to_pylist())
    output_rows = []
    for (drone_id, _), flight_vertices in groupby(
        vertices, itemgetter(*_FLIGHT_FIELDS)
    ):
        current_hull, endpoints = [], []
        for vertex in flight_vertices:
            next_hull = [tuple(point.values()) for point in vertex["hull"]]
            next_hull = (
                current_hull[-1:] + next_hull if vertex["is_leg_start"] else next_hull
            )
            if (
                len(current_hull) > 1
                and current_hull[-1] == next_hull[0]
                and _is_within_tolerance(
                    merged_hull := _compute_convex_hull(current_hull + next_hull[1:]),
                    tolerance,
                )
            ):
                current_hull, endpoints[-1] = merged_hull, next_hull[-1]
            else:
                current_hull = next_hull
                endpoints.append(next_hull[-1])
        output_rows += (
            {"drone_id": drone_id, "ts_ms": time, "altitude": altitude}
            for time, altitude in endpoints
        )
    yield pa.RecordBatch.from_pylist(output_rows, SIMPLIFIED_SCHEMA)


def compress_altitude(
    barometer: DataFrame, tolerance: float = 0.5, leg_points: int = MAX_LEG_POINTS
) -> DataFrame:
    """Simplify each flight's altitude trace to within ``tolerance`` metres, preserving its first and last points."""
    minute = floor_to("ts_ms", FLIGHT_GAP_MS).alias(SLICE)
    points = latest_per_key(
        barometer.select(*SAMPLE_ID, "altitude", minute), ["drone_id", "ts_ms"]
    )

    drone_window = Window.partitionBy("drone_id").orderBy(SLICE)
    flight_window = Window.partitionBy(*_FLIGHT_FIELDS)
    is_same_flight = is_true(
        elapsed(F.lag("last_ms").over(drone_window), "first_ms") <= FLIGHT_GAP_MS
    )
    n_points = F.least(F.count("*"), F.max("ts_ms") - F.min("ts_ms") + 1).alias(
        "n_points"
    )
    legs = (
        barometer.groupBy("drone_id", minute)
        .agg(
            F.min("ts_ms").alias("first_ms"), F.max("ts_ms").alias("last_ms"), n_points
        )
        .withColumn("flight", F.count_if(~is_same_flight).over(drone_window))
        .withColumn(
            "leg",
            F.floor(
                (
                    F.sum("n_points").over(flight_window.orderBy(SLICE))
                    - F.col("n_points")
                )
                / leg_points
            ),
        )
        .select(
            "drone_id",
            SLICE,
            "flight",
            "leg",
            (F.max("leg").over(flight_window) + 1).alias("n_legs"),
        )
    )

    # Leave a small margin so that rounding error cannot push a borderline point outside the tolerance.
    safe_tolerance = tolerance * (1 - 1e-9)
    by_leg = points.join(legs, ["drone_id", SLICE]).groupBy(*_FLIGHT_FIELDS, "leg")
    vertices = materialize(
        by_leg.applyInArrow(
            lambda leg: _simplify_leg(leg, safe_tolerance),
            from_arrow_schema(VERTEX_SCHEMA),
        ),
        "corners",
    )
    boundary_vertices = (
        vertices.where("hull IS NOT NULL")
        .repartition(*_FLIGHT_FIELDS)
        .sortWithinPartitions(*_FLIGHT_FIELDS, "ts_ms")
    )
    merged = boundary_vertices.mapInArrow(
        partial(_merge_leg_boundaries, tolerance=safe_tolerance),
        from_arrow_schema(SIMPLIFIED_SCHEMA),
    )
    return vertices.where("hull IS NULL").select(*SIMPLIFIED_SCHEMA.names).union(merged)

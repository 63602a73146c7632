"""Cluster drones into cohorts connected, directly or transitively, by co-occurring bumps alone.

Two drones are *linked* if, of the windows in which both fly and at least one bumps, both bump in at
least two and in at least half. A self-join on window would be quadratic in the number of drones hit
by a gust, so drone pairs are never materialized as rows. Drones with identical histories are collapsed
into one, and the rest are partitioned into *tiles* by their most widely shared bump window. Each pair
of tiles sharing at least two bump windows is compared in one task, which emits only each drone's link
count and enough edges to span the cohorts.
"""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightlens.analytics.bumps import has_bump, window_profiles
from flightlens.functions.clock import floor_to
from flightlens.operators.components import connected_components
from flightlens.operators.detect import BUMP_RULE, OutlierRule
from flightlens.operators.windows import DRONE_WINDOW, WINDOW
from flightlens.plans.joins import counted_join, dealt_join
from flightlens.plans.staging import materialize

WINDOWS_PER_MASK = 64

# Approximate upper bounds on drones and masks per tile. Each task loads two tiles.
TILE_DRONES = 512
TILE_MASKS = 1_000_000


def _group_identical_drones(windows: DataFrame) -> DataFrame:
    """Group drones with bumps by identical history, returning each one's ``n_bumps``, ``leader`` and group size."""
    hashes = (
        F.bit_xor(F.xxhash64(F.lit(seed), WINDOW, "bumped")).alias(f"hash_{seed}")
        for seed in (0, 1)
    )
    fingerprint = F.struct(F.count("*").alias("n_windows"), *hashes).alias("record")
    per_drone = windows.groupBy("drone_id").agg(
        fingerprint, F.count_if("bumped").alias("n_bumps")
    )
    drones = materialize(per_drone.where(F.col("n_bumps") > 0), "records")
    groups = drones.groupBy("record").agg(
        F.min("drone_id").alias("leader"), F.count("*").alias("n_twins")
    )
    return dealt_join(drones, groups, ["record"]).drop("record")


def _build_window_bitmasks(windows: DataFrame, window_ms: int) -> DataFrame:
    """Build ``flew`` and ``bumped`` bitmasks per drone and ``block`` of 64 windows, with one bit per window."""
    block = floor_to(WINDOW, WINDOWS_PER_MASK * window_ms)
    bit = F.call_function(
        "shiftleft",
        F.lit(1).cast("long"),
        ((F.col(WINDOW) - block) / window_ms).cast("int"),
    )
    return windows.groupBy("drone_id", block.alias("block")).agg(
        F.bit_or(bit).alias("flew"),
        F.bit_or(F.when(F.col("bumped"), bit).otherwise(0)).alias("bumped"),
    )


def _assign_tiles(
    bumps: DataFrame, masks: DataFrame, drones_per_tile: int
) -> DataFrame:
    """Assign a ``tile`` to each drone that shares at least two bump windows with other drones."""
    window_counts = materialize(
        bumps.groupBy(WINDOW).agg(F.count("*").alias("n_rows")).where("n_rows >= 2"),
        "crowds",
    )
    shared_bumps = counted_join(bumps, window_counts, [WINDOW]).groupBy(
        "drone_id", "n_twins"
    )
    top_windows = shared_bumps.agg(
        F.max(F.struct("n_rows", WINDOW))[WINDOW].alias("home"),
        F.count("*").alias("n_shared"),
    )
    drones = materialize(
        top_windows.where("n_shared >= 2").join(
            masks.groupBy("drone_id").count(), "drone_id"
        ),
        "homes",
    )
    n_tiles = F.ceil(
        F.greatest(F.count("*") / drones_per_tile, F.sum("count") / TILE_MASKS)
    ).alias("n_tiles")
    tile = F.xxhash64("home", F.pmod(F.xxhash64("drone_id"), "n_tiles")).alias("tile")
    return dealt_join(drones, drones.groupBy("home").agg(n_tiles), ["home"]).select(
        "drone_id", "n_twins", tile
    )


def _prune_repeated_tile_groups(walks: DataFrame) -> DataFrame:
    """Set ``end`` to null for walks starting at a window whose tiles co-occur in many other windows.

    Tiles are paired by the start and end of their walks. Drones flying in formation would produce many
    duplicate pairs, so each window uses whichever grouping produces fewer.
    """
    walk_counts = walks.groupBy("top", "end").count()
    has_excess_pairs = F.sum(F.pow("count", 2)) > F.pow(F.col("top.degree"), 2)
    windows = (
        walk_counts.where(F.col("count") > 1)
        .groupBy("top")
        .agg(has_excess_pairs.alias("repeats"))
    )
    end_key = F.when(~F.col("repeats"), F.col("end")).alias("end")
    return dealt_join(walks, windows, ["top"]).select("top", end_key, "via").distinct()


def _find_candidate_tile_pairs(bumps: DataFrame) -> DataFrame:
    """Return ``tiles`` arrays covering every single tile and every pair sharing at least two bump windows.

    Such a pair forms a 4-cycle in the bipartite tile-window graph. Each cycle is found by a two-hop walk
    from its highest-degree vertex through lower-ranked ones (Chiba and Nishizeki, "Arboricity and Subgraph
    Listing Algorithms", 1985), which avoids fan-out through high-degree windows or tiles.
    """
    window_counts = (
        bumps.groupBy(WINDOW)
        .agg(F.count("*").alias("n_rows"))
        .where(F.col("n_rows") >= 2)
    )
    tile_counts = bumps.groupBy("tile").agg(F.count("*").alias("n_bumps"))
    tile = F.struct(
        F.col("n_bumps").alias("degree"), "tile", F.lit(None).cast("long").alias(WINDOW)
    )
    window = F.struct(
        F.col("n_rows").alias("degree"), F.lit(None).cast("long").alias("tile"), WINDOW
    )
    both_directions = F.array(
        *(
            F.struct(a.alias("via"), b.alias("end"))
            for a, b in ((tile, window), (window, tile))
        )
    )
    edges = counted_join(
        dealt_join(bumps, tile_counts, ["tile"]), window_counts, [WINDOW]
    )
    directed_edges = materialize(edges.select(F.inline(both_directions)), "steps")

    ascending_edges = directed_edges.where(
        F.col("end") > F.col("via")
    ).withColumnRenamed("end", "top")
    walks = materialize(
        dealt_join(directed_edges, ascending_edges, ["via"]).where(
            F.col("end") < F.col("top")
        ),
        "walks",
    )
    starts_at_tile = F.col("top.tile").isNotNull()
    tile_rooted_pairs = (
        walks.where(starts_at_tile)
        .groupBy("top", "end")
        .count()
        .where(F.col("count") >= 2)
    )
    window_walks = materialize(
        _prune_repeated_tile_groups(walks.where(~starts_at_tile)), "walks"
    )
    window_rooted_pairs = dealt_join(
        window_walks, window_walks.withColumnRenamed("via", "other"), ["top", "end"]
    )
    return (
        tile_rooted_pairs.select(F.array("end.tile", "top.tile").alias("tiles"))
        .union(
            window_rooted_pairs.where(F.col("via") < F.col("other")).select(
                F.array("via.tile", "other.tile")
            )
        )
        .union(tile_counts.select(F.array("tile")))
        .distinct()
    )


def _unpack_bitmasks(masks: np.ndarray) -> np.ndarray:
    return (
        np.unpackbits(masks.view(np.uint8))
        .reshape(len(masks), WINDOWS_PER_MASK)
        .astype(np.float32)
    )


def _compare_tile_pair(masks: pa.Table) -> pa.Table:
    """Return each linked drone's link count and a ``peer`` representing its component within these tiles.

    Given two tiles, only cross-tile pairs are considered, so every pair is counted exactly once.
    """
    masks = masks.sort_by("block")
    drone_indices = pc.dictionary_encode(
        masks["drone_id"].combine_chunks()
    ).indices.to_numpy()
    drones = masks.take(np.unique(drone_indices, return_index=True)[1])
    n_shared, n_unshared = np.zeros((2, len(drones), len(drones)))
    blocks, flew_masks, bumped_masks = (
        masks[name].to_numpy() for name in ("block", "flew", "bumped")
    )
    for start, stop in pairwise([*np.unique(blocks, return_index=True)[1], len(masks)]):
        flew = _unpack_bitmasks(flew_masks[start:stop])
        bumped = _unpack_bitmasks(bumped_masks[start:stop])
        idx = drone_indices[start:stop]
        n_shared[np.ix_(idx, idx)] += bumped @ bumped.T
        n_unshared[np.ix_(idx, idx)] += bumped @ (flew - bumped).T

    tiles = drones["tile"].to_numpy()
    is_cross_tile = tiles[:, None] != tiles
    is_candidate = (
        is_cross_tile if is_cross_tile.any() else ~np.eye(len(drones), dtype=bool)
    )
    adjacency = is_candidate & (n_shared >= 2) & (n_shared >= n_unshared + n_unshared.T)
    labels = np.arange(len(drones))
    while (
        (min_labels := np.where(adjacency, labels, labels[:, None]).min(axis=1))
        < labels
    ).any():
        labels = min_labels[min_labels]
    n_links = adjacency @ drones["n_twins"].to_numpy()
    result = pa.table(
        {
            "leader": drones["drone_id"],
            "peer": drones["drone_id"].take(labels),
            "n_outside": n_links,
        }
    )
    return result.filter(n_links > 0)


def build_cohorts_from_windows(
    windows: DataFrame, window_ms: int, drones_per_tile: int = TILE_DRONES
) -> DataFrame:
    """Build cohorts from one row per drone and active window, each with a non-null boolean ``bumped``."""
    drones = materialize(_group_identical_drones(windows), "twins")
    can_link = F.col("n_bumps") >= 2
    leaders = drones.where(can_link & (F.col("drone_id") == F.col("leader"))).select(
        "drone_id", "n_twins"
    )
    bumps = windows.where("bumped")
    masks = _build_window_bitmasks(windows, window_ms)
    tiles = materialize(
        _assign_tiles(dealt_join(bumps, leaders, ["drone_id"]), masks, drones_per_tile),
        "tiles",
    )
    tile_bumps = materialize(
        dealt_join(bumps, tiles, ["drone_id"]).select("tile", WINDOW).distinct(),
        "tile-bumps",
    )

    exploded_pairs = _find_candidate_tile_pairs(tile_bumps).select(
        "tiles", F.explode("tiles").alias("tile")
    )
    masks_by_pair = (
        masks.join(tiles, "drone_id").join(exploded_pairs, "tile").groupBy("tiles")
    )
    links = materialize(
        masks_by_pair.applyInArrow(
            _compare_tile_pair, "leader STRING, peer STRING, n_outside BIGINT"
        ),
        "links",
    )
    components = connected_components(links.select("leader", "peer")).withColumnRenamed(
        "node", "leader"
    )
    leader_stats = (
        links.groupBy("leader")
        .agg(F.sum("n_outside").alias("n_outside"))
        .join(components, "leader", "left")
    )
    n_links = F.col("n_twins") - 1 + F.coalesce("n_outside", F.lit(0))
    members = dealt_join(drones, leader_stats, ["leader"], "left").select(
        "drone_id",
        F.when(can_link, F.coalesce("component", "leader"))
        .otherwise(F.col("drone_id"))
        .alias("cohort_id"),
        F.when(can_link, n_links).otherwise(0).alias("n_links"),
    )
    staged_members = materialize(members, "members")
    sizes = staged_members.groupBy("cohort_id").agg(F.count("*").alias("cohort_size"))
    return dealt_join(staged_members, sizes, ["cohort_id"]).select(
        "drone_id", "cohort_id", "cohort_size", "n_links"
    )


def bump_cohorts(accelerations: DataFrame, rule: OutlierRule = BUMP_RULE) -> DataFrame:
    """Return the cohort id (smallest member id), cohort size and link count for each drone with a bump."""
    windows = window_profiles(accelerations, rule.window_ms).select(
        *DRONE_WINDOW, has_bump(rule).alias("bumped")
    )
    return build_cohorts_from_windows(materialize(windows, "windows"), rule.window_ms)

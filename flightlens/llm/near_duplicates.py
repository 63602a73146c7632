"""Cluster near-duplicates by the weighted Jaccard similarity of their bags of word shingles.

Two texts are linked if their BagMinHash signatures share an LSH band and their exact similarity meets the
threshold. Each connected component is a cluster. Any band may be shared by a large part of the corpus, so
candidate pairs are never enumerated:

1. Collapse exact duplicates into one node.
2. Prune nodes that share no band or have too many shingles found in no other node. This removes, in
   linear time, the many documents that merely quote the same passage.
3. Group the remaining nodes into tiles of bounded size, each with the most representative node that it
   shares a band with. A task compares its tile's texts and emits only enough edges to span its clusters.
4. Where a band still spans several clusters, members of the smaller ones probe the other tiles with that
   band, unless their shared weight is too low to match any node there. After this, every pair that shares
   a band has been verified, is ruled out by an exact bound, or is already connected.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightlens.llm.bag_minhash import bag_signatures, band_keys
from flightlens.llm.rows import (
    NULL_ID_RANK,
    wrap_rows,
    content_digest,
    id_rank,
    unwrap_rows,
)
from flightlens.llm.words import SHINGLE_WORDS, segment_ids, shingle_bags
from flightlens.llm.workers import (
    ROW_BYTES,
    list_array,
    segment_offsets,
    apply_text_udf,
    segment_positions,
    sanitize_text,
)
from flightlens.operators.components import connected_components
from flightlens.plans.joins import counted_join
from flightlens.plans.staging import materialize

TILE_BYTES = 1024 * 1024

# One in this many nodes is replicated to its parent tile, which connects the tiles of a large cluster into a tree.
REPRESENTATIVE_SAMPLING_ODDS = 8


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and signature parameters for near-duplicate detection.

    With the defaults, a pair exactly at the threshold has a 5 in 100 million chance of sharing no band.
    """

    threshold: float = 0.8
    shingle_words: int = SHINGLE_WORDS
    n_bands: int = 32
    band_slots: int = 4

    def sketch(self, text: Column | str) -> Column:
        """Return a text's LSH band keys (``bands``) and the total ``weight`` of its shingle bag."""

        def compute_sketches(texts: pa.Array) -> pa.Array:
            bags = shingle_bags(texts, self.shingle_words)
            keys = band_keys(
                bag_signatures(bags, self.n_bands * self.band_slots), self.n_bands
            )
            bands = list_array(
                np.full(len(keys), self.n_bands), keys.reshape(-1).view(np.int64)
            )
            return pa.StructArray.from_arrays(
                [bands, bags.totals()], ["bands", "weight"]
            )

        return apply_text_udf(
            compute_sketches, "struct<bands: array<long>, weight: long>", text
        )

    def bag(self, text: Column | str) -> Column:
        """Return each distinct ``shingle`` of a text with its ``weight``."""

        def compute_bags(texts: pa.Array) -> pa.Array:
            bags = shingle_bags(texts, self.shingle_words)
            items = pa.StructArray.from_arrays(
                [bags.elements.view(np.int64), bags.weights], ["shingle", "weight"]
            )
            return list_array(bags.sizes, items)

        return apply_text_udf(
            compute_bags, "array<struct<shingle: long, weight: long>>", text
        )

    def may_be_near(self, other_weight: str) -> Column:
        """Check whether a node's ``shared`` weight can meet the threshold with a bag of at least ``other_weight``."""
        union = F.col("weight") + F.greatest(other_weight, "shared") - F.col("shared")
        return F.coalesce(F.try_divide("shared", union) >= self.threshold, F.lit(True))

    def link_tile(self, tile: pa.Table) -> pa.Table:
        """Merge the clusters (``label``) of a tile's near-duplicates, and return the labels that changed.

        Probe rows are compared with the tile's own rows (``is_host``). If there are no probes, its own rows
        are compared with each other. Texts already in the same cluster are never compared.
        """
        tile = tile.sort_by("is_host")
        bags = shingle_bags(tile["text"].combine_chunks(), self.shingle_words)
        offsets = segment_offsets(bags.sizes)
        totals = bags.totals()
        vocabulary, codes = np.unique(bags.elements, return_inverse=True)
        bands = (
            tile["bands"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(len(tile), self.n_bands)
        )
        old_labels = tile["label"].to_numpy()
        n_probes = len(tile) - tile["is_host"].to_numpy().sum()
        labels = old_labels.copy()
        row_weights = np.zeros(len(vocabulary), np.int64)

        for i in range(n_probes or len(tile)):
            candidates = np.arange(max(i + 1, n_probes), len(tile))
            candidates = candidates[labels[candidates] != labels[i]]
            candidates = candidates[(bands[candidates] == bands[i]).any(axis=1)]
            if not len(candidates):
                continue
            row_slice = slice(offsets[i], offsets[i + 1])
            sizes = bags.sizes[candidates]
            candidate_positions = np.repeat(
                offsets[candidates], sizes
            ) + segment_positions(sizes)
            row_weights[codes[row_slice]] = bags.weights[row_slice]
            shared = np.minimum(
                row_weights[codes[candidate_positions]],
                bags.weights[candidate_positions],
            )
            row_weights[codes[row_slice]] = 0
            intersection = np.bincount(segment_ids(sizes), shared, len(candidates))
            union = totals[i] + totals[candidates] - intersection
            is_match = (union == 0) | (
                intersection / np.maximum(union, 1) >= self.threshold
            )
            if is_match.any():
                labels_to_merge = np.append(labels[candidates[is_match]], labels[i])
                labels[np.isin(labels, labels_to_merge)] = labels_to_merge.min()
        return pa.table(
            {
                "label": old_labels[labels != old_labels],
                "merged": labels[labels != old_labels],
            }
        )


DEFAULT_SIMILARITY = SimilarityConfig()


def _sum_unshared_weights(items: DataFrame, key: str) -> DataFrame:
    """For each ``node``, sum the ``weight`` of items whose key appears in no other node, as ``private``."""
    by_key = items.groupBy(key).agg(
        F.min("node").alias("node"),
        F.min("weight").alias("own"),
        F.count("*").alias("n"),
    )
    return by_key.where("n = 1").groupBy("node").agg(F.sum("own").alias("private"))


def _filter_by_shared_weight(
    candidates: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Keep candidates whose total weight ``shared`` with other nodes is high enough to have a near-duplicate."""
    shingles = candidates.select("node", similarity.bag("text").alias("bag")).select(
        "node", F.inline("bag")
    )
    node_weights = candidates.drop("text").join(
        _sum_unshared_weights(shingles, "shingle"), "node", "left"
    )
    shared = F.col("weight") - F.coalesce("private", F.lit(0))
    return materialize(
        node_weights.withColumn("shared", shared).where(
            similarity.may_be_near("shared")
        ),
        "nodes",
    )


def _split_groups_by_size(
    df: DataFrame, keys: list[str], salt_col: str, tile_bytes: int
) -> DataFrame:
    """Add a salt column that splits each group into parts of about ``tile_bytes``, and materialise the result."""
    n_parts = F.least(F.ceil(F.sum("n_bytes") / tile_bytes), F.count("*")).alias(
        "n_parts"
    )
    sizes = materialize(
        df.groupBy(*keys).agg(F.count("*").alias("n_rows"), n_parts), "tile-sizes"
    )
    salted = counted_join(df, sizes, keys).withColumn(
        salt_col, F.pmod(F.xxhash64("node", F.lit(salt_col)), "n_parts")
    )
    return materialize(salted.drop("n_rows", "n_parts"), "tiles")


def _find_shared_bands(nodes: DataFrame) -> DataFrame:
    """Return a row per node and shared ``band``, with its ``leader``: the node with the lowest unshared weight."""
    members = nodes.select(
        "node", "n_bytes", "weight", "shared", F.explode("bands").alias("band")
    )
    leader = F.min(F.struct(F.col("weight") - F.col("shared"), "node")).alias("leader")
    bands = materialize(
        members.groupBy("band")
        .agg(leader, F.count("*").alias("n_rows"))
        .where("n_rows > 1"),
        "bands",
    )
    return materialize(counted_join(members, bands, ["band"]).drop("n_rows"), "bands")


def _add_component_labels(nodes: DataFrame, components: DataFrame) -> DataFrame:
    return (
        nodes.join(components, "node", "left")
        .withColumn("label", F.coalesce("component", "node"))
        .drop("component")
    )


def _find_cross_tile_candidates(
    members: DataFrame, assignments: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """For each node, find other tiles where it shares a band with a member of a larger cluster and could match."""
    sizes = materialize(
        assignments.groupBy("label").agg(F.count("*").alias("n_rows")), "classes"
    )
    cluster_rank = F.struct("n_rows", "label").alias("standing")
    tile = F.struct("home", "part").alias("tile")
    node_ranks = counted_join(assignments, sizes, ["label"]).select(
        "node", cluster_rank, tile
    )
    ranked = materialize(members.join(node_ranks, "node"), "bands")

    band_stats = ranked.groupBy("band").agg(
        F.max("standing").alias("top"),
        F.min("standing").alias("bottom"),
        F.min("weight").alias("lightest"),
        F.count("*").alias("n_rows"),
    )
    multi_cluster_bands = materialize(
        band_stats.where("top != bottom").drop("bottom"), "bands"
    )
    unresolved = counted_join(ranked, multi_cluster_bands, ["band"])
    by_tile = unresolved.groupBy("band", "n_rows", F.col("tile").alias("host_tile"))
    targets = by_tile.agg(
        F.max("standing").alias("host_standing"), F.min("weight").alias("host_weight")
    )
    probes = (
        unresolved.where("standing < top")
        .where(similarity.may_be_near("lightest"))
        .drop("n_rows")
    )
    pairs = counted_join(probes, materialize(targets, "hosts"), ["band"]).where(
        similarity.may_be_near("host_weight")
    )
    cross_tile_pairs = pairs.where("standing < host_standing AND tile != host_tile")
    return materialize(
        cross_tile_pairs.select(
            "node", "n_bytes", "standing.label", "host_tile.*"
        ).distinct(),
        "visits",
    )


def _find_duplicate_components(
    candidates: DataFrame, similarity: SimilarityConfig, tile_bytes: int
) -> DataFrame:
    """Compute the ``component`` of each linked ``node`` from texts and sketches, omitting each component's minimum."""

    def find_edges(tile_rows: DataFrame, *tile_keys: str) -> DataFrame:
        tiles = tile_rows.join(
            candidates.select("node", "text", "bands"), "node"
        ).groupBy(*tile_keys)
        return tiles.applyInArrow(
            lambda tile: similarity.link_tile(tile), "label long, merged long"
        )

    members = _find_shared_bands(_filter_by_shared_weight(candidates, similarity))
    node_leaders = members.groupBy("node", "n_bytes").agg(
        F.min("leader")["node"].alias("home")
    )
    assignments = _split_groups_by_size(node_leaders, ["home"], "part", tile_bytes)
    is_representative = (
        F.pmod(F.xxhash64("node"), F.lit(REPRESENTATIVE_SAMPLING_ODDS)) == 0
    ) & (F.col("part") > 0)
    representatives = assignments.where(is_representative).select(
        "node", "home", F.shiftright("part", 1)
    )
    leaders = assignments.select(F.col("home").alias("node"), "home", "part")
    tile_members = (
        leaders.union(representatives)
        .union(assignments.select(*leaders.columns))
        .distinct()
    )
    initial_rows = tile_members.withColumns(
        {"label": F.col("node"), "is_host": F.lit(True)}
    )
    components = connected_components(find_edges(initial_rows, "home", "part"))

    assignments = _add_component_labels(assignments, components)
    cross_tile_candidates = _find_cross_tile_candidates(
        members, assignments, similarity
    )
    if cross_tile_candidates.isEmpty():
        return components
    probes = _split_groups_by_size(
        cross_tile_candidates, ["home", "part"], "shift", tile_bytes
    )
    targets = assignments.join(
        probes.select("home", "part", "shift").distinct(), ["home", "part"]
    )
    cross_tile_rows = targets.withColumn("is_host", F.lit(True)).unionByName(
        probes.withColumn("is_host", F.lit(False))
    )
    return connected_components(
        components.union(find_edges(cross_tile_rows, "home", "part", "shift"))
    )


def _cluster_distinct_texts(
    docs: DataFrame, similarity: SimilarityConfig, tile_bytes: int
) -> DataFrame:
    """Return each distinct text's ``digest``, cluster (``label``), minimum id (``rank``) and ``n_rows``."""
    texts = docs.select(
        id_rank("doc_id").alias("rank"), content_digest("text").alias("digest"), "text"
    )
    sketches = texts.select("rank", "digest", similarity.sketch("text").alias("sketch"))
    distinct = sketches.groupBy("digest").agg(
        F.min("rank").alias("rank"),
        F.count("*").alias("n_rows"),
        F.first("sketch").alias("sketch"),
    )
    with_node_ids = distinct.select(
        "*", "sketch.*", F.monotonically_increasing_id().alias("node")
    ).drop("sketch")
    nodes = materialize(with_node_ids, "nodes")

    bands = nodes.select(
        "node", F.explode("bands").alias("band"), F.lit(1).alias("weight")
    )
    isolated = _sum_unshared_weights(bands, "band").where(
        F.col("private") == similarity.n_bands
    )
    node_texts = texts.join(
        nodes.join(isolated, "node", "left_anti"), ["rank", "digest"]
    ).dropDuplicates(["rank", "digest"])
    text = sanitize_text("text")
    n_bytes = (F.octet_length(text) + ROW_BYTES).alias("n_bytes")
    candidates = node_texts.select(
        "node", "bands", "weight", text.alias("text"), n_bytes
    )
    return _add_component_labels(
        nodes.drop("bands"),
        _find_duplicate_components(
            materialize(candidates, "candidates"), similarity, tile_bytes
        ),
    )


def near_duplicate_classes(
    docs: DataFrame,
    similarity: SimilarityConfig = DEFAULT_SIMILARITY,
    tile_bytes: int = TILE_BYTES,
) -> DataFrame:
    """Return only ``doc_id``, ``class_id`` (the cluster's minimum id) and ``class_size`` (its row count).

    A row's cluster depends only on its text, so ids may be null or duplicated; a cluster with only null
    ids has a null ``class_id``. Null, empty and blank texts form one cluster. ``tile_bytes`` bounds
    per-task memory and does not affect the result.
    """
    texts = _cluster_distinct_texts(docs, similarity, tile_bytes)
    class_id = F.nullif(F.min("rank"), F.lit(NULL_ID_RANK))
    class_size = F.sum("n_rows")
    clusters = texts.groupBy("label").agg(
        class_id.alias("class_id"),
        class_size.alias("class_size"),
        F.count("*").alias("n_rows"),
    )
    joined = counted_join(
        texts.withColumnRenamed("n_rows", "n_copies"),
        materialize(clusters, "classes"),
        ["label"],
    )
    by_text = materialize(
        joined.select(
            "digest", "class_id", "class_size", F.col("n_copies").alias("n_rows")
        ),
        "texts",
    )
    doc_digests = docs.select("doc_id", content_digest("text").alias("digest"))
    return counted_join(doc_digests, by_text, ["digest"]).select(
        "doc_id", "class_id", "class_size"
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = DEFAULT_SIMILARITY,
    tile_bytes: int = TILE_BYTES,
) -> DataFrame:
    """Keep exactly one row per cluster: the one with the lowest ``doc_id``, breaking ties by lowest text digest."""
    by_cluster = _cluster_distinct_texts(docs, similarity, tile_bytes).groupBy("label")
    canonical_keys = by_cluster.agg(
        F.min(F.struct("rank", "digest")).alias("first")
    ).select("first.*")
    rows = wrap_rows(docs).select(
        "row",
        id_rank("row.doc_id").alias("rank"),
        content_digest("row.text").alias("digest"),
    )
    return unwrap_rows(
        rows.join(canonical_keys, ["rank", "digest"], "left_semi").dropDuplicates(
            ["rank", "digest"]
        )
    )

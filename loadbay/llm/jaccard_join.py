"""Jaccard similarity self-join of documents on their word shingles, using the Chosen Path algorithm.

1. Documents with identical shingle sets are deduplicated into a single node.
2. The Chosen Path recursion generates candidate edges, which are grouped into connected components.
3. The sets close to the centre of a large component form its core. They are not compared with
   each other, so a huge group of near duplicates takes linear time.
4. The remaining candidates are verified exactly, in tiles of bounded size. A tile emits only each
   node's link count and connectivity, so the full list of pairs is never materialized.

Words are split on ASCII whitespace and lowercased. A text shorter than the shingle size is a single
shingle. Blank texts have no shingles and are duplicates of each other. A null text never matches
anything. Every row is treated as a document, even if its `doc_id` is null or duplicated.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadbay.functions.frames import named, union_all
from loadbay.functions.joins import lookup_join
from loadbay.llm.batches import (
    document_text,
    map_batches,
    map_groups,
    map_groups_batched,
    make_text_udf,
)
from loadbay.llm.chosen_paths import SKETCH_SCHEMA, ChosenPaths, jaccard_similarities
from loadbay.llm.components import connected_components, label_components
from loadbay.shared import pin, pinning

# A bucket with more sets than this is split across tasks instead of within one.
SETS_PER_TASK = 1024
# Approximate maximum number of sets and shingles per block. A tile compares two blocks.
BLOCK_SETS = 512
BLOCK_SHINGLES = 500_000
# Maximum anchor sets per component. When links are not counted, a set linked to any anchor joins the core.
ANCHORS = 64

Materializer = Callable[[DataFrame], DataFrame]


def similarity_classes(
    documents: DataFrame, paths: ChosenPaths = ChosenPaths()
) -> DataFrame:
    """Return one row per document with `doc_id`, `class_id` and `n_links`.

    A link is a pair of documents that meets the similarity threshold, including exact duplicates.
    There are no false positives. A class is a connected component, identified by its smallest `doc_id`.
    """
    return _assign_similarity_classes(documents, paths, count_links=True).select(
        "doc_id", "class_id", "n_links"
    )


def drop_near_duplicates(
    documents: DataFrame, paths: ChosenPaths = ChosenPaths()
) -> DataFrame:
    """Keep the document with the smallest id in each class, unchanged. If it has duplicate rows, keep one."""
    by_locator = (
        _assign_similarity_classes(documents, paths, count_links=False)
        .filter("n_links > 0")
        .groupBy("locator")
    )
    locator_stats = by_locator.agg(
        F.max("leads").alias("leads"), F.count("*").alias("rows")
    )
    duplicates = pin(locator_stats.filter("NOT leads OR rows > 1").drop("rows"))
    rows = documents.select(
        _row_locator(), F.struct(*map(named, documents.columns)).alias("row")
    )
    deduplicated = lookup_join(rows, duplicates, "locator").filter(F.isnull("leads"))
    if not (duplicate_leaders := duplicates.filter("leads")).isEmpty():
        deduplicated = deduplicated.unionByName(
            lookup_join(rows, duplicate_leaders, "locator", "inner").dropDuplicates(
                ["locator"]
            )
        )
    return deduplicated.select("row.*")


def _row_locator() -> Column:
    """Build a join key from the id and text hash that works even when ids are null or duplicated."""
    return F.concat_ws(":", "doc_id", F.xxhash64("text")).alias("locator")


def _assign_similarity_classes(
    documents: DataFrame, paths: ChosenPaths, count_links: bool
) -> DataFrame:
    """Return the `similarity_classes` columns plus `locator` and `leads`, which flags the class leader.

    If `count_links` is false, the classes are the same but `n_links` only indicates whether a row has links.
    """
    sketch = make_text_udf(documents.sparkSession, paths.sketches, SKETCH_SCHEMA)(
        document_text()
    )
    row_id = F.monotonically_increasing_id()
    sketch = F.when(F.isnotnull("text"), sketch)
    sketched = documents.select(
        "doc_id", _row_locator(), row_id.alias("row"), sketch.alias("sketch")
    )
    with pinning() as materialize:
        rows = materialize(sketched.select("doc_id", "locator", "row", "sketch.*"))
        representative = F.struct(
            *_leader_sort_key(F.col("row").alias("node")),
            "locator",
            "size",
            "tokens",
            "buckets",
        )
        by_digest = rows.filter("digest IS NOT NULL").groupBy("digest")
        distinct_sets = by_digest.agg(
            F.min(representative).alias("first"), F.count("*").alias("copies")
        )
        sets = materialize(distinct_sets.select("digest", "copies", "first.*"))

        components = connected_components(
            _candidate_edges(sets, paths, materialize), materialize
        )
        members = materialize(
            sets.select("node", "locator", "size", "copies").join(components, "node")
        )
        members = materialize(_join_texts(members, documents))
        links = materialize(
            _verify_candidates(
                members,
                materialize(_find_cores(members, paths, count_links, materialize)),
                paths,
                materialize,
            )
        )
        return pin(
            lookup_join(
                rows, _resolve_classes(sets, links, materialize), "digest"
            ).select(
                "doc_id",
                F.coalesce("leader.doc_id", "doc_id").alias("class_id"),
                F.coalesce("n_links", F.lit(0)).alias("n_links"),
                "locator",
                (F.coalesce("leader.node", "row") == F.col("row")).alias("leads"),
            )
        )


def _leader_sort_key(node: Column) -> tuple[Column, ...]:
    return F.isnull("doc_id").alias("nameless"), F.col("doc_id"), node


def _candidate_edges(
    sets: DataFrame, paths: ChosenPaths, materialize: Materializer
) -> DataFrame:
    """Generate candidate edges. Most initial buckets are singletons, so drop those before shuffling any tokens."""

    def drop_singleton_buckets(entries: DataFrame) -> DataFrame:
        buckets = entries.groupBy("bucket").agg(
            F.count("*").alias("sets"), F.min("node").alias("parent")
        )
        return entries.join(materialize(buckets.filter("sets > 1")), "bucket")

    def join_tokens(entries: DataFrame) -> DataFrame:
        return entries.select("node", "bucket").join(
            sets.select("node", "tokens"), "node"
        )

    members = materialize(
        drop_singleton_buckets(
            sets.select("node", F.explode("buckets").alias("bucket"))
        )
    )
    small_buckets = members.filter(F.col("sets") <= SETS_PER_TASK)
    large_buckets = members.filter(F.col("sets") > SETS_PER_TASK)
    edges = map_groups_batched(
        join_tokens(small_buckets),
        "bucket",
        paths.candidate_edges,
        "node long, parent long",
    )
    if large_buckets.isEmpty():
        return edges
    leaf_buckets = materialize(
        map_batches(
            join_tokens(large_buckets), paths.deepest_buckets, "node long, bucket long"
        )
    )
    return edges.unionByName(
        drop_singleton_buckets(leaf_buckets).select("node", "parent")
    )


def _join_texts(members: DataFrame, documents: DataFrame) -> DataFrame:
    """Join candidates to their texts. Shingle sets are as large as the texts, so they are recomputed, not stored."""
    texts = lookup_join(
        documents.select(_row_locator(), "text"),
        members.select("locator"),
        "locator",
        "inner",
    )
    block_fraction = F.greatest(
        F.lit(1 / BLOCK_SETS), F.least(F.col("size") / BLOCK_SHINGLES, F.lit(1.0))
    )
    joined = members.join(texts.dropDuplicates(["locator"]), "locator")
    return joined.select(
        "component",
        "node",
        "copies",
        block_fraction.alias("load"),
        document_text().alias("text"),
    )


def _verify_candidates(
    members: DataFrame, core: DataFrame, paths: ChosenPaths, materialize: Materializer
) -> DataFrame:
    """Return one or more rows per linked `node`, each with a connected `parent` and a partial count of `links`."""
    members = lookup_join(
        members, core.select("node", F.lit(True).alias("in_core")), "node"
    )
    in_core = F.isnotnull("in_core")
    layout = members.groupBy("component").agg(
        F.ceil(F.sum(F.when(in_core, 0).otherwise(F.col("load")))).alias("rim_blocks"),
        F.ceil(F.sum(F.when(in_core, F.col("load")).otherwise(0))).alias("core_blocks"),
        F.sum(F.when(in_core, F.col("copies"))).alias("core_copies"),
        F.min(F.when(in_core, F.col("node"))).alias("parent"),
    )
    layout = materialize(layout)
    non_core_blocks = F.col("rim_blocks")
    core_links = core.join(layout, "component").selectExpr(
        "node", "parent", "core_copies - copies AS links"
    )

    # Non-core (rim) blocks are numbered first and paired with all blocks. Core blocks pair only with non-core blocks.
    block = F.when(in_core, non_core_blocks + _assign_block("core_blocks")).otherwise(
        _assign_block("rim_blocks")
    )
    num_paired_blocks = non_core_blocks + F.when(in_core, 0).otherwise(
        F.col("core_blocks")
    )
    replicated = lookup_join(
        members, layout.filter(non_core_blocks > 0), "component", "inner"
    ).select(
        "component",
        "node",
        "copies",
        "text",
        block.alias("block"),
        _explode_range(num_paired_blocks).alias("other"),
    )
    tiles = replicated.withColumns(
        {"low": F.least("block", "other"), "high": F.greatest("block", "other")}
    )
    schema = "node long, parent long, links long"
    tile_links = map_groups(
        tiles, ["component", "low", "high"], lambda tile: _compare(tile, paths), schema
    )
    return tile_links.unionByName(core_links.filter("links > 0"))


def _find_cores(
    members: DataFrame, paths: ChosenPaths, count_links: bool, materialize: Materializer
) -> DataFrame:
    """Find the sets in each large component that do not need to be compared with each other.

    When links are counted, these lie within half the maximum distance of one centre: Jaccard distance
    satisfies the triangle inequality, so they are all linked. Otherwise they only need to be in the
    same class, which a link to any anchor guarantees. Centres are computed from a single block. The
    choice does not affect the final result, but good centres leave fewer sets outside the core.
    """

    def compute_centres(block: pa.Table) -> pa.Table:
        sets = paths.shingle_sets(block.sort_by("node")["text"])
        centres = (
            [_get_majority_shingles(sets)]
            if count_links
            else _select_anchors(sets, paths)
        )
        serialized = pa.array([[centre.tobytes() for centre in centres]])
        return block.select(["component", "blocks"])[:1].append_column(
            "centres", serialized
        )

    def filter_core_members(block: pa.Table) -> pa.Table:
        centres = [
            np.frombuffer(centre, np.uint64)
            for centre in pc.list_flatten(block["centres"]).to_pylist()
        ]
        block = block.filter(block["centres"].is_null())
        sets = centres + paths.shingle_sets(block["text"])
        max_similarity = jaccard_similarities(
            sets, *np.split(np.arange(len(sets)), [len(centres)])
        ).max(axis=0, initial=0)
        in_core = (
            max_similarity > (1 + paths.threshold) / 2
            if count_links
            else max_similarity >= paths.threshold
        )
        return block.filter(in_core).select(["component", "node", "copies"])

    block_counts = members.groupBy("component").agg(
        F.ceil(F.sum("load")).alias("blocks")
    )
    large_components = lookup_join(
        members, block_counts.filter("blocks > 1"), "component", "inner"
    )
    large_components = large_components.withColumn("block", _assign_block("blocks"))
    first_blocks = large_components.filter("block = 0")
    centres = map_groups(
        first_blocks,
        ["component"],
        compute_centres,
        "component long, blocks long, centres array<binary>",
    )
    combined = union_all(
        [large_components, centres.withColumn("block", _explode_range(F.col("blocks")))]
    )
    return map_groups(
        combined,
        ["component", "block"],
        filter_core_members,
        "component long, node long, copies long",
    )


def _get_majority_shingles(sets: list[np.ndarray]) -> np.ndarray:
    """Return the shingles that occur in more than half of the sets."""
    shingles, counts = np.unique_counts(np.concatenate(sets))
    return shingles[2 * counts > len(sets)]


def _select_anchors(sets: list[np.ndarray], paths: ChosenPaths) -> list[np.ndarray]:
    """Select the highest-degree set and its highest-degree neighbours, which therefore all share a class."""
    indices = np.arange(len(sets))
    adjacency = jaccard_similarities(sets, indices, indices) >= paths.threshold
    np.fill_diagonal(adjacency, True)
    order = np.argsort(-adjacency.sum(axis=1), kind="stable")
    return [sets[index] for index in order[adjacency[order[0], order]][:ANCHORS]]


def _assign_block(block_count_col: str) -> Column:
    return F.pmod(F.xxhash64("node"), F.col(block_count_col))


def _explode_range(count: Column) -> Column:
    return F.explode(F.sequence(F.lit(0), count - 1))


def _compare(tile: pa.Table, paths: ChosenPaths) -> pa.Table:
    """For each linked node in a tile, return the smallest node in its local component and its linked document count."""
    tile = tile.sort_by("node")
    nodes, copies, blocks = (
        tile[name].to_numpy() for name in ("node", "copies", "block")
    )
    low = tile["low"][0].as_py()
    high = tile["high"][0].as_py()
    left = np.flatnonzero(blocks == low)
    right = np.flatnonzero(blocks == high)
    is_similar = (
        jaccard_similarities(paths.shingle_sets(tile["text"]), left, right)
        >= paths.threshold
    )
    left_indices, right_indices = np.nonzero(
        np.triu(is_similar, 1) if low == high else is_similar
    )
    left = left[left_indices]
    right = right[right_indices]
    links = np.bincount(left, copies[right], len(nodes)) + np.bincount(
        right, copies[left], len(nodes)
    )
    is_linked = links > 0
    parents = nodes[label_components(len(nodes), left, right)]
    return pa.table(
        {
            "node": nodes[is_linked],
            "parent": parents[is_linked],
            "links": links[is_linked].astype(np.int64),
        }
    )


def _resolve_classes(
    sets: DataFrame, links: DataFrame, materialize: Materializer
) -> DataFrame:
    """Return the `digest`, class `leader` and `n_links` of each set that has duplicates or links."""
    linked_sets = materialize(
        sets.select("node", "digest", "doc_id", "copies")
        .join(links.groupBy("node").agg(F.sum("links").alias("links")), "node", "left")
        .join(
            connected_components(links.select("node", "parent"), materialize),
            "node",
            "left",
        )
        .withColumn("n_links", F.coalesce("links", F.lit(0)) + F.col("copies") - 1)
        .withColumn("component", F.coalesce("component", "node"))
        .filter("n_links > 0")
    )
    leaders = materialize(
        linked_sets.groupBy("component").agg(
            F.min(F.struct(*_leader_sort_key(F.col("node")))).alias("leader")
        )
    )
    return linked_sets.join(leaders, "component").select("digest", "leader", "n_links")

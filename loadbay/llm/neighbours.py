"""Approximate nearest neighbour search by Euclidean distance, using a random projection forest.

The trees are built on a bounded sample and then used to index every row. Each query probes only the
leaves selected by its priority queue, and the rows in them are reranked by exact distance. The number
of leaves to probe is tuned against brute-force search on the sample. Leaves with many rows or queries
are split into blocks to limit skew, and a heavily duplicated vector costs no more than one with a few
duplicates.

Input DataFrames have `vec_id` and `embedding`. A row is ignored if its id or vector is null, if the
vector is zero or has a null or non-finite component, or if its dimension is not the most common one.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loadbay.functions.frames import create_small_dataframe, union_all
from loadbay.llm.arrays import to_list_array, to_matrix
from loadbay.llm.batches import map_groups
from loadbay.llm.forest import RandomProjectionForest
from loadbay.shared import pin, ship_library

TREES = 8
SAMPLE_ROWS = 32_768
SAMPLE_ROWS_PER_LEAF = 64
TUNING_QUERIES = 200
BLOCK_ROWS = 2048

_ROUNDING_TOLERANCE = 1e-10
_ROUTE_TYPE = pa.struct({"leaves": pa.list_(pa.int32()), "reach": pa.float64()})
_NEIGHBOUR_SCHEMA = "query_id long, vec_id long, score double"


@dataclass(frozen=True)
class ForestIndex:
    forest: RandomProjectionForest
    sample: np.ndarray
    homes: np.ndarray  # leaf ids of each sampled vector
    rows: DataFrame  # vec_id, embedding, number, leaves
    leaf_sizes: np.ndarray

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        trees: int = TREES,
        sample_rows: int = SAMPLE_ROWS,
        sample_rows_per_leaf: int = SAMPLE_ROWS_PER_LEAF,
        seed: int = 0,
    ) -> ForestIndex:
        """Index all valid rows, building the trees on a sample of at most `sample_rows` rows."""
        ship_library(vectors.sparkSession)
        dimension_counts = (
            _filter_valid_vectors(vectors)
            .groupBy(F.size("embedding").alias("length"))
            .count()
        )
        dimension, row_count = dimension_counts.orderBy(
            F.desc("count"), "length"
        ).first() or (1, 0)
        valid_df = _filter_valid_vectors(vectors, dimension)
        # Prefilter by hash so the final sort-and-limit task does not receive a full sample from every partition.
        sample_key = F.pmod(F.xxhash64("vec_id", F.lit(seed)), F.lit(2**40))
        prefiltered_df = valid_df.withColumn("draw", sample_key).filter(
            F.col("draw") < 2**40 * 1.2 * sample_rows / max(row_count, 1)
        )
        sample_df = (
            prefiltered_df.groupBy("draw")
            .agg(F.min("embedding").alias("embedding"))
            .orderBy("draw")
            .limit(sample_rows)
        )
        sample = to_matrix(sample_df.toArrow()["embedding"], dimension)
        forest = RandomProjectionForest.grow(sample, trees, sample_rows_per_leaf, seed)
        broadcast_forest = vectors.sparkSession.sparkContext.broadcast(forest)

        @F.arrow_udf("array<int>")
        def assign_leaves(embeddings: pa.Array) -> pa.Array:
            leaves = broadcast_forest.value.leaves_of(to_matrix(embeddings, dimension))
            return to_list_array(leaves.ravel(), np.arange(len(leaves) + 1) * trees)

        indexed_df = _stored(valid_df.withColumn("leaves", assign_leaves("embedding")))
        return cls(
            forest,
            sample,
            forest.leaves_of(sample),
            indexed_df,
            _count_vectors_per_leaf(indexed_df, forest),
        )

    def search(
        self,
        queries: DataFrame,
        k: int = 10,
        recall: float = 0.96,
        block_rows: int = BLOCK_ROWS,
    ) -> DataFrame:
        """Return the approximate `k` nearest neighbours of each query.

        The columns are `query_id`, `rank` (1-based), `vec_id` and `score` (the distance). Rows with
        the query's own id are excluded, and ties are broken by the smaller id. Results are
        deduplicated by id, keeping the smallest distance.
        """
        spark = queries.sparkSession
        dimension = self.forest.dimension
        candidates_df, leaf_sizes = self.contenders(k)
        router = spark.sparkContext.broadcast(
            _Router(self.forest, self.sample, self.homes, leaf_sizes)
        )
        num_probes = self.visits_for(k, recall)

        @F.arrow_udf("leaves array<int>, reach double")
        def route_queries(embeddings: pa.Array) -> pa.Array:
            routes = [
                router.value.route(query, num_probes, k)
                for query in to_matrix(embeddings, dimension)
            ]
            return pa.array(routes, _ROUTE_TYPE)

        routed_df = _filter_valid_vectors(queries, dimension).withColumn(
            "route", route_queries("embedding")
        )
        probes_df = _stored(routed_df.select("vec_id", "embedding", "route.*"))
        queries_per_leaf = _count_vectors_per_leaf(probes_df, self.forest)
        block_counts = (
            np.ceil(np.column_stack([leaf_sizes, queries_per_leaf]) / block_rows)
            .astype(int)
            .tolist()
        )
        active_leaves = [
            (leaf, *counts) for leaf, counts in enumerate(block_counts) if all(counts)
        ]
        blocks_df = F.broadcast(
            create_small_dataframe(
                spark, active_leaves, "leaf int, row_blocks int, query_blocks int"
            )
        )
        sides = _assign_block_pairs(
            candidates_df, blocks_df, "row", "query"
        ), _assign_block_pairs(probes_df, blocks_df, "query", "row")
        rerank = partial(_rerank, dimension=dimension, k=k)
        return _merge_top_k(
            map_groups(
                union_all(sides),
                ["leaf", "row_block", "query_block"],
                rerank,
                _NEIGHBOUR_SCHEMA,
            ),
            k,
        )

    def contenders(self, k: int) -> tuple[DataFrame, np.ndarray]:
        """Return the candidate rows for a search and their count per leaf.

        Identical vectors share the same leaves and ties are broken by id, so only the first k + 1 can
        appear in a result. The sample identifies leaves with enough duplicates to be worth pruning.
        """
        unique_vectors, counts = np.unique(self.sample, axis=0, return_counts=True)
        skewed_leaves = set(
            self.forest.leaves_of(unique_vectors[counts > k + 1])[:, 0].tolist()
        )
        if not skewed_leaves:
            return self.rows, self.leaf_sizes
        is_skewed = F.col("leaves")[0].isin(skewed_leaves)
        deduplicated_df = self.rows.filter(is_skewed).dropDuplicates(
            ["vec_id", "embedding"]
        )
        # Spark applies the window limit in each task before the shuffle, so no task receives all duplicates.
        ranked_df = deduplicated_df.withColumn(
            "place",
            F.row_number().over(Window.partitionBy("embedding").orderBy("vec_id")),
        )
        candidates_df = self.rows.filter(~is_skewed).unionByName(
            pin(ranked_df.filter(F.col("place") <= k + 1).drop("place"))
        )
        return candidates_df, _count_vectors_per_leaf(candidates_df, self.forest)

    def visits_for(self, k: int, recall: float) -> int:
        """Return the number of leaves each query must probe to reach the target recall on the sample.

        The full dataset is at least as dense as the sample, so its neighbours are no harder to find.
        """
        squared_norms = (self.sample**2).sum(axis=1)
        first_hit_ranks = [0]
        for query in self.sample[:TUNING_QUERIES]:
            leaf_ranks = np.argsort(
                np.fromiter(self.forest.nearest_leaves(query), np.int64)
            )
            nearest = np.argsort(squared_norms - 2 * (self.sample @ query))[: k + 1]
            # Exclude duplicates of the query: they are found immediately and would inflate recall.
            first_hit_ranks += (
                leaf_ranks[
                    self.homes[nearest[(self.sample[nearest] != query).any(axis=1)]]
                ]
                .min(axis=1)
                .tolist()
            )
        return 1 + int(np.quantile(first_hit_ranks, recall, method="higher"))


@dataclass(frozen=True)
class _Router:
    forest: RandomProjectionForest
    sample: np.ndarray
    homes: np.ndarray
    leaf_sizes: np.ndarray

    def route(
        self, query: np.ndarray, num_probes: int, k: int
    ) -> tuple[list[int], float]:
        """Return the leaves to probe for a query and its search radius.

        Sampled rows in these leaves are also candidates and have distinct ids. The k + 1 nearest
        (one may be the query itself) therefore give an upper bound on the result distances.
        """
        # This many entries guarantee k rows other than the query, even if every tree returns the same rows.
        leaves = []
        entries_needed = (k + 1) * len(self.forest.cuts)
        for leaf in self.forest.nearest_leaves(query):
            if len(leaves) >= num_probes and entries_needed <= 0:
                break
            leaves.append(leaf)
            entries_needed -= self.leaf_sizes[leaf]
        candidates = np.flatnonzero(
            np.bincount(leaves, minlength=len(self.leaf_sizes))[self.homes].any(axis=1)
        )
        if len(candidates) <= k:
            return leaves, math.inf
        nearest = candidates[
            np.argpartition((self._squares - 2 * (self.sample @ query))[candidates], k)[
                : k + 1
            ]
        ]
        return leaves, float(_euclidean_distances(self.sample[nearest], query).max())

    @cached_property
    def _squares(self) -> np.ndarray:
        return (self.sample**2).sum(axis=1)


def _filter_valid_vectors(
    vectors: DataFrame, dimension: int | None = None
) -> DataFrame:
    # NaN sorts above infinity, and array_min and array_max ignore nulls.
    low = F.array_min("embedding")
    high = F.array_max("embedding")
    has_no_nulls = F.size(F.array_compact("embedding")) == F.size("embedding")
    is_valid = (
        F.isnotnull("vec_id")
        & has_no_nulls
        & (low > -math.inf)
        & (high < math.inf)
        & ((low != 0) | (high != 0))
    )
    valid_df = vectors.filter(is_valid).select(
        F.col("vec_id").cast("long"), "embedding"
    )
    return valid_df.filter(F.size("embedding") == dimension) if dimension else valid_df


def _stored(vectors: DataFrame) -> DataFrame:
    return pin(vectors.withColumn("number", F.monotonically_increasing_id()))


def _count_vectors_per_leaf(
    vectors: DataFrame, forest: RandomProjectionForest
) -> np.ndarray:
    """Count the vectors assigned to each leaf by the `leaves` column."""
    counts = (
        vectors.select(F.explode("leaves").alias("leaf"))
        .groupBy("leaf")
        .count()
        .toArrow()
    )
    return np.bincount(
        counts["leaf"].to_numpy(), counts["count"].to_numpy(), forest.cuts.size
    )


def _assign_block_pairs(
    vectors: DataFrame, block_counts: DataFrame, side: str, other_side: str
) -> DataFrame:
    """Within each leaf, hash each vector to one block of `side` and replicate it to every block of `other_side`."""
    block_id = F.pmod(F.xxhash64("number"), F.col(f"{side}_blocks")).cast("int")
    return (
        vectors.withColumn("leaf", F.explode("leaves"))
        .join(block_counts, "leaf")
        .withColumn(f"{side}_block", block_id)
        .withColumn(
            f"{other_side}_block",
            F.explode(F.sequence(F.lit(0), F.col(f"{other_side}_blocks") - 1)),
        )
        .drop("leaves", "number", "row_blocks", "query_blocks")
    )


def _euclidean_distances(vectors: np.ndarray, query: np.ndarray) -> np.ndarray:
    return np.sqrt(((vectors - query) ** 2).sum(axis=1))


def _prefilter_candidates(
    vectors: np.ndarray, queries: np.ndarray, radii: np.ndarray, wanted: int
) -> np.ndarray:
    """Return a mask of the vectors that may be among each query's `wanted` nearest and within its search radius.

    A single matrix product ranks all distances but introduces rounding error. A vector is therefore
    excluded only if it exceeds the threshold by a tolerance, and never because of an overflowed value.
    """
    with np.errstate(over="ignore", invalid="ignore"):
        squared_norms = (vectors**2).sum(axis=1)
        query_squared_norms = (queries**2).sum(axis=1)
        approx_scores = (-2 * queries) @ vectors.T
        approx_scores += squared_norms
        thresholds = radii**2 - query_squared_norms
        for query_idx in np.flatnonzero(
            np.count_nonzero(approx_scores <= thresholds[:, None], axis=1) > wanted
        ):
            thresholds[query_idx] = np.partition(approx_scores[query_idx], wanted - 1)[
                wanted - 1
            ]
        thresholds += (
            _ROUNDING_TOLERANCE * (squared_norms.max(initial=0) + query_squared_norms)
            + np.finfo(float).tiny
        )
        return ~(approx_scores > thresholds[:, None])


def _rerank(block: pa.Table, dimension: int, k: int) -> pa.Table:
    """Return each query's `k` nearest rows in a block by exact distance, limited to its search radius."""
    rows = block.filter(block["reach"].is_null())
    queries = block.filter(block["reach"].is_valid())
    ids = rows["vec_id"].to_numpy()
    vectors = to_matrix(rows["embedding"], dimension)
    block_query_ids = queries["vec_id"].to_numpy()
    query_vectors = to_matrix(queries["embedding"], dimension)
    radii = queries["reach"].to_numpy()
    # Allow for duplicate ids, so that k distinct ids remain after excluding the query's own.
    is_candidate = _prefilter_candidates(
        vectors, query_vectors, radii, wanted=k + 1 + len(ids) - len(np.unique(ids))
    )
    query_ids, vec_ids, scores = [], [], []
    for query_idx in np.flatnonzero(is_candidate.any(axis=1)):
        distances = _euclidean_distances(
            vectors[is_candidate[query_idx]], query_vectors[query_idx]
        )
        nearest = {}
        for distance, vec_id in sorted(
            zip(distances.tolist(), ids[is_candidate[query_idx]].tolist())
        ):
            if len(nearest) == k or distance > radii[query_idx]:
                break
            if vec_id != block_query_ids[query_idx]:
                nearest.setdefault(vec_id, distance)
        query_ids += [block_query_ids[query_idx]] * len(nearest)
        vec_ids += nearest
        scores += nearest.values()
    columns = {
        "query_id": np.array(query_ids, np.int64),
        "vec_id": np.array(vec_ids, np.int64),
    }
    return pa.table(columns | {"score": np.array(scores, np.float64)})


def _merge_top_k(block_results: DataFrame, k: int) -> DataFrame:
    """Merge the per-block results. Spark limits each task to `k` rows per query before shuffling them."""
    deduplicated_df = block_results.groupBy("query_id", "vec_id").agg(
        F.min("score").alias("score")
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy("score", "vec_id")
    )
    return deduplicated_df.select(
        "query_id", rank.alias("rank"), "vec_id", "score"
    ).filter(F.col("rank") <= k)

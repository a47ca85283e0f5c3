"""A seeded random split that is deterministic regardless of input order or partitioning."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadbay.operators.audit import count_row_occurrences
from loadbay.shared import pin

SEED = 42
TRAINING_FRACTION = 0.7

COPIES_PER_BLOCK = 100_000


def with_random_draw(
    df: DataFrame,
    hash_columns: Sequence[str],
    seed: int = SEED,
    block: int = COPIES_PER_BLOCK,
) -> DataFrame:
    """Add `draw`, a uniform value in [0, 1) derived from a hash of the seed and `hash_columns`.

    Each duplicate gets an independent draw, so a heavily duplicated row cannot skew the split ratio.
    Duplicate counts are materialized here, so reusing the result does not recompute them.
    """
    row_hash = F.xxhash64(F.lit(seed), *hash_columns, "_copy")
    # Use the upper 53 bits of the 64-bit hash, which a double can represent exactly.
    draw = F.shiftrightunsigned(row_hash, 11) / 2**53
    return _with_duplicate_index(df, block).select(*df.columns, draw.alias("draw"))


def _with_duplicate_index(df: DataFrame, block: int) -> DataFrame:
    """Index duplicates by counting them, then exploding in blocks across tasks. A window would put them in one partition."""
    counts_df = pin(count_row_occurrences(df))
    copies = F.col("copies")
    block_start = F.col("_first")
    blocks_df = counts_df.withColumn(
        "_first", F.explode(F.sequence(F.lit(0), copies - 1, F.lit(block)))
    )
    repartitioned_df = blocks_df.filter(copies > block).repartition(
        df.sparkSession.sparkContext.defaultParallelism, "_first"
    )
    copy_indices = F.sequence(block_start, F.least(block_start + block, copies) - 1)
    return (
        blocks_df.filter(copies <= block)
        .unionByName(repartitioned_df)
        .withColumn("_copy", F.explode(copy_indices))
    )

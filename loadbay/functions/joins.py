"""Join a large, possibly skewed fact table to a dimension table of unknown size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from loadbay.functions.frames import named
from loadbay.shared import pin

BROADCAST_BYTES = 64 * 2**20
ROWS_PER_TASK = 2_000_000

# Overhead per hash table entry, excluding its values.
_BYTES_PER_ROW = 48


def lookup_join(
    facts: DataFrame,
    dimension: DataFrame,
    join_key: str,
    how: str = "left",
    broadcast_bytes: int = BROADCAST_BYTES,
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Left or inner join `facts` to `dimension` on `join_key`.

    The dimension is materialized once and its size is estimated in the same pass. A small dimension
    is broadcast to avoid shuffling the facts. Otherwise, each skewed key is salted to spread it
    across tasks in proportion to its row count.
    """
    dimension, size_bytes = _materialize_with_size(dimension)
    if size_bytes <= broadcast_bytes:
        return facts.join(F.broadcast(dimension), join_key, how)

    # There is at most one skewed key per `rows_per_task` fact rows, so they never outnumber the join's tasks.
    skewed_keys = facts.groupBy(join_key).count().filter(F.col("count") > rows_per_task)
    salt_counts = pin(
        skewed_keys.select(
            F.col(join_key).alias("_key"),
            F.ceil(F.col("count") / rows_per_task).alias("_shares"),
        )
    )

    def with_salt_count(df: DataFrame) -> DataFrame:
        joined_df = df.join(
            F.broadcast(salt_counts), F.col(join_key).eqNullSafe(F.col("_key")), "left"
        )
        return joined_df.withColumn("_shares", F.coalesce("_shares", F.lit(1))).drop(
            "_key"
        )

    # Derive the salt from the partition id: unlike a random salt, it is deterministic across task retries.
    salted_facts = with_salt_count(facts).withColumn(
        "_salt", F.spark_partition_id() % F.col("_shares")
    )
    replicated_dim = with_salt_count(dimension).withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.col("_shares") - 1))
    )
    return (
        salted_facts.drop("_shares")
        .join(replicated_dim.drop("_shares").hint("merge"), [join_key, "_salt"], how)
        .drop("_salt")
    )


def _materialize_with_size(df: DataFrame) -> tuple[DataFrame, int]:
    """Materialize a DataFrame and return it with a deliberately high estimate of its in-memory size in bytes."""
    row_bytes = F.octet_length(
        F.to_json(F.struct(*map(named, df.columns)), {"ignoreNullFields": "false"})
    )
    observation = Observation()
    materialized_df = pin(
        df.observe(observation, F.sum(row_bytes + _BYTES_PER_ROW).alias("bytes"))
    )
    return materialized_df, observation.get["bytes"] or 0

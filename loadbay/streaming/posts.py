"""Parsing for social feed posts, and streaming sinks that maintain the tables derived from them.

Input DataFrames have `line_id`, `drop_no` and `raw_line`; `parse_post_lines` adds the parsed `post`. Author
and post state is kept in Spark's state store without a watermark, so late data is never dropped.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from loadbay.functions.frames import (
    cached,
    first_match,
    map_lookup,
    with_column_evaluated_once,
)
from loadbay.functions.lines import is_blank, parse_json_record
from loadbay.functions.times import SECONDS_PER_HOUR, epoch_to_local_time
from loadbay.operators.load import load
from loadbay.operators.merge import merge_totals
from loadbay.parallel import parallel_map
from loadbay.shared import pinned
from loadbay.streaming.sinks import READER_GRACE_SECONDS, MicroBatch, Sink
from loadbay.targets.base import Database, Table

# Report timestamps use this fixed UTC offset, with no daylight saving adjustment.
REPORT_UTC_OFFSET = -5

POST_FIELDS = (
    "id bigint, created_at string, lang string, text string, "
    "user struct<id: bigint, screen_name: string, followers_count: bigint>"
)
FLAT_POST_SCHEMA = (
    "screen_name string, created_at timestamp_ntz, num_followers bigint, text string"
)
AUTHOR_SCHEMA = (
    "author_id bigint, screen_name string, num_followers bigint, last_post_at timestamp_ntz, "
    "line_count bigint, batch_no bigint"
)
HOURLY_SCHEMA = (
    "hour_start timestamp_ntz, lang string, line_count bigint, post_count bigint"
)
DAILY_SLICES = 'PMOD(UNIX_DATE(CAST("hour_start" AS DATE)), 1024)'

# Destination table for each route. Lines on other routes are only recorded as skipped.
ROUTE_DESTINATIONS = {
    "post": "posts",
    "broken": "dead_letters",
    "bad_time": "dead_letters",
}
SKIPPED = "skipped"

_TIMESTAMP_PATTERN = (
    r"\A[A-Za-z]{3} ([A-Z][a-z]{2} \d\d \d\d:\d\d:\d\d [+-]\d{4} (?!0000)\d{4})\z"
)


def parse_post_lines(lines_df: DataFrame) -> DataFrame:
    """Add `post` (null unless the line is a single JSON object) and `posted` (epoch seconds)."""
    post = parse_json_record(
        F.col("raw_line"), f"{POST_FIELDS}, delete string, limit string"
    )
    parsed_df = with_column_evaluated_once(lines_df, "post", post)
    return with_column_evaluated_once(
        parsed_df, "posted", parse_epoch_seconds(F.col("post.created_at"))
    )


def wrap_parsed_records(records_df: DataFrame) -> DataFrame:
    """Build the `post` and `posted` columns from records already parsed by a JSON reader."""
    post = F.struct(*StructType.fromDDL(POST_FIELDS).names)
    return records_df.select(
        post.alias("post"), parse_epoch_seconds(F.col("created_at")).alias("posted")
    )


def parse_epoch_seconds(created_at: Column) -> Column:
    """The instant of a time like `Sat Mar 13 08:05:09 +0100 2021`, or null. The weekday is ignored."""
    timestamp = F.try_to_timestamp(
        F.regexp_extract(created_at, _TIMESTAMP_PATTERN, 1),
        F.lit("MMM dd HH:mm:ss xx yyyy"),
    )
    return F.unix_seconds(timestamp)


def select_english_posts(parsed_df: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Return English posts with `passthrough_columns` followed by the `FLAT_POST_SCHEMA` columns."""
    post_columns = (value.alias(name) for name, value in _flat_post_columns().items())
    return parsed_df.filter(F.col("post.lang") == "en").select(
        *passthrough_columns, *post_columns
    )


def with_route(parsed_df: DataFrame) -> DataFrame:
    """Add a `route` column that classifies each line."""
    reject_reason = first_match(
        [
            (is_blank(F.col("raw_line")), "blank"),
            (F.isnull("post"), "broken"),
            (F.isnotnull("post.delete") | F.isnotnull("post.limit"), "notice"),
            (~F.col("post.lang").eqNullSafe("en"), "other_language"),
            (F.isnull("posted"), "bad_time"),
        ]
    )
    return parsed_df.withColumn("route", F.coalesce(reject_reason, F.lit("post")))


def create_routing_tables(database: Database) -> dict[str, Table]:
    """Create the `routing_sink` tables: flattened posts, raw dead letters, and a log of skipped lines."""
    base_ddl = "line_id bigint, drop_no int, route string not null"
    schemas = {
        "posts": f"{base_ddl}, {FLAT_POST_SCHEMA}",
        "dead_letters": f"{base_ddl}, raw_line string",
        SKIPPED: base_ddl,
    }
    return {
        name: database.create_table(name, schema) for name, schema in schemas.items()
    }


def routing_sink(tables: Mapping[str, Table]) -> Sink:
    """Return a sink that writes each parsed line to exactly one routing table.

    Each table tracks its own committed batches, so a restart completes a partially written batch.
    """
    columns = {
        name: table.existing_definition().schema.names for name, table in tables.items()
    }
    destination = F.col("destination")

    def write_batch(batch: MicroBatch) -> None:
        routed_df = with_route(batch.rows)
        routed_df = routed_df.withColumn(
            "destination",
            F.coalesce(map_lookup(ROUTE_DESTINATIONS, F.col("route")), F.lit(SKIPPED)),
        )
        # Parse once for all tables, caching only the values that each row's destination needs.
        post_columns = (
            F.when(destination == "posts", value).alias(name)
            for name, value in _flat_post_columns().items()
        )
        raw_line = F.when(destination == "dead_letters", F.col("raw_line")).alias(
            "raw_line"
        )
        with cached(
            routed_df.select(destination, *columns[SKIPPED], *post_columns, raw_line)
        ) as cached_df:

            def append_to_table(name: str) -> None:
                load(
                    cached_df.filter(destination == name).select(columns[name]),
                    tables[name],
                    "append",
                    **batch.once,
                )

            parallel_map(cached_df.sparkSession, append_to_table, tables)

    return write_batch


def aggregate_author_totals(parsed_df: DataFrame) -> DataFrame:
    """Return each author's latest post and line count. A late-arriving older post only affects the count.

    When streaming in update mode, each batch contains only the changed authors, as `LatestRows` expects.
    """
    posts_df = parsed_df.select(
        F.col("post.user.id").alias("author_id"),
        epoch_to_local_time(F.col("posted")).alias("last_post_at"),
        "line_id",
        "post.user.screen_name",
        F.col("post.user.followers_count").alias("num_followers"),
    ).dropna(subset=["author_id", "last_post_at"])
    latest = F.max(
        F.struct("last_post_at", "line_id", "screen_name", "num_followers")
    ).alias("latest")
    totals_df = posts_df.groupBy("author_id").agg(
        latest, F.count("*").alias("line_count")
    )
    return totals_df.select(
        "author_id",
        "latest.screen_name",
        "latest.num_followers",
        "latest.last_post_at",
        "line_count",
    )


def count_post_occurrences(parsed_df: DataFrame) -> DataFrame:
    """Union each batch's post occurrences with their running counts, for `hourly_sink` in update mode."""
    hour = F.floor(F.col("posted") / SECONDS_PER_HOUR) * SECONDS_PER_HOUR
    keys = (
        epoch_to_local_time(hour, REPORT_UTC_OFFSET).alias("hour_start"),
        "post.lang",
        F.col("post.id").alias("post_id"),
    )
    occurrences_df = parsed_df.select(*keys).dropna(subset=["hour_start", "post_id"])
    running_counts_df = occurrences_df.groupBy(*occurrences_df.columns).agg(
        F.count("*").alias("in_all")
    )
    return occurrences_df.withColumn("in_batch", F.lit(1)).unionByName(
        running_counts_df, allowMissingColumns=True
    )


def hourly_sink(report_table: Table) -> Sink:
    """Return a sink that merges `count_post_occurrences` batches into an `HOURLY_SCHEMA` table.

    A post is new if all its occurrences are in the current batch, which deduplicates posts across
    batches without rereading earlier ones. The table is best partitioned by `DAILY_SLICES`.
    """
    group_keys = ["hour_start", "lang"]

    def aggregate_hourly(df: DataFrame) -> DataFrame:
        return df.groupBy(*group_keys).agg(
            *(F.sum(name).alias(name) for name in ("line_count", "post_count"))
        )

    def write_batch(batch: MicroBatch) -> None:
        is_new = (
            (F.sum("in_batch") == F.max("in_all")).cast("bigint").alias("post_count")
        )
        post_counts_df = batch.rows.groupBy(*group_keys, "post_id").agg(
            F.sum("in_batch").alias("line_count"), is_new
        )
        with pinned(aggregate_hourly(post_counts_df)) as increments_df:
            merge_totals(
                increments_df, report_table, group_keys, aggregate_hourly, **batch.once
            )
        report_table.vacuum(READER_GRACE_SECONDS)

    return write_batch


def _flat_post_columns() -> dict[str, Column]:
    return {
        "screen_name": F.col("post.user.screen_name"),
        "created_at": epoch_to_local_time(F.col("posted"), REPORT_UTC_OFFSET),
        "num_followers": F.col("post.user.followers_count"),
        "text": F.col("post.text"),
    }

"""Landing and streaming jobs for the social feed, which arrives as JSON lines in `post_lines`."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from loadbay.functions.frames import map_lookup, create_small_dataframe, union_all
from loadbay.functions.lines import STRICT_JSON
from loadbay.jobs.workspace import (
    drain_with_restart,
    create_temp_database,
    create_sharded_database,
    new_temp_path,
    read_source,
    read_source_stream,
)
from loadbay.plans.options import BY_ROW
from loadbay.sources.json_files import (
    LandedFeed,
    leaves,
    get_session_for_schema,
    apply_declared_schema,
)
from loadbay.streaming import posts
from loadbay.streaming.replay import read_file_stream
from loadbay.streaming.sinks import (
    LatestRows,
    append_best_effort,
    append_once,
    run_available_now,
)

log = logging.getLogger(__name__)

RECORD_FIELDS = f"{posts.POST_FIELDS}, entities struct<hashtags: array<string>>, delete struct<status: struct<id: bigint>>"


def _json_integer_sql(path: str) -> str:
    return f"if(json_type(doc, '{path}') IN ('BIGINT', 'UBIGINT'), try_cast(doc ->> '{path}' AS BIGINT), NULL)"


_LINES_SQL = rf"""
    SELECT line_id, drop_no, raw_line, doc, doc ->> '$.lang' AS lang, doc ->> '$.text' AS text,
        doc ->> '$.user.screen_name' AS screen_name,
        {_json_integer_sql("$.id")} AS post_id,
        {_json_integer_sql("$.user.id")} AS author_id,
        {_json_integer_sql("$.user.followers_count")} AS num_followers,
        timezone('UTC', try_strptime(
            regexp_extract(doc ->> '$.created_at', '^[A-Za-z]{{3}} (.{{15}} [+-]\d{{4}} \d{{4}})$', 1),
            '%b %d %H:%M:%S %z %Y')) AS posted
    FROM (
        SELECT *, if(regexp_matches(raw_line, '^\s*\{{') AND json_valid(raw_line), raw_line, NULL)::JSON AS doc
        FROM post_lines)"""


def posts_land_as_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the feed to one JSON directory per landing interval, and read them all with one inferred schema."""
    feed = _create_landed_feed(read_source(spark, data_dir, "post_lines"))
    return feed.read(
        apply_declared_schema(feed.inferred_schema(), StructType.fromDDL(RECORD_FIELDS))
    ).select(
        "drop_no",
        F.col("id").alias("post_id"),
        "lang",
        "text",
        "user.screen_name",
        F.array_size("entities.hashtags").alias("hashtag_count"),
        F.col("delete.status.id").alias("deleted_id"),
    )


LANDED_RECORDS_SQL = f"""
    SELECT drop_no, post_id, lang, text, screen_name,
        if(json_type(doc, '$.entities.hashtags') = 'ARRAY', json_array_length(doc, '$.entities.hashtags'), NULL)
            ::INTEGER AS hashtag_count,
        {_json_integer_sql("$.delete.status.id")} AS deleted_id
    FROM ({_LINES_SQL}) WHERE doc IS NOT NULL"""


def json_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the path and inferred type of each leaf field in the landed feed. Streams need this schema up front."""
    schema = _create_landed_feed(
        read_source(spark, data_dir, "post_lines")
    ).inferred_schema()
    return create_small_dataframe(
        spark, leaves(schema), "leaf_path string, spark_type string"
    )


def posts_stream_to_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the landed English posts into a round-robin table, picking up an interval that lands later."""
    lines = read_source(spark, data_dir, "post_lines")
    feed = _create_landed_feed(
        lines.filter(F.col("drop_no") < lines.agg(F.max("drop_no")).scalar())
    )
    schema = apply_declared_schema(
        feed.inferred_schema(), StructType.fromDDL(posts.POST_FIELDS)
    )
    options = {"recursiveFileLookup": True, **STRICT_JSON}
    records = read_file_stream(
        get_session_for_schema(spark, schema),
        feed.folder.path,
        "json",
        schema,
        batches=2,
        **options,
    )
    stream = posts.select_english_posts(posts.wrap_parsed_records(records))

    table = create_sharded_database(spark).create_table("posts", posts.FLAT_POST_SCHEMA)
    sink = append_best_effort(table, dataPoolSpread=BY_ROW)
    checkpoint_path = new_temp_path(spark, "progress")
    run_available_now(stream, sink, checkpoint_path)
    feed.land(lines, "raw_line")
    run_available_now(stream, sink, checkpoint_path)
    log.info("%s holds %d posts", table.name, table.count())
    return table.read()


ENGLISH_POSTS_BY_LINE_SQL = f"""
    SELECT line_id, screen_name, posted - INTERVAL 5 HOUR AS created_at, num_followers, text
    FROM ({_LINES_SQL}) WHERE lang = 'en'"""
ENGLISH_POSTS_SQL = f"SELECT * EXCLUDE (line_id) FROM ({ENGLISH_POSTS_BY_LINE_SQL})"


def posts_stream_exactly_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the English posts into one table, skipping an already written micro-batch replayed after a restart."""
    table = create_temp_database(spark).create_table(
        "posts", f"line_id bigint, {posts.FLAT_POST_SCHEMA}"
    )
    drain_with_restart(
        posts.select_english_posts(_read_parsed_stream(spark, data_dir), "line_id"),
        append_once(table),
    )
    return table.read()


def posts_stream_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route valid posts to their table and malformed lines to a dead-letter table, and report every line's route."""
    database = create_temp_database(spark)
    tables = posts.create_routing_tables(database)
    drain_with_restart(_read_parsed_stream(spark, data_dir), posts.routing_sink(tables))
    routed_df = union_all(
        table.read().select("line_id", "drop_no", "route") for table in tables.values()
    )
    return routed_df.withColumn(
        "destination", map_lookup(posts.ROUTE_DESTINATIONS, F.col("route"))
    )


LINE_ROUTES_SQL = rf"""
    SELECT line_id, drop_no,
        CASE WHEN NOT regexp_matches(raw_line, '\S') THEN 'blank'
            WHEN doc IS NULL THEN 'broken'
            WHEN coalesce(doc ->> '$.delete', doc ->> '$.limit') IS NOT NULL THEN 'notice'
            WHEN lang IS DISTINCT FROM 'en' THEN 'other_language'
            WHEN posted IS NULL THEN 'bad_time'
            ELSE 'post' END AS route,
        CASE WHEN route = 'post' THEN 'posts' WHEN route IN ('broken', 'bad_time') THEN 'dead_letters' END
            AS destination
    FROM ({_LINES_SQL})"""


def posts_stream_author_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each author's latest name, follower count and line count across a stream restart."""
    authors = LatestRows(
        create_temp_database(spark).create_table("authors", posts.AUTHOR_SCHEMA),
        "author_id",
    )
    drain_with_restart(
        posts.aggregate_author_totals(_read_parsed_stream(spark, data_dir)),
        authors.store,
        "update",
    )
    return authors.read()


LATEST_BY_AUTHOR_SQL = f"""
    SELECT author_id, screen_name, num_followers, posted AS last_post_at,
        count(*) OVER (PARTITION BY author_id) AS line_count
    FROM ({_LINES_SQL}) WHERE author_id IS NOT NULL AND posted IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY author_id ORDER BY posted DESC, line_id DESC) = 1"""


def posts_stream_hourly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain line and distinct post counts per hour and language, including arbitrarily late data."""
    report = create_temp_database(spark).create_table(
        "posts_per_hour", posts.HOURLY_SCHEMA, slice_by=posts.DAILY_SLICES
    )
    drain_with_restart(
        posts.count_post_occurrences(_read_parsed_stream(spark, data_dir)),
        posts.hourly_sink(report),
        "update",
    )
    return report.read()


POSTS_PER_HOUR_SQL = f"""
    SELECT date_trunc('hour', posted - INTERVAL 5 HOUR) AS hour_start, lang,
        count(*) AS line_count, count(DISTINCT post_id) AS post_count
    FROM ({_LINES_SQL}) WHERE post_id IS NOT NULL AND posted IS NOT NULL GROUP BY ALL"""


def _create_landed_feed(lines: DataFrame) -> LandedFeed:
    feed = LandedFeed(
        lines.sparkSession, new_temp_path(lines.sparkSession, "feed"), "drop_no"
    )
    feed.land(lines, "raw_line")
    return feed


def _read_parsed_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return posts.parse_post_lines(read_source_stream(spark, data_dir, "post_lines"))

"""Tests for streaming writes: micro-batches, restarts, late data and malformed records."""

import os
from datetime import datetime
from itertools import count

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from loadbay.errors import ReadOnlyDatabase
from loadbay.jobs.workspace import drain_with_restart
from loadbay.streaming import posts
from loadbay.streaming.replay import replay_parquet
from loadbay.streaming.sinks import (
    LatestRows,
    MicroBatch,
    append_once,
    run_available_now,
    start_stream,
)
from tests.helpers import assert_rows_equal, make_df, settings
from tests.odd_tables import post


def parse_lines(spark, *lines):
    rows = [(line_id, 0, line) for line_id, line in enumerate(lines)]
    return posts.parse_post_lines(
        make_df(spark, "line_id bigint, drop_no int, raw_line string", *rows)
    )


@pytest.mark.parametrize("files", [1, 4, 10])
def test_replay_emits_all_rows_in_at_least_three_batches(spark, tmp_path, files):
    spark.range(0, 100, 1, files).write.parquet(str(tmp_path / "numbers"))
    batches = []
    run_available_now(
        replay_parquet(spark, str(tmp_path / "numbers")),
        lambda b: batches.append(b.rows.collect()),
        str(tmp_path / "run"),
    )
    assert len(batches) >= 3
    assert sorted(row.id for rows in batches for row in rows) == list(range(100))


def test_append_once_compacts_folders_and_stays_idempotent(spark, folders):
    table = folders.create_table("numbers", "id bigint not null")
    sink = append_once(table)
    for batch_id in (*range(18), 17, 3):
        sink(MicroBatch(spark.range(batch_id, batch_id + 1, 1, 1), "stream", batch_id))
    assert len(table.manifest().folders) == 3
    assert_rows_equal(table.read(), spark.range(18))


def test_committed_batch_is_skipped_on_restart_but_not_with_new_checkpoint(
    spark, database, tmp_path
):
    spark.range(0, 30, 1, 3).write.parquet(str(tmp_path / "numbers"))
    stream_df = replay_parquet(spark, str(tmp_path / "numbers"))
    table = database.create_table("numbers", "id bigint")
    sink_calls = []

    def write_and_fail_once(batch):
        append_once(table)(batch)
        sink_calls.append((batch.number, table.count()))
        if len(sink_calls) == 2:
            raise InterruptedError

    with pytest.raises(StreamingQueryException):
        run_available_now(stream_df, write_and_fail_once, str(tmp_path / "first"))
    run_available_now(stream_df, write_and_fail_once, str(tmp_path / "first"))
    assert sink_calls == [(0, 10), (1, 20), (1, 20), (2, 30)]
    assert_rows_equal(table.read(), spark.range(30))
    run_available_now(stream_df, append_once(table), str(tmp_path / "second"))
    assert table.count() == 60


def test_stateful_stream_preserves_state_across_skipped_batch(spark, folders, tmp_path):
    spark.range(0, 30, 1, 3).selectExpr("id % 15 AS id").write.parquet(
        str(tmp_path / "numbers")
    )
    table = folders.create_table("numbers", "id bigint")
    drain_with_restart(
        replay_parquet(spark, str(tmp_path / "numbers")).dropDuplicates(),
        append_once(table),
    )
    assert_rows_equal(table.read(), spark.range(15))


def test_routing_sink_recovers_from_partial_write_on_retry(spark, folders):
    tables = posts.create_routing_tables(folders)
    batch = MicroBatch(parse_lines(spark, post(), " {cut off", ""), "stream", 0)
    with pytest.raises(ReadOnlyDatabase):
        posts.routing_sink(
            {**tables, "dead_letters": folders.replica().table("dead_letters")}
        )(batch)
    posts.routing_sink(tables)(batch)
    assert_rows_equal(
        tables["posts"].read(),
        [(0, 0, "post", "name_1", datetime(2021, 3, 13, 2, 5, 9), 10, "hello")],
    )
    assert_rows_equal(tables["dead_letters"].read(), [(1, 0, "broken", " {cut off")])
    assert_rows_equal(tables["skipped"].read(), [(2, 0, "blank")])


def make_parsed_stream(spark, folder, batches):
    """Return a stream of parsed posts with one micro-batch per list of lines in `batches`."""
    line_ids = count()
    for batch_id, lines in enumerate(batches):
        rows = [{"line_id": next(line_ids), "raw_line": line} for line in lines]
        pq.write_table(
            pa.Table.from_pylist(rows), file := folder / f"{batch_id}.parquet"
        )
        os.utime(file, (batch_id, batch_id))
    reader = spark.readStream.schema("line_id bigint, raw_line string").option(
        "maxFilesPerTrigger", 1
    )
    return posts.parse_post_lines(reader.parquet(f"{folder}/*.parquet"))


def test_late_post_is_counted_without_overwriting_latest_author_values(
    spark, database, tmp_path
):
    authors = LatestRows(
        database.create_table("authors", posts.AUTHOR_SCHEMA), "author_id", growth=2
    )
    late_post = post(2, at="Sat Mar 13 09:00:00 +0900 2021")
    stream_df = make_parsed_stream(
        spark, tmp_path, [[post(1)], [late_post], [late_post]]
    )
    drain_with_restart(
        posts.aggregate_author_totals(stream_df), authors.store, "update"
    )
    assert_rows_equal(
        authors.read(), [(5, "name_1", 10, datetime(2021, 3, 13, 7, 5, 9), 3)]
    )
    assert authors.table.count() == 1


def test_hourly_post_count_is_deduplicated_across_batches(spark, database, tmp_path):
    report = database.create_table(
        "report", posts.HOURLY_SCHEMA, slice_by=posts.DAILY_SLICES
    )
    second_batch = [
        post(1, lang=None),
        post(2, lang=None),
        post(2, lang=None),
        post(3, at="Mon Jan 01 05:59:59 +0000 2001"),
    ]
    stream_df = make_parsed_stream(
        spark, tmp_path, [[post(1, lang=None)], second_batch, ["no post"]]
    )
    drain_with_restart(
        posts.count_post_occurrences(stream_df), posts.hourly_sink(report), "update"
    )
    assert_rows_equal(
        report.read(),
        [(datetime(2021, 3, 13, 2), None, 4, 2), (datetime(2001, 1, 1), "en", 1, 1)],
    )


def test_rows_processed_per_batch_do_not_grow_with_history(spark, folders, tmp_path):
    stream_df = make_parsed_stream(
        spark,
        tmp_path,
        [[post(n, author=n) for n in range(b * 5, b * 5 + 5)] for b in range(10)],
    )
    authors = LatestRows(
        folders.create_table("authors", posts.AUTHOR_SCHEMA), "author_id"
    )
    report = folders.create_table(
        "report", posts.HOURLY_SCHEMA, slice_by=posts.DAILY_SLICES
    )
    with settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        options = {"output_mode": "update", "availableNow": True}
        queries = [
            start_stream(
                posts.aggregate_author_totals(stream_df),
                authors.store,
                f"{tmp_path}/authors",
                **options,
            ),
            start_stream(
                posts.count_post_occurrences(stream_df),
                posts.hourly_sink(report),
                f"{tmp_path}/hours",
                **options,
            ),
        ]
    for query in queries:
        query.awaitTermination()
        states = [progress.stateOperators[0] for progress in query.recentProgress]
        assert [(state.numRowsUpdated, state.numRowsTotal) for state in states] == [
            (5, 5 * n) for n in range(1, 11)
        ]

    def count_rows_written(table):
        return spark.read.parquet(
            f"{table.folder.path}/rows-*", recursiveFileLookup=True
        ).count()

    assert (
        authors.read().count(),
        count_rows_written(authors.table),
        count_rows_written(report),
    ) == (50, 75, 10)
    assert_rows_equal(report.read().select("line_count", "post_count"), [(50, 50)])


def test_invalid_timestamps_are_routed_as_bad_time(spark):
    timestamps = (
        "Jan 01 00:00:00 +0000 0000",
        "Mar 13 24:00:00 +0000 2021",
        "Mar 13 08:05:60 +0000 2021",
    )
    timestamps += (
        "Mar 13 08:05:09 +0160 2021",
        "Feb 29 08:05:09 +0000 2021",
        "Mar 13 08:05:09 +0000 2021 ",
    )
    routed_df = posts.with_route(
        parse_lines(spark, *(post(at=f"Sat {timestamp}") for timestamp in timestamps))
    )
    assert_rows_equal(routed_df.select("route"), [("bad_time",)] * len(timestamps))


def test_type_mismatch_nulls_only_affected_field(spark):
    users = (
        "someone",
        "",
        [1],
        {"followers_count": "12", "screen_name": "a"},
        {"followers_count": {}, "id": 2**70},
    )
    posts_df = posts.select_english_posts(
        parse_lines(spark, *(post(post_id=[], user=user) for user in users))
    )
    timestamp = datetime(2021, 3, 13, 2, 5, 9)
    assert_rows_equal(
        posts_df,
        [("a", timestamp, None, "hello"), *[(None, timestamp, None, "hello")] * 4],
    )

"""Find document boundaries in flat token files by scanning for the end-of-document (EOD) token.

The files have no index, so they are split into blocks that are scanned in parallel. A document may
span many blocks. A prefix scan over one summary row per block gives each block the start offset of
its first document and the number of preceding documents.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loadbay.shared import pin, ship_library

BLOCK_BYTES = 16 * 2**20
BLOCKS_PER_TASK = 8
BLOCKS_PER_STRETCH = 4096


def list_token_files(spark: SparkSession, path: str) -> DataFrame:
    """List the `path` and `length` of files in a directory or matching a glob, without reading their content."""
    return spark.read.format("binaryFile").load(path).select("path", "length")


def count_tokens(
    files_df: DataFrame, eod_id: int, dtype: str = "<u2", block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Return one row per document with `path`, `doc_no`, `start`, `n_tokens` and `terminated`.

    `doc_no` is zero-based, `start` is a token offset, and `n_tokens` excludes the EOD token.
    `files_df` has `path` and `length` in bytes, and `dtype` is the NumPy dtype of the token ids.

    Two consecutive EOD tokens delimit an empty document. Tokens after a file's last EOD token form
    a document with `terminated` set to false. Empty files and rows with a null path or length are
    skipped, and duplicate file entries are read once. The job fails if a file ends in the middle
    of a token id or is shorter than its listed length.
    """
    width = np.dtype(dtype).itemsize
    scanned_df = pin(
        _find_document_ends(
            _blocks(files_df, width, max(block_bytes // width, 1)), eod_id, dtype
        )
    )
    summary_df = scanned_df.select("path", "block", "documents", "last_end")
    joined_df = scanned_df.filter("documents > 0").join(
        _prefix_scan(summary_df), ["path", "block"]
    )
    first_start = F.array(F.coalesce(F.col("end_before") + 1, F.lit(0)))
    starts = F.concat(
        first_start,
        F.transform(F.slice("ends", 1, F.col("documents") - 1), lambda end: end + 1),
    )
    spans = F.posexplode(
        F.arrays_zip(starts.alias("start"), F.col("ends").alias("end"))
    ).alias("place", "span")
    return joined_df.select("path", "file_tokens", "documents_before", spans).select(
        "path",
        (F.col("documents_before") + F.col("place")).alias("doc_no"),
        "span.start",
        (F.col("span.end") - F.col("span.start")).alias("n_tokens"),
        (F.col("span.end") < F.col("file_tokens")).alias("terminated"),
    )


def _blocks(files_df: DataFrame, width: int, block_tokens: int) -> DataFrame:
    """Split files into blocks with token ranges, repartitioned so that even one huge file is read in parallel."""
    truncation_error = F.raise_error(
        F.concat("path", F.lit(" stops within a token id"))
    )
    file_tokens = F.when(
        F.col("length") % width == 0, F.expr(f"length div {width}")
    ).otherwise(truncation_error)
    valid_files_df = (
        files_df.select("path", "length").dropna().filter("length > 0").distinct()
    )
    file_sizes_df = pin(valid_files_df.select("path", file_tokens.alias("file_tokens")))
    last_block = F.expr(f"(file_tokens - 1) div {block_tokens}")
    num_blocks = file_sizes_df.agg(F.sum(last_block + 1)).first()[0] or 0
    blocks_df = file_sizes_df.withColumn(
        "block", F.explode(F.sequence(F.lit(0), last_block))
    )
    start = F.col("block") * block_tokens
    num_partitions = max(
        files_df.sparkSession.sparkContext.defaultParallelism,
        num_blocks // BLOCKS_PER_TASK,
    )
    range_cols = {"first": start, "stop": F.least(start + block_tokens, "file_tokens")}
    return blocks_df.withColumns(range_cols).repartition(
        num_partitions, "path", "block"
    )


def _find_document_ends(blocks_df: DataFrame, eod_id: int, dtype: str) -> DataFrame:
    """Scan each block for `ends`, the token offsets in the file at which the block's documents end."""
    width = np.dtype(dtype).itemsize

    def scan_block(path: str, start: int, stop: int, file_tokens: int) -> np.ndarray:
        # Spark returns local paths unescaped, which a URI parser may reject.
        filesystem, file_path = fs.FileSystem.from_uri(
            "/" + path[5:].lstrip("/") if path.startswith("file:") else path
        )
        with filesystem.open_input_file(file_path) as file:
            tokens = np.frombuffer(
                file.read_at((stop - start) * width, start * width), dtype, stop - start
            )
        ends = start + np.flatnonzero(tokens == eod_id)
        return (
            np.append(ends, stop)
            if stop == file_tokens and tokens[-1] != eod_id
            else ends
        )

    @F.arrow_udf("array<bigint>")
    def scan(*columns: pa.Array) -> pa.Array:
        return pa.array(
            map(scan_block, *(column.to_pylist() for column in columns)),
            pa.list_(pa.int64()),
        )

    ship_library(blocks_df.sparkSession)
    ends_df = blocks_df.select(
        "path",
        "block",
        "file_tokens",
        scan("path", "first", "stop", "file_tokens").alias("ends"),
    )
    return ends_df.withColumns(
        {"documents": F.size("ends"), "last_end": F.array_max("ends")}
    )


def _prefix_scan(summary_df: DataFrame) -> DataFrame:
    """Compute the document count and the last end offset preceding each block.

    The scan runs within groups of blocks (`stretch`) and then across groups, so that no task has to
    process a whole file.
    """

    def aggregate_preceding(
        order_col: str, *partition_cols: str
    ) -> tuple[Column, Column]:
        window = (
            Window.partitionBy(*partition_cols)
            .orderBy(order_col)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return F.coalesce(F.sum("documents").over(window), F.lit(0)), F.max(
            "last_end"
        ).over(window)

    blocks_df = summary_df.withColumn(
        "stretch", F.expr(f"block div {BLOCKS_PER_STRETCH}")
    )
    totals = F.sum("documents").alias("documents"), F.max("last_end").alias("last_end")
    group_prefix_df = (
        blocks_df.groupBy("path", "stretch")
        .agg(*totals)
        .select("path", "stretch", *aggregate_preceding("stretch", "path"))
    )
    block_prefix_df = blocks_df.select(
        "path", "stretch", "block", *aggregate_preceding("block", "path", "stretch")
    )
    return (
        block_prefix_df.toDF("path", "stretch", "block", "near_count", "near_end")
        .join(
            group_prefix_df.toDF("path", "stretch", "far_count", "far_end"),
            ["path", "stretch"],
        )
        .select(
            "path",
            "block",
            (F.col("far_count") + F.col("near_count")).alias("documents_before"),
            F.greatest("far_end", "near_end").alias("end_before"),
        )
    )

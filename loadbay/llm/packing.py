"""Pack documents into fixed-capacity training sequences, splitting only those that exceed the capacity.

`tokenize_and_split` produces pieces, `pack_pieces` assigns each a sequence and offset, and
`assemble_sequences` concatenates the pieces of each sequence. Pieces are shuffled into groups of
equal, bounded size, and each group is packed by bin completion. Packing the groups independently
wastes less than one sequence in a thousand.
"""

from __future__ import annotations

import math
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from loadbay.functions.frames import named
from loadbay.functions.ordering import numbered
from loadbay.llm import tokenizing
from loadbay.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    concat_ranges,
    offsets_to_row_indices,
)
from loadbay.llm.batches import document_text, map_groups, map_text_batches
from loadbay.llm.bin_completion import pack_sizes
from loadbay.shared import pinned

PIECES_PER_GROUP = 8192

_PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"


def tokenize_and_split(
    documents: DataFrame, tokenizer_path: str, capacity: int, eos_id: int
) -> DataFrame:
    """Tokenize each text, append `eos_id`, and split into pieces of at most `capacity` tokens.

    Returns `doc_id`, `piece` (0-based), `start` within the document, `length`, and `ids` as
    little-endian uint32 values. A null or empty text yields one piece containing only `eos_id`.
    Each row is split independently, regardless of its `doc_id`.
    """
    encoder = documents.sparkSession.sparkContext.broadcast(
        tokenizing.Encoder(tokenizer_path)
    )

    def split_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        token_ids, offsets = encoder.value.encode(batch["text"], eos_id)
        piece_counts = -(-np.diff(offsets) // capacity)
        row_indices = offsets_to_row_indices(lengths_to_offsets(piece_counts))
        piece_indices = concat_ranges(0, piece_counts)
        piece_offsets = np.append(
            offsets[row_indices] + capacity * piece_indices, len(token_ids)
        )
        return pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(row_indices),
                "piece": piece_indices.astype(np.int32),
                "start": capacity * piece_indices,
                "length": np.diff(piece_offsets),
                "ids": to_binary_array(
                    token_ids.astype("<u4", copy=False), piece_offsets
                ),
            }
        )

    texts_df = documents.select(
        F.col("doc_id").cast("long"), document_text().alias("text")
    )
    return map_text_batches(
        texts_df, split_batch, _PIECE_SCHEMA, tokenizing.SLICE_BYTES
    )


def pack_pieces(
    pieces: DataFrame, capacity: int, pieces_per_group: int = PIECES_PER_GROUP
) -> DataFrame:
    """Assign each piece a `sequence_id` and an `offset`, leaving no gaps within a sequence.

    Requires `doc_id`, `piece`, and a `length` from 1 to `capacity`; any other length fails the job.
    Duplicate rows are packed separately. The result does not depend on the input partitioning.
    """
    validated_length = F.when(
        F.col("length").between(1, capacity), F.col("length")
    ).otherwise(F.raise_error(f"the length of a piece has to be from 1 to {capacity}"))
    wrapped_df = pieces.select(
        F.struct(*map(named, pieces.columns)).alias("row"),
        validated_length.cast("long").alias("length"),
        F.xxhash64("doc_id", "piece").alias("draw"),
        F.monotonically_increasing_id().alias("copy"),
    )
    with pinned(wrapped_df) as pinned_df:
        shuffled_df, piece_count = numbered(
            pinned_df.orderBy("draw", "length", "copy"), "rank"
        )
    group_id = F.col("rank") % max(1, math.ceil(piece_count / pieces_per_group))
    grouped_df = shuffled_df.select("row", "length", "rank", group_id.alias("group"))
    schema = (
        StructType([grouped_df.schema["row"]])
        .add("sequence_id", "long")
        .add("offset", "long")
    )
    packed_df = map_groups(
        grouped_df, ["group"], lambda group: _pack_group(group, capacity), schema
    )
    passthrough_columns = [
        name for name in pieces.columns if name.lower() not in ("sequence_id", "offset")
    ]
    return packed_df.select(
        *(F.col("row")[name].alias(name) for name in passthrough_columns),
        "sequence_id",
        "offset",
    )


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Return one row per `sequence_id` with its `ids`, plus per-piece `doc_ids` and `offsets` for attention masking."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "parts"
    )
    token_ids = F.aggregate(
        "parts.ids", F.lit(b""), lambda acc, piece: F.concat(acc, piece)
    )
    sequences_df = (
        packed_pieces.groupBy("sequence_id")
        .agg(parts)
        .select("sequence_id", token_ids, "parts.doc_id", "parts.offset")
    )
    return sequences_df.toDF("sequence_id", "ids", "doc_ids", "offsets")


def _pack_group(pieces: pa.Table, capacity: int) -> pa.Table:
    """Pack one group. Each sequence id is the rank of its first piece, which is unique across groups."""
    lengths = pieces["length"].to_pylist()
    ranks = pieces["rank"].to_numpy()
    rows_by_length = defaultdict(list)
    for row in np.argsort(ranks).tolist():
        rows_by_length[lengths[row]].append(row)
    sequence_ids, offsets = np.empty((2, len(lengths)), np.int64)
    for sizes in pack_sizes(lengths, capacity):
        rows = [rows_by_length[size].pop() for size in sizes]
        sequence_ids[rows], offsets[rows] = (
            ranks[rows[0]],
            lengths_to_offsets(sizes)[:-1],
        )
    return pa.table(
        {"row": pieces["row"], "sequence_id": sequence_ids, "offset": offsets}
    )

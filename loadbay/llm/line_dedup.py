"""Incremental line deduplication: remove lines shared by many documents as documents are added and removed.

A line's key is its 128-bit digest after trimming ASCII whitespace and lowercasing A to Z. Blank
lines have no key and are always kept. The index tracks the exact number of documents that reference
each key, and a key is common while that count is at least `min_documents`.

Keys are sharded, and each shard has a cuckoo filter of its common keys. A key is inserted when its
count reaches the threshold and deleted when it drops below, so removing documents can restore lines.
The filter rules out nearly all other lines, and an exact key lookup eliminates the false positives.
"""

from __future__ import annotations

import json
import math
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass, replace
from itertools import compress

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadbay.functions.frames import named, create_small_dataframe
from loadbay.functions.joins import lookup_join
from loadbay.llm.batches import document_text, map_groups, make_text_udf
from loadbay.llm.cuckoo import CuckooFilter, FilterFull
from loadbay.shared import Folder, pin

DOCUMENTS_PER_SHARD = 100_000
MIN_SHARDS = 64
BROADCAST_BYTES = 32 * 2**20

_SHARD_SCHEMA = "shard int, filter binary, keys binary"
_CLEANED_SCHEMA = "text string, n_lines long, n_dropped long"
_TABLES = ("references", "counts", "shards")


@dataclass(frozen=True)
class LineIndex:
    """An immutable snapshot of the index. `add` and `remove` return a new one, and earlier snapshots stay valid.

    An update writes only its own references and count deltas, plus the small shards table. Rows with
    the same `doc_id`, including null, count as one document.
    """

    min_documents: int
    shard_count: int
    references: DataFrame  # doc_id, key: distinct pairs
    counts: (
        DataFrame  # key, documents: signed deltas that sum to the key's reference count
    )
    shards: DataFrame  # shard, filter, keys: the common keys, as a cuckoo filter and an exact list

    @classmethod
    def build(
        cls,
        documents: DataFrame,
        min_documents: int = 10,
        shard_count: int | None = None,
    ) -> LineIndex:
        """Index a corpus. If it will grow substantially, allow one shard per `DOCUMENTS_PER_SHARD` expected documents."""
        if min_documents < 1:
            raise ValueError("min_documents has to be at least 1")
        shard_count = shard_count or max(
            MIN_SHARDS, math.ceil(documents.count() / DOCUMENTS_PER_SHARD)
        )
        schemas = (
            "doc_id long, key binary",
            "key binary, documents long",
            _SHARD_SCHEMA,
        )
        empty_tables = (
            create_small_dataframe(documents.sparkSession, [], schema)
            for schema in schemas
        )
        return cls(min_documents, shard_count, *empty_tables).add(documents)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LineIndex:
        settings = json.loads(Folder(spark, path).read_text("settings.json"))
        return cls(
            **settings,
            **{name: spark.read.parquet(f"{path}/{name}") for name in _TABLES},
        )

    def save(self, path: str) -> None:
        """Write this snapshot to a new directory, compacting the count deltas."""
        for name, table in zip(
            _TABLES, (self.references, self.reference_counts(), self.shards)
        ):
            table.write.parquet(f"{path}/{name}")
        settings = {
            "min_documents": self.min_documents,
            "shard_count": self.shard_count,
        }
        Folder(self.shards.sparkSession, path).create_once(
            "settings.json", json.dumps(settings)
        )

    def reference_counts(self) -> DataFrame:
        """Return the number of `documents` per `key`, omitting zero counts."""
        return _sum_counts_by_key(self.counts)

    def add(self, documents: DataFrame) -> LineIndex:
        """Upsert documents into the index, replacing any earlier version with the same `doc_id`."""
        return self._changed(
            documents,
            pin(_explode_line_keys(F.col("doc_id").cast("long"), documents).distinct()),
        )

    def remove(self, documents: DataFrame) -> LineIndex:
        """Remove documents from the index. Only `doc_id` is required, and unknown ids are ignored."""
        return self._changed(documents, self.references.limit(0))

    def drop_common_lines(
        self, documents: DataFrame, broadcast_bytes: int = BROADCAST_BYTES
    ) -> DataFrame:
        """Remove common lines from `text`, and add `n_lines` (the original line count) and `n_dropped`.

        Texts are split on line feeds. A null or empty text counts as one blank line and is returned empty.
        """
        cleaned = self._cleaned(documents, broadcast_bytes)
        column_names = [
            name
            for name in documents.columns
            if name.lower() not in ("n_lines", "n_dropped")
        ]
        return cleaned.select(
            *map(_select_output_column, column_names),
            "cleaned.n_lines",
            "cleaned.n_dropped",
        )

    def without_common_lines(self, documents: DataFrame) -> DataFrame:
        """Like `drop_common_lines`, but return only the input columns."""
        return self._cleaned(documents, BROADCAST_BYTES).select(
            *map(_select_output_column, documents.columns)
        )

    def _changed(
        self, removed_documents: DataFrame, new_references: DataFrame
    ) -> LineIndex:
        removed_ids = removed_documents.select(
            F.col("doc_id").cast("long").alias("leaving")
        ).distinct()
        if not self.references.isEmpty():
            removed_ids = pin(removed_ids)
        is_removed = F.col("doc_id").eqNullSafe(F.col("leaving"))
        decrements = self.references.join(removed_ids, is_removed, "semi").withColumn(
            "documents", F.lit(-1)
        )
        deltas = pin(
            _sum_counts_by_key(
                decrements.unionByName(new_references.withColumn("documents", F.lit(1)))
            )
        )

        previous_totals = _sum_counts_by_key(
            self.counts.join(deltas, "key", "semi")
        ).withColumnRenamed("documents", "before")
        old_count = F.coalesce("before", F.lit(0))
        was_common = old_count >= self.min_documents
        is_common = old_count + F.col("documents") >= self.min_documents
        threshold_crossings = deltas.join(previous_totals, "key", "left").filter(
            was_common != is_common
        )
        shards = self._by_shard(
            threshold_crossings.select("key", is_common.alias("common")),
            _update_shard,
            _SHARD_SCHEMA,
        )
        references = self.references.join(removed_ids, is_removed, "anti").unionByName(
            new_references
        )
        return replace(
            self,
            references=references,
            counts=self.counts.unionByName(deltas),
            shards=pin(shards),
        )

    def _cleaned(self, documents: DataFrame, broadcast_bytes: int) -> DataFrame:
        """Remove common lines. Broadcast the shards if they fit in `broadcast_bytes`, else shuffle the keys by shard."""
        spark = documents.sparkSession
        rows = documents.select(
            F.struct(*map(named, documents.columns)).alias("row"),
            document_text().alias("text"),
        )
        size_bytes = (
            self.shards.agg(
                F.sum(F.octet_length("filter") + F.octet_length("keys"))
            ).first()[0]
            or 0
        )
        if size_bytes <= broadcast_bytes:
            shards = {
                row.shard: _Shard(row.filter, row.keys) for row in self.shards.collect()
            }
            broadcast_shards = spark.sparkContext.broadcast(shards)
            shard_count = self.shard_count

            def drop_lines(texts: pa.Array) -> pa.Array:
                return _remove_common_lines(
                    texts,
                    lambda keys: _find_common_keys(
                        keys, broadcast_shards.value, shard_count
                    ),
                )

            return rows.withColumn(
                "cleaned", make_text_udf(spark, drop_lines, _CLEANED_SCHEMA)("text")
            )

        def drop_lines_by_key(texts: pa.Array, common_keys: pa.Array) -> pa.Array:
            return _remove_common_lines(
                texts, lambda _: common_keys.flatten().to_pylist()
            )

        # Hash collisions are harmless: a text just receives extra common keys that match none of its lines.
        rows = rows.withColumn("text_hash", F.xxhash64("text"))
        keys = pin(_explode_line_keys(F.col("text_hash"), rows).distinct())
        common_keys = pin(
            self._by_shard(
                keys.select("key").distinct(), _confirm_common_keys, "key binary"
            )
        )
        keys_by_text = (
            keys.join(common_keys, "key", "semi")
            .groupBy("text_hash")
            .agg(F.collect_list("key").alias("common"))
        )
        joined = lookup_join(
            rows, keys_by_text, "text_hash", broadcast_bytes=broadcast_bytes
        )
        return joined.withColumn(
            "cleaned",
            make_text_udf(spark, drop_lines_by_key, _CLEANED_SCHEMA)("text", "common"),
        )

    def _by_shard(self, keys: DataFrame, func: Callable, schema: str) -> DataFrame:
        """Group `keys`, which must be distinct, by shard and call `func(shard_id, shard, rows)` for each shard."""

        def process_shard(group: pa.Table) -> pa.Table:
            shard_rows = group.filter(group["key"].is_null()).to_pylist()
            shard = (
                _Shard(shard_rows[0]["filter"], shard_rows[0]["keys"])
                if shard_rows
                else _Shard.holding([])
            )
            return func(group["shard"][0], shard, group.filter(group["key"].is_valid()))

        shard_id = (
            F.conv(F.hex(F.substring("key", 1, 4)), 16, 10).cast("long")
            % self.shard_count
        )
        combined = keys.withColumn("shard", shard_id.cast("int")).unionByName(
            self.shards, allowMissingColumns=True
        )
        return map_groups(combined, ["shard"], process_shard, schema)


class _Shard:
    """The common keys of one shard. A key's first four bytes select the shard; its last eight are the filter hash."""

    def __init__(self, filter_bytes: bytes, sorted_keys: bytes):
        self.filter = CuckooFilter(filter_bytes)
        self.keys = np.frombuffer(sorted_keys, "V16")

    @classmethod
    def holding(cls, keys: list[bytes], room: int = 0) -> _Shard:
        shard = cls(bytes(CuckooFilter.with_room_for(room)), b"")
        return shard.changed(keys, []) if keys else shard

    def changed(self, inserted: list[bytes], deleted: list[bytes]) -> _Shard:
        keys = sorted({*self.keys.tolist(), *inserted}.difference(deleted))
        shard = _Shard(bytes(self.filter), b"".join(keys))
        try:
            for key_hash in _get_filter_hashes(deleted).tolist():
                shard.filter.delete(key_hash)
            for key_hash in _get_filter_hashes(inserted).tolist():
                shard.filter.insert(key_hash)
        except FilterFull:
            return _Shard.holding(keys, room=max(len(keys), self.filter.buckets.size))
        return shard

    def common_among(self, keys: list[bytes]) -> list[bytes]:
        candidates = np.frombuffer(
            b"".join(compress(keys, self.filter.may_hold(_get_filter_hashes(keys)))),
            "V16",
        )
        stored_keys = self.keys.take(
            np.searchsorted(self.keys, candidates), mode="clip"
        )
        return candidates[stored_keys == candidates].tolist()


def line_key(line: bytes) -> bytes | None:
    stripped = line.strip()
    return xxhash.xxh3_128_digest(stripped.lower()) if stripped else None


def _get_filter_hashes(keys: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(keys), "<u8")[1::2]


def _split_lines(texts: pa.Array) -> list[list[bytes]]:
    return [text.split(b"\n") for text in texts.cast(pa.binary()).to_pylist()]


def _explode_line_keys(id_col: Column, documents: DataFrame) -> DataFrame:
    def compute_line_keys(texts: pa.Array) -> pa.Array:
        return pa.array(
            [list(set(map(line_key, lines)) - {None}) for lines in _split_lines(texts)],
            pa.list_(pa.binary()),
        )

    keys = make_text_udf(documents.sparkSession, compute_line_keys, "array<binary>")(
        document_text()
    )
    return documents.select(id_col, F.explode(keys).alias("key"))


def _sum_counts_by_key(counts: DataFrame) -> DataFrame:
    return (
        counts.groupBy("key")
        .agg(F.sum("documents").alias("documents"))
        .filter("documents != 0")
    )


def _update_shard(number: pa.Scalar, shard: _Shard, crossings: pa.Table) -> pa.Table:
    updates = sorted(zip(crossings["key"].to_pylist(), crossings["common"].to_pylist()))
    shard = shard.changed(
        [key for key, is_common in updates if is_common],
        [key for key, is_common in updates if not is_common],
    )
    return pa.table(
        {
            "shard": [number],
            "filter": [bytes(shard.filter)],
            "keys": [shard.keys.tobytes()],
        }
    )


def _confirm_common_keys(_: pa.Scalar, shard: _Shard, asked: pa.Table) -> pa.Table:
    return pa.table(
        {"key": pa.array(shard.common_among(asked["key"].to_pylist()), pa.binary())}
    )


def _find_common_keys(
    keys: set[bytes], shards: Mapping[int, _Shard], shard_count: int
) -> Iterable[bytes]:
    keys_by_shard = {}
    for key in keys:
        keys_by_shard.setdefault(int.from_bytes(key[:4]) % shard_count, []).append(key)
    return (
        key
        for shard_id in keys_by_shard.keys() & shards.keys()
        for key in shards[shard_id].common_among(keys_by_shard[shard_id])
    )


def _remove_common_lines(
    texts: pa.Array, find_common_keys: Callable[[set[bytes]], Iterable[bytes]]
) -> pa.Array:
    keyed_lines = [
        [(line_key(line), line) for line in lines] for lines in _split_lines(texts)
    ]
    common_keys = set(
        find_common_keys({key for lines in keyed_lines for key, _ in lines if key})
    )
    retained_lines = [
        [line for key, line in lines if key not in common_keys] for lines in keyed_lines
    ]
    n_lines, n_retained = (
        np.array([len(lines) for lines in batch], np.int64)
        for batch in (keyed_lines, retained_lines)
    )
    cleaned = pa.array(
        [b"\n".join(lines) for lines in retained_lines], pa.binary()
    ).cast(pa.string())
    return pa.StructArray.from_arrays(
        [cleaned, n_lines, n_lines - n_retained], ["text", "n_lines", "n_dropped"]
    )


def _select_output_column(name: str) -> Column:
    return F.col("cleaned" if name.lower() == "text" else "row")[name].alias(name)

"""Land a JSON Lines feed partitioned by ingestion interval, and read it with a unified schema."""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import suppress

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    FractionalType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from loadbay.functions.lines import STRICT_JSON, is_json_object
from loadbay.shared import Folder


class LandedFeed:
    """A feed stored in `<path>/<interval_column>=<value>` partitions, readable by any JSON reader."""

    def __init__(self, spark: SparkSession, path: str, interval_column: str):
        self.spark = spark
        self.folder = Folder(spark, path)
        self.interval_column = interval_column

    def intervals(self) -> list[str]:
        return [name.partition("=")[2] for name in self._interval_folders(self.folder)]

    def land(self, lines_df: DataFrame, column: str) -> None:
        """Write the raw lines that contain a single JSON object, skipping intervals that already exist.

        Each interval is staged in parallel by the tasks that hold its lines, then renamed into place
        once complete. This makes landing an interval atomic and idempotent.
        """
        new_df = lines_df.filter(
            ~F.col(self.interval_column).cast("string").isin(self.intervals())
        )
        # In valid JSON, line breaks only occur between tokens, so they can be replaced with spaces.
        single_line = F.regexp_replace(column, r"[\r\n]", " ")
        valid_df = new_df.filter(is_json_object(F.col(column))).select(
            self.interval_column, single_line
        )
        with self.folder.temporary_child("_landing") as staging_folder:
            valid_df.write.partitionBy(self.interval_column).text(staging_folder.path)
            for name in self._interval_folders(staging_folder):
                (staging_folder / name).become(self.folder / name)

    def inferred_schema(self) -> StructType:
        return infer_json_schema(self.spark, self.folder.path)

    def read(self, schema: StructType) -> DataFrame:
        """Read all records, including the interval partition column."""
        fields = [
            field
            for field in schema
            if field.name.lower() != self.interval_column.lower()
        ]
        read_schema = StructType(fields).add(self.interval_column, "integer")
        return (
            get_session_for_schema(self.spark, read_schema)
            .read.options(**STRICT_JSON)
            .json(self.folder.path, read_schema)
        )

    def _interval_folders(self, folder: Folder) -> list[str]:
        return [
            name
            for name in folder.names()
            if name.startswith(self.interval_column + "=")
        ]


def infer_json_schema(spark: SparkSession, path: str) -> StructType:
    """Infer a merged schema for all records in a single pass, without sampling.

    Leaf types are boolean, bigint or double, falling back to string for mixed or unknown types. Merging
    uses Spark's variant type because the JSON reader would treat an empty string as a number, and would
    fail on keys that are duplicated or differ only in case.
    """
    session = _clone_session(spark, {"spark.sql.variant.allowDuplicateKeys": "true"})
    lines_df = session.read.text(path, recursiveFileLookup=True)
    variant_schema = lines_df.agg(
        F.schema_of_variant_agg(F.try_parse_json("value"))
    ).first()[0]
    ddl = re.sub(
        r"`(?:[^`]|``)*+`|(OBJECT<)",
        lambda match: "STRUCT<" if match[1] else match[0],
        variant_schema,
    )
    schema = _to_readable_type(DataType.fromDDL(ddl))
    return schema if isinstance(schema, StructType) else StructType()


def apply_declared_schema(inferred: DataType, declared: DataType) -> DataType:
    """Merge declared fields into an inferred schema, adding missing fields and overriding inferred types.

    Otherwise, a single anomalous record could widen all IDs to strings or lossy doubles.
    """
    if not (isinstance(inferred, StructType) and isinstance(declared, StructType)):
        return declared
    fields = {field.name: field for field in inferred}
    for field in declared:
        inferred_type = (
            inferred[field.name].dataType if field.name in inferred.names else None
        )
        fields[field.name] = StructField(
            field.name, apply_declared_schema(inferred_type, field.dataType)
        )
    return StructType(list(fields.values()))


def get_session_for_schema(spark: SparkSession, schema: StructType) -> SparkSession:
    """Return `spark`, or a case-sensitive clone of it if any field names differ only in case."""
    return (
        _clone_session(spark, {"spark.sql.caseSensitive": "true"})
        if _has_case_collisions(schema)
        else spark
    )


def leaves(data_type: DataType, path: str | None = None) -> Iterator[tuple[str, str]]:
    """Yield the path and type of each leaf field in a schema, e.g. `("tags[].text", "string")`."""
    if isinstance(data_type, StructType):
        for field in data_type:
            yield from leaves(
                field.dataType, field.name if path is None else f"{path}.{field.name}"
            )
    elif isinstance(data_type, ArrayType):
        yield from leaves(data_type.elementType, f"{path}[]")
    else:
        yield path, data_type.simpleString()


def _to_readable_type(data_type: DataType) -> DataType | None:
    """Map an inferred type to the type used for reading, or None for an object that is always empty."""
    match data_type:
        case StructType():
            field_types = (
                (field.name, _to_readable_type(field.dataType)) for field in data_type
            )
            fields = [
                StructField(name, field_type)
                for name, field_type in field_types
                if field_type is not None
            ]
            return StructType(fields) if fields else None
        case ArrayType():
            element_type = _to_readable_type(data_type.elementType)
            return None if element_type is None else ArrayType(element_type)
        case BooleanType() | LongType():
            return data_type
        case FractionalType():
            return DoubleType()
    return StringType()


def _clone_session(spark: SparkSession, conf_overrides: dict[str, str]) -> SparkSession:
    """Create a session with the caller's configuration plus overrides, leaving the original unchanged."""
    session = spark.newSession()
    defaults = session.conf.getAll
    for key, value in (spark.conf.getAll | conf_overrides).items():
        if defaults.get(key) != value:
            # A later `getOrCreate` can leave static configs in a session, and these cannot be set at runtime.
            with suppress(AnalysisException):
                session.conf.set(key, value)
    return session


def _has_case_collisions(data_type: DataType) -> bool:
    if isinstance(data_type, ArrayType):
        return _has_case_collisions(data_type.elementType)
    fields = data_type.fields if isinstance(data_type, StructType) else []
    lowercase_names = {field.name.lower() for field in fields}
    return len(lowercase_names) < len(fields) or any(
        _has_case_collisions(field.dataType) for field in fields
    )

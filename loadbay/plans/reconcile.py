"""Schema reconciliation: map DataFrame columns to table columns and report every mismatch.

The table is the source of truth: columns are matched by name, in table order, and columns that
the table generates itself are never written.
"""

from __future__ import annotations

from collections import defaultdict
from dataclasses import astuple, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from loadbay.functions.frames import create_small_dataframe
from loadbay.plans.definition import ColumnDefinition, TableDefinition
from loadbay.plans.options import LoadOptions
from loadbay.plans.sql_types import ALLOWED_WIDENING

_MESSAGE_TEMPLATES = {
    "missing": "column {column} is missing from the frame",
    "ambiguous": "column {column} matches several columns of the frame: {frame_value}",
    "extra": "column {column} is not in the table",
    "type": "column {column} is {frame_value} in the frame but {table_value} in the table",
    "nullability": "column {column} is {frame_value} in the frame but {table_value} in the table",
}


@dataclass(frozen=True)
class Finding:
    rule: str
    column: str
    frame_value: str | None = None
    table_value: str | None = None

    @property
    def is_fatal(self) -> bool:
        """Whether this mismatch fails the load even when the schema check is disabled."""
        return self.rule in ("missing", "ambiguous")

    def __str__(self) -> str:
        return _MESSAGE_TEMPLATES[self.rule].format(**vars(self))


@dataclass(frozen=True)
class Reconciliation:
    """A schema comparison result. `pairs` holds each (source field, target column) to write, in table order."""

    pairs: list[tuple[StructField, ColumnDefinition]]
    findings: list[Finding]

    def report(self, spark: SparkSession) -> DataFrame:
        """Return the findings as a DataFrame that can be queried or stored."""
        schema = "rule string, column string, frame_value string, table_value string"
        return create_small_dataframe(spark, map(astuple, self.findings), schema)


def reconcile_schema(
    schema: StructType,
    definition: TableDefinition,
    options: LoadOptions,
    case_sensitive: bool,
) -> Reconciliation:
    normalize = str if case_sensitive else str.lower
    source_fields_by_name = defaultdict(list)
    for field in schema:
        source_fields_by_name[normalize(field.name)].append(field)

    pairs, findings = [], []
    for column in definition.writable(options):
        match source_fields_by_name.get(normalize(column.name), []):
            case []:
                findings.append(Finding("missing", column.name))
            case [field]:
                pairs.append((field, column))
                findings.extend(_find_column_mismatches(field, column, options))
            case candidates:
                findings.append(
                    Finding(
                        "ambiguous", column.name, ", ".join(f.name for f in candidates)
                    )
                )

    target_names = {normalize(column.name) for column in definition.columns}
    findings.extend(
        Finding("extra", field.name)
        for field in schema
        if normalize(field.name) not in target_names
    )
    return Reconciliation(pairs, findings)


def same_schema(left: StructType, right: StructType) -> bool:
    """Return whether two schemas match in column names, order, types and nullability, ignoring metadata."""

    def get_signature(schema: StructType) -> list:
        return [
            (field.name, field.dataType.simpleString(), field.nullable)
            for field in schema
        ]

    return get_signature(left) == get_signature(right)


def _find_column_mismatches(
    field: StructField, column: ColumnDefinition, options: LoadOptions
) -> list[Finding]:
    findings = []
    src_type = field.dataType.simpleString()
    dst_type = column.data_type.simpleString()
    if (
        src_type not in (dst_type, column.stored_type.simpleString())
        and (src_type, dst_type) != ALLOWED_WIDENING
    ):
        findings.append(Finding("type", column.name, src_type, dst_type))
    if field.nullable != column.nullable and not options.ignore_nullability:
        findings.append(
            Finding(
                "nullability",
                column.name,
                _describe_nullability(field),
                _describe_nullability(column),
            )
        )
    return findings


def _describe_nullability(column: StructField | ColumnDefinition) -> str:
    return "nullable" if column.nullable else "not null"

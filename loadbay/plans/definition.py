"""Table definitions: columns, plus the defaults and constraints applied to inserted rows.

Expressions are standard SQL with double-quoted identifiers, like `"gain" - "loss"`.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, replace

from pyspark.errors import ParseException
from pyspark.sql.types import (
    CharType,
    DataType,
    StringType,
    StructField,
    StructType,
    VarcharType,
)

from loadbay.errors import InvalidOption
from loadbay.plans.options import LoadOptions
from loadbay.plans.sql_types import is_nested, read_type


@dataclass(frozen=True)
class ColumnDefinition:
    """A column's name, type and constraints.

    `max_length` is in characters, or in UTF-16 code units if `counts_utf16` is set (an emoji counts as two).
    """

    name: str
    data_type: DataType
    nullable: bool = True
    max_length: int | None = None
    padded: bool = False
    default: str | None = None
    generated: str | None = None
    identity: bool = False
    encrypted: bool = False
    sql_type: str | None = None
    counts_utf16: bool = False

    @classmethod
    def of(
        cls, name: str, data_type: DataType, nullable: bool = True, **kwargs
    ) -> ColumnDefinition:
        """Create a column from a Spark type. `char(n)` and `varchar(n)` become strings with a maximum length."""
        if isinstance(data_type, (CharType, VarcharType)):
            padded = isinstance(data_type, CharType)
            return cls(name, StringType(), nullable, data_type.length, padded, **kwargs)
        return cls(name, data_type, nullable, **kwargs)

    @classmethod
    def native(
        cls, name: str, sql_type: str, nullable: bool = True
    ) -> ColumnDefinition:
        """Create a column from a native database type, such as `money` or `nchar(8)`."""
        is_unicode = sql_type.lower().startswith(("nchar", "nvarchar"))
        data_type = DataType.fromDDL(read_type(sql_type))
        return cls.of(
            name, data_type, nullable, sql_type=sql_type, counts_utf16=is_unicode
        )

    @property
    def stored_type(self) -> DataType:
        """The storage type. Tables are flat, so arrays, maps and structs are stored as JSON strings."""
        return StringType() if is_nested(self.data_type) else self.data_type


@dataclass(frozen=True)
class ShardMembership:
    """Metadata stored on each node of a sharded table: the table ID, its own node number and all node numbers."""

    table_id: str
    node_no: int
    node_numbers: tuple[int, ...]


@dataclass(frozen=True)
class TableDefinition:
    """A table's columns, check constraints and storage settings.

    `policy` is set for a sharded table; each of its nodes also has `membership` set.

    A folder table partitions its files by the integer expression `slice_by`, so replacing rows
    rewrites only the affected partitions. `slices_rise` declares that the expression is
    monotonically non-decreasing in its single input column, which enables partition pruning for
    range reads on that column. For a JDBC table, `options` is appended to `CREATE TABLE`.
    """

    columns: tuple[ColumnDefinition, ...]
    checks: tuple[str, ...] = ()
    policy: str | None = None
    membership: ShardMembership | None = None
    slice_by: str | None = None
    slices_rise: bool = False
    options: str = ""

    @classmethod
    def of(
        cls,
        schema: StructType | str,
        *,
        generated: Mapping[str, str] | None = None,
        defaults: Mapping[str, str] | None = None,
        identity: str | None = None,
        encrypted: Iterable[str] = (),
        **table_kwargs,
    ) -> TableDefinition:
        """Define a table from a schema or from text like `id bigint not null, code varchar(8)`."""
        columns = tuple(
            ColumnDefinition.of(
                field.name,
                field.dataType,
                field.nullable and field.name != identity,
                default=(defaults or {}).get(field.name),
                generated=(generated or {}).get(field.name),
                identity=field.name == identity,
                encrypted=field.name in encrypted,
            )
            for field in (
                StructType.fromDDL(schema) if isinstance(schema, str) else schema
            )
        )
        return cls(columns, **table_kwargs)

    @classmethod
    def for_new_table(cls, schema: StructType, options: LoadOptions) -> TableDefinition:
        """Define a new table from a DataFrame schema, applying any type overrides in the load options."""
        overrides = chosen_types(
            schema.names, options.create_column_types, "createTableColumnTypes"
        )
        fields = [
            StructField(f.name, overrides.get(f.name, f.dataType), f.nullable)
            for f in schema
        ]
        return cls.of(StructType(fields), options=options.create_table_options)

    @property
    def schema(self) -> StructType:
        return StructType(
            [StructField(c.name, c.data_type, c.nullable) for c in self.columns]
        )

    @property
    def stored_schema(self) -> StructType:
        return StructType(
            [StructField(c.name, c.stored_type, c.nullable) for c in self.columns]
        )

    def writable(self, options: LoadOptions) -> list[ColumnDefinition]:
        """Return the columns that a load writes. The table generates values for the rest."""
        return [
            c
            for c in self.columns
            if c.generated is None and (options.keep_identity or not c.identity)
        ]

    def sent_schema(self, options: LoadOptions) -> StructType:
        """Return the DataFrame schema that exactly matches the writable columns."""
        return replace(self, columns=tuple(self.writable(options))).schema

    def placed(
        self, policy: str | None, membership: ShardMembership | None = None
    ) -> TableDefinition:
        return replace(self, policy=policy, membership=membership)

    def to_json(self) -> dict:
        columns = [
            {**vars(c), "data_type": c.data_type.jsonValue()} for c in self.columns
        ]
        return {
            **vars(self),
            "columns": columns,
            "membership": self.membership and asdict(self.membership),
        }

    @classmethod
    def from_json(cls, value: dict) -> TableDefinition:
        columns = tuple(
            ColumnDefinition(**{**c, "data_type": type_from_json(c["data_type"])})
            for c in value["columns"]
        )
        node = value.get("membership")
        membership = node and ShardMembership(
            node["table_id"], node["node_no"], tuple(node["node_numbers"])
        )
        storage_settings = (
            value["slice_by"],
            value.get("slices_rise", False),
            value["options"],
        )
        return cls(
            columns,
            tuple(value["checks"]),
            value["policy"],
            membership,
            *storage_settings,
        )


def type_from_json(value: dict | str) -> DataType:
    return StructField.fromJson({"name": "", "type": value}).dataType


def chosen_types(
    column_names: list[str], ddl: str | None, option: str
) -> dict[str, DataType]:
    """Parse a partial schema like `id bigint, code varchar(8)` into type overrides for the given columns."""
    try:
        fields = StructType.fromDDL(ddl) if ddl else StructType()
    except ParseException:
        fields = None
    if not isinstance(fields, StructType):
        raise InvalidOption(
            option, f"{ddl!r} is not a list of names with their Spark types"
        )
    return {
        resolve_column_name(field.name, column_names, option): field.dataType
        for field in fields
    }


def resolve_column_name(name: str, column_names: Sequence[str], option: str) -> str:
    """Resolve a column named in an option by exact match, falling back to a unique case-insensitive match."""
    matches = (
        [name]
        if name in column_names
        else [c for c in column_names if c.lower() == name.lower()]
    )
    if len(matches) != 1:
        raise InvalidOption(option, f"there is no column {name}")
    return matches[0]

"""Table names of one to three parts, such as `ledger`, `stage.ledger` or `[depot].[a.b].[c]`."""

from __future__ import annotations

import re
from dataclasses import dataclass

from loadbay.errors import InvalidName

DEFAULT_SCHEMA = "dbo"

# A part is unquoted, or bracket-quoted with "]" escaped as "]]". The regex behaves the same in Python and Spark.
_PART_PATTERN = r"(\[(?:[^\]]++|\]\])*+\]|[^.\[\]]*+)"
NAME_PATTERN = rf"(?:(?:{_PART_PATTERN}\.)?{_PART_PATTERN}\.)?{_PART_PATTERN}"


@dataclass(frozen=True, order=True)
class TableName:
    schema: str
    table: str
    database: str | None = None

    @classmethod
    def parse(cls, text: str, default_schema: str = DEFAULT_SCHEMA) -> TableName:
        """Parse a table name, preserving whitespace and case. An empty schema falls back to `default_schema`."""
        match = re.fullmatch(NAME_PATTERN, text)
        database, schema, table = (
            map(_unbracket_identifier, match.groups("")) if match else ("", "", "")
        )
        if not table:
            raise InvalidName(f"{text!r} is not of the form [[database.]schema.]table")
        return cls(schema or default_schema, table, database or None)

    def __str__(self) -> str:
        parts = [
            part
            for part in (self.database, self.schema, self.table)
            if part is not None
        ]
        return ".".join(bracket_identifier(part) for part in parts)


def bracket_identifier(part: str) -> str:
    return "[" + part.replace("]", "]]") + "]"


def _unbracket_identifier(part: str) -> str:
    return part[1:-1].replace("]]", "]") if part.startswith("[") else part

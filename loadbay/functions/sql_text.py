"""Build safely quoted standard SQL and translate it to Spark SQL.

The library's SQL uses double-quoted identifiers and single-quoted string literals. Embedded quotes
are escaped by doubling, and there are no other escape sequences.
"""

from __future__ import annotations

import re
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from loadbay.functions.frames import quote_spark_identifier

LITERAL_PATTERN = r"'(?:[^']|'')*+'"
_QUOTED_IDENTIFIER_PATTERN = r'"(?:[^"]|"")*+"'


def quote_identifier(name: str) -> str:
    return '"' + name.replace('"', '""') + '"'


def quote_literal(text: str) -> str:
    return "'" + text.replace("'", "''") + "'"


def to_spark_sql(sql: str) -> str:
    """Convert to Spark SQL, which quotes identifiers with backticks and treats `\\` and `${` in literals as special."""

    def convert_token(match: re.Match) -> str:
        quote = match[0][0]
        unquoted = match[0][1:-1].replace(quote * 2, quote)
        if quote == '"':
            return quote_spark_identifier(unquoted)
        return (
            "'"
            + unquoted.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{")
            + "'"
        )

    return re.sub(f"{LITERAL_PATTERN}|{_QUOTED_IDENTIFIER_PATTERN}", convert_token, sql)


def replace_identifiers(sql: str, replacements: Mapping[str, str]) -> str:
    """Replace quoted identifiers, including qualified ones such as `"mart"."sales"`, leaving literals unchanged."""
    name_pattern = rf"{_QUOTED_IDENTIFIER_PATTERN}(?:\.{_QUOTED_IDENTIFIER_PATTERN})*"
    return re.sub(
        f"{LITERAL_PATTERN}|{name_pattern}",
        lambda match: replacements.get(match[0], match[0]),
        sql,
    )


def to_spark_column(sql: str) -> Column:
    """Convert a standard SQL expression to a Spark column."""
    return F.expr(to_spark_sql(sql))

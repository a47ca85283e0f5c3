"""Validate and parse raw CSV and JSON lines."""

from __future__ import annotations

import uuid

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Disable the non-standard JSON syntax that Spark accepts by default.
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Randomized so that it cannot collide with a key in the input.
_SENTINEL_KEY = f"end_{uuid.uuid4().hex}"


def is_blank(line: Column) -> Column:
    return ~line.rlike(r"\S")


def csv_field_count(line: Column) -> Column:
    """Count the fields in a CSV line, including empty ones. Commas inside double quotes are not delimiters."""
    all_commas = F.octet_length(line) - F.octet_length(F.replace(line, F.lit(",")))
    unquoted_commas = F.length(F.regexp_replace(line, r'"[^"]*+"|[^,"]++|"', ""))
    return F.when(line.contains('"'), unquoted_commas).otherwise(all_commas) + 1


def is_json_object(line: Column) -> Column:
    """Check whether the line is exactly one valid JSON object.

    Spark's parsers stop after the first value and ignore trailing content. To detect it, the line is
    parsed as the first element of an array whose only other element must be a known sentinel.
    """
    json_array = F.concat(F.lit("["), line, F.lit(f',{{"{_SENTINEL_KEY}":true}}]'))
    expected = F.array(
        *(
            F.struct(F.lit(flag).cast("boolean").alias(_SENTINEL_KEY))
            for flag in (None, True)
        )
    )
    return F.from_json(
        json_array, f"array<struct<{_SENTINEL_KEY}:boolean>>", STRICT_JSON
    ).eqNullSafe(expected)


def parse_json_record(line: Column, schema: StructType | str) -> Column:
    """Parse a line with `schema`, or return null if it is not one JSON object. Fields of the wrong type are null."""
    return F.when(is_json_object(line), F.from_json(line, schema, STRICT_JSON))

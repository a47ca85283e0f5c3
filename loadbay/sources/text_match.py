"""Filter a table by literal string match, without interpreting wildcards."""

from __future__ import annotations

import operator
import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadbay.functions.frames import named
from loadbay.functions.sql_text import quote_identifier
from loadbay.targets.base import Table

# Maps each match type to its LIKE pattern template and exact Spark predicate.
MATCH_OPERATORS = {
    "equals": ("{}", operator.eq),
    "starts_with": ("{}%", F.startswith),
    "ends_with": ("%{}", F.endswith),
    "contains": ("%{}%", F.contains),
}


def read_matching(
    table: Table, column: str, match_type: str, text: str, **options
) -> DataFrame:
    """Read the rows whose `column` equals, starts with, ends with or contains `text`.

    A LIKE filter is pushed down to reduce data transfer. The database's collation may ignore case
    or trailing spaces, so Spark then applies an exact filter to the results.
    """
    pattern, exact_match = MATCH_OPERATORS[match_type]
    # An opening bracket is a wildcard in some databases and cannot be escaped in others.
    escaped = re.sub("[!%_]", r"!\g<0>", text).replace("[", "_")
    predicate = f"{quote_identifier(column)} LIKE {table.database.dialect.text(pattern.format(escaped))} ESCAPE '!'"
    return table.read(predicate, **options, pushDownPredicate=False).filter(
        exact_match(named(column), F.lit(text))
    )

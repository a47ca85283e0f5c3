"""Criteria that select which existing rows an append replaces."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from loadbay.errors import InvalidOption
from loadbay.functions.frames import named
from loadbay.plans.definition import resolve_column_name


@dataclass(frozen=True)
class RowsWhere:
    """Replace the rows that match a standard SQL predicate, such as one period of a fact table."""

    condition: str


@dataclass(frozen=True)
class RowsWithSameKey:
    """Upsert by key: replace rows whose key is in the incoming data, and delete those whose key is in `removed`.

    Key comparison is null-safe. `removed` must have the key columns, with the same order and types.
    """

    columns: tuple[str, ...]
    removed: DataFrame | None = None

    def keys_of(self, incoming_df: DataFrame) -> DataFrame:
        keys_df = incoming_df.select(*map(named, self.columns))
        return keys_df if self.removed is None else keys_df.union(self.removed)

    def spelled_as(self, column_names: Sequence[str]) -> RowsWithSameKey:
        """Resolve the key columns against a table's column names.

        Raises if the key is empty or a column cannot be resolved, since a partial key would replace too many rows.
        """
        if not self.columns:
            raise InvalidOption("replacing", "needs at least one key column")
        return replace(
            self,
            columns=tuple(
                resolve_column_name(c, column_names, "replacing") for c in self.columns
            ),
        )


Replacement = RowsWhere | RowsWithSameKey

"""A range over an integer column, defining one partition of a parallel read."""

from __future__ import annotations

from dataclasses import dataclass

from loadbay.functions.sql_text import quote_identifier


@dataclass(frozen=True)
class KeyRange:
    """The half-open range `[low, high)`. `None` means unbounded, and a range without `low` also includes nulls."""

    column: str
    low: int | None = None
    high: int | None = None

    @property
    def condition(self) -> str:
        name = quote_identifier(self.column)
        upper_cond = "1 = 1" if self.high is None else f"{name} < {self.high}"
        return (
            f"{upper_cond} OR {name} IS NULL"
            if self.low is None
            else f"{name} >= {self.low} AND {upper_cond}"
        )

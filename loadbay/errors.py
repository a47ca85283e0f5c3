"""Exceptions raised by the library. All derive from `LoadbayError`."""

from __future__ import annotations


class LoadbayError(Exception):
    """Base class for all loadbay errors."""


class InvalidOption(LoadbayError):
    """An option is missing or has an invalid value. `key` is the lowercase option name."""

    def __init__(self, key: str, reason: str):
        super().__init__(f"option {key}: {reason}")
        self.key = key.lower()


class InvalidName(LoadbayError):
    """A table name is malformed or points outside its database."""


class NoSuchTable(LoadbayError):
    """The table to read or modify does not exist."""


class TableExists(LoadbayError):
    """The table already exists and the save mode does not allow writing to it."""


class SchemaMismatch(LoadbayError):
    """A DataFrame's schema is incompatible with the target table. `findings` holds one entry per mismatch."""

    def __init__(self, table: object, findings: list):
        super().__init__(
            f"the frame does not fit {table}: " + "; ".join(map(str, findings))
        )
        self.findings = findings


class PlacementRefused(LoadbayError):
    """A write is incompatible with the table's shard layout."""


class ReadOnlyDatabase(LoadbayError):
    """A write was sent to a read-only replica."""


class ConcurrentModification(LoadbayError):
    """A concurrent writer made a change to the table that conflicts with this load."""


class CountMismatch(LoadbayError):
    """Row count reconciliation failed."""


class LoadFailed(LoadbayError):
    """Rows could not be written. The underlying exception is included in the message and chained."""

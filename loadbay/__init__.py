"""Validated, parallel and restartable table loads for Spark."""

from loadbay.connector import connect, read, save
from loadbay.operators.load import LoadResult, StagedLoad, load, load_verified
from loadbay.plans.definition import ColumnDefinition, TableDefinition
from loadbay.plans.options import BEST_EFFORT, NO_DUPLICATES, REPLICATED, ROUND_ROBIN
from loadbay.plans.replacement import RowsWhere, RowsWithSameKey
from loadbay.plans.save_modes import Action
from loadbay.targets.base import Database, Table

__all__ = [
    "BEST_EFFORT",
    "NO_DUPLICATES",
    "REPLICATED",
    "ROUND_ROBIN",
    "Action",
    "ColumnDefinition",
    "Database",
    "LoadResult",
    "RowsWhere",
    "RowsWithSameKey",
    "StagedLoad",
    "Table",
    "TableDefinition",
    "connect",
    "load",
    "load_verified",
    "read",
    "save",
]

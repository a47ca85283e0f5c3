"""Connect to a database by address, and load or read data using only string options.

`save` and `read` accept the options of Spark's JDBC source, so a job already configured with
`url`, `dbtable`, etc. needs no other changes.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from loadbay.errors import InvalidOption
from loadbay.operators.load import LoadResult, load
from loadbay.plans.options import (
    LoadOptions,
    ReadOptions,
    normalize_options,
    is_isolation_level_option,
    format_option_value,
)
from loadbay.targets.base import Database, Table
from loadbay.targets.folder.table import FolderDatabase
from loadbay.targets.jdbc.table import JdbcDatabase
from loadbay.targets.sharded import ShardedDatabase

# The Spark config `<prefix><pool name>` holds the pool's whitespace-separated node addresses.
POOL_SETTING_PREFIX = "spark.loadbay.pool."

# Keys that are never forwarded as connection properties. Loads ignore read options, and vice versa.
_RESERVED_OPTION_KEYS = {"url", "dbtable", "query", "datapooldatasource"} | {
    setting.key.lower()
    for options_cls in (LoadOptions, ReadOptions)
    for setting in options_cls.settings().values()
}

OptionsType = type[LoadOptions] | type[ReadOptions]


def connect(
    spark: SparkSession, address: str | Sequence[str], **properties: Any
) -> Database:
    """Connect to a JDBC URL, a folder on shared storage, or a list of either as the nodes of a sharded database."""
    if not isinstance(address, str):
        return ShardedDatabase(
            spark, [connect(spark, node, **properties) for node in address]
        )
    if address.lower().startswith("jdbc:"):
        return JdbcDatabase(
            spark,
            address,
            {key: format_option_value(value) for key, value in properties.items()},
        )
    intent = normalize_options(properties).get("applicationintent", "")
    return FolderDatabase(spark, address, read_only=intent.lower() == "readonly")


def save(df: DataFrame, mode: str | None, options: Mapping[str, Any]) -> LoadResult:
    """Load a DataFrame into the table `dbtable`. Options are validated before connecting."""
    table, settings = open_table(df.sparkSession, options, LoadOptions)
    return load(df, table, mode, **settings)


def read(spark: SparkSession, options: Mapping[str, Any]) -> DataFrame:
    """Read the table `dbtable`, the statement `query`, or a `dbtable` of the form `(SELECT ...) alias`."""
    database, settings = open_database(spark, options, ReadOptions)
    if query := normalize_options(options).get("query"):
        return database.query(query, **settings)
    source = _get_required_option(options, "dbtable")
    if re.match(r"\s*\(", source):
        return database.query(f"SELECT * FROM {source}", **settings)
    return database.table(source).read(**settings)


def open_database(
    spark: SparkSession, options: Mapping[str, Any], options_cls: OptionsType
) -> tuple[Database, dict]:
    """Return the database specified by `options` and the settings recognized by `options_cls`.

    Options that are neither settings nor part of the address are forwarded as connection properties.
    """
    passthrough = options_cls.parse(options).passed_on
    pool = normalize_options(options).get("datapooldatasource")
    address = (
        spark.conf.get(POOL_SETTING_PREFIX + pool, "").split()
        if pool
        else _get_required_option(options, "url")
    )
    properties = {
        key: value
        for key, value in passthrough.items()
        if key.lower() not in _RESERVED_OPTION_KEYS
    }
    provided = {key: value for key, value in options.items() if value is not None}
    settings = {
        key: value
        for key, value in provided.items()
        if key not in passthrough or is_isolation_level_option(key, value)
    }
    return connect(spark, address, **properties), settings


def open_table(
    spark: SparkSession, options: Mapping[str, Any], options_cls: OptionsType
) -> tuple[Table, dict]:
    """Like `open_database`, but return the table `dbtable` in place of the database."""
    database, settings = open_database(spark, options, options_cls)
    return database.table(_get_required_option(options, "dbtable")), settings


def _get_required_option(options: Mapping[str, Any], key: str) -> str:
    value = normalize_options(options).get(key)
    if not value:
        raise InvalidOption(key, "is required")
    return value

"""Typed load and read settings, parsed from string options with case-insensitive keys.

Each setting is declared once, with its key, parser and default. The declarations are used both for
individual loads and for bulk validation of planned loads in `loadbay.operators.preflight`.
"""

from __future__ import annotations

import re
from collections.abc import Mapping
from dataclasses import dataclass, field, fields
from typing import Any, Self

from loadbay.errors import InvalidOption

BEST_EFFORT = "BEST_EFFORT"
NO_DUPLICATES = "NO_DUPLICATES"
ROUND_ROBIN = "ROUND_ROBIN"
REPLICATED = "REPLICATED"
POLICIES = (ROUND_ROBIN, REPLICATED)
BY_PARTITION = "PARTITIONS"
BY_ROW = "ROWS"

# Isolation levels with their JDBC codes.
ISOLATION_LEVELS = {
    "READ_UNCOMMITTED": 1,
    "READ_COMMITTED": 2,
    "REPEATABLE_READ": 4,
    "SERIALIZABLE": 8,
    "SNAPSHOT": 4096,
}

MAX_INT = 2**31 - 1
MAX_LONG = 2**63 - 1


class TextParser:
    def parse(self, text: str) -> str:
        return text


class BooleanParser:
    def parse(self, text: str) -> bool:
        if text.lower() not in ("true", "false"):
            raise ValueError("true or false")
        return text.lower() == "true"


@dataclass(frozen=True)
class ChoiceParser:
    values: tuple[str, ...]

    def parse(self, text: str) -> str:
        if text not in self.values:
            raise ValueError("one of " + ", ".join(self.values))
        return text


@dataclass(frozen=True)
class IntegerParser:
    least: int = 1
    most: int = MAX_INT

    def parse(self, text: str) -> int:
        if not re.fullmatch("[0-9]+", text) or not self.least <= int(text) <= self.most:
            raise ValueError(f"a whole number from {self.least} to {self.most}")
        return int(text)


@dataclass(frozen=True)
class Setting:
    key: str
    kind: TextParser | BooleanParser | ChoiceParser | IntegerParser
    default: Any


def _setting_field(
    key: str,
    parser: TextParser | BooleanParser | ChoiceParser | IntegerParser,
    default: Any = None,
) -> Any:
    return field(default=default, metadata={"setting": Setting(key, parser, default)})


def normalize_options(options: Mapping[str, Any] | None) -> dict[str, str]:
    """Lowercase keys and convert values to strings, dropping `None`. If keys differ only in case, the last wins."""
    return {
        key.lower(): format_option_value(value)
        for key, value in (options or {}).items()
        if value is not None
    }


def format_option_value(value: Any) -> str:
    return str(value).lower() if isinstance(value, bool) else str(value)


@dataclass(frozen=True)
class _BaseOptions:
    # Unrecognized options, passed through to JDBC databases as connection properties.
    passed_on: Mapping[str, str] = field(default_factory=dict, repr=False)
    # Names of the settings that the caller set explicitly rather than leaving at their defaults.
    given: frozenset[str] = frozenset()

    @classmethod
    def settings(cls) -> dict[str, Setting]:
        return {f.name: f.metadata["setting"] for f in fields(cls) if f.metadata}

    @classmethod
    def parse(cls, options: Mapping[str, Any] | None) -> Self:
        """Validate and parse string options, raising `InvalidOption` for the first invalid one."""
        settings_by_key = {
            setting.key.lower(): (name, setting)
            for name, setting in cls.settings().items()
        }
        raw_values, passthrough = {}, {}
        for key, value in (options or {}).items():
            if value is None:
                continue
            if entry := settings_by_key.get(
                "isolationlevel"
                if is_isolation_level_option(key, value)
                else key.lower()
            ):
                raw_values[entry] = format_option_value(value)
            if key.lower() not in settings_by_key:
                passthrough[key] = format_option_value(value)
        parsed = {
            name: _parse_setting(setting, text)
            for (name, setting), text in raw_values.items()
        }
        return cls(passed_on=passthrough, given=frozenset(parsed), **parsed)


def is_isolation_level_option(key: str, value: Any) -> bool:
    """Return whether the option sets a known isolation level, with or without a key prefix.

    Legacy jobs add a vendor prefix to `isolationLevel`. Prefixed keys are also passed through,
    since the database may recognize them.
    """
    return key.lower().endswith("isolationlevel") and str(value) in ISOLATION_LEVELS


def _parse_setting(setting: Setting, text: str) -> Any:
    try:
        return setting.kind.parse(text)
    except ValueError as exc:
        raise InvalidOption(setting.key, f"{text!r} is not {exc}") from None


@dataclass(frozen=True)
class LoadOptions(_BaseOptions):
    """Options for a single load. See the README for a description of each."""

    reliability_level: str = _setting_field(
        "reliabilityLevel", ChoiceParser((BEST_EFFORT, NO_DUPLICATES)), BEST_EFFORT
    )
    isolation_level: str = _setting_field(
        "isolationLevel", ChoiceParser(tuple(ISOLATION_LEVELS)), "READ_COMMITTED"
    )
    truncate: bool = _setting_field("truncate", BooleanParser(), False)
    schema_check_enabled: bool = _setting_field(
        "schemaCheckEnabled", BooleanParser(), True
    )
    ignore_nullability: bool = _setting_field(
        "ignoreNullability", BooleanParser(), False
    )
    non_finite_as_null: bool = _setting_field("nonFiniteAsNull", BooleanParser(), False)

    num_partitions: int | None = _setting_field("numPartitions", IntegerParser())
    batch_size: int = _setting_field("batchsize", IntegerParser(), 1000)
    query_timeout: int = _setting_field("queryTimeout", IntegerParser(least=0), 0)

    table_lock: bool = _setting_field("tableLock", BooleanParser(), False)
    keep_nulls: bool = _setting_field("keepNulls", BooleanParser(), False)
    keep_identity: bool = _setting_field("keepIdentity", BooleanParser(), False)
    check_constraints: bool = _setting_field("checkConstraints", BooleanParser(), False)
    fire_triggers: bool = _setting_field("fireTriggers", BooleanParser(), False)
    allow_encrypted_values: bool = _setting_field(
        "allowEncryptedValueModifications", BooleanParser(), False
    )

    create_column_types: str | None = _setting_field(
        "createTableColumnTypes", TextParser()
    )
    create_table_options: str = _setting_field("createTableOptions", TextParser(), "")

    load_id: str | None = _setting_field("loadId", TextParser())
    load_sequence: int = _setting_field("loadSequence", IntegerParser(0, MAX_LONG), 0)

    policy: str = _setting_field("dataPoolDistPolicy", TextParser(), ROUND_ROBIN)
    spread: str = _setting_field(
        "dataPoolSpread", ChoiceParser((BY_PARTITION, BY_ROW)), BY_PARTITION
    )
    partition_by: str | None = _setting_field("dataPoolPartitionBy", TextParser())

    def __post_init__(self):
        if self.load_id is not None and not self.no_duplicates:
            raise InvalidOption("loadId", f"needs reliabilityLevel {NO_DUPLICATES}")

    @property
    def no_duplicates(self) -> bool:
        return self.reliability_level == NO_DUPLICATES


@dataclass(frozen=True)
class ReadOptions(_BaseOptions):
    """Options for a single read, with the same semantics as in Spark's JDBC data source."""

    partition_column: str | None = _setting_field("partitionColumn", TextParser())
    lower_bound: str | None = _setting_field("lowerBound", TextParser())
    upper_bound: str | None = _setting_field("upperBound", TextParser())
    num_partitions: int | None = _setting_field("numPartitions", IntegerParser())
    fetch_size: int | None = _setting_field("fetchSize", IntegerParser(least=0))
    query_timeout: int | None = _setting_field("queryTimeout", IntegerParser(least=0))
    session_init_statement: str | None = _setting_field(
        "sessionInitStatement", TextParser()
    )
    push_down_predicate: bool = _setting_field(
        "pushDownPredicate", BooleanParser(), True
    )
    custom_schema: str | None = _setting_field("customSchema", TextParser())

    def __post_init__(self):
        partition_options = (self.partition_column, self.lower_bound, self.upper_bound)
        if any(partition_options) and not (
            all(partition_options) and self.num_partitions
        ):
            raise InvalidOption(
                "partitionColumn", "goes with lowerBound, upperBound and numPartitions"
            )

    def as_text(self) -> dict[str, str]:
        """Serialize the explicitly set and passthrough options back to strings."""
        settings = self.settings()
        return {
            **self.passed_on,
            **{
                settings[name].key: format_option_value(getattr(self, name))
                for name in self.given
            },
        }

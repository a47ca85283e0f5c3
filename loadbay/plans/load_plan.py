"""Load planning and validation, performed before the target table is modified."""

from __future__ import annotations

import logging
from dataclasses import dataclass, field

from pyspark.sql.types import StructField, StructType

from loadbay.errors import InvalidOption, SchemaMismatch, TableExists
from loadbay.plans.definition import ColumnDefinition, TableDefinition
from loadbay.plans.names import TableName
from loadbay.plans.options import LoadOptions
from loadbay.plans.reconcile import Finding, reconcile_schema
from loadbay.plans.save_modes import Action, choose_action

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LoadPlan:
    """The action and column mapping for a load.

    `definition` describes the table after the load. `tolerated` lists the mismatches that were
    allowed because the schema check is disabled.
    """

    action: Action
    options: LoadOptions
    definition: TableDefinition
    pairs: list[tuple[StructField, ColumnDefinition]] = field(default_factory=list)
    tolerated: list[Finding] = field(default_factory=list)

    @property
    def sent_columns(self) -> list[ColumnDefinition]:
        return [column for _, column in self.pairs]


def plan_load(
    schema: StructType,
    table_name: TableName,
    existing_definition: TableDefinition | None,
    mode: str | None,
    options: LoadOptions,
    case_sensitive: bool,
) -> LoadPlan:
    """Choose the load action and map source columns to target columns, raising if the load is invalid."""
    action = choose_action(mode, existing_definition is not None, options.truncate)
    if action is Action.FAIL:
        raise TableExists(f"{table_name} exists already")
    if action is Action.SKIP:
        return LoadPlan(action, options, existing_definition)

    definition = (
        TableDefinition.for_new_table(schema, options)
        if action.defines_table
        else existing_definition
    )
    reconciliation = reconcile_schema(schema, definition, options, case_sensitive)
    # A new table differs from the source schema only where the options override column types.
    findings = [
        finding
        for finding in reconciliation.findings
        if finding.is_fatal or not action.defines_table
    ]
    if any(options.schema_check_enabled or finding.is_fatal for finding in findings):
        raise SchemaMismatch(table_name, findings)
    for finding in findings:
        log.warning("loading %s although %s", table_name, finding)

    encrypted_columns = [
        column.name for _, column in reconciliation.pairs if column.encrypted
    ]
    if encrypted_columns and not options.allow_encrypted_values:
        message = f"must be true to send cipher text to {', '.join(encrypted_columns)}"
        raise InvalidOption("allowEncryptedValueModifications", message)
    return LoadPlan(action, options, definition, reconciliation.pairs, findings)

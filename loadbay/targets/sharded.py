"""A logical table sharded across several nodes, each of which is a separate database.

A round-robin table stores each row on one node, and a replicated table stores each row on all nodes.
There are no cross-node transactions, so loads are best effort.
"""

from __future__ import annotations

import uuid
from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import TypeVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadbay.errors import CountMismatch, NoSuchTable, PlacementRefused, TableExists
from loadbay.functions.frames import map_lookup, named, union_all
from loadbay.functions.ordering import row_index_in_partition
from loadbay.functions.sql_text import to_spark_column
from loadbay.parallel import parallel_map
from loadbay.plans.definition import ShardMembership, TableDefinition
from loadbay.plans.load_plan import LoadPlan
from loadbay.plans.names import TableName
from loadbay.plans.options import (
    BY_ROW,
    POLICIES,
    REPLICATED,
    ROUND_ROBIN,
    LoadOptions,
    ReadOptions,
)
from loadbay.plans.sql_types import UNSHARDABLE_TYPES
from loadbay.shared import pinned
from loadbay.targets.base import LOADS_PER_COMPACTION, Database, Stage, Table
from loadbay.targets.dialects import SparkSqlDialect
from loadbay.targets.folder.table import FolderTable, insert_into_shards
from loadbay.targets.spark_reads import query_with_spark

NODE_COLUMN = "node_no"
_INTERNAL_NODE_COLUMN = "loadbay_node"
_NO_TRANSACTION_MESSAGE = (
    "the no-duplicates guarantee cannot be given for a sharded table"
)

Result = TypeVar("Result")


class ShardedDatabase(Database):
    """A multi-node database. `nodes` is a list, numbered from 0, or a mapping keyed by node number."""

    dialect = SparkSqlDialect()

    def __init__(
        self, spark: SparkSession, nodes: Sequence[Database] | Mapping[int, Database]
    ):
        if not nodes:
            raise PlacementRefused("no nodes were found for the sharded table")
        self.spark = spark
        self.nodes = dict(
            sorted(nodes.items()) if isinstance(nodes, Mapping) else enumerate(nodes)
        )
        first_node = next(iter(self.nodes.values()))
        self.name = first_node.name
        self.default_schema = first_node.default_schema
        self.read_only = any(node.read_only for node in self.nodes.values())

    def table(self, name: str) -> ShardedTable:
        return ShardedTable(self, self._local_name(name))

    def tables(self) -> list[Table]:
        names = {table.name for node in self.nodes.values() for table in node.tables()}
        return [ShardedTable(self, name) for name in sorted(names)]

    def query(self, text: str, **options) -> DataFrame:
        """Run the query in Spark, since no single node has all rows, and push filters down to each node."""
        return query_with_spark(self, text, ReadOptions.parse(options))

    def replica(self, **properties) -> ShardedDatabase:
        return ShardedDatabase(
            self.spark,
            {
                node_no: node.replica(**properties)
                for node_no, node in self.nodes.items()
            },
        )


class ShardedTable(Table):
    """A table whose shards are resolved from membership metadata on every read and load.

    Each node stores its own number and those of all other nodes. The order in which a caller lists
    the nodes therefore does not matter, non-member nodes are ignored, and an incomplete list is rejected.
    """

    database: ShardedDatabase

    def __init__(self, database: ShardedDatabase, name: TableName):
        super().__init__(database, name)
        self._listed = {
            node_no: node.table(str(name)) for node_no, node in database.nodes.items()
        }
        self._layout: _ShardLayout | None = None

    @property
    def shards(self) -> dict[int, Table]:
        """The physical table on each node, keyed by its registered node number, or its listed one if unregistered."""
        return self._found().shards or self._listed

    def definition(self) -> TableDefinition | None:
        self._layout = None
        return self._found().definition

    def scan(
        self, definition: TableDefinition, where: str | None, options: ReadOptions
    ) -> DataFrame:
        return union_all(
            shard.scan(definition, where, options)
            for shard in self._shards_to_read(definition)
        )

    def count(self) -> int:
        shards = self._shards_to_read(self.existing_definition())
        return sum(parallel_map(self.spark, lambda shard: shard.count(), shards))

    def read_nodes(self) -> DataFrame:
        """Read every shard, regardless of the policy, and append the node number as the last column."""
        self.existing_definition()
        return union_all(
            shard.read().withColumn(NODE_COLUMN, F.lit(node_no))
            for node_no, shard in self.all_shards().items()
        )

    def all_shards(self) -> dict[int, Table]:
        """Return `shards`, raising if any member node is not listed or does not have the table."""
        if missing_nodes := self._found().lacking:
            raise NoSuchTable(
                f"{self.name} is missing on the nodes {missing_nodes}, or these are not listed"
            )
        return self.shards

    def create(self, definition: TableDefinition) -> None:
        policy = _resolve_policy(definition, definition.policy or ROUND_ROBIN)
        table_id = uuid.uuid4().hex
        if self.exists():
            raise TableExists(f"{self.name} exists already")

        def create_shard(node_no: int) -> None:
            self._listed[node_no].create(
                definition.placed(
                    policy, ShardMembership(table_id, node_no, tuple(self._listed))
                )
            )

        self._layout = None
        parallel_map(self.spark, create_shard, self._listed)

    def register_nodes(self, policy: str) -> None:
        """Register identically defined tables on all listed nodes as one sharded table, without modifying any rows.

        Repeating the call completes an interrupted registration.
        """
        definitions = {
            node_no: shard.existing_definition()
            for node_no, shard in self._listed.items()
        }
        first = definitions[min(definitions)]
        if mismatched_nodes := [
            node_no
            for node_no, definition in definitions.items()
            if definition.placed(None) != first.placed(None)
        ]:
            raise PlacementRefused(
                f"{self.name} has another definition on the nodes {mismatched_nodes}"
            )
        table_id = next(
            (d.membership.table_id for d in definitions.values() if d.membership),
            uuid.uuid4().hex,
        )
        registrations = {
            node_no: (
                _resolve_policy(first, policy),
                ShardMembership(table_id, node_no, tuple(definitions)),
            )
            for node_no in definitions
        }
        if any(
            d.membership and (d.policy, d.membership) != registrations[node_no]
            for node_no, d in definitions.items()
        ):
            raise PlacementRefused(f"{self.name} is registered already, in another way")
        self._layout = None
        parallel_map(
            self.spark,
            lambda node_no: self._listed[node_no].record_membership(
                *registrations[node_no]
            ),
            definitions,
        )

    def create_for(self, plan: LoadPlan) -> None:
        self.create(plan.definition.placed(plan.options.policy))

    def drop(self) -> None:
        self.existing_definition()
        shards, self._layout = self.shards, None
        parallel_map(self.spark, lambda shard: shard.drop(), shards.values())

    def truncate(self) -> None:
        self.existing_definition()
        parallel_map(
            self.spark, lambda shard: shard.truncate(), self.all_shards().values()
        )

    def has_published(self, load_id: str, sequence: int = 0) -> bool:
        return self.exists() and all(
            shard.has_published(load_id, sequence)
            for shard in self.all_shards().values()
        )

    def staging(self) -> list[str]:
        return [name for shard in self._listed.values() for name in shard.staging()]

    def vacuum(self, grace_seconds: float = 0) -> None:
        for shard in self._listed.values():
            shard.vacuum(grace_seconds)

    def gather_small_loads(self, at_once: int = LOADS_PER_COMPACTION) -> None:
        parallel_map(
            self.spark,
            lambda shard: shard.gather_small_loads(at_once),
            self._listed.values(),
        )

    def unused_folders(self) -> list[str]:
        return [
            path for shard in self._listed.values() for path in shard.unused_folders()
        ]

    def check_load(self, plan: LoadPlan) -> None:
        requested_policy = _validate_policy(plan.options.policy)
        if not plan.action.defines_table and plan.definition.policy != requested_policy:
            actual_policy = (
                plan.definition.policy or "not sharded until its nodes are registered"
            )
            raise PlacementRefused(
                f"{self.name} is {actual_policy}, not {requested_policy}"
            )
        if plan.options.no_duplicates:
            raise PlacementRefused(_NO_TRANSACTION_MESSAGE)
        if (
            any(column.identity for column in plan.definition.columns)
            and not plan.options.keep_identity
        ):
            raise PlacementRefused(
                "each node would assign identity values on its own: set keepIdentity"
            )
        # A table can be recreated if a node has lost its shard, but not if a node is omitted from the list.
        recreates_table = plan.action.defines_table and len(self._listed) >= len(
            self._found().numbers
        )
        for shard in (self._listed if recreates_table else self.all_shards()).values():
            shard.check_load(plan)

    def insert(self, df: DataFrame, plan: LoadPlan) -> Counter[int]:
        """Insert the rows and return row counts by node. Replicated rows are counted once."""
        if plan.options.policy != REPLICATED:
            return self.place(df, self._next_node(plan.options), plan)
        # Materialize the input so that it is computed once and all nodes receive the same rows.
        with pinned(df) as materialized_df:
            counts = parallel_map(
                self.spark,
                lambda s: s.insert(materialized_df, plan).total(),
                self.shards.values(),
            )
        if len(set(counts)) > 1:
            raise CountMismatch(f"the replicas of {self.name} received {counts} rows")
        return Counter({min(self.shards): counts[0]})

    def place(self, df: DataFrame, node_col: Column, plan: LoadPlan) -> Counter[int]:
        """Insert each row on the node given by `node_col` and return row counts by node."""
        if self._has_folders_on_one_storage():
            return insert_into_shards(df, self._checked(node_col), self.shards, plan)
        insert_columns = [named(column.name) for column in plan.sent_columns]
        return Counter(
            self.distribute(
                df,
                node_col,
                lambda shard, shard_df: shard.insert(
                    shard_df.select(insert_columns), plan
                ).total(),
            )
        )

    def distribute(
        self,
        df: DataFrame,
        node_col: Column,
        write: Callable[[Table, DataFrame], Result],
    ) -> dict[int, Result]:
        """Call `write` on all shards in parallel, passing each the rows that `node_col` routes to it.

        The input is materialized once and partitioned by node without a shuffle, so the cost does not
        grow with the number of nodes, and each shard is still written by many tasks.
        """
        with pinned(
            df.withColumn(_INTERNAL_NODE_COLUMN, self._checked(node_col)),
            split_by=_INTERNAL_NODE_COLUMN,
        ) as partitioned_df:

            def write_shard(node_no: int) -> Result:
                return write(
                    self.shards[node_no],
                    partitioned_df.filter(F.col(_INTERNAL_NODE_COLUMN) == node_no).drop(
                        _INTERNAL_NODE_COLUMN
                    ),
                )

            return dict(
                zip(self.shards, parallel_map(self.spark, write_shard, self.shards))
            )

    def node_for(self, shard_key: Column) -> Column:
        """Map an integer shard key to a node number, modulo the node count. Null is treated as 0."""
        node_numbers = list(self.shards)
        return F.get(
            F.lit(node_numbers),
            F.pmod(F.coalesce(shard_key, F.lit(0)), len(node_numbers)).cast("int"),
        )

    def open_stage(self, plan: LoadPlan) -> Stage:
        raise PlacementRefused(_NO_TRANSACTION_MESSAGE)

    def _next_node(self, options: LoadOptions) -> Column:
        """Assign nodes round-robin by partition, or by row, which stays balanced even with skewed partitions."""
        shard_key = (
            to_spark_column(options.partition_by)
            if options.partition_by
            else F.spark_partition_id()
        )
        return self.node_for(
            shard_key + row_index_in_partition()
            if options.spread == BY_ROW
            else shard_key
        )

    def _checked(self, node_col: Column) -> Column:
        """Fail on unknown node numbers. `node_col` is evaluated only once, so a row counter cannot advance twice."""
        valid_node = map_lookup({node_no: node_no for node_no in self.shards}, node_col)
        return F.coalesce(
            valid_node,
            F.raise_error(f"a row is meant for a node that {self.name} does not have"),
        )

    def _has_folders_on_one_storage(self) -> bool:
        first = next(iter(self.shards.values()))
        return all(
            isinstance(s, FolderTable) and first.folder.can_move_to(s.folder)
            for s in self.shards.values()
        )

    def _shards_to_read(self, definition: TableDefinition) -> list[Table]:
        """Return one replica of a replicated table, or all shards of a round-robin table."""
        if definition.policy == REPLICATED:
            return [next(iter(self.shards.values()))]
        return list(self.all_shards().values())

    def _found(self) -> _ShardLayout:
        self._layout = layout = self._layout or self._ask_nodes()
        return layout

    def _ask_nodes(self) -> _ShardLayout:
        definitions = {
            listed_no: definition
            for listed_no, shard in self._listed.items()
            if (definition := shard.definition())
        }
        first = next(iter(definitions.values()), None)
        memberships = {
            listed_no: definition.membership
            for listed_no, definition in definitions.items()
        }
        if not any(memberships.values()):
            return _ShardLayout(
                first,
                {listed_no: self._listed[listed_no] for listed_no in definitions},
                tuple(self._listed),
            )
        if (
            len(
                {
                    membership and membership.table_id
                    for membership in memberships.values()
                }
            )
            > 1
        ):
            raise PlacementRefused(
                f"the listed nodes hold different tables called {self.name}"
            )
        registered_to_listed = {
            membership.node_no: listed_no
            for listed_no, membership in memberships.items()
        }
        shards = {
            node_no: self._listed[listed_no]
            for node_no, listed_no in sorted(registered_to_listed.items())
        }
        return _ShardLayout(
            first.placed(first.policy), shards, first.membership.node_numbers
        )


@dataclass(frozen=True)
class _ShardLayout:
    """The layout discovered on the listed nodes: table definition, shards by node number and expected node numbers."""

    definition: TableDefinition | None
    shards: dict[int, Table]
    numbers: tuple[int, ...]

    @property
    def lacking(self) -> list[int]:
        return [node_no for node_no in self.numbers if node_no not in self.shards]


def _resolve_policy(definition: TableDefinition, policy: str) -> str:
    for column in definition.columns:
        if column.sql_type in UNSHARDABLE_TYPES:
            raise PlacementRefused(
                f"column {column.name} is {column.sql_type}, which cannot be sharded"
            )
    return _validate_policy(policy)


def _validate_policy(policy: str) -> str:
    if policy not in POLICIES:
        raise PlacementRefused(
            f"the policy {policy} is not one of {', '.join(POLICIES)}"
        )
    return policy

"""Write a DataFrame to a table with a save mode and one of two delivery guarantees.

In best-effort mode, each partition writes atomically and directly to the table, so a task retry
can produce duplicates and a failed load can leave partial data. In no-duplicates mode, all rows are
staged and then published atomically, so the table gets each row exactly once or stays unchanged.
In both modes, all validation runs before the table is modified.
"""

from __future__ import annotations

import logging
from collections import Counter
from collections.abc import Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame

from loadbay.errors import CountMismatch, InvalidOption, LoadFailed
from loadbay.functions.values import cast_to_target_column
from loadbay.parallel import run_in_parallel
from loadbay.plans.load_plan import LoadPlan, plan_load
from loadbay.plans.options import NO_DUPLICATES, LoadOptions
from loadbay.plans.reconcile import Finding
from loadbay.plans.replacement import Replacement, RowsWithSameKey
from loadbay.plans.save_modes import Action
from loadbay.targets.base import Table
from loadbay.targets.writers import failures_explained

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LoadResult:
    """The outcome of a load.

    `rows_by_writer` holds row counts per task if `numPartitions` is set, and per node for a sharded
    table. Only `load_verified` populates `source_rows` and `table_rows`.
    """

    action: Action
    rows_by_writer: Counter[int] = field(default_factory=Counter)
    tolerated: list[Finding] = field(default_factory=list)
    source_rows: int | None = None
    table_rows: int | None = None

    @property
    def rows_written(self) -> int:
        return self.rows_by_writer.total()


def load(
    frame: DataFrame,
    table: Table,
    mode: str | None = None,
    *,
    replacing: Replacement | None = None,
    **options,
) -> LoadResult:
    """Write `frame` to `table`. Option keys are case-insensitive and are listed in the README.

    With `replacing`, a no-duplicates append atomically deletes the matching rows and inserts the new ones.
    """
    load_options = LoadOptions.parse(options)
    if load_options.no_duplicates:
        with StagedLoad(frame, table, mode, **options) as staged_load:
            staged_load.add("all", frame)
            return staged_load.publish(replacing)
    if replacing:
        raise InvalidOption(
            "reliabilityLevel", f"must be {NO_DUPLICATES} to replace rows"
        )

    plan = validate_load(frame, table, mode, load_options)
    if plan.action is Action.SKIP:
        return LoadResult(Action.SKIP)
    aligned_df = _align_to_table(frame, plan)
    with failures_explained(
        f"the load into {table.name} failed, and finished partitions may stay in the table"
    ):
        if plan.action is Action.RECREATE:
            table.drop()
        if plan.action.defines_table:
            table.create_for(plan)
        if plan.action is Action.TRUNCATE:
            table.truncate()
        return _finalize_load(table, plan, table.insert(aligned_df, plan))


def load_verified(
    frame: DataFrame, table: Table, mode: str | None = None, **options
) -> LoadResult:
    """Run `load`, then raise `CountMismatch` unless the source, writer and table row counts reconcile.

    The table must have no concurrent writers.
    """
    initial_rows = table.count() if table.exists() else 0
    result = load(frame, table, mode, **options)
    source_rows, table_rows = run_in_parallel(table.spark, frame.count, table.count)
    added_rows = table_rows - (initial_rows if result.action is Action.APPEND else 0)
    if (
        result.action is not Action.SKIP
        and not source_rows == result.rows_written == added_rows
    ):
        details = f"the source has {source_rows} rows, {result.rows_written} were written and {added_rows} arrived"
        raise CountMismatch(f"loading {table.name}: {details}")
    return replace(result, source_rows=source_rows, table_rows=table_rows)


def publish_deliveries(
    deliveries: Mapping[str, DataFrame], table: Table, **options
) -> dict[str, LoadResult]:
    """Append deliveries, keyed by load ID, in order and each atomically. A rerun skips those already published."""
    return {
        load_id: load(
            df,
            table,
            "append",
            **options,
            reliabilityLevel=NO_DUPLICATES,
            loadId=load_id,
        )
        for load_id, df in deliveries.items()
    }


class StagedLoad:
    """A no-duplicates load of one or more named parts that are published together atomically.

    Adding a part again replaces its previous attempt. If the `loadId` option identifies a load that
    was already published to the table, nothing is staged or published. Exiting the `with` block
    discards any unpublished data.
    """

    def __init__(
        self, template_df: DataFrame, table: Table, mode: str | None = None, **options
    ):
        """`template_df` supplies the schema of the parts. Its rows are not read."""
        load_options = LoadOptions.parse({**options, "reliabilityLevel": NO_DUPLICATES})
        self._table = table
        self._schema = template_df.schema
        self._parts: dict[str, Counter[int] | None] = {}
        self._stage = None
        if load_options.load_id and table.has_published(
            load_options.load_id, load_options.load_sequence
        ):
            log.info(
                "%s has received the load %s already", table.name, load_options.load_id
            )
            return
        self._plan = validate_load(template_df, table, mode, load_options)
        if self._plan.action is not Action.SKIP:
            self._stage = table.open_stage(self._plan)

    def __enter__(self) -> StagedLoad:
        return self

    def __exit__(self, *error) -> None:
        if self._stage:
            self._stage.discard()

    def add(self, part_name: str, frame: DataFrame) -> None:
        """Stage a DataFrame. Parts may be added from multiple threads, with their columns in any order."""
        if not self._stage:
            return
        self._parts[part_name] = None
        plan = self._plan
        if frame.schema != self._schema:
            case_sensitive = _is_case_sensitive(frame)
            plan = plan_load(
                frame.schema,
                self._table.name,
                plan.definition,
                "append",
                plan.options,
                case_sensitive,
            )
        with failures_explained(f"nothing was published to {self._table.name}"):
            self._parts[part_name] = self._stage.write(
                part_name, _align_to_table(frame, plan)
            )

    def publish(self, replacing: Replacement | None = None) -> LoadResult:
        if not self._stage:
            return LoadResult(Action.SKIP)
        error_prefix = f"nothing was published to {self._table.name}"
        if unstaged_parts := [
            part_name
            for part_name, row_counts in self._parts.items()
            if row_counts is None
        ]:
            raise LoadFailed(
                f"{error_prefix}: the parts {unstaged_parts} are not staged"
            )
        if isinstance(replacing, RowsWithSameKey):
            replacing = replacing.spelled_as(
                [column.name for column in self._plan.sent_columns]
            )
        with failures_explained(error_prefix):
            if not self._stage.publish(
                replacing if self._plan.action is Action.APPEND else None
            ):
                return LoadResult(Action.SKIP)
        return _finalize_load(
            self._table, self._plan, sum(self._parts.values(), Counter())
        )


def validate_load(
    frame: DataFrame, table: Table, mode: str | None, options: LoadOptions
) -> LoadPlan:
    """Return the load plan, or raise the error that would reject the load. No rows are read or modified."""
    plan = plan_load(
        frame.schema,
        table.name,
        table.definition(),
        mode,
        options,
        _is_case_sensitive(frame),
    )
    if plan.action is not Action.SKIP:
        table.check_load(plan)
    return plan


def _is_case_sensitive(frame: DataFrame) -> bool:
    return frame.sparkSession.conf.get("spark.sql.caseSensitive").lower() == "true"


def _align_to_table(frame: DataFrame, plan: LoadPlan) -> DataFrame:
    """Select, order and cast columns to match the target table. Spark prunes all other columns."""
    # A new table's types differ from the DataFrame's only where the options override them.
    allow_rounding = plan.action.defines_table
    return frame.select(
        *(
            cast_to_target_column(source, column, plan.options, allow_rounding)
            for source, column in plan.pairs
        )
    )


def _finalize_load(
    table: Table, plan: LoadPlan, rows_by_writer: Counter[int]
) -> LoadResult:
    log.info("%s %s: %d rows", plan.action, table.name, rows_by_writer.total())
    return LoadResult(plan.action, rows_by_writer, plan.tolerated)

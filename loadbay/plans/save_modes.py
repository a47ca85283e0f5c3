"""Mapping from save modes to table actions."""

from __future__ import annotations

from enum import StrEnum

from loadbay.errors import InvalidOption

DEFAULT_MODE = "errorifexists"


class Action(StrEnum):
    CREATE = "create"
    APPEND = "append"
    TRUNCATE = "truncate"
    RECREATE = "recreate"
    SKIP = "skip"
    FAIL = "fail"

    @property
    def defines_table(self) -> bool:
        """Whether the DataFrame schema defines the table schema instead of being validated against it."""
        return self in (Action.CREATE, Action.RECREATE)


# The action for each save mode when the table exists. Every mode creates the table if it is missing.
ACTION_ON_EXISTING = {
    "append": Action.APPEND,
    "overwrite": Action.RECREATE,
    "errorifexists": Action.FAIL,
    "error": Action.FAIL,
    "ignore": Action.SKIP,
}


def choose_action(mode: str | None, table_exists: bool, truncate: bool) -> Action:
    action = ACTION_ON_EXISTING.get(DEFAULT_MODE if mode is None else mode.lower())
    if action is None:
        raise InvalidOption(
            "mode", f"{mode!r} is not one of {', '.join(ACTION_ON_EXISTING)}"
        )
    if not table_exists:
        return Action.CREATE
    return Action.TRUNCATE if action is Action.RECREATE and truncate else action

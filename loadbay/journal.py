"""A small JSON document on shared storage with atomic, durable updates."""

from __future__ import annotations

import json
from bisect import bisect_left
from collections.abc import Callable

from loadbay.shared import Folder


class Journal:
    """An append-only state log. Each version is a new numbered file, so readers never see a partial write."""

    def __init__(self, folder: Folder):
        self._folder = folder / "_journal"
        self._seen = 0

    def read(self) -> dict:
        """Return the current state, which is empty before the first update."""
        return self._entry(self._last())

    def update(self, update_func: Callable[[dict], dict | None]) -> dict | None:
        """Commit and return `update_func(state)`. Nothing is written if the result is None.

        If a concurrent writer commits first, `update_func` is retried on that writer's state.
        """
        while True:
            version = self._last()
            state = update_func(self._entry(version))
            if state is None or self._folder.create_once(
                _file_name(version + 1), json.dumps(state)
            ):
                return state

    def _entry(self, version: int) -> dict:
        return (
            json.loads(self._folder.read_text(_file_name(version))) if version else {}
        )

    def _last(self) -> int:
        """Return the latest version. Versions are contiguous, so exponential search avoids listing a large folder."""

        def is_missing(version: int) -> bool:
            return not (self._folder / _file_name(version)).exists()

        low, step = self._seen, 1
        while not is_missing(low + step):
            low, step = low + step, step * 2
        self._seen = latest = low + bisect_left(
            range(low + 1, low + step), True, key=is_missing
        )
        return latest


def _file_name(version: int) -> str:
    return f"{version:012d}.json"

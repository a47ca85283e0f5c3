"""Point-in-time snapshot of a folder table's metadata."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field, replace

from loadbay.plans.definition import TableDefinition
from loadbay.targets.folder.files import load_folder_of


@dataclass(frozen=True)
class Manifest:
    """Table metadata. `folders` grows with the number of loads and slices, not with file or row counts.

    `loads` maps each load id to its last published sequence number, and `last_key` is the identity
    column's high-water mark. `staged` maps the staging folders of no-duplicates loads to their
    load ids, so that a load restarted in another process can find them.
    """

    definition: TableDefinition | None = None
    folders: tuple[str, ...] = ()
    loads: Mapping[str, int] = field(default_factory=dict)
    last_key: int = 0
    staged: Mapping[str, str | None] = field(default_factory=dict)

    @property
    def load_folders(self) -> set[str]:
        """Names of the load folders that the table still references."""
        return set(map(load_folder_of, self.folders))

    def has_published(self, load_id: str | None, sequence: int) -> bool:
        return self.loads.get(load_id, -1) >= sequence

    def has_columns_of(self, definition: TableDefinition) -> bool:
        return (
            self.definition is not None
            and self.definition.columns == definition.columns
        )

    def listing(self, added: Iterable[str], instead_of: Iterable[str] = ()) -> Manifest:
        removed = set(instead_of)
        return replace(
            self,
            folders=(*(name for name in self.folders if name not in removed), *added),
        )

    def emptied(self, definition: TableDefinition | None) -> Manifest:
        return Manifest(definition, staged=self.staged)

    def staging(
        self, added: Mapping[str, str | None], instead_of: Iterable[str] = ()
    ) -> Manifest:
        removed = set(instead_of)
        retained = {
            name: load_id
            for name, load_id in self.staged.items()
            if name not in removed
        }
        return replace(self, staged={**retained, **added})

    def to_json(self) -> dict:
        return {
            **vars(self),
            "definition": self.definition and self.definition.to_json(),
        }

    @classmethod
    def from_json(cls, data: dict) -> Manifest:
        staged = data.get("staged", {})
        if not data.get("definition"):
            return cls(staged=staged)
        definition = TableDefinition.from_json(data["definition"])
        return cls(
            definition, tuple(data["folders"]), data["loads"], data["last_key"], staged
        )

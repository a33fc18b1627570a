"""Metadata types for table versions, the changes between them, and load identifiers."""

import uuid
from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql.types import StructType

from quayside.sinks import layout


class LoadId(NamedTuple):
    """Idempotency key for a load. Loads from the same feed commit in ascending order."""

    feed: str
    number: int

    @classmethod
    def unique(cls) -> "LoadId":
        """Generate a unique ID for a one-off load."""
        return cls(uuid.uuid4().hex, 1)

    def __str__(self) -> str:
        return f"{self.feed}-{self.number}"


@dataclass(frozen=True)
class TableChange:
    """A write's changes relative to the previous version: added folders, removed folders and retired files."""

    operation: str
    schema: StructType
    added: Collection[str] = ()
    removed: Collection[str] = ()
    counts: Mapping[str, int] = field(default_factory=dict)
    retired: Collection[str] = ()
    changes: str | None = None


@dataclass(frozen=True)
class Version:
    """A table snapshot. Version 0 represents the table before its first write.

    Attributes:
        retired: files in ``folders`` that have been replaced.
        changes: folder containing this version's change feed, if one was written.
        progress: last committed load number for each feed as of this version.
        counts: metrics from the write that created this version.
    """

    number: int = 0
    operation: str = ""
    committed_at: str = ""
    schema: StructType = field(default_factory=StructType)
    partition_by: str | None = None
    folders: tuple[str, ...] = ()
    retired: tuple[str, ...] = ()
    changes: str | None = None
    progress: Mapping[str, int] = field(default_factory=dict)
    counts: Mapping[str, int] = field(default_factory=dict)

    def holds(self, load_id: LoadId | None) -> bool:
        """Return whether ``load_id`` was committed in this version or an earlier one."""
        return (
            load_id is not None
            and load_id.feed in self.progress
            and load_id.number <= self.progress[load_id.feed]
        )

    def folders_of(self, dates: Collection[str | None]) -> list[str]:
        """Return the partition folders for the given date strings."""
        return [
            folder
            for folder in self.folders
            if layout.parse_partition_values(folder)[self.partition_by] in dates
        ]

    def parts_beyond(self, other: "Version") -> set[str]:
        """Return the folders and individual files that are active in this version but not in ``other``."""
        folders = set(self.folders)
        restored_files = {
            file
            for file in set(other.retired) - set(self.retired)
            if layout.folder_of(file) in folders
        }
        return folders - set(other.folders) | restored_files


WritePlan = Callable[[Version], TableChange]
"""Writes data files against the given base version and returns the change to commit."""

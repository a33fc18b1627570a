"""A write-ahead journal that assigns each pending file in a landing folder to a load before processing starts.

After an interrupted run, the next run sees the same loads with the same files and checks the table to find which are
committed. An entry lists only the files currently in the folder, so a file restored after archiving is loaded again.
"""

import hashlib
import uuid
from collections.abc import Callable, Collection

from pyspark.sql import DataFrame

from quayside.sinks.table import Table
from quayside.sinks.versions import LoadId
from quayside.storage import files
from quayside.storage.files import FileInfo
from quayside.storage.log import Record, RecordLog

FileSelector = Callable[[DataFrame], DataFrame]
"""Adds an ``is_wanted`` column to the output of ``list_files_df``, marking the files that are ready to load."""


class IngestJournal:
    """Tracks the load assignments of the files ingested from ``source_path`` into ``table``."""

    def __init__(self, table: Table, source_path: str):
        self._spark = table.spark
        self._source_path = source_path
        digest = hashlib.sha256(
            files.qualify_path(table.spark, source_path).encode()
        ).hexdigest()[:16]
        self._log = RecordLog(table.spark, f"{table.path}/journal/{digest}")

    def assign_loads(
        self, selector: FileSelector | None = None
    ) -> dict[LoadId, list[FileInfo]]:
        """Group pending files by load, oldest load first. Tracked files keep their load; the rest form a new one."""
        while True:
            entry_number, entry, tracked = self._latest()
            # List files after reading the journal, so a concurrent run never sees only some of a load's files.
            files_df = files.list_files_df(self._spark, self._source_path)
            files_df = (
                selector(files_df)
                if selector
                else files_df.selectExpr("*", "true AS is_wanted")
            )
            is_ready = {
                FileInfo(row.path, row.size, row.modified): row.is_wanted
                for row in files_df.collect()
            }
            next_load = entry["last_load"] + 1
            assignments = {
                file: tracked.get(file, next_load)
                for file in is_ready
                if file in tracked or is_ready[file]
            }
            if assignments == tracked or self._put(
                entry_number + 1, entry, assignments
            ):
                break
        files_by_load: dict[LoadId, list[FileInfo]] = {}
        for file in sorted(assignments, key=assignments.get):
            files_by_load.setdefault(
                LoadId(entry["feed"], assignments[file]), []
            ).append(file)
        return files_by_load

    def forget(self, archived_files: Collection[FileInfo]) -> None:
        """Remove archived files from the journal."""
        while True:
            entry_number, entry, tracked = self._latest()
            remaining = {
                file: tracked[file] for file in tracked.keys() - archived_files
            }
            if remaining == tracked or self._put(entry_number + 1, entry, remaining):
                return

    def _latest(self) -> tuple[int, Record, dict[FileInfo, int]]:
        entry_number = self._log.last_number()
        entry = (
            self._log.get(entry_number)
            if entry_number
            else {"feed": uuid.uuid4().hex, "last_load": 0, "files": []}
        )
        return (
            entry_number,
            entry,
            {FileInfo(*file): load_number for *file, load_number in entry["files"]},
        )

    def _put(
        self,
        entry_number: int,
        previous_entry: Record,
        assignments: dict[FileInfo, int],
    ) -> bool:
        last_load = max([previous_entry["last_load"], *assignments.values()])
        file_records = [
            [*file, load_number] for file, load_number in assignments.items()
        ]
        return self._log.put(
            entry_number,
            {**previous_entry, "last_load": last_load, "files": file_records},
        )

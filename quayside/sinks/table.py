"""A versioned Parquet table with atomic commits.

Spark reads and writes the data files. Each version is a small manifest listing the active folders and the retired
files within them, so unchanged files are shared with the previous version. Readers always see a consistent snapshot,
and uncommitted files from a failed run are not referenced by any version.
"""

import logging
import threading
from collections.abc import Callable, Collection
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, size
from pyspark.sql.types import DateType, StringType, StructField, StructType

from quayside.sinks import catalog, layout
from quayside.sinks.versions import TableChange, LoadId, WritePlan, Version
from quayside.storage import files
from quayside.storage.log import RecordLog

logger = logging.getLogger(__name__)

MAX_COMMIT_ATTEMPTS = 100

# Merges and deletes rewrite whole files, so the size reduction justifies a stronger codec than Spark's default.
COMPRESSION = "zstd"

_CATALOG_LOCK = threading.Lock()


class RegistrationError(RuntimeError):
    """Raised when a version was committed but the table's catalog view could not be updated to it."""

    def __init__(self, name: str, version: Version):
        super().__init__(
            f"version {version.number} is committed but {name} does not show it"
        )
        self.version = version


class Table:
    """A versioned Parquet table stored at ``path``.

    Args:
        partition_by: date column used to partition a new table. An existing table keeps its partitioning.
        name: catalog view, ``<database>.<table>``, that is updated after every commit.
        audit: callback that validates each new version's rows before the commit and may raise to abort it.
        keeps_changes: whether merges also write a change feed of removed and added rows for incremental summaries.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: str | None = None,
        name: str | None = None,
        audit: Callable[[DataFrame], None] | None = None,
        keeps_changes: bool = False,
    ):
        self.spark = spark
        self.path = files.qualify_path(spark, path)
        self.name = name
        self.data_path = f"{self.path}/data"
        self.changes_path = f"{self.path}/changes"
        self.keeps_changes = keeps_changes
        self._audit = audit
        self._expiries = RecordLog(spark, f"{self.path}/expiries")
        self._log = RecordLog(spark, f"{self.path}/versions")
        self._last_seen = Version()
        latest = self.latest()
        self.partition_by = latest.partition_by if latest.number else partition_by

    def version(self, number: int) -> Version:
        """Return the version with the given number, raising ``LookupError`` if it has expired."""
        if 0 < number < self.first_kept():
            raise LookupError(f"version {number} of {self.path} has expired")
        return self.record_of(number)

    def first_kept(self) -> int:
        """Return the number of the oldest retained version."""
        last_expiry_number = self._expiries.last_number()
        return (
            self._expiries.get(last_expiry_number)["first_kept"]
            if last_expiry_number
            else 1
        )

    def expire_before(self, number: int) -> None:
        """Expire all versions before ``number`` so that they can no longer be read or restored."""
        if number > self.latest().number:
            raise ValueError("the latest version must be kept")
        while True:
            last_expiry_number = self._expiries.last_number()
            if number <= self.first_kept() or self._expiries.put(
                last_expiry_number + 1, {"first_kept": number}
            ):
                return

    def record_of(self, number: int) -> Version:
        """Return a version's commit metadata, even if its data files no longer exist."""
        for known_version in (Version(), self._last_seen):
            if known_version.number == number:
                return known_version
        record = self._log.get(number)
        path_fields = {
            field: tuple(record.get(field, ())) for field in ("folders", "retired")
        }
        return Version(
            number,
            **{
                **record,
                **path_fields,
                "schema": StructType.fromJson(record["schema"]),
            },
        )

    def latest(self) -> Version:
        """Return the latest committed version."""
        self._last_seen = latest = self.record_of(self._log.last_number())
        return latest

    def existing(self) -> Version:
        """Return the latest committed version, raising ``FileNotFoundError`` if the table does not exist."""
        if not (latest := self.latest()).number:
            raise FileNotFoundError(f"there is no table at {self.path}")
        return latest

    def history(self) -> DataFrame:
        """Return one row per version with its operation, commit time, folder count and metrics."""
        commits_df = self._log.read(
            "operation string, committed_at timestamp, folders array<string>, counts map<string, bigint>"
        )
        return commits_df.select(
            col("number").alias("version"),
            "operation",
            "committed_at",
            size("folders").alias("folders"),
            "counts",
        )

    def read(self, version: Version | None = None) -> DataFrame:
        """Read a snapshot at ``version``, defaulting to the latest. Later commits do not affect the result."""
        version = self.version(version.number) if version else self.existing()
        return self.scan(version.folders, version.schema, version.retired)

    def added_rows(self, version: Version) -> DataFrame:
        """Read the files added by ``version``. For an append or insert, these contain exactly the new rows."""
        return self.scan(
            version.parts_beyond(self.record_of(version.number - 1)),
            version.schema,
            version.retired,
        )

    def scan(
        self,
        paths: Collection[str],
        schema: StructType,
        retired_files: Collection[str] = (),
        *extra_exprs: str,
    ) -> DataFrame:
        """Read the given folders or files, excluding ``retired_files``. Columns missing from older files are null.

        ``extra_exprs`` are additional SQL expressions to select, which may reference Spark's ``_metadata`` column.
        """
        read_schema = StructType(
            [*schema.fields, StructField(layout.WRITE_ID, StringType())]
        )
        reader = (
            self.spark.read.option("basePath", self.data_path)
            if paths
            else self.spark.read
        )
        df = reader.schema(read_schema).parquet(*self.paths_of(paths))
        active_df = df.filter(
            layout.exclude_files_sql(self.partition_by, retired_files)
        )
        return active_df.select(*schema.names, *map(expr, extra_exprs))

    def data_files(self, version: Version) -> DataFrame:
        """Return one row per ``file`` in a version, with its ``day`` and ``bytes``. Files are listed but not opened."""
        if not version.folders:
            return self.spark.createDataFrame([], "file string, day date, bytes bigint")
        reader = self.spark.read.format("binaryFile").option("basePath", self.data_path)
        files_df = reader.load(self.paths_of(version.folders))
        partition_date = (
            col(self.partition_by) if self.partition_by else lit(None)
        ).cast("date")
        return files_df.filter(
            layout.exclude_files_sql(self.partition_by, version.retired)
        ).select(
            expr(layout.file_sql(self.partition_by)).alias("file"),
            partition_date.alias("day"),
            col("length").alias("bytes"),
        )

    def emptied_folders(
        self, base: Version, replaced_files: Collection[str]
    ) -> set[str]:
        """Return the folders of ``base`` that have no active files left once ``replaced_files`` are retired."""
        affected_folders = set(map(layout.folder_of, replaced_files))
        depth = len(layout.partition_columns(self.partition_by)) + 1
        existing_files = {
            "/".join(path.split("/")[-depth:])
            for path in self.scan(affected_folders, base.schema).inputFiles()
        }
        return affected_folders - set(
            map(
                layout.folder_of,
                existing_files.difference(base.retired, replaced_files),
            )
        )

    def written_folders(self) -> dict[str, datetime]:
        """Return the modification time of every data folder in storage, including those no version references."""
        partition_glob = "/".join(
            f"{name}=*" for name in layout.partition_columns(self.partition_by)
        )
        return {
            entry.path.removeprefix(f"{self.data_path}/"): datetime.fromtimestamp(
                entry.modified / 1000, UTC
            )
            for entry in files.glob_paths(
                self.spark, f"{files.literal(self.data_path)}/{partition_glob}"
            )
        }

    def paths_of(self, relative_paths: Collection[str]) -> list[str]:
        """Resolve relative folder or file paths to full paths for Spark's readers."""
        return [
            files.literal(f"{self.data_path}/{path}") for path in sorted(relative_paths)
        ]

    def by_day(self, df: DataFrame, in_place: Column | None = None) -> DataFrame:
        """Rebalance rows by date for writing: a small partition goes to one task, and a large one is split by size.

        Rows matching ``in_place``, a predicate from ``placement``, skip the shuffle. In that case ``df`` is read twice.
        """
        if in_place is not None:
            return self.by_day(df.filter(~in_place)).unionByName(df.filter(in_place))
        return df.hint("rebalance", self.partition_by) if self.partition_by else df

    def write_files(self, df: DataFrame) -> list[str]:
        """Write ``df`` to new folders and return their relative paths. Readers cannot see them until committed."""
        folder = layout.new_write_folder()
        path = f"{self.data_path}/{folder}"
        files.mark_as_owned(path)
        if not self.partition_by:
            df.write.parquet(path, compression=COMPRESSION)
            return [folder]
        if df.schema[self.partition_by].dataType != DateType():
            raise ValueError(f"the partition column {self.partition_by} must be a date")
        df.write.partitionBy(self.partition_by).parquet(path, compression=COMPRESSION)
        return [
            f"{folder}/{partition}"
            for partition in files.list_child_names(self.spark, path)
        ]

    def write_changes(self, changes_df: DataFrame) -> str:
        """Write change feed rows (``sign`` is 1 for added rows, -1 for removed rows) and return their folder."""
        folder = layout.new_write_folder()
        files.mark_as_owned(f"{self.changes_path}/{folder}")
        changes_df.write.parquet(f"{self.changes_path}/{folder}")
        return folder

    def commit(self, plan: WritePlan, load_id: LoadId | None = None) -> Version | None:
        """Apply ``plan`` to the latest version and commit the result. Returns None if ``load_id`` is already committed.

        Uses optimistic concurrency control: if another writer commits first, ``plan`` is retried against that writer's
        version, so concurrent writes are serializable.
        """
        for _ in range(MAX_COMMIT_ATTEMPTS):
            base = self.latest()
            if base.holds(load_id):
                return None
            version = self._after(base, plan(base), load_id)
            if self._audit:
                self._audit(self.scan(version.folders, version.schema, version.retired))
            record = {**vars(version), "schema": version.schema.jsonValue()}
            if self._log.put(record.pop("number"), record):
                self._last_seen = version
                self.register()
                return version
            logger.info(
                "version %d of %s was taken by another writer; trying again",
                version.number,
                self.path,
            )
        raise TimeoutError(
            f"other writers took {MAX_COMMIT_ATTEMPTS} versions of {self.path} in a row"
        )

    def register(self) -> None:
        """Update the table's catalog view, if it has one, to the latest version."""
        registered_version = Version()
        # Recheck after each update so that a slow writer cannot leave the view on a stale version.
        while self.name and registered_version.number != self._log.last_number():
            with _CATALOG_LOCK:
                registered_version = self.latest()
                try:
                    catalog.point_name(
                        self.spark,
                        self.name,
                        self.data_path,
                        registered_version,
                        self.record_of,
                    )
                except Exception as error:
                    raise RegistrationError(self.name, registered_version) from error

    def _after(
        self, base: Version, change: TableChange, load_id: LoadId | None
    ) -> Version:
        if base.number and base.partition_by != self.partition_by:
            raise ValueError(
                f"{self.path} was created with the partition column {base.partition_by}"
            )
        retained_folders = set(base.folders).difference(change.removed)
        folders = retained_folders.union(change.added)
        retired_files = {
            file for file in base.retired if layout.folder_of(file) in retained_folders
        }.union(change.retired)
        return Version(
            number=base.number + 1,
            operation=change.operation,
            committed_at=datetime.now(UTC).isoformat(),
            schema=StructType(
                [StructField(f.name, f.dataType) for f in change.schema.toNullable()]
            ),
            partition_by=self.partition_by,
            folders=tuple(sorted(folders)),
            retired=tuple(
                sorted(
                    file for file in retired_files if layout.folder_of(file) in folders
                )
            ),
            changes=change.changes,
            progress=(
                {**base.progress, load_id.feed: load_id.number}
                if load_id
                else base.progress
            ),
            counts=change.counts,
        )

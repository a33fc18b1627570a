"""Table maintenance: restore, compaction, version expiration and partition statistics."""

import sys
from datetime import UTC, datetime, timedelta

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, expr

from quayside.datasets import INGESTED_AT, SOURCE_FILE
from quayside.operators.joins import create_lookup_df
from quayside.sinks import layout
from quayside.sinks.table import Table
from quayside.sinks.versions import TableChange, Version
from quayside.storage import files

TARGET_FILE_BYTES = 128 * 2**20

# Longer than any run takes between writing a folder and committing it.
GRACE_DAYS = 7


def restore(table: Table, number: int) -> Version:
    """Restore the rows and schema of an earlier version by committing a new version. No data is copied."""
    if number < 1:
        raise ValueError("versions are numbered from 1")

    def plan(base: Version) -> TableChange:
        restored = table.version(number)
        if expired := set(restored.folders) - table.written_folders().keys():
            raise FileNotFoundError(
                f"version {number} cannot be restored: {len(expired)} of its folders have expired"
            )
        counts = {"restored_version": number}
        return TableChange(
            "restore",
            restored.schema,
            restored.folders,
            base.folders,
            counts,
            restored.retired,
        )

    return table.commit(plan)


def compact(table: Table, target_bytes: int = TARGET_FILE_BYTES) -> Version:
    """Compact the small files of each date partition into files of up to ``target_bytes``.

    Only files smaller than half of ``target_bytes`` are rewritten. The rows are unchanged.
    """

    def plan(base: Version) -> TableChange:
        small_files = (
            table.data_files(base).filter(col("bytes") < target_bytes / 2).toArrow()
        )
        bins = [
            bin_files
            for bin_files in _bin_pack_files(small_files, target_bytes)
            if len(bin_files) > 1
        ]
        bin_by_file = {
            file: bin_id for bin_id, bin_files in enumerate(bins) for file in bin_files
        }
        counts = {"files_replaced": len(bin_by_file)}
        if not bins:
            return TableChange("compact", base.schema, counts=counts)
        bins_df = create_lookup_df(
            table.spark,
            pa.table({"_file": list(bin_by_file), "_slot": list(bin_by_file.values())}),
        )
        df = table.scan(
            bin_by_file,
            base.schema,
            (),
            f"{layout.file_sql(table.partition_by)} AS _file",
        )
        repartitioned_df = (
            df.join(bins_df, "_file")
            .repartitionById(len(bins), expr("int(_slot)"))
            .drop("_file", "_slot")
        )
        emptied_folders = table.emptied_folders(base, bin_by_file)
        return TableChange(
            "compact",
            base.schema,
            table.write_files(repartitioned_df),
            emptied_folders,
            counts,
            retired=bin_by_file,
        )

    table.existing()
    return table.commit(plan)


def _bin_pack_files(data_files: pa.Table, target_bytes: int) -> list[list[str]]:
    """Pack files into bins of at most ``target_bytes``, each within a single date partition."""
    bins, current_day, remaining_bytes = [], None, 0
    for file in data_files.sort_by(
        [("day", "ascending"), ("file", "ascending")]
    ).to_pylist():
        if file["day"] != current_day or file["bytes"] > remaining_bytes:
            current_day = file["day"]
            remaining_bytes = target_bytes
            bins.append([])
        bins[-1].append(file["file"])
        remaining_bytes -= file["bytes"]
    return bins


def unused_paths(
    table: Table, keep_versions: int, grace_days: float = GRACE_DAYS
) -> list[str]:
    """List the folders and files that the latest ``keep_versions`` versions do not need.

    These are left behind by older versions and failed runs. Unless an expired version referenced it, a folder is
    listed only after ``grace_days``, because an in-progress run may still commit it.
    """
    if keep_versions < 1:
        raise ValueError("the latest version must be kept")
    grace_cutoff = datetime.now(UTC) - timedelta(days=grace_days)
    written_folders = table.written_folders()
    latest_number = table.existing().number
    first_retained = table.first_kept()
    retained_versions = [
        table.record_of(number)
        for number in range(first_retained, latest_number + 1)[-keep_versions:]
    ]
    live_folders = {
        folder
        for version in retained_versions
        for folder in (*version.folders, version.changes)
    }
    expired_versions = map(table.record_of, range(1, first_retained))
    expired_folders = {
        folder
        for version in expired_versions
        for folder in (*version.folders, version.changes)
    }

    def is_unused(folder: str, modified_at: datetime) -> bool:
        return folder not in live_folders and (
            folder in expired_folders or modified_at <= grace_cutoff
        )

    retired_files = {file for version in retained_versions for file in version.retired}
    for version in retained_versions:
        folders = set(version.folders)
        retired_files -= {
            file
            for file in retired_files.difference(version.retired)
            if layout.folder_of(file) in folders
        }
    data_paths = retired_files.union(
        folder
        for folder, modified_at in written_folders.items()
        if is_unused(folder, modified_at)
    )
    change_paths = [
        entry.path
        for entry in files.glob_paths(
            table.spark, f"{files.literal(table.changes_path)}/*"
        )
        if is_unused(
            entry.path.rpartition("/")[2],
            datetime.fromtimestamp(entry.modified / 1000, UTC),
        )
    ]
    return sorted(
        [
            *change_paths,
            *(f"{table.data_path}/{relative_path}" for relative_path in data_paths),
        ]
    )


def expire_versions(
    table: Table, keep_versions: int, grace_days: float = GRACE_DAYS
) -> list[str]:
    """Expire all but the latest ``keep_versions`` versions, so reading or restoring an older one raises a clear error.

    Unreferenced paths are deleted only if this run wrote them. The rest are returned for a retention policy to clean
    up, because the library never deletes pre-existing data in a caller-supplied folder.
    """
    table.expire_before(table.existing().number - keep_versions + 1)
    return files.delete_owned_paths(
        table.spark, unused_paths(table, sys.maxsize, grace_days)
    )


def get_partition_stats(table: Table) -> DataFrame:
    """Return the row, source file and load run counts of each partition, with its first and last load times."""
    source_counts_df = (
        table.read().groupBy(table.partition_by, SOURCE_FILE, INGESTED_AT).count()
    )
    return source_counts_df.groupBy(table.partition_by).agg(
        F.sum("count").alias("row_count"),
        count_distinct(SOURCE_FILE).alias("source_files"),
        count_distinct(INGESTED_AT).alias("load_runs"),
        F.min(INGESTED_AT).alias("first_loaded"),
        F.max(INGESTED_AT).alias("last_loaded"),
    )

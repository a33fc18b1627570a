"""Directory layout of a table's Parquet files: ``write_id=<id>/<partition column>=<day>/``.

Each write creates its own immutable folders. Both levels are ordinary Spark partitions.
Folders and files are identified by their path relative to the table's data folder.
"""

import uuid
from collections.abc import Collection

WRITE_ID = "write_id"

# Spark's folder name for a null partition value.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def new_write_folder() -> str:
    """Generate a unique top-level folder name for a write."""
    return f"{WRITE_ID}=w{uuid.uuid4().hex[-15:]}"


def partition_columns(partition_by: str | None) -> list[str]:
    """Return the partition columns encoded in the folder names."""
    return [WRITE_ID, partition_by] if partition_by else [WRITE_ID]


def parse_partition_values(folder: str) -> dict[str, str | None]:
    """Parse a folder path into a mapping of partition columns to string values."""
    pairs = (segment.split("=") for segment in folder.split("/"))
    return {name: None if value == NULL_PARTITION else value for name, value in pairs}


def folder_sql(partition_by: str | None) -> str:
    """Build a SQL expression for a row's partition folder."""
    segment_template = "'{0}=' || coalesce(cast(`{0}` AS string), '{1}')"
    segments = ", ".join(
        segment_template.format(name, NULL_PARTITION)
        for name in partition_columns(partition_by)
    )
    return f"concat_ws('/', {segments})"


def folder_of(file: str) -> str:
    """Return the file's parent folder."""
    return file.rpartition("/")[0]


def file_sql(partition_by: str | None) -> str:
    """Build a SQL expression for the relative path of a row's data file."""
    return f"substring_index(_metadata.file_path, '/', {-1 - len(partition_columns(partition_by))})"


def exclude_files_sql(partition_by: str | None, files: Collection[str]) -> str:
    """Build a SQL predicate that excludes ``files``. Spark prunes them from its file listing without opening them."""
    return (
        f"{file_sql(partition_by)} NOT IN ({_format_sql_list(files)})"
        if files
        else "true"
    )


def in_folders_sql(partition_by: str | None, folders: Collection[str]) -> str:
    """Build a SQL predicate for the rows in ``folders``. It uses only partition columns, so other folders are pruned.

    The write ID filter is logically redundant, but it is the part that can be pushed down to the metastore.
    """
    if not folders:
        return "false"
    write_ids = {parse_partition_values(folder)[WRITE_ID] for folder in folders}
    return f"{WRITE_ID} IN ({_format_sql_list(write_ids)}) AND {folder_sql(partition_by)} IN ({_format_sql_list(folders)})"


def _format_sql_list(values: Collection[str]) -> str:
    return ", ".join(f"'{value}'" for value in sorted(values))

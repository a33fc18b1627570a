"""File operations using the session's Hadoop file systems, so paths resolve the same way they do in Spark."""

import re
import uuid
from collections.abc import Callable, Iterable
from functools import cache
from typing import NamedTuple

from py4j.java_gateway import JavaClass, JavaObject
from pyspark import SparkContext
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

_GLOB_CHARACTER = re.compile(r"[\\*?\[\]{}]")

# Folders written by this run. ``delete_owned_paths`` may only delete these and their contents.
_own_folders: set[str] = set()


class FileInfo(NamedTuple):
    """File metadata at listing time. A file overwritten at the same path has a different size or modification time."""

    path: str
    size: int
    modified: int


@cache
def _get_hadoop_handles(context: SparkContext) -> tuple[JavaClass, JavaObject]:
    return (
        getattr(context._jvm, "org.apache.hadoop.fs.Path"),
        context._jsc.hadoopConfiguration(),
    )


def _resolve(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    path_class, hadoop_conf = _get_hadoop_handles(spark.sparkContext)
    hadoop_path = path_class(path)
    return hadoop_path.getFileSystem(hadoop_conf), hadoop_path


def _to_file_info(status: JavaObject) -> FileInfo:
    return FileInfo(
        status.getPath().toString(), status.getLen(), status.getModificationTime()
    )


def _is_hidden(name: str) -> bool:
    return name.startswith(("_", "."))


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified ``path``, with a scheme and no trailing slash."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def literal(path: str) -> str:
    """Escape glob characters in ``path`` so that Spark's readers treat it as a literal path."""
    return _GLOB_CHARACTER.sub(r"\\\g<0>", path)


def fixed_prefix(pattern: str) -> str:
    """Return the folder prefix before the first wildcard in a glob pattern, or the whole path if there is none."""
    wildcard = _GLOB_CHARACTER.search(pattern)
    return (
        pattern[: wildcard.start()].rpartition("/")[0]
        if wildcard
        else pattern.rstrip("/")
    )


def base_folder(spark: SparkSession, pattern: str) -> str:
    """Return the deepest folder containing everything that a folder path, file path or glob pattern can match."""
    fs, hadoop_path = _resolve(spark, fixed_prefix(qualify_path(spark, pattern)))
    return (
        hadoop_path.getParent() if fs.isFile(hadoop_path) else hadoop_path
    ).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.exists(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents if they do not exist."""
    fs, hadoop_path = _resolve(spark, path)
    if not fs.mkdirs(hadoop_path):
        raise OSError(f"cannot create {path}")


def make_temporary_folder(spark: SparkSession, parent: str, label: str) -> str:
    """Create a uniquely named folder under ``parent`` that is deleted when the application exits."""
    path = f"{qualify_path(spark, parent)}/{label}-{uuid.uuid4().hex}"
    make_folder(spark, path)
    fs, hadoop_path = _resolve(spark, path)
    fs.deleteOnExit(hadoop_path)
    return path


def remove_temporary_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder created by ``make_temporary_folder`` without waiting for exit. Other paths are ignored."""
    fs, hadoop_path = _resolve(spark, path)
    if fs.cancelDeleteOnExit(hadoop_path):
        fs.delete(hadoop_path, True)


def list_child_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in ``folder``, excluding marker files and other hidden entries."""
    fs, hadoop_path = _resolve(spark, folder)
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if not _is_hidden(name))


def glob_paths(spark: SparkSession, pattern: str) -> list[FileInfo]:
    """List the files and folders that match the glob ``pattern``."""
    fs, hadoop_path = _resolve(spark, pattern)
    return [_to_file_info(status) for status in fs.globStatus(hadoop_path) or ()]


def list_files_df(
    spark: SparkSession, pattern: str, missing_ok: bool = False
) -> DataFrame:
    """Return the ``FileInfo`` fields of each non-hidden file that matches ``pattern`` or is in a matching folder.

    Spark lists the files without opening them and skips empty ones, which may not have been written yet.
    A missing folder is an error unless ``missing_ok`` is set; a folder with no matching files is not.
    """
    pattern = qualify_path(spark, pattern)
    if not (missing_ok or exists(spark, fixed_prefix(pattern))):
        raise FileNotFoundError(f"{fixed_prefix(pattern)} does not exist")
    reader = spark.read.format("binaryFile").options(
        ignoreMissingFiles=True, recursiveFileLookup=True
    )
    folder, _, name = pattern.rpartition("/")
    # Listing one folder takes far fewer requests than looking up each file that a pattern matches.
    is_suffix_glob = folder == fixed_prefix(pattern) and name.startswith("*.")
    try:
        listing = (
            reader.load(folder, pathGlobFilter=name)
            if is_suffix_glob
            else reader.load(pattern)
        )
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        listing = reader.load([])
    # Exclude nested files. The lookup is recursive because a partition-style subfolder would hide its sibling files.
    top_level_files = listing.filter(
        f"regexp_count(path, '/') <= {pattern.count('/') + (not is_suffix_glob)}"
    )
    return top_level_files.selectExpr(
        "path", "length AS size", "unix_millis(modificationTime) AS modified"
    )


def move(spark: SparkSession, source: str, destination: str) -> None:
    """Rename a file within its file system. Nothing is overwritten or deleted."""
    fs, source_path = _resolve(spark, source)
    _, destination_path = _resolve(spark, destination)
    if fs.exists(destination_path):
        raise FileExistsError(destination)
    if not (
        fs.mkdirs(destination_path.getParent())
        and fs.rename(source_path, destination_path)
    ):
        raise OSError(f"cannot move {source} to {destination}")


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file."""
    fs, hadoop_path = _resolve(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return stream.readAllBytes().decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 file. The file must not already exist."""
    write_bytes(spark, path, text.encode())


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small binary file. The file must not already exist."""
    fs, hadoop_path = _resolve(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()


def write_once(spark: SparkSession, folder: str, fill: Callable[[str], None]) -> bool:
    """Publish ``folder`` atomically; return False if another writer created it first.

    ``fill`` writes to a hidden sibling staging folder, which is then renamed. Hadoop moves a folder *into* an existing
    destination, so a writer that loses the race deletes its own staging folder from there.
    """
    fs, final_path = _resolve(spark, folder)
    if fs.exists(final_path):
        return False
    name = f"_staged-{uuid.uuid4().hex}"
    _, staging_path = _resolve(spark, f"{final_path.getParent().toString()}/{name}")
    _, nested_path = _resolve(spark, f"{folder}/{name}")
    fill(staging_path.toString())
    renamed = fs.rename(staging_path, final_path)
    if renamed and not fs.exists(nested_path):
        return True
    if not fs.exists(final_path):
        raise OSError(f"cannot publish {folder}")
    fs.delete(nested_path if renamed else staging_path, True)
    return False


def mark_as_owned(folder: str) -> None:
    """Record that this run wrote ``folder`` and all of its contents."""
    _own_folders.add(folder)


def delete_owned_paths(spark: SparkSession, paths: Iterable[str]) -> list[str]:
    """Delete the given paths that this run wrote, and return those that remain for their owner to delete."""
    remaining_paths = []
    for path in sorted(paths):
        fs, hadoop_path = _resolve(spark, path)
        segments = hadoop_path.toString().split("/")
        if any(
            "/".join(segments[:depth]) in _own_folders
            for depth in range(len(segments), 0, -1)
        ):
            fs.delete(hadoop_path, True)
        if fs.exists(hadoop_path):
            remaining_paths.append(path)
    return remaining_paths

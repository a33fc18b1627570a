"""Archives ingested files from the landing directory."""

import posixpath
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress
from itertools import count

from pyspark.sql import SparkSession

from quayside.storage import files
from quayside.storage.files import FileInfo

# A move is a storage request that transfers no data through the driver, so many can run concurrently.
PARALLEL_MOVES = 64


def default_archive_path(landing_path: str) -> str | None:
    """Return the path with its last ``raw`` segment replaced by ``archive``, or None if it has no such segment."""
    prefix, separator, suffix = f"{landing_path}/".rpartition("/raw/")
    return f"{prefix}/archive/{suffix}".rstrip("/") if separator else None


def archive_files(
    spark: SparkSession,
    loaded_files: Sequence[FileInfo],
    landing_path: str,
    archive_path: str,
) -> None:
    """Move only ``loaded_files`` from ``landing_path`` to ``archive_path``, preserving their relative paths.

    Both directories must be on the same file system. A file overwritten since it was listed is left for the next run.
    Name collisions get a numeric suffix, so previously archived files are never overwritten.
    """

    def archive_file(file: FileInfo) -> None:
        if files.glob_paths(spark, files.literal(file.path)) == [file]:
            _move_to_unique_path(
                spark, file.path, archive_path + file.path.removeprefix(landing_path)
            )

    with ThreadPoolExecutor(PARALLEL_MOVES) as pool:
        futures = [pool.submit(archive_file, file) for file in loaded_files]
    for future in futures:
        future.result()


def _move_to_unique_path(
    spark: SparkSession, source_path: str, target_path: str
) -> None:
    stem, extension = posixpath.splitext(target_path)
    for attempt in count():
        with suppress(FileExistsError):
            files.move(
                spark,
                source_path,
                f"{stem}.{attempt}{extension}" if attempt else target_path,
            )
            return

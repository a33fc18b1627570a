"""Streaming binary file I/O between Spark tasks and shared storage, on any file system that Arrow supports."""

import uuid
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem, FileType
from pyspark.sql import DataFrame

from quayside.llm.tasks import (
    iter_rows,
    map_partitions,
    materialize_with_shuffle_cleanup,
)
from quayside.storage.scratch import release

_BUFFER_BYTES = 2**20


def open_file(path: str) -> pa.NativeFile:
    """Open a file for random-access reads. ``path`` must include a scheme and must not be URL-encoded."""
    fs, fs_path = _locate(path)
    return fs.open_input_file(fs_path)


def create_staging_file(folder: str, suffix: str) -> tuple[str, pa.NativeFile]:
    """Create a staging file in ``folder``. Return its final path after ``commit_files`` and an output stream."""
    path = f"{folder}/part-{uuid.uuid4().hex}{suffix}"
    fs, fs_path = _locate(path)
    return path, fs.open_output_stream(
        _get_staging_path(fs_path), compression=None, buffer_size=_BUFFER_BYTES
    )


def commit_files(write_results: DataFrame) -> DataFrame:
    """Run the tasks that write staging files and report their ``path`` and ``size``, then commit only those files.

    Spark keeps the output of one attempt per task, so files from failed or redundant speculative attempts stay hidden.
    """
    staged = materialize_with_shuffle_cleanup(write_results)
    committed = materialize_with_shuffle_cleanup(
        map_partitions(
            staged,
            lambda batches: [list(_rename_staged_files(iter_rows(batches)))],
            "path string, size long",
        )
    )
    release(staged)
    return committed


def _rename_staged_files(rows: Iterator[dict]) -> Iterator[dict]:
    for row in rows:
        fs, fs_path = _locate(row["path"])
        if fs.get_file_info(fs_path).type == FileType.NotFound:
            fs.move(_get_staging_path(fs_path), fs_path)
        yield row


def _locate(path: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(quote(path, safe="/:@"))


def _get_staging_path(path: str) -> str:
    folder, _, name = path.rpartition("/")
    return f"{folder}/_{name}"

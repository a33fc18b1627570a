"""Column expressions for object storage paths. Paths are never decoded, trimmed or case-normalised."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    lit,
    regexp_extract,
    regexp_replace,
    substr,
    substring_index,
    when,
)

from quayside.functions.conversions import to_text


def bucket_of(path: Column) -> Column:
    """Extract the bucket name between the first ``://`` and the next slash, or null if there is none."""
    return to_text(regexp_extract(path, "://([^/]*)", 1))


def file_name_of(path: Column) -> Column:
    """Extract the file name after the last slash, or null if it is empty."""
    return to_text(substring_index(path, "/", -1))


def is_raw_file_path(path: Column, dataset_name: str) -> Column:
    """Return whether ``path`` ends in ``/raw/<dataset_name>/<file>.csv``."""
    return path.endswith(".csv") & path.endswith(
        concat(lit(f"/raw/{dataset_name}/"), substring_index(path, "/", -1))
    )


def get_dataset_from_path(path: Column, dataset_names: Iterable[str]) -> Column:
    """Return the dataset in ``dataset_names`` that a raw file path belongs to, or null if none matches."""
    return coalesce(
        *[when(is_raw_file_path(path, name), name) for name in dataset_names]
    )


def replace_path_root(path: Column, old_root: str, new_root: str) -> Column:
    """Replace the ``old_root`` prefix with ``new_root``. Paths outside ``old_root`` are unchanged."""
    new_path = concat(lit(new_root), substr(path, lit(len(old_root) + 1)))
    return when(path.startswith(f"{old_root}/"), new_path).otherwise(path)


def to_archive_path(path: Column) -> Column:
    """Return the archive path of a raw file."""
    return regexp_replace(path, r"/raw/([^/]*/[^/]*)\z", "/archive/$1")

"""Registers tables in the catalog so that analysts can query them in SQL.

Each table is exposed as a view over an external Parquet table containing every partition ever published. The view
selects one version's files, so switching versions is a single catalog update and date filters still prune partitions.
"""

import hashlib
from collections.abc import Callable

from pyspark.sql import SparkSession

from quayside.sinks import layout
from quayside.sinks.versions import Version

# External table property that records the last version whose partitions were registered.
_REGISTERED_VERSION_PROPERTY = "quayside.registered_version"


def _quote_identifier(identifier: str) -> str:
    return "`" + identifier.replace("`", "``") + "`"


def _text(value: str | None) -> str:
    return (
        "NULL"
        if value is None
        else "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    )


def _partition_clause(location: str, folder: str) -> str:
    partition_spec = ", ".join(
        f"{_quote_identifier(name)} = {_text(value)}"
        for name, value in layout.parse_partition_values(folder).items()
    )
    return f"PARTITION ({partition_spec}) LOCATION {_text(f'{location}/{folder}')}"


def point_name(
    spark: SparkSession,
    name: str,
    location: str,
    version: Version,
    earlier: Callable[[int], Version],
) -> None:
    """Point the view ``<database>.<table>`` at ``version`` of the data under ``location``. Idempotent.

    ``earlier`` looks up a version by number, so that only partitions added since the last registration are sent.
    """
    schema = version.schema
    partition_by = version.partition_by
    database, table = name.split(".")
    # Each evolved schema gets its own external table, so running queries are unaffected.
    digest = hashlib.sha256(f"{location} {schema.json()}".encode()).hexdigest()[:12]
    view, external_table = (
        f"{_quote_identifier(database)}.{_quote_identifier(identifier)}"
        for identifier in (table, f"{table}_files_{digest}")
    )
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(database)}")
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {external_table} ({schema.toDDL()}, {layout.WRITE_ID} string) USING parquet "
        f"PARTITIONED BY ({', '.join(map(_quote_identifier, layout.partition_columns(partition_by)))}) LOCATION {_text(location)}"
    )
    registered_version = dict(
        spark.sql(f"SHOW TBLPROPERTIES {external_table}").collect()
    ).get(_REGISTERED_VERSION_PROPERTY, "0")
    if new_folders := set(version.folders) - set(
        earlier(min(int(registered_version), version.number - 1)).folders
    ):
        partitions = " ".join(
            _partition_clause(location, folder) for folder in new_folders
        )
        spark.sql(f"ALTER TABLE {external_table} ADD IF NOT EXISTS {partitions}")
        spark.sql(
            f"ALTER TABLE {external_table} SET TBLPROPERTIES ('{_REGISTERED_VERSION_PROPERTY}' = '{version.number}')"
        )
    partition_filter = layout.in_folders_sql(partition_by, version.folders)
    version_filter = f"{partition_filter} AND {layout.exclude_files_sql(partition_by, version.retired)}"
    statement = (
        "ALTER VIEW" if spark.catalog.tableExists(view) else "CREATE OR REPLACE VIEW"
    )
    spark.sql(
        f"{statement} {view} AS SELECT {', '.join(map(_quote_identifier, schema.names))} FROM {external_table} WHERE {version_filter}"
    )

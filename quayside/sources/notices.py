"""Object store event notifications, the rule for which ones trigger a load, and path mapping for their files."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit

from quayside.datasets import Dataset
from quayside.functions.paths import replace_path_root
from quayside.storage import files

NOTICE_SCHEMA = (
    "event_id bigint, event_time timestamp, event_source string, detail_type string, "
    "detail struct<bucket: struct<name: string>, object: struct<key: string, size: bigint>>"
)

# The event source and detail type that identify an object-created notification.
STORE_SOURCE = "aws.s3"
OBJECT_CREATED = "Object Created"


def get_created_objects(notifications: DataFrame) -> DataFrame:
    """Return one row per object-created event, with its ``bucket``, ``key``, ``size`` and path (``source_file``)."""
    bucket = col("detail.bucket.name")
    key = col("detail.object.key")
    is_creation = (col("event_source") == STORE_SOURCE) & (
        col("detail_type") == OBJECT_CREATED
    )
    return notifications.filter(
        is_creation & bucket.isNotNull() & key.isNotNull()
    ).select(
        "event_id",
        "event_time",
        bucket.alias("bucket"),
        key.alias("key"),
        col("detail.object.size").alias("size"),
        concat(lit("s3://"), bucket, lit("/"), key).alias("source_file"),
    )


@dataclass(frozen=True)
class TriggerRule:
    """Triggers a load for new objects in ``bucket`` whose key starts with ``prefix``."""

    bucket: str
    prefix: str = "raw/"

    def matches(self, notifications: DataFrame) -> DataFrame:
        """Return the rows from ``get_created_objects`` that match this rule."""
        return get_created_objects(notifications).filter(
            (col("bucket") == self.bucket) & col("key").startswith(self.prefix)
        )


# The shop's landing bucket.
SHOP_TRIGGER = TriggerRule(bucket="example-shop-lake")


FileLocator = Callable[[Column, Dataset], Column]
"""Maps the notification path of a dataset's file to the path Spark reads it from."""


class AnnouncedFiles:
    """Maps paths for a bucket that Spark accesses at ``root``, such as ``s3a://<bucket>`` or a mounted folder."""

    def __init__(self, spark: SparkSession, bucket: str, root: str):
        self._announced_root = f"s3://{bucket}"
        self._root = files.qualify_path(spark, root).rstrip("/")

    def locate(self, notification_path: Column, _: Dataset) -> Column:
        """Convert a notification path to the path Spark reads. Implements ``FileLocator`` for this bucket."""
        return replace_path_root(notification_path, self._announced_root, self._root)

    def announced_path(self, path: Column) -> Column:
        """Convert a path read by Spark to the path used in notifications."""
        return replace_path_root(path, self._root, self._announced_root)

"""An append-only log of immutable, numbered JSON records stored in a folder."""

import json
from bisect import bisect_left
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from quayside.storage import files

Record = dict[str, Any]


class RecordLog:
    """A log of records numbered consecutively from 1. If two writers race for a number, exactly one succeeds."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder

    def _path(self, number: int) -> str:
        return f"{self._folder}/number={number}"

    def _is_free(self, number: int) -> bool:
        return not files.exists(self._spark, self._path(number))

    def last_number(self) -> int:
        """Return the highest record number, or 0 if empty. Uses binary search to avoid listing a long log."""
        upper_bound = 1
        while not self._is_free(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=self._is_free
            )
            - 1
        )

    def get(self, number: int) -> Record:
        """Return the record with the given number."""
        if self._is_free(number):
            raise LookupError(f"{self._folder} has no record {number}")
        return json.loads(
            files.read_text(self._spark, f"{self._path(number)}/record.json")
        )

    def put(self, number: int, record: Record) -> bool:
        """Store ``record`` under ``number``; return False if the number is taken."""
        text = json.dumps(record, default=str)
        return files.write_once(
            self._spark,
            self._path(number),
            lambda folder: files.write_text(self._spark, f"{folder}/record.json", text),
        )

    def append(self, record: Record) -> int:
        """Store ``record`` under the next available number and return that number."""
        number = self.last_number() + 1
        while not self.put(number, record):
            number += 1
        return number

    def read(self, schema: str) -> DataFrame:
        """Read all records as a DataFrame with the columns in ``schema``, followed by ``number``."""
        paths = [] if self._is_free(1) else [files.literal(self._folder)]
        return self._spark.read.schema(f"{schema}, number int").json(paths)

"""Stage stored deliveries in the shop's export format: one gzipped CSV file per dataset and source file."""

from functools import partial
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    broadcast,
    col,
    concat,
    format_string,
    lit,
    regexp_replace,
    row_number,
    sha2,
    split_part,
    when,
)

from quayside.datasets import BATCH, SHOP_DATASETS, SHOP_NAMES, Dataset
from quayside.functions.paths import file_name_of
from quayside.operators.joins import skew_join, union_all
from quayside.replay.outbox import GZIPPED_CSV, GZIPPED_ENDING
from quayside.replay.sandbox import Sandbox
from quayside.session import overridden, run_concurrently
from quayside.storage import files
from quayside.storage.scratch import materialize

# Each task writes whole files, so sorting its rows by file would spill on large files. Use concurrent writers instead.
_UNSORTED_WRITES = {"spark.sql.maxConcurrentOutputFileWriters": "64"}


class StagedExports:
    """Export files for the shop's three datasets, staged for landing in a sandbox.

    An original path may be invalid or unsafe here, so each file is named by a hash of that path. Plain files are named
    by the path's sort rank instead, because the file name is the only tiebreaker between rows from different files.

    Args:
        plain: whether files contain only the dataset's fields, and so must land batch by batch. Otherwise each row ends
            with its original path and batch number, as ``read_relayed`` expects, and all files belong to batch 0.
    """

    def __init__(self, lake: Sandbox, plain: bool):
        self._lake = lake
        source_files = union_all(
            lake.raw(name).select(lit(name).alias("dataset"), "source_file")
            for name in SHOP_NAMES
        )
        rank = row_number().over(Window.partitionBy("dataset").orderBy("source_file"))
        name = (
            format_string(f"%010d{GZIPPED_ENDING}", rank)
            if plain
            else _hashed_file_name(col("source_file"))
        )
        self._origins = materialize(source_files.distinct().withColumn("name", name))
        with overridden(lake.spark, _UNSORTED_WRITES):
            moves = run_concurrently(
                lake.spark,
                *[partial(self._write, dataset, plain) for dataset in SHOP_DATASETS],
            )
        self._moves = [move for dataset_moves in moves for move in dataset_moves]

    def batches(self) -> list[int]:
        """Return the batch numbers in ascending order."""
        return sorted({batch for batch, _, _ in self._moves})

    def land(self, batch_no: int = 0) -> None:
        """Move a batch's files into the landing directories."""
        for batch, staging_path, landing_path in self._moves:
            if batch == batch_no:
                files.move(self._lake.spark, staging_path, landing_path)

    def locate(self, source_file: Column, dataset: Dataset) -> Column:
        """Return the landing path of a dataset's file, given its original path."""
        return concat(
            lit(f"{self._lake.root}/raw/{dataset.name}/"),
            _hashed_file_name(source_file),
        )

    def with_original_paths(self, df: DataFrame, path_col: str) -> DataFrame:
        """Replace the sandbox paths in ``path_col`` with the original paths, matching on ``dataset`` and file name."""
        with_file_name = df.withColumn("name", file_name_of(col(path_col))).drop(
            path_col
        )
        path_lookup = broadcast(
            self._origins.withColumnRenamed("source_file", path_col)
        )
        return skew_join(with_file_name, path_lookup, ["dataset", "name"]).select(
            *df.columns
        )

    def whereabouts(self) -> DataFrame:
        """Return the ``final_path`` for each ``dataset`` and ``source_file``, based on the file's current location."""
        listing = files.list_files_df(
            self._lake.spark, f"{files.literal(self._lake.root)}/{{raw,archive}}/*"
        )
        get_segment = partial(split_part, "path", lit("/"))
        locations = listing.select(
            *[get_segment(lit(index)) for index in (-3, -2, -1)]
        ).toDF("folder", "dataset", "name")
        archive_path = regexp_replace("source_file", r"(?s)\A(.*?)/raw/", "$1/archive/")
        final_path = (
            when(col("folder") == "archive", archive_path)
            .otherwise(col("source_file"))
            .alias("final_path")
        )
        return self._origins.join(locations, ["dataset", "name"]).select(
            "dataset", "source_file", final_path
        )

    def _write(self, dataset: Dataset, plain: bool) -> list[tuple[int, str, str]]:
        """Write the dataset's files and return each file's batch number, staging path and landing path."""
        spark = self._lake.spark
        outbox = self._lake.outbox(dataset.name)
        # Safe to broadcast: the file names pass through the driver anyway when the files are moved.
        file_names = broadcast(self._origins.filter(col("dataset") == dataset.name))
        export_df = skew_join(
            self._lake.raw(dataset.name), file_names, "source_file"
        ).select(
            *(dataset.fields if plain else dataset.delivery_schema.names),
            (col(BATCH) if plain else lit(0)).alias("part"),
            "name",
        )
        export_df.repartition("part", "name").write.partitionBy("part", "name").options(
            **GZIPPED_CSV
        ).csv(outbox.folder)
        files.make_folder(spark, outbox.landing)
        moves = []
        for path in map(
            unquote, spark.read.text(files.literal(outbox.folder)).inputFiles()
        ):
            part, name = (
                segment.partition("=")[2] for segment in path.split("/")[-3:-1]
            )
            moves.append((int(part), path, f"{outbox.landing}/{name}"))
        return moves


def _hashed_file_name(source_file: Column) -> Column:
    return concat(sha2(source_file, 224), lit(GZIPPED_ENDING))

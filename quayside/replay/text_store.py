"""Write stored text lines to files so that the ingestion job can list, read and archive them."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, expr, lit, sha2, substring_index, when

from quayside.datasets import SHOP_NAMES, Dataset
from quayside.functions.paths import to_archive_path, get_dataset_from_path
from quayside.operators import records
from quayside.operators.joins import skew_join, union_all
from quayside.operators.sequences import CHUNK_LENGTH
from quayside.session import keeping_order
from quayside.sources.deliveries import as_deliveries
from quayside.sources.lines import read_lines
from quayside.storage import files
from quayside.storage.scratch import materialize


class TextStore:
    """A directory that stores each source file in ``lines`` under ``raw/dataset=<name>/file=<digest>/``.

    Large files are written as multiple part files by separate tasks. Hadoop strips a byte order mark at the start of a
    part file, so each must start with either the header or an empty padding line. The digest replaces the file's
    original path, which may be invalid or unsafe here.
    """

    def __init__(self, lines: DataFrame, root: str, chunk_length: int = CHUNK_LENGTH):
        self._spark, self._root = lines.sparkSession, root
        partition_cols = {
            "dataset": get_dataset_from_path(col("source_file"), SHOP_NAMES),
            "file": sha2("source_file", 224),
        }
        chunked_df = lines.withColumn("chunk", expr(f"line_no DIV {chunk_length}"))
        chunks = materialize(chunked_df.select("source_file", "chunk").distinct())
        self._origins = (
            chunks.select("source_file").distinct().withColumns(partition_cols)
        )

        first_chunk = F.min("chunk").over(Window.partitionBy("source_file"))
        later_chunks = chunks.withColumn("first", first_chunk).filter("chunk > first")
        padded_df = union_all(
            [
                chunked_df,
                later_chunks.select("source_file", "chunk", lit("").alias("line_text")),
            ]
        )
        partitioned_df = padded_df.repartitionByRange(
            "source_file", "chunk"
        ).withColumns(partition_cols)
        sorted_df = partitioned_df.sortWithinPartitions(
            *partition_cols, "chunk", "line_no"
        ).select(*partition_cols, "line_text")
        with keeping_order(sorted_df) as output_df:
            output_df.write.partitionBy(*partition_cols).text(f"{root}/raw")
        for name in SHOP_NAMES:
            files.make_folder(self._spark, f"{root}/raw/dataset={name}")

    def pattern(self, dataset_name: str) -> str:
        """Return the source path glob that matches a dataset's files."""
        return f"{self._root}/raw/dataset={dataset_name}/*"

    def read(
        self, spark: SparkSession, paths: Sequence[str], dataset: Dataset, batch_no: int
    ) -> DataFrame:
        """Read files with strict quoting and tag each row with its original source path. Implements ``Reader``."""
        lines = read_lines(spark, paths, "\n", in_parts=True).withColumn(
            "file", _extract_digest(col("source_file"))
        )
        with_original_path = skew_join(lines.drop("source_file"), self._origins, "file")
        return as_deliveries(
            records.parse_lines_after(with_original_path, header_no=1),
            dataset,
            batch_no,
        )

    def whereabouts(self) -> DataFrame:
        """Return each ``source_file`` with its ``dataset`` and ``final_path``, based on the file's current location."""
        listing = (
            self._spark.read.format("binaryFile")
            .option("recursiveFileLookup", True)
            .load(self._root)
        )
        is_archived = col("path").rlike(r"/archive/dataset=[^/]*/file=[^/]*/[^/]*\z")
        archive_status = listing.groupBy(
            _extract_digest(col("path")).alias("file")
        ).agg(bool_and(is_archived).alias("moved"))
        final_path = when(col("moved"), to_archive_path(col("source_file"))).otherwise(
            col("source_file")
        )
        return self._origins.join(archive_status, "file").select(
            "source_file", "dataset", final_path.alias("final_path")
        )


def _extract_digest(path: Column) -> Column:
    return substring_index(substring_index(path, "/file=", -1), "/", 1)

"""Stage stored rows as files before moving them to a landing directory."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from quayside.sources.deliveries import LOSSLESS_CSV
from quayside.storage import files

MIN_ROWS_PER_FILE = 16_000
MAX_ROWS_PER_FILE = 2_000_000

# Spark detects gzip from the file extension. Compressed files are about a seventh of their uncompressed size.
GZIPPED_CSV = {**LOSSLESS_CSV, "compression": "gzip", "zlib.compress.level": "FOUR"}
GZIPPED_ENDING = ".csv.gz"


def build_relay_writer(deliveries: DataFrame) -> DataFrameWriter:
    """Build a CSV writer for ``read_relayed``. Gzip is not splittable, so files are sized to give each core a few."""
    target_rows = deliveries.count() // (
        3 * deliveries.sparkSession.sparkContext.defaultParallelism
    )
    rows_per_file = min(max(target_rows, MIN_ROWS_PER_FILE), MAX_ROWS_PER_FILE)
    return deliveries.write.format("csv").options(
        **GZIPPED_CSV, maxRecordsPerFile=rows_per_file
    )


@dataclass(frozen=True)
class Outbox:
    """A staging area that holds files in numbered partitions under ``folder`` until they are moved to ``landing``."""

    spark: SparkSession
    folder: str
    landing: str

    def fill(self, writer: DataFrameWriter) -> None:
        """Write the files partitioned by the ``part`` column, and create the empty landing directory."""
        writer.partitionBy("part").save(self.folder)
        files.make_folder(self.spark, self.landing)

    def parts(self) -> list[int]:
        """Return the partition numbers in ascending order."""
        return sorted(
            int(name.removeprefix("part="))
            for name in files.list_child_names(self.spark, self.folder)
        )

    def path_of(self, part: int) -> str:
        """Return a partition's staging directory."""
        return f"{self.folder}/part={part}"

    def land(self, part: int) -> None:
        """Move a partition's files, if any, into the landing directory."""
        if part in self.parts():
            for name in files.list_child_names(self.spark, self.path_of(part)):
                files.move(
                    self.spark,
                    f"{self.path_of(part)}/{name}",
                    f"{self.landing}/{part}-{name}",
                )

"""Replay stored deliveries and storage notifications as streams."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64
from pyspark.sql.streaming import DataStreamWriter

from quayside.datasets import get_dataset
from quayside.replay.outbox import Outbox
from quayside.replay.sandbox import Sandbox
from quayside.session import create_stateful_session
from quayside.sources.deliveries import stream_relayed
from quayside.sources.notices import NOTICE_SCHEMA
from quayside.streaming.increments import drain


class StreamReplay:
    """Replays input to one streaming job in a sandbox, in several increments and in no particular order.

    Args:
        stateful: whether the job keeps state in Spark, and so needs a session from ``create_stateful_session``.
    """

    def __init__(self, lake: Sandbox, increments: int = 3, stateful: bool = False):
        self._lake = lake
        self._increments = increments
        self._spark = create_stateful_session(lake.spark) if stateful else lake.spark
        self._outboxes: list[Outbox] = []

    def deliveries(self, dataset_type: str) -> DataFrame:
        """Stage the dataset's CSV files and return a stream that reads them as they land."""
        outbox = self._lake.hold(dataset_type, self._increment_of("source_file"))
        self._outboxes.append(outbox)
        return stream_relayed(self._spark, outbox.landing, get_dataset(dataset_type))

    def notices(self) -> DataFrame:
        """Stage the storage notifications and return a stream that reads them as they land."""
        outbox = self._lake.outbox("notices")
        events_df = self._lake.stored("landing_events")
        outbox.fill(
            events_df.withColumn("part", self._increment_of("event_id")).write.format(
                "parquet"
            )
        )
        self._outboxes.append(outbox)
        return self._spark.readStream.schema(NOTICE_SCHEMA).parquet(outbox.landing)

    def play(
        self,
        build_writer: Callable[[str], DataStreamWriter],
        run_query: Callable[[DataStreamWriter], None] = drain,
    ) -> None:
        """Land each increment in turn, then call ``run_query`` to run the query from its checkpoint until it stops."""
        writer = build_writer(f"{self._lake.root}/checkpoint")
        for increment in range(self._increments):
            for outbox in self._outboxes:
                outbox.land(increment)
            run_query(writer)

    def _increment_of(self, key_col: str) -> Column:
        """Assign each row to an increment by hashing ``key_col``."""
        return pmod(xxhash64(key_col), lit(self._increments))

"""Replay of historical deliveries into an inbox, to backfill a streaming job or test restart recovery."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import date_format

from quayside.filesystem import FileSystem
from quayside.scratch import scratch_folder
from quayside.sources.archive import restore_files
from quayside.spec import FeedSpec


class Replay:
    """Copies of deliveries staged by date in scratch directories, ready to be moved to ``inbox``."""

    def __init__(self, spark: SparkSession):
        self._waiting = scratch_folder(spark, "replay")
        self.inbox = scratch_folder(spark, "inbox")
        self._files = FileSystem(spark, self.inbox)
        self._files.make_folder(self.inbox)

    @classmethod
    def of_records(cls, records: DataFrame) -> Replay:
        replay = cls(records.sparkSession)
        dated_df = records.withColumn("day", date_format("batch_date", "yyyyMMdd"))
        dated_df.write.partitionBy("day").parquet(replay._waiting)
        return replay

    @classmethod
    def of_archive(cls, archive: DataFrame, feeds: Sequence[FeedSpec]) -> Replay:
        replay = cls(archive.sparkSession)
        restore_files(archive, feeds, replay._waiting)
        return replay

    def deliver(self, fraction: float = 1.0) -> None:
        """Move the given fraction of the pending date directories to the inbox, earliest first."""
        pending_dirs = self._files.names(self._waiting)
        for name in pending_dirs[: math.ceil(fraction * len(pending_dirs))]:
            self._files.publish(
                f"{self._waiting}/{name}", f"{self.inbox}/{name.removeprefix('day=')}"
            )


def deliver_in_batches(
    replays: Sequence[Replay], num_batches: int = 2
) -> Iterator[int]:
    """Deliver all staged dates in roughly equal batches, yielding the batch index after each."""
    for batch_index in range(num_batches):
        for replay in replays:
            replay.deliver(1 / (num_batches - batch_index))
        yield batch_index

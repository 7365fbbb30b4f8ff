"""Base class and shared helpers for change feed jobs.

Messages can be duplicated, out of order or arbitrarily late. A watermark would drop late messages,
and without one Spark's state store could never evict a key. The jobs therefore persist their state
in tables, and each micro-batch reads only the relevant id or date range. A batch's writes are
committed atomically under its batch id, so replaying it after a restart is idempotent.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ledgersift import storage
from ledgersift.schema import FEED, to_ddl
from ledgersift.sources.incremental import AppendTable, JobTableStore

# Maximum input size per micro-batch when processing a backlog.
_BATCH_BYTES = 64 << 30


def read_feed(
    spark: SparkSession, location: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read the change feed as a stream from a Parquet folder or a single Parquet file."""
    if not storage.exists(spark, location):
        raise FileNotFoundError(f"there is no feed at {location}")
    reader = spark.readStream.schema(FEED.ddl)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    else:
        reader = reader.option("maxBytesPerTrigger", _BATCH_BYTES)
    # The file source requires a plain path to be a folder; a glob can match a file or a folder.
    parent, _, name = location.rstrip("/").rpartition("/")
    return reader.parquet(f"{parent or '.'}/{{{name}}}")


def follow(
    stream: DataFrame,
    tables: JobTableStore,
    batch_fn: Callable[[DataFrame], None],
    **trigger: str | bool,
) -> StreamingQuery:
    """Run ``batch_fn`` on each uncommitted micro-batch, resuming from the last checkpoint."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if tables.is_due(batch_id):
            with tables.together(batch_id):
                batch_fn(batch_df)

    writer = stream.writeStream.foreachBatch(process_batch)
    writer = writer.option("checkpointLocation", f"{tables.root}/progress")
    return (writer.trigger(**trigger) if trigger else writer).start()


def filter_new_messages(messages: DataFrame, table: AppendTable) -> DataFrame:
    """Deduplicate messages by id and drop those already in the table."""
    existing = table.read(messages.select("message_id"))
    return messages.dropDuplicates(["message_id"]).join(
        existing, "message_id", "left_anti"
    )


class MessageLog(AppendTable):
    """Log of processed messages, used to deduplicate redeliveries however late they arrive.

    Stores the given feed ``columns`` plus the derived columns declared in ``derived_types``.
    """

    def __init__(
        self, tables: JobTableStore, *columns: str, **derived_types: str
    ) -> None:
        feed_types = {name: FEED.types[name] for name in ("message_id", *columns)}
        super().__init__(tables, "journal", to_ddl(feed_types | derived_types))

    def admit(self, messages: DataFrame) -> DataFrame:
        """Append and return the messages not seen in any earlier batch."""
        return self.append(filter_new_messages(messages, self))


class FeedJob(ABC):
    """Base class for change feed consumers. Tables and checkpoints are stored under ``root``."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.tables = JobTableStore(spark, root)

    @abstractmethod
    def apply(self, messages: DataFrame) -> None:
        """Apply one micro-batch to the job's tables."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the job's current result."""

    def start(self, feed: DataFrame, **trigger: str | bool) -> StreamingQuery:
        """Consume the feed from the last checkpoint, using the given Spark ``trigger`` options."""
        return follow(feed, self.tables, self.apply, **trigger)

    def catch_up(self, feed: DataFrame) -> DataFrame:
        """Process all available messages, then stop and return the result."""
        self.start(feed, availableNow=True).awaitTermination()
        return self.read()

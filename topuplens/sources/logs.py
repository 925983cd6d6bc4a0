"""Streaming log sources that resume from a consumer group's stored offsets.

Every source produces the ``TOPIC_LOG`` schema, so the jobs run unchanged on any of them.
"""

from __future__ import annotations

import json
from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from topuplens.operators.offsets import POSITIONS_SCHEMA, unread
from topuplens.sources.tables import TOPIC_LOG, stream_files
from topuplens.workspace import create_empty_df

BATCH_SECONDS = 2
RECORDS_PER_SECOND_AND_PARTITION = 1000


class LogSource(ABC):
    """A source that streams the log records of ``topics`` in micro-batches.

    ``in_offset_order`` is true if a partition's offsets never decrease across batches.
    """

    topics: Sequence[str]
    in_offset_order: bool

    @property
    @abstractmethod
    def address(self) -> str:
        """The source identifier. A checkpoint is only resumed if the address matches."""

    @abstractmethod
    def open(self, positions: DataFrame) -> DataFrame:
        """Stream records at or after ``positions``. Partitions with no offset are read in full."""

    def open_all(self, spark: SparkSession) -> DataFrame:
        """Stream from the earliest records, for jobs that don't track their own offsets."""
        return self.open(create_empty_df(spark, POSITIONS_SCHEMA))


@dataclass
class FileLog(LogSource):
    """A source that reads Parquet log files as they arrive. Reads all topics by default."""

    path: str
    files_per_batch: int | None = None
    topics: Sequence[str] = ()
    in_offset_order: bool = False

    @property
    def address(self) -> str:
        return "#".join([self.path, *sorted(self.topics)])

    def open(self, positions: DataFrame) -> DataFrame:
        spark = positions.sparkSession
        records = stream_files(spark, self.path, TOPIC_LOG.schema, self.files_per_batch)
        return unread(self._of_topics(records), positions)

    def records(self, spark: SparkSession) -> DataFrame:
        """Read the currently available records as a batch DataFrame."""
        return self._of_topics(spark.read.schema(TOPIC_LOG.schema).parquet(self.path))

    def _of_topics(self, records: DataFrame) -> DataFrame:
        return (
            records.filter(col("topic").isin(*self.topics)) if self.topics else records
        )


@dataclass
class KafkaLog(LogSource):
    """A Kafka source using the ``spark-sql-kafka`` connector, which discovers topic partitions.

    When resuming from stored offsets, Spark requires a starting offset for every partition. A
    topic's partition count is inferred from its highest stored partition ID unless it is set in
    ``partitions``. ``offsets_per_batch`` caps the total batch size, which Spark splits across
    partitions in proportion to their backlog.
    """

    servers: str
    topics: Sequence[str] = ()
    partitions: Mapping[str, int] = field(default_factory=dict)
    offsets_per_batch: int | None = None
    extra_options: Mapping[str, str] = field(default_factory=dict)

    in_offset_order = True
    EARLIEST = -2

    @property
    def address(self) -> str:
        return f"kafka://{self.servers}/{','.join(sorted(self.topics))}"

    def open(self, positions: DataFrame) -> DataFrame:
        reader = positions.sparkSession.readStream.format("kafka")
        return self.as_log(reader.options(**self.options(positions)).load())

    def options(self, positions: DataFrame) -> dict[str, str]:
        """Build the connector options. The connector never commits offsets; the jobs do."""
        options = {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": ",".join(self.topics),
            "startingOffsets": self._starting_offsets(positions),
            # Allow a skewed partition to be split across tasks.
            "minPartitions": str(
                positions.sparkSession.sparkContext.defaultParallelism
            ),
        }
        if self.offsets_per_batch:
            options["maxOffsetsPerTrigger"] = str(self.offsets_per_batch)
        return {**options, **self.extra_options}

    def _starting_offsets(self, positions: DataFrame) -> str:
        stored_offsets = {topic: {} for topic in self.topics}
        for row in positions.filter(col("topic").isin(*self.topics)).collect():
            stored_offsets[row.topic][row.partition_id] = row.next_offset
        if not any(stored_offsets.values()):
            return "earliest"
        starting_offsets = {}
        for topic, offsets in stored_offsets.items():
            num_partitions = self.partitions.get(topic, max(offsets, default=-1) + 1)
            if not num_partitions:
                raise ValueError(
                    f"other topics have offsets, so give the partitions of {topic}"
                )
            starting_offsets[topic] = {
                partition: offsets.get(partition, self.EARLIEST)
                for partition in range(num_partitions)
            }
        return json.dumps(starting_offsets)

    @staticmethod
    def as_log(kafka_df: DataFrame) -> DataFrame:
        """Convert Kafka connector rows to the ``TOPIC_LOG`` schema."""
        return kafka_df.select(
            "topic",
            col("partition").cast("bigint").alias("partition_id"),
            col("offset").alias("msg_offset"),
            col("timestamp").alias("broker_time"),
            col("key").cast("string").alias("msg_key"),
            col("value").cast("string").alias("msg_value"),
        )

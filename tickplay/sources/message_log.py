"""Message log between the tick producer and its consumers, backed by Kafka or a folder.

Both backends are read as a stream of `schemas.MESSAGE_SCHEMA` rows. Log order is defined by
(logged_at, partition_id, msg_offset).
"""

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickplay.folders import DATA_FILES_ONLY_CONF, Folder
from tickplay.operators.shaping import create_empty_df
from tickplay.sources.schemas import MESSAGE_SCHEMA, TEXT, build_schema
from tickplay.sources.tables import read_parquet, stream_parquet

# Producer settings: send immediately, wait for all replicas, and retry before failing a batch.
PRODUCER_OPTIONS = {
    "kafka.linger.ms": "0",
    "kafka.batch.size": "16384",
    "kafka.buffer.memory": "33554432",
    "kafka.retries": "5",
    "kafka.acks": "all",
}
_KEYED_MESSAGE_SCHEMA = build_schema(MESSAGE_SCHEMA, message_key=TEXT)


@dataclass(frozen=True)
class FolderLog:
    """A Parquet-backed message log for replays, backfills and deployments without a broker."""

    path: str
    partitions: int = 10

    def stream(self, spark: SparkSession, batch_size: int | None = None) -> DataFrame:
        """Read all partitions as one stream, with up to `batch_size` files per micro-batch."""
        return stream_parquet(spark, self.path, MESSAGE_SCHEMA, batch_size)

    def send(self, messages: DataFrame, batch_id: str) -> None:
        """Write a batch of encoded frames to its own folder, skipping batches that already exist.

        The frame ID is used as the offset. Frames with the same `received_at` go to the same
        partition, so log order exactly matches arrival order.
        """
        folder = Folder(messages.sparkSession, self.path)
        batch_dir = batch_id.replace(":", "/")
        if folder.exists(batch_dir):
            return
        partition_id = F.pmod(F.xxhash64("received_at"), F.lit(self.partitions))
        partitioned_df = messages.withColumn(
            "partition_id", partition_id
        ).withColumnsRenamed({"frame_id": "msg_offset", "received_at": "logged_at"})
        writer = partitioned_df.select(_KEYED_MESSAGE_SCHEMA.names).write.options(
            **DATA_FILES_ONLY_CONF
        )
        with folder.staging() as staging_dir:
            writer.parquet(folder.locate(staging_dir))
            folder.move_new(staging_dir, batch_dir)

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all stored messages, including their keys."""
        if not Folder(spark, self.path).exists():
            return create_empty_df(spark, _KEYED_MESSAGE_SCHEMA)
        return read_parquet(spark, self.path, _KEYED_MESSAGE_SCHEMA)


@dataclass(frozen=True)
class KafkaLog:
    """A message log backed by a Kafka topic. Requires `spark-sql-kafka` on the classpath.

    Reads all partitions unless `partitions` is set. A new consumer starts at `starting_offsets`;
    after that it resumes from the offsets in its checkpoint. `options` are passed to the
    connector unchanged, e.g. for authentication.
    """

    servers: str
    topic: str
    partitions: Sequence[int] = ()
    starting_offsets: str = "latest"
    options: Mapping[str, str] = field(default_factory=dict)

    def stream(self, spark: SparkSession, batch_size: int | None = None) -> DataFrame:
        """Read the partitions as one stream, with up to `batch_size` messages per micro-batch."""
        reader = spark.readStream.format("kafka").options(
            **self.consumer_options(batch_size)
        )
        return from_kafka_records(reader.load())

    def send(self, messages: DataFrame, batch_id: str) -> None:
        """Produce encoded frames with at-least-once delivery; consumers deduplicate by key."""
        to_kafka_records(messages).write.save(format="kafka", **self.producer_options())

    def consumer_options(self, batch_size: int | None = None) -> dict[str, str]:
        base_options = {
            "kafka.bootstrap.servers": self.servers,
            "startingOffsets": self.starting_offsets,
        }
        if self.partitions:
            base_options["assign"] = json.dumps({self.topic: list(self.partitions)})
        else:
            base_options["subscribe"] = self.topic
        if batch_size is not None:
            base_options["maxOffsetsPerTrigger"] = str(batch_size)
        return {**base_options, **self.options}

    def producer_options(self) -> dict[str, str]:
        base_options = {"kafka.bootstrap.servers": self.servers, "topic": self.topic}
        return {**base_options, **PRODUCER_OPTIONS, **self.options}


MessageLog = FolderLog | KafkaLog


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert records from Spark's Kafka source to `MESSAGE_SCHEMA` rows."""
    return records.select(
        F.col("partition").cast("bigint").alias("partition_id"),
        F.col("offset").alias("msg_offset"),
        F.col("timestamp").alias("logged_at"),
        F.col("value").cast("string").alias("payload"),
    )


def to_kafka_records(messages: DataFrame) -> DataFrame:
    """Convert messages to the UTF-8 keys and values expected by Spark's Kafka sink."""
    return messages.select(
        F.col("message_key").cast("binary").alias("key"),
        F.col("payload").cast("binary").alias("value"),
    )

"""Message topics backed by Kafka or by a directory of Parquet files.

Both publish DataFrames with a binary `payload`; additional columns are sent as headers. Both are read
as a stream with the columns of the message archive.
"""

import math
from dataclasses import dataclass
from datetime import timedelta
from urllib.parse import urlsplit

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from flightloom.errors import JobError
from flightloom.schemas import INT, LONG, MESSAGE, field_types, record
from flightloom.sources.files import Location
from flightloom.sources.parquet import stream_files
from flightloom.streaming.runs import StreamRun

# The broker retains messages for this long, unless their partition exceeds the size limit first.
RETENTION = timedelta(hours=168)
RETENTION_BYTES = 10_737_418_240

OFFSET_BITS = 48
# Approximate size of a state message, needed because the Kafka source limits batches by message count.
TYPICAL_MESSAGE_BYTES = 400
# A directory has no offsets, so messages are identified by their position in a snapshot or published batch.
FOLDER_RECORD = record(
    **field_types(MESSAGE), snapshot_id=LONG, state_index=INT, publish_id=LONG
)


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires the `spark-sql-kafka-0-10` package on the classpath."""

    servers: str
    name: str
    starting_offsets: str = "latest"
    fail_on_data_loss: bool = False

    def read_options(self, batch_bytes: int | None = None) -> dict[str, str]:
        """Return source options. By default, new queries start at the latest offset and expired offsets are skipped."""
        limit = (
            {
                "maxOffsetsPerTrigger": str(
                    math.ceil(batch_bytes / TYPICAL_MESSAGE_BYTES)
                )
            }
            if batch_bytes
            else {}
        )
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": self.starting_offsets,
            "failOnDataLoss": str(self.fail_on_data_loss).lower(),
            "kafka.metadata.max.age.ms": "5000",
            "includeHeaders": "true",
            **limit,
        }

    def write_options(self) -> dict[str, str]:
        """Return the sink options for this topic."""
        return {"kafka.bootstrap.servers": self.servers, "topic": self.name}

    def read_stream(
        self, spark: SparkSession, batch_bytes: int | None = None
    ) -> DataFrame:
        """Subscribe to the topic, optionally limiting micro-batches to about `batch_bytes`."""
        return from_kafka_records(
            spark.readStream.load(format="kafka", **self.read_options(batch_bytes))
        )

    def publish(self, messages: DataFrame) -> None:
        """Publish a batch of messages."""
        to_kafka_records(messages).write.save(format="kafka", **self.write_options())

    def publish_stream(self, messages: DataFrame, run: StreamRun) -> StreamingQuery:
        """Publish a stream of messages. Delivery is at-least-once: a crash may duplicate the last micro-batch."""
        return run.writer(to_kafka_records(messages), "publish").start(
            format="kafka", **self.write_options()
        )


@dataclass(frozen=True)
class FolderTopic:
    """A topic backed by Parquet files, such as the message archive."""

    path: str

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all messages published so far."""
        return spark.read.schema(FOLDER_RECORD).parquet(self.path)

    def read_stream(
        self, spark: SparkSession, batch_bytes: int | None = None
    ) -> DataFrame:
        """Stream from the earliest message, optionally limiting micro-batches to about `batch_bytes`."""
        return stream_files(spark, self.path, FOLDER_RECORD, batch_bytes)

    def publish(self, messages: DataFrame) -> None:
        """Append a batch of messages, assigning each an ID and a timestamp as a broker would."""
        if (Location(messages.sparkSession, self.path) / "_spark_metadata").exists():
            raise JobError(
                f"{self.path} belongs to a stream; its readers would not see a batch added to it"
            )
        now = F.current_timestamp()
        metadata = {
            "publish_id": F.unix_micros(now),
            "message_id": F.monotonically_increasing_id(),
            "broker_time": now,
        }
        messages.withColumns(metadata).write.parquet(self.path, mode="append")

    def publish_stream(self, messages: DataFrame, run: StreamRun) -> StreamingQuery:
        """Append a stream of messages with exactly-once semantics."""
        return run.append(messages, "publish", self.path)


Topic = KafkaTopic | FolderTopic


def open_topic(uri: str, starting_offsets: str = "latest") -> Topic:
    """Return a `KafkaTopic` for `kafka://host:port[,host:port]/name`, or a `FolderTopic` for any other URI."""
    parts = urlsplit(uri)
    if parts.scheme == "kafka":
        return KafkaTopic(parts.netloc, parts.path.strip("/"), starting_offsets)
    return FolderTopic(uri)


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Map Kafka records to the message archive's columns and extract the lineage headers.

    A snapshot state is identified by `snapshot_id` and `state_index`, which are stable across redelivery. Other
    messages get an ID derived from partition and offset; republished messages also carry their `original_event_id`.
    """

    def get_header(name: str) -> Column:
        return F.get(F.filter("headers", lambda header: header["key"] == name), 0)[
            "value"
        ].cast("string")

    partition_offset_id = F.shiftleft(
        F.col("partition").cast("long"), OFFSET_BITS
    ) + F.col("offset")
    snapshot_id = get_header("snapshot_id").try_cast(LONG)
    return records.select(
        F.when(snapshot_id.isNull(), partition_offset_id).alias("message_id"),
        F.col("partition").alias("topic_partition"),
        F.col("offset").alias("msg_offset"),
        F.col("timestamp").alias("broker_time"),
        F.col("value").alias("payload"),
        snapshot_id.alias("snapshot_id"),
        get_header("state_index").try_cast(INT).alias("state_index"),
        get_header("event_id").alias("original_event_id"),
    )


def to_kafka_records(messages: DataFrame) -> DataFrame:
    """Convert messages to Kafka records with no key, so a high-volume aircraft cannot cause a hot partition."""
    headers = [
        F.struct(
            F.lit(name).alias("key"),
            F.col(name).cast("string").cast("binary").alias("value"),
        )
        for name in messages.columns
        if name not in ("payload", "broker_time")
    ]
    return messages.select(
        F.col("payload").alias("value"),
        F.array(*headers)
        .cast("array<struct<key:string,value:binary>>")
        .alias("headers"),
    )

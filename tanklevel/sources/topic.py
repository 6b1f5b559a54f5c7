"""The reading topic: publish messages and consume them as a batch or a stream.

Two transports share one record shape (``key``, ``value``, ``topic``,
``partition``, ``offset``, ``broker_ts``, ``timestamp_type``):

* ``kafka`` - Spark's Kafka source and sink (needs the Kafka connector on the
  classpath and a reachable broker);
* ``files`` - a folder of Parquet files holding those records, for landing
  zones, replays and tests.  Consuming it as a stream uses Spark's file source,
  whose checkpoint records which files were processed.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tanklevel.settings import READINGS_TOPIC
from tanklevel.sources.tables import SCHEMAS, stream_path
from tanklevel.streaming.files import exists

MESSAGE_SCHEMA = SCHEMAS["topic_records"]
MESSAGE_COLUMNS = ["key", "value", "topic", "partition", "offset", "broker_ts", "timestamp_type"]
HEADERS_TYPE = "array<struct<key:string,value:binary>>"

# Producer settings of the historical load: Snappy batches, 5 ms linger, leader acks.
PRODUCER_OPTIONS = {"kafka.compression.type": "snappy", "kafka.linger.ms": "5", "kafka.acks": "1"}


@dataclass(frozen=True)
class Topic:
    """Where reading messages live.

    ``location`` is the bootstrap servers for ``kafka`` and a folder for
    ``files``.
    """

    kind: str
    location: str
    name: str = READINGS_TOPIC
    partitions: int = 8
    options: dict = field(default_factory=dict)

    def __post_init__(self) -> None:
        if self.kind not in ("kafka", "files"):
            raise ValueError(f"unknown topic transport {self.kind!r}")


def publish(messages: DataFrame, topic: Topic, publish_id: str | None = None) -> None:
    """Write messages (``key`` BINARY or null, ``value`` STRING or BINARY, optional
    ``headers``) to the topic.

    Each Spark task writes its own share, so publishing scales with the cluster;
    the Kafka sink batches per partition with the producer settings above.  In a
    folder, what was once published in full under a ``publish_id`` is not published
    again; Kafka can only promise that every message arrives at least once.
    """
    headers = F.col("headers") if "headers" in messages.columns else F.lit(None).cast(HEADERS_TYPE)
    out = messages.select(
        F.col("key").cast("binary").alias("key"), F.col("value").cast("binary").alias("value"), headers.alias("headers")
    )
    if topic.kind == "kafka":
        writer = out.write.format("kafka").option("includeHeaders", "true").option("kafka.bootstrap.servers", topic.location).option("topic", topic.name)
        for k, v in {**PRODUCER_OPTIONS, **topic.options}.items():
            writer = writer.option(k, v)
        writer.save()
        return
    spark = messages.sparkSession
    target = f"{topic.location}/publish={publish_id or uuid.uuid4().hex}"
    if exists(spark, f"{target}/_SUCCESS"):
        return
    next_offset = 0
    if exists(spark, topic.location):
        next_offset = read_topic(spark, topic).agg(F.coalesce(F.max("offset") + 1, F.lit(0))).first()[0]
    records = out.select(
        "key", "value", F.lit(topic.name).alias("topic"),
        F.pmod(F.xxhash64("key"), F.lit(topic.partitions)).cast("int").alias("partition"),
        (F.monotonically_increasing_id() + next_offset).alias("offset"),
        F.current_timestamp().alias("broker_ts"),
        F.lit(0).alias("timestamp_type"),
        "headers",
    )
    records.write.mode("overwrite").parquet(target)


def _file_reader(reader, topic: Topic):
    reader = reader.schema(MESSAGE_SCHEMA)
    return reader


def read_topic(spark: SparkSession, topic: Topic, with_headers: bool = False) -> DataFrame:
    """All messages currently on the topic, as a batch."""
    cols = MESSAGE_COLUMNS + (["headers"] if with_headers else [])
    if topic.kind == "kafka":
        raw = (
            spark.read.format("kafka").option("kafka.bootstrap.servers", topic.location)
            .option("subscribe", topic.name).option("startingOffsets", "earliest").option("endingOffsets", "latest")
            .option("includeHeaders", "true").load()
        )
        return _from_kafka(raw).select(*cols)
    return _file_reader(spark.read, topic).parquet(topic.location).select(*cols)


def subscribe(spark: SparkSession, topic: Topic, max_per_trigger: int | None = None) -> DataFrame:
    """The topic as a stream, from the earliest message on.

    ``max_per_trigger`` bounds a micro-batch (offsets for Kafka, files for a folder).
    """
    if topic.kind == "kafka":
        reader = (
            spark.readStream.format("kafka").option("kafka.bootstrap.servers", topic.location)
            .option("subscribe", topic.name).option("startingOffsets", "earliest")
        )
        if max_per_trigger:
            reader = reader.option("maxOffsetsPerTrigger", max_per_trigger)
        return _from_kafka(reader.load())
    reader = _file_reader(spark.readStream, topic)
    if max_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_per_trigger)
    return reader.parquet(topic.location).select(*MESSAGE_COLUMNS)


def _from_kafka(raw: DataFrame) -> DataFrame:
    return raw.select(
        "key", "value", "topic", "partition", "offset",
        F.col("timestamp").alias("broker_ts"), F.col("timestampType").alias("timestamp_type"),
        *(["headers"] if "headers" in raw.columns else []),
    )


def table_topic(data_dir: str, table: str = "sensor_messages") -> Topic:
    """A ``files`` topic over a message table stored as ``<data_dir>/<table>.parquet``."""
    return Topic("files", stream_path(data_dir, table))

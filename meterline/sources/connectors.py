"""The event log on a Kafka topic instead of a Parquet folder.

These need the ``spark-sql-kafka`` connector on the classpath; without it
Spark reports that the ``kafka`` source cannot be found when the stream
starts. Records are keyed by tenant, so one tenant's events share a topic
partition and keep their order; the value is the event JSON produced by
:func:`meterline.operators.ingest.encode_events`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


def kafka_event_log(spark: SparkSession, bootstrap_servers: str, topic: str) -> DataFrame:
    """The topic as an event-log stream with the folder's columns.

    Reads from the committed offsets in the query's checkpoint, or from the
    earliest record on first start; only committed transactional records.
    ``seq`` is the record offset within its partition.
    """
    raw = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", "earliest")
        .option("kafka.isolation.level", "read_committed")
        .load()
    )
    return raw.select(
        F.col("offset").alias("seq"),
        F.col("partition").alias("log_partition"),
        F.col("key").cast("string").alias("key"),
        F.col("value").cast("string").alias("value"),
        F.col("timestamp").alias("received_at"),
    )


def write_kafka_event_log(records: DataFrame, bootstrap_servers: str, topic: str, checkpoint: str) -> StreamingQuery:
    """Publish event-log records (``key``, ``value``) of a stream to the topic.

    The Kafka sink is at-least-once. The aggregation stream adds every record it
    reads to its totals, so a record published twice is billed twice: drop
    repeats by tenant and event id before aggregating a topic written this way.
    """
    return (
        records.select(F.col("key").cast("string"), F.col("value").cast("string"))
        .writeStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("topic", topic)
        .option("checkpointLocation", checkpoint)
        .start()
    )

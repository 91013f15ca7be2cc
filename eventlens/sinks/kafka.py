"""Publishing rows to a Kafka topic."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def kafka_records(df: DataFrame, value: str = "value") -> DataFrame:
    """The record shape Kafka's writer takes: a ``value`` column and no key."""
    return df.select(F.col(value).cast("string").alias("value"))


def kafka_sink(df: DataFrame, servers: str, topic: str = "test", value: str = "value") -> None:
    """Publish each row's ``value`` without a key to ``topic`` (needs the Spark Kafka package)."""
    (kafka_records(df, value).write.format("kafka")
     .option("kafka.bootstrap.servers", servers).option("topic", topic).save())


def kafka_stream_sink(df: DataFrame, servers: str, checkpoint: str, topic: str = "test", value: str = "value"):
    """Streaming form: at-least-once delivery, resumable from ``checkpoint``."""
    return (kafka_records(df, value).writeStream.format("kafka")
            .option("kafka.bootstrap.servers", servers).option("topic", topic)
            .option("checkpointLocation", checkpoint).start())

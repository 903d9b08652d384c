"""The live payment topic: batch and streaming readers, and the publisher's writers.

A topic is read either from Kafka or from a folder of Parquet files with the
columns of a landed topic (partition, offset, key, value, topic, publish time).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from txnrisk.sources.tables import MESSAGES, read_table


def read_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """All deliveries of the landed topic as a batch."""
    return read_table(spark, data_dir, "payment_messages")


def stream_files(spark: SparkSession, path: str, schema: StructType, max_files: int | None = None) -> DataFrame:
    """A Parquet table, one file or a folder of them, as a stream from its earliest file.

    New files are picked up as they land; a micro-batch reads at most `max_files` of them.
    """
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    # A stream takes a single file only as a pattern; this one matches the path alone.
    pattern = path if any(c in path for c in "*?[{") else f"{path.rstrip('/')[:-1]}[{path.rstrip('/')[-1]}]"
    return reader.parquet(pattern)


def stream_topic(spark: SparkSession, path: str, max_files: int | None = None) -> DataFrame:
    """The landed topic as a stream from its earliest delivery."""
    return stream_files(spark, path, MESSAGES, max_files)


def stream_kafka(spark: SparkSession, bootstrap: str, topic: str) -> DataFrame:
    """The topic from Kafka, earliest offsets first, in the landed-topic columns.

    Needs the Spark Kafka connector on the classpath.
    """
    raw = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap)
        .option("subscribe", topic)
        .option("startingOffsets", "earliest")
        .load()
    )
    return raw.select(
        F.col("partition").alias("topic_partition"),
        F.col("offset").alias("topic_offset"),
        F.col("key").alias("msg_key"),
        F.col("value").alias("msg_value"),
        "topic",
        F.col("timestamp").cast("timestamp_ntz").alias("published_at"),
    )


def write_kafka(messages: DataFrame, bootstrap: str, topic: str) -> None:
    """Publish (msg_key, msg_value) rows to Kafka; needs the Spark Kafka connector."""
    (
        messages.select(F.col("msg_key").alias("key"), F.col("msg_value").alias("value"))
        .write.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap)
        .option("topic", topic)
        .save()
    )

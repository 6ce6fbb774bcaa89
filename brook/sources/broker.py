"""Broker messages: reader options kept apart from decoding.

``decode_messages`` works on any frame with the broker record layout (key,
value, topic, partition, offset, timestamp, timestampType), so the same job
runs on a live topic (``read_broker_stream``, which needs the Kafka connector
on the classpath) or on a stored message log read as a stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from brook.functions.text import utf8_text


def read_broker_stream(spark: SparkSession, bootstrap_servers: str, topics: str,
                       starting_offsets: str = "earliest", **options: str) -> DataFrame:
    """Subscribe to broker topics as a stream of raw records."""
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", topics)
              .option("startingOffsets", starting_offsets))
    for k, v in options.items():
        reader = reader.option(k, v)
    return reader.load()


def decode_messages(records: DataFrame) -> DataFrame:
    """Message values as UTF-8 text with their position; keys are not used."""
    return records.select("topic", "partition", "offset", "timestamp", utf8_text("value").alias("text"))

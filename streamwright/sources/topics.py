"""Message topics: Kafka subscriptions and landed topic records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def kafka_stream(spark: SparkSession, bootstrap_servers: str, *, subscribe: str | None = None,
                 subscribe_pattern: str | None = None, assign: str | None = None,
                 starting_offsets: str = "earliest") -> DataFrame:
    """Subscribe to Kafka. Offsets are tracked in the query checkpoint, never auto-committed."""
    r = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers)
         .option("startingOffsets", starting_offsets))
    if subscribe:
        r = r.option("subscribe", subscribe)
    elif subscribe_pattern:
        r = r.option("subscribePattern", subscribe_pattern)
    elif assign:
        r = r.option("assign", assign)
    else:
        raise ValueError("name a topic, a pattern or an assignment")
    return r.load()


def on_topic(records: DataFrame, topic: str) -> DataFrame:
    """Records of one topic (key, value, topic, partition, offset, timestamp, timestampType)."""
    return records.where(F.col("topic") == F.lit(topic))

"""Lines received on text sockets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def socket_stream(spark: SparkSession, host: str, port: int) -> DataFrame:
    """One ``value`` per received line with its arrival time (``arrival_ts``)."""
    return (spark.readStream.format("socket").option("host", host).option("port", port)
            .option("includeTimestamp", True).load()
            .select("value", F.col("timestamp").alias("arrival_ts")))


def on_port(lines: DataFrame, port: int) -> DataFrame:
    """Lines of one port from a socket landing table (line_id, port, arrival_ts, value)."""
    return lines.where(F.col("port") == F.lit(port))

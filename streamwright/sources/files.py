"""Lines of files dropped into watched folders.

Landed lines arrive as rows ``(path, line_no, modified_ts, value)``: from a landing table
(batch or stream), or straight from a folder with the file stream sources below.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType


def under(lines: DataFrame, prefix: str) -> DataFrame:
    """Lines of files whose path starts with ``prefix`` (pushed down to the scan)."""
    return lines.where(F.col("path").startswith(prefix))


def modified_after(lines: DataFrame, prefix: str, since: str) -> DataFrame:
    """Lines of files under ``prefix`` modified strictly after ``since`` (UTC).

    Files already there at ``since`` contribute nothing, as with a watcher started then.
    """
    return under(lines, prefix).where(F.col("modified_ts") > F.to_timestamp(F.lit(since)))


def json_table(spark: SparkSession, path: str, schema: StructType | str | None = None) -> DataFrame:
    """Read JSON lines as a table; without ``schema`` the schema is inferred from the data
    (fields sorted by name, integers as bigint)."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def json_file_stream(spark: SparkSession, folder: str, schema: StructType | str,
                     corrupt_column: str = "_corrupt_record") -> DataFrame:
    """Watch ``folder`` for JSON-lines files read with a declared schema.

    Broken lines are kept whole in ``corrupt_column`` so they can be quarantined.
    """
    st = schema if isinstance(schema, StructType) else StructType.fromDDL(schema)
    st = StructType(list(st.fields)).add(corrupt_column, StringType())
    return (spark.readStream.schema(st).option("mode", "PERMISSIVE")
            .option("columnNameOfCorruptRecord", corrupt_column).json(folder)
            .withColumn("path", F.col("_metadata.file_path"))
            .withColumn("modified_ts", F.col("_metadata.file_modification_time")))


def text_file_stream(spark: SparkSession, folder: str, since: str | None = None) -> DataFrame:
    """Watch ``folder`` for text files; optionally only files modified after ``since``."""
    df = (spark.readStream.text(folder)
          .select(F.col("_metadata.file_path").alias("path"),
                  F.col("_metadata.file_modification_time").alias("modified_ts"), "value"))
    if since:
        df = df.where(F.col("modified_ts") > F.to_timestamp(F.lit(since)))
    return df


def csv_file_stream(spark: SparkSession, folder: str, schema: StructType | str,
                    date_format: str = "MMM d yyyy") -> DataFrame:
    """Watch ``folder`` for headerless CSV files with a declared schema."""
    return (spark.readStream.schema(schema).option("header", "false")
            .option("dateFormat", date_format).csv(folder))

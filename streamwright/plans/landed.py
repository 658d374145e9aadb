"""Other landed files: stock price CSVs under ``stocks/`` and lines of newly landed files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators.records import decode_stocks
from ..sources.files import modified_after, under
from .common import decode_stream_to_folders, run_to_batches, stream, table


def stock_file_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Watch the stocks folder and parse ``company,date,price`` lines; bad lines are quarantined."""
    lines = under(stream(spark, folder, "landed_files"), "stocks/")
    schema = decode_stocks(under(table(spark, folder, "landed_files"), "stocks/"), "quarantine").rows.schema
    return decode_stream_to_folders(spark, lines, "stock_file_stream",
                                    lambda b: decode_stocks(b, "quarantine"), schema)


def new_file_lines(spark: SparkSession, folder: str, prefix: str = "people/",
                   since: str = "2026-03-05 00:00:00") -> DataFrame:
    """Lines of files under ``prefix`` that land after ``since``; older files are ignored."""
    lines = modified_after(stream(spark, folder, "landed_files"), prefix, since) \
        .select("path", "line_no", "value")
    return run_to_batches(spark, lines, "new_file_lines")


STOCK_FILE_STREAM_SQL = """
WITH src AS (
  SELECT path, line_no, string_split(value, ',') AS f FROM landed_files WHERE starts_with(path, 'stocks/')
)
SELECT f[1] AS company, CAST(try_strptime(f[2], '%b %d %Y') AS DATE) AS date, CAST(f[3] AS DOUBLE) AS value,
       path, line_no
FROM src
WHERE len(f) = 3 AND length(f[1]) > 0
  AND regexp_full_match(f[2], '(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) [0-9]{1,2} [0-9]{4}')
  AND try_strptime(f[2], '%b %d %Y') IS NOT NULL
  AND regexp_full_match(f[3], '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
"""

NEW_FILE_LINES_SQL = """
SELECT path, line_no, value FROM landed_files
WHERE starts_with(path, 'people/') AND modified_ts > TIMESTAMPTZ '2026-03-05 00:00:00+00'
"""

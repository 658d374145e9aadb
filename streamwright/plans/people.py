"""People records landed as colon-separated lines under ``people/``: parsing, filters,
per-arrival-batch counts and per-batch JSON output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.time import completed_years
from ..operators.records import PEOPLE_COLUMNS, decode_people
from ..operators.windows import batch_start
from ..session import run_folder
from ..sources.files import under
from ..streaming import runner, sinks
from .common import decode_stream_to_folders, stream, table

PREFIX = "people/"


def valid_people(spark: SparkSession, folder: str) -> DataFrame:
    """Valid people lines (with path, line_no and the file's modified_ts)."""
    return decode_people(under(table(spark, folder, "landed_files"), PREFIX), "drop").rows


def people_file_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Watch the people folder and parse each line; malformed lines are quarantined."""
    lines = under(stream(spark, folder, "landed_files"), PREFIX)
    schema = valid_people(spark, folder).drop("modified_ts").schema

    def decode(batch):
        d = decode_people(batch, "quarantine")
        return type(d)(d.rows.drop("modified_ts"), d.rejects.drop("modified_ts"))

    return decode_stream_to_folders(spark, lines, "people_file_stream", decode, schema)


def people_ages(spark: SparkSession, folder: str, as_of: str = "2026-03-09") -> DataFrame:
    """Full name and completed years of age as of ``as_of``."""
    p = valid_people(spark, folder)
    return p.select("path", "line_no",
                    F.concat_ws(" ", "firstName", "middleName", "lastName").alias("full_name"),
                    completed_years(F.col("birthDate"), F.to_date(F.lit(as_of))).alias("age"))


def high_earners(spark: SparkSession, folder: str, threshold: int = 80000) -> DataFrame:
    """People whose salary is strictly above ``threshold``."""
    return valid_people(spark, folder).where(F.col("salary") > F.lit(threshold)) \
        .select("path", "line_no", "id", "firstName", "lastName", "salary")


def person_name_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Two rows per person: the first name and the last name."""
    parts = F.array(F.struct(F.lit("first").alias("part"), F.col("firstName").alias("name")),
                    F.struct(F.lit("last").alias("part"), F.col("lastName").alias("name")))
    return valid_people(spark, folder).select("path", "line_no", F.inline(parts))


def people_per_batch(spark: SparkSession, folder: str, interval_s: int = 1) -> DataFrame:
    """Valid people per arrival batch; a line arrives at its file's modification time."""
    return (valid_people(spark, folder)
            .groupBy(batch_start("modified_ts", interval_s).alias("batch_start"))
            .agg(F.count(F.lit(1)).alias("people")))


def first_name_counts_per_batch(spark: SparkSession, folder: str, interval_s: int = 1) -> DataFrame:
    """How often each first name occurs within each arrival batch."""
    return (valid_people(spark, folder)
            .groupBy(batch_start("modified_ts", interval_s).alias("batch_start"), "firstName")
            .agg(F.count(F.lit(1)).alias("name_count")))


def first_name_sums_per_batch(spark: SparkSession, folder: str, interval_s: int = 1) -> DataFrame:
    """Keyed sum of (firstName, 1) pairs within each arrival batch."""
    return (valid_people(spark, folder)
            .select(batch_start("modified_ts", interval_s).alias("batch_start"), "firstName",
                    F.lit(1).alias("one"))
            .groupBy("batch_start", "firstName").agg(F.sum("one").alias("total")))


def people_batches_to_json(spark: SparkSession, folder: str) -> DataFrame:
    """Write each non-empty micro-batch of parsed people as JSON into a folder per batch id."""
    run = run_folder(spark, "people_batches_to_json")
    people = decode_people(under(stream(spark, folder, "landed_files"), PREFIX), "drop").rows \
        .select(*PEOPLE_COLUMNS, "path", "line_no")
    runner.run(people, f"{run}/checkpoint",
               for_each_batch=sinks.batch_folders(f"{run}/json", fmt="json", skip_empty=True))
    return sinks.read_batch_folders(spark, f"{run}/json", people.schema, fmt="json")


# --- SQL stating the results (DuckDB, same tables) ------------------------------------------------

#: Valid people lines: eight colon fields, integer id and salary, a real ISO birth date.
VALID_PEOPLE_SQL = """
WITH src AS (
  SELECT path, line_no, modified_ts, string_split(value, ':') AS f FROM landed_files
  WHERE starts_with(path, 'people/')
), people AS (
  SELECT TRY_CAST(f[1] AS BIGINT) AS id, f[2] AS firstName, f[3] AS middleName, f[4] AS lastName,
         f[5] AS gender, TRY_CAST(f[6] AS DATE) AS birthDate, f[7] AS ssn,
         TRY_CAST(f[8] AS INTEGER) AS salary, path, line_no, modified_ts
  FROM src
  WHERE len(f) = 8 AND regexp_full_match(f[1], '[+-]?[0-9]+')
    AND regexp_full_match(f[6], '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND regexp_full_match(f[8], '[+-]?[0-9]+')
), valid AS (
  SELECT * FROM people WHERE id IS NOT NULL AND birthDate IS NOT NULL AND salary IS NOT NULL
)
"""

PEOPLE_FILE_STREAM_SQL = VALID_PEOPLE_SQL + """
SELECT id, firstName, middleName, lastName, gender, birthDate, ssn, salary, path, line_no FROM valid"""
PEOPLE_BATCHES_TO_JSON_SQL = PEOPLE_FILE_STREAM_SQL
PEOPLE_AGES_SQL = VALID_PEOPLE_SQL + """
SELECT path, line_no, firstName || ' ' || middleName || ' ' || lastName AS full_name,
       CAST(year(DATE '2026-03-09') - year(birthDate)
            - CASE WHEN (month(DATE '2026-03-09'), day(DATE '2026-03-09')) < (month(birthDate), day(birthDate))
                   THEN 1 ELSE 0 END AS INTEGER) AS age
FROM valid"""
HIGH_EARNERS_SQL = VALID_PEOPLE_SQL + """
SELECT path, line_no, id, firstName, lastName, salary FROM valid WHERE salary > 80000"""
PERSON_NAME_TOKENS_SQL = VALID_PEOPLE_SQL + """
SELECT path, line_no, 'first' AS part, firstName AS name FROM valid
UNION ALL SELECT path, line_no, 'last' AS part, lastName AS name FROM valid"""
PEOPLE_PER_BATCH_SQL = VALID_PEOPLE_SQL + """
SELECT time_bucket(INTERVAL 1 SECOND, modified_ts) AS batch_start, count(*) AS people FROM valid GROUP BY 1"""
FIRST_NAME_COUNTS_PER_BATCH_SQL = VALID_PEOPLE_SQL + """
SELECT time_bucket(INTERVAL 1 SECOND, modified_ts) AS batch_start, firstName, count(*) AS name_count
FROM valid GROUP BY 1, 2"""
FIRST_NAME_SUMS_PER_BATCH_SQL = VALID_PEOPLE_SQL + """
SELECT time_bucket(INTERVAL 1 SECOND, modified_ts) AS batch_start, firstName, CAST(sum(1) AS BIGINT) AS total
FROM valid GROUP BY 1, 2"""

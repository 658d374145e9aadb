"""Car records landed as JSON lines under ``cars/``: decoding, projections, running
aggregates, and delivery to topics, tables, keyed stores and remote receivers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.aggregates import inspect, ordered_string_agg
from ..operators.records import CAR_COLUMNS, decode_cars
from ..session import run_folder
from ..sources.files import under
from ..streaming import runner, sinks
from .common import decode_stream_to_folders, run_complete, stream, table

PREFIX = "cars/"
ORDER = ["modified_ts", "path", "line_no"]


def valid_cars(spark: SparkSession, folder: str) -> DataFrame:
    """Valid car lines of the landing table (batch)."""
    return decode_cars(under(table(spark, folder, "landed_files"), PREFIX), "drop").rows


def car_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Valid car lines as a stream of landed files."""
    return decode_cars(under(stream(spark, folder, "landed_files"), PREFIX), "drop").rows


# --- decoding -----------------------------------------------------------------------------

def car_json_decode(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the cars folder with the declared car schema; broken lines are quarantined."""
    lines = under(stream(spark, folder, "landed_files"), PREFIX)
    rows_schema = decode_cars(under(table(spark, folder, "landed_files"), PREFIX), "quarantine").rows.schema
    return decode_stream_to_folders(spark, lines, "car_json_decode",
                                    lambda b: decode_cars(b, "quarantine"), rows_schema)


def car_row_count(spark: SparkSession, folder: str) -> DataFrame:
    """Number of valid car lines, after showing the decoded schema and a sample."""
    return inspect(valid_cars(spark, folder))


# --- projections and filters ------------------------------------------------------------------

def car_names(spark: SparkSession, folder: str) -> DataFrame:
    """The name of every valid car line, exactly as given."""
    return valid_cars(spark, folder).select("path", "line_no", "Name")


def car_weight_kg(spark: SparkSession, folder: str) -> DataFrame:
    """Name, year and weight in pounds and kilograms (pounds / 2.2)."""
    return valid_cars(spark, folder).select(
        "path", "line_no", "Name", "Year", F.col("Weight_in_lbs").alias("weight_in_lbs"),
        (F.col("Weight_in_lbs") / F.lit(2.2)).alias("weight_in_kg"))


def non_usa_cars(spark: SparkSession, folder: str) -> DataFrame:
    """Cars with a known origin other than USA (a null origin fails the comparison)."""
    return valid_cars(spark, folder).where(F.col("Origin") != F.lit("USA")) \
        .select("path", "line_no", "Name", "Origin")


def cars_with_origin(spark: SparkSession, folder: str) -> DataFrame:
    """Cars whose origin is known (an absent origin counts as unknown)."""
    return valid_cars(spark, folder).where(F.col("Origin").isNotNull()) \
        .select("path", "line_no", "Name", "Origin")


def american_car_names(spark: SparkSession, folder: str) -> DataFrame:
    """Names of cars from USA, queried with SQL through a temporary view ``cars``."""
    valid_cars(spark, folder).createOrReplaceTempView("cars")
    return spark.sql("SELECT path, line_no, Name FROM cars WHERE Origin = 'USA'")


# --- aggregates ---------------------------------------------------------------------------------

def car_avg_horsepower(spark: SparkSession, folder: str) -> DataFrame:
    """Mean horsepower over all valid car lines, missing values ignored."""
    return valid_cars(spark, folder).agg(F.avg("Horsepower").alias("avg_horsepower"))


def car_names_joined(spark: SparkSession, folder: str) -> DataFrame:
    """Every car name, repeats kept, sorted by code point and joined with ', '."""
    return ordered_string_agg(valid_cars(spark, folder), "Name", ", ", "names", tiebreak=["path", "line_no"])


def running_avg_horsepower(spark: SparkSession, folder: str) -> DataFrame:
    """Mean horsepower of all cars seen so far, rewritten whole after each batch."""
    agg = car_stream(spark, folder).agg(F.avg("Horsepower").alias("avg_horsepower"))
    return run_complete(spark, agg, "running_avg_horsepower")


def hot_rod_count(spark: SparkSession, folder: str, threshold: int = 140) -> DataFrame:
    """Running count of cars above ``threshold`` horsepower, a missing value read as 0."""
    agg = (car_stream(spark, folder)
           .where(F.coalesce("Horsepower", F.lit(0)) > F.lit(threshold))
           .agg(F.count(F.lit(1)).alias("hot_rods")))
    return run_complete(spark, agg, "hot_rod_count")


def car_count_by_origin(spark: SparkSession, folder: str) -> DataFrame:
    """Running count per origin, unknown origin as its own group."""
    agg = car_stream(spark, folder).groupBy("Origin").agg(F.count(F.lit(1)).alias("car_count"))
    return run_complete(spark, agg, "car_count_by_origin")


def car_count_by_known_origin(spark: SparkSession, folder: str) -> DataFrame:
    """Running count per origin, cars without an origin left out."""
    agg = (car_stream(spark, folder).where(F.col("Origin").isNotNull())
           .groupBy("Origin").agg(F.count("Origin").alias("car_count")))
    return run_complete(spark, agg, "car_count_by_known_origin")


# --- delivery -------------------------------------------------------------------------------------

def _to_topic(spark: SparkSession, messages: DataFrame, job: str, topic: str) -> DataFrame:
    run = run_folder(spark, job)
    runner.run(messages, f"{run}/checkpoint", for_each_batch=sinks.topic_writer(topic, f"{run}/topics"))
    return sinks.read_topic_folder(spark, f"{run}/topics", topic, messages.schema).select("key", "value")


def car_names_to_topic(spark: SparkSession, folder: str) -> DataFrame:
    """Publish each car keyed by its upper-cased name, with the name as the value."""
    msgs = car_stream(spark, folder).select(F.upper("Name").alias("key"), F.col("Name").alias("value"))
    return _to_topic(spark, msgs, "car_names_to_topic", "car_names")


def car_json_to_topic(spark: SparkSession, folder: str) -> DataFrame:
    """Publish each car as JSON of its non-null fields, keyed by name."""
    msgs = car_stream(spark, folder).select(F.col("Name").alias("key"),
                                            F.to_json(F.struct(*CAR_COLUMNS)).alias("value"))
    return _to_topic(spark, msgs, "car_json_to_topic", "cars_json")


def car_subset_json_to_topic(spark: SparkSession, folder: str) -> DataFrame:
    """Publish name, horsepower and origin of each car as JSON, keyed by name."""
    msgs = car_stream(spark, folder).select(
        F.col("Name").alias("key"), F.to_json(F.struct("Name", "Horsepower", "Origin")).alias("value"))
    return _to_topic(spark, msgs, "car_subset_json_to_topic", "cars_subset")


def car_stream_to_table(spark: SparkSession, folder: str, mode: str = "append") -> DataFrame:
    """Write each micro-batch of cars into a relational table with an explicit mode.

    In append mode a retried batch replaces its own partition, so it is never added twice.
    """
    run = run_folder(spark, "car_stream_to_table")
    name = f"cars_{run.rsplit('/', 1)[-1]}"
    cols = ", ".join(f"`{c}` {t}" for c, t in _CAR_TYPES)
    spark.sql(f"CREATE TABLE {name} ({cols}, batch_id bigint) USING parquet "
              f"PARTITIONED BY (batch_id) LOCATION '{run}/table'")
    cars = car_stream(spark, folder).select(*CAR_COLUMNS)
    runner.run(cars, f"{run}/checkpoint", for_each_batch=sinks.table_writer(name, mode))
    return spark.table(name).select(*CAR_COLUMNS)


_CAR_TYPES = [("Name", "string"), ("Miles_per_Gallon", "double"), ("Cylinders", "bigint"),
              ("Displacement", "double"), ("Horsepower", "bigint"), ("Weight_in_lbs", "bigint"),
              ("Acceleration", "double"), ("Year", "string"), ("Origin", "string")]


def car_upsert_by_name(spark: SparkSession, folder: str) -> DataFrame:
    """Keyed store of each name's latest horsepower, latest by (modified_ts, path, line_no)."""
    run = run_folder(spark, "car_upsert_by_name")
    rows = car_stream(spark, folder).select("Name", "Horsepower", *ORDER)
    runner.run(rows, f"{run}/checkpoint", for_each_batch=sinks.keyed_upsert(f"{run}/store", ["Name"], ORDER))
    return sinks.read_keyed_store(spark, f"{run}/store", rows.schema, ["Name"], ORDER) \
        .select("Name", "Horsepower")


def car_row_writer(spark: SparkSession, folder: str) -> DataFrame:
    """Insert cars one row at a time into a keyed store, one connection per partition and epoch."""
    run = run_folder(spark, "car_row_writer")
    fields = ["Name", "Horsepower", "modified_us", "path", "line_no"]
    rows = car_stream(spark, folder).select(
        "Name", "Horsepower", F.unix_micros("modified_ts").alias("modified_us"), "path", "line_no")
    store = sinks.FileKeyedStore(f"{run}/store", fields)
    runner.run(rows, f"{run}/checkpoint", writer=sinks.KeyedStoreWriter(store, fields))
    inserted = spark.read.schema(rows.schema).json(f"{run}/store")
    order = ["modified_us", "path", "line_no"]
    return (inserted.groupBy("Name").agg(F.max_by("Horsepower", F.struct(*order)).alias("Horsepower")))


def car_push_to_endpoint(spark: SparkSession, folder: str) -> DataFrame:
    """Send every car to a receiving endpoint through one client per partition."""
    run = run_folder(spark, "car_push_to_endpoint")
    fields = ["path", "line_no", "Name", "Horsepower", "Origin"]
    rows = car_stream(spark, folder).select(*fields)
    endpoint = sinks.FileEndpoint(f"{run}/endpoint")
    runner.run(rows, f"{run}/checkpoint", for_each_batch=sinks.partition_push(lambda: endpoint, fields))
    received = spark.read.schema(rows.schema).json(f"{run}/endpoint")
    return received.dropDuplicates(["path", "line_no"])


# --- SQL stating the results (DuckDB, same tables) ------------------------------------------------

#: Valid car lines: JSON objects with a string Name whose other fields have the declared types.
VALID_CARS_SQL = """
WITH src AS (
  SELECT path, line_no, modified_ts, value FROM landed_files
  WHERE starts_with(path, 'cars/') AND json_valid(value) AND json_type(value) = 'OBJECT'
), cars AS (
  SELECT path, line_no, modified_ts,
    json_extract_string(value, '$.Name') AS Name,
    TRY_CAST(json_extract(value, '$.Miles_per_Gallon') AS DOUBLE) AS Miles_per_Gallon,
    TRY_CAST(json_extract(value, '$.Cylinders') AS BIGINT) AS Cylinders,
    TRY_CAST(json_extract(value, '$.Displacement') AS DOUBLE) AS Displacement,
    TRY_CAST(json_extract(value, '$.Horsepower') AS BIGINT) AS Horsepower,
    TRY_CAST(json_extract(value, '$.Weight_in_lbs') AS BIGINT) AS Weight_in_lbs,
    TRY_CAST(json_extract(value, '$.Acceleration') AS DOUBLE) AS Acceleration,
    json_extract_string(value, '$.Year') AS Year,
    json_extract_string(value, '$.Origin') AS Origin
  FROM src
  WHERE json_type(value, '$.Name') = 'VARCHAR'
    AND coalesce(json_type(value, '$.Miles_per_Gallon'), 'NULL') IN ('NULL', 'BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE')
    AND coalesce(json_type(value, '$.Cylinders'), 'NULL') IN ('NULL', 'BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE')
    AND coalesce(json_type(value, '$.Displacement'), 'NULL') IN ('NULL', 'BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE')
    AND coalesce(json_type(value, '$.Horsepower'), 'NULL') IN ('NULL', 'BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE')
    AND coalesce(json_type(value, '$.Weight_in_lbs'), 'NULL') IN ('NULL', 'BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE')
    AND coalesce(json_type(value, '$.Acceleration'), 'NULL') IN ('NULL', 'BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE')
    AND coalesce(json_type(value, '$.Year'), 'NULL') IN ('NULL', 'VARCHAR')
    AND coalesce(json_type(value, '$.Origin'), 'NULL') IN ('NULL', 'VARCHAR')
)
"""

CAR_JSON_DECODE_SQL = VALID_CARS_SQL + """
SELECT Name, Miles_per_Gallon, Cylinders, Displacement, Horsepower, Weight_in_lbs, Acceleration,
       Year, Origin, path, line_no, modified_ts FROM cars"""
CAR_NAMES_SQL = VALID_CARS_SQL + "SELECT path, line_no, Name FROM cars"
CAR_WEIGHT_KG_SQL = VALID_CARS_SQL + """
SELECT path, line_no, Name, Year, Weight_in_lbs AS weight_in_lbs, Weight_in_lbs / 2.2 AS weight_in_kg FROM cars"""
NON_USA_CARS_SQL = VALID_CARS_SQL + "SELECT path, line_no, Name, Origin FROM cars WHERE Origin <> 'USA'"
CARS_WITH_ORIGIN_SQL = VALID_CARS_SQL + "SELECT path, line_no, Name, Origin FROM cars WHERE Origin IS NOT NULL"
AMERICAN_CAR_NAMES_SQL = VALID_CARS_SQL + "SELECT path, line_no, Name FROM cars WHERE Origin = 'USA'"
CAR_AVG_HORSEPOWER_SQL = VALID_CARS_SQL + "SELECT avg(Horsepower) AS avg_horsepower FROM cars"
RUNNING_AVG_HORSEPOWER_SQL = CAR_AVG_HORSEPOWER_SQL
CAR_ROW_COUNT_SQL = VALID_CARS_SQL + "SELECT count(*) AS row_count FROM cars"
HOT_ROD_COUNT_SQL = VALID_CARS_SQL + "SELECT count(*) AS hot_rods FROM cars WHERE coalesce(Horsepower, 0) > 140"
CAR_COUNT_BY_ORIGIN_SQL = VALID_CARS_SQL + "SELECT Origin, count(*) AS car_count FROM cars GROUP BY Origin"
CAR_COUNT_BY_KNOWN_ORIGIN_SQL = VALID_CARS_SQL + """
SELECT Origin, count(*) AS car_count FROM cars WHERE Origin IS NOT NULL GROUP BY Origin"""
CAR_NAMES_JOINED_SQL = VALID_CARS_SQL + """
SELECT coalesce(string_agg(Name, ', ' ORDER BY Name COLLATE "C"), '') AS names FROM cars"""
CAR_NAMES_TO_TOPIC_SQL = VALID_CARS_SQL + "SELECT upper(Name) AS key, Name AS value FROM cars"
CAR_STREAM_TO_TABLE_SQL = VALID_CARS_SQL + """
SELECT Name, Miles_per_Gallon, Cylinders, Displacement, Horsepower, Weight_in_lbs, Acceleration, Year, Origin
FROM cars"""
CAR_LATEST_HORSEPOWER_SQL = VALID_CARS_SQL + """
SELECT Name, Horsepower FROM cars
QUALIFY row_number() OVER (PARTITION BY Name ORDER BY modified_ts DESC, path DESC, line_no DESC) = 1"""
CAR_PUSH_TO_ENDPOINT_SQL = VALID_CARS_SQL + "SELECT path, line_no, Name, Horsepower, Origin FROM cars"

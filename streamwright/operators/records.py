"""Record decoders for landed lines, socket lines and topic records.

Every decoder returns a :class:`Decoded` pair: the typed rows and the quarantined input.
One error policy governs bad input:

* ``"quarantine"``: bad lines go to ``rejects`` with their position and raw value;
* ``"drop"``: the same rows, the caller simply ignores ``rejects``;
* ``"fail"`` (the default): the first bad line fails the job, as line parsers that throw
  on malformed input do.

All decoding is built-in expressions, so it runs inside whole-stage code generation on
tables and streams alike.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import parsing as P
from ..functions.text import trim_space

POLICIES = ("fail", "drop", "quarantine")


def with_value_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add ``expr`` as column ``name``, evaluated exactly once per row.

    Decoders test many fields of one parsed value. Left as a plain projection, the
    optimizer pushes those tests below it and repeats the parse inside every predicate;
    producing the value from a one-element ``explode`` keeps it a single computed column.
    """
    return df.select("*", F.explode(F.array(expr)).alias(name))


@dataclass
class Decoded:
    rows: DataFrame
    rejects: DataFrame
    #: Every line with the verdict on it in ``_ok``, where a report needs both at once.
    judged: DataFrame | None = None


def split_by_validity(df: DataFrame, ok: str, out_cols: list, reject_cols: list, policy: str,
                      what: str) -> Decoded:
    """Rows where boolean column ``ok`` holds, and rejects, under an error policy."""
    if policy not in POLICIES:
        raise ValueError(f"policy must be one of {POLICIES}")
    rejects = df.where(~F.col(ok)).select(*reject_cols)
    if policy == "fail":
        guard = F.when(F.col(ok), F.lit(True)).otherwise(
            F.raise_error(F.concat(F.lit(f"malformed {what}: "), F.coalesce(F.col("value").cast("string"), F.lit("null")))))
        rows = df.where(guard).select(*out_cols)
    else:
        rows = df.where(F.col(ok)).select(*out_cols)
    return Decoded(rows, rejects, df)


# --- cars: JSON lines ---------------------------------------------------------------------

#: The declared car record: field name, Spark type, expected JSON type.
CAR_FIELDS = [
    ("Name", "string", "string"),
    ("Miles_per_Gallon", "double", "number"),
    ("Cylinders", "bigint", "number"),
    ("Displacement", "double", "number"),
    ("Horsepower", "bigint", "number"),
    ("Weight_in_lbs", "bigint", "number"),
    ("Acceleration", "double", "number"),
    ("Year", "string", "string"),
    ("Origin", "string", "string"),
]
CAR_COLUMNS = [name for name, _, _ in CAR_FIELDS]
CAR_SCHEMA_DDL = ", ".join(f"{n} {t}" for n, t, _ in CAR_FIELDS)


def decode_json_records(lines: DataFrame, fields: list, required: list, keep: list,
                        policy: str = "fail", what: str = "record") -> Decoded:
    """Decode JSON-object lines against a declared schema.

    ``fields`` lists (name, Spark type, JSON type); ``required`` names fields that must be
    present and non-null. Other fields may be absent or null. A field of the wrong JSON
    type rejects the line, as do malformed JSON and JSON that is not an object.
    """
    parsed = with_value_once(lines.select(*keep, "value"), "_v", P.parse_json(F.col("value")))
    members = {name: P.member(F.col("_v"), f"$.{name}") for name, _, _ in fields}
    ok = P.parsed_object(F.col("value"), F.col("_v"))
    for name, _, json_type in fields:
        m = members[name]
        if name in required:
            ok = ok & ~P.is_absent_or_null(m) & P.typed_member_ok(m, json_type)
        else:
            ok = ok & P.typed_member_ok(m, json_type)
    typed = [P.as_type(members[n], t).alias(n) for n, t, _ in fields]
    staged = parsed.select(*keep, "value", *typed, ok.alias("_ok"))
    return split_by_validity(staged, "_ok", [n for n, _, _ in fields] + keep, keep + ["value"], policy, what)


def decode_cars(lines: DataFrame, policy: str = "fail") -> Decoded:
    """Car records from JSON lines (path, line_no, modified_ts, value).

    A line is a car when it is a JSON object with a string ``Name`` and every other
    present, non-null field has the declared JSON type. Names repeat and stay separate.
    """
    return decode_json_records(lines, CAR_FIELDS, ["Name"], ["path", "line_no", "modified_ts"],
                               policy, "car line")


# --- people: colon-separated lines ----------------------------------------------------------

PEOPLE_COLUMNS = ["id", "firstName", "middleName", "lastName", "gender", "birthDate", "ssn", "salary"]


def decode_people(lines: DataFrame, policy: str = "fail",
                  keep: tuple = ("path", "line_no", "modified_ts")) -> Decoded:
    """``id:firstName:middleName:lastName:gender:birthDate:ssn:salary`` lines.

    Exactly eight fields; integer id and salary (32-bit), a real ISO birth date. Text
    fields are kept as given and an empty middle name stays ''.
    """
    keep = list(keep)
    staged = with_value_once(lines.select(*keep, "value"), "_f", P.fields(F.col("value"), ":"))
    def g(i):
        return P.field(F.col("_f"), i)

    typed = staged.select(
        *keep, "value",
        P.strict_int(g(0), "bigint").alias("id"), g(1).alias("firstName"), g(2).alias("middleName"),
        g(3).alias("lastName"), g(4).alias("gender"), P.iso_date(g(5)).alias("birthDate"),
        g(6).alias("ssn"), P.strict_int(g(7), "int").alias("salary"),
        (F.size("_f") == 8).alias("_n"))
    ok = (F.col("_n") & F.col("id").isNotNull() & F.col("birthDate").isNotNull()
          & F.col("salary").isNotNull())
    typed = typed.withColumn("_ok", ok)
    return split_by_validity(typed, "_ok", PEOPLE_COLUMNS + keep, keep + ["value"], policy, "person line")


# --- stocks: headerless CSV -------------------------------------------------------------------

def decode_stocks(lines: DataFrame, policy: str = "fail",
                  keep: tuple = ("path", "line_no")) -> Decoded:
    """``company,date,price`` lines with dates written like ``Jan 1 2000``."""
    keep = list(keep)
    staged = with_value_once(lines.select(*keep, "value"), "_f", P.fields(F.col("value"), ","))
    typed = staged.select(
        *keep, "value",
        P.field(F.col("_f"), 0).alias("company"),
        P.month_day_year(P.field(F.col("_f"), 1)).alias("date"),
        P.strict_decimal(P.field(F.col("_f"), 2)).alias("value_"),
        (F.size("_f") == 3).alias("_n"))
    ok = (F.col("_n") & (F.length("company") > 0) & F.col("date").isNotNull()
          & F.col("value_").isNotNull())
    typed = typed.withColumn("_ok", ok)
    out = [F.col("company"), F.col("date"), F.col("value_").alias("value")] + keep
    return split_by_validity(typed, "_ok", out, keep + ["value"], policy, "stock line")


# --- socket lines: colour events, storage updates, purchases --------------------------------

def decode_colour_events(lines: DataFrame, policy: str = "fail") -> Decoded:
    """``epochMillis,colour`` lines into (line_id, arrival_ts, created, color)."""
    staged = with_value_once(lines.select("line_id", "arrival_ts", "value"), "_f", P.fields(F.col("value"), ","))
    ms = P.strict_int(P.field(F.col("_f"), 0), "bigint")
    typed = staged.select(
        "line_id", "arrival_ts", "value",
        F.when(ms.between(-62135596800000, 253402300799999), F.timestamp_millis(ms)).alias("created"),
        P.field(F.col("_f"), 1).alias("color"),
        (F.size("_f") == 2).alias("_n"))
    ok = F.col("_n") & F.col("created").isNotNull() & (F.length("color") > 0)
    typed = typed.withColumn("_ok", ok)
    return split_by_validity(typed, "_ok", ["line_id", "arrival_ts", "created", "color"],
                  ["line_id", "value"], policy, "colour line")


def decode_storage_updates(lines: DataFrame, policy: str = "fail") -> Decoded:
    """``postType,count,bytes`` lines; fields are trimmed, bytes may exceed 32 bits."""
    staged = with_value_once(lines.select("line_id", "arrival_ts", "value"), "_f", P.fields(F.col("value"), ","))
    def t(i):
        return trim_space(P.field(F.col("_f"), i))

    typed = staged.select(
        "line_id", "arrival_ts", "value",
        t(0).alias("post_type"), P.strict_int(t(1), "int").alias("post_count"),
        P.strict_int(t(2), "bigint").alias("storage_used"),
        (F.size("_f") == 3).alias("_n"))
    ok = (F.col("_n") & (F.length("post_type") > 0) & F.col("post_count").isNotNull()
          & F.col("storage_used").isNotNull())
    typed = typed.withColumn("_ok", ok)
    return split_by_validity(typed, "_ok", ["line_id", "arrival_ts", "post_type", "post_count", "storage_used"],
                  ["line_id", "value"], policy, "storage line")


def decode_purchases(lines: DataFrame, policy: str = "fail") -> Decoded:
    """JSON purchases ``{"id","time","item","quantity"}``.

    Valid when the line is a JSON object with a string id and a string ISO-8601 instant.
    ``quantity`` is kept only when it is a JSON integer that fits 32 bits.
    """
    staged = with_value_once(lines.select("line_id", "arrival_ts", "value"), "_v", P.parse_json(F.col("value")))
    v = F.col("_v")
    m_id, m_time = P.member(v, "$.id"), P.member(v, "$.time")
    m_item, m_qty = P.member(v, "$.item"), P.member(v, "$.quantity")
    typed = staged.select(
        "line_id", "arrival_ts", "value",
        F.when(P.is_string(m_id), P.as_type(m_id, "string")).alias("id"),
        F.when(P.is_string(m_time), P.iso_instant(P.as_type(m_time, "string"))).alias("time"),
        F.when(~P.is_absent_or_null(m_item), P.as_type(m_item, "string")).alias("item"),
        F.when(P.is_integer(m_qty), P.as_type(m_qty, "int")).alias("quantity"),
        P.parsed_object(F.col("value"), v).alias("_obj"))
    ok = F.col("_obj") & F.col("id").isNotNull() & F.col("time").isNotNull()
    typed = typed.withColumn("_ok", ok)
    return split_by_validity(typed, "_ok", ["line_id", "id", "time", "item", "quantity", "arrival_ts"],
                  ["line_id", "value"], policy, "purchase line")


# --- topic records -----------------------------------------------------------------------------

def decode_topic_text(records: DataFrame) -> DataFrame:
    """Topic records with key and value decoded from UTF-8 bytes (nulls stay null)."""
    return records.select(F.col("key").cast("string").alias("key"),
                          F.col("value").cast("string").alias("value"),
                          "topic", "partition", "offset", "timestamp")


def decode_clicks(records: DataFrame, policy: str = "fail") -> Decoded:
    """``sessionId,clickInterval`` topic values into typed clicks.

    Exactly two comma fields: a non-empty session id (kept as given) and a base-10
    integer interval in milliseconds. Resent records stay separate rows.
    """
    text = records.select("partition", "offset", "timestamp", F.col("value").cast("string").alias("value"))
    staged = with_value_once(text, "_f", P.fields(F.col("value"), ","))
    typed = staged.select(
        "partition", "offset", "timestamp", "value",
        P.field(F.col("_f"), 0).alias("session_id"),
        P.strict_int(P.field(F.col("_f"), 1), "bigint").alias("click_interval"),
        F.coalesce(F.size("_f") == 2, F.lit(False)).alias("_n"))
    ok = F.col("_n") & (F.length("session_id") > 0) & F.col("click_interval").isNotNull()
    typed = typed.withColumn("_ok", F.coalesce(ok, F.lit(False)))
    return split_by_validity(typed, "_ok", ["session_id", "click_interval", "partition", "offset", "timestamp"],
                  ["partition", "offset", "value"], policy, "click record")

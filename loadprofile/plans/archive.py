"""Staging archived readings that are kept as the lines of their CSV files.

Every line comes with its own file's header, since files differ in the order of
their columns.  Lines that can't be read as a reading are set aside with their
file's name, so accepted and rejected lines together are the whole archive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loadprofile.operators.lookups import bounded_broadcast
from loadprofile.plans.staging import read_staged, stage
from loadprofile.schemas import READINGS, SLOTS
from loadprofile.session import run_folder
from loadprofile.sources import tables
from loadprofile.sources.files import write_partitioned

# A field follows a comma; it is quoted, with inner quotes doubled, or runs to the next comma.
FIELD = r',("(?:[^"]++|"")*+"|[^,]*)'
NUMBER = r"\A[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\z"
DATE = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
# Distinct headers that are broadcast.
MAX_HEADERS = 10_000
REJECTED_FOLDERS = 64


def fields(line: str) -> Column:
    """The fields of a CSV line, without their quotes; an empty field is NULL."""
    # Most lines have no quotes, and a plain split is several times faster.
    quoted = F.transform(F.regexp_extract_all(F.concat(F.lit(","), F.col(line)), F.lit(FIELD), F.lit(1)), lambda f: F.when(
        f.rlike(r'(?s)\A".*"\z'), F.replace(F.substring(f, F.lit(2), F.length(f) - 2), F.lit('""'), F.lit('"'))).otherwise(f))
    every = F.when(F.col(line).contains('"'), quoted).otherwise(F.split(line, ",", -1))
    return F.transform(every, lambda f: F.when(f != "", f))


def with_fields(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """The lines with what ``headers`` holds for their header, and their ``fields``.

    Most lines share a few headers, so these are broadcast; joined by a shuffle, the lines of one header would meet in one task.
    """
    joined = lines.join(bounded_broadcast(headers, MAX_HEADERS), "header")
    # Exploding an array of one keeps Spark from splitting the line again for every use of a field.
    return joined.select("*", F.explode(F.array(fields("line"))).alias("fields"))


def parsed(lines: DataFrame) -> DataFrame:
    """The lines with the readings' columns and the boolean ``accepted``.

    Values bind by the names in the line's header, case ignored; further columns are dropped.  A line is rejected when
    it has more or fewer fields than its header, the header lacks a column, the day is no date written as yyyy-MM-dd, or
    a slot is no decimal number.
    """
    names = READINGS.fieldNames()
    # Headers are few; each is read once, into the place of every wanted column.
    headers = lines.select("header").distinct().withColumn("names", F.transform(fields("header"), F.lower))
    headers = headers.select("header", F.size("names").alias("width"), F.array(
        *[F.array_position("names", F.lit(n.lower())).cast("int") for n in names]).alias("places"))
    complete = (F.size("fields") == F.col("width")) & ~F.array_contains("places", 0)
    values = F.when(complete, F.transform("places", lambda p: F.get("fields", p - 1)))
    split = with_fields(lines, headers).select(*lines.columns, F.explode(F.array(values)).alias("values"))
    # Cast as one array: the code for 48 single casts is too long for the JVM to compile, and runs several times slower.
    slots = F.slice("values", 3, len(SLOTS)).try_cast("array<double>")
    split = split.select("*", F.explode(F.array(slots)).alias("slots"))
    text = {n: F.get("values", F.lit(i)) for i, n in enumerate(names)}
    day = F.when(text["day"].rlike(DATE), F.try_to_date(text["day"], "yyyy-MM-dd"))
    numbers = F.forall(F.slice("values", 3, len(SLOTS)), lambda v: v.isNull() | v.rlike(NUMBER))
    accepted = F.col("values").isNotNull() & (text["day"].isNull() | day.isNotNull()) & numbers
    return split.select(
        *lines.columns, F.coalesce(accepted, F.lit(False)).alias("accepted"), text["LCLid"].alias("LCLid"), day.alias("day"),
        *[F.get("slots", F.lit(i)).alias(s) for i, s in enumerate(SLOTS)])


def write_rejected(rejected: DataFrame, path: str, **how) -> None:
    """Write rejected lines with their file's name, in a fixed number of folders however many files there are."""
    write_partitioned(rejected.withColumn("bucket", rejected_bucket("file")), path, "bucket", **how)


def rejected_bucket(file: str) -> Column:
    """The folder of a file's rejected lines."""
    return F.pmod(F.xxhash64(file), F.lit(REJECTED_FOLDERS))


def stage_lines(lines: DataFrame, staged_path: str, rejected_path: str) -> None:
    """Write accepted lines as readings, one folder per day, and rejected lines as they came.

    Both replace what earlier runs wrote there, each only once its own write has succeeded.
    """
    rows = parsed(lines)
    stage(rows.where("accepted"), staged_path)
    write_rejected(rows.where("NOT accepted").select(*lines.columns), rejected_path, replace="table")


def stage_archive(spark: SparkSession, root: str) -> DataFrame:
    """Stage the archived CSV lines by day and set unreadable ones aside; returns the staged table."""
    base = run_folder(spark, "archive")
    stage_lines(tables.read_table(spark, root, "raw_lines"), f"{base}/staged", f"{base}/rejected")
    return read_staged(spark, f"{base}/staged")


def csv_values(lines: DataFrame) -> DataFrame:
    """(column_name, value): every field of every line that has as many fields as its header; names in lower case."""
    headers = lines.select("header").distinct().select("header", F.transform(fields("header"), F.lower).alias("names"))
    split = with_fields(lines, headers).where(F.size("names") == F.size("fields"))
    return split.select(F.explode(F.arrays_zip("names", "fields")).alias("f")).select(
        F.col("f.names").alias("column_name"), F.col("f.fields").alias("value"))


def value_type(value: str) -> Column:
    """The narrowest type that holds a text exactly as it is written; NULL is ``empty``."""
    v = F.col(value)
    return (F.when(v.isNull(), "empty")
            .when(v.rlike(r"\A[+-]?[0-9]+\z") & v.try_cast("bigint").isNotNull(), "bigint")
            .when(v.rlike(NUMBER), "double")
            .when(v.rlike(DATE) & F.try_to_date(v, "yyyy-MM-dd").isNotNull(), "date")
            .otherwise("string"))


def inferred_types(lines: DataFrame) -> DataFrame:
    """Per column and type of value: how many values, the first in byte order, and the type that fits the whole column.

    Equal values are counted first, in a hash table.  Grouping all of them for the first text at once would sort them, as Spark
    keeps no texts in that table.  A value that widens its column is named by the row of its type.
    """
    distinct = csv_values(lines).groupBy("column_name", "value").agg(F.count("*").alias("n"))
    kinds = distinct.groupBy("column_name", value_type("value").alias("value_type")).agg(
        F.sum("n").alias("values"), F.min("value").alias("example"))
    found = F.array_sort(F.collect_set(F.when(F.col("value_type") != "empty", F.col("value_type"))).over(Window.partitionBy("column_name")))
    narrowest = (F.when(F.size("found") == 1, F.col("found")[0])
                 .when(F.col("found") == F.array(F.lit("bigint"), F.lit("double")), "double").otherwise("string"))
    return kinds.withColumn("found", found).select("column_name", "value_type", narrowest.alias("column_type"), "values", "example")


def infer_csv_types(spark: SparkSession, root: str) -> DataFrame:
    """The type of every column of the archived CSV files, and the values that keep it from being narrower."""
    return inferred_types(tables.read_table(spark, root, "raw_lines"))

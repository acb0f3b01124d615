"""Headerless CSV scans and writes, and the CSV to Parquet conversion.

Options are set explicitly on both sides of a round trip: doubled quotes (RFC 4180), quoted
fields spanning lines, spaces kept at both ends of a field (Spark trims them on write by
default), timestamps as ISO-8601 UTC text with microseconds.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelstat import schemas

ROUND_TRIP_OPTIONS = {
    "header": "false",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}


def read_csv_typed(spark: SparkSession, path: str, schema: T.StructType, mode: str = "PERMISSIVE") -> DataFrame:
    """Typed scan of headerless CSV with quoted commas, doubled quotes and multi-line fields."""
    reader = spark.read.schema(schema).options(**ROUND_TRIP_OPTIONS).option("mode", mode)
    if not any(isinstance(field.dataType, T.StringType) for field in schema):
        # only text can hold line breaks; without it Spark may read one large file in several tasks
        reader = reader.option("multiLine", "false")
    return reader.csv(path)


def read_csv_strings(spark: SparkSession, path: str, sep: str = ",") -> DataFrame:
    """Headerless CSV, every column a string (``_c0``, ``_c1``, ...)."""
    return spark.read.options(**ROUND_TRIP_OPTIONS).option("sep", sep).csv(path)


#: Types of columns from narrow to wide, each with the form its values have.  Digits are matched
#: possessively, so a value that is no number is not tried again with fewer of them.
INFERRED_TYPES = {
    "int": r"[+-]?[0-9]+",
    "bigint": r"[+-]?[0-9]+",
    "double": r"[+-]?([0-9]++([.][0-9]*+)?|[.][0-9]++)([eE][+-]?[0-9]++)?|NaN",
    "timestamp": r"[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}([.][0-9]+)?)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)?)?",
}


#: Bytes of text whose values one task tells apart.
TEXT_PER_TASK = 32 << 20


def spread_text(spark: SparkSession, path: str, text: DataFrame) -> DataFrame:
    """The records of ``text``, read from ``path``, in parts of about ``TEXT_PER_TASK`` bytes.

    A file whose fields may hold line breaks is read by one task, however long it is.
    """
    size = spark.read.format("binaryFile").load(path).agg(F.sum("length")).first()[0] or 0
    return text.repartition(-(-size // TEXT_PER_TASK)) if size > TEXT_PER_TASK else text


def column_profile(text: DataFrame) -> DataFrame:
    """One row per column of ``text`` (all strings): position, type, filled and distinct values.

    The type is the first of int, bigint, double, timestamp and string that all filled values fit;
    a column without any is a string.  Every task reduces its rows to the distinct values of each
    column with the widest type they need, so a column of few values costs one row a value and task.
    """
    widest = F.lit(len(INFERRED_TYPES))
    for level, (name, form) in reversed(list(enumerate(INFERRED_TYPES.items()))):
        fits = F.col("value").rlike(f"^({form})$") & ~F.endswith("value", F.lit("\n")) & F.col("value").try_cast(name).isNotNull()
        widest = F.when(fits, level).otherwise(widest)
    fields = F.posexplode(F.array(*text.columns).cast("array<string>")).alias("position", "value")
    # texts of 16 bytes and more are told apart by their digest, which has 16; shorter ones stand for themselves
    content = F.col("value").cast("binary")
    told_by = F.when(F.octet_length(content) < 16, content).otherwise(F.unhex(F.md5(content))).alias("told_by")
    values = text.select(fields).groupBy("position", told_by).agg(
        F.count_if(F.col("value") != "").alias("filled"), F.max(F.when(F.col("value") != "", widest)).alias("level")
    )
    names = F.array(*map(F.lit, [*INFERRED_TYPES, "string"]))
    return values.groupBy("position").agg(
        F.get(names, F.coalesce(F.max("level"), F.lit(len(INFERRED_TYPES)))).alias("type"),
        F.sum("filled").alias("filled"),
        F.count_if(F.col("filled") > 0).alias("distinct_values"),
    )


def with_types(text: DataFrame, types: Sequence[str]) -> DataFrame:
    """Columns of strings as ``types``; empty fields become null."""
    return text.select(*(F.when(F.col(name) != "", F.col(name)).try_cast(kind).alias(name) for name, kind in zip(text.columns, types, strict=True)))


def read_csv_inferred(spark: SparkSession, path: str, names: Sequence[str] = ()) -> DataFrame:
    """Headerless CSV with the narrowest types that hold all values, renamed to ``names``.

    This takes a pass of its own over the data.  Empty fields are null.
    """
    text = read_csv_strings(spark, path)
    typed = with_types(text, [row.type for row in sorted(column_profile(spread_text(spark, path, text)).collect())])
    return typed.toDF(*names[: len(typed.columns)], *typed.columns[len(names) :])


def delivery_profile(spark: SparkSession, sources: Mapping[str, str]) -> DataFrame:
    """For each named CSV delivery of unknown layout, its columns' types, filled and distinct values.

    Each file is read as text to find the types, and once more with them: ``filled`` counts the
    values that arrive in their typed column, so none that the types would lose.
    The first record decides how many columns a delivery has.
    """
    rows = []
    for name, path in sources.items():
        text = read_csv_strings(spark, path)
        found = sorted(column_profile(spread_text(spark, path, text)).collect())
        typed = with_types(text, [row.type for row in found])
        filled = typed.agg(*(F.count(column) for column in typed.columns)).first() if found else ()
        rows += [(name, row.position, row.type, count, row.distinct_values) for row, count in zip(found, filled, strict=True)]
    return spark.createDataFrame(rows, "table string, position int, type string, filled bigint, distinct_values bigint")


def read_delimited_lines(spark: SparkSession, path: str, schema: T.StructType, sep: str = ",") -> DataFrame:
    """Plain text lines split on ``sep`` (no quoting), fields cast to ``schema`` by position.

    Trailing extra fields are ignored; a field that does not cast becomes null.
    """
    parts = F.split(F.col("value"), sep, -1)
    return spark.read.text(path).select(
        *[F.get(parts, i).try_cast(field.dataType).alias(field.name) for i, field in enumerate(schema.fields)]
    )


def write_csv(df: DataFrame, path: str, mode: str = "overwrite", single_file: bool = False) -> None:
    """Write headerless CSV that :func:`read_csv_typed` reads back to the same rows."""
    out = df.coalesce(1) if single_file else df
    out.write.mode(mode).options(**ROUND_TRIP_OPTIONS).csv(path)


def csv_to_parquet(spark: SparkSession, sources: Mapping[str, str], out_dir: str,
                   table_schemas: Mapping[str, T.StructType] | None = None, mode: str = "PERMISSIVE") -> DataFrame:
    """Read each named CSV table with its schema and write it as Parquet, replacing earlier output.

    Returns one row per table: its name and the row count of the written Parquet table.
    Rows are counted as they are written, so no table is opened again.
    """
    known = dict(table_schemas or schemas.TABLES)
    counts = []
    for name, path in sources.items():
        written = Observation()
        table = read_csv_typed(spark, path, known[name], mode).observe(written, F.count(F.lit(1)).alias("rows"))
        table.write.mode("overwrite").parquet(f"{out_dir.rstrip('/')}/{name}.parquet")
        counts.append((name, written.get["rows"]))
    return spark.createDataFrame(counts, "table STRING, rows BIGINT")

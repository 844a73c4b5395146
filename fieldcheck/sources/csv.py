"""Headed CSV files: typed loads by column name, and ordered report exports.

Spark's CSV defaults lose data, so both directions state what they do:

* text with white space, commas or quotes is written in quotes, inner quotes
  doubled; an empty string is a quoted empty field and NULL an unquoted one;
* columns are read by the names in the header, in any order, never inferred, and
  a value that does not convert to its declared type stops the load instead of
  turning NULL.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..model import conform
from ..operators.transforms import apply_defaults
from ..schema import TABLES

TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

NULL_MARKER = "\x01\x02\x01"  # what the reader takes unquoted empty fields for; texts must not equal it

READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "nullValue": NULL_MARKER,
    "mode": "FAILFAST",
    "dateFormat": "yyyy-MM-dd",
    "timestampFormat": TIMESTAMP_FORMAT,
    "encoding": "UTF-8",
    "enforceSchema": "false",
}


def read_csv_table(spark: SparkSession, path: str | list[str], table: str) -> DataFrame:
    """Read a table's CSV export (a file, a folder or a list of files with the same header) with its declared types.

    Columns are found by name, whatever their order; others are ignored. An
    omitted column gets its declared default, or NULL if it is optional; without
    any other column, or with a value that does not convert, the load fails.
    """
    spec = TABLES[table]
    header = spark.read.options(**READ_OPTIONS).csv(path).schema
    feed = apply_defaults(spark.read.options(**READ_OPTIONS).schema(header).csv(path), table)
    missing = [c for c in spec.columns if c.name not in feed.columns]
    if needed := [c.name for c in missing if c.required]:
        raise ValueError(f"{path} has no column {', '.join(needed)}")
    feed = feed.withColumns({c.name: F.lit(None).cast("string") for c in missing})
    return conform(coerce_types(feed, table), spec)


def read_changed_csv(spark: SparkSession, path: str, table: str, threads: int = 16) -> DataFrame:
    """Read a folder of CSV files whose headers may differ in columns and order, each as :func:`read_csv_table` does.

    Only the first record of every file is read to learn its header. Files with the
    same header are then read together, so the plan grows with the number of
    layouts, not of files.
    """
    files = [r["path"] for r in spark.read.format("binaryFile").load(path).select("path").collect()]
    header = lambda file: tuple(spark.read.options(**READ_OPTIONS).csv(file).columns)
    layouts: dict[tuple[str, ...], list[str]] = {}
    with ThreadPoolExecutor(threads) as pool:
        for columns, file in zip(pool.map(header, files), files):
            layouts.setdefault(columns, []).append(file)
    if not layouts:
        raise FileNotFoundError(f"no file under {path}")
    return reduce(DataFrame.unionByName, (read_csv_table(spark, group, table) for group in layouts.values()))


def coerce_types(df: DataFrame, table: str, lenient: bool = False) -> DataFrame:
    """Convert columns by name to the declared types; a bad value fails, or turns into NULL if ``lenient``."""

    def convert(name: str, dtype: T.DataType) -> Column:
        value = F.col(name).try_cast(dtype)
        if lenient:
            return value
        said = F.concat(F.lit(f"{name} is no {dtype.simpleString()}: "), F.col(name).cast("string"))
        return F.when(value.isNull() & F.col(name).isNotNull(), F.raise_error(said)).otherwise(value)

    return df.select(*(convert(c.name, c.dtype).alias(c.name) for c in TABLES[table].columns))


def csv_field(name: str, dtype: T.DataType) -> Column:
    """A column as CSV text, in quotes where needed."""
    value = F.col(f"`{name}`")
    if isinstance(dtype, T.TimestampType):
        return F.coalesce(F.date_format(value, TIMESTAMP_FORMAT), F.lit(""))
    if not isinstance(dtype, T.StringType):
        return F.coalesce(value.cast("string"), F.lit(""))
    quoted = F.concat(F.lit('"'), F.replace(value, F.lit('"'), F.lit('""')), F.lit('"'))
    return (
        F.when(value.isNull(), "")
        .when(value == NULL_MARKER, F.raise_error(F.lit(f"{name} holds the text that marks NULL")))
        .when((value == "") | value.rlike(r'[\s",]'), quoted)
        .otherwise(value)
    )


def write_csv(
    df: DataFrame, path: str, order_by: Sequence[str] | None = None, single_file: bool = False, rows_per_file: int = 1_000_000
) -> None:
    """Write ``df`` as headed UTF-8 CSV at ``path`` (a new folder), rows sorted by ``order_by`` if given.

    A sorted write keeps the order across part files (part numbers follow the
    sort ranges). ``single_file`` sorts and writes in one task, which is meant for
    reports whose size does not grow with the data. All others are cut into files of
    ``rows_per_file``, since a reader must take each file whole: texts may span lines.
    """
    out = df.repartition(1) if single_file else df
    if order_by:
        out = out.sortWithinPartitions(*order_by) if single_file else out.orderBy(*order_by)
    line = F.concat_ws(",", *(csv_field(f.name, f.dataType) for f in df.schema))
    place = F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1)  # within the part file
    header = ",".join(df.columns)
    first = F.col("place") == 0 if single_file else F.col("place") % rows_per_file == 0
    headed = out.select(line.alias("line"), place.alias("place")).select(
        F.when(first, F.concat(F.lit(header + "\n"), "line")).otherwise(F.col("line")).alias("value")
    )
    headed.write.mode("errorifexists").option("maxRecordsPerFile", 0 if single_file else rows_per_file).text(path)
    if df.sparkSession.read.text(path).isEmpty():
        df.sparkSession.createDataFrame([(header,)], "value string").coalesce(1).write.mode("append").text(path)


def read_csv(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read CSV written by :func:`write_csv` with the given schema."""
    return spark.read.options(**READ_OPTIONS).schema(schema).csv(path)

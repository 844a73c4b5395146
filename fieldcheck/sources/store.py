"""Stored tables under a folder: published snapshots and append-only tables.

A *published* table is replaced as a whole (reports, dashboard datasets, the
equipment table after a status refresh). Every write goes to a new snapshot
folder ``<location>/<name>/snapshot=<id>``; only after Spark has committed that
write is the id appended to ``<location>/<name>/_published``. Readers take the
newest published id, so they never see a half-written table, a rerun after a
stop replaces the earlier content instead of adding to it, and a job can read
the current snapshot of a table while it writes the next one. Nothing is ever
deleted: earlier snapshots stay until the operator's retention removes them.

An *append-only* table (raw inspection feeds, the clean intake table) is a
plain Parquet folder written with ``mode("append")``: new files are added and
earlier files are never rewritten.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_MARKERS = "_published"


def new_id() -> str:
    """A sortable, unique id: UTC time to the microsecond, then random hex."""
    return dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f") + "-" + uuid.uuid4().hex[:12]


def workspace(spark: SparkSession, purpose: str = "fieldcheck") -> str:
    """A new folder under the session's ``spark.checkpoint.dir`` for jobs given no explicit location."""
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        raise ValueError("no location given and spark.checkpoint.dir is not set")
    return f"{base.rstrip('/')}/{purpose}/{new_id()}"


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Session settings that hold for what runs inside, and are put back afterwards."""
    before = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def sized_tasks(spark: SparkSession, rows: int, rows_per_task: int = 500_000) -> dict[str, str]:
    """Settings under which a task gets about ``rows_per_task`` of ``rows`` narrow rows, however many there are.

    Spark joins small shuffle partitions by their compressed size, which says little
    about the memory that sorted keys and dates take once they are read.
    """
    return {
        "spark.sql.shuffle.partitions": str(max(spark.sparkContext.defaultParallelism, -(-rows // rows_per_task))),
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.files.maxPartitionBytes": "32m",
    }


def write_step(df: DataFrame, path: str, rows: int | None = None) -> DataFrame:
    """Write an intermediate table to the new folder ``path`` and return it read back.

    What the write shuffled is removed from the executors' disks as soon as it is
    done, not when the driver next collects garbage. So a job of many steps needs
    disk for its largest step, not for all of them. With ``rows``, the size of the
    largest table in it, the step runs in :func:`sized_tasks`.
    """
    spark = df.sparkSession
    tasks = {} if rows is None else sized_tasks(spark, rows)
    with settings(spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"} | tasks):
        df.write.parquet(path)
    return spark.read.parquet(path)


def table_path(location: str, name: str) -> str:
    return f"{location.rstrip('/')}/{name}"


def publish(df: DataFrame, location: str, name: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as the next snapshot of table ``name`` and publish it; returns the snapshot id."""
    snap = new_id()
    path = f"{table_path(location, name)}/snapshot={snap}"
    writer = df.write.mode("errorifexists").format("parquet")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    spark = df.sparkSession
    marker = spark.createDataFrame([(snap,)], T.StructType([T.StructField("snapshot", T.StringType())]))
    marker.coalesce(1).write.mode("append").format("json").save(f"{table_path(location, name)}/{_MARKERS}")
    return snap


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether there is a file or folder at ``path``, in any store that Spark reads."""
    try:
        spark.read.text(path)
    except AnalysisException as err:
        if err.getCondition() == "PATH_NOT_FOUND":
            return False
        raise
    return True


def current_snapshot(spark: SparkSession, location: str, name: str) -> str | None:
    """Id of the newest published snapshot of ``name``, or None if it was never published."""
    markers = f"{table_path(location, name)}/{_MARKERS}"
    if not path_exists(spark, markers):
        return None
    return spark.read.schema("snapshot string").json(markers).agg(F.max("snapshot").alias("s")).first()["s"]


def read_published(spark: SparkSession, location: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    """The newest published snapshot of table ``name``."""
    snap = current_snapshot(spark, location, name)
    if snap is None:
        raise FileNotFoundError(f"table {name!r} has no published snapshot under {location}")
    reader = spark.read.format("parquet")
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(f"{table_path(location, name)}/snapshot={snap}")


def append(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Add ``df``'s rows to the append-only table at ``path`` without touching earlier files."""
    writer = df.write.mode("append").format("parquet")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)

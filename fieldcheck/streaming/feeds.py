"""Structured Streaming jobs over inspection and incident feeds landing as Parquet files.

All three jobs record their progress (source offsets and operator state) in a
checkpoint folder, so a stopped job resumes where it left off, and all three
write through sinks that commit each micro-batch exactly once:

* :func:`run_inspection_intake` drops records already loaded (the same
  InspectionID) with a stateful de-duplication and appends the rest to a
  Parquet file sink, whose commit log makes every batch appear once;
* :func:`run_daily_inspection_counts` counts distinct inspections per day and
  result: the same de-duplication feeds a running aggregation whose complete
  result is published as a table snapshot after every batch;
* :func:`run_incident_counts` splits incidents into on time (logged within 30
  days of the incident date) and late by a per-row rule, so the counts do not
  depend on how the feed is cut into batches; late incidents also go to their
  own file sink.

De-duplication keys on InspectionID alone and keeps every key it has seen
(state is spread over the shuffle partitions; the RocksDB state store keeps it
on local disk), so a copy is recognised however late it arrives and no late
record is ever dropped.

The jobs run with ``availableNow`` by default: they take everything present,
stop, and pick up new files on the next run. Pass ``continuous=True`` to keep
them running on a processing-time trigger instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..functions.exprs import month_label
from ..schema import INCIDENTS, INSPECTIONS
from ..sources.store import publish, read_published

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _use_rocksdb(spark: SparkSession) -> None:
    key = "spark.sql.streaming.stateStore.providerClass"
    if not spark.conf.get(key, None) or spark.conf.get(key).endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(key, ROCKSDB)


def read_feed(spark: SparkSession, source: str, table: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of the Parquet files landing in ``source``, with the table's declared schema."""
    schema = {"inspections": INSPECTIONS, "incidents": INCIDENTS}[table].struct
    reader = spark.readStream.schema(schema).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(source)


def _start(writer, checkpoint: str, continuous: bool, trigger_seconds: int) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    if continuous:
        writer = writer.trigger(processingTime=f"{trigger_seconds} seconds")
    else:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def _finish(query: StreamingQuery, continuous: bool) -> StreamingQuery:
    if not continuous:
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()
    return query


def unique_inspections(stream: DataFrame) -> DataFrame:
    """The stream without records already seen under the same InspectionID."""
    return stream.dropDuplicates(["InspectionID"])


def run_inspection_intake(
    spark: SparkSession,
    source: str,
    clean_path: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    continuous: bool = False,
    trigger_seconds: int = 60,
) -> StreamingQuery:
    """Append each newly logged inspection record once to the clean table at ``clean_path``."""
    _use_rocksdb(spark)
    feed = unique_inspections(read_feed(spark, source, "inspections", max_files_per_trigger))
    writer = feed.writeStream.format("parquet").option("path", clean_path).outputMode("append")
    return _finish(_start(writer, checkpoint, continuous, trigger_seconds), continuous)


def read_clean_inspections(spark: SparkSession, clean_path: str) -> DataFrame:
    """The clean table written by :func:`run_inspection_intake` (committed batches only)."""
    return spark.read.schema(INSPECTIONS.struct).parquet(clean_path)


def run_daily_inspection_counts(
    spark: SparkSession,
    source: str,
    location: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    continuous: bool = False,
    trigger_seconds: int = 60,
    name: str = "daily_inspection_counts",
) -> StreamingQuery:
    """Keep ``<location>/<name>`` equal to distinct inspections per (InspectionDate, Result) seen so far."""
    _use_rocksdb(spark)
    feed = unique_inspections(read_feed(spark, source, "inspections", max_files_per_trigger))
    counts = feed.groupBy("InspectionDate", "Result").agg(F.count(F.lit(1)).alias("Inspections"))

    def store(batch: DataFrame, batch_id: int) -> None:
        publish(batch.withColumn("BatchID", F.lit(batch_id).cast("long")), location, name)

    writer = counts.writeStream.outputMode("complete").foreachBatch(store)
    return _finish(_start(writer, checkpoint, continuous, trigger_seconds), continuous)


def read_daily_inspection_counts(spark: SparkSession, location: str, name: str = "daily_inspection_counts") -> DataFrame:
    return read_published(spark, location, name).select("InspectionDate", "Result", "Inspections")


def on_time(logged_at: F.Column, incident_date: F.Column, allowed_days: int = 30) -> F.Column:
    """Logged before midnight UTC starting ``incident_date + allowed_days``, whatever the session time zone."""
    deadline_days = F.unix_date(F.date_add(incident_date, allowed_days)).cast("long")
    return F.unix_micros(logged_at) < deadline_days * F.lit(86_400_000_000)


def run_incident_counts(
    spark: SparkSession,
    source: str,
    location: str,
    late_path: str,
    checkpoint: str,
    allowed_days: int = 30,
    max_files_per_trigger: int | None = None,
    continuous: bool = False,
    trigger_seconds: int = 60,
    name: str = "incident_counts",
) -> tuple[StreamingQuery, StreamingQuery]:
    """Monthly on-time and late incident counts per severity, and late incidents in their own table."""
    _use_rocksdb(spark)
    feed = read_feed(spark, source, "incidents", max_files_per_trigger).withColumn(
        "_on_time", on_time(F.col("LoggedAt"), F.col("IncidentDate"), allowed_days)
    )
    counts = feed.groupBy(month_label(F.col("IncidentDate")).alias("IncidentMonth"), "Severity").agg(
        F.count_if(F.col("_on_time")).alias("IncidentCount"),
        F.count_if(~F.col("_on_time")).alias("LateCount"),
    )

    def store(batch: DataFrame, batch_id: int) -> None:
        publish(batch.withColumn("BatchID", F.lit(batch_id).cast("long")), location, name)

    late = feed.where(~F.col("_on_time")).drop("_on_time")
    q_counts = _start(
        counts.writeStream.outputMode("complete").foreachBatch(store),
        f"{checkpoint.rstrip('/')}/counts",
        continuous,
        trigger_seconds,
    )
    q_late = _start(
        late.writeStream.format("parquet").option("path", late_path).outputMode("append"),
        f"{checkpoint.rstrip('/')}/late",
        continuous,
        trigger_seconds,
    )
    return _finish(q_counts, continuous), _finish(q_late, continuous)


def read_incident_counts(spark: SparkSession, location: str, name: str = "incident_counts") -> DataFrame:
    return read_published(spark, location, name).select(
        "IncidentMonth", "Severity", F.col("IncidentCount").cast("long"), F.col("LateCount").cast("long")
    )

"""Jobs that store what they compute: reports, dashboard datasets, table refreshes, quarantine, CSV loads.

Every job writes under a ``location`` folder through :mod:`fieldcheck.sources.store`,
so a rerun replaces what an earlier (possibly interrupted) run published and a
reader always sees complete tables. Each job returns a DataFrame read back from
what it stored.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.exprs import DateLike, next_due, status_for
from ..functions.joins import hot_keys, join_hot_keys_apart
from ..model import Model, conform
from ..operators import dashboard as V
from ..operators import quality as Q
from ..operators import reports as R
from ..operators.inspections import INSPECTION_COLUMNS
from ..operators.report_views import REPORT_VIEWS, create_report_views
from ..operators.transforms import days_overdue, with_compliance_status
from ..schema import DEFAULT_AS_OF, DEFAULT_CYCLE_DAYS, EQUIPMENT, INSPECTIONS, KNOWN_RESULTS, TABLES
from ..sources import csv as C
from ..sources.store import append, current_snapshot, new_id, path_exists, publish, read_published

REPORT_ORDER = {
    "compliance_by_region": ["Region", "Industry"],
    "overdue_equipment": ["EquipmentID"],
    "technician_performance": ["TechnicianID"],
    "incident_trends": ["IncidentMonth", "Industry", "Severity"],
    "customer_risk_score": ["CustomerID"],
    "training_summary": ["CustomerName", "Industry"],
}
#: Reports of which the size does not grow with the data, written as one file.
SUMMARIES = ("compliance_by_region", "incident_trends")


def _counts(spark: SparkSession, label: str, counts: list[tuple[str, int]]) -> DataFrame:
    schema = T.StructType([T.StructField(label, T.StringType()), T.StructField("RowCount", T.LongType())])
    return spark.createDataFrame(counts, schema)


def _published_counts(spark: SparkSession, location: str, names: Sequence[str], label: str) -> DataFrame:
    """One row per stored table with its row count, read back from the published snapshots."""
    frames = [
        read_published(spark, location, name).agg(F.count(F.lit(1)).alias("RowCount")).select(
            F.lit(name).alias(label), "RowCount"
        )
        for name in names
    ]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def materialize_reports(m: Model, location: str, as_of: DateLike = DEFAULT_AS_OF) -> DataFrame:
    """Store the six reports as pre-aggregated tables; returns ReportName and the rows stored."""
    spark = m.equipment.sparkSession
    for name in R.REPORTS:
        publish(R.build_report(m, name, as_of), location, name)
    return _published_counts(spark, location, list(R.REPORTS), "ReportName")


def register_report_views(spark: SparkSession, path: str, as_of: DateLike = DEFAULT_AS_OF) -> DataFrame:
    """Define the six reporting views over the tables under ``path``, replacing earlier definitions.

    Every query of a view reads the tables as they are then. Returns ViewName and
    the row count of a full query.
    """
    create_report_views(spark, path, as_of)
    return reduce(
        DataFrame.unionByName,
        (spark.sql(f"SELECT '{view}' AS ViewName, count(*) AS RowCount FROM {view}") for view in REPORT_VIEWS),
    )


def export_report_csv(m: Model, location: str, report: str = "compliance_by_region", as_of: DateLike = DEFAULT_AS_OF) -> DataFrame:
    """Write a report as headed CSV in its stated order to a new folder and return it read back; summaries are one file."""
    df = R.build_report(m, report, as_of)
    C.write_csv(df, location, order_by=REPORT_ORDER[report], single_file=report in SUMMARIES)
    return C.read_csv(df.sparkSession, location, df.schema)


def unfinished_run(spark: SparkSession, location: str, as_of: DateLike) -> str | None:
    """The id of the newest daily run for ``as_of`` if it has not published its exports."""
    if current_snapshot(spark, location, "quality_checks") is None:
        return None
    last = read_published(spark, location, "quality_checks").select("RunID", "AsOf").first()
    done = current_snapshot(spark, location, "exports")
    return last["RunID"] if last["AsOf"] == str(as_of) and (done or "") < last["RunID"] else None


def exported_report(stored: DataFrame, name: str, folder: str) -> str:
    """Path of the CSV export of a stored report under ``folder``, written unless all of it is there."""
    spark = stored.sparkSession
    target = f"{folder}/{name}"
    if path_exists(spark, target):
        if C.read_csv(spark, target, stored.schema).count() == stored.count():
            return target
        target = f"{target}-{new_id()}"  # an export was cut off there
    C.write_csv(stored, target, order_by=REPORT_ORDER[name], single_file=name in SUMMARIES)
    return target


def daily_reporting_run(m: Model, location: str, as_of: DateLike = DEFAULT_AS_OF) -> DataFrame:
    """Quality gate, then the six reports stored and exported as CSV; returns the five check rows.

    The check counts are stored with the run (``quality_checks``) so a reader can
    weigh the data behind the reports. A run that stopped is taken up by the next
    one for the same date: reports that it stored and exported stay as they are,
    so each file is there once. The table ``exports`` names the files.
    """
    spark = m.equipment.sparkSession
    run = unfinished_run(spark, location, as_of)
    if run is None:
        run = new_id()
        checks = Q.quality_suite(m).withColumn("RunID", F.lit(run)).withColumn("AsOf", F.lit(str(as_of)))
        publish(checks, location, "quality_checks")
    exported = []
    for name in R.REPORTS:
        # ids sort by time: a newer snapshot belongs to this run
        if (current_snapshot(spark, location, name) or "") < run:
            publish(R.build_report(m, name, as_of), location, name)
        folder = f"{location.rstrip('/')}/exports/run={run}"
        exported.append((name, exported_report(read_published(spark, location, name), name, folder)))
    schema = T.StructType([T.StructField("ReportName", T.StringType()), T.StructField("Path", T.StringType())])
    publish(spark.createDataFrame(exported, schema).withColumn("RunID", F.lit(run)), location, "exports")
    return read_published(spark, location, "quality_checks").select("CheckName", "IssuesFound")


DASHBOARD_DATASETS = {
    "compliance_kpis": V.compliance_kpis,
    "status_by_region": V.status_by_region,
    "technician_workload": V.technician_workload,
    "technician_inspections": V.technician_inspections,
    "incidents_by_month_severity": V.incidents_by_month_severity,
    "incidents_by_severity": V.incidents_by_severity,
    "top_risk_accounts": V.top_risk_accounts,
}


def refresh_dashboard_datasets(m: Model, location: str, as_of: DateLike = DEFAULT_AS_OF) -> DataFrame:
    """Write every dataset behind the three pages plus equipment with days overdue; returns DatasetName, RowCount."""
    spark = m.equipment.sparkSession
    for name, build in DASHBOARD_DATASETS.items():
        publish(build(m), location, name)
    publish(days_overdue(m.equipment, as_of), location, "days_overdue")
    return _published_counts(spark, location, [*DASHBOARD_DATASETS, "days_overdue"], "DatasetName")


def load_source_csv(spark: SparkSession, csv_location: str, location: str) -> DataFrame:
    """Load ``<csv_location>/<table>`` CSV exports of the seven tables into typed stored tables.

    Returns TableName and the rows stored. A field that does not convert to its
    declared type stops the load.
    """
    for name in TABLES:
        publish(C.read_csv_table(spark, f"{csv_location.rstrip('/')}/{name}", name), location, name)
    return _published_counts(spark, location, list(TABLES), "TableName").withColumnRenamed("RowCount", "RowsLoaded")


def load_equipment_feed(spark: SparkSession, csv_path: str, location: str, as_of: DateLike = DEFAULT_AS_OF) -> DataFrame:
    """Dashboard load of the equipment export: typed columns plus DaysOverdue as of the refresh date."""
    typed = C.read_csv_table(spark, csv_path, "equipment")
    publish(days_overdue(typed, as_of), location, "equipment_feed")
    return read_published(spark, location, "equipment_feed")


def replace_table(df: DataFrame, location: str, name: str, table: str | None = None) -> DataFrame:
    """Replace stored table ``name`` with ``df``'s rows under the declared schema and return it read back.

    The new rows go to a new snapshot, so the job may read the old content of
    the same table while it writes; the old content stops being visible once the
    new snapshot is published.
    """
    spec = TABLES.get(table or name)
    rows = conform(df, spec) if spec is not None else df
    publish(rows, location, name)
    return read_published(df.sparkSession, location, name)


def append_rows(df: DataFrame, path: str, table: str = "inspections") -> DataFrame:
    """Append a batch to the append-only table at ``path`` and return the whole table read back."""
    spec = TABLES[table]
    append(conform(df, spec), path)
    return df.sparkSession.read.schema(spec.struct).parquet(path)


def refresh_equipment_status(
    spark: SparkSession,
    location: str,
    as_of: DateLike = DEFAULT_AS_OF,
    cycle_days: int = DEFAULT_CYCLE_DAYS,
    name: str = "equipment",
) -> DataFrame:
    """Recompute NextDueDate and Status of every item in the stored equipment table and store the result.

    The update is by key over the whole table; rerunning with the same
    parameters yields the same rows.
    """
    current = conform(read_published(spark, location, name), EQUIPMENT)
    publish(with_compliance_status(current, as_of, cycle_days).select(*EQUIPMENT.column_names), location, name)
    return read_published(spark, location, name)


def merge_inspections_into_equipment(
    spark: SparkSession,
    location: str,
    inspections: DataFrame,
    as_of: DateLike = DEFAULT_AS_OF,
    cycle_days: int = DEFAULT_CYCLE_DAYS,
    name: str = "equipment",
) -> DataFrame:
    """Fold inspections into the stored equipment table, keyed by EquipmentID.

    An item with inspections takes the later of its stored last-inspection date
    and its latest inspection date; its due date and status are recomputed.
    Other items keep their stored values, inspections of unknown items change
    nothing, and merging the same inspections again changes nothing more.
    """
    current = conform(read_published(spark, location, name), EQUIPMENT)
    latest = inspections.where(F.col("EquipmentID").isNotNull()).groupBy("EquipmentID").agg(
        F.max("InspectionDate").alias("_latest")
    )
    joined = current.join(latest, "EquipmentID", "left")
    seen = F.col("_latest").isNotNull()
    last = F.when(seen, F.greatest(F.col("LastInspectionDate"), F.col("_latest"))).otherwise(F.col("LastInspectionDate"))
    due = next_due(last, F.col("InstallDate"), cycle_days)
    merged = joined.select(
        "EquipmentID",
        "SiteID",
        "EquipmentType",
        "InstallDate",
        last.alias("LastInspectionDate"),
        F.when(seen, due).otherwise(F.col("NextDueDate")).alias("NextDueDate"),
        F.when(seen, status_for(due, as_of)).otherwise(F.col("Status")).alias("Status"),
    )
    publish(merged, location, name)
    return read_published(spark, location, name)


REASONS = (
    "unknown equipment",
    "unknown technician",
    "unknown result",
    "missing deficiencies",
    "notes too long",
    "repeated load",
)


def validate_inspections(m: Model, notes_width: int = 500) -> DataFrame:
    """Every inspection row with the first reason it is unfit for reporting, or NULL when clean.

    Rows loaded twice are identical, so they are grouped whole with a copy count;
    each group yields one row with its own reason and ``copies - 1`` rows marked
    ``repeated load`` unless an earlier reason applies. A heavily repeated record
    is therefore counted by aggregation, never gathered in one task.
    """
    items = m.equipment.select("EquipmentID").where(F.col("EquipmentID").isNotNull()).distinct().withColumn("_e", F.lit(True))
    techs = m.technicians.select("TechnicianID").where(F.col("TechnicianID").isNotNull()).distinct().withColumn("_t", F.lit(True))
    groups = m.inspections.groupBy(*INSPECTION_COLUMNS).agg(F.count(F.lit(1)).alias("_copies"))
    # one technician (a crew account) may hold a large share of all rows: join its rows apart
    busy = hot_keys(m.inspections, "TechnicianID")
    flagged = join_hot_keys_apart(groups.join(items, "EquipmentID", "left"), techs, "TechnicianID", "left", hot=busy)
    first_reason = (
        F.when(F.col("_e").isNull(), F.lit(REASONS[0]))
        .when(F.col("_t").isNull(), F.lit(REASONS[1]))
        .when(~F.coalesce(F.col("Result").isin(list(KNOWN_RESULTS)), F.lit(False)), F.lit(REASONS[2]))
        .when(F.col("DeficienciesFound").isNull(), F.lit(REASONS[3]))
        .when(F.coalesce(F.length("Notes") > notes_width, F.lit(False)), F.lit(REASONS[4]))
    )
    rows = flagged.withColumn("_reason", first_reason).withColumn(
        "_copy", F.explode(F.sequence(F.lit(1), F.col("_copies").cast("int")))
    )
    reason = F.coalesce(F.col("_reason"), F.when(F.col("_copy") > 1, F.lit(REASONS[5])))
    return rows.select(*INSPECTION_COLUMNS, reason.alias("Reason"))


def quarantine_invalid_inspections(m: Model, location: str) -> DataFrame:
    """Write clean rows to ``inspections_clean`` and the rest, with reasons, to ``inspections_quarantine``.

    Returns both stored tables together: every input row once, with its Reason.
    """
    spark = m.inspections.sparkSession
    # both tables come from one validation pass; a lost cached block is recomputed from lineage
    checked = validate_inspections(m).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        publish(checked.where(F.col("Reason").isNull()).drop("Reason"), location, "inspections_clean")
        publish(checked.where(F.col("Reason").isNotNull()), location, "inspections_quarantine")
    finally:
        checked.unpersist()
    clean = conform(read_published(spark, location, "inspections_clean"), INSPECTIONS)
    held = read_published(spark, location, "inspections_quarantine")
    return clean.withColumn("Reason", F.lit(None).cast("string")).unionByName(
        held.select(*INSPECTION_COLUMNS, "Reason")
    )


VALIDATE_INSPECTIONS_SQL = """
WITH e AS (SELECT DISTINCT EquipmentID FROM equipment WHERE EquipmentID IS NOT NULL),
t AS (SELECT DISTINCT TechnicianID FROM technicians WHERE TechnicianID IS NOT NULL),
x AS (SELECT i.*, row_number() OVER (PARTITION BY i.InspectionID ORDER BY i.LoggedAt) AS rn,
             e.EquipmentID IS NULL AS ue, t.TechnicianID IS NULL AS ut
      FROM inspections i
      LEFT JOIN e ON e.EquipmentID = i.EquipmentID
      LEFT JOIN t ON t.TechnicianID = i.TechnicianID)
SELECT InspectionID, EquipmentID, TechnicianID, InspectionDate, Result, DeficienciesFound, Notes, LoggedAt,
       CASE WHEN ue THEN 'unknown equipment'
            WHEN ut THEN 'unknown technician'
            WHEN Result IS NULL OR Result NOT IN ('Pass', 'Pass with Deficiency', 'Fail') THEN 'unknown result'
            WHEN DeficienciesFound IS NULL THEN 'missing deficiencies'
            WHEN length(Notes) > 500 THEN 'notes too long'
            WHEN rn > 1 THEN 'repeated load' END AS Reason
FROM x
"""

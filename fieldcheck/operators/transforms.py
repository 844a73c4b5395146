"""Derived columns and row-level table changes.

The due-date and status rules, days past due, site labels, identity-style keys,
column defaults, and the two edits used to plant test defects (moving an item
to another site, re-inserting an inspection under a new key). Parquet has no
in-place update, so every function returns a new DataFrame.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.exprs import DateLike, as_of_date, days_between, is_status, next_due, status_for
from ..schema import DEFAULT_AS_OF, DEFAULT_CYCLE_DAYS, DEFAULTS, OVERDUE, TABLES


def with_next_due_date(equipment: DataFrame, cycle_days: int = DEFAULT_CYCLE_DAYS) -> DataFrame:
    """Equipment with NextDueDate recomputed from the last inspection (or install) date."""
    return equipment.withColumn(
        "NextDueDate", next_due(F.col("LastInspectionDate"), F.col("InstallDate"), cycle_days)
    )


def next_due_date(equipment: DataFrame, cycle_days: int = DEFAULT_CYCLE_DAYS) -> DataFrame:
    """EquipmentID and its recomputed NextDueDate; the stored due date is ignored."""
    return with_next_due_date(equipment, cycle_days).select("EquipmentID", "NextDueDate")


def with_compliance_status(
    equipment: DataFrame, as_of: DateLike = DEFAULT_AS_OF, cycle_days: int = DEFAULT_CYCLE_DAYS
) -> DataFrame:
    """Equipment with NextDueDate and Status recomputed as of a date; other columns unchanged."""
    return with_next_due_date(equipment, cycle_days).withColumn(
        "Status", status_for(F.col("NextDueDate"), as_of)
    )


def compliance_status(
    equipment: DataFrame, as_of: DateLike = DEFAULT_AS_OF, cycle_days: int = DEFAULT_CYCLE_DAYS
) -> DataFrame:
    """EquipmentID, recomputed NextDueDate, and Overdue/Compliant as of ``as_of``."""
    return with_compliance_status(equipment, as_of, cycle_days).select("EquipmentID", "NextDueDate", "Status")


def days_overdue(equipment: DataFrame, as_of: DateLike = DEFAULT_AS_OF) -> DataFrame:
    """Every equipment row plus DaysOverdue: days from NextDueDate to ``as_of`` if stored Overdue, else 0."""
    return equipment.withColumn(
        "DaysOverdue",
        F.when(
            is_status(F.col("Status"), OVERDUE),
            days_between(F.col("NextDueDate"), as_of_date(as_of)),
        ).otherwise(F.lit(0)),
    )


def site_label(sites: DataFrame, customers: DataFrame, place_col: str = "Province") -> DataFrame:
    """``<customer name> - <place> Site`` for each site whose customer exists; parts kept as stored.

    NULL when the name or the place is NULL.
    """
    return sites.select("SiteID", "CustomerID", F.col(place_col).alias("_place")).join(
        customers.select("CustomerID", "CustomerName"), "CustomerID", "inner"
    ).select(
        "SiteID",
        F.concat(F.col("CustomerName"), F.lit(" - "), F.col("_place"), F.lit(" Site")).alias("SiteLabel"),
    )


def assign_ids(
    df: DataFrame,
    order_by: Sequence[str],
    new_key: str = "NewID",
    start: int = 1,
    partitions: int | None = None,
) -> DataFrame:
    """Give rows consecutive integer keys from ``start`` in the order of ``order_by``.

    ``order_by`` must identify a row uniquely, so the numbering does not depend on
    how the input is split. Instead of one global ``row_number`` (a single task),
    rows are range-partitioned on the ordering, sorted within each partition and
    numbered there; each partition then adds the row count of all partitions
    before it. The partition counts are one row per partition, so the offset
    table is bounded by the partition count and safe to broadcast. The numbered
    rows are checkpointed so that counting and numbering see the same split.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = [F.col(c).asc_nulls_first() for c in order_by]
    numbered = (
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_pos", F.monotonically_increasing_id() - F.shiftleft(F.col("_part").cast("long"), 33))
        .checkpoint(eager=True)
    )
    counts = numbered.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_offset"),
    ).fillna(0, subset=["_offset"])
    return (
        numbered.join(F.broadcast(offsets), "_part", "inner")
        .withColumn(new_key, F.lit(int(start)) + F.col("_offset") + F.col("_pos"))
        .drop("_part", "_pos", "_offset")
    )


def number_incidents(incidents: DataFrame, start: int = 1) -> DataFrame:
    """Consecutive keys for incidents in order of date, logging time and ID."""
    numbered = assign_ids(incidents.select("IncidentID", "IncidentDate", "LoggedAt"), ["IncidentDate", "LoggedAt", "IncidentID"], start=start)
    return numbered.select("IncidentID", "NewID")


def apply_defaults(df: DataFrame, table: str = "inspections") -> DataFrame:
    """Add declared defaults for columns a feed omits; an explicit NULL in a present column stays NULL.

    Columns come back in the declared order of the table.
    """
    spec = TABLES[table]
    out = df
    for column, value in DEFAULTS.get(table, {}).items():
        if column not in df.columns:
            dtype = next(c.dtype for c in spec.columns if c.name == column)
            out = out.withColumn(column, F.lit(value).cast(dtype))
    ordered = [c for c in spec.column_names if c in out.columns]
    extra = [c for c in out.columns if c not in ordered]
    return out.select(*ordered, *extra)


def update_where(df: DataFrame, condition: F.Column, values: dict[str, object]) -> DataFrame:
    """Overwrite the named columns on rows matching ``condition``; other rows unchanged."""
    cols = {
        name: F.when(F.coalesce(condition, F.lit(False)), F.lit(v) if not isinstance(v, F.Column) else v)
        .otherwise(F.col(name))
        .cast(df.schema[name].dataType)
        for name, v in values.items()
    }
    return df.withColumns(cols)


def move_equipment_site(
    equipment: DataFrame, equipment_ids: Iterable[int] | DataFrame = (5,), new_site_id: int = 99999
) -> DataFrame:
    """Reassign the listed equipment items to ``new_site_id``; the site need not exist.

    A large list can be passed as a one-column DataFrame of EquipmentID values; it
    is then matched by a join instead of a literal IN list.
    """
    if isinstance(equipment_ids, DataFrame):
        marks = equipment_ids.select(F.col(equipment_ids.columns[0]).alias("EquipmentID")).distinct()
        marks = marks.withColumn("_move", F.lit(True))
        return (
            equipment.join(marks, "EquipmentID", "left")
            .withColumn("SiteID", F.when(F.col("_move"), F.lit(new_site_id).cast("long")).otherwise(F.col("SiteID")))
            .select(*equipment.columns)
        )
    ids = [int(i) for i in equipment_ids]
    return update_where(equipment, F.col("EquipmentID").isin(ids), {"SiteID": int(new_site_id)})


def clone_rows(df: DataFrame, condition: F.Column, key: str, new_key_value: object) -> DataFrame:
    """All rows, plus a copy of each matching row under a new key; all other columns equal."""
    copies = df.where(F.coalesce(condition, F.lit(False))).withColumn(
        key, F.lit(new_key_value).cast(df.schema[key].dataType)
    )
    return df.unionByName(copies)


def clone_inspection(inspections: DataFrame, inspection_id: int = 1, new_id: int = 99999) -> DataFrame:
    """Re-insert the inspection(s) keyed ``inspection_id`` under ``new_id``."""
    return clone_rows(inspections, F.col("InspectionID") == F.lit(inspection_id), "InspectionID", new_id)


NEXT_DUE_DATE_SQL = """
SELECT EquipmentID, CAST(coalesce(LastInspectionDate, InstallDate) + INTERVAL 365 DAY AS DATE) AS NextDueDate
FROM equipment
"""

COMPLIANCE_STATUS_SQL = """
SELECT EquipmentID, d AS NextDueDate, CASE WHEN d < DATE '2026-06-30' THEN 'Overdue' ELSE 'Compliant' END AS Status
FROM (SELECT EquipmentID, CAST(coalesce(LastInspectionDate, InstallDate) + INTERVAL 365 DAY AS DATE) AS d
      FROM equipment)
"""

DAYS_OVERDUE_SQL = """
SELECT *, CAST(CASE WHEN Status = 'Overdue' THEN DATE '2026-06-30' - NextDueDate ELSE 0 END AS INTEGER)
          AS DaysOverdue
FROM equipment
"""

SITE_LABEL_SQL = """
SELECT s.SiteID, c.CustomerName || ' - ' || s.Province || ' Site' AS SiteLabel
FROM sites s JOIN customers c ON c.CustomerID = s.CustomerID
"""

ASSIGN_IDS_SQL = """
SELECT IncidentID, CAST(row_number() OVER (ORDER BY IncidentDate, LoggedAt, IncidentID) AS BIGINT) AS NewID
FROM incidents
"""

MOVE_EQUIPMENT_SITE_SQL = """
SELECT EquipmentID, CASE WHEN EquipmentID IN (5) THEN CAST(99999 AS BIGINT) ELSE SiteID END AS SiteID,
       EquipmentType, InstallDate, LastInspectionDate, NextDueDate, Status
FROM equipment
"""

CLONE_INSPECTION_SQL = """
SELECT * FROM inspections
UNION ALL
SELECT CAST(99999 AS BIGINT) AS InspectionID, EquipmentID, TechnicianID, InspectionDate, Result,
       DeficienciesFound, Notes, LoggedAt
FROM inspections WHERE InspectionID = 1
"""

"""Data-quality checks and table audits.

The five checks (:func:`quality_suite`) gate the reports: each returns exactly
one ``(CheckName, IssuesFound)`` row, also when nothing is wrong. The audits
restate the constraints the source schema declares but Spark never enforces:
keys, references, required columns and text widths.

Fact tables are grouped by the referencing key before any anti-join, so a hot
site or technician is collapsed to one row per key by partial aggregation and
the join stays the size of the key set.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.exprs import is_blank_name
from ..model import Model
from ..schema import RELATIONSHIPS, TABLES

CHECK_ORPHANED_EQUIPMENT = "Orphaned Equipment (broken FK)"
CHECK_MISSING_NAMES = "Customers Missing Name"
CHECK_DUPLICATE_INSPECTIONS = "Duplicate Inspections"
CHECK_ILLOGICAL_DUE_DATES = "Illogical Due Dates"
CHECK_INVALID_TECHNICIANS = "Inspections With Invalid Technician"


def _check(name: str, counted: DataFrame, value: F.Column) -> DataFrame:
    """One row ``(name, value)`` from a global aggregate, 0 when nothing is counted."""
    return counted.agg(F.coalesce(value, F.lit(0)).cast("long").alias("IssuesFound")).select(
        F.lit(name).alias("CheckName"), "IssuesFound"
    )


def unmatched_rows(child: DataFrame, column: str, parent: DataFrame, parent_key: str | None = None) -> DataFrame:
    """Per value of ``column`` in ``child``: its row count ``n``, kept only where no parent key matches.

    NULL references never match and are kept.
    """
    counts = child.groupBy(column).agg(F.count(F.lit(1)).alias("n"))
    keys = parent.select(F.col(parent_key or column).alias(column)).where(F.col(column).isNotNull()).distinct()
    return counts.join(keys, column, "left_anti")


def check_orphaned_equipment(m: Model) -> DataFrame:
    """Equipment rows whose SiteID is NULL or names no site."""
    return _check(CHECK_ORPHANED_EQUIPMENT, unmatched_rows(m.equipment, "SiteID", m.sites), F.sum("n"))


def check_missing_names(m: Model) -> DataFrame:
    """Customers whose name is NULL, empty or only spaces."""
    return _check(CHECK_MISSING_NAMES, m.customers, F.count_if(is_blank_name(F.col("CustomerName"))))


def check_duplicate_inspections(m: Model) -> DataFrame:
    """Groups (not rows) of inspections sharing equipment, technician, date and result."""
    groups = (
        m.inspections.groupBy("EquipmentID", "TechnicianID", "InspectionDate", "Result")
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > 1)
    )
    return _check(CHECK_DUPLICATE_INSPECTIONS, groups, F.count(F.lit(1)))


def check_illogical_due_dates(m: Model) -> DataFrame:
    """Equipment whose stored due date is strictly before its install date."""
    return _check(
        CHECK_ILLOGICAL_DUE_DATES, m.equipment, F.count_if(F.col("NextDueDate") < F.col("InstallDate"))
    )


def check_invalid_technicians(m: Model) -> DataFrame:
    """Inspection rows whose TechnicianID is NULL or names no technician."""
    return _check(
        CHECK_INVALID_TECHNICIANS,
        unmatched_rows(m.inspections, "TechnicianID", m.technicians),
        F.sum("n"),
    )


CHECKS = (
    check_orphaned_equipment,
    check_missing_names,
    check_duplicate_inspections,
    check_illogical_due_dates,
    check_invalid_technicians,
)


def quality_suite(m: Model) -> DataFrame:
    """The five checks as one five-row result, run before the reports are refreshed."""
    return reduce(DataFrame.unionByName, [check(m) for check in CHECKS])


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def audit_primary_keys(m: Model) -> DataFrame:
    """Per table: NULL keys, key values held by several rows, and the rows holding them."""
    frames = []
    for name, table in TABLES.items():
        key = table.key
        counts = m.table(name).groupBy(key).agg(F.count(F.lit(1)).alias("n"))
        repeated = F.col(key).isNotNull() & (F.col("n") > 1)
        frames.append(
            counts.agg(
                F.coalesce(F.sum(F.when(F.col(key).isNull(), F.col("n"))), F.lit(0)).cast("long").alias("NullKeys"),
                F.count_if(repeated).cast("long").alias("RepeatedKeys"),
                F.coalesce(F.sum(F.when(repeated, F.col("n"))), F.lit(0)).cast("long").alias("RepeatedRows"),
            ).select(
                F.lit(name).alias("TableName"),
                F.lit(key).alias("KeyColumn"),
                "NullKeys",
                "RepeatedKeys",
                "RepeatedRows",
            )
        )
    return _union(frames)


def audit_foreign_keys(m: Model) -> DataFrame:
    """Per relationship: child rows with a NULL reference and with a reference that matches no parent."""
    frames = []
    for rel in RELATIONSHIPS:
        parent_key = TABLES[rel.parent].key
        counts = m.table(rel.child).groupBy(rel.column).agg(F.count(F.lit(1)).alias("n"))
        keys = (
            m.table(rel.parent)
            .select(F.col(parent_key).alias(rel.column))
            .where(F.col(rel.column).isNotNull())
            .distinct()
            .withColumn("_found", F.lit(True))
        )
        joined = counts.join(keys, rel.column, "left")
        frames.append(
            joined.agg(
                F.coalesce(F.sum(F.when(F.col(rel.column).isNull(), F.col("n"))), F.lit(0))
                .cast("long")
                .alias("NullRows"),
                F.coalesce(
                    F.sum(F.when(F.col(rel.column).isNotNull() & F.col("_found").isNull(), F.col("n"))),
                    F.lit(0),
                )
                .cast("long")
                .alias("OrphanRows"),
            ).select(
                F.lit(rel.child).alias("ChildTable"),
                F.lit(rel.column).alias("ChildColumn"),
                F.lit(rel.parent).alias("ParentTable"),
                "NullRows",
                "OrphanRows",
            )
        )
    return _union(frames)


def _unpivot_one_row(agg_row: DataFrame, table: str, names: list[str], value_cols: dict[str, str]) -> DataFrame:
    """Turns one wide aggregate row into one row per column name."""
    entries = [
        F.struct(F.lit(c).alias("ColumnName"), *[F.col(f"{c}__{k}").alias(k) for k in value_cols])
        for c in names
    ]
    return agg_row.select(F.explode(F.array(*entries)).alias("e")).select(
        F.lit(table).alias("TableName"),
        "e.ColumnName",
        *[F.col(f"e.{k}").cast(t).alias(k) for k, t in value_cols.items()],
    )


def audit_required_columns(m: Model) -> DataFrame:
    """NULL count of every column the source schema declares NOT NULL (37 columns)."""
    frames = []
    for name, table in TABLES.items():
        cols = [c.name for c in table.columns if c.required]
        wide = m.table(name).agg(*[F.count_if(F.col(c).isNull()).alias(f"{c}__NullCount") for c in cols])
        frames.append(_unpivot_one_row(wide, name, cols, {"NullCount": "long"}))
    return _union(frames)


def audit_text_lengths(m: Model) -> DataFrame:
    """Per declared text column: its width, values longer than it, and the longest value seen."""
    frames = []
    for name, table in TABLES.items():
        cols = [c for c in table.columns if c.width is not None]
        aggs = []
        for c in cols:
            length = F.length(F.col(c.name))
            aggs += [
                F.lit(c.width).alias(f"{c.name}__MaxLength"),
                F.count_if(length > F.lit(c.width)).alias(f"{c.name}__TooLong"),
                F.max(length).alias(f"{c.name}__LongestSeen"),
            ]
        wide = m.table(name).agg(*aggs)
        frames.append(
            _unpivot_one_row(
                wide, name, [c.name for c in cols], {"MaxLength": "int", "TooLong": "long", "LongestSeen": "int"}
            )
        )
    return _union(frames)


def table_row_counts(m: Model) -> DataFrame:
    """Row count of each of the seven tables, repeated rows included."""
    return _union(
        [
            m.table(name).agg(F.count(F.lit(1)).cast("long").alias("RowCount")).select(
                F.lit(name).alias("TableName"), "RowCount"
            )
            for name in TABLES
        ]
    )


CHECK_ORPHANED_EQUIPMENT_SQL = """
SELECT 'Orphaned Equipment (broken FK)' AS CheckName, CAST(count(*) AS BIGINT) AS IssuesFound
FROM equipment e LEFT JOIN (SELECT DISTINCT SiteID FROM sites) s ON s.SiteID = e.SiteID
WHERE s.SiteID IS NULL
"""

CHECK_MISSING_NAMES_SQL = """
SELECT 'Customers Missing Name' AS CheckName,
       CAST(count_if(CustomerName IS NULL OR rtrim(CustomerName, ' ') = '') AS BIGINT) AS IssuesFound
FROM customers
"""

CHECK_DUPLICATE_INSPECTIONS_SQL = """
SELECT 'Duplicate Inspections' AS CheckName, CAST(count(*) AS BIGINT) AS IssuesFound
FROM (SELECT EquipmentID, TechnicianID, InspectionDate, Result
      FROM inspections GROUP BY ALL HAVING count(*) > 1)
"""

CHECK_ILLOGICAL_DUE_DATES_SQL = """
SELECT 'Illogical Due Dates' AS CheckName,
       CAST(count_if(NextDueDate < InstallDate) AS BIGINT) AS IssuesFound
FROM equipment
"""

CHECK_INVALID_TECHNICIANS_SQL = """
SELECT 'Inspections With Invalid Technician' AS CheckName, CAST(count(*) AS BIGINT) AS IssuesFound
FROM inspections i LEFT JOIN (SELECT DISTINCT TechnicianID FROM technicians) t
  ON t.TechnicianID = i.TechnicianID
WHERE t.TechnicianID IS NULL
"""

QUALITY_SUITE_SQL = " UNION ALL ".join(
    f"({q})"
    for q in (
        CHECK_ORPHANED_EQUIPMENT_SQL,
        CHECK_MISSING_NAMES_SQL,
        CHECK_DUPLICATE_INSPECTIONS_SQL,
        CHECK_ILLOGICAL_DUE_DATES_SQL,
        CHECK_INVALID_TECHNICIANS_SQL,
    )
)

TABLE_ROW_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS TableName, CAST(count(*) AS BIGINT) AS RowCount FROM {name}" for name in TABLES
)

AUDIT_PRIMARY_KEYS_SQL = " UNION ALL ".join(
    f"""SELECT '{name}' AS TableName, '{t.key}' AS KeyColumn,
       CAST(coalesce(sum(n) FILTER (WHERE k IS NULL), 0) AS BIGINT) AS NullKeys,
       CAST(count_if(k IS NOT NULL AND n > 1) AS BIGINT) AS RepeatedKeys,
       CAST(coalesce(sum(n) FILTER (WHERE k IS NOT NULL AND n > 1), 0) AS BIGINT) AS RepeatedRows
FROM (SELECT {t.key} AS k, count(*) AS n FROM {name} GROUP BY 1)"""
    for name, t in TABLES.items()
)

AUDIT_FOREIGN_KEYS_SQL = " UNION ALL ".join(
    f"""SELECT '{r.child}' AS ChildTable, '{r.column}' AS ChildColumn, '{r.parent}' AS ParentTable,
       CAST(count_if(c.{r.column} IS NULL) AS BIGINT) AS NullRows,
       CAST(count_if(c.{r.column} IS NOT NULL AND c.{r.column} NOT IN
            (SELECT {TABLES[r.parent].key} FROM {r.parent} WHERE {TABLES[r.parent].key} IS NOT NULL)) AS BIGINT)
            AS OrphanRows
FROM {r.child} c"""
    for r in RELATIONSHIPS
)

AUDIT_REQUIRED_COLUMNS_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS TableName, '{c.name}' AS ColumnName, "
    f"CAST(count_if({c.name} IS NULL) AS BIGINT) AS NullCount FROM {name}"
    for name, t in TABLES.items()
    for c in t.columns
    if c.required
)

AUDIT_TEXT_LENGTHS_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS TableName, '{c.name}' AS ColumnName, CAST({c.width} AS INTEGER) AS MaxLength, "
    f"CAST(count_if(length({c.name}) > {c.width}) AS BIGINT) AS TooLong, "
    f"CAST(max(length({c.name})) AS INTEGER) AS LongestSeen FROM {name}"
    for name, t in TABLES.items()
    for c in t.columns
    if c.width is not None
)

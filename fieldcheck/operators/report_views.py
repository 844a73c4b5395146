"""The six reports as SQL views over the folder of tables.

Spark keeps the text of such a view and plans it anew for every query, so a query
always reads the files that are there. Each statement counts per site, technician
or customer first and joins the counts, as the reports in
:mod:`fieldcheck.operators.reports` do, and returns their rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

from ..functions.exprs import to_date_value
from ..schema import TABLES


def rounded(numerator: str, denominator: str, scale: int, precision: int) -> str:
    """SQL for the quotient of whole numbers, rounded half away from zero in whole numbers; NULL for a denominator of 0."""
    whole = f"(2L * {10**scale} * ({numerator}) + ({denominator})) div nullif(2L * ({denominator}), 0)"
    return f"cast(cast({whole} as decimal(38, 0)) / {10**scale} as decimal({precision}, {scale}))"


ITEMS = """
items AS (SELECT SiteID, count(*) AS n, count_if(Status = 'Compliant') AS good, count_if(Status = 'Overdue') AS late
          FROM equipment GROUP BY SiteID)"""

REPORT_VIEWS = {
    "vw_ComplianceByRegion": f"""{ITEMS}
SELECT Region, Industry, sum(n) AS TotalEquipment, sum(good) AS CompliantCount, sum(late) AS OverdueCount,
       {rounded("100 * sum(good)", "sum(n)", 1, 5)} AS CompliancePct
FROM items JOIN sites USING (SiteID) JOIN customers USING (CustomerID)
GROUP BY ALL""",
    "vw_OverdueEquipment": """
places AS (SELECT SiteID, SiteName, CustomerName, Region FROM sites JOIN customers USING (CustomerID)),
late AS (SELECT * FROM equipment WHERE Status = 'Overdue')
SELECT EquipmentID, EquipmentType, SiteName, CustomerName, Region, LastInspectionDate, NextDueDate,
       datediff({as_of}, NextDueDate) AS DaysOverdue
FROM late JOIN places USING (SiteID)""",
    "vw_TechnicianPerformance": f"""
work AS (SELECT TechnicianID, count(*) AS n, count_if(Result = 'Fail') AS bad, sum(DeficienciesFound) AS found
         FROM inspections GROUP BY TechnicianID)
SELECT TechnicianID, FullName, Region, CertificationLevel, n AS InspectionsCompleted, bad AS FailedInspections,
       found AS TotalDeficienciesFound, {rounded("found", "n", 2, 5)} AS AvgDeficienciesPerInspection
FROM technicians JOIN work USING (TechnicianID)""",
    "vw_IncidentTrends": """
monthly AS (SELECT SiteID, date_format(IncidentDate, 'yyyy-MM') AS IncidentMonth, Severity, count(*) AS n
            FROM incidents GROUP BY ALL)
SELECT IncidentMonth, Industry, Severity, sum(n) AS IncidentCount
FROM monthly JOIN sites USING (SiteID) JOIN customers USING (CustomerID)
GROUP BY ALL""",
    "vw_CustomerRiskScore": f"""{ITEMS},
reported AS (SELECT SiteID, count(*) AS incidents FROM incidents GROUP BY SiteID),
risk AS (SELECT CustomerID, coalesce(sum(late), 0) AS late, coalesce(sum(n), 0) AS n, coalesce(sum(incidents), 0) AS incidents
         FROM sites LEFT JOIN items USING (SiteID) LEFT JOIN reported USING (SiteID) GROUP BY CustomerID),
scored AS (SELECT CustomerID, CustomerName, Region, Industry, coalesce(late, 0) AS OverdueEquipment,
                  coalesce(n, 0) AS TotalEquipment, coalesce(incidents, 0) AS IncidentCount
           FROM customers LEFT JOIN risk USING (CustomerID) WHERE rtrim(CustomerName) != '')
SELECT *, {rounded("60 * OverdueEquipment + 2 * IncidentCount * TotalEquipment", "TotalEquipment", 1, 6)} AS RiskScore
FROM scored""",
    "vw_TrainingSummary": f"""
held AS (SELECT CustomerID, count(*) AS n, sum(AttendeeCount) AS people, sum(cast(1000 * PassRate AS bigint)) AS passed
         FROM training_sessions GROUP BY CustomerID),
named AS (SELECT CustomerID, rtrim(CustomerName) AS CustomerName, Industry FROM customers)
SELECT CustomerName, Industry, sum(n) AS SessionsDelivered, sum(people) AS TotalAttendees,
       {rounded("sum(passed)", "10 * sum(n)", 1, 5)} AS AvgPassRatePct
FROM held JOIN named USING (CustomerID)
GROUP BY ALL""",
}


def create_report_views(spark: SparkSession, path: str, as_of: str | dt.date | None) -> None:
    """Define the views over ``<path>/<table>.parquet``, replacing earlier ones; without ``as_of`` days count to today."""
    day = "current_date()" if as_of is None else f"date'{to_date_value(as_of)}'"
    tables = ",\n".join(f"{name} AS (SELECT * FROM parquet.`{path.rstrip('/')}/{name}.parquet`)" for name in TABLES)
    for view, statement in REPORT_VIEWS.items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {view} AS WITH {tables},{statement.replace('{as_of}', day)}")

"""Datasets behind the three dashboard pages: compliance overview, technician performance, incidents and risk.

Each is a thin composition of the measures or a plain grouping, with the page's
slicer as a parameter.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.exprs import is_status, month_label
from ..model import Model
from ..schema import COMPLIANT, OVERDUE
from .measures import Filters, Part, alias, dimension, evaluate_measures, evaluate_parts, risk_score_measure, split


def _industry_filter(industries: Sequence[str] | None) -> Filters:
    return None if industries is None else {"customers.Industry": list(industries)}


def compliance_kpis(m: Model, industries: Sequence[str] | None = None) -> DataFrame:
    """One row: compliance rate (a fraction) and overdue count, optionally for some customer industries."""
    return evaluate_measures(m, ["compliance_rate", "overdue_count"], (), _industry_filter(industries))


def status_by_region(m: Model, industries: Sequence[str] | None = None) -> DataFrame:
    """Compliant and overdue item counts per customer region for a stacked bar; a missing bar is 0."""
    eq = m.equipment.groupBy("SiteID").agg(
        F.count_if(is_status(F.col("Status"), COMPLIANT)).alias("Compliant"),
        F.count_if(is_status(F.col("Status"), OVERDUE)).alias("Overdue"),
    )
    sites = m.sites.select("SiteID", "CustomerID").where(F.col("SiteID").isNotNull())
    customers = m.customers.select("CustomerID", "Region", "Industry")
    joined = eq.join(sites, "SiteID", "left").join(customers, "CustomerID", "left")
    if industries is not None:
        joined = joined.where(F.col("Industry").isin(list(industries)))
    return joined.groupBy("Region").agg(
        F.sum("Compliant").cast("long").alias("Compliant"), F.sum("Overdue").cast("long").alias("Overdue")
    )


def technician_workload(m: Model, filters: Filters = None) -> DataFrame:
    """Inspection count and mean deficiencies per technician; unknown technicians form one NULL group."""
    parts = [
        Part("n", "inspections", F.count(F.lit(1))),
        Part("d", "inspections", F.sum("DeficienciesFound")),
    ]
    agg = evaluate_parts(m, "inspections", parts, ("technicians.TechnicianID", "technicians.FullName"), filters)
    return agg.select(
        F.col("technicians__TechnicianID").alias("TechnicianID"),
        F.col("technicians__FullName").alias("FullName"),
        F.col("n").cast("long").alias("InspectionCount"),
        F.try_divide(F.col("d").cast("double"), F.col("n").cast("double")).alias("AvgDeficiencies"),
    )


def technician_inspections(m: Model, technician_ids: Iterable[int] | DataFrame = (1,)) -> DataFrame:
    """Drill-through: every inspection row of the chosen technicians, repeats kept.

    A long list can be given as a one-column DataFrame; it is then matched with a
    left semi join instead of a literal IN list.
    """
    if isinstance(technician_ids, DataFrame):
        ids = technician_ids.select(F.col(technician_ids.columns[0]).alias("TechnicianID")).where(
            F.col("TechnicianID").isNotNull()
        )
        return m.inspections.join(ids.distinct(), "TechnicianID", "left_semi").select(*m.inspections.columns)
    wanted = [int(i) for i in technician_ids if i is not None]
    return m.inspections.where(F.col("TechnicianID").isin(wanted))


def _incidents(m: Model, filters: Filters) -> DataFrame:
    """Incidents restricted by slicers on incidents, sites or customers."""
    incidents = m.incidents
    for q, values in (filters or {}).items():
        if split(q)[0] == "incidents":
            incidents = incidents.where(F.col(split(q)[1]).isin(list(values)))
    upstream = {q: v for q, v in (filters or {}).items() if split(q)[0] in ("sites", "customers")}
    if upstream:
        dim = dimension(m, "sites", set(upstream))
        joined = incidents.join(dim, incidents.SiteID == dim["_key_sites"], "left")
        for q, values in upstream.items():
            joined = joined.where(F.col(alias(q)).isin(list(values)))
        incidents = joined.select(*[incidents[c] for c in m.incidents.columns])
    return incidents


def incidents_by_month_severity(m: Model, filters: Filters = None) -> DataFrame:
    """Monthly (``yyyy-MM``) incident count per severity for the trend line; every incident counts."""
    return (
        _incidents(m, filters)
        .groupBy(month_label(F.col("IncidentDate")).alias("IncidentMonth"), "Severity")
        .agg(F.count(F.lit(1)).alias("IncidentCount"))
    )


def incidents_by_severity(m: Model, filters: Filters = None) -> DataFrame:
    """Incident count per severity; every incident counts, orphans included."""
    return _incidents(m, filters).groupBy("Severity").agg(F.count(F.lit(1)).alias("IncidentCount"))


def top_risk_accounts(m: Model, n: int = 10, filters: Filters = None) -> DataFrame:
    """Customers ranked by the dashboard risk score; NULL scores last, ties to the smaller CustomerID."""
    scores = risk_score_measure(m, ("customers.CustomerID", "customers.CustomerName"), filters)
    return (
        scores.where(F.col("CustomerID").isNotNull())
        .orderBy(F.desc_nulls_last("RiskScore"), F.asc("CustomerID"))
        .limit(n)
        .select("CustomerID", "CustomerName", "RiskScore")
    )


COMPLIANCE_KPIS_SQL = """
SELECT CAST(nullif(count_if(Status = 'Compliant'), 0) AS DOUBLE) / count(*) AS ComplianceRate,
       CAST(nullif(count_if(Status = 'Overdue'), 0) AS BIGINT) AS OverdueCount
FROM equipment
"""

STATUS_BY_REGION_SQL = """
SELECT c.Region, CAST(count_if(e.Status = 'Compliant') AS BIGINT) AS Compliant,
       CAST(count_if(e.Status = 'Overdue') AS BIGINT) AS Overdue
FROM equipment e LEFT JOIN sites s ON s.SiteID = e.SiteID
LEFT JOIN customers c ON c.CustomerID = s.CustomerID
GROUP BY 1
"""

TECHNICIAN_WORKLOAD_SQL = """
SELECT t.TechnicianID, t.FullName, CAST(count(*) AS BIGINT) AS InspectionCount,
       CAST(sum(i.DeficienciesFound) AS DOUBLE) / count(*) AS AvgDeficiencies
FROM inspections i LEFT JOIN technicians t ON t.TechnicianID = i.TechnicianID
GROUP BY 1, 2
"""

TECHNICIAN_INSPECTIONS_SQL = "SELECT * FROM inspections WHERE TechnicianID IN (1)"

INCIDENTS_BY_MONTH_SEVERITY_SQL = """
SELECT strftime(IncidentDate, '%Y-%m') AS IncidentMonth, Severity, CAST(count(*) AS BIGINT) AS IncidentCount
FROM incidents GROUP BY 1, 2
"""

INCIDENTS_BY_SEVERITY_SQL = """
SELECT Severity, CAST(count(*) AS BIGINT) AS IncidentCount FROM incidents GROUP BY 1
"""

TOP_RISK_ACCOUNTS_SQL = """
WITH e AS (
    SELECT c.CustomerID, count(*) AS E, count_if(x.Status = 'Overdue') AS O
    FROM equipment x LEFT JOIN sites s ON s.SiteID = x.SiteID LEFT JOIN customers c ON c.CustomerID = s.CustomerID
    GROUP BY 1
), i AS (
    SELECT c.CustomerID, count(*) AS I
    FROM incidents x LEFT JOIN sites s ON s.SiteID = x.SiteID LEFT JOIN customers c ON c.CustomerID = s.CustomerID
    GROUP BY 1
), r AS (
    SELECT coalesce(e.CustomerID, i.CustomerID) AS CustomerID,
           CASE WHEN coalesce(e.O, 0) = 0 AND coalesce(i.I, 0) = 0 THEN NULL
                ELSE coalesce(60.0 * CAST(nullif(e.O, 0) AS DOUBLE) / e.E, 0.0)
                     + coalesce(2.0 * CAST(nullif(i.I, 0) AS DOUBLE), 0.0) END AS RiskScore
    FROM e FULL OUTER JOIN i ON e.CustomerID IS NOT DISTINCT FROM i.CustomerID
)
SELECT r.CustomerID, c.CustomerName, r.RiskScore
FROM r JOIN customers c ON c.CustomerID = r.CustomerID
ORDER BY r.RiskScore DESC NULLS LAST, r.CustomerID
LIMIT 10
"""

"""Account, site and trend analyses built on the reports: namesakes, stale statuses,
incident exposure, training gaps, due schedules, scorecards, roll-ups and rankings.

As in the reports, facts are reduced to one row per site (or customer, or item)
before they meet a dimension, and several facts are only ever joined after
each has been counted on its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.exprs import (
    DateLike,
    as_of_date,
    is_status,
    month_label,
    name_key,
    next_due,
    pct,
    status_for,
)
from ..model import Model
from ..schema import DEFAULT_AS_OF, DEFAULT_CYCLE_DAYS, FAIL, OVERDUE
from .inspections import distinct_records
from .reports import customer_risk_score, equipment_counts_by_site, overdue_equipment, site_customers


def _scalars(single: DataFrame):
    """The one row of a global aggregate, fetched to the driver as literals for the next step.

    Only a single aggregate row crosses to the driver; it replaces a join of every
    row with a one-row table, which Spark would plan as a nested-loop join.
    """
    return single.first()


def namesake_customers(m: Model) -> DataFrame:
    """Customers whose normalised name (NFKC, trimmed, spaces collapsed, lower case) another CustomerID shares."""
    keyed = m.customers.select("CustomerID", name_key(F.col("CustomerName")).alias("NameKey")).where(
        F.col("NameKey").isNotNull() & (F.col("NameKey") != F.lit(""))
    )
    groups = (
        keyed.groupBy("NameKey")
        .agg(F.count_distinct("CustomerID").alias("GroupSize"), F.min("CustomerID").alias("FirstCustomerID"))
        .where(F.col("GroupSize") > 1)
    )
    return keyed.join(groups, "NameKey", "inner").select("CustomerID", "NameKey", "GroupSize", "FirstCustomerID")


def incidents_at_overdue_sites(m: Model) -> DataFrame:
    """Incidents per site at sites with stored-overdue equipment against sites without."""
    overdue = (
        m.equipment.where(is_status(F.col("Status"), OVERDUE) & F.col("SiteID").isNotNull())
        .select("SiteID")
        .distinct()
        .withColumn("_overdue", F.lit(True))
    )
    incidents = m.incidents.groupBy("SiteID").agg(F.count(F.lit(1)).alias("_inc"))
    classed = (
        m.sites.select("SiteID")
        .join(overdue, "SiteID", "left")
        .join(incidents, "SiteID", "left")
        .select(
            F.coalesce(F.col("_overdue"), F.lit(False)).alias("HasOverdue"),
            F.coalesce(F.col("_inc"), F.lit(0)).alias("_inc"),
        )
    )
    return classed.groupBy("HasOverdue").agg(
        F.count(F.lit(1)).alias("Sites"), F.sum("_inc").cast("long").alias("Incidents")
    ).withColumn("IncidentsPerSite", F.col("Incidents") / F.col("Sites"))


def training_coverage_gaps(m: Model, as_of: DateLike = DEFAULT_AS_OF) -> DataFrame:
    """Customers with equipment but no training session in the year up to ``as_of``."""
    d = as_of_date(as_of)
    eq = (
        equipment_counts_by_site(m.equipment)
        .join(m.sites.select("SiteID", "CustomerID"), "SiteID", "inner")
        .groupBy("CustomerID")
        .agg(F.sum("TotalEquipment").cast("long").alias("TotalEquipment"))
    )
    sessions = m.training_sessions.groupBy("CustomerID").agg(
        F.max(F.when(F.col("SessionDate") <= d, F.col("SessionDate"))).alias("LastSessionDate"),
        F.count_if((F.col("SessionDate") > F.date_sub(d, 365)) & (F.col("SessionDate") <= d)).alias("_recent"),
    )
    return (
        m.customers.select("CustomerID", "CustomerName")
        .join(eq, "CustomerID", "inner")
        .join(sessions, "CustomerID", "left")
        .where(F.coalesce(F.col("_recent"), F.lit(0)) == 0)
        .select("CustomerID", "CustomerName", "TotalEquipment", "LastSessionDate")
    )


def stale_status_equipment(m: Model, as_of: DateLike = DEFAULT_AS_OF, cycle_days: int = 365) -> DataFrame:
    """Items whose stored due date or status differs from the due-date and status rules (NULL-aware)."""
    due = next_due(F.col("LastInspectionDate"), F.col("InstallDate"), cycle_days)
    rows = m.equipment.select(
        "EquipmentID",
        F.col("Status").alias("StoredStatus"),
        status_for(due, as_of).alias("ExpectedStatus"),
        F.col("NextDueDate").alias("StoredNextDueDate"),
        due.alias("ExpectedNextDueDate"),
    )
    return rows.where(
        ~F.col("StoredStatus").eqNullSafe(F.col("ExpectedStatus"))
        | ~F.col("StoredNextDueDate").eqNullSafe(F.col("ExpectedNextDueDate"))
    )


def days_overdue_quantiles(m: Model, as_of: DateLike = DEFAULT_AS_OF, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of days overdue per customer region.

    ``percentile_approx`` keeps a mergeable quantile summary per group, so partial
    aggregation bounds the work of a large region; its rank error is at most
    ``N / accuracy``.
    """
    q = F.percentile_approx("DaysOverdue", [0.5, 0.9, 0.99], accuracy)
    return (
        overdue_equipment(m, as_of)
        .groupBy("Region")
        .agg(F.count(F.lit(1)).alias("Items"), q.alias("_q"))
        .select(
            "Region",
            "Items",
            F.col("_q")[0].cast("int").alias("P50"),
            F.col("_q")[1].cast("int").alias("P90"),
            F.col("_q")[2].cast("int").alias("P99"),
        )
    )


def upcoming_due_schedule(m: Model, as_of: DateLike = DEFAULT_AS_OF, months: int = 12) -> DataFrame:
    """Items falling due per month of the coming ``months`` months, per customer region."""
    d = as_of_date(as_of)
    due = (
        m.equipment.where((F.col("NextDueDate") >= d) & (F.col("NextDueDate") < F.add_months(d, months)))
        .groupBy("SiteID", month_label(F.col("NextDueDate")).alias("DueMonth"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    regions = m.sites.select("SiteID", "CustomerID").where(F.col("SiteID").isNotNull()).join(
        m.customers.select("CustomerID", "Region"), "CustomerID", "left"
    )
    return (
        due.join(regions, "SiteID", "left")
        .groupBy("DueMonth", "Region")
        .agg(F.sum("n").cast("long").alias("ItemsDue"))
    )


def site_compliance_summary(m: Model) -> DataFrame:
    """Per site: items, overdue items, never-inspected items, incidents and the latest incident date."""
    eq = m.equipment.where(F.col("SiteID").isNotNull()).groupBy("SiteID").agg(
        F.count(F.lit(1)).alias("TotalEquipment"),
        F.count_if(is_status(F.col("Status"), OVERDUE)).alias("OverdueEquipment"),
        F.count_if(F.col("LastInspectionDate").isNull()).alias("NeverInspected"),
    )
    inc = m.incidents.where(F.col("SiteID").isNotNull()).groupBy("SiteID").agg(
        F.count(F.lit(1)).alias("IncidentCount"), F.max("IncidentDate").alias("LatestIncidentDate")
    )
    zero = F.lit(0)
    return (
        m.sites.select("SiteID", "CustomerID")
        .join(eq, "SiteID", "left")
        .join(inc, "SiteID", "left")
        .select(
            "SiteID",
            "CustomerID",
            *[
                F.coalesce(F.col(c), zero).cast("long").alias(c)
                for c in ["TotalEquipment", "OverdueEquipment", "NeverInspected", "IncidentCount"]
            ],
            "LatestIncidentDate",
        )
    )


def customer_scorecard(m: Model) -> DataFrame:
    """One row per customer: sites, items, overdue items, inspections, failures, incidents, sessions, attendees."""
    site_map = m.sites.select("SiteID", "CustomerID").where(F.col("SiteID").isNotNull())
    sites = m.sites.groupBy("CustomerID").agg(F.count(F.lit(1)).alias("SiteCount"))
    per_item = (
        distinct_records(m.inspections, "EquipmentID", "Result")
        .groupBy("EquipmentID")
        .agg(
            F.count(F.lit(1)).alias("_insp"),
            F.count_if(is_status(F.col("Result"), FAIL)).alias("_fail"),
        )
    )
    eq = m.equipment.where(F.col("SiteID").isNotNull()).select("EquipmentID", "SiteID", "Status")
    eq_site = (
        eq.join(per_item, "EquipmentID", "left")
        .groupBy("SiteID")
        .agg(
            F.count(F.lit(1)).alias("TotalEquipment"),
            F.count_if(is_status(F.col("Status"), OVERDUE)).alias("OverdueEquipment"),
            F.sum("_insp").alias("InspectionCount"),
            F.sum("_fail").alias("FailedInspections"),
        )
    )
    eq_cust = eq_site.join(site_map, "SiteID", "inner").groupBy("CustomerID").agg(
        *[F.sum(c).alias(c) for c in ["TotalEquipment", "OverdueEquipment", "InspectionCount", "FailedInspections"]]
    )
    inc = (
        m.incidents.groupBy("SiteID")
        .agg(F.count(F.lit(1)).alias("n"))
        .join(site_map, "SiteID", "inner")
        .groupBy("CustomerID")
        .agg(F.sum("n").alias("IncidentCount"))
    )
    train = m.training_sessions.groupBy("CustomerID").agg(
        F.count(F.lit(1)).alias("SessionsDelivered"), F.sum("AttendeeCount").alias("TotalAttendees")
    )
    counts = [
        "SiteCount",
        "TotalEquipment",
        "OverdueEquipment",
        "InspectionCount",
        "FailedInspections",
        "IncidentCount",
        "SessionsDelivered",
        "TotalAttendees",
    ]
    joined = (
        m.customers.select("CustomerID", "CustomerName")
        .join(sites, "CustomerID", "left")
        .join(eq_cust, "CustomerID", "left")
        .join(inc, "CustomerID", "left")
        .join(train, "CustomerID", "left")
    )
    return joined.select(
        "CustomerID", "CustomerName", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in counts]
    )


def compliance_rollup(m: Model) -> DataFrame:
    """Compliance counts per region and industry, per region, and in total, each with its rounded share.

    The detail is aggregated first; the roll-up then runs over at most one row per
    (region, industry), so its row expansion never touches the equipment table.
    """
    detail = (
        equipment_counts_by_site(m.equipment)
        .join(site_customers(m, "Region", "Industry"), "SiteID", "inner")
        .groupBy("Region", "Industry")
        .agg(*[F.sum(c).alias(c) for c in ["TotalEquipment", "CompliantCount", "OverdueCount"]])
    )
    rolled = detail.rollup("Region", "Industry").agg(
        *[F.sum(c).cast("long").alias(c) for c in ["TotalEquipment", "CompliantCount", "OverdueCount"]],
        F.grouping_id().alias("_g"),
    )
    level = F.when(F.col("_g") == 0, "detail").when(F.col("_g") == 1, "region").otherwise("total")
    return rolled.select(
        level.alias("GroupLevel"),
        "Region",
        "Industry",
        "TotalEquipment",
        "CompliantCount",
        "OverdueCount",
        pct(F.col("CompliantCount"), F.col("TotalEquipment")).alias("CompliancePct"),
    )


def failure_rate_by_equipment_type(m: Model) -> DataFrame:
    """Share of distinct inspections that failed, per equipment type, to two decimals."""
    per_item = (
        distinct_records(m.inspections, "EquipmentID", "Result")
        .groupBy("EquipmentID")
        .agg(F.count(F.lit(1)).alias("_n"), F.count_if(is_status(F.col("Result"), FAIL)).alias("_f"))
    )
    return (
        per_item.join(m.equipment.select("EquipmentID", "EquipmentType"), "EquipmentID", "inner")
        .groupBy("EquipmentType")
        .agg(F.sum("_n").cast("long").alias("Inspections"), F.sum("_f").cast("long").alias("Failures"))
        .withColumn("FailureRatePct", pct(F.col("Failures"), F.col("Inspections"), 2, 5))
    )


def incident_rolling_quarter(m: Model) -> DataFrame:
    """Monthly incidents per industry with a rolling three-month total; empty months filled with 0.

    The calendar spans the first to the last month with a matched incident. Each
    industry explodes the calendar from its two bounds, so the fill needs no
    cross product of tables.
    """
    monthly = (
        m.incidents.where(F.col("SiteID").isNotNull())
        .groupBy("SiteID", F.trunc("IncidentDate", "month").alias("_month"))
        .agg(F.count(F.lit(1)).alias("n"))
        .join(site_customers(m, "Industry"), "SiteID", "inner")
        .groupBy("Industry", "_month")
        .agg(F.sum("n").alias("IncidentCount"))
    )
    bounds = _scalars(monthly.agg(F.min("_month").alias("first"), F.max("_month").alias("last")))
    industries = monthly.select("Industry").distinct()
    if bounds["first"] is None:
        calendar = industries.withColumn("_month", F.lit(None).cast("date")).where(F.lit(False))
    else:
        months = F.sequence(F.lit(bounds["first"]), F.lit(bounds["last"]), F.expr("INTERVAL 1 MONTH"))
        calendar = industries.select("Industry", F.explode(months).alias("_month"))
    w = Window.partitionBy("Industry").orderBy("_month").rowsBetween(-2, 0)
    filled = calendar.join(monthly, ["Industry", "_month"], "left").withColumn(
        "IncidentCount", F.coalesce(F.col("IncidentCount"), F.lit(0)).cast("long")
    )
    return filled.select(
        "Industry",
        month_label(F.col("_month")).alias("IncidentMonth"),
        "IncidentCount",
        F.sum("IncidentCount").over(w).cast("long").alias("Rolling3"),
    )


def top_risk_customers_per_region(m: Model, n: int = 3) -> DataFrame:
    """The ``n`` highest risk scores per customer region; NULL scores last, ties to the smaller CustomerID.

    The filter on ``row_number`` lets Spark keep only the top rows per region in
    each task before the shuffle (window group limit).
    """
    w = Window.partitionBy("Region").orderBy(F.desc_nulls_last("RiskScore"), F.asc("CustomerID"))
    return (
        customer_risk_score(m)
        .withColumn("RegionRank", F.row_number().over(w))
        .where(F.col("RegionRank") <= n)
        .select("Region", "RegionRank", "CustomerID", "CustomerName", "RiskScore")
    )


def deficiency_outlier_technicians(m: Model, min_inspections: int = 30, threshold: float = 3.0) -> DataFrame:
    """Technicians whose mean deficiencies per inspection lie ``threshold`` population SDs above their peers'."""
    from .reports import technician_performance

    base = technician_performance(m).where(
        (F.col("InspectionsCompleted") >= min_inspections) & F.col("TotalDeficienciesFound").isNotNull()
    ).select(
        "TechnicianID",
        "InspectionsCompleted",
        (F.col("TotalDeficienciesFound") / F.col("InspectionsCompleted")).alias("AvgDeficiencies"),
    )
    stats = _scalars(
        base.agg(
            F.avg("AvgDeficiencies").alias("mean"),
            F.stddev_pop("AvgDeficiencies").alias("sd"),
            F.count(F.lit(1)).alias("peers"),
        )
    )
    if stats["peers"] < 2 or not stats["sd"]:
        return base.withColumn("ZScore", F.lit(None).cast("double")).where(F.lit(False))
    return base.select(
        "TechnicianID",
        "InspectionsCompleted",
        "AvgDeficiencies",
        ((F.col("AvgDeficiencies") - F.lit(stats["mean"])) / F.lit(stats["sd"])).alias("ZScore"),
    ).where(F.col("ZScore") >= threshold)



AGE_BANDS = ((30, "0-30"), (90, "31-90"), (365, "91-365"))  # upper bound in days, label


def overdue_aging_buckets(m: Model, as_of: DateLike = DEFAULT_AS_OF) -> DataFrame:
    """Overdue work list per customer region in days-overdue bands (0-30, 31-90, 91-365, over 365).

    Items whose stored status is Overdue but whose due date is after ``as_of``
    (possible with an earlier ``as_of``) fall in a 'not yet due' band.
    """
    days = F.col("DaysOverdue")
    band = F.when(days < 0, F.lit("not yet due"))
    for upper, label in AGE_BANDS:
        band = band.when(days <= upper, F.lit(label))
    band = band.otherwise(F.lit("over 365"))
    return (
        overdue_equipment(m, as_of)
        .groupBy("Region", band.alias("AgeBand"))
        .agg(F.count(F.lit(1)).alias("Items"), F.max("DaysOverdue").alias("OldestDaysOverdue"))
    )


def technician_region_mix(m: Model) -> DataFrame:
    """Inspections per (technician region, customer region) pair, to see how far crews travel.

    Inspections are first counted per technician and item, then matched to the
    technician and, through the item's site, to the customer; rows without a
    match on either side are left out.
    """
    pairs = m.inspections.groupBy("TechnicianID", "EquipmentID").agg(F.count(F.lit(1)).alias("n"))
    techs = m.technicians.select("TechnicianID", F.col("Region").alias("TechnicianRegion"))
    items = m.equipment.select("EquipmentID", "SiteID").join(
        site_customers(m, "Region").select("SiteID", F.col("Region").alias("CustomerRegion")), "SiteID", "inner"
    )
    return (
        pairs.join(techs, "TechnicianID", "inner")
        .join(items, "EquipmentID", "inner")
        .groupBy("TechnicianRegion", "CustomerRegion")
        .agg(F.sum("n").cast("long").alias("Inspections"))
    )


def repeat_incident_sites(m: Model, within_days: int = 90) -> DataFrame:
    """Incidents that follow an earlier incident at the same site within ``within_days`` days.

    Incidents of a site are ordered by date, LoggedAt and IncidentID. As for
    repeat failures, the ordering window runs per site and day, and the incident
    before the first one of a day is the previous incident day's last, found with
    a window over the site's distinct incident days. Orphaned sites are included.
    """
    rows = m.incidents.select("IncidentID", "SiteID", "IncidentDate", "LoggedAt", "Severity")
    in_day = Window.partitionBy("SiteID", "IncidentDate").orderBy("LoggedAt", "IncidentID")
    ordered = rows.withColumn("_prev", F.lag(F.struct("IncidentID", "IncidentDate", "Severity")).over(in_day))
    days = rows.groupBy("SiteID", "IncidentDate").agg(
        F.max(F.struct("LoggedAt", "IncidentID", "IncidentDate", "Severity")).alias("_last")
    )
    by_day = Window.partitionBy("SiteID").orderBy("IncidentDate")
    carried = days.select("SiteID", "IncidentDate", F.lag("_last").over(by_day).alias("_before"))
    joined = ordered.join(carried, ["SiteID", "IncidentDate"], "inner")
    use_day = F.col("_prev").isNotNull()
    prev_id = F.when(use_day, F.col("_prev.IncidentID")).otherwise(F.col("_before.IncidentID"))
    prev_date = F.when(use_day, F.col("_prev.IncidentDate")).otherwise(F.col("_before.IncidentDate"))
    prev_sev = F.when(use_day, F.col("_prev.Severity")).otherwise(F.col("_before.Severity"))
    gap = F.datediff(F.col("IncidentDate"), prev_date)
    return joined.where(prev_id.isNotNull() & (gap <= within_days)).select(
        "SiteID",
        "IncidentID",
        "IncidentDate",
        "Severity",
        prev_id.alias("PreviousIncidentID"),
        prev_sev.alias("PreviousSeverity"),
        gap.alias("GapDays"),
    )


def training_effect_on_incidents(m: Model, as_of: DateLike = DEFAULT_AS_OF) -> DataFrame:
    """Incidents per 100 sites in the year up to ``as_of``, for customers with and without training in that year.

    Customers (with at least one site) are split per industry by whether any of
    their training sessions falls in the year up to ``as_of``. Sites and incidents
    are counted per customer first, so the two facts never meet row by row.
    """
    d = as_of_date(as_of)

    def in_year(column: str) -> F.Column:
        return (F.col(column) > F.date_sub(d, 365)) & (F.col(column) <= d)

    trained = (
        m.training_sessions.where(in_year("SessionDate")).select("CustomerID").distinct().withColumn("_t", F.lit(True))
    )
    site_map = m.sites.select("SiteID", "CustomerID").where(F.col("SiteID").isNotNull())
    sites = site_map.groupBy("CustomerID").agg(F.count_distinct("SiteID").alias("_sites"))
    incidents = (
        m.incidents.where(in_year("IncidentDate"))
        .groupBy("SiteID")
        .agg(F.count(F.lit(1)).alias("n"))
        .join(site_map, "SiteID", "inner")
        .groupBy("CustomerID")
        .agg(F.sum("n").alias("_inc"))
    )
    per_customer = (
        m.customers.select("CustomerID", "Industry")
        .join(sites, "CustomerID", "inner")
        .join(incidents, "CustomerID", "left")
        .join(trained, "CustomerID", "left")
    )
    return per_customer.groupBy("Industry", F.coalesce(F.col("_t"), F.lit(False)).alias("Trained")).agg(
        F.count(F.lit(1)).alias("Customers"),
        F.sum("_sites").cast("long").alias("Sites"),
        F.coalesce(F.sum("_inc"), F.lit(0)).cast("long").alias("Incidents"),
    ).withColumn("IncidentsPer100Sites", F.lit(100.0) * F.col("Incidents") / F.col("Sites"))


TRAINING_EFFECT_ON_INCIDENTS_SQL = """
WITH t AS (SELECT DISTINCT CustomerID FROM training_sessions
           WHERE SessionDate > DATE '2026-06-30' - INTERVAL 365 DAY AND SessionDate <= DATE '2026-06-30'),
s AS (SELECT CustomerID, count(DISTINCT SiteID) AS n FROM sites GROUP BY 1),
i AS (SELECT s.CustomerID, count(*) AS n FROM incidents x JOIN sites s ON s.SiteID = x.SiteID
      WHERE x.IncidentDate > DATE '2026-06-30' - INTERVAL 365 DAY AND x.IncidentDate <= DATE '2026-06-30'
      GROUP BY 1)
SELECT c.Industry, t.CustomerID IS NOT NULL AS Trained, CAST(count(*) AS BIGINT) AS Customers,
       CAST(sum(s.n) AS BIGINT) AS Sites, CAST(coalesce(sum(i.n), 0) AS BIGINT) AS Incidents,
       100.0 * coalesce(sum(i.n), 0) / sum(s.n) AS IncidentsPer100Sites
FROM customers c JOIN s ON s.CustomerID = c.CustomerID
LEFT JOIN i ON i.CustomerID = c.CustomerID LEFT JOIN t ON t.CustomerID = c.CustomerID
GROUP BY 1, 2
"""

REPEAT_INCIDENT_SITES_SQL = """
SELECT SiteID, IncidentID, IncidentDate, Severity, PreviousIncidentID, PreviousSeverity, GapDays
FROM (SELECT SiteID, IncidentID, IncidentDate, Severity,
             lag(IncidentID) OVER w AS PreviousIncidentID, lag(Severity) OVER w AS PreviousSeverity,
             CAST(IncidentDate - lag(IncidentDate) OVER w AS INTEGER) AS GapDays
      FROM incidents
      WINDOW w AS (PARTITION BY SiteID ORDER BY IncidentDate, LoggedAt, IncidentID))
WHERE PreviousIncidentID IS NOT NULL AND GapDays <= 90
"""

OVERDUE_AGING_BUCKETS_SQL = """
SELECT c.Region,
       CASE WHEN d < 0 THEN 'not yet due' WHEN d <= 30 THEN '0-30' WHEN d <= 90 THEN '31-90'
            WHEN d <= 365 THEN '91-365' ELSE 'over 365' END AS AgeBand,
       CAST(count(*) AS BIGINT) AS Items, CAST(max(d) AS INTEGER) AS OldestDaysOverdue
FROM (SELECT e.*, CAST(DATE '2026-06-30' - e.NextDueDate AS INTEGER) AS d FROM equipment e) e
JOIN sites s ON s.SiteID = e.SiteID JOIN customers c ON c.CustomerID = s.CustomerID
WHERE e.Status = 'Overdue'
GROUP BY 1, 2
"""

TECHNICIAN_REGION_MIX_SQL = """
SELECT t.Region AS TechnicianRegion, c.Region AS CustomerRegion, CAST(count(*) AS BIGINT) AS Inspections
FROM inspections i JOIN technicians t ON t.TechnicianID = i.TechnicianID
JOIN equipment e ON e.EquipmentID = i.EquipmentID JOIN sites s ON s.SiteID = e.SiteID
JOIN customers c ON c.CustomerID = s.CustomerID
GROUP BY 1, 2
"""

INCIDENTS_AT_OVERDUE_SITES_SQL = """
WITH o AS (SELECT DISTINCT SiteID FROM equipment WHERE Status = 'Overdue'),
i AS (SELECT SiteID, count(*) AS n FROM incidents GROUP BY 1),
c AS (SELECT s.SiteID, o.SiteID IS NOT NULL AS HasOverdue, coalesce(i.n, 0) AS n
      FROM sites s LEFT JOIN o ON o.SiteID = s.SiteID LEFT JOIN i ON i.SiteID = s.SiteID)
SELECT HasOverdue, CAST(count(*) AS BIGINT) AS Sites, CAST(sum(n) AS BIGINT) AS Incidents,
       CAST(sum(n) AS DOUBLE) / count(*) AS IncidentsPerSite
FROM c GROUP BY 1
"""

TRAINING_COVERAGE_GAPS_SQL = """
WITH e AS (SELECT s.CustomerID, count(*) AS n FROM equipment e JOIN sites s ON s.SiteID = e.SiteID GROUP BY 1),
t AS (SELECT CustomerID, max(SessionDate) FILTER (WHERE SessionDate <= DATE '2026-06-30') AS last,
             count_if(SessionDate > DATE '2026-06-30' - INTERVAL 365 DAY AND SessionDate <= DATE '2026-06-30') AS r
      FROM training_sessions GROUP BY 1)
SELECT c.CustomerID, c.CustomerName, CAST(e.n AS BIGINT) AS TotalEquipment, t.last AS LastSessionDate
FROM customers c JOIN e ON e.CustomerID = c.CustomerID LEFT JOIN t ON t.CustomerID = c.CustomerID
WHERE coalesce(t.r, 0) = 0
"""

STALE_STATUS_EQUIPMENT_SQL = """
SELECT EquipmentID, StoredStatus, ExpectedStatus, StoredNextDueDate, ExpectedNextDueDate
FROM (SELECT EquipmentID, Status AS StoredStatus, NextDueDate AS StoredNextDueDate, d AS ExpectedNextDueDate,
             CASE WHEN d < DATE '2026-06-30' THEN 'Overdue' ELSE 'Compliant' END AS ExpectedStatus
      FROM (SELECT *, CAST(coalesce(LastInspectionDate, InstallDate) + INTERVAL 365 DAY AS DATE) AS d
            FROM equipment))
WHERE StoredStatus IS DISTINCT FROM ExpectedStatus OR StoredNextDueDate IS DISTINCT FROM ExpectedNextDueDate
"""

UPCOMING_DUE_SCHEDULE_SQL = """
SELECT strftime(e.NextDueDate, '%Y-%m') AS DueMonth, c.Region, CAST(count(*) AS BIGINT) AS ItemsDue
FROM equipment e LEFT JOIN sites s ON s.SiteID = e.SiteID LEFT JOIN customers c ON c.CustomerID = s.CustomerID
WHERE e.NextDueDate >= DATE '2026-06-30' AND e.NextDueDate < DATE '2027-06-30'
GROUP BY 1, 2
"""

SITE_COMPLIANCE_SUMMARY_SQL = """
WITH e AS (SELECT SiteID, count(*) AS t, count_if(Status = 'Overdue') AS o,
                  count_if(LastInspectionDate IS NULL) AS ni FROM equipment GROUP BY 1),
i AS (SELECT SiteID, count(*) AS n, max(IncidentDate) AS d FROM incidents GROUP BY 1)
SELECT s.SiteID, s.CustomerID, CAST(coalesce(e.t, 0) AS BIGINT) AS TotalEquipment,
       CAST(coalesce(e.o, 0) AS BIGINT) AS OverdueEquipment, CAST(coalesce(e.ni, 0) AS BIGINT) AS NeverInspected,
       CAST(coalesce(i.n, 0) AS BIGINT) AS IncidentCount, i.d AS LatestIncidentDate
FROM sites s LEFT JOIN e ON e.SiteID = s.SiteID LEFT JOIN i ON i.SiteID = s.SiteID
"""

CUSTOMER_SCORECARD_SQL = """
WITH s AS (SELECT CustomerID, count(*) AS n FROM sites GROUP BY 1),
e AS (SELECT s.CustomerID, count(*) AS t, count_if(e.Status = 'Overdue') AS o
      FROM equipment e JOIN sites s ON s.SiteID = e.SiteID GROUP BY 1),
r AS (SELECT DISTINCT InspectionID, EquipmentID, Result FROM inspections),
ins AS (SELECT s.CustomerID, count(*) AS n, count_if(r.Result = 'Fail') AS f
        FROM r JOIN equipment e ON e.EquipmentID = r.EquipmentID JOIN sites s ON s.SiteID = e.SiteID GROUP BY 1),
inc AS (SELECT s.CustomerID, count(*) AS n FROM incidents i JOIN sites s ON s.SiteID = i.SiteID GROUP BY 1),
tr AS (SELECT CustomerID, count(*) AS n, sum(AttendeeCount) AS a FROM training_sessions GROUP BY 1)
SELECT c.CustomerID, c.CustomerName, CAST(coalesce(s.n, 0) AS BIGINT) AS SiteCount,
       CAST(coalesce(e.t, 0) AS BIGINT) AS TotalEquipment, CAST(coalesce(e.o, 0) AS BIGINT) AS OverdueEquipment,
       CAST(coalesce(ins.n, 0) AS BIGINT) AS InspectionCount, CAST(coalesce(ins.f, 0) AS BIGINT) AS FailedInspections,
       CAST(coalesce(inc.n, 0) AS BIGINT) AS IncidentCount, CAST(coalesce(tr.n, 0) AS BIGINT) AS SessionsDelivered,
       CAST(coalesce(tr.a, 0) AS BIGINT) AS TotalAttendees
FROM customers c LEFT JOIN s ON s.CustomerID = c.CustomerID LEFT JOIN e ON e.CustomerID = c.CustomerID
LEFT JOIN ins ON ins.CustomerID = c.CustomerID LEFT JOIN inc ON inc.CustomerID = c.CustomerID
LEFT JOIN tr ON tr.CustomerID = c.CustomerID
"""

COMPLIANCE_ROLLUP_SQL = """
SELECT CASE WHEN grouping(c.Region) = 1 THEN 'total' WHEN grouping(c.Industry) = 1 THEN 'region' ELSE 'detail' END
           AS GroupLevel,
       c.Region, c.Industry, CAST(count(*) AS BIGINT) AS TotalEquipment,
       CAST(count_if(e.Status = 'Compliant') AS BIGINT) AS CompliantCount,
       CAST(count_if(e.Status = 'Overdue') AS BIGINT) AS OverdueCount,
       CAST(((2000 * count_if(e.Status = 'Compliant') + count(*)) // (2 * count(*))) / 10 AS DECIMAL(5,1))
           AS CompliancePct
FROM equipment e JOIN sites s ON s.SiteID = e.SiteID JOIN customers c ON c.CustomerID = s.CustomerID
GROUP BY ROLLUP (c.Region, c.Industry)
"""

FAILURE_RATE_BY_EQUIPMENT_TYPE_SQL = """
WITH r AS (SELECT DISTINCT InspectionID, EquipmentID, Result FROM inspections)
SELECT e.EquipmentType, CAST(count(*) AS BIGINT) AS Inspections, CAST(count_if(r.Result = 'Fail') AS BIGINT) AS Failures,
       CAST(((20000 * count_if(r.Result = 'Fail') + count(*)) // (2 * count(*))) / 100 AS DECIMAL(5,2))
           AS FailureRatePct
FROM r JOIN equipment e ON e.EquipmentID = r.EquipmentID
GROUP BY 1
"""

INCIDENT_ROLLING_QUARTER_SQL = """
WITH x AS (SELECT c.Industry, date_trunc('month', i.IncidentDate) AS mo
           FROM incidents i JOIN sites s ON s.SiteID = i.SiteID JOIN customers c ON c.CustomerID = s.CustomerID),
b AS (SELECT min(mo) AS a, max(mo) AS z FROM x),
cal AS (SELECT DISTINCT x.Industry, CAST(g.mo AS DATE) AS mo
        FROM (SELECT DISTINCT Industry FROM x) x, b, LATERAL (SELECT unnest(generate_series(b.a, b.z, INTERVAL 1 MONTH)) AS mo) g),
n AS (SELECT Industry, CAST(mo AS DATE) AS mo, count(*) AS k FROM x GROUP BY 1, 2),
f AS (SELECT cal.Industry, cal.mo, CAST(coalesce(n.k, 0) AS BIGINT) AS k
      FROM cal LEFT JOIN n ON n.Industry = cal.Industry AND n.mo = cal.mo)
SELECT Industry, strftime(mo, '%Y-%m') AS IncidentMonth, k AS IncidentCount,
       CAST(sum(k) OVER (PARTITION BY Industry ORDER BY mo ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS BIGINT)
           AS Rolling3
FROM f
"""

DEFICIENCY_OUTLIER_TECHNICIANS_SQL = """
WITH p AS (SELECT t.TechnicianID, count(*) AS n, sum(i.DeficienciesFound) AS d
           FROM inspections i JOIN technicians t ON t.TechnicianID = i.TechnicianID GROUP BY 1),
q AS (SELECT TechnicianID, n, CAST(d AS DOUBLE) / n AS a FROM p WHERE n >= 30 AND d IS NOT NULL),
s AS (SELECT avg(a) AS mu, stddev_pop(a) AS sd, count(*) AS k FROM q)
SELECT TechnicianID, CAST(n AS BIGINT) AS InspectionsCompleted, a AS AvgDeficiencies, (a - mu) / sd AS ZScore
FROM q, s WHERE sd > 0 AND k >= 2 AND (a - mu) / sd >= 3
"""


def overdue_trend(
    m: Model, as_of: DateLike = DEFAULT_AS_OF, months: int = 24, cycle_days: int = DEFAULT_CYCLE_DAYS
) -> DataFrame:
    """Items and overdue items per customer region at each of the last ``months`` month-ends up to ``as_of``.

    The status at a month-end M is rebuilt from the inspection history rather than
    read from the stored status: an equipment row counts from its install date (or
    its first inspection when the install date is missing); it is overdue at M when
    its last inspection on or before M, or its install date when there is none, lies
    more than ``cycle_days`` days before M.

    Each item's history becomes overdue spans: from an anchor (install or inspection
    day) plus ``cycle_days`` + 1 until the next inspection day. A span adds one at the
    month-end on or after its start and removes one at the month-end on or after its
    end, so the work is a few events per inspection day, summed per site and then per
    region, and a running sum over each region's months. Inspection days are made
    distinct per item first, so an item with very many records still yields one row
    per day. The inspections are read once: one window per item gives each day's next
    day and the item's first day, and one join to the equipment rows (on the key the
    window already partitions by) gives every event.
    """
    d = as_of_date(as_of)
    last = F.date_sub(F.trunc(F.date_add(d, 1), "month"), 1)
    first = F.last_day(F.add_months(last, -(int(months) - 1)))

    item_days = Window.partitionBy("EquipmentID")
    days = (
        m.inspections.where(F.col("EquipmentID").isNotNull() & F.col("InspectionDate").isNotNull())
        .select("EquipmentID", F.col("InspectionDate").alias("_anchor"))
        .distinct()
    )
    spans = days.select(
        "EquipmentID",
        "_anchor",
        F.lead("_anchor").over(item_days.orderBy("_anchor")).alias("_until"),
        F.min("_anchor").over(item_days).alias("_first"),
    )
    # One row per equipment row and inspection day (one row with no day when never inspected).
    rows = (
        m.equipment.select("EquipmentID", "SiteID", "InstallDate")
        .join(spans, "EquipmentID", "left")
        .withColumn("_present", F.coalesce("InstallDate", "_first"))
        .where(F.col("_present").isNotNull())
    )
    opening = F.col("_anchor").isNull() | (F.col("_anchor") == F.col("_first"))
    after_cycle = int(cycle_days) + 1

    def event(month: F.Column, overdue: int, present: int) -> F.Column:
        return F.struct(month.alias("MonthEnd"), F.lit(overdue).alias("_dov"), F.lit(present).alias("_dpr"))

    def span(start: F.Column, until: F.Column, keep: F.Column) -> list[F.Column]:
        kept = keep & (until.isNull() | (start < until))
        return [
            event(F.when(kept, F.last_day(start)), 1, 0),
            event(F.when(kept & until.isNotNull(), F.last_day(until)), -1, 0),
        ]

    events = rows.select(
        "SiteID",
        F.inline(
            F.array(
                *span(F.date_add("InstallDate", after_cycle), F.col("_first"), opening & F.col("InstallDate").isNotNull()),
                *span(
                    F.greatest(F.date_add("_anchor", after_cycle), F.col("_present")),
                    F.col("_until"),
                    F.col("_anchor").isNotNull(),
                ),
                event(F.when(opening, F.last_day("_present")), 0, 1),
            )
        ),
    )
    per_site = (
        events.where(F.col("MonthEnd").isNotNull() & (F.col("MonthEnd") <= last))
        .withColumn("MonthEnd", F.greatest("MonthEnd", first))
        .groupBy("SiteID", "MonthEnd")
        .agg(F.sum("_dov").alias("_dov"), F.sum("_dpr").alias("_dpr"))
    )
    per_region = (
        per_site.join(site_customers(m, "Region").select("SiteID", "Region"), "SiteID", "inner")
        .groupBy("Region", "MonthEnd")
        .agg(F.sum("_dov").alias("_dov"), F.sum("_dpr").alias("_dpr"))
    )
    month_starts = F.sequence(F.trunc(first, "month"), F.trunc(last, "month"), F.expr("INTERVAL 1 MONTH"))
    # Every month of the window with zero change, carried by each (small) per-region row so
    # that months without events still appear, without computing the regions a second time.
    calendar = F.transform(
        month_starts,
        lambda s: F.struct(
            F.last_day(s).alias("MonthEnd"), F.lit(0).cast("long").alias("_dov"), F.lit(0).cast("long").alias("_dpr")
        ),
    )
    running = Window.partitionBy("Region").orderBy("MonthEnd").rowsBetween(Window.unboundedPreceding, 0)
    return (
        per_region.select(
            "Region",
            F.inline(
                F.concat(
                    F.array(
                        F.struct("MonthEnd", F.col("_dov").cast("long").alias("_dov"), F.col("_dpr").cast("long").alias("_dpr"))
                    ),
                    calendar,
                )
            ),
        )
        .groupBy("Region", "MonthEnd")
        .agg(F.sum("_dov").alias("_dov"), F.sum("_dpr").alias("_dpr"))
        .select(
            "Region",
            "MonthEnd",
            F.sum("_dpr").over(running).cast("long").alias("Items"),
            F.sum("_dov").over(running).cast("long").alias("OverdueItems"),
        )
        .withColumn("OverdueSharePct", pct(F.col("OverdueItems"), F.col("Items")))
    )


OVERDUE_TREND_SQL = """
WITH cal AS (SELECT CAST(last_day(d) AS DATE) AS MonthEnd
             FROM range(TIMESTAMP '2024-07-01', TIMESTAMP '2026-07-01', INTERVAL 1 MONTH) t(d)),
fi AS (SELECT EquipmentID, min(InspectionDate) AS fd FROM inspections GROUP BY 1),
items AS (SELECT e.EquipmentID, e.InstallDate, coalesce(e.InstallDate, fi.fd) AS p, c.Region
          FROM equipment e LEFT JOIN fi ON fi.EquipmentID = e.EquipmentID
          JOIN sites s ON s.SiteID = e.SiteID JOIN customers c ON c.CustomerID = s.CustomerID
          WHERE coalesce(e.InstallDate, fi.fd) <= DATE '2026-06-30'),
st AS (SELECT it.Region, cal.MonthEnd, it.InstallDate,
              (SELECT max(i.InspectionDate) FROM inspections i
               WHERE i.EquipmentID = it.EquipmentID AND i.InspectionDate <= cal.MonthEnd) AS li
       FROM items it JOIN cal ON it.p <= cal.MonthEnd),
agg AS (SELECT Region, MonthEnd, count(*) AS n,
               sum(CASE WHEN coalesce(li, InstallDate) + INTERVAL 365 DAY < MonthEnd THEN 1 ELSE 0 END) AS o
        FROM st GROUP BY 1, 2)
SELECT r.Region, cal.MonthEnd, CAST(coalesce(a.n, 0) AS BIGINT) AS Items, CAST(coalesce(a.o, 0) AS BIGINT) AS OverdueItems,
       CASE WHEN coalesce(a.n, 0) = 0 THEN NULL
            ELSE CAST(round(100.0 * coalesce(a.o, 0) / a.n, 1) AS DECIMAL(5, 1)) END AS OverdueSharePct
FROM (SELECT DISTINCT Region FROM items) r CROSS JOIN cal
LEFT JOIN agg a ON a.Region IS NOT DISTINCT FROM r.Region AND a.MonthEnd = cal.MonthEnd
"""

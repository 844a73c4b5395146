"""Whether work was done in time, what to bill for it, and how many incidents are still to be reported."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.exprs import DateLike, as_of_date, month_label
from ..model import Model
from ..schema import DEFAULT_AS_OF, DEFAULT_CYCLE_DAYS
from ..sources.store import workspace, write_step
from .inspections import REPEAT_KEYS

PER_VISIT = "Per-Visit"


def technician_on_time_rate(m: Model, cycle_days: int = DEFAULT_CYCLE_DAYS) -> DataFrame:
    """Per technician and month, the share of inspections done by the day the item was due then, and its rank.

    An item is due ``cycle_days`` after its previous inspected day, whoever did it,
    or after installation. Inspections entered again count once. Technicians with
    the same rate share a rank; unknown ones have no row, but their inspections
    still set the next due dates. The result is stored, in tasks sized by the number
    of inspections.
    """
    rows = (
        m.inspections.select(*REPEAT_KEYS).distinct()
        .groupBy("EquipmentID", "TechnicianID", "InspectionDate").agg(F.count(F.lit(1)).alias("n"))
        .join(m.equipment.select("EquipmentID", "InstallDate"), "EquipmentID")
    )
    by_day = Window.partitionBy("EquipmentID").orderBy("InspectionDate")
    days = rows.select("EquipmentID", "InspectionDate", "InstallDate").distinct()
    previous = F.coalesce(F.lag("InspectionDate").over(by_day), F.col("InstallDate"))
    on_time = days.select(
        "EquipmentID", "InspectionDate", (F.col("InspectionDate") <= F.date_add(previous, int(cycle_days))).alias("on_time")
    )
    monthly = (
        rows.join(on_time, ["EquipmentID", "InspectionDate"])
        .groupBy("TechnicianID", month_label(F.col("InspectionDate")).alias("InspectionMonth"))
        .agg(F.sum("n").alias("Inspections"), F.sum(F.when(F.col("on_time"), F.col("n")).otherwise(0)).alias("OnTimeInspections"))
        .join(m.technicians.select("TechnicianID"), "TechnicianID", "left_semi")
        .withColumn("OnTimeRate", F.col("OnTimeInspections") / F.col("Inspections"))
    )
    # ranks over the distinct rates of a month, which are few, not over its technicians
    above = Window.partitionBy("InspectionMonth").orderBy(F.desc("OnTimeRate")).rowsBetween(Window.unboundedPreceding, -1)
    rates = monthly.groupBy("InspectionMonth", "OnTimeRate").agg(F.count(F.lit(1)).alias("technicians"))
    ranks = rates.select(
        "InspectionMonth", "OnTimeRate", (1 + F.coalesce(F.sum("technicians").over(above), F.lit(0))).cast("int").alias("MonthRank")
    )
    rated = monthly.join(ranks, ["InspectionMonth", "OnTimeRate"]).select(
        "TechnicianID", "InspectionMonth", "Inspections", "OnTimeInspections", "OnTimeRate", "MonthRank"
    )
    return write_step(rated, workspace(rated.sparkSession, "on-time-rate"), m.inspections.count())


def billable_site_visits(m: Model) -> DataFrame:
    """Visits per month to bill to each customer on a per-visit contract, and the items inspected on them.

    One technician at one site on one day is one visit, however many items are
    inspected. Inspections that reach no customer are not billed.
    """
    payers = m.customers.where(F.col("ContractType") == PER_VISIT).select("CustomerID")
    sites = m.sites.select("SiteID", "CustomerID").join(payers, "CustomerID", "left_semi")
    items = m.equipment.select("EquipmentID", "SiteID").join(sites, "SiteID")
    inspected = m.inspections.select("EquipmentID", "TechnicianID", "InspectionDate").distinct().join(items, "EquipmentID")
    return inspected.groupBy("CustomerID", month_label(F.col("InspectionDate")).alias("VisitMonth")).agg(
        F.count_distinct(F.struct("SiteID", "TechnicianID", "InspectionDate")).alias("Visits"),
        F.count_distinct("EquipmentID").alias("ItemsInspected"),
    )


def month_number(day: str | F.Column) -> F.Column:
    return F.year(day) * 12 + F.month(day)


def estimate_unreported_incidents(m: Model, as_of: DateLike = DEFAULT_AS_OF) -> DataFrame:
    """Incidents reported per month by ``as_of``, and how many there will be once all are reported.

    Reports arrive months late. How much a month's count grows from one month of
    delay to the next is taken from all months old enough to tell (chain-ladder
    method) and carried on for the younger ones. The counts are reduced to months
    and delays, so all that follows is as large as the calendar.
    """
    last = as_of_date(as_of)
    known = m.incidents.where((F.col("IncidentDate") <= last) & (F.to_date("LoggedAt") <= last))
    delay = F.greatest(month_number("LoggedAt") - month_number("IncidentDate"), F.lit(0))
    counted = known.groupBy(month_number("IncidentDate").alias("month"), delay.alias("delay")).agg(F.count(F.lit(1)).alias("n"))
    bounds = counted.agg(F.min("month").alias("first"), F.max(month_number(last)).alias("last")).where("first is not null")
    months = bounds.select(F.explode(F.sequence("first", "last")).alias("month"), "last").withColumn("age", F.col("last") - F.col("month"))
    # a row for each month and delay that can be known by now
    grid = months.select("month", "age", F.explode(F.sequence(F.lit(0), "age")).alias("delay"))
    up_to = Window.partitionBy("month").orderBy("delay").rowsBetween(Window.unboundedPreceding, 0)
    reported = grid.join(counted, ["month", "delay"], "left").withColumn("c", F.coalesce(F.sum("n").over(up_to), F.lit(0)))
    grown = reported.withColumn("before", F.lag("c").over(Window.partitionBy("month").orderBy("delay")))
    growth = grown.groupBy("delay").agg(
        F.when(F.col("delay") > 0, F.coalesce(F.try_divide(F.sum("c"), F.sum("before")), F.lit(1.0))).otherwise(1.0).alias("growth")
    )
    still_to_come = Window.orderBy(F.desc("delay")).rowsBetween(Window.unboundedPreceding, -1)
    factors = growth.select(F.col("delay").alias("age"), F.coalesce(F.product("growth").over(still_to_come), F.lit(1.0)).alias("factor"))
    label = F.format_string("%04d-%02d", F.expr("(month - 1) div 12").cast("int"), F.expr("(month - 1) % 12 + 1").cast("int"))
    return reported.where("delay = age").join(factors, "age").select(
        label.alias("IncidentMonth"), F.col("c").cast("long").alias("Reported"), (F.col("c") * F.col("factor")).alias("EstimatedTotal")
    )


TECHNICIAN_ON_TIME_RATE_SQL = """
WITH r AS (SELECT DISTINCT i.EquipmentID, i.TechnicianID, i.InspectionDate, i.Result, e.InstallDate
           FROM inspections i JOIN equipment e ON e.EquipmentID = i.EquipmentID),
d AS (SELECT *, coalesce(max(InspectionDate) OVER (PARTITION BY EquipmentID ORDER BY InspectionDate
                                                   RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING),
                         InstallDate) AS previous FROM r),
m AS (SELECT TechnicianID, strftime(InspectionDate, '%Y-%m') AS InspectionMonth, count(*) AS Inspections,
             CAST(count_if(InspectionDate - CAST(previous AS DATE) <= 365) AS BIGINT) AS OnTimeInspections
      FROM d WHERE TechnicianID IN (SELECT TechnicianID FROM technicians) GROUP BY ALL)
SELECT *, OnTimeInspections / Inspections AS OnTimeRate,
       CAST(rank() OVER (PARTITION BY InspectionMonth ORDER BY OnTimeInspections / Inspections DESC) AS INTEGER) AS MonthRank
FROM m
"""

BILLABLE_SITE_VISITS_SQL = """
SELECT c.CustomerID, strftime(i.InspectionDate, '%Y-%m') AS VisitMonth,
       count(DISTINCT (e.SiteID, i.TechnicianID, i.InspectionDate)) AS Visits,
       count(DISTINCT i.EquipmentID) AS ItemsInspected
FROM inspections i JOIN equipment e ON e.EquipmentID = i.EquipmentID JOIN sites s ON s.SiteID = e.SiteID
JOIN customers c ON c.CustomerID = s.CustomerID
WHERE c.ContractType = 'Per-Visit'
GROUP BY ALL
"""

"""Plan field work: share overdue items out among technicians, and date every item's next inspection.

Items are numbered along a distributed order, so a plan for a region of any size
is made without gathering the region in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.exprs import DateLike, as_of_date, is_status
from ..functions.joins import join_hot_keys_apart
from ..model import Model
from ..schema import DEFAULT_AS_OF, OVERDUE
from .transforms import assign_ids


def items_with_region(m: Model, equipment: DataFrame) -> DataFrame:
    """``equipment`` rows whose site and customer exist, with the customer's Region."""
    regions = m.sites.select("SiteID", "CustomerID").join(m.customers.select("CustomerID", "Region"), "CustomerID")
    return join_hot_keys_apart(equipment, regions.drop("CustomerID"), "SiteID")


def numbered_in_region(rows: DataFrame, order_by: list[str]) -> tuple[DataFrame, DataFrame]:
    """``rows`` with their ``place`` from 0 within the Region, and each Region's number of rows."""
    numbered = assign_ids(rows, ["Region", *order_by], "position", 0)
    regions = numbered.groupBy("Region").agg(F.min("position").alias("start"), F.count(F.lit(1)).alias("size"))
    placed = numbered.join(regions, "Region").withColumn("place", F.col("position") - F.col("start"))
    return placed.drop("position", "start", "size"), regions.select("Region", "size")


def plan_overdue_visits(m: Model) -> DataFrame:
    """A technician of its region for every overdue item, or NULL where the region has none.

    All technicians of a region get the same number of items, give or take one.
    Items are lined up by site and cut into equal shares, so a site is divided only
    where a share ends.
    """
    overdue = m.equipment.where(is_status(F.col("Status"), OVERDUE)).select("EquipmentID", "SiteID")
    items, item_counts = numbered_in_region(items_with_region(m, overdue), ["SiteID", "EquipmentID"])
    crew, crew_counts = numbered_in_region(m.technicians.select("Region", "TechnicianID"), ["TechnicianID"])
    counts = item_counts.withColumnRenamed("size", "items").join(crew_counts.withColumnRenamed("size", "crew"), "Region", "left")
    shared = items.join(counts, "Region").withColumn("place", F.expr("place * crew div items"))
    return shared.join(crew, ["Region", "place"], "left").select("EquipmentID", "SiteID", "Region", "TechnicianID")


def schedule_due_inspections(
    m: Model, as_of: DateLike = DEFAULT_AS_OF, per_technician: int = 2, lead_days: int = 30
) -> DataFrame:
    """The day of every item's next inspection, given how many its region can do a day.

    Items take their turn by due date, then EquipmentID, on the earliest day after
    ``as_of`` with room, at most ``lead_days`` before they are due. PlannedDate and
    DaysLate are NULL where the region has no technician.

    With room for r items a day and the k-th item free from day f(k) on, the item's
    turn is ``k + max(r * f(j) - j)`` over all j up to k. As f is the same for all
    items due on one day, the maximum runs over due dates instead of items.
    """
    items = items_with_region(m, m.equipment.select("EquipmentID", "SiteID", "NextDueDate"))
    placed, _ = numbered_in_region(items, ["NextDueDate", "EquipmentID"])
    room = m.technicians.groupBy("Region").agg((F.count(F.lit(1)) * int(per_technician)).alias("room"))
    first_day = F.date_add(as_of_date(as_of), 1)
    free = F.greatest(F.datediff(F.date_sub("NextDueDate", int(lead_days)), first_day), F.lit(0))
    so_far = Window.partitionBy("Region").orderBy("NextDueDate").rowsBetween(Window.unboundedPreceding, 0)
    due_days = (
        placed.groupBy("Region", "NextDueDate")
        .agg(F.min("place").alias("first"))
        .join(room.where("room > 0"), "Region", "left")
        .withColumn("wait", F.max(F.col("room") * free - F.col("first")).over(so_far))
    )
    day = F.expr("cast((place + wait) div room as int)")
    return (
        placed.join(due_days, ["Region", "NextDueDate"])
        .withColumn("PlannedDate", F.date_add(first_day, day))
        .select(
            "EquipmentID",
            "Region",
            "NextDueDate",
            "PlannedDate",
            F.when(F.col("PlannedDate").isNotNull(), F.greatest(F.datediff("PlannedDate", "NextDueDate"), F.lit(0))).alias("DaysLate"),
        )
    )

"""What was true when: past versions of equipment, sites of the day, and changes that arrive out of order.

Orderings per item run over distinct days, which the calendar bounds, so an item
with a large share of all inspections is no large window.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..schema import EQUIPMENT

VERSION_COLUMNS = [*EQUIPMENT.column_names, "ValidFrom", "ValidTo"]


def load_snapshot(history: DataFrame, snapshot: DataFrame, day: dt.date) -> DataFrame:
    """``history`` after the equipment table of ``day``: one row per item and version.

    An item that differs in any column ends its version and starts a new one, a
    missing item ends its version, a new one starts its first. A version that
    still holds has no ValidTo. Whatever an earlier load of the same day did is
    undone first, so that loading it again changes nothing and a corrected
    snapshot replaces it. Of several rows with one EquipmentID the greatest
    counts; rows without one are left out.
    """
    start = F.lit(day)
    before = history.where(F.col("ValidFrom") < start).withColumn("ValidTo", F.when(F.col("ValidTo") < start, F.col("ValidTo")))
    row = F.struct(*EQUIPMENT.column_names)
    held = before.where("ValidTo is null").select("EquipmentID", row.alias("old"), "ValidFrom")
    new = snapshot.where("EquipmentID is not null").groupBy("EquipmentID").agg(F.max(row).alias("new"))
    same = F.col("old").eqNullSafe(F.col("new"))
    version = lambda values, since, until: F.struct(values.alias("row"), since.alias("ValidFrom"), until.alias("ValidTo"))
    open_end = F.lit(None).cast("date")
    versions = F.when(same, F.array(version(F.col("old"), F.col("ValidFrom"), open_end))).otherwise(
        F.array(version(F.col("old"), F.col("ValidFrom"), start), version(F.col("new"), start, open_end))
    )
    current = held.join(new, "EquipmentID", "full").select(F.explode(versions).alias("v")).where("v.row is not null")
    return before.where("ValidTo is not null").select(*VERSION_COLUMNS).unionByName(
        current.select("v.row.*", "v.ValidFrom", "v.ValidTo")
    )


def newest_versions(stored: DataFrame, log: DataFrame) -> DataFrame:
    """Of each EquipmentID in ``stored`` and ``log`` the row with the highest Version.

    Both hold the equipment columns, Version and the boolean Deleted. Deletions
    stay in the result, so that an older version that arrives later finds them.
    The result does not depend on the order, repetition or split of the log.
    """
    columns = ["Version", "Deleted", *EQUIPMENT.column_names[1:]]
    entries = stored.select("EquipmentID", F.struct(*columns).alias("r")).unionByName(
        log.select("EquipmentID", F.struct(*columns).alias("r"))
    )
    newest = entries.groupBy("EquipmentID").agg(F.max("r").alias("r"))
    return newest.select("EquipmentID", "r.*").select(*EQUIPMENT.column_names, "Version", "Deleted")


def attribute_inspections_to_site(inspections: DataFrame, moves: DataFrame) -> DataFrame:
    """Each inspection with the site where its item stood that day and the one where it stands now.

    ``moves`` has EquipmentID, SiteID and MovedOn, the first day there; a NULL day
    means from the beginning. Items may have moved any number of times; of several
    moves on one day the one to the greatest SiteID counts. Both sites are NULL for
    an item without moves, and the first is NULL before an item's first move.

    Moves and inspected days meet as rows of one timeline per item, along which the
    last site is carried forward, so no pairs of inspections and moves arise.
    """
    timeline = (
        moves.select("EquipmentID", F.col("MovedOn").alias("InspectionDate"), F.struct("SiteID").alias("stay"))
        .unionByName(
            inspections.select("EquipmentID", "InspectionDate").distinct(), allowMissingColumns=True
        )
        .groupBy("EquipmentID", "InspectionDate")
        .agg(F.max("stay").alias("stay"))
    )
    by_day = Window.partitionBy("EquipmentID").orderBy(F.asc_nulls_first("InspectionDate"))
    placed = timeline.select(
        "EquipmentID",
        "InspectionDate",
        F.last("stay", True).over(by_day.rowsBetween(Window.unboundedPreceding, 0))["SiteID"].alias("InspectedSiteID"),
        F.last("stay", True).over(by_day.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))["SiteID"].alias("CurrentSiteID"),
    )
    return inspections.select("InspectionID", "EquipmentID", "InspectionDate").join(
        placed, ["EquipmentID", "InspectionDate"], "left"
    ).select("InspectionID", "EquipmentID", "InspectionDate", "InspectedSiteID", "CurrentSiteID")

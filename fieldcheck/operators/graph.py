"""Service territories: technicians connected through the sites whose equipment they inspected.

The technician–site graph is first folded onto technicians without listing
pairs: every technician of a site is linked to that site's smallest
technician, a star per site, so a busy site adds one edge per technician
rather than one per pair. Connected components are then found by iterated
minimum-label propagation with pointer jumping, each round a pair of joins and
a grouped minimum. Labels are checkpointed every round (to the session's
checkpoint directory) so the lineage stays one round long and a lost executor
only repeats the current round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..model import Model


def technician_site_edges(m: Model) -> DataFrame:
    """Distinct (TechnicianID, SiteID) pairs from inspections of known technicians, equipment and sites."""
    techs = m.technicians.select("TechnicianID").where(F.col("TechnicianID").isNotNull()).distinct()
    sites = m.sites.select("SiteID").where(F.col("SiteID").isNotNull()).distinct()
    pairs = m.inspections.select("TechnicianID", "EquipmentID").distinct()
    items = m.equipment.select("EquipmentID", "SiteID").where(F.col("SiteID").isNotNull())
    return (
        pairs.join(techs, "TechnicianID", "left_semi")
        .join(items, "EquipmentID", "inner")
        .join(sites, "SiteID", "left_semi")
        .select("TechnicianID", "SiteID")
        .distinct()
    )


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Exact components of an undirected graph: ``(node, label)``, label = smallest node in the component.

    ``nodes`` has one column ``node``; ``edges`` has ``src`` and ``dst``. Runs until
    no label changes.
    """
    both = edges.select("src", "dst").unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    both = both.where(F.col("src") != F.col("dst")).distinct().checkpoint()
    labels = nodes.select("node", F.col("node").alias("label")).distinct().checkpoint()
    while True:
        offered = both.join(labels.withColumnRenamed("node", "dst"), "dst").select(
            F.col("src").alias("node"), "label"
        )
        merged = labels.unionByName(offered).groupBy("node").agg(F.min("label").alias("label"))
        parent = merged.select(F.col("node").alias("label"), F.col("label").alias("grand"))
        jumped = merged.join(parent, "label", "left").select(
            "node", F.least(F.col("label"), F.coalesce(F.col("grand"), F.col("label"))).alias("label")
        )
        jumped = jumped.checkpoint()
        changed = (
            jumped.join(labels.withColumnRenamed("label", "old"), "node")
            .where(F.col("label") != F.col("old"))
            .limit(1)
            .count()
        )
        labels = jumped
        if changed == 0:
            return labels


def technician_territory_components(m: Model) -> DataFrame:
    """Per technician: the smallest TechnicianID it is connected to through shared sites, and the group size."""
    edges = technician_site_edges(m)
    hub = edges.groupBy("SiteID").agg(F.min("TechnicianID").alias("hub"))
    star = edges.join(hub, "SiteID").select(F.col("TechnicianID").alias("src"), F.col("hub").alias("dst"))
    nodes = m.technicians.select(F.col("TechnicianID").alias("node")).where(F.col("node").isNotNull())
    labels = connected_components(nodes, star)
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("ComponentSize"))
    return (
        m.technicians.select("TechnicianID")
        .join(labels, m.technicians.TechnicianID == labels.node, "left")
        .join(sizes, "label", "left")
        .select(
            "TechnicianID",
            F.col("label").alias("ComponentID"),
            F.col("ComponentSize").cast("long").alias("ComponentSize"),
        )
    )

"""Jobs that bring in, merge and publish related tables, keep histories, and restate published figures.

Like the other storing jobs they write new snapshots under ``location``, so a job
that stopped can be run again, and they return what they stored.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.exprs import month_label, to_date_value
from ..model import Model, conform
from ..operators import accounts as K
from ..operators import history as H
from ..schema import EQUIPMENT, RELATIONSHIPS, TABLES
from ..sources import csv as C
from ..sources.store import append, current_snapshot, new_id, publish, read_published, table_path, write_step

PARENTS_FIRST = ("technicians", "customers", "sites", "training_sessions", "equipment", "incidents", "inspections")


def published_model(spark: SparkSession, location: str) -> Model:
    """The seven tables as published under ``location``."""
    return Model(_loader=lambda name: conform(read_published(spark, location, name), TABLES[name]))


def load_changed_exports(spark: SparkSession, csv_path: str, location: str, table: str = "inspections") -> DataFrame:
    """Load CSV exports whose columns differ from file to file into one typed stored table; returns it."""
    publish(C.read_changed_csv(spark, csv_path, table), location, table)
    return conform(read_published(spark, location, table), TABLES[table])


def import_acquired_company(ours: Model, theirs: Model, location: str) -> DataFrame:
    """Store both companies' tables as one, theirs under new keys; returns the rows, keys and links per relationship."""
    taken = K.shift_keys_apart(ours, theirs)
    for name in TABLES:
        publish(ours.table(name).unionByName(taken.table(name)), location, name)
    both = published_model(ours.customers.sparkSession, location)
    return write_step(K.count_links(both), f"{location}/links/{new_id()}", max(both.table(name).count() for name in TABLES))


def merge_duplicate_accounts(m: Model, location: str) -> DataFrame:
    """Store customers with one row per account, and sites and training sessions under the accounts' CustomerIDs.

    Returns each customer as it was with its account's SurvivorID and the sites and
    sessions moved away from it. Merging the stored tables again changes nothing.
    """
    spark = m.customers.sparkSession
    publish(K.account_survivors(m.customers), location, "account_survivors")
    accounts = read_published(spark, location, "account_survivors")
    kept = accounts.where("CustomerID = SurvivorID").select("CustomerID")
    publish(m.customers.join(kept, "CustomerID", "left_semi").select(*m.customers.columns), location, "customers")
    publish(K.move_to_survivors(m.sites, accounts), location, "sites")
    publish(K.move_to_survivors(m.training_sessions, accounts), location, "training_sessions")

    moved = F.col("CustomerID") != F.col("SurvivorID")
    counts = accounts
    for table, name in ((m.sites, "SitesMoved"), (m.training_sessions, "SessionsMoved")):
        counts = counts.join(table.groupBy("CustomerID").agg(F.count(F.lit(1)).alias(name)), "CustomerID", "left")
    return counts.select(
        "CustomerID",
        "SurvivorID",
        *(F.when(moved, F.coalesce(c, F.lit(0))).otherwise(0).cast("long").alias(c) for c in ("SitesMoved", "SessionsMoved")),
    )


def track_equipment_versions(
    spark: SparkSession, location: str, snapshot: DataFrame, day: str | dt.date, name: str = "equipment_versions"
) -> DataFrame:
    """Fold the equipment table of ``day`` into the stored history of its items; returns the history.

    Loading the same snapshot again changes nothing. Days must be loaded in order.
    """
    start = to_date_value(day)
    if current_snapshot(spark, location, name) is None:
        nothing = ", ".join(f"{c.name} {c.dtype.simpleString()}" for c in EQUIPMENT.columns)
        history = spark.createDataFrame([], f"{nothing}, ValidFrom date, ValidTo date")
    else:
        history = read_published(spark, location, name)
        latest = history.agg(F.max(F.greatest("ValidFrom", "ValidTo"))).first()[0]
        if latest and latest > start:
            raise ValueError(f"the history already has changes of {latest}; {start} comes too late")
    publish(H.load_snapshot(history, conform(snapshot, EQUIPMENT), start), location, name)
    return read_published(spark, location, name)


def apply_change_log(spark: SparkSession, location: str, log: DataFrame, name: str = "equipment") -> DataFrame:
    """Bring the stored equipment table up to the newest version of each item in ``log``; returns the items not deleted.

    The stored table keeps deletions, so that older versions arriving later change nothing.
    """
    publish(H.newest_versions(read_published(spark, location, name), log), location, name)
    return read_published(spark, location, name).where(~F.col("Deleted")).drop("Deleted")


def publish_consistent_tables(m: Model, location: str) -> DataFrame:
    """Publish the seven tables with unique keys and whole references; returns the keys set aside and why.

    A row whose parent is missing or set aside is set aside itself, to any depth. The
    rows set aside are stored as ``<table>_set_aside`` with the reference that broke.
    """
    spark = m.customers.sparkSession
    checked, held = {}, []
    for name in PARENTS_FIRST:
        lost = {}
        for rel in (r for r in RELATIONSHIPS if r.child == name):
            stored = f"{name}_{rel.parent}_lost"
            publish(K.lost_parents(m.table(name), rel.column, checked[rel.parent]), location, stored)
            lost[rel.column] = read_published(spark, location, stored)
        publish(K.find_broken_references(m.table(name), name, lost), location, f"{name}_checked")
        checked[name] = read_published(spark, location, f"{name}_checked")
        publish(checked[name].where("broken is null").drop("broken"), location, name)
        publish(checked[name].where("broken is not null"), location, f"{name}_set_aside")
        held.append(
            read_published(spark, location, f"{name}_set_aside").select(
                F.lit(name).alias("TableName"),
                F.col(TABLES[name].key).alias("RowKey"),
                F.col("broken.reference").alias("BrokenReference"),
                F.col("broken.value").alias("MissingKey"),
            )
        )
    return reduce(DataFrame.unionByName, held)


FIGURE = ["Figure", "Month", "Category"]


def monthly_figures(incidents: DataFrame, inspections: DataFrame) -> DataFrame:
    """Incidents per month and severity, and distinct inspections per month and result."""
    frames = [
        table.groupBy(F.lit(figure).alias("Figure"), month_label(F.col(day)).alias("Month"), F.col(category).alias("Category")).agg(
            F.count_distinct(key).alias("Count")
        )
        for figure, table, day, category, key in (
            ("incidents", incidents, "IncidentDate", "Severity", "IncidentID"),
            ("inspections", inspections, "InspectionDate", "Result", "InspectionID"),
        )
    ]
    return frames[0].unionByName(frames[1])


def read_monthly_figures(spark: SparkSession, location: str, name: str = "monthly_figures") -> DataFrame:
    """The stored figures as of their latest restatement."""
    stored = spark.read.parquet(table_path(location, name))
    return stored.groupBy(*FIGURE).agg(F.max_by("Count", "RunID").alias("Count"))


def restate_closed_months(
    incidents: DataFrame, inspections: DataFrame, location: str, last_run: str | dt.date | None, name: str = "monthly_figures"
) -> DataFrame:
    """Count the months again that records logged since ``last_run`` belong to, and store the figures that changed.

    ``incidents`` and ``inspections`` are all records so far. Without ``last_run``
    the figures are published for the first time. Changed figures are added to the
    stored table, where the latest run counts; all others stay as they are, and a
    repeated run adds nothing. Returns the changed figures with both counts.
    """
    spark = incidents.sparkSession
    if last_run is None:
        published = spark.createDataFrame([], "Figure string, Month string, Category string, Count long")
    else:
        published = read_monthly_figures(spark, location, name)
        since = F.lit(to_date_value(last_run)).cast("timestamp")
        touched = lambda t, day: [r[0] for r in t.where(F.col("LoggedAt") >= since).select(month_label(F.col(day))).distinct().collect()]
        # as many months at most as the calendar has
        incidents = incidents.where(month_label(F.col("IncidentDate")).isin(touched(incidents, "IncidentDate")))
        inspections = inspections.where(month_label(F.col("InspectionDate")).isin(touched(inspections, "InspectionDate")))
    run = new_id()
    changed = (
        monthly_figures(incidents, inspections)
        .withColumnRenamed("Count", "CurrentCount")
        .join(published.withColumnRenamed("Count", "PublishedCount"), FIGURE, "left")
        .withColumn("PublishedCount", F.coalesce("PublishedCount", F.lit(0)).cast("long"))
        .where("CurrentCount != PublishedCount")
    )
    figures = changed.withColumns({"Count": F.col("CurrentCount"), "RunID": F.lit(run)})
    append(figures.select(*FIGURE, "Count", "PublishedCount", "RunID"), table_path(location, name))
    return spark.read.parquet(table_path(location, name)).where(F.col("RunID") == run).select(
        *FIGURE, "PublishedCount", F.col("Count").alias("CurrentCount")
    )

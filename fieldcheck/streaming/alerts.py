"""Alerts raised while inspection records stream in: sites where several items failed in one quarter."""

from __future__ import annotations

import io
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from ..functions.exprs import is_status
from ..schema import FAIL
from .feeds import _finish, _start, _use_rocksdb, read_feed

ALERTS_SCHEMA = "SiteID long, QuarterStart date, AlertedAt timestamp"


#: Sites are dealt into this many groups, each with one state; changing it needs a new checkpoint.
SITE_GROUPS = 128
QUARTER = ["SiteID", "Quarter"]


def add_failures(known: pd.DataFrame, new: pd.DataFrame, items: int) -> tuple[pd.DataFrame, pd.DataFrame]:
    """Alerts that ``new`` failures raise, and what to know afterwards: failed items, or one row once alerted."""
    rows = pd.concat([known, new.sort_values("LoggedAt")], ignore_index=True)
    rows = rows.drop_duplicates([*QUARTER, "EquipmentID"])
    quarters = rows.groupby(QUARTER, dropna=False)
    over = quarters["alerted"].transform("any")
    raised = ~over & (quarters.cumcount() == items - 1)
    full = quarters["alerted"].transform("size") >= items
    known = rows[rows["alerted"] | raised | ~(over | full)]
    known = known.assign(alerted=known["alerted"] | raised[known.index])
    return rows.loc[raised, [*QUARTER, "LoggedAt"]], known.drop(columns="LoggedAt").reset_index(drop=True)


def run_failure_alerts(
    spark: SparkSession,
    source: str,
    equipment: DataFrame,
    alerts_path: str,
    checkpoint: str,
    items: int = 2,
    max_files_per_trigger: int | None = None,
    continuous: bool = False,
    trigger_seconds: int = 60,
) -> StreamingQuery:
    """Append one alert per site and quarter to ``alerts_path`` when its ``items``-th distinct item fails.

    The feed must bring records in the order in which they were logged, in files of
    any size; within a batch the order does not matter. A record counts in the
    quarter of its inspection date. Until the alert, the state holds the failed
    items seen, fewer than ``items``; afterwards only that it was raised. Many sites
    share one state, so that a batch costs a few calls of Python, not one a site.
    """
    _use_rocksdb(spark)

    def raise_alerts(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        firsts = [f.groupby([*QUARTER, "EquipmentID"], dropna=False, as_index=False)["LoggedAt"].min() for f in frames]
        new = pd.concat(firsts).assign(alerted=False)
        known = pd.read_feather(io.BytesIO(state.get[0])) if state.exists else new[:0].drop(columns="LoggedAt")
        alerts, known = add_failures(known, new, items)
        stored = io.BytesIO()
        known.to_feather(stored)
        state.update((stored.getvalue(),))
        if len(alerts):
            yield alerts

    failures = (
        read_feed(spark, source, "inspections", max_files_per_trigger)
        .where(is_status(F.col("Result"), FAIL))
        .join(equipment.where("SiteID is not null").select("EquipmentID", "SiteID"), "EquipmentID")
        .select("SiteID", F.unix_date(F.trunc("InspectionDate", "quarter")).alias("Quarter"), "EquipmentID", "LoggedAt")
    )
    alerts = (
        failures.withColumn("sites", F.pmod(F.xxhash64("SiteID"), F.lit(SITE_GROUPS)))
        .groupBy("sites")
        .applyInPandasWithState(
            raise_alerts, "SiteID long, Quarter int, LoggedAt timestamp", "known binary", "append", GroupStateTimeout.NoTimeout
        )
        .select("SiteID", F.date_from_unix_date("Quarter").alias("QuarterStart"), F.col("LoggedAt").alias("AlertedAt"))
    )
    writer = alerts.writeStream.format("parquet").option("path", alerts_path).outputMode("append")
    return _finish(_start(writer, checkpoint, continuous, trigger_seconds), continuous)


def read_failure_alerts(spark: SparkSession, alerts_path: str) -> DataFrame:
    """The alerts written by :func:`run_failure_alerts`."""
    return spark.read.schema(ALERTS_SCHEMA).parquet(alerts_path)

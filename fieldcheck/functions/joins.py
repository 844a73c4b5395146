"""Joining a large fact table to a dimension when a few keys hold a large share of the fact.

A sort-merge join sends every row of one key to one task, so a site holding a
third of all equipment would make one task do a third of the join. Here the
keys holding at least ``share`` of the fact's rows are found first with one
partial aggregation; there are at most ``1 / share`` of them, so their
dimension rows (one per key, the dimension key being unique) form a table of
proven small size that is broadcast to the tasks holding the hot rows. All
other rows take the ordinary join, where adaptive execution still chooses
between broadcast and shuffle from the run-time sizes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def hot_keys(fact: DataFrame, key: str, share: float = 0.01) -> list:
    """Key values holding at least ``share`` of the fact's rows; at most ``1 / share`` values.

    Only those few values reach the driver.
    """
    counts = fact.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    total = counts.agg(F.sum("_n").alias("t")).first()["t"] or 0
    if total == 0:
        return []
    threshold = max(1, int(share * total))
    return [r[key] for r in counts.where(F.col("_n") >= threshold).select(key).collect()]


def join_hot_keys_apart(
    fact: DataFrame, dim: DataFrame, key: str, how: str = "inner", share: float = 0.01, hot: list | None = None
) -> DataFrame:
    """``fact.join(dim, key, how)`` with the rows of hot keys joined against a broadcast of their dimension rows.

    ``dim`` must hold each key at most once; ``how`` is ``inner`` or ``left``. Where
    ``fact`` is costly to compute, pass the ``hot_keys`` of the table it comes from.
    """
    if how not in ("inner", "left"):
        raise ValueError("only inner and left joins keep the fact's rows apart by key")
    hot = hot_keys(fact, key, share) if hot is None else hot
    if not hot:
        return fact.join(dim, key, how)
    is_hot = F.col(key).isin(hot)
    hot_part = fact.where(is_hot).join(F.broadcast(dim.where(is_hot)), key, how)
    cold_part = fact.where(~is_hot | F.col(key).isNull()).join(dim.where(~is_hot), key, how)
    return hot_part.unionByName(cold_part)

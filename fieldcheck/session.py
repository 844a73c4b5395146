"""Session settings the jobs are designed for.

Adaptive execution re-plans joins from run-time sizes (broadcasting only sides
that turn out small) and splits skewed shuffle partitions, such as the one
holding a site with a large share of all equipment. Timestamps are compared
as UTC instants. Streaming state goes to the RocksDB store, which keeps large
de-duplication state on local disk instead of the executor heap.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

RECOMMENDED = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def with_recommended(builder: SparkSession.Builder) -> SparkSession.Builder:
    """Add the recommended settings to a session builder; settings given later still win."""
    for key, value in RECOMMENDED.items():
        builder = builder.config(key, value)
    return builder

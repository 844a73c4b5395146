"""Loading a table straight from a relational database over JDBC.

The read is split on the table's integer key into ranges, so each executor
task pulls one range over its own connection. The key range is found with one
small aggregate query pushed to the database.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..model import conform
from ..schema import TABLES


def read_database_table(
    spark: SparkSession,
    url: str,
    table: str,
    db_table: str | None = None,
    properties: dict[str, str] | None = None,
    num_partitions: int = 64,
    fetch_size: int = 10_000,
) -> DataFrame:
    """Read ``db_table`` (default: the table's own name) over JDBC with the declared schema.

    The database must be reachable from every executor; a database that only the
    driver's process can see cannot serve a cluster read.
    """
    spec = TABLES[table]
    source = db_table or table
    props = dict(properties or {})
    key = spec.key
    bounds = spark.read.jdbc(
        url, f"(SELECT MIN({key}) AS lo, MAX({key}) AS hi FROM {source}) b", properties=props
    ).first()
    reader_props = {**props, "fetchsize": str(fetch_size)}
    if bounds is None or bounds["lo"] is None:
        df = spark.read.jdbc(url, source, properties=reader_props)
    else:
        df = spark.read.jdbc(
            url,
            source,
            column=key,
            lowerBound=int(bounds["lo"]),
            upperBound=int(bounds["hi"]) + 1,
            numPartitions=num_partitions,
            properties=reader_props,
        )
    return conform(df, spec)

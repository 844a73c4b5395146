"""The seven tables as one container, read lazily from a folder of Parquet files.

Every operator takes a :class:`Model` (or single DataFrames) and returns a new
DataFrame; nothing here triggers a Spark job. A table is only opened when an
operator asks for it, so a report reads the files it needs and, through
Catalyst's column pruning, only the columns it uses.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .schema import TABLES, Table


def conform(df: DataFrame, table: Table) -> DataFrame:
    """Select the declared columns in declared order, cast to the declared types.

    Casts to a type the column already has are removed by the optimizer, so this
    costs nothing on well-typed Parquet; it pins the schema of looser sources.
    """
    return df.select(
        *[F.col(c.name).cast(c.dtype).alias(c.name, metadata=s.metadata)
          for c, s in zip(table.columns, table.struct.fields)]
    )


@dataclass
class Model:
    """Holds the seven tables. Pass DataFrames directly, or use :func:`load_model`."""

    technicians: DataFrame | None = None
    customers: DataFrame | None = None
    sites: DataFrame | None = None
    equipment: DataFrame | None = None
    inspections: DataFrame | None = None
    incidents: DataFrame | None = None
    training_sessions: DataFrame | None = None
    _loader: object = field(default=None, repr=False)

    def __getattribute__(self, name: str):
        value = object.__getattribute__(self, name)
        if value is None and name in TABLES:
            loader = object.__getattribute__(self, "_loader")
            if loader is not None:
                value = loader(name)
                object.__setattr__(self, name, value)
        return value

    def table(self, name: str) -> DataFrame:
        df = getattr(self, name)
        if df is None:
            raise ValueError(f"table {name!r} is not part of this model")
        return df

    def replace(self, **tables: DataFrame) -> "Model":
        """A copy of the model with some tables swapped, e.g. a cleaned inspections table."""
        current = {name: object.__getattribute__(self, name) for name in TABLES}
        current.update(tables)
        return Model(**current, _loader=object.__getattribute__(self, "_loader"))


def load_model(spark: SparkSession, path: str, fmt: str = "parquet") -> Model:
    """Model over ``<path>/<table>.parquet`` files; each table is opened on first use."""

    def loader(name: str) -> DataFrame:
        df = spark.read.format(fmt).load(f"{path.rstrip('/')}/{name}.{fmt}")
        return conform(df, TABLES[name])

    return Model(_loader=loader)

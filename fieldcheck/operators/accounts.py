"""Keys and references across related tables: merge accounts, take over another company's tables, keep references whole."""

from __future__ import annotations

from decimal import Decimal
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.exprs import name_key
from ..model import Model
from ..schema import RELATIONSHIPS, TABLES

LONGEST = 2**63 - 1
#: Every column that holds a key or a reference has the name of the key it holds.
KEYS = tuple(t.key for t in TABLES.values())


def key_columns(table: str) -> list[str]:
    return [c for c in TABLES[table].column_names if c in KEYS]


def account_survivors(customers: DataFrame) -> DataFrame:
    """CustomerID of every customer and SurvivorID, the smallest one of its account.

    Customers are one account if they share the industry and the normalised name; a
    customer without a name is an account of its own.
    """
    keyed = customers.select("CustomerID", "Industry", name_key(F.col("CustomerName")).alias("NameKey"))
    accounts = keyed.where("NameKey != ''").groupBy("Industry", "NameKey").agg(F.min("CustomerID").alias("first"))
    return keyed.join(accounts, ["Industry", "NameKey"], "left").select(
        "CustomerID", F.coalesce("first", "CustomerID").alias("SurvivorID")
    )


def move_to_survivors(rows: DataFrame, accounts: DataFrame) -> DataFrame:
    """``rows`` with each CustomerID replaced by its account's; unknown ones stay."""
    moved = accounts.where("CustomerID != SurvivorID").distinct()
    return rows.join(moved, "CustomerID", "left").select(
        *(F.coalesce("SurvivorID", "CustomerID").alias(c) if c == "CustomerID" else c for c in rows.columns)
    )


def key_bounds(m: Model) -> dict[str, tuple[int, int]]:
    """Smallest and greatest value of each key over all columns that hold it, references without a parent included."""
    found: dict[str, list[int]] = {k: [] for k in KEYS}
    for name in TABLES:
        columns = key_columns(name)
        row = m.table(name).agg(*(f(c).alias(f"{f.__name__}_{c}") for c in columns for f in (F.min, F.max))).first()
        for c in columns:
            found[c] += [v for v in (row[f"min_{c}"], row[f"max_{c}"]) if v is not None]
    return {k: (min(v), max(v)) for k, v in found.items() if v}


def shift_keys_apart(ours: Model, theirs: Model) -> Model:
    """``theirs`` with keys and references that occur nowhere in ``ours``, all links as they were.

    All values of one key move by the same distance, beyond every key and every
    reference of ours. So rows that shared a key still do, and a reference without
    a parent gains none on either side. No row is shuffled. Keys of which neither
    the upper nor the lower free numbers suffice stop the job.
    """
    own, other = key_bounds(ours), key_bounds(theirs)
    distance = {}
    for key, (low, high) in other.items():
        first, last = own.get(key, (0, 0))
        up, down = last + 1 - low, first - 1 - high
        if high + up <= LONGEST:
            distance[key] = up
        elif low + down >= -LONGEST:
            distance[key] = down
        else:
            raise ValueError(f"no free range of numbers is wide enough for {key}")
    moved = {}
    for name in TABLES:
        # the sum fits even where the distance alone does not
        wide = {c: (F.col(c).cast("decimal(20,0)") + F.lit(Decimal(distance[c]))).cast("long") for c in key_columns(name) if c in distance}
        moved[name] = theirs.table(name).withColumns(wide)
    return Model(**moved)


def count_links(m: Model) -> DataFrame:
    """Per relationship: rows and distinct keys of the child table, and pairs of child and parent rows with equal keys."""
    frames = []
    for rel in RELATIONSHIPS:
        own = TABLES[rel.child].key
        child, parent = m.table(rel.child), m.table(rel.parent)
        pairs = (
            child.groupBy(rel.column).agg(F.count(F.lit(1)).alias("children"))
            .join(parent.groupBy(rel.column).agg(F.count(F.lit(1)).alias("parents")), rel.column)
            .agg(F.coalesce(F.sum(F.col("children") * F.col("parents")), F.lit(0)).alias("LinkedRows"))
        )
        rows = child.agg(F.count(F.lit(1)).alias("ChildRows"), F.count_distinct(own).alias("ChildKeys"))
        counts = rows.select(F.struct("*").alias("c"), F.lit(0).alias("one")).join(pairs.withColumn("one", F.lit(0)), "one")
        named = [F.lit(v).alias(k) for k, v in (("ChildTable", rel.child), ("ChildColumn", rel.column), ("ParentTable", rel.parent))]
        frames.append(counts.select(*named, "c.ChildRows", "c.ChildKeys", "LinkedRows"))
    return reduce(DataFrame.unionByName, frames)


def lost_parents(rows: DataFrame, column: str, parent: DataFrame) -> DataFrame:
    """The values of ``column`` in ``rows`` that meet no whole row of ``parent``, each with the reference that is ``lost``.

    ``parent`` has ``column`` and ``broken`` of :func:`find_broken_references`. A NULL
    ``lost`` means that the parent itself is missing.
    """
    state = parent.where(F.col(column).isNotNull()).select(column, F.struct("broken").alias("state"))
    named = rows.where(F.col(column).isNotNull()).select(column).distinct().join(state, column, "left")
    return named.where("state is null or state.broken is not null").select(column, F.col("state.broken").alias("lost"))


def find_broken_references(rows: DataFrame, table: str, lost: dict[str, DataFrame]) -> DataFrame:
    """``rows``, one per key, with ``broken``: the reference at which the chain of parents breaks and the value there, or NULL.

    ``lost`` has the result of :func:`lost_parents` for each reference of ``table``.
    Where it is stored and small, no row moves to find its parents. A NULL reference
    is broken. Of several broken chains the first in the order of the relationships
    counts.
    """
    checked = rows.dropDuplicates([TABLES[table].key])
    found = []
    for rel in (r for r in RELATIONSHIPS if r.child == table):
        mark = f"_{rel.parent}"
        values = lost[rel.column].select(rel.column, F.struct("lost").alias(mark))
        checked = checked.join(values, rel.column, "left")
        here = F.struct(F.lit(f"{table}.{rel.column}").alias("reference"), F.col(rel.column).alias("value"))
        is_lost = F.col(mark).isNotNull() | F.col(rel.column).isNull()
        found.append(F.when(is_lost, F.coalesce(F.col(mark)["lost"], here)))
    none = F.lit(None).cast("struct<reference: string, value: bigint>")
    return checked.select(*TABLES[table].column_names, F.coalesce(*found, none).alias("broken"))

"""Dashboard measures: aggregates with no fixed grouping, sliced along the relationships.

A measure is evaluated at any grouping ``by`` and under slicer ``filters``, both
given as qualified columns such as ``"customers.Region"``. Filters flow from the
one side of a relationship to the many side only: an industry slicer restricts
sites, equipment, inspections, incidents and training sessions; a technician
slicer restricts only inspections; an incident-severity slicer does not shrink
the site count in the incident rate.

Evaluation per fact table:

1. aggregate the fact to the grain of its foreign keys plus any of its own
   columns that ``by`` or ``filters`` name (partial aggregation absorbs hot keys);
2. left-join the ancestors those columns come from, so rows that reach no
   ancestor form a NULL group;
3. apply the filters and re-aggregate the additive parts to ``by``.

Measures over two facts stack the per-fact results and add them up per group,
which matches NULL groups to each other. A grouping that does not reach a fact
table leaves its total on every row, as on the dashboard. Values are unrounded doubles (counts stay
bigint), and an empty count is NULL, as a blank is on the dashboard.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.exprs import is_status
from ..model import Model
from ..schema import COMPLIANT, OVERDUE, TABLES

# Parent tables of each table, by referencing column.
PARENTS: dict[str, tuple[tuple[str, str], ...]] = {
    "sites": (("CustomerID", "customers"),),
    "equipment": (("SiteID", "sites"),),
    "inspections": (("EquipmentID", "equipment"), ("TechnicianID", "technicians")),
    "incidents": (("SiteID", "sites"),),
    "training_sessions": (("CustomerID", "customers"),),
    "customers": (),
    "technicians": (),
}

Filters = Mapping[str, Sequence[object]] | None


def split(qualified: str) -> tuple[str, str]:
    table, _, column = qualified.partition(".")
    if not column or table not in TABLES or column not in TABLES[table].column_names:
        raise ValueError(f"unknown column {qualified!r}; write it as table.Column")
    return table, column


def ancestors(table: str) -> set[str]:
    out: set[str] = set()
    for _, parent in PARENTS[table]:
        out |= {parent} | ancestors(parent)
    return out


def reaches(qualified: str, table: str) -> bool:
    """Whether the column belongs to ``table`` or one above it, so that it can group and filter its rows."""
    return split(qualified)[0] in {table} | ancestors(table)


def alias(qualified: str) -> str:
    return qualified.replace(".", "__")


def dimension(m: Model, table: str, wanted: set[str]) -> DataFrame | None:
    """``table`` keyed by its key, with the wanted qualified columns of it and its ancestors."""
    own = sorted(q for q in wanted if split(q)[0] == table)
    key = TABLES[table].key
    df = m.table(table).select(
        F.col(key).alias(f"_key_{table}"),
        *[F.col(c).alias(f"_fk_{table}_{c}") for c, _ in PARENTS[table]],
        *[F.col(split(q)[1]).alias(alias(q)) for q in own],
    )
    df = df.where(F.col(f"_key_{table}").isNotNull())
    for fk, parent in PARENTS[table]:
        if any(split(q)[0] in ({parent} | ancestors(parent)) for q in wanted):
            parent_df = dimension(m, parent, wanted)
            df = df.join(parent_df, df[f"_fk_{table}_{fk}"] == parent_df[f"_key_{parent}"], "left").drop(
                f"_key_{parent}"
            )
    return df.drop(*[f"_fk_{table}_{c}" for c, _ in PARENTS[table]])


@dataclass(frozen=True)
class Part:
    """An additive component of a measure over one fact table."""

    name: str
    fact: str
    agg: Column  # partial aggregate over fact rows; partials are added up


def evaluate_parts(
    m: Model, fact: str, parts: Sequence[Part], by: Sequence[str], filters: Filters
) -> DataFrame:
    """The parts over one fact table, grouped by ``by`` (columns named ``table__Column``)."""
    active = {q: list(v) for q, v in (filters or {}).items() if reaches(q, fact)}
    wanted = set(by) | set(active)
    local = sorted(q for q in wanted if split(q)[0] == fact)
    fks = [
        (fk, parent)
        for fk, parent in PARENTS[fact]
        if any(split(q)[0] in ({parent} | ancestors(parent)) for q in wanted)
    ]
    grain = [F.col(fk).alias(f"_fk_{fk}") for fk, _ in fks] + [F.col(split(q)[1]).alias(alias(q)) for q in local]
    pre = m.table(fact).groupBy(*grain).agg(*[p.agg.alias(p.name) for p in parts])
    for fk, parent in fks:
        dim = dimension(m, parent, wanted)
        pre = pre.join(dim, pre[f"_fk_{fk}"] == dim[f"_key_{parent}"], "left").drop(f"_key_{parent}")
    for q, values in active.items():
        pre = pre.where(F.col(alias(q)).isin(values))
    keys = [F.col(alias(q)) for q in by]
    merged = [F.sum(p.name).alias(p.name) for p in parts]
    return pre.groupBy(*keys).agg(*merged) if keys else pre.agg(*merged)


def _combine(frames: Sequence[DataFrame], by: Sequence[str]) -> DataFrame:
    """Stack the per-fact results and add them up per group.

    A union followed by one aggregation replaces a chain of full outer joins;
    grouping treats NULL keys as equal, which is the null-safe match wanted here.
    """
    if len(frames) == 1:
        return frames[0]
    keys = [alias(q) for q in by]
    stacked = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)
    values = [F.sum(c).alias(c) for c in stacked.columns if c not in keys]
    return stacked.groupBy(*keys).agg(*values) if keys else stacked.agg(*values)


def _with_totals(
    m: Model, facts: Mapping[str, Mapping[str, Part]], by: Sequence[str], filters: Filters
) -> DataFrame:
    """The parts of all facts per group, where a fact that only some ``by`` columns reach repeats its values over the others.

    The groups are those of the facts that all columns reach, and the values found
    in the columns' own table.
    """
    reached = [f for f in facts if all(reaches(q, f) for q in by)]
    frames = [evaluate_parts(m, f, list(facts[f].values()), by, filters) for f in reached]
    own = next((split(q)[0] for q in by if all(reaches(other, split(q)[0]) for other in by)), None)
    if own:
        active = [q for q in filters or {} if reaches(q, own)]
        values = dimension(m, own, {*by, *active})
        for q in active:
            values = values.where(F.col(alias(q)).isin(list(filters[q])))
        frames.append(values.select(*map(alias, by)).distinct())
    if not frames:
        raise ValueError(f"no table of these measures links {' and '.join(by)}")
    out = _combine(frames, by)
    for fact in facts.keys() - set(reached):
        shared = [q for q in by if reaches(q, fact)]
        part = evaluate_parts(m, fact, list(facts[fact].values()), shared, filters)
        if shared:
            keyed = part.withColumnsRenamed({alias(q): f"_{alias(q)}" for q in shared})
            match = reduce(Column.__and__, (F.col(alias(q)).eqNullSafe(F.col(f"_{alias(q)}")) for q in shared))
            out = out.join(keyed, match, "left").drop(*(f"_{alias(q)}" for q in shared))
        else:
            totals = part.first()  # one row
            out = out.withColumns({name: F.lit(totals[name]).cast(part.schema[name].dataType) for name in part.columns})
    return out


@dataclass(frozen=True)
class Measure:
    name: str
    parts: tuple[Part, ...]
    value: Column  # expression over the merged parts
    status_sensitive: bool = False


def _parts() -> dict[str, Part]:
    return {
        "eq_rows": Part("eq_rows", "equipment", F.count(F.lit(1))),
        "eq_compliant": Part("eq_compliant", "equipment", F.count_if(is_status(F.col("Status"), COMPLIANT))),
        "eq_overdue": Part("eq_overdue", "equipment", F.count_if(is_status(F.col("Status"), OVERDUE))),
        "insp_rows": Part("insp_rows", "inspections", F.count(F.lit(1))),
        "insp_def": Part("insp_def", "inspections", F.sum("DeficienciesFound")),
        "inc_rows": Part("inc_rows", "incidents", F.count(F.lit(1))),
    }


def _measures() -> dict[str, Measure]:
    p = _parts()
    compliant = F.nullif(F.col("eq_compliant"), F.lit(0))
    overdue = F.nullif(F.col("eq_overdue"), F.lit(0))
    incidents = F.nullif(F.col("inc_rows"), F.lit(0))
    # 60 * overdue / items is the overdue share * 100 * 0.6, and 2 * incidents is (incidents * 5) * 0.4;
    # each is written with a single rounding step.
    share = F.try_divide(F.lit(60.0) * overdue.cast("double"), F.col("eq_rows").cast("double"))
    penalty = F.lit(2.0) * incidents.cast("double")
    return {
        "compliance_rate": Measure(
            "ComplianceRate",
            (p["eq_rows"], p["eq_compliant"]),
            F.try_divide(compliant.cast("double"), F.col("eq_rows").cast("double")),
            status_sensitive=True,
        ),
        "overdue_count": Measure(
            "OverdueCount", (p["eq_overdue"],), overdue.cast("long"), status_sensitive=True
        ),
        "avg_deficiencies": Measure(
            "AvgDeficiencies",
            (p["insp_rows"], p["insp_def"]),
            F.try_divide(F.col("insp_def").cast("double"), F.col("insp_rows").cast("double")),
        ),
        "incident_rate_per_100_sites": Measure(
            "IncidentRate",
            (p["inc_rows"], Part("site_count", "sites", F.count_distinct("SiteID"))),
            F.try_divide(incidents.cast("double"), F.nullif(F.col("site_count"), F.lit(0)).cast("double"))
            * F.lit(100.0),
        ),
        "risk_score_measure": Measure(
            "RiskScore",
            (p["eq_rows"], p["eq_overdue"], p["inc_rows"]),
            # blank * x is blank; blank + number is that number; blank + blank is blank
            F.when(
                share.isNotNull() | penalty.isNotNull(),
                F.coalesce(share, F.lit(0.0)) + F.coalesce(penalty, F.lit(0.0)),
            ),
            status_sensitive=True,
        ),
    }


MEASURES = (
    "compliance_rate",
    "overdue_count",
    "avg_deficiencies",
    "incident_rate_per_100_sites",
    "risk_score_measure",
)


def evaluate_measures(
    m: Model,
    measures: Sequence[str] = MEASURES,
    by: Sequence[str] = (),
    filters: Filters = None,
) -> DataFrame:
    """Several measures side by side: the ``by`` columns (bare names) and one column per measure.

    One row per group that holds a row of any fact the measures read. Where a
    grouping does not reach a fact, its total stands on every row, and every value
    of the grouping has one.
    """
    defs = _measures()
    chosen = [defs[name] for name in measures]
    for meas in chosen:
        if meas.status_sensitive and any(split(q) == ("equipment", "Status") for q in [*by, *(filters or {})]):
            raise ValueError(f"{meas.name} fixes Status itself; Status cannot group or filter it")
    facts: dict[str, dict[str, Part]] = {}
    for meas in chosen:
        for part in meas.parts:
            facts.setdefault(part.fact, {})[part.name] = part
    if all(reaches(q, fact) for q in by for fact in facts):
        combined = _combine([evaluate_parts(m, f, list(parts.values()), by, filters) for f, parts in facts.items()], by)
    else:
        combined = _with_totals(m, facts, by, filters)
    names = [split(q)[1] for q in by]
    labels = names if len(set(names)) == len(names) else [alias(q) for q in by]
    return combined.select(
        *[F.col(alias(q)).alias(label) for q, label in zip(by, labels)],
        *[meas.value.alias(meas.name) for meas in chosen],
    )


def compliance_rate(m: Model, by: Sequence[str] = ("customers.Region",), filters: Filters = None) -> DataFrame:
    """Compliant items over all items, a fraction from 0 to 1; NULL when a group has no compliant item."""
    return evaluate_measures(m, ["compliance_rate"], by, filters)


def overdue_count(m: Model, by: Sequence[str] = ("customers.Region",), filters: Filters = None) -> DataFrame:
    """Number of stored-overdue items; NULL, not 0, when a group has none."""
    return evaluate_measures(m, ["overdue_count"], by, filters)


def avg_deficiencies(
    m: Model, by: Sequence[str] = ("technicians.TechnicianID",), filters: Filters = None
) -> DataFrame:
    """Total deficiencies over inspection rows, unrounded."""
    return evaluate_measures(m, ["avg_deficiencies"], by, filters)


def incident_rate_per_100_sites(
    m: Model, by: Sequence[str] = ("customers.Industry",), filters: Filters = None
) -> DataFrame:
    """100 x incidents / distinct sites, sites without incidents included in the base."""
    return evaluate_measures(m, ["incident_rate_per_100_sites"], by, filters)


def risk_score_measure(
    m: Model, by: Sequence[str] = ("customers.CustomerID",), filters: Filters = None
) -> DataFrame:
    """``60 * overdue / items + 2 * incidents`` with blank-as-missing arithmetic, unrounded."""
    return evaluate_measures(m, ["risk_score_measure"], by, filters)


def measures_by_region(
    m: Model, measures: Sequence[str] = MEASURES, by: Sequence[str] = ("customers.Region",), filters: Filters = None
) -> DataFrame:
    """Several measures side by side, per customer region unless another grouping is given."""
    return evaluate_measures(m, measures, by, filters)


GROUPINGS = {
    "Customer Region": "customers.Region",
    "Customer Industry": "customers.Industry",
    "Equipment Type": "equipment.EquipmentType",
    "Technician Region": "technicians.Region",
}


def measures_across_groupings(m: Model, groupings: Mapping[str, str] = GROUPINGS) -> DataFrame:
    """All five measures under each grouping, one row per value; groups without any measure are left out."""
    frames = []
    for label, column in groupings.items():
        rows = evaluate_measures(m, MEASURES, [column])
        value = F.col(split(column)[1]).alias("GroupValue")
        frames.append(rows.select(F.lit(label).alias("Grouping"), value, *rows.columns[1:]).dropna("all", subset=rows.columns[1:]))
    return reduce(DataFrame.unionByName, frames)


_REGION_OF_EQUIPMENT = """
    SELECT e.*, c.Region AS CRegion, c.Industry AS CIndustry, c.CustomerID AS CCustomerID
    FROM equipment e
    LEFT JOIN sites s ON s.SiteID = e.SiteID
    LEFT JOIN customers c ON c.CustomerID = s.CustomerID
"""

COMPLIANCE_RATE_SQL = f"""
SELECT CRegion AS Region,
       CAST(nullif(count_if(Status = 'Compliant'), 0) AS DOUBLE) / count(*) AS ComplianceRate
FROM ({_REGION_OF_EQUIPMENT}) GROUP BY 1
"""

OVERDUE_COUNT_SQL = f"""
SELECT CRegion AS Region, CAST(nullif(count_if(Status = 'Overdue'), 0) AS BIGINT) AS OverdueCount
FROM ({_REGION_OF_EQUIPMENT}) GROUP BY 1
"""

AVG_DEFICIENCIES_SQL = """
SELECT t.TechnicianID, CAST(sum(i.DeficienciesFound) AS DOUBLE) / count(*) AS AvgDeficiencies
FROM inspections i LEFT JOIN technicians t ON t.TechnicianID = i.TechnicianID
GROUP BY 1
"""

INCIDENT_RATE_PER_100_SITES_SQL = """
WITH si AS (
    SELECT c.Industry, count(DISTINCT s.SiteID) AS n
    FROM sites s LEFT JOIN customers c ON c.CustomerID = s.CustomerID GROUP BY 1
), ii AS (
    SELECT c.Industry, count(*) AS n
    FROM incidents i LEFT JOIN sites s ON s.SiteID = i.SiteID
    LEFT JOIN customers c ON c.CustomerID = s.CustomerID GROUP BY 1
)
SELECT coalesce(si.Industry, ii.Industry) AS Industry,
       CAST(nullif(ii.n, 0) AS DOUBLE) / nullif(si.n, 0) * 100.0 AS IncidentRate
FROM si FULL OUTER JOIN ii ON si.Industry IS NOT DISTINCT FROM ii.Industry
"""

RISK_SCORE_MEASURE_SQL = f"""
WITH e AS (
    SELECT CCustomerID AS CustomerID, count(*) AS E, count_if(Status = 'Overdue') AS O
    FROM ({_REGION_OF_EQUIPMENT}) GROUP BY 1
), i AS (
    SELECT c.CustomerID, count(*) AS I
    FROM incidents x LEFT JOIN sites s ON s.SiteID = x.SiteID
    LEFT JOIN customers c ON c.CustomerID = s.CustomerID GROUP BY 1
)
SELECT coalesce(e.CustomerID, i.CustomerID) AS CustomerID,
       CASE WHEN coalesce(e.O, 0) = 0 AND coalesce(i.I, 0) = 0 THEN NULL
            ELSE coalesce(60.0 * CAST(nullif(e.O, 0) AS DOUBLE) / e.E, 0.0)
                 + coalesce(2.0 * CAST(nullif(i.I, 0) AS DOUBLE), 0.0) END AS RiskScore
FROM e FULL OUTER JOIN i ON e.CustomerID IS NOT DISTINCT FROM i.CustomerID
"""

MEASURES_ACROSS_GROUPINGS_SQL = """
WITH c AS (SELECT s.SiteID, k.Region, k.Industry FROM sites s LEFT JOIN customers k ON k.CustomerID = s.CustomerID),
e AS (SELECT q.*, c.Region, c.Industry FROM equipment q LEFT JOIN c ON c.SiteID = q.SiteID),
n AS (SELECT i.DeficienciesFound, e.Region, e.Industry, e.EquipmentType, t.Region AS TechRegion
      FROM inspections i LEFT JOIN e ON e.EquipmentID = i.EquipmentID
      LEFT JOIN technicians t ON t.TechnicianID = i.TechnicianID),
x AS (SELECT c.Region, c.Industry FROM incidents i LEFT JOIN c ON c.SiteID = i.SiteID),
p AS (
  SELECT 'Customer Region' AS g, Region AS v, count(*) AS e, count_if(Status = 'Compliant') AS c,
         count_if(Status = 'Overdue') AS o, 0 AS n, NULL AS d, 0 AS i, 0 AS s FROM e GROUP BY ALL
  UNION ALL SELECT 'Customer Industry', Industry, count(*), count_if(Status = 'Compliant'), count_if(Status = 'Overdue'), 0, NULL, 0, 0 FROM e GROUP BY ALL
  UNION ALL SELECT 'Equipment Type', EquipmentType, count(*), count_if(Status = 'Compliant'), count_if(Status = 'Overdue'), 0, NULL, 0, 0 FROM e GROUP BY ALL
  UNION ALL SELECT 'Customer Region', Region, 0, 0, 0, count(*), sum(DeficienciesFound), 0, 0 FROM n GROUP BY ALL
  UNION ALL SELECT 'Customer Industry', Industry, 0, 0, 0, count(*), sum(DeficienciesFound), 0, 0 FROM n GROUP BY ALL
  UNION ALL SELECT 'Equipment Type', EquipmentType, 0, 0, 0, count(*), sum(DeficienciesFound), 0, 0 FROM n GROUP BY ALL
  UNION ALL SELECT 'Technician Region', TechRegion, 0, 0, 0, count(*), sum(DeficienciesFound), 0, 0 FROM n GROUP BY ALL
  UNION ALL SELECT DISTINCT 'Technician Region', Region, 0, 0, 0, 0, NULL, 0, 0 FROM technicians
  UNION ALL SELECT 'Customer Region', Region, 0, 0, 0, 0, NULL, count(*), 0 FROM x GROUP BY ALL
  UNION ALL SELECT 'Customer Industry', Industry, 0, 0, 0, 0, NULL, count(*), 0 FROM x GROUP BY ALL
  UNION ALL SELECT 'Customer Region', Region, 0, 0, 0, 0, NULL, 0, count(*) FROM c GROUP BY ALL
  UNION ALL SELECT 'Customer Industry', Industry, 0, 0, 0, 0, NULL, 0, count(*) FROM c GROUP BY ALL),
a AS (SELECT g, v, sum(e) AS e, sum(c) AS c, sum(o) AS o, sum(n) AS n, sum(d) AS d, sum(i) AS i, sum(s) AS s FROM p GROUP BY ALL),
f AS (SELECT g, v, n, d,
             CASE WHEN g = 'Technician Region' THEN (SELECT count(*) FROM e) ELSE e END AS e,
             CASE WHEN g = 'Technician Region' THEN (SELECT count_if(Status = 'Compliant') FROM e) ELSE c END AS c,
             CASE WHEN g = 'Technician Region' THEN (SELECT count_if(Status = 'Overdue') FROM e) ELSE o END AS o,
             CASE WHEN g IN ('Technician Region', 'Equipment Type') THEN (SELECT count(*) FROM x) ELSE i END AS i,
             CASE WHEN g IN ('Technician Region', 'Equipment Type') THEN (SELECT count(*) FROM c) ELSE s END AS s
      FROM a),
r AS (SELECT g AS Grouping, v AS GroupValue, CAST(nullif(c, 0) AS DOUBLE) / nullif(e, 0) AS ComplianceRate,
             CAST(nullif(o, 0) AS BIGINT) AS OverdueCount, CAST(d AS DOUBLE) / nullif(n, 0) AS AvgDeficiencies,
             100.0 * CAST(nullif(i, 0) AS DOUBLE) / nullif(s, 0) AS IncidentRate,
             CASE WHEN coalesce(o, 0) = 0 AND coalesce(i, 0) = 0 THEN NULL
                  ELSE coalesce(60.0 * CAST(nullif(o, 0) AS DOUBLE) / nullif(e, 0), 0.0) + 2.0 * coalesce(i, 0) END AS RiskScore
      FROM f)
SELECT * FROM r WHERE coalesce(ComplianceRate, OverdueCount, AvgDeficiencies, IncidentRate, RiskScore) IS NOT NULL
"""

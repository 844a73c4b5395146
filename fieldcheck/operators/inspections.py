"""Inspection-record analyses: de-duplication, latest record, history, gaps, repeat failures,
work sessions, monthly activity, audit samples and distinct-item estimates.

Inspection feeds contain rows loaded twice (same InspectionID, every column
equal) and re-entries of one inspection under a new InspectionID. Each function
says which of the two it collapses.

Where an ordering per key is needed, rows are first reduced to something
bounded by the calendar (distinct dates per item or technician) so a window
partition stays small even when one technician or item holds a large share of
all rows.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.exprs import half_up, is_status, month_label
from ..model import Model
from ..schema import FAIL, INSPECTIONS
from ..sources.store import workspace, write_step

INSPECTION_COLUMNS = INSPECTIONS.column_names
REPEAT_KEYS = ["EquipmentID", "TechnicianID", "InspectionDate", "Result"]


def _unpack(struct_col: str, names: list[str]) -> list[F.Column]:
    return [F.col(f"{struct_col}.{n}").alias(n) for n in names]


def dedupe_inspections(m: Model) -> DataFrame:
    """One record per real inspection: the smallest InspectionID of each equipment, technician, date and result.

    Drops rows loaded twice and re-entries under new keys. The choice is an
    aggregate (minimum of the record ordered by InspectionID), so a hot group is
    reduced map-side instead of being sorted in one task.
    """
    rest = [c for c in INSPECTION_COLUMNS if c not in REPEAT_KEYS and c != "InspectionID"]
    chosen = m.inspections.groupBy(*REPEAT_KEYS).agg(
        F.min(F.struct("InspectionID", *rest)).alias("r")
    )
    return chosen.select(
        *[F.col(c) if c in REPEAT_KEYS else F.col(f"r.{c}").alias(c) for c in INSPECTION_COLUMNS]
    )


def latest_inspection_per_equipment(m: Model) -> DataFrame:
    """Most recent record per EquipmentID: latest date, then latest LoggedAt, then largest InspectionID."""
    latest = m.inspections.groupBy("EquipmentID").agg(
        F.max(F.struct("InspectionDate", "LoggedAt", "InspectionID", "Result", "TechnicianID")).alias("r")
    )
    return latest.select(
        "EquipmentID", *_unpack("r", ["InspectionID", "InspectionDate", "Result", "TechnicianID"])
    )


def distinct_records(inspections: DataFrame, *columns: str) -> DataFrame:
    """One row per InspectionID (copies of a double load are identical) with the given columns."""
    return inspections.select("InspectionID", *columns).distinct()


def equipment_inspection_history(m: Model) -> DataFrame:
    """Per equipment row: distinct inspections, failures, first and latest date and latest result."""
    records = distinct_records(m.inspections, "EquipmentID", "InspectionDate", "LoggedAt", "Result")
    per_item = records.groupBy("EquipmentID").agg(
        F.count(F.lit(1)).alias("InspectionCount"),
        F.count_if(is_status(F.col("Result"), FAIL)).alias("FailCount"),
        F.min("InspectionDate").alias("FirstInspectionDate"),
        F.max("InspectionDate").alias("LatestInspectionDate"),
        F.max(F.struct("InspectionDate", "LoggedAt", "InspectionID", "Result")).alias("r"),
    )
    return m.equipment.select("EquipmentID").join(per_item, "EquipmentID", "left").select(
        "EquipmentID",
        F.coalesce(F.col("InspectionCount"), F.lit(0)).cast("long").alias("InspectionCount"),
        F.coalesce(F.col("FailCount"), F.lit(0)).cast("long").alias("FailCount"),
        "FirstInspectionDate",
        "LatestInspectionDate",
        F.col("r.Result").alias("LatestResult"),
    )


def inspection_intervals(m: Model) -> DataFrame:
    """Days between successive distinct inspection dates of each item; the earliest date gives no row."""
    dates = m.inspections.select("EquipmentID", "InspectionDate").distinct()
    w = Window.partitionBy("EquipmentID").orderBy("InspectionDate")
    return (
        dates.withColumn("PreviousDate", F.lag("InspectionDate").over(w))
        .where(F.col("PreviousDate").isNotNull())
        .select(
            "EquipmentID",
            "InspectionDate",
            "PreviousDate",
            F.datediff("InspectionDate", "PreviousDate").alias("GapDays"),
        )
    )


def repeat_failures(m: Model) -> DataFrame:
    """Neighbouring de-duplicated records of one item that both failed; three in a row give two rows.

    Records are ordered by date, LoggedAt and InspectionID. The ordering window
    runs per item and day, and the record before the first one of a day is the
    last record of the item's previous inspection day, found with a window over
    the item's distinct days. No window partition is larger than one item's
    records of one day or its number of inspection days.
    """
    records = dedupe_inspections(m).select("EquipmentID", "InspectionID", "InspectionDate", "LoggedAt", "Result")
    in_day = Window.partitionBy("EquipmentID", "InspectionDate").orderBy("LoggedAt", "InspectionID")
    ordered = records.withColumn("_prev", F.lag(F.struct("InspectionID", "Result")).over(in_day))
    days = records.groupBy("EquipmentID", "InspectionDate").agg(
        F.max(F.struct("LoggedAt", "InspectionID", "Result")).alias("_last")
    )
    by_day = Window.partitionBy("EquipmentID").orderBy("InspectionDate")
    carried = days.select(
        "EquipmentID", "InspectionDate", F.lag(F.col("_last")).over(by_day).alias("_before")
    )
    joined = ordered.join(carried, ["EquipmentID", "InspectionDate"], "inner")
    prev_id = F.coalesce(F.col("_prev.InspectionID"), F.col("_before.InspectionID"))
    prev_result = F.when(F.col("_prev").isNotNull(), F.col("_prev.Result")).otherwise(F.col("_before.Result"))
    return joined.where(is_status(F.col("Result"), FAIL) & is_status(prev_result, FAIL)).select(
        "EquipmentID",
        prev_id.alias("FirstFailID"),
        F.col("InspectionID").alias("SecondFailID"),
        F.col("InspectionDate").alias("SecondFailDate"),
    )


def technician_work_sessions(m: Model) -> DataFrame:
    """Runs of consecutive working days per technician, with the distinct inspections in each run.

    Each working day becomes one row first, so the ordering window per
    technician holds at most one row per calendar day.
    """
    days = m.inspections.groupBy("TechnicianID", "InspectionDate").agg(
        F.count_distinct("InspectionID").alias("n")
    )
    w = Window.partitionBy("TechnicianID").orderBy("InspectionDate")
    # consecutive days share date - (position in the ordered run)
    runs = days.withColumn("_run", F.date_sub(F.col("InspectionDate"), F.row_number().over(w)))
    return runs.groupBy("TechnicianID", "_run").agg(
        F.min("InspectionDate").alias("SessionStart"),
        F.max("InspectionDate").alias("SessionEnd"),
        F.count(F.lit(1)).cast("int").alias("Days"),
        F.sum("n").cast("long").alias("Inspections"),
    ).drop("_run")


def technician_monthly_activity(m: Model) -> DataFrame:
    """Inspections and failures per technician and month, with a running total and the rank in the month.

    The rank is 1 plus the number of technicians with more inspections that
    month. It is computed over the distinct inspection counts of a month (small)
    instead of a window over every technician of the month.
    """
    monthly = m.inspections.groupBy(
        "TechnicianID", month_label(F.col("InspectionDate")).alias("InspectionMonth")
    ).agg(
        F.count(F.lit(1)).alias("Inspections"),
        F.count_if(is_status(F.col("Result"), FAIL)).alias("Failures"),
    )
    by_tech = Window.partitionBy("TechnicianID").orderBy("InspectionMonth").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    levels = monthly.groupBy("InspectionMonth", "Inspections").agg(F.count(F.lit(1)).alias("_techs"))
    above = Window.partitionBy("InspectionMonth").orderBy(F.desc("Inspections")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    ranks = levels.select(
        "InspectionMonth",
        "Inspections",
        (F.lit(1) + F.coalesce(F.sum("_techs").over(above), F.lit(0))).cast("int").alias("MonthRank"),
    )
    return (
        monthly.withColumn("CumulativeInspections", F.sum("Inspections").over(by_tech))
        .join(ranks, ["InspectionMonth", "Inspections"], "inner")
        .select(
            "TechnicianID",
            "InspectionMonth",
            F.col("Inspections").cast("long"),
            F.col("Failures").cast("long"),
            F.col("CumulativeInspections").cast("long"),
            "MonthRank",
        )
    )


def approx_distinct_inspected_equipment(m: Model, lg_config_k: int = 14) -> DataFrame:
    """Rows and estimated distinct EquipmentIDs per TechnicianID, from mergeable HLL sketches.

    With ``lg_config_k = 14`` the relative standard error is about 0.8%, and small
    counts are kept as exact coupon lists inside the sketch, so counts up to a
    few hundred come out exact.
    """
    return m.inspections.groupBy("TechnicianID").agg(
        F.count(F.lit(1)).alias("Rows"),
        F.hll_sketch_estimate(F.hll_sketch_agg("EquipmentID", lg_config_k)).alias("ApproxItems"),
    )


def _uniform(seed: int, key: F.Column) -> F.Column:
    """A reproducible uniform value in [0, 1) per key, from a 64-bit hash."""
    bits = F.xxhash64(F.lit(int(seed)), key)
    return (bits.bitwiseAND(F.lit((1 << 53) - 1)).cast("double")) / F.lit(float(1 << 53))


def sample_inspections_for_audit(
    m: Model, fraction: float = 0.01, seed: int = 20260630, buckets: int = 4096, levels: int = 2
) -> DataFrame:
    """Exactly ``max(1, round_half_up(fraction * N))`` random distinct records per technician.

    Every record gets a uniform value from a seeded hash, and a technician's
    sample is its k smallest values. To find them without sorting a technician's
    records in one task, the unit interval is cut into ``buckets`` buckets per
    technician; bucket counts (at most ``buckets`` rows per technician) show which
    bucket holds the k-th value. Records below it are taken whole, and only that
    bucket is cut again, ``levels`` times; the records left in the last boundary
    bucket (about ``N / buckets ** levels`` per technician) are ranked row by row.

    Records and the figures of each technician are stored on the way. The figures are
    few, so Spark sends them to the records instead of sorting these by technician.
    """
    spark, size = m.inspections.sparkSession, m.inspections.count()
    path = workspace(spark, "audit-sample")
    # every level reads the records again: store them once (narrow rows) instead of recomputing
    records = write_step(
        distinct_records(m.inspections, "TechnicianID", "InspectionDate", "Result").withColumn("_u", _uniform(seed, F.col("InspectionID"))),
        f"{path}/records",
        size,
    )
    share = Fraction(fraction).limit_denominator(1_000_000)  # one third stays one third
    scaled = F.lit(share.numerator).cast("long") * F.col("_n")
    need = records.groupBy("TechnicianID").agg(F.count(F.lit(1)).alias("_n")).select(
        "TechnicianID",
        F.greatest(F.lit(1).cast("long"), half_up(scaled, F.lit(share.denominator), 0, 38).cast("long")).alias("_need"),
        F.lit(0.0).alias("_lo"),
        F.lit(1.0).alias("_width"),
    )
    need = write_step(need, f"{path}/need", size)
    cols = ["InspectionID", "TechnicianID", "InspectionDate", "Result"]
    taken: list[DataFrame] = []
    candidates = records
    by_bucket = Window.partitionBy("TechnicianID").orderBy("_b").rowsBetween(Window.unboundedPreceding, 0)
    for level in range(levels):
        tagged = candidates.join(need, "TechnicianID", "inner").withColumn(
            "_b",
            F.least(
                F.floor((F.col("_u") - F.col("_lo")) / F.col("_width") * F.lit(buckets)).cast("long"),
                F.lit(buckets - 1).cast("long"),
            ),
        )
        counts = tagged.groupBy("TechnicianID", "_b").agg(
            F.count(F.lit(1)).alias("_c"),
            F.first("_need").alias("_need"),
            F.first("_lo").alias("_lo"),
            F.first("_width").alias("_width"),
        )
        edges = (
            counts.withColumn("_upto", F.sum("_c").over(by_bucket))
            .where(F.col("_upto") >= F.col("_need"))
            .groupBy("TechnicianID")
            .agg(F.min(F.struct("_b", "_upto", "_c", "_need", "_lo", "_width")).alias("e"))
            .select(
                "TechnicianID",
                F.col("e._b").alias("_edge"),
                (F.col("e._need") - (F.col("e._upto") - F.col("e._c"))).alias("_need"),
                (F.col("e._lo") + F.col("e._b") * F.col("e._width") / F.lit(buckets)).alias("_lo"),
                (F.col("e._width") / F.lit(buckets)).alias("_width"),
            )
        )
        edges = write_step(edges, f"{path}/edges-{level}", size)
        marked = tagged.drop("_need", "_lo", "_width").join(edges, "TechnicianID", "inner")
        taken.append(marked.where(F.col("_b") < F.col("_edge")).select(*cols))
        candidates = marked.where(F.col("_b") == F.col("_edge")).select(*cols, "_u")
        need = edges.select("TechnicianID", "_need", "_lo", "_width")
    rank = Window.partitionBy("TechnicianID").orderBy("_u", "InspectionID")
    last = (
        candidates.join(need.select("TechnicianID", "_need"), "TechnicianID", "inner")
        .withColumn("_r", F.row_number().over(rank))
        .where(F.col("_r") <= F.col("_need"))
        .select(*cols)
    )
    out = last
    for part in taken:
        out = out.unionByName(part)
    return write_step(out, f"{path}/sample", size)


DEDUPE_INSPECTIONS_SQL = """
SELECT InspectionID, EquipmentID, TechnicianID, InspectionDate, Result, DeficienciesFound, Notes, LoggedAt
FROM (SELECT *, row_number() OVER (PARTITION BY EquipmentID, TechnicianID, InspectionDate, Result
                                   ORDER BY InspectionID) AS rn FROM inspections)
WHERE rn = 1
"""

LATEST_INSPECTION_PER_EQUIPMENT_SQL = """
SELECT EquipmentID, InspectionID, InspectionDate, Result, TechnicianID
FROM (SELECT *, row_number() OVER (PARTITION BY EquipmentID
                                   ORDER BY InspectionDate DESC, LoggedAt DESC, InspectionID DESC) AS rn
      FROM inspections)
WHERE rn = 1
"""

EQUIPMENT_INSPECTION_HISTORY_SQL = """
WITH r AS (SELECT DISTINCT InspectionID, EquipmentID, InspectionDate, LoggedAt, Result FROM inspections),
l AS (SELECT EquipmentID, Result FROM (
        SELECT *, row_number() OVER (PARTITION BY EquipmentID
                                     ORDER BY InspectionDate DESC, LoggedAt DESC, InspectionID DESC) AS rn
        FROM r) WHERE rn = 1),
a AS (SELECT EquipmentID, count(*) AS n, count_if(Result = 'Fail') AS f,
             min(InspectionDate) AS d0, max(InspectionDate) AS d1 FROM r GROUP BY 1)
SELECT e.EquipmentID, CAST(coalesce(a.n, 0) AS BIGINT) AS InspectionCount,
       CAST(coalesce(a.f, 0) AS BIGINT) AS FailCount,
       a.d0 AS FirstInspectionDate, a.d1 AS LatestInspectionDate, l.Result AS LatestResult
FROM equipment e LEFT JOIN a ON a.EquipmentID = e.EquipmentID LEFT JOIN l ON l.EquipmentID = e.EquipmentID
"""

INSPECTION_INTERVALS_SQL = """
SELECT EquipmentID, InspectionDate, PreviousDate, CAST(InspectionDate - PreviousDate AS INTEGER) AS GapDays
FROM (SELECT EquipmentID, InspectionDate,
             lag(InspectionDate) OVER (PARTITION BY EquipmentID ORDER BY InspectionDate) AS PreviousDate
      FROM (SELECT DISTINCT EquipmentID, InspectionDate FROM inspections))
WHERE PreviousDate IS NOT NULL
"""

REPEAT_FAILURES_SQL = f"""
SELECT EquipmentID, FirstFailID, InspectionID AS SecondFailID, InspectionDate AS SecondFailDate
FROM (SELECT *, lag(Result) OVER w AS pr, lag(InspectionID) OVER w AS FirstFailID
      FROM ({DEDUPE_INSPECTIONS_SQL})
      WINDOW w AS (PARTITION BY EquipmentID ORDER BY InspectionDate, LoggedAt, InspectionID))
WHERE Result = 'Fail' AND pr = 'Fail'
"""

TECHNICIAN_WORK_SESSIONS_SQL = """
WITH d AS (SELECT TechnicianID, InspectionDate, count(DISTINCT InspectionID) AS n
           FROM inspections GROUP BY 1, 2),
g AS (SELECT *, InspectionDate - CAST(row_number() OVER (PARTITION BY TechnicianID ORDER BY InspectionDate)
                                      AS INTEGER) AS grp FROM d)
SELECT TechnicianID, min(InspectionDate) AS SessionStart, max(InspectionDate) AS SessionEnd,
       CAST(count(*) AS INTEGER) AS Days, CAST(sum(n) AS BIGINT) AS Inspections
FROM g GROUP BY TechnicianID, grp
"""

TECHNICIAN_MONTHLY_ACTIVITY_SQL = """
WITH mo AS (SELECT TechnicianID, strftime(InspectionDate, '%Y-%m') AS InspectionMonth,
                   count(*) AS Inspections, count_if(Result = 'Fail') AS Failures
            FROM inspections GROUP BY 1, 2)
SELECT TechnicianID, InspectionMonth, CAST(Inspections AS BIGINT) AS Inspections,
       CAST(Failures AS BIGINT) AS Failures,
       CAST(sum(Inspections) OVER (PARTITION BY TechnicianID ORDER BY InspectionMonth
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT)
           AS CumulativeInspections,
       CAST(rank() OVER (PARTITION BY InspectionMonth ORDER BY Inspections DESC) AS INTEGER) AS MonthRank
FROM mo
"""

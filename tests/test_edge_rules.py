"""Small built tables for rules the generated data reaches only by chance.

All names, dates and counts are made up for the tests.
"""

import datetime as dt

import pytest

from fieldcheck.operators import inspections as I
from fieldcheck.operators import quality as Q

from fixture import fixture_rows, frames


def d(s):
    return dt.date.fromisoformat(s)


def t(s):
    return dt.datetime.fromisoformat(s)


def with_rows(spark, **tables):
    rows = fixture_rows()
    rows.update(tables)
    return frames(spark, rows)


def test_text_lengths_count_code_points(spark):
    name = "Ø" * 150
    customers = [(1, name, "A", "N", "Annual"), (2, name + " ", "A", "N", "Annual"), (3, None, "A", "N", "Annual")]
    m = with_rows(spark, customers=customers)
    row = [r for r in Q.audit_text_lengths(m).collect() if r.ColumnName == "CustomerName"][0]
    assert (row.MaxLength, row.TooLong, row.LongestSeen) == (150, 1, 151)


def test_key_audit_counts_values_and_rows(spark):
    base = fixture_rows()["technicians"]
    techs = base + [base[0], base[0], (None, "X", "N", "Level 1", d("2020-01-01"))]
    m = with_rows(spark, technicians=techs)
    row = [r for r in Q.audit_primary_keys(m).collect() if r.TableName == "technicians"][0]
    assert (row.NullKeys, row.RepeatedKeys, row.RepeatedRows) == (1, 1, 3)


def test_inspection_sequences(spark):
    inspections = [
        (1, 500, 1, d("2025-01-01"), "Fail", 1, None, t("2025-01-01 08:00:00")),
        (2, 500, 1, d("2025-01-01"), "Fail", 1, None, t("2025-01-01 09:00:00")),  # re-entry: same four keys
        (3, 500, 2, d("2025-02-01"), "Fail", 2, None, t("2025-02-01 08:00:00")),
        (4, 500, 2, d("2025-03-01"), "Fail", 2, None, t("2025-03-01 08:00:00")),
        (5, 500, 2, d("2025-04-01"), "Pass", 0, None, t("2025-04-01 08:00:00")),
        (6, 500, 1, d("2025-04-02"), "Fail", 1, None, t("2025-04-02 08:00:00")),
        (7, 501, 1, d("2025-04-03"), "Pass", 0, None, t("2025-04-03 08:00:00")),
        (7, 501, 1, d("2025-04-03"), "Pass", 0, None, t("2025-04-03 08:00:00")),  # loaded twice
        (8, 501, 3, d("2025-04-03"), "Pass", 0, None, t("2025-04-05 08:00:00")),
    ]
    m = with_rows(spark, inspections=inspections)
    fails = sorted((r.FirstFailID, r.SecondFailID) for r in I.repeat_failures(m).collect())
    assert fails == [(1, 3), (3, 4)]
    gaps = sorted((r.EquipmentID, r.GapDays) for r in I.inspection_intervals(m).collect())
    assert gaps == [(500, 1), (500, 28), (500, 31), (500, 31)]
    latest = {r.EquipmentID: r.InspectionID for r in I.latest_inspection_per_equipment(m).collect()}
    assert latest == {500: 6, 501: 8}
    assert I.dedupe_inspections(m).count() == 7
    sessions = sorted((r.TechnicianID, r.SessionStart.isoformat(), r.Days, r.Inspections)
                      for r in I.technician_work_sessions(m).collect())
    assert sessions == [
        (1, "2025-01-01", 1, 2),
        (1, "2025-04-02", 2, 2),
        (2, "2025-02-01", 1, 1),
        (2, "2025-03-01", 1, 1),
        (2, "2025-04-01", 1, 1),
        (3, "2025-04-03", 1, 1),
    ]


def test_monthly_rank_shares_ties_and_skips(spark):
    inspections = []
    n = 0
    for tech, count in ((1, 3), (2, 3), (3, 1), (4, 2)):
        for _ in range(count):
            n += 1
            inspections.append((n, 100, tech, d("2025-05-10"), "Pass", 0, None, t("2025-05-10 10:00:00")))
    m = with_rows(spark, inspections=inspections)
    ranks = {r.TechnicianID: r.MonthRank for r in I.technician_monthly_activity(m).collect()}
    assert ranks == {1: 1, 2: 1, 4: 3, 3: 4}


def test_duplicate_groups_count_once_and_nulls_group(spark):
    inspections = [
        (1, 100, 1, d("2025-01-01"), "Pass", 0, None, t("2025-01-01 08:00:00")),
        (2, 100, 1, d("2025-01-01"), "Pass", 0, None, t("2025-01-01 08:00:00")),
        (3, 100, 1, d("2025-01-01"), "Pass", 0, None, t("2025-01-01 08:00:00")),
        (4, 100, 1, d("2025-01-01"), "pass", 0, None, t("2025-01-01 08:00:00")),
        (5, 100, None, d("2025-01-01"), "Pass", 0, None, t("2025-01-01 08:00:00")),
        (6, 100, None, d("2025-01-01"), "Pass", 0, None, t("2025-01-01 08:00:00")),
    ]
    m = with_rows(spark, inspections=inspections)
    assert Q.check_duplicate_inspections(m).first().IssuesFound == 2
    assert Q.check_invalid_technicians(m).first().IssuesFound == 2


@pytest.mark.parametrize("as_of,expected", [("2026-06-30", 1), ("2026-07-01", 2)])
def test_due_today_is_compliant(spark, as_of, expected):
    from fieldcheck.operators import transforms as D

    m = with_rows(spark)
    got = {r.EquipmentID: r.Status for r in D.compliance_status(m.equipment, as_of).collect()}
    assert sum(1 for k in (100, 101) if got[k] == "Overdue") == expected


def test_groupings_that_do_not_reach_a_fact_show_its_total(spark):
    from fieldcheck.operators import measures as M

    m = with_rows(spark)
    total = M.compliance_rate(m, by=()).first().ComplianceRate
    assert {tuple(r) for r in M.compliance_rate(m, by=("technicians.Region",)).collect()} == {("North", total), ("South", total)}
    # incidents are reached by the region but not by the equipment type, so they repeat over the types of a region
    rows = M.evaluate_measures(m, ["overdue_count", "risk_score_measure"], by=("customers.Region", "equipment.EquipmentType")).collect()
    got = {(r.Region, r.EquipmentType): (r.OverdueCount, r.RiskScore) for r in rows}
    assert got["North", "Extinguisher"] == (1, 60 * 1 / 2 + 2 * 3)
    assert got["South", "Sprinkler"] == (None, None)
    assert got["North", "Alarm"] == (2, 60 * 2 / 2 + 2 * 3)
    with pytest.raises(ValueError):
        M.compliance_rate(m, by=("customers.Region", "technicians.Region"))
    with pytest.raises(ValueError):
        M.overdue_count(m, by=("customers.Nope",))
    # a technician slicer restricts inspections only
    both = M.evaluate_measures(
        m, ["avg_deficiencies", "overdue_count"], by=(), filters={"technicians.TechnicianID": [2]}
    ).first()
    assert both.AvgDeficiencies == pytest.approx(0.5)
    assert both.OverdueCount == 4


def test_hot_keys_are_joined_apart_with_the_same_result(spark):
    from pyspark.sql import functions as F

    from fieldcheck.functions.joins import hot_keys, join_hot_keys_apart

    # made-up fact: key 1 holds half the rows, key None some, others one each
    fact = spark.createDataFrame(
        [(1, i) for i in range(50)] + [(None, i) for i in range(5)] + [(k, 0) for k in range(2, 47)],
        "k long, v long",
    )
    dim = spark.createDataFrame([(k, f"d{k}") for k in range(1, 40)], "k long, name string")
    assert hot_keys(fact, "k", 0.1) == [1]
    for how in ("inner", "left"):
        plain = sorted(map(tuple, fact.join(dim, "k", how).collect()), key=str)
        apart = sorted(map(tuple, join_hot_keys_apart(fact, dim, "k", how, 0.1).collect()), key=str)
        assert apart == plain
    assert join_hot_keys_apart(fact.where(F.lit(False)), dim, "k").count() == 0

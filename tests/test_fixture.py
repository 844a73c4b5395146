import pytest

from fieldcheck.operators import measures as M
from fieldcheck.operators import quality as Q
from fieldcheck.operators import transforms as D

from fixture import fixture_rows, frames


@pytest.fixture(scope="module")
def m(spark):
    return frames(spark, fixture_rows())


@pytest.fixture(scope="module")
def empty(spark):
    return frames(spark, {})


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_checks(m):
    got = {r.CheckName: r.IssuesFound for r in Q.quality_suite(m).collect()}
    assert got == {
        "Orphaned Equipment (broken FK)": 1,
        "Customers Missing Name": 2,
        "Duplicate Inspections": 1,
        "Illogical Due Dates": 1,
        "Inspections With Invalid Technician": 1,
    }


def test_measures_ungrouped(m):
    row = M.evaluate_measures(m).collect()[0]
    assert row.ComplianceRate == pytest.approx(3 / 7)
    assert row.OverdueCount == 4
    assert row.AvgDeficiencies == pytest.approx(8 / 6)
    assert row.IncidentRate == pytest.approx(50.0)
    assert row.RiskScore == pytest.approx(282 / 7)


def test_risk_measure_by_customer(m):
    got = {r.CustomerID: r.RiskScore for r in M.risk_score_measure(m).collect()}
    assert got[1] == pytest.approx(44.0)
    assert got[3] == pytest.approx(2.0)
    assert got[4] == pytest.approx(60.0)
    assert got[None] == pytest.approx(60.0)
    assert got[2] is None and got[6] is None


def test_measure_filters_flow_one_to_many(m):
    retail = M.incident_rate_per_100_sites(m, by=(), filters={"customers.Industry": ["Retail"]}).collect()[0]
    # incidents at retail sites: 1 (site 30); retail sites: 30, 40, 60
    assert retail.IncidentRate == pytest.approx(100 / 3)
    high = M.incident_rate_per_100_sites(m, by=(), filters={"incidents.Severity": ["High"]}).collect()[0]
    # a severity slicer does not shrink the site base
    assert high.IncidentRate == pytest.approx(100 * 2 / 6)
    with pytest.raises(ValueError):
        M.compliance_rate(m, by=("equipment.Status",))


def test_due_date_rules(m):
    got = {r.EquipmentID: (r.NextDueDate.isoformat(), r.Status) for r in D.compliance_status(m.equipment).collect()}
    assert got[102] == ("2024-06-29", "Overdue")
    assert got[101] == ("2026-06-30", "Compliant")
    assert got[104] == ("2024-12-31", "Overdue")

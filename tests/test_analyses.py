import math
import unicodedata

import pytest

from fieldcheck import load_model
from fieldcheck.functions.exprs import normalise_name
from fieldcheck.operators import analysis as A
from fieldcheck.operators import inspections as I
from fieldcheck.operators import timeliness as T

from sql_compare import duck


def test_namesakes_match_brute_force(spark, odd_dir):
    rows = load_model(spark, odd_dir).customers.select("CustomerID", "CustomerName").collect()
    groups = {}
    for r in rows:
        key = normalise_name(r.CustomerName)
        if key:
            groups.setdefault(key, []).append(r.CustomerID)
    expected = sorted(
        (cid, key, len(ids), min(ids)) for key, ids in groups.items() if len(ids) > 1 for cid in ids
    )
    got = sorted(tuple(r) for r in A.namesake_customers(load_model(spark, odd_dir)).collect())
    assert got == expected
    assert expected, "the odd tables hold namesakes"


def test_name_key_rules():
    # made-up names for the test
    assert normalise_name("  ACME  Ltd.\t") == "acme ltd."
    assert normalise_name("Ａcme") == "acme"
    assert normalise_name("   ") == ""
    assert normalise_name(None) is None
    assert unicodedata.normalize("NFKC", "ﬁ") == "fi"


def test_quantiles_within_rank_tolerance(spark, odd_dir):
    got = {r.Region: r for r in A.days_overdue_quantiles(load_model(spark, odd_dir)).collect()}
    _, rows = duck(
        "SELECT c.Region, CAST(DATE '2026-06-30' - e.NextDueDate AS INTEGER) FROM equipment e "
        "JOIN sites s ON s.SiteID = e.SiteID JOIN customers c ON c.CustomerID = s.CustomerID "
        "WHERE e.Status = 'Overdue'",
        odd_dir,
    )
    by_region = {}
    for region, days in rows:
        by_region.setdefault(region, []).append(days)
    assert set(got) == set(by_region)
    for region, values in by_region.items():
        values.sort()
        n = len(values)
        r = got[region]
        assert r.Items == n
        assert r.P50 <= r.P90 <= r.P99
        for p, v in ((0.5, r.P50), (0.9, r.P90), (0.99, r.P99)):
            exact_rank = math.ceil(p * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(k - exact_rank) for k in ranks) <= 0.01 * n


def test_approx_distinct_within_error(spark, odd_dir):
    got = {r.TechnicianID: r for r in I.approx_distinct_inspected_equipment(load_model(spark, odd_dir)).collect()}
    _, rows = duck(
        "SELECT TechnicianID, count(*), count(DISTINCT EquipmentID) FROM inspections GROUP BY 1", odd_dir
    )
    assert len(got) == len(rows)
    for tech, n, exact in rows:
        r = got[tech]
        assert r.Rows == n
        if exact <= 100:
            assert r.ApproxItems == exact
        else:
            assert abs(r.ApproxItems - exact) <= 0.05 * exact


@pytest.mark.parametrize("fraction", [0.01, 0.2])
def test_audit_sample_sizes_and_uniqueness(spark, odd_dir, fraction):
    sample = I.sample_inspections_for_audit(load_model(spark, odd_dir), fraction=fraction).collect()
    _, rows = duck(
        "SELECT TechnicianID, count(DISTINCT InspectionID) FROM inspections GROUP BY 1", odd_dir
    )
    ids = [r.InspectionID for r in sample]
    assert len(ids) == len(set(ids))
    per_tech = {}
    for r in sample:
        per_tech[r.TechnicianID] = per_tech.get(r.TechnicianID, 0) + 1
    for tech, n in rows:
        k = max(1, int(math.floor(fraction * n + 0.5)))
        assert per_tech.get(tech, 0) == k, (tech, n, k)
    _, known = duck("SELECT DISTINCT InspectionID, TechnicianID, InspectionDate, Result FROM inspections", odd_dir)
    known = {r[0]: r for r in known}
    for r in sample:
        assert tuple(r) == known[r.InspectionID]


def test_audit_sample_changes_with_seed(spark, odd_dir):
    m = load_model(spark, odd_dir)
    a = {r.InspectionID for r in I.sample_inspections_for_audit(m, 0.05, seed=1).collect()}
    b = {r.InspectionID for r in I.sample_inspections_for_audit(m, 0.05, seed=2).collect()}
    assert a != b and len(a) == len(b)

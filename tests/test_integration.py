"""Jobs that bring in, merge and publish related tables, on small built rows (names and dates are made up)."""

import os
import uuid
from collections import Counter

import pandas as pd
import pytest
from pyspark.sql import functions as F

from fieldcheck import load_model
from fieldcheck.operators import accounts as K
from fieldcheck.operators import quality as Q
from fieldcheck.plans import integration as N
from fieldcheck.schema import TABLES
from fieldcheck.sources import store as S
from fieldcheck.streaming import alerts as A

from fixture import d, fixture_rows, frames, ts


@pytest.fixture()
def where(scratch):
    return os.path.join(scratch, "integration-" + uuid.uuid4().hex[:8])


def bag(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_no_reference_of_two_companies_gains_a_parent(spark, where):
    ours, theirs = fixture_rows(), fixture_rows()
    theirs["sites"] = [(k - 35, c, *rest) for k, c, *rest in theirs["sites"]]  # keys from below zero on
    # references without a parent that a plain shift of the keys would hit
    ours["equipment"].append((900, 1000, "Hose", d("2022-01-01"), None, d("2023-01-01"), "Overdue"))
    theirs["equipment"] = [(k, s - 35, *rest) for k, s, *rest in theirs["equipment"]] + [
        (901, -500, "Hose", d("2022-01-01"), None, d("2023-01-01"), "Overdue"),
        (902, None, "Hose", d("2022-01-01"), None, d("2023-01-01"), "Overdue"),
    ]
    theirs["incidents"] = [(k, s - 35, *rest) for k, s, *rest in theirs["incidents"]]
    a, b = frames(spark, ours), frames(spark, theirs)
    links = lambda m: {(r.ChildTable, r.ChildColumn): tuple(r)[3:] for r in K.count_links(m).collect()}
    own, other = links(a), links(b)
    got = {(r.ChildTable, r.ChildColumn): tuple(r)[3:] for r in N.import_acquired_company(a, b, where).collect()}
    assert got == {k: tuple(x + y for x, y in zip(own[k], other[k])) for k in own}
    stored = N.published_model(spark, where)
    assert stored.equipment.count() == a.equipment.count() + b.equipment.count()
    orphans = {r.ChildTable + r.ChildColumn: (r.NullRows, r.OrphanRows) for r in Q.audit_foreign_keys(stored).collect()}
    assert orphans["equipmentSiteID"] == (1, 4)


def test_keys_at_the_end_of_their_range(spark):
    top = 2**63 - 1
    customers = lambda *keys: frames(spark, {"customers": [(k, "A", "Retail", "North", "Annual") for k in keys]})
    moved = K.shift_keys_apart(customers(top, 5), customers(1, 4)).customers
    assert sorted(r.CustomerID for r in moved.collect()) == [1, 4]
    moved = K.shift_keys_apart(customers(top, 5), customers(5, 9)).customers
    assert sorted(r.CustomerID for r in moved.collect()) == [0, 4]
    with pytest.raises(ValueError):
        K.shift_keys_apart(customers(top, -top), customers(5))


def test_accounts_entered_twice_become_one(spark, where):
    rows = fixture_rows()
    rows["customers"] += [(7, " acme ", "Mining", "South", "Annual"), (8, "ACME", "Retail", "South", "Annual"), (9, None, "Retail", "South", "Annual")]
    rows["sites"] += [(70, 7, "x", None), (71, 7, "y", None), (99, 555, "z", None)]
    m = frames(spark, rows)
    moved = {r.CustomerID: tuple(r)[1:] for r in N.merge_duplicate_accounts(m, where).collect()}
    unmoved = {k: (k, 0, 0) for k in (1, 3, 4, 5, 6, 8, 9)}
    assert moved == unmoved | {2: (1, 1, 1), 7: (1, 2, 0)}
    stored = m.replace(**{t: S.read_published(spark, where, t) for t in ("customers", "sites", "training_sessions")})
    assert sorted(r.CustomerID for r in stored.customers.collect()) == sorted(unmoved)
    assert Counter(r.CustomerID for r in stored.sites.collect()) == {1: 5, 3: 1, 4: 1, 6: 1, 555: 1}
    again = N.merge_duplicate_accounts(stored, f"{where}-again")
    assert again.where("CustomerID != SurvivorID or SitesMoved + SessionsMoved > 0").count() == 0
    for t in ("customers", "sites", "training_sessions"):
        assert bag(S.read_published(spark, f"{where}-again", t)) == bag(stored.table(t))


def write_file(folder, name, *lines):
    os.makedirs(folder, exist_ok=True)
    with open(f"{folder}/{name}.csv", "w", encoding="utf-8") as fh:
        fh.write("\n".join(lines) + "\n")


def test_exports_whose_columns_changed(spark, where):
    folder = f"{where}/exports of May"
    write_file(folder, "a", "InspectionID,EquipmentID,TechnicianID,InspectionDate,Result,DeficienciesFound,Notes", "1,2,3,2024-05-06,Fail,,\\N")
    write_file(folder, "b", "LoggedAt,Notes,Result,InspectionDate,TechnicianID,EquipmentID,InspectionID",
               '2025-01-02T03:04:05.000000Z,"",Pass,2025-01-02,7,8,9', ',"two', 'lines, ",Pass,2025-01-03,7,8,10')
    write_file(folder, "c", "InspectionID,EquipmentID,TechnicianID,InspectionDate,Result,DeficienciesFound,Notes", "11,2,3,2024-05-06,Fail,4,")
    got = N.load_changed_exports(spark, folder, f"{where}/tables")
    assert got.schema.simpleString() == TABLES["inspections"].struct.simpleString()
    assert bag(got) == sorted([
        (1, 2, 3, d("2024-05-06"), "Fail", None, "\\N", None),
        (9, 8, 7, d("2025-01-02"), "Pass", 0, "", ts("2025-01-02 03:04:05")),
        (10, 8, 7, d("2025-01-03"), "Pass", 0, "two\nlines, ", None),
        (11, 2, 3, d("2024-05-06"), "Fail", 4, None, None),
    ], key=str)
    write_file(folder, "d", "InspectionID,EquipmentID,InspectionDate,Result", "1,2,2024-05-06,Fail")
    with pytest.raises(ValueError, match="TechnicianID"):
        N.load_changed_exports(spark, folder, f"{where}/tables")
    write_file(f"{where}/bad", "e", "InspectionID,EquipmentID,TechnicianID,InspectionDate,Result", "1,two,3,2024-05-06,Fail")
    with pytest.raises(Exception, match="EquipmentID"):
        N.load_changed_exports(spark, f"{where}/bad", f"{where}/tables")
    assert S.read_published(spark, f"{where}/tables", "inspections").count() == 4


def test_versions_are_loaded_in_order(spark, where):
    equipment = frames(spark, fixture_rows()).equipment
    once = bag(N.track_equipment_versions(spark, where, equipment, "2026-01-01"))
    assert bag(N.track_equipment_versions(spark, where, equipment, "2026-01-01")) == once and len(once) == 7
    N.track_equipment_versions(spark, where, equipment.where("EquipmentID != 100"), "2026-02-01")
    with pytest.raises(ValueError, match="too late"):
        N.track_equipment_versions(spark, where, equipment, "2026-01-15")


def test_everything_below_a_missing_parent_is_set_aside(spark, where):
    rows = fixture_rows()
    rows["sites"] += [(80, 404, "gone", None)]
    rows["equipment"] += [(107, 80, "Hose", d("2022-01-01"), None, d("2023-01-01"), "Overdue"), (108, None, "Hose", d("2022-01-01"), None, d("2023-01-01"), "Overdue")]
    rows["inspections"] += [(7, 107, 9, d("2025-01-01"), "Pass", 0, None, ts("2025-01-01 00:00:00"))] * 2 + [
        (8, 108, 1, d("2025-01-01"), "Pass", 0, None, ts("2025-01-01 00:00:00")), (1, *rows["inspections"][0][1:])]
    m = frames(spark, rows)
    assert bag(N.publish_consistent_tables(m, where)) == sorted([
        ("sites", 80, "sites.CustomerID", 404),
        ("equipment", 105, "equipment.SiteID", 999),
        ("equipment", 107, "sites.CustomerID", 404),
        ("equipment", 108, "equipment.SiteID", None),
        ("inspections", 5, "equipment.SiteID", 999),
        ("inspections", 6, "inspections.TechnicianID", 9),
        ("inspections", 7, "sites.CustomerID", 404),
        ("inspections", 8, "equipment.SiteID", None),
    ], key=str)
    stored = N.published_model(spark, where)
    assert sorted(r.InspectionID for r in stored.inspections.collect()) == [1, 2, 3, 4]
    assert Q.audit_foreign_keys(stored).where("NullRows + OrphanRows > 0").count() == 0
    assert N.publish_consistent_tables(stored, f"{where}-again").count() == 0


def test_every_key_of_the_odd_tables_is_published_or_set_aside(spark, odd_dir, where):
    m = load_model(spark, odd_dir)
    aside = Counter(r.TableName for r in N.publish_consistent_tables(m, where).collect())
    for name, table in TABLES.items():
        keys = m.table(name).select(table.key).distinct().count()
        assert S.read_published(spark, where, name).count() + aside[name] == keys


def test_restated_figures_equal_those_of_all_records(spark, small_dir, where):
    m = load_model(spark, small_dir)
    cut = lambda t, day: t.where(F.col("LoggedAt") < F.lit(day).cast("timestamp"))
    N.restate_closed_months(cut(m.incidents, "2026-03-01"), cut(m.inspections, "2026-03-01"), where, None)
    before = {tuple(r)[:3]: r.Count for r in N.read_monthly_figures(spark, where).collect()}
    changed = N.restate_closed_months(m.incidents, m.inspections, where, "2026-03-01").collect()
    after = {tuple(r)[:3]: r.Count for r in N.read_monthly_figures(spark, where).collect()}
    assert after == {tuple(r)[:3]: r.Count for r in N.monthly_figures(m.incidents, m.inspections).collect()}
    assert {tuple(r)[:3]: (r.PublishedCount, r.CurrentCount) for r in changed} == {k: (before.get(k, 0), n) for k, n in after.items() if before.get(k) != n}
    assert any(r.Month < "2026-02" for r in changed), "a closed month changed"
    twice = m.incidents.unionByName(m.incidents)
    assert N.restate_closed_months(twice, m.inspections, where, "2026-03-01").count() == 0


@pytest.mark.parametrize("items, files", [(2, 2), (3, 1), (1, 5)])
def test_alerts_do_not_depend_on_batches_or_restarts(spark, odd_dir, where, items, files):
    m = load_model(spark, odd_dir)
    quarters = [r[0] for r in m.inspections.select(F.trunc("LoggedAt", "quarter")).distinct().orderBy(1).collect()]
    sites = {r.EquipmentID: r.SiteID for r in m.equipment.collect()}
    first = {}
    for r in m.inspections.where("Result = 'Fail'").collect():
        if sites.get(r.EquipmentID) is not None:
            key = (sites[r.EquipmentID], r.InspectionDate.replace(month=(r.InspectionDate.month - 1) // 3 * 3 + 1, day=1))
            times = first.setdefault(key, {})
            times[r.EquipmentID] = min(r.LoggedAt, times.get(r.EquipmentID, r.LoggedAt))
    expected = [(*key, sorted(times.values())[items - 1]) for key, times in first.items() if len(times) >= items]
    half = len(quarters) // 2
    for part in (quarters[:half], quarters[half:]):
        for quarter in part:
            m.inspections.where(F.trunc("LoggedAt", "quarter") == F.lit(quarter)).repartition(1).write.mode("append").parquet(f"{where}/feed")
        A.run_failure_alerts(spark, f"{where}/feed", m.equipment, f"{where}/alerts", f"{where}/checkpoint", items, files)
    assert expected and bag(A.read_failure_alerts(spark, f"{where}/alerts")) == sorted(expected, key=str)


def test_sites_that_share_a_state_raise_their_own_alerts():
    failure = lambda site, quarter, item, day: (site, quarter, item, pd.Timestamp(2026, 1, day), False)
    columns = ["SiteID", "Quarter", "EquipmentID", "LoggedAt", "alerted"]
    batch = lambda *rows: pd.DataFrame([failure(*r) for r in rows], columns=columns)
    none = batch().drop(columns="LoggedAt")
    alerts, known = A.add_failures(none, batch((1, 10, 5, 9), (1, 10, 6, 4), (1, 11, 5, 4), (2, 10, 7, 4)), items=2)
    assert alerts.values.tolist() == [[1, 10, pd.Timestamp(2026, 1, 9)]] and len(known) == 3
    alerts, known = A.add_failures(known, batch((1, 10, 8, 12), (2, 10, 7, 12), (1, 11, 9, 14), (1, 11, 8, 13)), items=2)
    assert alerts.values.tolist() == [[1, 11, pd.Timestamp(2026, 1, 13)]]
    assert sorted(known[["SiteID", "Quarter", "alerted"]].values.tolist()) == [[1, 10, True], [1, 11, True], [2, 10, False]]


def test_rows_do_not_move_to_find_their_parents(spark, where):
    m = frames(spark, fixture_rows())
    N.publish_consistent_tables(m, where)
    lost = {c: S.read_published(spark, where, f"inspections_{p}_lost") for c, p in (("EquipmentID", "equipment"), ("TechnicianID", "technicians"))}
    plan = K.find_broken_references(m.inspections, "inspections", lost)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1, "only to find repeated keys"

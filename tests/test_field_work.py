"""Failure, history and planning analyses on small built tables, worked out by hand or by a plain search."""

import datetime as dt
import itertools
import random
from collections import Counter

import pytest

from fieldcheck import load_model
from fieldcheck.operators import history as H
from fieldcheck.operators import planning as P
from fieldcheck.operators import timeliness as T
from fieldcheck.schema import TABLES

from fixture import d, frames, ts


def item(key, site=10, kind="Hose", installed="2020-01-01", due="2026-01-01", status="Overdue"):
    return (key, site, kind, d(installed), None, d(due), status)


def inspection(key, equipment, day, result="Fail", technician=1, notes=None, logged=None):
    return (key, equipment, technician, d(day), result, 1, notes, ts(f"{logged or day} 12:00:00"))


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_inspections_in_time_and_ranks(spark):
    inspections = [
        inspection(1, 1, "2020-12-31", technician=1),  # the last day in time after installation
        inspection(2, 1, "2021-12-31", technician=9),  # unknown technician, still sets the next due date
        inspection(3, 1, "2022-12-31", technician=1),
        inspection(4, 2, "2022-12-31", technician=2),  # two years late
        inspection(5, 2, "2022-12-31", "Pass", technician=2),
        inspection(6, 3, "2022-12-30", technician=3),
    ]
    people = [(k, "T", "North", "Level 1", d("2019-01-01")) for k in (1, 2, 3)]
    m = frames(spark, {"equipment": [item(1), item(2), item(3, installed="2022-01-01")], "technicians": people, "inspections": inspections})
    assert rows(T.technician_on_time_rate(m)) == [
        (1, "2020-12", 1, 1, 1.0, 1), (1, "2022-12", 1, 1, 1.0, 1), (2, "2022-12", 2, 0, 0.0, 3), (3, "2022-12", 1, 1, 1.0, 1),
    ]


def test_one_visit_however_many_items(spark):
    inspections = [inspection(1, 1, "2025-01-01"), inspection(2, 2, "2025-01-01"), inspection(2, 2, "2025-01-01"),
                   inspection(3, 2, "2025-01-01", technician=None), inspection(4, 3, "2025-01-01"), inspection(5, 4, "2025-01-01")]
    tables = {
        "customers": [(1, "", "Retail", "North", "Per-Visit"), (2, "B", "Retail", "North", "Annual")],
        "sites": [(10, 1, "a", None), (20, 1, "b", None), (30, 2, "c", None)],
        "equipment": [item(1), item(2), item(3, 20), item(4, 30)],
        "inspections": inspections,
    }
    assert rows(T.billable_site_visits(frames(spark, tables))) == [(1, "2025-01", 3, 3)]


@pytest.mark.parametrize("which, as_of", [("small_dir", "2026-06-30"), ("odd_dir", "2025-12-31")])
def test_incidents_still_to_be_reported(spark, request, which, as_of):
    m = load_model(spark, request.getfixturevalue(which))
    number = lambda day: 12 * day.year + day.month - 1
    last = dt.date.fromisoformat(as_of)
    known = [(number(a), max(0, number(b) - number(a))) for a, b in m.incidents.select("IncidentDate", "LoggedAt").collect()
             if a <= last and b.date() <= last]
    months = range(min(k[0] for k in known), number(last) + 1)
    by = Counter(known)
    up_to = lambda month, delay: sum(by[month, x] for x in range(delay + 1))
    oldest = number(last) - months[0]
    growth = {}
    for delay in range(1, oldest + 1):
        old = [k for k in months if number(last) - k >= delay]
        before = sum(up_to(k, delay - 1) for k in old)
        growth[delay] = sum(up_to(k, delay) for k in old) / before if before else 1
    expected = {}
    for k in months:
        total = reported = sum(n for (month, _), n in by.items() if month == k)
        for delay in range(number(last) - k + 1, oldest + 1):
            total *= growth[delay]
        expected[f"{k // 12:04}-{k % 12 + 1:02}"] = (reported, pytest.approx(total))
    assert {r[0]: tuple(r)[1:] for r in T.estimate_unreported_incidents(m, as_of).collect()} == expected
    assert T.estimate_unreported_incidents(m, "2001-01-31").count() == 0


@pytest.mark.parametrize("per_technician, lead_days", [(2, 30), (1, 0), (50, 400)])
def test_every_item_gets_the_earliest_day_with_room(spark, odd_dir, per_technician, lead_days):
    m = load_model(spark, odd_dir)
    m = m.replace(technicians=m.technicians.where("Region != 'Western'"))
    found = {r.EquipmentID: r for r in P.schedule_due_inspections(m, "2025-12-31", per_technician, lead_days).collect()}
    crews = Counter(r.Region for r in m.technicians.collect())
    used = Counter()
    for r in sorted(found.values(), key=lambda r: (r.NextDueDate, r.EquipmentID)):
        if not crews[r.Region]:
            assert r.PlannedDate is None and r.DaysLate is None
            continue
        day = max(d("2026-01-01"), r.NextDueDate - dt.timedelta(lead_days))
        while used[r.Region, day] >= per_technician * crews[r.Region]:
            day += dt.timedelta(1)
        used[r.Region, day] += 1
        assert (r.PlannedDate, r.DaysLate) == (day, max(0, (day - r.NextDueDate).days))


def test_versions_of_equipment(spark):
    day1, day2, day3 = d("2025-01-01"), d("2025-02-01"), d("2025-03-01")
    equipment = lambda *items: spark.createDataFrame(list(items), TABLES["equipment"].struct)
    nothing = H.load_snapshot(
        spark.createDataFrame([], TABLES["equipment"].struct.add("ValidFrom", "date").add("ValidTo", "date")), equipment(), day1
    )
    first = H.load_snapshot(nothing, equipment(item(1), item(2, None), item(3)), day1)
    second = H.load_snapshot(first, equipment(item(1, 11), item(2, None), item(4), item(4)), day2)
    expected = sorted(
        [(*item(1), day1, day2), (*item(1, 11), day2, None), (*item(2, None), day1, None), (*item(3), day1, day2), (*item(4), day2, None)], key=str
    )
    assert rows(second) == expected
    assert rows(H.load_snapshot(second, equipment(item(1, 11), item(2, None), item(4)), day2)) == expected
    assert rows(H.load_snapshot(second, equipment(item(1, 11), item(2, None), item(4)), day3)) == expected
    # a corrected snapshot of the same day replaces what the first one did
    assert rows(H.load_snapshot(second, equipment(item(1), item(2, None), item(3)), day2)) == rows(first)


def test_newest_versions_whatever_the_order_of_the_log(spark):
    schema = TABLES["equipment"].struct.add("Version", "long").add("Deleted", "boolean")
    table = lambda entries: spark.createDataFrame(entries, schema)
    stored = [(*item(1), 0, False), (*item(2), 0, False)]
    log = [(*item(1, 5), 2, True), (*item(1, 4), 1, False), (*item(3, 1), 1, False), (*item(3, 2), 3, False), (*item(3, 9), 2, True)]
    expected = sorted([log[0], stored[1], log[3]], key=str)
    for order in itertools.islice(itertools.permutations(log), 0, 120, 37):
        once = H.newest_versions(table(stored), table(list(order)))
        assert rows(once) == expected
        parts = H.newest_versions(H.newest_versions(table(stored), table(list(order[:2]))), table([*order[1:], order[0]]))
        assert rows(parts) == expected


def test_inspections_belong_to_the_site_of_the_day(spark):
    rng = random.Random(4)
    day = lambda k: d("2025-01-01") + dt.timedelta(k)
    moves = {(e, None if rng.random() < 0.1 else day(rng.randrange(40))): rng.choice([None, 1, 2, 3]) for e in range(8) for _ in range(rng.randrange(9))}
    seen = [(k, rng.choice([*range(10), None]), day(rng.randrange(45))) for k in range(300)]
    stays = spark.createDataFrame([(e, s, on) for (e, on), s in moves.items()], "EquipmentID long, SiteID long, MovedOn date")
    inspections = spark.createDataFrame(seen + seen[:5], "InspectionID long, EquipmentID long, InspectionDate date")
    expected = []
    for key, equipment, on in seen + seen[:5]:
        mine = sorted(((start or d("1900-01-01"), site) for (e, start), site in moves.items() if e == equipment), key=lambda x: x[0])
        here = [site for start, site in mine if start <= on]
        expected.append((key, equipment, on, here[-1] if here else None, mine[-1][1] if mine else None))
    assert rows(H.attribute_inspections_to_site(inspections, stays)) == sorted(expected, key=str)

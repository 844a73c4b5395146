"""How much one task gets does not grow with the tables."""

import datetime as dt
import os
import uuid

import pytest

from fixture import frames

from fieldcheck.operators.inspections import sample_inspections_for_audit
from fieldcheck.operators.timeliness import technician_on_time_rate
from fieldcheck.plans.integration import import_acquired_company
from fieldcheck.sources import store


@pytest.fixture()
def model(spark):
    """Three hundred made-up inspections of ten items by three technicians."""
    day = lambda k: dt.date(2025, 1, 1) + dt.timedelta(days=k)
    logged = lambda k: dt.datetime(2025, 1, 2) + dt.timedelta(days=k)
    return frames(spark, {
        "technicians": [(k, f"T{k}", "North", "L1", day(0)) for k in range(3)],
        "equipment": [(k, 1, "Hose", day(-100), None, day(265), "Compliant") for k in range(10)],
        "inspections": [(k, k % 10, k % 3, day(k), "Pass", 0, None, logged(k)) for k in range(300)],
    })


@pytest.fixture()
def sized(monkeypatch):
    """The numbers of rows by which steps were cut into tasks."""
    seen, original = [], store.sized_tasks
    monkeypatch.setattr(store, "sized_tasks", lambda spark, rows: seen.append(rows) or original(spark, rows))
    return seen


def test_steps_have_more_tasks_for_more_rows(spark, scratch):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    counts = spark.range(10_000).selectExpr("id % 5000 as id").groupBy("id").count()
    for rows, tasks in ((5_000_000, 10), (15_000_000, 30)):
        stored = store.write_step(counts, os.path.join(scratch, uuid.uuid4().hex), rows)
        assert len(stored.inputFiles()) == tasks
        assert stored.count() == 5_000
    assert spark.conf.get("spark.sql.shuffle.partitions") == before


def test_audit_sample_is_drawn_in_tasks_sized_by_inspections(model, sized):
    drawn = sample_inspections_for_audit(model, 0.1).groupBy("TechnicianID").count()
    assert sorted(tuple(r) for r in drawn.collect()) == [(0, 10), (1, 10), (2, 10)]
    assert set(sized) == {300}


def test_on_time_rates_are_made_in_tasks_sized_by_inspections(model, sized):
    assert technician_on_time_rate(model).selectExpr("sum(Inspections)").first()[0] == 300
    assert sized == [300]


def test_links_of_both_companies_are_counted_in_tasks_sized_by_their_largest_table(model, sized, scratch):
    links = import_acquired_company(model, model, os.path.join(scratch, uuid.uuid4().hex))
    assert links.where("ChildTable = 'inspections' and ParentTable = 'equipment'").first()["LinkedRows"] == 600
    assert sized == [600]

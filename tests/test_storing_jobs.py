import datetime as dt
import os
import uuid
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from fieldcheck import load_model
from fieldcheck.operators import transforms as D
from fieldcheck.plans import pipelines as P
from fieldcheck.schema import TABLES
from fieldcheck.sources import csv as C
from fieldcheck.sources import store as S

from fixture import fixture_rows, frames
from sql_compare import assert_same


@pytest.fixture()
def where(scratch):
    return os.path.join(scratch, "jobs-" + uuid.uuid4().hex[:8])


def bag(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple((x is None, str(x)) for x in r))


def test_csv_round_trip_keeps_odd_text(spark, where):
    # made-up customer names covering NULL, empty, blank, padded, quoted, multi-line and non-ASCII text
    names = [None, "\\N", "", "  ", " lead", "trail  ", 'say "hi", then', "two\nlines", "Østmore & Söhne", "O'Brien, Ltd"]
    rows = [(i, n, "Retail", "North", "Annual") for i, n in enumerate(names)] + [(0, None, "Retail", "North", "Annual")]
    df = spark.createDataFrame(rows, TABLES["customers"].struct)
    C.write_csv(df, f"{where}/customers")
    back = C.read_csv_table(spark, f"{where}/customers", "customers")
    assert bag(back) == bag(df)


def test_csv_load_stops_on_bad_value(spark, where):
    os.makedirs(where)
    with open(f"{where}/equipment.csv", "w") as fh:
        fh.write("EquipmentID,SiteID,EquipmentType,InstallDate,LastInspectionDate,NextDueDate,Status\n")
        fh.write("1,2,Hose,2024-13-45,,2025-01-01,Compliant\n")  # made-up row with an impossible date
    with pytest.raises(Exception):
        C.read_csv_table(spark, f"{where}/equipment.csv", "equipment").collect()


def csv_file(folder, header, *lines):
    os.makedirs(folder)
    with open(f"{folder}/part.csv", "w", encoding="utf-8") as fh:
        fh.write("\n".join([header, *lines]) + "\n")
    return folder


def test_csv_columns_are_found_by_name(spark, where):
    # made-up rows: columns in another order, one that is not declared, and omitted ones
    path = csv_file(f"{where}/a", "SiteID,IncidentID,Extra,Severity,IncidentDate,IncidentType,RootCause", '7,1,x,High,2026-03-29,"Near Miss",')
    row = C.read_csv_table(spark, path, "incidents").first()
    assert tuple(row) == (1, 7, dt.date(2026, 3, 29), "Near Miss", "High", None, None)
    path = csv_file(f"{where}/b", "TechnicianID,EquipmentID,InspectionID,InspectionDate,Result", "3,2,1,2026-01-02,Pass")
    row = C.read_csv_table(spark, path, "inspections").first()
    assert tuple(row) == (1, 2, 3, dt.date(2026, 1, 2), "Pass", 0, None, None)
    path = csv_file(f"{where}/c", "SiteID,SiteName", "1,Depot")
    with pytest.raises(ValueError, match="CustomerID, Province"):
        C.read_csv_table(spark, path, "sites")


def test_bad_values_turn_into_null_only_on_request(spark):
    row = ("1", "2", "Hose", "2024-13-45", None, "2025-01-01", "Compliant")  # made up, with an impossible date
    df = spark.createDataFrame([row], ", ".join(f"{c} string" for c in TABLES["equipment"].column_names))
    assert C.coerce_types(df, "equipment", lenient=True).first().InstallDate is None
    with pytest.raises(Exception, match="InstallDate is no date: 2024-13-45"):
        C.coerce_types(df, "equipment").collect()


def test_csv_quotes_text_with_spaces_and_heads_empty_files(spark, where):
    df = spark.createDataFrame([(2, "British Columbia"), (1, "Yukon"), (3, ""), (4, None)], "k long, v string")
    C.write_csv(df, f"{where}/some", order_by=["k"], single_file=True)
    C.write_csv(df.where("k > 9"), f"{where}/none")
    read = lambda name: "".join(p.read_text() for p in sorted(Path(f"{where}/{name}").glob("part-*")))
    assert read("some") == 'k,v\n1,Yukon\n2,"British Columbia"\n3,""\n4,\n'
    assert read("none") == "k,v\n"


def test_csv_round_trip_of_every_table(spark, odd_dir, where):
    m = load_model(spark, odd_dir)
    for name in TABLES:
        C.write_csv(m.table(name), f"{where}/{name}")
    counts = {r.TableName: r.RowsLoaded for r in P.load_source_csv(spark, where, f"{where}/typed").collect()}
    for name in TABLES:
        back = S.read_published(spark, f"{where}/typed", name)
        assert back.schema.simpleString() == m.table(name).schema.simpleString()
        assert back.exceptAll(m.table(name)).count() == 0 and m.table(name).exceptAll(back).count() == 0
        assert counts[name] == m.table(name).count()


def test_publish_replaces_and_can_read_itself(spark, where):
    a = spark.createDataFrame([(1, "a")], "k long, v string")
    b = spark.createDataFrame([(2, "b"), (3, "c")], "k long, v string")
    assert S.current_snapshot(spark, where, "t") is None
    S.publish(a, where, "t")
    S.publish(b, where, "t")
    assert bag(S.read_published(spark, where, "t")) == [(2, "b"), (3, "c")]
    # a job may read the current snapshot of a table while publishing the next one
    S.publish(S.read_published(spark, where, "t").withColumn("k", F.col("k") * 10), where, "t")
    assert bag(S.read_published(spark, where, "t")) == [(20, "b"), (30, "c")]


def test_replace_table_drops_earlier_content(spark, small_dir, where):
    m = load_model(spark, small_dir)
    S.publish(m.equipment.where(F.col("Status") == "Overdue"), where, "equipment")
    out = P.replace_table(m.equipment, where, "equipment")
    assert bag(out) == bag(m.equipment)
    again = P.replace_table(m.equipment, where, "equipment")
    assert bag(again) == bag(m.equipment)


def test_append_keeps_earlier_rows_and_repeats(spark, odd_dir, where):
    ins = load_model(spark, odd_dir).inspections
    cut = F.lit(dt.datetime(2026, 1, 1))
    S.append(ins.where(F.col("LoggedAt") < cut), f"{where}/ins")
    out = P.append_rows(ins.where(F.col("LoggedAt") >= cut), f"{where}/ins")
    assert out.exceptAll(ins).count() == 0 and ins.exceptAll(out).count() == 0


def test_report_views_read_the_tables_of_the_moment(spark, small_dir, where):
    m = load_model(spark, small_dir)
    for name in TABLES:
        m.table(name).write.parquet(f"{where}/{name}.parquet")
    P.register_report_views(spark, where)
    before = {r.TechnicianID: r.InspectionsCompleted for r in spark.table("vw_TechnicianPerformance").collect()}
    m.inspections.where("TechnicianID = 1").write.mode("append").parquet(f"{where}/inspections.parquet")
    after = {r.TechnicianID: r.InspectionsCompleted for r in spark.table("vw_TechnicianPerformance").collect()}
    assert after == before | {1: 2 * before[1]}


def test_refresh_status_is_idempotent(spark, small_dir, where):
    m = load_model(spark, small_dir)
    S.publish(m.equipment, where, "equipment")
    once = bag(P.refresh_equipment_status(spark, where))
    twice = bag(P.refresh_equipment_status(spark, where))
    assert once == twice
    assert once == bag(D.with_compliance_status(m.equipment).select(*m.equipment.columns))


def test_merge_inspections_twice_changes_nothing_more(spark, fixture_model, where):
    m = fixture_model
    S.publish(m.equipment, where, "equipment")
    first = {r.EquipmentID: r for r in P.merge_inspections_into_equipment(spark, where, m.inspections).collect()}
    second = {r.EquipmentID: r for r in P.merge_inspections_into_equipment(spark, where, m.inspections).collect()}
    assert first == second
    # item 101: stored last 2025-06-30 equals its latest inspection, due 2026-06-30, compliant
    assert first[101].NextDueDate == dt.date(2026, 6, 30) and first[101].Status == "Compliant"
    # item 102 has no inspections: unchanged
    assert first[102].LastInspectionDate is None and first[102].Status == "Overdue"


@pytest.fixture(scope="module")
def fixture_model(spark):
    return frames(spark, fixture_rows())


def test_validation_reasons_match_sql(spark, odd_dir):
    m = load_model(spark, odd_dir)
    assert_same(P.validate_inspections(m), P.VALIDATE_INSPECTIONS_SQL, odd_dir)


def test_quarantine_splits_every_row_once(spark, odd_dir, where):
    m = load_model(spark, odd_dir)
    out = P.quarantine_invalid_inspections(m, where)
    assert out.count() == m.inspections.count()
    clean = S.read_published(spark, where, "inspections_clean")
    held = S.read_published(spark, where, "inspections_quarantine")
    assert clean.count() + held.count() == m.inspections.count()
    assert held.where(F.col("Reason").isNull()).count() == 0
    reasons = {r.Reason for r in held.select("Reason").distinct().collect()}
    assert "repeated load" in reasons


def test_dashboard_refresh_counts(spark, small_dir, where):
    m = load_model(spark, small_dir)
    got = {r.DatasetName: r.RowCount for r in P.refresh_dashboard_datasets(m, where).collect()}
    assert got["days_overdue"] == m.equipment.count()
    assert got["compliance_kpis"] == 1
    assert len(got) == 8


def test_large_exports_are_cut_into_files_with_headers(spark, where):
    # made-up customer names with line breaks, for which a file cannot be split when read
    rows = [(i, f"two\nlines {i}", "Retail", "North", "Annual") for i in range(10)]
    df = spark.createDataFrame(rows, TABLES["customers"].struct).coalesce(1)
    C.write_csv(df, f"{where}/customers", rows_per_file=4)
    files = sorted(Path(f"{where}/customers").glob("part-*"))
    assert [f.read_text().count("CustomerName") for f in files] == [1, 1, 1]
    assert bag(C.read_csv_table(spark, f"{where}/customers", "customers")) == bag(df)
    C.write_csv(df, f"{where}/one", single_file=True, rows_per_file=4)
    assert len(list(Path(f"{where}/one").glob("part-*"))) == 1


def test_steps_leave_nothing_of_their_shuffles(spark, where):
    disk = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    shuffled = lambda: {f for f in disk.getAllFiles().mkString("\n").split("\n") if "shuffle_" in f}
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before, was = shuffled(), spark.conf.get(setting)
    back = S.write_step(spark.range(1000).repartition(5, "id"), f"{where}/step")
    assert shuffled() <= before and spark.conf.get(setting) == was
    assert bag(back) == [(i,) for i in sorted(range(1000), key=str)]

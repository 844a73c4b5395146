import os
import uuid

import pytest
from pyspark.sql import functions as F

from fieldcheck import load_model
from fieldcheck.streaming import feeds as S


@pytest.fixture()
def where(scratch):
    return os.path.join(scratch, "stream-" + uuid.uuid4().hex[:8])


def land(df, folder, months):
    """Write one file per LoggedAt month into ``folder``, oldest first."""
    for month in months:
        df.where(F.date_format("LoggedAt", "yyyy-MM") == month).coalesce(1).write.mode("append").parquet(folder)


def months_of(df):
    return [r[0] for r in df.select(F.date_format("LoggedAt", "yyyy-MM")).distinct().orderBy(1).collect()]


def bag(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple((x is None, str(x)) for x in r))


def test_intake_survives_restart_without_loss_or_copies(spark, odd_dir, where):
    ins = load_model(spark, odd_dir).inspections
    months = months_of(ins)
    half = len(months) // 2
    land(ins, f"{where}/feed", months[:half])
    S.run_inspection_intake(spark, f"{where}/feed", f"{where}/clean", f"{where}/ckpt", max_files_per_trigger=3)
    # the job stops; more files land; it is started again on the same checkpoint
    land(ins, f"{where}/feed", months[half:])
    S.run_inspection_intake(spark, f"{where}/feed", f"{where}/clean", f"{where}/ckpt", max_files_per_trigger=5)
    S.run_inspection_intake(spark, f"{where}/feed", f"{where}/clean", f"{where}/ckpt")
    got = S.read_clean_inspections(spark, f"{where}/clean")
    assert got.count() == got.select("InspectionID").distinct().count()
    assert bag(got) == bag(ins.distinct())


def test_daily_counts_equal_batch_counts_whatever_the_batches(spark, odd_dir, where):
    ins = load_model(spark, odd_dir).inspections
    months = months_of(ins)
    land(ins, f"{where}/feed", months[:5])
    S.run_daily_inspection_counts(spark, f"{where}/feed", where, f"{where}/ckpt", max_files_per_trigger=2)
    land(ins, f"{where}/feed", months[5:])
    S.run_daily_inspection_counts(spark, f"{where}/feed", where, f"{where}/ckpt", max_files_per_trigger=7)
    got = S.read_daily_inspection_counts(spark, where)
    expected = ins.groupBy("InspectionDate", "Result").agg(F.count_distinct("InspectionID").alias("Inspections"))
    assert bag(got) == bag(expected)


def test_incident_counts_split_late_reports(spark, odd_dir, where):
    inc = load_model(spark, odd_dir).incidents
    months = months_of(inc)
    land(inc, f"{where}/feed", months)
    S.run_incident_counts(spark, f"{where}/feed", where, f"{where}/late", f"{where}/ckpt", max_files_per_trigger=4)
    got = S.read_incident_counts(spark, where)
    deadline = F.date_add("IncidentDate", 30).cast("timestamp")
    ok = F.col("LoggedAt") < deadline
    expected = inc.groupBy(F.date_format("IncidentDate", "yyyy-MM").alias("IncidentMonth"), "Severity").agg(
        F.count_if(ok).alias("IncidentCount"), F.count_if(~ok).alias("LateCount")
    )
    assert bag(got) == bag(expected)
    late = spark.read.parquet(f"{where}/late")
    assert late.count() == inc.where(~ok).count() > 0


def test_intake_keeps_records_that_arrive_out_of_order(spark, odd_dir, where):
    ins = load_model(spark, odd_dir).inspections
    months = months_of(ins)
    # newest months land first, the oldest ones long after them
    land(ins, f"{where}/feed", list(reversed(months[len(months) // 2:])))
    S.run_inspection_intake(spark, f"{where}/feed", f"{where}/clean", f"{where}/ckpt", max_files_per_trigger=2)
    land(ins, f"{where}/feed", months[: len(months) // 2])
    S.run_inspection_intake(spark, f"{where}/feed", f"{where}/clean", f"{where}/ckpt", max_files_per_trigger=2)
    got = S.read_clean_inspections(spark, f"{where}/clean")
    assert bag(got) == bag(ins.distinct())

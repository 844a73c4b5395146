"""Jobs over a folder of tables: ``job(spark, path, **parameters)``.

``path`` is a folder holding the seven tables as ``<table>.parquet``. Each job
opens the tables it needs lazily and returns the result DataFrame. Jobs that store
what they compute also take a ``location``; without one they write to a new folder
under the session's ``spark.checkpoint.dir``. Parameters and results are those of
the function that a job is made of.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ..model import load_model
from ..operators import analysis, dashboard, graph, inspections, learning, measures, planning, quality
from ..operators import reliability, reports, timeliness, transforms
from ..sources.store import workspace
from . import integration, pipelines

Job = Callable[..., DataFrame]


def _job(operator: Callable, run: Callable, parameters: list[inspect.Parameter]) -> Job:
    """``run`` with the name and description of ``operator`` and the given parameters behind ``spark`` and ``path``."""
    run.__name__ = run.__qualname__ = operator.__name__
    run.__doc__ = operator.__doc__
    first = [inspect.Parameter(n, inspect.Parameter.POSITIONAL_OR_KEYWORD) for n in ("spark", "path")]
    run.__signature__ = inspect.Signature(first + parameters)
    return run


def _over_tables(operator: Callable, *tables: str) -> Job:
    """``operator`` applied to the model of a folder, or to single ``tables`` of it."""

    def run(spark: SparkSession, path: str, *args, **parameters) -> DataFrame:
        m = load_model(spark, path)
        return operator(*([m.table(t) for t in tables] or [m]), *args, **parameters)

    return _job(operator, run, list(inspect.signature(operator).parameters.values())[len(tables) or 1 :])


def _storing(operator: Callable) -> Job:
    """``operator``, which stores its results, applied to the model of a folder."""

    def run(spark: SparkSession, path: str, location: str | None = None, *args, **parameters) -> DataFrame:
        place = location or workspace(spark, operator.__name__.replace("_", "-"))
        return operator(load_model(spark, path), place, *args, **parameters)

    given = list(inspect.signature(operator).parameters.values())[1:]
    return _job(operator, run, [given[0].replace(default=None), *given[1:]])


# Reports and top lists
compliance_by_region = _over_tables(reports.compliance_by_region)
overdue_equipment = _over_tables(reports.overdue_equipment)
technician_performance = _over_tables(reports.technician_performance)
incident_trends = _over_tables(reports.incident_trends)
customer_risk_score = _over_tables(reports.customer_risk_score)
training_summary = _over_tables(reports.training_summary)
top_overdue_equipment = _over_tables(reports.top_overdue_equipment)
top_technicians = _over_tables(reports.top_technicians)
top_risk_customers = _over_tables(reports.top_risk_customers)

# Quality checks and audits
check_orphaned_equipment = _over_tables(quality.check_orphaned_equipment)
check_missing_names = _over_tables(quality.check_missing_names)
check_duplicate_inspections = _over_tables(quality.check_duplicate_inspections)
check_illogical_due_dates = _over_tables(quality.check_illogical_due_dates)
check_invalid_technicians = _over_tables(quality.check_invalid_technicians)
quality_suite = _over_tables(quality.quality_suite)
audit_primary_keys = _over_tables(quality.audit_primary_keys)
audit_foreign_keys = _over_tables(quality.audit_foreign_keys)
audit_required_columns = _over_tables(quality.audit_required_columns)
audit_text_lengths = _over_tables(quality.audit_text_lengths)
table_row_counts = _over_tables(quality.table_row_counts)

# Measures and dashboard datasets
compliance_rate = _over_tables(measures.compliance_rate)
overdue_count = _over_tables(measures.overdue_count)
avg_deficiencies = _over_tables(measures.avg_deficiencies)
incident_rate_per_100_sites = _over_tables(measures.incident_rate_per_100_sites)
risk_score_measure = _over_tables(measures.risk_score_measure)
evaluate_measures = _over_tables(measures.measures_by_region)
compliance_kpis = _over_tables(dashboard.compliance_kpis)
status_by_region = _over_tables(dashboard.status_by_region)
technician_workload = _over_tables(dashboard.technician_workload)
technician_inspections = _over_tables(dashboard.technician_inspections)
incidents_by_month_severity = _over_tables(dashboard.incidents_by_month_severity)
incidents_by_severity = _over_tables(dashboard.incidents_by_severity)
top_risk_accounts = _over_tables(dashboard.top_risk_accounts)

# Derived columns and row edits
next_due_date = _over_tables(transforms.next_due_date, "equipment")
compliance_status = _over_tables(transforms.compliance_status, "equipment")
days_overdue = _over_tables(transforms.days_overdue, "equipment")
site_label = _over_tables(transforms.site_label, "sites", "customers")
assign_ids = _over_tables(transforms.number_incidents, "incidents")
move_equipment_site = _over_tables(transforms.move_equipment_site, "equipment")
clone_inspection = _over_tables(transforms.clone_inspection, "inspections")

# Analyses
namesake_customers = _over_tables(analysis.namesake_customers)
incidents_at_overdue_sites = _over_tables(analysis.incidents_at_overdue_sites)
training_coverage_gaps = _over_tables(analysis.training_coverage_gaps)
stale_status_equipment = _over_tables(analysis.stale_status_equipment)
technician_territory_components = _over_tables(graph.technician_territory_components)
days_overdue_quantiles = _over_tables(analysis.days_overdue_quantiles)
approx_distinct_inspected_equipment = _over_tables(inspections.approx_distinct_inspected_equipment)
technician_work_sessions = _over_tables(inspections.technician_work_sessions)
sample_inspections_for_audit = _over_tables(inspections.sample_inspections_for_audit)
predict_inspection_failure = _over_tables(learning.predict_inspection_failure)
forecast_monthly_incidents = _over_tables(learning.forecast_monthly_incidents)
group_incident_causes = _over_tables(learning.group_incident_causes)
deficiency_outlier_technicians = _over_tables(analysis.deficiency_outlier_technicians)
dedupe_inspections = _over_tables(inspections.dedupe_inspections)
latest_inspection_per_equipment = _over_tables(inspections.latest_inspection_per_equipment)
equipment_inspection_history = _over_tables(inspections.equipment_inspection_history)
inspection_intervals = _over_tables(inspections.inspection_intervals)
repeat_failures = _over_tables(inspections.repeat_failures)
upcoming_due_schedule = _over_tables(analysis.upcoming_due_schedule)
site_compliance_summary = _over_tables(analysis.site_compliance_summary)
customer_scorecard = _over_tables(analysis.customer_scorecard)
compliance_rollup = _over_tables(analysis.compliance_rollup)
failure_rate_by_equipment_type = _over_tables(analysis.failure_rate_by_equipment_type)
technician_monthly_activity = _over_tables(inspections.technician_monthly_activity)
incident_rolling_quarter = _over_tables(analysis.incident_rolling_quarter)
top_risk_customers_per_region = _over_tables(analysis.top_risk_customers_per_region)
overdue_aging_buckets = _over_tables(analysis.overdue_aging_buckets)
technician_region_mix = _over_tables(analysis.technician_region_mix)
repeat_incident_sites = _over_tables(analysis.repeat_incident_sites)
training_effect_on_incidents = _over_tables(analysis.training_effect_on_incidents)
overdue_trend = _over_tables(analysis.overdue_trend)
failures_before_incidents = _over_tables(reliability.failures_before_incidents)
failure_resolution_times = _over_tables(reliability.failure_resolution_times)
equipment_survival_curve = _over_tables(reliability.equipment_survival_curve)
technician_adjusted_failures = _over_tables(reliability.technician_adjusted_failures)
build_failure_features = _over_tables(reliability.build_failure_features)
deficiency_terms_by_equipment_type = _over_tables(reliability.deficiency_terms_by_equipment_type)
technician_on_time_rate = _over_tables(timeliness.technician_on_time_rate)
billable_site_visits = _over_tables(timeliness.billable_site_visits)
estimate_unreported_incidents = _over_tables(timeliness.estimate_unreported_incidents)
plan_overdue_visits = _over_tables(planning.plan_overdue_visits)
schedule_due_inspections = _over_tables(planning.schedule_due_inspections)
measures_across_groupings = _over_tables(measures.measures_across_groupings)

# Jobs that store their results
quarantine_invalid_inspections = _storing(pipelines.quarantine_invalid_inspections)
materialize_reports = _storing(pipelines.materialize_reports)
daily_reporting_run = _storing(pipelines.daily_reporting_run)
refresh_dashboard_datasets = _storing(pipelines.refresh_dashboard_datasets)
merge_duplicate_accounts = _storing(integration.merge_duplicate_accounts)
publish_consistent_tables = _storing(integration.publish_consistent_tables)
export_report_csv = _storing(pipelines.export_report_csv)
register_report_views = pipelines.register_report_views

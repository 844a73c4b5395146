import pytest

from fieldcheck import load_model
from fieldcheck.operators import dashboard as V
from fieldcheck.operators import measures as M
from fieldcheck.operators import quality as Q
from fieldcheck.operators import transforms as D

from sql_compare import assert_same

CASES = [
    ("check_orphaned_equipment", Q.check_orphaned_equipment, Q.CHECK_ORPHANED_EQUIPMENT_SQL),
    ("check_missing_names", Q.check_missing_names, Q.CHECK_MISSING_NAMES_SQL),
    ("check_duplicate_inspections", Q.check_duplicate_inspections, Q.CHECK_DUPLICATE_INSPECTIONS_SQL),
    ("check_illogical_due_dates", Q.check_illogical_due_dates, Q.CHECK_ILLOGICAL_DUE_DATES_SQL),
    ("check_invalid_technicians", Q.check_invalid_technicians, Q.CHECK_INVALID_TECHNICIANS_SQL),
    ("quality_suite", Q.quality_suite, Q.QUALITY_SUITE_SQL),
    ("audit_primary_keys", Q.audit_primary_keys, Q.AUDIT_PRIMARY_KEYS_SQL),
    ("audit_foreign_keys", Q.audit_foreign_keys, Q.AUDIT_FOREIGN_KEYS_SQL),
    ("audit_required_columns", Q.audit_required_columns, Q.AUDIT_REQUIRED_COLUMNS_SQL),
    ("audit_text_lengths", Q.audit_text_lengths, Q.AUDIT_TEXT_LENGTHS_SQL),
    ("table_row_counts", Q.table_row_counts, Q.TABLE_ROW_COUNTS_SQL),
    ("compliance_rate", M.compliance_rate, M.COMPLIANCE_RATE_SQL),
    ("overdue_count", M.overdue_count, M.OVERDUE_COUNT_SQL),
    ("avg_deficiencies", M.avg_deficiencies, M.AVG_DEFICIENCIES_SQL),
    ("incident_rate_per_100_sites", M.incident_rate_per_100_sites, M.INCIDENT_RATE_PER_100_SITES_SQL),
    ("risk_score_measure", M.risk_score_measure, M.RISK_SCORE_MEASURE_SQL),
    ("measures_across_groupings", M.measures_across_groupings, M.MEASURES_ACROSS_GROUPINGS_SQL),
    ("compliance_kpis", V.compliance_kpis, V.COMPLIANCE_KPIS_SQL),
    ("status_by_region", V.status_by_region, V.STATUS_BY_REGION_SQL),
    ("technician_workload", V.technician_workload, V.TECHNICIAN_WORKLOAD_SQL),
    ("technician_inspections", V.technician_inspections, V.TECHNICIAN_INSPECTIONS_SQL),
    ("incidents_by_month_severity", V.incidents_by_month_severity, V.INCIDENTS_BY_MONTH_SEVERITY_SQL),
    ("incidents_by_severity", V.incidents_by_severity, V.INCIDENTS_BY_SEVERITY_SQL),
    ("next_due_date", lambda m: D.next_due_date(m.equipment), D.NEXT_DUE_DATE_SQL),
    ("compliance_status", lambda m: D.compliance_status(m.equipment), D.COMPLIANCE_STATUS_SQL),
    ("days_overdue", lambda m: D.days_overdue(m.equipment), D.DAYS_OVERDUE_SQL),
    ("site_label", lambda m: D.site_label(m.sites, m.customers), D.SITE_LABEL_SQL),
    ("assign_ids", lambda m: D.assign_ids(m.incidents, ["IncidentDate", "LoggedAt", "IncidentID"]).select("IncidentID", "NewID"), D.ASSIGN_IDS_SQL),
    ("move_equipment_site", lambda m: D.move_equipment_site(m.equipment), D.MOVE_EQUIPMENT_SITE_SQL),
    ("clone_inspection", lambda m: D.clone_inspection(m.inspections), D.CLONE_INSPECTION_SQL),
]


@pytest.mark.parametrize("name,build,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_matches_sql(spark, request, which, name, build, sql):
    folder = request.getfixturevalue(which)
    assert_same(build(load_model(spark, folder)), sql, folder)

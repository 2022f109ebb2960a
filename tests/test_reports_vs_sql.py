"""Reports agree with their DuckDB statements on whole tables."""

import pytest

from compare import assert_same
from shiftledger.jobs import edits, ingest, lookups, quality, reports
from shiftledger.plans import duckdb_sql as Q

CASES = [(getattr(reports, n, None) or getattr(lookups, n, None) or getattr(quality, n, None)
          or getattr(edits, n, None) or getattr(ingest, n),
          getattr(Q, n.upper()))
         for n in ["calendar_gap_punches", "timesheet_summary_all", "agency_pool_usage", "punch_load_latency",
                   "hours_range_warnings", "punch_sequence_anomalies", "pay_code_usage", "affected_employee_days",
                   "orphan_punches", "punch_resend_conflicts", "department_name_cleanup",
                   "headcount_by_org_department", "early_attrition_by_hire_year", "tenure_distribution",
                   "duplicate_email_report", "hire_order_violations", "manager_reference_check",
                   "department_month_attendance", "employee_month_attendance", "schedule_adherence_by_employee",
                   "split_department_days", "department_name_mismatch", "overtime_top_departments",
                   "short_rest_violations", "longest_workday_streaks", "reconcile_ledger_counts",
                   "request_validation", "employee_presence", "quality_checks_staging",
                   "quality_checks_dim_employees", "quality_checks_fact_attendance", "quality_report",
                   "list_employees_pages", "list_employees_totals", "get_employee_lookups",
                   "list_timesheets_pages", "list_timesheets_totals", "timesheet_summaries",
                   "employee_timesheet_pages", "validate_changes", "edit_statuses", "soft_delete_employees",
                   "create_employees", "patch_employees", "apply_employee_edits", "employee_history",
                   "closed_month_adjustments", "roster_absences", "fact_attendance_fanout_reconcile",
                   "overtime_hours_by_department", "team_attendance_by_manager",
                   "double_clocked_periods", "hourly_staffing", "punch_row_accounting"]]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_sql(spark, odd_root, job, sql):
    assert_same(job(spark, odd_root), odd_root, sql)

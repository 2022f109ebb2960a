"""Reports over the built models and the raw feeds, as runnable jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shiftledger.jobs import models as M
from shiftledger.plans import accounting, adjustments, history, marts, payroll, presence, reconcile, roster, staging
from shiftledger.plans import reports as R
from shiftledger.sources.tables import PUNCH_FEED, SHIFT_ROSTER, read_table

# Punches loaded from this time on form the batch of affected_employee_days.
BATCH_FROM = "2026-07-01 00:00:00"


def department_name_mismatch(spark: SparkSession, root: str) -> DataFrame:
    """Fact department names that match no cleaned dimension department name."""
    dim = M.materialized(M.dim_employees(spark, root))
    fact = marts.build_fact_attendance(M.stg_timesheets(spark, root), dim.select("client_employee_id"))
    return R.department_name_mismatch(fact, dim)


def overtime_top_departments(spark: SparkSession, root: str) -> DataFrame:
    """Per month, the ten departments with the most overtime punches."""
    return R.overtime_top_departments(M.fact_attendance(spark, root))


def early_attrition_by_hire_year(spark: SparkSession, root: str) -> DataFrame:
    """Per recent-hire year: headcount, terminations, early attrition and its rate."""
    return R.early_attrition_by_hire_year(M.dim_employees(spark, root))


def headcount_by_org_department(spark: SparkSession, root: str) -> DataFrame:
    """Active headcount and weekly hours per organisation, department and type."""
    return R.headcount_by_org_department(M.stg_employees(spark, root))


def tenure_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Active and inactive employees per organisation and tenure band."""
    return R.tenure_distribution(M.dim_employees(spark, root))


def schedule_adherence_by_employee(spark: SparkSession, root: str) -> DataFrame:
    """Per employee: punches, late, early and overtime counts and rates."""
    return R.schedule_adherence_by_employee(M.fact_attendance(spark, root))


def agency_pool_usage(spark: SparkSession, root: str) -> DataFrame:
    """Daily use of the agency float-pool badge per department."""
    return R.agency_pool_usage(M.stg_timesheets(spark, root))


def punch_load_latency(spark: SparkSession, root: str) -> DataFrame:
    """Per load month: punches and how many arrived two or more days late."""
    return R.punch_load_latency(M.stg_timesheets(spark, root))


def split_department_days(spark: SparkSession, root: str) -> DataFrame:
    """Employee-days worked in two or more departments."""
    return R.split_department_days(M.fact_attendance(spark, root))


def longest_workday_streaks(spark: SparkSession, root: str) -> DataFrame:
    """Per employee, the longest run of consecutive days with a punch."""
    return R.longest_workday_streaks(M.stg_timesheets(spark, root))


def short_rest_violations(spark: SparkSession, root: str) -> DataFrame:
    """Punches starting less than eight hours after the previous one ended."""
    return R.short_rest_violations(M.stg_timesheets(spark, root))


def department_month_attendance(spark: SparkSession, root: str) -> DataFrame:
    """Monthly attendance per department."""
    return R.department_month_attendance(M.fact_attendance(spark, root))


def employee_month_attendance(spark: SparkSession, root: str) -> DataFrame:
    """Monthly attendance per employee."""
    return R.employee_month_attendance(M.fact_attendance(spark, root))


def raw_feed_profile(spark: SparkSession, root: str) -> DataFrame:
    """NULLs, blanks, padded values and sentinels per feed, file and column."""
    return R.raw_feed_profile(M.employee_feed(spark, root), M.punch_feed(spark, root))


def duplicate_email_report(spark: SparkSession, root: str) -> DataFrame:
    """Work emails shared by two or more employees."""
    return R.duplicate_email_report(M.dim_employees(spark, root))


def hire_order_violations(spark: SparkSession, root: str) -> DataFrame:
    """Employees hired after their most recent hire date."""
    return R.hire_order_violations(M.dim_employees(spark, root))


def manager_reference_check(spark: SparkSession, root: str) -> DataFrame:
    """Manager ids that name no employee."""
    return R.manager_reference_check(M.dim_employees(spark, root))


def hours_range_warnings(spark: SparkSession, root: str) -> DataFrame:
    """Staged punches with hours outside 0 to 24."""
    return R.hours_range_warnings(M.stg_timesheets(spark, root))


def punch_sequence_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Staged punches that end before they start or last over a day."""
    return R.punch_sequence_anomalies(M.stg_timesheets(spark, root))


def orphan_punches(spark: SparkSession, root: str) -> DataFrame:
    """Punch employee ids never seen in an employee extract."""
    return R.orphan_punches(M.punch_feed(spark, root), M.employee_ids(spark, root))


def punch_resend_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Punches sent more than once: copies, versions, files and the kept copy."""
    return R.punch_resend_conflicts(M.punch_feed(spark, root))


def pay_code_usage(spark: SparkSession, root: str) -> DataFrame:
    """Occurrences, punches and employees per pay code element."""
    return R.pay_code_usage(M.stg_timesheets(spark, root))


def department_name_cleanup(spark: SparkSession, root: str) -> DataFrame:
    """Raw department id and name pairs with their cleaned names."""
    return R.department_name_cleanup(M.employee_feed(spark, root))


def calendar_gap_punches(spark: SparkSession, root: str) -> DataFrame:
    """Staged punches dated outside the calendar, per month."""
    return R.calendar_gap_punches(M.stg_timesheets(spark, root))


def timesheet_summary_all(spark: SparkSession, root: str) -> DataFrame:
    """Every employee's staged punches summarised."""
    return R.timesheet_summary_all(M.stg_timesheets(spark, root))


def affected_employee_days(spark: SparkSession, root: str) -> DataFrame:
    """Employee-days touched by the punches loaded since mid-2026."""
    return R.affected_employee_days(M.stg_timesheets(spark, root), BATCH_FROM)


def approx_daily_headcount(spark: SparkSession, root: str) -> DataFrame:
    """Per day: punches and an approximate count of distinct employees."""
    return R.approx_daily_headcount(M.stg_timesheets(spark, root))


def approx_hours_percentiles(spark: SparkSession, root: str) -> DataFrame:
    """Per department: approximate median, 90th and 99th percentile of hours."""
    return R.approx_hours_percentiles(M.stg_timesheets(spark, root))


def punch_audit_sample(spark: SparkSession, root: str) -> DataFrame:
    """A repeatable one-percent sample of staged punches."""
    return R.punch_audit_sample(M.stg_timesheets(spark, root))


def manager_chain_depth(spark: SparkSession, root: str) -> DataFrame:
    """Each employee's reporting depth and top manager, with cycles flagged."""
    from shiftledger.plans import org
    return org.manager_chain_depth(M.dim_employees(spark, root))


def manager_span_of_control(spark: SparkSession, root: str) -> DataFrame:
    """Direct and total reports of every manager."""
    from shiftledger.plans import org
    return org.manager_span_of_control(M.dim_employees(spark, root))


def early_attrition_risk(spark: SparkSession, root: str) -> DataFrame:
    """Risk of leaving within 180 days of hire for each active employee."""
    from shiftledger.plans import attrition
    return attrition.early_attrition_risk(M.dim_employees(spark, root))


def department_hours_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Next month's worked hours per department."""
    from shiftledger.plans import forecast
    return forecast.department_hours_forecast(M.fact_attendance(spark, root))


# Rows loaded before this time made up the fact that the old refresh then worked on.
OLD_FACT_CUTOFF = "2026-07-01 00:00:00"


def employee_history(spark: SparkSession, root: str) -> DataFrame:
    """Each employee's organisation, department, job, manager and status with the time they held."""
    return history.employee_versions(M.employee_feed(spark, root))


def closed_month_adjustments(spark: SparkSession, root: str) -> DataFrame:
    """Employees and months whose punches or hours have changed since the month was closed."""
    return adjustments.closed_month_adjustments(M.punch_feed(spark, root), M.employee_ids(spark, root))


def roster_absences(spark: SparkSession, root: str) -> DataFrame:
    """Per employee and month: days rostered, worked, missed and worked unplanned, and the hours missed."""
    columns = ["client_employee_id", "shift_date", "scheduled_start", "scheduled_end"]
    punches = read_table(spark, root, PUNCH_FEED, ["client_employee_id", "punch_apply_date"])
    return roster.roster_absences(read_table(spark, root, SHIFT_ROSTER, columns), punches, M.employee_ids(spark, root))


def fact_attendance_fanout_reconcile(spark: SparkSession, root: str) -> DataFrame:
    """Daily attendance as the old refresh left it, with multiplied measures, beside the correct figures."""
    old = M.fact_attendance(spark, root, loaded_before=OLD_FACT_CUTOFF)
    dim_ids = M.stg_employees(spark, root).select("client_employee_id")
    punches = M.materialized(marts.eligible_punches(M.stg_timesheets(spark, root), dim_ids))
    return reconcile.beside_fanout(M.materialized(old), punches)


def _counted_punches(spark: SparkSession, root: str) -> DataFrame:
    return marts.eligible_punches(M.stg_timesheets(spark, root), M.stg_employees(spark, root).select("client_employee_id"))


def overtime_hours_by_department(spark: SparkSession, root: str) -> DataFrame:
    """Hours worked beyond the scheduled length per department and month."""
    return payroll.overtime_hours_by_department(_counted_punches(spark, root))


def team_attendance_by_manager(spark: SparkSession, root: str) -> DataFrame:
    """Monthly attendance per manager, by the manager at the time of each punch."""
    return payroll.team_attendance_by_manager(_counted_punches(spark, root), employee_history(spark, root))


def double_clocked_periods(spark: SparkSession, root: str) -> DataFrame:
    """Periods in which an employee was clocked in more than once, so that payroll pays them once."""
    return presence.double_clocked_periods(M.stg_timesheets(spark, root), staging.tasks_for(M.punch_feed(spark, root)))


def hourly_staffing(spark: SparkSession, root: str) -> DataFrame:
    """People at work per department and clock hour, at the peak and on average."""
    return presence.hourly_staffing(_counted_punches(spark, root), staging.tasks_for(M.punch_feed(spark, root)))


def punch_row_accounting(spark: SparkSession, root: str) -> DataFrame:
    """How many raw punch rows of each file reach daily attendance, and what became of the others."""
    return accounting.punch_row_accounting(M.punch_feed(spark, root), M.employee_ids(spark, root), M.stg_employees(spark, root))

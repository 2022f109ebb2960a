"""The warehouse's queries restated as DuckDB SQL, used to cross-check the Spark plans.

Each constant is one SELECT over the input tables registered as views under
their own names (employee_feed, punch_feed, ...).  Shared steps are written
once as common table expressions and composed into each statement.  The SQL is
written independently of the DataFrame code: different functions, the same
rules.
"""

from __future__ import annotations

import re

from shiftledger.schemas import EMPLOYEE_COLUMNS, PUNCH_COLUMNS


def _date_any(c: str) -> str:
    return (f"(CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN try_cast({c} AS DATE)"
            f" WHEN regexp_full_match({c}, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}') THEN try_strptime({c}, '%m/%d/%Y')::DATE"
            f" WHEN regexp_full_match({c}, '[0-9]{{8}}') THEN try_strptime({c}, '%Y%m%d')::DATE END)")


def _bool_word(c: str) -> str:
    return (f"(CASE WHEN lower({c}) IN ('1','t','true','y','yes','on') THEN true"
            f" WHEN lower({c}) IN ('0','f','false','n','no','off') THEN false END)")


def _int_text(c: str) -> str:
    return f"(CASE WHEN regexp_full_match({c}, '\\s*[+-]?[0-9]+\\s*') THEN try_cast(trim({c}) AS INTEGER) END)"


def _dec41(c: str) -> str:
    return f"try_cast(nullif({c}, '') AS DECIMAL(4,1))"


def _opt_bad(c: str, typed: str) -> str:
    return f"({c} IS NOT NULL AND {c} <> '' AND {typed} IS NULL)"


_EMP_CHECKS = [
    ("client_employee_id", "client_employee_id IS NULL"),
    ("job_start_date", f"{_date_any('job_start_date')} IS NULL"),
    ("dob", f"{_date_any('dob')} IS NULL"),
    ("hire_date", f"{_date_any('hire_date')} IS NULL"),
    ("recent_hire_date", f"{_date_any('recent_hire_date')} IS NULL"),
    ("term_date", _opt_bad("term_date", _date_any("term_date"))),
    ("years_of_experience", _opt_bad("years_of_experience", _dec41("years_of_experience"))),
    ("is_per_deim", _opt_bad("is_per_deim", _bool_word("is_per_deim"))),
    ("scheduled_weekly_hour", _opt_bad("scheduled_weekly_hour", _int_text("scheduled_weekly_hour"))),
    ("active_status", _opt_bad("active_status", _bool_word("active_status"))),
]

_EMP_REASONS = ("list_filter([" + ", ".join(f"CASE WHEN {cond} THEN '{name}' END" for name, cond in _EMP_CHECKS)
                + "], lambda x: x IS NOT NULL)")

_EMP_TYPED = {
    "job_start_date": _date_any("job_start_date"),
    "dob": _date_any("dob"),
    "hire_date": _date_any("hire_date"),
    "recent_hire_date": _date_any("recent_hire_date"),
    "anniversary_date": f"CAST({_date_any('recent_hire_date')} + INTERVAL 1 YEAR AS DATE)",
    "term_date": _date_any("term_date"),
    "years_of_experience": _dec41("years_of_experience"),
    "is_per_deim": _bool_word("is_per_deim"),
    "scheduled_weekly_hour": _int_text("scheduled_weekly_hour"),
    "active_status": _bool_word("active_status"),
    "department_name": (
        "CASE WHEN department_id IS NULL OR department_name IS NULL THEN NULL"
        " WHEN starts_with(lower(department_name), lower(department_id))"
        " AND regexp_matches(department_name[length(department_id) + 1:], '^\\s*-')"
        " THEN trim(regexp_replace(department_name[length(department_id) + 1:], '^\\s*-\\s*', ''))"
        " ELSE trim(department_name) END"),
}

_EMP_ORDER = ", ".join(f"{c} DESC NULLS LAST" for c in ["loaded_at", "source_file"] + EMPLOYEE_COLUMNS[1:])

# Staged employees: accepted rows typed, one per id by the load-order tie-break.
STG_EMPLOYEES_CTE = f"""
emp_checked AS (
  SELECT *, {_EMP_REASONS} AS reasons FROM employee_feed
),
emp_ranked AS (
  SELECT *, row_number() OVER (PARTITION BY client_employee_id ORDER BY {_EMP_ORDER}) AS rn
  FROM emp_checked WHERE len(reasons) = 0
),
stg_employees AS (
  SELECT {", ".join(f"{_EMP_TYPED.get(c, c)} AS {c}" for c in EMPLOYEE_COLUMNS)}, loaded_at, source_file
  FROM emp_ranked WHERE rn = 1
)"""

STG_EMPLOYEES_BUILD = f"WITH {STG_EMPLOYEES_CTE} SELECT * FROM stg_employees"

_EMP_FIRST_RAW = "CASE reasons[1] " + " ".join(f"WHEN '{n}' THEN {n}" for n, _ in _EMP_CHECKS) + " END"

STG_EMPLOYEES_REJECTS = f"""
WITH {STG_EMPLOYEES_CTE}
SELECT client_employee_id, source_file, loaded_at, reasons, {_EMP_FIRST_RAW} AS raw_value
FROM emp_checked WHERE len(reasons) > 0"""


# ---------------------------------------------------------------- timesheets

_TS_FULL = "([0-9]{4}-[0-9]{2}-[0-9]{2})[ t]([0-9]{2}:[0-9]{2}:[0-9]{2})(\\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?"


def _ts_value(c: str) -> str:
    text = (f"regexp_extract({c}, '^{_TS_FULL}$', 1) || ' ' || regexp_extract({c}, '^{_TS_FULL}$', 2)"
            f" || left(regexp_extract({c}, '^{_TS_FULL}$', 3), 7)")
    return (f"(CASE WHEN regexp_full_match({c}, '{_TS_FULL}') AND substr(regexp_extract({c}, '^{_TS_FULL}$', 2), 1, 2) <= '23'"
            f" THEN try_cast({text} AS TIMESTAMP) END)")


def _ts_bad(c: str) -> str:
    return (f"(regexp_matches({c}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}[ t][0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')"
            f" AND {_ts_value(c)} IS NULL)")


_HOURS_OK = "regexp_full_match(hours_worked, '[0-9]+(\\.[0-9]+)?')"
_DATE_OK = "regexp_full_match(punch_apply_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')"

_PUNCH_CHECKS = [
    ("hours_worked", f"({_HOURS_OK} AND try_cast(hours_worked AS DECIMAL(5,2)) IS NULL)"),
    ("punch_apply_date", f"({_DATE_OK} AND try_cast(punch_apply_date AS DATE) IS NULL)"),
    ("punch_in_datetime", _ts_bad("punch_in_datetime")),
    ("punch_out_datetime", _ts_bad("punch_out_datetime")),
    ("scheduled_start_datetime", _ts_bad("scheduled_start_datetime")),
    ("scheduled_end_datetime", _ts_bad("scheduled_end_datetime")),
]
_PUNCH_REASONS = ("list_filter([" + ", ".join(f"CASE WHEN coalesce({cond}, false) THEN '{n}' END"
                                              for n, cond in _PUNCH_CHECKS) + "], lambda x: x IS NOT NULL)")


def _split(c: str) -> str:
    return f"string_split(regexp_replace({c}, '\\s*\\|\\s*', '|', 'g'), '|')"


_PUNCH_TYPED = {
    "department_id": "nullif(department_id, '')",
    "department_name": "nullif(department_name, '')",
    "home_department_id": "nullif(home_department_id, '')",
    "home_department_name": "nullif(home_department_name, '')",
    "pay_code": f"CASE WHEN pay_code IS NULL OR pay_code = '' THEN NULL ELSE {_split('pay_code')} END",
    "punch_in_comment": ("CASE WHEN punch_in_comment IS NULL OR punch_in_comment = '[NULL]' THEN NULL"
                         f" WHEN punch_in_comment = '' THEN []::VARCHAR[] ELSE {_split('punch_in_comment')} END"),
    "punch_out_comment": ("CASE WHEN punch_out_comment IS NULL OR punch_out_comment = '[NULL]' THEN NULL"
                          f" WHEN punch_out_comment = '' THEN []::VARCHAR[] ELSE {_split('punch_out_comment')} END"),
    "hours_worked": f"CASE WHEN {_HOURS_OK} THEN try_cast(hours_worked AS DECIMAL(5,2)) END",
    "punch_apply_date": f"CASE WHEN {_DATE_OK} THEN try_cast(punch_apply_date AS DATE) END",
    "punch_in_datetime": _ts_value("punch_in_datetime"),
    "punch_out_datetime": _ts_value("punch_out_datetime"),
    "scheduled_start_datetime": _ts_value("scheduled_start_datetime"),
    "scheduled_end_datetime": _ts_value("scheduled_end_datetime"),
}
_PUNCH_NONKEY = [c for c in PUNCH_COLUMNS
                 if c not in ("client_employee_id", "punch_apply_date", "punch_in_datetime")]
_PUNCH_ORDER = ", ".join(f"{c} DESC NULLS LAST" for c in
                         ["loaded_at", "source_file"] + [f"raw_{c}" for c in _PUNCH_NONKEY])

# Staged punches: known employees, blanks dropped, rejects removed, typed, deduplicated.
STG_TIMESHEETS_CTE = f"""
punch_screened AS (
  SELECT p.*, {_PUNCH_REASONS} AS reasons
  FROM punch_feed p
  WHERE p.client_employee_id IN (SELECT client_employee_id FROM employee_feed)
    AND coalesce(p.punch_in_datetime, '') <> '' AND coalesce(p.punch_out_datetime, '') <> ''
    AND coalesce(p.punch_apply_date, '') <> ''
),
punch_typed AS (
  SELECT {", ".join(f"{_PUNCH_TYPED.get(c, c)} AS {c}" for c in PUNCH_COLUMNS)}, loaded_at, source_file,
         {", ".join(f"{c} AS raw_{c}" for c in _PUNCH_NONKEY)}
  FROM punch_screened WHERE len(reasons) = 0
),
punch_ranked AS (
  SELECT *, row_number() OVER (PARTITION BY client_employee_id, punch_apply_date, punch_in_datetime
                               ORDER BY {_PUNCH_ORDER}) AS rn
  FROM punch_typed
  WHERE punch_apply_date IS NOT NULL AND punch_in_datetime IS NOT NULL AND punch_out_datetime IS NOT NULL
),
stg_timesheets AS (
  SELECT {", ".join(PUNCH_COLUMNS)}, loaded_at, source_file FROM punch_ranked WHERE rn = 1
)"""

STG_TIMESHEETS_BUILD = f"WITH {STG_TIMESHEETS_CTE} SELECT * FROM stg_timesheets"

_PUNCH_FIRST_RAW = "CASE reasons[1] " + " ".join(f"WHEN '{n}' THEN {n}" for n, _ in _PUNCH_CHECKS) + " END"

STG_TIMESHEETS_REJECTS = f"""
WITH {STG_TIMESHEETS_CTE}
SELECT client_employee_id, punch_apply_date, punch_in_datetime, source_file, loaded_at, reasons,
       {_PUNCH_FIRST_RAW} AS raw_value
FROM punch_screened WHERE len(reasons) > 0"""


# ---------------------------------------------------------------- marts

# The employee dimension with tenure counted to 2026-12-31.
DIM_EMPLOYEES_CTE = STG_EMPLOYEES_CTE + """,
dim_employees AS (
  SELECT client_employee_id,
         concat_ws(' ', first_name, middle_name, last_name) AS fullname,
         work_email, dob, years_of_experience, job_code, job_title, organization_name, department_name,
         manager_employee_id, job_start_date, hire_date, recent_hire_date, anniversary_date,
         scheduled_weekly_hour, term_date,
         CAST(trunc(datediff('day', recent_hire_date, coalesce(term_date, DATE '2026-12-31')) / 365.0) AS INTEGER) AS tenure,
         active_status AS is_active,
         CASE WHEN hire_date = recent_hire_date THEN false ELSE true END AS is_rehired,
         coalesce(datediff('day', recent_hire_date, term_date) < 180, false) AS is_early_attrition,
         loaded_at, source_file
  FROM stg_employees
)"""

DIM_EMPLOYEES_BUILD = f"WITH {DIM_EMPLOYEES_CTE} SELECT * FROM dim_employees"

_US = "epoch_us"
# Daily attendance over punches of dimension employees on calendar days.
FACT_ATTENDANCE_CTE = DIM_EMPLOYEES_CTE + "," + STG_TIMESHEETS_CTE + f""",
fact_attendance AS (
  SELECT s.client_employee_id,
         CAST(strftime(s.punch_apply_date, '%Y%m%d') AS INTEGER) AS date_key,
         s.department_name,
         max(s.home_department_name) AS home_department_name,
         count(*) AS total_punches,
         CAST(sum(s.hours_worked) AS DECIMAL(15,2)) AS total_hours_worked,
         min(s.punch_in_datetime) AS first_punch_in,
         max(s.punch_out_datetime) AS last_punch_out,
         count(*) FILTER (WHERE {_US}(s.punch_in_datetime) > {_US}(s.scheduled_start_datetime) + 300000000) AS late_arrival_count,
         count(*) FILTER (WHERE {_US}(s.punch_out_datetime) < {_US}(s.scheduled_end_datetime) - 300000000) AS early_departure_count,
         count(*) FILTER (WHERE {_US}(s.punch_out_datetime) - {_US}(s.punch_in_datetime)
                                > {_US}(s.scheduled_end_datetime) - {_US}(s.scheduled_start_datetime) + 300000000) AS overtime_count,
         max(s.loaded_at) AS loaded_at,
         max(s.source_file) AS source_file
  FROM stg_timesheets s
  WHERE s.client_employee_id IN (SELECT client_employee_id FROM dim_employees)
    AND s.punch_apply_date BETWEEN DATE '2025-01-01' AND DATE '2026-12-31'
  GROUP BY 1, 2, 3
)"""

FACT_ATTENDANCE_BUILD = f"WITH {FACT_ATTENDANCE_CTE} SELECT * FROM fact_attendance"


# ---------------------------------------------------------------- reports

def _with(*ctes: str) -> str:
    return "WITH " + ",".join(ctes)


_STG = _with(STG_TIMESHEETS_CTE)
_DIM = _with(DIM_EMPLOYEES_CTE)
_FACT = _with(FACT_ATTENDANCE_CTE)
_FACT_MONTH = "make_date(date_key // 10000, (date_key // 100) % 100, 1)"
_US_DIFF = "(epoch_us(punch_out_datetime) - epoch_us(punch_in_datetime))"

CALENDAR_GAP_PUNCHES = f"""{_STG}
SELECT CAST(date_trunc('month', punch_apply_date) AS DATE) AS apply_month, count(*) AS punches,
       count(DISTINCT client_employee_id) AS employees, CAST(sum(hours_worked) AS DECIMAL(25,2)) AS hours
FROM stg_timesheets
WHERE punch_apply_date < DATE '2025-01-01' OR punch_apply_date > DATE '2026-12-31'
GROUP BY 1"""

TIMESHEET_SUMMARY_ALL = f"""{_STG}
SELECT client_employee_id, count(*) AS total_records,
       CAST(coalesce(sum(hours_worked), 0) AS DECIMAL(15,2)) AS total_hours_worked,
       min(punch_apply_date) AS first_punch_date, max(punch_apply_date) AS last_punch_date,
       count(DISTINCT department_name) AS unique_departments
FROM stg_timesheets GROUP BY 1"""

AGENCY_POOL_USAGE = f"""{_STG}
SELECT punch_apply_date, department_name, count(*) AS punches, CAST(sum(hours_worked) AS DECIMAL(25,2)) AS hours,
       min(punch_in_datetime) AS first_in, max(punch_out_datetime) AS last_out
FROM stg_timesheets WHERE client_employee_id = '000000' GROUP BY 1, 2"""

PUNCH_LOAD_LATENCY = f"""{_STG}
SELECT CAST(date_trunc('month', CAST(loaded_at AS DATE)) AS DATE) AS load_month, count(*) AS punches,
       count(*) FILTER (WHERE CAST(loaded_at AS DATE) - punch_apply_date >= 2) AS late_punches,
       CAST(max(CAST(loaded_at AS DATE) - punch_apply_date) AS INTEGER) AS max_lag_days,
       avg(CAST(loaded_at AS DATE) - punch_apply_date) AS mean_lag_days
FROM stg_timesheets GROUP BY 1"""

HOURS_RANGE_WARNINGS = f"""{_STG}
SELECT client_employee_id, punch_apply_date, punch_in_datetime, hours_worked,
       {_US_DIFF} / 3600000000.0 AS elapsed_hours, source_file
FROM stg_timesheets WHERE hours_worked < 0 OR hours_worked > 24"""

PUNCH_SEQUENCE_ANOMALIES = f"""{_STG}
SELECT client_employee_id, punch_apply_date, punch_in_datetime, punch_out_datetime,
       CASE WHEN {_US_DIFF} <= 0 THEN 'ends_before_start' ELSE 'over_24h' END AS kind,
       CAST(trunc({_US_DIFF} / 60000000.0) AS BIGINT) AS elapsed_minutes
FROM stg_timesheets WHERE {_US_DIFF} <= 0 OR {_US_DIFF} > 86400000000"""

PAY_CODE_USAGE = f"""{_STG},
codes AS (SELECT client_employee_id, punch_apply_date, punch_in_datetime, unnest(pay_code) AS pay_code
          FROM stg_timesheets WHERE pay_code IS NOT NULL)
SELECT pay_code, count(*) AS occurrences,
       count(DISTINCT (client_employee_id, punch_apply_date, punch_in_datetime)) AS punches,
       count(DISTINCT client_employee_id) AS employees
FROM codes GROUP BY 1"""

AFFECTED_EMPLOYEE_DAYS = f"""{_STG}
SELECT client_employee_id, CAST(strftime(punch_apply_date, '%Y%m%d') AS INTEGER) AS date_key,
       count(*) AS new_punches,
       coalesce(list_sort(list_distinct(list(department_name) FILTER (WHERE department_name IS NOT NULL))),
                []::VARCHAR[]) AS departments
FROM stg_timesheets
WHERE loaded_at >= TIMESTAMP '2026-07-01 00:00:00'
  AND punch_apply_date BETWEEN DATE '2025-01-01' AND DATE '2026-12-31'
GROUP BY 1, 2"""

ORPHAN_PUNCHES = """
SELECT client_employee_id, count(*) AS punch_rows, min(loaded_at) AS first_loaded_at,
       max(loaded_at) AS last_loaded_at, count(DISTINCT source_file) AS files
FROM punch_feed
WHERE client_employee_id IS NOT NULL
  AND client_employee_id NOT IN (SELECT client_employee_id FROM employee_feed WHERE client_employee_id IS NOT NULL)
GROUP BY 1"""

_OTHER_RAW = ", ".join(c for c in PUNCH_COLUMNS if c not in ("client_employee_id", "punch_apply_date",
                                                             "punch_in_datetime"))
PUNCH_RESEND_CONFLICTS = f"""
SELECT client_employee_id, punch_apply_date, punch_in_datetime, count(*) AS copies,
       count(DISTINCT ({_OTHER_RAW})) AS versions, count(DISTINCT source_file) AS files,
       arg_max(source_file, (loaded_at, source_file)) AS kept_source_file
FROM punch_feed GROUP BY 1, 2, 3 HAVING count(*) >= 2"""

DEPARTMENT_NAME_CLEANUP = f"""
SELECT department_id, department_name, {_EMP_TYPED['department_name']} AS clean_name, count(*) AS rows
FROM employee_feed GROUP BY 1, 2"""

HEADCOUNT_BY_ORG_DEPARTMENT = f"""{_with(STG_EMPLOYEES_CTE)}
SELECT organization_name, department_name, fte_status, count(*) AS headcount,
       CAST(sum(scheduled_weekly_hour) AS BIGINT) AS weekly_hours,
       count(*) FILTER (WHERE scheduled_weekly_hour IS NULL) AS missing_hours
FROM stg_employees WHERE active_status GROUP BY 1, 2, 3"""

EARLY_ATTRITION_BY_HIRE_YEAR = f"""{_DIM}
SELECT CAST(year(recent_hire_date) AS INTEGER) AS hire_year, count(*) AS employees, count(term_date) AS terminated,
       count(*) FILTER (WHERE is_early_attrition) AS early_attrition,
       CASE WHEN count(term_date) > 0 THEN (count(*) FILTER (WHERE is_early_attrition)) / count(term_date) END
         AS early_rate
FROM dim_employees GROUP BY 1"""

TENURE_DISTRIBUTION = f"""{_DIM}
SELECT organization_name,
       CASE WHEN tenure < 0 THEN '<0' WHEN tenure = 0 THEN '0' WHEN tenure <= 2 THEN '1-2'
            WHEN tenure <= 5 THEN '3-5' WHEN tenure <= 10 THEN '6-10' WHEN tenure <= 20 THEN '11-20'
            WHEN tenure IS NOT NULL THEN '21+' END AS band,
       count(*) FILTER (WHERE is_active) AS active,
       count(*) FILTER (WHERE is_active IS NOT TRUE) AS inactive
FROM dim_employees GROUP BY 1, 2"""

DUPLICATE_EMAIL_REPORT = f"""{_DIM}
SELECT work_email, count(*) AS employees, list_sort(list(client_employee_id)) AS employee_ids
FROM dim_employees WHERE work_email IS NOT NULL GROUP BY 1 HAVING count(*) >= 2"""

HIRE_ORDER_VIOLATIONS = f"""{_DIM}
SELECT client_employee_id, hire_date, recent_hire_date,
       CAST(datediff('day', recent_hire_date, hire_date) AS INTEGER) AS days_apart, source_file
FROM dim_employees WHERE hire_date > recent_hire_date"""

MANAGER_REFERENCE_CHECK = f"""{_DIM}
SELECT manager_employee_id, count(*) AS reports FROM dim_employees
WHERE manager_employee_id IS NOT NULL
  AND manager_employee_id NOT IN (SELECT client_employee_id FROM dim_employees)
GROUP BY 1"""

DEPARTMENT_MONTH_ATTENDANCE = f"""{_FACT}
SELECT department_name, {_FACT_MONTH} AS month, count(*) AS employee_days,
       count(DISTINCT client_employee_id) AS employees, sum(total_punches) AS punches,
       CAST(sum(total_hours_worked) AS DECIMAL(25,2)) AS hours, sum(late_arrival_count) AS late,
       sum(early_departure_count) AS early, sum(overtime_count) AS overtime,
       sum(late_arrival_count) / sum(total_punches) AS late_rate
FROM fact_attendance GROUP BY 1, 2"""

EMPLOYEE_MONTH_ATTENDANCE = f"""{_FACT}
SELECT client_employee_id, {_FACT_MONTH} AS month, count(DISTINCT date_key) AS days_worked,
       count(DISTINCT department_name) AS departments, sum(total_punches) AS punches,
       CAST(sum(total_hours_worked) AS DECIMAL(25,2)) AS hours, sum(late_arrival_count) AS late,
       sum(early_departure_count) AS early, sum(overtime_count) AS overtime
FROM fact_attendance GROUP BY 1, 2"""

SCHEDULE_ADHERENCE_BY_EMPLOYEE = f"""{_FACT}
SELECT client_employee_id, count(DISTINCT date_key) AS days, sum(total_punches) AS punches,
       sum(late_arrival_count) AS late, sum(early_departure_count) AS early, sum(overtime_count) AS overtime,
       sum(late_arrival_count) / sum(total_punches) AS late_rate,
       sum(early_departure_count) / sum(total_punches) AS early_rate,
       sum(overtime_count) / sum(total_punches) AS overtime_rate
FROM fact_attendance GROUP BY 1"""

SPLIT_DEPARTMENT_DAYS = f"""{_FACT}
SELECT client_employee_id, date_key,
       list_sort(list(department_name) FILTER (WHERE department_name IS NOT NULL)) AS departments,
       sum(total_punches) AS punches, CAST(sum(total_hours_worked) AS DECIMAL(25,2)) AS hours
FROM fact_attendance GROUP BY 1, 2 HAVING count(department_name) >= 2"""

DEPARTMENT_NAME_MISMATCH = f"""{_FACT}
SELECT department_name, count(*) AS fact_rows, sum(total_punches) AS punches
FROM fact_attendance
WHERE department_name IS NOT NULL
  AND department_name NOT IN (SELECT department_name FROM dim_employees WHERE department_name IS NOT NULL)
GROUP BY 1"""

OVERTIME_TOP_DEPARTMENTS = f"""{_FACT},
per_dept AS (
  SELECT {_FACT_MONTH} AS month, department_name, sum(overtime_count) AS overtime, sum(total_punches) AS punches
  FROM fact_attendance WHERE department_name IS NOT NULL GROUP BY 1, 2
),
ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY month ORDER BY overtime DESC, department_name) AS INTEGER) AS rank
  FROM per_dept
)
SELECT month, rank, department_name, overtime, punches FROM ranked WHERE rank <= 10"""

SHORT_REST_VIOLATIONS = f"""{_STG},
ordered AS (
  SELECT client_employee_id, punch_apply_date, punch_in_datetime,
         lag(punch_out_datetime) OVER (PARTITION BY client_employee_id
                                       ORDER BY punch_in_datetime, punch_apply_date) AS previous_punch_out
  FROM stg_timesheets
)
SELECT client_employee_id, punch_apply_date, punch_in_datetime, previous_punch_out,
       CAST(trunc((epoch_us(punch_in_datetime) - epoch_us(previous_punch_out)) / 60000000.0) AS BIGINT) AS rest_minutes
FROM ordered
WHERE previous_punch_out IS NOT NULL
  AND epoch_us(punch_in_datetime) - epoch_us(previous_punch_out) < 28800000000"""

LONGEST_WORKDAY_STREAKS = f"""{_STG},
days AS (SELECT DISTINCT client_employee_id, punch_apply_date AS d FROM stg_timesheets),
islands AS (
  SELECT client_employee_id, d,
         d - CAST(row_number() OVER (PARTITION BY client_employee_id ORDER BY d) AS INTEGER) AS grp
  FROM days
),
runs AS (
  SELECT client_employee_id, min(d) AS streak_start, max(d) AS streak_end, CAST(count(*) AS INTEGER) AS streak_days
  FROM islands GROUP BY client_employee_id, grp
),
best AS (
  SELECT *, row_number() OVER (PARTITION BY client_employee_id ORDER BY streak_days DESC, streak_start) AS r
  FROM runs
)
SELECT b.client_employee_id, b.streak_days, b.streak_start, b.streak_end, w.worked_days
FROM best b JOIN (SELECT client_employee_id, count(*) AS worked_days FROM days GROUP BY 1) w
  ON b.client_employee_id = w.client_employee_id
WHERE b.r = 1"""

RECONCILE_LEDGER_COUNTS = """
WITH e AS (SELECT source_file, count(*) AS n FROM employee_feed GROUP BY 1),
     p AS (SELECT source_file, count(*) AS n FROM punch_feed GROUP BY 1),
     names AS (SELECT file_name FROM load_ledger UNION SELECT source_file FROM e UNION SELECT source_file FROM p),
     j AS (
       SELECT n.file_name, l.table_name AS ledger_table, l.record_count,
              coalesce(l.table_name, CASE WHEN e.n IS NOT NULL THEN 'bronze.employees' ELSE 'bronze.timesheets' END)
                AS table_name, e.n AS en, p.n AS pn
       FROM names n LEFT JOIN load_ledger l ON l.file_name = n.file_name
       LEFT JOIN e ON e.source_file = n.file_name LEFT JOIN p ON p.source_file = n.file_name
     )
SELECT file_name, table_name,
       CAST(coalesce(CASE WHEN table_name = 'bronze.employees' THEN en
                          WHEN table_name = 'bronze.timesheets' THEN pn END, 0) AS BIGINT) AS feed_rows,
       record_count AS ledger_count,
       CASE WHEN ledger_table IS NULL THEN 'no_ledger_row'
            WHEN record_count IS NULL THEN 'count_unknown'
            WHEN coalesce(CASE WHEN table_name = 'bronze.employees' THEN en
                               WHEN table_name = 'bronze.timesheets' THEN pn END, 0) = record_count THEN 'ok'
            WHEN coalesce(CASE WHEN table_name = 'bronze.employees' THEN en
                               WHEN table_name = 'bronze.timesheets' THEN pn END, 0) = 0 THEN 'no_rows'
            ELSE 'count_mismatch' END AS status
FROM j"""

REQUEST_VALIDATION = """
SELECT request_id, request_kind, len(reasons) = 0 AS valid, reasons FROM (
  SELECT request_id, request_kind, list_filter([
    CASE WHEN request_kind IN ('list_employees', 'list_timesheets', 'employee_timesheets')
              AND coalesce(page, 1) < 1 THEN 'page' END,
    CASE WHEN request_kind IN ('list_employees', 'list_timesheets', 'employee_timesheets')
              AND (coalesce(page_size, 50) < 1 OR coalesce(page_size, 50) > 100) THEN 'page_size' END,
    CASE WHEN request_kind IN ('get_employee', 'employee_timesheets', 'timesheet_summary')
              AND coalesce(employee_id, '') = '' THEN 'employee_id' END], lambda x: x IS NOT NULL) AS reasons
  FROM lookup_requests)"""

EMPLOYEE_PRESENCE = f"""{_with(DIM_EMPLOYEES_CTE, STG_TIMESHEETS_CTE)}
SELECT employee_id,
       employee_id IN (SELECT client_employee_id FROM dim_employees) AS in_dimension,
       employee_id IN (SELECT client_employee_id FROM stg_timesheets) AS has_punches,
       count(*) AS requests
FROM lookup_requests WHERE employee_id IS NOT NULL GROUP BY 1"""


# ---------------------------------------------------------------- data tests

def _count_rule(rule: str, table: str, failing: str) -> str:
    return f"SELECT '{rule}' AS rule, count(*) FILTER (WHERE {failing}) AS failures FROM {table}"


def _unique_rule(rule: str, table: str, cols: str, non_null: str | None = None) -> str:
    where = f"WHERE {non_null} IS NOT NULL" if non_null else ""
    return (f"SELECT '{rule}' AS rule, (SELECT count(*) FROM (SELECT {cols} FROM {table} {where} "
            f"GROUP BY {cols} HAVING count(*) > 1)) AS failures")


def _graded(union: str, status: str) -> str:
    return f"SELECT rule, CAST(failures AS BIGINT) AS failures, {status} AS status FROM ({union})"


_STAGING_RULES = " UNION ALL ".join([
    _count_rule("stg_timesheets.client_employee_id.not_null", "stg_timesheets", "client_employee_id IS NULL"),
    _count_rule("stg_timesheets.punch_apply_date.not_null", "stg_timesheets", "punch_apply_date IS NULL"),
    _count_rule("stg_timesheets.hours_worked.not_null", "stg_timesheets", "hours_worked IS NULL"),
    _count_rule("stg_timesheets.hours_worked.range_0_24", "stg_timesheets", "hours_worked < 0 OR hours_worked > 24"),
    _unique_rule("stg_employees.client_employee_id.unique", "stg_employees", "client_employee_id",
                 "client_employee_id"),
    _count_rule("stg_employees.client_employee_id.not_null", "stg_employees", "client_employee_id IS NULL"),
])
_STAGING_GRADED = _graded(_STAGING_RULES, "CASE WHEN failures = 0 THEN 'pass' "
                                          "WHEN rule = 'stg_timesheets.hours_worked.range_0_24' THEN 'warn' "
                                          "ELSE 'error' END")
QUALITY_CHECKS_STAGING = f"{_with(STG_TIMESHEETS_CTE, STG_EMPLOYEES_CTE)} {_STAGING_GRADED}"

_DIM_RULES = " UNION ALL ".join(
    [_count_rule(f"{c}.not_null", "dim_employees", f"{c} IS NULL")
     for c in ["client_employee_id", "hire_date", "recent_hire_date", "tenure", "is_active", "is_rehired",
               "is_early_attrition", "loaded_at"]]
    + [_count_rule("years_of_experience.non_negative", "dim_employees", "NOT (years_of_experience >= 0)"),
       _count_rule("scheduled_weekly_hour.range_0_168", "dim_employees",
                   "NOT (scheduled_weekly_hour BETWEEN 0 AND 168)"),
       _count_rule("tenure.non_negative", "dim_employees", "NOT (tenure >= 0)"),
       _count_rule("hire_date.not_after_recent_hire", "dim_employees", "NOT (hire_date <= recent_hire_date)"),
       _count_rule("term_date.not_before_recent_hire", "dim_employees", "NOT (term_date >= recent_hire_date)"),
       _unique_rule("client_employee_id.unique", "dim_employees", "client_employee_id", "client_employee_id"),
       _unique_rule("work_email.unique", "dim_employees", "work_email", "work_email")]
    + [f"SELECT '{c}.accepted_values' AS rule, count(DISTINCT {c}) FILTER (WHERE {c} NOT IN (true, false)) "
       f"AS failures FROM dim_employees" for c in ["is_active", "is_rehired", "is_early_attrition"]])
_DIM_GRADED = _graded(_DIM_RULES, "CASE WHEN failures = 0 THEN 'pass' "
                                  "WHEN rule = 'hire_date.not_after_recent_hire' AND failures <= 10 THEN 'warn' "
                                  "ELSE 'error' END")
QUALITY_CHECKS_DIM_EMPLOYEES = f"{_DIM} {_DIM_GRADED}"

_COUNTS = ["late_arrival_count", "early_departure_count", "overtime_count"]
_CALENDAR_KEYS = ("SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_key "
                  "FROM range(DATE '2025-01-01', DATE '2027-01-01', INTERVAL 1 DAY) t(d)")
_FACT_RULES = " UNION ALL ".join(
    [_count_rule(f"{c}.not_null", "fact_attendance", f"{c} IS NULL")
     for c in ["client_employee_id", "date_key", "total_punches", "total_hours_worked", "first_punch_in",
               "last_punch_out"] + _COUNTS + ["loaded_at"]]
    + [_count_rule("client_employee_id.relationship", "fact_attendance",
                   "client_employee_id IS NOT NULL AND client_employee_id NOT IN "
                   "(SELECT client_employee_id FROM dim_employees)"),
       _count_rule("date_key.relationship", "fact_attendance",
                   f"date_key IS NOT NULL AND date_key NOT IN ({_CALENDAR_KEYS})"),
       _unique_rule("grain.unique", "fact_attendance", "client_employee_id, date_key, department_name"),
       _count_rule("total_punches.positive", "fact_attendance", "NOT (total_punches > 0)"),
       _count_rule("total_hours_worked.non_negative", "fact_attendance", "NOT (total_hours_worked >= 0)")]
    + [_count_rule(f"{c}.non_negative", "fact_attendance", f"NOT ({c} >= 0)") for c in _COUNTS]
    + [_count_rule("punch_order.valid", "fact_attendance", "NOT (first_punch_in <= last_punch_out)")]
    + [_count_rule(f"{c}.within_punches", "fact_attendance", f"NOT ({c} <= total_punches)") for c in _COUNTS])
_FACT_GRADED = _graded(_FACT_RULES, "CASE WHEN failures = 0 THEN 'pass' ELSE 'error' END")
QUALITY_CHECKS_FACT_ATTENDANCE = f"{_FACT} {_FACT_GRADED}"

QUALITY_REPORT = f"""{_with(FACT_ATTENDANCE_CTE)}
SELECT 'staging' AS model, * FROM ({_STAGING_GRADED})
UNION ALL SELECT 'dim_employees' AS model, * FROM ({_DIM_GRADED})
UNION ALL SELECT 'fact_attendance' AS model, * FROM ({_FACT_GRADED})"""


# ---------------------------------------------------------------- lookups

_VALID_REQUESTS = f"""
valid_requests AS (
  SELECT q.*, coalesce(q.page, 1) AS pg, coalesce(q.page_size, 50) AS sz
  FROM lookup_requests q JOIN ({REQUEST_VALIDATION}) v ON v.request_id = q.request_id
  WHERE v.valid
)"""


def _contains(value: str, term: str) -> str:
    return f"coalesce({value} ILIKE '%' || {term} || '%' ESCAPE '\\', false)"


_EMP_MATCH = f"""
emp_matches AS (
  SELECT q.request_id, q.pg, q.sz, e.client_employee_id, e.fullname, e.department_name, e.is_active
  FROM valid_requests q JOIN dim_employees e
    ON (nullif(q.department, '') IS NULL OR {_contains('e.department_name', 'q.department')})
   AND (q.is_active IS NULL OR coalesce(e.is_active = q.is_active, false))
   AND (nullif(q.search, '') IS NULL OR {_contains('e.fullname', 'q.search')}
        OR {_contains('e.work_email', 'q.search')} OR {_contains('e.client_employee_id', 'q.search')}
        OR {_contains('e.job_title', 'q.search')})
  WHERE q.request_kind = 'list_employees'
)"""

LIST_EMPLOYEES_PAGES = f"""{_with(DIM_EMPLOYEES_CTE, _VALID_REQUESTS, _EMP_MATCH)},
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY client_employee_id) AS position FROM emp_matches
)
SELECT request_id, position, client_employee_id, fullname, department_name, is_active FROM ranked
WHERE position > (pg - 1) * sz AND position <= pg * sz"""

LIST_EMPLOYEES_TOTALS = f"""{_with(DIM_EMPLOYEES_CTE, _VALID_REQUESTS, _EMP_MATCH)}
SELECT q.request_id, count(m.request_id) AS total,
       CAST(ceil(count(m.request_id) / q.sz) AS BIGINT) AS pages
FROM valid_requests q LEFT JOIN emp_matches m ON m.request_id = q.request_id
WHERE q.request_kind = 'list_employees' GROUP BY q.request_id, q.sz"""

GET_EMPLOYEE_LOOKUPS = f"""{_DIM}
SELECT q.request_id, e.client_employee_id IS NOT NULL AS found, e.client_employee_id, e.fullname, e.work_email,
       e.department_name, e.hire_date, e.term_date, e.tenure, e.is_active
FROM lookup_requests q LEFT JOIN dim_employees e ON e.client_employee_id = nullif(q.employee_id, '')
WHERE q.request_kind = 'get_employee'"""

_TS_MATCH = f"""
ts_matches AS (
  SELECT q.request_id, q.pg, q.sz, s.client_employee_id, s.punch_apply_date, s.punch_in_datetime,
         s.punch_out_datetime, s.department_name, s.hours_worked
  FROM valid_requests q JOIN stg_timesheets s
    ON (nullif(q.employee_id, '') IS NULL OR s.client_employee_id = q.employee_id)
   AND (q.start_date IS NULL OR s.punch_apply_date >= q.start_date)
   AND (q.end_date IS NULL OR s.punch_apply_date <= q.end_date)
   AND (q.department IS NULL OR {_contains('s.department_name', 'q.department')})
  WHERE q.request_kind = 'list_timesheets'
)"""

LIST_TIMESHEETS_PAGES = f"""{_with(STG_TIMESHEETS_CTE, _VALID_REQUESTS, _TS_MATCH)},
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY request_id
                               ORDER BY punch_apply_date DESC, punch_in_datetime DESC, client_employee_id) AS position
  FROM ts_matches
)
SELECT request_id, position, client_employee_id, punch_apply_date, punch_in_datetime, punch_out_datetime,
       department_name, hours_worked
FROM ranked WHERE position > (pg - 1) * sz AND position <= pg * sz"""

LIST_TIMESHEETS_TOTALS = f"""{_with(STG_TIMESHEETS_CTE, _VALID_REQUESTS, _TS_MATCH)}
SELECT q.request_id, count(m.request_id) AS total
FROM valid_requests q LEFT JOIN ts_matches m ON m.request_id = q.request_id
WHERE q.request_kind = 'list_timesheets' GROUP BY q.request_id"""

TIMESHEET_SUMMARIES = f"""{_with(STG_TIMESHEETS_CTE, _VALID_REQUESTS)},
hits AS (
  SELECT q.request_id, s.* FROM valid_requests q JOIN stg_timesheets s
    ON s.client_employee_id = q.employee_id
   AND (q.start_date IS NULL OR s.punch_apply_date >= q.start_date)
   AND (q.end_date IS NULL OR s.punch_apply_date <= q.end_date)
  WHERE q.request_kind = 'timesheet_summary'
),
agg AS (
  SELECT request_id, count(*) AS total_records,
         CAST(coalesce(sum(hours_worked), 0) AS DECIMAL(15,2)) AS total_hours_worked,
         min(punch_apply_date) AS first_punch_date, max(punch_apply_date) AS last_punch_date,
         count(DISTINCT department_name) AS unique_departments
  FROM hits GROUP BY 1
)
SELECT q.request_id, a.request_id IS NOT NULL AS found, a.total_records, a.total_hours_worked,
       a.first_punch_date, a.last_punch_date, a.unique_departments
FROM valid_requests q LEFT JOIN agg a ON a.request_id = q.request_id
WHERE q.request_kind = 'timesheet_summary'"""

EMPLOYEE_TIMESHEET_PAGES = f"""{_with(STG_TIMESHEETS_CTE, _VALID_REQUESTS)},
reqs AS (SELECT * FROM valid_requests WHERE request_kind = 'employee_timesheets'),
hits AS (
  SELECT q.request_id, q.pg, q.sz, s.punch_apply_date, s.punch_in_datetime, s.punch_out_datetime,
         s.department_name, s.hours_worked,
         row_number() OVER (PARTITION BY q.request_id ORDER BY s.punch_apply_date DESC, s.punch_in_datetime DESC)
           AS position
  FROM reqs q JOIN stg_timesheets s
    ON s.client_employee_id = q.employee_id
   AND (q.start_date IS NULL OR s.punch_apply_date >= q.start_date)
   AND (q.end_date IS NULL OR s.punch_apply_date <= q.end_date)
)
SELECT request_id, true AS found, position, punch_apply_date, punch_in_datetime, punch_out_datetime,
       department_name, hours_worked
FROM hits WHERE position > (pg - 1) * sz AND position <= pg * sz
UNION ALL
SELECT request_id, false, NULL, NULL, NULL, NULL, NULL, NULL FROM reqs
WHERE employee_id NOT IN (SELECT client_employee_id FROM stg_timesheets)"""


# ---------------------------------------------------------------- edits

def _supplied(field: str) -> str:
    return (f"(CASE WHEN change_kind = 'patch' THEN coalesce(list_contains(set_fields, '{field}'), false) "
            f"ELSE {field} IS NOT NULL END)")


_EMAIL_OK = "regexp_full_match(work_email, '[^@\\s]+@[^@\\s.]+(\\.[^@\\s.]+)+')"
VALIDATE_CHANGES = f"""
SELECT change_id, change_kind, len(reasons) = 0 AS valid, reasons FROM (
  SELECT change_id, change_kind, list_filter([
    CASE WHEN coalesce(client_employee_id, '') = ''
              OR (change_kind = 'create' AND length(client_employee_id) > 50) THEN 'client_employee_id' END,
    CASE WHEN change_kind = 'create' AND (fullname IS NULL OR length(fullname) NOT BETWEEN 1 AND 200) THEN 'fullname'
         WHEN change_kind = 'patch' AND {_supplied('fullname')} AND fullname IS NOT NULL
              AND length(fullname) NOT BETWEEN 1 AND 200 THEN 'fullname' END,
    CASE WHEN change_kind = 'create' AND hire_date IS NULL THEN 'hire_date' END,
    CASE WHEN change_kind <> 'delete' AND {_supplied('work_email')} AND work_email IS NOT NULL
              AND NOT {_EMAIL_OK} THEN 'work_email' END,
    CASE WHEN change_kind <> 'delete' AND {_supplied('years_of_experience')}
              AND years_of_experience NOT BETWEEN 0 AND 99 THEN 'years_of_experience' END,
    CASE WHEN change_kind <> 'delete' AND {_supplied('scheduled_weekly_hour')}
              AND scheduled_weekly_hour NOT BETWEEN 0 AND 168 THEN 'scheduled_weekly_hour' END
  ], lambda x: x IS NOT NULL) AS reasons
  FROM employee_edits)"""

_STATUSES_CTE = f"""
checked AS (SELECT e.*, v.valid FROM employee_edits e JOIN ({VALIDATE_CHANGES}) v ON v.change_id = e.change_id),
firsts AS (
  SELECT client_employee_id, arg_min(change_id, (changed_at, change_id)) AS first_id
  FROM checked WHERE valid GROUP BY 1
),
statuses AS (
  SELECT c.change_id, c.client_employee_id, c.change_kind,
         CASE WHEN NOT c.valid THEN 'invalid'
              WHEN c.change_id <> f.first_id THEN 'duplicate'
              WHEN c.change_kind = 'create' THEN
                CASE WHEN c.client_employee_id IN (SELECT client_employee_id FROM dim_employees)
                     THEN 'duplicate' ELSE 'applied' END
              ELSE CASE WHEN c.client_employee_id IN (SELECT client_employee_id FROM dim_employees)
                        THEN 'applied' ELSE 'not_found' END END AS status
  FROM checked c LEFT JOIN firsts f ON f.client_employee_id = c.client_employee_id
)"""

EDIT_STATUSES = f"{_with(DIM_EMPLOYEES_CTE, _STATUSES_CTE)} SELECT * FROM statuses"

_SOFT_DELETE_BODY = """
SELECT d.client_employee_id,
       coalesce(d.term_date, CAST(e.changed_at AS DATE)) AS term_date,
       CASE WHEN d.term_date IS NULL AND d.recent_hire_date IS NOT NULL
            THEN CAST(floor(datediff('day', d.recent_hire_date, CAST(e.changed_at AS DATE)) / 365.0) AS INTEGER)
            ELSE d.tenure END AS tenure,
       false AS is_active,
       CASE WHEN d.term_date IS NULL AND d.recent_hire_date IS NOT NULL
            THEN datediff('day', d.recent_hire_date, CAST(e.changed_at AS DATE)) < 180
            ELSE d.is_early_attrition END AS is_early_attrition,
       e.changed_at AS loaded_at, d.source_file
FROM statuses s JOIN employee_edits e ON e.change_id = s.change_id
JOIN dim_employees d ON d.client_employee_id = e.client_employee_id
WHERE s.status = 'applied' AND s.change_kind = 'delete'"""

SOFT_DELETE_EMPLOYEES = f"{_with(DIM_EMPLOYEES_CTE, _STATUSES_CTE)} {_SOFT_DELETE_BODY}"

_CREATE_BODY = """
SELECT e.client_employee_id, e.fullname, e.work_email, e.dob, e.years_of_experience, e.job_code, e.job_title,
       e.organization_name, e.department_name, e.manager_employee_id, e.job_start_date, e.hire_date,
       coalesce(e.recent_hire_date, e.hire_date) AS recent_hire_date, e.anniversary_date,
       e.scheduled_weekly_hour, CAST(NULL AS DATE) AS term_date,
       CAST(floor(datediff('day', coalesce(e.recent_hire_date, e.hire_date), CAST(e.changed_at AS DATE)) / 365.0)
            AS INTEGER) AS tenure,
       true AS is_active, e.hire_date IS DISTINCT FROM coalesce(e.recent_hire_date, e.hire_date) AS is_rehired,
       false AS is_early_attrition, e.changed_at AS loaded_at, 'api' AS source_file
FROM statuses s JOIN employee_edits e ON e.change_id = s.change_id
WHERE s.status = 'applied' AND s.change_kind = 'create'"""

CREATE_EMPLOYEES = f"{_with(DIM_EMPLOYEES_CTE, _STATUSES_CTE)} {_CREATE_BODY}"


def _set(field: str) -> str:
    return f"coalesce(list_contains(set_fields, '{field}'), false)"


_PATCHED_CTE = f"""
patch_rows AS (
  SELECT e.* FROM statuses s JOIN employee_edits e ON e.change_id = s.change_id
  WHERE s.status = 'applied' AND s.change_kind = 'patch'
),
replaced AS (
  SELECT d.client_employee_id, p.set_fields, p.changed_at, d.tenure AS old_tenure, d.is_rehired AS old_rehired,
         d.is_early_attrition AS old_early, d.source_file,
         {", ".join(f"CASE WHEN {_set(c)} THEN p.{c} ELSE d.{c} END AS {c}" for c in
                    ["fullname", "work_email", "job_title", "department_name", "hire_date", "recent_hire_date",
                     "term_date", "is_active"])}
  FROM patch_rows p JOIN dim_employees d ON d.client_employee_id = p.client_employee_id
),
patched AS (
  SELECT client_employee_id, fullname, work_email, job_title, department_name, hire_date, recent_hire_date, term_date,
         CASE WHEN ({_set('term_date')} OR {_set('recent_hire_date')})
                   AND coalesce(recent_hire_date, hire_date) IS NOT NULL
              THEN CAST(floor(datediff('day', coalesce(recent_hire_date, hire_date),
                                       coalesce(term_date, CAST(changed_at AS DATE))) / 365.0) AS INTEGER)
              ELSE old_tenure END AS tenure,
         is_active,
         CASE WHEN {_set('hire_date')} OR {_set('recent_hire_date')}
              THEN CASE WHEN recent_hire_date IS NULL THEN false
                        ELSE hire_date IS DISTINCT FROM recent_hire_date END
              ELSE old_rehired END AS is_rehired,
         CASE WHEN ({_set('term_date')} OR {_set('recent_hire_date')})
                   AND coalesce(recent_hire_date, hire_date) IS NOT NULL
              THEN coalesce(datediff('day', coalesce(recent_hire_date, hire_date), term_date) < 180, false)
              ELSE old_early END AS is_early_attrition,
         changed_at AS loaded_at, source_file
  FROM replaced
)"""

PATCH_EMPLOYEES = f"{_with(DIM_EMPLOYEES_CTE, _STATUSES_CTE, _PATCHED_CTE)} SELECT * FROM patched"

_APPLY_COLS = ("client_employee_id, fullname, work_email, department_name, hire_date, recent_hire_date, term_date, "
               "tenure, is_active, is_rehired, is_early_attrition, loaded_at, source_file")

APPLY_EMPLOYEE_EDITS = f"""{_with(DIM_EMPLOYEES_CTE, _STATUSES_CTE, _PATCHED_CTE)},
deleted AS (
  SELECT d.client_employee_id, d.fullname, d.work_email, d.department_name, d.hire_date, d.recent_hire_date,
         x.term_date, x.tenure, x.is_active, d.is_rehired, x.is_early_attrition, x.loaded_at, d.source_file
  FROM ({_SOFT_DELETE_BODY}) x
  JOIN dim_employees d ON d.client_employee_id = x.client_employee_id
),
created AS ({_CREATE_BODY})
SELECT {_APPLY_COLS} FROM dim_employees
WHERE client_employee_id NOT IN (SELECT client_employee_id FROM patched)
  AND client_employee_id NOT IN (SELECT client_employee_id FROM deleted)
UNION ALL SELECT {_APPLY_COLS} FROM patched
UNION ALL SELECT {_APPLY_COLS} FROM deleted
UNION ALL SELECT {_APPLY_COLS} FROM created"""


# ---------------------------------------------------------------- history, payroll and roster

_TRACKED = ["organization_name", "department_name", "job_code", "manager_employee_id", "active_status", "term_date"]

EMPLOYEE_HISTORY_CTE = f"""
history_loads AS (
  SELECT client_employee_id, loaded_at, {", ".join(f"{_EMP_TYPED.get(c, c)} AS {c}" for c in _TRACKED)},
         row_number() OVER (PARTITION BY client_employee_id, loaded_at ORDER BY {_EMP_ORDER}) AS copy
  FROM emp_checked WHERE len(reasons) = 0
),
history_steps AS (
  SELECT *, row_number() OVER w = 1 OR {" OR ".join(f"{c} IS DISTINCT FROM lag({c}) OVER w" for c in _TRACKED)} AS opens
  FROM history_loads WHERE copy = 1 WINDOW w AS (PARTITION BY client_employee_id ORDER BY loaded_at)
),
employee_history AS (
  SELECT client_employee_id, loaded_at AS valid_from,
         lead(loaded_at) OVER (PARTITION BY client_employee_id ORDER BY loaded_at) AS valid_to, {", ".join(_TRACKED)}
  FROM history_steps WHERE opens
)"""

EMPLOYEE_HISTORY = f"""{_with(STG_EMPLOYEES_CTE, EMPLOYEE_HISTORY_CTE)}
SELECT *, valid_to IS NULL AS is_current FROM employee_history"""

_PUNCH_PICK = f"PARTITION BY client_employee_id, punch_apply_date, punch_in_datetime ORDER BY {_PUNCH_ORDER}"
_COMPLETE = "punch_apply_date IS NOT NULL AND punch_in_datetime IS NOT NULL AND punch_out_datetime IS NOT NULL"

CLOSED_MONTH_ADJUSTMENTS = f"""{_STG},
in_time AS (
  SELECT * FROM punch_typed WHERE {_COMPLETE}
    AND loaded_at < CAST(date_trunc('month', punch_apply_date) AS DATE) + INTERVAL 1 MONTH + INTERVAL 5 DAY
  QUALIFY row_number() OVER ({_PUNCH_PICK}) = 1
),
states AS (
  SELECT client_employee_id, punch_apply_date, hours_worked, 1 AS now FROM stg_timesheets
  UNION ALL SELECT client_employee_id, punch_apply_date, hours_worked, 0 FROM in_time
),
months AS (
  SELECT client_employee_id, CAST(date_trunc('month', punch_apply_date) AS DATE) AS month,
         count(*) FILTER (now = 0) AS closed_punches, count(*) FILTER (now = 1) AS current_punches,
         coalesce(sum(hours_worked) FILTER (now = 0), 0) AS closed_hours,
         coalesce(sum(hours_worked) FILTER (now = 1), 0) AS current_hours
  FROM states GROUP BY ALL
)
SELECT *, current_hours - closed_hours AS adjustment_hours FROM months
WHERE closed_punches <> current_punches OR closed_hours <> current_hours"""

ROSTER_ABSENCES = f"""
WITH punched AS (
  SELECT DISTINCT client_employee_id, try_cast(punch_apply_date AS DATE) AS day FROM punch_feed
  WHERE {_DATE_OK} AND try_cast(punch_apply_date AS DATE) IS NOT NULL
),
shifts AS (SELECT DISTINCT client_employee_id, shift_date AS day, scheduled_start, scheduled_end FROM shift_roster),
rostered AS (
  SELECT client_employee_id, day, sum(coalesce(epoch_us(scheduled_end) - epoch_us(scheduled_start), 0)) / 3.6e9 AS hours
  FROM shifts GROUP BY ALL
),
days AS (
  SELECT coalesce(r.client_employee_id, p.client_employee_id) AS client_employee_id, coalesce(r.day, p.day) AS day,
         r.day IS NOT NULL AS planned, p.day IS NOT NULL AS worked, r.hours
  FROM rostered r FULL JOIN punched p ON r.client_employee_id = p.client_employee_id AND r.day = p.day
)
SELECT client_employee_id, CAST(date_trunc('month', day) AS DATE) AS month, count(*) FILTER (planned) AS rostered_days,
       count(*) FILTER (planned AND worked) AS worked_days, count(*) FILTER (planned AND NOT worked) AS absent_days,
       count(*) FILTER (NOT planned) AS unplanned_days, coalesce(sum(hours) FILTER (planned AND NOT worked), 0) AS absent_hours
FROM days WHERE client_employee_id IN (SELECT client_employee_id FROM employee_feed) GROUP BY ALL"""

_STEPS = ["employee_feed", "punch_feed", "emp_checked", "emp_ranked", "stg_employees", "dim_employees", "punch_screened",
          "punch_typed", "punch_ranked", "stg_timesheets", "fact_attendance"]


def _earlier(ctes: str) -> str:
    """The same steps over the rows loaded before July 2026, named old_*."""
    for name in _STEPS:
        ctes = re.sub(rf"\b{name}\b", f"old_{name}", ctes)
    return ctes


_FANOUT = ["total_punches", "total_hours_worked", "late_arrival_count", "early_departure_count", "overtime_count"]
_OLD_NAMES = ["old_punches", "old_hours_worked", *(f"old_{c}" for c in _FANOUT[2:])]

FACT_ATTENDANCE_FANOUT_RECONCILE = f"""
WITH old_employee_feed AS (SELECT * FROM employee_feed WHERE loaded_at < TIMESTAMP '2026-07-01'),
old_punch_feed AS (SELECT * FROM punch_feed WHERE loaded_at < TIMESTAMP '2026-07-01'),
{_earlier(FACT_ATTENDANCE_CTE)},{FACT_ATTENDANCE_CTE},
built AS (
  SELECT client_employee_id, date_key, department_name,
         {", ".join(f"{c} * count(*) OVER (PARTITION BY client_employee_id, date_key) AS {c}" for c in _FANOUT)}
  FROM old_fact_attendance
),
new_departments AS (
  SELECT client_employee_id, CAST(strftime(punch_apply_date, '%Y%m%d') AS INTEGER) AS date_key,
         count(DISTINCT coalesce('=' || department_name, '')) AS n
  FROM stg_timesheets WHERE loaded_at > coalesce((SELECT max(loaded_at) FROM old_fact_attendance), TIMESTAMP '1900-01-01')
  GROUP BY ALL
),
redone AS (
  SELECT f.client_employee_id, f.date_key, f.department_name, {", ".join(f"{c} * n AS {c}" for c in _FANOUT)}
  FROM fact_attendance f JOIN new_departments USING (client_employee_id, date_key)
),
old_side AS (
  SELECT * FROM built b WHERE NOT EXISTS (SELECT 1 FROM redone r WHERE r.client_employee_id = b.client_employee_id
    AND r.date_key = b.date_key AND r.department_name = b.department_name)
  UNION ALL SELECT * FROM redone
),
old_sums AS (
  SELECT client_employee_id, date_key, department_name, count(*) AS old_rows,
         {", ".join(f"sum({c}) AS {old}" for c, old in zip(_FANOUT, _OLD_NAMES))}
  FROM old_side GROUP BY ALL
)
SELECT coalesce(o.client_employee_id, f.client_employee_id) AS client_employee_id, coalesce(o.date_key, f.date_key) AS date_key,
       coalesce(o.department_name, f.department_name) AS department_name, coalesce(old_rows, 0) AS old_rows,
       {", ".join([*_OLD_NAMES, *(f"f.{c}" for c in _FANOUT)])}
FROM old_sums o FULL JOIN fact_attendance f ON o.client_employee_id = f.client_employee_id AND o.date_key = f.date_key
  AND o.department_name IS NOT DISTINCT FROM f.department_name"""


# Punches that count in the fact, with what each is worked beyond its schedule in microseconds.
_COUNTED = f"""{_with(DIM_EMPLOYEES_CTE, STG_TIMESHEETS_CTE, EMPLOYEE_HISTORY_CTE)},
counted AS (
  SELECT *, CAST(date_trunc('month', punch_apply_date) AS DATE) AS month, {_US_DIFF}
         - (epoch_us(scheduled_end_datetime) - epoch_us(scheduled_start_datetime)) AS excess
  FROM stg_timesheets WHERE client_employee_id IN (SELECT client_employee_id FROM dim_employees)
    AND punch_apply_date BETWEEN DATE '2025-01-01' AND DATE '2026-12-31'
)"""

OVERTIME_HOURS_BY_DEPARTMENT = f"""{_COUNTED}
SELECT department_name, month, count(*) FILTER (excess > 300000000) AS overtime_punches,
       count(DISTINCT client_employee_id) FILTER (excess > 300000000) AS overtime_employees,
       coalesce(sum(excess) FILTER (excess > 300000000), 0) / 3.6e9 AS overtime_hours
FROM counted GROUP BY ALL"""

TEAM_ATTENDANCE_BY_MANAGER = f"""{_COUNTED},
managed AS (
  SELECT c.*, nullif(CASE WHEN h.client_employee_id IS NULL THEN f.manager_employee_id ELSE h.manager_employee_id END, '') AS manager_employee_id
  FROM counted c
  ASOF LEFT JOIN employee_history h ON c.client_employee_id = h.client_employee_id AND c.punch_in_datetime >= h.valid_from
  JOIN (SELECT DISTINCT ON (client_employee_id) * FROM employee_history ORDER BY client_employee_id, valid_from) f
    ON c.client_employee_id = f.client_employee_id
)
SELECT manager_employee_id, month, count(DISTINCT client_employee_id) AS employees, count(*) AS punches,
       sum(hours_worked) AS hours,
       count(*) FILTER (epoch_us(punch_in_datetime) > epoch_us(scheduled_start_datetime) + 300000000) AS late_arrivals,
       count(*) FILTER (epoch_us(punch_out_datetime) < epoch_us(scheduled_end_datetime) - 300000000) AS early_departures,
       count(*) FILTER (excess > 300000000) AS overtime_punches
FROM managed GROUP BY ALL"""


_WELL_TIMED = f"{_US_DIFF} > 0 AND {_US_DIFF} <= 86400000000"

# Time is cut at every punch-in and punch-out, and each piece counts the punches over it.
DOUBLE_CLOCKED_PERIODS = f"""{_STG},
own AS (
  SELECT client_employee_id, department_name, punch_in_datetime AS a, punch_out_datetime AS b
  FROM stg_timesheets WHERE client_employee_id <> '000000' AND {_WELL_TIMED}
),
cuts AS (SELECT client_employee_id, a AS t FROM own UNION SELECT client_employee_id, b FROM own),
pieces AS (SELECT client_employee_id, t, lead(t) OVER (PARTITION BY client_employee_id ORDER BY t) AS u FROM cuts),
doubled AS (
  SELECT client_employee_id, t, u, count(*) AS n FROM pieces JOIN own USING (client_employee_id)
  WHERE a <= t AND b >= u GROUP BY ALL HAVING count(*) >= 2
),
marked AS (
  SELECT *, CASE WHEN t = lag(u) OVER (PARTITION BY client_employee_id ORDER BY t) THEN 0 ELSE 1 END AS begins FROM doubled
),
numbered AS (SELECT *, sum(begins) OVER (PARTITION BY client_employee_id ORDER BY t) AS period FROM marked),
periods AS (
  SELECT client_employee_id, period, min(t) AS overlap_start, max(u) AS overlap_end,
         sum((n - 1) * (epoch_us(u) - epoch_us(t))) / 3.6e9 AS double_hours
  FROM numbered GROUP BY ALL
)
SELECT client_employee_id, overlap_start, overlap_end, count(*) AS punches,
       coalesce(list(DISTINCT department_name ORDER BY department_name) FILTER (department_name IS NOT NULL), []) AS departments,
       double_hours
FROM periods JOIN own USING (client_employee_id) WHERE a < overlap_end AND b > overlap_start
GROUP BY client_employee_id, overlap_start, overlap_end, double_hours"""

# As above per department, with distinct people, and with cuts at the full hours too.
HOURLY_STAFFING = f"""{_COUNTED},
present AS (
  SELECT coalesce('=' || department_name, '') AS department, punch_in_datetime AS a, punch_out_datetime AS b,
         CASE WHEN client_employee_id = '000000' THEN (client_employee_id, punch_apply_date, punch_in_datetime)
              ELSE (client_employee_id, NULL, NULL) END AS person
  FROM counted WHERE {_WELL_TIMED}
),
cuts AS (
  SELECT department, a AS t FROM present UNION SELECT department, b FROM present
  UNION SELECT department, unnest(generate_series(date_trunc('hour', a), b, INTERVAL 1 HOUR)) FROM present
),
pieces AS (SELECT department, t, lead(t) OVER (PARTITION BY department ORDER BY t) AS u FROM cuts),
at_work AS (
  SELECT department, t, u, count(DISTINCT person) AS n FROM pieces JOIN present USING (department)
  WHERE a <= t AND b >= u GROUP BY ALL
)
SELECT CASE WHEN department <> '' THEN department[2:] END AS department_name, date_trunc('hour', t) AS hour, max(n) AS peak,
       sum(n * (epoch_us(u) - epoch_us(t))) / 3.6e9 AS staff_hours
FROM at_work GROUP BY ALL"""

PUNCH_ROW_ACCOUNTING = f"""{_with(STG_EMPLOYEES_CTE, STG_TIMESHEETS_CTE)},
fates AS (
  SELECT source_file, 'unknown_employee' AS fate FROM punch_feed
  WHERE client_employee_id IS NULL OR client_employee_id NOT IN (SELECT client_employee_id FROM employee_feed WHERE client_employee_id IS NOT NULL)
  UNION ALL
  SELECT source_file, 'blank' FROM punch_feed WHERE client_employee_id IN (SELECT client_employee_id FROM employee_feed)
    AND (coalesce(punch_in_datetime, '') = '' OR coalesce(punch_out_datetime, '') = '' OR coalesce(punch_apply_date, '') = '')
  UNION ALL SELECT source_file, 'rejected' FROM punch_screened WHERE len(reasons) > 0
  UNION ALL
  SELECT source_file, 'unreadable' FROM punch_typed
  WHERE punch_apply_date IS NULL OR punch_in_datetime IS NULL OR punch_out_datetime IS NULL
  UNION ALL
  SELECT source_file, CASE
    WHEN rn > 1 THEN 'superseded'
    WHEN client_employee_id NOT IN (SELECT client_employee_id FROM stg_employees) THEN 'employee_rejected'
    WHEN punch_apply_date NOT BETWEEN DATE '2025-01-01' AND DATE '2026-12-31' THEN 'outside_calendar'
    ELSE 'counted' END
  FROM punch_ranked
)
SELECT source_file, fate, count(*) AS raw_rows FROM fates GROUP BY ALL"""

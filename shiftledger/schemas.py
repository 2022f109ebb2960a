"""Declared schemas of every table, one constant per table.

Raw (bronze) tables hold text exactly as extracted plus two lineage columns.
Staging and mart tables take their types from explicit casts in the models.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Employee extract columns, in extract order.
EMPLOYEE_COLUMNS = [
    "client_employee_id", "first_name", "middle_name", "last_name", "preferred_name",
    "job_code", "job_title", "job_start_date", "organization_id", "organization_name",
    "department_id", "department_name", "dob", "hire_date", "recent_hire_date",
    "anniversary_date", "term_date", "years_of_experience", "work_email", "address",
    "city", "state", "zip", "country", "manager_employee_id", "manager_employee_name",
    "fte_status", "is_per_deim", "cell_phone", "work_phone", "scheduled_weekly_hour",
    "active_status", "termination_reason", "clinical_level",
]

# Timesheet extract columns, in extract order.
PUNCH_COLUMNS = [
    "client_employee_id", "department_id", "department_name", "home_department_id",
    "home_department_name", "pay_code", "punch_in_comment", "punch_out_comment",
    "hours_worked", "punch_apply_date", "punch_in_datetime", "punch_out_datetime",
    "scheduled_start_datetime", "scheduled_end_datetime",
]

LINEAGE = [
    T.StructField("loaded_at", T.TimestampNTZType()),
    T.StructField("source_file", T.StringType()),
]


def _text(names: list[str]) -> list[T.StructField]:
    return [T.StructField(n, T.StringType()) for n in names]


BRONZE_EMPLOYEES = T.StructType(_text(EMPLOYEE_COLUMNS) + LINEAGE)
BRONZE_TIMESHEETS = T.StructType(_text(PUNCH_COLUMNS) + LINEAGE)

# Raw punches of employees who have not been seen yet, with the refresh that put them there.
WAITING_PUNCHES = T.StructType([*BRONZE_TIMESHEETS.fields, T.StructField("since", T.StringType())])

PROCESSED_FILES = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("table_name", T.StringType()),
    T.StructField("processed_at", T.TimestampNTZType()),
    T.StructField("record_count", T.IntegerType()),
])

_DATE = T.DateType()
_TS = T.TimestampNTZType()
_STR = T.StringType()
_BOOL = T.BooleanType()
_INT = T.IntegerType()
_LONG = T.LongType()
_STR_ARRAY = T.ArrayType(T.StringType())

# Typed employee columns that are not plain text.
EMPLOYEE_TYPED = {
    "job_start_date": _DATE, "dob": _DATE, "hire_date": _DATE, "recent_hire_date": _DATE,
    "anniversary_date": _DATE, "term_date": _DATE,
    "years_of_experience": T.DecimalType(4, 1),
    "is_per_deim": _BOOL, "scheduled_weekly_hour": _INT, "active_status": _BOOL,
}

STG_EMPLOYEES = T.StructType(
    [T.StructField(c, EMPLOYEE_TYPED.get(c, _STR)) for c in EMPLOYEE_COLUMNS] + LINEAGE)

PUNCH_TYPED = {
    "pay_code": _STR_ARRAY, "punch_in_comment": _STR_ARRAY, "punch_out_comment": _STR_ARRAY,
    "hours_worked": T.DecimalType(5, 2), "punch_apply_date": _DATE,
    "punch_in_datetime": _TS, "punch_out_datetime": _TS,
    "scheduled_start_datetime": _TS, "scheduled_end_datetime": _TS,
}

STG_TIMESHEETS = T.StructType(
    [T.StructField(c, PUNCH_TYPED.get(c, _STR)) for c in PUNCH_COLUMNS] + LINEAGE)

DIM_EMPLOYEES = T.StructType([
    T.StructField("client_employee_id", _STR),
    T.StructField("fullname", _STR),
    T.StructField("work_email", _STR),
    T.StructField("dob", _DATE),
    T.StructField("years_of_experience", T.DecimalType(4, 1)),
    T.StructField("job_code", _STR),
    T.StructField("job_title", _STR),
    T.StructField("organization_name", _STR),
    T.StructField("department_name", _STR),
    T.StructField("manager_employee_id", _STR),
    T.StructField("job_start_date", _DATE),
    T.StructField("hire_date", _DATE),
    T.StructField("recent_hire_date", _DATE),
    T.StructField("anniversary_date", _DATE),
    T.StructField("scheduled_weekly_hour", _INT),
    T.StructField("term_date", _DATE),
    T.StructField("tenure", _INT),
    T.StructField("is_active", _BOOL),
    T.StructField("is_rehired", _BOOL),
    T.StructField("is_early_attrition", _BOOL),
] + LINEAGE)

DIM_DATE = T.StructType([
    T.StructField("date_key", _INT),
    T.StructField("date_actual", _DATE),
    T.StructField("day_name", _STR),
    T.StructField("day_of_week", _INT),
    T.StructField("day_of_month", _INT),
    T.StructField("month_actual", _INT),
    T.StructField("month_name", _STR),
    T.StructField("quarter", _INT),
    T.StructField("year", _INT),
    T.StructField("is_weekend", _BOOL),
    T.StructField("is_holiday", _BOOL),
    T.StructField("is_last_day_of_month", _BOOL),
])

FACT_ATTENDANCE = T.StructType([
    T.StructField("client_employee_id", _STR),
    T.StructField("date_key", _INT),
    T.StructField("department_name", _STR),
    T.StructField("home_department_name", _STR),
    T.StructField("total_punches", _LONG),
    T.StructField("total_hours_worked", T.DecimalType(15, 2)),
    T.StructField("first_punch_in", _TS),
    T.StructField("last_punch_out", _TS),
    T.StructField("late_arrival_count", _LONG),
    T.StructField("early_departure_count", _LONG),
    T.StructField("overtime_count", _LONG),
] + LINEAGE)

# Table names as the warehouse knows them, and their declared schemas.
TABLES = {
    "bronze.processed_files": PROCESSED_FILES,
    "bronze.employees": BRONZE_EMPLOYEES,
    "bronze.timesheets": BRONZE_TIMESHEETS,
    "silver.stg_employees": STG_EMPLOYEES,
    "silver.stg_timesheets": STG_TIMESHEETS,
    "gold.dim_employees": DIM_EMPLOYEES,
    "gold.dim_date": DIM_DATE,
    "gold.fact_attendance": FACT_ATTENDANCE,
}

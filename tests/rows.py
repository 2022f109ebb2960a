"""Made-up raw rows for the tests: only the given fields differ from plain valid ones."""

from __future__ import annotations

import datetime as dt

from shiftledger.schemas import BRONZE_EMPLOYEES, BRONZE_TIMESHEETS


def _frame(spark, schema, plain, rows):
    filled = [plain | r for r in rows]
    return spark.createDataFrame([tuple(
        dt.datetime.fromisoformat(r["loaded_at"]) if c == "loaded_at" else r.get(c) for c in schema.fieldNames())
        for r in filled], schema)


def employees(spark, *rows):
    day = "2025-01-01"
    return _frame(spark, BRONZE_EMPLOYEES, {
        "client_employee_id": "000001", "job_start_date": day, "dob": "1990-01-01", "hire_date": day,
        "recent_hire_date": day, "active_status": "1", "department_id": "7", "department_name": "7-Ward",
        "loaded_at": "2025-02-01", "source_file": "employee_1.csv"}, rows)


def punch(day="2025-03-03", start="08:00:00", end="16:00:00", **fields):
    return {"punch_apply_date": day, "punch_in_datetime": f"{day} {start}", "punch_out_datetime": f"{day} {end}", **fields}


def punches(spark, *rows):
    return _frame(spark, BRONZE_TIMESHEETS, {
        "client_employee_id": "000001", "department_name": "Ward", "hours_worked": "8.00",
        "loaded_at": "2025-03-04", "source_file": "timesheet_1.csv", **punch()}, rows)

"""Payroll and staffing figures over the punches that count in daily attendance."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftledger.functions.wall_clock import MICROS_PER_HOUR, MICROS_PER_MINUTE, elapsed_micros
from shiftledger.plans.marts import GRACE_MINUTES


def _worked_beyond_schedule() -> object:
    """Microseconds between punches less those scheduled; NULL without both schedule times."""
    return elapsed_micros(F.col("punch_out_datetime"), F.col("punch_in_datetime")) \
        - elapsed_micros(F.col("scheduled_end_datetime"), F.col("scheduled_start_datetime"))


def overtime_hours_by_department(punches: DataFrame) -> DataFrame:
    """Overtime per department and month: punches over their schedule by more than the grace period, with the whole excess."""
    excess = _worked_beyond_schedule()
    over = F.when(excess > GRACE_MINUTES * MICROS_PER_MINUTE, excess)
    # Employees first, so that an employee with very many punches is one row when they are counted.
    people = punches.groupBy("department_name", F.trunc("punch_apply_date", "month").alias("month"), "client_employee_id") \
        .agg(F.count(over).alias("n"), F.sum(over).alias("micros"))
    return people.groupBy("department_name", "month").agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("overtime_punches"), F.count_if(F.col("n") > 0).alias("overtime_employees"),
        (F.coalesce(F.sum("micros"), F.lit(0)) / MICROS_PER_HOUR).alias("overtime_hours"))


def team_attendance_by_manager(punches: DataFrame, versions: DataFrame) -> DataFrame:
    """Monthly attendance per manager, each punch under the manager that its employee had when it began.

    An employee has few versions, so they travel as one sorted list with each employee, and a punch picks
    from it: one equality join whatever the dates are.
    """
    listed = versions.groupBy("client_employee_id").agg(F.sort_array(F.collect_list(
        F.struct("valid_from", F.nullif("manager_employee_id", F.lit("")).alias("manager")))).alias("versions"))
    begun = F.filter("versions", lambda v: v["valid_from"] <= F.col("punch_in_datetime"))
    at_the_time = F.when(F.size(begun) > 0, F.element_at(begun, -1)).otherwise(F.get("versions", F.lit(0)))["manager"]
    grace = F.expr(f"INTERVAL {GRACE_MINUTES} MINUTES")
    late = F.col("punch_in_datetime") > F.col("scheduled_start_datetime") + grace
    early = F.col("punch_out_datetime") < F.col("scheduled_end_datetime") - grace
    over = _worked_beyond_schedule() > GRACE_MINUTES * MICROS_PER_MINUTE
    people = punches.join(listed, "client_employee_id").groupBy(
        at_the_time.alias("manager_employee_id"), F.trunc("punch_apply_date", "month").alias("month"), "client_employee_id").agg(
        F.count("*").alias("punches"), F.sum("hours_worked").alias("hours"), F.count_if(late).alias("late_arrivals"),
        F.count_if(early).alias("early_departures"), F.count_if(over).alias("overtime_punches"))
    return people.groupBy("manager_employee_id", "month").agg(
        F.count("*").alias("employees"), F.sum("punches").alias("punches"), F.sum("hours").cast("decimal(15,2)").alias("hours"),
        *(F.sum(c).alias(c) for c in ("late_arrivals", "early_departures", "overtime_punches")))

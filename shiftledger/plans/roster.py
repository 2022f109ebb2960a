"""The shift roster compared with the punches.

The days of an employee's month fit into one number, a bit for each, so days
rostered, worked, missed and unplanned are bit operations on two such numbers.
Building them is one aggregate with map-side combining: what is shuffled is a
number per employee and month, however many punches there are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftledger.functions.cleanse import parse_iso_date
from shiftledger.functions.wall_clock import MICROS_PER_HOUR, elapsed_micros


def _bit(day: Column) -> Column:
    return F.call_function("shiftleft", F.lit(1), F.dayofmonth(day) - 1)


def roster_absences(roster: DataFrame, raw_punches: DataFrame, raw_employees: DataFrame) -> DataFrame:
    """Per known employee and month: rostered, worked, absent and unplanned days, and the hours of missed shifts.

    A punch counts by its work date alone, so a faulty time makes nobody absent.  Shifts of a day that
    agree in start and end count once; a shift without both times counts no hours.
    """
    shift = F.struct(_bit(F.col("shift_date")).alias("day"), "scheduled_start", "scheduled_end")
    planned = roster.select("client_employee_id", F.col("shift_date").alias("date"),
                            F.lit(True).alias("rostered"), shift.alias("shift"))
    punched = raw_punches.select("client_employee_id", parse_iso_date("punch_apply_date").alias("date"),
                                 F.lit(False).alias("rostered"), F.lit(None).cast(planned.schema["shift"].dataType).alias("shift"))

    def days(of: Column) -> Column:
        return F.coalesce(F.bit_or(F.when(of, _bit(F.col("date")))), F.lit(0))

    months = planned.union(punched).where("date IS NOT NULL") \
        .groupBy("client_employee_id", F.trunc("date", "month").alias("month")) \
        .agg(days(F.col("rostered")).alias("planned"), days(~F.col("rostered")).alias("worked"),
             F.collect_set("shift").alias("shifts"))
    known = months.join(raw_employees.select("client_employee_id").dropDuplicates(), "client_employee_id", "left_semi")
    absent = F.col("planned").bitwiseAND(F.bitwise_not("worked"))
    missed = F.aggregate(
        F.filter("shifts", lambda s: s["day"].bitwiseAND(absent) != 0), F.lit(0).cast("long"),
        lambda total, s: total + F.coalesce(elapsed_micros(s["scheduled_end"], s["scheduled_start"]), F.lit(0)))

    def count(mask: Column, name: str) -> Column:
        return F.bit_count(mask).cast("long").alias(name)

    return known.select(
        "client_employee_id", "month", count(F.col("planned"), "rostered_days"),
        count(F.col("planned").bitwiseAND(F.col("worked")), "worked_days"), count(absent, "absent_days"),
        count(F.col("worked").bitwiseAND(F.bitwise_not("planned")), "unplanned_days"),
        (missed / MICROS_PER_HOUR).alias("absent_hours"))

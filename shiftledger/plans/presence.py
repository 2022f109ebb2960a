"""Who is at work when: punches as stretches of time, from punch-in up to, but not including, punch-out.

Stretches are counted by their ends: each start adds one and each end takes one
away, and the running sum in time order is the number that is open.  That takes
one sort of the ends, however many punches overlap.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shiftledger.functions.wall_clock import MICROS_PER_HOUR, micros
from shiftledger.plans.reports import AGENCY_BADGE
from shiftledger.session import materialized

# Longer punches are faults of the clock.
LONGEST_PUNCH = 24 * MICROS_PER_HOUR


def _timed(punches: DataFrame) -> DataFrame:
    """Punches that end after they start and last a day at most, with both times in microseconds."""
    timed = punches.withColumns({"from": micros(F.col("punch_in_datetime")), "to": micros(F.col("punch_out_datetime"))})
    return timed.where((F.col("to") > F.col("from")) & (F.col("to") - F.col("from") <= LONGEST_PUNCH))


def _chained(stretches: DataFrame, keys: list[str]) -> DataFrame:
    """Number the chains of stretches that overlap or touch, per ``keys``, as ``chain``."""
    in_order = Window.partitionBy(*keys).orderBy("from", "to")
    reached = F.max("to").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    starts = F.when(F.col("from") <= reached, 0).otherwise(1)
    return stretches.withColumn("_starts", starts).withColumn(
        "chain", F.sum("_starts").over(in_order.rowsBetween(Window.unboundedPreceding, 0))).drop("_starts")


def _open_at_ends(stretches: DataFrame, keys: list[str]) -> DataFrame:
    """Each time ``at`` which a stretch starts or ends, with the number ``open`` from then ``until`` the next."""
    ends = F.array(F.struct(F.col("from").alias("at"), F.lit(1).alias("change")),
                   F.struct(F.col("to").alias("at"), F.lit(-1).alias("change")))
    steps = stretches.select(*keys, F.inline(ends)).groupBy(*keys, "at").agg(F.sum("change").alias("change"))
    in_order = Window.partitionBy(*keys).orderBy("at")
    return steps.select(*keys, "at", F.lead("at").over(in_order).alias("until"), F.sum("change").over(in_order).alias("open"))


def _wall_time(at: Column) -> Column:
    """The timestamp_ntz of microseconds since the epoch."""
    hours = F.floor(at / MICROS_PER_HOUR).cast("int")
    seconds = ((at - hours.cast("long") * MICROS_PER_HOUR) / F.lit(1_000_000).cast("decimal(7,0)")).cast("decimal(18,6)")
    return F.lit("1970-01-01").cast("timestamp_ntz") + F.make_dt_interval(F.lit(0), hours, F.lit(0), seconds)


def _spread(punches: DataFrame, tasks: int | None, *keys: str) -> DataFrame:
    """Punches hash-partitioned on ``keys`` over ``tasks``, if given; the sorts by more columns that follow reuse that."""
    return punches.repartition(tasks, *keys) if tasks else punches


def double_clocked_periods(punches: DataFrame, tasks: int | None = None) -> DataFrame:
    """Periods in which an employee has two or more punches open, with the time clocked beyond once.

    The shared agency badge is left out: its punches are different people's.  Periods meet their punches
    again by employee and chain of overlapping punches, so nobody's whole history is compared with itself.
    Both sides come from punches stored once, and ``tasks`` keeps the memory of a task the same however many punches there are.
    """
    keys = ["client_employee_id", "chain"]
    own = materialized(_timed(punches.where(F.col("client_employee_id") != AGENCY_BADGE))
                       .select("client_employee_id", "department_name", "from", "to"))
    chained = _chained(_spread(own, tasks, "client_employee_id"), ["client_employee_id"])
    in_order = Window.partitionBy(*keys).orderBy("at")
    doubled = F.col("open") >= 2
    begins = doubled & (F.coalesce(F.lag("open").over(in_order), F.lit(0)) < 2)
    periods = _open_at_ends(chained, keys).withColumn("_begins", begins.cast("int")) \
        .withColumn("period", F.sum("_begins").over(in_order)).where(doubled) \
        .groupBy(*keys, "period").agg(
            F.min("at").alias("start"), F.max("until").alias("end"),
            F.sum((F.col("open") - 1) * (F.col("until") - F.col("at"))).alias("beyond_once"))
    met = periods.join(chained, keys).where((F.col("from") < F.col("end")) & (F.col("to") > F.col("start")))
    return met.groupBy("client_employee_id", "start", "end", "beyond_once").agg(
        F.count("*").alias("punches"), F.sort_array(F.collect_set("department_name")).alias("departments")).select(
        "client_employee_id", _wall_time(F.col("start")).alias("overlap_start"), _wall_time(F.col("end")).alias("overlap_end"),
        "punches", "departments", (F.col("beyond_once") / MICROS_PER_HOUR).alias("double_hours"))


def hourly_staffing(punches: DataFrame, tasks: int | None = None) -> DataFrame:
    """People at work per department and clock hour: the most at one moment, and their hours together.

    Overlapping punches of an employee in a department are one presence.  Each punch of the shared agency
    badge is a person, which also spreads the badge's many punches over all ``tasks``.
    """
    shared = F.col("client_employee_id") == AGENCY_BADGE
    person = {"badge_date": F.when(shared, F.col("punch_apply_date")), "badge_time": F.when(shared, F.col("punch_in_datetime"))}
    keys = ["department_name", "client_employee_id", *person]
    people = _timed(punches).withColumns(person).select(*keys, "from", "to")
    present = _chained(_spread(people, tasks, *keys), keys).groupBy(*keys, "chain").agg(F.min("from").alias("from"), F.max("to").alias("to"))

    def hour_of(at: Column) -> Column:
        return F.floor(at / MICROS_PER_HOUR)

    hours = present.withColumn("hour", F.explode(F.sequence(hour_of(F.col("from")), hour_of(F.col("to") - 1))))
    start = F.col("hour") * MICROS_PER_HOUR
    within = hours.select("department_name", "hour", F.greatest("from", start).alias("from"),
                          F.least("to", start + MICROS_PER_HOUR).alias("to"))
    return _open_at_ends(within, ["department_name", "hour"]).groupBy("department_name", "hour").agg(
        F.max("open").alias("peak"), F.sum(F.col("open") * (F.col("until") - F.col("at"))).alias("time")).select(
        "department_name", _wall_time(start).alias("hour"), "peak", (F.col("time") / MICROS_PER_HOUR).alias("staff_hours"))

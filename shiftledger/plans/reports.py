"""Analytical reports over the staging and mart tables.

All are single-pass aggregations or windows over already aggregated rows.
Where a window must follow one employee's punches in order, the work is split
by day so that an employee holding a large share of all punches (the agency
float-pool badge) does not land in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shiftledger.functions import calendar as cal
from shiftledger.functions import cleanse as C
from shiftledger.functions.wall_clock import MICROS_PER_HOUR, MICROS_PER_MINUTE, elapsed_micros
from shiftledger.operators.merge import ntz_literal, semi_join_keys
from shiftledger.plans.marts import in_calendar
from shiftledger.schemas import EMPLOYEE_COLUMNS, PUNCH_COLUMNS

# The badge shared by agency (float-pool) staff.
AGENCY_BADGE = "000000"


def _truncated_minutes(micros):
    """Whole minutes, truncated toward zero."""
    return (micros / F.lit(MICROS_PER_MINUTE)).cast("long")


def _month_of_key(date_key_col):
    return cal.month_start(cal.date_from_key(date_key_col))


def _hours_sum(c: str = "hours_worked"):
    return F.sum(c).cast("decimal(25,2)")


# ---------------------------------------------------------------- attendance reports

def department_month_attendance(fact: DataFrame) -> DataFrame:
    """Monthly attendance per department (NULL department is its own group)."""
    return (fact.withColumn("month", _month_of_key(F.col("date_key")))
            .groupBy("department_name", "month")
            .agg(F.count(F.lit(1)).alias("employee_days"),
                 F.count_distinct("client_employee_id").alias("employees"),
                 F.sum("total_punches").alias("punches"),
                 _hours_sum("total_hours_worked").alias("hours"),
                 F.sum("late_arrival_count").alias("late"),
                 F.sum("early_departure_count").alias("early"),
                 F.sum("overtime_count").alias("overtime"))
            .withColumn("late_rate", F.col("late") / F.col("punches")))


def employee_month_attendance(fact: DataFrame) -> DataFrame:
    """Monthly attendance per employee across departments."""
    return (fact.withColumn("month", _month_of_key(F.col("date_key")))
            .groupBy("client_employee_id", "month")
            .agg(F.count_distinct("date_key").alias("days_worked"),
                 F.count_distinct("department_name").alias("departments"),
                 F.sum("total_punches").alias("punches"),
                 _hours_sum("total_hours_worked").alias("hours"),
                 F.sum("late_arrival_count").alias("late"),
                 F.sum("early_departure_count").alias("early"),
                 F.sum("overtime_count").alias("overtime")))


def schedule_adherence_by_employee(fact: DataFrame) -> DataFrame:
    """Per employee: days, punches, late/early/overtime counts and rates."""
    agg = fact.groupBy("client_employee_id").agg(
        F.count_distinct("date_key").alias("days"),
        F.sum("total_punches").alias("punches"),
        F.sum("late_arrival_count").alias("late"),
        F.sum("early_departure_count").alias("early"),
        F.sum("overtime_count").alias("overtime"))
    return agg.select("*", *[(F.col(c) / F.col("punches")).alias(f"{c}_rate")
                             for c in ("late", "early", "overtime")])


def overtime_top_departments(fact: DataFrame, top: int = 10) -> DataFrame:
    """Per month, the departments with the most overtime punches (top ``top``)."""
    per_dept = (fact.filter(F.col("department_name").isNotNull())
                .withColumn("month", _month_of_key(F.col("date_key")))
                .groupBy("month", "department_name")
                .agg(F.sum("overtime_count").alias("overtime"),
                     F.sum("total_punches").alias("punches")))
    w = Window.partitionBy("month").orderBy(F.col("overtime").desc(), F.col("department_name").asc())
    return (per_dept.withColumn("rank", F.row_number().over(w).cast("int"))
            .filter(F.col("rank") <= top)
            .select("month", "rank", "department_name", "overtime", "punches"))


def split_department_days(fact: DataFrame) -> DataFrame:
    """Employee-days with rows in two or more named departments."""
    agg = fact.groupBy("client_employee_id", "date_key").agg(
        F.array_sort(F.collect_list("department_name")).alias("departments"),
        F.sum("total_punches").alias("punches"),
        _hours_sum("total_hours_worked").alias("hours"))
    return agg.filter(F.size("departments") >= 2)


def department_name_mismatch(fact: DataFrame, dim: DataFrame) -> DataFrame:
    """Fact department names that match no cleaned dimension department name."""
    names = dim.select("department_name").filter(F.col("department_name").isNotNull()).dropDuplicates()
    return (fact.filter(F.col("department_name").isNotNull())
            .join(names, "department_name", "left_anti")
            .groupBy("department_name")
            .agg(F.count(F.lit(1)).alias("fact_rows"), F.sum("total_punches").alias("punches")))


# ---------------------------------------------------------------- punch reports

def agency_pool_usage(stg: DataFrame, badge: str = AGENCY_BADGE) -> DataFrame:
    """Daily use of the agency badge per department."""
    return (stg.filter(F.col("client_employee_id") == F.lit(badge))
            .groupBy("punch_apply_date", "department_name")
            .agg(F.count(F.lit(1)).alias("punches"), _hours_sum().alias("hours"),
                 F.min("punch_in_datetime").alias("first_in"),
                 F.max("punch_out_datetime").alias("last_out")))


def punch_load_latency(stg: DataFrame) -> DataFrame:
    """Per load month: punches, late arrivals (2+ days) and lag statistics."""
    lag = F.datediff(F.to_date("loaded_at"), F.col("punch_apply_date"))
    return (stg.select(cal.month_start(F.to_date("loaded_at")).alias("load_month"), lag.alias("lag"))
            .groupBy("load_month")
            .agg(F.count(F.lit(1)).alias("punches"),
                 F.count_if(F.col("lag") >= 2).alias("late_punches"),
                 F.max("lag").cast("int").alias("max_lag_days"),
                 F.avg("lag").alias("mean_lag_days")))


def calendar_gap_punches(stg: DataFrame, start=cal.CALENDAR_START, end=cal.CALENDAR_END) -> DataFrame:
    """Staged punches dated outside the calendar, per month."""
    outside = ~in_calendar(F.col("punch_apply_date"), start, end)
    return (stg.filter(outside)
            .groupBy(cal.month_start(F.col("punch_apply_date")).alias("apply_month"))
            .agg(F.count(F.lit(1)).alias("punches"),
                 F.count_distinct("client_employee_id").alias("employees"),
                 _hours_sum().alias("hours")))


def hours_range_warnings(stg: DataFrame, low: int = 0, high: int = 24) -> DataFrame:
    """Punches whose recorded hours fall outside [low, high]."""
    h = F.col("hours_worked")
    elapsed = elapsed_micros(F.col("punch_out_datetime"), F.col("punch_in_datetime")) / F.lit(float(MICROS_PER_HOUR))
    return (stg.filter(h.isNotNull() & ((h < low) | (h > high)))
            .select("client_employee_id", "punch_apply_date", "punch_in_datetime", "hours_worked",
                    elapsed.cast("double").alias("elapsed_hours"), "source_file"))


def punch_sequence_anomalies(stg: DataFrame) -> DataFrame:
    """Punches that end before they start, or last more than a day."""
    micros = elapsed_micros(F.col("punch_out_datetime"), F.col("punch_in_datetime"))
    kind = (F.when(micros <= 0, F.lit("ends_before_start"))
            .when(micros > F.lit(24 * MICROS_PER_HOUR), F.lit("over_24h")))
    return (stg.select("client_employee_id", "punch_apply_date", "punch_in_datetime",
                       "punch_out_datetime", kind.alias("kind"),
                       _truncated_minutes(micros).alias("elapsed_minutes"))
            .filter(F.col("kind").isNotNull()))


def pay_code_usage(stg: DataFrame) -> DataFrame:
    """How often each pay code element appears, on how many punches and employees.

    Repeats within a punch are counted in its own list, so only sums per code and employee are shuffled.
    """
    per_punch = stg.select("client_employee_id", "pay_code", F.explode(F.array_distinct("pay_code")).alias("code")) \
        .withColumn("n", F.size(F.filter("pay_code", lambda c: c.eqNullSafe(F.col("code")))))
    per_employee = per_punch.groupBy("code", "client_employee_id").agg(F.sum("n").alias("n"), F.count("*").alias("punches"))
    return per_employee.groupBy(F.col("code").alias("pay_code")).agg(
        F.sum("n").alias("occurrences"), F.sum("punches").alias("punches"), F.count("client_employee_id").alias("employees"))


def timesheet_summary_all(stg: DataFrame) -> DataFrame:
    """Every employee's staged punches summarised."""
    return stg.groupBy("client_employee_id").agg(*summary_measures())


def summary_measures() -> list:
    return [
        F.count(F.lit(1)).alias("total_records"),
        F.coalesce(F.sum("hours_worked"), F.lit(0)).cast("decimal(15,2)").alias("total_hours_worked"),
        F.min("punch_apply_date").alias("first_punch_date"),
        F.max("punch_apply_date").alias("last_punch_date"),
        F.count_distinct("department_name").alias("unique_departments"),
    ]


def longest_workday_streaks(stg: DataFrame) -> DataFrame:
    """Per employee, the longest run of consecutive days with a punch.

    Gaps and islands: after reducing to distinct (employee, day) pairs (at
    most one row per calendar day per employee), a day minus its rank is
    constant within a run of consecutive days.
    """
    days = stg.select("client_employee_id", F.col("punch_apply_date").alias("d")).dropDuplicates()
    rank = F.row_number().over(Window.partitionBy("client_employee_id").orderBy("d"))
    runs = (days.withColumn("island", F.date_sub(F.col("d"), rank))
            .groupBy("client_employee_id", "island")
            .agg(F.min("d").alias("streak_start"), F.max("d").alias("streak_end"),
                 F.count(F.lit(1)).cast("int").alias("streak_days")))
    best = Window.partitionBy("client_employee_id").orderBy(F.col("streak_days").desc(), "streak_start")
    top = (runs.withColumn("_r", F.row_number().over(best)).filter("_r = 1")
           .select("client_employee_id", "streak_days", "streak_start", "streak_end"))
    worked = days.groupBy("client_employee_id").agg(F.count(F.lit(1)).alias("worked_days"))
    return top.join(worked, "client_employee_id")


def short_rest_violations(stg: DataFrame, min_rest_hours: int = 8) -> DataFrame:
    """Punches starting less than ``min_rest_hours`` after the previous punch ended.

    Each employee's punches are ordered by punch-in, then work date.  The
    window is split by punch-in day so that no employee's whole history sits
    in one task; the first punch of each day takes its predecessor from the
    last punch of the employee's nearest earlier day, found on a small
    per-day summary.
    """
    emp = "client_employee_id"
    p = stg.select(emp, "punch_apply_date", "punch_in_datetime", "punch_out_datetime",
                   F.to_date("punch_in_datetime").alias("_day"))
    order = [F.col("punch_in_datetime"), F.col("punch_apply_date")]
    in_day = Window.partitionBy(emp, "_day").orderBy(*order)
    p = p.withColumn("_prev_out", F.lag("punch_out_datetime").over(in_day))
    last_of_day = (p.groupBy(emp, "_day")
                   .agg(F.max_by("punch_out_datetime",
                                 F.struct("punch_in_datetime", "punch_apply_date")).alias("_day_last_out")))
    prior = Window.partitionBy(emp).orderBy("_day")
    carry = last_of_day.select(emp, "_day", F.lag("_day_last_out").over(prior).alias("_carry_out"))
    p = p.join(carry, [emp, "_day"])
    is_first = F.row_number().over(in_day) == 1
    prev_out = F.when(is_first, F.col("_carry_out")).otherwise(F.col("_prev_out"))
    p = p.withColumn("previous_punch_out", prev_out)
    micros = elapsed_micros(F.col("punch_in_datetime"), F.col("previous_punch_out"))
    return (p.filter(F.col("previous_punch_out").isNotNull()
                     & (micros < F.lit(min_rest_hours * MICROS_PER_HOUR)))
            .select(emp, "punch_apply_date", "punch_in_datetime", "previous_punch_out",
                    _truncated_minutes(micros).alias("rest_minutes")))


def affected_employee_days(stg: DataFrame, batch_from, start=cal.CALENDAR_START,
                           end=cal.CALENDAR_END) -> DataFrame:
    """Employee-days touched by punches loaded at or after ``batch_from``."""
    batch = stg.filter((F.col("loaded_at") >= ntz_literal(batch_from))
                       & in_calendar(F.col("punch_apply_date"), start, end))
    return (batch.groupBy("client_employee_id", cal.date_key(F.col("punch_apply_date")).alias("date_key"))
            .agg(F.count(F.lit(1)).alias("new_punches"),
                 F.array_sort(F.collect_set("department_name")).alias("departments")))


def approx_daily_headcount(stg: DataFrame, rsd: float = 0.01, start=cal.CALENDAR_START,
                           end=cal.CALENDAR_END) -> DataFrame:
    """Per day: exact punches and a HyperLogLog++ estimate of distinct employees."""
    return (stg.filter(in_calendar(F.col("punch_apply_date"), start, end))
            .groupBy("punch_apply_date")
            .agg(F.count(F.lit(1)).alias("punches"),
                 F.approx_count_distinct("client_employee_id", rsd).alias("employees")))


def approx_hours_percentiles(stg: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per department: row count and approximate 50th, 90th and 99th hour percentiles."""
    q = F.percentile_approx(F.col("hours_worked").cast("double"), [0.5, 0.9, 0.99], accuracy)
    return (stg.filter(F.col("hours_worked").isNotNull())
            .groupBy("department_name")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("department_name", "n", F.col("_q")[0].alias("p50"),
                    F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99")))


def punch_audit_sample(stg: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """A repeatable Bernoulli sample of staged punches.

    Each punch is kept when a seeded hash of its key, mapped to [0, 1), is
    below ``fraction``: independent per row, and the same for the same seed
    whatever the partitioning.
    """
    h = F.xxhash64(F.lit(seed), "client_employee_id", "punch_apply_date", "punch_in_datetime")
    u = h.bitwiseAND(F.lit((1 << 53) - 1)) / F.lit(float(1 << 53))
    return (stg.filter(u < F.lit(fraction))
            .select("client_employee_id", "punch_apply_date", "punch_in_datetime",
                    "department_name", "hours_worked", "punch_out_datetime"))


# ---------------------------------------------------------------- raw feed reports

def orphan_punches(punch_feed: DataFrame, employee_feed: DataFrame) -> DataFrame:
    """Punch employee ids that never occur in any employee extract."""
    ids = employee_feed.select("client_employee_id").dropDuplicates()
    return (punch_feed.filter(F.col("client_employee_id").isNotNull())
            .join(ids, "client_employee_id", "left_anti")
            .groupBy("client_employee_id")
            .agg(F.count(F.lit(1)).alias("punch_rows"),
                 F.min("loaded_at").alias("first_loaded_at"),
                 F.max("loaded_at").alias("last_loaded_at"),
                 F.count_distinct("source_file").alias("files")))


def punch_resend_conflicts(punch_feed: DataFrame) -> DataFrame:
    """Punches sent more than once, whether copies disagree and which one staging keeps.

    Distinct counts multiply their input, so they see only punches that have copies.
    """
    key = ["client_employee_id", "punch_apply_date", "punch_in_datetime"]
    others = [c for c in PUNCH_COLUMNS if c not in key]
    repeated = punch_feed.groupBy(*key).agg(F.count("*").alias("n")).where("n > 1")
    agg = semi_join_keys(punch_feed, repeated, key).groupBy(*key).agg(
        F.count(F.lit(1)).alias("copies"),
        F.count_distinct(F.struct(*others)).alias("versions"),
        F.count_distinct("source_file").alias("files"),
        F.max(F.struct("loaded_at", "source_file")).alias("_kept"))
    return agg.select(*key, "copies", "versions", "files", F.col("_kept.source_file").alias("kept_source_file"))


def department_name_cleanup(employee_feed: DataFrame) -> DataFrame:
    """Every raw department id and name pair with its cleaned name."""
    return (employee_feed.groupBy("department_id", "department_name")
            .agg(F.count(F.lit(1)).alias("rows"))
            .select("department_id", "department_name",
                    C.strip_department_prefix("department_name", "department_id").alias("clean_name"),
                    "rows"))


def _profile(feed: DataFrame, feed_name: str, columns: list[str]) -> DataFrame:
    aggs = [F.count(F.lit(1)).alias("rows")]
    for c in columns:
        v = F.col(c)
        aggs += [F.count_if(v.isNull()).alias(f"{c}__nulls"),
                 F.count_if(v == "").alias(f"{c}__blanks"),
                 F.count_if((v != "") & (v.startswith(" ") | v.endswith(" "))).alias(f"{c}__padded"),
                 F.count_if(v == C.NULL_SENTINEL).alias(f"{c}__sentinels")]
    wide = feed.groupBy("source_file").agg(*aggs)
    stacked = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"{c}__nulls").alias("nulls"),
                 F.col(f"{c}__blanks").alias("blanks"), F.col(f"{c}__padded").alias("padded"),
                 F.col(f"{c}__sentinels").alias("sentinels")) for c in columns]))
    return (wide.select(F.lit(feed_name).alias("feed"), "source_file", "rows", stacked.alias("s"))
            .select("feed", "source_file", "s.column_name", "rows", "s.nulls", "s.blanks",
                    "s.padded", "s.sentinels"))


def raw_feed_profile(employee_feed: DataFrame, punch_feed: DataFrame) -> DataFrame:
    """Per feed, source file and text column: NULLs, blanks, padded values and sentinels."""
    return _profile(employee_feed, "employee_feed", EMPLOYEE_COLUMNS).unionByName(
        _profile(punch_feed, "punch_feed", PUNCH_COLUMNS))


# ---------------------------------------------------------------- employee reports

def early_attrition_by_hire_year(dim: DataFrame) -> DataFrame:
    """Per recent-hire year: headcount, terminations and early attrition rate."""
    agg = dim.groupBy(F.year("recent_hire_date").cast("int").alias("hire_year")).agg(
        F.count(F.lit(1)).alias("employees"),
        F.count("term_date").alias("terminated"),
        F.count_if(F.col("is_early_attrition")).alias("early_attrition"))
    rate = F.when(F.col("terminated") > 0, F.col("early_attrition") / F.col("terminated"))
    return agg.withColumn("early_rate", rate.cast("double"))


def headcount_by_org_department(stg_employees: DataFrame) -> DataFrame:
    """Active headcount and scheduled weekly hours per organisation, department and type."""
    return (stg_employees.filter(F.col("active_status"))
            .groupBy("organization_name", "department_name", "fte_status")
            .agg(F.count(F.lit(1)).alias("headcount"),
                 F.sum("scheduled_weekly_hour").cast("long").alias("weekly_hours"),
                 F.count_if(F.col("scheduled_weekly_hour").isNull()).alias("missing_hours")))


def tenure_band(tenure):
    return (F.when(tenure < 0, "<0").when(tenure == 0, "0").when(tenure <= 2, "1-2")
            .when(tenure <= 5, "3-5").when(tenure <= 10, "6-10").when(tenure <= 20, "11-20")
            .when(tenure.isNotNull(), "21+"))


def tenure_distribution(dim: DataFrame) -> DataFrame:
    """Active and other employees per organisation and tenure band."""
    return (dim.groupBy("organization_name", tenure_band(F.col("tenure")).alias("band"))
            .agg(F.count_if(F.col("is_active")).alias("active"),
                 F.count_if(~F.coalesce(F.col("is_active"), F.lit(False))).alias("inactive")))


def duplicate_email_report(dim: DataFrame) -> DataFrame:
    """Work emails held by two or more employees, with their ids."""
    return (dim.filter(F.col("work_email").isNotNull())
            .groupBy("work_email")
            .agg(F.count(F.lit(1)).alias("employees"),
                 F.array_sort(F.collect_list("client_employee_id")).alias("employee_ids"))
            .filter(F.col("employees") >= 2))


def hire_order_violations(dim: DataFrame) -> DataFrame:
    """Employees whose original hire date is after their most recent hire date."""
    return (dim.filter(F.col("hire_date") > F.col("recent_hire_date"))
            .select("client_employee_id", "hire_date", "recent_hire_date",
                    F.datediff("hire_date", "recent_hire_date").alias("days_apart"), "source_file"))


def manager_reference_check(dim: DataFrame) -> DataFrame:
    """Manager ids that name no employee of the dimension."""
    ids = dim.select(F.col("client_employee_id").alias("manager_employee_id"))
    return (dim.filter(F.col("manager_employee_id").isNotNull())
            .join(ids, "manager_employee_id", "left_anti")
            .groupBy("manager_employee_id").agg(F.count(F.lit(1)).alias("reports")))

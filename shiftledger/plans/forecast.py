"""Next month's worked hours per department from the attendance history.

Monthly hours per department come from one aggregation of the fact.  The
forecast fits a least-squares line to each department's last ``window``
months (closed form from grouped sums, so no per-department Python) and
extends it one month past the latest month in the data, never below zero.
A month without hours counts as zero, from the department's first month on, so
every department has a forecast.  One with a single month of history forecasts
that month's hours.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftledger.functions import calendar as cal


def monthly_hours(fact: DataFrame) -> DataFrame:
    return (fact.withColumn("month", cal.month_start(cal.date_from_key(F.col("date_key"))))
            .groupBy("department_name", "month")
            .agg(F.coalesce(F.sum("total_hours_worked"), F.lit(0)).cast("double").alias("hours")))


def department_hours_forecast(fact: DataFrame, window: int = 6) -> DataFrame:
    monthly = monthly_hours(fact)
    last = monthly.agg(F.max("month")).first()[0]
    if last is None:
        return monthly.select("department_name", F.col("month").alias("forecast_month"),
                              F.col("hours").alias("forecast_hours"),
                              F.lit(0).alias("history_months"), F.col("hours").alias("last_month_hours"))
    target = F.add_months(F.lit(last), 1)
    x = F.months_between(F.col("month"), F.lit(last)).cast("double")
    inside = x > -window
    stats = monthly.withColumn("x", x).groupBy("department_name").agg(
        F.least(F.lit(float(window)), 1 - F.min("x")).alias("n"),
        F.coalesce(F.sum(F.when(inside, F.col("hours"))), F.lit(0.0)).alias("sy"),
        F.coalesce(F.sum(F.when(inside, F.col("x") * F.col("hours"))), F.lit(0.0)).alias("sxy"),
        F.coalesce(F.sum(F.when(F.col("x") == 0, F.col("hours"))), F.lit(0.0)).alias("last_month_hours"))
    # The months are 1 - n to 0, so their sums need no rows.
    n = F.col("n")
    sx, sxx = -n * (n - 1) / 2, (n - 1) * n * (2 * n - 1) / 6
    slope = F.when(n > 1, (n * F.col("sxy") - sx * F.col("sy")) / F.greatest(n * sxx - sx * sx, F.lit(1.0))).otherwise(0.0)
    intercept = (F.col("sy") - slope * sx) / n
    forecast = F.greatest(F.lit(0.0), intercept + slope * F.lit(1.0))
    return stats.select("department_name", target.alias("forecast_month"),
                        F.round(forecast, 2).alias("forecast_hours"),
                        F.col("n").cast("int").alias("history_months"), "last_month_hours")



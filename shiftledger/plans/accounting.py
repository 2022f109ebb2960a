"""What became of every raw punch row on its way to daily attendance."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftledger.plans.marts import in_calendar
from shiftledger.plans.staging import lacks_required_text, ranked_punches


def punch_row_accounting(raw_punches: DataFrame, raw_employees: DataFrame, dim_employees: DataFrame) -> DataFrame:
    """Raw rows per source file and fate; the first fate that applies counts.

    Rows that never reach staging need three of their texts and are counted straight from the feed.
    The others take the same way as in staging.  Both are counted by file and employee before they
    meet the employee tables, so those joins carry counts and not punches.
    """
    known = raw_employees.select("client_employee_id").dropDuplicates().withColumn("known", F.lit(True))
    early = raw_punches.groupBy("source_file", "client_employee_id", lacks_required_text().alias("blank")) \
        .agg(F.count("*").alias("n")).join(known, "client_employee_id", "left") \
        .select("source_file", "n", F.when(F.col("known").isNull(), "unknown_employee").when(F.col("blank"), "blank").alias("fate"))

    staged = ranked_punches(raw_punches, raw_employees)
    fate = (F.when(F.size("_reasons") > 0, "rejected").when(F.col("_excluded"), "unreadable")
            .when(F.col("_rank") > 1, "superseded").when(in_calendar(F.col("punch_apply_date")), "counted")
            .otherwise("outside_calendar"))
    current = dim_employees.select("client_employee_id").withColumn("current", F.lit(True))
    kept = F.col("fate").isin("counted", "outside_calendar")
    late = staged.groupBy("source_file", "client_employee_id", fate.alias("fate")).agg(F.count("*").alias("n")) \
        .join(current, "client_employee_id", "left") \
        .select("source_file", "n", F.when(kept & F.col("current").isNull(), "employee_rejected").otherwise(F.col("fate")).alias("fate"))
    return early.where("fate IS NOT NULL").unionByName(late).groupBy("source_file", "fate").agg(F.sum("n").alias("raw_rows"))

"""Golden cases for the cleansing, calendar and employee rules, on rows built here."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from shiftledger.functions import cleanse as C
from shiftledger.functions import employees as E
from shiftledger.plans import marts


def one(spark, expr, value, ddl="v string"):
    return spark.createDataFrame([(value,)], ddl).select(expr.alias("out")).first().out


def test_strip_department_prefix(spark):
    rows = [("12-34", "12-34-Ward - East", "Ward - East"), ("ab", "AB - Lab", "Lab"),
            (None, "Lab", None), ("a.c", "abc-Lab", "abc-Lab"), ("7", " 7-Lab", "7-Lab"),
            ("x", None, None), ("9", "9 -  Night  ", "Night")]
    df = spark.createDataFrame([(i, n) for i, n, _ in rows], "i string, n string")
    got = [r.c for r in df.select(C.strip_department_prefix("n", "i").alias("c")).collect()]
    assert got == [want for _, _, want in rows]


def test_split_multivalue(spark):
    cases = [("REG | OT", ["REG", "OT"]), (" a | b ||c ", [" a", "b", "", "c "]), ("[NULL]", ["[NULL]"])]
    for text, want in cases:
        assert one(spark, C.split_multivalue(F.col("v"), blank_is_empty=False), text) == want
    assert one(spark, C.split_multivalue(F.col("v"), blank_is_empty=False), "") is None
    assert one(spark, C.split_multivalue(F.col("v"), blank_is_empty=True), "") == []


def test_hours_and_dates(spark):
    assert one(spark, C.parse_hours("v"), "7.125") == Decimal("7.13")
    assert one(spark, C.parse_hours("v"), "25") == Decimal("25.00")
    for bad in ["-1", ".5", "8.", " 8", "n/a", "8\n"]:
        assert one(spark, C.parse_hours("v"), bad) is None
    assert one(spark, C.parse_hours("v"), "1000") is None
    assert one(spark, C.hours_shaped("v") & C.parse_hours("v").isNull(), "1000") is True
    assert one(spark, C.parse_iso_date("v"), "2025-3-1") is None
    assert one(spark, C.iso_date_shaped("v") & C.parse_iso_date("v").isNull(), "2025-02-30") is True
    assert one(spark, C.parse_date_flexible("v"), "01/15/2025") == dt.date(2025, 1, 15)
    assert one(spark, C.parse_date_flexible("v"), "20250115") == dt.date(2025, 1, 15)
    assert one(spark, C.parse_date_flexible("v"), "2025") is None


def test_guarded_timestamps(spark):
    ts = C.parse_guarded_timestamp("v")
    assert one(spark, ts, "2025-03-01t08:00:00") == dt.datetime(2025, 3, 1, 8)
    assert one(spark, ts, "2025-03-01T08:00:00") is None
    assert one(spark, ts, "2025-03-01 08:00") is None
    assert one(spark, ts, "2025-01-07 14:51:55.1234567") == dt.datetime(2025, 1, 7, 14, 51, 55, 123456)
    assert one(spark, ts, "2025-01-09 06:51:53+00:00") == dt.datetime(2025, 1, 9, 6, 51, 53)
    rejected = C.timestamp_shaped("v") & ts.isNull()
    for bad in ["2025-03-01 24:00:00", "2025-02-30 08:00:00", "2025-01-03 23:01:00 PM"]:
        assert one(spark, rejected, bad) is True
    assert one(spark, rejected, "2025-03-01T08:00:00") is False


def test_booleans_and_numbers(spark):
    for word in ["1", "t", "TRUE", "Y", "yes", "On"]:
        assert one(spark, C.parse_boolean_word("v"), word) is True
    for word in ["0", "f", "False", "n", "NO", "off"]:
        assert one(spark, C.parse_boolean_word("v"), word) is False
    assert one(spark, C.parse_boolean_word("v"), "tr") is None
    assert one(spark, C.parse_integer("v"), "37.5") is None
    assert one(spark, C.parse_integer("v"), "200") == 200
    assert one(spark, C.parse_decimal_4_1("v"), "-2") == Decimal("-2.0")
    for bad in ["1000.5", "ten", "3,5"]:
        assert one(spark, C.parse_decimal_4_1("v"), bad) is None


def test_employee_rules(spark):
    # (hire, recent, term, tenure, rehired, early) with as_of 2026-01-01
    cases = [("2020-02-29", "2020-02-29", None, 5, False, False),
             ("2010-05-01", "2025-01-01", "2025-06-29", 0, True, True),
             ("2025-01-01", "2025-01-01", "2025-06-30", 0, False, False),
             ("2022-01-02", "2022-01-02", None, 4, False, False),
             ("2026-01-02", "2026-01-02", None, 0, False, False)]
    df = spark.createDataFrame([tuple(c[:3]) for c in cases], "h string, r string, t string") \
        .select(*[F.col(c).cast("date").alias(c) for c in "hrt"])
    end = F.coalesce("t", F.lit(dt.date(2026, 1, 1)))
    out = df.select(E.tenure_truncated(F.col("r"), end).alias("tenure"),
                    E.rehired_flag(F.col("h"), F.col("r")).alias("rehired"),
                    E.early_attrition_flag(F.col("r"), F.col("t")).alias("early"),
                    F.add_months("r", 12).alias("anniversary")).collect()
    assert [(o.tenure, o.rehired, o.early) for o in out] == [c[3:] for c in cases]
    assert out[0].anniversary == dt.date(2021, 2, 28)
    floored = df.select(E.tenure_floored(F.col("r"), F.lit(dt.date(2026, 1, 1))).alias("x")).collect()
    assert floored[4].x == -1
    assert one(spark, E.full_name(F.lit("Ann"), F.col("v"), F.lit("Lee")), "") == "Ann  Lee"
    assert one(spark, E.full_name(F.lit("Ann"), F.col("v"), F.lit("Lee")), None) == "Ann Lee"


def test_calendar(spark):
    cal = marts.build_dim_date(spark)
    assert cal.count() == 730
    assert cal.filter("is_weekend").count() == 208
    assert cal.filter("is_last_day_of_month").count() == 24
    assert cal.filter("is_holiday").count() == 0
    odd_years = sorted(r.date_actual for r in cal.filter("year <> year(date_actual)").collect())
    assert odd_years == [dt.date(2025, 12, 29), dt.date(2025, 12, 30), dt.date(2025, 12, 31)]
    may5 = cal.filter("date_key = 20250505").first()
    assert (may5.day_of_week, may5.day_name, may5.month_name) == (1, "Monday   ", "May      ")


def test_attendance_limits(spark):
    base = dt.datetime(2025, 3, 3)

    def at(h, m=0, s=0, day=0):
        return base + dt.timedelta(days=day, hours=h, minutes=m, seconds=s)

    # (start, end, in, out, late, early, overtime); made-up punches for the test
    cases = [(at(8), at(16), at(8, 5), at(15, 55), 0, 0, 0),
             (at(8), at(16), at(8, 5, 1), at(15, 54, 59), 1, 1, 0),
             (at(8), at(16), at(8), at(16, 5), 0, 0, 0),
             (at(8), at(16), at(8), at(16, 5, 1), 0, 0, 1),
             (None, None, at(9), at(20), 0, 0, 0),
             (at(22), at(6, day=1), at(22, 10), at(6, 30, day=1), 1, 0, 1)]
    rows = [(f"e{i}", dt.date(2025, 3, 3), c[2], c[3], c[0], c[1], Decimal("1.00"), "A", "H",
             dt.datetime(2025, 3, 4), "f.csv") for i, c in enumerate(cases)]
    ddl = ("client_employee_id string, punch_apply_date date, punch_in_datetime timestamp_ntz, "
           "punch_out_datetime timestamp_ntz, scheduled_start_datetime timestamp_ntz, "
           "scheduled_end_datetime timestamp_ntz, hours_worked decimal(5,2), department_name string, "
           "home_department_name string, loaded_at timestamp_ntz, source_file string")
    punches = spark.createDataFrame(rows, ddl)
    fact = marts.build_fact_attendance(punches, punches.select("client_employee_id"))
    got = {r.client_employee_id: (r.late_arrival_count, r.early_departure_count, r.overtime_count)
           for r in fact.collect()}
    assert got == {f"e{i}": c[4:] for i, c in enumerate(cases)}


def test_two_departments_one_day(spark):
    s, e = dt.datetime(2025, 3, 3, 8), dt.datetime(2025, 3, 3, 16)
    rows = [("e1", dt.date(2025, 3, 3), dt.datetime(2025, 3, 3, 8), dt.datetime(2025, 3, 3, 12), s, e,
             Decimal("4.00"), "A"),
            ("e1", dt.date(2025, 3, 3), dt.datetime(2025, 3, 3, 12, 30), dt.datetime(2025, 3, 3, 16), s, e,
             Decimal("3.50"), "B")]
    ddl = ("client_employee_id string, punch_apply_date date, punch_in_datetime timestamp_ntz, "
           "punch_out_datetime timestamp_ntz, scheduled_start_datetime timestamp_ntz, "
           "scheduled_end_datetime timestamp_ntz, hours_worked decimal(5,2), department_name string")
    punches = (spark.createDataFrame(rows, ddl).withColumn("home_department_name", F.lit(None).cast("string"))
               .withColumn("loaded_at", F.lit(None).cast("timestamp_ntz"))
               .withColumn("source_file", F.lit("t.csv")))
    fact = marts.build_fact_attendance(punches, punches.select("client_employee_id"))
    got = {r.department_name: (r.total_punches, r.total_hours_worked, r.late_arrival_count,
                               r.early_departure_count) for r in fact.collect()}
    assert got == {"A": (1, Decimal("4.00"), 0, 1), "B": (1, Decimal("3.50"), 1, 0)}

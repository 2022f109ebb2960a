"""Staging models: typed, cleaned and deduplicated employees and punches.

Rows that cannot be typed are not allowed to fail the run: they are split off
into a rejects DataFrame that names every failing field, and the good rows
continue.  Deduplication keeps, per key, the row with the greatest load time,
then the greatest file name, then the greatest raw values column by column
(NULL least), which is a total order, so results repeat exactly.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shiftledger.functions import cleanse as C
from shiftledger.operators.dedup import greatest_first, latest_per_key
from shiftledger.schemas import EMPLOYEE_COLUMNS, PUNCH_COLUMNS, STG_EMPLOYEES, STG_TIMESHEETS

EMPLOYEE_KEY = ["client_employee_id"]
PUNCH_KEY = ["client_employee_id", "punch_apply_date", "punch_in_datetime"]

#: Raw punches that a task parses and sorts at once: some 150 MB in memory.
PUNCHES_PER_TASK = 200_000

_REQUIRED_DATES = ["job_start_date", "dob", "hire_date", "recent_hire_date"]


# ---------------------------------------------------------------- employees

_EMPLOYEE_PARSERS = {
    "job_start_date": C.parse_date_flexible,
    "dob": C.parse_date_flexible,
    "hire_date": C.parse_date_flexible,
    "recent_hire_date": C.parse_date_flexible,
    "term_date": C.parse_date_flexible,
    "years_of_experience": C.parse_decimal_4_1,
    "is_per_deim": C.parse_boolean_word,
    "scheduled_weekly_hour": C.parse_integer,
    "active_status": C.parse_boolean_word,
}


def _parsed_employees(raw: DataFrame) -> DataFrame:
    """Raw rows plus each typed field parsed once, as ``_v_<field>``."""
    return raw.select("*", *[parse(f).alias(f"_v_{f}") for f, parse in _EMPLOYEE_PARSERS.items()])


def _employee_checks() -> list[tuple[str, object]]:
    """(field, failure) pairs in table order, over parsed rows."""
    checks = {"client_employee_id": F.col("client_employee_id").isNull()}
    for f in _EMPLOYEE_PARSERS:
        typed = F.col(f"_v_{f}")
        checks[f] = typed.isNull() if f in _REQUIRED_DATES else C.unparsed(f, typed)
    return [(c, checks[c]) for c in EMPLOYEE_COLUMNS if c in checks]


def _with_employee_reasons(raw: DataFrame) -> DataFrame:
    return _parsed_employees(raw).withColumn("_reasons", C.failing_fields(_employee_checks()))


def _typed_employee_columns() -> list:
    typed = {f: F.col(f"_v_{f}") for f in _EMPLOYEE_PARSERS}
    typed["department_name"] = C.strip_department_prefix("department_name", "department_id")
    typed["anniversary_date"] = F.add_months(F.col("_v_recent_hire_date"), 12)
    out = []
    for field in STG_EMPLOYEES.fields:
        expr = typed.get(field.name, F.col(field.name))
        out.append(expr.cast(field.dataType).alias(field.name))
    return out


def employee_rejects(raw_employees: DataFrame) -> DataFrame:
    """Raw employee rows that cannot be typed, with the failing fields."""
    flagged = _with_employee_reasons(raw_employees).filter(F.size("_reasons") > 0)
    raw_by_field = {name: F.col(name) for name, _ in _employee_checks()}
    return flagged.select(
        "client_employee_id", "source_file", "loaded_at",
        F.col("_reasons").alias("reasons"),
        C.first_failure(F.col("_reasons"), raw_by_field).alias("raw_value"),
    )


def stage_employees(raw_employees: DataFrame, key: list[str] = EMPLOYEE_KEY) -> DataFrame:
    """One typed row per employee id, or other ``key`` that holds it, from the accepted raw rows.

    Hash-partitioned on the id first, which the deduplication window reuses.
    """
    accepted = (_with_employee_reasons(raw_employees.repartition("client_employee_id"))
                .filter(F.size("_reasons") == 0))
    order = greatest_first(["loaded_at", "source_file"] + EMPLOYEE_COLUMNS[1:])
    latest = latest_per_key(accepted, key, order)
    return latest.select(*_typed_employee_columns())


# ---------------------------------------------------------------- timesheets

_TIMESTAMPS = ["punch_in_datetime", "punch_out_datetime",
               "scheduled_start_datetime", "scheduled_end_datetime"]
_REQUIRED_PUNCH_TEXT = ["punch_in_datetime", "punch_out_datetime", "punch_apply_date"]


def known_employee_punches(raw_punches: DataFrame, raw_employees: DataFrame) -> DataFrame:
    """Punches whose employee id occurs in the raw employee rows (exact text).

    A semi join: the employee side is reduced to distinct ids, and the plan
    lets adaptive execution broadcast it when it is small at run time.
    """
    ids = raw_employees.select("client_employee_id").dropDuplicates()
    return raw_punches.join(ids, "client_employee_id", "left_semi")


def lacks_required_text() -> Column:
    """Whether a raw punch has no work date, punch-in or punch-out."""
    return reduce(or_, [C.is_blank(c) for c in _REQUIRED_PUNCH_TEXT])


def _drop_blank_punches(df: DataFrame) -> DataFrame:
    return df.filter(~lacks_required_text())


_PUNCH_PARSERS = {
    "hours_worked": C.parse_hours,
    "punch_apply_date": C.parse_iso_date,
    **{t: C.parse_guarded_timestamp for t in _TIMESTAMPS},
}


def _punch_checks() -> list[tuple[str, object]]:
    """(field, rejection) pairs in table order: shaped right but no valid value."""
    shaped = {"hours_worked": C.hours_shaped, "punch_apply_date": C.iso_date_shaped,
              **{t: C.timestamp_shaped for t in _TIMESTAMPS}}
    return [(c, shaped[c](c) & F.col(f"_v_{c}").isNull()) for c in PUNCH_COLUMNS if c in shaped]


def _typed_punch_columns() -> list:
    typed = {
        "department_id": C.blank_to_null("department_id"),
        "department_name": C.blank_to_null("department_name"),
        "home_department_id": C.blank_to_null("home_department_id"),
        "home_department_name": C.blank_to_null("home_department_name"),
        "pay_code": C.split_multivalue(C.blank_to_null("pay_code"), blank_is_empty=False),
        "punch_in_comment": C.split_multivalue(
            F.nullif(F.col("punch_in_comment"), F.lit(C.NULL_SENTINEL)), blank_is_empty=True),
        "punch_out_comment": C.split_multivalue(
            F.nullif(F.col("punch_out_comment"), F.lit(C.NULL_SENTINEL)), blank_is_empty=True),
        **{f: F.col(f"_v_{f}") for f in _PUNCH_PARSERS},
    }
    return [typed.get(f.name, F.col(f.name)).cast(f.dataType).alias(f.name)
            for f in STG_TIMESHEETS.fields]


def tasks_for(raw_punches: DataFrame) -> int:
    """How many tasks to spread punches over, so that none holds many more than ``PUNCHES_PER_TASK``."""
    return max(raw_punches.sparkSession.sparkContext.defaultParallelism, -(-raw_punches.count() // PUNCHES_PER_TASK))


def _partitioned_by_day(punches: DataFrame, tasks: int) -> DataFrame:
    """Whole raw punches, hash-partitioned on employee id and work-date text.

    The other texts are shuffled as one: a row of many short texts takes almost twice the room.
    """
    key = ["client_employee_id", "punch_apply_date"]
    texts = [f.name for f in punches.schema if f.dataType == T.StringType() and f.name not in key]
    rest = [c for c in punches.columns if c not in texts]
    sent = punches.select(*rest, F.to_json(F.array(*texts)).alias("_texts")).repartition(tasks, *key)
    apart = sent.select(*rest, F.from_json("_texts", "array<string>").alias("_texts"))
    return apart.select(*[F.col("_texts")[texts.index(c)].alias(c) if c in texts else c for c in punches.columns])


def _screened_punches(raw_punches: DataFrame, raw_employees: DataFrame, whole: bool = False) -> DataFrame:
    """Known, non-blank punches with each field parsed and the failing fields listed.

    ``whole`` says that every column is needed, which then takes less room in the shuffle.

    Rows are hash-partitioned on the employee id and the raw work-date text
    before parsing.  An accepted work date's text equals its typed value, so
    the deduplication window (partitioned on the same two columns plus the
    punch-in) needs no second shuffle, and the parsing work is spread over
    every task even when the input arrives as one large file.  The agency
    badge's punches spread over its work dates, so the hot id is split too.
    The number of tasks follows the number of rows: sized by compressed bytes,
    tasks over a large feed would hold several times as much and sort on disk.
    """
    tasks = tasks_for(raw_punches)
    known = _drop_blank_punches(known_employee_punches(raw_punches, raw_employees))
    known = _partitioned_by_day(known, tasks) if whole else known.repartition(tasks, "client_employee_id", "punch_apply_date")
    parsed = known.select("*", *[parse(f).alias(f"_v_{f}") for f, parse in _PUNCH_PARSERS.items()])
    return parsed.withColumn("_reasons", C.failing_fields(_punch_checks()))


def punch_rejects(raw_punches: DataFrame, raw_employees: DataFrame) -> DataFrame:
    """Known employees' punches whose values are shaped right but impossible."""
    flagged = _screened_punches(raw_punches, raw_employees).filter(F.size("_reasons") > 0)
    raw_by_field = {name: F.col(name) for name, _ in _punch_checks()}
    return flagged.select(
        "client_employee_id", "punch_apply_date", "punch_in_datetime", "source_file",
        "loaded_at", F.col("_reasons").alias("reasons"),
        C.first_failure(F.col("_reasons"), raw_by_field).alias("raw_value"),
    )


def typed_punches(screened: DataFrame) -> DataFrame:
    """Typed punches with their ``_reasons`` and ``_excluded`` flag, and ``_rank`` if they have been ranked.

    Raw text is kept (``_raw_``) for reports on what was rejected.
    """
    raw_cols = [c for c in PUNCH_COLUMNS if c not in PUNCH_KEY]
    return screened.select(*_typed_punch_columns(), *[c for c in screened.columns if c in ("_reasons", "_excluded", "_rank")],
                           F.col("punch_apply_date").alias("_raw_apply_date"),
                           F.col("punch_in_datetime").alias("_raw_punch_in"),
                           *[F.col(c).alias(f"_raw_{c}") for c in raw_cols])


def _flagged(screened: DataFrame) -> DataFrame:
    """Flag, as ``_excluded``, rows that are rejected or lack a work date, punch-in or punch-out.

    Flagging rather than filtering here keeps every field parsed once: a filter would be pushed below
    the parsers and evaluate them again.
    """
    missing = reduce(or_, [F.col(f"_v_{c}").isNull() for c in _REQUIRED_PUNCH_TEXT])
    return screened.withColumn("_excluded", (F.size("_reasons") > 0) | missing)


def flagged_punches(raw_punches: DataFrame, raw_employees: DataFrame) -> DataFrame:
    """Every known, non-blank punch typed once, with its rejection reasons."""
    return typed_punches(_flagged(_screened_punches(raw_punches, raw_employees)))


def ranked_punches(raw_punches: DataFrame, raw_employees: DataFrame) -> DataFrame:
    """:func:`flagged_punches` with the copies of each punch numbered; the accepted copy with ``_rank`` 1 is the one to keep.

    Excluded rows rank after every accepted row of their key, so a key whose
    best row is excluded has no accepted row at all.  The raw rows are sorted
    where the screening has put them, and text is split into lists only after that.
    """
    raw_cols = [c for c in PUNCH_COLUMNS if c not in PUNCH_KEY]
    order = [F.col("_excluded").asc()] + greatest_first(["loaded_at", "source_file"] + raw_cols)
    # Accepted rows have a work date exactly as written, so the raw text stands
    # in for the typed date in the key (and matches the input partitioning).
    key = ["client_employee_id", "punch_apply_date", "_v_punch_in_datetime"]
    rank = F.row_number().over(Window.partitionBy(*key).orderBy(*order))
    return typed_punches(_flagged(_screened_punches(raw_punches, raw_employees, whole=True)).withColumn("_rank", rank))


def settled_punches(raw_punches: DataFrame, raw_employees: DataFrame) -> DataFrame:
    """The punches to stage, and beside them the rejected rows, which have a ``_reject``.

    Both the staged table (:func:`staged_from_settled`) and the rejects
    (:func:`rejects_from_settled`) derive from this, so a job that writes both
    shuffles, parses and sorts the feed once, and stores no superseded copies.
    """
    raw_of = {"hours_worked": F.col("_raw_hours_worked"), "punch_apply_date": F.col("_raw_apply_date"),
              "punch_in_datetime": F.col("_raw_punch_in"),
              **{t: F.col(f"_raw_{t}") for t in _TIMESTAMPS if t != "punch_in_datetime"}}
    reject = F.when(F.size("_reasons") > 0, F.struct(
        "client_employee_id", F.col("_raw_apply_date").alias("punch_apply_date"),
        F.col("_raw_punch_in").alias("punch_in_datetime"), "source_file", "loaded_at",
        F.col("_reasons").alias("reasons"),
        C.first_failure(F.col("_reasons"), raw_of).alias("raw_value")))
    settled = ranked_punches(raw_punches, raw_employees).where("(_rank = 1 AND NOT _excluded) OR size(_reasons) > 0")
    return settled.select(*STG_TIMESHEETS.fieldNames(), reject.alias("_reject"))


def staged_from_settled(settled: DataFrame) -> DataFrame:
    """The latest accepted row per punch key."""
    return settled.where("_reject IS NULL").drop("_reject")


def rejects_from_settled(settled: DataFrame) -> DataFrame:
    """The rejected rows, as :func:`punch_rejects` gives them."""
    return settled.where("_reject IS NOT NULL").select("_reject.*")


def stage_timesheets(raw_punches: DataFrame, raw_employees: DataFrame) -> DataFrame:
    """Valid, typed, deduplicated punches of known employees."""
    kept = ranked_punches(raw_punches, raw_employees).where("_rank = 1 AND NOT _excluded")
    return kept.select(*STG_TIMESHEETS.fieldNames())

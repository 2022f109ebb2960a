"""Batch employee edits applied to the employee dimension.

A batch is a table of changes (create, patch, delete).  Each change is
validated, then at most one valid change per employee id is judged (the
earliest by change time, then id); later valid changes of the same id are
duplicates.  Patches carry ``set_fields`` so that a supplied NULL (clear the
field) differs from an absent field.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftledger.functions import cleanse as C
from shiftledger.functions import employees as E
from shiftledger.schemas import DIM_EMPLOYEES

# Fields a patch may set, as named in set_fields.
PATCHABLE = ["fullname", "work_email", "dob", "years_of_experience", "job_code", "job_title",
             "organization_name", "department_name", "manager_employee_id", "job_start_date",
             "hire_date", "recent_hire_date", "anniversary_date", "scheduled_weekly_hour",
             "term_date", "is_active"]

# An address: a non-empty local part, one @, and a dotted domain without
# spaces or empty labels.
EMAIL_SHAPE = r"^[^@\s]+@[^@\s.]+(\.[^@\s.]+)+\z"

ID_MAX_CHARS = 50
NAME_MAX_CHARS = 200
EXPERIENCE_RANGE = (0, 99)
WEEKLY_HOURS_RANGE = (0, 168)

DIM_COLUMNS = [f.name for f in DIM_EMPLOYEES.fields]


def _supplied(field: str):
    """Patches: listed in set_fields.  Other kinds: value present."""
    listed = F.coalesce(F.array_contains(F.col("set_fields"), F.lit(field)), F.lit(False))
    return F.when(F.col("change_kind") == "patch", listed).otherwise(F.col(field).isNotNull())


def validate_changes(edits: DataFrame) -> DataFrame:
    """Every change with its valid flag and the rules it breaks, in rule order."""
    kind = F.col("change_kind")
    create, patch, delete = kind == "create", kind == "patch", kind == "delete"
    cid = F.col("client_employee_id")
    name_len = F.length("fullname")
    bad_name_len = (name_len < 1) | (name_len > NAME_MAX_CHARS)

    def out_of(c, lo, hi):
        v = F.col(c)
        return _supplied(c) & v.isNotNull() & ((v < lo) | (v > hi))

    checks = [
        ("client_employee_id", C.is_blank(cid) | (create & (F.length(cid) > ID_MAX_CHARS))),
        ("fullname", (create & (F.col("fullname").isNull() | bad_name_len))
         | (patch & _supplied("fullname") & F.col("fullname").isNotNull() & bad_name_len)),
        ("hire_date", create & F.col("hire_date").isNull()),
        ("work_email", _supplied("work_email") & F.col("work_email").isNotNull()
         & ~F.col("work_email").rlike(EMAIL_SHAPE)),
        ("years_of_experience", out_of("years_of_experience", *EXPERIENCE_RANGE)),
        ("scheduled_weekly_hour", out_of("scheduled_weekly_hour", *WEEKLY_HOURS_RANGE)),
    ]
    checks = [(name, F.coalesce(cond, F.lit(False)) & (F.lit(name == "client_employee_id") | ~delete))
              for name, cond in checks]
    reasons = C.failing_fields(checks)
    return edits.select("change_id", "change_kind", (F.size(reasons) == 0).alias("valid"),
                        reasons.alias("reasons"))


def edit_statuses(edits: DataFrame, dim: DataFrame) -> DataFrame:
    """applied, duplicate, not_found or invalid for every change.

    The first valid change per id is found with a grouped minimum (partial
    aggregation on each map task) rather than a window over each id's changes.
    """
    checked = edits.join(validate_changes(edits).select("change_id", "valid"), "change_id")
    valid = checked.filter("valid")
    first = (valid.groupBy("client_employee_id")
             .agg(F.min(F.struct("changed_at", "change_id")).alias("_first"))
             .select("client_employee_id", F.col("_first.change_id").alias("_first_id")))
    known = dim.select("client_employee_id").withColumn("_known", F.lit(True))
    j = checked.join(first, "client_employee_id", "left").join(known, "client_employee_id", "left")
    exists = F.coalesce(F.col("_known"), F.lit(False))
    judged = (F.when(F.col("change_kind") == "create", F.when(exists, "duplicate").otherwise("applied"))
              .otherwise(F.when(exists, "applied").otherwise("not_found")))
    status = (F.when(~F.col("valid"), "invalid")
              .when(F.col("change_id") == F.col("_first_id"), judged)
              .otherwise("duplicate"))
    return j.select("change_id", "client_employee_id", "change_kind", status.alias("status"))


def _applied(edits: DataFrame, statuses: DataFrame, kind: str) -> DataFrame:
    ok = statuses.filter((F.col("status") == "applied") & (F.col("change_kind") == kind)).select("change_id")
    return edits.join(ok, "change_id", "left_semi")


def _created(change: Column) -> dict[str, Column]:
    """The row that a create makes, as far as its fields are not NULL."""
    recent = F.coalesce(change["recent_hire_date"], change["hire_date"])
    return {
        **{f: change[f] for f in ["client_employee_id", *PATCHABLE]},
        "recent_hire_date": recent,
        "tenure": E.tenure_floored(recent, F.to_date(change["changed_at"])),
        "is_rehired": ~change["hire_date"].eqNullSafe(recent),
        "term_date": F.lit(None),
        "is_active": F.lit(True),
        "is_early_attrition": F.lit(False),
        "source_file": F.lit("api"),
    }


def _patched(row: Column, change: Column) -> dict[str, Column]:
    """The fields of a row after a patch; tenure and flags follow only the dates that it sets."""
    listed = {f: F.coalesce(F.array_contains(change["set_fields"], F.lit(f)), F.lit(False)) for f in PATCHABLE}
    new = {f: F.when(listed[f], change[f]).otherwise(row[f]) for f in PATCHABLE}
    start, term = F.coalesce(new["recent_hire_date"], new["hire_date"]), new["term_date"]
    redo = (listed["term_date"] | listed["recent_hire_date"]) & start.isNotNull()
    tenure = E.tenure_floored(start, F.coalesce(term, F.to_date(change["changed_at"])))
    early = F.coalesce(F.datediff(term, start) < E.EARLY_ATTRITION_DAYS, F.lit(False))
    rehired = new["recent_hire_date"].isNotNull() & ~new["hire_date"].eqNullSafe(new["recent_hire_date"])
    return {
        **new,
        "tenure": F.when(redo, tenure).otherwise(row["tenure"]),
        "is_early_attrition": F.when(redo, early).otherwise(row["is_early_attrition"]),
        "is_rehired": F.when(listed["hire_date"] | listed["recent_hire_date"], rehired).otherwise(row["is_rehired"]),
    }


def _deleted(row: Column, change: Column) -> dict[str, Column]:
    """The fields that a soft delete changes: an open employment ends on the day of the change."""
    today, recent = F.to_date(change["changed_at"]), row["recent_hire_date"]
    redo = row["term_date"].isNull() & recent.isNotNull()
    early = F.datediff(today, recent) < E.EARLY_ATTRITION_DAYS
    return {
        "tenure": F.when(redo, E.tenure_floored(recent, today)).otherwise(row["tenure"]),
        "is_early_attrition": F.when(redo, early).otherwise(row["is_early_attrition"]),
        "term_date": F.coalesce(row["term_date"], today),
        "is_active": F.lit(False),
    }


def _dim_row(fields: dict[str, Column], change: Column, row: Column | None = None) -> list[Column]:
    """Dimension columns from the changed ``fields``, else those of ``row``, loaded at the time of the change."""
    fields = {**fields, "loaded_at": change["changed_at"]}
    return [(fields[f.name] if f.name in fields else row[f.name]).cast(f.dataType).alias(f.name) for f in DIM_EMPLOYEES.fields]


def row_after(row: Column, change: Column) -> Column:
    """An employee's dimension row, as a struct, after one applied change of any kind."""
    kinds = {"create": _dim_row(_created(change), change), "patch": _dim_row(_patched(row, change), change, row)}
    after = F.struct(*_dim_row(_deleted(row, change), change, row))
    for kind, fields in kinds.items():
        after = F.when(change["change_kind"] == kind, F.struct(*fields)).otherwise(after)
    return after


def _met(dim: DataFrame, changes: DataFrame) -> DataFrame:
    """Each change, as a struct, beside the row of its employee."""
    rows = dim.select("client_employee_id", F.struct(*DIM_COLUMNS).alias("row"))
    return rows.join(changes.select("client_employee_id", F.struct(*changes.columns).alias("change")), "client_employee_id")


def create_employees(edits: DataFrame, statuses: DataFrame) -> DataFrame:
    """New dimension rows from applied creates."""
    c = _applied(edits, statuses, "create").select(F.struct(*edits.columns).alias("change"))
    return c.select(*_dim_row(_created(F.col("change")), F.col("change")))


def patch_employees(edits: DataFrame, statuses: DataFrame, dim: DataFrame) -> DataFrame:
    """Full dimension rows after applying each applied patch."""
    row, change = F.col("row"), F.col("change")
    return _met(dim, _applied(edits, statuses, "patch")).select(*_dim_row(_patched(row, change), change, row))


def soft_delete_employees(edits: DataFrame, statuses: DataFrame, dim: DataFrame) -> DataFrame:
    """Full dimension rows after applying each applied delete."""
    row, change = F.col("row"), F.col("change")
    return _met(dim, _applied(edits, statuses, "delete")).select(*_dim_row(_deleted(row, change), change, row))


def apply_edits(dim: DataFrame, edits: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The new dimension and the status of every change."""
    statuses = edit_statuses(edits, dim)
    patched = patch_employees(edits, statuses, dim)
    deleted = soft_delete_employees(edits, statuses, dim)
    created = create_employees(edits, statuses)
    changed = patched.select("client_employee_id").unionByName(deleted.select("client_employee_id"))
    kept = dim.join(changed, "client_employee_id", "left_anti")
    return kept.unionByName(patched).unionByName(deleted).unionByName(created), statuses


def outcomes_in_order(edits: DataFrame, dim: DataFrame) -> DataFrame:
    """All changes with their ``outcome`` when each meets the dimension as the ones before it left it.

    Deleted employees stay in the dimension, so an employee is there from the first valid create on.
    That needs one grouped minimum, whatever the number of changes.
    """
    place = F.struct("changed_at", "change_id")
    checked = edits.join(validate_changes(edits).select("change_id", "valid"), "change_id")
    created = checked.where("valid AND change_kind = 'create'").groupBy("client_employee_id").agg(F.min(place).alias("_created"))
    known = dim.select("client_employee_id", F.lit(True).alias("_known"))
    present = F.col("_known").isNotNull() | F.coalesce(F.col("_created") < place, F.lit(False))
    creates = F.col("change_kind") == "create"
    outcome = (F.when(~F.col("valid"), "invalid").when(creates & present, "already_there")
               .when(~creates & ~present, "not_found").otherwise("applied"))
    return checked.join(created, "client_employee_id", "left").join(known, "client_employee_id", "left") \
        .select(*edits.columns, outcome.alias("outcome"))


def apply_in_order(dim: DataFrame, edits: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The dimension after all changes, each applied on top of the one before, and every change's outcome.

    An employee's changes are folded over its row in order; employees without changes are not shuffled
    with them.
    """
    outcomes = outcomes_in_order(edits, dim)
    place = ["changed_at", "change_id"]
    change = F.struct(*place, *[c for c in edits.columns if c not in place])
    changes = outcomes.where("outcome = 'applied'").groupBy("client_employee_id").agg(F.sort_array(F.collect_list(change)).alias("changes"))
    rows = changes.join(dim.select("client_employee_id", F.struct(*DIM_COLUMNS).alias("row")), "client_employee_id", "left")
    edited = rows.select(F.aggregate("changes", F.col("row"), row_after).alias("row")).select("row.*")
    kept = dim.select(*DIM_COLUMNS).join(changes, "client_employee_id", "left_anti")
    return kept.unionByName(edited), outcomes.select("change_id", "client_employee_id", "change_kind", "changed_at", "outcome")

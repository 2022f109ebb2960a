"""Batch lookups: a table of requests answered with joins, not one query per request.

A request's filters become equi-join keys: an employee id joins on the id, and a
search term on a piece of the texts that contain it.  Requests with equal filters
are answered once.  Timesheet searches without an employee are answered from
punch counts per day and department (a department term is matched against the
distinct department names only).  A page is located by counts over ranges of the
sort key - ranges of employee ids, days and parts of a day - so only the rows of
its own ranges are fetched and sorted, however deep it lies.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftledger.functions import cleanse as C
from shiftledger.functions.wall_clock import MICROS_PER_MINUTE, micros
from shiftledger.operators.paging import holding_page, page_rows, with_rows_before
from shiftledger.operators.text_search import candidates, pattern_pieces
from shiftledger.plans.reports import summary_measures
from shiftledger.session import materialized

PAGED_KINDS = ["list_employees", "list_timesheets", "employee_timesheets"]
ID_KINDS = ["get_employee", "employee_timesheets", "timesheet_summary"]
DEFAULT_PAGE_SIZE = 50
MAX_PAGE_SIZE = 100

# Punches of a day are counted and sorted by parts of this many minutes.
PART_MINUTES = 10

# Employees are counted and sorted by ranges of up to 2 ** RANGE_BITS ids.
RANGE_BITS = 10


def with_paging(req: DataFrame) -> DataFrame:
    page = F.coalesce(F.col("page"), F.lit(1))
    size = F.coalesce(F.col("page_size"), F.lit(DEFAULT_PAGE_SIZE))
    return req.withColumn("_page", page).withColumn("_size", size)


def validate_requests(req: DataFrame) -> DataFrame:
    """Each request with valid flag and the reasons it is refused."""
    r = with_paging(req)
    kind = F.col("request_kind")
    paged = kind.isin(PAGED_KINDS)
    reasons = C.failing_fields([
        ("page", paged & (F.col("_page") < 1)),
        ("page_size", paged & ((F.col("_size") < 1) | (F.col("_size") > MAX_PAGE_SIZE))),
        ("employee_id", kind.isin(ID_KINDS) & C.is_blank("employee_id")),
    ])
    return r.select("request_id", "request_kind", (F.size(reasons) == 0).alias("valid"),
                    reasons.alias("reasons"))


def valid_requests(req: DataFrame, kind: str) -> DataFrame:
    checked = validate_requests(req.filter(F.col("request_kind") == kind))
    ok = checked.filter("valid").select("request_id")
    return with_paging(req.filter(F.col("request_kind") == kind).join(ok, "request_id", "left_semi"))


def contains_pattern(term) -> object:
    """A LIKE pattern that finds ``term`` anywhere, case-insensitively.

    In the term, % matches any run of characters, _ any one character, and a
    backslash makes the next character literal (a backslash before an
    ordinary character is simply dropped).
    """
    normalised = F.regexp_replace(term, r"(\\[\\%_])|\\(.)", "$1$2")
    return F.concat(F.lit("%"), normalised, F.lit("%"))


def text_match(value, pattern) -> object:
    return F.coalesce(F.ilike(value, pattern), F.lit(False))


# ---------------------------------------------------------------- employees

_EMPLOYEE_TEXTS = ["fullname", "work_email", "client_employee_id", "job_title"]


def _employee_asks(requests: DataFrame) -> DataFrame:
    """Requests with their filters and ``ask``, a text that equal filters share.

    ``term`` and ``unit`` are the patterns of the search and the department, '' where there is none.
    """
    pattern = {name: F.coalesce(contains_pattern(F.nullif(c, F.lit(""))), F.lit("")) for name, c in (("term", "search"), ("unit", "department"))}
    asked = requests.select("request_id", "_page", "_size", pattern["term"].alias("term"), pattern["unit"].alias("unit"),
                            F.col("is_active").alias("active"))
    return materialized(asked.withColumn("ask", F.to_json(F.struct("term", "unit", "active"))))


def _matches_of(patterns: DataFrame, name: str, rows: DataFrame, key: str, texts: list[str]) -> DataFrame:
    """Rows with each pattern (column ``name``) that one of their texts matches.

    A pattern without any text to look for differs from others only in its wildcards.  Such patterns are
    few, so each row is checked against all of them.
    """
    has_text = F.size(pattern_pieces(F.col(name))) > 0
    found = candidates(rows, key, texts, patterns.where(has_text).select(F.col(name).alias("ask"), F.col(name).alias("pattern")))
    wild = F.array(*(F.lit(r[0]) for r in patterns.where(~has_text).collect())).cast("array<string>")
    pairs = rows.join(found.withColumnRenamed("ask", name), key).select(*rows.columns, name) \
        .unionByName(rows.withColumn(name, F.explode(wild)))
    return pairs.where(reduce(or_, [text_match(F.col(c), F.col(name)) for c in texts]))


class _EmployeeSearch:
    """What many employee searches match, worked out once for each term and each department pattern.

    ``people`` has every employee once for each term that they match, and once for no term.  A search is
    their rows with its term, its departments and its active flag, so counts come from sums over these.
    """

    def __init__(self, asked: DataFrame, dim: DataFrame):
        self.asks = asked.select("ask", "term", "unit", "active").distinct()
        tasks = dim.sparkSession.sparkContext.defaultParallelism
        in_order = dim.select("client_employee_id", "fullname", "department_name", "is_active", "work_email", "job_title") \
            .repartitionByRange(tasks, "client_employee_id").sortWithinPartitions("client_employee_id")
        # Numbers rise with the id, so numbers that share all but the last bits are a range of ids.
        everyone = materialized(in_order.withColumn("_row", F.monotonically_increasing_id()))
        terms, units = (asked.select(c).where(F.col(c) != "").distinct() for c in ("term", "unit"))
        self.people = materialized(_matches_of(terms, "term", everyone, "_row", _EMPLOYEE_TEXTS)
                                   .unionByName(everyone.withColumn("term", F.lit("")))
                                   .withColumn("_range", F.shiftright("_row", RANGE_BITS)).drop("_row", "work_email", "job_title"))
        names = everyone.select("department_name").where("department_name IS NOT NULL").distinct()
        self.departments = materialized(_matches_of(units, "unit", names, "department_name", ["department_name"]))

    def of(self, searches: DataFrame, people: DataFrame, on: list[str]) -> DataFrame:
        """Join ``searches`` (term, unit, active, ``on``) with the rows that they match."""
        by_department = searches.where("unit != ''").join(self.departments, "unit").join(people, ["term", "department_name", *on])
        others = searches.where("unit = ''").join(people, ["term", *on])
        return by_department.unionByName(others).where("active IS NULL OR active = is_active")

    def counts(self, ranges: list[str]) -> DataFrame:
        """Matches of each ask as ``n``, also by range if ``ranges`` names it."""
        cells = self.people.groupBy("term", "department_name", "is_active", *ranges).agg(F.count(F.lit(1)).alias("n"))
        return self.of(self.asks, cells, []).groupBy("ask", *ranges).agg(F.sum("n").alias("n"))


def list_employees_pages(req: DataFrame, dim: DataFrame) -> DataFrame:
    """The page of each search; equal pages of equal searches are fetched once."""
    asked = _employee_asks(valid_requests(req, "list_employees"))
    search = _EmployeeSearch(asked, dim)
    counts = with_rows_before(search.counts(["_range"]), ["ask"], [F.col("_range")])
    page = ["ask", "_page", "_size"]
    needed = holding_page(asked.select(*page, "term", "unit", "active").distinct().join(counts, "ask"))
    rows = page_rows(search.of(needed, search.people, ["_range"]), [*page, "_range"], [F.col("client_employee_id")])
    return rows.join(asked.select("request_id", *page), page).select(
        "request_id", "position", "client_employee_id", "fullname", "department_name", "is_active")


def list_employees_totals(req: DataFrame, dim: DataFrame) -> DataFrame:
    asked = _employee_asks(valid_requests(req, "list_employees"))
    counts = _EmployeeSearch(asked, dim).counts([]).withColumnRenamed("n", "total")
    out = asked.join(counts, "ask", "left")
    total = F.coalesce(F.col("total"), F.lit(0)).cast("long")
    pages = F.when(total == 0, F.lit(0)).otherwise(F.ceil(total / F.col("_size"))).cast("long")
    return out.select("request_id", total.alias("total"), pages.alias("pages"))


def get_employee_lookups(req: DataFrame, dim: DataFrame) -> DataFrame:
    r = req.filter(F.col("request_kind") == "get_employee").select(
        "request_id", F.nullif(F.col("employee_id"), F.lit("")).alias("client_employee_id"))
    cols = ["client_employee_id", "fullname", "work_email", "department_name", "hire_date",
            "term_date", "tenure", "is_active"]
    found = dim.select(*cols).withColumn("found", F.lit(True))
    j = r.join(found, "client_employee_id", "left")
    return j.select("request_id", F.coalesce(F.col("found"), F.lit(False)).alias("found"),
                    *[F.when(F.col("found"), F.col(c)).alias(c) for c in cols])


# ---------------------------------------------------------------- timesheets

_PUNCH_OUT = ["client_employee_id", "punch_apply_date", "punch_in_datetime", "punch_out_datetime",
              "department_name", "hours_worked"]


def _newest_first() -> list:
    return [F.col("punch_apply_date").desc(), F.col("punch_in_datetime").desc(),
            F.col("client_employee_id").asc()]


def _in_range(date_col, start, end):
    return (start.isNull() | (date_col >= start)) & (end.isNull() | (date_col <= end))


def _timesheet_requests(requests: DataFrame) -> DataFrame:
    emp = F.nullif(F.col("employee_id"), F.lit(""))
    return requests.select("request_id", "_page", "_size", emp.alias("_emp"),
                           F.col("start_date").alias("_start"), F.col("end_date").alias("_end"),
                           contains_pattern(F.col("department")).alias("_dept_pat"))


def _employee_matches_ts(r: DataFrame, punches: DataFrame) -> DataFrame:
    """Requests naming an employee: an equi-join on the id, then date and department filters."""
    date_ok = _in_range(F.col("punch_apply_date"), F.col("_start"), F.col("_end"))
    dept_ok = F.col("_dept_pat").isNull() | text_match(F.col("department_name"), F.col("_dept_pat"))
    return (punches.join(r.filter(F.col("_emp").isNotNull()), punches["client_employee_id"] == F.col("_emp"))
            .filter(date_ok & dept_ok))


def _request_days(r: DataFrame, punches: DataFrame) -> DataFrame:
    """Requests without an employee: matching punch counts per request and work day.

    Punches are first counted per (day, department); a department term is
    matched against the distinct department names only; a request without a
    term takes every department.
    """
    cells = punches.groupBy("punch_apply_date", "department_name").agg(F.count(F.lit(1)).alias("n"))
    open_reqs = r.filter(F.col("_emp").isNull())
    by_term = (_named_departments(open_reqs, cells).join(open_reqs, "request_id").join(cells, "department_name"))
    day_cells = cells.groupBy("punch_apply_date").agg(F.sum("n").alias("n"))
    lo, hi = day_cells.agg(F.min("punch_apply_date"), F.max("punch_apply_date")).first()
    lo, hi = F.lit(lo).cast("date"), F.lit(hi).cast("date")
    any_dept = (open_reqs.filter(F.col("_dept_pat").isNull())
                .withColumn("_from", F.greatest(F.coalesce("_start", lo), lo))
                .withColumn("_to", F.least(F.coalesce("_end", hi), hi))
                .filter(F.col("_from") <= F.col("_to"))
                .withColumn("punch_apply_date", F.explode(F.sequence("_from", "_to")))
                .join(day_cells, "punch_apply_date"))
    cols = ["request_id", "_page", "_size", "_dept_pat", "punch_apply_date", "n"]
    return (by_term.filter(_in_range(F.col("punch_apply_date"), F.col("_start"), F.col("_end")))
            .select(*cols).unionByName(any_dept.select(*cols))
            .groupBy("request_id", "_page", "_size", "_dept_pat", "punch_apply_date")
            .agg(F.sum("n").alias("n")))


def _named_departments(requests: DataFrame, cells: DataFrame) -> DataFrame:
    """The department names that each request's term matches: (request_id, department_name)."""
    names = cells.select("department_name").filter(F.col("department_name").isNotNull()).distinct()
    terms = requests.filter(F.col("_dept_pat").isNotNull()).select(F.col("request_id").alias("ask"), F.col("_dept_pat").alias("pattern"))
    found = candidates(names, "department_name", ["department_name"], terms)
    # A term of wildcards only asks for names of a least length: it joins on every length from there on.
    wild = terms.where(F.size(pattern_pieces(F.col("pattern"))) == 0)
    longest = names.agg(F.max(F.length("department_name"))).first()[0] or 0
    least = F.length(F.regexp_replace("pattern", "[^_]", ""))
    lengths = wild.where(least <= longest).select("ask", F.explode(F.sequence(least, F.lit(longest))).alias("_length"))
    found = found.unionByName(names.withColumn("_length", F.length("department_name")).join(lengths, "_length").drop("_length"))
    return found.join(terms, "ask").where(text_match(F.col("department_name"), F.col("pattern"))) \
        .select(F.col("ask").alias("request_id"), "department_name")


def _newest_pages(days: DataFrame, rows_of, order: list) -> DataFrame:
    """The pages of requests whose matches are counted by day (request_id, _page, _size, punch_apply_date, n).

    ``rows_of`` gives the matches on given days.  They are counted again by parts of the day, and only
    the parts that hold rows of the page are sorted.
    """
    newest_day = [F.col("punch_apply_date").desc()]
    needed = materialized(holding_page(with_rows_before(days, ["request_id"], newest_day)).drop("n"))
    part = F.floor(micros(F.col("punch_in_datetime")) / (PART_MINUTES * MICROS_PER_MINUTE)).alias("_part")
    rows = rows_of(needed).select("*", part)
    of_day = ["request_id", "punch_apply_date"]
    counts = rows.groupBy(*of_day, "_part", "_page", "_size", F.col("before").alias("_days_before")).agg(F.count(F.lit(1)).alias("n"))
    located = with_rows_before(counts, of_day, [F.col("_part").desc()]) \
        .withColumn("before", F.col("before") + F.col("_days_before"))
    held = holding_page(located).select(*of_day, "_part", "before")
    return page_rows(rows.drop("before").join(held, [*of_day, "_part"]), [*of_day, "_part"], order)


def _counted_by_day(matches: DataFrame) -> DataFrame:
    return matches.groupBy("request_id", "_page", "_size", "punch_apply_date").agg(F.count(F.lit(1)).alias("n"))


def _on_days(matches: DataFrame, days: DataFrame) -> DataFrame:
    return matches.join(days.select("request_id", "punch_apply_date", "before"), ["request_id", "punch_apply_date"])


def list_timesheets_pages(req: DataFrame, stg: DataFrame) -> DataFrame:
    requests = valid_requests(req, "list_timesheets")
    r = _timesheet_requests(requests)
    punches = stg.select(*_PUNCH_OUT)
    cols = ["request_id", "position", "client_employee_id", "punch_apply_date", "punch_in_datetime",
            "punch_out_datetime", "department_name", "hours_worked"]
    own = _employee_matches_ts(r, punches)

    def of_departments(days: DataFrame) -> DataFrame:
        rows = punches.join(days, "punch_apply_date")
        return rows.filter(F.col("_dept_pat").isNull() | text_match(F.col("department_name"), F.col("_dept_pat")))

    by_employee = _newest_pages(_counted_by_day(own), lambda days: _on_days(own, days), _newest_first())
    by_day = _newest_pages(_request_days(r, punches), of_departments, _newest_first())
    return by_employee.select(*cols).unionByName(by_day.select(*cols))


def list_timesheets_totals(req: DataFrame, stg: DataFrame) -> DataFrame:
    requests = valid_requests(req, "list_timesheets")
    r = _timesheet_requests(requests)
    punches = stg.select(*_PUNCH_OUT)
    by_employee = _employee_matches_ts(r, punches).groupBy("request_id").agg(F.count(F.lit(1)).alias("total"))
    by_day = _request_days(r, punches).groupBy("request_id").agg(F.sum("n").alias("total"))
    counts = by_employee.unionByName(by_day)
    return (requests.select("request_id").join(counts, "request_id", "left")
            .select("request_id", F.coalesce("total", F.lit(0)).cast("long").alias("total")))


def _one_employee(requests: DataFrame, stg: DataFrame) -> DataFrame:
    """Punches of each request's employee within its date range."""
    r = requests.select("request_id", "_page", "_size", F.col("employee_id").alias("client_employee_id"),
                        F.col("start_date").alias("_start"), F.col("end_date").alias("_end"))
    return (stg.join(r, "client_employee_id")
            .filter(_in_range(F.col("punch_apply_date"), F.col("_start"), F.col("_end"))))


def employee_timesheet_pages(req: DataFrame, stg: DataFrame) -> DataFrame:
    requests = valid_requests(req, "employee_timesheets")
    known = stg.select("client_employee_id").dropDuplicates()
    flagged = requests.join(known.withColumn("_known", F.lit(True)),
                            requests["employee_id"] == known["client_employee_id"], "left")
    missing = (flagged.filter(F.col("_known").isNull())
               .select("request_id", F.lit(False).alias("found"), F.lit(None).cast("long").alias("position"),
                       *[F.lit(None).cast(t).alias(c) for c, t in [
                           ("punch_apply_date", "date"), ("punch_in_datetime", "timestamp_ntz"),
                           ("punch_out_datetime", "timestamp_ntz"), ("department_name", "string"),
                           ("hours_worked", "decimal(5,2)")]]))
    own = _one_employee(requests, stg)
    page = _newest_pages(_counted_by_day(own), lambda days: _on_days(own, days), [F.col("punch_in_datetime").desc()])
    rows = page.select("request_id", F.lit(True).alias("found"), "position", "punch_apply_date",
                       "punch_in_datetime", "punch_out_datetime", "department_name", "hours_worked")
    return rows.unionByName(missing)


def timesheet_summaries(req: DataFrame, stg: DataFrame) -> DataFrame:
    requests = valid_requests(req, "timesheet_summary")
    agg = _one_employee(requests, stg).groupBy("request_id").agg(*summary_measures())
    j = requests.select("request_id").join(agg, "request_id", "left")
    found = F.col("total_records").isNotNull()
    return j.select("request_id", found.alias("found"), "total_records", "total_hours_worked",
                    "first_punch_date", "last_punch_date", "unique_departments")


def employee_presence(req: DataFrame, dim: DataFrame, stg: DataFrame) -> DataFrame:
    named = (req.filter(F.col("employee_id").isNotNull())
             .groupBy("employee_id").agg(F.count(F.lit(1)).alias("requests")))
    in_dim = dim.select(F.col("client_employee_id").alias("employee_id")).withColumn("in_dimension", F.lit(True))
    has = (stg.select(F.col("client_employee_id").alias("employee_id")).dropDuplicates()
           .withColumn("has_punches", F.lit(True)))
    j = named.join(in_dim, "employee_id", "left").join(has, "employee_id", "left")
    return j.select("employee_id", F.coalesce("in_dimension", F.lit(False)).alias("in_dimension"),
                    F.coalesce("has_punches", F.lit(False)).alias("has_punches"), "requests")

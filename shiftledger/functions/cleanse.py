"""Column expressions that type and clean raw extract text.

Every function returns built-in Spark expressions, so the whole cleansing step
stays inside whole-stage code generation.  Guards are regular expressions with
constant patterns (compiled once per task); values that pass a guard are cast
with ``try_cast`` so that an impossible value yields NULL instead of failing.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Shape guards, written as Java regular expressions.  \z anchors at the very
# end of the text, so a trailing line break does not pass.
HOURS_SHAPE = r"^\d+(\.\d+)?\z"
ISO_DATE_SHAPE = r"^\d{4}-\d{2}-\d{2}\z"
US_DATE_SHAPE = r"^(\d{2})/(\d{2})/(\d{4})\z"
COMPACT_DATE_SHAPE = r"^(\d{4})(\d{2})(\d{2})\z"
TIMESTAMP_GUARD = r"^\d{4}-\d{2}-\d{2}[ t]\d{2}:\d{2}:\d{2}"
TIMESTAMP_FULL = r"^(\d{4}-\d{2}-\d{2})[ t](\d{2}:\d{2}:\d{2})(\.\d+)?(Z|[+-]\d{2}:\d{2})?\z"
INTEGER_SHAPE = r"^\s*[+-]?\d+\s*\z"
MULTIVALUE_SEPARATOR = r"\s*\|\s*"

# Words accepted for boolean fields, compared case-insensitively.
TRUE_WORDS = ["1", "t", "true", "y", "yes", "on"]
FALSE_WORDS = ["0", "f", "false", "n", "no", "off"]

# The text that stands for NULL in timesheet comments.
NULL_SENTINEL = "[NULL]"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_blank(c: str | Column) -> Column:
    """True for NULL or the empty string."""
    c = col(c)
    return c.isNull() | (c == F.lit(""))


def blank_to_null(c: str | Column) -> Column:
    """'' becomes NULL; other values, padded ones included, pass unchanged."""
    return F.nullif(col(c), F.lit(""))


def parse_date_flexible(c: str | Column) -> Column:
    """A date written YYYY-MM-DD, MM/DD/YYYY or YYYYMMDD that exists, else NULL."""
    c = col(c)
    iso = (F.when(c.rlike(ISO_DATE_SHAPE), c)
           .when(c.rlike(US_DATE_SHAPE), F.regexp_replace(c, US_DATE_SHAPE, "$3-$1-$2"))
           .when(c.rlike(COMPACT_DATE_SHAPE), F.regexp_replace(c, COMPACT_DATE_SHAPE, "$1-$2-$3")))
    return iso.try_cast("date")


def parse_iso_date(c: str | Column) -> Column:
    """A date shaped exactly dddd-dd-dd, cast; NULL when the shape differs.

    A shaped but impossible date (2025-02-30) also gives NULL; pair with
    :func:`iso_date_shaped` to tell the two apart.
    """
    c = col(c)
    return F.when(c.rlike(ISO_DATE_SHAPE), c.try_cast("date"))


def parse_guarded_timestamp(c: str | Column) -> Column:
    """A punch or schedule timestamp, or NULL.

    Only text of the form date, a space or lowercase t, hh:mm:ss, an optional
    fraction (truncated to microseconds) and an optional zone (ignored) is
    cast; an impossible date or time gives NULL.  Pair with
    :func:`timestamp_shaped` to tell text that merely fails the guard (NULL,
    kept) from shaped text that is invalid (rejected).
    """
    c = col(c)
    canonical = F.concat(F.substring(c, 1, 10), F.lit(" "), F.substring(c, 12, 1 << 20))
    return F.when(c.rlike(TIMESTAMP_FULL), canonical.try_cast("timestamp_ntz"))


def timestamp_shaped(c: str | Column) -> Column:
    """True when the text starts with date, a space or lowercase t, and hh:mm:ss."""
    return F.coalesce(col(c).rlike(TIMESTAMP_GUARD), F.lit(False))


def hours_shaped(c: str | Column) -> Column:
    return F.coalesce(col(c).rlike(HOURS_SHAPE), F.lit(False))


def iso_date_shaped(c: str | Column) -> Column:
    return F.coalesce(col(c).rlike(ISO_DATE_SHAPE), F.lit(False))


def parse_hours(c: str | Column) -> Column:
    """Hours as decimal(5,2), rounded half up; NULL unless digits with optional .digits."""
    c = col(c)
    return F.when(c.rlike(HOURS_SHAPE), c.try_cast("decimal(5,2)"))


def parse_decimal_4_1(c: str | Column) -> Column:
    """A decimal rounded half up to one place, NULL when blank or not a decimal under 1000."""
    return blank_to_null(c).try_cast("decimal(4,1)")


def parse_integer(c: str | Column) -> Column:
    """A whole number, NULL when blank or not an integer (37.5 is not one)."""
    c = col(c)
    return F.when(c.rlike(INTEGER_SHAPE), c.try_cast("int"))


def parse_boolean_word(c: str | Column) -> Column:
    """Boolean words, case-insensitively; anything else is NULL."""
    lowered = F.lower(col(c))
    return (F.when(lowered.isin(TRUE_WORDS), F.lit(True))
            .when(lowered.isin(FALSE_WORDS), F.lit(False)))


def unparsed(raw: str | Column, typed: Column) -> Column:
    """True when an optional field has text but its typed value is NULL."""
    return ~is_blank(raw) & typed.isNull()


def split_multivalue(c: str | Column, blank_is_empty: bool) -> Column:
    """Split pipe-separated text, dropping white space beside each pipe.

    Order, repeats, empty elements and outer white space are kept.  ``''``
    gives an empty array when ``blank_is_empty`` and NULL otherwise.
    """
    c = col(c)
    blank = F.array().cast("array<string>") if blank_is_empty else F.lit(None).cast("array<string>")
    return F.when(c == F.lit(""), blank).otherwise(F.split(c, MULTIVALUE_SEPARATOR, -1))


def strip_department_prefix(name: str | Column, department_id: str | Column) -> Column:
    """Remove a leading '<department_id> - ' from a department name, then trim spaces.

    The id is matched literally and case-insensitively, followed by optional
    white space, one dash and optional white space.  A NULL id or name gives
    NULL; a name that does not start that way is only trimmed.
    """
    name, department_id = col(name), col(department_id)
    id_len = F.length(department_id)
    head = F.substring(name, F.lit(1), id_len)
    rest = F.substring(name, id_len + 1, F.lit(1 << 30))
    starts_with_id = (F.lower(head) == F.lower(department_id)) & (F.length(head) == id_len)
    has_dash = rest.rlike(r"^\s*-")
    stripped = F.when(starts_with_id & has_dash, F.regexp_replace(rest, r"^\s*-\s*", "")).otherwise(name)
    return F.when(department_id.isNotNull(), F.trim(stripped))


def first_failure(reasons: Column, raw_by_field: dict[str, Column]) -> Column:
    """The raw text of the first field named in ``reasons``."""
    first = F.element_at(reasons, 1)
    expr = None
    for field, raw in raw_by_field.items():
        expr = F.when(first == F.lit(field), raw) if expr is None else expr.when(first == F.lit(field), raw)
    return expr


def failing_fields(checks: list[tuple[str, Column]]) -> Column:
    """Names of the failing checks, in the given order, as array<string>.

    Built by concatenating one- or zero-element arrays, which stays inside
    generated code (a lambda filter would fall back to interpretation).
    """
    empty = F.array().cast("array<string>")
    return F.concat(*[F.when(F.coalesce(fail, F.lit(False)), F.array(F.lit(name))).otherwise(empty)
                      for name, fail in checks])

"""Format-preserving pseudonyms for personal numbers and dates in texts.

Every value found is checked first: card numbers by their check digit, network
addresses by the range of their parts, dates against the calendar.  A keyed
Feistel permutation then maps it to another value of the same format, which
passes the same check.  Equal values get equal pseudonyms in all documents, and
different values different ones, so records stay linked while nobody can read
them without the key.  Mail addresses and secret tokens are not numbers; they
get a keyed hash in their own form.

Card numbers are told from digits around them, such as an expiry date, by their
check digit.  A date such as 05/12/1990 is read month first, and day first only
if it must be.

Values that fail their check stay as they are.  Null texts stay null.  Other
columns and repeated rows are kept.  Everything runs as SQL expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftledger.sources.tables import read_table

#: What values look like, by kind; the first kind that fits counts.
PATTERNS = {
    "mail": r"(?<![\w.+-])[\w.+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+",
    "phone": r"(?<![\w+])\+\d{1,3}[ -]?\(?\d{3}\)?[ -]?\d{3}[ -]?\d{4}(?!\d)"
             r"|(?<![\w+])\+[1-9](?:[ .-]?\(?\d\)?){7,14}(?!\d)"
             r"|(?<![\w+.-])(?:1[ .-])?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}(?![\w-])",
    "address": r"(?<![\w.])\d{1,3}(?:\.\d{1,3}){3}(?![\w]|\.\d)",
    "date": r"(?<![\w./-])(?:\d{4}-\d\d-\d\d|\d\d\.\d\d\.\d{4}|\d\d/\d\d/\d{4}|\d\d-\d\d-\d{4})(?=[Tt]\d\d|(?![\w/-]))",
    "trunk": r"(?<![\w+.-])(?=\(?0(?:[ /)-]{0,2}\d){8,10}(?![ -]?\d))\(?0[1-9]\d{0,3}\)?(?:[ /-]\d{2,8}){1,4}(?![\w-])",
    "card": r"(?<![\w-])\d(?:[ -]?\d){12,18}(?![\w-])",
    "token": r"(?<![A-Za-z0-9])(?=[a-f]*\d)(?:[0-9a-f]{32,128}|(?=\d*[A-F])[0-9A-F]{32,128})(?![A-Za-z0-9])",
}
ANY = "|".join(PATTERNS.values())
#: Where a card number may end: other digits can follow, such as its expiry date.
_CARD_END = r"(?![\w@]|-[A-Za-z_])"
#: Card numbers in their usual groups, also between other digits; behind those, groups must begin as issuers' numbers do.
CARDS = (r"(?:(?<![\w-])(?<!\d )|(?<=\d[ /-])(?=\d{13}|[3-6]|2[2-7]))"
         r"(?=((?:\d{4}[ -]?\d{4}[ -]?\d{4}[ -]?\d{4}|\d{4}[ -]?\d{6}[ -]?\d{4,5}|\d{13,19})" + _CARD_END + "))")
#: Dates from FIRST_DAY on, 250 * 292 of them, are permuted among each other.
FIRST_DAY, _DAYS = "DATE'1900-01-01'", (250, 292)
_ROUNDS = 10


def _quoted(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def feistel(left: str, right: str, left_size: str, right_size: str, key: str, tweak: str) -> str:
    """SQL for a keyed permutation of pairs (a, b) with 0 <= a < left_size and 0 <= b < right_size."""
    mixed = f"cast(conv(substr(sha2(concat_ws(',', {_quoted(key)}, {tweak}, i, s.b), 256), 1, 15), 16, 10) AS bigint)"
    size = f"if(i % 2 = 0, {left_size}, {right_size})"
    return (f"aggregate(sequence(0, {_ROUNDS - 1}), struct(cast({left} AS bigint) AS a, cast({right} AS bigint) AS b), "
            f"(s, i) -> struct(s.b AS a, pmod(s.a + pmod({mixed}, {size}), {size}) AS b))")


def permuted_digits(digits: str, key: str, tweak: str) -> str:
    """SQL for a keyed permutation of all digit strings of the same length (2 to 36 digits)."""
    half = f"(length({digits}) div 2)"
    rest = f"(length({digits}) - length({digits}) div 2)"
    pair = feistel(f"left({digits}, {half})", f"right({digits}, {rest})",
                   f"cast(rpad('1', {half} + 1, '0') AS bigint)", f"cast(rpad('1', {rest} + 1, '0') AS bigint)", key, tweak)
    return f"transform(array({pair}), p -> concat(lpad(p.a, {half}, '0'), lpad(p.b, {rest}, '0')))[0]"


def check_sum(digits: str) -> str:
    """SQL for the weighted digit sum of a number without its check digit: every other digit from the right doubled."""
    return (f"aggregate(sequence(1, length({digits})), 0L, (t, i) -> t + transform(array("
            f"cast(substr({digits}, -i, 1) AS int) * (1 + i % 2)), d -> d div 10 + d % 10)[0])")


def _refilled(shape: str, digits: str) -> str:
    """SQL that puts new digits in the places of the old ones and keeps all other characters."""
    return (f"aggregate(split({shape}, ''), struct('' AS t, 1 AS k), (s, c) -> if(c rlike '[0-9]', "
            f"struct(concat(s.t, substr({digits}, s.k, 1)) AS t, s.k + 1 AS k), struct(concat(s.t, c) AS t, s.k AS k)), s -> s.t)")


def _let(value: str, name: str, body: str) -> str:
    """SQL that computes ``value`` once and uses it by name."""
    return f"transform(array({value}), {name} -> {body})[0]"


def _valid(digits: str) -> str:
    """SQL: whether the last digit is the check digit of the others."""
    return f"({check_sum(f'left({digits}, length({digits}) - 1)')} + cast(right({digits}, 1) AS int)) % 10 = 0"


def _pattern() -> Column:
    """What to look for in ``text``: its valid card numbers, then values of any kind that do not run into one."""
    valid = _let(r"regexp_replace(m, '[^0-9]', '')", "d", _valid("d"))
    cards = F.when(F.col("text").rlike(r"\d(?:[ -]?\d){12}"), F.array_join(F.expr(
        f"filter(array_distinct(regexp_extract_all(text, {_quoted(CARDS)}, 1)), m -> {valid})"), "|"))
    apart = ANY.replace(PATTERNS["card"], r"(?<![\w-])\d(?:(?:[ -](?!(?:CARDS)(?!\d)))?\d){12,18}(?![\w-])")
    before, after = apart.split("CARDS")
    return F.when(cards != "", F.concat(F.lit(r"(?<![A-Za-z0-9_])(?:"), cards, F.lit(f"){_CARD_END}|{before}"), cards, F.lit(after))) \
        .otherwise(F.lit(ANY))


def _rules(key: str) -> dict[str, str]:
    """For each kind the SQL that turns a match ``m`` into its pseudonym."""
    digits = r"regexp_replace(m, '[^0-9]', '')"
    # All but the country code, which has two digits in numbers too short to tell.
    own = "if(length(d) > 10 OR m NOT LIKE '+%', least(length(d), 10), length(d) - 2)"
    phone = _let(digits, "d", _let(own, "k", _let("right(d, k)", "x", _let(
        f"concat(left(d, length(d) - k), {permuted_digits('x', key, _quoted('phone'))})", "n", _refilled("m", "n")))))
    number = _let("left(d, length(d) - 1)", "x", _let(
        permuted_digits("x", key, _quoted("card")), "y",
        _let(f"concat(y, (10 - {check_sum('y')} % 10) % 10)", "n", _refilled("m", "n"))))
    card = _let(digits, "d", f"if({_valid('d')}, {number}, m)")
    parts = r"transform(split(m, '\\.'), x -> cast(x AS bigint))"
    pair = feistel("o[0] * 256 + o[1]", "o[2] * 256 + o[3]", "65536", "65536", key, _quoted("address"))
    address = _let(parts, "o", f"if(array_max(o) > 255, m, {_let(pair, 'p', "concat_ws('.', p.a div 256, p.a % 256, p.b div 256, p.b % 256)")})")
    form = ("CASE WHEN m LIKE '____-%' THEN 'yyyy-MM-dd' WHEN m LIKE '__.%' THEN 'dd.MM.yyyy' "
            "WHEN left(m, 2) > '12' THEN if(m LIKE '__/%', 'dd/MM/yyyy', 'dd-MM-yyyy') "
            "WHEN m LIKE '__/%' THEN 'MM/dd/yyyy' ELSE 'MM-dd-yyyy' END")
    days = _let(f"datediff(to_date(try_to_timestamp(m, {form})), {FIRST_DAY})", "n", "n")
    one, two = _DAYS
    moved = feistel(f"n div {two}", f"n % {two}", str(one), str(two), key, _quoted("date"))
    date = _let(days, "n", f"if(n >= 0 AND n < {one * two}, "
                           f"{_let(moved, 'p', f'date_format(date_add({FIRST_DAY}, cast(p.a * {two} + p.b AS int)), {form})')}, m)")
    hashed = f"sha2(concat_ws(',', {_quoted(key)}, lower(m)), 512)"
    return {
        "mail": f"concat('u', left({hashed}, 16), '@mail.invalid')",
        "phone": phone, "trunk": phone, "address": address, "date": date, "card": card,
        "token": _let(f"left({hashed}, length(m))", "h", "if(m rlike '[A-F]', upper(h), h)"),
    }


def pseudonymise(docs: DataFrame, key: str) -> DataFrame:
    """Replace personal values in ``text``; adds n_replaced, the number of values changed."""
    cases = " ".join(f"WHEN m rlike {_quoted('^(?:' + PATTERNS[kind] + ')$')} THEN {rule}" for kind, rule in _rules(key).items())
    columns = [c for c in docs.columns if c != "n_replaced"]
    found = docs.select(*columns, _pattern().alias("_any")).withColumn("_found", F.regexp_extract_all("text", F.col("_any"), F.lit(0)))
    named = found.withColumn("_new", F.expr(f"transform(_found, m -> CASE {cases} ELSE m END)"))
    pieces = F.split("text", F.col("_any"), -1)
    filled = F.array_join(F.flatten(F.zip_with(pieces, "_new", lambda a, b: F.array(a, F.coalesce(b, F.lit(""))))), "")
    changed = F.size(F.filter(F.zip_with("_found", "_new", lambda a, b: a != b), lambda x: x))
    return named.select(*[F.when(F.size("_new") > 0, filled).otherwise(F.col("text")).alias("text") if c == "text" else c
                          for c in columns], F.coalesce(F.when(F.size("_new") > 0, changed), F.lit(0)).alias("n_replaced"))


def pseudonymous_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents with their personal values replaced under one key."""
    return pseudonymise(read_table(spark, root, "documents"), key="corpus pseudonyms, first key")

"""Find texts that contain a search term, for many terms at once, without comparing every pair.

Each text is cut into all its pieces of one to three characters.  A term's
longest stretch without wildcards is cut into pieces as long as it allows, and
the term meets only the texts that hold its rarest piece.  These candidates must
still be checked against the whole term.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftledger.session import materialized

LONGEST_PIECE = 3


def _cut(text: Column, size: Column) -> Column:
    """All substrings of this size; none if the text is shorter."""
    places = F.when(F.length(text) >= size, F.sequence(F.lit(1), F.length(text) - size + 1)).otherwise(F.array().cast("array<int>"))
    return F.transform(places, lambda i: F.substring(text, i, size))


def pattern_pieces(pattern: Column) -> Column:
    """Pieces that every text matching a LIKE pattern holds in lower case; none if it has wildcards only."""
    stretches = F.regexp_extract_all(F.lower(pattern), F.lit(r"(?s)((?:[^%_\\]|\\.)+)"), F.lit(1))
    plain = F.transform(stretches, lambda s: F.regexp_replace(s, r"(?s)\\(.)", "$1"))
    longest = F.coalesce(F.array_max(F.transform(plain, lambda s: F.struct(F.length(s), s.alias("text"))))["text"], F.lit(""))
    return F.filter(_cut(longest, F.least(F.length(longest), F.lit(LONGEST_PIECE))), lambda p: p != "")


def candidates(rows: DataFrame, key: str, texts: list[str], terms: DataFrame) -> DataFrame:
    """Pairs (ask, ``key``) where one of the row's texts may match; ``terms`` has ask and a LIKE pattern."""
    wanted = terms.select("ask", F.explode(F.array_distinct(pattern_pieces(F.col("pattern")))).alias("piece"))
    lowered = [F.lower(F.coalesce(F.col(t), F.lit(""))) for t in texts]
    pieces = F.array_distinct(F.flatten(F.array(*(_cut(t, F.lit(n)) for t in lowered for n in range(1, LONGEST_PIECE + 1)))))
    index = materialized(rows.select(key, F.explode(pieces).alias("piece"))
                         .join(wanted.select("piece").distinct(), "piece", "left_semi"))
    frequency = index.groupBy("piece").agg(F.count(F.lit(1)).alias("n"))
    rarest = wanted.join(frequency, "piece", "left").groupBy("ask") \
        .agg(F.min(F.struct(F.coalesce("n", F.lit(0)), "piece"))["piece"].alias("piece"))
    return index.join(rarest, "piece").select("ask", key)

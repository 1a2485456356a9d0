"""Letter groups of the exported model.

Edges are split into three groups by the first letter of their first word:
a to i, j to r and s to z, in either case.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Letter ranges of groups 1, 2 and 3 (inclusive ends).
GROUPS = [(1, "a", "i"), (2, "j", "r"), (3, "s", "z")]


def initial(word: str | Column = "w1") -> Column:
    """Lower-cased first character, when it is an ASCII letter; else null."""
    word = F.col(word) if isinstance(word, str) else word
    c = F.substring(word, 1, 1)
    return F.when(c.rlike("^[A-Za-z]$"), F.lower(c))


def bucket_of_initial(init: Column) -> Column:
    expr = None
    for group, lo, hi in GROUPS:
        cond = init.between(lo, hi)
        expr = F.when(cond, F.lit(group)) if expr is None else expr.when(cond, F.lit(group))
    return expr.cast("int")


def lookup_place(word: str | Column = "w1") -> tuple[Column, Column]:
    """(bucket, initial) of a word in a store for lookups. Words that start with
    no ASCII letter have a place of their own there: group 0, initial ``_``."""
    init = initial(word)
    return F.coalesce(bucket_of_initial(init), F.lit(0)), F.coalesce(init, F.lit("_"))


def bucket_of_whole_word(word: str | Column = "w1") -> Column:
    """Group chosen by comparing the whole word with the range ends, as byte
    strings. Multi-character words starting with the last letter of a range
    ('in', 'zoo') fall outside every range and get null."""
    word = F.col(word) if isinstance(word, str) else word
    expr = None
    for group, lo, hi in GROUPS:
        cond = word.between(lo, hi) | word.between(lo.upper(), hi.upper())
        expr = F.when(cond, F.lit(group)) if expr is None else expr.when(cond, F.lit(group))
    return expr.cast("int")

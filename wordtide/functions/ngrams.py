"""Parsing of 2-gram corpus lines.

A corpus line is 'w1 SPACE w2 TAB year TAB match_count TAB page_count TAB
volume_count'. Fields are the runs of non-white-space characters, where white
space is ASCII space, tab, newline, carriage return, vertical tab and form
feed; leading and trailing white space is ignored. An empty field therefore
shifts later fields left, exactly as a plain whitespace split does.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

FIELD = r"[^ \t\n\r\x0B\f]+"
INTEGER = r"^[+-]?[0-9]+\z"


def fields(line: str | Column = "line") -> Column:
    line = F.col(line) if isinstance(line, str) else line
    return F.regexp_extract_all(line, F.lit(FIELD), 0)


def field(fs: Column, i: int) -> Column:
    """1-based field, null when absent (never raises)."""
    return F.get(fs, i - 1)


def plain_integer(text: Column, kind: str = "bigint") -> Column:
    """``text`` as an integer when it is an optional sign and ASCII digits
    that fit ``kind``; otherwise null. Rejects forms a cast would accept,
    such as '3.0' or ' 3'."""
    return F.when(text.rlike(INTEGER), text.try_cast(kind))


def parsed_columns(line: str | Column = "line") -> dict[str, Column]:
    """w1, w2, year, match_count and the validity flag of a corpus line."""
    fs = fields(line)
    count = plain_integer(field(fs, 4), "bigint")
    return {
        "n_fields": F.size(fs),
        "w1": field(fs, 1),
        "w2": field(fs, 2),
        "year": plain_integer(field(fs, 3), "int"),
        "match_count": count,
        "good": (F.size(fs) >= 4) & count.isNotNull(),
    }


def bad_reason(n_fields: Column, count: Column) -> Column:
    return (F.when(n_fields < 4, F.lit("too_few_fields"))
            .when(count.isNull(), F.lit("bad_count")))

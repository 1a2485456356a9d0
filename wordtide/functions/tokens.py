"""Hashtags and mentions of a post.

A post's text is split on the space character (U+0020) only; tabs, newlines
and other white space stay inside tokens. A token is a hashtag when its first
character is '#', and a mention when it is '@'. Tokens are kept exactly as
written: case, accents and trailing punctuation distinguish them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def tokens(text: str | Column) -> Column:
    """Space-separated tokens; ' ' is a literal one-character pattern."""
    return F.split(_col(text), " ")


def prefixed(text: str | Column, prefix: str) -> Column:
    """Tokens of ``text`` starting with ``prefix``, in text order, repeats kept.

    Null text gives null.
    """
    return F.filter(tokens(text), lambda t: t.startswith(prefix))


def hashtags(text: str | Column) -> Column:
    return prefixed(text, "#")


def mentions(text: str | Column) -> Column:
    return prefixed(text, "@")


def joined(tokens_array: Column, sep: str = " ") -> Column:
    """Tokens joined by ``sep``; empty string for no tokens or null text."""
    return F.coalesce(F.array_join(tokens_array, sep), F.lit(""))


def counted(tokens_array: Column) -> Column:
    return F.coalesce(F.size(tokens_array), F.lit(0)).cast("int")

"""Text predicates and id-list splitting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A character above U+0020; text without one is blank (the rule of Java's trim).
_VISIBLE = r"[^\x00-\x20]"


def not_blank(c: Column) -> Column:
    """True when ``c`` is not null and holds a character above U+0020."""
    return F.coalesce(c.rlike(_VISIBLE), F.lit(False))


def is_blank(c: Column) -> Column:
    """True when ``c`` is null or holds only characters up to U+0020."""
    return ~not_blank(c)


def id_list(c: Column) -> Column:
    """Split a comma list of ids into an array of text tokens.

    Blank text gives null.  Otherwise the tokens come in order, empty tokens are
    dropped, and tokens are neither trimmed nor de-duplicated, so ``"2,2,"``
    gives ``["2", "2"]`` and ``" 5"`` stays ``" 5"``.
    """
    tokens = F.filter(F.split(c, ",", -1), lambda t: t != F.lit(""))
    return F.when(not_blank(c), tokens)


def trimmed_ids(name: str) -> Column:
    """The ids of array column ``name`` without surrounding characters up to U+0020, empty ones dropped."""
    trimmed = F.transform(name, lambda t: F.regexp_replace(t, r"\A[\x00-\x20]+|[\x00-\x20]+\z", ""))
    return F.filter(trimmed, lambda t: t != "")

"""Helpers for long column expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def quoted(name: str) -> str:
    """A reference to the column of this name, whatever characters it holds."""
    return "`" + name.replace("`", "``") + "`"


def row_of(names: list[str]) -> Column:
    """A struct of the named columns."""
    return F.struct(*map(quoted, names))


def bound(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once a row.

    Functions over an array's elements may refer to the whole array.  Without
    this, the optimizer may put the array's own expression in its place, which
    would then be computed again for every element.
    """
    return F.get(F.transform(F.array(value), body), 0)

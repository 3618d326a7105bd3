"""Column expressions over the words of a text, for jobs that stay in the JVM."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SPACE = r"[\x20\x09-\x0D]"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often the body names it."""
    return F.transform(F.array(value), body)[0]


def words(text: Column) -> Column:
    """The words of a text: runs of characters other than ASCII white space; none for null."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACE + "+"), "")


def hashes(items: Column) -> Column:
    """A 64-bit hash of each word."""
    return F.transform(items, lambda w: F.xxhash64(w))


def window_starts(items: Column, span: int) -> Column:
    """Positions, from 0, at which a window of ``span`` items begins."""
    last = F.size(items) - span
    return F.when(last >= 0, F.sequence(F.lit(0), last)).otherwise(F.array().cast("array<int>"))

"""Column helpers shared by the native text jobs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once per row.

    The optimizer may copy a column's expression to wherever it is used, even
    into a function that runs per array element.  A lambda's argument is bound
    to its value and cannot be copied.
    """
    return F.get(F.transform(F.array(value), use), F.lit(0))

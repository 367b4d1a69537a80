"""Column helpers of the operators that use Spark's own functions only."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once per row, however often it is used.

    Without it, a value used inside a lambda may be computed again for every element.
    """
    return F.transform(F.array(value), body)[0]

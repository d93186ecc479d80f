"""Let-binding for reusing an expensive subexpression within a column expression."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and pass it to `func`.

    Referencing it directly in a higher-order function's lambda would re-evaluate it per element.
    """
    return F.transform(F.array(value), func)[0]

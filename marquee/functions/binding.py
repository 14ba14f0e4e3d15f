"""Bind an expression once and refer to it many times.

Spark inlines a projected expression into every place that refers to it when
it pushes a filter below a projection.  A function that reads its input
several times would then re-evaluate the whole input expression each time, and
stacked such functions grow multiplicatively.  ``let`` evaluates the input once
into a lambda variable, so every function here reads its input exactly once.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` evaluated once."""
    return F.element_at(F.transform(F.array(value), body), 1)

"""Bind a value once per row."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row.

    A lambda of ``transform`` or ``filter`` evaluates everything written in its body for
    every element, so an array that the body looks things up in has to be bound first.
    """
    return F.get(F.transform(F.array(value), body), F.lit(0))

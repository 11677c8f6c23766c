"""Values at the edge of what the column builders accept."""

from __future__ import annotations

from pyspark.sql import functions as F

from barlake.functions.dates import parse_day_bound, valid_day_text
from barlake.functions.numeric import to_whole_number


def test_whole_numbers_outside_bigint_are_null(spark):
    row = spark.range(1).select(*[to_whole_number(F.lit(x)) for x in (2.0 ** 63, -2.0 ** 63, 12.9, float("nan"))]).first()
    assert list(row) == [None, -2 ** 63, 12, None]


def test_day_text_with_a_line_break_is_invalid(spark):
    row = spark.range(1).select(valid_day_text(F.lit("2024-01-02\n")), valid_day_text(F.lit("2024-01-02")),
                                parse_day_bound(F.lit("2024-01-02T00:00:00\n"))).first()
    assert list(row) == [False, True, None]

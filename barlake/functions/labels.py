"""Display labels of the KPI cards."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from barlake.functions.numeric import is_number


def trend_label(cum_ret) -> Column:
    """'gain' when the cumulative return is a number at or above zero, else 'loss'."""
    c = F.col(cum_ret) if isinstance(cum_ret, str) else cum_ret
    return F.when(is_number(c) & (c >= 0), F.lit("gain")).otherwise(F.lit("loss"))


def money_label(value) -> Column:
    """'$' and the value with two decimals ('$-1.50'); NULL for NULL or NaN.

    ``format_string`` uses Java's formatter, which rounds half up on the shortest
    decimal form of the double (0.125 gives 0.13) and adds no grouping separators.
    """
    c = F.col(value) if isinstance(value, str) else value
    return F.when(is_number(c), F.concat(F.lit("$"), F.format_string("%.2f", c)))


def percent_label(fraction) -> Column:
    """100 times the value with two decimals and '%'; NULL for NULL or NaN."""
    c = F.col(fraction) if isinstance(fraction, str) else fraction
    return F.when(is_number(c), F.concat(F.format_string("%.2f", c * F.lit(100.0)), F.lit("%")))

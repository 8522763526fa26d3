"""Number parsing for feed text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickvault.functions.text import strip_space

#: Decimal number: optional sign, digits with an optional point, optional exponent.
_DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
#: Special values, any case, optional sign.
_NOT_A_NUMBER = r"^[+-]?(?i)nan$"
_INFINITE = r"^[+-]?(?i)(inf|infinity)$"


def safe_double(text: Column) -> Column:
    """Convert text to a double, null when it is not a number.

    Accepts surrounding white space, decimal and exponent forms, and nan / inf /
    infinity.  Rejects what Spark's own cast would also take but a feed never
    means as a number: type suffixes such as ``1.5d``, hexadecimal, ``1_000``,
    ``true``.  No range check: 0 and negative values are kept.
    """
    stripped = strip_space(text)
    return F.when(stripped.rlike(_NOT_A_NUMBER), F.lit(float("nan"))).when(
        stripped.rlike(_DECIMAL) | stripped.rlike(_INFINITE), stripped.try_cast("double")
    )


def is_finite(x: Column) -> Column:
    """True for a double that is neither NaN nor infinite (null stays null)."""
    return ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))


def exact_total(text: Column) -> Column:
    """The exact sum of the finite numbers among texts, rounded to a decimal(38,8).

    Each number counts with 18 decimals while the sum fits a decimal(38,18), and with 8 once it
    does not.  Null where no text is a number that fits, or where the sum itself does not fit.
    """
    stripped = strip_space(text)
    number = F.when(stripped.rlike(_DECIMAL), stripped)
    fine, coarse = number.try_cast("decimal(38,18)"), number.try_cast("decimal(38,8)")
    fine_total = F.round(F.try_sum(fine), 8).cast("decimal(38,8)")
    return F.when(F.count(fine) == F.count(coarse), F.coalesce(fine_total, F.try_sum(coarse))).otherwise(
        F.try_sum(coarse)
    )

"""Exact money arithmetic on decimal columns.

Amounts are decimals end to end.  Rounding is half away from zero, done on
integer quotients and remainders, because rounding an intermediate decimal
(as ``round(avg(x), 2)`` does at scale 6) can round twice and be off by a
kopeck for large groups.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Roubles per unit of a foreign currency; codes are matched exactly, and any
# other code (other case, spaces, unknown, NULL) is taken as roubles.
DEFAULT_RATES: Mapping[str, int] = {"USD": 90, "EUR": 100}

_INT = T.DecimalType(38, 0)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_roubles(amount="amount", currency="currency",
               rates: Mapping[str, int] = DEFAULT_RATES) -> Column:
    """Amount in roubles: amount times the currency's rate, rounded to 2 places.

    NULL when the amount is NULL.  Exact decimal multiply, half away from zero.
    """
    amount, currency = _col(amount), _col(currency)
    rate = F.lit(1).cast(T.DecimalType(10, 4))
    for code, value in rates.items():
        rate = F.when(currency == F.lit(code), F.lit(value).cast(T.DecimalType(10, 4))).otherwise(rate)
    return F.round(amount * rate, 2).cast(T.DecimalType(14, 2))


def round_ratio(numerator, denominator, places: int, to: T.DecimalType) -> Column:
    """numerator / denominator rounded half away from zero to ``places`` digits.

    Both arguments are exact (integers or decimals of scale <= 2).  With
    a = |numerator| in units of 10**-places and b = |denominator| (both made
    whole by scaling by 100), the rounded magnitude is floor((2a + b) / 2b).
    The division runs on decimal(20, 0) by decimal(19, 0), which Spark
    carries to 18 fractional digits; a quotient that falls short of an
    integer does so by at least 1 / 2b, far more than that rounding, so the
    floor is exact for any denominator below 10**18.  Values too large for
    these types fail loudly under ANSI mode instead of misrounding.  NULL
    when the denominator is 0 or either side is NULL.
    """
    if isinstance(numerator, str) and isinstance(denominator, str):
        return F.expr(_ratio_sql(f"`{numerator}`", f"`{denominator}`", places, to))
    num, den = _col(numerator), _col(denominator)
    a = F.abs(num * 100).cast(_INT) * F.lit(10 ** places).cast(_INT)
    b = F.abs(den * 100).cast(_INT)
    top = (a * 2 + b).cast(T.DecimalType(20, 0))
    bottom = F.when(b == 0, F.lit(None)).otherwise(b * 2).cast(T.DecimalType(19, 0))
    rounded = F.floor(top / bottom)
    negative = (num < 0) != (den < 0)
    signed = F.when(negative, -rounded).otherwise(rounded)
    return (signed.cast(_INT) / F.lit(10 ** places).cast(_INT)).cast(to)


def _ratio_sql(num: str, den: str, places: int, to: T.DecimalType) -> str:
    """:func:`round_ratio` as one SQL expression over two column references.

    The same steps and types as the column form; built as text so that a
    query plan gets it in one call instead of one call per operator.
    """
    scale = f"CAST({10 ** places} AS DECIMAL(38,0))"
    a = f"(CAST(abs({num} * 100) AS DECIMAL(38,0)) * {scale})"
    b = f"CAST(abs({den} * 100) AS DECIMAL(38,0))"
    top = f"CAST({a} * 2 + {b} AS DECIMAL(20,0))"
    bottom = f"CAST(CASE WHEN {b} = 0 THEN NULL ELSE {b} * 2 END AS DECIMAL(19,0))"
    rounded = f"floor({top} / {bottom})"
    signed = f"CASE WHEN ({num} < 0) <> ({den} < 0) THEN -{rounded} ELSE {rounded} END"
    return f"CAST(CAST({signed} AS DECIMAL(38,0)) / {scale} AS {to.simpleString()})"


def exact_mean(total, count, to: T.DecimalType = T.DecimalType(14, 2)) -> Column:
    """Mean of money values from their exact sum and count; NULL when count is 0."""
    return round_ratio(total, count, 2, to)


def percent(part, whole, to: T.DecimalType = T.DecimalType(5, 2)) -> Column:
    """100 * part / whole rounded to 2 places; NULL when whole is 0 or NULL."""
    if isinstance(part, str) and isinstance(whole, str):
        return F.expr(_ratio_sql(f"(CAST(`{part}` AS DECIMAL(38,0)) * 100)", f"`{whole}`", 2, to))
    return round_ratio(_col(part).cast(_INT) * 100, whole, 2, to)

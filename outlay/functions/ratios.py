"""Monetary sums, ratios and means that are robust to floating-point error.

Operands are column names or SQL expressions. A null operand or a zero denominator gives null.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from outlay.schemas import TOTAL_TYPE

RATE_PLACES = 1
SHARE_PLACES = 2


def total(amount: str = "amount", where: str | None = None) -> Column:
    """Return the exact sum of amounts in rows matching ``where``; null if there are no amounts."""
    filter_clause = f" FILTER (WHERE {where})" if where else ""
    return F.expr(f"CAST(sum({amount}){filter_clause} AS {TOTAL_TYPE})")


def total_or_zero(amount: str = "amount", where: str | None = None) -> Column:
    """Return ``total``, or zero if there are no amounts."""
    return F.coalesce(total(amount, where), F.lit(0))


def _quotient_sql(numerator: str, denominator: str, scale: int) -> str:
    """Build division SQL that scales to cents first, so equal fractions give identical doubles."""
    return f"try_divide(double({100 * scale}BD * ({numerator})), double(100BD * ({denominator})))"


def ratio(numerator: str, denominator: str) -> Column:
    """Return the unrounded ``numerator / denominator`` for amounts or counts."""
    return F.expr(_quotient_sql(numerator, denominator, 1))


def percent(numerator: str, denominator: str) -> Column:
    """Return the unrounded ``100 * numerator / denominator`` for amounts or counts."""
    return F.expr(_quotient_sql(numerator, denominator, 100))


def rounded_percent(
    numerator: str, denominator: str, decimals: int = RATE_PLACES
) -> Column:
    """Return ``100 * numerator / denominator`` for amounts or counts, to ``decimals`` places.

    Ties round away from zero. Uses double arithmetic except near a tie, where floating-point error
    could change the result and exact integer division is used instead.
    """
    scale = 100 * 10**decimals
    scaled = f"({scale} * try_divide(double({numerator}), double({denominator})))"
    exact = f"({2 * scale}BD * abs({numerator}) + abs({denominator})) div (2BD * abs({denominator}))"
    is_near_half = f"abs({scaled} % 1) BETWEEN 0.49 AND 0.51"
    rounded = f"if({is_near_half}, sign({scaled}) * ({exact}), rint({scaled}))"
    # Adding zero converts -0.0 to 0.0.
    return F.expr(f"{rounded} / {10**decimals} + 0D")


def mean_of_rounded(value: str, decimals: int = RATE_PLACES) -> Column:
    """Return the unrounded mean of values already rounded to ``decimals`` places.

    Values are summed as scaled integers, which doubles represent exactly. A value that is
    mathematically equal to the mean therefore compares equal to it, regardless of summation order.
    """
    return F.expr(f"avg(rint(({value}) * {10**decimals})) / {10**decimals}")


def round_float_noise(value: Column | str) -> Column:
    """Round off floating-point noise so that true ties and exact halves are detected."""
    return F.round(value, 9)

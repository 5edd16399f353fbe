"""Money arithmetic with exact, partition-independent results.

Row amounts are computed on doubles and rounded to cents half to even
(``cents``), each step using the rounded step before it, then stored as
decimals. Totals are sums of decimals, which are exact whatever the
partitioning. Means, shares and ratios of totals are exact quotients rounded
half away from zero, formed by Spark's integral division ``div`` so that no
rounded intermediate can move the last digit.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def cents(x: Column) -> Column:
    """Round a double to two decimals, half to even, in double precision: ``rint(x * 100) / 100``."""
    return F.rint(x * F.lit(100.0)) / F.lit(100.0)


def money(x: Column, precision: int = 14) -> Column:
    """Store a double amount as ``decimal(precision, 2)``; null when it has too many digits."""
    return x.try_cast(f"decimal({precision},2)")


def total(x: Column) -> Column:
    """Exact sum of a decimal column as a double, 0 when there are no values."""
    return F.coalesce(F.sum(x), F.lit(0)).cast("double")


def total_or_null(x: Column) -> Column:
    """Exact sum of a decimal column as a double, null when there are no values."""
    return F.sum(x).cast("double")


def half_up(x: Column, digits: int) -> Column:
    """Round an exact decimal half away from zero and return a double."""
    return F.round(x, digits).cast("double")


def half_up_quotient(numerator: Column, denominator: Column, digits: int, times: int = 1) -> Column:
    """``round(times * numerator / denominator, digits)``, exact, half away from zero, as a double.

    Both operands must be exact (decimal or integral) columns. Null when the
    denominator is zero or null.
    """
    factor = 10 ** digits
    exact = "decimal(38,6)"
    num = numerator.cast(exact) * F.lit(times * factor)
    den = denominator.cast(exact)
    magnitude = F.call_function("div", F.abs(num) * 2 + F.abs(den), F.abs(den) * 2)
    negative = (num < 0) != (den < 0)
    signed = F.when(negative, -magnitude).otherwise(magnitude)
    return F.when(den != 0, signed.cast("double") / F.lit(float(factor)))


def exact_mean(x: Column, digits: int = 2) -> Column:
    """Mean of the non-null values of an exact column, rounded half away from zero.

    Null when the group has no value. ``round(avg(x), 2)`` is not used because
    Spark's decimal average rounds the quotient first, which can move a tie.
    """
    return half_up_quotient(F.sum(x), F.count(x), digits)


def share_pct(part: Column, whole: Column, digits: int = 2) -> Column:
    """``100 * part / whole`` rounded half away from zero; null when ``whole`` is 0."""
    return half_up_quotient(part, whole, digits, times=100)


def sql_cents(x: str) -> str:
    """DuckDB text of ``cents``: round half to even at two decimals in double precision."""
    return f"(round_even(({x}) * 100.0, 0) / 100.0)"


def sql_half_up(numerator: str, denominator: str, digits: int, times: int = 1,
                numerator_scale: int = 2, denominator_scale: int = 0) -> str:
    """DuckDB text of ``half_up_quotient`` on exact operands with the given decimal scales.

    Both operands are turned into whole numbers of their smallest unit, so the
    quotient is formed by integer division, as in the Spark expression.
    """
    a = (f"(CAST(round(({numerator}) * {10 ** numerator_scale}) AS HUGEINT) "
         f"* {10 ** denominator_scale * times * 10 ** digits})")
    b = f"(CAST(round(({denominator}) * {10 ** denominator_scale}) AS HUGEINT) * {10 ** numerator_scale})"
    return (f"(CASE WHEN {b} = 0 THEN NULL ELSE CAST(sign({a}) * sign({b}) * ((2 * abs({a}) + abs({b})) "
            f"// (2 * abs({b}))) AS DOUBLE) / {10 ** digits} END)")

"""Alert text built from JVM-side string functions.

Money is printed as ``$`` and whole dollars with comma thousands separators,
rounded half to even (``format_number`` rounds that way), so 100002.50 prints
as ``$100,002`` and 99999.99 as ``$100,000``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def money(amount: Column) -> Column:
    """``$1,234`` for an amount, whole dollars rounded half to even."""
    return F.concat(F.lit("$"), F.format_number(amount, 0))


def as_text(value: Column) -> Column:
    return value.cast("string")


def half_even_percent(numerator: Column, denominator: Column) -> Column:
    """``round_half_even(100 * numerator / denominator)`` as a long.

    The quotient is taken in decimal arithmetic with 16 fractional digits, so
    exact halves such as 112.5 round to the even neighbour (112).
    """
    scaled = (numerator * 100).cast("decimal(22,2)")
    return F.bround(scaled / denominator.cast("decimal(18,2)"), 0).cast("long")


def minute_text(ts: Column) -> Column:
    """``yyyy-MM-dd HH:mm`` of a zone-less timestamp, independent of the session zone."""
    return F.substring(ts.cast("string"), 1, 16)


def day_text(day: Column) -> Column:
    """``yyyy-MM-dd`` of a date."""
    return day.cast("string")


def large_detail(n: Column, threshold: Column) -> Column:
    return F.concat(as_text(n), F.lit(" transaction(s) >= "), money(threshold))


def large_evidence(max_amount: Column, total: Column) -> Column:
    return F.concat(F.lit("max "), money(max_amount), F.lit(", total "), money(total))


def structuring_detail(n: Column, lo: Column, hi: Column) -> Column:
    return F.concat(
        as_text(n),
        F.lit(" transactions in the "),
        money(lo),
        F.lit("-"),
        money(hi),
        F.lit(" band (just below threshold)"),
    )


def structuring_evidence(amounts: Column) -> Column:
    """``amounts: $a1, $a2, ...`` from an array of amounts already in order."""
    return F.concat(
        F.lit("amounts: "), F.array_join(F.transform(amounts, money), ", ")
    )


def rapid_fire_detail(peak: Column, limit: Column) -> Column:
    return F.concat(
        F.lit("up to "),
        as_text(peak),
        F.lit(" withdrawals in a single day (> "),
        as_text(limit),
        F.lit(")"),
    )


def rapid_fire_evidence(day: Column) -> Column:
    return F.concat(F.lit("busiest day: "), day_text(day))


def velocity_detail(peak: Column, limit: Column) -> Column:
    return F.concat(
        F.lit("24h outflow reached "), money(peak), F.lit(" (>= "), money(limit), F.lit(")")
    )


def velocity_evidence(total: Column) -> Column:
    return F.concat(F.lit("total period outflow "), money(total))


def shared_detail(n_users: Column) -> Column:
    return F.concat(
        F.lit("withdrew to address used by "),
        as_text(n_users),
        F.lit(" distinct users (possible mixer/P2P exchanger)"),
    )


def shared_evidence(address: Column, n_users: Column, prefix_chars: int = 10) -> Column:
    # U+2026 (horizontal ellipsis) is always appended to the prefix.
    return F.concat(
        F.lit("address "),
        F.substring(address, 1, prefix_chars),
        F.lit("… shared by "),
        as_text(n_users),
        F.lit(" users"),
    )


def pass_through_detail(amount: Column, sent: Column, hours: Column, pct: Column) -> Column:
    return F.concat(
        money(amount),
        F.lit(" deposit forwarded out within "),
        as_text(hours),
        F.lit("h ("),
        money(sent),
        F.lit(", "),
        as_text(pct),
        F.lit("%)"),
    )


def pass_through_evidence(deposit_at: Column, pct: Column) -> Column:
    return F.concat(
        F.lit("deposit at "),
        minute_text(deposit_at),
        F.lit(" -> "),
        as_text(pct),
        F.lit("% sent on (possible layering)"),
    )

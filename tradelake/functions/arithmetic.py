"""Deterministic sums and comparisons of amounts, independent of partitioning.

Amounts are stored as doubles, whose sum depends on the order of addition: two companies with equal
totals would swap ranks from run to run. Integers, however, sum exactly even as doubles, up to 9e15.
Amounts are therefore summed as whole units and billionths, and the total is rounded once. Unlike
a decimal sum this cannot overflow, and the per-row overhead is negligible.
"""

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F

AMOUNT_PARTS = ("_units", "_billionths", "_rest")

# A double has fifteen significant digits, so amounts this large lose cent precision.
MAX_EXACT_AMOUNT = 1e13

# Up to this magnitude, a total expressed in billionths is still exact.
MAX_AMOUNT_FOR_BILLIONTHS = 8e6

# The relative error that can accumulate over a few floating-point operations.
FLOAT_TOLERANCE = 2e-15


def split_amount(amount: Column | str) -> dict[str, Column]:
    """Split an amount into the ``AMOUNT_PARTS`` columns, which can be summed separately in any number of steps.

    The remainder is 0 for typical amounts. It holds digits beyond the ninth decimal place (the sixth from one
    million, the second from one billion) and amounts too large to split, so nothing is lost to rounding.
    """
    amount = F.col(amount) if isinstance(amount, str) else amount
    magnitude, units = F.abs(amount), F.rint(amount)
    scale = (
        F.when(magnitude < 1e6, 1e9)
        .when(magnitude < 1e9, 1e6)
        .when(magnitude < MAX_EXACT_AMOUNT, 1e2)
    )
    billionths = F.rint((amount - units) * scale) * (1e9 / scale)
    remainder = F.coalesce(amount - F.rint(amount * scale) / scale, amount)
    return dict(
        zip(
            AMOUNT_PARTS,
            (F.when(magnitude < MAX_EXACT_AMOUNT, units), billionths, remainder),
        )
    )


def merge_amount(units: Column, billionths: Column, remainder: Column) -> Column:
    """Recombine the parts from ``split_amount`` into the double nearest to their sum."""
    is_small = F.abs(units) < MAX_AMOUNT_FOR_BILLIONTHS
    exact_part = F.when(is_small, (units * 1e9 + billionths) / 1e9).otherwise(
        units + billionths / 1e9
    )
    return F.coalesce(exact_part, F.lit(0.0)) + remainder


def exact_sum(amount: Column | str, over: WindowSpec | None = None) -> Column:
    """Sum amounts exactly, as an aggregate or ``over`` a window, so 0.1 + 0.2 is 0.3 in any row order."""
    part_sums = [F.sum(part) for part in split_amount(amount).values()]
    return merge_amount(
        *(total if over is None else total.over(over) for total in part_sums)
    )


def sum_or_zero(amount: Column | str) -> Column:
    """Return ``exact_sum``, or 0 for a group with no non-null amounts."""
    return F.coalesce(exact_sum(amount), F.lit(0.0))


def rounded_sum(value: Column) -> Column:
    """Sum statistics near 1, rounding each to six decimal places so the result is independent of row order."""
    return F.sum(F.rint(value * 1e6)) / 1e6


def exceeds(
    value: Column, threshold: Column, magnitude: Column | None = None
) -> Column:
    """Check whether ``value`` exceeds ``threshold`` by more than the floating-point tolerance.

    Pass the operands' ``magnitude`` to scale the tolerance when they may have cancelled out in ``threshold``.
    """
    return value - threshold > FLOAT_TOLERANCE * F.abs(
        threshold if magnitude is None else magnitude
    )

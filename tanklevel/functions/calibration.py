"""Raw count to litres along the tank's piecewise-linear calibration curve."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tanklevel.settings import TANK_KNOTS

# Names of the calibration segments, from full to empty, used by calibration reports.
SEGMENT_NAMES = ("full", "upper", "middle", "lower", "empty")


def _check_knots(knots: Sequence[tuple[int, float]]) -> None:
    if len(knots) < 2:
        raise ValueError("a calibration curve needs at least two knots")
    counts = [k[0] for k in knots]
    if any(b <= a for a, b in zip(counts, counts[1:])):
        raise ValueError("knot counts must be strictly increasing")


def calibrate(count: Column | str, knots: Sequence[tuple[int, float]] = TANK_KNOTS) -> Column:
    """Litres for a raw count, interpolated linearly between knots and clamped outside.

    Between knots ``(c0, l0)`` and ``(c1, l1)`` a count ``x`` with ``c0 < x <= c1``
    gives ``l1 + (l0 - l1) * (c1 - x) / (c1 - c0)`` in double arithmetic.  The
    count is widened to a double first, so no integer arithmetic can overflow.
    A null count gives null litres.
    """
    _check_knots(knots)
    x = (F.col(count) if isinstance(count, str) else count).cast("double")
    (first_c, first_l), (last_c, last_l) = knots[0], knots[-1]
    expr = F.when(x.isNull(), F.lit(None).cast("double")).when(x <= first_c, F.lit(float(first_l)))
    for (c0, l0), (c1, l1) in zip(knots, knots[1:]):
        expr = expr.when(
            x <= c1,
            F.lit(float(l1)) + F.lit(float(l0 - l1)) * (F.lit(float(c1)) - x) / F.lit(float(c1 - c0)),
        )
    return expr.otherwise(F.lit(float(last_l)))


def segment(count: Column | str, knots: Sequence[tuple[int, float]] = TANK_KNOTS) -> Column:
    """Index of the calibration segment of a count: 0 for the clamped full end,
    1..n-1 for the sloped segments and n for the clamped empty end."""
    _check_knots(knots)
    x = F.col(count) if isinstance(count, str) else count
    expr = F.when(x <= knots[0][0], F.lit(0))
    for i, (c1, _) in enumerate(knots[1:-1], start=1):
        expr = expr.when(x <= c1, F.lit(i))
    expr = expr.when(x < knots[-1][0], F.lit(len(knots) - 1))
    return expr.otherwise(F.lit(len(knots)))


def round_half_even(x: Column, digits: int = 2) -> Column:
    """Round a double to ``digits`` decimals, ties to even, on the binary value.

    ``rint(x * 10^d) / 10^d`` is used instead of ``round``/``bround``, which
    round the decimal text of the double and can disagree on values like 1.015.
    """
    scale = float(10 ** digits)
    return F.rint(x * F.lit(scale)) / F.lit(scale)

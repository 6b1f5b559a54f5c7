"""Per-series running aggregates that stay parallel when one series is huge.

A *series* is one sensor (any key columns) on one calendar day.  Running
aggregates over a series (the decayed average, the forward lookup, the
previous reading) would normally be one window partitioned by the series, so a
sensor-day holding a large share of all rows would be sorted by a single task.

Instead each series is cut into fixed sub-day *slices* (``SLICE_SECONDS``):

1. a window partitioned by ``(series, slice)`` computes the running aggregate
   inside each slice;
2. a map-side-combined aggregation gives each slice's total, and the totals (at most ``86400 / SLICE_SECONDS`` rows per series) are
   combined across earlier slices with a small window partitioned by series;
3. the per-slice offset is joined back on ``(series, slice)``, the same keys as
   the first window's shuffle, so the large side is not shuffled again.

Sum, min and max are associative, so the result equals one window over the
whole series.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tanklevel.functions.timecols import day_of, micros_of_day
from tanklevel.settings import SLICE_SECONDS

SERIES = "_series"
DAY = "_day"
ORDER = "_order"
SLICE = "_slice"


def with_series_columns(
    df: DataFrame,
    keys: Sequence[str],
    ts_col: str,
    slice_seconds: int = SLICE_SECONDS,
) -> DataFrame:
    """Add the series key (a struct of the key columns, so null keys compare equal),
    the calendar day, the microseconds since midnight and the slice number."""
    if slice_seconds <= 0 or 86400 % slice_seconds:
        raise ValueError("slice_seconds must divide a day")
    ts = F.col(ts_col)
    series = F.struct(*[F.col(k) for k in keys]) if keys else F.struct(F.lit(0).alias("all"))
    framed = df.select("*", series.alias(SERIES), day_of(ts).alias(DAY), micros_of_day(ts).alias(ORDER))
    return framed.select("*", (F.col(ORDER) / F.lit(slice_seconds * 1_000_000)).cast("int").alias(SLICE))


@dataclass(frozen=True)
class Running:
    """One running aggregate: ``kind`` is ``sum``, ``min`` or ``max`` of ``value``."""

    name: str
    kind: str
    value: Column


_AGG = {"sum": F.sum, "min": F.min, "max": F.max}


def _combine(kind: str, earlier: Column, local: Column) -> Column:
    if kind == "sum":
        return F.when(earlier.isNull() & local.isNull(), F.lit(None)).otherwise(
            F.coalesce(earlier, F.lit(0.0)) + F.coalesce(local, F.lit(0.0))
        )
    if kind == "min":
        return F.least(earlier, local)
    return F.greatest(earlier, local)


def running_aggregate(
    df: DataFrame,
    specs: Sequence[Running],
    descending: bool = False,
    inclusive: bool = True,
) -> DataFrame:
    """Add one column per spec: the aggregate over the rows of the same series whose
    order value is at most the row's own (at least, when ``descending``).  Rows
    tied on the order value are included when ``inclusive`` and excluded otherwise.

    ``df`` must carry the columns added by :func:`with_series_columns`.
    """
    for s in specs:
        if s.kind not in _AGG:
            raise ValueError(f"unknown running aggregate {s.kind!r}")
    order = F.col(ORDER).desc() if descending else F.col(ORDER).asc()
    end = Window.currentRow if inclusive else -1
    in_slice = Window.partitionBy(SERIES, DAY, SLICE).orderBy(order).rangeBetween(Window.unboundedPreceding, end)
    local = df.select("*", *[_AGG[s.kind](s.value).over(in_slice).alias(f"_loc_{s.name}") for s in specs])
    # Slice totals by a partial (map-side) aggregation of the input: a second
    # pass over the needed columns, but no second sort.
    totals = df.groupBy(SERIES, DAY, SLICE).agg(*[_AGG[s.kind](s.value).alias(f"_tot_{s.name}") for s in specs])
    slice_order = F.col(SLICE).desc() if descending else F.col(SLICE).asc()
    earlier_slices = Window.partitionBy(SERIES, DAY).orderBy(slice_order).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        SERIES, DAY, SLICE,
        *[_AGG[s.kind](f"_tot_{s.name}").over(earlier_slices).alias(f"_off_{s.name}") for s in specs],
    )
    joined = local.join(offsets, [SERIES, DAY, SLICE], "inner")
    return joined.select(
        *[c for c in joined.columns if not c.startswith(("_loc_", "_off_"))],
        *[_combine(s.kind, F.col(f"_off_{s.name}"), F.col(f"_loc_{s.name}")).alias(s.name) for s in specs],
    )


def drop_series_columns(df: DataFrame) -> DataFrame:
    return df.drop(SERIES, DAY, ORDER, SLICE)

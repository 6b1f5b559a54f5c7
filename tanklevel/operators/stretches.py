"""Stateful passes over long series, in parallel: a prefix scan over stretches of time.

Some results need a sensor's readings one after the other, such as a filter or a search for
climbs.  Instead of giving one task the whole history, the series is cut into stretches:

1. every stretch is summed up by itself, as what it does to any state that may enter it;
2. the summaries of a series, a few numbers per stretch, are run through in order, which
   gives the state that enters each stretch;
3. every stretch is run through again from that state and gives its results.

Steps 1 and 3 hold one row at a time and deal a hot series over as many tasks as it has
stretches.  Step 2 holds one state and reads one row per stretch, however many readings
lie in it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import chain, groupby

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A state or a summary: a few numbers; times are microseconds since 1970.
Numbers = list[float]
STRETCH_SECONDS = 3600


@dataclass(frozen=True)
class Scan:
    """What to do with rows (time, value), in order of time.

    ``summarise`` sums up a stretch, ``enter`` takes a state (None at the start of a
    series) over a summed-up stretch, and ``replay`` gives the results of a stretch, one
    list of numbers each.
    """

    summarise: Callable[[Iterable[tuple[int, float]]], Numbers]
    enter: Callable[[Numbers | None, Numbers], Numbers]
    replay: Callable[[Numbers | None, Iterable[tuple[int, float]]], Iterable[Numbers]]


def _groups(batches: Iterator[pd.DataFrame], columns: list[str]) -> Iterator[tuple[tuple, Iterator[tuple]]]:
    """Sorted rows by their leading columns, without holding a group."""
    rows = chain.from_iterable(zip(*[batch[c].tolist() for c in batch.columns], strict=True) for batch in batches)
    return groupby(rows, key=lambda row: row[: len(columns)])


def _frames(rows: Iterable[tuple], columns: list[str], at_once: int = 10_000) -> Iterator[pd.DataFrame]:
    held = []
    for row in rows:
        held.append(row)
        if len(held) == at_once:
            yield pd.DataFrame(held, columns=columns)
            held = []
    if held:
        yield pd.DataFrame(held, columns=columns)


def scan_stretches(rows: DataFrame, keys: list[str], scan: Scan, stretch_seconds: int = STRETCH_SECONDS) -> tuple[DataFrame, DataFrame]:
    """Run ``scan`` over ``rows`` (``keys``, ``at`` in microseconds, ``value``).

    Returns the results (``keys``, ``result``) and the last state of every series (``keys``,
    ``state``).  ``rows`` are read twice and should lie in a table.
    """
    typed = ", ".join(f"{k} {rows.schema[k].dataType.simpleString()}" for k in keys)
    place = [*keys, "stretch"]
    timed = rows.select(*keys, F.floor(F.col("at") / (stretch_seconds * 1_000_000)).alias("stretch"), "at", F.col("value").cast("double").alias("value"))

    def summarised(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = ((*key, scan.summarise((row[-2:] for row in group))) for key, group in _groups(batches, place))
        return _frames(found, [*place, "summary"])

    def entered(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def states() -> Iterator[tuple]:
            for key, group in _groups(batches, keys):
                state = None
                for row in group:
                    yield *key, row[-2], state
                    state = scan.enter(state, row[-1])
                yield *key, None, state

        for frame in _frames(states(), [*place, "state"]):
            yield frame.astype({"stretch": "Int64"})

    def replayed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def results() -> Iterator[tuple]:
            for key, group in _groups(batches, place):
                # The entering state comes first, as a row without a time.
                state = next(group)[-1]
                for result in scan.replay(None if state is None else list(state), ((int(row[-3]), row[-2]) for row in group)):
                    yield *key[:-1], result

        return _frames(results(), [*keys, "result"])

    dealt = timed.repartition(*place).sortWithinPartitions(*place, "at")
    summaries = dealt.mapInPandas(summarised, f"{typed}, stretch long, summary array<double>")
    states = summaries.repartition(*keys).sortWithinPartitions(*place).mapInPandas(entered, f"{typed}, stretch long, state array<double>")
    entering = states.where("stretch IS NOT NULL").select(*place, F.lit(None).cast("long").alias("at"), F.lit(None).cast("double").alias("value"), "state")
    both = timed.withColumn("state", F.lit(None).cast("array<double>")).unionByName(entering)
    results = both.repartition(*place).sortWithinPartitions(*place, F.col("at").asc_nulls_first()).mapInPandas(replayed, f"{typed}, result array<double>")
    return results, states.where("stretch IS NULL").select(*keys, "state")

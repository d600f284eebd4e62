"""Lookup joins that broadcast a side only when its size is checked."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def small_enough_all(frames: dict[str, DataFrame], max_rows: int) -> dict[str, bool]:
    """For each named frame, whether it has at most ``max_rows`` rows.

    Each check is a count of its own, summed up from all tasks; the counts are
    submitted together, so they run side by side.
    """
    def check(df: DataFrame) -> bool:
        return df.count() <= max_rows

    if len(frames) < 2:
        return {name: check(df) for name, df in frames.items()}
    with ThreadPoolExecutor(max_workers=len(frames)) as pool:
        results = {name: pool.submit(check, df) for name, df in frames.items()}
        return {name: r.result() for name, r in results.items()}


def small_enough(df: DataFrame, max_rows: int) -> bool:
    """True when ``df`` has at most ``max_rows`` rows."""
    return small_enough_all({"df": df}, max_rows)["df"]


def sized(df: DataFrame, max_rows: int, small: bool | None = None) -> DataFrame:
    """``df`` marked for broadcast when it is proven small, else unchanged.

    An unmarked side is joined with a shuffle (sort-merge or shuffled hash),
    which has no size limit; adaptive execution may still pick a broadcast
    at run time from the measured size.  ``small`` passes a check already
    made.
    """
    if small is None:
        small = small_enough(df, max_rows)
    return F.broadcast(df) if small else df

"""The current state of every claim, kept up to date load by load.

Each load is stored by itself (``load=<number>``), so a small load writes little
more than itself.  Readers take the newest delivery of a claim over all loads.  Now
and then everything so far is compacted into one folder (``until=<number>``), from
which readers go on.  That waits until the loads since the last compaction have half
its size, so all compactions together write a small multiple of the table, however
many loads there are.  Loads and compactions that stopped halfway are not seen by
readers and are replaced when they are repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimpath.operators.feed import claims_latest_version
from claimpath.operators.tables import list_folders, path_exists, stored_bytes
from claimpath.sources.schemas import CLAIMS_SCHEMA

# Loads that readers put together, at least, before they are compacted.
COMPACT_AFTER = 16


def _finished(spark: SparkSession, table: str, kind: str) -> dict[int, str]:
    """Finished folders of one kind by number, in order."""
    if not path_exists(spark, table):
        return {}
    names = [name for name in list_folders(spark, table)
             if name.startswith(f"{kind}=") and path_exists(spark, f"{table}/{name}/_SUCCESS")]
    return {int(name.split("=")[1]): f"{table}/{name}" for name in sorted(names, key=lambda n: int(n.split("=")[1]))}


def _folders(spark: SparkSession, table: str) -> tuple[list[str], list[str]]:
    """The folders that hold the current claims, and those that a compaction has replaced."""
    whole, loads = _finished(spark, table, "until"), _finished(spark, table, "load")
    last = max(whole, default=-1)
    used = [whole[last]] if whole else []
    old = [path for number, path in whole.items() if number < last]
    return (used + [path for number, path in loads.items() if number > last],
            old + [path for number, path in loads.items() if number <= last])


def _current(spark: SparkSession, folders: list[str]) -> DataFrame:
    return claims_latest_version(spark.read.schema(CLAIMS_SCHEMA).parquet(*folders))


def merge_claims(spark: SparkSession, load: DataFrame, table: str, number: int,
                 compact_after: int = COMPACT_AFTER) -> None:
    """Merges a load into the table of current claims at ``table``.

    A claim keeps the delivery with the greatest ``load_ts``, whichever load
    brought it.  Loads are numbered in order from 0; repeating the last number
    replaces what its earlier attempt wrote.
    """
    claims_latest_version(load.select(*CLAIMS_SCHEMA.names)).write.mode("overwrite").parquet(f"{table}/load={number}")
    whole, loads = _finished(spark, table, "until"), _finished(spark, table, "load")
    start = max((n for n in whole if n < number), default=-1)
    parts = [whole[start]] if start >= 0 else []
    new = [path for n, path in loads.items() if start < n <= number]
    due = len(parts + new) > compact_after and 2 * stored_bytes(spark, *new) >= stored_bytes(spark, *parts)
    if number in whole or due:
        _current(spark, parts + new).write.mode("overwrite").parquet(f"{table}/until={number}")


def current_claims(spark: SparkSession, table: str) -> DataFrame:
    """One row per claim; no rows if nothing was merged yet."""
    folders, _ = _folders(spark, table)
    return _current(spark, folders) if folders else spark.createDataFrame([], CLAIMS_SCHEMA)


def superseded_folders(spark: SparkSession, table: str) -> list[str]:
    """Folders that compactions have replaced.

    The table's owner may remove them once no reader that started earlier is left.
    """
    return _folders(spark, table)[1]

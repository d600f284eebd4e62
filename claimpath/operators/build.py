"""A stored journey build: journey, optional step tables and the tracker.

The winners table (one row per patient and product) is written once to the
session's shared folder and feeds the journey, the stored step tables and the
step counts; it is removed when the build ends or fails.  The claims are aggregated once
per build however many outputs are written, and a lost executor re-reads that
table instead of re-aggregating the claims.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimpath.config import STAGES, JourneyConfig
from claimpath.operators.journey import (STEP_TABLES, Lookups, assemble, stage_detail,
                                         winners_table)
from claimpath.operators.quality import append_tracker, step_counts, stored_counts
from claimpath.operators.stages import class_flag, class_minimum, in_basket, in_class
from claimpath.operators.tables import delete_path, write_table
from claimpath.session import run_dir
from claimpath.sources.tables import ClaimSources

JOURNEY_TABLE = "nbrx_journey"


@dataclass
class JourneyBuild:
    """Where a build wrote its tables; intermediates can be dropped later."""

    out_dir: str
    journey_path: str
    step_paths: dict[str, str] = field(default_factory=dict)
    tracker_path: str | None = None


def step_tables(winners: DataFrame, src: ClaimSources, cfg: JourneyConfig,
                lookups: Lookups) -> dict[str, DataFrame]:
    """The nine step tables (keys, details and flags of each stage)."""
    prod = cfg.product_col
    member = in_basket(winners, cfg)
    tables = {}
    for stage, keys_name, detail_name, flag_name in zip(
            STAGES, ("first_rx_keys", "first_approval_keys", "first_fill_keys"),
            ("first_rx_detail", "first_approval_detail", "first_fill_detail"),
            ("new_to_class_rx", "new_to_class_approval", "new_to_class_fill")):
        seq = F.col(f"win_{stage}.seq")
        keyed = winners.where(F.col(f"has_{stage}"))
        tables[keys_name] = (keyed.where(member)
                             .select("patient_id", prod, seq.alias(f"first_{stage}_seq")))
        tables[detail_name] = stage_detail(src, cfg, stage, winners, lookups)
        flagged = keyed.withColumn(
            f"new_to_class_{stage}_flag",
            class_flag(seq, class_minimum(seq, in_class(winners, cfg))))
        tables[flag_name] = (flagged.where(member)
                             .select("patient_id", seq.alias(f"first_{stage}_seq"),
                                     f"new_to_class_{stage}_flag"))
    return tables


@contextmanager
def stored_winners(spark: SparkSession, src: ClaimSources, cfg: JourneyConfig,
                   lookups: Lookups) -> Iterator[DataFrame]:
    """The winners table, stored for as long as a build needs it."""
    path = run_dir(spark, "winners")
    try:
        winners_table(src, cfg, lookups).write.parquet(path)
        yield spark.read.parquet(path)
    finally:
        delete_path(spark, path)


def build_journey(spark: SparkSession, src: ClaimSources, cfg: JourneyConfig, out_dir: str,
                  tracker_path: str | None = None, keep_steps: bool = False,
                  at=None) -> JourneyBuild:
    """Writes the journey under ``out_dir`` and logs its step counts.

    ``keep_steps`` also stores the nine step tables.  Stored tables are counted
    as written, the other steps from the winners.  The target folders must not
    exist yet; the tracker is appended to.
    """
    lookups = Lookups(src, cfg)
    build = JourneyBuild(out_dir=out_dir, journey_path=f"{out_dir}/{JOURNEY_TABLE}")
    keys = ("patient_id", cfg.product_col)
    with stored_winners(spark, src, cfg, lookups) as winners:
        write_table(assemble(winners, src, cfg, lookups), build.journey_path, keys)
        if keep_steps:
            for name, df in step_tables(winners, src, cfg, lookups).items():
                path = f"{out_dir}/{name}"
                write_table(df, path, ("patient_id",))
                build.step_paths[name] = path
        if tracker_path is not None:
            stored = {JOURNEY_TABLE: build.journey_path, **build.step_paths}
            append_tracker(stored_counts(spark, step_counts(winners, cfg), stored), tracker_path, at)
            build.tracker_path = tracker_path
    return build


def drop_intermediates(spark: SparkSession, build: JourneyBuild) -> list[tuple[str, bool]]:
    """Removes the step tables this build wrote; the journey and tracker stay."""
    dropped = []
    for name, path in list(build.step_paths.items()):
        dropped.append((name, delete_path(spark, path)))
        del build.step_paths[name]
    return dropped


def step_table_names() -> list[str]:
    return [t for s, t in STEP_TABLES if s != "5"]

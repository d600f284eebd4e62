"""The whole journey run on named catalog tables.

Every step is stored as a table of its own, so that each can be queried while a
run is being checked.  The tracker keeps the counts of what was really stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimpath.config import JourneyConfig
from claimpath.operators.build import JOURNEY_TABLE, step_tables, stored_winners
from claimpath.operators.journey import STEP_TABLES, Lookups, assemble
from claimpath.operators.quality import grain_check, tracker_rows
from claimpath.operators.tables import save_table
from claimpath.sources.tables import named_sources

TRACKER_TABLE = "qc_tracker"


def run_in_catalog(spark: SparkSession, inputs: dict[str, str], cfg: JourneyConfig, database: str,
                   replace: bool = False, at=None) -> DataFrame:
    """Builds the journey in ``database`` and reports ``step, row_count, still_stored``.

    ``inputs`` names the claims and dimension tables (see :func:`named_sources`);
    ``cfg`` holds the product list and the class.  The nine step tables and the
    journey are stored and counted, the counts go to the tracker table, and the
    step tables are dropped.  Journey and tracker stay.

    A table left over from an earlier run stops the run before it stores anything,
    unless ``replace`` is set.  A journey that repeats a patient and product stops
    it before the clean-up, so that the steps can be examined.
    """
    tables = {name: f"{database}.{name}" for _, name in STEP_TABLES}
    left = [name for name, table in tables.items() if spark.catalog.tableExists(table)]
    if left and not replace:
        raise ValueError(f"{database} already holds {', '.join(left)}")
    src = named_sources(spark, inputs)
    lookups = Lookups(src, cfg)
    keys = ("patient_id", cfg.product_col)
    with stored_winners(spark, src, cfg, lookups) as winners:
        for name, df in step_tables(winners, src, cfg, lookups).items():
            save_table(df, tables[name], keys[:1], replace)
        save_table(assemble(winners, src, cfg, lookups), tables[JOURNEY_TABLE], keys, replace)

    counts = None
    for step, name in STEP_TABLES:
        count = spark.table(tables[name]).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(step).alias("step"), F.lit(name).alias("table_name"), "row_count")
        counts = count if counts is None else counts.unionByName(count)
    rows = counts.collect()
    tracker_rows(spark.createDataFrame(rows, counts.schema), at).coalesce(1) \
        .write.mode("append").saveAsTable(f"{database}.{TRACKER_TABLE}")
    if not grain_check(spark.table(tables[JOURNEY_TABLE]), cfg).first().passed:
        raise ValueError(f"{tables[JOURNEY_TABLE]} repeats a patient and product")
    for name, table in tables.items():
        if name != JOURNEY_TABLE:
            spark.sql(f"DROP TABLE {table}")
    return spark.createDataFrame(
        [(r.step, r.row_count, spark.catalog.tableExists(tables[r.table_name])) for r in rows],
        "step string, row_count long, still_stored boolean")

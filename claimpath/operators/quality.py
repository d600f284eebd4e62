"""Quality checks of a journey build: step counts, tracker, grain, distribution."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimpath.config import STAGES, JourneyConfig
from claimpath.operators.basket import basket_claims
from claimpath.operators.journey import STEP_TABLES
from claimpath.operators.stages import in_basket, stage_keys, with_sequence_key
from claimpath.sources.tables import ClaimSources

TRACKER_SCHEMA = T.StructType([
    T.StructField("step", T.StringType()),
    T.StructField("table_name", T.StringType()),
    T.StructField("completed_time", T.TimestampType()),
    T.StructField("row_count", T.LongType()),
])


def step_counts(winners: DataFrame, cfg: JourneyConfig) -> DataFrame:
    """Row counts of the ten steps from one pass over the winners table.

    Key tables (A) hold every basket group with a claim of the stage, null
    keys and null patients included; detail tables (B) drop those; flag
    tables match their key tables; the journey matches the attempt details.
    """
    basket = in_basket(winners, cfg)
    known = F.col("patient_id").isNotNull()
    counts = {}
    for n, stage in enumerate(STAGES, start=1):
        keyed = basket & F.col(f"has_{stage}")
        counts[f"{n}A"] = keyed
        counts[f"{n}B"] = keyed & known & F.col(f"win_{stage}").isNotNull()
    counts["4A"], counts["4B"], counts["4C"] = counts["1A"], counts["2A"], counts["3A"]
    counts["5"] = counts["1B"]
    agg = winners.agg(*[F.count(F.when(counts[step], 1)).alias(f"c{step}")
                        for step, _ in STEP_TABLES])
    stack = ", ".join(f"'{step}', '{table}', c{step}" for step, table in STEP_TABLES)
    return agg.selectExpr(f"stack({len(STEP_TABLES)}, {stack}) AS (step, table_name, row_count)")


def ties_step_counts(src: ClaimSources, cfg: JourneyConfig) -> DataFrame:
    """Step counts of the journey that keeps every claim with a winning key, and the rows it has too many.

    The joins that multiply rows are not made: the size of each follows from how
    many claims and how many products share a patient's key.  Claims of any
    product count, as they would when keys are joined back to the whole fact.
    """
    prod = cfg.product_col
    keys = stage_keys(basket_claims(src, cfg, "all", membership=True), cfg)
    once = step_counts(keys, cfg).select("step", F.col("row_count").alias("once"))
    stages = F.array(*[F.struct(F.lit(s).alias("stage"), F.col(f"win_{s}").alias("seq")) for s in STAGES])
    winners = keys.where(in_basket(keys, cfg) & F.col("patient_id").isNotNull()) \
        .select("patient_id", prod, F.inline(stages)).where("seq is not null") \
        .withColumn("flags", F.count(F.lit(1)).over(Window.partitionBy("patient_id", "seq", "stage")))
    copies = with_sequence_key(src.claims).where("patient_id is not null and seq is not null") \
        .groupBy("patient_id", "seq").agg(F.count(F.lit(1)).alias("copies"))

    def of(stage, value):
        return F.sum(F.when(F.col("stage") == stage, value))

    pairs = winners.join(copies, ["patient_id", "seq"]).groupBy("patient_id", prod).agg(
        *[of(s, F.col("copies")).alias(f"detail_{s}") for s in STAGES],
        *[of(s, F.col("copies") * F.col("flags")).alias(f"journey_{s}") for s in STAGES])
    combined = F.col("journey_rx") * F.coalesce("journey_appr", F.lit(1)) * F.coalesce("journey_fill", F.lit(1))
    totals = pairs.agg(*[F.sum(f"detail_{s}").alias(f"{n}B") for n, s in enumerate(STAGES, start=1)],
                       F.sum(combined).alias("5"))
    joined = totals.selectExpr("stack(4, '1B', `1B`, '2B', `2B`, '3B', `3B`, '5', `5`) as (step, row_count)")
    count = F.coalesce("row_count", "once")
    return once.join(joined, "step", "left").select(
        "step", count.alias("row_count"), (count - F.col("once")).alias("extra_rows"))


def stored_counts(spark: SparkSession, counts: DataFrame, paths: dict[str, str]) -> DataFrame:
    """``counts`` with the rows that the stored tables among ``paths`` really hold."""
    out = counts.where(~F.col("table_name").isin(list(paths)))
    for step, table in STEP_TABLES:
        if table in paths:
            out = out.unionByName(spark.read.parquet(paths[table]).agg(F.count(F.lit(1)).alias("row_count"))
                                  .select(F.lit(step).alias("step"), F.lit(table).alias("table_name"),
                                          "row_count"))
    return out


def tracker_rows(counts: DataFrame, at=None) -> DataFrame:
    """``counts`` as tracker rows, all stamped with one time."""
    stamp = F.current_timestamp() if at is None else F.lit(at).cast("timestamp")
    return counts.select("step", "table_name", stamp.alias("completed_time"), F.col("row_count").cast("long"))


def append_tracker(counts: DataFrame, path: str, at=None) -> None:
    """Appends a run's step counts, stamped with one time, to the tracker.

    The first append creates the tracker; earlier rows are never rewritten.
    """
    tracker_rows(counts, at).coalesce(1).write.mode("append").parquet(path)


def read_tracker(spark: SparkSession, path: str) -> DataFrame:
    """Every logged run, ordered by step."""
    return spark.read.schema(TRACKER_SCHEMA).parquet(path).orderBy("step", "completed_time")


def tracker_history_diff(tracker: DataFrame) -> DataFrame:
    """Counts of the two latest runs side by side, and how much each step moved."""
    runs = tracker.select("completed_time").distinct()
    latest = runs.withColumn("run", F.dense_rank().over(
        Window.orderBy(F.col("completed_time").desc())))
    both = tracker.join(latest.where("run <= 2"), "completed_time")
    out = both.groupBy("step").agg(
        F.max(F.when(F.col("run") == 2, F.col("row_count"))).alias("previous_count"),
        F.max(F.when(F.col("run") == 1, F.col("row_count"))).alias("latest_count"))
    return (out.withColumn("change", F.col("latest_count") - F.col("previous_count"))
            .orderBy("step"))


def grain_check(journey: DataFrame, cfg: JourneyConfig) -> DataFrame:
    """Row count against distinct (patient, product) pairs; nulls count as values."""
    out = journey.agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_distinct(F.struct("patient_id", cfg.product_col)).alias("distinct_keys"))
    return out.withColumn("passed", F.col("row_count") == F.col("distinct_keys"))


def stage_distribution(journey: DataFrame) -> DataFrame:
    """Journeys by stage, year of the stage's first claim and lifecycle status."""
    labels = (("rx", "1-FIRST RX"), ("appr", "2-FIRST APPR"), ("fill", "3-FIRST FILL"))
    cells = F.array(*[
        F.struct(F.lit(label).alias("category"),
                 F.year(f"first_{stage}_date").alias("first_rx_year"),
                 F.col(f"first_{stage}_lifecycle_status").alias("first_rx_lifecycle_status"))
        for stage, label in labels])
    return (journey.select(F.inline(cells))
            .groupBy("category", "first_rx_year", "first_rx_lifecycle_status")
            .agg(F.count(F.lit(1)).alias("count_nbrxs"))
            .orderBy("category", "first_rx_year", "first_rx_lifecycle_status"))


def journey_run_diff(old: DataFrame, new: DataFrame, cfg: JourneyConfig) -> DataFrame:
    """Rows added, removed or changed between two journey builds.

    Rows are matched on patient and product; every column but the fact
    date bounds is compared, nulls equal to nulls.
    """
    keys = ["patient_id", cfg.product_col]
    cols = [c for c in new.columns if c not in keys and c not in ("min_fact_date", "max_fact_date")]
    o = old.select(*keys, F.struct(*cols).alias("o"), F.lit(True).alias("_in_old"))
    n = new.select(*keys, F.struct(*cols).alias("n"), F.lit(True).alias("_in_new"))
    j = o.join(n, keys, "full_outer")
    change = (F.when(F.col("_in_old").isNull(), F.lit("ADDED"))
              .when(F.col("_in_new").isNull(), F.lit("REMOVED"))
              .when(~F.col("o").eqNullSafe(F.col("n")), F.lit("CHANGED")))
    return (j.select(*keys, change.alias("change_type"))
            .where(F.col("change_type").isNotNull()))

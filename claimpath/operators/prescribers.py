"""Reports on prescribers of basket products."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimpath.config import JourneyConfig
from claimpath.functions.running import with_total_before
from claimpath.session import shared_dir

# Patient id that stands for everyone the feed could not match to a person.
UNMATCHED_PATIENT = 0


def prescriber_deciles(fills: DataFrame, cfg: JourneyConfig) -> DataFrame:
    """Every prescriber's fills, patients and new starts, graded into ten groups of equal volume.

    ``fills`` are paid fills with ``provider_id``.  Group 10 holds the few largest
    prescribers with the first tenth of all fills, group 1 the many smallest.  A new
    start is a patient's first fill of a product; it counts for its own prescriber.
    """
    starts = fills.groupBy("patient_id", cfg.product_col) \
        .agg(F.min(F.struct("svc_dt", "claim_key", "provider_id")).alias("first")) \
        .where("first.provider_id is not null") \
        .groupBy(F.col("first.provider_id").alias("provider_id")).agg(F.count(F.lit(1)).alias("new_starts"))
    volume = fills.where("provider_id is not null").groupBy("provider_id", "patient_id") \
        .agg(F.count(F.lit(1)).alias("fills")) \
        .groupBy("provider_id").agg(F.sum("fills").alias("fills"), F.count(F.lit(1)).alias("patients"))
    graded = with_total_before(volume.join(starts, "provider_id", "left"), "fills",
                               [F.desc("fills"), F.asc("provider_id")], "before")
    total = volume.agg(F.sum("fills")).scalar()
    tenth = F.floor(F.col("before").cast("decimal(38,0)") * 10 / total)
    return graded.select("provider_id", "fills", "patients",
                         F.coalesce("new_starts", F.lit(0)).cast("long").alias("new_starts"),
                         (10 - tenth).cast("int").alias("decile"))


def prescriber_influence(fills: DataFrame, damping: float = 0.85, tolerance: float = 0.01) -> DataFrame:
    """Every prescriber's handovers and PageRank over them, to find whom others' patients go to.

    ``fills`` are paid fills with ``provider_id``; those without one and those of
    ``UNMATCHED_PATIENT`` do not count.  Two fills of a patient in a row, whatever the
    product, by different prescribers hand the patient over from the first to the second.
    The influence of prescribers who hand nobody over is spread evenly over all.

    Each step sends influence along the handovers, one row per pair of prescribers.  It
    ends once no value moved by more than ``tolerance`` of ``(1 - damping) / N``, the least
    a prescriber can have: every value then lies within ``tolerance`` of the exact one.
    """
    shared_dir(fills.sparkSession)
    in_turn = Window.partitionBy("patient_id").orderBy("svc_dt", "claim_key")
    known = fills.where(F.col("provider_id").isNotNull() & (F.col("patient_id") != UNMATCHED_PATIENT))
    steps = known.select("provider_id", F.lead("provider_id").over(in_turn).alias("taker")) \
        .groupBy("provider_id", "taker").agg(F.count(F.lit(1)).alias("patients")).checkpoint()
    moves = steps.where("taker <> provider_id")
    given = F.sum(F.when(F.col("taker") != F.col("provider_id"), F.col("patients")))
    taken = moves.groupBy(F.col("taker").alias("provider_id")).agg(F.sum("patients").alias("taken_over"))
    people = steps.groupBy("provider_id").agg(F.coalesce(given, F.lit(0)).alias("handed_over")) \
        .join(taken, "provider_id", "left").fillna(0, ["taken_over"])
    count = steps.select("provider_id").distinct().count()
    least = (1 - damping) / max(count, 1)
    ranks = people.withColumn("influence", F.lit(1 / max(count, 1))).checkpoint()
    moved = float("inf")
    while count and moved > tolerance * least:
        kept = ranks.where("handed_over = 0").agg(F.sum("influence")).first()[0] or 0.0
        sent = moves.join(ranks, "provider_id") \
            .groupBy(F.col("taker").alias("provider_id")) \
            .agg(F.sum(F.col("influence") * F.col("patients") / F.col("handed_over")).alias("received"))
        after = least + damping * (F.coalesce("received", F.lit(0.0)) + kept / count)
        ranks = ranks.join(sent, "provider_id", "left") \
            .select("provider_id", "handed_over", "taken_over", after.alias("influence"),
                    F.abs(after - F.col("influence")).alias("moved")).checkpoint()
        moved = ranks.agg(F.max("moved")).first()[0]
    return ranks.select("provider_id", "handed_over", "taken_over", "influence")

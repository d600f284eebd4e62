"""Journeys made fit for outsiders: tokens for patients, no dates, and traits that many share."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimpath.config import JourneyConfig
from claimpath.functions.joins import sized

# Traits in the order in which they are given up.
TRAITS = ("state_cd", "birth_decade", "gender_cd")
COPIED = ("days_rx_to_appr", "days_rx_to_fill", "days_appr_to_fill", "new_to_class_rx_flag",
          "new_to_class_appr_flag", "new_to_class_fill_flag")


def patient_token(spark: SparkSession, patient: Column, secret: bytes) -> Column:
    """The HMAC-SHA-256 of a patient id, which nobody can compute without ``secret``.

    The key comes from a one-row table, so that plans and logs do not show it.
    """
    key = (secret if len(secret) <= 64 else hashlib.sha256(secret).digest()).ljust(64, b"\0")
    pads = spark.createDataFrame([(bytes(b ^ 0x36 for b in key), bytes(b ^ 0x5C for b in key))],
                                 "inner_pad binary, outer_pad binary")
    inner = F.sha2(F.concat(pads.select("inner_pad").scalar(), patient.cast("string").cast("binary")), 256)
    return F.sha2(F.concat(pads.select("outer_pad").scalar(), F.unhex(inner)), 256)


def shared_traits(groups: DataFrame, smallest: int) -> DataFrame:
    """Which traits each group of patients may keep, so that ``smallest`` patients share them.

    ``groups`` has a row for each start year and combination of traits, with its
    ``patients``.  Groups that are too small lose one trait after the other and are
    put together anew with the others that lost it.  Adds ``lost``, the number of
    traits given up, or null if even the start year alone is too rare.
    """
    out = groups.withColumn("lost", F.lit(None).cast("int"))
    for lost in range(len(TRAITS) + 1):
        alike = Window.partitionBy("start_year", *TRAITS[lost:])
        left = F.sum(F.when(F.col("lost").isNull(), F.col("patients"))).over(alike)
        out = out.withColumn("_left", left) \
            .withColumn("lost", F.when(F.col("lost").isNull() & (F.col("_left") >= smallest), lost)
                        .otherwise(F.col("lost"))).drop("_left")
    return out


def journey_release(journey: DataFrame, patients: DataFrame, cfg: JourneyConfig, secret: bytes,
                    smallest: int = 11) -> DataFrame:
    """Journeys with tokens instead of patients and days since the patient's first attempt instead of dates.

    Patients keep as many traits as at least ``smallest`` published patients share;
    those who are rare even without any are left out.  Decisions are made on the
    counts of trait combinations, not on patients.
    """
    people = patients.groupBy("patient_id").agg(
        F.min(F.struct("gender_cd", (F.floor(F.col("birth_year") / 10) * 10).cast("int").alias("birth_decade"),
                       "state_cd")).alias("p")).select("patient_id", "p.*")
    starts = journey.groupBy("patient_id").agg(F.min("first_rx_date").alias("_start")) \
        .withColumn("start_year", F.year("_start")).join(people.hint("merge"), "patient_id", "left")
    kinds = ["start_year", *TRAITS]
    groups = shared_traits(starts.groupBy(*kinds).agg(F.count(F.lit(1)).alias("patients")), smallest) \
        .where("lost is not null").select(*[F.col(k).alias(f"_{k}") for k in kinds], "lost")
    alike = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in kinds]
    blurred = starts.join(sized(groups, cfg.max_broadcast_rows), alike).select(
        "patient_id", "_start", "start_year",
        *[F.when(F.col("lost") <= n, F.col(trait)).alias(trait) for n, trait in enumerate(TRAITS)])
    token = patient_token(journey.sparkSession, F.col("patient_id"), secret)
    return journey.select("patient_id", cfg.product_col, "first_rx_date", *COPIED).join(blurred.hint("merge"), "patient_id").select(
        token.alias("patient_token"), cfg.product_col, "start_year",
        F.datediff("first_rx_date", "_start").alias("start_day"), *COPIED, *reversed(TRAITS))


def write_release(spark: SparkSession, release: DataFrame, path: str, smallest: int = 11) -> DataFrame:
    """Stores a release and reads it back; fails if a combination of year and traits is too rare in it."""
    release.write.parquet(path)
    stored = spark.read.parquet(path)
    rare = stored.groupBy("start_year", *TRAITS).agg(F.count_distinct("patient_token").alias("patients")) \
        .where(F.col("patients") < smallest).count()
    if rare:
        raise ValueError(f"{path}: {rare} combinations of year and traits have under {smallest} patients")
    return stored

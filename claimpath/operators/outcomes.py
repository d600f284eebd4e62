"""What becomes of patients after a start: kind of therapy start, persistence, adherence, rejected starts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimpath.config import REJECTED, JourneyConfig
from claimpath.functions.joins import sized
from claimpath.operators.therapy import dated_episodes, first_year_coverage


def _newest_service(claims: DataFrame):
    """The last service date of all claims: where the data ends."""
    return claims.agg(F.max("svc_dt").cast("date")).scalar()


def therapy_start_types(days: DataFrame, claims: DataFrame, cfg: JourneyConfig,
                        max_gap_days: int = 60) -> DataFrame:
    """Whether each patient's start on a product was a first therapy, a switch, an add-on or a return.

    ``days`` are coverage days.  Earlier episodes are those that began before the
    start; they are all of other products.  So the greatest end and the last fill
    among them decide, and one ordered pass over a patient's episodes of all
    products finds both.  ``RETURN``: all ended more than ``max_gap_days`` before.
    ``ADD_ON``: one was filled again on the start's day or later.  ``OPEN``: one may
    still go on when the data ends.  ``SWITCH``: none of these.
    """
    prod = cfg.product_col
    start = F.unix_date("start_dt")
    before = Window.partitionBy("patient_id").orderBy(start).rangeBetween(Window.unboundedPreceding, -1)
    episodes = dated_episodes(days, cfg, max_gap_days) \
        .withColumn("_end", F.max("end_dt").over(before)).withColumn("_filled", F.max("last_fill").over(before))
    kind = (F.when(F.col("_end").isNull(), "FIRST")
            .when(F.date_add("_end", max_gap_days) < F.col("start_dt"), "RETURN")
            .when(F.col("_filled") >= F.col("start_dt"), "ADD_ON")
            .when(F.date_add("_end", max_gap_days) >= _newest_service(claims), "OPEN")
            .otherwise("SWITCH"))
    return episodes.where("episode_no = 1").select("patient_id", prod, "start_dt", kind.alias("start_type"))


def persistence_curve(days: DataFrame, claims: DataFrame, cfg: JourneyConfig,
                      max_gap_days: int = 60) -> DataFrame:
    """Kaplan-Meier share of patients still on their first therapy, by day since its start.

    Therapies that may go on when the data ends are at risk up to there and never
    count as stopped.  Windows run over one row per product and length in days.
    """
    prod = cfg.product_col
    newest = _newest_service(claims)
    first = dated_episodes(days, cfg, max_gap_days).where("episode_no = 1").withColumn("newest", newest)
    length = F.datediff(F.least("end_dt", "newest"), "start_dt") + 1
    stopped = F.date_add("end_dt", max_gap_days) < F.col("newest")
    lengths = first.groupBy(prod, length.alias("day_no")).agg(
        F.count(F.lit(1)).alias("ended"), F.count(F.when(stopped, 1)).alias("stopped"))
    longer = Window.partitionBy(prod).orderBy(F.desc("day_no")) \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    so_far = Window.partitionBy(prod).orderBy("day_no").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return lengths.withColumn("at_risk", F.sum("ended").over(longer)).where("stopped > 0") \
        .select(prod, "day_no", "at_risk", "stopped",
                F.product(1 - F.col("stopped") / F.col("at_risk")).over(so_far).alias("persistence"))


def matched_adherence_comparison(journey: DataFrame, days: DataFrame, patients: DataFrame,
                                 cfg: JourneyConfig) -> DataFrame:
    """Mean adherence of each two products over patients of the same sex, age and starting year.

    Patients are summed up by stratum and product first; pairs are made of products
    that share a stratum, never of patients.  Both means weigh a stratum by the
    rows of both products in it.  Nulls are values like others.
    """
    prod = cfg.product_col
    person = patients.select("patient_id", "gender_cd", (F.floor(F.col("birth_year") / 10) * 10).alias("decade")) \
        .where("patient_id is not null").dropDuplicates(["patient_id"])
    stratum = ["gender_cd", "decade", "year"]
    strata = first_year_coverage(journey, days, cfg).join(person.hint("merge"), "patient_id", "left") \
        .groupBy("gender_cd", "decade", F.year("first_fill_date").alias("year"), F.col(prod).alias("product")) \
        .agg(F.count(F.lit(1)).alias("patients"), F.avg("pdc").alias("pdc"))
    products = strata.groupBy(*stratum).agg(F.collect_list(F.struct("product", "patients", "pdc")).alias("all"))
    pairs = products.select(F.explode("all").alias("a"), "all").select("a", F.explode("all").alias("b")) \
        .where("a.product < b.product").withColumn("weight", F.col("a.patients") + F.col("b.patients"))

    def mean(side):
        return (F.sum(F.col("weight") * F.col(f"{side}.pdc")) / F.sum("weight")).alias(f"pdc_{side}")

    return pairs.groupBy(F.col("a.product").alias("product_a"), F.col("b.product").alias("product_b")).agg(
        F.sum("a.patients").alias("patients_a"), F.sum("b.patients").alias("patients_b"), mean("a"), mean("b"))


def rejected_start_outcomes(journey: DataFrame, payer_plans: DataFrame, cfg: JourneyConfig) -> DataFrame:
    """Which product patients got in the end whose very first attempt in the class was rejected.

    Rows are counted by rejected product, benefit manager and product filled first
    in the class (null if none); ``share`` is that of all such starts of the same
    product and manager.
    """
    prod = cfg.product_col
    filled = F.min(F.when(F.col("new_to_class_fill_flag") == "Y", F.struct(prod, "first_fill_date"))) \
        .over(Window.partitionBy("patient_id"))
    rejected = journey.withColumn("filled", filled) \
        .where((F.col("new_to_class_rx_flag") == "Y") & (F.col("first_rx_status") == REJECTED))
    plans = payer_plans.select(F.col("plan_key").alias("first_rx_prim_plan_key"), "pbm_nm") \
        .dropDuplicates(["first_rx_prim_plan_key"])
    starts = rejected.join(sized(plans, cfg.max_broadcast_rows), "first_rx_prim_plan_key", "left") \
        .groupBy(prod, "pbm_nm", F.col("filled")[prod].alias("filled_product")) \
        .agg(F.count(F.lit(1)).alias("starts"),
             F.avg(F.datediff("filled.first_fill_date", "first_rx_date")).alias("avg_days_to_fill"))
    total = F.sum("starts").over(Window.partitionBy(prod, "pbm_nm"))
    return starts.select(prod, "pbm_nm", "filled_product", "starts", (F.col("starts") / total).alias("share"),
                         "avg_days_to_fill")

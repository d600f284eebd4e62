"""Reports on access to therapy: rejections followed to their end, coverage changes of plans."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimpath.config import PAID, REJECTED, REVERSED, JourneyConfig
from claimpath.functions.codes import month_start, resolve_reject_code
from claimpath.operators.basket import basket_claims
from claimpath.operators.stages import with_sequence_key
from claimpath.sources.tables import ClaimSources


def current_basket_claims(src: ClaimSources, cfg: JourneyConfig, *columns: str) -> DataFrame:
    """``columns`` of the newest version of every claim, if that is a basket claim.

    The newest load time is found from two columns of all claims; basket claims
    alone are joined to it.
    """
    newest = src.claims.groupBy("prim_claim_id").agg(F.max("load_ts").alias("_newest"))
    keys = ["prim_claim_id", "load_ts", cfg.product_col]
    basket = basket_claims(src, cfg).select(*{*keys, *columns}).dropDuplicates(keys)
    return basket.join(newest.hint("merge"), "prim_claim_id").where(F.col("load_ts") >= F.col("_newest")) \
        .select(cfg.product_col, *columns)


def rejection_episodes(src: ClaimSources, cfg: JourneyConfig, max_days: int = 60) -> DataFrame:
    """Every run of rejections of one product and how it ended.

    Rejections of a patient and product belong together unless a paid claim lies
    between them or they are more than ``max_days`` apart.  The outcome is the first
    that applies within ``max_days`` of the last rejection: ``PAID``, ``REVERSED``,
    ``SWITCHED`` (first fill ever of another basket product since the episode
    began), ``OPEN`` (the time is not over yet), ``GIVEN_UP``.

    Within a day rejections come before reversals and these before paid claims, so
    claims are summed up by day first and windows run over days.
    """
    prod = cfg.product_col
    claims = current_basket_claims(
        src, cfg, "patient_id", "svc_dt", "claim_typ", "encounter_final_claim_yn", "prim_claim_id", "reject_cd",
        "rjct_rsn_2_cd", "rjct_rsn_3_cd").where("patient_id is not null and svc_dt is not null")
    rejected = F.col("claim_typ") == REJECTED
    days = with_sequence_key(claims).withColumn("rej_code", resolve_reject_code()) \
        .groupBy("patient_id", prod, F.col("svc_dt").alias("day")).agg(
            F.count(F.when(rejected, 1)).alias("tries"),
            F.max(F.when(rejected, F.struct("seq", "rej_code"))).alias("last"),
            F.max(F.when(F.col("claim_typ") == PAID, F.col("svc_dt"))).alias("paid"),
            F.max(F.when(F.col("claim_typ") == REVERSED, F.col("svc_dt"))).alias("reversed"))
    pair = Window.partitionBy("patient_id", prod).orderBy("day")
    past, ahead = pair.rowsBetween(Window.unboundedPreceding, -1), pair.rowsBetween(0, Window.unboundedFollowing)
    before = F.lag(F.struct("day", "fills")).over(pair)
    starts = before.isNull() | (before["fills"] != F.col("fills")) | (F.datediff("day", before["day"]) > max_days)
    episodes = days.select("*", F.count("paid").over(past).alias("fills"), F.min("paid").over(ahead).alias("next_paid"),
                           F.min("reversed").over(ahead).alias("next_reversed")).where("tries > 0") \
        .withColumn("starts", starts.cast("int")) \
        .withColumn("episode", F.sum("starts").over(pair.rowsBetween(Window.unboundedPreceding, 0))) \
        .groupBy("patient_id", prod, "episode").agg(
            F.min("day").alias("start_dt"), F.max("day").alias("last_dt"), F.sum("tries").alias("tries"),
            F.max(F.struct("day", "last", "next_paid", "next_reversed")).alias("end"))
    # First fills by patient: at most one for each product of the basket.
    firsts = days.groupBy("patient_id", prod).agg(F.min("paid").alias("day")).where("day is not null") \
        .groupBy("patient_id").agg(F.collect_list(F.struct(F.col(prod).alias("product"), "day")).alias("firsts"))
    until = F.date_add("last_dt", max_days)
    switched = F.exists("firsts", lambda f: (f["product"] != F.col(prod)) & f["day"].between(F.col("start_dt"), until))
    newest_service = src.claims.agg(F.max("svc_dt").cast("date")).scalar()
    outcome = (F.when(F.col("end.next_paid") <= until, "PAID").when(F.col("end.next_reversed") <= until, "REVERSED")
               .when(switched, "SWITCHED").when(until >= newest_service, "OPEN").otherwise("GIVEN_UP"))
    return episodes.join(firsts.hint("merge"), "patient_id", "left").withColumn("outcome", outcome).select(
        "patient_id", prod, "start_dt", "last_dt", "tries", F.col("end.last.rej_code").alias("last_rej_code"), "outcome",
        F.when(F.col("outcome") == "PAID", F.datediff("end.next_paid", "start_dt")).alias("days_to_paid"))


def plan_coverage_shifts(src: ClaimSources, cfg: JourneyConfig) -> DataFrame:
    """The month in which each plan's rejection rate for a product changed most.

    Every month splits a plan's claims for a
    product into those before and the rest; Pearson's chi-square of rejections
    against that split picks the month.  Claims are counted by month first, so
    windows run over months.  Plans with claims in one month, or all or none
    rejected, are left out.
    """
    pair = ["prim_plan_key", cfg.product_col]
    months = current_basket_claims(src, cfg, "prim_plan_key", "svc_dt", "claim_typ").where("prim_plan_key is not null and svc_dt is not null") \
        .groupBy(*pair, month_start("svc_dt").alias("shift_month")) \
        .agg(F.count(F.lit(1)).alias("n"), F.count(F.when(F.col("claim_typ") == REJECTED, 1)).alias("r"))
    whole = Window.partitionBy(*pair)
    past = whole.orderBy("shift_month").rowsBetween(Window.unboundedPreceding, -1)
    splits = months.select(
        *pair, "shift_month", F.sum("n").over(past).alias("claims_before"), F.sum("r").over(past).alias("r_before"),
        F.sum("n").over(whole).alias("n"), F.sum("r").over(whole).alias("r")) \
        .where("claims_before is not null and r > 0 and r < n") \
        .withColumn("claims_after", F.col("n") - F.col("claims_before")) \
        .withColumn("r_after", F.col("r") - F.col("r_before"))
    # Whole numbers up to the division, so that equal splits are exactly equal.
    cross = (F.col("r_before") * F.col("claims_after") - F.col("r_after") * F.col("claims_before")).cast("decimal(19,0)")
    ways = F.col("claims_before").cast("double") * F.col("claims_after") * F.col("r") * (F.col("n") - F.col("r"))
    chi_square = (cross * cross).cast("double") * F.col("n") / ways
    best = F.row_number().over(whole.orderBy(F.desc("chi_square"), "shift_month"))
    return splits.withColumn("chi_square", chi_square).withColumn("place", best).where("place = 1").select(
        *pair, "shift_month", "claims_before", "claims_after",
        (F.col("r_before") / F.col("claims_before")).alias("rate_before"),
        (F.col("r_after") / F.col("claims_after")).alias("rate_after"), "chi_square")

"""Approximate aggregates: sketches that keep state small at any scale."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimpath.config import PAID, JourneyConfig
from claimpath.functions.codes import month_start
from claimpath.operators.basket import basket_claims
from claimpath.sources.tables import ClaimSources


def approx_distinct_patients(src: ClaimSources, cfg: JourneyConfig, lg_k: int = 14) -> DataFrame:
    """Distinct patients with paid fills per product and month, from HLL sketches.

    The DataSketches HLL sketch keeps exact coupons while a group is small
    and switches to ``2^lg_k`` registers as it grows (relative error about
    ``1.04 / sqrt(2^lg_k)``, 0.8% at the default), so every group's state
    is bounded and sketches can be merged into coarser rollups.
    """
    rows = basket_claims(src, cfg).where(
        (F.col("claim_typ") == PAID) & F.col("patient_id").isNotNull()
        & F.col("svc_dt").isNotNull())
    return (rows.groupBy(cfg.product_col, month_start("svc_dt").alias("svc_month"))
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("patient_id", lg_k)).alias("patients")))


def approx_days_to_fill_quantiles(journey: DataFrame, cfg: JourneyConfig,
                                  accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of days from attempt to fill.

    ``percentile_approx`` keeps a bounded summary per group; its rank error
    is at most ``1/accuracy`` of the group's rows.
    """
    days = F.col("days_rx_to_fill")
    return (journey.where(days.isNotNull()).groupBy(cfg.product_col)
            .agg(F.count(F.lit(1)).alias("filled"),
                 F.percentile_approx(days, 0.5, accuracy).cast("int").alias("p50"),
                 F.percentile_approx(days, 0.9, accuracy).cast("int").alias("p90")))


def approx_top_ndcs(claims: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Product codes holding at least ``min_share`` of paid claims.

    Counts per code are combined map-side, so the exact count costs no more
    than a sketch here: the state is one row per code.  The threshold comes
    from a scalar subquery, not from the driver.
    """
    paid = claims.where((F.col("claim_typ") == PAID) & F.col("ndc_cd").isNotNull())
    total = paid.select(F.count(F.lit(1))).scalar()
    return (paid.groupBy("ndc_cd").agg(F.count(F.lit(1)).alias("approx_rows"))
            .where(F.col("approx_rows") >= total * F.lit(min_share)))

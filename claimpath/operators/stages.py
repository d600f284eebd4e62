"""First claim of each milestone per patient and product, and class flags.

A milestone (stage) is a set of statuses: an attempt is any adjudicated
claim, an approval a reversed or paid claim, a fill a paid claim.  The
first claim of a stage is the one with the smallest sequence key.

All three stages come out of one ``groupBy(patient, product)``: each stage
takes the minimum of a struct whose first field is the sequence key, so
the winning claim travels through the aggregate with its details and no
join back to the claims is needed.  The aggregate combines map-side, so a
placeholder patient that owns a large share of the claims is reduced to a
handful of rows per task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimpath.config import STAGE_STATUSES, STAGES, JourneyConfig
from claimpath.functions.codes import sequence_key

# Claim fields carried with each stage's winner, after the key itself.
WINNER_FIELDS = (
    "svc_dt", "claim_typ", "pharmacy_id", "provider_id", "ndc_cd", "data_grade",
    "reject_cd", "rjct_rsn_2_cd", "rjct_rsn_3_cd", "prim_plan_key", "days_supply_cnt",
    "dspnsd_qty", "std_copay", "prim_pat_pay_amt", "prim_pat_pay_amt_30",
    "prim_pat_pay_amt_index", "prim_pat_pay_amt_30_index", "final_opc", "final_opc_30",
    "final_opc_index", "final_opc_30_index", "rxs_30", "sec_plan_key", "supplier_id",
    "prim_claim_id", "load_ts",
)


def stage_condition(stage: str, cfg: JourneyConfig) -> Column:
    """Whether a basket claim counts for ``stage``."""
    cond = F.col("claim_typ").isin(*STAGE_STATUSES[stage])
    if stage == "rx" and cfg.exclude_rx_rejects:
        excluded = F.col("reject_cd").isin(*cfg.exclude_rx_rejects)
        if cfg.keep_null_rejects:
            cond = cond & ~F.coalesce(excluded, F.lit(False))
        else:
            cond = cond & F.coalesce(~excluded, F.lit(False))
    return cond


def with_sequence_key(basket: DataFrame) -> DataFrame:
    return basket.withColumn("seq", sequence_key())


MEMBERSHIP = ("_in_basket", "_in_class")


def _membership(df: DataFrame) -> list[Column]:
    """Group-level basket and class membership, when the claims carry it."""
    return [F.max(c).alias(c) for c in MEMBERSHIP if c in df.columns]


def in_basket(df: DataFrame, cfg: JourneyConfig) -> Column:
    return F.col("_in_basket") if "_in_basket" in df.columns \
        else F.col(cfg.product_col).isin(*cfg.basket)


def in_class(df: DataFrame, cfg: JourneyConfig) -> Column:
    return F.col("_in_class") if "_in_class" in df.columns \
        else F.col(cfg.product_col).isin(*cfg.klass)


def first_keys(basket: DataFrame, cfg: JourneyConfig, stage: str) -> DataFrame:
    """Smallest sequence key per patient and product among a stage's claims.

    A group whose keys are all null (null service date) stays, with a null
    key; a null patient forms its own group.
    """
    prod = cfg.product_col
    return (with_sequence_key(basket)
            .where(stage_condition(stage, cfg))
            .groupBy("patient_id", prod)
            .agg(F.min("seq").alias(f"first_{stage}_seq"), *_membership(basket)))


def stage_winners(basket: DataFrame, cfg: JourneyConfig) -> DataFrame:
    """Per patient and product: which stages occur and each stage's winner.

    Columns: patient_id, the product column, ``has_<stage>`` (the group has
    a claim of that stage) and ``win_<stage>``, a struct of the winning
    claim (null when no claim of the stage has a key).  Exact key ties
    between distinct rows are broken by the remaining claim fields, so the
    result does not depend on input order or partitioning.
    """
    prod = cfg.product_col
    df = with_sequence_key(basket)
    payload = F.struct(F.col("seq"), *[F.col(c) for c in WINNER_FIELDS])
    aggs = []
    for stage in STAGES:
        cond = stage_condition(stage, cfg)
        aggs.append(F.coalesce(F.max(cond), F.lit(False)).alias(f"has_{stage}"))
        aggs.append(F.min(F.when(cond & F.col("seq").isNotNull(), payload))
                    .alias(f"win_{stage}"))
    return df.groupBy("patient_id", prod).agg(*aggs, *_membership(basket))


def stage_keys(basket: DataFrame, cfg: JourneyConfig) -> DataFrame:
    """Like :func:`stage_winners`, but ``win_<stage>`` is the winning key alone."""
    aggs = []
    for stage in STAGES:
        cond = stage_condition(stage, cfg)
        aggs += [F.coalesce(F.max(cond), F.lit(False)).alias(f"has_{stage}"),
                 F.min(F.when(cond, F.col("seq"))).alias(f"win_{stage}")]
    return with_sequence_key(basket).groupBy("patient_id", cfg.product_col).agg(*aggs, *_membership(basket))


def class_flag(seq: Column, class_min: Column) -> Column:
    """'Y' when the key is the patient's smallest in the class, else 'N'."""
    return F.when(seq.isNotNull() & F.col("patient_id").isNotNull() & (seq == class_min),
                  F.lit("Y")).otherwise(F.lit("N"))


def class_minimum(seq: Column, in_class: Column) -> Column:
    """Smallest key over the patient's class products (a window by patient)."""
    return F.min(F.when(in_class, seq)).over(Window.partitionBy("patient_id"))


def new_to_class(keys: DataFrame, cfg: JourneyConfig, stage: str) -> DataFrame:
    """Class flag of each key row: patient, key and ``new_to_class_<stage>_flag``.

    ``keys`` holds the basket and class products (see ``first_keys``); the
    window runs over rows already reduced to one per patient and product.
    """
    seq = F.col(f"first_{stage}_seq")
    flagged = keys.withColumn(
        f"new_to_class_{stage}_flag",
        class_flag(seq, class_minimum(seq, in_class(keys, cfg))))
    return (flagged.where(in_basket(keys, cfg))
            .select("patient_id", f"first_{stage}_seq", f"new_to_class_{stage}_flag"))

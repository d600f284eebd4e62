"""Hygiene of the raw claims feed: copies, versions, validation and audits.

The feed is redelivered: exact copies share ``(prim_claim_id, load_ts)``,
and a paid claim may come again later with status ``RV`` when it is
reversed.  These operators make that explicit before analysis.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimpath.config import STAGE_STATUSES, JourneyConfig
from claimpath.functions.codes import month_start, resolve_reject_code, sequence_key
from claimpath.functions.joins import sized
from claimpath.operators.basket import basket_claims
from claimpath.sources.schemas import CLAIMS_SCHEMA, check_exact_schema
from claimpath.sources.tables import ClaimSources

DELIVERY_KEY = ("prim_claim_id", "load_ts")

# Validation rules in the order they are tested; the first failure is the reason.
VALIDATION_RULES = ("NULL_PATIENT", "NULL_SVC_DT", "BAD_STATUS", "BAD_FINAL_FLAG", "BAD_NDC",
                    "UNKNOWN_NDC")


def claims_dedup(claims: DataFrame) -> DataFrame:
    """One row per delivery: exact redeliveries collapse, later versions stay."""
    # Copies are rare: combining them before the shuffle would sort whole input splits.
    return claims.repartition(*DELIVERY_KEY).dropDuplicates(list(DELIVERY_KEY))


def claims_latest_version(claims: DataFrame) -> DataFrame:
    """Current state of each claim: the delivery with the greatest load time.

    A max over a struct led by ``load_ts`` keeps the whole winning row
    through one aggregate.  Most claims have one delivery, so rows are dealt
    out by claim first: combining them before that would sort whole input
    splits and drop next to nothing.  Deliveries with equal id and load time
    are identical.
    """
    others = [c for c in claims.columns if c not in DELIVERY_KEY]
    latest = (claims.repartition("prim_claim_id").groupBy("prim_claim_id")
              .agg(F.max(F.struct("load_ts", *others)).alias("_v")))
    return latest.select("prim_claim_id", *[F.col(f"_v.{c}").alias(c) for c in others],
                         F.col("_v.load_ts").alias("load_ts")).select(*claims.columns)


def claim_sequence_keys(src: ClaimSources, cfg: JourneyConfig) -> DataFrame:
    """Sequence key of every basket claim row (repeats stay)."""
    return (basket_claims(src, cfg)
            .select("prim_claim_id", "load_ts", "patient_id", cfg.product_col,
                    sequence_key().alias("seq")))


def reject_code_resolution(claims: DataFrame) -> DataFrame:
    """Resolved reject code of each delivery, as the attempt detail reports it."""
    return (claims.select(*DELIVERY_KEY, "reject_cd", "rjct_rsn_2_cd", "rjct_rsn_3_cd")
            .dropDuplicates(list(DELIVERY_KEY))
            .withColumn("rej_code", resolve_reject_code()))


def _failure_reason(known_ndc: Column) -> Column:
    statuses = STAGE_STATUSES["rx"]
    ndc = F.col("ndc_cd")
    return (F.when(F.col("patient_id").isNull(), F.lit("NULL_PATIENT"))
            .when(F.col("svc_dt").isNull(), F.lit("NULL_SVC_DT"))
            .when(~F.coalesce(F.col("claim_typ").isin(*statuses), F.lit(False)),
                  F.lit("BAD_STATUS"))
            .when(F.col("encounter_final_claim_yn").isNull(), F.lit("BAD_FINAL_FLAG"))
            .when(ndc.isNull() | (F.length(ndc) != 11) | ~ndc.rlike("^[0-9]{11}"), F.lit("BAD_NDC"))
            .when(~known_ndc, F.lit("UNKNOWN_NDC")))


def validate_claims(claims: DataFrame, products: DataFrame, max_broadcast_rows: int) -> DataFrame:
    """Distinct deliveries with ``reason``: the first failed rule, null when valid.

    The schema is checked against the declaration before any row is read.
    """
    check_exact_schema(claims.schema, CLAIMS_SCHEMA, "rx_claims")
    ndcs = products.select(F.col("ndc").alias("_known_ndc")).distinct()
    rows = claims_dedup(claims)
    joined = rows.join(sized(ndcs, max_broadcast_rows),
                       rows["ndc_cd"] == F.col("_known_ndc"), "left")
    return (joined.withColumn("reason", _failure_reason(F.col("_known_ndc").isNotNull()))
            .drop("_known_ndc"))


CHECKED_SCHEMA = T.StructType(CLAIMS_SCHEMA.fields + [
    T.StructField("reason", T.StringType()), T.StructField("outcome", T.StringType())])


def split_valid(spark: SparkSession, claims: DataFrame, products: DataFrame, out_dir: str,
                max_broadcast_rows: int) -> str:
    """Writes valid deliveries and failures, with their reason, in one pass.

    One write partitioned by ``outcome`` holds two tables: ``clean`` (the
    valid deliveries) and ``quarantine`` (failing deliveries with
    ``reason``); read them with :func:`read_clean` and
    :func:`read_quarantine`.  The feed is read and deduplicated once and
    nothing is cached.  Valid plus quarantined rows equal the distinct input
    rows.  Returns ``out_dir``.
    """
    checked = validate_claims(claims, products, max_broadcast_rows)
    outcome = F.when(F.col("reason").isNull(), F.lit("clean")).otherwise(F.lit("quarantine"))
    checked.withColumn("outcome", outcome).write.partitionBy("outcome").parquet(out_dir)
    return out_dir


def _outcome(spark: SparkSession, out_dir: str, outcome: str) -> DataFrame:
    return (spark.read.schema(CHECKED_SCHEMA).parquet(out_dir)
            .where(F.col("outcome") == outcome))


def read_clean(spark: SparkSession, out_dir: str) -> DataFrame:
    """The clean claims table of a split (all claim columns)."""
    return _outcome(spark, out_dir, "clean").select(*CLAIMS_SCHEMA.fieldNames())


def read_quarantine(spark: SparkSession, out_dir: str) -> DataFrame:
    """The quarantine table of a split: delivery key and the first failed rule."""
    return _outcome(spark, out_dir, "quarantine").select(*DELIVERY_KEY, "reason")


def unmatched_dimension_report(src: ClaimSources, max_broadcast_rows: int) -> DataFrame:
    """Claims whose product, pharmacy, grade or plan key has no dimension row.

    One pass over the claims emits each row's four keys as text; keys are
    counted per value (combined map-side), then matched against the union
    of the dimension keys.
    """
    claim_keys = src.claims.select(F.expr(
        "stack(4, 'ndc_products', ndc_cd, 'pharmacies', CAST(pharmacy_id AS STRING), "
        "'data_grades', data_grade, 'payer_plans', CAST(prim_plan_key AS STRING)) "
        "AS (dimension, key)"))
    per_key = claim_keys.groupBy("dimension", "key").agg(F.count(F.lit(1)).alias("n"))
    dims = (src.products.select(F.lit("ndc_products").alias("dimension"), F.col("ndc").alias("key"))
            .unionByName(src.pharmacies.select(F.lit("pharmacies").alias("dimension"),
                                               F.col("pharmacy_id").cast("string").alias("key")))
            .unionByName(src.data_grades.select(F.lit("data_grades").alias("dimension"),
                                                F.col("data_grade").alias("key")))
            .unionByName(src.payer_plans.select(F.lit("payer_plans").alias("dimension"),
                                                F.col("plan_key").cast("string").alias("key")))
            .where(F.col("key").isNotNull()).distinct()
            .withColumn("_matched", F.lit(True)))
    marked = per_key.join(sized(dims, max_broadcast_rows), ["dimension", "key"], "left")
    unmatched = F.col("key").isNotNull() & F.col("_matched").isNull()
    names = ("ndc_products", "pharmacies", "data_grades", "payer_plans")
    agg = marked.agg(*[
        e for d in names for e in (
            F.sum(F.when((F.col("dimension") == d) & F.col("key").isNull(), F.col("n"))
                  .otherwise(0)).alias(f"{d}_null"),
            F.sum(F.when((F.col("dimension") == d) & unmatched, F.col("n"))
                  .otherwise(0)).alias(f"{d}_rows"),
            F.count(F.when((F.col("dimension") == d) & unmatched, 1)).alias(f"{d}_values"))])
    stack = ", ".join(f"'{d}', {d}_null, {d}_rows, {d}_values" for d in names)
    return agg.selectExpr(
        f"stack(4, {stack}) AS (dimension, null_rows, unmatched_rows, unmatched_values)"
    ).select("dimension", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
                            for c in ("null_rows", "unmatched_rows", "unmatched_values")])


def product_group_audit(src: ClaimSources, cfg: JourneyConfig) -> DataFrame:
    """Product codes whose group is missing or not clean upper-case, trimmed text."""
    pg = F.col(cfg.product_col)
    canonical = F.upper(F.trim(pg))
    issue = (F.when(pg.isNull(), F.lit("NULL"))
             .when(pg != canonical, F.lit("CASE_OR_SPACE")))
    flagged = (src.products.select("ndc", pg.alias("product_group"), issue.alias("issue"),
                                   F.when(pg.isNotNull(), canonical).alias("canonical_group"))
               .where(F.col("issue").isNotNull()))
    counts = (src.claims.join(sized(flagged.select(F.col("ndc").alias("ndc_cd")),
                                    cfg.max_broadcast_rows), "ndc_cd", "left_semi")
              .groupBy("ndc_cd").agg(F.count(F.lit(1)).alias("claim_rows")))
    return (flagged.join(counts, flagged["ndc"] == counts["ndc_cd"], "left")
            .select("ndc", "product_group", "issue", "canonical_group",
                    F.coalesce("claim_rows", F.lit(0)).cast("long").alias("claim_rows")))


def load_lag_days() -> Column:
    return F.datediff(F.to_date("load_ts"), F.col("svc_dt"))


def late_arrival_report(claims: DataFrame, late_after_days: int = 30) -> DataFrame:
    """Per load month: deliveries, late deliveries and the largest lag in days."""
    rows = claims.select(*DELIVERY_KEY, "svc_dt").dropDuplicates(list(DELIVERY_KEY))
    lag = load_lag_days()
    return (rows.groupBy(month_start(F.to_date("load_ts")).alias("load_month"))
            .agg(F.count(F.lit(1)).alias("claim_rows"),
                 F.count(F.when(lag > late_after_days, 1)).alias("late_rows"),
                 F.max(lag).alias("max_lag_days"))
            .orderBy("load_month"))


def patient_skew_report(claims: DataFrame, top: int = 10) -> DataFrame:
    """Patient ids with an outsized share of claims (rank within ``top``, ties kept)."""
    known = claims.where(F.col("patient_id").isNotNull())
    total = known.select(F.count(F.lit(1))).scalar()
    per = known.groupBy("patient_id").agg(F.count(F.lit(1)).alias("claim_rows"))
    ranked = per.withColumn("rnk", F.rank().over(Window.orderBy(F.col("claim_rows").desc())))
    return (ranked.where(F.col("rnk") <= top)
            .select("patient_id", "claim_rows", (F.col("claim_rows") / total).alias("share"),
                    F.col("rnk").cast("int").alias("rnk")))


def _distinct_basket(src: ClaimSources, cfg: JourneyConfig, *cols: str) -> DataFrame:
    return (basket_claims(src, cfg)
            .select(*DELIVERY_KEY, cfg.product_col, *cols)
            .dropDuplicates(list(DELIVERY_KEY)))


def hidden_rejection_rate(src: ClaimSources, cfg: JourneyConfig) -> DataFrame:
    """Share of basket claims that are same-encounter hidden rejections, by month."""
    rows = _distinct_basket(src, cfg, "svc_dt", "claim_typ", "encounter_final_claim_yn") \
        .where(F.col("svc_dt").isNotNull())
    hidden = (F.col("claim_typ") == "RJ") & (F.col("encounter_final_claim_yn") == "N")
    return (rows.groupBy(cfg.product_col, month_start("svc_dt").alias("svc_month"))
            .agg(F.count(F.lit(1)).alias("claim_rows"),
                 F.count(F.when(hidden, 1)).alias("hidden_rejections"))
            .withColumn("rate", F.col("hidden_rejections") / F.col("claim_rows")))


def reversal_rate_by_product(src: ClaimSources, cfg: JourneyConfig) -> DataFrame:
    """Share of adjudicated basket claims that are reversals, per service year."""
    rows = (_distinct_basket(src, cfg, "svc_dt", "claim_typ")
            .where(F.col("svc_dt").isNotNull() & F.col("claim_typ").isin("PD", "RV")))
    return (rows.groupBy(cfg.product_col, F.year("svc_dt").alias("svc_year"))
            .agg(F.count(F.when(F.col("claim_typ") == "PD", 1)).alias("paid_rows"),
                 F.count(F.when(F.col("claim_typ") == "RV", 1)).alias("reversed_rows"))
            .withColumn("rv_share", F.col("reversed_rows")
                        / (F.col("paid_rows") + F.col("reversed_rows"))))

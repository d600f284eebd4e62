"""Reports over the new-to-brand journey.

Each report reads journey rows (one per patient and basket product), so
its input is already reduced from the claims; groupings are by product and
a handful of attributes and combine map-side.  Lookups to plans and
products broadcast only a side whose size is checked.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimpath.config import JourneyConfig
from claimpath.functions.codes import brand_type, claim_id_from_key, month_start, week_start
from claimpath.functions.joins import sized
from claimpath.operators.basket import basket_claims
from claimpath.sources.tables import ClaimSources

FILL_BUCKETS = (("0", 0, 0), ("1-7", 1, 7), ("8-30", 8, 30), ("31-90", 31, 90), (">90", 91, None))


def _count(cond: Column | None = None) -> Column:
    return F.count(F.lit(1)) if cond is None else F.count(F.when(cond, 1))


def _filled() -> Column:
    return F.col("first_fill_date").isNotNull()


def nbrx_by_data_grade(journey: DataFrame, cfg: JourneyConfig) -> DataFrame:
    """Journeys per product and the first attempt's data grade, with its attributes."""
    return (journey.groupBy(cfg.product_col, "first_rx_data_grade")
            .agg(F.max("first_rx_lifecycle_status").alias("first_rx_lifecycle_status"),
                 F.max("first_rx_plan_lvl").alias("first_rx_plan_lvl"),
                 _count().alias("journeys"), _count(_filled()).alias("filled")))


def nbrx_monthly_by_product(journey: DataFrame, cfg: JourneyConfig) -> DataFrame:
    """New-to-brand fills per product and month, and how many were new to the class."""
    return (journey.where(_filled())
            .groupBy(cfg.product_col, month_start("first_fill_date").alias("fill_month"))
            .agg(_count().alias("nbrx_count"),
                 _count(F.col("new_to_class_fill_flag") == "Y").alias("new_to_class_count")))


def nbrx_market_share(monthly: DataFrame, cfg: JourneyConfig) -> DataFrame:
    """Each product's share of the month's new-to-brand fills."""
    total = F.sum("nbrx_count").over(Window.partitionBy("fill_month"))
    return monthly.select("fill_month", cfg.product_col, "nbrx_count",
                          (F.col("nbrx_count") / total).alias("share"))


def abandonment_by_product(journey: DataFrame, cfg: JourneyConfig) -> DataFrame:
    """Approved journeys that never reached a paid fill, per product."""
    approved = F.col("first_appr_date").isNotNull()
    out = journey.groupBy(cfg.product_col).agg(
        _count().alias("journeys"), _count(approved).alias("approved"),
        _count(_filled()).alias("filled"), _count(approved & ~_filled()).alias("abandoned"))
    return out.withColumn("abandonment_rate", F.when(
        F.col("approved") > 0, F.col("abandoned") / F.col("approved")))


def approval_by_reject_code(journey: DataFrame, cfg: JourneyConfig) -> DataFrame:
    """For rejected first attempts: approvals and fills per resolved reject code."""
    return (journey.where(F.col("first_rx_status") == "RJ")
            .groupBy(cfg.product_col, "first_rx_rej_code")
            .agg(_count().alias("attempts"),
                 _count(F.col("first_appr_date").isNotNull()).alias("approved"),
                 _count(_filled()).alias("filled"))
            .withColumn("approval_rate", F.col("approved") / F.col("attempts")))


def days_to_fill_bucket(days: Column) -> Column:
    expr = F.when(days.isNull(), F.lit("NOT FILLED")).when(days < 0, F.lit("<0"))
    for name, lo, hi in FILL_BUCKETS:
        expr = expr.when(days >= lo if hi is None else days.between(lo, hi), F.lit(name))
    return expr


def days_to_fill_buckets(journey: DataFrame, cfg: JourneyConfig) -> DataFrame:
    """Journeys per product by days from first attempt to first fill."""
    return (journey.groupBy(cfg.product_col,
                            days_to_fill_bucket(F.col("days_rx_to_fill")).alias("bucket"))
            .agg(_count().alias("journeys")))


def nbrx_by_channel(journey: DataFrame, cfg: JourneyConfig) -> DataFrame:
    """Fills per product and channel, and how many changed channel since the attempt."""
    changed = ~F.col("first_rx_chnl_cd").eqNullSafe(F.col("first_fill_chnl_cd"))
    return (journey.where(_filled()).groupBy(cfg.product_col, "first_fill_chnl_cd")
            .agg(_count().alias("nbrx_count"), _count(changed).alias("channel_changed")))


def _plan_types(src: ClaimSources, cfg: JourneyConfig, key: str) -> DataFrame:
    plans = src.payer_plans.select(F.col("plan_key").alias(key), "plan_type")
    return sized(plans, cfg.max_broadcast_rows)


def nbrx_by_payer_type(journey: DataFrame, src: ClaimSources, cfg: JourneyConfig) -> DataFrame:
    """Fills per product and payer type of the fill's primary plan."""
    key = "first_fill_prim_plan_key"
    rows = journey.where(_filled()).join(_plan_types(src, cfg, key), key, "left")
    return (rows.groupBy(cfg.product_col, "plan_type")
            .agg(_count().alias("nbrx_count"),
                 F.avg("first_fill_prim_copay").alias("avg_prim_copay")))


def first_fill_cost_summary(journey: DataFrame, cfg: JourneyConfig) -> DataFrame:
    """Out-of-pocket cost of first fills per product and channel."""
    return (journey.where(_filled()).groupBy(cfg.product_col, "first_fill_chnl_cd")
            .agg(_count().alias("fills"),
                 F.avg("first_fill_prim_copay").alias("avg_prim_copay"),
                 F.avg("first_fill_opc").alias("avg_opc"),
                 _count(F.col("first_fill_opc") == 0).alias("zero_opc_fills")))


def time_to_approval_by_plan_type(journey: DataFrame, src: ClaimSources,
                                  cfg: JourneyConfig) -> DataFrame:
    """Days from attempt to approval by payer type of the attempt's plan."""
    key = "first_rx_prim_plan_key"
    rows = journey.join(_plan_types(src, cfg, key), key, "left")
    lag = F.col("days_rx_to_appr")
    return (rows.groupBy(cfg.product_col, "plan_type")
            .agg(_count().alias("attempts"), _count(lag.isNotNull()).alias("approved"),
                 F.avg(lag).alias("avg_days_to_appr"),
                 _count(lag == 0).alias("same_day_approved")))


def brand_generic_nbrx_split(journey: DataFrame, src: ClaimSources,
                             cfg: JourneyConfig) -> DataFrame:
    """Journeys and fills by brand type of the first attempt's product code."""
    types = sized(src.products.select(F.col("ndc").alias("ndc_cd"),
                                      brand_type().alias("brand_type")), cfg.max_broadcast_rows)
    return (journey.join(types, "ndc_cd", "left")
            .groupBy(cfg.product_col, "brand_type")
            .agg(_count().alias("journeys"), _count(_filled()).alias("filled")))


def _top_n(counts: DataFrame, cfg: JourneyConfig, n: int) -> DataFrame:
    """Rows whose rank by count within the product is at most ``n``; ties kept.

    A rank filter lets Spark cut each task to its own top rows before the
    shuffle (window group limit).
    """
    w = Window.partitionBy(cfg.product_col).orderBy(F.col("nbrx_count").desc())
    return counts.withColumn("rnk", F.rank().over(w).cast("int")).where(F.col("rnk") <= n)


def top_pharmacies_nbrx(journey: DataFrame, cfg: JourneyConfig, n: int = 10) -> DataFrame:
    """Top pharmacies per product by new-to-brand first attempts."""
    counts = (journey.where(F.col("pharmacy_id").isNotNull())
              .groupBy(cfg.product_col, "pharmacy_id").agg(_count().alias("nbrx_count")))
    return _top_n(counts, cfg, n)


def top_prescribers_nbrx(journey: DataFrame, cfg: JourneyConfig, n: int = 10) -> DataFrame:
    """Top prescribers per product by new-to-brand patients who reached a fill."""
    counts = (journey.where(F.col("provider_id").isNotNull() & _filled())
              .groupBy(cfg.product_col, "provider_id").agg(_count().alias("nbrx_count")))
    return _top_n(counts, cfg, n)


def nbrx_weekly_rolling(journey: DataFrame, cfg: JourneyConfig, weeks: int = 4) -> DataFrame:
    """Weekly new-to-brand fills per product with a trailing average.

    Weeks without fills between a product's first and last week appear with
    a zero count; weeks before the first count as zero in the average.
    """
    prod = cfg.product_col
    weekly = (journey.where(_filled())
              .groupBy(prod, week_start("first_fill_date").alias("week_start"))
              .agg(_count().alias("nbrx_count")))
    span = weekly.groupBy(prod).agg(F.min("week_start").alias("lo"), F.max("week_start").alias("hi"))
    calendar = span.select(prod, F.explode(
        F.sequence("lo", "hi", F.expr("INTERVAL 7 DAYS"))).alias("week_start"))
    filled = (calendar.join(weekly, [prod, "week_start"], "left")
              .withColumn("nbrx_count", F.coalesce("nbrx_count", F.lit(0)).cast("long")))
    w = Window.partitionBy(prod).orderBy("week_start").rowsBetween(-(weeks - 1), 0)
    return filled.withColumn("rolling_4wk_avg", F.sum("nbrx_count").over(w) / F.lit(float(weeks)))


def source_of_business(journey: DataFrame, cfg: JourneyConfig) -> DataFrame:
    """For fills not new to the class, the product the patient had filled before.

    That is the product with the largest smaller key; of several with that key,
    the first by name.
    """
    prod = cfg.product_col
    w = Window.partitionBy("patient_id").orderBy("first_fill_seq")
    fills = (journey.where(F.col("first_fill_seq").isNotNull())
             .groupBy("patient_id", "first_fill_seq")
             .agg(F.min(prod).alias("_first"),
                  F.collect_list(F.struct(prod, "new_to_class_fill_flag")).alias("_fills")))
    prior = (fills.select("_fills", F.lag("_first").over(w).alias("source_product_group"))
             .select("source_product_group", F.inline("_fills")))
    return (prior.where(F.col("new_to_class_fill_flag") == "N")
            .groupBy(prod, "source_product_group").agg(_count().alias("patients")))


def patient_class_summary(journey: DataFrame, cfg: JourneyConfig) -> DataFrame:
    """One row per patient across the basket."""
    prod = cfg.product_col
    return journey.groupBy("patient_id").agg(
        F.min(F.when(F.col("new_to_class_rx_flag") == "Y", F.col(prod))).alias("first_product"),
        F.min("first_rx_date").alias("first_rx_date"),
        F.min("first_fill_date").alias("first_fill_date"),
        _count().alias("products_tried"), _count(_filled()).alias("products_filled"))


def therapy_sequences(journey: DataFrame, cfg: JourneyConfig) -> DataFrame:
    """How many patients started paid therapy in each order of products."""
    prod = cfg.product_col
    per_patient = (journey.where(F.col("first_fill_seq").isNotNull())
                   .groupBy("patient_id")
                   .agg(F.array_sort(F.collect_list(F.struct("first_fill_seq", prod)))
                        .alias("starts")))
    seq = F.array_join(F.transform("starts", lambda s: s[prod]), " > ")
    return per_patient.groupBy(seq.alias("sequence")).agg(_count().alias("patients"))


def same_day_rival_count(journey: DataFrame, src: ClaimSources, cfg: JourneyConfig) -> DataFrame:
    """First attempts that had another eligible claim the same day.

    Basket claims are reduced to the smallest and largest claim id per
    patient, product and day; a rival exists when either differs from the
    winner's id.
    """
    prod = cfg.product_col
    days = (basket_claims(src, cfg)
            .where(F.col("svc_dt").isNotNull() & F.col("patient_id").isNotNull())
            .groupBy("patient_id", prod, F.col("svc_dt").alias("first_rx_date"))
            .agg(F.min("prim_claim_id").alias("lo_id"), F.max("prim_claim_id").alias("hi_id")))
    rows = journey.select("patient_id", prod, "first_rx_date",
                          claim_id_from_key("first_rx_seq").alias("winner_id"))
    joined = rows.join(days.hint("merge"), ["patient_id", prod, "first_rx_date"], "left")
    rival = (F.col("lo_id") != F.col("winner_id")) | (F.col("hi_id") != F.col("winner_id"))
    return joined.groupBy(prod).agg(_count().alias("first_attempts"),
                                    _count(rival).alias("with_rival"))


def lookback_eligible_nbrx(journey: DataFrame, src: ClaimSources, cfg: JourneyConfig,
                           lookback_days: int = 365) -> DataFrame:
    """Whether the patient was observable for a full look-back before the attempt."""
    prod = cfg.product_col
    # Activity rows of one patient are copies, so one row per patient suffices; patients
    # are too many to be sent to every executor.
    activity = (src.patient_activity.select("patient_id", "first_activity_dt", "last_activity_dt")
                .dropDuplicates(["patient_id"]))
    joined = journey.select("patient_id", prod, "first_rx_date").join(
        activity.hint("merge"), "patient_id", "left")
    eligible = (F.col("first_activity_dt") <= F.date_sub("first_rx_date", lookback_days)) \
        & (F.col("last_activity_dt") >= F.col("first_rx_date"))
    return joined.select("patient_id", prod, "first_rx_date",
                         F.coalesce(eligible, F.lit(False)).alias("eligible"))


# Age bands at the first attempt, in years: lower bound inclusive, label.
AGE_BANDS = ((0, "0-17"), (18, "18-34"), (35, "35-49"), (50, "50-64"), (65, "65-74"), (75, "75+"))


def age_band(age: Column) -> Column:
    expr = F.when(age.isNull() | (age < 0), F.lit("UNKNOWN"))
    for lo, label in reversed(AGE_BANDS):
        expr = expr.when(age >= lo, F.lit(label))
    return expr


def nbrx_by_demographics(journey: DataFrame, src: ClaimSources, cfg: JourneyConfig) -> DataFrame:
    """Journeys and fills per product, gender and age band at the first attempt.

    Age is the year of the first attempt minus the birth year; patients
    without an activity row or a birth year fall in ``UNKNOWN``, a null
    gender stays null.  Activity rows of one patient are copies.
    """
    prod = cfg.product_col
    people = (src.patient_activity.select("patient_id", "gender_cd", "birth_year")
              .dropDuplicates(["patient_id"]))
    rows = journey.select("patient_id", prod, "first_rx_date", "first_fill_date") \
        .join(people.hint("merge"), "patient_id", "left")
    band = age_band(F.year("first_rx_date") - F.col("birth_year"))
    return (rows.groupBy(prod, "gender_cd", band.alias("age_band"))
            .agg(_count().alias("journeys"), _count(_filled()).alias("filled")))

"""Learned scores and a trend forecast, trained and applied with Spark ML.

Categorical features are hashed (``FeatureHasher``), so no label dictionary
is gathered on the driver however many product codes or pharmacies exist.
Training and scoring run on the executors.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimpath.config import JourneyConfig
from claimpath.functions.joins import sized
from claimpath.operators.basket import basket_claims
from claimpath.operators.reports import nbrx_monthly_by_product
from claimpath.session import shared_dir
from claimpath.sources.tables import ClaimSources

HASH_FEATURES = 1 << 16


def _classifier(categorical: list[str], numeric: list[str]) -> Pipeline:
    hasher = FeatureHasher(inputCols=categorical + numeric, categoricalCols=categorical,
                           outputCol="features", numFeatures=HASH_FEATURES)
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01)
    return Pipeline(stages=[hasher, lr])


def _prepare(df: DataFrame, categorical: list[str], numeric: list[str]) -> DataFrame:
    """Nulls become an explicit category or a zero plus a missing indicator."""
    out = df
    for c in categorical:
        out = out.withColumn(c, F.coalesce(F.col(c).cast("string"), F.lit("<null>")))
    for c in numeric:
        out = out.withColumn(f"{c}_missing", F.col(c).isNull().cast("string")) \
                 .withColumn(c, F.coalesce(F.col(c).cast("double"), F.lit(0.0)))
    return out


def _stored(rows: DataFrame) -> DataFrame:
    """Prepared rows in the shared folder, read once to fit and once to score."""
    shared_dir(rows.sparkSession)
    return rows.checkpoint()


def abandonment_model(journey: DataFrame, cfg: JourneyConfig,
                      split: dt.date = dt.date(2019, 1, 1), within_days: int = 30) -> DataFrame:
    """Probability that an approved journey is filled within ``within_days`` of approval.

    Trained on journeys approved before ``split`` from attempt and approval
    attributes only; scores the later ones.
    """
    prod = cfg.product_col
    categorical = [prod, "first_rx_status", "first_rx_rej_code", "first_appr_status",
                   "first_appr_chnl_cd", "first_appr_lifecycle_status", "first_appr_plan_lvl",
                   "first_appr_cob_yn", "first_rx_chnl_cd"]
    numeric = ["days_rx_to_appr", "first_appr_days_supply_cnt", "first_appr_prim_copay",
               "first_appr_opc", "first_appr_std_copay", "first_appr_dspnsd_qty"]
    rows = journey.where(F.col("first_appr_date").isNotNull())
    label = (F.col("first_fill_date").isNotNull()
             & (F.col("days_appr_to_fill") <= within_days)).cast("double")
    rows = _prepare(rows.withColumn("label", label), categorical, numeric)
    rows = _stored(rows)
    cats = categorical + [f"{c}_missing" for c in numeric]
    model = _classifier(cats, numeric).fit(rows.where(F.col("first_appr_date") < F.lit(split)))
    scored = model.transform(rows.where(F.col("first_appr_date") >= F.lit(split)))
    return scored.select("patient_id", prod,
                         vector_to_array("probability")[1].alias("fill_prob"))


def rejection_model(src: ClaimSources, cfg: JourneyConfig,
                    split: dt.date = dt.date(2019, 1, 1)) -> DataFrame:
    """Probability that a basket claim attempt is rejected.

    Features: product, product code, pharmacy channel and state, plan type
    and benefit manager, data grade, days of supply and quantity; never
    reject codes or amounts.  Trained on claims served before ``split``,
    scores the later ones.
    """
    prod = cfg.product_col
    rows = (basket_claims(src, cfg)
            .select("prim_claim_id", "load_ts", prod, "ndc_cd", "pharmacy_id", "prim_plan_key",
                    "data_grade", "days_supply_cnt", "dspnsd_qty", "svc_dt", "claim_typ")
            .dropDuplicates(["prim_claim_id", "load_ts"])
            .where(F.col("svc_dt").isNotNull()))
    ph = sized(src.pharmacies.select("pharmacy_id", "chnl_cd", F.col("state_cd").alias("ph_state")),
               cfg.max_broadcast_rows)
    plans = sized(src.payer_plans.select(F.col("plan_key").alias("prim_plan_key"), "plan_type",
                                         "pbm_nm"), cfg.max_broadcast_rows)
    rows = rows.join(ph, "pharmacy_id", "left").join(plans, "prim_plan_key", "left")
    categorical = [prod, "ndc_cd", "chnl_cd", "ph_state", "plan_type", "pbm_nm", "data_grade"]
    numeric = ["days_supply_cnt", "dspnsd_qty"]
    rows = _prepare(rows.withColumn("label", (F.col("claim_typ") == "RJ").cast("double")),
                    categorical, numeric)
    rows = _stored(rows)
    cats = categorical + [f"{c}_missing" for c in numeric]
    model = _classifier(cats, numeric).fit(rows.where(F.col("svc_dt") < F.lit(split)))
    scored = model.transform(rows.where(F.col("svc_dt") >= F.lit(split)))
    return scored.select("prim_claim_id", "load_ts",
                         vector_to_array("probability")[1].alias("reject_prob"))


def nbrx_forecast(journey: DataFrame, cfg: JourneyConfig, horizon: int = 6,
                  months_held_out: int = 0, last_date: Column | None = None) -> DataFrame:
    """Linear-trend forecast of monthly new-to-brand fills per product.

    Per product, a least-squares line through all months from its first fill
    (zero months included) to the last month of the data, projected
    ``horizon`` months ahead and floored at zero.  ``months_held_out`` ends
    the history that many months earlier, for back-testing.  ``last_date`` is the
    last date of the data if known; otherwise it is taken from the journey.  The fit is a
    handful of sums per product, computed in one aggregate.
    """
    prod = cfg.product_col
    monthly = nbrx_monthly_by_product(journey, cfg)
    if last_date is None:
        last_date = journey.select(F.max("max_fact_date")).scalar()
    last = F.trunc(last_date.cast("date"), "month")
    end = F.add_months(last, -months_held_out)
    span = monthly.groupBy(prod).agg(F.min("fill_month").alias("lo"))
    grid = (span.where(F.col("lo") <= end)
            .select(prod, F.explode(F.sequence("lo", end, F.expr("INTERVAL 1 MONTH")))
                    .alias("fill_month")))
    series = (grid.join(monthly, [prod, "fill_month"], "left")
              .select(prod, "fill_month",
                      F.coalesce("nbrx_count", F.lit(0)).cast("double").alias("y"),
                      F.months_between("fill_month", end).cast("double").alias("x")))
    fit = series.groupBy(prod).agg(
        F.count(F.lit(1)).alias("n"), F.sum("x").alias("sx"), F.sum("y").alias("sy"),
        F.sum(F.col("x") * F.col("x")).alias("sxx"), F.sum(F.col("x") * F.col("y")).alias("sxy"))
    denom = F.col("n") * F.col("sxx") - F.col("sx") * F.col("sx")
    slope = F.when(denom != 0, (F.col("n") * F.col("sxy") - F.col("sx") * F.col("sy")) / denom) \
        .otherwise(F.lit(0.0))
    fit = fit.withColumn("slope", slope) \
        .withColumn("intercept", (F.col("sy") - F.col("slope") * F.col("sx")) / F.col("n"))
    ahead = fit.select(prod, "slope", "intercept",
                       F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("horizon"))
    return ahead.select(
        prod, F.add_months(end, F.col("horizon")).alias("forecast_month"),
        F.col("horizon").cast("int").alias("horizon"),
        F.greatest(F.lit(0.0), F.col("intercept") + F.col("slope") * F.col("horizon"))
        .alias("forecast_nbrx"))


def nbrx_forecast_backtest(journey: DataFrame, cfg: JourneyConfig, horizon: int = 6,
                           last_date: Column | None = None) -> DataFrame:
    """The forecast made ``horizon`` months before the data ends, beside what happened.

    Columns add ``actual_nbrx`` (new-to-brand fills that month, zero if
    none) and ``abs_error``, so the forecast's accuracy can be tracked.
    """
    prod = cfg.product_col
    forecast = nbrx_forecast(journey, cfg, horizon, months_held_out=horizon, last_date=last_date)
    actual = nbrx_monthly_by_product(journey, cfg).select(
        prod, F.col("fill_month").alias("forecast_month"), "nbrx_count")
    out = forecast.join(actual, [prod, "forecast_month"], "left").withColumn(
        "actual_nbrx", F.coalesce("nbrx_count", F.lit(0)).cast("long"))
    return out.select(prod, "forecast_month", "horizon", "forecast_nbrx", "actual_nbrx",
                      F.abs(F.col("forecast_nbrx") - F.col("actual_nbrx")).alias("abs_error"))

"""Approximate aggregates and learned scores meet their accuracy bounds."""

from __future__ import annotations

import pandas as pd
import pytest
from pyspark.sql import functions as F

from claimpath.operators import approx, models
from claimpath.operators.basket import basket_claims
from claimpath.operators.journey import journey
from claimpath.plans.study import study_config
from claimpath.sources.tables import load_sources


@pytest.fixture(scope="module")
def built(spark, sf01):
    src = load_sources(spark, sf01)
    cfg = study_config()
    return src, cfg, journey(src, cfg).cache()


def auc(labels: pd.Series, scores: pd.Series) -> float:
    ranks = scores.rank()
    pos = labels == 1
    n_pos, n_neg = pos.sum(), (~pos).sum()
    return (ranks[pos].sum() - n_pos * (n_pos + 1) / 2) / (n_pos * n_neg)


def test_distinct_patients_within_five_percent(built):
    src, cfg, _ = built
    est = approx.approx_distinct_patients(src, cfg).toPandas()
    rows = basket_claims(src, cfg, cfg.basket).where(
        "claim_typ = 'PD' AND patient_id IS NOT NULL AND svc_dt IS NOT NULL")
    exact = (rows.groupBy("product_group", F.trunc("svc_dt", "month").alias("svc_month"))
             .agg(F.count_distinct("patient_id").alias("exact")).toPandas())
    both = est.merge(exact, on=["product_group", "svc_month"], how="outer")
    assert len(both) == len(est) == len(exact)
    assert ((both.patients - both.exact).abs() <= 0.05 * both.exact).all()


def test_quantiles_within_one_percent_of_rank(built):
    _, cfg, j = built
    est = approx.approx_days_to_fill_quantiles(j, cfg).toPandas().set_index("product_group")
    days = j.where("days_rx_to_fill IS NOT NULL").select("product_group", "days_rx_to_fill") \
        .toPandas()
    for product, g in days.groupby("product_group"):
        values = g.days_rx_to_fill.sort_values().to_numpy()
        n = len(values)
        assert est.loc[product, "filled"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90")):
            v = est.loc[product, col]
            lo, hi = (values < v).sum(), (values <= v).sum()
            assert lo - 0.01 * n <= q * n <= hi + 0.01 * n


def test_top_ndcs(built):
    src, _, _ = built
    got = approx.approx_top_ndcs(src.claims).toPandas()
    paid = src.claims.where("claim_typ = 'PD' AND ndc_cd IS NOT NULL").groupBy("ndc_cd").count() \
        .toPandas()
    total = paid["count"].sum()
    heavy = set(paid[paid["count"] >= 0.01 * total].ndc_cd)
    assert heavy <= set(got.ndc_cd)
    assert not set(got.ndc_cd) & set(paid[paid["count"] < 0.005 * total].ndc_cd)


def test_abandonment_model_ranks_well(built):
    _, cfg, j = built
    scored = models.abandonment_model(j, cfg).toPandas()
    truth = j.where("first_appr_date >= date'2019-01-01'").select(
        "patient_id", "product_group",
        (F.col("first_fill_date").isNotNull() & (F.col("days_appr_to_fill") <= 30))
        .cast("int").alias("label")).toPandas()
    both = scored.merge(truth, on=["patient_id", "product_group"])
    assert len(both) == len(truth) == len(scored)
    assert scored.fill_prob.between(0, 1).all()
    assert auc(both.label, both.fill_prob) >= 0.7


def test_rejection_model_is_calibrated(built):
    src, cfg, _ = built
    scored = models.rejection_model(src, cfg).toPandas()
    later = (basket_claims(src, cfg, cfg.basket)
             .where("svc_dt >= date'2019-01-01'")
             .select("prim_claim_id", "load_ts", (F.col("claim_typ") == "RJ").cast("int")
                     .alias("label")).dropDuplicates(["prim_claim_id", "load_ts"]).toPandas())
    assert len(scored) == len(later)
    assert scored.reject_prob.between(0, 1).all()
    assert abs(scored.reject_prob.mean() - later.label.mean()) <= 0.05


def test_forecast_shape(built):
    _, cfg, j = built
    f = models.nbrx_forecast(j, cfg).toPandas()
    assert set(f.horizon) == set(range(1, 7))
    assert (f.forecast_nbrx >= 0).all()
    assert f.groupby("product_group").size().eq(6).all()


def test_forecast_backtest_against_held_out_months(built):
    _, cfg, j = built
    bt = models.nbrx_forecast_backtest(j, cfg).toPandas()
    assert set(bt.horizon) == set(range(1, 7))
    assert str(bt.forecast_month.max()) == "2019-12-01"
    actual = (j.where("first_fill_date >= date'2019-07-01'")
              .groupBy("product_group", F.trunc("first_fill_date", "month").alias("m"))
              .count().toPandas())
    merged = bt.merge(actual, left_on=["product_group", "forecast_month"],
                      right_on=["product_group", "m"], how="left").fillna({"count": 0})
    assert (merged.actual_nbrx == merged["count"]).all()
    # A trend fitted on two years tracks monthly volumes within half of their level.
    assert bt.abs_error.sum() <= 0.5 * bt.actual_nbrx.sum()

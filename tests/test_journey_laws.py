"""Laws the journey obeys on the real test tables (odd rows included)."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from claimpath.__main__ import main
from claimpath.operators import quality
from claimpath.operators.journey import journey
from claimpath.plans.study import study_config
from claimpath.sources.tables import load_sources
from tests.compare import rows_of_spark

CFG = study_config()


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def built(request, spark, data_root):
    src = load_sources(spark, str(data_root / request.param))
    return src, journey(src, CFG).cache()


def test_one_row_per_patient_and_product(built):
    _, j = built
    g = quality.grain_check(j, CFG).first()
    assert g.passed and g.row_count > 0


def test_stage_keys_are_nested(built):
    _, j = built
    bad = j.where(
        (F.col("first_appr_seq").isNotNull() & (F.col("first_appr_seq") < F.col("first_rx_seq")))
        | (F.col("first_fill_seq").isNotNull() & (F.col("first_fill_seq") < F.col("first_appr_seq")))
        | (F.col("first_fill_seq").isNotNull() & F.col("first_appr_seq").isNull()))
    assert bad.count() == 0


def test_lags_add_up_and_are_not_negative(built):
    _, j = built
    full = j.where("days_rx_to_fill IS NOT NULL")
    assert full.where("days_rx_to_appr + days_appr_to_fill <> days_rx_to_fill").count() == 0
    assert j.where("days_rx_to_appr < 0 OR days_rx_to_fill < 0 OR days_appr_to_fill < 0") \
        .count() == 0


def test_one_new_to_class_flag_per_patient_and_stage(built):
    _, j = built
    for stage in ("rx", "appr", "fill"):
        flag = F.col(f"new_to_class_{stage}_flag")
        per = (j.where(F.col(f"first_{stage}_seq").isNotNull()).groupBy("patient_id")
               .agg(F.count(F.when(flag == "Y", 1)).alias("y")))
        assert per.where("y <> 1").count() == 0, stage
        assert j.where(F.col(f"first_{stage}_seq").isNull() & flag.isNotNull()).count() == 0


def test_stage_distribution_sums_to_rows(built):
    _, j = built
    n = j.count()
    sums = quality.stage_distribution(j).groupBy("category").agg(F.sum("count_nbrxs").alias("s"))
    assert {r.s for r in sums.collect()} == {n}


def test_partitioning_does_not_change_the_result(built):
    src, j = built
    shuffled = src.with_claims(src.claims.repartition(13, "prim_claim_id"))
    assert rows_of_spark(journey(shuffled, CFG)) == rows_of_spark(j)


def test_command_line_build(spark, data_root, scratch):
    main(["--data", str(data_root / "sf0.001"), "--out", f"{scratch}/build",
          "--tracker", f"{scratch}/tracker"])
    stored = spark.read.parquet(f"{scratch}/build/nbrx_journey")
    assert len(stored.columns) == 88 and stored.count() > 0
    assert spark.read.parquet(f"{scratch}/build/qc_grain_check").first().passed
    assert spark.read.parquet(f"{scratch}/tracker").count() == 10


def test_all_ties_only_repeats_rows(built):
    from claimpath.operators.journey import journey_all_ties
    src, j = built
    ties = journey_all_ties(src, CFG)
    keys = ["patient_id", "product_group", "first_rx_seq", "first_appr_seq", "first_fill_seq"]
    assert rows_of_spark(ties.select(*keys).distinct()) == rows_of_spark(j.select(*keys))
    assert ties.count() >= j.count()
    g = quality.grain_check(ties, CFG).first()
    assert g.distinct_keys == j.count()

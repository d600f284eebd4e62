"""The journey on a hand-made claims set with known answers."""

from __future__ import annotations

import datetime as dt

import pytest

from claimpath.config import JourneyConfig
from claimpath.functions.codes import claim_id_from_key
from claimpath.operators import quality
from claimpath.operators.journey import journey, journey_columns, winners_table
from tests.fixture import CLAIMS, claim_row, sources

CFG = JourneyConfig(basket=("ALPHA", "BETA"))

EXPECTED = {
    # (patient, product): (rx, appr, fill, rx reject code, lags, flags)
    (1, "ALPHA"): (101, 102, 103, "75", (3, 10, 7), ("Y", "Y", "Y")),
    (1, "BETA"): (105, 105, 105, None, (0, 0, 0), ("N", "N", "N")),
    (2, "ALPHA"): (201, None, None, "70", (None, None, None), ("Y", None, None)),
    (3, "ALPHA"): (304, 302, 301, "75", (0, 0, 0), ("Y", "Y", "Y")),
    (4, "ALPHA"): (10, 10, 10, None, (0, 0, 0), ("Y", "Y", "Y")),
    (5, "ALPHA"): (501, 503, 503, "56", (11, 11, 0), ("Y", "N", "N")),
    (5, "BETA"): (502, 502, 502, None, (0, 0, 0), ("N", "Y", "Y")),
    (6, "ALPHA"): (605, 605, None, None, (0, None, None), ("Y", "Y", None)),
    (8, "ALPHA"): (801, 802, 802, "R6", (3, 3, 0), ("Y", "Y", "Y")),
}


def winners(df):
    out = {}
    for r in df.collect():
        ids = tuple(None if r[f"first_{s}_seq"] is None else int(r[f"first_{s}_seq"][14:])
                    for s in ("rx", "appr", "fill"))
        out[(r.patient_id, r.product_group)] = (
            *ids, r.first_rx_rej_code,
            (r.days_rx_to_appr, r.days_rx_to_fill, r.days_appr_to_fill),
            (r.new_to_class_rx_flag, r.new_to_class_appr_flag, r.new_to_class_fill_flag))
    return out


@pytest.fixture(scope="module")
def src(spark):
    return sources(spark)


def test_golden_journey(src):
    j = journey(src, CFG)
    assert j.columns == journey_columns(CFG) and len(j.columns) == 88
    assert winners(j) == EXPECTED
    first = j.where("patient_id = 1 AND product_group = 'ALPHA'").first()
    assert first.first_rx_seq == "2018-01-05-11-101"
    assert first.min_fact_date == dt.datetime(2016, 6, 1)
    assert first.max_fact_date == dt.datetime(2019, 12, 31)
    assert first.first_rx_lifecycle_status == "L1" and first.first_rx_chnl_cd == "R"
    # Copied columns come from the right claims (each column differs per claim).
    assert first.first_rx_prim_copay == 3.0 + 101 and first.first_fill_opc_30_index == 10.0 + 103
    six = j.where("patient_id = 6").first()
    assert six.first_rx_lifecycle_status is None and six.first_rx_chnl_cd is None


def test_step_counts_grain_and_distribution(src):
    counts = {r.step: r.row_count for r in
              quality.step_counts(winners_table(src, CFG), CFG).collect()}
    assert counts == {"1A": 10, "1B": 9, "2A": 9, "2B": 8, "3A": 8, "3B": 7, "4A": 10,
                      "4B": 9, "4C": 8, "5": 9}
    g = quality.grain_check(journey(src, CFG), CFG).first()
    assert (g.row_count, g.distinct_keys, g.passed) == (9, 9, True)
    dist = {(r.category, r.first_rx_year, r.first_rx_lifecycle_status): r.count_nbrxs
            for r in quality.stage_distribution(journey(src, CFG)).collect()}
    assert dist == {
        ("1-FIRST RX", 2017, "L1"): 1, ("1-FIRST RX", 2018, None): 1, ("1-FIRST RX", 2018, "L1"): 7,
        ("2-FIRST APPR", None, None): 1, ("2-FIRST APPR", 2018, None): 1,
        ("2-FIRST APPR", 2018, "L1"): 7,
        ("3-FIRST FILL", None, None): 2, ("3-FIRST FILL", 2018, "L1"): 7}


def test_final_only(src):
    got = winners(journey(src, CFG.with_(final_only=True)))
    assert got[(3, "ALPHA")][:3] == (304, 301, 301)
    assert got[(8, "ALPHA")][:3] == (802, 802, 802)


def test_excluding_distribution_rejects(src):
    cfg = CFG.with_(exclude_rx_rejects=("R6", "4W"))
    got = winners(journey(src, cfg))
    assert len(got) == 9 and got[(8, "ALPHA")][:3] == (802, 802, 802)
    literal = winners(journey(src, cfg.with_(keep_null_rejects=False)))
    assert set(literal) == {(1, "ALPHA"), (2, "ALPHA"), (3, "ALPHA"), (5, "ALPHA")}


def test_custom_class(src):
    broad = winners(journey(src, CFG.with_(class_basket=("ALPHA", "BETA", "GAMMA"))))
    assert broad[(6, "ALPHA")][5] == ("N", "N", None)
    narrow = winners(journey(src, CFG.with_(class_basket=("ALPHA",))))
    assert narrow[(5, "ALPHA")][5] == ("Y", "Y", "Y")
    assert narrow[(5, "BETA")][5] == ("N", "N", "N")


def test_duplicate_and_unknown_status_change_nothing(spark):
    copy = [c for c in CLAIMS if c[0] == 10]
    early = [(99, 1, "N1", dt.date(2017, 1, 1), "XX", "Y", None, None, None)]
    assert winners(journey(sources(spark, CLAIMS + copy + early), CFG)) == EXPECTED


def test_input_order_does_not_matter(spark):
    src = sources(spark, list(reversed(CLAIMS)))
    src = src.with_claims(src.claims.repartition(7))
    assert winners(journey(src, CFG)) == EXPECTED


def test_no_claims(spark):
    src = sources(spark, [])
    j = journey(src, CFG)
    assert len(j.columns) == 88 and j.count() == 0
    counts = quality.step_counts(winners_table(src, CFG), CFG).collect()
    assert len(counts) == 10 and all(r.row_count == 0 for r in counts)


def test_claim_id_from_key(spark):
    row = spark.createDataFrame([("2018-01-05-11-101",)], "k string").select(
        claim_id_from_key("k").alias("id")).first()
    assert row.id == 101


def test_claim_row_shape():
    assert len(claim_row(*CLAIMS[0])) == 28


def test_all_ties_multiplies_duplicate_winners(spark):
    from claimpath.operators.journey import journey_all_ties
    copy = [c for c in CLAIMS if c[0] == 10]
    src = sources(spark, CLAIMS + copy)
    j = journey_all_ties(src, CFG)
    assert j.columns == journey_columns(CFG)
    assert j.where("patient_id = 4").count() == 8
    g = quality.grain_check(j, CFG).first()
    assert (g.row_count, g.distinct_keys, g.passed) == (16, 9, False)
    plain = journey_all_ties(sources(spark), CFG)
    assert winners(plain) == EXPECTED


def test_class_and_basket_from_conditions(src):
    by_class = winners(journey(src, CFG.with_(class_where="drug_class = 'GLYCEMIC'")))
    assert by_class[(6, "ALPHA")][5] == ("N", "N", None)
    by_condition = JourneyConfig(basket=(), basket_where="product_group IN ('ALPHA', 'BETA')")
    assert winners(journey(src, by_condition)) == EXPECTED
    with pytest.raises(ValueError):
        JourneyConfig(basket=())

"""Reports on the made-up claims of ``fixture``, against rows worked out by hand."""

import inspect

import pytest

from claimpath.config import JourneyConfig
from claimpath.functions.codes import resolve_reject_code
from claimpath.operators import feed, reports, therapy
from claimpath.operators.basket import brand_generic_flag, claim_enrichment
from claimpath.operators.journey import detail_columns, journey, preview, stage_detail
from tests.fixture import D, sources

CFG = JourneyConfig(basket=("ALPHA", "BETA"))

JOURNEY_REPORTS = {
    "abandonment_by_product": [("ALPHA", 7, 6, 5, 1, 1 / 6), ("BETA", 2, 2, 2, 0, 0)],
    "approval_by_reject_code": [("ALPHA", "56", 1, 1, 1, 1), ("ALPHA", "70", 1, 0, 0, 0), ("ALPHA", "75", 2, 2, 2, 1),
                                ("ALPHA", "R6", 1, 1, 1, 1)],
    "brand_generic_nbrx_split": [("ALPHA", "BRAND", 7, 5), ("BETA", "BRANDED GENERIC", 2, 2)],
    "days_to_fill_buckets": [("ALPHA", "0", 2), ("ALPHA", "1-7", 1), ("ALPHA", "8-30", 2), ("ALPHA", "NOT FILLED", 2),
                             ("BETA", "0", 2)],
    # Claim n pays 3 + n and costs 7 + n: claims 103, 301, 10, 503, 802 and 105, 502.
    "first_fill_cost_summary": [("ALPHA", "R", 5, 346.8, 350.8, 0), ("BETA", "R", 2, 306.5, 310.5, 0)],
    "lookback_eligible_nbrx": [(1, "ALPHA", D(2018, 1, 5), True), (1, "BETA", D(2018, 3, 1), True),
                               (2, "ALPHA", D(2018, 2, 1), False), (3, "ALPHA", D(2018, 4, 2), False),
                               (4, "ALPHA", D(2018, 5, 1), False), (5, "ALPHA", D(2017, 12, 30), False),
                               (5, "BETA", D(2018, 1, 2), False), (6, "ALPHA", D(2018, 6, 1), False),
                               (8, "ALPHA", D(2018, 7, 1), False)],
    "nbrx_by_channel": [("ALPHA", "R", 5, 0), ("BETA", "R", 2, 0)],
    "nbrx_by_data_grade": [("ALPHA", "G1", "L1", "PLAN", 6, 5), ("ALPHA", "G9", None, None, 1, 0),
                           ("BETA", "G1", "L1", "PLAN", 2, 2)],
    "nbrx_by_demographics": [("ALPHA", "F", "65-74", 1, 1), ("ALPHA", "M", "50-64", 1, 1), ("ALPHA", None, "UNKNOWN", 5, 3),
                             ("BETA", "F", "65-74", 1, 1), ("BETA", "M", "50-64", 1, 1)],
    "nbrx_by_payer_type": [("ALPHA", None, 5, 346.8), ("BETA", None, 2, 306.5)],
    "nbrx_monthly_by_product": [("ALPHA", D(2018, 1, 1), 2, 1), ("ALPHA", D(2018, 4, 1), 1, 1), ("ALPHA", D(2018, 5, 1), 1, 1),
                                ("ALPHA", D(2018, 7, 1), 1, 1), ("BETA", D(2018, 1, 1), 1, 1), ("BETA", D(2018, 3, 1), 1, 0)],
    "patient_class_summary": [(1, "ALPHA", D(2018, 1, 5), D(2018, 1, 15), 2, 2), (2, "ALPHA", D(2018, 2, 1), None, 1, 0),
                              (3, "ALPHA", D(2018, 4, 2), D(2018, 4, 2), 1, 1), (4, "ALPHA", D(2018, 5, 1), D(2018, 5, 1), 1, 1),
                              (5, "ALPHA", D(2017, 12, 30), D(2018, 1, 2), 2, 2), (6, "ALPHA", D(2018, 6, 1), None, 1, 0),
                              (8, "ALPHA", D(2018, 7, 1), D(2018, 7, 4), 1, 1)],
    "same_day_rival_count": [("ALPHA", 7, 2), ("BETA", 2, 0)],
    "source_of_business": [("ALPHA", "BETA", 1), ("BETA", "ALPHA", 1)],
    "therapy_sequences": [("ALPHA", 3), ("ALPHA > BETA", 1), ("BETA > ALPHA", 1)],
    "time_to_approval_by_plan_type": [("ALPHA", "COMMERCIAL", 1, 1, 3, 0), ("ALPHA", None, 6, 5, 2.8, 3),
                                      ("BETA", None, 2, 2, 0, 2)],
    "top_pharmacies_nbrx": [("ALPHA", 1, 6, 1), ("ALPHA", 9, 1, 2), ("BETA", 1, 2, 1)],
    "top_prescribers_nbrx": [*[("ALPHA", 1000 + n, 1, 1) for n in (10, 101, 304, 501, 801)],
                             *[("BETA", 1000 + n, 1, 1) for n in (105, 502)]],
}


@pytest.fixture(scope="module")
def src(spark):
    return sources(spark)


@pytest.fixture(scope="module")
def stored(spark, src, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("journey") / "stored")
    journey(src, CFG).write.parquet(path)
    return spark.read.parquet(path)


def assert_rows(df, expected):
    got = sorted((tuple(r) for r in df.collect()), key=str)
    assert len(got) == len(expected)
    for row, want in zip(got, sorted(expected, key=str), strict=True):
        assert row == tuple(pytest.approx(v) if isinstance(v, float) else v for v in want)


@pytest.mark.parametrize("name", JOURNEY_REPORTS)
def test_journey_report(stored, src, name):
    report = getattr(reports, name)
    given = (stored, src, CFG) if "src" in inspect.signature(report).parameters else (stored, CFG)
    assert_rows(report(*given), JOURNEY_REPORTS[name])


def test_shares_and_weeks(stored):
    monthly = reports.nbrx_monthly_by_product(stored, CFG)
    shares = {(r.product_group, r.fill_month): r[-1] for r in reports.nbrx_market_share(monthly, CFG).collect()}
    assert shares["ALPHA", D(2018, 1, 1)] == pytest.approx(2 / 3) and shares["BETA", D(2018, 3, 1)] == 1
    weeks = {tuple(r)[:2]: tuple(r)[2:] for r in reports.nbrx_weekly_rolling(stored, CFG).collect()}
    assert weeks["ALPHA", D(2018, 1, 15)] == (1, 0.5) and weeks["ALPHA", D(2018, 2, 5)] == (0, 0.25)
    assert len(weeks) == 26 + 9


def test_feed_reports(src):
    fills = therapy.paid_fills(src, CFG)
    assert_rows(therapy.monthly_trx_volume(fills, CFG), [
        ("ALPHA", D(2018, 1, 1), 2, 2, 60), ("ALPHA", D(2018, 2, 1), 1, 1, 30), ("ALPHA", D(2018, 4, 1), 1, 1, 30),
        ("ALPHA", D(2018, 5, 1), 2, 1, 60), ("ALPHA", D(2018, 7, 1), 1, 1, 30), ("BETA", D(2018, 1, 1), 1, 1, 30),
        ("BETA", D(2018, 3, 1), 1, 1, 30)])
    rates = {tuple(r)[:2]: tuple(r)[2:] for r in feed.hidden_rejection_rate(src, CFG).collect()}
    assert rates["ALPHA", D(2018, 4, 1)] == (4, 1, 0.25) and rates["ALPHA", D(2018, 7, 1)] == (2, 1, 0.5)
    assert_rows(feed.reversal_rate_by_product(src, CFG), [("ALPHA", 2018, 7, 3, 0.3), ("BETA", 2018, 2, 0, 0.0)])
    assert_rows(feed.unmatched_dimension_report(src, 100), [
        ("data_grades", 0, 1, 1), ("ndc_products", 0, 1, 1), ("payer_plans", 0, 21, 21), ("pharmacies", 0, 1, 1)])
    assert_rows(feed.late_arrival_report(src.claims), [(D(2020, 1, 1), 22, 20, 1309)])
    assert_rows(feed.patient_skew_report(src.claims, 2), [(1, 5, 5 / 22, 1), (3, 4, 4 / 22, 2), (6, 4, 4 / 22, 2)])
    january = [tuple(r)[2:] for r in therapy.cohort_retention(journey(src, CFG), fills, CFG, 2)
               .where("product_group = 'ALPHA' and cohort_month = '2018-01-01'").orderBy("month_offset").collect()]
    assert january == [(0, 2, 2, 1.0), (1, 2, 1, 0.5), (2, 2, 0, 0.0)]


def test_unclean_product_groups_are_listed(spark, src):
    rows = [("N1", "Alpha"), ("N2", "ALPHA "), ("N3", None), ("N4", "GAMMA")]
    products = spark.createDataFrame([(n, g, "T", "GLYCEMIC") for n, g in rows], src.products.schema)
    unclean = type(src)(src.claims, products, src.pharmacies, src.data_grades)
    assert_rows(feed.product_group_audit(unclean, CFG), [
        ("N1", "Alpha", "CASE_OR_SPACE", "ALPHA", 17), ("N2", "ALPHA ", "CASE_OR_SPACE", "ALPHA", 1),
        ("N3", None, "NULL", None, 2)])


def detail(n, patient, product, ndc, day, key, status, reject, pharmacy=1, grade="G1"):
    """A stage detail of claim ``n``; its copied columns hold values made from the claim's number."""
    known = ("L1", "PLAN", "FULL", "N") if grade == "G1" else (None,) * 4
    return (patient, pharmacy, 1000 + n, product, ndc, day, key, grade, status, reject, 3000 + n, 30, 1.0 + n, 2.0 + n,
            3.0 + n, 4.0 + n, 5.0 + n, 6.0 + n, 7.0 + n, 8.0 + n, 9.0 + n, 10.0 + n, 1.0, 4000 + n, *known,
            "R" if pharmacy == 1 else None, 1000 + n, 2000 + n)


def test_stage_details_hold_the_whole_winning_claim(src):
    got = {s: {(r.patient_id, r.product_group): tuple(r) for r in stage_detail(src, CFG, s).collect()}
           for s in ("rx", "appr", "fill")}
    assert got["rx"][1, "ALPHA"] == detail(101, 1, "ALPHA", "N1", D(2018, 1, 5), "2018-01-05-11-101", "RJ", "75")
    assert got["appr"][1, "ALPHA"] == detail(102, 1, "ALPHA", "N1", D(2018, 1, 8), "2018-01-08-21-102", "RV", None)
    assert got["fill"][1, "ALPHA"] == detail(103, 1, "ALPHA", "N2", D(2018, 1, 15), "2018-01-15-31-103", "PD", None)
    # Pharmacy 9 and grade G9 are in no dimension; the row stays.
    unmatched = detail(605, 6, "ALPHA", "N1", D(2018, 6, 1), "2018-06-01-21-605", "RV", None, 9, "G9")
    assert got["rx"][6, "ALPHA"] == got["appr"][6, "ALPHA"] == unmatched
    assert {s: len(rows) for s, rows in got.items()} == {"rx": 9, "appr": 8, "fill": 7}
    assert all(len(detail_columns(CFG, s)) == 31 == len(next(iter(got[s].values()))) for s in got)


def test_equal_keys_give_one_detail_whatever_the_order(spark):
    first = (1, 1, "N2", D(2018, 1, 1), "PD", "Y", None, None, None)
    for rows in ([first, (1, 1, "N1", *first[3:])], [(1, 1, "N1", *first[3:]), first, first]):
        assert_rows(stage_detail(sources(spark, rows), CFG, "fill"), [
            detail(1, 1, "ALPHA", "N1", D(2018, 1, 1), "2018-01-01-31-1", "PD", None)])


def test_reject_codes_give_way_to_better_reasons(spark):
    rows = [("69", "75", "70", "75"), ("76", "N8", "70", "70"), ("56", None, "70", "70"), ("N8", "69", "76", "N8"),
            ("N8", None, None, "N8"), ("75", "70", None, "75"), (None, "70", None, None), ("", "70", None, "")]
    df = spark.createDataFrame(rows, "reject_cd string, rjct_rsn_2_cd string, rjct_rsn_3_cd string, expected string")
    assert all(r[0] == r[1] for r in df.select(resolve_reject_code(), "expected").collect())


def test_lookups_and_brand_types(src):
    rows = {r.prim_claim_id: tuple(r)[2:] for r in claim_enrichment(src, CFG).collect()}
    assert len(rows) == 22
    assert rows[101] == ("G1", 1, "L1", "PLAN", "FULL", "N", "R")
    assert rows[605] == ("G9", 9, None, None, None, None, None)
    assert_rows(brand_generic_flag(src.products), [
        ("N1", "T", "BRAND"), ("N2", "G", "GENERIC"), ("N3", "B", "BRANDED GENERIC"), ("N4", "X", None)])


def test_preview_is_the_head_in_order(stored):
    assert [(r.patient_id, r.product_group) for r in preview(stored, CFG, 4).collect()] == [
        (1, "ALPHA"), (1, "BETA"), (2, "ALPHA"), (3, "ALPHA")]


def test_two_marketed_products_of_one_group_have_their_own_journeys(spark):
    src = sources(spark, [
        (1, 1, "N1", D(2018, 1, 1), "RJ", "Y", None, None, None), (2, 1, "N2", D(2018, 1, 5), "PD", "Y", None, None, None),
        (3, 1, "N1", D(2018, 1, 9), "PD", "Y", None, None, None), (4, 2, "N4", D(2018, 1, 9), "PD", "Y", None, None, None)])
    names = spark.createDataFrame([("N1", "ALPHA", "Alpha 10 mg"), ("N2", "ALPHA", "Alpha 20 mg"), ("N4", "GAMMA", "Gamma")],
                                  "ndc string, product_group string, mkted_prod_nm string") \
        .selectExpr("*", "'T' as mkted_prod_typ_cd", "'GLYCEMIC' as drug_class")
    src = type(src)(src.claims, names, src.pharmacies, src.data_grades)
    cfg = JourneyConfig(basket=(), basket_where="product_group IN ('ALPHA')", product_col="mkted_prod_nm")
    assert_rows(journey(src, cfg).select("patient_id", "mkted_prod_nm", "first_rx_date", "first_fill_date",
                                         "new_to_class_rx_flag", "new_to_class_fill_flag"), [
        (1, "Alpha 10 mg", D(2018, 1, 1), D(2018, 1, 9), "Y", "N"), (1, "Alpha 20 mg", D(2018, 1, 5), D(2018, 1, 5), "N", "Y")])

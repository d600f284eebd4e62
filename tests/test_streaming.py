"""Streaming jobs over made-up claim files, stopped and restarted midway."""

from __future__ import annotations

import datetime as dt

from claimpath.config import JourneyConfig
from claimpath.operators.current import current_claims
from claimpath.operators.feed import claims_dedup, claims_latest_version
from claimpath.sources.schemas import CLAIMS_SCHEMA
from claimpath.streaming import feed
from tests.compare import rows_of_spark
from tests.fixture import claim_row, sources

T0 = dt.datetime(2018, 1, 1)

# Made-up deliveries: copies across files, a paid claim later reversed, a late
# delivery of an old service date, and a copy that lands two files later.
DELIVERIES = [
    [(1, 1, "N1", dt.date(2017, 12, 30), "PD", "Y", None, None, None, T0),
     (2, 2, "N1", dt.date(2017, 12, 31), "RJ", "Y", "69", "75", None, T0)],
    [(1, 1, "N1", dt.date(2017, 12, 30), "PD", "Y", None, None, None, T0),
     (3, 3, "N3", dt.date(2018, 1, 2), "PD", "Y", None, None, None, T0 + dt.timedelta(days=1))],
    [(1, 1, "N1", dt.date(2017, 12, 30), "RV", "Y", None, None, None, T0 + dt.timedelta(days=5)),
     (4, 4, "N1", dt.date(2017, 10, 1), "PD", "Y", None, None, None, T0 + dt.timedelta(days=6))],
    [(3, 3, "N3", dt.date(2018, 1, 2), "PD", "Y", None, None, None, T0 + dt.timedelta(days=1)),
     (5, 1, "N1", dt.date(2018, 1, 8), "PD", "Y", None, None, None, T0 + dt.timedelta(days=8))],
]


def land(spark, landing, files):
    for i, rows in files:
        spark.createDataFrame([claim_row(*r) for r in rows], CLAIMS_SCHEMA) \
            .coalesce(1).write.parquet(f"{landing}/part={i:03d}")


def all_rows(spark):
    return spark.createDataFrame([claim_row(*r) for f in DELIVERIES for r in f], CLAIMS_SCHEMA)


def run_in_two_legs(spark, landing, make_writer):
    files = list(enumerate(DELIVERIES))
    for leg in (files[:2], files[2:]):
        land(spark, landing, leg)
        feed.run_until_caught_up(make_writer())


def test_dedup_stream_equals_batch_dedup(spark, scratch):
    landing, table, ck = f"{scratch}/landing", f"{scratch}/claims", f"{scratch}/ck"
    run_in_two_legs(spark, landing, lambda: feed.dedup_writer(spark, landing, table, ck))
    assert rows_of_spark(feed.read_dedup(spark, table)) == rows_of_spark(
        claims_dedup(all_rows(spark)))


def test_claims_far_behind_the_newest_are_kept_once(spark, scratch):
    """Made-up deliveries loaded months before the newest one seen, also as copies and replays."""
    old = (9, 9, "N1", dt.date(2017, 9, 1), "PD", "Y", None, None, None, T0 - dt.timedelta(days=90))
    files = [DELIVERIES[3], [old], [old, DELIVERIES[0][0]], [DELIVERIES[0][0]]]
    landing, table, ck = f"{scratch}/landing", f"{scratch}/claims", f"{scratch}/ck"
    for leg in (list(enumerate(files))[:2], list(enumerate(files))[2:]):
        land(spark, landing, leg)
        feed.run_until_caught_up(feed.dedup_writer(spark, landing, table, ck))
    assert sorted(r.prim_claim_id for r in feed.read_dedup(spark, table).collect()) == [1, 3, 5, 9]


def test_current_state_stream_equals_latest_version(spark, scratch):
    landing, table, ck = f"{scratch}/landing", f"{scratch}/current", f"{scratch}/ck"
    run_in_two_legs(spark, landing, lambda: feed.current_state_writer(spark, landing, table, ck))
    current = current_claims(spark, table)
    assert rows_of_spark(current) == rows_of_spark(claims_latest_version(all_rows(spark)))
    assert current.where("prim_claim_id = 1").first().claim_typ == "RV"


def test_late_claims_update_old_months(spark, scratch):
    landing, out, ck = f"{scratch}/landing", f"{scratch}/months", f"{scratch}/ck"
    run_in_two_legs(spark, landing, lambda: feed.late_claims_writer(spark, landing, out, ck))
    got = {r.svc_month: (r.claim_rows, r.late_rows)
           for r in feed.late_claims(spark, out).collect()}
    assert got == {dt.date(2017, 12, 1): (3, 0), dt.date(2018, 1, 1): (2, 0),
                   dt.date(2017, 10, 1): (1, 1)}


def test_first_fill_discovery(spark, scratch):
    cfg = JourneyConfig(basket=("ALPHA", "BETA"))
    products = sources(spark, []).products
    landing, out, ck = f"{scratch}/landing", f"{scratch}/groups", f"{scratch}/ck"
    run_in_two_legs(spark, landing, lambda: feed.first_fill_discovery_writer(
        spark, landing, products, cfg, out, ck))
    got = {(r.product_group, r.discovery_date): r.new_fills
           for r in feed.daily_first_fills(spark, out, cfg).collect()}
    # Patient 1's later fill (claim 5) only adds a claim to a known group.
    assert got == {("ALPHA", dt.date(2018, 1, 1)): 1, ("BETA", dt.date(2018, 1, 2)): 1,
                   ("ALPHA", dt.date(2018, 1, 7)): 1}


def test_empty_feed_gives_empty_results(spark, scratch):
    landing = f"{scratch}/landing"
    spark.createDataFrame([], CLAIMS_SCHEMA).write.parquet(f"{landing}/part=000")
    feed.run_until_caught_up(feed.late_claims_writer(spark, landing, f"{scratch}/months",
                                                     f"{scratch}/ck1"))
    assert feed.late_claims(spark, f"{scratch}/months").count() == 0
    cfg = JourneyConfig(basket=("ALPHA",))
    feed.run_until_caught_up(feed.first_fill_discovery_writer(
        spark, landing, sources(spark, []).products, cfg, f"{scratch}/groups", f"{scratch}/ck2"))
    assert feed.daily_first_fills(spark, f"{scratch}/groups", cfg).count() == 0

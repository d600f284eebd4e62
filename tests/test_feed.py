"""Feed hygiene, schema checks, ingest and the tracker."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from claimpath.config import JourneyConfig
from claimpath.operators import feed, quality, reports
from claimpath.operators.build import build_journey
from claimpath.operators.current import current_claims, merge_claims, superseded_folders
from claimpath.operators.journey import journey
from claimpath.sources.ingest import ingest_by_load_month
from claimpath.sources.schemas import CLAIMS_SCHEMA, SchemaMismatch
from claimpath.sources.tables import catalog_sources
from tests.fixture import CLAIMS, claim_row, sources

CFG = JourneyConfig(basket=("ALPHA", "BETA"))


def test_latest_version_keeps_newest_delivery(spark):
    t = dt.datetime(2020, 1, 1)
    rows = [claim_row(7, 1, "N1", dt.date(2019, 1, 1), "PD", "Y", None, None, None, t),
            claim_row(7, 1, "N1", dt.date(2019, 1, 1), "PD", "Y", None, None, None, t),
            claim_row(7, 1, "N1", dt.date(2019, 1, 1), "RV", "Y", None, None, None,
                      t + dt.timedelta(days=3))]
    df = spark.createDataFrame(rows, CLAIMS_SCHEMA)
    assert feed.claims_dedup(df).count() == 2
    latest = feed.claims_latest_version(df).collect()
    assert len(latest) == 1 and latest[0].claim_typ == "RV"
    assert feed.claims_latest_version(df).columns == list(CLAIMS_SCHEMA.fieldNames())


def test_validation_reasons_and_split(spark, scratch):
    src = sources(spark, CLAIMS + [(900, None, "N1", dt.date(2018, 1, 1), "PD", "Y", None, None,
                                    None), (901, 9, "12345678901", dt.date(2018, 1, 1), "pd",
                                            "Y", None, None, None)])
    reasons = {r.prim_claim_id: r.reason for r in
               feed.validate_claims(src.claims, src.products, 100).collect()}
    assert reasons[900] == "NULL_PATIENT" and reasons[901] == "BAD_STATUS"
    assert reasons[701] == "NULL_SVC_DT" and reasons[601] == "BAD_FINAL_FLAG"
    assert reasons[101] == "BAD_NDC"
    out = feed.split_valid(spark, src.claims, src.products, f"{scratch}/checked", 100)
    clean, quarantined = feed.read_clean(spark, out), feed.read_quarantine(spark, out)
    assert clean.columns == list(CLAIMS_SCHEMA.fieldNames())
    assert clean.count() + quarantined.count() == feed.claims_dedup(src.claims).count()
    assert {r.prim_claim_id: r.reason for r in quarantined.collect()} == reasons


def test_validation_rejects_other_schema(spark):
    src = sources(spark)
    with pytest.raises(SchemaMismatch):
        feed.validate_claims(src.claims.withColumn("svc_dt", F.col("svc_dt").cast("string")),
                             src.products, 100)


def test_ingest_checks_schema_and_appends(spark, scratch):
    src = sources(spark)
    src.claims.write.parquet(f"{scratch}/load1")
    table = f"{scratch}/table"
    first = ingest_by_load_month(spark, f"{scratch}/load1", table)
    assert first.count() == len(CLAIMS) and first.columns[-1] == "load_month"
    assert first.where("load_month = date'2020-01-01'").count() == len(CLAIMS)
    src.claims.withColumn("days_supply_cnt", F.col("days_supply_cnt").cast("long")) \
        .write.parquet(f"{scratch}/bad")
    with pytest.raises(SchemaMismatch):
        ingest_by_load_month(spark, f"{scratch}/bad", table)
    later = src.claims.withColumn("load_ts", F.col("load_ts") + F.expr("INTERVAL 40 DAYS"))
    later.write.parquet(f"{scratch}/load2")
    both = ingest_by_load_month(spark, f"{scratch}/load2", table)
    assert both.count() == 2 * len(CLAIMS)
    assert both.where("load_month = date'2020-01-01'").count() == len(CLAIMS)


def test_journey_run_diff(spark):
    src = sources(spark)
    new = src.with_claims(src.claims.where("prim_claim_id NOT IN (201, 503)"))
    diff = {(r.patient_id, r.product_group): r.change_type for r in
            quality.journey_run_diff(journey(src, CFG), journey(new, CFG), CFG).collect()}
    assert diff == {(2, "ALPHA"): "REMOVED", (5, "ALPHA"): "CHANGED"}


def test_merges_keep_the_newest_delivery_in_any_order(spark, scratch):
    """Made-up deliveries that arrive out of order, with a repeated merge."""
    t = dt.datetime(2020, 1, 1)

    def load(*deliveries):
        return spark.createDataFrame(
            [claim_row(cid, 1, "N1", dt.date(2019, 1, 1), status, "Y", None, None, None,
                       t + dt.timedelta(days=day)) for cid, status, day in deliveries], CLAIMS_SCHEMA)

    table = f"{scratch}/current"
    assert current_claims(spark, table).count() == 0
    loads = [load((1, "RV", 5), (2, "PD", 1)), load((1, "PD", 0), (3, "PD", 2), (3, "PD", 2)),
             load((2, "RV", 9))]
    expected = [{1: "RV", 2: "PD"}, {1: "RV", 2: "PD", 3: "PD"}, {1: "RV", 2: "RV", 3: "PD"}]
    for compact_after in (1, 2, 16):
        table = f"{scratch}/current-{compact_after}"
        for number, rows in enumerate(expected):
            for _ in range(2):
                merge_claims(spark, loads[number], table, number, compact_after)
                got = current_claims(spark, table).collect()
                assert len(got) == len(rows) and {r.prim_claim_id: r.claim_typ for r in got} == rows
        replaced = {path.rsplit("/", 1)[1] for path in superseded_folders(spark, table)}
        assert replaced == {1: {"load=0", "load=1", "load=2", "until=1"}, 2: {"load=0", "load=1", "load=2"},
                            16: set()}[compact_after]


def test_tracker_counts_what_stored_tables_hold(spark, scratch):
    build = build_journey(spark, sources(spark), CFG, f"{scratch}/run", keep_steps=True)
    kept = f"{scratch}/fewer"
    spark.read.parquet(build.step_paths["first_rx_keys"]).where("patient_id <> 2").write.parquet(kept)
    predicted = spark.createDataFrame([("1A", "first_rx_keys", 10), ("2A", "first_approval_keys", 7)],
                                      "step string, table_name string, row_count long")
    counts = quality.stored_counts(spark, predicted, {"first_rx_keys": kept})
    assert {r.step: r.row_count for r in counts.collect()} == {"1A": 9, "2A": 7}


def test_source_of_business_skips_products_with_the_same_key(spark):
    rows = [(1, "ALPHA", "a", "Y"), (1, "BETA", "b", "N"), (1, "GAMMA", "b", "N"), (1, "DELTA", None, None),
            (2, "BETA", "a", "Y")]
    made = spark.createDataFrame(rows, "patient_id long, product_group string, first_fill_seq string, "
                                       "new_to_class_fill_flag string")
    got = {tuple(r) for r in reports.source_of_business(made, CFG).collect()}
    assert got == {("BETA", "ALPHA", 1), ("GAMMA", "ALPHA", 1)}


def test_sources_from_a_catalog_database(spark, scratch):
    src = sources(spark)
    spark.sql(f"CREATE DATABASE claims_inputs LOCATION '{scratch}/claims_inputs'")
    for name, df in (("rx_claims", src.claims), ("ndc_products", src.products),
                     ("pharmacies", src.pharmacies), ("data_grades", src.data_grades)):
        df.write.saveAsTable(f"claims_inputs.{name}")
    named = catalog_sources(spark, "claims_inputs")
    assert named.payer_plans is None
    assert journey(named, CFG).count() == journey(src, CFG).count()
    spark.sql("DROP DATABASE claims_inputs CASCADE")


def test_ingest_sorts_by_load_time_not_by_file(spark, scratch):
    """Made-up claims: every file holds claims of every month, yet a month is written as one file."""
    for number in range(4):
        rows = [claim_row(10 * number + m, 1, "N1", dt.date(2018, 1, 1), "PD", "Y", None, None, None,
                          dt.datetime(2018, m, 1 + number)) for m in (1, 2, 3)]
        spark.createDataFrame(rows, CLAIMS_SCHEMA).coalesce(1).write.parquet(f"{scratch}/files/part={number}")
    table = ingest_by_load_month(spark, f"{scratch}/files/*", f"{scratch}/table")
    assert table.count() == 12 and len(table.inputFiles()) == 3

"""The journey run on catalog tables, with made-up claims."""

import datetime as dt
import uuid

import pytest

from claimpath.config import JourneyConfig
from claimpath.operators.catalog import run_in_catalog
from tests.fixture import sources

CFG = JourneyConfig(basket=("ALPHA", "BETA"))
COUNTS = {"1A": 10, "1B": 9, "2A": 9, "2B": 8, "3A": 8, "3B": 7, "4A": 10, "4B": 9, "4C": 8, "5": 9}


@pytest.fixture()
def database(spark, scratch):
    """A new database with the inputs under names of its own."""
    name = f"claims_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE DATABASE {name} LOCATION '{scratch}/{name}'")
    src = sources(spark)
    for table in ("claims", "products", "pharmacies", "data_grades"):
        getattr(src, table).write.saveAsTable(f"{name}.my_{table}")
    return name


def inputs(database):
    return {"rx_claims": f"{database}.my_claims", "ndc_products": f"{database}.my_products",
            "pharmacies": f"{database}.my_pharmacies", "data_grades": f"{database}.my_data_grades"}


def test_run_counts_what_it_stored_and_drops_the_steps(spark, database):
    result = run_in_catalog(spark, inputs(database), CFG, database, at=dt.datetime(2021, 1, 1)).collect()
    assert {r.step: r.row_count for r in result} == COUNTS
    assert {r.step for r in result if r.still_stored} == {"5"}
    left = {t.name for t in spark.catalog.listTables(database)}
    assert left == {"my_claims", "my_products", "my_pharmacies", "my_data_grades", "nbrx_journey", "qc_tracker"}
    assert spark.table(f"{database}.nbrx_journey").count() == 9
    logged = spark.table(f"{database}.qc_tracker")
    assert {r.step: r.row_count for r in logged.collect()} == COUNTS


def test_leftover_tables_stop_a_run_unless_replaced(spark, database):
    spark.range(3).write.saveAsTable(f"{database}.first_fill_keys")
    with pytest.raises(ValueError, match="first_fill_keys"):
        run_in_catalog(spark, inputs(database), CFG, database)
    assert not spark.catalog.tableExists(f"{database}.nbrx_journey")
    assert spark.table(f"{database}.first_fill_keys").count() == 3
    for _ in range(2):
        assert run_in_catalog(spark, inputs(database), CFG, database, replace=True).count() == 10
    assert spark.table(f"{database}.qc_tracker").count() == 20


def test_class_may_differ_from_the_products(spark, database):
    run_in_catalog(spark, inputs(database), CFG.with_(class_basket=("ALPHA", "BETA", "GAMMA")), database)
    flags = {(r.patient_id, r.product_group): r.new_to_class_rx_flag
             for r in spark.table(f"{database}.nbrx_journey").collect()}
    assert flags[6, "ALPHA"] == "N" and flags[1, "ALPHA"] == "Y"

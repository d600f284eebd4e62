"""Every job that has reference SQL returns what the SQL returns (DuckDB)."""

from __future__ import annotations

import pytest

from claimpath.plans import jobs
from claimpath.plans.oracles import oracle_sql
from tests.compare import assert_same, duck

SQL = oracle_sql()


@pytest.fixture(scope="module")
def con(sf001):
    return duck(sf001)


@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_reference_sql(spark, sf001, con, name):
    assert_same(getattr(jobs, name)(spark, sf001), con, SQL[name])


def test_journey_matches_on_odd_rows(spark, data_root):
    odd = str(data_root / "odd")
    assert_same(jobs.nbrx_journey(spark, odd), duck(odd), SQL["nbrx_journey"])


@pytest.mark.parametrize("name", ["late_arrival_report", "fact_date_bounds",
                                  "claims_ingest_by_load_month"])
def test_results_do_not_depend_on_the_session_time_zone(spark, sf001, con, name):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        assert_same(getattr(jobs, name)(spark, sf001), con, SQL[name])
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)

"""Plan shape of the journey: pushdown, no Python, two scans of the claims."""

from __future__ import annotations

import re
from dataclasses import replace

from pyspark.sql import functions as F

from claimpath.operators.feed import claims_dedup, claims_latest_version
from claimpath.operators.journey import journey
from claimpath.plans.study import study_config
from claimpath.sources.tables import load_sources, read_table
from claimpath.streaming import feed


def formatted(df) -> str:
    return df._sc._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_journey_plan(spark, sf001):
    plan = formatted(journey(load_sources(spark, sf001), study_config()))
    for python_node in ("PythonUDF", "ArrowEvalPython", "BatchEvalPython"):
        assert python_node not in plan
    # The claims are read twice: the basket scan and a one-column scan for the bounds.
    assert plan.count("rx_claims.parquet]") == 2
    assert "PushedFilters: [In(claim_typ, [PD,RJ,RV])" in plan
    assert "ReadSchema: struct<svc_dt:date>" in plan
    assert plan.count("Subquery:") == 1
    # Claim rows shuffle twice: for the stage aggregate and, reduced, for the
    # class window.  Other exchanges only deduplicate dimension keys.
    shuffles = [line for line in plan.splitlines() if "Arguments: hashpartitioning(" in line]
    on_claims = [s for s in shuffles if "patient_id" in s]
    assert len(on_claims) == 2, on_claims
    assert all(("data_grade" in s or "pharmacy_id" in s) for s in shuffles if s not in on_claims)
    assert plan.count("+- SortMergeJoin") == 0


def sorts_and_shuffles(df) -> list[str]:
    """Sorts and shuffles of a plan with one input, from its end to the input."""
    tree = formatted(df).split("\n\n")[0]
    return re.findall(r"\b(Sort|Exchange)\b", tree)


def test_whole_claims_are_sorted_only_after_their_shuffle(spark, sf001):
    claims = read_table(spark, sf001, "rx_claims")
    for versions in (claims_latest_version(claims), claims_dedup(claims)):
        assert sorts_and_shuffles(versions) == ["Sort", "Exchange"]


def test_stream_batch_is_shuffled_and_sorted_once(spark, sf001):
    rows = read_table(spark, sf001, "rx_claims").withColumns(
        {"load_month": F.date_format("load_ts", "yyyyMM").cast("int"), "_stored": F.lit(False)})
    assert sorts_and_shuffles(feed._not_stored(rows).sortWithinPartitions("load_month")) == ["Sort", "Exchange"]

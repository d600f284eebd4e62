"""Declared schemas of the claims feed and its dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import types as T

CLAIMS_SCHEMA = T.StructType([
    T.StructField("prim_claim_id", T.LongType()),
    T.StructField("patient_id", T.LongType()),
    T.StructField("svc_dt", T.DateType()),
    T.StructField("claim_typ", T.StringType()),
    T.StructField("encounter_final_claim_yn", T.StringType()),
    T.StructField("ndc_cd", T.StringType()),
    T.StructField("pharmacy_id", T.LongType()),
    T.StructField("data_grade", T.StringType()),
    T.StructField("reject_cd", T.StringType()),
    T.StructField("rjct_rsn_2_cd", T.StringType()),
    T.StructField("rjct_rsn_3_cd", T.StringType()),
    T.StructField("provider_id", T.LongType()),
    T.StructField("supplier_id", T.LongType()),
    T.StructField("prim_plan_key", T.LongType()),
    T.StructField("sec_plan_key", T.LongType()),
    T.StructField("days_supply_cnt", T.IntegerType()),
    T.StructField("dspnsd_qty", T.DoubleType()),
    T.StructField("std_copay", T.DoubleType()),
    T.StructField("rxs_30", T.DoubleType()),
    T.StructField("prim_pat_pay_amt", T.DoubleType()),
    T.StructField("prim_pat_pay_amt_30", T.DoubleType()),
    T.StructField("prim_pat_pay_amt_index", T.DoubleType()),
    T.StructField("prim_pat_pay_amt_30_index", T.DoubleType()),
    T.StructField("final_opc", T.DoubleType()),
    T.StructField("final_opc_30", T.DoubleType()),
    T.StructField("final_opc_index", T.DoubleType()),
    T.StructField("final_opc_30_index", T.DoubleType()),
    T.StructField("load_ts", T.TimestampNTZType()),
])

CLAIM_COLUMNS = tuple(f.name for f in CLAIMS_SCHEMA.fields)

# Columns each input must provide; extra columns are allowed.
REQUIRED_COLUMNS = {
    "rx_claims": CLAIM_COLUMNS,
    "ndc_products": ("ndc",),
    "pharmacies": ("pharmacy_id", "chnl_cd"),
    "data_grades": ("data_grade", "lifecycle_status", "plan_lvl", "pt_fin_data_lvl", "cob_yn"),
    "payer_plans": ("plan_key", "plan_type"),
    "patient_activity": ("patient_id", "first_activity_dt", "last_activity_dt"),
}


class SchemaMismatch(ValueError):
    """An input's columns or types differ from what the job declares."""


def require_columns(df: DataFrame, table: str, extra: tuple[str, ...] = ()) -> DataFrame:
    """Fail early, before any row is read, when a required column is missing."""
    have = set(df.columns)
    missing = [c for c in (*REQUIRED_COLUMNS.get(table, ()), *extra) if c not in have]
    if missing:
        raise SchemaMismatch(f"{table} lacks columns {missing}")
    return df


def check_exact_schema(actual: T.StructType, declared: T.StructType, what: str) -> None:
    """Names and types must match the declaration exactly, in order."""
    got = [(f.name, f.dataType.simpleString()) for f in actual.fields]
    want = [(f.name, f.dataType.simpleString()) for f in declared.fields]
    if got != want:
        diff = [f"{g} != {w}" for g, w in zip(got, want) if g != w]
        if len(got) != len(want):
            diff.append(f"{len(got)} columns, expected {len(want)}")
        raise SchemaMismatch(f"{what}: schema differs from the declaration: {diff[:5]}")

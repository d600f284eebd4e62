"""A small hand-made claims set with known journeys (all values made up for the tests)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

from claimpath.sources.schemas import CLAIMS_SCHEMA
from claimpath.sources.tables import ClaimSources

D = dt.date

# id, patient, ndc, date, status, final flag, reject 1, 2, 3
CLAIMS = [
    (101, 1, "N1", D(2018, 1, 5), "RJ", "Y", "69", "75", None),
    (102, 1, "N1", D(2018, 1, 8), "RV", "Y", None, None, None),
    (103, 1, "N2", D(2018, 1, 15), "PD", "Y", None, None, None),
    (104, 1, "N1", D(2018, 2, 15), "PD", "Y", None, None, None),
    (105, 1, "N3", D(2018, 3, 1), "PD", "Y", None, None, None),
    (201, 2, "N1", D(2018, 2, 1), "RJ", "Y", "76", "N8", "70"),
    (301, 3, "N1", D(2018, 4, 2), "PD", "Y", None, None, None),
    (302, 3, "N1", D(2018, 4, 2), "RV", "N", None, None, None),
    (303, 3, "N1", D(2018, 4, 2), "RJ", "N", "70", None, None),
    (304, 3, "N1", D(2018, 4, 2), "RJ", "Y", "75", "70", None),
    (9, 4, "N1", D(2018, 5, 1), "PD", "Y", None, None, None),
    (10, 4, "N1", D(2018, 5, 1), "PD", "Y", None, None, None),
    (501, 5, "N1", D(2017, 12, 30), "RJ", "Y", "56", None, None),
    (502, 5, "N3", D(2018, 1, 2), "PD", "Y", None, None, None),
    (503, 5, "N1", D(2018, 1, 10), "PD", "Y", None, None, None),
    (601, 6, "N1", D(2018, 1, 1), "PD", None, None, None, None),
    (602, 6, "N4", D(2016, 6, 1), "PD", "Y", None, None, None),
    (603, 6, "NX", D(2019, 12, 31), "PD", "Y", None, None, None),
    (605, 6, "N1", D(2018, 6, 1), "RV", "Y", None, None, None),
    (701, 7, "N1", None, "PD", "Y", None, None, None),
    (801, 8, "N1", D(2018, 7, 1), "RJ", "N", "R6", None, None),
    (802, 8, "N1", D(2018, 7, 4), "PD", "Y", None, None, None),
]


def claim_row(cid, patient, ndc, day, status, final, r1, r2, r3, load_ts=None):
    """A full claim row; copied columns get values derived from the id."""
    return (cid, patient, day, status, final, ndc, 9 if cid == 605 else 1,
            "G9" if cid == 605 else "G1", r1, r2, r3, 1000 + cid, 2000 + cid, 3000 + cid,
            4000 + cid, 30, 1.0 + cid, 2.0 + cid, 1.0, 3.0 + cid, 4.0 + cid, 5.0 + cid,
            6.0 + cid, 7.0 + cid, 8.0 + cid, 9.0 + cid, 10.0 + cid,
            load_ts or dt.datetime(2020, 1, 1) + dt.timedelta(seconds=cid))


def sources(spark: SparkSession, claims=None) -> ClaimSources:
    rows = [claim_row(*c) for c in (CLAIMS if claims is None else claims)]
    return ClaimSources(
        claims=spark.createDataFrame(rows, CLAIMS_SCHEMA),
        products=spark.createDataFrame(
            [("N1", "ALPHA", "T", "GLYCEMIC"), ("N2", "ALPHA", "G", "GLYCEMIC"),
             ("N3", "BETA", "B", "GLYCEMIC"), ("N4", "GAMMA", "X", "GLYCEMIC")],
            "ndc string, product_group string, mkted_prod_typ_cd string, drug_class string"),
        pharmacies=spark.createDataFrame([(1, "R", "PHARMACY ONE", "PA")],
                                         "pharmacy_id long, chnl_cd string, pharmacy_nm string, "
                                         "state_cd string"),
        data_grades=spark.createDataFrame(
            [("G1", "L1", "PLAN", "FULL", "N")],
            "data_grade string, lifecycle_status string, plan_lvl string, "
            "pt_fin_data_lvl string, cob_yn string"),
        payer_plans=spark.createDataFrame([(3101, "COMMERCIAL", "P", "B")],
                                          "plan_key long, plan_type string, payer_nm string, "
                                          "pbm_nm string"),
        patient_activity=spark.createDataFrame(
            [(1, D(2015, 1, 1), D(2020, 1, 1), "F", 1950, "PA"),
             (1, D(2015, 1, 1), D(2020, 1, 1), "F", 1950, "PA"),
             (5, D(2017, 6, 1), D(2020, 1, 1), "M", 1960, "NY")],
            "patient_id long, first_activity_dt date, last_activity_dt date, gender_cd string, "
            "birth_year int, state_cd string"),
    )

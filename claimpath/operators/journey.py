"""The new-to-brand journey: one row per patient and basket product.

Plan shape::

    claims -> basket filter -> broadcast products (size checked) -> sequence key
           -> groupBy(patient, product): three struct minimums      [shuffle 1]
           -> window by patient: three class flags                  [shuffle 2, reduced rows]
           -> lookups of grade and channel for each stage -> lags -> 88 columns
    claims -> min and max service date                              [scalar subquery]

Only the second scan of the claims, for the date bounds, reads a single
column.  Lookups run after the aggregate, when rows are few.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimpath.config import STAGES, JourneyConfig
from claimpath.functions.codes import resolve_reject_code
from claimpath.functions.joins import small_enough_all
from claimpath.operators.basket import DATA_GRADE_ATTRIBUTES, basket_claims, basket_products
from claimpath.operators.stages import (WINNER_FIELDS, class_flag, class_minimum, first_keys,
                                       in_basket, in_class, new_to_class, stage_keys, stage_winners,
                                       with_sequence_key)
from claimpath.session import shared_dir
from claimpath.sources.tables import ClaimSources

# Stage-detail suffixes (after ``first_<stage>_``) and the claim field behind
# each, in output order; grade attributes and channel come from lookups.
DETAIL_FIELDS = (
    ("date", "svc_dt"), ("seq", "seq"), ("data_grade", "data_grade"),
    ("status", "claim_typ"), ("rej_code", None), ("prim_plan_key", "prim_plan_key"),
    ("days_supply_cnt", "days_supply_cnt"), ("dspnsd_qty", "dspnsd_qty"),
    ("std_copay", "std_copay"), ("prim_copay", "prim_pat_pay_amt"),
    ("prim_copay_30", "prim_pat_pay_amt_30"), ("prim_copay_index", "prim_pat_pay_amt_index"),
    ("prim_copay_30_index", "prim_pat_pay_amt_30_index"), ("opc", "final_opc"),
    ("opc_30", "final_opc_30"), ("opc_index", "final_opc_index"),
    ("opc_30_index", "final_opc_30_index"), ("rxs_30", "rxs_30"),
    ("sec_plan_key", "sec_plan_key"),
    *[(a, None) for a in DATA_GRADE_ATTRIBUTES], ("chnl_cd", None),
    ("provider_id", "provider_id"), ("supplier_id", "supplier_id"),
)
DETAIL_SUFFIXES = tuple(s for s, _ in DETAIL_FIELDS)

# Suffixes of the approval and fill details that the journey leaves out.
JOURNEY_OMITS = {"rx": (), "appr": ("rej_code",), "fill": ("status", "rej_code")}

STEP_TABLES = (
    ("1A", "first_rx_keys"), ("1B", "first_rx_detail"),
    ("2A", "first_approval_keys"), ("2B", "first_approval_detail"),
    ("3A", "first_fill_keys"), ("3B", "first_fill_detail"),
    ("4A", "new_to_class_rx"), ("4B", "new_to_class_approval"),
    ("4C", "new_to_class_fill"), ("5", "nbrx_journey"),
)


def detail_columns(cfg: JourneyConfig, stage: str) -> list[str]:
    """The 31 columns of a stage detail, in order."""
    return ["patient_id", "pharmacy_id", "provider_id", cfg.product_col, "ndc_cd",
            *[f"first_{stage}_{s}" for s in DETAIL_SUFFIXES]]


def journey_columns(cfg: JourneyConfig) -> list[str]:
    """The 88 journey columns, in order."""
    cols = ["min_fact_date", "max_fact_date", *detail_columns(cfg, "rx")]
    for stage, lags in (("appr", ["days_rx_to_appr"]),
                        ("fill", ["days_rx_to_fill", "days_appr_to_fill"])):
        cols += [f"first_{stage}_{s}" for s in DETAIL_SUFFIXES if s not in JOURNEY_OMITS[stage]]
        cols += lags
    return cols + [f"new_to_class_{s}_flag" for s in STAGES]


class Lookups:
    """Product, grade and channel lookups of a build.

    Each side is broadcast only when its size is proven small; the checks
    run once per build.
    """

    def __init__(self, src: ClaimSources, cfg: JourneyConfig):
        # Unique keys (the dimensions promise them) keep lookups from
        # multiplying rows and let Catalyst drop lookups a report never reads.
        self.dg = src.data_grades.select("data_grade", *DATA_GRADE_ATTRIBUTES) \
            .dropDuplicates(["data_grade"])
        self.ph = src.pharmacies.select("pharmacy_id", "chnl_cd").dropDuplicates(["pharmacy_id"])
        small = small_enough_all(
            {"dg": self.dg, "ph": self.ph,
             "products": basket_products(src.products, cfg, "all")},
            cfg.max_broadcast_rows)
        self.dg_small, self.ph_small = small["dg"], small["ph"]
        self.products_small = small["products"]

    def attach(self, df: DataFrame, stage: str) -> DataFrame:
        """Adds ``first_<stage>_<attribute>`` for the stage winner's keys.

        The join keys ``_dg_<stage>`` and ``_ph_<stage>`` stay in the output;
        the final projection leaves them out.
        """
        p = f"first_{stage}_"
        dg = self.dg.selectExpr(f"data_grade AS _dg_{stage}",
                                *[f"{a} AS {p}{a}" for a in DATA_GRADE_ATTRIBUTES])
        ph = self.ph.selectExpr(f"pharmacy_id AS _ph_{stage}", f"chnl_cd AS {p}chnl_cd")
        if self.dg_small:
            dg = F.broadcast(dg)
        if self.ph_small:
            ph = F.broadcast(ph)
        return (df
                .join(dg, F.expr(f"win_{stage}.data_grade = _dg_{stage}"), "left")
                .join(ph, F.expr(f"win_{stage}.pharmacy_id = _ph_{stage}"), "left"))


def _stage_fields(stage: str) -> list[str]:
    """Detail columns of a stage taken from its winner struct, as SQL expressions."""
    out = []
    for suffix, field in DETAIL_FIELDS:
        name = f"first_{stage}_{suffix}"
        if suffix == "rej_code":
            source = "_rej_code_rx" if stage == "rx" else f"win_{stage}.reject_cd"
            out.append(f"{source} AS {name}")
        elif field is None:
            out.append(name)
        else:
            out.append(f"win_{stage}.{field} AS {name}")
    return out


def _output_name(expr: str) -> str:
    return expr.rsplit(" AS ", 1)[-1].strip("`")


def _head_fields(cfg: JourneyConfig, stage: str) -> list[str]:
    """Patient, the stage winner's pharmacy and prescriber, the product, the winner's code."""
    pharmacy, provider, ndc = _winner_ids(stage)
    return ["patient_id", pharmacy, provider, f"`{cfg.product_col}`", ndc]


def _winner_ids(stage: str) -> list[str]:
    w = f"win_{stage}"
    return [f"{w}.pharmacy_id AS pharmacy_id", f"{w}.provider_id AS provider_id",
            f"{w}.ndc_cd AS ndc_cd"]


def with_class_flags(winners: DataFrame, cfg: JourneyConfig) -> DataFrame:
    """Adds ``new_to_class_<stage>_flag``; null when the stage has no winner."""
    member = in_class(winners, cfg)
    out = winners
    for stage in STAGES:
        seq = F.col(f"win_{stage}.seq")
        out = out.withColumn(
            f"new_to_class_{stage}_flag",
            F.when(seq.isNull(), F.lit(None).cast("string"))
             .otherwise(class_flag(seq, class_minimum(seq, member))))
    return out


def winners_table(src: ClaimSources, cfg: JourneyConfig,
                  lookups: Lookups | None = None) -> DataFrame:
    """Stage winners of basket and class products, with class flags."""
    small = None if lookups is None else lookups.products_small
    basket = basket_claims(src, cfg, "all", small=small, membership=True)
    return with_class_flags(stage_winners(basket, cfg), cfg)


def fact_date_bounds(claims: DataFrame) -> DataFrame:
    """Earliest and latest service date of the whole, unfiltered fact."""
    return claims.agg(F.min("svc_dt").cast("timestamp_ntz").alias("min_fact_date"),
                      F.max("svc_dt").cast("timestamp_ntz").alias("max_fact_date"))


def stage_lags(df: DataFrame) -> DataFrame:
    """Adds whole days between the first attempt, approval and fill."""
    return (df
            .withColumn("days_rx_to_appr", F.datediff("first_appr_date", "first_rx_date"))
            .withColumn("days_rx_to_fill", F.datediff("first_fill_date", "first_rx_date"))
            .withColumn("days_appr_to_fill", F.datediff("first_fill_date", "first_appr_date")))


def assemble(winners: DataFrame, src: ClaimSources, cfg: JourneyConfig,
             lookups: Lookups | None = None) -> DataFrame:
    """The 88-column journey from a flagged winners table."""
    spine = winners.where(in_basket(winners, cfg)
                          & F.col("patient_id").isNotNull()
                          & F.col("win_rx").isNotNull())
    spine = spine.withColumn("_rej_code_rx", resolve_reject_code(
        "win_rx.reject_cd", "win_rx.rjct_rsn_2_cd", "win_rx.rjct_rsn_3_cd"))
    lookups = lookups or Lookups(src, cfg)
    for stage in STAGES:
        spine = lookups.attach(spine, stage)
    # One scalar subquery (a single-column scan) yields both bounds.
    spine = spine.withColumn("_bounds", fact_date_bounds(src.claims).select(
        F.struct("min_fact_date", "max_fact_date")).scalar())
    lags = ["datediff(win_appr.svc_dt, win_rx.svc_dt) AS days_rx_to_appr",
            "datediff(win_fill.svc_dt, win_rx.svc_dt) AS days_rx_to_fill",
            "datediff(win_fill.svc_dt, win_appr.svc_dt) AS days_appr_to_fill"]
    exprs = ["_bounds.min_fact_date AS min_fact_date", "_bounds.max_fact_date AS max_fact_date",
             *_head_fields(cfg, "rx"), *_stage_fields("rx"), *_stage_fields("appr"),
             *_stage_fields("fill"), *lags, *[f"new_to_class_{s}_flag" for s in STAGES]]
    by_name = {_output_name(e): e for e in exprs}
    return spine.selectExpr(*[by_name[c] for c in journey_columns(cfg)])


def journey(src: ClaimSources, cfg: JourneyConfig) -> DataFrame:
    """New-to-brand journey: first attempt, approval and fill per patient and product.

    One row per patient and basket product whose first attempt has a key;
    stages not reached are null, including their class flags.
    """
    lookups = Lookups(src, cfg)
    return assemble(winners_table(src, cfg, lookups), src, cfg, lookups)


def stage_detail(src: ClaimSources, cfg: JourneyConfig, stage: str,
                 winners: DataFrame | None = None, lookups: Lookups | None = None) -> DataFrame:
    """The winning claim of one stage per patient and product, 31 columns."""
    lookups = lookups or Lookups(src, cfg)
    w = winners_table(src, cfg, lookups) if winners is None else winners
    win = F.col(f"win_{stage}")
    rows = w.where(in_basket(w, cfg) & F.col("patient_id").isNotNull()
                   & win.isNotNull())
    if stage == "rx":
        rows = rows.withColumn("_rej_code_rx", resolve_reject_code(
            "win_rx.reject_cd", "win_rx.rjct_rsn_2_cd", "win_rx.rjct_rsn_3_cd"))
    rows = lookups.attach(rows, stage)
    return rows.selectExpr(*_head_fields(cfg, stage), *_stage_fields(stage))


def preview(journey_df: DataFrame, cfg: JourneyConfig, n: int = 1000) -> DataFrame:
    """The first ``n`` journey rows by patient and product (a top-n, not a scan cap)."""
    return journey_df.orderBy("patient_id", cfg.product_col).limit(n)


def journey_all_ties(src: ClaimSources, cfg: JourneyConfig) -> DataFrame:
    """The journey with every claim that shares a stage's winning key.

    Keys are joined back to the whole fact on patient and key, as a plain
    SQL build would do, so a claim delivered twice, or another claim with
    the same key, repeats the row: two copies of a first fill give two
    rows, and copies at every stage multiply.  The grain check then shows
    the gap between rows and distinct keys.  The claims are cut to those with
    a winning key of any stage in one join, which is checkpointed; the stages
    are put together from them.
    """
    prod = cfg.product_col
    shared_dir(src.claims.sparkSession)
    basket = basket_claims(src, cfg, "all", membership=True)
    winning = stage_keys(basket, cfg).select("patient_id", F.explode(F.array(
        *[f"win_{stage}" for stage in STAGES])).alias("seq")).distinct()
    fact = with_sequence_key(src.claims).join(winning, ["patient_id", "seq"], "left_semi").checkpoint()
    lookups = Lookups(src, cfg)
    details = {}
    for stage in STAGES:
        keys = first_keys(basket, cfg, stage)
        keys = keys.where(in_basket(keys, cfg)).select("patient_id", prod, f"first_{stage}_seq")
        seq = f"first_{stage}_seq"
        joined = keys.join(fact.withColumnRenamed("patient_id", "_pid"),
                           (F.col("patient_id") == F.col("_pid")) & (F.col(seq) == F.col("seq")))
        payload = F.struct(F.col("seq"), *[F.col(c) for c in WINNER_FIELDS])
        rows = joined.select("patient_id", prod, payload.alias(f"win_{stage}"))
        if stage == "rx":
            rows = rows.withColumn("_rej_code_rx", resolve_reject_code(
                "win_rx.reject_cd", "win_rx.rjct_rsn_2_cd", "win_rx.rjct_rsn_3_cd"))
        rows = lookups.attach(rows, stage)
        # The unprefixed pharmacy, prescriber and code describe the first attempt.
        ids = _winner_ids(stage) if stage == "rx" else []
        details[stage] = rows.selectExpr(
            "patient_id", f"`{prod}`", f"win_{stage}.seq AS _seq_{stage}", *ids,
            *_stage_fields(stage))
        flags = new_to_class(first_keys(basket, cfg, stage), cfg, stage)
        details[f"flag_{stage}"] = flags.selectExpr(
            f"patient_id AS _fp_{stage}", f"{seq} AS _fs_{stage}", f"new_to_class_{stage}_flag")
    j = details["rx"]
    for stage in ("appr", "fill"):
        other = details[stage].withColumnRenamed("patient_id", f"_p_{stage}") \
            .withColumnRenamed(prod, f"_g_{stage}")
        j = j.join(other, (F.col("patient_id") == F.col(f"_p_{stage}"))
                   & (F.col(prod) == F.col(f"_g_{stage}")), "left")
    for stage in STAGES:
        j = j.join(details[f"flag_{stage}"], (F.col("patient_id") == F.col(f"_fp_{stage}"))
                   & (F.col(f"_seq_{stage}") == F.col(f"_fs_{stage}")), "left")
    j = j.withColumn("_bounds", fact_date_bounds(src.claims).select(
        F.struct("min_fact_date", "max_fact_date")).scalar())
    lags = {"days_rx_to_appr": "datediff(first_appr_date, first_rx_date)",
            "days_rx_to_fill": "datediff(first_fill_date, first_rx_date)",
            "days_appr_to_fill": "datediff(first_fill_date, first_appr_date)",
            "min_fact_date": "_bounds.min_fact_date", "max_fact_date": "_bounds.max_fact_date"}
    return j.selectExpr(*[f"{lags[c]} AS {c}" if c in lags else f"`{c}`"
                          for c in journey_columns(cfg)])

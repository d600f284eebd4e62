"""Jobs of the study, one function per report: ``job(spark, data_dir) -> DataFrame``.

``data_dir`` is a folder holding one Parquet file per table (``rx_claims``,
``ndc_products``, ``pharmacies``, ``data_grades``, ``payer_plans``,
``patient_activity``).  Jobs that store tables write them to a new folder
under the session's shared checkpoint folder and return what they wrote,
read back.
"""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimpath.config import DISTRIBUTION_REJECT_CODES, JourneyConfig
from claimpath.operators import (access, approx, costs, feed, history, models, outcomes, prescribers, quality,
                                 release, reports, studies, therapy)
from claimpath.operators.basket import basket_claims as _basket_claims
from claimpath.operators.basket import basket_names
from claimpath.operators.basket import brand_generic_flag as _brand_generic_flag
from claimpath.operators.basket import claim_enrichment as _claim_enrichment
from claimpath.operators.build import build_journey, drop_intermediates, step_table_names
from claimpath.operators.current import current_claims, merge_claims
from claimpath.operators.journey import (fact_date_bounds as _fact_date_bounds, journey,
                                         journey_all_ties, preview, stage_detail, winners_table)
from claimpath.operators.stages import first_keys, new_to_class
from claimpath.operators.tables import path_exists, write_table
from claimpath.plans.study import STUDY_BASKET, STUDY_CLASS, before_reload, study_config
from claimpath.session import run_dir
from claimpath.sources.ingest import ingest_by_load_month, read_claims_checked
from claimpath.sources.tables import ClaimSources, load_sources, read_table


def _src(spark: SparkSession, data_dir: str) -> ClaimSources:
    return load_sources(spark, data_dir)


def _journey(spark, data_dir, cfg: JourneyConfig | None = None) -> DataFrame:
    return journey(_src(spark, data_dir), cfg or study_config())


# Claim preparation -------------------------------------------------------

def basket_claims(spark, data_dir):
    """Basket claims with a known status and final flag, tagged with their product."""
    cfg = study_config()
    return _basket_claims(_src(spark, data_dir), cfg)


def claim_sequence_key(spark, data_dir):
    """Sequence key of every basket claim."""
    return feed.claim_sequence_keys(_src(spark, data_dir), study_config())


def reject_code_resolution(spark, data_dir):
    """Resolved reject code of every claim delivery."""
    return feed.reject_code_resolution(read_table(spark, data_dir, "rx_claims"))


def claim_enrichment(spark, data_dir):
    """Grade attributes and channel of every claim delivery."""
    return _claim_enrichment(_src(spark, data_dir), study_config())


def brand_generic_flag(spark, data_dir):
    """Brand type of every product code."""
    return _brand_generic_flag(read_table(spark, data_dir, "ndc_products"))


# First claim per stage ---------------------------------------------------

def _keys(spark, data_dir, stage):
    cfg = study_config()
    return first_keys(_basket_claims(_src(spark, data_dir), cfg), cfg, stage)


def first_rx_keys(spark, data_dir):
    """Smallest sequence key of each patient's first attempt per basket product."""
    return _keys(spark, data_dir, "rx")


def first_approval_keys(spark, data_dir):
    """Smallest sequence key of each patient's first approval per basket product."""
    return _keys(spark, data_dir, "appr")


def first_fill_keys(spark, data_dir):
    """Smallest sequence key of each patient's first paid fill per basket product."""
    return _keys(spark, data_dir, "fill")


def _detail(spark, data_dir, stage):
    return stage_detail(_src(spark, data_dir), study_config(), stage)


def first_rx_detail(spark, data_dir):
    """The whole first attempt per patient and basket product, enriched (31 columns)."""
    return _detail(spark, data_dir, "rx")


def first_approval_detail(spark, data_dir):
    """The whole first approval per patient and basket product, enriched (31 columns)."""
    return _detail(spark, data_dir, "appr")


def first_fill_detail(spark, data_dir):
    """The whole first paid fill per patient and basket product, enriched (31 columns)."""
    return _detail(spark, data_dir, "fill")


def _flags(spark, data_dir, stage):
    cfg = study_config()
    keys = first_keys(_basket_claims(_src(spark, data_dir), cfg, "all", membership=True), cfg,
                      stage)
    return new_to_class(keys, cfg, stage)


def new_to_class_rx(spark, data_dir):
    """Whether each first attempt is also the patient's first in the class."""
    return _flags(spark, data_dir, "rx")


def new_to_class_approval(spark, data_dir):
    """Whether each first approval is also the patient's first in the class."""
    return _flags(spark, data_dir, "appr")


def new_to_class_fill(spark, data_dir):
    """Whether each first fill is also the patient's first in the class."""
    return _flags(spark, data_dir, "fill")


# The journey and its variants ---------------------------------------------

def nbrx_journey(spark, data_dir):
    """The 88-column new-to-brand journey of the study basket."""
    return _journey(spark, data_dir)


# The journey is also known as the patient journey.
patient_journey = nbrx_journey


def fact_date_bounds(spark, data_dir):
    """Earliest and latest service date of the whole claims fact."""
    return _fact_date_bounds(read_table(spark, data_dir, "rx_claims"))


def stage_lags(spark, data_dir):
    """Days between first attempt, approval and fill for each journey row."""
    return _journey(spark, data_dir).select(
        "patient_id", "product_group", "days_rx_to_appr", "days_rx_to_fill", "days_appr_to_fill")


def journey_preview(spark, data_dir):
    """The first 1,000 journey rows by patient and product."""
    cfg = study_config()
    return preview(_journey(spark, data_dir, cfg), cfg)


def journey_final_only(spark, data_dir):
    """Journey from encounter-final claims only (hides same-day rejections)."""
    return _journey(spark, data_dir, study_config(final_only=True))


def journey_excluding_rejects(spark, data_dir):
    """Journey where distribution rejects cannot be a first attempt."""
    return _journey(spark, data_dir, study_config(exclude_rx_rejects=DISTRIBUTION_REJECT_CODES))


def new_to_class_custom(spark, data_dir):
    """Journey whose class flags use every product group of the glycemic drug class in the
    product dimension, beyond the study basket."""
    return _journey(spark, data_dir, study_config(class_where=f"drug_class = '{STUDY_CLASS}'"))


def journey_ties_all(spark, data_dir):
    """Journey that keeps every claim sharing a stage's winning key (rows multiply)."""
    return journey_all_ties(_src(spark, data_dir), study_config())


def journey_by_product_level(spark, data_dir):
    """Journey at the marketed-product grain, for the products of the basket's groups."""
    groups = ", ".join(f"'{g}'" for g in STUDY_BASKET)
    return _journey(spark, data_dir, JourneyConfig(
        basket=(), basket_where=f"product_group IN ({groups})", product_col="mkted_prod_nm"))


# Quality checks and persistence -------------------------------------------

def qc_step_counts(spark, data_dir):
    """Row counts of the ten journey steps."""
    cfg = study_config()
    return quality.step_counts(winners_table(_src(spark, data_dir), cfg), cfg)


def qc_ties_step_counts(spark, data_dir):
    """Row counts of the steps when every claim with a winning key is kept."""
    return quality.ties_step_counts(_src(spark, data_dir), study_config())


def qc_grain_check(spark, data_dir):
    """Whether the journey has exactly one row per patient and product."""
    cfg = study_config()
    return quality.grain_check(_journey(spark, data_dir, cfg), cfg)


def qc_stage_distribution(spark, data_dir):
    """Journeys by stage, year of the stage's first claim and lifecycle status."""
    return quality.stage_distribution(_journey(spark, data_dir))


def qc_tracker(spark, data_dir):
    """Builds the journey once into a new tracker and lists the tracker by step."""
    out = run_dir(spark, "qc_tracker")
    build_journey(spark, _src(spark, data_dir), study_config(), out, f"{out}/qc_tracker")
    return quality.read_tracker(spark, f"{out}/qc_tracker")


def tracker_history_diff(spark, data_dir):
    """Logs a build before the later claims load and one after it, then compares them."""
    out = run_dir(spark, "tracker_history_diff")
    src = _src(spark, data_dir)
    tracker = f"{out}/qc_tracker"
    cfg = study_config()
    before = src.with_claims(src.claims.where(before_reload()))
    build_journey(spark, before, cfg, f"{out}/before", tracker)
    build_journey(spark, src, cfg, f"{out}/after", tracker)
    return quality.tracker_history_diff(spark.read.schema(quality.TRACKER_SCHEMA).parquet(tracker))


def journey_run_diff(spark, data_dir):
    """Journey rows added, removed or changed by the later claims load."""
    src = _src(spark, data_dir)
    cfg = study_config()
    before = src.with_claims(src.claims.where(before_reload()))
    return quality.journey_run_diff(journey(before, cfg), journey(src, cfg), cfg)


def journey_history(spark, data_dir):
    """Builds the history of journey versions from two claims loads, one after the other."""
    table = f"{run_dir(spark, 'journey_history')}/versions"
    src, cfg = _src(spark, data_dir), study_config()
    for load in (before_reload(), ~before_reload()):
        history.extend_history(spark, table, src.with_claims(src.claims.where(load)), cfg)
    return history.journey_history(spark, table, cfg)


def nbrx_reporting_triangle(spark, data_dir):
    """How complete each month's first-fill count was as late claims came in."""
    return history.reporting_triangle(_src(spark, data_dir), study_config())


def journey_write(spark, data_dir):
    """Writes the journey clustered by patient and sorted by patient and product,
    then reads it back."""
    cfg = study_config()
    path = f"{run_dir(spark, 'journey_write')}/nbrx_journey"
    write_table(_journey(spark, data_dir, cfg), path, ("patient_id", cfg.product_col))
    return spark.read.parquet(path)


def cleanup_intermediates(spark, data_dir):
    """Builds with stored step tables, drops them, and reports what is left."""
    out = run_dir(spark, "cleanup_intermediates")
    build = build_journey(spark, _src(spark, data_dir), study_config(), out,
                          f"{out}/qc_tracker", keep_steps=True)
    dropped = dict(drop_intermediates(spark, build))
    rows = [(name, "step", bool(dropped.get(name)), path_exists(spark, f"{out}/{name}"))
            for name in step_table_names()]
    rows += [("nbrx_journey", "journey", False, path_exists(spark, build.journey_path)),
             ("qc_tracker", "tracker", False, path_exists(spark, f"{out}/qc_tracker"))]
    return spark.createDataFrame(
        rows, "table_name string, kind string, dropped boolean, exists_after boolean")


# Feed hygiene ---------------------------------------------------------------

def claims_dedup(spark, data_dir):
    """One row per claim delivery: redelivered copies removed."""
    return feed.claims_dedup(read_table(spark, data_dir, "rx_claims"))


def claims_latest_version(spark, data_dir):
    """Merges the earlier and the later claims load into a table of current claims."""
    table = f"{run_dir(spark, 'claims_latest_version')}/current_claims"
    claims = read_table(spark, data_dir, "rx_claims")
    early = F.coalesce(before_reload(), F.lit(True))
    for number, load in enumerate((claims.where(early), claims.where(~early))):
        merge_claims(spark, load, table, number)
    return current_claims(spark, table)


def claims_validate_quarantine(spark, data_dir):
    """Splits distinct deliveries into a clean table and a quarantine with reasons."""
    out = run_dir(spark, "claims_validate_quarantine")
    src = _src(spark, data_dir)
    claims = read_claims_checked(spark, f"{data_dir.rstrip('/')}/rx_claims.parquet")
    checked = feed.split_valid(spark, claims, src.products, f"{out}/checked_claims",
                               study_config().max_broadcast_rows)
    return feed.read_quarantine(spark, checked)


def claims_ingest_by_load_month(spark, data_dir):
    """Ingests the claim files into a new table laid out by load month."""
    out = run_dir(spark, "claims_ingest")
    return ingest_by_load_month(spark, f"{data_dir.rstrip('/')}/rx_claims.parquet",
                                f"{out}/rx_claims_by_load_month")


def unmatched_dimension_report(spark, data_dir):
    """Claims whose product, pharmacy, grade or plan key has no dimension row."""
    return feed.unmatched_dimension_report(_src(spark, data_dir), study_config().max_broadcast_rows)


def product_group_audit(spark, data_dir):
    """Product codes whose group is missing or not clean, with the claims affected."""
    return feed.product_group_audit(_src(spark, data_dir), study_config())


def late_arrival_report(spark, data_dir):
    """Per load month, deliveries that arrived more than 30 days after service."""
    return feed.late_arrival_report(read_table(spark, data_dir, "rx_claims"))


def patient_skew_report(spark, data_dir):
    """Patient ids carrying an outsized share of claims (top ten, ties kept)."""
    return feed.patient_skew_report(read_table(spark, data_dir, "rx_claims"))


def hidden_rejection_rate(spark, data_dir):
    """Share of basket claims that are same-encounter hidden rejections, by month."""
    return feed.hidden_rejection_rate(_src(spark, data_dir), study_config())


def reversal_rate_by_product(spark, data_dir):
    """Share of adjudicated basket claims that are reversals, by service year."""
    return feed.reversal_rate_by_product(_src(spark, data_dir), study_config())


# Therapy coverage -------------------------------------------------------------

def _fills(spark, data_dir):
    cfg = study_config()
    src = _src(spark, data_dir)
    return src, cfg, therapy.paid_fills(src, cfg)


def monthly_trx_volume(spark, data_dir):
    """Paid fills, patients and days of supply per basket product and month."""
    _, cfg, fills = _fills(spark, data_dir)
    return therapy.monthly_trx_volume(fills, cfg)


def therapy_episodes(spark, data_dir):
    """Continuous therapy episodes with carried-over supply and a 60-day gap rule."""
    _, cfg, fills = _fills(spark, data_dir)
    return therapy.therapy_episodes(therapy.coverage_days(fills, cfg), cfg)


def adherence_pdc(spark, data_dir):
    """Proportion of days covered in the year after each first fill."""
    src, cfg, fills = _fills(spark, data_dir)
    return therapy.adherence_pdc(journey(src, cfg), therapy.coverage_days(fills, cfg), cfg)


def refill_gap_distribution(spark, data_dir):
    """Gaps between consecutive paid fills, by bucket and product."""
    _, cfg, fills = _fills(spark, data_dir)
    return therapy.refill_gap_distribution(therapy.coverage_days(fills, cfg), cfg)


def concomitant_use(spark, data_dir):
    """Patients with two basket products on hand together for thirty days."""
    src, cfg, fills = _fills(spark, data_dir)
    return therapy.concomitant_use(therapy.coverage_days(fills, cfg),
                                   basket_names(src.products, cfg), cfg)


def therapy_start_types(spark, data_dir):
    """Whether each start on a basket product was a first therapy, a switch, an add-on or a return."""
    src, cfg, fills = _fills(spark, data_dir)
    return outcomes.therapy_start_types(therapy.coverage_days(fills, cfg), src.claims, cfg)


def persistence_curve(spark, data_dir):
    """Share of patients still on their first therapy by day since its start."""
    src, cfg, fills = _fills(spark, data_dir)
    return outcomes.persistence_curve(therapy.coverage_days(fills, cfg), src.claims, cfg)


def matched_adherence_comparison(spark, data_dir):
    """Adherence of each two basket products over patients of the same sex, age and starting year."""
    src, cfg, fills = _fills(spark, data_dir)
    return outcomes.matched_adherence_comparison(
        journey(src, cfg), therapy.coverage_days(fills, cfg), src.patient_activity, cfg)


def prescriber_deciles(spark, data_dir):
    """Every prescriber graded by basket volume into ten groups."""
    src, cfg = _src(spark, data_dir), study_config()
    return prescribers.prescriber_deciles(therapy.paid_fills(src, cfg, "provider_id"), cfg)


def prescriber_influence(spark, data_dir):
    """Prescribers ranked by how they take over patients from other influential ones."""
    return prescribers.prescriber_influence(
        therapy.paid_fills(_src(spark, data_dir), study_config(), "provider_id"))


def cohort_retention(spark, data_dir):
    """Share of each monthly new-to-brand cohort still filling 0-12 months later."""
    src, cfg, fills = _fills(spark, data_dir)
    return therapy.cohort_retention(journey(src, cfg), fills, cfg)


# Journey reports ----------------------------------------------------------------

def _report(fn, with_src=False):
    def job(spark, data_dir):
        cfg = study_config()
        src = _src(spark, data_dir)
        j = journey(src, cfg)
        return fn(j, src, cfg) if with_src else fn(j, cfg)
    job.__doc__ = fn.__doc__
    job.__name__ = fn.__name__
    return job


nbrx_by_data_grade = _report(reports.nbrx_by_data_grade)
nbrx_monthly_by_product = _report(reports.nbrx_monthly_by_product)
abandonment_by_product = _report(reports.abandonment_by_product)
approval_by_reject_code = _report(reports.approval_by_reject_code)
days_to_fill_buckets = _report(reports.days_to_fill_buckets)
nbrx_by_channel = _report(reports.nbrx_by_channel)
nbrx_by_payer_type = _report(reports.nbrx_by_payer_type, with_src=True)
first_fill_cost_summary = _report(reports.first_fill_cost_summary)
time_to_approval_by_plan_type = _report(reports.time_to_approval_by_plan_type, with_src=True)
brand_generic_nbrx_split = _report(reports.brand_generic_nbrx_split, with_src=True)
top_pharmacies_nbrx = _report(reports.top_pharmacies_nbrx)
top_prescribers_nbrx = _report(reports.top_prescribers_nbrx)
nbrx_weekly_rolling = _report(reports.nbrx_weekly_rolling)
source_of_business = _report(reports.source_of_business)
patient_class_summary = _report(reports.patient_class_summary)
therapy_sequences = _report(reports.therapy_sequences)
same_day_rival_count = _report(reports.same_day_rival_count, with_src=True)
lookback_eligible_nbrx = _report(reports.lookback_eligible_nbrx, with_src=True)
nbrx_by_demographics = _report(reports.nbrx_by_demographics, with_src=True)
approx_days_to_fill_quantiles = _report(approx.approx_days_to_fill_quantiles)
abandonment_model = _report(models.abandonment_model)
abandonment_cost_curve = _report(costs.abandonment_cost_curve)


def rejected_start_outcomes(spark, data_dir):
    """Where patients ended up whose first attempt in the class was rejected."""
    src, cfg = _src(spark, data_dir), study_config()
    return outcomes.rejected_start_outcomes(journey(src, cfg), src.payer_plans, cfg)


def rejection_episodes(spark, data_dir):
    """Every run of rejections of a product and how it ended for the patient."""
    return access.rejection_episodes(_src(spark, data_dir), study_config())


def plan_coverage_shifts(spark, data_dir):
    """The month in which each plan's rejection rate for a product changed most."""
    return access.plan_coverage_shifts(_src(spark, data_dir), study_config())


def study_cohort_attrition(spark, data_dir):
    """Stores a study cohort and reports how many journeys each selection step excluded."""
    src, cfg = _src(spark, data_dir), study_config()
    path = f"{run_dir(spark, 'study_cohort')}/cohort"
    return studies.select_cohort(spark, journey(src, cfg), src, cfg, path)


def journey_release(spark, data_dir):
    """Stores journeys for outsiders under a new secret, so tokens of two releases cannot be matched."""
    src, cfg = _src(spark, data_dir), study_config()
    shared = release.journey_release(journey(src, cfg), src.patient_activity, cfg, secrets.token_bytes(32))
    return release.write_release(spark, shared, f"{run_dir(spark, 'journey_release')}/journeys")


def prescribing_cascades(spark, data_dir):
    """Which drug groups patients start after others more often than before them."""
    return studies.prescribing_cascades(_src(spark, data_dir), study_config())


def _forecast(fn, spark, data_dir):
    """A forecast that takes the last date from one column of the claims, not from the journey."""
    src = _src(spark, data_dir)
    last = _fact_date_bounds(src.claims).select("max_fact_date").scalar()
    return fn(journey(src, study_config()), study_config(), last_date=last)


def nbrx_forecast(spark, data_dir):
    """Linear-trend forecast of monthly new-to-brand fills per product."""
    return _forecast(models.nbrx_forecast, spark, data_dir)


def nbrx_forecast_backtest(spark, data_dir):
    """The forecast made six months before the data ends, beside what happened."""
    return _forecast(models.nbrx_forecast_backtest, spark, data_dir)


def nbrx_market_share(spark, data_dir):
    """Each basket product's share of the month's new-to-brand fills."""
    cfg = study_config()
    monthly = reports.nbrx_monthly_by_product(_journey(spark, data_dir, cfg), cfg)
    return reports.nbrx_market_share(monthly, cfg)


def approx_distinct_patients(spark, data_dir):
    """Sketched distinct patients with paid fills per product and month."""
    return approx.approx_distinct_patients(_src(spark, data_dir), study_config())


def approx_top_ndcs(spark, data_dir):
    """Product codes holding at least 1% of paid claims."""
    return approx.approx_top_ndcs(read_table(spark, data_dir, "rx_claims"))


def rejection_model(spark, data_dir):
    """Learned probability that a basket claim attempt is rejected."""
    return models.rejection_model(_src(spark, data_dir), study_config())

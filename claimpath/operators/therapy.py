"""Therapy coverage from paid fills: volume, episodes, adherence, refills, overlap.

Paid fills are the current versions of basket claims that are paid (a
fill later reversed drops out), with a patient and a service date.  Each
fill covers ``s`` days (its days of supply, at least 1).  Supply carries
over: a fill that arrives while earlier supply lasts starts when that
supply runs out::

    start_i = max(svc_i, end_(i-1) + 1),  end_i = start_i + s_i - 1

The recurrence looks sequential, but with ``E_i = end_i + 1`` it is a
max-plus scan with a closed form over prefix sums ``S``::

    E_i = S_i + max_(j <= i) (svc_j - S_(j-1))

Fills of one day are adjacent in the order (date, then claim id as text)
and chain without gaps, so the scan runs over one row per patient, product
and service day: a running sum and a running max in a window.  A patient
id that carries a large share of all claims (a placeholder) therefore
costs at most one row per calendar day in that window, never one row per
fill, and every day-level aggregate combines map-side.
"""

from __future__ import annotations


from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimpath.config import PAID, JourneyConfig
from claimpath.functions.codes import month_start
from claimpath.functions.joins import sized
from claimpath.operators.basket import basket_products
from claimpath.sources.tables import ClaimSources

GAP_BUCKETS = (("<0", None, -1), ("0-7", 0, 7), ("8-30", 8, 30), ("31-60", 31, 60),
               (">60", 61, None))


def supply_days() -> Column:
    """Days covered by a fill: days of supply, at least 1 (null counts as 1)."""
    s = F.col("days_supply_cnt")
    return F.when(s.isNull() | (s < 1), F.lit(1)).otherwise(s)


def paid_fills(src: ClaimSources, cfg: JourneyConfig, *more: str) -> DataFrame:
    """Current paid basket fills: patient, product, date, claim id, supply and ``more`` claim columns.

    A fill counts when its delivery is the claim's newest.  The newest load
    time per claim is a hash aggregate over two fixed-width columns of every
    claim.  Basket paid deliveries, a small share, are first reduced to the
    newest one per claim (combined map-side, so many copies of one claim
    never reach a single task); a claim is a current fill when that delivery
    is also its newest overall.  Both sides are partitioned by claim id.
    """
    newest = src.claims.groupBy("prim_claim_id").agg(F.max("load_ts").alias("_newest"))
    if cfg.final_only:
        final_ok = F.col("encounter_final_claim_yn") == "Y"
    else:
        final_ok = F.col("encounter_final_claim_yn").isNotNull()
    paid = src.claims.where((F.col("claim_typ") == PAID) & final_ok
                            & F.col("patient_id").isNotNull() & F.col("svc_dt").isNotNull())
    prods = basket_products(src.products, cfg, "basket")
    candidates = (paid.join(sized(prods, cfg.max_broadcast_rows), paid["ndc_cd"] == prods["ndc"])
                  .groupBy("prim_claim_id")
                  .agg(F.max(F.struct("load_ts", "patient_id", cfg.product_col, "svc_dt",
                                      supply_days().alias("s"), *more)).alias("c"))
                  .select("prim_claim_id", "c.*"))
    # ``newest`` has a row per claim, so it is never broadcast or hashed in memory.  A delivery is
    # never newer than the newest, so ``>=`` means equal; it keeps the join on
    # the claim id alone, where both sides are already partitioned.
    current = (candidates.join(newest.hint("merge"), "prim_claim_id")
               .where(F.col("load_ts") >= F.col("_newest")))
    return current.select("patient_id", cfg.product_col, "svc_dt",
                          F.col("prim_claim_id").cast("string").alias("claim_key"), "s", *more)


def coverage_days(fills: DataFrame, cfg: JourneyConfig) -> DataFrame:
    """One row per patient, product and service day with carried-over coverage.

    Columns: patient_id, product, svc_dt, ``fills`` (fills that day),
    ``supply`` (their days), ``last_s`` (supply of the day's last fill in
    claim-id order), ``cov_start``/``cov_end`` (dates the day's fills cover,
    inclusive), ``prev_end_x`` (day number after the previous day's
    coverage, null on the first day) and ``day_no`` (day number of svc_dt).
    """
    prod = cfg.product_col
    days = (fills.groupBy("patient_id", prod, "svc_dt")
            .agg(F.count(F.lit(1)).alias("fills"), F.sum("s").alias("supply"),
                 F.max(F.struct("claim_key", "s")).alias("_last")))
    w = Window.partitionBy("patient_id", prod).orderBy("svc_dt")
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    v = F.unix_date("svc_dt")
    scan = (days
            .withColumn("day_no", v)
            .withColumn("_S", F.sum("supply").over(running))
            .withColumn("_M", F.max(v - (F.col("_S") - F.col("supply"))).over(running))
            .withColumn("_E", F.col("_S") + F.col("_M"))
            .withColumn("prev_end_x", F.lag("_E").over(w)))
    start = F.greatest(F.col("day_no"), F.coalesce(F.col("prev_end_x"), F.col("day_no")))
    return scan.select(
        "patient_id", prod, "svc_dt", "day_no", "fills", "supply",
        F.col("_last.s").alias("last_s"),
        F.date_from_unix_date(start).alias("cov_start"),
        F.date_from_unix_date(F.col("_E") - 1).alias("cov_end"),
        "prev_end_x")


def monthly_trx_volume(fills: DataFrame, cfg: JourneyConfig) -> DataFrame:
    """Paid fills, distinct patients and days of supply per product and month."""
    return (fills.groupBy(cfg.product_col, month_start("svc_dt").alias("svc_month"))
            .agg(F.count(F.lit(1)).alias("trx"),
                 F.count_distinct("patient_id").alias("patients"),
                 F.sum("s").cast("long").alias("days_supply")))


def dated_episodes(days: DataFrame, cfg: JourneyConfig, max_gap_days: int = 60) -> DataFrame:
    """Therapy episodes (see :func:`therapy_episodes`) with the date of their ``last_fill``."""
    prod = cfg.product_col
    w = Window.partitionBy("patient_id", prod).orderBy("svc_dt") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    new_episode = (F.col("prev_end_x").isNull()
                   | (F.col("day_no") - F.col("prev_end_x") > max_gap_days))
    numbered = days.withColumn("episode_no",
                               F.sum(new_episode.cast("int")).over(w).cast("int"))
    return (numbered.groupBy("patient_id", prod, "episode_no")
            .agg(F.min("svc_dt").alias("start_dt"), F.max("cov_end").alias("end_dt"),
                 F.sum("fills").cast("long").alias("fills"), F.max("svc_dt").alias("last_fill")))


def therapy_episodes(days: DataFrame, cfg: JourneyConfig, max_gap_days: int = 60) -> DataFrame:
    """Continuous therapy episodes: a gap of more than ``max_gap_days`` uncovered
    days before a fill starts a new episode."""
    return dated_episodes(days, cfg, max_gap_days).drop("last_fill")


def first_year_coverage(journey: DataFrame, days: DataFrame, cfg: JourneyConfig,
                        window_days: int = 365) -> DataFrame:
    """Days covered in the ``window_days`` from each first fill, with its date.

    Day-level coverage spans are disjoint, so covered days are a sum of
    overlaps with the window.  A start whose fills were all reversed has none.
    """
    prod = cfg.product_col
    starts = journey.where(F.col("first_fill_date").isNotNull()) \
        .select("patient_id", prod, "first_fill_date")
    lo = F.col("first_fill_date")
    hi = F.date_add(lo, window_days - 1)
    overlap = F.datediff(F.least("cov_end", hi), F.greatest("cov_start", lo)) + 1
    joined = starts.join(days.select("patient_id", prod, "cov_start", "cov_end"),
                         ["patient_id", prod], "left")
    return (joined.groupBy("patient_id", prod)
            .agg(F.sum(F.when(F.col("cov_start").isNotNull() & (overlap > 0), overlap).otherwise(0))
                 .cast("int").alias("covered_days"),
                 F.min("first_fill_date").alias("first_fill_date"))
            .withColumn("pdc", F.col("covered_days") / F.lit(float(window_days))))


def adherence_pdc(journey: DataFrame, days: DataFrame, cfg: JourneyConfig,
                  window_days: int = 365, threshold: float = 0.8) -> DataFrame:
    """Proportion of days covered in the year that starts with the first fill."""
    return first_year_coverage(journey, days, cfg, window_days).select(
        "patient_id", cfg.product_col, "covered_days", "pdc", (F.col("pdc") >= threshold).alias("adherent"))


def refill_gap_distribution(days: DataFrame, cfg: JourneyConfig) -> DataFrame:
    """Gaps between consecutive fills, ``svc_next - (svc_prev + s_prev)``, by bucket.

    Pairs inside one day always have a negative gap (``-s_prev``); the pair
    across two days uses the previous day's last fill.
    """
    prod = cfg.product_col
    w = Window.partitionBy("patient_id", prod).orderBy("svc_dt")
    gap = F.col("day_no") - (F.lag("day_no").over(w) + F.lag("last_s").over(w))
    per_day = days.select(prod, gap.alias("gap"), (F.col("fills") - 1).alias("same_day_pairs"))

    def bucket(g: Column) -> Column:
        expr = None
        for name, lo, hi in GAP_BUCKETS:
            cond = (g <= hi) if lo is None else (g >= lo) if hi is None else g.between(lo, hi)
            expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
        return expr

    crossings = (per_day.where(F.col("gap").isNotNull())
                 .select(prod, bucket(F.col("gap")).alias("bucket"), F.lit(1).alias("n")))
    same_day = per_day.where(F.col("same_day_pairs") > 0).select(
        prod, F.lit("<0").alias("bucket"), F.col("same_day_pairs").alias("n"))
    return (crossings.unionByName(same_day).groupBy(prod, "bucket")
            .agg(F.sum("n").cast("long").alias("pairs")))


def concomitant_use(days: DataFrame, products: list[str], cfg: JourneyConfig,
                    min_days: int = 30) -> DataFrame:
    """Patients with two of ``products`` on hand together for ``min_days`` days.

    Each product gets one bit of as many 62-bit masks as it takes; coverage
    spans become +bit/-bit events per patient and day, running sums give the
    products on hand in each segment, and segment lengths are added up per pair
    of products held.  Fewer than two products give no rows.
    """
    prod = cfg.product_col
    names = sorted(products) or [""]
    known = F.array(*[F.struct(F.lit(p).alias("name"), F.lit(i // 62).alias("mask"),
                               F.lit(1 << (i % 62)).cast("long").alias("bit"))
                      for i, p in enumerate(names)])
    masks = range(-(-len(names) // 62))
    own = F.get(F.filter(known, lambda k: k["name"] == F.col(prod)), F.lit(0))
    spans = days.select("patient_id", own.alias("own"), "cov_start", "cov_end") \
        .where(F.col("own").isNotNull())
    events = spans.select("patient_id", "own", F.explode(F.array(
        F.struct(F.col("cov_start").alias("day"), F.col("own.bit").alias("delta")),
        F.struct(F.date_add("cov_end", 1).alias("day"), (-F.col("own.bit")).alias("delta")),
    )).alias("e"))
    per_day = events.groupBy("patient_id", F.col("e.day").alias("day")).agg(
        *[F.sum(F.when(F.col("own.mask") == m, F.col("e.delta")).otherwise(0)).alias(f"m{m}")
          for m in masks])
    w = Window.partitionBy("patient_id").orderBy("day")
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    segments = per_day.select(
        "patient_id", F.array(*[F.sum(f"m{m}").over(running) for m in masks]).alias("on_hand"),
        F.datediff(F.lead("day").over(w), F.col("day")).alias("len"))
    held = F.filter(known, lambda k: F.element_at("on_hand", k["mask"] + 1)
                    .bitwiseAND(k["bit"]) != 0)
    both = (segments.where(F.col("len").isNotNull()).select("patient_id", "len", held.alias("held"))
            .where(F.size("held") > 1)
            .select("patient_id", "len", "held", F.explode("held.name").alias("product_a"))
            .select("patient_id", "len", "product_a", F.explode("held.name").alias("product_b"))
            .where("product_a < product_b"))
    per_patient = (both.groupBy("patient_id", "product_a", "product_b")
                   .agg(F.sum("len").alias("days"))
                   .where(F.col("days") >= min_days))
    return (per_patient.groupBy("product_a", "product_b")
            .agg(F.count_distinct("patient_id").alias("patients")))


def cohort_retention(journey: DataFrame, fills: DataFrame, cfg: JourneyConfig,
                     months: int = 12) -> DataFrame:
    """Share of each monthly new-to-brand cohort still filling k months later."""
    prod = cfg.product_col
    cohort = (journey.where(F.col("first_fill_date").isNotNull())
              .select("patient_id", prod, month_start("first_fill_date").alias("cohort_month")))
    sizes = cohort.groupBy(prod, "cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    active_months = fills.select("patient_id", prod,
                                 month_start("svc_dt").alias("svc_month")).distinct()
    offset = (F.months_between("svc_month", "cohort_month")).cast("int")
    active = (cohort.join(active_months, ["patient_id", prod])
              .select(prod, "cohort_month", offset.alias("month_offset"))
              .where(F.col("month_offset").between(0, months))
              .groupBy(prod, "cohort_month", "month_offset")
              .agg(F.count(F.lit(1)).alias("active_patients")))
    grid = sizes.select(prod, "cohort_month", "cohort_size",
                        F.explode(F.sequence(F.lit(0), F.lit(months))).alias("month_offset"))
    return (grid.join(active, [prod, "cohort_month", "month_offset"], "left")
            .select(prod, "cohort_month", "month_offset", "cohort_size",
                    F.coalesce("active_patients", F.lit(0)).cast("long").alias("active_patients"))
            .withColumn("retention", F.col("active_patients") / F.col("cohort_size")))

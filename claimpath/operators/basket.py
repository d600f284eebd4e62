"""Claims of the study basket and their dimension lookups."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimpath.config import STAGE_STATUSES, JourneyConfig
from claimpath.functions.codes import brand_type
from claimpath.functions.joins import sized
from claimpath.sources.tables import ClaimSources

DATA_GRADE_ATTRIBUTES = ("lifecycle_status", "plan_lvl", "pt_fin_data_lvl", "cob_yn")


def _listed(col: Column, values: tuple[str, ...]) -> Column:
    return col.isin(*values) if values else F.lit(False)


def _matches(condition: str) -> Column:
    return F.coalesce(F.expr(condition), F.lit(False))


def basket_products(products: DataFrame, cfg: JourneyConfig, scope: str = "all") -> DataFrame:
    """``ndc``, the product column and membership of the products under study.

    ``_in_basket`` and ``_in_class`` tell whether the product value belongs
    to the basket and to the class; listed values are compared exactly
    (case and white space count).  With a condition, a value belongs when
    any of its product rows matches, computed by a window over the product
    dimension.  ``scope`` is ``"basket"`` for basket products only or
    ``"all"`` for basket and class products.
    """
    col = F.col(cfg.product_col)
    in_basket = _listed(col, cfg.basket)
    if cfg.basket_where:
        in_basket = in_basket | _matches(cfg.basket_where)
    in_class = in_basket if cfg.class_basket is None else _listed(col, cfg.class_basket)
    if cfg.class_where:
        in_class = in_class | _matches(cfg.class_where)
    rows = products.where(col.isNotNull()).select(
        "ndc", cfg.product_col, in_basket.alias("_in_basket"), in_class.alias("_in_class"))
    if cfg.basket_where or cfg.class_where:
        group = Window.partitionBy(cfg.product_col)
        rows = (rows.withColumn("_in_basket", F.max("_in_basket").over(group))
                .withColumn("_in_class", F.max("_in_class").over(group)))
    keep = F.col("_in_basket") if scope == "basket" else F.col("_in_basket") | F.col("_in_class")
    return rows.where(keep)


def basket_names(products: DataFrame, cfg: JourneyConfig) -> list[str]:
    """The product values of the basket, listed or matched by its condition."""
    rows = basket_products(products, cfg, "basket").select(cfg.product_col).distinct().collect()
    return sorted(r[0] for r in rows)


def basket_claims(src: ClaimSources, cfg: JourneyConfig, scope: str = "basket",
                  small: bool | None = None, membership: bool = False) -> DataFrame:
    """Claims of the basket with a known status and a present final flag.

    Every claim column is kept unchanged and the product column of the
    matched product is appended.  Repeated claim rows stay repeated.  The
    product side is broadcast when its size is proven small (``small``
    passes a check already made).  ``scope="all"`` adds the class products;
    ``membership`` keeps the ``_in_basket`` and ``_in_class`` columns.
    """
    prods = basket_products(src.products, cfg, scope)
    claims = src.claims.where(
        F.col("claim_typ").isin(*STAGE_STATUSES["rx"])
        & (F.col("encounter_final_claim_yn") == "Y" if cfg.final_only
           else F.col("encounter_final_claim_yn").isNotNull())
        & F.col("ndc_cd").isNotNull()
    )
    joined = claims.join(sized(prods, cfg.max_broadcast_rows, small),
                         claims["ndc_cd"] == prods["ndc"], "inner")
    extra = [prods["_in_basket"], prods["_in_class"]] if membership else []
    return joined.select(*[claims[c] for c in src.claims.columns], prods[cfg.product_col], *extra)


def enrich(claims: DataFrame, data_grades: DataFrame, pharmacies: DataFrame,
           max_broadcast_rows: int, prefix: str = "") -> DataFrame:
    """Adds the four data-grade attributes and the pharmacy channel.

    Left joins: a claim with no match, or a null key, keeps its row with
    nulls.  Both dimensions are unique on their keys.
    """
    dg = data_grades.select(
        F.col("data_grade").alias("_dg_key"),
        *[F.col(a).alias(prefix + a) for a in DATA_GRADE_ATTRIBUTES])
    ph = pharmacies.select(F.col("pharmacy_id").alias("_ph_key"),
                           F.col("chnl_cd").alias(prefix + "chnl_cd"))
    dg_col = prefix + "data_grade" if prefix + "data_grade" in claims.columns else "data_grade"
    ph_col = "pharmacy_id"
    out = (claims
           .join(sized(dg, max_broadcast_rows), F.col(dg_col) == F.col("_dg_key"), "left")
           .drop("_dg_key")
           .join(sized(ph, max_broadcast_rows), F.col(ph_col) == F.col("_ph_key"), "left")
           .drop("_ph_key"))
    return out


def claim_enrichment(src: ClaimSources, cfg: JourneyConfig) -> DataFrame:
    """Each distinct claim delivery with its grade attributes and channel."""
    claims = (src.claims
              .select("prim_claim_id", "load_ts", "data_grade", "pharmacy_id")
              .dropDuplicates(["prim_claim_id", "load_ts"]))
    out = enrich(claims, src.data_grades, src.pharmacies, cfg.max_broadcast_rows)
    return out.select("prim_claim_id", "load_ts", "data_grade", "pharmacy_id",
                      *DATA_GRADE_ATTRIBUTES, "chnl_cd")


def brand_generic_flag(products: DataFrame) -> DataFrame:
    """Brand type of each product code from its marketed type code."""
    return products.select("ndc", "mkted_prod_typ_cd",
                           brand_type("mkted_prod_typ_cd").alias("brand_type"))

"""Run parameters of a journey build."""

from __future__ import annotations

from dataclasses import dataclass, replace

# Claim statuses: rejected, reversed (approved but not filled), paid.
REJECTED, REVERSED, PAID = "RJ", "RV", "PD"

# Statuses that make a claim count for each milestone; the sets are nested.
STAGE_STATUSES = {
    "rx": (REJECTED, REVERSED, PAID),
    "appr": (REVERSED, PAID),
    "fill": (PAID,),
}
STAGES = ("rx", "appr", "fill")

# Low-priority primary reject codes that give way to the second or third
# reject reason in the first-attempt detail.
LOW_PRIORITY_REJECT_CODES = ("69", "76", "56", "N8")

# Distribution rejects that may optionally be kept from being a first attempt.
DISTRIBUTION_REJECT_CODES = ("R6", "4W")

# Largest dimension, in rows, that is shipped to every executor for a
# broadcast join.  Larger dimensions are joined with a shuffle instead.
DEFAULT_MAX_BROADCAST_ROWS = 2_000_000


@dataclass(frozen=True)
class JourneyConfig:
    """What a journey build studies and how it treats edge cases.

    basket:
        Values of ``product_col`` under study; one journey row per patient
        and value.
    product_col:
        Column of the product dimension used as the journey grain, for
        example ``product_group`` or ``mkted_prod_nm``.
    class_basket:
        Products that define "new to class"; ``None`` means the basket.
    final_only:
        Use only encounter-final claims (``'Y'``), hiding same-day hidden
        rejections, at every stage.
    exclude_rx_rejects:
        Reject codes that may not be a first attempt (for example the
        distribution rejects).  Applies to the attempt stage only.
    keep_null_rejects:
        With ``exclude_rx_rejects``, keep attempts whose reject code is
        null.  ``False`` reproduces a plain ``NOT IN`` test, which also
        drops every claim without a reject code.
    basket_where, class_where:
        SQL conditions on the product dimension that add products to the
        basket or the class, for example ``"drug_class = 'GLYCEMIC'"``.  A
        value of ``product_col`` belongs when any of its product rows
        matches.  Membership is computed in Spark, so no list of products
        has to be known in advance.
    max_broadcast_rows:
        Row bound under which a dimension is broadcast.
    """

    basket: tuple[str, ...]
    product_col: str = "product_group"
    class_basket: tuple[str, ...] | None = None
    final_only: bool = False
    exclude_rx_rejects: tuple[str, ...] = ()
    keep_null_rejects: bool = True
    max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS
    basket_where: str | None = None
    class_where: str | None = None

    def __post_init__(self):
        object.__setattr__(self, "basket", tuple(self.basket))
        if self.class_basket is not None:
            object.__setattr__(self, "class_basket", tuple(self.class_basket))
        object.__setattr__(self, "exclude_rx_rejects", tuple(self.exclude_rx_rejects))
        if not self.basket and not self.basket_where:
            raise ValueError("the basket must name at least one product or give a condition")

    @property
    def klass(self) -> tuple[str, ...]:
        """Products that define the class for the new-to-class flags."""
        return self.basket if self.class_basket is None else self.class_basket

    def with_(self, **changes) -> "JourneyConfig":
        return replace(self, **changes)

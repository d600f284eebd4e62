"""Claim codes: ordering key, reject-code resolution and brand type."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from claimpath.config import LOW_PRIORITY_REJECT_CODES, PAID, REJECTED, REVERSED

# Brand type by marketed product type code: T brand, G generic, B branded generic.
BRAND_TYPES = {"T": "BRAND", "G": "GENERIC", "B": "BRANDED GENERIC"}


def status_rank(status: Column | str = "claim_typ") -> Column:
    """Adjudication order within a day: rejected 1, reversed 2, paid 3, else 4."""
    c = F.col(status) if isinstance(status, str) else status
    return (
        F.when(c == REJECTED, F.lit("1"))
        .when(c == REVERSED, F.lit("2"))
        .when(c == PAID, F.lit("3"))
        .otherwise(F.lit("4"))
    )


def final_rank(flag: Column | str = "encounter_final_claim_yn") -> Column:
    """Encounter-final claims before earlier ones: Y 1, N 2, anything else 3."""
    c = F.col(flag) if isinstance(flag, str) else flag
    return F.when(c == "Y", F.lit("1")).when(c == "N", F.lit("2")).otherwise(F.lit("3"))


def sequence_key(
    svc_dt: str = "svc_dt",
    status: str = "claim_typ",
    final_flag: str = "encounter_final_claim_yn",
    claim_id: str = "prim_claim_id",
) -> Column:
    """Sortable text key ``yyyy-mm-dd-<status rank><final rank>-<claim id>``.

    The earliest date wins; within a day rejected beats reversed beats paid,
    then encounter-final beats non-final, then the claim id compared as
    text.  ``concat`` is null when the date or the id is null, so such
    claims never win a minimum.
    """
    return F.concat(
        F.col(svc_dt).cast("date").cast("string"),
        F.lit("-"),
        status_rank(status),
        final_rank(final_flag),
        F.lit("-"),
        F.col(claim_id).cast("string"),
    )


def claim_id_from_key(seq: Column | str) -> Column:
    """The claim id carried at the end of a sequence key."""
    c = F.col(seq) if isinstance(seq, str) else seq
    return F.substring(c, 15, 40).cast("long")


def _low_priority(code: Column) -> Column:
    return code.isin(*LOW_PRIORITY_REJECT_CODES)


def resolve_reject_code(
    primary: str = "reject_cd",
    second: str = "rjct_rsn_2_cd",
    third: str = "rjct_rsn_3_cd",
) -> Column:
    """Primary reject code, unless it is low priority and a better one exists.

    A low-priority primary gives way to the second reason when that is
    present and not low priority, else to the third on the same test.  Any
    other primary, null included, is kept.
    """
    p, s, t = F.col(primary), F.col(second), F.col(third)

    def usable(c: Column) -> Column:
        return c.isNotNull() & ~_low_priority(c)

    return (
        F.when(_low_priority(p) & usable(s), s)
        .when(_low_priority(p) & usable(t), t)
        .otherwise(p)
    )


def brand_type(type_code: str = "mkted_prod_typ_cd") -> Column:
    """BRAND, GENERIC or BRANDED GENERIC from the exact type code, else null."""
    c = F.col(type_code)
    expr = None
    for code, label in BRAND_TYPES.items():
        expr = (F.when(c == code, F.lit(label)) if expr is None
                else expr.when(c == code, F.lit(label)))
    return expr


def month_start(col: Column | str) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.trunc(c.cast("date"), "month")


def week_start(col: Column | str) -> Column:
    """Monday of the week that holds the date."""
    c = F.col(col) if isinstance(col, str) else col
    return F.date_trunc("week", c.cast("timestamp_ntz")).cast("date")

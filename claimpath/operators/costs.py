"""How the patient's cost bears on abandoned prescriptions."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimpath.config import JourneyConfig


def pooled(blocks: pd.DataFrame) -> pd.DataFrame:
    """Neighbouring blocks ``cost, approved, abandoned`` merged until the abandoned share rises with cost.

    A merged block keeps its lowest cost.  Pooling parts of a table first and then
    their blocks gives the same as pooling the whole.
    """
    out: list[list] = []
    for cost, approved, abandoned in blocks.sort_values("cost")[["cost", "approved", "abandoned"]].values.tolist():
        out.append([cost, int(approved), int(abandoned)])
        while len(out) > 1 and out[-2][2] * out[-1][1] >= out[-1][2] * out[-2][1]:
            _, more_approved, more_abandoned = out.pop()
            out[-1][1] += more_approved
            out[-1][2] += more_abandoned
    return pd.DataFrame(out, columns=["cost", "approved", "abandoned"])


def abandonment_cost_curve(journey: DataFrame, cfg: JourneyConfig, max_days: int = 30) -> DataFrame:
    """Share of approved first prescriptions left at the pharmacy, by cost, as a curve that never falls.

    A journey is abandoned unless it is filled within ``max_days`` of its approval.
    ``fitted_rate`` is the isotonic regression of that on the cost.  Journeys are
    counted by cost first; ranges of cost are pooled side by side, then a product's
    remaining blocks together.
    """
    prod = cfg.product_col
    late = ~F.coalesce(F.col("days_appr_to_fill") <= max_days, F.lit(False))
    cells = journey.where("first_appr_prim_copay is not null and not isnan(first_appr_prim_copay)") \
        .groupBy(prod, (F.abs("first_appr_prim_copay") + F.lit(0.0)).alias("cost")) \
        .agg(F.count(F.lit(1)).alias("approved"), F.count(F.when(late, 1)).alias("abandoned"))
    kinds = {f.name: f.dataType.simpleString() for f in cells.schema}
    schema = f"`{prod}` {kinds[prod]}, cost double, approved long, abandoned long"

    def pool(key: tuple, part: pd.DataFrame) -> pd.DataFrame:
        blocks = pooled(part)
        blocks.insert(0, prod, key[0])
        return blocks

    ranges = cells.groupBy(prod, F.floor(F.log2(F.col("cost") + 1) * 4)).applyInPandas(pool, schema)
    blocks = ranges.groupBy(prod).applyInPandas(pool, schema) \
        .select(prod, "cost", (F.col("abandoned") / F.col("approved")).alias("rate"))
    so_far = Window.partitionBy(prod).orderBy("cost").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return cells.join(blocks, [prod, "cost"], "left").select(
        prod, "cost", "approved", "abandoned", F.last("rate", ignorenulls=True).over(so_far).alias("fitted_rate"))

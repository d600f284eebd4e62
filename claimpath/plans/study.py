"""The study definition: the glycemic basket and how journeys are built for it."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from claimpath.config import JourneyConfig

# Products of the study basket (drug class GLYCEMIC), exactly as spelled in
# the product dimension.
STUDY_BASKET = ("ALDORIN", "ALDORIN XR", "BRENTAVO", "CALMEXA", "DORVIZA", "METRALON")

# Drug class of the basket in the product dimension.
STUDY_CLASS = "GLYCEMIC"

# Load time (local, without zone, like load_ts) that separates the earlier
# claims load from the later one when two journey builds are compared.
RELOAD_CUTOFF = dt.datetime(2019, 7, 1)


def before_reload() -> Column:
    """Claims delivered before the reload cutoff, independent of the session time zone."""
    cutoff = F.lit(RELOAD_CUTOFF.isoformat(sep=" ")).cast("timestamp_ntz")
    return F.col("load_ts") < cutoff


def study_config(**changes) -> JourneyConfig:
    """Journey parameters of the study; keyword arguments override them."""
    return JourneyConfig(basket=STUDY_BASKET).with_(**changes)

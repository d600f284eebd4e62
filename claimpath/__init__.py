"""claimpath: new-to-brand patient journeys over pharmacy claims, on Spark.

The library turns a raw pharmacy-claims feed and its product, pharmacy,
data-grade and plan dimensions into one row per patient and product that
records the first attempted, first approved and first paid claim, the days
between them and whether each was also the patient's first in the drug
class.  Around that journey it offers quality reports, feed hygiene
(deduplication, latest versions, quarantine), therapy-coverage analytics,
streaming maintenance of the feed and a few learned scores.

Everything is expressed with DataFrame operations so that Catalyst plans
the work and it runs unchanged from a laptop to a large cluster.
"""

from claimpath.config import JourneyConfig

__all__ = ["JourneyConfig"]

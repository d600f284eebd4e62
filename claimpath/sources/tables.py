"""The input bundle of a journey build."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from claimpath.sources.schemas import require_columns

TABLE_NAMES = ("rx_claims", "ndc_products", "pharmacies", "data_grades", "payer_plans",
               "patient_activity")


@dataclass(frozen=True)
class ClaimSources:
    """Claims fact plus the dimensions it is joined to.

    ``payer_plans`` and ``patient_activity`` are optional; only the reports
    that need them read them.
    """

    claims: DataFrame
    products: DataFrame
    pharmacies: DataFrame
    data_grades: DataFrame
    payer_plans: DataFrame | None = None
    patient_activity: DataFrame | None = None

    def __post_init__(self):
        require_columns(self.claims, "rx_claims")
        require_columns(self.products, "ndc_products")
        require_columns(self.pharmacies, "pharmacies")
        require_columns(self.data_grades, "data_grades")
        if self.payer_plans is not None:
            require_columns(self.payer_plans, "payer_plans")
        if self.patient_activity is not None:
            require_columns(self.patient_activity, "patient_activity")

    def with_claims(self, claims: DataFrame) -> "ClaimSources":
        return ClaimSources(claims, self.products, self.pharmacies, self.data_grades,
                            self.payer_plans, self.patient_activity)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One Parquet table ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def named_sources(spark: SparkSession, names: dict[str, str]) -> ClaimSources:
    """All inputs of a build from catalog tables; ``names`` gives the name of each table of
    :data:`TABLE_NAMES`, of which the last two may be missing."""
    tables = {name: spark.table(names[name]) if name in names or name in TABLE_NAMES[:4] else None
              for name in TABLE_NAMES}
    return ClaimSources(
        claims=tables["rx_claims"], products=tables["ndc_products"], pharmacies=tables["pharmacies"],
        data_grades=tables["data_grades"], payer_plans=tables["payer_plans"],
        patient_activity=tables["patient_activity"])


def catalog_sources(spark: SparkSession, database: str) -> ClaimSources:
    """All inputs of a build from the tables of a catalog database; the optional ones if present."""
    names = {name: f"{database}.{name}" for name in TABLE_NAMES}
    return named_sources(spark, {name: table for name, table in names.items()
                                 if name in TABLE_NAMES[:4] or spark.catalog.tableExists(table)})


def load_sources(spark: SparkSession, data_dir: str) -> ClaimSources:
    """All inputs of a build from a folder of Parquet tables."""
    def read(name):
        return read_table(spark, data_dir, name)

    return ClaimSources(
        claims=read("rx_claims"),
        products=read("ndc_products"),
        pharmacies=read("pharmacies"),
        data_grades=read("data_grades"),
        payer_plans=read("payer_plans"),
        patient_activity=read("patient_activity"),
    )

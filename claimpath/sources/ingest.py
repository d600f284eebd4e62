"""Schema-checked ingest of claim files into a table laid out by load month."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimpath.functions.codes import month_start
from claimpath.sources.schemas import CLAIMS_SCHEMA, check_exact_schema


def read_claims_checked(spark: SparkSession, path: str) -> DataFrame:
    """Claim files read with the declared schema.

    The schema in the footer of every file is compared with the declaration
    first; a load with one file whose columns or types differ is rejected
    instead of being coerced.
    """
    def check(file: str) -> None:
        check_exact_schema(spark.read.parquet(file).schema, CLAIMS_SCHEMA, file)

    claims = spark.read.schema(CLAIMS_SCHEMA).parquet(path)
    with ThreadPoolExecutor(max_workers=16) as pool:
        list(pool.map(check, map(unquote, claims.inputFiles())))
    return claims


def ingest_by_load_month(spark: SparkSession, files: str, table_path: str) -> DataFrame:
    """Appends a load of claim files to a table partitioned by ``load_month``.

    Each load only adds files under the months it touches; earlier months
    are never rewritten.  Every row is kept, repeats included.  Returns the
    table read back.
    """
    rows = read_claims_checked(spark, files).withColumn(
        "load_month", month_start(F.to_date("load_ts")))
    # A month's file is written from sorted rows.  Ranges of load time keep what a task
    # sorts small, whatever the size and order of the files, and give a month few files.
    (rows.repartitionByRange("load_ts")
     .write.mode("append").option("maxRecordsPerFile", 5_000_000)
     .partitionBy("load_month").parquet(table_path))
    return read_ingested(spark, table_path)


def read_ingested(spark: SparkSession, table_path: str) -> DataFrame:
    """The ingested table with the declared columns and ``load_month`` as a date."""
    table = spark.read.option("basePath", table_path).parquet(table_path)
    return table.select(*CLAIMS_SCHEMA.fieldNames(),
                        F.col("load_month").cast("date").alias("load_month"))

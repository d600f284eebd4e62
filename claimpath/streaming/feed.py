"""Streaming maintenance of the claims feed.

The feed lands as Parquet files in a folder, one file (or a few) per load,
and is read as a stream in arrival order.  The checkpoint folder holds which
files are done and the job's table holds what it knows, so a stopped job restarts
where it left off without losing or double counting rows.  Sinks are idempotent: they write a folder per
batch id that a replayed batch overwrites.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from claimpath.config import PAID, REJECTED, STAGE_STATUSES, JourneyConfig
from claimpath.functions.codes import month_start, resolve_reject_code
from claimpath.functions.joins import sized
from claimpath.operators.basket import basket_products
from claimpath.operators.current import merge_claims
from claimpath.operators.feed import DELIVERY_KEY, load_lag_days
from claimpath.operators.tables import path_exists
from claimpath.sources.schemas import CLAIMS_SCHEMA

def discovery_schema(cfg: JourneyConfig) -> T.StructType:
    return T.StructType([
        T.StructField("patient_id", T.LongType()), T.StructField(cfg.product_col, T.StringType()),
        T.StructField("first_seen", T.TimestampNTZType()), T.StructField("batch_id", T.LongType())])


def claims_stream(spark: SparkSession, landing: str, max_files_per_trigger: int = 1) -> DataFrame:
    """The landing folder as a stream, oldest files first."""
    return (spark.readStream.schema(CLAIMS_SCHEMA)
            .option("maxFilesPerTrigger", max_files_per_trigger)
            .parquet(landing))


def run_until_caught_up(writer: DataStreamWriter) -> StreamingQuery:
    """Processes every file that has landed, in batches, then stops."""
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    return query


def _batch_folder(out_dir: str):
    """A ``foreachBatch`` sink writing each batch to ``<out_dir>/batch_id=<id>``.

    ``out_dir`` belongs to one job and its checkpoint; a batch replayed after
    a failure replaces only the folder its own earlier attempt wrote.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out_dir}/batch_id={batch_id}")
    return write


# Dedup --------------------------------------------------------------------------

def _append_new_deliveries(spark: SparkSession, table: str, columns: list[str]):
    """A ``foreachBatch`` sink that appends deliveries which ``table`` does not hold yet.

    Copies of a delivery share its load time, so only the batch's load months of
    the table are read, however old they are.  The batch and the keys stored before
    meet in one shuffle, and the order that finds the copies is also the order of the
    files.  A replayed batch replaces what its own earlier attempt wrote.
    """
    month = F.coalesce(F.date_format("load_ts", "yyyyMM").cast("int"), F.lit(0))

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(*columns, month.alias("load_month"), F.lit(False).alias("_stored"))
        if path_exists(spark, table):
            months = [r[0] for r in rows.select("load_month").distinct().collect()]
            stored = (spark.read.schema(_stored(columns)).parquet(table)
                      .where(F.col("load_month").isin(months) & (F.col("batch_id") != batch_id))
                      .select(*DELIVERY_KEY, "load_month", F.lit(True).alias("_stored")))
            rows = rows.unionByName(stored, allowMissingColumns=True)
        _not_stored(rows).select(*columns, "load_month").write.mode("overwrite").partitionBy("load_month") \
            .parquet(f"{table}/batch_id={batch_id}")

    return write


def _not_stored(rows: DataFrame) -> DataFrame:
    """One row for each delivery of which no copy is marked ``_stored``."""
    key = ["load_month", *DELIVERY_KEY]
    return (rows.repartition(*DELIVERY_KEY).groupBy(*key)
            .agg(F.max("_stored").alias("_stored"), *[F.first(c).alias(c) for c in rows.columns
                                                      if c not in (*key, "_stored")])
            .where(~F.col("_stored")))


def _stored(columns: list[str]) -> T.StructType:
    return T.StructType([CLAIMS_SCHEMA[c] for c in columns] + [
        T.StructField("batch_id", T.LongType()), T.StructField("load_month", T.IntegerType())])


def dedup_writer(spark: SparkSession, landing: str, table: str, checkpoint: str,
                 max_files_per_trigger: int = 1) -> DataStreamWriter:
    """Appends each distinct delivery once to the Parquet table ``table``, however late it lands."""
    return (claims_stream(spark, landing, max_files_per_trigger).writeStream
            .foreachBatch(_append_new_deliveries(spark, table, CLAIMS_SCHEMA.names))
            .option("checkpointLocation", checkpoint))


def read_dedup(spark: SparkSession, table: str) -> DataFrame:
    return spark.read.schema(_stored(CLAIMS_SCHEMA.names)).parquet(table).select(*CLAIMS_SCHEMA.names)


# Current state --------------------------------------------------------------------

def current_state_writer(spark: SparkSession, landing: str, table: str, checkpoint: str,
                         max_files_per_trigger: int = 1) -> DataStreamWriter:
    """Merges each batch into the table of current claims; read it with ``current_claims``."""
    return (claims_stream(spark, landing, max_files_per_trigger).writeStream
            .foreachBatch(lambda batch, batch_id: merge_claims(spark, batch, table, batch_id))
            .option("checkpointLocation", checkpoint))


# Late claims ------------------------------------------------------------------------

LATE_COLUMNS = [*DELIVERY_KEY, "svc_dt"]


def late_claims_writer(spark: SparkSession, landing: str, table: str, checkpoint: str,
                       max_files_per_trigger: int = 1) -> DataStreamWriter:
    """Keeps the key and service date of each distinct delivery for ``late_claims``."""
    return (claims_stream(spark, landing, max_files_per_trigger).writeStream
            .foreachBatch(_append_new_deliveries(spark, table, LATE_COLUMNS))
            .option("checkpointLocation", checkpoint))


def late_claims(spark: SparkSession, table: str, late_after_days: int = 30) -> DataFrame:
    """Per service month: distinct deliveries so far and those loaded late."""
    return (spark.read.schema(_stored(LATE_COLUMNS)).parquet(table).where(F.col("svc_dt").isNotNull())
            .groupBy(month_start("svc_dt").alias("svc_month"))
            .agg(F.count(F.lit(1)).alias("claim_rows"),
                 F.count(F.when(load_lag_days() > late_after_days, 1)).alias("late_rows")))


# New-to-brand fills by discovery day ----------------------------------------------

def first_fill_discovery_writer(spark: SparkSession, landing: str, products: DataFrame,
                                cfg: JourneyConfig, out_dir: str, checkpoint: str,
                                max_files_per_trigger: int = 1) -> DataStreamWriter:
    """Earliest load time of an eligible paid claim per patient and product.

    Each batch stores one row per patient and product in it; ``daily_first_fills``
    takes the earliest over all batches.
    """
    prods = sized(basket_products(products, cfg, "basket"), cfg.max_broadcast_rows)
    stream = claims_stream(spark, landing, max_files_per_trigger)
    final_ok = (F.col("encounter_final_claim_yn") == "Y" if cfg.final_only
                else F.col("encounter_final_claim_yn").isNotNull())
    eligible = (stream.where((F.col("claim_typ") == PAID) & final_ok
                             & F.col("patient_id").isNotNull() & F.col("svc_dt").isNotNull()
                             & F.col("prim_claim_id").isNotNull())
                .join(prods, F.col("ndc_cd") == prods["ndc"]))
    write = _batch_folder(out_dir)

    def groups(batch: DataFrame, batch_id: int) -> None:
        write(batch.groupBy("patient_id", cfg.product_col).agg(F.min("load_ts").alias("first_seen")), batch_id)

    return eligible.writeStream.foreachBatch(groups).option("checkpointLocation", checkpoint)


def daily_first_fills(spark: SparkSession, out_dir: str, cfg: JourneyConfig) -> DataFrame:
    """New-to-brand fills per product and the day they were first discovered."""
    log = spark.read.schema(discovery_schema(cfg)).parquet(out_dir)
    groups = log.groupBy("patient_id", cfg.product_col).agg(F.min("first_seen").alias("first_seen"))
    return (groups.groupBy(cfg.product_col, F.to_date("first_seen").alias("discovery_date"))
            .agg(F.count(F.lit(1)).alias("new_fills")))


# Stalled starts ---------------------------------------------------------------------

def _pairs_schema(cfg: JourneyConfig) -> T.StructType:
    """A patient and product with the first rejection, first fill and newest load time of a batch."""
    rejection = T.StructType([
        T.StructField("load_ts", T.TimestampNTZType()), T.StructField("no_id", T.BooleanType()),
        T.StructField("prim_claim_id", T.LongType()), T.StructField("provider_id", T.LongType()),
        T.StructField("rej_code", T.StringType())])
    return T.StructType([
        T.StructField("patient_id", T.LongType()), T.StructField(cfg.product_col, T.StringType()),
        T.StructField("rejection", rejection), T.StructField("filled_ts", T.TimestampNTZType()),
        T.StructField("newest_ts", T.TimestampNTZType()), T.StructField("batch_id", T.LongType())])


def _alerts_schema(cfg: JourneyConfig) -> T.StructType:
    return T.StructType([
        T.StructField("patient_id", T.LongType()), T.StructField(cfg.product_col, T.StringType()),
        T.StructField("provider_id", T.LongType()), T.StructField("rej_code", T.StringType()),
        T.StructField("rejected_ts", T.TimestampNTZType()), T.StructField("alert_ts", T.TimestampNTZType())])


def _raise_due_alerts(spark: SparkSession, table: str, cfg: JourneyConfig, wait_hours: int):
    """A ``foreachBatch`` sink that raises alerts as the clock passes them.

    ``table/pairs`` holds, per batch, one row for each patient and product with claims in
    it.  A batch adds its own and raises the alerts that came due since the batch before.
    The row without patient carries the clock.
    """
    key = ["patient_id", cfg.product_col]
    wait = F.expr(f"interval {int(wait_hours)} hours")

    def write(batch: DataFrame, batch_id: int) -> None:
        _pairs(batch, cfg).write.mode("overwrite").parquet(f"{table}/pairs/batch_id={batch_id}")
        pairs = spark.read.schema(_pairs_schema(cfg)).parquet(f"{table}/pairs").where(F.col("batch_id") <= batch_id)
        newest = F.col("newest_ts")
        before, clock = pairs.agg(F.max(F.when(F.col("batch_id") < batch_id, newest)).cast("string"),
                                  F.max(newest).cast("string")).first()
        due = F.col("rejection.load_ts") < F.lit(clock).cast("timestamp_ntz") - wait
        if before is not None:
            # Earlier batches have decided on everything that was due before.
            due &= F.col("rejection.load_ts") >= F.lit(before).cast("timestamp_ntz") - wait
        # Only pairs with a rejection of that time can get an alert; what came before it decides.
        waiting = pairs.where(due & F.col("patient_id").isNotNull()).select(*key).distinct()
        (pairs.join(waiting, key, "left_semi").groupBy(*key)
         .agg(*[F.min(c).alias(c) for c in ("rejection", "filled_ts")])
         .where(due).withColumn("alert_ts", F.col("rejection.load_ts") + wait)
         .where("filled_ts is null or filled_ts > alert_ts")
         .select(*key, "rejection.provider_id", "rejection.rej_code",
                 F.col("rejection.load_ts").alias("rejected_ts"), "alert_ts")
         .write.mode("overwrite").parquet(f"{table}/alerts/batch_id={batch_id}"))

    return write


def _pairs(claims: DataFrame, cfg: JourneyConfig) -> DataFrame:
    """First rejection and fill per patient and product; all other claims share a row without patient."""
    flag = F.col("encounter_final_claim_yn")
    counts = F.coalesce(F.col("claim_typ").isin(*STAGE_STATUSES["rx"]) & F.col("patient_id").isNotNull()
                        & F.col(cfg.product_col).isNotNull()
                        & (flag == "Y" if cfg.final_only else flag.isNotNull()), F.lit(False))
    rejection = F.struct("load_ts", F.col("prim_claim_id").isNull().alias("no_id"), "prim_claim_id",
                         "provider_id", resolve_reject_code().alias("rej_code"))
    return (claims.withColumn("counts", counts)
            .groupBy(*[F.when(F.col("counts"), F.col(c)).alias(c) for c in ("patient_id", cfg.product_col)])
            .agg(F.min(F.when(F.col("counts") & (F.col("claim_typ") == REJECTED), rejection)).alias("rejection"),
                 F.min(F.when(F.col("counts") & (F.col("claim_typ") == PAID), F.col("load_ts"))).alias("filled_ts"),
                 F.max("load_ts").alias("newest_ts")))


def stalled_starts_writer(spark: SparkSession, landing: str, products: DataFrame, cfg: JourneyConfig,
                          table: str, checkpoint: str, wait_hours: int = 14 * 24,
                          max_files_per_trigger: int = 1) -> DataStreamWriter:
    """Alerts on patients whose product was rejected and not paid within ``wait_hours``.

    The clock is the newest load time of any claim, so an alert is raised as soon as any
    claim shows that its time has passed.  Files must land in the order of their load
    times.  A patient and product get at most one alert, for their first rejection; a
    paid claim from before the alert's time, even one before the rejection, prevents it.
    Read the alerts with ``stalled_starts``.

    Each batch stores one row per patient and product in it.  Claims outside the basket
    share one row without patient, which only moves the clock.
    """
    prods = sized(basket_products(products, cfg, "basket").select("ndc", cfg.product_col).distinct(),
                  cfg.max_broadcast_rows)
    stream = claims_stream(spark, landing, max_files_per_trigger).where("load_ts is not null")
    return (stream.join(prods, F.col("ndc_cd") == prods["ndc"], "left").writeStream
            .foreachBatch(_raise_due_alerts(spark, table, cfg, wait_hours))
            .option("checkpointLocation", checkpoint))


def stalled_starts(spark: SparkSession, table: str, cfg: JourneyConfig) -> DataFrame:
    """The alerts raised so far."""
    schema = _alerts_schema(cfg)
    return spark.read.schema(schema).parquet(f"{table}/alerts").select(*schema.names)

"""The streaming jobs.

Each runs its stream with ``trigger(availableNow=True)``: everything that has
arrived is processed in micro-batches, then the query stops; running it again
with the same checkpoint and target picks up only new files. The returned
DataFrame reads the result table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.functions.money import exact_total, fits_money
from marketlens.functions.text import norm_enum
from marketlens.plans.common import current_posts
from marketlens.session import cut_lineage, fresh_dir
from marketlens.sinks.storage import read_partitioned
from marketlens.sources.tables import read_table
from marketlens.streaming.common import run_to_end, stream_table, upsert_batch

SELLER_REVENUE_SCHEMA = T.StructType([
    T.StructField("yr", T.IntegerType()), T.StructField("mes", T.IntegerType()),
    T.StructField("seller_id", T.LongType()), T.StructField("n_sales", T.LongType()),
    T.StructField("total_sales", T.DecimalType(38, 2))])

HISTORY_MERGE_SCHEMA = T.StructType([
    T.StructField("post_id", T.LongType()), T.StructField("snapshot_date", T.DateType()),
    T.StructField("post_price", T.DecimalType(10, 2)), T.StructField("post_status", T.StringType()),
    T.StructField("recorded_at", T.TimestampType()), T.StructField("n_records", T.LongType())])

PAYMENT_STATE_SCHEMA = T.StructType([
    T.StructField("sale_id", T.LongType()), T.StructField("n_transactions", T.LongType()),
    T.StructField("paid", T.DecimalType(38, 2)), T.StructField("last_status", T.StringType()),
    T.StructField("last_at", T.TimestampType()), T.StructField("bucket", T.IntegerType())])

# Hash buckets of the payment state table: a micro-batch rewrites only the
# buckets its sales fall in.
PAYMENT_BUCKETS = 64


def _start(df: DataFrame, sink, checkpoint: str):
    return (df.writeStream.outputMode("update").foreachBatch(sink)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def stream_seller_revenue(spark: SparkSession, root: str, target: str | None = None,
                          checkpoint: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Completed revenue per seller and month, kept current while sales arrive
    as a stream. A sale_id seen before is ignored; late sales still count."""
    target = target or fresh_dir(spark, "seller-revenue")
    checkpoint = checkpoint or f"{target}_checkpoint"
    # posts is read whole once; the current listings are checkpointed so that
    # no micro-batch recomputes them from the version feed
    listings = cut_lineage(current_posts(read_table(spark, root, "posts"), ["seller_id"]))
    revenue = exact_total("quantity", "unit_price")
    sales = (stream_table(spark, root, "purchases", max_files_per_trigger)
             .where((norm_enum("sale_status") == "completed") & F.col("sale_date").isNotNull()
                    & (F.col("quantity") > 0) & (F.col("unit_price") > 0) & fits_money(revenue))
             .select("sale_id", "post_id", "sale_date", revenue.alias("revenue"))
             .dropDuplicates(["sale_id"]))
    totals = (sales.join(listings, "post_id")
              .groupBy(F.year("sale_date").cast("int").alias("yr"), F.month("sale_date").cast("int").alias("mes"),
                       "seller_id")
              .agg(F.count(F.lit(1)).alias("n_sales"), F.sum("revenue").cast("decimal(38,2)").alias("total_sales")))

    def sink(batch: DataFrame, batch_id: int) -> None:
        upsert_batch(batch, target, ["yr", "mes", "seller_id"], ["yr", "mes"], SELLER_REVENUE_SCHEMA)

    run_to_end(_start(totals, sink, checkpoint))
    return read_partitioned(spark, target, SELLER_REVENUE_SCHEMA)


def stream_history_merge(spark: SparkSession, root: str, target: str | None = None,
                         checkpoint: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """One row per listing and day, the latest recorded winning, kept current
    while snapshot rows arrive as a stream in any order."""
    target = target or fresh_dir(spark, "history-merge")
    checkpoint = checkpoint or f"{target}_checkpoint"
    rows = (stream_table(spark, root, "item_history", max_files_per_trigger)
            .dropDuplicates(["post_id", "snapshot_date", "recorded_at"]))
    latest = rows.groupBy("post_id", "snapshot_date").agg(
        F.max_by(F.struct("post_price", "post_status", "recorded_at"), "recorded_at").alias("_v"),
        F.count(F.lit(1)).alias("n_records"))
    flat = latest.select("post_id", "snapshot_date", "_v.post_price", "_v.post_status", "_v.recorded_at",
                         "n_records")

    def sink(batch: DataFrame, batch_id: int) -> None:
        upsert_batch(batch, target, ["post_id", "snapshot_date"], ["snapshot_date"], HISTORY_MERGE_SCHEMA)

    run_to_end(_start(flat, sink, checkpoint))
    return read_partitioned(spark, target, HISTORY_MERGE_SCHEMA)


def stream_payment_state(spark: SparkSession, root: str, target: str | None = None,
                         checkpoint: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Each sale's payment state (count, amount paid, latest status and time),
    kept current while transactions arrive out of order and repeated."""
    target = target or fresh_dir(spark, "payment-state")
    checkpoint = checkpoint or f"{target}_checkpoint"
    payments = (stream_table(spark, root, "payments", max_files_per_trigger)
                .dropDuplicates(["transaction_id"]))
    status = norm_enum("transaction_status")
    order = F.struct(F.col("transaction_date").isNotNull(), "transaction_date", "transaction_id")
    state = payments.groupBy("sale_id").agg(
        F.count(F.lit(1)).alias("n_transactions"),
        F.sum(F.when(status == "completed", F.col("transaction_amount"))).alias("_paid"),
        F.max_by(F.struct(status.alias("s"), F.col("transaction_date").alias("d")), order).alias("_last"))
    flat = state.select(
        "sale_id", "n_transactions",
        F.coalesce(F.col("_paid"), F.lit(0)).cast("decimal(38,2)").alias("paid"),
        F.col("_last.s").alias("last_status"), F.col("_last.d").alias("last_at"),
        F.pmod(F.xxhash64("sale_id"), F.lit(PAYMENT_BUCKETS)).cast("int").alias("bucket"))

    def sink(batch: DataFrame, batch_id: int) -> None:
        upsert_batch(batch, target, ["sale_id"], ["bucket"], PAYMENT_STATE_SCHEMA)

    run_to_end(_start(flat, sink, checkpoint))
    return read_partitioned(spark, target, PAYMENT_STATE_SCHEMA).drop("bucket")


PAYMENT_STATE_SQL = """
WITH p AS (SELECT DISTINCT transaction_id, sale_id, transaction_amount, transaction_status, transaction_date FROM payments)
SELECT sale_id, count(*) AS n_transactions,
  CAST(coalesce(sum(transaction_amount) FILTER (WHERE lower(trim(transaction_status)) = 'completed'), 0) AS DECIMAL(38,2)) AS paid,
  lower(trim(arg_max(transaction_status, (transaction_date IS NOT NULL, coalesce(transaction_date, TIMESTAMPTZ '1970-01-01'), transaction_id)))) AS last_status,
  arg_max(transaction_date, (transaction_date IS NOT NULL, coalesce(transaction_date, TIMESTAMPTZ '1970-01-01'), transaction_id)) AS last_at
FROM p GROUP BY sale_id
"""

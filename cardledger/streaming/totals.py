"""Running totals kept current while rows arrive as a stream.

Both jobs use Structured Streaming's own stateful aggregation: the running
counts and sums live in the state store under the checkpoint, so a restart
resumes from the last committed micro-batch and no row is lost or counted
twice. There is no watermark: a late row still updates its own group, and
state stays small because the groups (categories, calendar months) are few.

After each micro-batch the complete result is published as a new snapshot
version, so readers always see the totals of a whole number of batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql import types as T

from cardledger import schemas
from cardledger.functions import calendar, money
from cardledger.functions.joins import checked_broadcast
from cardledger.sources import snapshots


def table_stream(spark: SparkSession, source: str, schema: T.StructType,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of Parquet files under ``source`` (a folder or a path pattern)."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source)


def _publisher(root: str, shape):
    def publish(batch: DataFrame, epoch: int) -> None:
        path = f"{root}/data/epoch={epoch}"
        shape(batch).write.mode("overwrite").parquet(path)
        snapshots.publish(batch.sparkSession, root, 1, {0: path})
    return publish


CATEGORY_TOTALS = T.StructType([
    T.StructField("category_no", T.LongType()), T.StructField("category_desc", T.StringType()),
    T.StructField("charge_count", T.LongType()), T.StructField("total_charges", T.DecimalType(29, 4)),
    T.StructField("avg_charge_amt", T.DecimalType(23, 8)),
])


def start_category_totals(spark: SparkSession, charge_source: str, category: DataFrame,
                          publish_root: str, checkpoint: str,
                          max_files_per_trigger: int | None = None,
                          available_now: bool = True) -> StreamingQuery:
    """Keep per-category charge counts, totals and means current; publish after each batch.

    Unknown and NULL categories are dropped before aggregation; categories
    without charges are published with zeros.
    """
    charges = table_stream(spark, charge_source, schemas.CHARGE, max_files_per_trigger)
    # Only known categories are kept, so the state holds at most one row per category.
    known = checked_broadcast(category.select("category_no"))
    running = (charges.join(known, "category_no", "left_semi")
               .groupBy("category_no")
               .agg(F.count(F.lit(1)).alias("charge_count"),
                    F.sum("charge_amt").alias("total_charges"),
                    money.mean("charge_amt").alias("avg_charge_amt")))
    names = category.select("category_no", "category_desc")

    def shape(batch: DataFrame) -> DataFrame:
        return (names.join(batch, "category_no", "left").select(
            "category_no", "category_desc",
            F.coalesce("charge_count", F.lit(0)).cast("bigint").alias("charge_count"),
            F.coalesce("total_charges", F.lit(0)).cast(money.SUM_TYPE).alias("total_charges"),
            F.coalesce("avg_charge_amt", F.lit(0)).cast(money.MEAN_TYPE).alias("avg_charge_amt")))

    writer = (running.writeStream.outputMode("complete")
              .foreachBatch(_publisher(publish_root, shape))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


MONTHLY_PAYMENTS = T.StructType([
    T.StructField("month", T.StringType()), T.StructField("payment_count", T.LongType()),
    T.StructField("total_payments", T.DecimalType(29, 4)),
])


def start_monthly_payment_totals(spark: SparkSession, payment_source: str, publish_root: str,
                                 checkpoint: str, max_files_per_trigger: int | None = None,
                                 available_now: bool = True) -> StreamingQuery:
    """Keep payment counts and totals per calendar month current, late payments included."""
    payments = table_stream(spark, payment_source, schemas.PAYMENT, max_files_per_trigger)
    running = (payments.where(F.col("payment_dt").isNotNull())
               .groupBy(calendar.month_label("payment_dt").alias("month"))
               .agg(F.count(F.lit(1)).alias("payment_count"),
                    F.sum("payment_amt").alias("total_payments")))

    def shape(batch: DataFrame) -> DataFrame:
        return batch.select("month", F.col("payment_count").cast("bigint"),
                            F.col("total_payments").cast(money.SUM_TYPE))

    writer = (running.writeStream.outputMode("complete")
              .foreachBatch(_publisher(publish_root, shape))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def published_totals(spark: SparkSession, publish_root: str, schema: T.StructType) -> DataFrame:
    """The totals as of the last completed micro-batch."""
    return snapshots.read_published(spark, publish_root, schema)

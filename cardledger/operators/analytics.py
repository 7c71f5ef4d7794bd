"""Distribution, activity and seasonality analytics over the ledger."""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardledger.functions import calendar
from cardledger.sources.tables import Ledger

# Rank accuracy of the quantile sketch: the returned value's rank is within
# n / QUANTILE_ACCURACY of the exact rank.
QUANTILE_ACCURACY = 10_000

# Months are counted from January 2021, the first month of the ledger's history.
TREND_ORIGIN = (2021, 1)


def charge_amount_quantiles_by_category(ledger: Ledger) -> DataFrame:
    """Approximate median, 90th and 99th percentile charge per known category.

    ``percentile_approx`` keeps a mergeable quantile summary per group, built
    map-side, so a category with most of the charges costs one small summary
    per task. Every returned value is one of the group's amounts.
    """
    known = ledger.dim("card_category").select("category_no")
    q = F.percentile_approx("charge_amt", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (ledger.charge.where(F.col("charge_amt").isNotNull())
            .join(known, "category_no", "left_semi")
            .groupBy("category_no")
            .agg(F.count(F.lit(1)).alias("charge_count"), q.alias("_q"))
            .select("category_no", "charge_count",
                    F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99")))


def monthly_active_members(ledger: Ledger) -> DataFrame:
    """Distinct charging members per member region and calendar month.

    Charges are first reduced to distinct (member, month) pairs, which
    map-side aggregation does inside each task, so a very active member
    contributes at most one row per month to the shuffle. Only those pairs
    meet the member table for the region lookup; the count per group is then
    exact, at the cost a sketch would need for the same lookup.
    """
    pairs = (ledger.charge.where(F.col("member_no").isNotNull() & F.col("charge_dt").isNotNull())
             .select("member_no", calendar.month_label("charge_dt").alias("month"))
             .distinct())
    regions = ledger.member.select("member_no", "region_no")
    return (pairs.join(regions, "member_no", "left")
            .groupBy("region_no", "month")
            .agg(F.count(F.lit(1)).alias("active_members")))


def payment_seasonality_model(ledger: Ledger) -> DataFrame:
    """Least-squares fit of monthly payment totals to a trend plus month-of-year effects.

    One point per calendar month with payments; the design has an intercept,
    a linear trend in months since January 2021, and indicators for February
    to December (January is the base). Indicators of months of the year with
    no points are left out of the fit and reported as NULL. ``r2`` is the
    fit's coefficient of determination.
    """
    spark = ledger.spark
    origin = TREND_ORIGIN[0] * 12 + TREND_ORIGIN[1] - 1
    points = (ledger.payment.where(F.col("payment_dt").isNotNull() & F.col("payment_amt").isNotNull())
              .groupBy(F.year("payment_dt").alias("_y"), F.month("payment_dt").alias("moy"))
              .agg(F.sum("payment_amt").cast("double").alias("y"))
              .withColumn("trend", (F.col("_y") * 12 + F.col("moy") - 1 - origin).cast("double")))
    # The months of the year present: at most twelve values.
    present = sorted(int(r[0]) for r in points.select("moy").distinct().collect())
    effects = [m for m in present if m != 1]
    for m in effects:
        points = points.withColumn(f"m{m:02d}", (F.col("moy") == m).cast("double"))
    terms = ["intercept", "trend"] + [f"m{m:02d}" for m in range(2, 13)]
    out_schema = T.StructType([T.StructField("term", T.StringType()),
                               T.StructField("coefficient", T.DoubleType()),
                               T.StructField("r2", T.DoubleType())])
    if not present:
        return spark.createDataFrame([(t, None, None) for t in terms], out_schema)
    features = ["trend"] + [f"m{m:02d}" for m in effects]
    assembled = VectorAssembler(inputCols=features, outputCol="features").transform(points)
    model = LinearRegression(featuresCol="features", labelCol="y", fitIntercept=True, regParam=0.0,
                             standardization=False, solver="normal").fit(assembled)
    fitted = dict(zip(features, (float(c) for c in model.coefficients)))
    fitted["intercept"] = float(model.intercept)
    r2 = float(model.summary.r2)
    return spark.createDataFrame([(t, fitted.get(t), r2) for t in terms], out_schema)

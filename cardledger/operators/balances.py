"""Daily balances of members, condensed to one row per member and month."""

from __future__ import annotations

import math
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardledger.functions import calendar, money
from cardledger.sources.tables import Ledger

# Several steps hold or sort a task's rows at the same time, so a task gets few of them.
ROWS_PER_TASK = 250_000
_SUM = "decimal(38,4)"


def average_daily_balance(ledger: Ledger, last_month: str, rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """Mean, highest and closing daily balance per member and month, from the first dated activity to ``last_month``.

    A balance is charges minus payments up to the end of a day. Days are never listed one by one: an amount counts in a
    month's sum once for each day from its own to the month's end, and months without activity repeat the last closing
    balance. A member has at most one row per day once its activity is summed, however busy it is. There is a task for
    every ``rows_per_task`` charges and payments, so that a larger ledger takes more tasks, not more memory in each.
    """
    tasks = max(ledger.spark.sparkContext.defaultParallelism,
                math.ceil((ledger.charge.count() + ledger.payment.count()) / rows_per_task))
    _, end = calendar.month_range(date.fromisoformat(f"{last_month}-01"))
    last = end.year * 12 + end.month - 2

    def daily(rows: DataFrame, dt: str, amount: Column) -> DataFrame:
        return (rows.where(F.col("member_no").isNotNull() & (F.col(dt) < calendar.ts_literal(end)))
                .select("member_no", F.to_date(dt).alias("day"), F.coalesce(amount, F.lit(0)).cast(money.SUM_TYPE).alias("amt")))

    day, amt = F.col("day"), F.col("amt")
    month = F.year(day) * 12 + F.month(day) - 1
    so_far = Window.partitionBy("member_no", "month").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    active = (daily(ledger.charge, "charge_dt", F.col("charge_amt"))
              .unionByName(daily(ledger.payment, "payment_dt", -F.col("payment_amt")))
              .repartition(tasks, "member_no", "day")
              .groupBy("member_no", "day").agg(F.sum("amt").cast(money.SUM_TYPE).alias("amt"))
              .repartition(tasks, "member_no")
              .join(ledger.member.select("member_no"), "member_no", "left_semi")
              .withColumn("month", month).withColumn("moved", F.sum("amt").over(so_far))
              .groupBy("member_no", "month")
              .agg(F.sum("amt").cast(_SUM).alias("change"), F.max("moved").cast(_SUM).alias("peak"),
                   F.min(F.day(day)).alias("first_day"), F.first(F.day(F.last_day(day))).alias("days"),
                   F.sum((amt * (F.datediff(F.last_day(day), day) + 1)).cast(_SUM)).alias("weighted")))

    by_month = Window.partitionBy("member_no").orderBy("month")
    closing = F.sum("change").over(by_month.rowsBetween(Window.unboundedPreceding, 0)).cast(_SUM)
    months = (active.withColumn("closing", closing).withColumn("opening", (F.col("closing") - F.col("change")).cast(_SUM))
              .withColumn("until", F.coalesce(F.lead("month").over(by_month) - 1, F.lit(last)))
              .withColumn("listed", F.explode(F.sequence("month", "until"))))
    quiet, opening = F.col("listed") > F.col("month"), F.col("opening")
    highest = opening + F.col("peak")
    mean = (opening * F.col("days") + F.col("weighted")).cast("double") / F.col("days")
    return months.select(
        "member_no", F.format_string("%04d-%02d", F.floor(F.col("listed") / 12), F.col("listed") % 12 + 1).alias("month"),
        F.when(quiet, F.col("closing").cast("double")).otherwise(mean).alias("avg_daily_balance"),
        F.when(quiet, F.col("closing")).when(F.col("first_day") > 1, F.greatest(opening, highest)).otherwise(highest)
        .cast(_SUM).alias("highest_balance"),
        F.col("closing").alias("closing_balance"))

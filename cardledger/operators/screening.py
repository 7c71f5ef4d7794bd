"""Screening of charges against what their members spent shortly before."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardledger.functions import money
from cardledger.sources.tables import Ledger

# A member's charges are spread over tasks by blocks of this many days.
BLOCK_DAYS = 30
_DAY = 24 * 60 * 60 * 1_000_000


def _micros(ts: Column) -> Column:
    """A zoneless timestamp as microseconds since 1970, whatever the session's time zone."""
    seconds = F.hour(ts) * 3600 + F.minute(ts) * 60 + F.extract(F.lit("SECOND"), ts)
    return F.unix_date(F.to_date(ts)) * F.lit(_DAY) + (seconds * 1_000_000).cast("bigint")


def unusual_charges(ledger: Ledger, days: int, least: int, factor: int) -> DataFrame:
    """Charges of more than ``factor`` times the mean of the member's charges in the ``days`` before.

    Only positive charges count, and there must be ``least`` of them; those at the very same time are no history. A
    charge enters its member's history when it is made and leaves it ``days`` later, so the history of any moment is the
    running total of what entered and left before. The running total is taken within blocks of time, each starting from
    what the member's earlier blocks add up to. A very busy member is thus spread over as many tasks as it has blocks,
    and a charge is moved twice however long the history is.
    """
    known = F.col("member_no").isNotNull() & F.col("charge_dt").isNotNull() & (F.col("charge_amt") > 0)
    charge = F.struct("charge_no", "provider_no", "charge_dt", "charge_amt")
    entering = ledger.charge.where(known).select(
        "member_no", _micros(F.col("charge_dt")).alias("at"), F.lit(1).alias("n"), F.col("charge_amt").cast(money.SUM_TYPE).alias("amt"),
        charge.alias("charge"))
    leaving = entering.select("member_no", (F.col("at") + days * _DAY).alias("at"), (-F.col("n")).alias("n"),
                              (-F.col("amt")).alias("amt"), F.lit(None).cast(entering.schema["charge"].dataType).alias("charge"))
    changes = entering.unionByName(leaving).withColumn("block", F.floor(F.col("at") / (BLOCK_DAYS * _DAY)))

    # One row per member and block; what a block starts with counts as a change just before it.
    earlier = Window.partitionBy("member_no").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    carried = (changes.groupBy("member_no", "block").agg(F.sum("n").alias("n"), F.sum("amt").alias("amt"))
               .select("member_no", "block", (F.col("block") * BLOCK_DAYS * _DAY - 1).alias("at"),
                       F.sum("n").over(earlier).alias("n"), F.sum("amt").over(earlier).cast(money.SUM_TYPE).alias("amt"),
                       F.lit(None).cast(entering.schema["charge"].dataType).alias("charge")).where("n <> 0"))
    before = Window.partitionBy("member_no", "block").orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    count, total = F.col("history_count"), F.col("history_sum")
    judged = (changes.unionByName(carried)
              .select("member_no", "charge", F.sum("n").over(before).alias("history_count"),
                      F.sum("amt").over(before).cast(money.SUM_TYPE).alias("history_sum"))
              .where(F.col("charge").isNotNull() & (count >= least)))
    return (judged.where(F.col("charge.charge_amt") * count.cast("decimal(12,0)") > total * factor)
            .select("charge.charge_no", "member_no", "charge.provider_no", "charge.charge_dt", "charge.charge_amt",
                    count.cast("bigint").alias("history_count"),
                    F.round(total / count.cast("decimal(10,0)"), 8).cast(money.MEAN_TYPE).alias("history_avg")))

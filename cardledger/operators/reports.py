"""Member, provider, category, region and calendar reports.

Every report aggregates each fact table before joining it to anything, so a
member or provider holding a large share of the rows is collapsed by
map-side partial aggregation and later joins are one row per key. Lookups
into the fixed-size dimensions are broadcast after a size check. Windows
run over already aggregated rows: one partition per member holds at most one
row per calendar month, and calendar-wide windows hold one row per month.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardledger.functions import calendar, money
from cardledger.operators.activity import member_totals
from cardledger.sources.tables import Ledger



def member_financial_summary(ledger: Ledger) -> DataFrame:
    """Lifetime charges, payments, outstanding balance and latest activity per member."""
    t = member_totals(ledger.member, ledger.charge, ledger.payment)
    charges = F.coalesce("charge_sum", money.zero())
    payments = F.coalesce("payment_sum", money.zero())
    return t.select(
        "member_no",
        charges.cast(money.SUM_TYPE).alias("total_charges"),
        payments.cast(money.SUM_TYPE).alias("total_payments"),
        (charges - payments).cast("decimal(30,4)").alias("outstanding_balance"),
        "last_charge_dt", "last_payment_dt")


def top_outstanding_members(ledger: Ledger, k: int = 100) -> DataFrame:
    """The ``k`` members with the highest outstanding balance, ties by member number.

    ``orderBy(...).limit(k)`` runs as a per-partition top-k followed by a
    merge of ``k`` rows per partition; the rank window sees only ``k`` rows.
    """
    order = [F.col("outstanding_balance").desc(), F.col("member_no").asc()]
    top = member_financial_summary(ledger).orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def member_balance_trend(ledger: Ledger) -> DataFrame:
    """Charges, payments and running balance per member and active month."""
    charges = (ledger.charge.where(F.col("member_no").isNotNull() & F.col("charge_dt").isNotNull())
               .groupBy("member_no", calendar.month_label("charge_dt").alias("month"))
               .agg(F.sum("charge_amt").alias("charges"), F.lit(None).cast(money.SUM_TYPE).alias("payments")))
    payments = (ledger.payment.where(F.col("member_no").isNotNull() & F.col("payment_dt").isNotNull())
                .groupBy("member_no", calendar.month_label("payment_dt").alias("month"))
                .agg(F.lit(None).cast(money.SUM_TYPE).alias("charges"), F.sum("payment_amt").alias("payments")))
    monthly = (charges.unionByName(payments)
               .join(ledger.member.select("member_no"), "member_no", "left_semi")
               .groupBy("member_no", "month")
               .agg(F.coalesce(F.sum("charges"), money.zero()).alias("charges"),
                    F.coalesce(F.sum("payments"), money.zero()).alias("payments")))
    running = Window.partitionBy("member_no").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return monthly.select(
        "member_no", "month",
        F.col("charges").cast(money.SUM_TYPE).alias("charges"),
        F.col("payments").cast(money.SUM_TYPE).alias("payments"),
        F.sum(F.col("charges") - F.col("payments")).over(running).cast("decimal(38,4)")
        .alias("running_balance"))


def monthly_statements_summary(ledger: Ledger) -> DataFrame:
    """Statements issued, members billed, total and mean amount per statement month."""
    return (ledger.statement.where(F.col("statement_dt").isNotNull())
            .groupBy(calendar.month_label("statement_dt").alias("month"))
            .agg(F.count(F.lit(1)).alias("statement_count"),
                 F.count_distinct("member_no").alias("member_count"),
                 F.sum("statement_amt").cast(money.SUM_TYPE).alias("total_amt"),
                 money.mean("statement_amt").alias("avg_amt")))


def provider_charge_summary(ledger: Ledger) -> DataFrame:
    """Charges per (provider, category) number pair with looked-up names."""
    groups = (ledger.charge.groupBy("provider_no", "category_no")
              .agg(F.count(F.lit(1)).alias("charge_count"),
                   F.sum("charge_amt").alias("total_charges"),
                   money.mean("charge_amt").alias("avg_charge_amt")))
    return (groups
            .join(ledger.dim("card_provider").select("provider_no", "provider_name"), "provider_no", "left")
            .join(ledger.dim("card_category").select("category_no", "category_desc"), "category_no", "left")
            .select("provider_no", "provider_name", "category_no", "category_desc",
                    "charge_count", F.col("total_charges").cast(money.SUM_TYPE).alias("total_charges"),
                    "avg_charge_amt"))


def top_providers(ledger: Ledger, k: int = 10) -> DataFrame:
    """The ``k`` providers with the highest charge totals, ties by provider number."""
    order = [F.col("total_charges").desc(), F.col("provider_no").asc()]
    top = (ledger.charge.where(F.col("provider_no").isNotNull())
           .groupBy("provider_no")
           .agg(F.count(F.lit(1)).alias("charge_count"),
                F.sum("charge_amt").cast(money.SUM_TYPE).alias("total_charges"))
           .orderBy(*order).limit(k))
    return (top.join(ledger.dim("card_provider").select("provider_no", "provider_name"), "provider_no", "left")
            .select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                    "provider_no", "provider_name", "charge_count", "total_charges"))


def geographical_summary(ledger: Ledger) -> DataFrame:
    """Members and their totals by (region, corporation), by region and by corporation.

    One grouping-sets aggregate computes all three levels from per-member
    totals; ``grouping_id`` tells a member's own NULL from a rolled-up one.
    """
    t = member_totals(ledger.member, ledger.charge, ledger.payment, ("region_no", "corp_no"))
    per_member = t.select("member_no", "region_no", "corp_no",
                          F.coalesce("charge_sum", money.zero()).alias("charges"),
                          F.coalesce("payment_sum", money.zero()).alias("payments"))
    grouped = (per_member
               .groupingSets([["region_no", "corp_no"], ["region_no"], ["corp_no"]], "region_no", "corp_no")
               .agg(F.grouping_id().alias("gid"),
                    F.count(F.lit(1)).alias("member_count"),
                    F.sum("charges").alias("total_charges"),
                    F.sum("payments").alias("total_payments")))
    level = (F.when(F.col("gid") == 0, F.lit("region_corp"))
             .when(F.col("gid") == 1, F.lit("region")).otherwise(F.lit("corp")))
    return grouped.select(level.alias("level"), "region_no", "corp_no", "member_count",
                          F.col("total_charges").cast("decimal(38,4)").alias("total_charges"),
                          F.col("total_payments").cast("decimal(38,4)").alias("total_payments"))


def _previous_month(df: DataFrame, partition: list[str], value: str) -> DataFrame:
    """Add ``prev_<value>``: the value of the immediately preceding calendar month, else NULL."""
    w = Window.partitionBy(*partition).orderBy("month")
    idx = calendar.month_index(F.col("month"))
    return (df.withColumn("_idx", idx)
            .withColumn(f"prev_{value}", F.when(F.lag("_idx").over(w) == F.col("_idx") - 1,
                                                F.lag(value).over(w)))
            .drop("_idx"))


def monthly_payment_trends(ledger: Ledger) -> DataFrame:
    """Payments per calendar month and the change of the mean from the month before."""
    monthly = (ledger.payment.where(F.col("payment_dt").isNotNull())
               .groupBy(calendar.month_label("payment_dt").alias("month"))
               .agg(F.count(F.lit(1)).alias("payment_count"),
                    F.sum("payment_amt").cast(money.SUM_TYPE).alias("total_payments"),
                    money.mean("payment_amt").alias("avg_payment_amt")))
    with_prev = _previous_month(monthly, [], "avg_payment_amt")
    return with_prev.select("month", "payment_count", "total_payments", "avg_payment_amt",
                            (F.col("avg_payment_amt") - F.col("prev_avg_payment_amt"))
                            .cast("decimal(24,8)").alias("avg_change"))


def payment_seasonality(ledger: Ledger) -> DataFrame:
    """Payments by month of the year, all years together."""
    return (ledger.payment.where(F.col("payment_dt").isNotNull())
            .groupBy(F.month("payment_dt").cast("int").alias("month_of_year"))
            .agg(F.count(F.lit(1)).alias("payment_count"),
                 F.sum("payment_amt").cast(money.SUM_TYPE).alias("total_payments"),
                 money.mean("payment_amt").alias("avg_payment_amt")))


def category_monthly_trends(ledger: Ledger) -> DataFrame:
    """Charges per known category and calendar month."""
    category = ledger.dim("card_category").select("category_no", "category_desc")
    monthly = (ledger.charge.where(F.col("charge_dt").isNotNull())
               .join(category.select("category_no"), "category_no", "left_semi")
               .groupBy("category_no", calendar.month_label("charge_dt").alias("month"))
               .agg(F.count(F.lit(1)).alias("charge_count"),
                    F.sum("charge_amt").alias("total_charges")))
    return (monthly.join(category, "category_no")
            .select("category_no", "category_desc", "month", "charge_count",
                    F.col("total_charges").cast(money.SUM_TYPE).alias("total_charges")))


def category_month_over_month(ledger: Ledger) -> DataFrame:
    """Growth of each category's monthly charge total over the preceding month."""
    monthly = category_monthly_trends(ledger).select("category_no", "month", "total_charges")
    with_prev = _previous_month(monthly, ["category_no"], "total_charges")
    return with_prev.select(
        "category_no", "month", "total_charges",
        F.col("prev_total_charges").alias("prev_total"),
        money.ratio(F.col("total_charges") - F.col("prev_total_charges"), F.col("prev_total_charges"))
        .alias("growth"))


def monthly_ledger_summary(ledger: Ledger) -> DataFrame:
    """Charges, payments, net flow and cumulative net per calendar month."""
    charges = (ledger.charge.where(F.col("charge_dt").isNotNull())
               .groupBy(calendar.month_label("charge_dt").alias("month"))
               .agg(F.count(F.lit(1)).alias("charge_count"), F.sum("charge_amt").alias("charge_sum")))
    payments = (ledger.payment.where(F.col("payment_dt").isNotNull())
                .groupBy(calendar.month_label("payment_dt").alias("month"))
                .agg(F.count(F.lit(1)).alias("payment_count"), F.sum("payment_amt").alias("payment_sum")))
    monthly = charges.join(payments, "month", "full")
    tc = F.coalesce("charge_sum", money.zero()).cast(money.SUM_TYPE)
    tp = F.coalesce("payment_sum", money.zero()).cast(money.SUM_TYPE)
    so_far = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return (monthly.select("month",
                           F.coalesce("charge_count", F.lit(0)).cast("bigint").alias("charge_count"),
                           tc.alias("total_charges"),
                           F.coalesce("payment_count", F.lit(0)).cast("bigint").alias("payment_count"),
                           tp.alias("total_payments"))
            .withColumn("net", (F.col("total_charges") - F.col("total_payments")).cast("decimal(30,4)"))
            .withColumn("cumulative_net", F.sum("net").over(so_far).cast("decimal(38,4)")))


def recent_payment_activity(ledger: Ledger, as_of: str | date | None) -> DataFrame:
    """Payments in the 30 days up to ``as_of`` per known member, and days since the last one."""
    d = calendar.as_date(as_of)
    start, end = calendar.day_start(d, -30), calendar.day_start(d, 1)
    recent = (ledger.payment
              .where(F.col("member_no").isNotNull() & calendar.in_range(F.col("payment_dt"), start, end))
              .groupBy("member_no")
              .agg(F.count(F.lit(1)).alias("payments_30d"), F.sum("payment_amt").alias("amount_30d"),
                   F.max("payment_dt").alias("last_payment_dt"))
              .join(ledger.member.select("member_no"), "member_no", "left_semi"))
    return recent.select(
        "member_no", "payments_30d",
        F.col("amount_30d").cast(money.SUM_TYPE).alias("amount_30d"),
        "last_payment_dt",
        F.datediff(F.lit(d), F.to_date("last_payment_dt")).cast("int").alias("days_since_last"))


def statement_payment_status(ledger: Ledger) -> DataFrame:
    """Each statement against the payments that carry its number.

    Payments are aggregated per statement number first (payments without one
    are dropped before the shuffle), then joined to the statements.
    ``status`` is ``unpaid`` (nothing paid), ``partial`` (less than the
    statement amount), ``paid`` (exactly the amount) or ``overpaid``;
    ``paid_late`` tells whether the payments first reached the amount after the
    due date, whatever followed; it is NULL if they never did.
    """
    numbered = ledger.payment.where(F.col("statement_no").isNotNull())
    # A statement has a handful of payments, so its running total is cheap.
    so_far = F.sum("payment_amt").over(Window.partitionBy("statement_no").orderBy("payment_dt", "payment_no"))
    reached = (numbered.withColumn("_so_far", so_far)
               .join(ledger.statement.select("statement_no", "statement_amt"), "statement_no")
               .where(F.col("_so_far") >= F.col("statement_amt"))
               .groupBy("statement_no").agg(F.min("payment_dt").alias("_reached_dt")))
    paid = (numbered
            .groupBy("statement_no")
            .agg(F.count(F.lit(1)).alias("payment_count"),
                 F.sum("payment_amt").alias("paid_amt"),
                 F.max("payment_dt").alias("last_payment_dt")))
    joined = (ledger.statement.join(paid, "statement_no", "left")
              .join(reached, "statement_no", "left"))
    paid_amt = F.coalesce(F.col("paid_amt"), money.zero())
    status = (F.when(paid_amt <= 0, F.lit("unpaid"))
              .when(paid_amt < F.col("statement_amt"), F.lit("partial"))
              .when(paid_amt == F.col("statement_amt"), F.lit("paid"))
              .when(paid_amt > F.col("statement_amt"), F.lit("overpaid")))
    return joined.select(
        "statement_no", "member_no", "statement_dt", "due_dt", "statement_amt",
        F.coalesce("payment_count", F.lit(0)).cast("bigint").alias("payment_count"),
        paid_amt.cast(money.SUM_TYPE).alias("paid_amt"),
        "last_payment_dt", status.alias("status"),
        (F.col("_reached_dt") > F.col("due_dt")).alias("paid_late"))


def overdue_statements(ledger: Ledger, as_of: str | date | None) -> DataFrame:
    """Statements due before ``as_of`` whose payments by that day fall short of the amount.

    Payments count when they carry the statement's number and were made before
    the end of the reporting date. Both date filters reach the Parquet scans;
    payments are aggregated per statement before the join.
    """
    d = calendar.as_date(as_of)
    day, next_day = calendar.day_start(d), calendar.day_start(d, 1)
    paid = (ledger.payment
            .where(F.col("statement_no").isNotNull() & (F.col("payment_dt") < calendar.ts_literal(next_day)))
            .groupBy("statement_no")
            .agg(F.sum("payment_amt").alias("_paid")))
    due = ledger.statement.where(F.col("due_dt") < calendar.ts_literal(day))
    paid_amt = F.coalesce(F.col("_paid"), money.zero())
    return (due.join(paid, "statement_no", "left")
            .where(paid_amt < F.col("statement_amt"))
            .select("statement_no", "member_no", "due_dt", "statement_amt",
                    paid_amt.cast(money.SUM_TYPE).alias("paid_amt"),
                    (F.col("statement_amt") - paid_amt).cast("decimal(30,4)").alias("shortfall"),
                    F.datediff(F.lit(d), F.to_date("due_dt")).cast("int").alias("days_overdue")))


def provider_region_summary(ledger: Ledger) -> DataFrame:
    """Charges by the region of the provider that took them, one row per region.

    Each charge gets its provider's region by a broadcast lookup; charges of
    unknown or NULL providers count nowhere. Distinct charging members and
    active providers are exact counts per region. Regions without charges show
    zeros.
    """
    provider = ledger.dim("card_provider").select("provider_no", F.col("region_no"))
    per_region = (ledger.charge.join(provider, "provider_no")
                  .groupBy("region_no")
                  .agg(F.count(F.lit(1)).alias("charge_count"),
                       F.sum("charge_amt").alias("total_charges"),
                       F.count_distinct("member_no").alias("member_count"),
                       F.count_distinct("provider_no").alias("provider_count")))
    return (ledger.dim("card_region").select("region_no", "region_name")
            .join(per_region, "region_no", "left")
            .select("region_no", "region_name",
                    F.coalesce("provider_count", F.lit(0)).cast("bigint").alias("provider_count"),
                    F.coalesce("member_count", F.lit(0)).cast("bigint").alias("member_count"),
                    F.coalesce("charge_count", F.lit(0)).cast("bigint").alias("charge_count"),
                    F.coalesce("total_charges", money.zero()).cast(money.SUM_TYPE).alias("total_charges")))


def up_to(ledger: Ledger, day: date) -> Ledger:
    """The ledger with only the charges, payments and statements dated up to the end of ``day``."""
    end = calendar.ts_literal(day + timedelta(days=1))
    return ledger.with_tables(charge=ledger.charge.where(F.col("charge_dt") < end),
                              payment=ledger.payment.where(F.col("payment_dt") < end),
                              statement=ledger.statement.where(F.col("statement_dt") < end))


def member_lifetime_value(ledger: Ledger, as_of: str | date | None) -> DataFrame:
    """Per member as of a date: tenure, charges, payments, monthly charge rate, statements paid in full.

    ``tenure_months`` is the whole months from ``issue_dt`` to ``as_of``;
    ``active_months`` the calendar months with a charge; ``avg_monthly_charges``
    lifetime charges over active months (NULL without any); a statement counts
    as paid in full when the payments carrying its number reach its amount.
    Only charges, payments and statements dated up to ``as_of`` count. Every fact
    table is aggregated per member (or per statement) before joining.
    """
    d = calendar.as_date(as_of)
    ledger = up_to(ledger, d)
    totals = member_totals(ledger.member, ledger.charge, ledger.payment, ("issue_dt",))
    months = (ledger.charge.where(F.col("member_no").isNotNull() & F.col("charge_dt").isNotNull())
              .select("member_no", calendar.month_label("charge_dt").alias("month")).distinct()
              .groupBy("member_no").agg(F.count(F.lit(1)).alias("active_months")))
    status = statement_payment_status(ledger).where(F.col("member_no").isNotNull())
    statements = status.groupBy("member_no").agg(
        F.count(F.lit(1)).alias("statements"),
        F.count_if(F.col("status").isin("paid", "overpaid")).alias("statements_paid_in_full"))
    charges = F.coalesce("charge_sum", money.zero())
    joined = totals.join(months, "member_no", "left").join(statements, "member_no", "left")
    return joined.select(
        "member_no",
        F.floor(F.months_between(F.lit(d), F.to_date("issue_dt"))).cast("int").alias("tenure_months"),
        charges.cast(money.SUM_TYPE).alias("total_charges"),
        F.coalesce("payment_sum", money.zero()).cast(money.SUM_TYPE).alias("total_payments"),
        F.coalesce("active_months", F.lit(0)).cast("bigint").alias("active_months"),
        F.try_divide(charges, F.col("active_months")).cast(money.MEAN_TYPE).alias("avg_monthly_charges"),
        F.coalesce("statements", F.lit(0)).cast("bigint").alias("statements"),
        F.coalesce("statements_paid_in_full", F.lit(0)).cast("bigint").alias("statements_paid_in_full"))


def payment_delinquency_by_region(ledger: Ledger) -> DataFrame:
    """Per member region and statement month: statements, those not paid in full by their due date, share.

    A statement is paid on time when the payments carrying its number and
    made at or before its due date reach its amount (and are positive).
    Statements are first counted per (member, month), so the join with the
    member table for the region sees one row per member and month. Members
    with a NULL or unknown region, and statements of unknown members, fall
    under region NULL.
    """
    due = ledger.statement.select("statement_no", "due_dt")
    on_time = (ledger.payment.where(F.col("statement_no").isNotNull())
               .select("statement_no", "payment_dt", "payment_amt")
               .join(due, "statement_no")
               .where(F.col("payment_dt") <= F.col("due_dt"))
               .groupBy("statement_no").agg(F.sum("payment_amt").alias("_paid")))
    paid = F.coalesce(F.col("_paid"), money.zero())
    late = ~F.coalesce((paid > 0) & (paid >= F.col("statement_amt")), F.lit(False))
    per_member_month = (ledger.statement.where(F.col("statement_dt").isNotNull())
                        .join(on_time, "statement_no", "left")
                        .groupBy("member_no", calendar.month_label("statement_dt").alias("month"))
                        .agg(F.count(F.lit(1)).alias("_n"), F.count_if(late).alias("_late")))
    regions = ledger.member.select("member_no", "region_no")
    per_region = (per_member_month.join(regions, "member_no", "left")
                  .groupBy("region_no", "month")
                  .agg(F.sum("_n").alias("statement_count"), F.sum("_late").alias("not_paid_on_time")))
    return per_region.select(
        "region_no", "month",
        F.col("statement_count").cast("bigint").alias("statement_count"),
        F.col("not_paid_on_time").cast("bigint").alias("not_paid_on_time"),
        (F.col("not_paid_on_time") / F.col("statement_count")).cast("double").alias("delinquency_rate"))


EXPIRY_WINDOW_DAYS = 90  # days ahead of the reporting date that count as "expiring soon"


def card_expiry_report(ledger: Ledger, as_of: str | date | None, days: int = EXPIRY_WINDOW_DAYS) -> DataFrame:
    """Members, corporations and providers expiring within ``days`` from ``as_of``, by region.

    An entity counts when ``as_of <= expr_dt < as_of + days`` (midnights).
    Each table is filtered in its scan and counted per region by a partial
    aggregate; a member's region is its own ``region_no`` (NULL when missing).
    """
    d = calendar.as_date(as_of)
    start, end = calendar.day_start(d), calendar.day_start(d, days)

    def expiring(df: DataFrame, entity: str) -> DataFrame:
        return (df.where(calendar.in_range(F.col("expr_dt"), start, end))
                .groupBy("region_no").agg(F.count(F.lit(1)).alias("expiring"))
                .select(F.lit(entity).alias("entity"), "region_no", "expiring"))

    return (expiring(ledger.member, "member")
            .unionByName(expiring(ledger.corporation, "corporation"))
            .unionByName(expiring(ledger.provider, "provider")))


CHURN_MONTHS = 6  # months without a charge after which a member counts as churned


def member_churn(ledger: Ledger, as_of: str | date | None, months: int = CHURN_MONTHS) -> DataFrame:
    """Members per (region, corporation) and how many stopped charging.

    A member has churned when its latest charge up to ``as_of`` lies before the first day of
    the month ``months`` months before ``as_of``'s month; members that never
    charged are counted as members but not as churned. Charges are reduced to
    one latest date per member before meeting the member table.
    """
    day = calendar.as_date(as_of)
    cutoff = calendar.month_start(day, months)
    last = (up_to(ledger, day).charge.where(F.col("member_no").isNotNull())
            .groupBy("member_no").agg(F.max("charge_dt").alias("_last")))
    churned = F.coalesce(F.col("_last") < calendar.ts_literal(cutoff), F.lit(False))
    per_group = (ledger.member.select("member_no", "region_no", "corp_no")
                 .join(last, "member_no", "left")
                 .groupBy("region_no", "corp_no")
                 .agg(F.count(F.lit(1)).alias("member_count"), F.count_if(churned).alias("churned")))
    return per_group.select("region_no", "corp_no", F.col("member_count").cast("bigint"),
                            F.col("churned").cast("bigint"),
                            (F.col("churned") / F.col("member_count")).cast("double").alias("churn_rate"))


def provider_concentration(ledger: Ledger, k: int = 5) -> DataFrame:
    """Per category and month, the share of charge totals that the ``k`` largest providers take.

    Charges without provider count in the total only. Ranking sees one row per
    provider, category and month, and keeps ``k`` of them.
    """
    period = ["category_no", "month"]
    per_provider = (ledger.charge.where(F.col("charge_dt").isNotNull())
                    .join(ledger.dim("card_category").select("category_no"), "category_no", "left_semi")
                    .groupBy("category_no", calendar.month_label("charge_dt").alias("month"), "provider_no")
                    .agg(F.coalesce(F.sum("charge_amt"), money.zero()).alias("_amt")))
    totals = per_provider.groupBy(*period).agg(F.sum("_amt").cast(money.SUM_TYPE).alias("total_charges"),
                                               F.count("provider_no").alias("provider_count"))
    order = Window.partitionBy(*period).orderBy(F.col("_amt").desc(), "provider_no")
    largest = (per_provider.where(F.col("provider_no").isNotNull())
               .withColumn("_rank", F.row_number().over(order)).where(F.col("_rank") <= k)
               .groupBy(*period).agg(F.min_by("provider_no", "_rank").alias("top_provider_no"),
                                     F.min_by("_amt", "_rank").alias("_top"), F.sum("_amt").alias("_top_k")))
    total = F.when(F.col("total_charges") > 0, F.col("total_charges"))
    return (totals.join(largest, period, "left")
            .select(*period, "total_charges", "provider_count", "top_provider_no",
                    money.ratio(F.col("_top"), total).alias("top_share"),
                    money.ratio(F.col("_top_k"), total).alias("top_k_share")))


def statement_reconciliation(ledger: Ledger) -> DataFrame:
    """Statement numbers whose statement and stamped charges disagree, with the first reason that applies."""
    charges = (ledger.charge.where(F.col("statement_no").isNotNull()).groupBy("statement_no", "member_no")
               .agg(F.count(F.lit(1)).alias("_n"), F.sum("charge_amt").alias("_amt")))
    statements = (ledger.statement.where(F.col("statement_no").isNotNull())
                  .select("statement_no", F.col("member_no").alias("_owner"), "statement_amt", F.lit(True).alias("_issued")))
    own = F.coalesce(F.col("member_no") == F.col("_owner"), F.lit(False))
    compared = (statements.join(charges, "statement_no", "full").groupBy("statement_no")
                .agg(F.max("_issued").alias("_issued"), F.max("statement_amt").alias("statement_amt"),
                     F.round(F.coalesce(F.sum("_amt"), money.zero()), 2).cast(money.SUM_TYPE).alias("charged_amt"),
                     F.coalesce(F.sum("_n"), F.lit(0)).alias("charge_count"),
                     F.coalesce(F.sum(F.when(~own, F.col("_n"))), F.lit(0)).alias("other_member_charges")))
    issue = (F.when(F.col("_issued").isNull(), "no statement")
             .when(F.col("charge_count") == 0, "no charges")
             .when(F.col("other_member_charges") > 0, "other member")
             .when(~F.col("statement_amt").eqNullSafe(F.col("charged_amt")), "amount differs"))
    return (compared.withColumn("issue", issue).where(F.col("issue").isNotNull())
            .select("statement_no", "issue", "statement_amt", "charged_amt", "charge_count", "other_member_charges"))


# Age groups of open amounts, oldest first, each with the fewest days past due it holds.
AGES = {"days_over_90": 91, "days_61_90": 61, "days_31_60": 31, "days_1_30": 1, "not_due": None}


def aged_receivables(ledger: Ledger, as_of: str | date | None) -> DataFrame:
    """What each member still owes on ``as_of``, by days past due, after payments settled the oldest statements.

    An age group is settled before the next younger one, so its open part
    follows from the group sums: statements are summed per member, not sorted.
    """
    d = calendar.as_date(as_of)
    end = calendar.ts_literal(calendar.day_start(d, 1))
    paid = (ledger.payment.where(F.col("payment_dt") < end).groupBy("member_no")
            .agg(F.greatest(F.sum("payment_amt"), money.zero()).alias("_paid")))
    days = F.datediff(F.lit(d), F.to_date("due_dt"))
    age = F.lit("not_due")
    for name, least in reversed(AGES.items()):
        age = age if least is None else F.when(days >= least, name).otherwise(age)
    billed = (ledger.statement
              .where((F.col("statement_dt") < end) & F.col("due_dt").isNotNull() & (F.col("statement_amt") > 0))
              .withColumn("_age", age).groupBy("member_no")
              .agg(*(F.coalesce(F.sum(F.when(F.col("_age") == a, F.col("statement_amt"))), money.zero()).alias(a)
                     for a in AGES)))
    left, opened = F.coalesce(F.col("_paid"), money.zero()), {}
    for name in AGES:
        opened[name] = F.greatest(F.col(name) - left, money.zero()).cast(money.SUM_TYPE)
        left = F.greatest(left - F.col(name), money.zero()).cast(money.SUM_TYPE)
    return (billed.join(ledger.member.select("member_no"), "member_no", "left_semi")
            .join(paid, "member_no", "left")
            .select("member_no", *(opened[a].alias(a) for a in reversed(AGES)))
            .withColumn("open_amt", sum((F.col(a) for a in AGES), money.zero()).cast(money.SUM_TYPE))
            .where(F.col("open_amt") > 0).select("member_no", "open_amt", *reversed(AGES)))

"""Streaming jobs over a ledger folder, run until the available input is consumed.

Each job streams one or more tables of ``folder`` (each table is a file or
folder of Parquet files), keeps its checkpoint and outputs in a new run folder
under the shared work root, runs with ``availableNow`` so it stops once all
present input is processed, and returns the final result. The same functions
in ``cardledger.streaming`` run continuously when started without
``available_now``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardledger.operators import posting
from cardledger.session import run_folder
from cardledger.sources.tables import read_ledger
from cardledger.streaming import posting as stream_posting
from cardledger.streaming import totals


def table_source(folder: str, name: str) -> str:
    """A stream source path for table ``name``: a pattern matching its file or folder."""
    return f"{folder.rstrip('/')}/{name}.parque[t]"


def _post(spark: SparkSession, folder: str, job: str, kinds: tuple[str, ...]):
    out = run_folder(spark, job)
    base = read_ledger(spark, folder)
    sources = {k: table_source(folder, k) for k in kinds}
    query = stream_posting.start_posting(spark, base, sources, f"{out}/state", f"{out}/checkpoint")
    query.awaitTermination()
    stream_posting.drain(spark, base, sources, f"{out}/state")
    return stream_posting.StreamLedger(base, f"{out}/state")


def stream_post_payments(spark: SparkSession, folder: str) -> DataFrame:
    """Post the payment request stream; every request's outcome once all have arrived."""
    return _post(spark, folder, "stream_post_payments", ("payment_requests",)).final_outcomes(
        "payment_requests")


def stream_post_charges(spark: SparkSession, folder: str) -> DataFrame:
    """Post the charge request stream; every request's outcome once all have arrived."""
    return _post(spark, folder, "stream_post_charges", ("charge_requests",)).final_outcomes(
        "charge_requests")


def stream_replay_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Post all four request streams in call order; each member's balance and contacts at the end."""
    kinds = ("member_requests", "charge_requests", "payment_requests", "contact_updates")
    state = _post(spark, folder, "stream_replay_requests", kinds)
    return state.as_of().member.select("member_no", "curr_balance", *posting.CONTACT_COLUMNS)


def stream_category_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Category charge totals kept current over a stream of charges; the totals at the end."""
    out = run_folder(spark, "stream_category_totals")
    category = read_ledger(spark, folder).category
    query = totals.start_category_totals(spark, table_source(folder, "card_charge"), category,
                                         f"{out}/published", f"{out}/checkpoint")
    query.awaitTermination()
    return totals.published_totals(spark, f"{out}/published", totals.CATEGORY_TOTALS)


def stream_monthly_payment_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Payment counts and totals per month kept current over a stream; the totals at the end."""
    out = run_folder(spark, "stream_monthly_payment_totals")
    query = totals.start_monthly_payment_totals(spark, table_source(folder, "card_payment"),
                                                f"{out}/published", f"{out}/checkpoint")
    query.awaitTermination()
    return totals.published_totals(spark, f"{out}/published", totals.MONTHLY_PAYMENTS)

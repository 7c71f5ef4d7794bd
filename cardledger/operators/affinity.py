"""Providers that share members."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardledger.sources.tables import Ledger


def provider_affinity(ledger: Ledger, min_shared: int) -> DataFrame:
    """Pairs of providers with at least ``min_shared`` common members, and their lift over chance.

    Repeated charges are dropped first, so a member counts once for each of its providers. Providers with too few
    members can't be in any pair and are left out before pairs are formed. Pairs are counted within the tasks that form
    them; at most one row per pair and task is shuffled.
    """
    used = (ledger.charge.select("member_no", "provider_no").distinct()
            .join(ledger.dim("card_provider").select("provider_no"), "provider_no", "left_semi")
            .join(ledger.member.select("member_no"), "member_no", "left_semi"))
    members = used.groupBy("provider_no").agg(F.count(F.lit(1)).alias("members")).where(F.col("members") >= min_shared)
    everyone = used.agg(F.count_distinct("member_no").alias("n"))
    providers = (used.join(members.select("provider_no"), "provider_no", "left_semi")
                 .groupBy("member_no").agg(F.sort_array(F.collect_list("provider_no")).alias("providers")))
    pairs = (providers.select("providers", F.posexplode("providers").alias("place", "provider_a"))
             .select("provider_a", F.explode(F.expr("slice(providers, place + 2, size(providers))")).alias("provider_b"))
             .groupBy("provider_a", "provider_b").agg(F.count(F.lit(1)).alias("shared_members"))
             .where(F.col("shared_members") >= min_shared))
    return (pairs.join(members.select(F.col("provider_no").alias("provider_a"), F.col("members").alias("members_a")), "provider_a")
            .join(members.select(F.col("provider_no").alias("provider_b"), F.col("members").alias("members_b")), "provider_b")
            .join(F.broadcast(everyone))  # a single row
            .select("provider_a", "provider_b", "shared_members", "members_a", "members_b",
                    (F.col("shared_members").cast("double") * F.col("n")
                     / (F.col("members_a").cast("double") * F.col("members_b"))).alias("lift")))

"""Key, not-null, width and reference rules, and the declared cascades.

Parquet enforces none of the ledger's declared constraints, so they are
checked as plans. Per-column rules for one table run in a single scan with
one conditional count per rule. A second scan serves all its keys: each row
gives its own key and the keys it refers to, and these are counted per value in
one shuffle for the whole ledger. Counting starts before the shuffle, so a value
held by a third of the rows costs no more than any other.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardledger import schemas
from cardledger.sources.tables import Ledger

KEYS = {name: schema.fields[0].name for name, schema in schemas.LEDGER_TABLES.items()}

# Where the key values of each table occur: first in its own key column, then in the columns that refer to it.
KEY_USES = {
    parent: [(parent, "primary_key", key)] + [(child, "foreign_key", col) for child, col, to, _ in schemas.FOREIGN_KEYS
                                              if to == parent]
    for parent, key in KEYS.items()
}


def _column_rules(name: str, df: DataFrame) -> DataFrame:
    """``table_name, rule, column_name, violations`` for not-null and width rules of one table."""
    rules = []
    not_null = [f.name for f in df.schema.fields] if name in schemas.DIMENSIONS else [KEYS[name]]
    for col in not_null:
        rules.append(("not_null", col, F.count_if(F.col(col).isNull())))
    for col, width in schemas.WIDTHS[name].items():
        rules.append(("width", col, F.count_if(F.coalesce(F.length(col) > width, F.lit(False)))))
    counts = df.agg(*[expr.alias(f"_{i}") for i, (_, _, expr) in enumerate(rules)])
    entries = F.array(*[F.struct(F.lit(rule).alias("rule"), F.lit(col).alias("column_name"),
                                 F.col(f"_{i}").alias("violations"))
                        for i, (rule, col, _) in enumerate(rules)])
    return counts.select(F.explode(entries).alias("e")).select(
        F.lit(name).alias("table_name"), "e.rule", "e.column_name", "e.violations")


def _key_rules(ledger: Ledger) -> DataFrame:
    """``table_name, rule, column_name, violations`` for repeated keys and references without a parent row."""
    values = []
    for name in schemas.LEDGER_TABLES:
        found = [F.struct(F.lit(parent).alias("parent"), F.lit(use).alias("use"), F.col(col).alias("value"))
                 for parent, uses in KEY_USES.items() for use, (table, _, col) in enumerate(uses) if table == name]
        values.append(ledger.table(name).select(F.inline(F.array(*found))))
    uses = range(max(map(len, KEY_USES.values())))
    per_value = (reduce(DataFrame.unionByName, values).where(F.col("value").isNotNull()).groupBy("parent", "value")
                 .agg(*[F.count_if(F.col("use") == use).alias(f"rows_{use}") for use in uses]))
    own = F.col("rows_0")
    broken = [F.sum(F.when(own == 0 if use else own > 1, F.col(f"rows_{use}")).otherwise(0)) for use in uses]
    totals = per_value.groupBy("parent").agg(F.array(*broken).alias("broken"))
    rules = ledger.spark.createDataFrame([(parent, use, *rule) for parent, found in KEY_USES.items()
                                          for use, rule in enumerate(found)],
                                         "parent string, use int, table_name string, rule string, column_name string")
    return (totals.select("parent", F.posexplode("broken").alias("use", "violations"))
            .join(F.broadcast(rules), ["parent", "use"])
            .select("table_name", "rule", "column_name", "violations"))


def constraint_violations(ledger: Ledger) -> DataFrame:
    """Rows breaking each rule, per table and column; only rules with violations."""
    parts = [_column_rules(name, ledger.table(name)) for name in schemas.LEDGER_TABLES]
    result = reduce(DataFrame.unionByName, [*parts, _key_rules(ledger)])
    return result.where(F.col("violations") > 0).withColumn("violations", F.col("violations").cast("bigint"))


def cascade_delete(ledger: Ledger, deleted: set[int] | list[int]) -> Ledger:
    """Delete regions and, through the cascading references, their corporations and providers.

    Members and ledger tables are untouched: their region links do not cascade.
    """
    keys = sorted(set(deleted))

    def keep(df: DataFrame) -> DataFrame:
        return df.where(~F.coalesce(F.col("region_no").isin(keys), F.lit(False)))

    return ledger.with_tables(region=keep(ledger.region), corporation=keep(ledger.corporation),
                              provider=keep(ledger.provider))


def cascade_rekey(ledger: Ledger, mapping: dict[int, int]) -> Ledger:
    """Renumber regions and carry the new numbers into corporations and providers."""
    if not mapping:
        return ledger
    pairs = [x for old, new in sorted(mapping.items()) for x in (F.lit(old), F.lit(new))]
    renumber = F.create_map(*pairs)

    def rekey(df: DataFrame) -> DataFrame:
        new = F.coalesce(F.try_element_at(renumber, F.col("region_no")), F.col("region_no"))
        return df.withColumn("region_no", new.cast("bigint"))

    return ledger.with_tables(region=rekey(ledger.region), corporation=rekey(ledger.corporation),
                              provider=rekey(ledger.provider))


def region_tree_keys(ledger: Ledger, with_region: bool = False) -> DataFrame:
    """``table_name, key_no`` (and ``region_no``) of the region, corporation and provider rows."""
    parts = [("card_region", ledger.region, "region_no"),
             ("card_corporation", ledger.corporation, "corp_no"),
             ("card_provider", ledger.provider, "provider_no")]
    frames = []
    for name, df, key in parts:
        cols = [F.lit(name).alias("table_name"), F.col(key).alias("key_no")]
        if with_region:
            cols.append(F.col("region_no"))
        frames.append(df.select(*cols))
    return reduce(DataFrame.unionByName, frames)


def trim_charges(charge: DataFrame, cap: int) -> DataFrame:
    """Charges numbered at most ``cap``; a NULL number is kept. Balances are not adjusted."""
    return charge.where(~F.coalesce(F.col("charge_no") > cap, F.lit(False)))

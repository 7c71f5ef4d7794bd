"""Mix sources to target weights: how often each document is taken, by dependent rounding.

A source whose target is 1.4 times its size takes each document 1.4 times on average: once, and once more with a
chance of 0.4. Independent draws would miss the target by chance. The pivotal method instead pairs documents and moves
chance from one to the other, so that their expected words stay the same, until one is decided. Each block of
documents leaves one undecided document; these form blocks again, up to a single one per source. A source thus
misses its target by less than one document. Everything runs in built-in functions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardledger.session import Stages, table_path

WEIGHTS = (5.0, 2.0, 1.0)
MOST_REPEATS = 3
BLOCK = 64
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_UNIT = "struct<doc_id:bigint,size:bigint,copies:int,words:double,chance:double,extra:int>"


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS,
                   most_repeats: float = MOST_REPEATS) -> DataFrame:
    """``source, documents, source_size, target`` from ``source, size, words``: the words to take from each source.

    Sources in code-point order, null last, get the weights in turn and share the size of everything. No target
    exceeds ``most_repeats`` times its source; the excess is shared by weight among the others. The sources are
    few, one row each, so they are ranked together.
    """
    totals = sizes.groupBy("source").agg(F.count(F.lit(1)).alias("documents"), F.sum("words").alias("source_size"))
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    weight = F.element_at(F.array(*map(F.lit, weights)), ((rank - 1) % len(weights) + 1).cast("int"))
    limit = F.col("source_size") * float(most_repeats)
    # Sources reach their limits in the order of limit / weight. ``level`` is what a unit of weight gets if all
    # sources before this one are at their limits; the first source that this doesn't fill sets the true level.
    by_ratio = Window.orderBy("ratio", F.col("source").asc_nulls_last())
    earlier = by_ratio.rowsBetween(Window.unboundedPreceding, -1)
    onwards = by_ratio.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    level = ((F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(earlier), F.lit(0.0)))
             / F.sum("weight").over(onwards))
    return (totals.withColumn("weight", weight).withColumn("limit", limit)
            .withColumn("ratio", F.col("limit") / F.col("weight")).withColumn("level", level)
            .withColumn("level", F.min(F.when(F.col("level") <= F.col("ratio") * (1 + 1e-12),
                                              F.struct("ratio", "level"))).over(everything)["level"])
            .select("source", "documents", "source_size",
                    F.least("limit", F.col("weight") * F.col("level")).alias("target")))


def _chance(*keys: Column) -> Column:
    """A repeatable number from 0 to 1 for the keys."""
    return F.pmod(F.xxhash64(*keys), F.lit(1 << 52)) / float(1 << 52)


def _pair(state: Column, unit: Column) -> Column:
    """Settle the undecided unit of ``state`` or the next ``unit``, keeping their expected words."""
    held = state["open"]
    held_room, held_words = (1 - held["chance"]) * held["words"], held["chance"] * held["words"]
    unit_room, unit_words = (1 - unit["chance"]) * unit["words"], unit["chance"] * unit["words"]
    up, down = F.least(held_room, unit_words), F.least(unit_room, held_words)
    raise_held = _chance(held["doc_id"], unit["doc_id"], held["size"]) * (up + down) < down

    def settled(one: Column, extra: int) -> Column:
        return one.withField("extra", F.lit(extra))

    def moved(one: Column, by: Column) -> Column:
        return one.withField("chance", F.least(F.greatest(one["chance"] + by / one["words"], F.lit(0.0)), F.lit(1.0)))

    def step(done: Column, left: Column) -> Column:
        return F.struct(F.array_append(state["done"], done).alias("done"), left.alias("open"))

    return (F.when(held.isNull(), F.struct(state["done"].alias("done"), unit.alias("open")))
            .when(raise_held & (held_room <= unit_words), step(settled(held, 1), moved(unit, -up)))
            .when(raise_held, step(settled(unit, 0), moved(held, up)))
            .when(held_words <= unit_room, step(settled(held, 0), moved(unit, down)))
            .otherwise(step(settled(unit, 1), moved(held, -down))))


def mix_sources(docs: DataFrame, stage: Stages, weights: tuple[float, ...] = WEIGHTS,
                most_repeats: float = MOST_REPEATS) -> DataFrame:
    """``doc_id, source, size, source_size, target, copies, taken``: how often to take each document.

    ``size`` counts words between white space, 0 for null texts; ``taken`` is ``copies`` times ``size``. Documents
    without words cost nothing and are taken once. Rows that agree in ``doc_id``, ``source`` and ``size`` are one
    row here, and ``copies`` is for all of them together.
    """
    sizes = stage(docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("source").cast("string").alias("source"),
                              F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0)).cast("bigint").alias("size"))
                  .groupBy("doc_id", "source", "size").agg(F.count(F.lit(1)).alias("rows"))
                  .withColumn("words", F.col("size") * F.col("rows")), "sizes")
    targets = stage(source_targets(sizes, weights, most_repeats), "targets")
    wanted = F.when(F.col("size") > 0, F.col("rows") * F.col("target") / F.col("source_size")).otherwise(F.col("rows"))
    s = sizes.alias("s").join(targets.alias("t"), F.col("s.source").eqNullSafe(F.col("t.source")))
    units = (s.select("s.source", "source_size", "target", "documents", "doc_id", "size", "rows", wanted.alias("wanted"))
             .withColumn("copies", F.floor(F.col("wanted") + 1e-9).cast("int"))
             .withColumn("chance", F.greatest(F.col("wanted") - F.col("copies"), F.lit(0.0))))
    place = ["source", "source_size", "target"]
    blocks = F.ceil(F.col("documents") / BLOCK)
    unit = F.struct("doc_id", "size", "copies", F.col("size").cast("double").alias("words"), "chance",
                    F.lit(0).alias("extra")).cast(_UNIT)
    units = stage(units.select(*place, unit.alias("unit"),
                               F.pmod(F.xxhash64("doc_id", "size"), blocks).alias("block")), "units")
    open_ = F.col("unit.chance") > 0
    decided = [units.where(~open_).select(*place, "unit")]
    rest, most = units.where(open_), units.agg(F.max("block")).first()[0]
    while most is not None:
        start = F.struct(F.array().cast(f"array<{_UNIT}>").alias("done"), F.lit(None).cast(_UNIT).alias("open"))
        order = F.array_sort(F.collect_list(F.struct(_chance(F.col("unit.doc_id")).alias("order"), "unit")))
        paired = stage(rest.groupBy(*place, "block").agg(order.alias("members"))
                       .select(*place, "block", F.aggregate(F.transform("members", lambda m: m["unit"]), start, _pair)
                               .alias("state")), "paired")
        decided.append(paired.select(*place, F.explode("state.done").alias("unit")))
        rest = paired.select(*place, F.col("state.open").alias("unit"),
                             F.floor(F.col("block") / BLOCK).cast("bigint").alias("block"))
        if most == 0:
            last = _chance(F.col("unit.doc_id"), F.col("unit.size")) < F.col("unit.chance")
            decided.append(rest.select(*place, F.col("unit").withField("extra", last.cast("int")).alias("unit")))
            break
        most //= BLOCK
    copies = F.col("unit.copies") + F.col("unit.extra")
    return (reduce(DataFrame.unionByName, decided)
            .select("unit.doc_id", "source", "unit.size", F.col("source_size").cast("bigint").alias("source_size"),
                    "target", copies.alias("copies"), (copies * F.col("unit.size")).cast("bigint").alias("taken")))


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document the mix of all sources takes."""
    docs = spark.read.parquet(table_path(folder, "documents"))
    return mix_sources(docs, Stages(spark, "mixing"))


def repeat_to_targets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """``docs`` with each document as often as the mix takes it.

    Rows that share ``doc_id`` and ``source`` are one document. Rows without ``doc_id`` can't be told apart and
    stay as they are.
    """
    named = docs.where("doc_id IS NOT NULL")
    times = (mix_sources(named, Stages(spark, "mixing")).groupBy("doc_id", "source").agg(F.sum("copies").alias("n"))
             .where("n > 0").select("doc_id", "source", F.array_repeat(F.lit(1), F.col("n").cast("int")).alias("times")))
    one = named.dropDuplicates(["doc_id", "source"])
    taken = one.join(times, (one["doc_id"] == times["doc_id"]) & one["source"].eqNullSafe(times["source"]))
    columns = [one[c] for c in docs.columns]
    repeated = taken.select(F.struct(*columns).alias("document"), F.explode("times")).select("document.*")
    return repeated.unionByName(docs.where("doc_id IS NULL"))

"""Posting requests continuously from streams, exactly once across restarts.

Each micro-batch is posted with the batch rules (``cardledger.operators.posting``)
against the ledger as left by all earlier micro-batches. Its results are
written under ``<out>/<table>/span=<first epoch>/epoch=<n>/``, one folder per
micro-batch:

* ``outcomes`` - one row per request seen for the first time, with its reason;
* ``new_charges`` / ``new_payments`` / ``new_members`` - accepted rows;
* ``member_updates`` - the full rows of members whose balance or contacts changed.

The state a micro-batch starts from is rebuilt from the base ledger plus the
folders of lower epochs only. A micro-batch that is replayed after a failure
therefore sees the same state and overwrites its own folders with the same
result, and the checkpoint of consumed input makes a restart resume at the
first uncommitted micro-batch: no request is lost or posted twice. A ``seq``
already recorded in an earlier epoch's outcomes is skipped.

Micro-batches come in spans of ``fold_every``. The first one of a span folds what
the span before it wrote: accepted rows and outcomes of many small files become
few, and of each changed member only the latest row stays. A micro-batch reads
the folded spans and its own one, so its work doesn't grow with the number of
micro-batches. It writes the fold before its own results and later ones read it
only then, so a fold that was cut short is simply written again.

When several request kinds stream together, a request is applied only once
every kind's stream has reached its ``seq`` (each stream arrives in ``seq``
order), so calls still take effect in their shared order; the rest waits in
``pending``. ``drain`` applies whatever is left when the streams end.
Micro-batches write even epochs and a drain the odd one after the last of
them, so streams that start again later continue from what it applied.
"""

from __future__ import annotations

from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from cardledger import schemas
from cardledger.functions.frames import empty as empty_frame
from cardledger.functions.joins import checked_broadcast, restrict_to_keys
from cardledger.operators import posting
from cardledger.sources.tables import Ledger
from cardledger.streaming.totals import table_stream

OUTCOME_COLUMNS = {
    "member_requests": ["seq", "member_no", "reject_reason"],
    "charge_requests": ["seq", "charge_no", "member_no", "charge_amt", "reject_reason"],
    "payment_requests": ["seq", "payment_no", "member_no", "reject_reason"],
    "contact_updates": ["seq", "member_no", "reject_reason"],
}

OUTCOMES = T.StructType([
    T.StructField("kind", T.StringType()), T.StructField("seq", T.LongType()), T.StructField("key_no", T.LongType()),
    T.StructField("member_no", T.LongType()), T.StructField("charge_amt", schemas.MONEY),
    T.StructField("reject_reason", T.StringType()),
])

SEEN = T.StructType([T.StructField("_kind", T.StringType()), T.StructField("max_seq", T.LongType())])

# Tables that only grow; of a changed member only the latest row counts.
APPENDED = {"outcomes": OUTCOMES, "new_members": schemas.MEMBER, "new_charges": schemas.CHARGE,
            "new_payments": schemas.PAYMENT}

# Micro-batches whose results are folded together.
FOLD_EVERY = 50


def _read(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The rows under ``path`` with their epoch; none if nothing was written there yet."""
    full = T.StructType(schema.fields + [T.StructField("epoch", T.LongType())])
    try:
        return spark.read.schema(full).parquet(path).select(*full.names)
    except AnalysisException:
        return empty_frame(spark, full)


def _latest(updates: DataFrame) -> DataFrame:
    """The last row written of each member."""
    return updates.groupBy("member_no").agg(F.max_by(F.struct(*updates.columns), "epoch").alias("_m")).select("_m.*")


class StreamLedger:
    """The base ledger plus everything earlier micro-batches wrote under ``out``.

    ``fold_every`` must stay the same as long as ``out`` is used.
    """

    def __init__(self, base: Ledger, out: str, fold_every: int = FOLD_EVERY):
        self.base = base
        self.out = out
        self.spark = base.spark
        self.span = 2 * fold_every  # each micro-batch has an even epoch, and a drain may follow it

    def path(self, table: str, epoch: int) -> str:
        """The folder that ``epoch`` writes its rows of ``table`` to."""
        return f"{self.out}/{table}/span={epoch - epoch % self.span}/epoch={epoch}"

    def _epochs(self, table: str, schema: T.StructType, before: int | None) -> DataFrame:
        """Rows written by epochs lower than ``before`` (all epochs when None)."""
        if before is None:
            return _read(self.spark, f"{self.out}/{table}", schema)
        start = max(before - 1, 0) // self.span * self.span
        recent = _read(self.spark, f"{self.out}/{table}/span={start}", schema).where(F.col("epoch") < before)
        if start == 0:
            return recent
        if table in APPENDED:
            folded = _read(self.spark, f"{self.out}/folded/{table}", schema).where(F.col("epoch") < start)
        else:
            folded = _read(self.spark, f"{self.out}/folded/{table}/until={start}", schema)
        return folded.unionByName(recent)

    def fold(self, epoch: int) -> None:
        """Fold the span before ``epoch``, if ``epoch`` is the first of its own."""
        if epoch == 0 or epoch % self.span:
            return
        for table, schema in APPENDED.items():
            rows = _read(self.spark, f"{self.out}/{table}/span={epoch - self.span}", schema)
            rows.write.mode("overwrite").parquet(f"{self.out}/folded/{table}/until={epoch}")
        updates = _latest(self._epochs("member_updates", schemas.MEMBER, epoch))
        updates.write.mode("overwrite").parquet(f"{self.out}/folded/member_updates/until={epoch}")

    def carried(self, table: str, schema: T.StructType, epoch: int) -> DataFrame:
        """Rows of a table that every epoch writes anew, as the last epoch before ``epoch`` left them."""
        for last in (epoch - 1, epoch - 2):  # a drain, if there was one, else a micro-batch
            try:
                return self.spark.read.schema(schema).parquet(self.path(table, last)).select(*schema.names)
            except AnalysisException:
                continue
        return empty_frame(self.spark, schema)

    def outcomes(self, kind: str, before: int | None = None) -> DataFrame:
        return self._epochs("outcomes", OUTCOMES, before).where(F.col("kind") == kind)

    def as_of(self, epoch: int | None = None) -> Ledger:
        """The ledger that micro-batch ``epoch`` starts from; without an epoch, the ledger after all of them."""
        new_members = self._epochs("new_members", schemas.MEMBER, epoch).drop("epoch")
        latest = _latest(self._epochs("member_updates", schemas.MEMBER, epoch))
        members = self.base.member.select(*posting.MEMBER_COLUMNS).unionByName(new_members)
        current = members.join(checked_broadcast(latest.select("member_no")), "member_no", "left_anti") \
            .unionByName(latest.select(*posting.MEMBER_COLUMNS))
        charges = self.base.charge.select(*posting.CHARGE_COLUMNS).unionByName(
            self._epochs("new_charges", schemas.CHARGE, epoch).drop("epoch"))
        payments = self.base.payment.select(*posting.PAYMENT_COLUMNS).unionByName(
            self._epochs("new_payments", schemas.PAYMENT, epoch).drop("epoch"))
        return self.base.with_tables(member=current, charge=charges, payment=payments)

    def write_epoch(self, epoch: int, result: posting.Posting) -> None:
        """Overwrite this epoch's folders with the micro-batch's results."""
        def put(table: str, df: DataFrame) -> None:
            df.write.mode("overwrite").parquet(self.path(table, epoch))

        frames = []
        for kind, df in (("member_requests", result.member_outcomes),
                         ("charge_requests", result.charge_outcomes),
                         ("payment_requests", result.payment_outcomes),
                         ("contact_updates", result.contact_outcomes)):
            key = {"member_requests": "member_no", "charge_requests": "charge_no",
                   "payment_requests": "payment_no", "contact_updates": "member_no"}[kind]
            amt = F.col("charge_amt") if "charge_amt" in df.columns else F.lit(None).cast(schemas.MONEY)
            frames.append(df.select(F.lit(kind).alias("kind"), "seq", F.col(key).cast("bigint").alias("key_no"),
                                    "member_no", amt.alias("charge_amt"), "reject_reason"))
        put("outcomes", reduce(DataFrame.unionByName, frames))
        put("new_members", result.new_members)
        put("new_charges", result.new_charges)
        put("new_payments", result.new_payments)
        touched = result.touched_members
        put("member_updates", restrict_to_keys(result.ledger.member, touched, "member_no")
            .select(*posting.MEMBER_COLUMNS))

    def final_outcomes(self, kind: str) -> DataFrame:
        """Every request's outcome in the layout of the batch job for ``kind``."""
        o = self.outcomes(kind)
        key = {"member_requests": "member_no", "charge_requests": "charge_no",
               "payment_requests": "payment_no", "contact_updates": "member_no"}[kind]
        cols = []
        for c in OUTCOME_COLUMNS[kind]:
            if c == key and c != "member_no":
                cols.append(F.col("key_no").alias(c))
            else:
                cols.append(F.col(c))
        return o.select(*cols)


def _split_requests(batch: DataFrame, kinds: tuple[str, ...]) -> dict[str, DataFrame]:
    out = {}
    for kind in kinds:
        schema = schemas.REQUEST_TABLES[kind]
        out[kind] = batch.where(F.col("_kind") == kind).select(*[F.col(f.name).cast(f.dataType)
                                                                 for f in schema.fields])
    return out


def _tagged_union(spark: SparkSession, sources: dict[str, str], max_files: int | None) -> DataFrame:
    """All request streams as one stream with a ``_kind`` column and the union of their columns."""
    names: dict[str, T.DataType] = {}
    for kind in sources:
        for f in schemas.REQUEST_TABLES[kind].fields:
            names.setdefault(f.name, f.dataType)
    streams = []
    for kind, src in sources.items():
        s = table_stream(spark, src, schemas.REQUEST_TABLES[kind], max_files)
        cols = [F.lit(kind).alias("_kind")] + [
            (F.col(n) if n in s.columns else F.lit(None)).cast(t).alias(n) for n, t in names.items()]
        streams.append(s.select(*cols))
    return reduce(DataFrame.unionByName, streams)


def _frontier_state(stream_ledger: StreamLedger, epoch: int, kinds: tuple[str, ...],
                    batch: DataFrame) -> tuple[DataFrame, int | None]:
    """Highest ``seq`` seen per kind up to this epoch, and the safe frontier across kinds."""
    earlier = stream_ledger.carried("seen", SEEN, epoch)
    seen = (earlier.unionByName(batch.groupBy("_kind").agg(F.max("seq").alias("max_seq")))
            .groupBy("_kind").agg(F.max("max_seq").alias("max_seq")))
    # One row per request kind: at most four values.
    rows = {r["_kind"]: r["max_seq"] for r in seen.collect()}
    frontier = None if any(k not in rows for k in kinds) else min(rows[k] for k in kinds)
    return seen, frontier


def post_epoch(stream_ledger: StreamLedger, batch: DataFrame, epoch: int,
               kinds: tuple[str, ...], frontier_gate: bool, final: bool = False) -> None:
    """Post one micro-batch (or the final drain) and record its results under ``epoch``."""
    stream_ledger.fold(epoch)
    batch = batch.dropDuplicates(["seq"])
    if frontier_gate:
        candidates = stream_ledger.carried("pending", batch.schema, epoch).unionByName(batch).dropDuplicates(["seq"])
        if final:
            ready, waiting = candidates, candidates.limit(0)
        else:
            seen, frontier = _frontier_state(stream_ledger, epoch, kinds, batch)
            seen.write.mode("overwrite").parquet(stream_ledger.path("seen", epoch))
            if frontier is None:
                ready, waiting = candidates.limit(0), candidates
            else:
                ready = candidates.where(F.col("seq") <= frontier)
                waiting = candidates.where(F.col("seq") > frontier)
        waiting.write.mode("overwrite").parquet(stream_ledger.path("pending", epoch))
    else:
        ready = batch
    requests = _split_requests(ready, kinds)
    fresh = {}
    for kind, req in requests.items():
        done = stream_ledger.outcomes(kind, epoch).select("seq")
        fresh[kind] = req.join(restrict_to_keys(done, req, "seq"), "seq", "left_anti")
    ledger = stream_ledger.as_of(epoch)
    result = posting.post_requests(ledger, **fresh)
    stream_ledger.write_epoch(epoch, result)


def start_posting(spark: SparkSession, base: Ledger, sources: dict[str, str], out: str, checkpoint: str,
                  max_files_per_trigger: int | None = None, available_now: bool = True,
                  fold_every: int = FOLD_EVERY) -> StreamingQuery:
    """Start posting the request streams in ``sources`` (kind -> folder or path pattern)."""
    kinds = tuple(sources)
    stream = _tagged_union(spark, sources, max_files_per_trigger)
    ledger = StreamLedger(base, out, fold_every)
    gate = len(kinds) > 1

    def each(batch: DataFrame, epoch: int) -> None:
        post_epoch(ledger, batch, 2 * epoch, kinds, gate)

    writer = stream.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def drain(spark: SparkSession, base: Ledger, sources: dict[str, str], out: str, fold_every: int = FOLD_EVERY) -> None:
    """After the streams end, apply the requests still waiting for the shared order."""
    kinds = tuple(sources)
    if len(kinds) < 2:
        return
    ledger = StreamLedger(base, out, fold_every)
    schema = T.StructType([T.StructField("_kind", T.StringType())] + [
        T.StructField(n, t) for n, t in {f.name: f.dataType for k in kinds
                                         for f in schemas.REQUEST_TABLES[k].fields}.items()])
    last = _read(spark, f"{out}/seen", SEEN).agg(F.max("epoch")).first()[0]
    if last is None:
        return
    post_epoch(ledger, empty_frame(spark, schema), int(last) + 1, kinds, True, final=True)

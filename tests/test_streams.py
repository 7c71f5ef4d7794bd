"""Streaming jobs equal their batch counterparts across micro-batches, restarts and replays."""

from __future__ import annotations

import os

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from cardledger.plans import result_sql
from cardledger.plans import streams
from cardledger.streaming import posting as stream_posting
from tests.compare import assert_same_rows


def split_table(folder: str, name: str, out_dir: str, pieces: int, sort_by: str | None = None) -> list[str]:
    """Write table ``name`` as ``pieces`` files, in ``sort_by`` order; return their paths."""
    table = pq.read_table(os.path.join(folder, f"{name}.parquet"))
    if sort_by:
        table = table.sort_by(sort_by)
    os.makedirs(out_dir, exist_ok=True)
    step = -(-table.num_rows // pieces)
    paths = []
    for i in range(pieces):
        path = os.path.join(out_dir, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * step, step), path)
        paths.append(path)
    return paths


def stage_files(paths: list[str], src_dir: str, dst_dir: str) -> None:
    """Make ``paths`` (files in ``src_dir``) appear in the streamed folder ``dst_dir``."""
    os.makedirs(dst_dir, exist_ok=True)
    for p in paths:
        os.link(p, os.path.join(dst_dir, os.path.basename(p)))


def forget_commit(scratch: str, batch: int) -> None:
    """Leave micro-batch ``batch`` as if the job had stopped just before committing it."""
    for name in (f"{batch}", f".{batch}.crc"):
        os.remove(f"{scratch}/checkpoint/commits/{name}")


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def _run_payments(spark, base, src, scratch, fold_every=stream_posting.FOLD_EVERY):
    q = stream_posting.start_posting(spark, base, {"payment_requests": src}, f"{scratch}/state",
                                     f"{scratch}/checkpoint", max_files_per_trigger=1, fold_every=fold_every)
    q.awaitTermination()


def test_monthly_payment_totals_stream(spark, odd):
    assert_same_rows(streams.stream_monthly_payment_totals(spark, odd), odd,
                     result_sql("stream_monthly_payment_totals"))

"""Quantiles, active members and the seasonality fit against exact computations."""

from __future__ import annotations

import math

import numpy as np
import pyarrow.parquet as pq
import pytest

from cardledger.plans import analytics, result_sql
from tests.compare import assert_same_rows, duckdb_over


@pytest.mark.parametrize("which", ["sf_small", "odd"])
def test_active_members_match_exact_counts(spark, request, which):
    folder = request.getfixturevalue(which)
    assert_same_rows(analytics.monthly_active_members_approx(spark, folder), folder,
                     result_sql("monthly_active_members_approx"))


@pytest.mark.parametrize("which", ["sf_small", "odd"])
def test_quantiles_lie_within_one_percent_of_rank(spark, request, which):
    folder = request.getfixturevalue(which)
    con = duckdb_over(folder)
    amounts = {}
    for cat, amt in con.execute(
            "SELECT c.category_no, c.charge_amt FROM card_charge c JOIN card_category k "
            "ON c.category_no = k.category_no WHERE c.charge_amt IS NOT NULL").fetchall():
        amounts.setdefault(cat, []).append(amt)
    rows = analytics.charge_amount_quantiles_by_category(spark, folder).collect()
    assert {r["category_no"] for r in rows} == set(amounts)
    for r in rows:
        values = sorted(amounts[r["category_no"]])
        n = len(values)
        assert r["charge_count"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == r[col]]
            assert ranks, (col, r[col])
            assert min(abs(k - target) for k in ranks) <= 0.01 * n


def test_seasonality_fit_matches_least_squares(spark, sf_small):
    table = pq.read_table(f"{sf_small}/card_payment.parquet").to_pandas()
    table = table.dropna(subset=["payment_dt", "payment_amt"])
    table["y"] = table["payment_amt"].astype(float)
    months = table.groupby([table.payment_dt.dt.year, table.payment_dt.dt.month])["y"].sum()
    present = sorted({m for _, m in months.index})
    cols = ["trend"] + [f"m{m:02d}" for m in present if m != 1]
    x, y = [], []
    for (yr, mo), total in months.items():
        x.append([1.0, (yr - 2021) * 12 + mo - 1] + [1.0 if mo == m else 0.0 for m in present if m != 1])
        y.append(total)
    x, y = np.array(x), np.array(y)
    beta, *_ = np.linalg.lstsq(x, y, rcond=None)
    fitted = x @ beta
    r2 = 1 - ((y - fitted) ** 2).sum() / ((y - y.mean()) ** 2).sum()
    want = dict(zip(["intercept"] + cols, beta))
    got = {r["term"]: r for r in analytics.payment_seasonality_model(spark, sf_small).collect()}
    assert len(got) == 13
    for term, row in got.items():
        if term in want:
            assert row["coefficient"] == pytest.approx(want[term], rel=1e-6, abs=1e-3)
        else:
            assert row["coefficient"] is None
        assert row["r2"] == pytest.approx(r2, rel=1e-9)

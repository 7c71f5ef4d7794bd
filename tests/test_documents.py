"""Bills are split into pages without losing or repeating lines, and bills without lines are written too."""

from __future__ import annotations

from collections import defaultdict

from cardledger.operators import documents
from cardledger.session import Stages
from cardledger.sources.tables import read_ledger


def test_pages_of_bills(spark, sf_small, monkeypatch):
    monkeypatch.setattr(documents, "LINES_PER_PAGE", 3)
    ledger = read_ledger(spark, sf_small)
    ledger = ledger.with_tables(charge=ledger.charge.where("member_no % 5 <> 0"), payment=ledger.payment.where("member_no % 5 <> 0"))
    composed = documents.statement_documents(ledger, "2024-10-31", Stages(spark, "test"))
    lines = defaultdict(list)
    for r in composed.lines.orderBy("statement_no", "line_no").collect():
        lines[r.statement_no].append(r[1:])
    pages = defaultdict(list)
    for r in composed.pages.orderBy("statement_no", "page").collect():
        pages[r.statement_no].append([tuple(line) for line in r.lines])
        assert r.page == len(pages[r.statement_no])
    members = {r.member_no for r in ledger.member.select("member_no").collect()}
    bills = {r.statement_no for r in ledger.statement.where("date(statement_dt) = '2024-10-31'").collect() if r.member_no in members}
    assert set(pages) == bills > set(lines)
    for bill, parts in pages.items():
        assert [line for part in parts for line in part] == lines[bill]
        assert all(len(part) == 3 for part in parts[:-1]) and len(parts[-1]) <= 3

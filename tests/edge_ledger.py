"""A hand-sized ledger with known answers, built in the test session.

All names, numbers and dates are made up for the tests.
"""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

from cardledger import schemas
from cardledger.sources.tables import Ledger

D = Decimal
T0 = datetime(1995, 1, 1)


def edge_ledger(spark) -> Ledger:
    def df(rows, schema):
        return spark.createDataFrame(rows, schema)

    region = df([(r, f"REGION {r}", "", "", "", "", "", "", "") for r in (1, 2, 3)], schemas.REGION)
    corporation = df([(c, f"CORP {c}", " ", " ", "", "", "", "", T0, c, "") for c in (1, 2)],
                     schemas.CORPORATION)
    provider = df([(1, "PROVIDER ONE", " ", " ", "", "", "", "", T0, T0, 1, "")], schemas.PROVIDER)
    category = df([(c, f"CATEGORY_{c}", "") for c in (1, 2, 3)], schemas.CATEGORY)

    def member(no, corp, region, balance):
        return (no, f"LAST{no}", f"FIRST{no}", "A", "1 MAIN ST", "TOWN", "XX", "US", "12345", "555",
                corp, region, T0, T0, D("0.0000"), balance, "")

    member_rows = [member(1, 1, 1, D("100.00")), member(2, 1, 1, D("2.50")), member(3, 2, 2, None),
                   member(4, 2, 2, D("0.00")), member(5, 2, 2, D("-15.00"))]
    charge_rows = [
        (1, 1, 1, 1, D("100.00"), datetime(2024, 10, 31, 23, 59, 59), "", 1),
        (2, 1, 1, 1, D("50.00"), datetime(2024, 11, 1), "", None),
        (3, 1, 1, 2, D("30.00"), datetime(2024, 11, 20), "", None),
        (4, 2, 9, 2, D("40.00"), datetime(2024, 11, 5), "", None),
        (5, 3, 1, 1, D("5.00"), datetime(2024, 10, 2), "", None),
        (6, 3, 1, 1, D("-5.00"), datetime(2024, 10, 3), "", None),
        (7, 3, 1, 2, D("10.00"), datetime(2024, 11, 3), "", None),
        (8, 5, 1, 2, D("-15.00"), datetime(2024, 9, 10), "", None),
        (100001, 99, 1, 1, D("7.00"), datetime(2024, 11, 4), "", None),
    ]
    payment_rows = [(1, 1, D("60.00"), datetime(2024, 10, 15), "", None),
                    (2, 1, D("20.00"), datetime(2024, 12, 1), "", None),
                    (3, 98, D("9.00"), datetime(2024, 11, 2), "", None)]
    statement_rows = [(1, 1, T0, T0, D("100.00"), "MTH"), (2, 1, T0, T0, D("0.00"), "MTH"),
                      (3, 97, T0, T0, D("1.00"), "MTH")]
    return Ledger(region=region, corporation=corporation, provider=provider, category=category,
                  member=df(member_rows, schemas.MEMBER), charge=df(charge_rows, schemas.CHARGE),
                  statement=df(statement_rows, schemas.STATEMENT),
                  payment=df(payment_rows, schemas.PAYMENT))

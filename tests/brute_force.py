"""A call-by-call replay of request batches in plain Python, for checking posting.

It applies each request in ``seq`` order to in-memory dictionaries, exactly as
single-request procedures would, and is only meant for small test tables.
"""

from __future__ import annotations

import os
from decimal import ROUND_HALF_UP, Decimal

import pyarrow.parquet as pq

CONTACT = {"street": 15, "city": 15, "state_prov": 2, "country": 2, "mail_code": 10, "phone_no": 13}


def _rows(folder, name):
    return pq.read_table(os.path.join(folder, f"{name}.parquet")).to_pylist()


def _cents(x):
    return None if x is None else x.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)


def replay(folder, kinds=("member_requests", "charge_requests", "payment_requests", "contact_updates")):
    """Return (members, outcomes): final member dicts by number, and outcome per (kind, seq)."""
    corps = {r["corp_no"] for r in _rows(folder, "card_corporation")}
    regions = {r["region_no"] for r in _rows(folder, "card_region")}
    providers = {r["provider_no"] for r in _rows(folder, "card_provider")}
    categories = {r["category_no"] for r in _rows(folder, "card_category")}
    members = {r["member_no"]: dict(r) for r in _rows(folder, "card_member")}
    for m in members.values():
        m.pop("photograph", None)
    charges = {r["charge_no"] for r in _rows(folder, "card_charge")}
    payments = {r["payment_no"] for r in _rows(folder, "card_payment")}

    calls = {}
    for kind in kinds:
        for r in _rows(folder, kind):
            calls[r["seq"]] = (kind, r)
    outcomes = {}
    for seq in sorted(calls):
        kind, r = calls[seq]
        reason = None
        if kind == "member_requests":
            if r["corp_no"] not in corps:
                reason = "Corporation does not exist"
            elif r["region_no"] not in regions:
                reason = "Region does not exist"
            elif r["member_no"] is None:
                reason = "Missing key"
            elif r["member_no"] in members:
                reason = "Duplicate key"
            else:
                m = {k: v for k, v in r.items() if k != "seq"}
                m["prev_balance"] = Decimal(0)
                m["curr_balance"] = Decimal(0)
                members[r["member_no"]] = m
        elif kind == "charge_requests":
            amt = _cents(r["charge_amt"])
            if r["provider_no"] not in providers:
                reason = "Provider does not exist"
            elif r["category_no"] not in categories:
                reason = "Category does not exist"
            elif r["charge_no"] is None:
                reason = "Missing key"
            elif r["charge_no"] in charges:
                reason = "Duplicate key"
            else:
                charges.add(r["charge_no"])
                m = members.get(r["member_no"])
                if m is not None:
                    m["curr_balance"] = None if m["curr_balance"] is None or amt is None \
                        else m["curr_balance"] + amt
        elif kind == "payment_requests":
            if r["member_no"] not in members:
                reason = "Cannot insert payment: member does not exist !"
            elif r["payment_no"] is None:
                reason = "Missing key"
            elif r["payment_no"] in payments:
                reason = "Duplicate key"
            else:
                payments.add(r["payment_no"])
                m = members[r["member_no"]]
                amt = r["payment_amt"]
                m["curr_balance"] = None if m["curr_balance"] is None or amt is None \
                    else m["curr_balance"] - amt
        else:
            m = members.get(r["member_no"])
            if m is not None:
                if any(r[c] is not None and len(r[c]) > w for c, w in CONTACT.items()):
                    reason = "Value too long"
                else:
                    for c in CONTACT:
                        m[c] = r[c]
        outcomes[(kind, seq)] = reason
    return members, outcomes

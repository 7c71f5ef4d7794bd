"""Declared schemas of the ledger, its dimensions and the request batches.

Tables are always read with these schemas, never inferred. Identifiers are
``bigint``, money is ``decimal(19,4)``, times are zoneless timestamps.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(19, 4)
ID = T.LongType()
TEXT = T.StringType()
TS = T.TimestampNTZType()


def _schema(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


REGION = _schema(
    ("region_no", ID), ("region_name", TEXT), ("street", TEXT), ("city", TEXT),
    ("state_prov", TEXT), ("country", TEXT), ("mail_code", TEXT), ("phone_no", TEXT),
    ("region_code", TEXT),
)

CORPORATION = _schema(
    ("corp_no", ID), ("corp_name", TEXT), ("street", TEXT), ("city", TEXT),
    ("state_prov", TEXT), ("country", TEXT), ("mail_code", TEXT), ("phone_no", TEXT),
    ("expr_dt", TS), ("region_no", ID), ("corp_code", TEXT),
)

# Providers list mail_code before country, unlike the other address tables.
PROVIDER = _schema(
    ("provider_no", ID), ("provider_name", TEXT), ("street", TEXT), ("city", TEXT),
    ("state_prov", TEXT), ("mail_code", TEXT), ("country", TEXT), ("phone_no", TEXT),
    ("issue_dt", TS), ("expr_dt", TS), ("region_no", ID), ("provider_code", TEXT),
)

CATEGORY = _schema(("category_no", ID), ("category_desc", TEXT), ("category_code", TEXT))

STATUS = _schema(("status_code", TEXT), ("status_desc", TEXT))

MEMBER = _schema(
    ("member_no", ID), ("lastname", TEXT), ("firstname", TEXT), ("middleinitial", TEXT),
    ("street", TEXT), ("city", TEXT), ("state_prov", TEXT), ("country", TEXT),
    ("mail_code", TEXT), ("phone_no", TEXT), ("corp_no", ID), ("region_no", ID),
    ("issue_dt", TS), ("expr_dt", TS), ("prev_balance", MONEY), ("curr_balance", MONEY),
    ("member_code", TEXT),
)

# The raw member table also carries a photograph blob that loading drops.
MEMBER_RAW = T.StructType(MEMBER.fields + [T.StructField("photograph", T.BinaryType(), True)])

CHARGE = _schema(
    ("charge_no", ID), ("member_no", ID), ("provider_no", ID), ("category_no", ID),
    ("charge_amt", MONEY), ("charge_dt", TS), ("charge_code", TEXT), ("statement_no", ID),
)

STATEMENT = _schema(
    ("statement_no", ID), ("member_no", ID), ("statement_dt", TS), ("due_dt", TS),
    ("statement_amt", MONEY), ("statement_code", TEXT),
)

PAYMENT = _schema(
    ("payment_no", ID), ("member_no", ID), ("payment_amt", MONEY), ("payment_dt", TS),
    ("payment_code", TEXT), ("statement_no", ID),
)

MEMBER_REQUESTS = _schema(
    ("seq", ID), ("member_no", ID), ("lastname", TEXT), ("firstname", TEXT),
    ("middleinitial", TEXT), ("street", TEXT), ("city", TEXT), ("state_prov", TEXT),
    ("country", TEXT), ("mail_code", TEXT), ("phone_no", TEXT), ("corp_no", ID),
    ("region_no", ID), ("issue_dt", TS), ("expr_dt", TS), ("prev_balance", T.IntegerType()),
    ("curr_balance", T.IntegerType()), ("member_code", TEXT),
)

CHARGE_REQUESTS = T.StructType([T.StructField("seq", ID, True)] + CHARGE.fields)

PAYMENT_REQUESTS = T.StructType([T.StructField("seq", ID, True)] + PAYMENT.fields)

CONTACT_UPDATES = _schema(
    ("seq", ID), ("member_no", ID), ("street", TEXT), ("city", TEXT), ("state_prov", TEXT),
    ("country", TEXT), ("mail_code", TEXT), ("phone_no", TEXT),
)

# What archived activity left on a member's balance.
OPENING_BALANCES = _schema(
    ("member_no", ID), ("archived_charges", ID), ("archived_payments", ID), ("opening_balance", T.DecimalType(29, 4)),
)

# Source table names and their declared schemas.
LEDGER_TABLES: dict[str, T.StructType] = {
    "card_region": REGION,
    "card_corporation": CORPORATION,
    "card_provider": PROVIDER,
    "card_category": CATEGORY,
    "card_member": MEMBER,
    "card_charge": CHARGE,
    "card_statement": STATEMENT,
    "card_payment": PAYMENT,
}

REQUEST_TABLES: dict[str, T.StructType] = {
    "member_requests": MEMBER_REQUESTS,
    "charge_requests": CHARGE_REQUESTS,
    "payment_requests": PAYMENT_REQUESTS,
    "contact_updates": CONTACT_UPDATES,
}

# Declared text widths in characters (the ledger's VARCHAR/CHAR sizes).
WIDTHS: dict[str, dict[str, int]] = {
    "card_region": {
        "region_name": 15, "street": 15, "city": 15, "state_prov": 2, "country": 2,
        "mail_code": 10, "phone_no": 13, "region_code": 2,
    },
    "card_corporation": {
        "corp_name": 31, "street": 15, "city": 15, "state_prov": 2, "country": 2,
        "mail_code": 10, "phone_no": 13, "corp_code": 2,
    },
    "card_provider": {
        "provider_name": 15, "street": 15, "city": 15, "state_prov": 2, "mail_code": 10,
        "country": 2, "phone_no": 13, "provider_code": 2,
    },
    "card_category": {"category_desc": 31, "category_code": 2},
    "card_member": {
        "lastname": 15, "firstname": 15, "middleinitial": 1, "street": 15, "city": 15,
        "state_prov": 2, "country": 2, "mail_code": 10, "phone_no": 13, "member_code": 2,
    },
    "card_charge": {"charge_code": 2},
    "card_statement": {"statement_code": 3},
    "card_payment": {"payment_code": 2},
}

# The six contact fields a contact change overwrites, with their member widths.
CONTACT_FIELDS: dict[str, int] = {
    "street": 15, "city": 15, "state_prov": 2, "country": 2, "mail_code": 10, "phone_no": 13,
}

DIMENSIONS = ("card_region", "card_corporation", "card_provider", "card_category")

# Declared references: (child table, column, parent table, parent key).
FOREIGN_KEYS: tuple[tuple[str, str, str, str], ...] = (
    ("card_corporation", "region_no", "card_region", "region_no"),
    ("card_provider", "region_no", "card_region", "region_no"),
    ("card_member", "region_no", "card_region", "region_no"),
    ("card_member", "corp_no", "card_corporation", "corp_no"),
    ("card_charge", "provider_no", "card_provider", "provider_no"),
    ("card_charge", "category_no", "card_category", "category_no"),
    ("card_charge", "member_no", "card_member", "member_no"),
    ("card_payment", "member_no", "card_member", "member_no"),
    ("card_statement", "member_no", "card_member", "member_no"),
    ("card_charge", "statement_no", "card_statement", "statement_no"),
    ("card_payment", "statement_no", "card_statement", "statement_no"),
)
